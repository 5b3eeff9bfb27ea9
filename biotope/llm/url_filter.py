"""URL lists that change over time, applied to captures at the time they were fetched.

A list is a log of dated entries that add or remove a pattern. The log becomes validity intervals,
and an as-of join finds for every capture the entries that were active when it was fetched.
Everything runs as DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from biotope.sources.tables import stored


def validity(entries: DataFrame) -> DataFrame:
    """``pattern, category, valid_from, valid_to`` from entries ``pattern, category, action`` (add or
    remove) ``, listed_at``.

    An entry holds from its date until the next one of the same pattern and category (valid_to
    is null for the last). Of entries with one date a removal counts last. Entries without
    pattern, category, date or known action are ignored; adding a listed pattern again changes nothing.
    """
    known = entries.select(F.lower(F.trim("pattern")).alias("pattern"), "category", F.lower("action").alias("action"), "listed_at").where(
        F.col("pattern").isNotNull() & F.col("category").isNotNull() & F.col("listed_at").isNotNull() & F.col("action").isin("add", "remove"))
    order = W.partitionBy("pattern", "category").orderBy("listed_at")
    return (known.groupBy("pattern", "category", "listed_at").agg(F.max("action").alias("action"))
            .withColumn("before", F.lag("action", 1, "remove").over(order)).where("action <> before")
            .withColumn("valid_to", F.lead("listed_at").over(order)).where("action = 'add'")
            .select("pattern", "category", F.col("listed_at").alias("valid_from"), "valid_to"))


def url_patterns(url: Column) -> Column:
    """All patterns that match a URL: its host and the domains above it, and the host with each
    leading part of the path (``shop.example.com``, ``example.com``, ``com``,
    ``shop.example.com/a``, ``shop.example.com/a/b``). Scheme, user, port and query don't count."""
    parts = F.lower(F.regexp_replace(F.trim(url), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?", ""))
    path = F.split(F.regexp_replace(parts, r"[?#].*$", ""), "/")
    host = F.regexp_replace(F.get(path, F.lit(0)), r"\.?(?::[0-9]*)?$", "")
    names = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(names)), lambda i: F.array_join(F.slice(names, i, F.size(names)), "."))
    folders = F.filter(F.slice(path, 2, F.size(path)), lambda x: x != "")
    below = F.when(F.size(folders) > 0, F.transform(
        F.sequence(F.lit(1), F.size(folders)), lambda i: F.concat(host, F.lit("/"), F.array_join(F.slice(folders, 1, i), "/"))))
    return F.array_distinct(F.concat(domains, F.coalesce(below, F.array().cast("array<string>"))))


def listed_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """``captures`` (with ``url, fetched_at``) and, for each row, ``categories``: the sorted categories
    of the entries that match its URL and were active at that time, and ``blocked``, whether there is one.

    Captures without URL or time match nothing and are kept. Captures that agree in both are
    looked up once. An input column named like a result is replaced. The intervals are stored first: a
    short list then goes to all tasks, and beside a long one the join can split the captures of a frequent pattern.
    """
    same = ["url", "fetched_at"]
    wanted = captures.select(*same).where(F.col("url").isNotNull() & F.col("fetched_at").isNotNull()).distinct()
    active = (F.col("fetched_at") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to")))
    found = (wanted.select(*same, F.explode(url_patterns(F.col("url"))).alias("pattern")).join(stored(validity(entries), "list_intervals"), "pattern").where(active)
             .groupBy(*same).agg(F.sort_array(F.collect_set("category")).alias("found")))
    kept = [c for c in captures.columns if c not in ("categories", "blocked")]
    rows = captures.select(F.struct(*kept).alias("row"), *same)
    return rows.join(found, same, "left").select("row.*", F.coalesce("found", F.array().cast("array<string>")).alias("categories"),
                                                 F.col("found").isNotNull().alias("blocked"))
