"""Names inside texts as an equi-join on short runs of characters.

A text that contains a name contains every run of characters of it. Each name is joined on one such run, the one
that fewest names have, with the distinct runs of the texts. The few pairs that meet are then compared whole. The
work follows the length of the texts, neither side needs to fit in a task, and no text is copied for its runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biotope.functions.text import quote_regex
from biotope.sources.tables import stored

#: Characters that texts and names are joined on; shorter names are joined on all they have.
RUN = 4
WORD_CHAR = r"[\p{L}\p{Nd}]"


def runs(text: Column, size: int) -> Column:
    """The distinct runs of ``size`` characters of a text."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{size}}}))"), F.lit(1)))


def _with_rarest_run(names: DataFrame) -> DataFrame:
    """``names`` with ``run``: of the runs in a name's ``key`` the one that fewest names have."""
    size = F.char_length("key")
    own = F.when(size <= RUN, F.array("key")).otherwise(runs(F.col("key"), RUN))
    each = names.withColumn("run", F.explode(own))
    shared = each.groupBy("run").agg(F.count("*").alias("shared"))
    return each.join(shared, "run").groupBy(*names.columns).agg(F.min(F.struct("shared", "run"))["run"].alias("run"))


def contained_names(texts: DataFrame, names: DataFrame, whole_words: bool = False) -> DataFrame:
    """Rows of ``texts`` (unique ``page_id``, ``low``) joined with every row of ``names`` (``key`` and others)
    whose key is contained in ``low``, once for each row of ``names``: ``page_id`` and the columns of
    ``names``. With ``whole_words`` no letter or digit may touch the name. Null and empty keys match nothing.
    """
    distinct = names.where("key <> ''").groupBy(*names.columns).agg(F.count("*").alias("repeats"))
    known = stored(_with_rarest_run(distinct), "names")
    sizes = [r.size for r in known.select(F.char_length("run").alias("size")).distinct().collect()]
    if not sizes:
        return texts.select("page_id").join(names, F.lit(False))
    own = F.concat(*[runs(F.col("low"), size) for size in sizes])
    pairs = texts.select("page_id", F.explode(own).alias("run")).join(known, "run").drop("run")
    match = F.contains("low", "key")
    if whole_words:
        match &= F.rlike("low", F.concat(F.lit(f"(?<!{WORD_CHAR})"), quote_regex(F.col("key")), F.lit(f"(?!{WORD_CHAR})")))
    found = texts.join(pairs, "page_id").where(match)
    return found.select("page_id", *names.columns, F.explode(F.sequence(F.lit(1).cast("long"), "repeats")).alias("n")).drop("n")
