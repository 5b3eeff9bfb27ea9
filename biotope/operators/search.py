"""Boolean-AND title search as relational division over the index, for a whole
batch of requests at once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biotope.functions.text import query_tokens
from biotope.operators.ranking import rank_within
from biotope.operators.skew import bucketed_join
from biotope.sources.tables import checkpointed

HIT_COLUMNS = ["query_id", "doc_id", "rank", "total", "multiplicity"]


def request_tokens(requests: DataFrame, query_col: str = "query") -> DataFrame:
    """Requests with their token array (trimmed, lower-cased, single white-space split)."""
    return requests.withColumn("tokens", query_tokens(F.col(query_col)))


def match_keys(index: DataFrame, keys: DataFrame) -> DataFrame:
    """Matches of distinct token sets (``number``, ``key``: sorted distinct tokens): (number, doc_id, multiplicity).

    Each key starts from its rarest token, so only that token's postings become
    candidates; the other tokens are then checked by lookups on the index's unique
    (token, doc_id) key. Work grows with the candidates, not with the postings of
    every query token, so a frequent word shared by many requests does not multiply
    its whole posting list by the number of requests. The postings of a token are cut
    into buckets once they make many candidates, so the candidates of one frequent word
    are made by many tasks. A key with a token missing from the index has no candidates.
    Distinct keys are searched once, however many requests share them.
    """
    kt = keys.select("number", "key", F.explode("key").alias("token"))
    freq = index.groupBy("token").agg(F.count(F.lit(1)).alias("df"))
    known = kt.hint("merge").join(freq, "token").groupBy("number", "key").agg(
        F.count(F.lit(1)).alias("known"), F.min(F.struct("df", "token")).alias("rarest"))
    start = checkpointed(known.filter(F.col("known") == F.size("key")).select(
        "number", F.array_remove("key", F.col("rarest.token")).alias("rest"), F.col("rarest.token").alias("token")))
    cand = bucketed_join(start, index.select("token", "doc_id", "tf"), ["token"], "doc_id", broadcast_bytes=0)
    alone = cand.where(F.size("rest") == 0).select("number", "doc_id", F.col("tf").alias("multiplicity"))
    others = cand.where(F.size("rest") > 0).select(
        "number", F.size("rest").alias("others"), "doc_id", F.col("tf").alias("first"), F.explode("rest").alias("token"))
    hits = others.join(index.hint("merge"), ["token", "doc_id"]).groupBy("number", "others", "doc_id").agg(
        F.count(F.lit(1)).alias("n"), F.least(F.min("first"), F.min("tf")).alias("multiplicity"))
    return alone.unionByName(hits.filter(F.col("n") == F.col("others")).select("number", "doc_id", "multiplicity"))


def rank_matches(matches: DataFrame, group: str) -> DataFrame:
    """Rank (by doc_id) and total of each match within its request group; a group with
    very many matches is ranked by several tasks."""
    return rank_within(matches, group, ["doc_id"], name="rank", total="total")


def search(index: DataFrame, requests: DataFrame, ranks: Column | None = None) -> DataFrame:
    """requests (query_id, tokens) to hits (query_id, doc_id, rank, total, multiplicity). Many requests for the same
    frequent word are answered by many tasks.

    ``ranks``, an array over the columns of a request, names the only ranks that are wanted of it. All matches are
    ranked and counted all the same, but only those hits are copied to each request with the same words.
    """
    wanted = [] if ranks is None else [F.explode(F.array_distinct(ranks)).alias("rank")]
    q = requests.select("query_id", F.array_sort(F.array_distinct("tokens")).alias("key"), *wanted).filter(F.size("key") > 0)
    keys = checkpointed(q.select("key").distinct().withColumn("number", F.monotonically_increasing_id()))
    ranked = rank_matches(match_keys(index, keys), "number")
    q = q.join(keys, "key").drop("key")
    hits = bucketed_join(q, ranked, ["number"], "doc_id", broadcast_bytes=0) if ranks is None else q.join(ranked, ["number", "rank"])
    return hits.select(*HIT_COLUMNS)


def request_status(index: DataFrame, requests: DataFrame, hits: DataFrame) -> DataFrame:
    """Per request: n_tokens, unknown_tokens (first-seen order), total, status."""
    known = index.select("token").distinct().withColumn("known", F.lit(True))
    qt = requests.select("query_id", F.posexplode(F.array_distinct("tokens")).alias("pos", "token"))
    unknown = qt.join(known, "token", "left").filter(F.col("known").isNull()).groupBy("query_id").agg(
        F.sort_array(F.collect_list(F.struct("pos", "token"))).alias("u"))
    totals = hits.groupBy("query_id").agg(F.max("total").alias("total"))
    r = requests.select("query_id", F.size("tokens").cast("int").alias("n_tokens"))
    r = r.join(unknown, "query_id", "left").join(totals, "query_id", "left")
    unk = F.coalesce(F.transform("u", lambda x: x["token"]), F.array().cast("array<string>"))
    total = F.coalesce(F.col("total"), F.lit(0)).cast("bigint")
    status = (F.when(F.col("n_tokens") == 0, "empty").when(F.size(unk) > 0, "unknown_token")
              .when(total == 0, "no_match").otherwise("found"))
    return r.select("query_id", "n_tokens", unk.alias("unknown_tokens"), total.alias("total"), status.alias("status"))


def picks(hits: DataFrame, requests: DataFrame, entities: DataFrame) -> DataFrame:
    """The entity at the picked result number, over all matches of a request."""
    p = requests.filter(F.col("pick").isNotNull()).select("query_id", "pick")
    chosen = p.join(hits, (p.query_id == hits.query_id) & (p.pick == hits.rank)).select(p.query_id, "pick", "doc_id")
    return chosen.join(entities.select(F.col("page_id").alias("doc_id"), "title"), "doc_id").select(
        "query_id", "pick", "doc_id", "title")
