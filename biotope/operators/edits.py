"""Revisions that a later one undid by restoring an older text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biotope.operators.ranking import rank_within
from biotope.sources.tables import checkpointed


def _blocks(first: Column, end: Column, levels: Column) -> Column:
    """The fewest aligned blocks that cover ``first`` to ``end`` - 1: block ``at`` of level k is at * 2**k and the next 2**k - 1."""
    def at_level(k):
        low = F.ceil(first / F.pow(F.lit(2.0), k)).cast("long")
        high = F.floor(end / F.pow(F.lit(2.0), k)).cast("long")
        odd_low = low % 2 == 1
        return F.array(F.when(odd_low & (low < high), F.struct(k.alias("level"), low.alias("at"))),
                       F.when((high % 2 == 1) & (F.when(odd_low, low + 1).otherwise(low) < high), F.struct(k.alias("level"), (high - 1).alias("at"))))
    return F.filter(F.flatten(F.transform(levels, at_level)), lambda b: b.isNotNull())


def undone_edits(revisions: DataFrame) -> DataFrame:
    """``page_id, revision_id, undone_by, undone_at`` for each revision that a later one of its page undid: the later text
    is not empty, equals that of a revision before, and differs from the undone one. The first such revision counts.

    Two revisions with the same text and none between them that has it undo all that lies between. The revision
    that closes the first such span around an edit is found through blocks of revisions, of which each span
    and each edit has a few, so that no task holds a page's whole history.
    """
    text = F.when(F.col("text") != "", F.sha2(F.col("text").cast("binary"), 256))
    each = revisions.groupBy("page_id", "revision_id").agg(F.min("revision_ts").alias("revision_ts"), F.min(text).alias("digest"))
    numbered = checkpointed(rank_within(each, "page_id", ["revision_ts", "revision_id"], name="i", total="total"))
    repeats = rank_within(numbered.where("digest is not null").select(F.struct("page_id", "digest").alias("same"), "i", "total", "revision_id", "revision_ts"),
                          "same", ["i"], name="k")
    earlier = repeats.select("same", (F.col("k") + 1).alias("k"), F.col("i").alias("since"))
    spans = repeats.join(earlier, ["same", "k"]).where("i - since > 1")
    levels = F.sequence(F.lit(0), F.floor(F.log2(F.col("total"))).cast("int"))
    closed = (spans.select("same.page_id", F.explode(_blocks(F.col("since") + 1, F.col("i"), levels)).alias("b"), F.struct("i", "revision_id", "revision_ts").alias("by"))
              .groupBy("page_id", "b").agg(F.min("by").alias("by")))
    edits = numbered.select("page_id", "revision_id", F.explode(F.transform(levels, lambda k: F.struct(
        k.alias("level"), F.floor(F.col("i") / F.pow(F.lit(2.0), k)).cast("long").alias("at")))).alias("b"))
    found = edits.join(closed, ["page_id", "b"]).groupBy("page_id", "revision_id").agg(F.min("by").alias("by"))
    return found.select("page_id", "revision_id", F.col("by.revision_id").alias("undone_by"), F.col("by.revision_ts").alias("undone_at"))
