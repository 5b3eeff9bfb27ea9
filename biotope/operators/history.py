"""Entity records over time: the periods in which each record of a page held."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from biotope.functions import classify as cl
from biotope.functions.clean import clear_content
from biotope.operators.extraction import ENTITY_COLUMNS, extract
from biotope.operators.ranking import rank_within
from biotope.sources.revisions import is_article
from biotope.sources.tables import checkpointed

RECORD = ENTITY_COLUMNS[1:]
#: Successive revisions of a page that are compared in one task.
STRETCH = 256


def revision_records(revisions: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """``page_id, revision_ts, record``: what extraction makes of each revision, or null. Of revisions with one time only
    the largest revision_id counts. Texts are read where they lie; only records are shuffled."""
    # a generated column is never folded into the conditions on it, which would clean each text anew for every one of them
    content = F.explode(F.array(clear_content(F.col("text"))))
    texts = revisions.where(is_article()).select("page_id", "title", "revision_ts", "revision_id", content.alias("content"))
    good = F.coalesce(cl.gate(F.col("content")) & cl.is_entity(F.col("content")), F.lit(False))
    split = texts.withColumn("good", good)
    found = extract(split.where("good"), gazetteer, keep=("revision_ts", "revision_id"))
    useful = (F.size("locations") > 0) | (F.size("habitats") > 0)
    order = ["page_id", "revision_ts", "revision_id"]
    records = found.select(*order, F.when(useful, F.struct(*RECORD)).alias("record"))
    others = revisions.select(*order, F.lit(None).cast(records.schema["record"].dataType).alias("record"))
    # a revision without a record still ends the period before it; the row with the record wins if there is one
    best = F.max_by("record", F.struct("revision_id", F.col("record").isNotNull()))
    return records.unionByName(others).groupBy("page_id", "revision_ts").agg(best.alias("record"))


def record_periods(records: DataFrame) -> DataFrame:
    """Runs of equal records as periods: ``page_id, valid_from, valid_to``, the record's columns and ``revisions``.

    ``records`` has one row per ``page_id`` and ``revision_ts``. Rows are numbered across tasks and compared with the row
    before them in stretches of a page, so that a page with very many revisions is no one task's work.
    """
    numbered = rank_within(records, "page_id", ["revision_ts"], name="i", total="total")
    own = F.floor(F.col("i") / STRETCH)
    # the last row of a stretch also stands before the first row of the next one
    stretches = numbered.withColumn("stretch", F.explode(F.sequence(own, F.floor((F.col("i") + 1) / STRETCH))))
    previous = F.lag("record").over(Window.partitionBy("page_id", "stretch").orderBy("i"))
    changed = stretches.withColumn("previous", previous).where((F.col("stretch") == own) & ~F.col("record").eqNullSafe(F.col("previous")))
    changed = changed.drop("stretch", "previous")
    changed = checkpointed(rank_within(changed, "page_id", ["revision_ts"], name="k"))
    ends = changed.select("page_id", (F.col("k") - 1).alias("k"), F.col("revision_ts").alias("valid_to"), F.col("i").alias("end"))
    return changed.where("record is not null").join(ends, ["page_id", "k"], "left").select(
        "page_id", F.col("revision_ts").alias("valid_from"), "valid_to", "record.*",
        (F.coalesce("end", F.col("total") + 1) - F.col("i")).cast("bigint").alias("revisions"))


def as_of(history: DataFrame, time) -> DataFrame:
    """The entity table as it was at a time, out of its history."""
    held = (F.col("valid_from") <= time) & (F.col("valid_to").isNull() | (F.col("valid_to") > time))
    return history.where(held).select(*ENTITY_COLUMNS)
