"""From delivered revision rows to the current revision of each page."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biotope.functions.clean import clear_content

REVISION_FIELDS = ["title", "ns", "redirect_title", "revision_id", "revision_ts", "text"]


def current_revisions(revisions: DataFrame, with_counts: bool = False,
                      fields: list[str] | None = None) -> DataFrame:
    """One row per page: the revision with the latest revision_ts, ties to the larger
    revision_id, whatever the arrival order; exact repeated rows count once.

    ``fields`` are the revision columns carried to the output (all by default); jobs
    that only compare times or namespaces pass the narrow ones, so no article text is
    shuffled for them. The current row is a ``max_by`` whose partial results are combined
    on each map task, so only one row per page and map task is shuffled, however many
    revisions a hot page holds. ``with_counts`` adds n_revisions and n_delivered, from a
    second aggregation over the narrow (page_id, revision_id) keys.
    """
    fields = list(fields or REVISION_FIELDS)
    order = F.struct("revision_ts", "revision_id")
    latest = revisions.groupBy("page_id").agg(F.max_by(F.struct(*fields), order).alias("cur"))
    out = latest.select("page_id", *[F.col("cur")[c].alias(c) for c in fields])
    if not with_counts:
        return out
    per_rev = revisions.groupBy("page_id", "revision_id").agg(F.count(F.lit(1)).alias("d"))
    counts = per_rev.groupBy("page_id").agg(F.count(F.lit(1)).alias("n_revisions"),
                                             F.sum("d").alias("n_delivered"))
    return out.join(counts, "page_id")


def is_article():
    """Namespace 0, no redirect and a text: the revision is an article."""
    return (F.col("ns") == 0) & F.col("redirect_title").isNull() & F.col("text").isNotNull()


def articles(current: DataFrame) -> DataFrame:
    """Current revisions that are articles (ns 0, no redirect, text), with cleaned content."""
    return current.filter(is_article()).select("page_id", "title", clear_content(F.col("text")).alias("content"))
