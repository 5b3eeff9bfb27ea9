"""Inverted title index: (token, doc_id, tf), one row per token and entity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biotope.functions.text import title_tokens


def build_title_index(entities: DataFrame, id_col: str = "page_id", title_col: str = "title") -> DataFrame:
    """Tokens of the lower-cased titles; tf counts repeats ("pavo pavo" gives 2).
    A grouped count with map-side partial aggregation."""
    toks = entities.select(F.col(id_col).alias("doc_id"), F.explode(title_tokens(F.col(title_col))).alias("token"))
    return toks.groupBy("token", "doc_id").agg(F.count(F.lit(1)).cast("int").alias("tf")).select("token", "doc_id", "tf")


def laid_out_by_token(index: DataFrame, files: int | None = None) -> DataFrame:
    """The index range-partitioned and sorted by token: stored so, Parquet min/max
    statistics let a lookup by token skip files and row groups."""
    n = files or max(1, index.sparkSession.sparkContext.defaultParallelism)
    return index.repartitionByRange(n, "token").sortWithinPartitions("token", "doc_id")


def doc_frequency(index: DataFrame) -> DataFrame:
    """(token, docs, occurrences) over an index."""
    return index.groupBy("token").agg(F.count(F.lit(1)).alias("docs"), F.sum("tf").cast("bigint").alias("occurrences"))


def posting_lists(index: DataFrame) -> DataFrame:
    """Ascending doc ids per token, each repeated tf times."""
    rep = index.select("token", F.explode(F.array_repeat(F.col("doc_id"), F.col("tf"))).alias("doc_id"))
    return rep.groupBy("token").agg(F.sort_array(F.collect_list("doc_id")).alias("postings"))
