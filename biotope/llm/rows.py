"""How documents are named inside the jobs of this package.

A document row is identified by ``id`` (its doc_id; a missing doc_id counts as the largest) and
``tag`` (a hash of its text). Repeated rows share both and so share every result, and rows that
carry one doc_id with different texts are still told apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NO_ID = 2**63 - 1
KEY = ["id", "tag"]


def row_id() -> Column:
    """The doc_id as a long that is never null."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID))


def row_text() -> Column:
    """The text, empty where it is null."""
    return F.coalesce(F.col("text"), F.lit(""))


def keyed(docs: DataFrame) -> DataFrame:
    """``doc_id, id, tag, text`` of every document row; other columns are left behind."""
    return docs.select("doc_id", row_id().alias("id"), F.xxhash64(row_text()).alias("tag"), row_text().alias("text"))


def keyed_rows(docs: DataFrame) -> DataFrame:
    """``id, tag, text`` beside the whole input row as the struct ``row``, so that no column
    of the input can clash with those of a job."""
    return docs.select(row_id().alias("id"), F.xxhash64(row_text()).alias("tag"), row_text().alias("text"),
                       F.struct("*").alias("row"))


def with_text(rows: DataFrame, columns: list[str], text: Column) -> DataFrame:
    """The input's own ``columns`` out of ``row``, with ``text`` replaced and ``n_chars``, where
    there is one, counted anew. The new text is computed once, in a projection of its own."""
    changed = {"text": F.col("new"), "n_chars": F.char_length("new").cast("long")}
    return rows.select("row", text.alias("new")).select(*[changed.get(c, F.col("row").getField(c)).alias(c) for c in columns])
