"""A table in buckets of page ids, changed bucket by bucket.

A manifest names the folder of each bucket's rows and the last batch that was applied. A batch writes the
buckets that it touches to a new folder and then replaces the manifest in one step, so readers see the table
before or after a batch, and a batch that comes again finds its number and changes nothing.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from biotope.sources.tables import hadoop_fs, read_text_file, write_text_file

MANIFEST = "_MANIFEST.json"
BUCKETS = 64


def _manifest(spark: SparkSession, table: str) -> dict:
    text = read_text_file(spark, f"{table.rstrip('/')}/{MANIFEST}")
    return json.loads(text) if text else {"batch": -1, "count": BUCKETS, "buckets": {}}


def _bucket(count: int) -> Column:
    return F.pmod(F.xxhash64(F.col("page_id")), F.lit(count)).cast("int")


def _read(spark: SparkSession, table: str, schema: T.StructType, folders: list[str]) -> DataFrame:
    paths = [f"{table.rstrip('/')}/{folder}" for folder in folders]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def read_bucketed(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """All rows of the table; none before its first batch."""
    return _read(spark, table, schema, sorted(_manifest(spark, table)["buckets"].values()))


def replace_pages(table: str, pages: DataFrame, rows: DataFrame, batch: int) -> list[int]:
    """Put ``rows`` in the place of all rows of ``pages`` (column ``page_id``) and return the numbers of the buckets
    written. Batches come in the order of their numbers; one that was applied before changes nothing."""
    spark = pages.sparkSession
    manifest = _manifest(spark, table)
    if batch <= manifest["batch"]:
        return []
    bucket = _bucket(manifest["count"])
    touched = sorted(r.b for r in pages.select(bucket.alias("b")).distinct().collect())
    known = manifest["buckets"]
    old = _read(spark, table, rows.schema, [known[str(b)] for b in touched if str(b) in known])
    merged = old.join(pages.select("page_id").distinct(), "page_id", "left_anti").select(*rows.columns).unionByName(rows)
    folder = f"batch-{batch}-{uuid.uuid4().hex}"
    merged.withColumn("bucket", bucket).repartition("bucket").write.partitionBy("bucket").parquet(f"{table.rstrip('/')}/{folder}")
    for b in touched:
        written = f"{folder}/bucket={b}"
        fs, path = hadoop_fs(spark, f"{table.rstrip('/')}/{written}")
        known.pop(str(b), None)
        if fs.exists(path):  # a bucket without rows has no folder
            known[str(b)] = written
    write_text_file(spark, f"{table.rstrip('/')}/{MANIFEST}", json.dumps({**manifest, "batch": batch}))
    return touched
