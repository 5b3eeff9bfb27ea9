"""A Parquet table replaced atomically: each write goes to a new version folder and
a small pointer file names the current one. Readers follow the pointer, so they see
the old or the new version, never a half-written one."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from biotope.sources.tables import read_text_file, write_text_file

POINTER = "_CURRENT"


def current_version(spark: SparkSession, table: str) -> str | None:
    """Folder of a table's current version, or None before the first write."""
    name = read_text_file(spark, f"{table.rstrip('/')}/{POINTER}")
    return f"{table.rstrip('/')}/{name.strip()}" if name else None


def read_versioned(spark: SparkSession, table: str) -> DataFrame:
    """The current version of a versioned table."""
    path = current_version(spark, table)
    if path is None:
        raise FileNotFoundError(f"no version of table {table}")
    return spark.read.parquet(path)


def write_versioned(df: DataFrame, table: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as the next version of ``table`` and switch the pointer to it."""
    spark = df.sparkSession
    name = f"v-{uuid.uuid4().hex}"
    path = f"{table.rstrip('/')}/{name}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    write_text_file(spark, f"{table.rstrip('/')}/{POINTER}", name)
    return path


def write_versioned_set(frames: dict[str, DataFrame], root: str) -> dict[str, str]:
    """Write several tables as one version under ``root``; they switch together."""
    spark = next(iter(frames.values())).sparkSession
    name = f"v-{uuid.uuid4().hex}"
    paths = {}
    for key, df in frames.items():
        paths[key] = f"{root.rstrip('/')}/{name}/{key}"
        df.write.mode("errorifexists").parquet(paths[key])
    write_text_file(spark, f"{root.rstrip('/')}/{POINTER}", name)
    return paths


def read_versioned_set(spark: SparkSession, root: str, key: str) -> DataFrame:
    """One table of the current version of a table set."""
    path = current_version(spark, root)
    if path is None:
        raise FileNotFoundError(f"no version of table set {root}")
    return spark.read.parquet(f"{path}/{key}")
