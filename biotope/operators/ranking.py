"""Positions of rows within groups, computed across many tasks.

A window ``row_number() over (partition by g order by o)`` puts each group into one
task, so one group holding a large share of all rows (a one-word search matching
most titles, a very long session) is numbered by a single task. Here rows are
range-partitioned by (group, order) instead, so a large group spans several
partitions; rows are numbered inside each partition, and each partition's block of
a group is offset by the sizes of that group's blocks in earlier partitions. Only
one small row per (partition, group) block takes part in the offset window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from biotope.sources.tables import checkpointed


def rank_within(df: DataFrame, group: str, order: list[str], name: str = "rank",
                total: str | None = None) -> DataFrame:
    """Add ``name`` = 1-based position of each row within its ``group`` by ``order``
    (unique within the group) and, when ``total`` is given, the group's row count.

    The numbered rows are checkpointed, so the positions stay fixed however often
    the result is read, also after a lost executor.
    """
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(parts, group, *order).sortWithinPartitions(group, *order)
    numbered = checkpointed(ranged.select("*", F.spark_partition_id().alias("_part"),
                                          F.monotonically_increasing_id().alias("_row")))
    blocks = numbered.groupBy("_part", group).agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    before = F.sum("_n").over(Window.partitionBy(group).orderBy("_part")) - F.col("_n")
    cols = ["_part", group, "_first", before.alias("_before")]
    if total:
        cols.append(F.sum("_n").over(Window.partitionBy(group)).alias(total))
    out = numbered.join(blocks.select(*cols), ["_part", group])
    position = (F.col("_before") + F.col("_row") - F.col("_first") + 1).cast("int").alias(name)
    extra = [F.col(total).cast("bigint").alias(total)] if total else []
    return out.select(*df.columns, position, *extra)
