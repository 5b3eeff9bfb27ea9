"""Positions within groups equal a window row number, also when one group holds
most rows and is spread over several partitions."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from biotope.operators.ranking import rank_within
from helpers import rows


def test_rank_within_equals_row_number(spark):
    data = [("hot" if i % 5 else f"g{i % 11}", (i * 7919) % 10007, i) for i in range(3000)]
    df = spark.createDataFrame(data, "g string, o long, payload long")
    got = rank_within(df, "g", ["o", "payload"], name="pos", total="n")
    w = Window.partitionBy("g").orderBy("o", "payload")
    want = df.select("*", F.row_number().over(w).cast("int").alias("pos"),
                     F.count(F.lit(1)).over(Window.partitionBy("g")).cast("bigint").alias("n"))
    assert rows(got.select(*want.columns)) == rows(want)


def test_one_group_numbered_across_partitions(spark):
    df = spark.createDataFrame([("hot", (i * 7919) % 2003) for i in range(2000)], "g string, o long")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    spread = df.repartitionByRange(parts, "g", "o").select(F.spark_partition_id()).distinct().count()
    assert spread > 1
    got = sorted((r["o"], r["rank"]) for r in rank_within(df, "g", ["o"]).collect())
    assert [r for _, r in got] == list(range(1, 2001))
