"""The corpus pipeline: from raw documents to a mixed training corpus.

``STAGES`` lists the steps in order. Each takes the session, the documents its predecessor kept and the
data folder, and returns documents; ``run`` writes each result to the shared folder as Parquet and
gives it to the next stage, so a lost executor or a restart repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from biotope.llm.contamination import drop_contaminated
from biotope.llm.language_id import keep_known_languages
from biotope.llm.line_dedup import drop_repeated_lines
from biotope.llm.mixture import mix_sources
from biotope.llm.near_duplicates import drop_near_duplicates
from biotope.sources.tables import read_table, run_dir


def identify_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in some language; missing language labels are filled in."""
    return keep_known_languages(docs)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines that an earlier document holds."""
    return drop_repeated_lines(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are not contaminated with texts of the table ``benchmark``."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources reach their weights, in shuffled shards."""
    return mix_sources(docs)


STAGES = [
    ("language identification", identify_languages),
    ("line deduplication", remove_repeated_lines),
    ("near-duplicate removal", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_texts),
    ("source mixing", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mixed corpus from the table ``documents`` of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = run_dir(spark, f"corpus/{name.replace(' ', '_')}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
