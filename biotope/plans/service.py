"""The whole service in one run: refresh what is stored, then answer every request from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biotope.operators import meet as mt
from biotope.operators.entity_table import replay_log
from biotope.operators.index import build_title_index, laid_out_by_token
from biotope.operators.search import request_status, request_tokens, search
from biotope.plans.process import refresh_service
from biotope.plans.search import PAGE_SIZE
from biotope.sources.tables import lasting_dir, read_table, stored
from biotope.sources.versioned import write_versioned_set

ANSWER_COLUMNS = ["kind", "request_id", "status", "total", "hits"]


def answer_searches(index: DataFrame, requests: DataFrame) -> DataFrame:
    """Status, number of matches and first result page of each search request (query_id, query).
    Each distinct query text is searched once."""
    texts = request_tokens(requests.select(F.coalesce("query", F.lit("")).alias("query_id")).distinct(), "query_id")
    hits = search(index, texts, ranks=F.sequence(F.lit(1), F.lit(PAGE_SIZE)))
    page = hits.groupBy("query_id").agg(F.sort_array(F.collect_list("doc_id")).alias("hits"))
    answers = request_status(index, texts, hits).join(page, "query_id", "left").withColumnRenamed("query_id", "text")
    return requests.join(answers, F.coalesce("query", F.lit("")) == F.col("text")).select(
        F.lit("search").alias("kind"), F.col("query_id").alias("request_id"), "status", "total",
        F.coalesce("hits", F.array().cast("array<bigint>")).alias("hits"))


def answer_pairs(entities: DataFrame, requests: DataFrame) -> DataFrame:
    """The verdict of each pair request (request_id, a_id, b_id); ``unanswerable`` if an id names no entity."""
    verdicts = mt.meet(requests.select("a_id", "b_id").distinct(), entities, "a_id", "b_id").select(
        F.col("a").alias("a_id"), F.col("b").alias("b_id"), "verdict")
    return requests.join(verdicts, ["a_id", "b_id"], "left").select(
        F.lit("meet").alias("kind"), "request_id", F.coalesce("verdict", F.lit("unanswerable")).alias("status"),
        F.lit(None).cast("bigint").alias("total"), F.lit(None).cast("array<bigint>").alias("hits"))


def refresh_and_serve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the entities anew, replace the stored entity table and title index together, and
    answer every search and pair request from them: one row per request."""
    entities, index = refresh_service(spark, data_dir)
    searches = answer_searches(index, read_table(spark, data_dir, "title_searches"))
    pairs = answer_pairs(entities, read_table(spark, data_dir, "meet_requests"))
    return searches.select(*ANSWER_COLUMNS).union(pairs.select(*ANSWER_COLUMNS))


def apply_page_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The entity list after page moves, deletions and restores, stored together with a title index over it, so that a
    search finds animals by their present titles and no deleted ones."""
    present = replay_log(read_table(spark, data_dir, "species_list"), read_table(spark, data_dir, "page_log"))
    table = stored(present, "present_entities")
    root = lasting_dir(spark, data_dir, "present_entities")
    paths = write_versioned_set({"entities": table, "index": laid_out_by_token(build_title_index(table))}, root)
    return spark.read.parquet(paths["entities"])
