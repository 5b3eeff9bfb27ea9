"""Jobs over the pages of the dump and their revisions: redirects, the history of records, undone edits, place names
and conservation status."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biotope.functions.boxes import conservation_status
from biotope.functions.extract import first_location_name, location_sentences, place_names
from biotope.functions.text import ascii_lower, subject_word
from biotope.operators import edits
from biotope.operators.extraction import accepted, extract, useful, with_candidate_texts
from biotope.operators.history import record_periods, revision_records
from biotope.operators.names import contained_names
from biotope.operators.redirects import follow_redirects
from biotope.sources.revisions import articles, current_revisions
from biotope.sources.report import report
from biotope.sources.tables import checkpointed, lasting_dir, read_table
from biotope.sources.versioned import write_versioned


def redirect_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The page that each redirect finally leads to, through chains of any length, and whether the entity list has it,
    so that entities can be found by their other names."""
    pages = current_revisions(read_table(spark, data_dir, "wiki_pages"), fields=["title", "redirect_title"])
    stored = read_table(spark, data_dir, "species_list").select(F.col("page_id").alias("target_id"), F.lit(True).alias("stored")).distinct()
    found = follow_redirects(pages).join(stored, "target_id", "left")
    return found.select("page_id", "title", "status", "target_id", "target_title", "hops", F.coalesce("stored", F.lit(False)).alias("stored"))


def entity_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The periods in which each entity record held, from every revision of every page, stored as a table that can be
    read as of any date."""
    records = revision_records(read_table(spark, data_dir, "wiki_pages"), read_table(spark, data_dir, "gazetteer"))
    table = lasting_dir(spark, data_dir, "entity_history")
    stored = spark.read.parquet(write_versioned(record_periods(records), table))
    report(spark, table, "entity_history", {"periods": stored.count()})
    return stored


def undone_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revisions that a later one undid by restoring an older text, so that vandalism isn't taken for a change of facts."""
    return edits.undone_edits(read_table(spark, data_dir, "wiki_pages"))


def _accepted_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return accepted(articles(current_revisions(with_candidate_texts(read_table(spark, data_dir, "wiki_pages")))))


def place_name_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every place name in the location sentences of accepted articles with the rule that maps it, and how many of the
    articles that mention it get no location at all: what the gazetteer lacks."""
    gazetteer = read_table(spark, data_dir, "gazetteer")
    sentences = location_sentences(F.col("content"), subject_word(F.col("title")))
    found = _accepted_articles(spark, data_dir).withColumn("places", place_names(F.transform(sentences, lambda s: s["trimmed"])))
    located = extract(found, gazetteer, keep=("places",)).select(F.explode("places").alias("place"), (F.size("locations") == 0).alias("unlocated"))
    places = checkpointed(located.groupBy("place").agg(F.count("*").alias("articles"), F.count_if("unlocated").alias("unlocated")))
    countries = gazetteer.select(ascii_lower(F.col("country")).alias("key"))
    listed = contained_names(places.select(F.col("place").alias("page_id"), ascii_lower(F.col("place")).alias("low")), countries)
    listed = listed.select(F.col("page_id").alias("place"), F.lit(True).alias("listed")).distinct()
    mapped = (F.when(first_location_name(F.col("place")).isNotNull(), "vocabulary").when(F.col("listed"), "gazetteer").otherwise("none"))
    return places.join(listed, "place", "left").select("place", "articles", mapped.alias("mapped_by"), "unlocated")


def threatened_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Animals of each location by the conservation status in their species box, with the share of the location's animals."""
    animals = _accepted_articles(spark, data_dir).withColumn("status", conservation_status(F.col("content")))
    entities = useful(extract(animals, read_table(spark, data_dir, "gazetteer"), keep=("status",)))
    counts = entities.select("status", F.explode(F.array_distinct("locations")).alias("location")).groupBy("location", "status").agg(F.count("*").alias("animals"))
    counts = checkpointed(counts)
    total = counts.groupBy("location").agg(F.sum("animals").alias("total"))
    return counts.join(total, "location").select("location", "status", "animals", (F.col("animals") / F.col("total")).alias("share"))
