"""The processing job as DataFrame operators: classification and entity extraction.

A page is classified and read inside one row, without a shuffle. Only the short phrases that
may name a place leave it, to be joined with the gazetteer, which may have any size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biotope.functions import classify as cl
from biotope.functions import extract as ex
from biotope.functions.text import ascii_lower, subject_word
from biotope.operators.names import contained_names
from biotope.sources.revisions import is_article
from biotope.sources.tables import checkpointed

ENTITY_COLUMNS = ["page_id", "title", "locations", "habitats", "activity_time"]


def with_candidate_texts(revisions: DataFrame) -> DataFrame:
    """``revisions`` without the texts that can't be an animal article's. Applied before pages are reduced to
    their current revision, it keeps all other text out of that shuffle; no row is dropped, as any may be the
    current one of its page."""
    return revisions.withColumn("text", F.when(is_article() & cl.passes_gate_cleaned(F.col("text")), F.col("text")))


def classify_pages(articles: DataFrame) -> DataFrame:
    """page_id, gate, extinct_lines, lead_extinct, n_words, is_entity, reason."""
    c = cl.classification(F.col("content"))
    return articles.select("page_id", *[v.alias(k) for k, v in c.items()])


def accepted(articles: DataFrame) -> DataFrame:
    """Articles that pass the entity predicate, the cheap gate in its own filter first."""
    content = F.col("content")
    return articles.filter(cl.gate(content)).filter(cl.is_entity(content))


def page_facts(entities: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """What accepted articles (page_id, title, content) say by themselves: page_id, ``keep``, title,
    locations (null if the lead names none), phrases, habitats and activity_time.

    The whole-content fallbacks (``phrases`` for locations, counted habitats) run only for
    pages whose lead gives nothing.
    """
    content, subject = F.col("content"), F.col("subject")
    step = entities.select(
        "page_id",
        *keep,
        F.lower("title").alias("title"),
        "content",
        subject_word(F.col("title")).alias("subject"),
        ex.lead_locations(ex.lead_for_locations(content)).alias("lead_locs"),
        ex.lead_habitats(ex.lead_for_habitats(content), ex.habitat_section(content)).alias("lead_habs"),
    )
    return step.select(
        "page_id",
        *keep,
        "title",
        F.when(F.size("lead_locs") > 0, F.col("lead_locs")).alias("locations"),
        F.when(F.size("lead_locs") > 0, None).otherwise(ex.place_phrases(content, subject)).alias("phrases"),
        F.when(F.size("lead_habs") > 0, F.col("lead_habs"))
        .otherwise(ex.fallback_habitats(content)).alias("habitats"),
        ex.activity_time(content, subject).alias("activity_time"),
    )


def with_places(facts: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """``facts`` with missing ``locations`` filled from ``phrases``, which are dropped. A phrase without a
    location name gives the regions of all places of ``gazetteer`` (country, region) inside it.

    The facts are stored once, so that articles are not read again for the join. Facts that have locations take no
    part in it.
    """
    rows = checkpointed(facts.withColumn("row", F.monotonically_increasing_id()))
    located, others = rows.where("locations is not null"), rows.where("locations is null")
    phrase = others.select("row", F.explode("phrases").alias("p")).where("p.name is null")
    texts = phrase.select(F.struct("row", "p.pos").alias("page_id"), ascii_lower(F.col("p.text")).alias("low"))
    names = gazetteer.select(ascii_lower(F.col("country")).alias("key"), "region").distinct()
    per_phrase = contained_names(texts, names).groupBy("page_id").agg(F.collect_set(F.struct("region")).alias("found"))
    regions = F.array_sort(F.transform("found", lambda r: r["region"]))
    per_row = (per_phrase.select("page_id.row", F.struct("page_id.pos", regions.alias("regions")).alias("r"))
               .groupBy("row").agg(F.collect_list("r").alias("regions")))
    locations = ex.content_locations(F.col("phrases"), F.col("regions"))
    filled = others.join(per_row, "row", "left").withColumn("locations", locations).drop("regions")
    return located.unionByName(filled).drop("row", "phrases")


def extract(entities: DataFrame, gazetteer: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Accepted articles (page_id, title, content) to entity rows, before the list test."""
    return with_places(page_facts(entities, keep), gazetteer)


def useful(entities: DataFrame) -> DataFrame:
    """Keep entities with at least one location or habitat."""
    return entities.filter((F.size("locations") > 0) | (F.size("habitats") > 0))


def extract_entities(articles: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Articles (page_id, title, content) to the entity table."""
    return useful(extract(accepted(articles), gazetteer)).select(*ENTITY_COLUMNS)
