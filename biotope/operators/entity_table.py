"""Checks, reports and merges of the stored entity table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biotope.functions.text import or_empty, strip_ws
from biotope.operators.extraction import ENTITY_COLUMNS, extract_entities, with_candidate_texts
from biotope.sources.revisions import articles, current_revisions
from biotope.sources.tables import checkpointed

TOUCHED_BROADCAST_ROWS = 4_000_000
ACTIVITY_VALUES = (["diurnal"], ["nocturnal"], ["nocturnal", "diurnal"])


def _has_repeat(c: Column) -> Column:
    return F.coalesce(F.size(F.array_distinct(c)) < F.size(c), F.lit(False))


def problems(df: DataFrame) -> Column:
    """Codes of the entity record rules a row breaks, in a fixed order."""
    locs, habs, act, title = F.col("locations"), F.col("habitats"), F.col("activity_time"), F.col("title")
    good_act = F.coalesce(act.isin(*[F.array(*[F.lit(v) for v in vs]) for vs in ACTIVITY_VALUES]), F.lit(False))
    checks = [
        ("null_list", locs.isNull() | habs.isNull() | act.isNull()),
        ("no_location_or_habitat", (F.size(or_empty(locs)) == 0) & (F.size(or_empty(habs)) == 0)),
        ("bad_activity_time", ~good_act),
        ("duplicate_value", _has_repeat(locs) | _has_repeat(habs) | _has_repeat(act)),
        ("untrimmed_title", F.coalesce(title != strip_ws(F.lower(title)), F.lit(True))),
    ]
    return F.filter(F.array(*[F.when(cond, F.lit(code)) for code, cond in checks]), lambda x: x.isNotNull())


def validate(entities: DataFrame) -> DataFrame:
    """Entity rows with their rule problems and a valid flag."""
    p = entities.select("*", problems(entities).alias("problems"))
    return p.select("*", (F.size("problems") == 0).alias("valid"))


def summary(entities: DataFrame) -> DataFrame:
    """One row: sizes and make-up; distinct values come from scalar subqueries over the
    exploded lists, so nothing is collected to the driver."""
    act = F.col("activity_time")
    has_n, has_d = F.array_contains(act, "nocturnal"), F.array_contains(act, "diurnal")
    only = lambda v: F.coalesce(F.size(F.array_distinct(act)) == 1, F.lit(False)) & F.array_contains(act, v)
    base = entities.agg(
        F.count(F.lit(1)).alias("entities"),
        F.count_if(F.size(or_empty(F.col("locations"))) > 0).alias("with_locations"),
        F.count_if(F.size(or_empty(F.col("habitats"))) > 0).alias("with_habitats"),
        F.count_if(only("nocturnal")).alias("nocturnal_only"),
        F.count_if(only("diurnal")).alias("diurnal_only"),
        F.count_if(F.coalesce(has_n & has_d, F.lit(False))).alias("both"),
    )
    dl = entities.select(F.explode("locations").alias("v")).agg(F.count_distinct("v")).scalar()
    dh = entities.select(F.explode("habitats").alias("v")).agg(F.count_distinct("v")).scalar()
    return base.select("*", dl.alias("distinct_locations"), dh.alias("distinct_habitats"))


def value_frequency(entities: DataFrame) -> DataFrame:
    """(kind, value, entities): how many entities list each location and habitat value."""
    kinds = F.array_union(
        F.transform(F.array_distinct(or_empty(F.col("locations"))), lambda v: F.struct(F.lit("location").alias("kind"), v.alias("value"))),
        F.transform(F.array_distinct(or_empty(F.col("habitats"))), lambda v: F.struct(F.lit("habitat").alias("kind"), v.alias("value"))),
    )
    kv = entities.select(F.explode(kinds).alias("kv")).select("kv.kind", "kv.value")
    return kv.groupBy("kind", "value").agg(F.count(F.lit(1)).alias("entities"))


def location_habitat_pairs(entities: DataFrame) -> DataFrame:
    """(location, habitat, entities): per entity, each distinct location with each distinct
    habitat of its own lists, then a grouped count."""
    per = entities.select(F.explode(F.flatten(F.transform(
        F.array_distinct(or_empty(F.col("locations"))),
        lambda l: F.transform(F.array_distinct(or_empty(F.col("habitats"))),
                              lambda h: F.struct(l.alias("location"), h.alias("habitat")))))).alias("p"))
    return per.groupBy("p.location", "p.habitat").agg(F.count(F.lit(1)).alias("entities"))


def as_set(c: Column) -> Column:
    """A list as a sorted set of distinct values; null counts as empty."""
    return F.array_sort(F.array_distinct(or_empty(c)))


def changes(new: DataFrame, old: DataFrame) -> DataFrame:
    """added / removed / changed / unchanged per page, lists compared as sets."""
    n = new.select("page_id", *[F.col(c).alias("n_" + c) for c in ENTITY_COLUMNS[1:]], F.lit(True).alias("in_new"))
    o = old.select("page_id", *[F.col(c).alias("o_" + c) for c in ENTITY_COLUMNS[1:]], F.lit(True).alias("in_old"))
    j = n.join(o, "page_id", "full")
    diffs = [F.when(~F.col("n_title").eqNullSafe(F.col("o_title")), F.lit("title"))] + [
        F.when(as_set(F.col("n_" + c)) != as_set(F.col("o_" + c)), F.lit(c))
        for c in ("locations", "habitats", "activity_time")
    ]
    fields = F.filter(F.array(*diffs), lambda x: x.isNotNull())
    both = F.col("in_new").isNotNull() & F.col("in_old").isNotNull()
    fields = F.when(both, fields).otherwise(F.array().cast("array<string>"))
    change = (F.when(F.col("in_old").isNull(), "added").when(F.col("in_new").isNull(), "removed")
              .when(F.size(fields) > 0, "changed").otherwise("unchanged"))
    return j.select("page_id", change.alias("change"), fields.alias("changed_fields"))


def replay_log(entities: DataFrame, log: DataFrame) -> DataFrame:
    """Stored entities after the moves, deletions and restores of their pages that are later than ``extracted_at``.

    Entries count in the order of ``logged_at`` and ``log_id``, repeated ones once. Entities of pages that are
    away or outside namespace 0 after their last entry drop out; a moved page has its last new title in lower
    case. Only the last entry of each kind matters, so each task reduces its part of the log to one row a page.
    """
    at = F.struct("logged_at", "log_id")
    move = F.col("action") == "move"
    last = lambda value, counts: F.max(F.when(counts, F.struct(at.alias("at"), value.alias("value"))))
    states = {
        "away": (F.col("action") == "delete", F.col("action").isin("delete", "restore")),
        "title": (F.lower("new_title"), move & F.col("new_title").isNotNull()),
        "ns": (F.col("new_ns"), move & F.col("new_ns").isNotNull()),
    }
    final = log.groupBy("page_id").agg(*[last(*rule).alias("_" + name) for name, rule in states.items()])
    # if the last entry of a kind is not later than the extraction, none is
    away, title, ns = (F.when(F.col("_" + name)["at"]["logged_at"] > F.col("extracted_at"), F.col("_" + name)["value"]) for name in states)
    there = ~F.coalesce(away, F.lit(False)) & (F.coalesce(ns, F.lit(0)) == 0)
    # both sides grow with the wiki, and their compressed files say little about their size in memory
    replayed = entities.join(final.hint("merge"), "page_id", "left").where(there)
    return replayed.withColumn("title", F.coalesce(title, "title")).select(*entities.columns)


def upsert(stored: DataFrame, revisions: DataFrame, gazetteer: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge a fresh extraction into the stored entity list.

    Pages whose current revision is newer than the stored row (or that have no stored
    row) are re-extracted; their fresh row replaces the stored one with extracted_at =
    revision_ts, or they are deleted when they are no longer entities. Other stored rows
    stay as they are. The pages to touch are found from revision times alone; only
    their current revisions, with text, go on to extraction. Up to
    TOUCHED_BROADCAST_ROWS touched pages, their ids are broadcast and filter the
    revisions before the reduction; beyond that all revisions are reduced first.
    Returns (merged table, per-page action rows).
    """
    s = stored.select("page_id", "extracted_at")
    times = current_revisions(revisions, fields=["revision_ts"]).select("page_id", "revision_ts")
    touched = checkpointed(times.join(s, "page_id", "left").filter(
        F.col("extracted_at").isNull() | (F.col("revision_ts") > F.col("extracted_at"))))
    ids = touched.select("page_id")
    revisions = with_candidate_texts(revisions)
    if touched.count() <= TOUCHED_BROADCAST_ROWS:
        # a bounded id set: filter revisions where they lie, so the reduction below still
        # combines a hot page's revisions on every map task before its shuffle
        cur = current_revisions(revisions.join(F.broadcast(ids), "page_id", "left_semi"))
    else:
        cur = current_revisions(revisions).join(ids, "page_id", "left_semi")
    fresh = extract_entities(articles(cur), gazetteer).join(cur.select("page_id", "revision_ts"), "page_id")
    fresh = checkpointed(fresh.select(*ENTITY_COLUMNS, F.col("revision_ts").alias("extracted_at")))
    kept = stored.join(touched.select("page_id"), "page_id", "left_anti")
    merged = kept.select(*ENTITY_COLUMNS, "extracted_at").unionByName(fresh)
    t = touched.select("page_id", F.col("extracted_at").isNotNull().alias("had"))
    f = fresh.select("page_id", F.lit(True).alias("has"))
    act = t.join(f, "page_id", "left").select(
        "page_id",
        F.when(F.col("had") & F.col("has").isNotNull(), "updated").when(F.col("had"), "deleted")
        .when(F.col("has").isNotNull(), "inserted").alias("action"))
    actions = act.filter(F.col("action").isNotNull()).unionByName(
        kept.select("page_id", F.lit("kept").alias("action")))
    return merged, actions
