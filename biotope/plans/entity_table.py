"""Jobs over the stored entity list: validation, reports, change lists, staleness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biotope.operators import entity_table as et
from biotope.operators.cards import entity_card
from biotope.operators.extraction import extract_entities, with_candidate_texts
from biotope.operators.skew import bucketed_join
from biotope.sources.report import report
from biotope.sources.revisions import articles, current_revisions
from biotope.sources.tables import read_table, run_dir
from biotope.sources.versioned import read_versioned, write_versioned


def _entities(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "species_list")


def validate_entity_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every stored entity row against the record rules; invalid rows go to a quarantine table."""
    folder = run_dir(spark, "validate_entities")
    checked = et.validate(_entities(spark, data_dir))
    checked.write.mode("errorifexists").parquet(folder + "/checked")
    stored = spark.read.parquet(folder + "/checked")
    stored.filter(~F.col("valid")).write.mode("errorifexists").parquet(folder + "/quarantine")
    c = stored.agg(F.count_if("valid").alias("v"), F.count_if(~F.col("valid")).alias("i")).first()
    report(spark, folder, "validate_entity_table", {"valid": c["v"], "invalid": c["i"]})
    return stored.select("page_id", "valid", "problems")


def entity_table_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row describing the size and make-up of the stored entity list."""
    return et.summary(_entities(spark, data_dir))


def entity_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The display card of every stored entity."""
    e = _entities(spark, data_dir)
    return e.select("page_id", entity_card(F.col("title"), F.col("locations"), F.col("habitats"),
                                           F.col("activity_time")).alias("card"))


def location_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many stored entities list each location and each habitat value."""
    return et.value_frequency(_entities(spark, data_dir))


def location_habitat_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many stored entities list each (location, habitat) pair."""
    return et.location_habitat_pairs(_entities(spark, data_dir))


def entity_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each page of a fresh extraction or the stored list, classed as added, removed, changed or unchanged."""
    gaz = read_table(spark, data_dir, "gazetteer")
    new = extract_entities(articles(current_revisions(with_candidate_texts(read_table(spark, data_dir, "wiki_pages")))), gaz)
    return et.changes(new, _entities(spark, data_dir))


def stale_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows whose page has a newer current revision; edits counts the distinct
    revisions after extracted_at. Revisions are first reduced to distinct
    (page_id, revision_id, revision_ts) (copies are equal rows) before they meet the
    stored rows."""
    wp = read_table(spark, data_dir, "wiki_pages")
    s = _entities(spark, data_dir).select("page_id", "extracted_at")
    cur = current_revisions(wp, fields=["revision_ts"]).select("page_id", "revision_ts")
    stale = s.join(cur, "page_id").filter(F.col("revision_ts") > F.col("extracted_at"))
    revs = wp.select("page_id", "revision_id", F.col("revision_ts").alias("ts")).distinct()
    # a page may hold a large share of all revisions: its revisions are cut into buckets
    edits = bucketed_join(stale.select("page_id", "extracted_at"), revs, ["page_id"], "revision_id").filter(
        F.col("ts") > F.col("extracted_at"))
    counts = edits.groupBy("page_id").agg(F.count(F.lit(1)).alias("edits"))
    return stale.join(counts, "page_id", "left").select(
        "page_id", "extracted_at", "revision_ts", F.coalesce("edits", F.lit(0)).cast("bigint").alias("edits"))


def extraction_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locations and habitats that a new extraction gains or loses against the stored entity list,
    to review changed rules before their result replaces the list, which stays as it is.

    ``edited`` tells page edits from rule changes: whether the page has a revision newer than
    its stored row; null for pages that the list lacks. Order and repeats inside a list do not count.
    """
    revisions, stored = read_table(spark, data_dir, "wiki_pages"), _entities(spark, data_dir)
    fresh = extract_entities(articles(current_revisions(with_candidate_texts(revisions))), read_table(spark, data_dir, "gazetteer"))

    def values(entities: DataFrame, run: str) -> DataFrame:
        lists = F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(column).alias("list"))
                          for kind, column in (("location", "locations"), ("habitat", "habitats"))])
        return (entities.select("page_id", F.inline(lists)).select("page_id", "kind", F.explode("list").alias("value"), F.lit(run).alias("run"))
                .where(F.col("value").isNotNull()))

    runs = values(stored, "lost").union(values(fresh, "gained")).groupBy("page_id", "kind", "value").agg(
        F.min("run").alias("change"), F.max("run").alias("other")).where(F.col("change") == F.col("other")).drop("other")
    latest = current_revisions(revisions, fields=["revision_ts"])
    edited = (stored.groupBy("page_id").agg(F.max("extracted_at").alias("extracted_at")).join(latest, "page_id", "left")
              .select("page_id", F.coalesce(F.col("revision_ts") > F.col("extracted_at"), F.lit(False)).alias("edited")))
    return runs.join(edited, "page_id", "left").select("page_id", "kind", "value", "change", "edited")


def hot_page_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revisions and distinct contributors per page and UTC month, and the page's share of all
    revisions of the month, to spot edit wars and pages that dominate the revision stream.

    Repeated deliveries count once. A contributor is known by name, else by address, else by id.
    """
    utc = F.to_utc_timestamp("revision_ts", spark.conf.get("spark.sql.session.timeZone"))
    who = F.coalesce(F.concat(F.lit("name "), F.col("contributor_name")), F.concat(F.lit("ip "), F.col("contributor_ip")),
                     F.concat(F.lit("id "), F.col("contributor_id").cast("string")))
    counts = (read_table(spark, data_dir, "wiki_pages").where(F.col("revision_ts").isNotNull())
              .select("page_id", F.trunc(utc, "month").alias("month"), "revision_id", who.alias("who"))
              .groupBy("page_id", "month").agg(F.count_distinct("revision_id").alias("revisions"), F.count_distinct("who").alias("contributors")))
    months = counts.groupBy("month").agg(F.sum("revisions").alias("total"))
    # One row per calendar month, however many pages there are.
    return counts.join(F.broadcast(months), "month").select(
        "page_id", "month", "revisions", "contributors", (F.col("revisions") / F.col("total")).alias("share"))


def orphan_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored entities whose page is no longer an article, with the reason."""
    wp = read_table(spark, data_dir, "wiki_pages").withColumn("no_text", F.col("text").isNull())
    cur = current_revisions(wp, fields=["ns", "redirect_title", "no_text"]).select(
        "page_id", "ns", "redirect_title", "no_text", F.lit(True).alias("seen"))
    j = _entities(spark, data_dir).select("page_id", "title").join(cur, "page_id", "left")
    reason = (F.when(F.col("seen").isNull(), "missing").when(F.col("ns") != 0, "not_article")
              .when(F.col("redirect_title").isNotNull(), "redirect").when(F.col("no_text"), "no_text"))
    return j.select("page_id", "title", reason.alias("reason")).filter(F.col("reason").isNotNull())


def upsert_entity_table(spark: SparkSession, target: str, revisions: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Merge fresh extraction into the versioned entity table at ``target`` in place:
    the new version is written beside the old one and the pointer switches atomically.
    Counts of inserted, updated, deleted and kept rows are reported."""
    stored = read_versioned(spark, target)
    merged, actions = et.upsert(stored, revisions, gazetteer)
    path = write_versioned(merged, target)
    result = spark.read.parquet(path)
    counts = {r["action"]: r["n"] for r in actions.groupBy("action").agg(F.count(F.lit(1)).alias("n")).collect()}
    report(spark, target, "upsert_entity_table", {k: counts.get(k, 0) for k in ("inserted", "updated", "deleted", "kept")})
    return result


# Reference SQL -------------------------------------------------------------------
# DuckDB forms of the jobs over the stored entity list, used by the tests as a second
# engine's answer.

def _cap_sql(x: str) -> str:
    return f"(upper(substring({x}, 1, 1)) || substring({x}, 2))"


def _no_repeat_sql(x: str) -> str:
    return f"coalesce(len(list_distinct({x})) = len({x}), true)"


ENTITY_PROBLEMS_SQL = f"""
select page_id, len(problems) = 0 as valid, problems from (
  select page_id, list_filter([
      case when locations is null or habitats is null or activity_time is null then 'null_list' end,
      case when len(coalesce(locations, [])) = 0 and len(coalesce(habitats, [])) = 0
           then 'no_location_or_habitat' end,
      case when not coalesce(activity_time = ['diurnal'] or activity_time = ['nocturnal']
                             or activity_time = ['nocturnal', 'diurnal'], false) then 'bad_activity_time' end,
      case when not ({_no_repeat_sql('locations')} and {_no_repeat_sql('habitats')}
                     and {_no_repeat_sql('activity_time')}) then 'duplicate_value' end,
      case when coalesce(title <> regexp_replace(lower(title), '^\\s+|\\s+$', '', 'g'), true)
           then 'untrimmed_title' end
    ], lambda x: x is not null) as problems
  from species_list)
"""

ENTITY_SUMMARY_SQL = """
select count(*) as entities,
       count(*) filter (where len(coalesce(locations, [])) > 0) as with_locations,
       count(*) filter (where len(coalesce(habitats, [])) > 0) as with_habitats,
       count(*) filter (where len(list_distinct(activity_time)) = 1 and list_contains(activity_time, 'nocturnal'))
         as nocturnal_only,
       count(*) filter (where len(list_distinct(activity_time)) = 1 and list_contains(activity_time, 'diurnal'))
         as diurnal_only,
       count(*) filter (where list_contains(activity_time, 'nocturnal') and list_contains(activity_time, 'diurnal'))
         as "both",
       (select count(distinct v) from (select unnest(locations) as v from species_list)) as distinct_locations,
       (select count(distinct v) from (select unnest(habitats) as v from species_list)) as distinct_habitats
from species_list
"""


def entity_card_sql(prefix: str = "") -> str:
    """DuckDB text of an entity card over columns title, locations, habitats, activity_time."""
    p = prefix

    def listed(label: str, values: str) -> str:
        return (f"'{label}' || case when len({values}) > 0 then ' ' || array_to_string({values}, ', ') else '' end")

    locs = f"list_transform(coalesce({p}locations, []), lambda l: {_cap_sql('l')})"
    return (f"concat_ws(chr(10), {_cap_sql(p + 'title')}, {listed('Locations:', locs)}, "
            f"{listed('Habitats:', f'coalesce({p}habitats, [])')}, "
            f"{listed('Activity time:', f'coalesce({p}activity_time, [])')})")


ENTITY_CARDS_SQL = f"select page_id, {entity_card_sql()} as card from species_list"


def _current_sql() -> str:
    from biotope.plans.articles import CURRENT_REVISIONS_SQL
    return CURRENT_REVISIONS_SQL


STALE_ENTITIES_SQL = f"""
select s.page_id, s.extracted_at, c.revision_ts,
       (select count(distinct w.revision_id) from wiki_pages w
         where w.page_id = s.page_id and w.revision_ts > s.extracted_at) as edits
from species_list s join ({_current_sql()}) c on s.page_id = c.page_id
where c.revision_ts > s.extracted_at
"""

ORPHAN_ENTITIES_SQL = f"""
select s.page_id, s.title,
       case when c.page_id is null then 'missing' when c.ns <> 0 then 'not_article'
            when c.redirect_title is not null then 'redirect' when c.text is null then 'no_text' end as reason
from species_list s left join ({_current_sql()}) c on s.page_id = c.page_id
where c.page_id is null or c.ns <> 0 or c.redirect_title is not null or c.text is null
"""

VALUE_FREQUENCY_SQL = """
select 'location' as kind, v as value, count(*) as entities
from (select page_id, unnest(list_distinct(locations)) as v from species_list) group by v
union all
select 'habitat' as kind, v as value, count(*) as entities
from (select page_id, unnest(list_distinct(habitats)) as v from species_list) group by v
"""

LOCATION_HABITAT_COUNTS_SQL = """
select l as location, h as habitat, count(*) as entities from (
  select page_id, l, unnest(list_distinct(habitats)) as h
  from (select page_id, habitats, unnest(list_distinct(locations)) as l from species_list))
group by l, h
"""


def _changes_sql() -> str:
    from biotope.plans.articles import ENTITY_ROWS_SQL

    def as_set(x: str) -> str:
        return f"list_sort(list_distinct(coalesce({x}, []::varchar[])))"

    fields = ", ".join(
        [f"case when n.title is distinct from o.title then 'title' end"]
        + [f"case when {as_set('n.' + c)} <> {as_set('o.' + c)} then '{c}' end"
           for c in ("locations", "habitats", "activity_time")])
    return f"""
    with n as ({ENTITY_ROWS_SQL}),
    j as (select coalesce(n.page_id, o.page_id) as page_id, n.page_id is not null as in_new,
                 o.page_id is not null as in_old,
                 list_filter([{fields}], lambda x: x is not null) as f
          from n full join species_list o on n.page_id = o.page_id)
    select page_id,
           case when not in_old then 'added' when not in_new then 'removed' when len(f) > 0 then 'changed'
                else 'unchanged' end as change,
           case when in_new and in_old then f else []::varchar[] end as changed_fields
    from j
    """


ENTITY_CHANGES_SQL = _changes_sql()
