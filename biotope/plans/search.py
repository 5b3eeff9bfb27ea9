"""Search service jobs: the stored title index and batch title search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biotope.functions.text import query_tokens
from biotope.operators.cards import entity_card
from biotope.operators.extraction import accepted, with_candidate_texts
from biotope.operators.fulltext import best_documents, count_words
from biotope.operators.index import build_title_index, doc_frequency, laid_out_by_token, posting_lists
from biotope.operators.search import picks, request_status, request_tokens, search
from biotope.operators.spelling import closest_words
from biotope.sources.report import report
from biotope.sources.revisions import articles, current_revisions
from biotope.sources.tables import lasting_dir, read_table, table_state
from biotope.sources.versioned import current_version, read_versioned_set, write_versioned, write_versioned_set

PAGE_SIZE = 5


def _entities(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "species_list")


def _index_table(spark: SparkSession, data_dir: str) -> str:
    """Where the title index of the entity list, as its files are now, is stored."""
    return lasting_dir(spark, data_dir, "title_index/" + table_state(spark, data_dir, "species_list"))


def stored_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored title index of the entity list. All searches read it; it is built by the first of
    them, and again only when the entity list has changed."""
    path = current_version(spark, _index_table(spark, data_dir))
    return spark.read.parquet(path) if path else build_title_index_job(spark, data_dir)


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return request_tokens(read_table(spark, data_dir, "title_searches"))


def build_title_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the title index of the stored entities and store it, laid out by token, for all searches."""
    table = _index_table(spark, data_dir)
    index = spark.read.parquet(write_versioned(laid_out_by_token(build_title_index(_entities(spark, data_dir))), table))
    report(spark, table, "build_title_index", {"postings": index.count()})
    return index


def index_doc_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entities and occurrences of every indexed title word."""
    return doc_frequency(stored_index(spark, data_dir))


def posting_lists_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The posting list of every indexed title word."""
    return posting_lists(stored_index(spark, data_dir))


def title_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """All search requests answered at once by boolean-AND search over the stored index."""
    index = stored_index(spark, data_dir)
    return search(index, _requests(spark, data_dir))


def search_unknown_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request: its tokens, unknown words, match count and outcome."""
    index = stored_index(spark, data_dir)
    req = _requests(spark, data_dir)
    return request_status(index, req, search(index, req, ranks=F.array(F.lit(1))))  # each hit has the total


def search_result_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first result page (five numbered cards) of every search request."""
    ents = _entities(spark, data_dir)
    hits = search(stored_index(spark, data_dir), _requests(spark, data_dir), ranks=F.sequence(F.lit(1), F.lit(PAGE_SIZE)))
    cards = ents.select(F.col("page_id").alias("doc_id"),
                        entity_card(F.col("title"), F.col("locations"), F.col("habitats"), F.col("activity_time"))
                        .alias("card"))
    j = hits.join(cards, "doc_id")
    return j.select(
        "query_id", "rank", "doc_id",
        F.concat(F.col("rank").cast("string"), F.lit(". "), F.col("card")).alias("card"),
        F.concat(F.least(F.lit(PAGE_SIZE).cast("bigint"), F.col("total")).cast("string"), F.lit("/"),
                 F.col("total").cast("string"), F.lit(" results fetched")).alias("fetched"),
    )


def search_pick(spark: SparkSession, data_dir: str) -> DataFrame:
    """The entity each user picked by result number."""
    ents = _entities(spark, data_dir)
    req = _requests(spark, data_dir)
    return picks(search(stored_index(spark, data_dir), req, ranks=F.array("pick")), req, ents)


def title_self_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct title as a request: the batch-search load of the service."""
    ents = _entities(spark, data_dir)
    titles = ents.select(F.col("title").alias("query_id")).distinct()
    hits = search(stored_index(spark, data_dir), titles.select("query_id", query_tokens(F.col("query_id")).alias("tokens")))
    agg = hits.groupBy("query_id").agg(F.count(F.lit(1)).alias("hits"), F.max("multiplicity").alias("max_multiplicity"))
    out = titles.join(agg, "query_id", "left").withColumnRenamed("query_id", "title")
    return out.select("title", F.coalesce("hits", F.lit(0)).cast("bigint").alias("hits"),
                      F.col("max_multiplicity").cast("int").alias("max_multiplicity"))


def search_session_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search outcomes and picks per user session."""
    ents = _entities(spark, data_dir)
    req = _requests(spark, data_dir)
    index = stored_index(spark, data_dir)
    hits = search(index, req, ranks=F.array(F.lit(1), "pick"))
    status = request_status(index, req, hits).select("query_id", "status")
    picked = picks(hits, req, ents).select("query_id", F.lit(1).alias("picked"))
    j = req.select("query_id", "session_id", "asked_at").join(status, "query_id", "left").join(picked, "query_id", "left")
    s = F.col("status")
    return j.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(s == "found").alias("found"),
        F.count_if(s == "unknown_token").alias("unknown_token"),
        F.count_if(s == "no_match").alias("no_match"),
        F.count_if(s == "empty").alias("empty"),
        F.count("picked").alias("picked"),
        F.min("asked_at").alias("first_at"),
        F.max("asked_at").alias("last_at"),
    )


def unknown_query_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request words that no entity title contains, with the number of requests and of
    sessions that used them, to guide title normalisation. A word counts once per
    request; the known words are the distinct tokens of the title index."""
    known = stored_index(spark, data_dir).select(F.col("token").alias("word")).distinct()
    req = _requests(spark, data_dir)
    words = req.select("session_id", F.explode(F.array_distinct("tokens")).alias("word"))
    unknown = words.join(known, "word", "left_anti")
    return unknown.groupBy("word").agg(F.count(F.lit(1)).alias("requests"),
                                       F.count_distinct("session_id").alias("sessions"))


def suggest_title_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The closest title word for each searched word that no title contains, so that a misspelt search need not end
    without results."""
    index = stored_index(spark, data_dir)
    searched = _requests(spark, data_dir).select(F.explode("tokens").alias("word")).where("word <> ''").distinct()
    known = doc_frequency(index).where("token <> ''").select("token", "docs")
    return closest_words(searched.join(known.select(F.col("token").alias("word")), "word", "left_anti"), known)


def ranked_text_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best animal articles for every search request, by their whole text. The word index is stored by the
    first run and built again only when the pages have changed."""
    root = lasting_dir(spark, data_dir, "text_index/" + table_state(spark, data_dir, "wiki_pages"))
    if current_version(spark, root) is None:
        animals = accepted(articles(current_revisions(with_candidate_texts(read_table(spark, data_dir, "wiki_pages")))))
        postings, lengths = count_words(animals)
        write_versioned_set({"postings": postings.repartitionByRange("word").sortWithinPartitions("word"), "lengths": lengths}, root)
    postings, lengths = (read_versioned_set(spark, root, name) for name in ("postings", "lengths"))
    return best_documents(postings, lengths, read_table(spark, data_dir, "title_searches"))


def approx_distinct_query_words(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct request words per UTC day and overall
    (rollup row with day null). rsd 0.01 keeps each estimate within 5% with
    probability far above 0.99."""
    req = _requests(spark, data_dir)
    tz = spark.conf.get("spark.sql.session.timeZone")
    day = F.to_date(F.to_utc_timestamp(F.col("asked_at"), tz))
    words = req.select(day.alias("day"), F.explode_outer(F.filter("tokens", lambda t: t != "")).alias("token"))
    return words.rollup("day").agg(F.approx_count_distinct("token", rsd).cast("double").alias("words"))


# Reference SQL -------------------------------------------------------------------
# DuckDB forms of the search jobs, used by the tests as a second engine's answer.

def _title_tokens_sql(x: str) -> str:
    t = f"regexp_replace(lower({x}), '\\s+$', '')"
    return f"(case when {t} = '' then []::varchar[] else string_split_regex({t}, '\\s') end)"


def _query_tokens_sql(x: str) -> str:
    t = f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"
    return f"(case when {x} is null or {t} = '' then []::varchar[] else string_split_regex(lower({t}), '\\s') end)"


TITLE_INDEX_SQL = f"""
select token, page_id as doc_id, cast(count(*) as int) as tf
from (select page_id, unnest({_title_tokens_sql('title')}) as token from species_list)
group by token, page_id
"""

DOC_FREQUENCY_SQL = f"""
select token, count(*) as docs, cast(sum(tf) as bigint) as occurrences from ({TITLE_INDEX_SQL}) i group by token
"""

POSTING_LISTS_SQL = f"""
select token, list(doc_id order by doc_id) as postings
from (select token, doc_id, unnest(range(tf)) as k from ({TITLE_INDEX_SQL}) i)
group by token
"""


def _matches_sql(queries: str) -> str:
    """Hits (query_id, doc_id, rank, total, multiplicity) of a relation (query_id, toks)."""
    return f"""
    with idx as ({TITLE_INDEX_SQL}),
    qt as (select distinct query_id, token from (select query_id, unnest(toks) as token from ({queries}) q0)),
    nq as (select query_id, count(*) as n from qt group by query_id),
    m as (select qt.query_id, i.doc_id, count(*) as k, min(i.tf) as mult
          from qt join idx i on qt.token = i.token group by qt.query_id, i.doc_id)
    select m.query_id, m.doc_id,
           cast(row_number() over (partition by m.query_id order by m.doc_id) as int) as rank,
           count(*) over (partition by m.query_id) as total, cast(m.mult as int) as multiplicity
    from m join nq on m.query_id = nq.query_id where m.k = nq.n
    """


_REQUEST_TOKENS_SQL = f"select query_id, {_query_tokens_sql('query')} as toks from title_searches"

TITLE_SEARCH_SQL = _matches_sql(_REQUEST_TOKENS_SQL)

REQUEST_STATUS_SQL = f"""
with r as ({_REQUEST_TOKENS_SQL}),
h as (select query_id, max(total) as total from ({TITLE_SEARCH_SQL}) x group by query_id),
known as (select distinct token from ({TITLE_INDEX_SQL}) i),
p as (select query_id, token, min(pos) as pos
      from (select query_id, unnest(toks) as token, unnest(generate_series(1, len(toks))) as pos from r) u
      group by query_id, token),
u as (select p.query_id, list(p.token order by p.pos) as unknown
      from p left join known k on p.token = k.token where k.token is null group by p.query_id)
select r.query_id, cast(len(r.toks) as int) as n_tokens, coalesce(u.unknown, []::varchar[]) as unknown_tokens,
       coalesce(h.total, 0) as total,
       case when len(r.toks) = 0 then 'empty' when u.unknown is not null then 'unknown_token'
            when h.total is null then 'no_match' else 'found' end as status
from r left join u on r.query_id = u.query_id left join h on r.query_id = h.query_id
"""


def _result_page_sql() -> str:
    from biotope.plans.entity_table import entity_card_sql
    return f"""
    select h.query_id, h.rank, h.doc_id, cast(h.rank as varchar) || '. ' || {entity_card_sql('e.')} as card,
           cast(least(5, h.total) as varchar) || '/' || cast(h.total as varchar) || ' results fetched' as fetched
    from ({TITLE_SEARCH_SQL}) h join species_list e on e.page_id = h.doc_id
    where h.rank <= 5
    """


RESULT_PAGE_SQL = _result_page_sql()

PICKS_SQL = f"""
select r.query_id, r.pick, h.doc_id, e.title
from title_searches r join ({TITLE_SEARCH_SQL}) h on r.query_id = h.query_id and r.pick = h.rank
join species_list e on e.page_id = h.doc_id
"""

TITLE_SELF_SEARCH_SQL = f"""
with t as (select distinct title from species_list),
h as ({_matches_sql(f"select title as query_id, {_query_tokens_sql('title')} as toks from t")})
select t.title, count(h.doc_id) as hits, cast(max(h.multiplicity) as int) as max_multiplicity
from t left join h on t.title = h.query_id group by t.title
"""

SESSION_REPORT_SQL = f"""
select r.session_id, count(*) as requests,
       count(*) filter (where s.status = 'found') as found,
       count(*) filter (where s.status = 'unknown_token') as unknown_token,
       count(*) filter (where s.status = 'no_match') as no_match,
       count(*) filter (where s.status = 'empty') as empty,
       count(p.query_id) as picked, min(r.asked_at) as first_at, max(r.asked_at) as last_at
from title_searches r join ({REQUEST_STATUS_SQL}) s on r.query_id = s.query_id
left join ({PICKS_SQL}) p on r.query_id = p.query_id
group by r.session_id
"""

UNKNOWN_WORDS_SQL = f"""
with known as (select distinct token from ({TITLE_INDEX_SQL}) i),
w as (select distinct query_id, session_id, token
      from (select query_id, session_id, unnest({_query_tokens_sql('query')}) as token from title_searches) u)
select token as word, count(*) as requests, count(distinct session_id) as sessions
from w where token not in (select token from known)
group by token
"""
