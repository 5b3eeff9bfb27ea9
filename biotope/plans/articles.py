"""Article-level rule jobs: each shows one rule of the processing job on its own,
over the current article revisions of a page table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biotope.functions import classify as cl
from biotope.functions import clean
from biotope.functions import extract as ex
from biotope.functions import vocab
from biotope.functions.text import ascii_lower, subject_word, title_tokens
from biotope.operators.extraction import classify_pages, with_places
from biotope.operators.names import contained_names
from biotope.sources.revisions import articles, current_revisions
from biotope.sources.tables import read_table


def _articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return articles(current_revisions(read_table(spark, data_dir, "wiki_pages")))


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current revisions with non-null text (any namespace)."""
    cur = current_revisions(read_table(spark, data_dir, "wiki_pages"))
    return cur.filter(F.col("text").isNotNull()).select("page_id", "title", "text")


def _subject_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return _articles(spark, data_dir).withColumn("subject", subject_word(F.col("title")))


def clean_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw page fragment with the envelope, references and file links removed by the ordered cleaning rules."""
    xml = read_table(spark, data_dir, "page_xml")
    return xml.select("xml_id", clean.clear_content(F.col("xml")).alias("cleaned"))


def clear_page_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw page fragment with the page envelope around the article body removed."""
    xml = read_table(spark, data_dir, "page_xml")
    return xml.select("xml_id", clean.clear_envelope(F.col("xml")).alias("body"))


def clear_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current revision texts without inline references (escaped and plain), with the characters removed."""
    t = _texts(spark, data_dir).select("page_id", "text", clean.clear_references(F.col("text")).alias("cleaned"))
    return t.select("page_id", F.col("cleaned").alias("text"),
                    (F.length("text") - F.length("cleaned")).cast("bigint").alias("removed"))


def clear_file_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current revision texts without file links (each through its line end), with the number removed."""
    t = _texts(spark, data_dir)
    return t.select("page_id", clean.clear_file_links(F.col("text")).alias("text"),
                    clean.count_file_links(F.col("text")).cast("int").alias("links"))


def animal_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles whose cleaned text mentions a taxonomy gate word: the cheap first filter."""
    return _articles(spark, data_dir).filter(cl.gate(F.col("content"))).select("page_id", "title")


def evidence_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct animal-evidence words of each article, the first match of each line only."""
    a = _articles(spark, data_dir).select("page_id", cl.evidence_words(F.col("content")).alias("words"))
    return a.select("page_id", "words", F.size("words").cast("int").alias("n_words"))


def extinct_line_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of each article that speak of extinction or saurs, and whether that marks a fossil taxon."""
    a = _articles(spark, data_dir).select("page_id", cl.extinct_lines(F.col("content")).cast("int").alias("n"))
    return a.select("page_id", F.col("n").alias("extinct_lines"), (F.col("n") >= vocab.FOSSIL_LINES).alias("fossil"))


def lead_sentence_extinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each article's lead sentence and whether it calls the taxon extinct or early without saying extant."""
    a = _articles(spark, data_dir).select("page_id", cl.lead_sentence(F.col("content")).alias("lead"))
    return a.select("page_id", "lead", cl.lead_extinct(F.col("lead")).alias("lead_extinct"))


def classify_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each article is about a living animal, with every test's value and the first failing test."""
    return classify_pages(_articles(spark, data_dir))


def title_subject_word(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title tokens and subject word (last token without brackets) of every (page, title) delivered."""
    pages = read_table(spark, data_dir, "wiki_pages").select("page_id", "title").distinct()
    return pages.select("page_id", "title", title_tokens(F.col("title")).alias("tokens"),
                        subject_word(F.col("title")).alias("subject"))


def lead_paragraph(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three lead passages of each article that the location, habitat and extinct rules read."""
    c = F.col("content")
    return _articles(spark, data_dir).select(
        "page_id",
        ex.lead_for_locations(c).alias("lead_locations"),
        ex.lead_for_habitats(c).alias("lead_habitats"),
        ex.lead_sentence(c).alias("lead_sentence"),
    )


def habitat_section(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first line of each article's habitat section, cut at a negation."""
    return _articles(spark, data_dir).select("page_id", ex.habitat_section(F.col("content")).alias("section"))


def _sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    a = _subject_articles(spark, data_dir)
    return a.select("page_id", F.explode(ex.location_sentences(F.col("content"), F.col("subject"))).alias("s"))


def location_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentences of each article that say where the animal lives and name it, with negations trimmed."""
    return _sentences(spark, data_dir).select("page_id", "s.seq", "s.sentence", "s.trimmed")


def location_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate place phrases cut from each kept location sentence."""
    a = _subject_articles(spark, data_dir)
    cands = ex.location_candidates(ex.location_sentences(F.col("content"), F.col("subject")))
    return a.select("page_id", F.explode(cands).alias("c")).select("page_id", "c.seq", "c.pos", "c.candidate")


def lead_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Qualified locations from each article's lead paragraph."""
    a = _articles(spark, data_dir)
    return a.select("page_id", ex.lead_locations(ex.lead_for_locations(F.col("content"))).alias("locations"))


def content_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locations from the candidate phrases of each whole article, unknown names through the gazetteer."""
    phrases = _subject_articles(spark, data_dir).select(
        "page_id", F.lit(None).cast("array<string>").alias("locations"),
        ex.place_phrases(F.col("content"), F.col("subject")).alias("phrases"))
    return with_places(phrases, read_table(spark, data_dir, "gazetteer"))


def _place_names(spark: SparkSession, data_dir: str, whole_words: bool) -> DataFrame:
    a = _articles(spark, data_dir).select("page_id", ascii_lower(F.col("content")).alias("low"))
    g = read_table(spark, data_dir, "gazetteer").select("country", "region", ascii_lower(F.col("country")).alias("key"))
    return contained_names(a, g, whole_words).select("page_id", "country", "region")


def gazetteer_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every gazetteer row whose place name an article contains (no word boundary, ASCII case)."""
    return _place_names(spark, data_dir, whole_words=False)


def gazetteer_matches_bounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-word variant: no letter or digit touches the place name."""
    return _place_names(spark, data_dir, whole_words=True)


def activity_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each article's animal is nocturnal, diurnal or both."""
    a = _subject_articles(spark, data_dir)
    return a.select("page_id", ex.activity_time(F.col("content"), F.col("subject")).alias("activity_time"))


def lead_habitats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised habitat words of each article's lead paragraph and habitat section."""
    c = F.col("content")
    return _articles(spark, data_dir).select(
        "page_id", ex.lead_habitats(ex.lead_for_habitats(c), ex.habitat_section(c)).alias("habitats"))


def fallback_habitats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Habitat words mentioned at least three times in each article."""
    return _articles(spark, data_dir).select("page_id", ex.fallback_habitats(F.col("content")).alias("habitats"))


def habitat_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each normalised habitat word occurs in each article."""
    a = _articles(spark, data_dir).select("page_id", ex.habitat_words(F.col("content")).alias("w"))
    return a.select("page_id", F.explode(ex.habitat_counts(F.col("w"))).alias("h")).select("page_id", "h.habitat", "h.n")


# Reference SQL -------------------------------------------------------------------
# The same reading steps written for DuckDB over the input tables (registered as views
# under their names), used by the tests to check these jobs with a second engine.
# DuckDB's regular expressions stop '.' only at a line feed, Java's also at a carriage
# return and the Unicode line and paragraph ends, so the Java dot is spelled out as JAVA_DOT.

JAVA_DOT = r"[^\n\r\x{85}\x{2028}\x{2029}]"
ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ASCII_LOWER = "abcdefghijklmnopqrstuvwxyz"


def _ascii_lower_sql(x: str) -> str:
    return f"translate({x}, '{ASCII_UPPER}', '{ASCII_LOWER}')"


def _clean_sql(x: str) -> str:
    d = JAVA_DOT
    rules = [r"(?s)<page>.*?<text.*?>", r"(?s)</text.*?</page>", f"&lt;ref{d}*?/ref&gt;", f"&lt;ref{d}*?/&gt;",
             f"<ref>{d}*?</ref>", rf"\[\[File:{d}*?\n"]
    for r in rules:
        x = f"regexp_replace({x}, '{r}', '', 'g')"
    return x


CURRENT_REVISIONS_SQL = """
select w.page_id, title, ns, redirect_title, revision_id, revision_ts, text, n.n_revisions
from (select *, row_number() over (partition by page_id order by revision_ts desc, revision_id desc) as rn
      from wiki_pages) w
join (select page_id, count(distinct revision_id) as n_revisions from wiki_pages group by page_id) n
  on w.page_id = n.page_id
where rn = 1
"""

ARTICLES_SQL = f"""
select page_id, title, {_clean_sql('text')} as content
from ({CURRENT_REVISIONS_SQL}) c
where ns = 0 and redirect_title is null and text is not null
"""

SUBJECT_SQL = r"""
(case when regexp_replace(lower(title), '\s+$', '') = '' then null
      else regexp_replace(string_split_regex(regexp_replace(lower(title), '\s+$', ''), '\s')[-1], '[()]', '', 'g') end)
"""

CLEANED_XML_SQL = f"select xml_id, {_clean_sql('xml')} as cleaned from page_xml"

XML_BODY_SQL = r"""
select xml_id, regexp_replace(regexp_replace(xml, '(?s)<page>.*?<text.*?>', '', 'g'), '(?s)</text.*?</page>', '', 'g')
  as body
from page_xml
"""

TEXT_WITHOUT_REFERENCES_SQL = f"""
select page_id, t as text, cast(length(text) - length(t) as bigint) as removed from (
  select page_id, text,
         regexp_replace(regexp_replace(regexp_replace(text, '&lt;ref{JAVA_DOT}*?/ref&gt;', '', 'g'),
                        '&lt;ref{JAVA_DOT}*?/&gt;', '', 'g'), '<ref>{JAVA_DOT}*?</ref>', '', 'g') as t
  from ({CURRENT_REVISIONS_SQL}) c where text is not null)
"""

TEXT_WITHOUT_FILE_LINKS_SQL = rf"""
select page_id, regexp_replace(text, '\[\[File:{JAVA_DOT}*?\n', '', 'g') as text,
       cast(len(regexp_extract_all(text, '\[\[File:{JAVA_DOT}*?\n', 0)) as int) as links
from ({CURRENT_REVISIONS_SQL}) c where text is not null
"""

GATED_ARTICLES_SQL = f"""
select page_id, title from ({ARTICLES_SQL}) a
where contains({_ascii_lower_sql('content')}, 'wikispecies') or contains({_ascii_lower_sql('content')}, 'animalia')
"""

_EVIDENCE_SQL = (
    r"(?i)\b\[{0,2}(animalia|inhabits?\b|carnivor|herbivor|omnivor|live|behaviou?r|chordata|vertebrate|herd"
    r"|mammal|fish|bird|male|female|swim|run\b|fly|hunt|move)|={1,3}[^\n]*?habitat"
)

_LEAD_HEAD_SQL = rf"\n[^''\n]*?''{{3,5}}[^'']+''{{3,5}}{JAVA_DOT}*?(is|are){JAVA_DOT}*?"

_CLASSIFIED_SQL = f"""
with a as ({ARTICLES_SQL}),
f as (select page_id, content,
             list_filter(list_transform(string_split_regex(content, '\\r\\n|\\r|\\n'),
                                        lambda l: lower(regexp_extract(l, '{_EVIDENCE_SQL}', 0))),
                         lambda w: w <> '') as firsts,
             len(list_filter(string_split_regex(content, '\\r\\n|\\r|\\n'),
                             lambda l: contains({_ascii_lower_sql('l')}, 'extinct')
                                       or contains({_ascii_lower_sql('l')}, 'saur'))) as extinct_lines,
             case when regexp_matches(content, '{_LEAD_HEAD_SQL}\\.')
                  then regexp_extract(content, '{_LEAD_HEAD_SQL}\\.', 0) end as lead
      from a),
g as (select *, list_filter(firsts, lambda x, i: list_position(firsts, x) = i) as words,
             contains({_ascii_lower_sql('content')}, 'wikispecies')
               or contains({_ascii_lower_sql('content')}, 'animalia') as gate,
             coalesce(lead is not null and (contains(lead, 'extinct') or contains(lead, 'early'))
                      and not contains(lead, 'extant'), false) as lead_extinct
      from f)
select page_id, words, cast(len(words) as int) as n_words, cast(extinct_lines as int) as extinct_lines, lead,
       lead_extinct, gate,
       gate and extinct_lines < 15 and not lead_extinct and len(words) >= 2 as is_entity,
       case when not gate then 'no_gate' when extinct_lines >= 15 then 'fossil'
            when lead_extinct then 'extinct_lead' when len(words) < 2 then 'weak_evidence' end as reason
from g
"""

EVIDENCE_WORDS_SQL = f"select page_id, words, n_words from ({_CLASSIFIED_SQL}) c"
EXTINCT_LINES_SQL = f"select page_id, extinct_lines, extinct_lines >= 15 as fossil from ({_CLASSIFIED_SQL}) c"
LEAD_SENTENCE_SQL = f"select page_id, lead, lead_extinct from ({_CLASSIFIED_SQL}) c"
CLASSIFIED_PAGES_SQL = (f"select page_id, gate, extinct_lines, lead_extinct, n_words, is_entity, reason "
                        f"from ({_CLASSIFIED_SQL}) c")

TITLE_TOKENS_SQL = f"""
select page_id, title,
       case when regexp_replace(lower(title), '\\s+$', '') = '' then []::varchar[]
            else string_split_regex(regexp_replace(lower(title), '\\s+$', ''), '\\s') end as tokens,
       {SUBJECT_SQL} as subject
from (select distinct page_id, title from wiki_pages) p
"""


def _first_match_sql(x: str, pattern: str) -> str:
    return f"(case when regexp_matches({x}, '{pattern}') then regexp_extract({x}, '{pattern}', 0) end)"


LEAD_PASSAGES_SQL = f"""
select page_id,
       {_first_match_sql('content', _LEAD_HEAD_SQL + r'(\n|except|\bnot\b)')} as lead_locations,
       {_first_match_sql('content', _LEAD_HEAD_SQL + r'\n')} as lead_habitats,
       {_first_match_sql('content', _LEAD_HEAD_SQL + r'\.')} as lead_sentence
from ({ARTICLES_SQL}) a
"""

_HABITAT_SECTION_PATTERN = rf"(?i)\n={{1,3}}[^\n]*?habitat{JAVA_DOT}*?\n{{1,2}}{JAVA_DOT}*?(\n\n|\bnot\b|\bavoid|\bexcept)"

HABITAT_SECTION_SQL = f"""
select page_id, {_first_match_sql('content', _HABITAT_SECTION_PATTERN)} as section from ({ARTICLES_SQL}) a
"""

_LOCATION_SENTENCE_PATTERN = (
    r"(\.\s)?\n?[A-Z][^.={};]*?(\bdistrib|present\s(in|on)|found\s(on|in|through|from)"
    r"|occurs?\s(on|in|through|from|off)|\blocat|\bhabit|\blives?\s|native|widespread)"
    r"[^.={};]*\b[A-Z][^.={};]*\.?\n?"
)

LOCATION_SENTENCES_SQL = f"""
with a as (select page_id, content, {SUBJECT_SQL} as subject from ({ARTICLES_SQL}) x),
s as (select page_id, subject, unnest(regexp_extract_all(content, '{_LOCATION_SENTENCE_PATTERN}', 0)) as sentence,
             unnest(generate_series(1, len(regexp_extract_all(content, '{_LOCATION_SENTENCE_PATTERN}', 0))))
               as seq
      from a)
select page_id, cast(seq as int) as seq, sentence,
       regexp_replace(regexp_replace(sentence, 'not{JAVA_DOT}*', '', 'g'), 'except{JAVA_DOT}*', '', 'g') as trimmed
from s
where coalesce(contains({_ascii_lower_sql('sentence')}, subject), false)
   or regexp_matches(sentence, '(?i)they|species|\\bit\\b')
"""

_CANDIDATE_PATTERN = r"([^.,\s]*?\s){0,3}\[{0,2}[A-Z][\p{L}''-]*\b(\s|]|,|\.)([A-Z][\p{L}''-]*\s?)*"

LOCATION_CANDIDATES_SQL = f"""
with s as ({LOCATION_SENTENCES_SQL}),
c as (select page_id, seq, unnest(regexp_extract_all(trimmed, '{_CANDIDATE_PATTERN}', 0)) as candidate,
             unnest(generate_series(1, len(regexp_extract_all(trimmed, '{_CANDIDATE_PATTERN}', 0)))) as pos
      from s)
select page_id, seq, cast(pos as int) as pos, candidate from c
"""

GAZETTEER_MATCHES_SQL = f"""
select a.page_id, g.country, g.region
from ({ARTICLES_SQL}) a join gazetteer g
  on contains({_ascii_lower_sql('a.content')}, {_ascii_lower_sql('g.country')})
"""

BOUNDED_GAZETTEER_MATCHES_SQL = f"""
with j as (select a.page_id, g.country, g.region,
                  string_split({_ascii_lower_sql('a.content')}, {_ascii_lower_sql('g.country')}) as parts
           from ({ARTICLES_SQL}) a join gazetteer g
             on contains({_ascii_lower_sql('a.content')}, {_ascii_lower_sql('g.country')}))
select page_id, country, region from j
where len(list_filter(range(1, len(parts)),
                      lambda i: not regexp_matches(right(parts[i], 1), '[\\p{{L}}\\p{{Nd}}]')
                            and not regexp_matches(left(parts[i + 1], 1), '[\\p{{L}}\\p{{Nd}}]'))) > 0
"""

_ALSO_DIURNAL_PATTERN = (
    rf"(?i)(diurnal{JAVA_DOT}*?nocturnal)|(nocturnal{JAVA_DOT}*?(although|though|however|but|whereas|except)"
    rf"{JAVA_DOT}*?(diurnal|day|crepuscular|morning|evening|noon|dawn|dusk))"
)

ACTIVITY_TIME_SQL = f"""
with a as (select page_id, content, {SUBJECT_SQL} as subject from ({ARTICLES_SQL}) x),
p as (select page_id, content,
             '(?i) ((they|it|species' || coalesce('|\\Q' || subject || '\\E', '')
               || ')[^.]*?nocturnal[^A-Za-z])({JAVA_DOT}*?\\.){{1,2}}' as pat
      from a),
m as (select page_id, case when regexp_matches(content, pat) then regexp_extract(content, pat, 0) end as m from p)
select page_id,
       case when m is null then ['diurnal']
            when regexp_matches(m, '{_ALSO_DIURNAL_PATTERN}') then ['nocturnal', 'diurnal']
            else ['nocturnal'] end as activity_time
from m
"""

_HABITAT_PATTERN = (
    r"(?i)\b\[{0,2}(savannah?|woodland|shrubland|grassland|bushland|desert|tundra|seas?(\s|])|river|lake"
    r"|marsh|forest|rainforest|mountain|ground)"
)


def _habitat_words_sql(x: str) -> str:
    return (f"list_transform(coalesce(regexp_extract_all({x}, '{_HABITAT_PATTERN}', 0), []::varchar[]), "
            f"lambda m: replace(regexp_replace(regexp_replace(lower(m), '[\\[\\]]', '', 'g'), 's?\\s', '', 'g'), "
            f"'savannah', 'savanna'))")


LEAD_HABITATS_SQL = f"""
with p as ({LEAD_PASSAGES_SQL}), s as ({HABITAT_SECTION_SQL}),
w as (select p.page_id,
             list_concat({_habitat_words_sql('p.lead_habitats')}, {_habitat_words_sql('s.section')}) as w
      from p join s on p.page_id = s.page_id)
select page_id, list_filter(w, lambda x, i: list_position(w, x) = i) as habitats from w
"""

HABITAT_WORD_COUNTS_SQL = f"""
select page_id, h as habitat, cast(count(*) as int) as n
from (select page_id, unnest({_habitat_words_sql('content')}) as h from ({ARTICLES_SQL}) a)
group by page_id, h
"""

FALLBACK_HABITATS_SQL = f"""
select a.page_id, coalesce(list_sort(list(c.habitat) filter (where c.n >= 3)), []::varchar[]) as habitats
from ({ARTICLES_SQL}) a left join ({HABITAT_WORD_COUNTS_SQL}) c on a.page_id = c.page_id
group by a.page_id
"""

_QUALIFIERS_SQL = "['west', 'east', 'north', 'south', 'central', 'sub-saharan']"


def _add_location_sql(locs: str, name: str, match: str) -> str:
    """DuckDB form of one step of the location fold: the qualified names a match adds."""
    quals = f"list_filter({_QUALIFIERS_SQL}, lambda q: contains({_ascii_lower_sql(match)}, q))"
    expanded = "[" + ", ".join(f"'{q} ' || {name}" for q in vocab.EXPANSION_QUALIFIERS) + "]"
    added = (f"(case when len({quals}) > 0 then list_transform({quals}, lambda q: q || ' ' || {name}) "
             f"when len(list_filter({locs}, lambda v: contains(v, {name}))) > 0 then []::varchar[] "
             f"else {expanded} end)")
    return f"list_concat({locs}, list_filter({added}, lambda y: not list_contains({locs}, y)))"


def _name_pattern_sql(name: str, lead: bool) -> str:
    head = r"([^.,\s]*?\s){0,3}" if lead else ""
    return rf"(?i){head}(\[{{1,2}}|\b){name}s?n?a?(]{{1,2}}|\b)"


_LEAD_MATCHES_SQL = "list_concat(" + ", ".join(
    f"list_transform(coalesce(regexp_extract_all(lead_locations, '{_name_pattern_sql(n, True)}', 0), "
    f"[]::varchar[]), lambda t: {{'n': '{n}', 't': t}})"
    for n in vocab.LOCATIONS) + ")"

LEAD_LOCATIONS_SQL = f"""
select page_id,
       list_reduce({_LEAD_MATCHES_SQL},
                   lambda acc, e: case when acc.done then acc
                                  else {{'locs': {_add_location_sql('acc.locs', 'e.n', 'e.t')},
                                         'done': contains({_ascii_lower_sql('e.t')}, 'endemic')}} end,
                   {{'locs': []::varchar[], 'done': false}}).locs as locations
from ({LEAD_PASSAGES_SQL}) p
"""

_FIRST_NAME_SQL = "(case " + " ".join(
    f"when regexp_matches(m, '{_name_pattern_sql(n, False)}') then '{n}'" for n in vocab.LOCATIONS) + " end)"

CONTENT_LOCATIONS_SQL = f"""
with cand_lists as (select page_id, list(candidate order by seq, pos) as cands
                    from ({LOCATION_CANDIDATES_SQL}) x group by page_id),
gaz_list as (select list({{'key': {_ascii_lower_sql('country')}, 'region': region}}) as gz from gazetteer),
named as (select c.page_id, g.gz, list_transform(c.cands, lambda m: {{'t': m, 'n': {_FIRST_NAME_SQL}}}) as named
          from cand_lists c cross join gaz_list g),
folded as (select page_id,
                  list_reduce(named,
                    lambda acc, e: case when e.n is not null then {_add_location_sql('acc', 'e.n', 'e.t')}
                                   else list_concat(acc, list_filter(
                                          list_sort(list_distinct(list_transform(
                                            list_filter(gz, lambda g: contains({_ascii_lower_sql('e.t')}, g.key)),
                                            lambda g: g.region))),
                                          lambda r: not list_contains(acc, r))) end,
                    []::varchar[]) as locations
           from named)
select a.page_id, coalesce(f.locations, []::varchar[]) as locations
from ({ARTICLES_SQL}) a left join folded f on a.page_id = f.page_id
"""

ENTITY_ROWS_SQL = f"""
with c as ({_CLASSIFIED_SQL}), a as ({ARTICLES_SQL}),
ll as ({LEAD_LOCATIONS_SQL}), cl as ({CONTENT_LOCATIONS_SQL}), lh as ({LEAD_HABITATS_SQL}),
fh as ({FALLBACK_HABITATS_SQL}), act as ({ACTIVITY_TIME_SQL}),
e as (select a.page_id, lower(a.title) as title,
             case when len(ll.locations) > 0 then ll.locations else cl.locations end as locations,
             case when len(lh.habitats) > 0 then lh.habitats else fh.habitats end as habitats,
             act.activity_time
      from a join c on a.page_id = c.page_id and c.is_entity
      join ll on a.page_id = ll.page_id join cl on a.page_id = cl.page_id join lh on a.page_id = lh.page_id
      join fh on a.page_id = fh.page_id join act on a.page_id = act.page_id)
select page_id, title, locations, habitats, activity_time from e where len(locations) > 0 or len(habitats) > 0
"""
