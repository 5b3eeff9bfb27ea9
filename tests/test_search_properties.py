"""Search answers checked against brute force: an AND search is the intersection of
the single-word searches, ranks follow page ids, multiplicity is the smallest tf."""

import random

from biotope.functions.text import title_tokens
from biotope.operators.index import build_title_index, posting_lists
from biotope.operators.search import picks, request_status, request_tokens, search
from helpers import shuffled_rows
from pyspark.sql import functions as F

WORDS = ["red", "fox", "owl", "(bird)", "grey", "pavo", ""]


def _titles(seed, n):
    rnd = random.Random(seed)
    return [(10 * i + 5, " ".join(rnd.choice(WORDS) for _ in range(rnd.randint(1, 4)))) for i in range(n)]


def _tokens(s):
    return s.lower().rstrip().split(" ") if s.strip() else []


def test_search_equals_brute_force(spark):
    titles = _titles(3, 80) + [(9999, "Pavo pavo"), (9998, "  ")]
    ents = spark.createDataFrame(titles, "page_id long, title string")
    queries = [(i, q) for i, q in enumerate(["red", "red fox", "RED  fox", " fox owl\t", "pavo pavo", "",
                                             None, "unknown", "(bird) grey", "red red red"])]
    req = request_tokens(spark.createDataFrame(queries, "query_id long, query string"))
    got = {}
    for r in search(build_title_index(ents), req).collect():
        got.setdefault(r["query_id"], []).append((r["rank"], r["doc_id"], r["total"], r["multiplicity"]))
    for qid, q in queries:
        toks = set(q.strip().lower().split(" ")) if q and q.strip() else set()
        tok_lists = {d: _tokens(t) for d, t in titles}
        match = sorted(d for d, tl in tok_lists.items() if toks and toks <= set(tl))
        want = [(i + 1, d, len(match), min(tok_lists[d].count(t) for t in toks)) for i, d in enumerate(match)]
        assert sorted(got.get(qid, [])) == want, q


def test_and_search_is_intersection_of_single_searches(spark):
    titles = _titles(4, 120)
    ents = spark.createDataFrame(titles, "page_id long, title string")
    index = build_title_index(ents)
    req = request_tokens(spark.createDataFrame([(1, "red"), (2, "fox"), (3, "red fox")], "query_id long, query string"))
    hits = {}
    for r in search(index, req).collect():
        hits.setdefault(r["query_id"], set()).add(r["doc_id"])
    assert hits.get(3, set()) == hits.get(1, set()) & hits.get(2, set())


def test_posting_lists_repeat_ids_by_tf(spark):
    ents = spark.createDataFrame([(3, "pavo pavo"), (1, "pavo"), (2, "red")], "page_id long, title string")
    got = {r["token"]: r["postings"] for r in posting_lists(build_title_index(ents)).collect()}
    assert got == {"pavo": [1, 3, 3], "red": [2]}


def test_title_tokens_keep_inner_empty_strings(spark):
    df = spark.createDataFrame([("Red  fox ",), (" Owl",)], "t string")
    assert [r[0] for r in df.select(title_tokens(F.col("t"))).collect()] == [["red", "", "fox"], ["", "owl"]]


def _with_settings(spark, settings, run):
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        return run()
    finally:
        for name in settings:
            spark.conf.unset(name)


def test_index_is_not_sent_to_every_task(spark):
    titles = spark.range(100_000).selectExpr("id as page_id", "concat('owl', id % 1000, ' fox', id % 500) as title")
    requests = request_tokens(spark.range(1000).selectExpr("id as query_id", "concat('fox', id % 500, ' owl', id) as query"))
    limits = {"spark.sql.maxBroadcastTableSize": "8m", "spark.sql.adaptive.autoBroadcastJoinThreshold": "1m"}
    assert _with_settings(spark, limits, lambda: search(build_title_index(titles), requests).count()) == 100_000


def test_requests_for_one_word_are_answered_by_many_tasks(spark):
    titles = spark.range(4000).selectExpr("id as page_id", "'red fox' as title")
    requests = request_tokens(spark.range(300).selectExpr("id as query_id", "'red' as query"))
    per_task = lambda: search(build_title_index(titles), requests).groupBy(F.spark_partition_id()).count().collect()
    # as for requests that are too many to be sent to every task
    counts = [r["count"] for r in _with_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}, per_task)]
    assert sum(counts) == 1_200_000 and max(counts) < 600_000


def test_picks_and_outcomes_copy_no_other_hits(spark):
    """Many requests for one frequent word: each needs one hit, not a copy of all."""
    index = spark.range(2000).selectExpr("'fox' as token", "id as doc_id", "1 as tf")
    requests = spark.range(500).selectExpr("id as query_id", "array('fox') as tokens", "cast(id + 1 as int) as pick")
    entities = spark.range(2000).selectExpr("id as page_id", "concat('t', id) as title")
    picked = picks(search(index, requests, ranks=F.array("pick")), requests, entities)
    assert {(r.query_id, r.doc_id) for r in picked.collect()} == {(i, i) for i in range(500)}
    status = request_status(index, requests, search(index, requests, ranks=F.array(F.lit(1))))
    assert {(r.total, r.status) for r in status.collect()} == {(2000, "found")}
    assert max(shuffled_rows(picked) + shuffled_rows(status)) <= 2000
