"""The page log and ranked text search against direct definitions."""

import math
import random
import re
from collections import Counter
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from biotope.operators.entity_table import replay_log
from biotope.operators.fulltext import best_documents, count_words
from biotope.plans.service import apply_page_log
from biotope.sources.tables import lasting_dir, read_table
from biotope.sources.versioned import read_versioned_set
from helpers import rows, shuffled_rows

ENTITY = "page_id long, title string, locations array<string>, habitats array<string>, activity_time array<string>, extracted_at timestamp"


def replayed(entity, log):
    title, ns, away = entity[1], 0, False
    for _, _, action, new_title, new_ns in sorted({(r[3], r[0], r[2], r[5], r[6]) for r in log if r[1] == entity[0] and r[3] > entity[5]}, key=lambda r: r[:2]):
        if action == "move":
            title, ns = title if new_title is None else new_title.lower(), ns if new_ns is None else new_ns
        away = {"delete": True, "restore": False}.get(action, away)
    return None if away or ns else (entity[0], title, *entity[2:])


def test_log_replay(spark):
    rng = random.Random(6)
    start = datetime(2022, 1, 1)
    when = lambda: start + timedelta(hours=rng.randint(0, 60))
    entities = [(i, f"t{i} ", ["x"], None, ["diurnal"], when()) for i in range(60)]
    log = [(k, rng.choice([1, 1, rng.randint(0, 70)]), rng.choice(["move", "move", "delete", "restore", "protect"]), when(), "old",
            rng.choice([None, f" New {k}"]), rng.choice([None, 0, 0, 118])) for k in range(300)]
    log = [r if r[2] == "move" else (*r[:5], None, None) for r in log]
    schema = "log_id long, page_id long, action string, logged_at timestamp, title string, new_title string, new_ns int"
    table, entries = spark.createDataFrame(entities, ENTITY), spark.createDataFrame(log + log[:40], schema)
    got = replay_log(table, entries)
    want = [r for r in (replayed(e, log) for e in entities) if r]
    assert rows(got) == rows(spark.createDataFrame(want, ENTITY)) and len(want) < 60
    assert rows(replay_log(got, entries)) == rows(got)


def test_log_replay_sends_no_table_to_every_task(spark):
    table = spark.range(1000).selectExpr("id as page_id", "'t' as title", "array('x') as locations", "array('y') as habitats",
                                         "array('diurnal') as activity_time", "timestamp'2022-01-01' as extracted_at")
    log = spark.range(1000).selectExpr("id as log_id", "id as page_id", "'delete' as action", "timestamp'2022-01-02' as logged_at",
                                       "'t' as title", "null as new_title", "cast(null as int) as new_ns")
    found = replay_log(table, log)
    assert found.count() == 0
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_index_follows_the_log(spark, odd):
    found = apply_page_log(spark, odd)
    assert rows(found) == rows(replay_log(read_table(spark, odd, "species_list"), read_table(spark, odd, "page_log")))
    index = read_versioned_set(spark, lasting_dir(spark, odd, "present_entities"), "index")
    assert {r.doc_id for r in index.select("doc_id").collect()} <= {r.page_id for r in found.collect()}


def test_ranked_search(spark):
    rng = random.Random(7)
    pool = ["fox", "Fox", "owl", "été", "x1", "漢字", "den", "the", "the", "the"]
    docs = [(i, rng.choice([" ", "-", "\n"]).join(rng.choice(pool) for _ in range(rng.randint(0, 30)))) for i in range(60)] + [(90, "fox owl"), (80, "owl, FOX")]
    queries = [(1, "fox"), (2, "Owl fox owl"), (3, None), (4, " ,"), (5, "nothing"), (6, "nothing the ÉTÉ"), (7, "fox owl")]
    split = lambda t: [w.lower() for w in re.findall(r"[^\W_]+", t or "")]
    counts = {i: Counter(split(t)) for i, t in docs}
    mean = sum(sum(c.values()) for c in counts.values()) / len(docs)
    want = {}
    for q, text in queries:
        found = []
        for i, c in counts.items():
            hits = [w for w in set(split(text)) if c[w]]
            d = {w: sum(w in x for x in counts.values()) for w in hits}
            score = sum(math.log(1 + (len(docs) - d[w] + 0.5) / (d[w] + 0.5)) * 2.2 * c[w] / (c[w] + 0.3 + 0.9 * sum(c.values()) / mean) for w in hits)
            found += [(-float(f"{score:.8e}"), i)] if hits else []
        want |= {(q, k): (i, -s) for k, (s, i) in enumerate(sorted(found)[:5], 1)}
    got = best_documents(*count_words(spark.createDataFrame(docs, "page_id long, content string")),
                         spark.createDataFrame(queries, "query_id long, query string")).collect()
    assert {(r.query_id, r["rank"]): r.page_id for r in got} == {k: v[0] for k, v in want.items()}
    assert all(math.isclose(r.score, want[r.query_id, r["rank"]][1], rel_tol=1e-7) for r in got)


def test_ranked_search_stores_no_pairs(spark):
    """Many different requests share one frequent word; what is shuffled must not grow with requests times documents."""
    docs = spark.range(3000).selectExpr("id as page_id", "concat('fox w', id % 300, repeat(' den', cast(id % 7 as int))) as content")
    requests = spark.range(300).selectExpr("id as query_id", "concat('fox w', id) as query")
    found = best_documents(*count_words(docs), requests)
    assert {(r.query_id, r.n) for r in found.groupBy("query_id").agg(F.count("*").alias("n")).collect()} == {(i, 5) for i in range(300)}
    assert all(r.page_id % 300 == r.query_id for r in found.collect())
    found.collect()
    assert max(shuffled_rows(found)) < 300 * 3000 / 10
