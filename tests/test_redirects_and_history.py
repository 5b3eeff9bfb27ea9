"""Redirect chains and record periods against direct definitions."""

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from biotope.operators import history
from biotope.operators.extraction import ENTITY_COLUMNS, extract_entities
from biotope.operators.history import as_of, record_periods
from biotope.operators.redirects import follow_redirects
from biotope.plans.pages import entity_history
from biotope.sources.revisions import articles, current_revisions
from biotope.sources.tables import read_table
from helpers import rows


def followed(pages):
    first = {}
    for i, title, goal in sorted(pages):
        first.setdefault(title, (i, title, goal))
    for i, title, goal in pages:
        at, hops, seen = (i, title, goal), 0, {i}
        while at and at[2] is not None:
            at, hops = first.get(at[2]), hops + 1
            if at and at[0] in seen:
                break
            seen.add(at and at[0])
        if goal is not None:
            status = "missing" if at is None else "loop" if at[2] is not None else "resolved"
            yield (i, title, status, *((at[0], at[1], hops) if status == "resolved" else (None, None, None)))


def check(spark, pages):
    got = follow_redirects(spark.createDataFrame(pages, "page_id long, title string, redirect_title string"))
    assert rows(got) == sorted(followed(pages), key=repr)


def test_redirects(spark):
    rng = random.Random(2)
    chain = [(i, f"c{i}", f"c{i + 1}") for i in range(1000)] + [(1000, "c1000", None)]
    lost = [(2000 + i, f"m{i}", f"m{i + 1}") for i in range(9)]
    loops = [(3000, "self", "self"), (3001, "a", "b"), (3002, "b", "a"), (3003, "into", "a"), (3004, "Shared", None), (3005, "Shared", "c5"),
             (3006, "to shared", "Shared"), (3007, "case", "shared"), (3008, "second self", "first self"), (3009, "first self", "x"), (3010, "first self", None)]
    check(spark, chain + lost + loops)
    for _ in range(3):
        check(spark, [(i, f"t{rng.randint(0, 25)}", rng.choice([None, *(f"t{rng.randint(0, 27)}" for _ in range(4))])) for i in range(40)])


def test_no_redirects(spark):
    check(spark, [(1, "a", None)])
    check(spark, [(1, "a", "a")])


def test_record_periods(spark):
    """One page with most rows; records are single words here."""
    rng = random.Random(3)
    start = datetime(2020, 1, 1)
    data = [(rng.choice([1, 1, 1, 2, 3]), start + timedelta(minutes=i), rng.choice("aab") if rng.random() < 0.8 else None) for i in range(400)]
    want = []
    for page in (1, 2, 3):
        own = sorted((t, r) for p, t, r in data if p == page)
        at = 0
        while at < len(own):
            to = at
            while to < len(own) and own[to][1] == own[at][1]:
                to += 1
            if own[at][1]:
                want.append((page, own[at][0], own[to][0] if to < len(own) else None, own[at][1], to - at))
            at = to
    table = spark.createDataFrame(data, "page_id long, revision_ts timestamp, word string")
    got = record_periods(table.select("page_id", "revision_ts", F.when(F.col("word").isNotNull(), F.struct("word")).alias("record")))
    assert rows(got) == sorted(want, key=repr)


def test_periods_over_many_stretches(spark, monkeypatch):
    """Records are compared across the ends of stretches, null pages and times included, and are sent on once for it."""
    monkeypatch.setattr(history, "STRETCH", 4)
    start = datetime(2020, 1, 1)
    words = [None if i % 9 == 8 else "ab"[i // 6 % 2] for i in range(60)]
    data = [(page, start + timedelta(minutes=i), w) for page in (1, None) for i, w in enumerate(words)] + [(2, None, "a"), (2, start, "a"), (3, start, None)]
    table = spark.createDataFrame(data, "page_id long, revision_ts timestamp, word string")
    ranked, plans = history.rank_within, []

    def noted(df, *args, **options):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return ranked(df, *args, **options)

    monkeypatch.setattr(history, "rank_within", noted)
    got = record_periods(table.select("page_id", "revision_ts", F.when(F.col("word").isNotNull(), F.struct("word")).alias("record")))
    starts = [i for i, w in enumerate(words) if w and (i == 0 or words[i - 1] != w)]
    ends = [next((j for j in range(i, 60) if words[j] != words[i]), 60) for i in starts]
    want = [(1, start + timedelta(minutes=i), start + timedelta(minutes=j) if j < 60 else None, words[i], j - i) for i, j in zip(starts, ends)]
    assert rows(got) == sorted([*want, (2, None, None, "a", 2)], key=repr)
    assert plans[1].count("LogicalRDD") == 2  # the numbered rows, and their blocks for the numbers


def test_history_as_of_equals_extraction(spark, sf001, odd):
    """At any time the history holds what extraction makes of the revisions up to then."""
    for folder in (sf001, odd):
        revisions, gazetteer = read_table(spark, folder, "wiki_pages"), read_table(spark, folder, "gazetteer")
        history = entity_history(spark, folder)
        for day in ("2019-06-01", "2022-03-05", "2030-01-01"):
            time = F.lit(day).cast("timestamp")
            want = extract_entities(articles(current_revisions(revisions.where(F.col("revision_ts") <= time))), gazetteer)
            assert rows(as_of(history, time)) == rows(want.select(*ENTITY_COLUMNS)), (folder, day)
        assert history.where("valid_to <= valid_from").count() == 0


def test_texts_are_cleaned_once(spark, sf001, monkeypatch):
    """Conditions on the cleaned text don't clean it again."""
    plans, extract = [], history.extract

    def noted(texts, *args, **options):
        plans.append(texts._jdf.queryExecution().optimizedPlan().toString())
        return extract(texts, *args, **options)

    monkeypatch.setattr(history, "extract", noted)
    history.revision_records(read_table(spark, sf001, "wiki_pages"), read_table(spark, sf001, "gazetteer"))
    assert not [line for line in plans[0].splitlines() if "Filter" in line and "regexp_replace" in line]
