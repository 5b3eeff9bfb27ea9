"""Near-duplicates, decontamination, mixing, languages, vectors and URL lists."""

import datetime
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from documents import odd_texts, table, words

from biotope.llm.contamination import drop_contaminated, find_test_items
from biotope.llm.language_id import keep_known_languages, language_report
from biotope.llm.mixture import mix_sources, plan_mixture, shard_blocks
from biotope.llm import near_duplicates
from biotope.llm.near_duplicates import components, drop_near_duplicates, links_in_large_buckets, shingle_sets, similarity, text_classes, verified_pairs, _rows, _similar
from biotope.llm.rows import keyed
from biotope.llm.url_filter import listed_captures
from biotope.llm.vector_search import nearest_vectors


def test_similarity():
    rng = random.Random(7)
    for _ in range(200):
        a, b = ({k: rng.randint(1, 4) for k in rng.sample(range(12), rng.randint(1, 9))} for _ in range(2))
        both = set(a) | set(b)
        want = sum(1 / sum(max(a.get(e, 0) / a[d], b.get(e, 0) / b[d]) for e in both) for d in a if d in b)
        got = similarity(*((np.array(sorted(x), np.uint64), np.array([x[k] for k in sorted(x)])) for x in (a, b)))
        assert got == pytest.approx(want)


def test_near_duplicates(spark):
    rng = random.Random(8)
    texts, groups = [], []
    for g in range(12):
        base = words(rng, 300)
        for c in range(rng.randint(1, 25)):
            copy = list(base)
            for _ in range(c % 4):
                copy[rng.randrange(300)] = "changed" + str(rng.random())
            texts.append(" ".join(copy))
            groups.append(g)
    texts += [None, "", "", "one", "one", "two words"]
    groups += ["e", "e", "e", "one", "one", "two"]
    ids = list(range(len(texts)))
    rng.shuffle(ids)
    docs = table(spark, texts, ids=ids)
    first = {}
    for i, g in zip(ids, groups):
        first[g] = min(first.get(g, i), i)
    rows = _rows(docs)
    got = dict(rows.join(text_classes(rows), "node").select("doc_id", "class_id").collect())
    assert got == {i: first[g] for i, g in zip(ids, groups)}
    kept = drop_near_duplicates(docs.union(docs.limit(3)))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(first.values())


def test_texts_at_the_threshold_are_near_duplicates(spark):
    """Two changed words, far apart, leave 80 of 100 shingles shared: a similarity of exactly 0.8.
    Weights that are all doubled don't change it."""
    rng = random.Random(19)
    base = [f"{w}{i}" for i, w in enumerate(words(rng, 94))]
    near = [f"new{i}" if i in (30, 60) else w for i, w in enumerate(base)]
    far = [f"other{i}" if i in (15, 45, 75) else w for i, w in enumerate(base)]
    rows = _rows(table(spark, [" ".join(x) for x in (base, near, far)]))
    nodes = {r.doc_id: r.node for r in rows.collect()}
    pairs = spark.createDataFrame([(nodes[0], nodes[1]), (nodes[0], nodes[2])], "hub long, node long")
    found = verified_pairs(rows, rows.select("node", F.col("id").alias("first")), pairs).collect()
    assert [tuple(r) for r in found] == [(nodes[0], nodes[1])]
    a, b, twice = np.arange(90, dtype=np.uint64), np.arange(10, 100, dtype=np.uint64), np.full(90, 2, np.uint16)
    assert _similar((a, twice), b, twice, np.array([0, 90]))[0]


def test_shingles_are_counted_in_full(spark):
    rows = _rows(table(spark, ["again " * 70_000]))
    sets = shingle_sets(rows, rows.select("node", F.col("id").alias("first")), rows.select("node")).collect()
    assert [np.frombuffer(r.weights, "<u4").tolist() for r in sets] == [[69_996]]


def test_large_bucket_keeps_every_link(spark, monkeypatch):
    """Texts of one bucket, in several blocks, that drift away from each other step by step, some with repeated passages."""
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 30)
    rng = random.Random(18)
    text, texts = words(rng, 150), []
    for i in range(110):
        text = list(text)
        for _ in range(rng.choice([1, 2, 3, 9])):
            text[rng.randrange(len(text))] = "step" + str(rng.random())
        texts.append(" ".join(text + text[:20] * (i // 40)))
    rows = _rows(table(spark, texts))
    nodes = {r.node: r.doc_id for r in rows.collect()}
    firsts = rows.select("node", F.col("id").alias("first"), F.octet_length("text").alias("bytes"))
    sets = {nodes[r.node]: (near_duplicates.unpacked(np.frombuffer(r.shingles, "u1")), np.frombuffer(r.weights, "<u4"))
            for r in shingle_sets(rows, firsts, rows.select("node")).collect()}
    root = {i: i for i in sets}
    for a in sets:
        for b in range(a):
            if root[a] != root[b] and similarity(sets[a], sets[b]) >= 0.8:
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = {i: new if r == old else r for i, r in root.items()}
    grouped = rows.select(F.lit(1).cast("long").alias("bucket"), "node", F.col("node").alias("root"))
    got = defaultdict(set)
    for r in components(links_in_large_buckets(rows, firsts, grouped)).collect():
        got[r.root].add(nodes[r.node])
    want = defaultdict(set)
    for i, r in root.items():
        want[r].add(i)
    assert 3 < len(want) < 100
    assert sorted(map(sorted, got.values())) == sorted(sorted(g) for g in want.values() if len(g) > 1)


def test_contamination(spark):
    rng = random.Random(9)
    items = [words(rng, n) for n in (30, 14, 13, 5, 1)] + [["the"] * 20]
    texts = [" ".join(words(rng, 50) + rng.choice(items)[rng.randint(0, 3):] + words(rng, rng.choice([3, 400]))) for _ in range(40)]
    texts += [None, "", "the " * 500, "É," + "; ".join(items[1]).upper(), " ".join(items[0][:12])]
    benchmark = spark.createDataFrame([(k, " ".join(x), "clash") for k, x in enumerate(items)] + [(None, "zz zz", ""), (77, None, ""), (78, "!", "")],
                                      "item_id long, text string, tag string")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in t or ""))
    want, clean = {}, []
    for i, text in enumerate(texts):
        doc, hit, found = split(text), set(), set()
        for k, item in enumerate(items):
            n = min(13, len(item))
            windows = {tuple(item[o:o + n]) for o in range(len(item) - n + 1)}
            for o in range(len(doc) - n + 1):
                if tuple(doc[o:o + n]) in windows:
                    hit |= set(range(o, o + n))
                    found.add(str(k))
        if hit:
            want[i] = (len(hit), sorted(found))
        if not hit or 20 * len(hit) < len(doc):
            clean.append(i)
    docs = table(spark, texts)
    found, sizes = find_test_items(keyed(docs), benchmark)
    assert {r.id: (r.n_hit, r.item_ids) for r in found.collect()} == want
    assert {r.id: r.n_words for r in sizes.collect()} == {i: len(split(t)) for i, t in enumerate(texts)}
    kept = drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == clean
    assert drop_contaminated(docs, benchmark.limit(0)).count() == len(texts)


def test_mixture(spark):
    rng = random.Random(10)
    sources = [rng.choice(["a", "a", "a", "a", "b", "c", None]) for _ in range(900)]
    texts = [None if rng.random() < 0.02 else "w " * rng.randint(0, 60) for _ in sources]
    docs = table(spark, texts, sources=sources)
    plan = plan_mixture(docs, shard_words=4000).collect()
    size = defaultdict(int)
    for t, s in zip(texts, sources):
        size[s] += len((t or "").split())
    weights = dict(zip(["a", "b", "c", None], (3, 1, 2, 3)))
    target, free, left = {}, set(size), 1.5 * sum(size.values())
    while free:
        level = left / sum(weights[s] for s in free)
        over = {s for s in free if weights[s] * level > 2 * size[s]}
        if not over:
            target |= {s: weights[s] * level for s in free}
            break
        target |= {s: 2 * size[s] for s in over}
        left -= sum(2 * size[s] for s in over)
        free -= over
    taken = Counter()
    for r in plan:
        assert len(r.shards) <= 2 and r.source_size == size[r.source] and r.target == pytest.approx(target[r.source])
        taken[r.source] += len(r.shards) * r.size
    assert all(abs(taken[s] - target[s]) <= 60 for s in size)
    assert plan == plan_mixture(docs, shard_words=4000).collect() or sorted(map(str, plan)) == sorted(map(str, plan_mixture(docs, shard_words=4000).collect()))
    mixed = mix_sources(docs, shard_words=4000)
    assert Counter(r.doc_id for r in mixed.collect()) == Counter({r.doc_id: len(r.shards) for r in plan if r.shards})
    assert mix_sources(docs.limit(0)).count() == 0


def test_shards_share_all_blocks(spark):
    """Every block goes to one shard, shards are equal to a block, and no source is bunched."""
    quotas = spark.createDataFrame([(0, 640), (1, 64), (2, 1)], "source_no int, blocks long")
    rows = shard_blocks(quotas, 3).collect()
    assert Counter(r.source_no for r in rows) == {0: 640, 1: 64, 2: 1}
    assert len({(r.source_no, r.block) for r in rows}) == 705
    assert set(Counter(r.shard for r in rows).values()) <= {88, 89}
    assert max(Counter(r.shard for r in rows if r.source_no == 1).values()) < 25


def test_languages(spark, sf001):
    report = language_report(spark, sf001).collect()
    labels = {r.doc_id: r.lang for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    tested = [r for r in report if r.held_out and labels[r.doc_id]]
    assert len(tested) > 20 and sum(r.lang_pred == labels[r.doc_id] for r in tested) >= 0.95 * len(tested)


def test_languages_of_odd_rows(spark):
    texts, ids = odd_texts(random.Random(11))
    langs = ["aa", "bb", None] * 6
    docs = table(spark, texts + ["12 34", "— !"], langs=langs, ids=ids + [30, 31])
    kept = keep_known_languages(docs)
    assert kept.columns == docs.columns and kept.count() == len(texts) - 3
    assert keep_known_languages(docs.withColumn("lang", docs.lang.substr(9, 1)).limit(0)).count() == 0


def test_nearest_vectors(spark):
    rng = np.random.default_rng(12)
    centres = rng.standard_normal((40, 16))
    vectors = [(i, (centres[i % 40] + 0.4 * rng.standard_normal(16)).tolist()) for i in range(2000)]
    vectors += [(2001 + i, vectors[50][1]) for i in range(30)]
    odd = [(3000, None), (3001, [0.0] * 16), (3002, [float("nan")] * 16), (3003, [1.0] * 15 + [None]), (None, [1.0] * 16), (3050, [1.0, 2.0])]
    table_ = spark.createDataFrame(vectors + odd + vectors[:5], "vec_id long, embedding array<float>")
    got = defaultdict(list)
    for r in sorted(nearest_vectors(table_, table_.where("vec_id % 50 = 0")).collect(), key=lambda r: (r.query_id, r.rank)):
        got[r.query_id].append((r.vec_id, r.score))
    ids = np.array([i for i, _ in vectors])
    x = np.array([v for _, v in vectors], np.float32).astype(float)
    x /= np.linalg.norm(x, axis=1)[:, None]
    assert set(got) == {int(i) for i in ids if i % 50 == 0}
    hits = 0
    for q in got:
        score = np.round(x @ x[np.flatnonzero(ids == q)[0]], 12)
        best = [ids[k] for k in np.lexsort((ids, -score)) if ids[k] != q][:5]
        hits += len(set(best) & {v for v, _ in got[q]})
        assert len(got[q]) == 5 and all(abs(score[np.flatnonzero(ids == v)[0]] - s) < 1e-9 for v, s in got[q])
    assert hits >= 0.9 * 5 * len(got)
    assert [v for v, _ in got[50]] == [2001, 2002, 2003, 2004, 2005]


def test_nearest_vectors_of_small_groups(spark):
    """Vectors of a rare length find k neighbours, or all there are; also beside copies and ids with many vectors."""
    rng = np.random.default_rng(13)
    sizes = {3: 2, 4: 5, 5: 6, 6: 12, 7: 20, 8: 60}
    rows = [(100 * d + i, rng.standard_normal(d).tolist()) for d, n in sizes.items() for i in range(n)]
    last = rows[-1][1]
    rows += [(890 + i, last) for i in range(3)] + [(899, [x + 0.001 * i for x in last]) for i in range(9)]
    table_ = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = defaultdict(list)
    for r in nearest_vectors(table_, table_).collect():
        got[r.query_id].append(r.vec_id)
    ids = defaultdict(set)
    for i, v in rows:
        ids[len(v)].add(i)
    for i, v in rows:
        assert len(set(got[i])) == len(got[i]) == min(5, len(ids[len(v)]) - 1)


def test_url_lists(spark):
    day = lambda d: datetime.datetime(2024, 1, d)
    entries = spark.createDataFrame([
        ("example.com", "ads", "add", day(3)), ("example.com", "ads", "remove", day(6)), ("example.com", "ads", "add", day(9)),
        ("example.com", "ads", "add", day(10)), ("Shop.example.org/a", "sales", "add", day(1)), ("same.example", "ads", "add", day(2)),
        ("same.example", "ads", "remove", day(2)), (None, "ads", "add", day(1)), ("x.example", "ads", "add", None)],
        "pattern string, category string, action string, listed_at timestamp")
    cases = [("http://www.Example.com/x?y", 2, []), ("http://www.example.com:80/x", 3, ["ads"]), ("https://u@example.com", 6, []), ("//example.com.", 20, ["ads"]),
             ("http://notexample.com", 4, []), ("http://shop.example.org/a/b", 5, ["sales"]), ("http://shop.example.org/ab", 5, []),
             ("http://same.example/", 4, []), (None, 4, []), ("", 4, []), ("http://www.example.com:80/x", 3, ["ads"])]
    captures = spark.createDataFrame([(u, day(d), str(w), "clash") for u, d, w in cases] + [("http://example.com", None, "[]", "")],
                                     "url string, fetched_at timestamp, want string, pattern string")
    rows = listed_captures(captures, entries).collect()
    assert len(rows) == len(cases) + 1
    assert all(str(r.categories) == r.want and r.blocked == bool(r.categories) for r in rows)
