"""Phrase mining, text quality and whitening against direct definitions and held-out labels."""

import random
import re
from collections import Counter

import numpy as np
from documents import odd_texts, table, words

from biotope.llm import collocations, eigen, quality, whitening


def best_phrases(rows, longest=3, least=10, top=2000):
    """The definition of ``collocations``, phrase by phrase."""
    counts, total = {}, Counter()
    for text, lang in rows:
        lang = lang or "und"
        low = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", low):
            w = re.findall("[^\x20\x09]+", piece)
            total[lang] += len(w)
            for size in range(1, longest + 1):
                for i in range(len(w) - size + 1):
                    counts[lang, tuple(w[i:i + size])] = counts.get((lang, tuple(w[i:i + size])), 0) + 1
    found = {}
    for (lang, p), a in counts.items():
        if len(p) < 2 or a < least:
            continue
        inside = lambda q: any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1))
        if any(b >= least and l == lang and len(q) > len(p) and 100 * b >= 50 * a and inside(q) for (l, q), b in counts.items()):
            continue
        cuts = [(counts[lang, p[:k]], counts[lang, p[k:]]) for k in range(1, len(p))]
        score, k = min((1000000 * a * a // (l * r), k) for k, (l, r) in enumerate(cuts))
        found.setdefault(lang, []).append((-score, -a, " ".join(p).encode(), *cuts[k]))
    return sorted((lang, rank, p.decode(), -a, l, r, total[lang], -s) for lang, ps in found.items()
                  for rank, (s, a, p, l, r) in enumerate(sorted(ps)[:top], 1))


def phrase_rows(seed=1, n=300):
    rng = random.Random(seed)
    pool = words(rng, 7) + ["Étang", "étang", "漢字", "ab\x1ccd"]
    fixed = ["New  York City", "per\tse", "of the", "Abc def ghi jkl"]
    part = lambda: rng.choice(fixed) if rng.random() < 0.2 else rng.choice(pool)
    texts = ["".join(part() + rng.choice([" ", " ", "  ", "\t", ", ", ".", "\n", "\x0b"]) for _ in range(rng.randint(1, 40))) for _ in range(n)]
    texts += [None, "", " ", ".,;", "aa " * 500, "aa aa", texts[0], texts[0]]
    return texts, [rng.choice(["en", "de", None, "und"]) for _ in texts]


def test_phrases(spark):
    texts, langs = phrase_rows()
    got = sorted(map(tuple, collocations.collocations(table(spark, texts, langs)).collect()))
    assert got == best_phrases(zip(texts, langs)) and len(got) > 40
    got = sorted(map(tuple, collocations.collocations(table(spark, texts, langs), longest=4, min_count=6, top=20).collect()))
    assert got == best_phrases(zip(texts, langs), 4, 6, 20)


def test_phrases_do_not_depend_on_the_sample(spark):
    """With an empty sample nothing is proposed, and every frequent phrase is found by expansion."""
    texts, langs = phrase_rows(2, 100)
    tables = [collocations.frequent_phrases(table(spark, texts, langs), sample_share=share) for share in (0.0, 0.5, 1.0)]
    found = [sorted(map(tuple, t.collect())) for t in tables]
    assert found[0] == found[1] == found[2]


def test_phrases_of_empty_table(spark):
    assert collocations.collocations(table(spark, ["x"]).limit(0)).collect() == []


def test_quality(spark):
    """Made-up prose and made-up junk; the labels of a fifth of the ids are never read."""
    rng = random.Random(3)
    good = lambda: " ".join(words(rng, rng.randint(20, 60))).capitalize() + "."
    bad = [lambda: " ".join(w + "$$$" for w in words(rng, 40)), lambda: " ".join([rng.choice(words(rng, 9))] * 40)]
    labels = [int(rng.random() < 0.6) for _ in range(600)]
    texts = [good() if x else rng.choice(bad)() for x in labels] + odd_texts(rng)[0]
    docs = table(spark, texts)
    known = spark.createDataFrame([*enumerate(labels), (None, 1), (3, None), (10**6, 0), (4, 7)], "doc_id long, quality int")
    weights = quality.fit(docs, known)
    rows = quality.scored(docs, weights).withColumn("held_out", quality.held_out()).collect()
    assert len(rows) == len(texts) and all(0 <= r.quality_score <= 1 for r in rows) and rows[0].text == texts[0]
    tested = [(r.quality_score >= 0.5) == labels[r.doc_id] for r in rows if r.held_out and r.doc_id < 600]
    assert len(tested) > 80 and sum(tested) > 0.97 * len(tested)
    lied = known.withColumn("quality", quality.F.when(quality.held_out(), 1 - quality.F.col("quality")).otherwise(quality.F.col("quality")))
    assert np.array_equal(quality.fit(docs, lied), weights)


def test_quality_without_labels(spark):
    docs = table(spark, ["a", None])
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert quality.fit(docs, none) is None and quality.fit(docs.limit(0), none) is None
    assert [r.quality_score for r in quality.scored(docs, None).collect()] == [0.5, 0.5]


def test_leader_follows_the_definition():
    """One weight at a time, as the update rule is published."""
    rng, leader = np.random.default_rng(1), quality.Leader()
    z, n = Counter(), Counter()
    weight = lambda i: 0.0 if abs(z[i]) <= quality.L1 else -(z[i] - np.sign(z[i]) * quality.L1) / ((quality.BETA + n[i]**0.5) / quality.ALPHA)
    for _ in range(50):
        at, values, label = rng.choice(20, 5, replace=False), rng.random(5), int(rng.integers(2))
        leader.learn(at, values, label)
        x = {**dict(zip(at.tolist(), values)), 1 << quality.BITS: 1.0}
        p = 1 / (1 + np.exp(-sum(weight(i) * v for i, v in x.items())))
        for i, v in x.items():
            g, w = (p - label) * v, weight(i)
            z[i] += g - ((n[i] + g * g)**0.5 - n[i]**0.5) / quality.ALPHA * w
            n[i] += g * g
    assert all(abs(weight(i) - leader.weights()[i]) < 1e-12 for i in z)


def test_eigenvectors():
    rng = np.random.default_rng(0)
    for n in (1, 2, 3, 17, 64):
        low_rank, ties = rng.normal(size=(max(1, n // 3), n)), np.diag(rng.integers(0, 3, n)).astype(float)
        for m in (np.cov(rng.normal(size=(n, 200))).reshape(n, n), low_rank.T @ low_rank, ties, np.zeros((n, n)), np.ones((n, n)) * 1e6 + np.eye(n)):
            values, vectors = eigen.leading_eigenvectors(m, 16)
            scale = max(np.abs(m).max(), 1)
            assert np.allclose(values, np.linalg.eigvalsh(m)[::-1][:16], rtol=0, atol=1e-13 * n * scale)
            assert np.abs(vectors @ vectors.T - np.eye(len(values))).max() < 1e-13
            assert np.abs(m @ vectors.T - vectors.T * values).max() < 1e-13 * n * scale


def test_whitening(spark):
    rng = np.random.default_rng(5)
    vectors = (rng.normal(size=(400, 6)) @ rng.normal(size=(6, 6)) + 3).astype(np.float32).tolist()
    odd = [None, [], [1.0, None, 1.0, 1.0, 1.0, 1.0], [float("nan")] * 6, [float("inf")] * 6, [1.0, 2.0], vectors[0], vectors[0]]
    rows = [(i, v, i) for i, v in enumerate(vectors + odd)]
    got, model = whitening.whitened_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, x int"), components=4)
    got = {r.row.vec_id: r for r in got.collect()}
    assert set(got) == {*range(400), 406, 407} and got[406].whitened == got[0].whitened and got[406].row.x == 406
    x = np.floor(64 * np.array(vectors, float)).astype(int) + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    assert model.n == n and model.sums.tolist() == sums.tolist() and model.identity_error < 1e-9
    assert all(got[i].deviation == sum((n * int(a) - int(s))**2 for a, s in zip(x[i], sums)) for i in range(400))
    e, v = np.linalg.eigh(np.cov(fit.T, bias=True))
    e, v = e[::-1][:4], v[:, ::-1][:, :4]
    want = (x - sums / n) @ v / np.sqrt(e)
    assert np.allclose(np.abs([got[i].whitened for i in range(400)]), np.abs(want), atol=1e-8)
    assert np.allclose(model.variances, e) and np.isclose(model.total_variance, np.cov(fit.T, bias=True).trace())


def test_whitening_without_variance(spark):
    """No rows, one vector, and vectors that vary in one direction only."""
    make = lambda vs: spark.createDataFrame(list(enumerate(vs)), "vec_id long, embedding array<float>")
    for vs in ([], [None], [[1.0, 2.0]] * 3):
        assert whitening.whitened_vectors(make(vs))[0].collect() == []
    got, model = whitening.whitened_vectors(make([[float(i), 1.0, 2.0 * i] for i in range(9)]))
    assert {len(r.whitened) for r in got.collect()} == {1} and model.identity_error < 1e-9
