"""Suggested words against comparing every pair."""

import random

from biotope.operators.spelling import closest_words


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def best(word: str, known: dict) -> tuple:
    d, _, token = min((distance(word, t), -n, t) for t, n in known.items())
    return (word, token, d) if d <= 2 else (word, None, None)


def edited(rng, word, letters):
    w = list(word)
    for _ in range(rng.randint(0, 3)):
        at = rng.randint(0, len(w))
        w[at:at + rng.randint(0, 1)] = rng.choice(["", rng.choice(letters)])
    return "".join(w)


def test_suggestions_equal_all_pairs(spark):
    """Random words of all lengths, first letters included, with characters of two, three and four bytes."""
    rng = random.Random(1)
    letters = "abcé漢🦊"
    make = lambda n: "".join(rng.choice(letters) for _ in range(n))
    known = {make(n): rng.randint(1, 3) for n in [1, 1, 2, 2, 3, 4, 5, 6, 8, *range(10, 24), 40, 60] for _ in range(4)}
    words = {edited(rng, t, letters) for t in known for _ in range(6)} | {make(n) for n in range(1, 30)} | {"x" * 20_000}
    words -= known.keys() | {""}
    got = closest_words(spark.createDataFrame([(w,) for w in words], "word string"),
                        spark.createDataFrame(list(known.items()), "token string, docs long"))
    short = {w for w in words if len(w) < 1000}
    assert sorted(map(tuple, got.where("length(word) < 1000").collect())) == sorted(best(w, known) for w in short)
    assert got.where("length(word) >= 1000").first().suggestion is None


def test_no_known_words(spark):
    none = spark.createDataFrame([], "token string, docs long")
    assert [tuple(r) for r in closest_words(spark.createDataFrame([("a",)], "word string"), none).collect()] == [("a", None, None)]
