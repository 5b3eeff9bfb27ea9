"""Small tables made up for tests. The texts are random syllables, not real data."""

import random

DOCS = "doc_id long, text string, lang string, source string, n_chars long, id string, size int"


def words(rng: random.Random, n: int, letters: str = "abcdefgh") -> list[str]:
    return ["".join(rng.choice(letters) for _ in range(rng.randint(2, 7))) for _ in range(n)]


def table(spark, texts, langs=None, sources=None, ids=None):
    """Documents with two more columns whose names the jobs also use inside."""
    ids = list(range(len(texts))) if ids is None else ids
    rows = [(i, t, (langs or ["xx"] * len(texts))[k], (sources or ["s"] * len(texts))[k], None if t is None else len(t), "clash", 1)
            for k, (i, t) in enumerate(zip(ids, texts))]
    return spark.createDataFrame(rows, DOCS)


def odd_texts(rng: random.Random) -> tuple[list, list]:
    """Texts with shared passages, and their ids: null and repeated ids, nulls, empty and very long
    texts, white space only, letters beyond ASCII, equal texts."""
    shared, other = " ".join(words(rng, 70)), "é ü 漢字 " * 30
    texts = [" ".join(words(rng, 40)) + " " + shared, shared + "\n" + " ".join(words(rng, 30)), shared, shared, None, "", " \t\n", other,
             "x" + other, "ab " * 400, "ab " * 90, " ".join(words(rng, 20_000)) + shared[20:], "a", shared[:49], shared[:50], shared[3:260] + "é"]
    ids = [5, 3, 9, 9, 10, 11, 12, 13, 2, 15, 16, 17, 18, 19, None, 3]
    return texts, ids
