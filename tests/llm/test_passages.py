"""Passage deduplication over bytes and words against direct definitions."""

import random
import re

import numpy as np
import pytest
from documents import odd_texts, table, words
from pyspark.sql import functions as F

from biotope.llm import repeats as rp
from biotope.llm.repeats import dealt
from biotope.llm.substring_dedup import drop_repeated_passages


def kept(texts, ids, split, length):
    """For each row the symbols that no earlier document's window covers, and the number removed."""
    rows = [(2**63 if i is None else i, split(t or "")) for i, t in zip(ids, texts)]
    first = {}
    for i, s in rows:
        for j in range(len(s) - length + 1):
            key = tuple(s[j:j + length])
            first[key] = min(first.get(key, i), i)
    out = []
    for i, s in rows:
        gone = [False] * len(s)
        for j in range(len(s) - length + 1):
            if first[tuple(s[j:j + length])] < i:
                gone[j:j + length] = [True] * length
        out.append(([x for x, g in zip(s, gone) if not g], sum(gone)))
    return out


def test_words(spark):
    texts, ids = odd_texts(random.Random(1))
    got = drop_repeated_passages(table(spark, texts, ids=ids)).collect()
    want = kept(texts, ids, lambda t: re.findall(r"[^\x20\x09-\x0D]+", t), 50)
    assert sorted((str(r.doc_id), r.text, r.n_removed) for r in got) == sorted((str(i), " ".join(k), n) for i, (k, n) in zip(ids, want))


def test_stored_texts_are_compressed(spark):
    """Random letters hold no repeats, but letters take fewer bits than bytes have."""
    rng = random.Random(7)
    docs = ["", *("".join(rng.choices("abcdefgh", k=2000)) for _ in range(20))]
    stored = [bytes(r.text) for r in dealt(table(spark, docs))[0].collect()]
    assert sum(map(len, stored)) < 0.5 * sum(map(len, docs))
    assert sorted(map(rp.expanded, stored)) == sorted(text.encode() for text in docs)
