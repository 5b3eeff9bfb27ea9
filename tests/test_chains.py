"""Chains of meetings against a breadth-first search over all pairs."""

import random
from collections import deque

import pytest

from biotope.operators.chains import combinations, short_chains, shortest_chains, steps_between

ENTITIES = "page_id long, locations array<string>, habitats array<string>"


def linked(x, y):
    both = lambda i: {v for v in x[i] or [] if v is not None} & {v for v in y[i] or [] if v is not None}
    return bool(both(1) and both(2))


def distances(entities, start):
    rows = {e[0]: e for e in entities}
    far, todo = {start: 0}, deque([start])
    while todo:
        at = todo.popleft()
        for i, e in rows.items():
            if i not in far and linked(rows[at], e):
                far[i] = far[at] + 1
                todo.append(i)
    return far


def check(spark, entities, pairs):
    rows = {e[0]: e for e in entities}
    got = {(r.a, r.b): r.chain for r in shortest_chains(spark.createDataFrame(pairs, "a long, b long"), spark.createDataFrame(entities, ENTITIES)).collect()}
    want = {}
    for a, b in set(pairs):
        if a in rows and b in rows and a != b and b in (far := distances(entities, a)):
            want[a, b] = far[b]
    assert {k: len(c) - 1 for k, c in got.items()} == want
    for (a, b), chain in got.items():
        assert (chain[0], chain[-1]) == (a, b) and all(linked(rows[x], rows[y]) for x, y in zip(chain, chain[1:]))
    return want


@pytest.mark.parametrize("seed", [1, 2])
def test_chains_equal_breadth_first_search(spark, seed):
    rng = random.Random(seed)
    some = lambda letter, n, most: rng.choice([None, []]) if rng.random() < 0.05 else [
        None if rng.random() < 0.03 else f"{letter}{rng.randrange(n)}" for _ in range(rng.randint(1, most))]
    entities = [(i, some("l", 14, 3), some("h", 5, 2)) for i in range(70)]
    pairs = [(rng.randrange(72), rng.randrange(72)) for _ in range(300)] + [(1, None), (3, 3)]
    assert len(set(check(spark, entities, pairs).values())) > 2


def test_long_chain(spark):
    """Each animal shares one place with the next; beside them stands one that meets nobody."""
    entities = [(i, [f"l{i}", f"l{i + 1}"], ["sea"]) for i in range(12)] + [(99, ["far"], ["sea"])]
    assert max(check(spark, entities, [(0, 11), (11, 0), (2, 5), (0, 99)]).values()) == 11


def test_short_chains_need_no_search(spark):
    """Of pairs one to four links apart, only those over two are left to the search; one without places is in neither."""
    entities = spark.createDataFrame([(i, [f"l{i}", f"l{i + 1}"], ["sea"]) for i in range(6)] + [(9, [], ["sea"])], ENTITIES)
    held = combinations(entities).localCheckpoint()
    found, others = short_chains(spark.createDataFrame([(0, 1), (3, 1), (0, 3), (4, 0), (0, 9)], "a long, b long"), held, steps_between(held))
    assert sorted(r.chain for r in found.collect()) == [[0, 1], [3, 2, 1]]
    assert sorted(tuple(r) for r in others.collect()) == [(0, 3), (4, 0)]
