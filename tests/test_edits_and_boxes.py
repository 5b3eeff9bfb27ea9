"""Undone edits, species boxes and place names against direct definitions."""

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from biotope.functions.boxes import box_parameter, conservation_status
from biotope.functions.extract import place_names
from biotope.operators.edits import undone_edits


def test_undone_edits_equal_brute_force(spark):
    rng = random.Random(4)
    start = datetime(2021, 1, 1)
    data = []
    for page, n in ((1, 150), (2, 40), (3, 1), (4, 2), (5, 9)):
        for i in range(n):
            text = rng.choice(["a", "b", "c", "", None, f"only {page} {i}", f"only {page} {i}"])
            data.append((page, page * 1000 + rng.randint(0, 400) * 2 + (i % 2), start + timedelta(minutes=rng.randint(0, n)), text))
    data = list({r[1]: r for r in data}.values())
    want = []
    for page in {r[0] for r in data}:
        own = sorted((r for r in data if r[0] == page), key=lambda r: (r[2], r[1]))
        for x, row in enumerate(own):
            for later in range(x + 1, len(own)):
                text = own[later][3]
                if text and text != row[3] and any(r[3] == text for r in own[:x]):
                    want.append((page, row[1], own[later][1], own[later][2]))
                    break
    table = spark.createDataFrame(data + data[:30], "page_id long, revision_id long, revision_ts timestamp, text string")
    got = sorted(map(tuple, undone_edits(table).collect()))
    assert got == sorted(want) and len(got) > 60


#: Box texts made up for the test.
BOXES = {
    "{{Taxobox|status=vu}}": "vu",
    "x {{ speciesBox \r\n| name = [[a|status=no]] {{b|status=no}} | status = LC \n| status = en\n}} y": "en",
    "{{taxobox | status = | x}}": None,
    "{{taxobox | Status = EX}}": None,
    "{{taxobox | status = EX": None,
    "{{taxobox | status = EX {{taxobox|status=cr}}": "cr",
    "{{other|{{taxobox|a=b=c|status=x=y}}}}": "x=y",
    "{{taxoboxes|status=a}} {{Speciesbox}} {{taxobox|status=b}}": None,
    "{{taxobox|[[open|status=dd}}": "dd",
    "": None,
}


def test_boxes(spark):
    assert {t: box_parameter(t, "status") for t in BOXES} == BOXES
    rows = spark.createDataFrame([(t,) for t in BOXES] + [(None,), ("{{taxobox|<!-- | status=no }} -->status=<!---->nt}}",)], "t string")
    got = {r.t: r.s for r in rows.select("t", conservation_status(F.col("t")).alias("s")).collect()}
    assert got == {**{t: v and v.upper() for t, v in BOXES.items()}, None: None, "{{taxobox|<!-- | status=no }} -->status=<!---->nt}}": "NT"}


def test_place_names(spark):
    cases = {
        "Found in North Abc and Xyz-Land's Bay, De  Facto.": ["North Abc", "Xyz-Land's Bay", "De", "Facto"],
        "  \"The Red Hills of mcDonald O'Brien": ["Red Hills", "O'Brien"],
        "In Élan Åbo Norway-- Éa-Bc": ["Norway"],
        "It lives in Abcé, Abc, Abc": ["Abcé", "Abc"],
        "One": [], "": [],
    }
    table = spark.createDataFrame([(s,) for s in cases], "s string")
    assert {r.s: r.p for r in table.select("s", place_names(F.array("s")).alias("p")).collect()} == cases
