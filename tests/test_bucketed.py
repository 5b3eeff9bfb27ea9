"""The bucketed table: only touched buckets are written, and a batch counts once."""

import json

from biotope.sources.bucketed import MANIFEST, read_bucketed, replace_pages

SCHEMA = "page_id long, word string"


def test_batches(spark, tmp_path):
    table = str(tmp_path / "t")
    ids = lambda *x: spark.createDataFrame([(i,) for i in x], "page_id long")
    make = lambda rows: spark.createDataFrame(rows, SCHEMA)
    read = lambda: {r.page_id: r.word for r in read_bucketed(spark, table, make([]).schema).collect()}
    folders = lambda: json.loads((tmp_path / "t" / MANIFEST).read_text())["buckets"]
    assert read() == {}
    replace_pages(table, ids(*range(300)), make([(i, "a") for i in range(300)]), 0)
    before = folders()
    assert read() == dict.fromkeys(range(300), "a") and len(before) > 40
    assert len(replace_pages(table, ids(7), make([(7, "b")]), 1)) == 1
    after = folders()
    assert read() == {**dict.fromkeys(range(300), "a"), 7: "b"}
    assert sum(after[b] != before[b] for b in before) == 1
    assert replace_pages(table, ids(7), make([(7, "again")]), 1) == [] and read()[7] == "b" and folders() == after
    replace_pages(table, ids(*range(299), 1000), make([]), 2)
    assert read() == {299: "a"} and len(folders()) == 1
