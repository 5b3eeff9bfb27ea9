"""Names contained in texts, with a list of many names."""

import re

from biotope.operators.names import contained_names


def test_contained_names_among_many(spark):
    """Over 100,000 invented names; some lie inside others, some are shorter than the join key."""
    texts = {1: "norxyzia and xyz", 2: "anxyz7", 3: "", 4: None, 5: "é (po) é", 6: "pox n000123n"}
    names = ["xyz", "norxyzia", "po", "é", "xyz", "", None, "a b", "n000123"]
    listed = spark.range(120_000).selectExpr("concat('n', lpad(id, 6, '0')) as key").where("key <> 'n000123'").union(
        spark.createDataFrame([(n,) for n in names], "key string"))
    docs = spark.createDataFrame(list(texts.items()), "page_id long, low string")
    for whole, pattern in ((False, "{}"), (True, r"(?<!\w){}(?!\w)")):
        got = contained_names(docs, listed, whole)
        assert sorted(map(tuple, got.collect())) == sorted(
            (i, n) for i, t in texts.items() for n in names if n and t and re.search(pattern.format(re.escape(n)), t))
        assert "NestedLoop" not in got._jdf.queryExecution().executedPlan().toString()
