"""Estimates stay within their stated error of the exact values."""

from pyspark.sql import functions as F

from biotope.plans.search import approx_distinct_query_words
from biotope.operators.search import request_tokens
from biotope.sources.tables import read_table


def test_distinct_words_within_five_percent(spark, odd):
    est = {r["day"]: r["words"] for r in approx_distinct_query_words(spark, odd).collect()}
    req = request_tokens(read_table(spark, odd, "title_searches"))
    words = req.select(F.to_date("asked_at").alias("day"), F.explode(F.filter("tokens", lambda t: t != "")).alias("t"))
    exact = {r["day"]: r["n"] for r in words.groupBy("day").agg(F.count_distinct("t").alias("n")).collect()}
    exact[None] = words.select("t").distinct().count()
    days = {r[0] for r in req.select(F.to_date("asked_at")).distinct().collect()}
    assert set(est) == days | {None}
    for day, n in exact.items():
        assert abs(est[day] - n) <= 0.05 * n
