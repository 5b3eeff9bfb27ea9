"""Search for several words at once, and cleaning of page text, on small hand-written rows."""

import pytest
from pyspark.sql import functions as F

from biotope.functions.clean import clear_content
from biotope.operators.index import build_title_index
from biotope.operators.search import request_status, request_tokens, search

TITLES = [(11, "striped marsh hen"), (12, "Marsh hen"), (20, "striped heron"), (31, "hen harrier of the marsh"), (40, "marsh marsh frog")]


@pytest.mark.parametrize("query, expected", [
    ("marsh", [(11, 1), (12, 1), (31, 1), (40, 2)]),
    ("hen MARSH", [(11, 1), (12, 1), (31, 1)]),
    ("marsh hen striped", [(11, 1)]),
    ("heron frog", []),
    ("hen hen", [(11, 1), (12, 1), (31, 1)]),
])
def test_all_words_must_match(spark, query, expected):
    index = build_title_index(spark.createDataFrame(TITLES, "page_id long, title string"))
    requests = request_tokens(spark.createDataFrame([(1, query)], "query_id long, query string"))
    hits = search(index, requests).orderBy("rank").collect()
    assert [(h.doc_id, h.multiplicity) for h in hits] == expected
    assert [(h.rank, h.total) for h in hits] == [(i + 1, len(expected)) for i in range(len(expected))]


def test_unknown_word_is_reported(spark):
    index = build_title_index(spark.createDataFrame(TITLES, "page_id long, title string"))
    requests = request_tokens(spark.createDataFrame([(1, "marsh unicorn")], "query_id long, query string"))
    status = request_status(index, requests, search(index, requests)).first()
    assert (status.status, status.total, status.unknown_tokens) == ("unknown_token", 0, ["unicorn"])


def test_cleaning_strips_envelope_references_and_file_links(spark):
    page = ('<page>\n<title>Frog</title>\n<revision><text bytes="99" xml:space="preserve">Frogs'
            '&lt;ref&gt;Pond book&lt;/ref&gt; sleep<ref>p. 4</ref>[[File:frog.jpg|left]]\n</text>\n</revision>\n</page>')
    df = spark.createDataFrame([(page,)], "xml string")
    assert df.select(clear_content(F.col("xml"))).first()[0] == "Frogs sleep"


def test_cleaning_keeps_references_with_attributes_and_crlf_file_links(spark):
    text = 'Newts<ref name="pond">p. 5</ref> hide\n[[File:newt.jpg]]\r\nin mud'
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(clear_content(F.col("t"))).first()[0] == text
