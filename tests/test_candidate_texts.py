"""Texts dropped before the reduction to current revisions never belong to an article that passes the gate."""

import random

from pyspark.sql import functions as F

from biotope.functions.classify import gate, passes_gate_cleaned
from biotope.functions.clean import clear_content
from biotope.operators.extraction import accepted, with_candidate_texts
from biotope.sources.revisions import articles, current_revisions


def test_gate_words_joined_by_cleaning(spark):
    """Gate words cut by references, file links and page tags, one inside another as well."""
    rng = random.Random(4)
    cuts = ["<ref>x</ref>", "&lt;ref a/ref&gt;", "&lt;ref b /&gt;", "[[File:a.jpg]]\n", "<page><text>", "</text></page>", "<re<ref></ref>f>y</ref>", "<b>", " "]
    texts = [None, ""]
    for _ in range(600):
        word = rng.choice(["Animalia", "wikiSpecies", "animal", "species"])
        for _ in range(rng.randint(0, 2)):
            at = rng.randint(0, len(word))
            word = word[:at] + rng.choice(cuts) + word[at:]
        texts.append(rng.choice(["", "a ", "<ref>", "[[File:"]) + word + rng.choice(["", " b", "</ref>", "\n"]))
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    rows = df.select("text", gate(clear_content(F.col("text"))).alias("passes"), passes_gate_cleaned(F.col("text")).alias("kept")).collect()
    assert not [r.text for r in rows if r.passes and not r.kept]
    assert sum(bool(r.passes) and not any(w in r.text.lower() for w in ("animalia", "wikispecies")) for r in rows) > 20
    assert sum(not r.kept for r in rows) > 100


def test_accepted_articles_stay_the_same(spark, odd):
    revisions = spark.read.parquet(f"{odd}/wiki_pages.parquet")
    before, after = (sorted(map(tuple, accepted(articles(current_revisions(r))).collect())) for r in (revisions, with_candidate_texts(revisions)))
    assert before == after and before
