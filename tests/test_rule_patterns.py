"""The patterns that read an article in one pass find what the plain rules find line by line and word by word."""

import random

from pyspark.sql import functions as F

from biotope.functions import vocab
from biotope.functions.classify import evidence_words, extinct_lines, is_entity
from biotope.functions.extract import candidate_texts, habitat_words, lead_locations, location_sentences

EVIDENCE = (r"(?i)\b\[{0,2}(animalia|inhabits?\b|carnivor|herbivor|omnivor|live|behaviou?r|chordata|vertebrate|herd|mammal|fish|bird"
            r"|male|female|swim|run\b|fly|hunt|move)|={1,3}[^\n]*?habitat")
SENTENCE = (r"(\.\s)?\n?[A-Z][^.={};]*?(\bdistrib|present\s(in|on)|found\s(on|in|through|from)|occurs?\s(on|in|through|from|off)"
            r"|\blocat|\bhabit|\blives?\s|native|widespread)[^.={};]*\b[A-Z][^.={};]*\.?\n?")
HABITAT = (r"(?i)\b\[{0,2}(savannah?|woodland|shrubland|grassland|bushland|desert|tundra|seas?(\s|])|river|lake|marsh|forest|rainforest"
           r"|mountain|ground)")
LEAD = r"(?i)([^.,\s]*?\s){0,3}(\[{1,2}|\b)%ss?n?a?(]{1,2}|\b)"
PIECES = """animalia inhabit inhabits carnivore herbivore omnivore Live behavior behaviour chordata vertebrate herd Mammal fish bird male
female swim run runs fly hunt move habitat extinct Dinosaurs saur distributed present found on in through from occur occurs off located
habits lives live native widespread savannah woodland shrubland grassland bushland desert tundra sea seas river lake marsh forest
rainforest mountain ground Africa african Asia eurasia Europe America Kenya Z it x é ́ \U0001f98a""".split() + ["present in", "found on", "found in Africa", "occurs off", "lives in the Sahara"]
JOINTS = [" "] * 12 + ["", "", "  ", "\n", "\n\n", "\r", "\r\n", ". ", ".\n", ", ", "; ", "=", "== ", "[[", "]] ", "[", "-", "'", "{", "\t"]


def _texts(n):
    rng = random.Random(7)
    return [None, "", "\n", "extinct"] + ["".join(rng.choice(PIECES) + rng.choice(JOINTS) for _ in range(rng.randint(1, 40))) for _ in range(n)]


def _differing(df, got, want):
    return df.where(~got.eqNullSafe(want)).select("text", got.alias("got"), want.alias("want")).take(3)


def test_rules_match_their_plain_patterns(spark):
    df = spark.createDataFrame([(t,) for t in _texts(6000)], "text string").repartition(4).cache()
    text = F.col("text")
    lines = F.split(text, r"\r\n|\r|\n", -1)
    firsts = F.filter(F.transform(lines, lambda x: F.lower(F.regexp_extract(x, EVIDENCE, 0))), lambda w: w != "")
    assert _differing(df, evidence_words(text), F.array_distinct(firsts)) == []
    assert _differing(df, extinct_lines(text), F.size(F.filter(lines, lambda x: x.rlike("(?i)extinct|saur")))) == []
    every = lambda pattern: F.coalesce(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.array().cast("array<string>"))
    # every sentence holds an empty subject
    assert _differing(df, F.transform(location_sentences(text, F.lit("")), lambda s: s["sentence"]), every(SENTENCE)) == []
    assert _differing(df, F.size(habitat_words(text)), F.size(every(HABITAT))) == []
    for name in ("africa", "asia", "america"):
        assert _differing(df, F.regexp_extract_all(text, F.lit(vocab.lead_location_pattern(name)), F.lit(0)),
                          F.regexp_extract_all(text, F.lit(LEAD % name), F.lit(0))) == []
    assert df.where(F.size(every(SENTENCE)) > 0).count() > 500


def test_nothing_found_in_missing_text(spark):
    text = F.lit(None).cast("string")
    got = spark.range(1).select(evidence_words(text), lead_locations(text), candidate_texts(text, F.lit("")), habitat_words(text)).first()
    assert list(got) == [None, [], [], []]


def test_articles_are_classified_without_cutting_them_into_lines(spark):
    df = spark.createDataFrame([("a",)], "text string").select(is_entity(F.col("text")))
    assert "split(" not in df._jdf.queryExecution().toString()
