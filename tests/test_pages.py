"""Hand-written article texts, one per branch of the classification and extraction
rules. All page texts and place names here are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from biotope.functions import extract as ex
from biotope.functions.text import subject_word
from biotope.operators.extraction import classify_pages, extract_entities
from biotope.operators.index import build_title_index

EVIDENCE = "\n{{Wikispecies}}\nThe fox is a mammal.\nIt can swim well.\n"

PAGES = {
    "no_gate": ("Alpha fox", "\n'''Alpha fox''' is a fox found in Africa.\nThe fox is a mammal.\nIt can swim well.\n"),
    "one_word_many_lines": ("Beta fox", "\n'''Beta fox''' is found in Africa.\n{{Wikispecies}}\nIt is a mammal.\n"
                                        "A mammal again.\nMammal.\n"),
    "two_words_one_line": ("Gamma fox", "\n'''Gamma fox''' is found in Africa.\n{{Wikispecies}}\n"
                                        "It is a mammal and can swim.\n"),
    "fourteen_extinct": ("Delta fox", "\n'''Delta fox''' is found in Africa.\n" + "extinct\n" * 14 + EVIDENCE),
    "fifteen_extinct": ("Eps fox", "\n'''Eps fox''' is found in Africa.\n" + "Dinosaurs\n" * 15 + EVIDENCE),
    "extinct_lead": ("Zeta fox", "\n'''Zeta fox''' is an extinct fox found in Africa.\n" + EVIDENCE),
    "extant_lead": ("Eta fox", "\n'''Eta fox''' is an extinct or extant fox found in Africa.\n" + EVIDENCE),
    "bare_africa": ("Theta cat", "\n'''Theta cat''' is a cat found in Africa.\n" + EVIDENCE),
    "qualified_asia": ("Iota bat", "\n'''Iota bat''' is a bat of northern and eastern Asia.\n" + EVIDENCE),
    "endemic": ("Kappa lemur", "\n'''Kappa lemur''' is endemic to Madagascar and Europe.\n" + EVIDENCE),
    "asia_eurasia": ("Lambda owl", "\n'''Lambda owl''' is found in Asia and in Eurasia.\n" + EVIDENCE),
    "asia_western_eurasia": ("Mu owl", "\n'''Mu owl''' is found in Asia and in western Eurasia.\n" + EVIDENCE),
    "negated": ("Nu owl", "\n'''Nu owl''' is found in Africa but not in Europe.\n" + EVIDENCE),
    "gazetteer": ("Xi owl", EVIDENCE + "The species is found in Kenyaz and nearby lands.\n"),
    "nested_place": ("Omicron owl", EVIDENCE + "The species is found in Norxyzia.\n"),
    "habitats": ("Pi deer", "\n'''Pi deer''' is a deer of the forest.\n" + EVIDENCE
                 + "\n== Habitat ==\nIt lives near lakes.\n\nMore text.\n"),
    "sea_brackets": ("Rho seal", "\n'''Rho seal''' is a seal of the [[sea]] and [[seas]].\n" + EVIDENCE),
    "nocturnal": ("Sigma fox", "\n'''Sigma fox''' is found in Africa.\n" + EVIDENCE
                  + "Foxes hunt at night; it is mainly nocturnal, resting in dens. Young leave early.\n"),
    "nocturnal_although_day": ("Tau fox", "\n'''Tau fox''' is found in Africa.\n" + EVIDENCE
                               + "By night it is nocturnal, although it is sometimes seen by day.\n"),
    "nocturnal_line_end": ("Ups fox", "\n'''Ups fox''' is found in Africa.\n" + EVIDENCE + "Mostly it is nocturnal.\n"),
    "star_title": ("Phi fox *", "\n'''Phi fox''' is found in Africa.\n" + EVIDENCE),
    "nothing_found": ("Chi fox", "\n'''Chi fox''' is a fox.\n" + EVIDENCE),
    "long_word": ("Psi fox", EVIDENCE + "The species is found in A" + "b" * 20000 + " and in Kenyaz.\n"),
    "middle_east": ("Omega fox", "\n'''Omega fox''' is found in the Middle East.\n" + EVIDENCE),
    "subject_sentence_only": ("Foo bird", EVIDENCE + "The Foo bird is found in Kenyaz.\n"
                                                     "A trader is found in Norxyzia.\n"),
}
IDS = {k: i + 1 for i, k in enumerate(PAGES)}


@pytest.fixture(scope="module")
def pages(spark):
    rows = [(IDS[k], title, text) for k, (title, text) in PAGES.items()]
    return spark.createDataFrame(rows, "page_id long, title string, content string")


@pytest.fixture(scope="module")
def gazetteer(spark):
    # Invented place names; one holds another as a substring.
    return spark.createDataFrame([("Kenyaz", "east africa"), ("Norxyzia", "south europe"), ("xyz", "west asia")],
                                 "country string, region string")


@pytest.fixture(scope="module")
def classified(pages):
    return {r["page_id"]: r for r in classify_pages(pages).collect()}


@pytest.fixture(scope="module")
def entities(pages, gazetteer):
    return {r["page_id"]: r for r in extract_entities(pages, gazetteer).collect()}


def five(name):
    return [f"{q} {name}" for q in ("west", "north", "east", "south", "central")]


@pytest.mark.parametrize("key, reason", [
    ("no_gate", "no_gate"), ("one_word_many_lines", "weak_evidence"), ("two_words_one_line", "weak_evidence"),
    ("fourteen_extinct", None), ("fifteen_extinct", "fossil"), ("extinct_lead", "extinct_lead"),
    ("extant_lead", None),
])
def test_classification_reason(classified, key, reason):
    assert classified[IDS[key]]["reason"] == reason
    assert classified[IDS[key]]["is_entity"] == (reason is None)


@pytest.mark.parametrize("key, locations", [
    ("bare_africa", five("africa")),
    ("qualified_asia", ["east asia", "north asia"]),
    ("endemic", five("madagascar")),
    ("asia_eurasia", five("asia") + five("eurasia")),
    ("asia_western_eurasia", five("asia") + ["west eurasia"]),
    ("negated", five("africa")),
    ("gazetteer", ["east africa"]),
    ("nested_place", ["south europe", "west asia"]),
    ("long_word", ["east africa"]),
    ("middle_east", ["east middle east"]),
    ("subject_sentence_only", ["east africa"]),
])
def test_locations(entities, key, locations):
    assert entities[IDS[key]]["locations"] == locations


def test_habitats_from_lead_and_section(entities):
    assert entities[IDS["habitats"]]["habitats"] == ["forest", "lake"]


def test_bracketed_sea_keeps_plural(entities):
    assert entities[IDS["sea_brackets"]]["habitats"] == ["sea", "seas"]


@pytest.mark.parametrize("key, activity", [
    ("nocturnal", ["nocturnal"]), ("nocturnal_although_day", ["nocturnal", "diurnal"]),
    ("bare_africa", ["diurnal"]), ("nocturnal_line_end", ["diurnal"]), ("star_title", ["diurnal"]),
])
def test_activity_time(entities, key, activity):
    assert entities[IDS[key]]["activity_time"] == activity


def test_page_without_location_or_habitat_is_dropped(entities, classified):
    assert classified[IDS["nothing_found"]]["is_entity"]
    assert IDS["nothing_found"] not in entities


def test_titles_are_lower_cased(entities):
    assert entities[IDS["star_title"]]["title"] == "phi fox *"


def test_fallback_habitats_need_three_mentions(spark):
    df = spark.createDataFrame([(1, "A river.\nThe river.\n"), (2, "A river.\nThe river.\nRivers here.\n")],
                               "page_id long, content string")
    got = {r["page_id"]: r["h"] for r in df.select("page_id", ex.fallback_habitats(F.col("content")).alias("h")).collect()}
    assert got == {1: [], 2: ["river"]}


def test_subject_word_strips_brackets(spark):
    df = spark.createDataFrame([("Grey fox (bird)",), ("Pavo pavo",), ("   ",)], "title string")
    assert [r[0] for r in df.select(subject_word(F.col("title"))).collect()] == ["bird", "pavo", None]


def test_repeated_title_word_counts_twice(spark):
    index = build_title_index(spark.createDataFrame([(7, "Pavo pavo")], "page_id long, title string"))
    assert [(r["token"], r["tf"]) for r in index.collect()] == [("pavo", 2)]


def test_thousands_of_capitalised_words_in_a_row(spark):
    """A made-up sentence of 20,000 names does not overflow the stack of the pattern matcher."""
    text = "The animal is found in the north of " + "Abc " * 20_000 + "."
    phrases = ex.location_candidates(F.array(F.struct(F.lit(1).alias("seq"), F.col("text").alias("trimmed"))))
    found = spark.createDataFrame([(text,)], "text string").select(phrases.alias("p")).first().p
    assert found[-1].candidate.count("Abc") == 20_000


def test_many_place_names_and_a_long_run_of_names(spark):
    # made up: 120,000 place names, one of them inside another, and 20,000 capitalised words in a row
    places = spark.range(120_000).select(F.concat(F.lit("Zq"), F.translate(F.lpad("id", 6, "0"), "0123456789", "abcdefghij")).alias("country"), F.lit("north asia").alias("region"))
    places = places.union(spark.createDataFrame([("Zqaaaaahx", "east europe")], "country string, region string"))
    texts = [(1, "An owl", EVIDENCE + "The species is found in Zqaaaaahx and nearby lands.\n"),
             (2, "A fox", EVIDENCE + "The species is found in " + "Abc " * 20_000 + "and in Zqaaaaab.\n")]
    found = extract_entities(spark.createDataFrame(texts, "page_id long, title string, content string"), places)
    assert {r["page_id"]: r["locations"] for r in found.collect()} == {1: ["east europe", "north asia"], 2: ["north asia"]}
