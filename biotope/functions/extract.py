"""Extraction rules: lead passages, location sentences and candidates, the ordered
location folds, habitats and activity time.

Everything is a Column expression. Ordered, stateful rules ("add if absent",
"stop at endemic", "first vocabulary name wins") are written as ``aggregate``
folds over arrays of matches, so a page is processed in one row, with no shuffle.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from biotope.functions import vocab
from biotope.functions.text import ascii_lower, empty_strings, or_empty


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable."""
    return F.element_at(F.transform(F.array(value), body), 1)


# Lead passages -------------------------------------------------------------

def lead_for_locations(content: Column) -> Column:
    """Lead passage read by the location rule: up to a line end, except or the word not."""
    return F.regexp_substr(content, F.lit(vocab.LEAD_LOCATIONS))


def lead_for_habitats(content: Column) -> Column:
    """Lead passage read by the habitat rule: up to the line end."""
    return F.regexp_substr(content, F.lit(vocab.LEAD_HABITATS))


def lead_sentence(content: Column) -> Column:
    """Lead sentence read by the extinct test: up to the first full stop."""
    return F.regexp_substr(content, F.lit(vocab.LEAD_SENTENCE))


def habitat_section(content: Column) -> Column:
    """First line of the habitat section, cut at a blank line or a negation."""
    return F.regexp_substr(content, F.lit(vocab.HABITAT_SECTION))


# Location sentences and candidates -----------------------------------------

def is_about_subject(sentence: Column, subject: Column) -> Column:
    """The sentence names the subject word (any ASCII case), they, species or the word it."""
    named = F.coalesce(F.instr(ascii_lower(sentence), subject) > 0, F.lit(False))
    return named | sentence.rlike(vocab.SUBJECT_WORDS)


def trim_negation(sentence: Column) -> Column:
    """On each line delete from the first "not", then from "except", to the line end."""
    return F.regexp_replace(F.regexp_replace(sentence, "not.*", ""), "except.*", "")


def _sentences_with_places(content: Column) -> Column:
    """Every match of the location sentence pattern, in order; null content gives none."""
    return or_empty(F.array_remove(F.regexp_extract_all(content, F.lit(vocab.LOCATION_SENTENCE), F.lit(1)), ""))


def location_sentences(content: Column, subject: Column) -> Column:
    """array<struct<seq, sentence, trimmed>> of the kept location sentences."""
    numbered = F.transform(_sentences_with_places(content), lambda s, i: F.struct((i + 1).cast("int").alias("seq"), s.alias("sentence")))
    kept = F.filter(numbered, lambda e: is_about_subject(e["sentence"], subject))
    return F.transform(
        kept,
        lambda e: F.struct(e["seq"].alias("seq"), e["sentence"].alias("sentence"),
                           trim_negation(e["sentence"]).alias("trimmed")),
    )


def location_candidates(sentences: Column) -> Column:
    """array<struct<seq, pos, candidate>>: candidate place phrases of each kept sentence."""
    per_sentence = F.transform(
        sentences,
        lambda e: F.transform(
            F.regexp_extract_all(e["trimmed"], F.lit(vocab.LOCATION_CANDIDATE), 0),
            lambda m, j: F.struct(e["seq"].alias("seq"), (j + 1).cast("int").alias("pos"), m.alias("candidate")),
        ),
    )
    return F.flatten(per_sentence)


WORD = r"\p{L}++(?:['-]\p{L}++)*+"
FIRST_WORD = rf"\A(\P{{L}}*+){WORD}"
#: Words that start with A to Z, one space apart.
NAME_WORD = r"[A-Z]\p{L}*+(?:['-]\p{L}++)*+"
PLACE_NAME = rf"(?<!\p{{L}})(?<!\p{{L}}['-]){NAME_WORD}(?: {NAME_WORD})*+"


def place_names(sentences: Column) -> Column:
    """Distinct runs of capitalised words in sentences, without each sentence's first word."""
    names = F.transform(sentences, lambda s: F.regexp_extract_all(F.regexp_replace(s, FIRST_WORD, "$1"), F.lit(PLACE_NAME), F.lit(0)))
    return F.array_distinct(F.flatten(names))


# Location folds ------------------------------------------------------------

def _add_location(locs: Column, name: Column, match: Column) -> Column:
    """Add "Q name" for every qualifier inside the match; with none, expand the bare
    name to its five qualified forms unless a listed value already contains it."""
    return let(ascii_lower(match), lambda low: _add_qualified(locs, name, low))


def _add_qualified(locs: Column, name: Column, low: Column) -> Column:
    quals = F.filter(F.array(*[F.lit(q) for q in vocab.QUALIFIERS]), lambda q: F.instr(low, q) > 0)
    expanded = F.array(*[F.concat(F.lit(q + " "), name) for q in vocab.EXPANSION_QUALIFIERS])
    added = (
        F.when(F.size(quals) > 0, F.transform(quals, lambda q: F.concat(q, F.lit(" "), name)))
        .when(F.exists(locs, lambda l: F.instr(l, name) > 0), empty_strings())
        .otherwise(expanded)
    )
    return F.array_union(locs, added)


def lead_locations(lead: Column) -> Column:
    """Qualified locations of the lead paragraph, names in vocabulary order, stop at endemic."""
    return let(lead, _lead_locations)


def _lead_locations(lead: Column) -> Column:
    return let(ascii_lower(lead), lambda low: _lead_locations_folded(lead, low))


def _lead_locations_folded(lead: Column, low: Column) -> Column:
    def tagged(name: str) -> Column:
        # Every match holds the name in ASCII case, so a plain substring test on the
        # lower-cased lead skips the costly pattern for the names that cannot match.
        found = F.when(F.instr(low, name) > 0, F.regexp_extract_all(lead, F.lit(vocab.lead_location_pattern(name)), 0))
        return F.transform(F.coalesce(found, empty_strings()),
                           lambda m: F.struct(F.lit(name).alias("name"), m.alias("text")))

    per_name = [tagged(n) for n in vocab.LOCATIONS]
    matches = F.flatten(F.array(*per_name))
    start = F.struct(empty_strings().alias("locs"), F.lit(False).alias("done"))
    return F.aggregate(
        matches,
        start,
        lambda acc, e: F.when(acc["done"], acc).otherwise(
            F.struct(
                _add_location(acc["locs"], e["name"], e["text"]).alias("locs"),
                (F.instr(ascii_lower(e["text"]), vocab.ENDEMIC) > 0).alias("done"),
            )
        ),
        lambda acc: acc["locs"],
    )


def first_location_name(candidate: Column) -> Column:
    """The first vocabulary name found in a candidate phrase, else null; a pattern is
    tried only when the lower-cased phrase holds the name."""
    return let(ascii_lower(candidate), lambda low: F.coalesce(*[
        F.when((F.instr(low, n) > 0) & candidate.rlike(vocab.candidate_location_pattern(n)), F.lit(n))
        for n in vocab.LOCATIONS]))


def candidate_texts(content: Column, subject: Column) -> Column:
    """Distinct candidate phrases of the kept location sentences, first-seen order.

    A repeated phrase adds nothing to the location fold (its values are already
    listed), so folding the distinct phrases gives the same list.
    """
    kept = F.filter(F.array_distinct(_sentences_with_places(content)), lambda s: is_about_subject(s, subject))
    phrases = F.transform(kept, lambda s: F.regexp_extract_all(trim_negation(s), F.lit(vocab.LOCATION_CANDIDATE), 0))
    return F.array_distinct(F.flatten(phrases))


def place_phrases(content: Column, subject: Column) -> Column:
    """array<struct<pos, text, name>>: the candidate phrases of the whole article, each with the
    location name it holds, if any."""
    return F.transform(candidate_texts(content, subject), lambda m, i: F.struct(
        i.alias("pos"), m.alias("text"), first_location_name(m).alias("name")))


def content_locations(phrases: Column, regions: Column) -> Column:
    """Locations from the phrases of ``place_phrases``, in order. ``regions`` (array<struct<pos, regions>>,
    or null) holds what the gazetteer knows about phrases without a location name."""
    event = "array<struct<pos:int,text:string,name:string,regions:array<string>>>"
    named = F.transform(F.filter(phrases, lambda p: p["name"].isNotNull()),
                        lambda p: F.struct(p["pos"], p["text"], p["name"], empty_strings())).cast(event)
    known = F.transform(regions, lambda r: F.struct(r["pos"], F.lit(""), F.lit(None).cast("string"), r["regions"])).cast(event)
    return F.aggregate(
        F.array_sort(F.concat(named, F.coalesce(known, F.array().cast(event)))),
        empty_strings(),
        lambda locs, e: F.when(e["name"].isNotNull(), _add_location(locs, e["name"], e["text"])).otherwise(
            F.array_union(locs, e["regions"])
        ),
    )


# Habitats ------------------------------------------------------------------

def normalise_habitat(m: Column) -> Column:
    """lower-case, drop brackets, drop white space with one s before it, savannah -> savanna."""
    x = F.regexp_replace(F.lower(m), r"[\[\]]", "")
    x = F.regexp_replace(x, r"s?\s", "")
    return F.regexp_replace(x, "savannah", "savanna")


def habitat_words(passage: Column) -> Column:
    """Normalised habitat matches of a passage, in match order; null passage gives none."""
    return F.transform(or_empty(F.regexp_extract_all(passage, F.lit(vocab.HABITAT), 0)), normalise_habitat)


def lead_habitats(lead: Column, section: Column) -> Column:
    """Habitat words of the lead passage, then of the habitat section, each once."""
    return F.array_distinct(F.concat(habitat_words(lead), habitat_words(section)))


def habitat_counts(words: Column) -> Column:
    """array<struct<habitat, n>> over the distinct values of a word array."""
    return F.transform(
        F.array_distinct(words),
        lambda x: F.struct(x.alias("habitat"), F.size(F.filter(words, lambda y: y == x)).cast("int").alias("n")),
    )


def fallback_habitats(content: Column) -> Column:
    """Habitat values counted at least three times over the whole content, ascending."""
    return let(
        habitat_words(content),
        lambda w: F.array_sort(
            F.filter(F.array_distinct(w), lambda x: F.size(F.filter(w, lambda y: y == x)) >= vocab.FALLBACK_HABITAT_MIN)
        ),
    )


# Activity time -------------------------------------------------------------

def nocturnal_sentence(content: Column, subject: Column) -> Column:
    """First activity match; the subject word is used literally."""
    word = F.when(subject.isNull(), F.lit("")).otherwise(
        F.concat(F.lit("|\\Q"), F.replace(subject, F.lit("\\E"), F.lit("\\E\\\\E\\Q")), F.lit("\\E"))
    )
    # the pattern differs from page to page and is compiled for each, so only pages with the word get that far
    return F.when(content.rlike("(?i)" + vocab.NOCTURNAL), F.regexp_substr(
        content, F.concat(F.lit(vocab.NOCTURNAL_HEAD), word, F.lit(vocab.NOCTURNAL_TAIL))))


def activity_time(content: Column, subject: Column) -> Column:
    """[nocturnal], [nocturnal, diurnal] or [diurnal] from the activity sentence."""
    return let(
        nocturnal_sentence(content, subject),
        lambda m: F.when(m.isNull(), F.array(F.lit(vocab.DIURNAL)))
        .when(m.rlike(vocab.ALSO_DIURNAL), F.array(F.lit(vocab.NOCTURNAL), F.lit(vocab.DIURNAL)))
        .otherwise(F.array(F.lit(vocab.NOCTURNAL))),
    )
