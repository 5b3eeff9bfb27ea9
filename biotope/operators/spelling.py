"""Closest known word for each unknown one, by edit distance, as an equi-join.

Two words that are at most two edits apart share a string that is left of both after deleting at most two
characters. Words are joined on these strings, so only near misses are compared. Deletions of long words are
many; long known words are cut into three pieces instead, one of which must stand unchanged in any word that
is at most two edits away, shifted by two places at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EDITS = 2
#: Known words of more characters than this are found by their pieces.
LONG = 16


def _without_one(word: Column) -> Column:
    """The word without its first, second, ... character."""
    return F.when(word == "", F.array().cast("array<string>")).otherwise(F.transform(
        F.sequence(F.lit(1), F.char_length(word)),
        lambda i: F.concat(F.substring(word, F.lit(1), i - 1), F.substring(word, i + 1, F.char_length(word)))))


def _deletions(word: Column) -> Column:
    """The word, and what is left of it after one or two deletions."""
    one = _without_one(word)
    return F.array_distinct(F.concat(F.array(word), one, F.flatten(F.transform(F.array_distinct(one), _without_one))))


def _piece_start(length: Column, piece) -> Column:
    """Where piece 0, 1 or 2 of a word begins (0-based); piece 3 begins at its end."""
    return F.floor(length * piece / (EDITS + 1)).cast("int")


def _key(length: Column, piece: Column, text: Column) -> Column:
    return F.concat_ws(" ", length, piece, text)


def _pieces(word: Column) -> Column:
    """The keys of a long known word: its length, number and text of each piece."""
    n = F.char_length(word)
    return F.transform(F.sequence(F.lit(0), F.lit(EDITS)), lambda i: _key(
        n, i, F.substring(word, _piece_start(n, i) + 1, _piece_start(n, i + 1) - _piece_start(n, i))))


def _possible_pieces(word: Column) -> Column:
    """The keys that long known words close to ``word`` may have."""
    shifts = F.sequence(F.lit(-EDITS), F.lit(EDITS))
    per_length = lambda n: F.flatten(F.transform(F.sequence(F.lit(0), F.lit(EDITS)), lambda i: F.transform(
        F.filter(shifts, lambda s: _piece_start(n, i) + s >= 0),
        lambda s: _key(n, i, F.substring(word, _piece_start(n, i) + s + 1, _piece_start(n, i + 1) - _piece_start(n, i))))))
    lengths = F.filter(F.transform(shifts, lambda s: F.char_length(word) + s), lambda n: n > LONG)
    return F.array_distinct(F.flatten(F.transform(lengths, per_length)))


def closest_words(words: DataFrame, known: DataFrame) -> DataFrame:
    """``word, suggestion, distance`` for every row of ``words`` (distinct ``word``): the row of ``known`` (distinct
    ``token`` and its ``docs``) with the fewest insertions, deletions and replacements of characters, two at most.
    Ties go to the token with more ``docs``, then to the smaller one. Both are null if nothing is that close.
    """
    short, long = F.char_length("token") <= LONG, F.char_length("token") > LONG
    rank = F.struct(-F.col("docs"), F.col("token"))
    by_rest = known.where(short).select(F.explode(_deletions(F.col("token"))).alias("key"), "token", "docs")
    # any two words of one or two characters are close: the best of each length speaks for the others
    nothing = (by_rest.where("key = ''").groupBy(F.char_length("token")).agg(F.min(rank).alias("r"))
               .select(F.lit("").alias("key"), "r.token", (-F.col("r.col1")).alias("docs")))
    by_piece = known.where(long).select(F.explode(_pieces(F.col("token"))).alias("key"), "token", "docs")
    searched = words.where(F.char_length("word") <= LONG + EDITS).select("word", F.explode(_deletions(F.col("word"))).alias("key"))
    searched_long = words.where(F.char_length("word") > LONG - EDITS).select("word", F.explode(_possible_pieces(F.col("word"))).alias("key"))
    near = (F.abs(F.char_length("word") - F.char_length("token")) <= EDITS) & (F.levenshtein("word", "token", EDITS) >= 0)
    best = F.struct(F.levenshtein("word", "token", EDITS).alias("distance"), (-F.col("docs")).alias("order"), F.col("token").alias("suggestion"))
    pairs = searched.join(by_rest.where("key <> ''").unionByName(nothing), "key").unionByName(searched_long.join(by_piece, "key"))
    found = pairs.where(near).groupBy("word").agg(F.min(best).alias("b"))
    return words.select("word").join(found, "word", "left").select("word", "b.suggestion", "b.distance")
