"""Small string helpers shared by the rules."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

_UPPER = string.ascii_uppercase
_LOWER = string.ascii_lowercase


def ascii_lower(c: Column) -> Column:
    """Lower-case ASCII letters only, the case folding of Java's ``(?i)``."""
    return F.translate(c, _UPPER, _LOWER)


def cap_first(c: Column) -> Column:
    """Upper-case the first character only; the rest is unchanged."""
    return F.concat(F.upper(F.substring(c, 1, 1)), F.substring(c, 2, 2**31 - 1))


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space (Java ``\\s``)."""
    return F.regexp_replace(c, r"^\s+|\s+\z", "")


def split_ws(c: Column) -> Column:
    """Split at every single white-space character, dropping trailing empty strings
    and keeping inner and leading ones; an all-blank string gives no tokens."""
    head = F.regexp_replace(c, r"\s+\z", "")
    return F.when(head.isNull(), F.lit(None)).when(head == "", F.array().cast("array<string>")).otherwise(
        F.split(head, r"\s", -1)
    )


def title_tokens(title: Column) -> Column:
    """Tokens of a title: lower-cased, split at single white space."""
    return split_ws(F.lower(title))


def subject_word(title: Column) -> Column:
    """Last title token with every ( and ) removed; null when there are no tokens."""
    tokens = title_tokens(title)
    return F.when(F.size(tokens) > 0, F.regexp_replace(F.element_at(tokens, -1), r"[()]", ""))


def query_tokens(query: Column) -> Column:
    """Tokens of a search request: trimmed, lower-cased, split at single white space;
    inner empty strings stay; a null or blank request has none."""
    t = strip_ws(query)
    return F.when(t.isNull() | (t == ""), F.array().cast("array<string>")).otherwise(F.split(F.lower(t), r"\s", -1))


def quote_regex(c: Column) -> Column:
    """Quote a string column for literal use inside a Java regular expression."""
    return F.concat(F.lit(r"\Q"), F.replace(c, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))


def empty_strings() -> Column:
    """An empty array<string> literal."""
    return F.array().cast("array<string>")


def or_empty(c: Column) -> Column:
    """A null list counts as empty."""
    return F.coalesce(c, empty_strings())
