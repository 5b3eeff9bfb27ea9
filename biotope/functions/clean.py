"""Markup cleaning: ordered regex replacements folded into one Column expression."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from biotope.functions import vocab


def apply_rules(c: Column, rules) -> Column:
    """Replace every match of each rule, in order, by the empty string."""
    return reduce(lambda acc, pat: F.regexp_replace(acc, pat, ""), rules, c)


def clear_content(c: Column) -> Column:
    """Strip the page envelope, escaped and plain references and file links."""
    return apply_rules(c, vocab.CLEAN_RULES)


def clear_envelope(c: Column) -> Column:
    """Remove the page envelope around the article body."""
    return apply_rules(c, vocab.ENVELOPE_RULES)


def clear_references(c: Column) -> Column:
    """Remove escaped and plain inline references, in rule order."""
    return apply_rules(c, vocab.REFERENCE_RULES)


def clear_file_links(c: Column) -> Column:
    """Remove file links, each through the end of its line."""
    return F.regexp_replace(c, vocab.FILE_LINK_RULE, "")


def count_file_links(c: Column) -> Column:
    """Number of file links that clear_file_links removes."""
    return F.size(F.regexp_extract_all(c, F.lit(vocab.FILE_LINK_RULE), 0))
