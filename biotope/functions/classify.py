"""Is a page about a living animal? Gate, fossil, lead and evidence tests."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from biotope.functions import vocab
from biotope.functions.clean import clear_content


def gate(content: Column) -> Column:
    """Content mentions a taxonomy gate word, any ASCII case, also inside words."""
    return content.rlike(vocab.GATE)


def passes_gate_cleaned(text: Column) -> Column:
    """Whether uncleaned text may mention a gate word after cleaning. Most texts are decided without cleaning
    them; a gate word that cleaning would remove counts, so the gate still has to follow."""
    named = reduce(or_, (F.lower(text).contains(word) for word in vocab.GATE_WORDS))
    return named | (text.rlike(vocab.SPLIT_GATE) & gate(clear_content(text)))


def evidence_words(content: Column) -> Column:
    """Distinct first evidence match of each line, lower-cased, first-seen order."""
    return F.array_distinct(F.transform(F.regexp_extract_all(content, F.lit(vocab.EVIDENCE), F.lit(1)), F.lower))


def extinct_lines(content: Column) -> Column:
    """Number of lines that mention extinction or saurs."""
    return F.size(F.regexp_extract_all(content, F.lit(vocab.EXTINCT_LINE), F.lit(0)))


def lead_sentence(content: Column) -> Column:
    """The lead sentence (bold title, then is/are, up to the first full stop), else null."""
    return F.regexp_substr(content, F.lit(vocab.LEAD_SENTENCE))


def lead_extinct(lead: Column) -> Column:
    """The lead sentence calls the taxon extinct or early and does not say extant."""
    return F.element_at(F.transform(F.array(lead), lambda s: F.coalesce(
        s.isNotNull() & ((F.instr(s, "extinct") > 0) | (F.instr(s, "early") > 0)) & (F.instr(s, "extant") == 0),
        F.lit(False))), 1)


def classification(content: Column) -> dict[str, Column]:
    """All classification columns of an article; ``is_entity`` and ``reason`` combine them."""
    g = gate(content)
    n_ext = extinct_lines(content)
    l_ext = lead_extinct(lead_sentence(content))
    n_words = F.size(evidence_words(content))
    is_entity = g & (n_ext < vocab.FOSSIL_LINES) & ~l_ext & (n_words >= vocab.MIN_EVIDENCE_WORDS)
    reason = (
        F.when(~g, "no_gate")
        .when(n_ext >= vocab.FOSSIL_LINES, "fossil")
        .when(l_ext, "extinct_lead")
        .when(n_words < vocab.MIN_EVIDENCE_WORDS, "weak_evidence")
    )
    return {
        "gate": g,
        "extinct_lines": n_ext,
        "lead_extinct": l_ext,
        "n_words": n_words,
        "is_entity": is_entity,
        "reason": reason,
    }


def is_entity(content: Column) -> Column:
    """The entity predicate; the cheap gate is tested first."""
    return classification(content)["is_entity"]
