"""Parameters of the species box in article text.

Templates nest, so their ends are found with a stack, text by text; everything around it runs on columns.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

BOXES = ("speciesbox", "taxobox")


def _pairs(text: str, opening: str, closing: str) -> list[tuple[int, int]]:
    """Start and end of each closed pair of marks, by start."""
    open_at, found = [], []
    for mark in re.finditer(f"{re.escape(opening)}|{re.escape(closing)}", text):
        if mark[0] == opening:
            open_at.append(mark.start())
        elif open_at:
            found.append((open_at.pop(), mark.end()))
    return sorted(found)


def box_parameter(text: str, name: str) -> str | None:
    """The value of a parameter of the first species box of a text; the last value if it is repeated, None if it is
    missing or empty. Bars inside inner templates and links don't start parameters."""
    for start, end in _pairs(text, "{{", "}}"):
        body = text[start + 2:end - 2]
        if body.split("|", 1)[0].strip().lower() not in BOXES:
            continue
        inner = sorted(_pairs(body, "{{", "}}") + _pairs(body, "[[", "]]"))
        cuts, covered, at = [], 0, 0
        for bar in re.finditer(r"\|", body):
            while at < len(inner) and inner[at][0] < bar.start():
                covered = max(covered, inner[at][1])
                at += 1
            if bar.start() >= covered:
                cuts.append(bar.start())
        values = [body[a + 1:b].split("=", 1) for a, b in zip(cuts, [*cuts[1:], len(body)])]
        return next((v[1].strip() for v in reversed(values) if len(v) == 2 and v[0].strip() == name), None) or None
    return None


def conservation_status(content: Column) -> Column:
    """The upper-cased status in the species box of an article, comments left out; null if there is none."""
    @F.pandas_udf("string")
    def status(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: None if t is None else box_parameter(t, "status")).astype(object)

    return F.upper(status(F.regexp_replace(content, r"<!--(?s:.*?)-->", "")))
