"""Line deduplication: boilerplate lines stay in the first document that holds them.

Lines are exploded, normalised and hashed; a hash found in enough documents is repeated, and all
its lines go, except in the document with the smallest doc_id. The remaining lines are put back
together by their position.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from biotope.llm.rows import KEY, keyed, keyed_rows, with_text
from biotope.sources.tables import read_table, stored

WHITE_SPACE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _lines() -> Column:
    return F.split("text", "\n", -1)


def repeated_lines(rows: DataFrame, min_chars: int = 10) -> DataFrame:
    """``id, tag, dropped``: per document, the sorted positions of lines that an earlier
    document also holds. Documents that lose nothing have no row.

    Only hashes travel. The first and last document of a hash are found with partial sums on the
    map side, so a line that a third of all documents share costs one row a task there. The repeated
    hashes are stored, so the join sends them to all tasks if they are few, and can else split the lines
    of a frequent hash over several tasks.
    """
    key = F.translate(F.btrim("line", F.lit(WHITE_SPACE)), UPPER, LOWER)
    lines = (rows.select(*KEY, F.posexplode(_lines()).alias("pos", "line")).select(*KEY, "pos", key.alias("key"))
             .where(F.char_length("key") >= min_chars)
             .select(*KEY, "pos", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2")))
    shared = (lines.groupBy("h1", "h2").agg(F.min("id").alias("first"), F.max("id").alias("last"))
              .where("first < last").drop("last"))
    return (lines.join(stored(shared, "repeated_lines"), ["h1", "h2"]).where("id > first")
            .groupBy(*KEY).agg(F.sort_array(F.collect_set("pos")).alias("dropped")))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once, also where ``use`` reads it for every element of an array."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _kept_text() -> Column:
    """The lines between dropped positions, joined again; linear in the number of lines."""

    def joined(lines: Column, bounds: Column) -> Column:
        gaps = F.transform(F.sequence(F.lit(1), F.size(bounds) - 1),
                           lambda i: F.slice(lines, F.get(bounds, i - 1) + 2, F.get(bounds, i) - F.get(bounds, i - 1) - 1))
        return F.array_join(F.flatten(gaps), "\n")

    kept = _with(_lines(), lambda lines: _with(
        F.concat(F.array(F.lit(-1)), F.col("dropped"), F.array(F.size(lines))), lambda bounds: joined(lines, bounds)))
    return F.when(F.col("dropped").isNull(), F.col("text")).otherwise(kept)


def drop_repeated_lines(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """``docs`` without the lines that an earlier document holds; all columns and rows stay.

    A line's key is the line without white space at both ends, A-Z in lower case; shorter keys
    than ``min_chars`` code points are never dropped. Null text counts as one empty line and
    comes back as empty text. Rows that repeat a doc_id count as one document.
    """
    rows = keyed_rows(docs)
    return with_text(rows.join(repeated_lines(rows, min_chars), KEY, "left"), docs.columns, _kept_text())


def line_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document of ``documents``: lines before, lines dropped, and the SHA-256 of what is left."""
    rows = keyed(read_table(spark, data_dir, "documents"))
    return rows.join(repeated_lines(rows), KEY, "left").select(
        "doc_id", F.size(_lines()).cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
        F.sha2(_kept_text().cast("binary"), 256).alias("kept_sha256"))


#: The report as one statement, for comparison in tests.
LINE_DEDUP_SQL = r"""
with l as (select doc_id, unnest(string_split(coalesce(text, ''), chr(10))) line,
                  generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) pos from documents),
k as (select *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                          'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') as key from l),
s as (select key, min(doc_id) as first_id from k where length(key) >= 10 group by 1 having count(distinct doc_id) > 1),
d as (select k.*, first_id is not null and doc_id > first_id as gone from k left join s using (key))
select doc_id, count(*) as n_lines, count(*) filter (gone) as n_dropped,
       sha256(coalesce(string_agg(line, chr(10) order by pos) filter (not gone), '')) as kept_sha256
from d group by doc_id
"""
