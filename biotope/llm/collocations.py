"""Phrases whose words stand together more often than their single counts suggest, by language.

Toivonen's search for frequent items, with phrases as items. A sample of the documents proposes phrases.
One pass over all documents then counts the proposed phrases and their negative border: phrases that were
not proposed, though every shorter phrase inside them was. A frequent phrase of the border may have longer
frequent phrases around it that nobody counted; it is proposed too, and a further pass counts the new
border. When a pass finds no such phrase, every frequent phrase is known, whatever the sample held. The
sample only decides how much is counted.

Passes count 64-bit hashes. Proposals travel to the tasks as a bitmap of fixed size; when more phrases than
bits are proposed, more is counted and the result stays the same. A last pass counts the frequent phrases by
their words, so equal hashes of different phrases do no harm.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from biotope.llm import text_arrays as ta
from biotope.sources.tables import read_table, run_dir

NO_LANGUAGE = "und"
#: Phrases end at these bytes: full stop, comma, semicolon, colon, exclamation and question mark, line ends.
BREAK = np.zeros(256, bool)
BREAK[[*b".,;:!?\n\x0b\x0c\r"]] = True
BETWEEN = BREAK.copy()
BETWEEN[[*b" \t"]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Share of the documents in the sample that proposes phrases.
SAMPLE_SHARE = 0.05
#: Bytes of text taken apart at a time, and phrases that a task adds up before it hands them on.
SLICE, COUNTED_AT_ONCE = 1 << 20, 3_000_000
#: Bits of the bitmap of proposed phrases, as a power of two.
BITMAP_BITS = 27
#: Phrases that hold at least this share of all words are looked up by broadcast; there are at most 1 / share of each length.
HEAVY = 1e-4
#: Parts of a language's phrases whose best are found apart.
RANKED_IN_PARTS = 64


class _Phrases:
    """The words of some documents, and for every length the hash of the phrase at each word."""

    def __init__(self, batch: pa.RecordBatch, longest: int):
        data, offsets = ta.text_arrays(batch.column("text"))
        self.data = LOWER[data]
        self.starts, self.ends, begins = ta.words(self.data, offsets, BETWEEN)
        n = len(self.starts)
        langs = batch.column("lang").dictionary_encode()
        self.languages = langs.dictionary
        self.lang = np.repeat(langs.indices.to_numpy(), np.diff(begins))
        seeds = np.array([int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest(), "little") for x in langs.dictionary.to_pylist()], np.uint64)
        part = np.cumsum(BREAK[self.data], dtype=np.int32)[self.starts]
        together = np.zeros(n, bool)
        together[:-1] = part[1:] == part[:-1]
        together[begins[1:][begins[1:] > 0] - 1] = False
        self.hashes = [ta.mixed(ta.word_hashes(self.data, self.starts, self.ends) ^ seeds[self.lang])] if n else [np.zeros(0, np.uint64)]
        self.whole = [np.ones(n, bool)]
        for size in range(2, longest + 1):
            h, whole = self.hashes[-1], self.whole[-1]
            self.hashes.append(ta.mixed(h * np.uint64(2 * size + 1) + _next(h)))
            self.whole.append(together if size == 2 else whole & _next(whole))

    def text(self, at: np.ndarray, size: int) -> pa.Array:
        """The phrases of ``size`` words at the given words, joined by single spaces."""
        word = ta.ranges(at, np.full(len(at), size))
        last = np.arange(len(word)) % size == size - 1
        length = self.ends[word] - self.starts[word] + ~last
        out = self.data[np.minimum(ta.ranges(self.starts[word], length), len(self.data) - 1)]
        ends = np.cumsum(length)
        out[ends[~last] - 1] = 32
        offsets = np.concatenate([[0], ends[last]]).astype(np.int64)
        return pa.Array.from_buffers(pa.large_string(), len(at), [None, pa.py_buffer(offsets), pa.py_buffer(out)]).cast(pa.string())


def _next(x: np.ndarray) -> np.ndarray:
    """``x`` moved by one place, with a zero at the end."""
    return np.append(x[1:], np.zeros(min(1, len(x)), x.dtype))


def _holds(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    at = hashes >> np.uint64(64 - BITMAP_BITS)
    return bitmap[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1 == 1


def _bitmap(phrases: DataFrame) -> np.ndarray:
    """Which hashes ``phrase`` holds; built piece by piece in the tasks, 16 MB at any number of phrases."""
    bit = F.shiftrightunsigned("phrase", 64 - BITMAP_BITS) + 1
    parts = phrases.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")).collect()
    found = np.zeros(2**BITMAP_BITS // 8, np.uint8)
    for part, bits in parts:
        found[(part - 1) * len(bits):part * len(bits)] = np.frombuffer(bits, np.uint8)
    return found


def _counted(docs: DataFrame, longest: int, proposed: np.ndarray | None = None, before: np.ndarray | None = None) -> DataFrame:
    """``phrase, size, proposed, n``: counts of the phrases whose shorter phrases are all in the bitmap ``proposed``,
    without those that ``before`` already let in. Without a bitmap all phrases count.

    ``phrase`` is a hash whose last four bits are the size and whether the phrase itself is in the bitmap.
    """

    def inner(bitmap, phrases, size):
        """Whether both phrases of one word less are in the bitmap."""
        known = _holds(bitmap, phrases.hashes[size - 2])
        return known & _next(known)

    def found(phrases):
        for size in range(1, longest + 1):
            wanted = phrases.whole[size - 1]
            if size > 1 and proposed is not None:
                wanted = wanted & inner(proposed, phrases, size)
            if before is not None:
                wanted = wanted & ~inner(before, phrases, size) if size > 1 else np.zeros_like(wanted)
            hashes = phrases.hashes[size - 1][wanted]
            known = _holds(proposed, hashes) if proposed is not None else False
            yield hashes & np.uint64(2**64 - 16) | np.uint64(2 * size) | np.uint64(1) * known

    def count(batches):
        waiting = []
        for batch in (part for whole in batches for part in ta.slices(whole, "text", SLICE)):
            waiting += found(_Phrases(batch, longest))
            if sum(map(len, waiting)) >= COUNTED_AT_ONCE:
                yield summed(waiting)
                waiting = []
        if waiting:
            yield summed(waiting)

    def summed(parts):
        phrase, n = np.unique(np.concatenate(parts), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(phrase.view(np.int64)), pa.array(n)], ["phrase", "n"])

    parts = docs.mapInArrow(count, "phrase long, n long").groupBy("phrase").agg(F.sum("n").alias("n"))
    low = F.col("phrase").bitwiseAND(15)
    return parts.select("phrase", F.shiftright(low, 1).cast("int").alias("size"), (low % 2 == 1).alias("proposed"), "n")


def _spelled(docs: DataFrame, longest: int, frequent: np.ndarray) -> DataFrame:
    """``lang, phrase, size, n`` with the words of all phrases in the bitmap; phrases of size 0 hold the number of words."""

    def spell(batches):
        for batch in (part for whole in batches for part in ta.slices(whole, "text", SLICE)):
            phrases = _Phrases(batch, longest)
            totals = np.bincount(phrases.lang, minlength=len(phrases.languages))
            yield _row_batch(phrases.languages, pa.array([""] * len(totals), pa.string()), 0, totals)
            for size in range(1, longest + 1):
                at = np.flatnonzero(phrases.whole[size - 1] & _holds(frequent, phrases.hashes[size - 1]))
                _, first, n = np.unique(phrases.hashes[size - 1][at], return_index=True, return_counts=True)
                at = at[first]
                yield _row_batch(phrases.languages.take(pa.array(phrases.lang[at])), phrases.text(at, size), size, n)

    def _row_batch(lang, phrase, size, n):
        return pa.RecordBatch.from_arrays([lang, phrase, pa.array(np.full(len(n), size, np.int32)), pa.array(n.astype(np.int64))], ["lang", "phrase", "size", "n"])

    parts = docs.mapInArrow(spell, "lang string, phrase string, size int, n long")
    return parts.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n"))


def frequent_phrases(docs: DataFrame, longest: int = 3, min_count: int = 10, sample_share: float = SAMPLE_SHARE) -> DataFrame:
    """``lang, phrase, size, n``: every phrase of up to ``longest`` words that occurs at least ``min_count`` times in a
    language, and for each language a row of size 0 with its number of words.

    Texts are read with A-Z in lower case. Phrases don't cross punctuation or line ends; overlapping
    occurrences all count. A null language is ``und``, a null text is empty. The result is a stored table.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "frequent_phrases")
    sampled = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 20)) < int(sample_share * (1 << 20))
    texts = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    sample = docs.where(sampled).select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    enough = max(2, int(0.8 * sample_share * min_count))
    proposed, before, passes = _bitmap(_counted(sample, longest - 1).where(F.col("n") >= enough)), None, []
    while True:
        path = f"{folder}/pass_{len(passes)}"
        _counted(texts, longest, proposed, before).where(F.col("n") >= min_count).write.parquet(path)
        passes.append(path)
        missed = _bitmap(spark.read.parquet(path).where(~F.col("proposed") & (F.col("size") < longest)))
        if not missed.any():
            break
        proposed, before = proposed | missed, proposed
    counts = _spelled(texts, longest, _bitmap(spark.read.parquet(*passes)))
    counts.where((F.col("n") >= min_count) | (F.col("size") == 0)).write.parquet(f"{folder}/counts")
    return spark.read.parquet(f"{folder}/counts")


def _with_count(rows: DataFrame, counts: DataFrame, part: str, name: str, total: int) -> DataFrame:
    """``rows`` with the count of the phrase in column ``part`` as ``name``. Parts in which very many phrases begin or
    end are few, and are looked up in the task."""
    known = counts.select("lang", F.col("phrase").alias(part), F.col("n").alias(name))
    heavy = F.col(name) >= HEAVY * total
    tried = rows.join(F.broadcast(known.where(heavy)), ["lang", part], "left")
    rest = tried.where(F.col(name).isNull()).drop(name).join(known.where(~heavy), ["lang", part])
    return tried.where(F.col(name).isNotNull()).unionByName(rest)


def _joined(words: Column, first, n) -> Column:
    return F.array_join(F.slice(words, first, n), " ")


def collocations(docs: DataFrame, longest: int = 3, min_count: int = 10, top: int = 2000) -> DataFrame:
    """The best phrases of two to ``longest`` words of each language: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase that occurs ``a`` times is cut in two parts with counts ``l`` and ``r``; its score is
    floor(1000000 * a * a / (l * r)) at the cut where that is lowest, the first such cut if several are. ``n`` is the
    number of words in the language. A phrase that mostly stands inside one longer frequent phrase, for at least half
    of its occurrences, is left out. Ties in score go to the more frequent phrase, then to byte order.
    """
    counts = frequent_phrases(docs, longest, min_count)
    words = F.split("phrase", " ")
    phrases = counts.where("size >= 2")
    sizes = counts.where("size = 0").select("lang", F.col("n").alias("words"))
    total = sizes.agg(F.sum("words")).first()[0] or 0
    cuts = phrases.select("lang", "phrase", F.col("n").alias("a"), F.explode(F.transform(F.sequence(F.lit(1), F.col("size") - 1), lambda k: F.struct(
        k.alias("k"), _joined(words, 1, k).alias("first"), _joined(words, k + 1, F.col("size") - k).alias("rest")))).alias("c")).select("lang", "phrase", "a", "c.*")
    cuts = _with_count(_with_count(cuts, counts, "first", "l", total), counts, "rest", "r", total)
    a, l, r = (F.col(c).cast("decimal(19,0)") for c in "alr")
    cuts = cuts.withColumns({"over": a * a * F.lit(1_000_000), "under": l * r}).withColumn("score", F.expr("over div under"))
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("c"))

    inside = phrases.where("size > 2").select("lang", F.col("n").alias("longer"), F.explode(F.flatten(F.transform(
        F.sequence(F.lit(2), F.col("size") - 1), lambda s: F.transform(F.sequence(F.lit(1), F.col("size") - s + 1), lambda i: _joined(words, i, s))))).alias("phrase"))
    longest_holder = inside.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    kept = scored.join(longest_holder, ["lang", "phrase"], "left").where("longer is null or 100 * longer < 50 * a")
    order = [F.desc("c.score"), F.desc("a"), F.col("phrase")]
    # the best of each part first, so that no task orders all phrases of a language
    best = kept.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(RANKED_IN_PARTS)))
    for group in (["lang", "part"], ["lang"]):
        best = best.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order))).where(F.col("rank") <= top)
    return best.join(F.broadcast(sizes), "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "c.l", "c.r", F.col("words").alias("n"), "c.score")


def phrase_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 best phrases of two or three words of each language in ``documents``."""
    return collocations(read_table(spark, data_dir, "documents"))
