"""Passage deduplication over words by seed and extend.

Documents meet on winnowed anchors (minimisers of short word strings). From every anchor that
stands in different surroundings, the match is extended to both sides over all windows through
it, and the maximal stretches that an earlier document also holds are cut.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biotope.llm import repeats as rp
from biotope.llm import text_arrays as ta
from biotope.sources.tables import read_table

MIN_WORDS = 50
ASKED = {"window": "<u8", "first": "<u4"}


def repeated_word_spans(texts: DataFrame, parts: int, length: int) -> DataFrame:
    """``id, tag, first, count``: per document the runs of windows that an earlier document holds."""
    names = list(ASKED | rp.SPANS)

    def extend(batches):
        for batch in batches:
            words = rp.Words(rp.plain(batch.column("text")))
            ids, tags = (batch.column(k).to_numpy(zero_copy_only=False) for k in rp.KEY)
            (first, each), (count, _), (state, _) = (rp.column_values(batch, k, rp.ANSWERS[k]) for k in ("first", "count", "state"))
            text = np.repeat(np.arange(len(ids)), each)
            known = state == rp.REPEATED
            yield answer(ids[text[known]], tags[text[known]], first[known], count[known])
            text, first, count = text[~known], first[~known].astype(np.int64), count[~known].astype(np.int64)
            owner, place = np.repeat(text, count), ta.ranges(first, count)
            window = window_hashes(words, owner, place)
            later = rp.first_holders(window, ids[owner])
            t, f, c = rp.spans_of(owner[later], place[later])
            yield answer(ids[t], tags[t], f, c)
            owner, place, window = owner[~later], place[~later], window[~later]
            part = ((window >> np.uint64(40)) % np.uint64(parts)).astype(np.int32)
            yield rp.pack(part, ids[owner], tags[owner], False, names, {"window": window, "first": place.astype("<u4")})

    def answer(ids, tags, first, count):
        return rp.pack(rp.document_part(ids, tags, parts), ids, tags, True, names, {"first": first, "count": count})

    def window_hashes(words, owner, place):
        out = np.empty(len(owner), np.uint64)
        at, low = words.offsets[owner] + place, 0
        while low < len(at):
            high = max(low + 1, int(np.searchsorted(at, at[low] + ta.PIECE)))
            base = int(at[low])
            part = words.hashes[base:int(at[high - 1]) + length]
            out[low:high] = ta.span_hashes(part, at[low:high] - base, at[low:high] - base + length)
            low = high
        return out

    def settle(batches):
        kept = ["part", "answer", *rp.PACKED, *rp.SPANS]
        kinds = pa.schema([("part", pa.int32()), ("answer", pa.bool_()), *((k, pa.binary()) for k in kept[2:])])
        for _, rows in rp.by_part(batches):
            yield pa.RecordBatch.from_pylist([{k: r[k] for k in kept} for r in rows if r["answer"]], kinds)
            rows = [r for r in rows if not r["answer"]]
            if rows:
                ids, tags, window, first = rp.unpack(rows, ASKED)
                later = rp.first_holders(window, ids)
                i, g = ids[later], tags[later]
                yield rp.pack(rp.document_part(i, g, parts), i, g, True, list(rp.SPANS), {
                    "first": first[later], "count": np.ones(len(i), "<u4")})

    found = texts.join(rp.settled_runs(texts, parts, rp.Words, length), rp.KEY)
    return rp.gathered(rp.exchange(found.mapInArrow(extend, rp.schema(names)), parts, settle, rp.schema(list(rp.SPANS))),
                       parts, rp.SPANS)


def drop_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``doc_id, text, n_words, n_removed`` for every row: the text without the words covered by
    a passage of ``min_words`` words that also starts in a document with a smaller doc_id.

    Kept words are joined by one space. Passages are judged on the input, not on what is left.
    Null and empty texts have no words and come back empty; a null doc_id counts as the largest,
    and rows that repeat a doc_id do not count as earlier than each other.
    """
    texts, parts = rp.dealt(docs)

    def cut(batches):
        for batch in batches:
            words = rp.Words(rp.plain(batch.column("text")))
            (first, each), (count, _) = (rp.column_values(batch, k, rp.SPANS[k]) for k in rp.SPANS)
            gone = rp.covered(words.offsets, first.astype(np.int64), count.astype(np.int64), each, min_words)
            removed = np.add.reduceat(np.append(gone, False).astype(np.int64), words.offsets[:-1]) if len(each) else np.zeros(0, np.int64)
            n = np.diff(words.offsets)
            removed[n == 0] = 0
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), kept_text(words, ~gone), pa.array(n), pa.array(removed)],
                ["doc_id", "text", "n_words", "n_removed"])

    def kept_text(words, kept):
        """Kept words, each after a space, as one buffer; a text begins after its first space."""
        starts, sizes = words.starts[kept], words.ends[kept] - words.starts[kept]
        ends = np.cumsum(sizes + 1)
        data = np.full(int(ends[-1]) if len(ends) else 0, 32, np.uint8)
        data[ta.ranges(ends - sizes, sizes)] = words.data[ta.ranges(starts, sizes)]
        edges = np.append(0, ends)[np.append(0, np.cumsum(kept))[words.offsets]]
        return pa.array([data[a + 1:b].tobytes().decode() for a, b in zip(edges, edges[1:])], pa.string())

    return texts.join(repeated_word_spans(texts, parts, min_words), rp.KEY, "left").mapInArrow(
        cut, "doc_id long, text string, n_words long, n_removed long")


def passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: words, words removed, and the SHA-256 of the kept text."""
    kept = drop_repeated_passages(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
