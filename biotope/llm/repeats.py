"""Finding passages that several documents share, without comparing pairs of documents.

A passage is a window of ``length`` symbols (bytes or words). Consecutive windows with the same
minimiser form a run; equal windows have equal minimisers, so only runs with one minimiser can
hold equal windows. Runs are settled in two exchanges:

1. By minimiser: a run whose whole stretch of text an earlier document also holds is *repeated*
   throughout; a run whose minimiser stands in different stretches is *open*; all others are unique.
2. Open runs are compared window by window, by the methods of the jobs that use this module.

What is exchanged are packed NumPy columns, one row for each task and target. Every task first
settles what it can see itself and asks only for the first holder of a stretch, so a passage that
a third of all documents hold costs a few bytes a task, not a row a document. Documents are
dealt out by key once, and all later steps read that same exchange. Their texts are most of what it
stores, so they are compressed before it, better than the exchange does by itself.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biotope.llm import text_arrays as ta
from biotope.llm.rows import row_id, row_text

KEY = ["id", "tag"]
PACKED = ["ids", "tags", "counts"]
REPEATED, OPEN = 0, 1


def compressed(data: bytes | pa.Buffer) -> bytes:
    """``data`` compressed, after its size in four bytes."""
    return len(data).to_bytes(4, "little") + pa.compress(data, "zstd", asbytes=True)


def expanded(data: bytes) -> bytes:
    """The bytes that ``compressed`` was given."""
    return pa.decompress(memoryview(data)[4:], int.from_bytes(data[:4], "little"), "zstd", asbytes=True)


def plain(column: pa.Array) -> pa.Array:
    """A column of compressed texts as the texts' UTF-8 bytes."""
    return pa.array([expanded(text) for text in column.to_pylist()], pa.large_binary())


def dealt(docs: DataFrame) -> tuple[DataFrame, int]:
    """``doc_id, id, tag, text`` spread over tasks by key, with compressed texts, and the number of tasks."""

    def compress(batches):
        for batch in batches:
            texts = pa.array([compressed(text) for text in batch.column("text").to_pylist()], pa.binary())
            yield batch.set_column(batch.schema.get_field_index("text"), "text", texts)

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), row_id().alias("id"),
                       F.xxhash64(row_text()).bitwiseAND(F.lit(2**31 - 1)).cast("int").alias("tag"),
                       row_text().cast("binary").alias("text"))
    return rows.mapInArrow(compress, "doc_id long, id long not null, tag int not null, text binary not null").repartition(parts, *KEY), parts


class Words:
    """A batch of texts as sequences of words."""

    gram = 8

    def __init__(self, column: pa.Array):
        self.data, self.bytes = ta.text_arrays(column)
        self.starts, self.ends, self.offsets = ta.words(self.data, self.bytes)
        self.hashes = ta.word_hashes(self.data, self.starts, self.ends)

    def symbols(self, low: int, high: int) -> np.ndarray:
        return self.hashes[low:high]

    def grams(self, symbols: np.ndarray, low: int, high: int) -> np.ndarray:
        at = np.arange(len(symbols) - self.gram + 1)
        return ta.span_hashes(symbols, at, at + self.gram)


class Bytes:
    """A batch of texts as sequences of UTF-8 bytes."""

    gram = 20

    def __init__(self, column: pa.Array):
        self.data, self.offsets = ta.text_arrays(column)

    def symbols(self, low: int, high: int) -> np.ndarray:
        return ta.byte_hash_symbols(self.data[low:high])

    def grams(self, symbols: np.ndarray, low: int, high: int) -> np.ndarray:
        padded = np.zeros(high - low + 8, np.uint8)
        padded[:high - low] = self.data[low:high]
        eight = np.ascontiguousarray(np.ndarray((high - low,), "<u8", buffer=padded, strides=(1,)))
        n = high - low - self.gram + 1
        rest = eight[self.gram - 8:][:n] * np.uint64(0xC2B2AE3D27D4EB4F)
        middle = eight[8:][:n] * np.uint64(0x9E3779B97F4A7C15)
        return ta.mixed(eight[:n] * np.uint64(0xD6E8FEB86659FD93) + (middle ^ middle >> np.uint64(31)) + (rest ^ rest >> np.uint64(29)))


def runs(texts: Words | Bytes, length: int) -> tuple[np.ndarray, ...]:
    """For every run of windows: text number, first window (counted in its text), windows,
    hash of the minimiser, hash of the whole stretch."""
    found = [(np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2]
    for text, first, count in ta.pieces(texts.offsets, length):
        low, high = int(first[0]), int((first + count).max()) + length - 1
        symbols = texts.symbols(low, high)
        grams = texts.grams(symbols, low, high)
        at, size, place = ta.seed_runs(grams, first - low, count, length - texts.gram + 1)
        owner = text[np.searchsorted(first, at + low, "right") - 1]
        found.append((owner, at + low - texts.offsets[owner], size, grams[place], ta.span_hashes(symbols, at, at + size + length - 1)))
    return tuple(map(np.concatenate, zip(*found)))


def _bytes(values: np.ndarray) -> bytes:
    """Little-endian bytes, all lowest ones first: small numbers then compress to almost nothing."""
    return values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def _values(data: bytes, kind: str) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).ravel()


def pack(part: np.ndarray, ids: np.ndarray, tags: np.ndarray, answer: bool, names: list[str],
         columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """One row for each target ``part``: its entries, with documents stored once for each run of
    entries. Columns in ``names`` that are not given stay null."""
    order = np.argsort(part.astype(np.uint16) if len(part) and part.max() < 2**16 else part, kind="stable")
    part, ids, tags = part[order], ids[order], tags[order]
    columns = {k: v[order] for k, v in columns.items()}
    heads = np.flatnonzero(np.diff(part, prepend=-1) | np.diff(ids, prepend=-1) | np.diff(tags, prepend=-1)) if len(part) else np.zeros(0, int)
    counts = np.diff(heads, append=len(part)).astype(np.uint32)
    edges = np.flatnonzero(np.diff(part, prepend=-1))
    out: dict[str, list] = {k: [] for k in ["part", "answer", *PACKED, *names]}
    for low, high in zip(edges, [*edges[1:], len(part)]):
        a, b = np.searchsorted(heads, (low, high))
        out["part"].append(int(part[low]))
        out["answer"].append(answer)
        out["ids"].append(_bytes(ids[heads[a:b]]))
        out["tags"].append(_bytes(tags[heads[a:b]]))
        out["counts"].append(_bytes(counts[a:b]))
        for k in names:
            out[k].append(_bytes(columns[k][low:high]) if k in columns else None)
    kinds = {"part": pa.int32(), "answer": pa.bool_()}
    return pa.RecordBatch.from_arrays([pa.array(v, kinds.get(k, pa.binary())) for k, v in out.items()], list(out))


def unpack(rows: list[dict], kinds: dict[str, str]) -> tuple[np.ndarray, ...]:
    """ids, tags and the columns of ``kinds`` of all entries in ``rows``."""
    counts = np.concatenate([_values(r["counts"], "<u4") for r in rows])
    head = [np.repeat(np.concatenate([_values(r[k], t) for r in rows]), counts) for k, t in (("ids", "<i8"), ("tags", "<i4"))]
    return *head, *(np.concatenate([_values(r[k], t) for r in rows]) for k, t in kinds.items())


def schema(names: list[str]) -> str:
    return ", ".join(["part int, answer boolean", *(f"{k} binary" for k in [*PACKED, *names])])


def by_part(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[dict]]]:
    """Packed rows of one part at a time; the input is sorted by part."""
    rows = ({k: v for k, v in row.items()} for batch in batches for row in batch.to_pylist())
    for part, group in groupby(rows, key=lambda r: r["part"]):
        yield part, list(group)


def exchange(packed: DataFrame, parts: int, step: Callable, out: str) -> DataFrame:
    """Bring the rows of each part together and run ``step`` on them."""
    return packed.repartition(parts, "part").sortWithinPartitions("part").mapInArrow(step, out)


def first_holders(keys: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For every entry, whether an entry with the same key has a smaller id."""
    if not len(keys):
        return np.zeros(0, bool)
    order = np.argsort(keys, kind="stable")
    heads = np.flatnonzero(np.append(True, np.diff(keys[order]) != 0))
    least = np.repeat(np.minimum.reduceat(ids[order], heads), np.diff(heads, append=len(keys)))
    later = np.empty(len(keys), bool)
    later[order] = ids[order] > least
    return later


def document_part(ids: np.ndarray, tags: np.ndarray, parts: int) -> np.ndarray:
    return (ta.mixed(ids.view(np.uint64) + tags.astype(np.uint64)) % np.uint64(parts)).astype(np.int32)


ANSWERS = {"first": "<u4", "count": "<u4", "state": "u1", "shard": "<u4"}
ASKED = {"seed": "<u4", "stretch": "<u4", "first": "<u4", "count": "<u4"}


def crowded(seed: np.ndarray, count: np.ndarray, length: int, room: int) -> tuple[np.ndarray, int]:
    """Which open runs have a minimiser whose stretches exceed ``room`` symbols, and the number of
    shards of that size that all windows of these runs fill."""
    _, own = np.unique(seed, return_inverse=True)
    many = np.bincount(own, count + float(length - 1))[own] > room if len(seed) else np.zeros(0, bool)
    return many, -(-int(count[many].sum(dtype=np.int64)) * length // room)


def settled_runs(texts: DataFrame, parts: int, reader: type, length: int, room: int | None = None) -> DataFrame:
    """``id, tag, first, count, state, shard``: for each document with repeated or open runs these
    runs, as packed columns. ``shard`` is the part in which the run's minimiser was met. If ``room``
    is given, ``parts`` times the number of shards to deal its windows to is added for a crowded one."""
    names = list(ASKED | ANSWERS)

    def ask(batches):
        for batch in batches:
            ids, tags = (batch.column(k).to_numpy(zero_copy_only=False) for k in KEY)
            text, first, count, seed, stretch = runs(reader(plain(batch.column("text"))), length)
            later = first_holders(stretch, ids[text])
            for answer, chosen in ((True, later), (False, ~later)):
                t, i, g = text[chosen], ids[text[chosen]], tags[text[chosen]]
                where = {"first": first[chosen].astype("<u4"), "count": count[chosen].astype("<u4")}
                if answer:
                    where |= {"state": np.full(len(t), REPEATED, "u1"), "shard": np.zeros(len(t), "<u4")}
                    yield pack(document_part(i, g, parts), i, g, True, names, where)
                else:
                    where |= {"seed": seed[chosen].astype("<u4"), "stretch": stretch[chosen].astype("<u4")}
                    yield pack(((seed[chosen] >> np.uint64(32)) % np.uint64(parts)).astype(np.int32), i, g, False, names, where)

    def settle(batches):
        for part, rows in by_part(batches):
            for row in rows:
                if row["answer"]:
                    yield pa.RecordBatch.from_pylist([{k: row[k] for k in ["part", "answer", *PACKED, *ANSWERS]}], answer_schema)
            rows = [r for r in rows if not r["answer"]]
            if not rows:
                continue
            ids, tags, seed, stretch, first, count = unpack(rows, ASKED)
            keys = seed.astype(np.uint64) << np.uint64(32) | stretch
            later = first_holders(keys, ids)
            pairs = np.unique(keys) >> np.uint64(32)
            several = pairs[1:][pairs[1:] == pairs[:-1]]
            chosen = later | np.isin(seed, several.astype(np.uint32))
            shard = np.full(len(ids), part, "<u4")
            if room:
                unsettled = np.flatnonzero(chosen & ~later)
                many, shards = crowded(seed[unsettled], count[unsettled], length, room)
                shard[unsettled[many]] += np.uint32(parts * shards)
            i, g = ids[chosen], tags[chosen]
            yield pack(document_part(i, g, parts), i, g, True, list(ANSWERS), {
                "first": first[chosen], "count": count[chosen], "state": np.where(later[chosen], REPEATED, OPEN).astype("u1"),
                "shard": shard[chosen]})

    answer_schema = pa.schema([("part", pa.int32()), ("answer", pa.bool_()), *((k, pa.binary()) for k in [*PACKED, *ANSWERS])])
    return gathered(exchange(texts.mapInArrow(ask, schema(names)), parts, settle, schema(list(ANSWERS))), parts, ANSWERS)


def gathered(answers: DataFrame, parts: int, kinds: dict[str, str]) -> DataFrame:
    """Answers of all tasks as one row for each document: ``id, tag`` and a binary column of
    plain values for each of ``kinds``."""

    def gather(batches):
        for _, rows in by_part(batches):
            ids, tags, *values = unpack(rows, kinds)
            if not len(ids):
                continue
            order = np.lexsort((values[0], tags, ids))
            ids, tags = ids[order], tags[order]
            heads = np.flatnonzero(np.diff(ids, prepend=ids[0] - 1) | np.append(1, np.diff(tags)))
            edges = np.append(heads, len(ids))
            columns = [pa.array(ids[heads]), pa.array(tags[heads])]
            for v in values:
                v = v[order]
                columns.append(pa.Array.from_buffers(pa.binary(), len(heads), [
                    None, pa.py_buffer((edges * v.itemsize).astype(np.int32)), pa.py_buffer(v.tobytes())]))
            yield pa.RecordBatch.from_arrays(columns, [*KEY, *kinds])

    return exchange(answers, parts, gather, ", ".join(["id long, tag int", *(f"{k} binary" for k in kinds)]))


def column_values(batch: pa.RecordBatch, name: str, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """Plain values of a binary column of all rows, and how many each row has (0 for null)."""
    column = batch.column(name).fill_null(b"").cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return np.frombuffer(data.tobytes(), kind), np.diff(offsets) // np.dtype(kind).itemsize


SPANS = {"first": "<u4", "count": "<u4"}


def spans_of(texts: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Single windows (text number and place, sorted) as runs: text, first, count."""
    heads = np.flatnonzero((np.diff(places, prepend=-9) != 1) | (np.diff(texts, prepend=-1) != 0))
    return texts[heads], places[heads].astype("<u4"), np.diff(heads, append=len(places)).astype("<u4")


def covered(offsets: np.ndarray, first: np.ndarray, count: np.ndarray, each: np.ndarray, length: int) -> np.ndarray:
    """Which symbols of a batch lie inside the given windows; ``each`` is the number of spans of a text."""
    base = np.repeat(offsets[:-1], each)
    change = np.zeros(int(offsets[-1]) + 1, np.int32)
    np.add.at(change, base + first, 1)
    np.add.at(change, base + first + count + (length - 1), -1)
    return np.cumsum(change[:-1]) > 0
