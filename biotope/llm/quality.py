"""Text quality from labelled examples.

A logistic regression over hashed word n-grams, fitted online by follow-the-regularised-leader updates, one
document at a time: every weight has its own learning rate, and weights with little evidence stay exactly
zero. A document's score is a sparse dot product with the weights.

A token is a run of letters and digits or a run of other characters. Features are single tokens, pairs of
neighbours, and marks for tokens that repeat one of the two tokens before them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from biotope.llm import text_arrays as ta
from biotope.llm.rows import row_text
from biotope.sources.tables import read_table

#: Labelled documents that a model is fitted to at most; chosen by a hash of their id.
TRAINING_DOCS = 8000
#: Times that the fit reads them.
ROUNDS = 2
#: Features are hashed to this many bits.
BITS = 18
#: Learning rate, its smoothing, and the evidence below which a weight is zero.
ALPHA, BETA, L1 = 0.5, 1.0, 0.0005
#: Score of every document when there are no labels.
NO_MODEL = 0.5
THRESHOLD = 0.3
#: 0 for white space, 1 for letters and digits (every byte beyond ASCII counts as one), 2 for the rest.
KIND = np.full(256, 2, np.uint8)
KIND[[*b"0123456789", *range(65, 91), *range(97, 123), *range(128, 256)]] = 1
KIND[ta.SPACE] = 0


def held_out() -> Column:
    """Whether a document is kept for tests: a fifth of all ids; never a null one."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, feature and value of every feature that a text has. A text's values have length 1."""
    data, offsets = ta.text_arrays(texts)
    kind = KIND[data]
    begins = np.diff(kind, prepend=np.uint8(0)) != 0
    begins[offsets[:-1][offsets[:-1] < len(data)]] = True
    starts = np.flatnonzero(begins)
    ends = np.append(starts[1:], len(data))[:len(starts)]
    solid = kind[starts] > 0
    starts, ends = starts[solid], ends[solid]
    tokens = ta.word_hashes(data, starts, ends)
    text = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(starts, offsets)))
    near, far = text[1:] == text[:-1], text[2:] == text[:-2]
    found = [tokens, ta.mixed(tokens[:-1] * np.uint64(3) + tokens[1:])[near]]
    owners = [text, text[1:][near]]
    for gap, same in ((1, near), (2, far)):
        again = same & (tokens[gap:] == tokens[:-gap])
        found.append(np.repeat(ta.mixed(np.array([gap], np.uint64)), np.count_nonzero(again)))
        owners.append(text[gap:][again])
    key, n = np.unique(np.concatenate(owners) << BITS | (np.concatenate(found) >> np.uint64(64 - BITS)).astype(np.int64), return_counts=True)
    text = key >> BITS
    return text, key & ((1 << BITS) - 1), n / np.sqrt(np.bincount(text, n.astype(float) ** 2, len(texts)))[text]


def _probability(x):
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


class Leader:
    """Weights that follow the regularised leader. The last weight is the intercept."""

    def __init__(self):
        self.sums, self.squares = np.zeros((2, (1 << BITS) + 1))

    def weights(self, at=slice(None)) -> np.ndarray:
        sums = self.sums[at]
        return np.where(np.abs(sums) <= L1, 0, (np.sign(sums) * L1 - sums) * ALPHA / (BETA + np.sqrt(self.squares[at])))

    def learn(self, at: np.ndarray, values: np.ndarray, label: int) -> None:
        """One step for a document with the given features and label."""
        at, values = np.append(at, 1 << BITS), np.append(values, 1.0)
        weights = self.weights(at)
        slope = (_probability(weights @ values) - label) * values
        squares = self.squares[at]
        self.sums[at] += slope - (np.sqrt(squares + slope**2) - np.sqrt(squares)) / ALPHA * weights
        self.squares[at] = squares + slope**2


def fit(docs: DataFrame, labels: DataFrame, column: str = "quality", most: int = TRAINING_DOCS) -> np.ndarray | None:
    """Weights from the labels 0 and 1 in ``column`` of documents that are not held out, or None if there are none.

    Tasks turn whole texts into features; one task then reads them one document at a time. A label of
    any other value is ignored; a document labelled both 0 and 1 counts as both.
    """
    known = labels.where(~held_out() & F.col("doc_id").isNotNull() & F.col(column).isin(0, 1)).select("doc_id", F.col(column).cast("int").alias("label"))
    ids = known.distinct().orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(most)
    texts = (docs.select("doc_id", row_text().alias("text")).join(F.broadcast(ids), "doc_id")
             .groupBy("doc_id", "label").agg(F.min("text").alias("text")))

    def describe(batches):
        for batch in (part for whole in batches for part in ta.slices(whole, "text")):
            text, at, values = features(batch.column("text"))
            cuts = np.searchsorted(text, np.arange(batch.num_rows + 1))
            pairs = list(zip(cuts, cuts[1:]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("label"), pa.array([at[a:b].astype(np.int32).tobytes() for a, b in pairs], pa.binary()),
                 pa.array([values[a:b].astype(np.float32).tobytes() for a, b in pairs], pa.binary())], ["doc_id", "label", "at", "values"])

    def learn(batches):
        leader = Leader()
        seen = 0
        for batch in batches:
            for label, at, values in zip(*(batch.column(c).to_pylist() for c in ("label", "at", "values"))):
                leader.learn(np.frombuffer(at, np.int32), np.frombuffer(values, np.float32).astype(float), label)
                seen += 1
        if seen:
            yield pa.RecordBatch.from_pydict({"weights": [leader.weights().astype(np.float32).tobytes()]})

    kinds = T.StructType([texts.schema["doc_id"], texts.schema["label"]]).add("at", "binary").add("values", "binary")
    rows = texts.mapInArrow(describe, kinds).withColumn("round", F.explode(F.sequence(F.lit(1), F.lit(ROUNDS))))
    order = ["round", F.xxhash64("doc_id", "round"), "doc_id", "label"]
    fitted = rows.repartition(1).sortWithinPartitions(*order).select("label", "at", "values").mapInArrow(learn, "weights binary").collect()
    return np.frombuffer(fitted[0].weights, np.float32).astype(float) if fitted else None


def scored(docs: DataFrame, weights: np.ndarray | None, text: str = "text", keep_text: bool = True) -> DataFrame:
    """``docs`` with ``quality_score``, the probability of label 1 by the text alone. A column of that name is
    replaced; the text itself is left out if not ``keep_text``.

    A null text counts as empty; it and texts of white space get the score of the intercept. Without
    weights every score is 0.5.
    """
    others = [c for c in docs.columns if c != "quality_score" and (keep_text or c != text)]
    if weights is None:
        return docs.select(*others, F.lit(NO_MODEL).alias("quality_score"))

    def score(batches):
        for batch in (part for whole in batches for part in ta.slices(whole, "text")):
            owner, at, values = features(batch.column("text"))
            found = _probability(np.bincount(owner, weights[at] * values, batch.num_rows) + weights[-1])
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(found)], ["row", "score"])

    rows = docs.select(F.struct(*others).alias("row"), F.coalesce(text, F.lit("")).alias("text"))
    return rows.mapInArrow(score, T.StructType([rows.schema["row"]]).add("score", "double")).select("row.*", F.col("score").alias("quality_score"))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: whether it was held out of the fit, its score, and 1 if that is at least 0.3, else 0."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = scored(docs, fit(docs, read_table(spark, data_dir, "labels")), keep_text=False)
    return found.select(F.col("doc_id").cast("long").alias("doc_id"), held_out().alias("held_out"), F.col("quality_score").alias("score"),
                        (F.col("quality_score") >= THRESHOLD).cast("int").alias("predicted"))
