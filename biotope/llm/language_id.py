"""Language of documents from the languages of their words.

A conditional random field labels every word of every text, also where languages alternate; a
document has the language with the largest share of its words' probability.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from biotope.llm import crf
from biotope.llm import text_arrays as ta
from biotope.llm.rows import row_text
from biotope.sources.tables import read_table

#: Labelled documents that a model is fitted to, for each language; chosen by a hash of their id.
TRAINING_DOCS = 250
UNKNOWN = "und"


def held_out() -> Column:
    """Whether a document is kept for tests: a quarter of all ids; never a null one."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def fit(docs: DataFrame, per_language: int = TRAINING_DOCS) -> crf.Model | None:
    """A model from labelled documents that are not held out, or None if there are none."""
    labelled = docs.where(~held_out() & F.col("lang").isNotNull() & F.col("text").isNotNull() & F.col("doc_id").isNotNull())
    order = F.struct(F.xxhash64("doc_id"), F.col("doc_id"))
    ids = _smallest(labelled, order, per_language)
    sample = labelled.join(F.broadcast(ids), ["lang", "doc_id"]).select("doc_id", "lang", "text")
    fitted = (sample.repartition(1).sortWithinPartitions("doc_id", "lang", "text")
              .mapInArrow(_train, "labels array<string>, features binary, transitions binary").collect())
    if not fitted:
        return None
    labels, *weights = fitted[0]
    features, transitions = (np.frombuffer(w, np.float32).reshape(-1, len(labels)) for w in weights)
    return crf.Model(labels, features, transitions)


def _train(batches):
    """Fit the model in one task, whose input is the bounded sample; only its weights leave it."""
    rows = [r for batch in batches for r in batch.to_pylist()]
    if rows:
        model = crf.train([r["text"].encode() for r in rows], [r["lang"] for r in rows])
        yield pa.RecordBatch.from_pylist([{"labels": model.labels, "features": model.features.tobytes(), "transitions": model.transitions.tobytes()}])


def _smallest(labelled: DataFrame, order: Column, n: int) -> DataFrame:
    """Ids of the first ``n`` documents of each language in ``order``. Languages are few; each is
    found by a top-n that keeps n rows a task."""
    languages = [r.lang for r in labelled.select("lang").distinct().orderBy("lang").collect()]
    tops = [labelled.where(F.col("lang") == x).select("lang", "doc_id").orderBy(order).limit(n) for x in languages]
    found = labelled.select("lang", "doc_id").limit(0)
    for top in tops:
        found = found.union(top)
    return found.distinct()


def predicted(rows: DataFrame, model: crf.Model | None) -> DataFrame:
    """``rows`` without ``text`` and ``letters``, with ``lang_pred`` and ``score``. Only the column ``text`` is looked at; a text that is null
    or has no letter is ``und`` with score 0."""
    others = [c for c in rows.columns if c not in ("text", "letters")]

    def label(batches):
        for batch in batches:
            data, offsets = ta.text_arrays(batch.column("text"))
            starts, ends, offsets = ta.words(data, offsets)
            n = np.diff(offsets)
            shares = np.zeros((len(n), len(model.labels)))
            at = 0
            while at < len(n):  # a few megabytes of text at a time
                to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + 100_000, "right")) - 1)
                low, high = offsets[at], offsets[to]
                if high > low:
                    base = starts[low]
                    buckets, begins = crf.word_features(data[base:ends[high - 1]], starts[low:high] - base, ends[low:high] - base)
                    found = crf.marginals(crf.emissions(model, buckets, begins), crf.chains(n[at:to]), model.transitions)
                    sums = np.vstack([np.zeros(found.shape[1]), np.cumsum(found, axis=0, dtype=np.float64)])
                    shares[at:to] = np.diff(sums[offsets[at:to + 1] - low], axis=0) / np.maximum(n[at:to], 1)[:, None]
                at = to
            known = batch.column("letters").to_numpy(zero_copy_only=False) & (n > 0)
            names = np.array([*model.labels, UNKNOWN], object)[np.where(known, shares.argmax(axis=1), len(model.labels))]
            score = np.where(known, np.clip(shares.max(axis=1), 0, 1), 0.0)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), pa.array(names, pa.string()), pa.array(score)],
                                             [*others, "lang_pred", "score"])

    if model is None:
        return rows.drop("text", "letters").withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    kinds = T.StructType([rows.schema[c] for c in others]).add("lang_pred", "string").add("score", "double")
    return rows.mapInArrow(label, kinds)


def _letters() -> Column:
    return F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))


def keep_known_languages(docs: DataFrame) -> DataFrame:
    """``docs`` with ``lang`` set to the predicted language, without rows in no language: null texts
    and texts without any letter. Other columns stay as they are. Without labelled documents
    nothing can be predicted, and ``lang`` stays as it is.
    """
    model = fit(docs)
    if model is None:
        return docs.where(_letters())
    rows = docs.select(F.struct("*").alias("row"), row_text().alias("text"), _letters().alias("letters"))
    return predicted(rows, model).where(F.col("lang_pred") != UNKNOWN).select(
        *[(F.col("lang_pred") if c == "lang" else F.col("row").getField(c)).alias(c) for c in docs.columns])


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: whether it was held out of the fit, its predicted language, and the share of
    its words' probability that this language has."""
    docs = read_table(spark, data_dir, "documents")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), held_out().alias("held_out"), row_text().alias("text"), _letters().alias("letters"))
    return predicted(rows, fit(docs)).select("doc_id", "held_out", "lang_pred", "score")
