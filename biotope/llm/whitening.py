"""Whitening: vectors in uncorrelated coordinates of variance one, the directions of most variance first.

Tasks add up sums and centred products of the distinct vectors; only numbers for each pair of dimensions
leave them. The leading eigenvectors of that covariance then travel to the tasks that project the rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from biotope.llm.eigen import leading_eigenvectors
from biotope.sources.tables import read_table, run_dir

COMPONENTS = 16
#: Entries are rounded down to steps of 1 / STEPS and shifted to be positive.
STEPS, SHIFT = 64, 1_000_000
#: Variances below this share of the largest count as none: there is no direction to whiten.
NO_VARIANCE = 1e-12


@dataclass(frozen=True)
class Whitening:
    """What a set of distinct vectors is whitened by. ``sums`` are its exact sums in each dimension, ``components`` the
    eigenvectors of its covariance as rows, and ``identity_error`` how far its whitened covariance is from the identity."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float = float("nan")

    def centred(self, x: np.ndarray) -> np.ndarray:
        """Differences from the mean, times ``n``; exact."""
        return self.n * x - self.sums

    def project(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) / self.n @ self.components.T / np.sqrt(self.variances)


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its entries are finite numbers."""
    finite = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))
    return F.coalesce(vector.isNotNull() & (F.size(vector) > 0) & F.forall(vector, finite), F.lit(False))


def stepped(vector: Column) -> Column:
    """The vector in whole steps."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS).cast("long") + SHIFT)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _sums(vectors: DataFrame) -> np.ndarray:
    def add(batches):
        total = 0
        for batch in batches:
            total = total + _matrix(batch.column("x")).sum(axis=0)
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(total)], ["at", "total"])

    parts = vectors.select("x").mapInArrow(add, "at int, total long").groupBy("at").agg(F.sum("total").alias("total"))
    return np.array([r.total for r in parts.orderBy("at").collect()], np.int64)


def _covariance(vectors: DataFrame, n: int, centred) -> np.ndarray:
    """Mean products of what ``centred`` makes of the vectors; it subtracts the mean before anything is multiplied."""

    def add(batches):
        total = 0
        for batch in batches:
            c = centred(_matrix(batch.column("x")))
            total = total + c.T @ c
        if np.ndim(total):
            i, j = np.triu_indices(len(total))
            yield pa.RecordBatch.from_arrays([pa.array(i.astype(np.int32)), pa.array(j.astype(np.int32)), pa.array(total[i, j])], ["i", "j", "total"])

    parts = vectors.select("x").mapInArrow(add, "i int, j int, total double").groupBy("i", "j").agg(F.sum("total").alias("total")).toArrow()
    i, j, total = (parts.column(c).to_numpy() for c in ("i", "j", "total"))
    found = np.zeros((i.max(initial=-1) + 1,) * 2)
    found[i, j] = found[j, i] = total / max(n, 1)
    return found


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """What to whiten the long vectors ``x`` by, all of one length. Equal vectors count once. None if there are
    no two different vectors."""
    spark = vectors.sparkSession
    path = run_dir(spark, "distinct_vectors")
    vectors.select("x").distinct().write.parquet(path)
    distinct = spark.read.parquet(path)
    n = distinct.count()
    if n < 2:
        return None
    plain = Whitening(n, _sums(distinct), np.zeros((0, 0)), np.zeros(0), 0.0)
    covariance = _covariance(distinct, n, lambda x: plain.centred(x) / n)
    variances, directions = leading_eigenvectors(covariance, components)
    real = variances > NO_VARIANCE * variances[0]
    model = Whitening(n, plain.sums, directions[real], variances[real], float(np.trace(covariance)))
    whitened = _covariance(distinct, n, model.project)
    return Whitening(n, model.sums, model.components, model.variances, model.total_variance, float(np.abs(whitened - np.eye(len(whitened))).max()))


def projected(rows: DataFrame, model: Whitening) -> DataFrame:
    """``rows`` with ``x`` replaced by ``whitened`` (one number a component) and ``deviation``, the exact squared distance
    from the mean times n * n; null where that passes the range of a long."""
    others = [c for c in rows.columns if c != "x"]

    def project(batches):
        for batch in batches:
            x = _matrix(batch.column("x"))
            if not len(x):
                continue
            off = model.centred(x)
            fits = (off.astype(float) ** 2).sum(axis=1) < 2.0**63 * (1 - 1e-9)
            whitened = model.project(x)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1, dtype=np.int32) * whitened.shape[1]), pa.array(whitened.ravel()))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), lists, pa.array((off * off).sum(axis=1), mask=~fits)],
                                             [*others, "whitened", "deviation"])

    kinds = T.StructType([rows.schema[c] for c in others]).add("whitened", T.ArrayType(T.DoubleType())).add("deviation", "long")
    return rows.mapInArrow(project, kinds)


def whitened_vectors(vectors: DataFrame, column: str = "embedding", components: int = COMPONENTS) -> tuple[DataFrame, Whitening | None]:
    """``vectors`` as ``row`` (the input row without the vector), ``whitened`` and ``deviation``, and what they were whitened by.

    Rows whose vector is null, empty or holds null or non-finite entries are left out. So are vectors of
    another length than most have (the longer one, if two are equally common). There are fewer components
    than asked for when the vectors vary in fewer directions; without any variance there are no rows.
    """
    good = vectors.where(usable(F.col(column)))
    common = good.groupBy(F.size(column).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    rows = good.where(F.size(column) == (common.length if common else 0)).select(
        F.struct(*[c for c in vectors.columns if c != column]).alias("row"), stepped(F.col(column)).alias("x"))
    model = fit(rows, components)
    if model is None:
        return rows.limit(0).select("row", F.array().cast("array<double>").alias("whitened"), F.lit(0).cast("long").alias("deviation")), None
    return projected(rows, model), model


def whitening_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector of ``embeddings`` in its 16 whitened coordinates, one row for each, with the share of all
    variance that a component explains."""
    rows, model = whitened_vectors(read_table(spark, data_dir, "embeddings"))
    shares = [] if model is None else (model.variances / model.total_variance).tolist()
    explained = F.array(*map(F.lit, shares)).cast("array<double>")
    return rows.select("row.vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        F.col("vec_id").cast("long").alias("vec_id"), (F.col("at") + 1).alias("component"), F.lit(model.n if model else 0).cast("long").alias("n"),
        "deviation", "whitened", F.get(explained, "at").alias("explained"),
        F.lit(model.identity_error if model else 0.0).alias("identity_error"))
