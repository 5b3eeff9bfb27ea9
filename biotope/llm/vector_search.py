"""Approximate nearest neighbours with a forest of sorted hash strings.

Every tree labels a vector with the sides of 64 random planes it lies on, and keeps the labels
sorted. A query descends in all trees to the entries that share its longest prefix, then ascends
in all trees at once, a bit at a time, until enough candidates share the shorter prefix. These
are ranked by their exact cosine. The index is kept in blocks, each with its own forest; a query
goes to every block and keeps the best of all.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from biotope.sources.tables import checkpointed, read_table

TREES = 24
BITS = 64
#: Vectors of a block; its forest fits easily in one task.
BLOCK_VECTORS = 4_000
#: Entries met in all trees, as a multiple of the block's vectors, at which the ascent ends.
#: Vectors without close neighbours need this many for a recall above 0.9.
ENTRIES = 1.2


class Forest:
    """Sorted labels of a block of vectors in every tree."""

    def __init__(self, vectors: np.ndarray, trees: int = TREES, seed: int = 3):
        self.vectors = vectors
        self.planes = np.random.default_rng(seed).standard_normal((trees, vectors.shape[1], BITS))
        labels = [self.label(vectors, t) for t in range(trees)]
        self.order = [np.argsort(x, kind="stable") for x in labels]
        self.sorted = [x[o] for x, o in zip(labels, self.order)]

    def label(self, vectors: np.ndarray, tree: int) -> np.ndarray:
        return np.packbits(vectors @ self.planes[tree] > 0, axis=1).view(">u8").astype(np.uint64).ravel()

    def candidates(self, queries: np.ndarray, enough: float, fewest: int):
        """For each query the places of all vectors that share the prefix at which its ascent ends.

        It ends when ``enough`` entries are met in all trees and ``fewest`` vectors in one of them, or
        with the whole block. The query itself and its copies, which every tree has beside it, count
        as entries only if they alone are ``fewest``.
        """
        labels = [self.label(queries, t) for t in range(len(self.order))]
        low, high = (np.zeros((len(labels), len(queries)), np.int64) for _ in range(2))
        rising = np.arange(len(queries))
        for bits in range(BITS, -1, -1):
            rest = np.uint64(2 ** (BITS - bits) - 1)
            for t, own in enumerate(labels):
                low[t, rising] = np.searchsorted(self.sorted[t], own[rising] & ~rest, "left")
                high[t, rising] = np.searchsorted(self.sorted[t], own[rising] | rest, "right")
            met = (high - low)[:, rising]
            if bits == BITS:
                wanted = enough + np.where(met.max(axis=0) < fewest, met.sum(axis=0), 0)
            rising = rising[(met.sum(axis=0) < wanted[rising]) | (met.max(axis=0) < fewest)]
            if not len(rising):
                break
        for q in range(len(queries)):
            met = np.zeros(len(self.vectors), bool)
            for t, order in enumerate(self.order):
                met[order[low[t, q]:high[t, q]]] = True
            yield np.flatnonzero(met)


def _search(k: int):
    def search(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        out = {"query_id": [], "vec_id": [], "score": []}
        if vectors.num_rows and queries.num_rows:
            ids, asked = vectors["vec_id"].to_numpy(), queries["query_id"].to_numpy()
            base, wanted = (np.array(t["embedding"].to_pylist(), np.float64) for t in (vectors, queries))
            size, wanted_size = np.sqrt((base * base).sum(axis=1)), np.sqrt((wanted * wanted).sum(axis=1))
            forest = Forest(base)
            # So many vectors always belong to k ids besides the query's own.
            fewest = k * int(np.unique(ids, return_counts=True)[1].max()) + 1
            for q, near in enumerate(forest.candidates(wanted, ENTRIES * len(ids), fewest)):
                near = near[ids[near] != asked[q]]
                score = (base[near] * wanted[q]).sum(axis=1) / (size[near] * wanted_size[q])
                best = np.lexsort((ids[near], -score))
                best = best[np.sort(np.unique(ids[near[best]], return_index=True)[1])[:k]]
                out["query_id"] += [asked[q]] * len(best)
                out["vec_id"] += ids[near[best]].tolist()
                out["score"] += score[best].tolist()
        return pa.table(out, pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]))

    return search


def usable(vectors: DataFrame) -> DataFrame:
    """Distinct ``vec_id, embedding`` (doubles) that have a direction: no null or non-finite component
    and not all zero. Rows without vec_id take no part."""
    fine = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
            .where(F.col("vec_id").isNotNull() & fine & F.exists("embedding", lambda x: x != 0)).distinct())


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each of ``queries`` its ``k`` nearest of ``vectors`` by
    cosine, without itself; ties go to the smaller vec_id. Both have ``vec_id, embedding``.

    Vectors are compared with those of the same length only. An id that is given with several
    vectors counts with each of them as a candidate; as a query with the best of each.
    """
    vectors = checkpointed(usable(vectors))
    size = F.size("embedding").alias("size")
    blocks = vectors.groupBy(size).agg(F.ceil(F.count("*") / BLOCK_VECTORS).alias("blocks"))
    placed = vectors.withColumn("size", size).join(F.broadcast(blocks), "size").withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks"))
    asked = (usable(queries).withColumn("size", size).join(blocks, "size")
             .select(F.col("vec_id").alias("query_id"), "embedding", "size", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block")))
    found = placed.groupBy("size", "block").cogroup(asked.groupBy("size", "block")).applyInArrow(
        _search(k), "query_id long, vec_id long, score double")
    best = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector of ``embeddings``, searched among all."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"))
