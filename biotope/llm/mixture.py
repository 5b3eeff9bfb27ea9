"""Mixing sources to target weights by splitting block quotas down a tree of output shards.

Every source's documents are permuted and cut into blocks of equal size. The root of the tree
holds the exact number of blocks each source contributes; each node deals half of its blocks to
either child by a multivariate hypergeometric draw, so every shard gets a random share of every
source and all quotas add up exactly. Blocks are then given to the shards in permuted order,
and each shard is shuffled on its own. Everything runs as DataFrame operations.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from biotope.llm.rows import KEY, keyed_rows, row_id, row_text
from biotope.sources.tables import checkpointed, read_table

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3, 1, 2)
#: Words the mix takes, as a share of all words given.
SHARE = 1.5
#: No source is repeated more often than this.
MAX_EPOCHS = 2
SHARD_WORDS = 50_000_000
BLOCKS_PER_SHARD = 64
#: Documents that one task puts in order; larger sources are permuted in more pieces.
PIECE_DOCS = 20_000
SEED = 17


def _uniform(*columns) -> Column:
    """A repeatable number in [0, 1) from the given columns."""
    return F.xxhash64(F.lit(SEED), *columns).bitwiseAND(F.lit(2**53 - 1)) / F.lit(float(2**53))


def document_sizes(docs: DataFrame) -> DataFrame:
    """``doc_id, id, tag, source, size, repeats``: distinct documents with their number of words;
    rows that repeat a document are one row here and share its part in the mix."""
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), row_id().alias("id"), F.xxhash64(row_text()).alias("tag"),
                        F.col("source").cast("string").alias("source"),
                        F.regexp_count(row_text(), F.lit(WORD)).cast("long").alias("size"))
            .groupBy("doc_id", *KEY, "source", "size").agg(F.count("*").alias("repeats")))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """``source, source_no, source_size, n_docs, target``: words to take from each source.

    Sources in code point order, null last, get ``weights`` in turn and share the mix by them;
    no target exceeds MAX_EPOCHS times its source's size, and what is cut off goes to the others
    by weight. With caps taken in order of cap to weight, the first level that fits the next
    source is the common level of all uncapped ones. Works on one row per source.
    """
    order = W.orderBy(F.col("source").asc_nulls_last())
    by_cap = W.orderBy(F.col("cap") / F.col("weight"), "source_no")
    totals = sizes.groupBy("source").agg(F.sum(F.col("size") * F.col("repeats")).alias("source_size"), F.count("*").alias("n_docs"))
    every = W.partitionBy()
    weighted = (totals.withColumn("source_no", F.row_number().over(order) - 1)
                .withColumn("weight", F.get(F.array(*map(F.lit, weights)), F.col("source_no") % len(weights)))
                .withColumn("cap", MAX_EPOCHS * F.col("source_size"))
                .withColumn("total", share * F.sum("source_size").over(every)))
    before = by_cap.rowsBetween(W.unboundedPreceding, -1)
    level = (F.col("total") - F.coalesce(F.sum("cap").over(before), F.lit(0))) / F.sum("weight").over(
        by_cap.rowsBetween(W.currentRow, W.unboundedFollowing))
    fits = weighted.withColumn("level", level).withColumn("fits", F.col("level") * F.col("weight") <= F.col("cap"))
    common = F.coalesce(F.min_by("level", F.when(F.col("fits"), F.col("cap") / F.col("weight"))).over(every), F.max("level").over(every))
    return fits.withColumn("common", common).select(
        "source", "source_no", "source_size", "n_docs",
        F.least(F.col("cap").cast("double"), F.col("common") * F.col("weight")).alias("target"))


def permuted(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """``sizes`` with targets and ``before``: the words that precede a document in its source's
    random order. Each source is cut into pieces of about PIECE_DOCS documents by the random
    number that orders it, so that a large source is ordered by many tasks."""
    rows = (sizes.join(targets, sizes.source.eqNullSafe(targets.source)).drop(targets.source)
            .withColumn("u", _uniform(*KEY)).withColumn("words", F.col("size") * F.col("repeats"))
            .withColumn("piece", F.floor(F.col("u") * F.ceil(F.col("n_docs") / PIECE_DOCS))))
    pieces = rows.groupBy("source_no", "piece").agg(F.sum("words").alias("words"))
    offsets = pieces.select("source_no", "piece", (F.sum("words").over(
        W.partitionBy("source_no").orderBy("piece")) - F.col("words")).alias("offset"))
    inside = W.partitionBy("source_no", "piece").orderBy("u", *KEY)
    return (rows.withColumn("inside", F.sum("words").over(inside.rowsBetween(W.unboundedPreceding, 0)) - F.col("words"))
            .join(offsets, ["source_no", "piece"]).withColumn("before", F.col("offset") + F.col("inside")))


def _draw(side: str) -> Column:
    """Quotas of the left half of a node: the blocks are passed one by one, and each goes left
    with the chance that is left for it (a multivariate hypergeometric draw)."""
    start = F.struct(F.col("blocks").alias("rest"), F.expr("int(blocks div 2)").alias("left"), F.array().cast("array<int>").alias("drawn"))

    def source(state: Column, quota: Column) -> Column:
        inner = F.struct(state["rest"].alias("rest"), state["left"].alias("left"))
        after = F.aggregate(
            F.when(quota > 0, F.sequence(F.lit(1), quota)).otherwise(F.array().cast("array<int>")), inner,
            lambda s, _: F.struct((s["rest"] - 1).alias("rest"), (s["left"] - (
                _uniform("node", s["rest"]) * s["rest"] < s["left"]).cast("int")).alias("left")))
        return F.struct(after["rest"].alias("rest"), after["left"].alias("left"),
                        F.concat(state["drawn"], F.array(state["left"] - after["left"])).alias("drawn"))

    return F.aggregate("quotas", start, source, lambda s: s["drawn"]).alias(side)


def shard_blocks(quotas: DataFrame, levels: int) -> DataFrame:
    """``source_no, block, shard``: the shard of every block, for 2**levels shards.
    ``quotas`` has ``source_no`` (0, 1, ...) and ``blocks``; one row per source."""
    nodes = quotas.groupBy().agg(F.sort_array(F.collect_list(F.struct("source_no", "blocks"))).alias("q")).select(
        F.lit(1).cast("long").alias("node"), F.col("q.blocks").cast("array<int>").alias("quotas"))
    for _ in range(levels):
        sized = nodes.withColumn("blocks", F.aggregate("quotas", F.lit(0), lambda a, b: a + b))
        halves = sized.select("node", "quotas", _draw("drawn"))
        nodes = halves.select(F.inline(F.array(
            F.struct((2 * F.col("node")).alias("node"), F.col("drawn").alias("quotas")),
            F.struct((2 * F.col("node") + 1).alias("node"), F.zip_with("quotas", "drawn", lambda q, d: q - d).alias("quotas")))))
    dealt = nodes.select((F.col("node") - 2**levels).alias("shard"), F.posexplode("quotas").alias("source_no", "blocks")).where("blocks > 0")
    last = F.sum("blocks").over(W.partitionBy("source_no").orderBy("shard"))
    return dealt.withColumn("last", last).select(
        "source_no", "shard", F.explode(F.sequence(F.col("last") - F.col("blocks"), F.col("last") - 1)).alias("block"))


def plan_mixture(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
                 shard_words: int = SHARD_WORDS) -> DataFrame:
    """``doc_id, id, tag, source, size, repeats, source_size, target, shards``: for each distinct
    document the shards its copies go to, none to two of them.

    A source's random order is gone through once or twice until its target is reached; a
    document is taken while its middle lies before the target, so a source misses its target by
    half a document at most. The same input gives the same plan.
    """
    sizes = checkpointed(document_sizes(docs))
    targets = checkpointed(source_targets(sizes, weights, share))
    total = targets.agg(F.sum("target")).first()[0] or 0.0
    levels = max(0, math.ceil(math.log2(max(1.0, total / shard_words))))
    block_words = max(1.0, total / (2**levels * BLOCKS_PER_SHARD))
    quotas = targets.select("source_no", F.greatest(F.lit(1), F.ceil(F.col("target") / block_words)).alias("blocks"))
    blocks = checkpointed(shard_blocks(quotas, levels))
    rows = permuted(sizes, targets)
    for epoch in range(MAX_EPOCHS):
        begins = F.col("before") + epoch * F.col("source_size")
        taken = begins + F.col("words") / 2 <= F.col("target")
        block = F.least(F.floor(begins / block_words), F.greatest(F.lit(0), F.ceil(F.col("target") / block_words) - 1))
        rows = (rows.withColumn("block", F.when(taken, block))
                .join(blocks.withColumnRenamed("shard", f"shard{epoch}"), ["source_no", "block"], "left").drop("block"))
    return rows.select("doc_id", *KEY, "source", "size", "repeats", "source_size", "target",
                       F.array_compact(F.array(*[f"shard{e}" for e in range(MAX_EPOCHS)])).alias("shards"))


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: rows of ``docs``, each as often as the plan takes it, with ``mix_shard``
    and ``mix_order`` (the place inside the shard, random) as new columns; rows come partitioned
    by shard and sorted by place. ``options`` are those of ``plan_mixture``.

    Null sources are a source of their own, null texts have size 0; repeated rows are taken alike.
    """
    plan = plan_mixture(docs, **options).select(*KEY, F.col("source").alias("plan_source"), "shards").where("size(shards) > 0")
    rows = keyed_rows(docs)
    same = [rows[k] == plan[k] for k in KEY] + [rows["row"]["source"].cast("string").eqNullSafe(plan["plan_source"])]
    copies = rows.join(plan, same).select(rows["id"], rows["tag"], "row", F.posexplode("shards").alias("copy", "shard"))
    return (copies.withColumn("place", F.xxhash64(F.lit(SEED), "shard", "copy", *KEY))
            .repartition("shard", F.pmod("place", F.lit(64))).sortWithinPartitions("shard", "place")
            .select(*[F.col("row").getField(c).alias(c) for c in docs.columns if c not in ("mix_shard", "mix_order")],
                    F.col("shard").alias("mix_shard"), F.col("place").alias("mix_order")))


def mixture_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its size, its source's size and target, and the words the mix takes of it."""
    plan = plan_mixture(read_table(spark, data_dir, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", (F.size("shards") * F.col("size")).cast("long").alias("taken"),
                       "shards", F.explode(F.expr("array_repeat(0, int(repeats))")).alias("_")).drop("_")
