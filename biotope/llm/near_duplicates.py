"""Near-duplicate documents by ProbMinHash, banding and verification.

A text is the weighted set of its five-word shingles. Each shingle arrives at random registers as
a Poisson process whose rate is its weight; a register keeps its first arrival, and a shingle is
done as soon as it comes later than all registers are filled. Two texts agree in a register with
their probability Jaccard similarity. Texts that agree in a band of registers are candidates,
and candidates are verified on their whole shingle sets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biotope.llm import text_arrays as ta
from biotope.llm.repeats import column_values
from biotope.llm.rows import row_id, row_text
from biotope.sources.tables import checkpointed, read_table

SHINGLE = 5
SIMILARITY = 0.8
#: What a sum of shares may lose to rounding.
ROUNDING = 1e-9
REGISTERS = 256
#: Registers of a band; 36 bands miss a pair of similarity 0.8 once in 5,000 times.
BAND = 7
#: Texts of a bucket up to which those in different groups are compared as pairs; in larger ones
#: they are compared block by block.
SMALL_BUCKET = 40
#: Texts of a large bucket, and bytes of them, that one task holds while the bucket's other texts pass by.
BLOCK_TEXTS, BLOCK_BYTES = 160, 16 << 20
#: Bytes of text whose shingles are worked out at a time.
SLICE = 2 << 20
#: Bytes of a shingle's hash that travel with a text.
PACKED = 5
#: Texts compared with one hub by one task.
HUB_TEXTS = 2_000


def shingles(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of a batch, sorted by text and hash: text number, hash and count. A text of fewer
    than SHINGLE words is one shingle; a text without words has none."""
    data, offsets = ta.text_arrays(column)
    starts, ends, offsets = ta.words(data, offsets)
    hashes = ta.word_hashes(data, starts, ends)
    n = np.diff(offsets)
    short = np.flatnonzero((n > 0) & (n < SHINGLE))
    texts, values = [short], [np.array([ta.span_hashes(hashes[offsets[i]:offsets[i + 1]], np.array([0]), n[i:i + 1])[0] for i in short], np.uint64)]
    for text, first, count in ta.pieces(offsets, SHINGLE):
        low, at = int(first[0]), ta.ranges(first, count)
        part = hashes[low:int(at[-1]) + SHINGLE]
        texts.append(np.repeat(text, count))
        values.append(ta.span_hashes(part, at - low, at - low + SHINGLE))
    text, value = np.concatenate(texts), np.concatenate(values)
    order = np.lexsort((value, text))
    text, value = text[order], value[order]
    heads = np.flatnonzero((np.diff(text, prepend=-1) != 0) | np.append(True, value[1:] != value[:-1])[:len(value)])
    return text[heads], value[heads], np.diff(heads, append=len(value))


def signatures(text: np.ndarray, shingle: np.ndarray, weight: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` texts the shingle that arrives first at each register."""
    first = np.full((n, REGISTERS), np.inf)
    winner = np.zeros((n, REGISTERS), np.uint64)
    times, winners = first.reshape(-1), winner.reshape(-1)
    now = np.zeros(len(text))
    latest = np.full(n, np.inf)
    turn = 0
    while len(text):
        turn += 1
        random = ta.mixed(shingle + np.uint64(turn * ta.MULTIPLIER % 2**64))
        now = now - np.log(((random >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53) / weight
        place = text * REGISTERS + (random & np.uint64(REGISTERS - 1)).astype(np.int64)
        np.minimum.at(times, place, now)
        won = times[place] == now
        winners[place[won]] = shingle[won]
        live = np.unique(text[won]) if turn > 1 else np.arange(n)
        latest[live] = first[live].max(axis=1)
        going = now < latest[text]
        text, shingle, weight, now = text[going], shingle[going], weight[going], now[going]
    return winner


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Probability Jaccard similarity of two weighted sets (sorted hashes, weights). It does not
    change when all weights of a set are scaled, and equals plain Jaccard for equal weights."""
    both = np.union1d(a[0], b[0])
    u, v = np.zeros(len(both)), np.zeros(len(both))
    u[np.searchsorted(both, a[0])], v[np.searchsorted(both, b[0])] = a[1], b[1]
    with np.errstate(divide="ignore"):
        ratio = u / v
    order = np.argsort(ratio)
    ratio, u, v = ratio[order], u[order], v[order]
    below = np.searchsorted(ratio, ratio, "left")
    above_u = np.append(np.cumsum(u[::-1])[::-1], 0)[below]
    below_v = np.append(0, np.cumsum(v))[below]
    shared = (u > 0) & (v > 0)
    return float((1 / (above_u[shared] / u[shared] + below_v[shared] / v[shared])).sum())


def _bands(batches):
    for batch in (part for whole in batches for part in ta.slices(whole, "text", SLICE)):
        n = batch.num_rows
        text, shingle, weight = shingles(batch.column("text"))
        winner = signatures(text, shingle, weight, n)[:, :REGISTERS // BAND * BAND].reshape(n, -1, BAND)
        keys = np.zeros(winner.shape[:2], np.uint64) + np.arange(winner.shape[1], dtype=np.uint64)
        for i in range(BAND):
            keys = ta.mixed(keys * np.uint64(ta.MULTIPLIER) + winner[:, :, i])
        full = np.zeros(n, bool)
        full[text] = True
        edges = np.arange(0, keys.size + 1, keys.shape[1], dtype=np.int32)
        bands = pa.ListArray.from_arrays(pa.array(edges), pa.array(keys.reshape(-1).view(np.int64)))
        yield pa.RecordBatch.from_arrays([batch.column("node"), bands], ["node", "bands"]).filter(pa.array(full))


def packed(shingles: np.ndarray) -> np.ndarray:
    """The upper 40 bits of each hash in five bytes."""
    return (shingles >> np.uint64(24)).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :PACKED]


def unpacked(data: np.ndarray) -> np.ndarray:
    """The values of ``packed`` bytes."""
    wide = np.zeros((len(data) // PACKED, 8), np.uint8)
    wide[:, :PACKED] = data.reshape(-1, PACKED)
    return wide.reshape(-1).view("<u8")


def _sets(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shingles and weights of all rows, and where each row's begin (one more entry than rows)."""
    (data, _), (weights, sizes) = column_values(batch, "shingles", "u1"), column_values(batch, "weights", "<u4")
    return unpacked(data), weights, np.append(0, np.cumsum(sizes))


def _shingle_sets(batches):
    for batch in (part for whole in batches for part in ta.slices(whole, "text", SLICE)):
        text, shingle, weight = shingles(batch.column("text"))
        edges = np.searchsorted(text, np.arange(batch.num_rows + 1)).astype(np.int32)
        sets = [pa.Array.from_buffers(pa.binary(), batch.num_rows, [None, pa.py_buffer((edges * width).tobytes()), pa.py_buffer(v.tobytes())])
                for v, width in ((packed(shingle), PACKED), (weight.astype("<u4"), 4))]
        yield pa.RecordBatch.from_arrays([batch.column("node"), *sets], ["node", "shingles", "weights"])


def _verified(batches):
    """Compare each text with the hub whose row comes before it."""
    hub = None
    for batch in batches:
        values, weights, edges = _sets(batch)
        kept = []
        for i, (is_hub, low, high) in enumerate(zip(batch.column("is_hub").to_pylist(), edges, edges[1:])):
            own = values[low:high], weights[low:high]
            if is_hub:
                hub = own
            elif _similar(hub, *own, np.array([0, high - low]))[0]:
                kept.append(i)
        yield batch.select(["hub", "node"]).take(pa.array(kept, pa.int64()))


def _similar(own: tuple[np.ndarray, np.ndarray], values: np.ndarray, weights: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Which of many sets (none empty, laid end to end) are similar enough to ``own``. Equal weights
    give the plain Jaccard similarity, compared by whole numbers; other sets are compared one by one
    if their common share, which the similarity never exceeds, allows it."""
    at = np.minimum(np.searchsorted(own[0], values), len(own[0]) - 1)
    same = own[0][at] == values
    starts, sizes = edges[:-1], np.diff(edges)
    shared = np.add.reduceat(same.astype(np.int64), starts)
    found = shared >= SIMILARITY * (len(own[0]) + sizes - shared)
    uneven = np.maximum.reduceat(weights, starts) > 1 if own[1].max() == 1 else np.ones(len(sizes), bool)
    if uneven.any():
        totals = np.add.reduceat(weights.astype(np.float64), starts)
        common = np.where(same, np.minimum(own[1][at] / own[1].sum(dtype=np.float64), weights / np.repeat(totals, sizes)), 0)
        close = np.add.reduceat(common, starts) >= SIMILARITY - ROUNDING
        found[uneven] = False
        for i in np.flatnonzero(uneven & close):
            part = slice(edges[i], edges[i + 1])
            found[i] = similarity(own, (values[part], weights[part])) >= SIMILARITY - ROUNDING
    return found


def _linked_blocks(batches):
    """Compare the texts that a block holds, which come first, with all texts of its bucket."""
    block, held = None, []
    for batch in batches:
        values, weights, edges = _sets(batch)
        buckets, blocks, nodes, roots, is_held = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("bucket", "block", "node", "root", "held"))
        changes = np.flatnonzero((np.diff(buckets) != 0) | (np.diff(blocks) != 0)) + 1
        hubs, linked = [], []
        for low, high in zip(np.append(0, changes), np.append(changes, len(nodes))):
            if (buckets[low], blocks[low]) != block:
                block, held = (buckets[low], blocks[low]), []
            for i in low + np.flatnonzero(is_held[low:high]):
                held.append((nodes[i], roots[i], (values[edges[i]:edges[i + 1]].copy(), weights[edges[i]:edges[i + 1]].copy())))
            part = slice(edges[low], edges[high])
            for node, root, own in held:
                found = _similar(own, values[part], weights[part], edges[low:high + 1] - edges[low]) & (roots[low:high] != root)
                # One link to each other group is enough.
                _, first = np.unique(roots[low:high][found], return_index=True)
                others = nodes[low:high][found][first]
                hubs += [node] * len(others)
                linked += others.tolist()
        yield pa.RecordBatch.from_arrays([pa.array(hubs, pa.int64()), pa.array(linked, pa.int64())], ["hub", "node"])


def shingle_sets(texts: DataFrame, firsts: DataFrame, nodes: DataFrame) -> DataFrame:
    """``node, shingles, weights`` of the distinct ``nodes``, each read from one document."""
    wanted = nodes.distinct().join(firsts.select("node", "first"), "node").withColumnRenamed("first", "id")
    return texts.join(wanted, ["node", "id"], "left_semi").mapInArrow(_shingle_sets, "node long, shingles binary, weights binary")


def links_in_large_buckets(texts: DataFrame, firsts: DataFrame, grouped: DataFrame) -> DataFrame:
    """Links ``hub, node`` between different groups of the same bucket. ``grouped`` has ``bucket, node, root``.

    Texts outside a bucket's largest group are cut into blocks; each block meets every text of the
    bucket once. So all pairs across groups are compared, none within the largest, and a task
    holds one block only.
    """
    size = F.greatest(F.lit(1 / BLOCK_TEXTS), F.col("bytes") / BLOCK_BYTES)  # the share of a block that a text takes
    counts = (grouped.join(firsts.select("node", size.alias("size")), "node")
              .groupBy("bucket", "root").agg(F.count("*").alias("n"), F.sum("size").alias("size")))
    main = counts.groupBy("bucket").agg(F.max_by("root", F.struct("n", "root")).alias("main"), F.greatest(F.lit(1), F.ceil(
        F.sum("size") - F.max_by("size", F.struct("n", "root")))).alias("blocks"))
    placed = (grouped.join(main, "bucket").withColumn("own", F.when(F.col("root") != F.col("main"), F.pmod(F.xxhash64("node"), "blocks")))
              .select("bucket", "node", "root", "own", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"))
              .withColumn("held", F.coalesce(F.col("own") == F.col("block"), F.lit(False))).drop("own"))
    return (placed.join(shingle_sets(texts, firsts, grouped.select("node")), "node").repartition("bucket", "block")
            .sortWithinPartitions("bucket", "block", F.desc("held")).mapInArrow(_linked_blocks, "hub long, node long"))


def verified_pairs(texts: DataFrame, firsts: DataFrame, pairs: DataFrame) -> DataFrame:
    """Those of ``pairs`` (hub, node) that are similar enough. ``firsts`` names the document whose
    text is read for a node. A hub's shingles go once to each task that
    compares texts with it, and a hub of very many texts is compared by several tasks."""
    pairs = checkpointed(pairs)
    sizes = pairs.groupBy("hub").agg(F.ceil(F.count("*") / HUB_TEXTS).alias("tasks"))
    placed = pairs.join(sizes, "hub").select("hub", F.pmod("node", "tasks").alias("task"), "node")
    hubs = sizes.select("hub", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tasks") - 1)).alias("task"), F.col("hub").alias("node"))
    roles = placed.withColumn("is_hub", F.lit(False)).union(hubs.withColumn("is_hub", F.lit(True)))
    return (roles.join(shingle_sets(texts, firsts, roles.select("node")), "node").repartition("hub", "task").sortWithinPartitions("hub", "task", F.desc("is_hub"))
            .mapInArrow(_verified, "hub long, node long"))


def components(edges: DataFrame) -> DataFrame:
    """``node, root``: for every node of ``edges`` (hub, node) the smallest node it is linked with.

    Alternates two steps until nothing changes: larger neighbours of a node are linked to its
    smallest neighbour, then smaller ones are. The number of links never grows.
    """
    links = checkpointed(edges.select(F.greatest("hub", "node").alias("a"), F.least("hub", "node").alias("b")).where("a <> b").distinct())
    before = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(least, "a").select(F.explode(F.array(F.struct(F.col("a"), F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("l"))
                 .select("l.*").where("a <> b").distinct())
        links = checkpointed(small)
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            roots = links.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("root"))
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
        before = state


def linked_texts(texts: DataFrame, firsts: DataFrame) -> DataFrame:
    """``node, root`` for distinct texts that have near-duplicates; ``texts`` has ``id, node, text``
    and ``firsts`` the smallest id of each node.

    In each bucket of a band every text is first compared with one hub, the text that shares most
    buckets, so a group of thousands of copies costs one comparison a copy. What a bucket then still
    holds in different groups is compared across the groups, whatever the bucket's size.
    """
    bands = texts.select("node", "text").mapInArrow(_bands, "node long, bands array<long>")
    members = bands.select("node", F.explode("bands").alias("bucket")).distinct()
    sizes = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    members = checkpointed(members.join(sizes, "bucket"))
    degree = members.groupBy("node").agg(F.sum("n").alias("degree"))
    hubs = members.join(degree, "node").groupBy("bucket").agg(F.max_by("node", F.struct("degree", "node")).alias("hub"))
    tried = checkpointed(members.join(hubs, "bucket").where("node <> hub").select("hub", "node").distinct())
    links = checkpointed(verified_pairs(texts, firsts, tried))
    groups = components(links)
    grouped = members.select("bucket", "node").join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    open_buckets = grouped.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count("*").alias("n")).where(
        (F.col("low") < F.col("high")) & (F.col("n") > 2))
    unsettled = checkpointed(grouped.join(open_buckets.select("bucket", (F.col("n") > SMALL_BUCKET).alias("large")), "bucket"))
    rest = unsettled.where("not large").drop("large")
    other = rest.select("bucket", F.col("node").alias("hub"), F.col("root").alias("hub_root"))
    across = rest.join(other, "bucket").where("root <> hub_root and node > hub").select("hub", "node").distinct()
    done = tried.union(tried.select(F.col("node").alias("hub"), F.col("hub").alias("node")))
    more = verified_pairs(texts, firsts, across.join(done, ["hub", "node"], "left_anti"))
    return components(links.union(more).union(links_in_large_buckets(texts, firsts, unsettled.where("large").drop("large"))))


def _rows(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), row_id().alias("id"), F.xxhash64(row_text()).alias("node"), row_text().alias("text"))


def text_classes(rows: DataFrame) -> DataFrame:
    """``node, class_id, kept``: for each distinct text the smallest doc_id of its group, and the text
    to keep of the group."""
    firsts = checkpointed(rows.groupBy("node").agg(F.min("id").alias("first"), F.max(F.octet_length("text")).alias("bytes")))
    groups = linked_texts(rows.select("id", "node", "text"), firsts)
    rooted = checkpointed(firsts.join(groups, "node", "left").withColumn("root", F.coalesce("root", "node")))
    best = rooted.groupBy("root").agg(F.min(F.struct("first", "node")).alias("best"))
    return rooted.join(best, "root").select("node", F.col("best.first").alias("class_id"), F.col("best.node").alias("kept"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id, class_id`` of every document: documents with the same class_id are near-duplicates,
    directly or through others. It is the smallest doc_id of the group."""
    rows = _rows(read_table(spark, data_dir, "documents"))
    return rows.drop("text").join(text_classes(rows), "node").select("doc_id", "class_id")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates: that with the smallest doc_id.

    Texts that are alike letter by letter are near-duplicates, also empty ones and nulls; texts
    without words have no others. Of rows that repeat a document one stays. A null doc_id counts
    as the largest.
    """
    rows = docs.select(row_id().alias("id"), F.xxhash64(row_text()).alias("node"), F.struct("*").alias("row"))
    kept = text_classes(_rows(docs)).where("node = kept").select("node", F.col("class_id").alias("id"))
    repeated = checkpointed(rows.groupBy("id", "node").agg(F.count("*").alias("n")).where("n > 1").drop("n"))
    chosen = rows.join(kept, ["id", "node"])
    once = chosen.join(repeated, ["id", "node"], "left_anti")
    first = chosen.join(repeated, ["id", "node"], "left_semi").dropDuplicates(["id", "node"])
    return once.union(first).select(*[F.col("row").getField(c).alias(c) for c in docs.columns])
