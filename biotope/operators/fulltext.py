"""Full-text search with the best documents first, over a stored index of word counts."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from biotope.sources.tables import checkpointed

#: How fast repeats of a word lose weight, and how much long documents are held back.
SATURATION, LENGTH_SHARE = 1.2, 0.75
#: Postings of asked words and distinct requests that one task scores at a time, and the least number of parts of the documents.
PART_POSTINGS, BLOCK_REQUESTS, LEAST_PARTS = 1_000_000, 50_000, 16


def text_words(text: Column) -> Column:
    """Runs of letters and decimal digits, in lower case."""
    return F.transform(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0)), F.lower)


def count_words(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``word, page_id, f, length`` for the words of each document (``page_id``, ``content``), and ``page_id, length`` of all."""
    words = documents.select("page_id", text_words(F.col("content")).alias("words"))
    each = words.select("page_id", F.size("words").alias("length"), F.explode("words").alias("word"))
    return each.groupBy("word", "page_id", "length").agg(F.count("*").alias("f")).select("word", "page_id", "f", "length"), \
        words.select("page_id", F.size("words").alias("length"))


def best_of_part(asked: pa.Table, places: pa.Table, top: int) -> pa.Table:
    """``number, page_id, score``: the ``top`` documents of one part for each of some distinct requests (``number``, ``words``).

    ``places`` has ``word, page_id, gain`` for each asked word of the part's documents. Gains are added up in place, so
    nothing is kept for a document that isn't among the best.
    """
    coded = places.column("word").combine_chunks().dictionary_encode()
    code = coded.indices.to_numpy(zero_copy_only=False)
    order = np.argsort(code, kind="stable")
    pages, doc = np.unique(places.column("page_id").to_numpy(), return_inverse=True)
    doc, gain = doc[order], places.column("gain").to_numpy()[order]
    edges = np.searchsorted(code[order], np.arange(len(coded.dictionary) + 1))
    spans = {word: slice(a, b) for word, a, b in zip(coded.dictionary.to_pylist(), edges, edges[1:])}
    total = np.zeros(len(pages))
    out = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    for number, words in zip(asked.column("number").to_pylist(), asked.column("words").to_pylist()):
        held = [spans[word] for word in words if word in spans]
        if not held:
            continue
        for span in held:
            np.add.at(total, doc[span], gain[span])
        found = np.concatenate([doc[span] for span in held])
        score = total[found]
        total[found] = 0
        most = top * len(held)  # a document is found once for each of its words
        if len(found) > most:
            near = score >= np.partition(score, -most)[-most] * (1 - 1e-7)
            found, score = found[near], score[near]
        found, first = np.unique(found, return_index=True)
        score = score[first]
        best = np.lexsort((pages[found], -np.char.mod("%.8e", score).astype(float)))[:top]
        out.append((np.full(len(best), number), pages[found[best]], score[best]))
    return pa.table(dict(zip(("number", "page_id", "score"), map(np.concatenate, zip(*out)))))


def best_documents(postings: DataFrame, lengths: DataFrame, requests: DataFrame, top: int = 5) -> DataFrame:
    """``query_id, rank, page_id, score``: the ``top`` documents for each request (``query_id``, ``query``) that holds a known word.

    A document's score is the sum over the request's distinct words of their rarity times their saturated
    count. Scores that are equal to nine digits are ties and go to the smaller page_id. Requests with the
    same words are answered once. Each task scores a part of the documents for a block of the requests and passes
    on its best, so pairs of a request and a document are never stored.
    """
    asked = requests.select("query_id", F.array_sort(F.array_distinct(text_words(F.col("query")))).alias("words")).where("size(words) > 0")
    distinct = checkpointed(asked.select("words").distinct().withColumn("number", F.monotonically_increasing_id()))
    terms = distinct.select(F.explode("words").alias("word")).distinct()
    known = checkpointed(postings.join(terms, "word", "left_semi").groupBy("word").agg(F.count("*").alias("d")))
    size = lengths.agg(F.count("*").alias("n"), F.avg("length").alias("mean")).first()
    parts = max(LEAST_PARTS, math.ceil((known.agg(F.sum("d")).first()[0] or 0) / PART_POSTINGS))
    blocks = math.ceil(distinct.count() / BLOCK_REQUESTS) or 1
    rarity = F.log(1 + (size.n - F.col("d") + 0.5) / (F.col("d") + 0.5))
    held_back = SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * F.col("length") / F.lit(size.mean or 1.0))
    gain = rarity * (SATURATION + 1) * F.col("f") / (F.col("f") + held_back)
    numbers = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    part = lambda c, n: F.pmod(F.xxhash64(c), F.lit(n)).cast("int")
    places = postings.join(known, "word").select("word", "page_id", gain.alias("gain"), part("page_id", parts).alias("part"), numbers(blocks).alias("block"))
    wanted = distinct.select("number", "words", part("number", blocks).alias("block"), numbers(parts).alias("part"))
    sides = [side.repartition(parts * blocks, "part", "block").groupBy("part", "block") for side in (wanted, places)]
    scored = sides[0].cogroup(sides[1]).applyInArrow(lambda a, b: best_of_part(a, b, top), "number long, page_id long, score double")
    order = Window.partitionBy("number").orderBy(F.desc(F.format_string("%.8e", "score").cast("double")), "page_id")
    best = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return asked.join(distinct, "words").join(best, "number").select("query_id", "rank", "page_id", "score")
