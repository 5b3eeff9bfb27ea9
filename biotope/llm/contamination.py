"""Benchmark decontamination with a positional inverted index over the training documents.

The index holds postings (term, document, position) of the training tokens. A test passage is
looked up from its rarest terms: their posting lists are shifted by each term's place in the test
item and intersected, which leaves the few places where the passage can stand; these are then
compared token by token. Everything runs as DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from biotope.functions.extract import let
from biotope.llm.rows import KEY, keyed, keyed_rows
from biotope.sources.tables import read_table, stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Runs of digits, lower-case ASCII letters and anything beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WINDOW = 13
#: Rarest terms of a window whose posting lists are intersected before tokens are compared.
LOOKUP_TERMS = 2


def tokens(text: str) -> Column:
    """Words of a text column, A-Z in lower case."""
    return F.regexp_extract_all(F.translate(F.coalesce(F.col(text), F.lit("")), UPPER, LOWER), F.lit(WORD), F.lit(0))


def index_texts(rows: DataFrame, terms: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Index part for ``terms`` (distinct column ``term``) as ``term, id, tag, pos``, and the number of words of each
    text as ``id, tag, n_words``. Both come from one reading of the texts, stored as a table."""
    ended = F.concat(tokens("text"), F.array(F.lit(None).cast("string")))  # the end of a text stands where it has no more words
    words = rows.select(*KEY, F.posexplode(ended).alias("pos", "word"))
    known = words.join(terms.select("term"), F.col("word") == F.col("term"), "left")
    index = stored(known.where("term is not null or word is null").select(*KEY, "pos", "term"), "term_index")
    sizes = index.where("term is null").select(*KEY, F.col("pos").cast("long").alias("n_words")).distinct()
    return index.where("term is not null").select("term", *KEY, "pos"), sizes


def test_items(benchmark: DataFrame) -> DataFrame:
    """``item, item_id, words`` per distinct test text; texts without words are left out."""
    return (benchmark.select(F.col("item_id").cast("string").alias("item_id"), tokens("text").alias("words"))
            .where(F.size("words") > 0).distinct()
            .select(F.xxhash64("item_id", "words").alias("item"), "item_id", "words"))


def lookup_terms(items: DataFrame, counts: DataFrame, window: int) -> DataFrame:
    """``item, first, at, term``: for the window of an item that starts at ``first``, its
    rarest terms and their places in the item. Windows with a term that no document holds are
    left out: they occur nowhere."""
    length = F.least(F.lit(window), F.size("words"))
    places = (items.select("item", length.alias("length"), F.posexplode("words").alias("at", "term"))
              .join(counts, "term"))
    return (places.select("item", "length", "at", "term", "n", F.explode(
                F.sequence(F.greatest(F.lit(0), F.col("at") - F.col("length") + 1), "at")).alias("first"))
            .groupBy("item", "first", "length")
            .agg(F.sort_array(F.collect_list(F.struct("n", "at", "term"))).alias("terms"))
            .where("size(terms) = length")
            .select("item", "first", F.inline(F.slice("terms", 1, LOOKUP_TERMS))).drop("n"))


def phrase_candidates(index: DataFrame, lookups: DataFrame, slack: int = 0) -> DataFrame:
    """``item, id, tag, shift``: documents where all lookup terms of some window stand at the
    same shift (document position less item position).

    With ``slack`` above 0 the terms may stand up to that many words apart from their places:
    shifts then come as multiples of ``slack + 1``, and both neighbours of a multiple count.
    Sums run on the map side, so a frequent term spreads over all tasks.
    """
    wanted = lookups.groupBy("item", "first").agg(F.count("*").alias("wanted"))
    places = stored(lookups.select("item", "at", "term").distinct(), "lookup_places")
    shift = F.col("pos") - F.col("at")
    shifts = F.array(shift) if not slack else F.array(
        (F.floor(shift / (slack + 1)) * (slack + 1)).cast("int"), ((F.floor(shift / (slack + 1)) + 1) * (slack + 1)).cast("int"))
    hits = (index.join(places, "term").select("item", *KEY, "at", F.explode(shifts).alias("shift")).distinct()
            .join(lookups.select("item", "first", "at"), ["item", "at"])
            .groupBy("item", "first", *KEY, "shift").agg(F.count("*").alias("found")))
    return hits.join(wanted, ["item", "first"]).where("found = wanted").select("item", *KEY, "shift").distinct()


def phrase_matches(rows: DataFrame, items: DataFrame, candidates: DataFrame, window: int = WINDOW) -> DataFrame:
    """``id, tag, hits``: per document with a match, its array of (item_id, positions), where
    positions are those of document words inside occurrences of the item's windows."""
    placed = candidates.join(items, "item").groupBy(*KEY).agg(F.collect_list(F.struct("item_id", "words", "shift")).alias("at"))
    found = rows.join(placed, KEY)

    def positions(doc: Column, c: Column) -> Column:
        length = F.least(F.lit(window), F.size(c["words"]))
        starts = F.filter(F.sequence(F.lit(0), F.size(c["words"]) - length), lambda o: (o + c["shift"] >= 0) & (
            F.slice(doc, F.greatest(o + c["shift"], F.lit(0)) + 1, length) == F.slice(c["words"], o + 1, length)))
        return F.array_distinct(F.flatten(F.transform(
            starts, lambda o: F.sequence(o + c["shift"], o + c["shift"] + length - 1))))

    # Bound once: as a column of its own the words would be taken apart again for every comparison.
    hits = let(tokens("text"), lambda doc: F.transform(
        "at", lambda c: F.struct(c["item_id"].alias("item_id"), positions(doc, c).alias("positions"))))
    return (found.select(*KEY, hits.alias("hits"))
            .select(*KEY, F.filter("hits", lambda h: F.size(h["positions"]) > 0).alias("hits")).where("size(hits) > 0"))


def find_test_items(rows: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> tuple[DataFrame, DataFrame]:
    """Matches ``id, tag, n_hit, item_ids``: for documents that hold windows of test items, the words covered and the
    items, sorted as strings; and ``id, tag, n_words`` of all documents. ``rows`` has ``id, tag, text``."""
    items = stored(test_items(benchmark), "test_items")
    vocabulary = stored(items.select(F.explode("words").alias("term")).distinct(), "test_vocabulary")
    counts = rows.select(F.explode(tokens("text")).alias("term")).join(vocabulary, "term").groupBy("term").agg(F.count("*").alias("n"))
    lookups = stored(lookup_terms(items, counts, window), "lookup_terms")
    index, sizes = index_texts(rows, stored(lookups.select("term").distinct(), "rare_terms"))
    matches = phrase_matches(rows, items, phrase_candidates(index, lookups), window)
    return matches.select(
        *KEY, F.size(F.array_distinct(F.flatten(F.col("hits.positions")))).cast("long").alias("n_hit"),
        F.array_sort(F.array_distinct(F.filter(F.col("hits.item_id"), lambda i: i.isNotNull()))).alias("item_ids")).distinct(), sizes


def _contaminated() -> Column:
    return F.coalesce((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")), F.lit(False))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` without rows of which at least a twentieth of the words lies in test passages.

    Null and empty texts have no words and stay. A benchmark without words removes nothing;
    an item shorter than the window counts as a whole. All columns stay as they are.
    """
    rows = keyed_rows(docs)
    found, sizes = find_test_items(rows, benchmark, window)
    bad = found.join(sizes, KEY).where(_contaminated()).select(*KEY)
    return (rows.join(bad, KEY, "left_anti")
            .select(*[F.col("row").getField(c).alias(c) for c in docs.columns]))


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: words, words inside test passages, the items found, and the verdict."""
    rows = keyed(read_table(spark, data_dir, "documents"))
    found, sizes = find_test_items(rows, read_table(spark, data_dir, "benchmark"))
    return rows.select("doc_id", *KEY).join(sizes, KEY).join(found, KEY, "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce(F.size("item_ids"), F.lit(0)).cast("long").alias("n_items"),
        F.sha2(F.coalesce(F.array_join("item_ids", ","), F.lit("")).cast("binary"), 256).alias("items_sha256"),
        _contaminated().alias("contaminated"))
