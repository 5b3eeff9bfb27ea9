"""Shortest chains of animals that can each meet the next.

Two animals can meet if they share a combination of a location and a habitat. The search goes from
combination to combination, so its work depends on the vocabulary of places and habitats, not on the number
of animal pairs. Chains of one or two links are looked up from the combinations of the two animals alone. For
the other pairs the search starts at both animals at once and ends where the two sides meet, which halves the
number of rounds; pairs leave it as soon as they are answered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biotope.functions.text import or_empty
from biotope.sources.tables import checkpointed, stored


def combinations(entities: DataFrame) -> DataFrame:
    """``page_id, held``: the numbers of all combinations of a location and a habitat that an entity has.
    Entities without any have no row."""
    each = (entities.select("page_id", F.explode(F.array_distinct(or_empty(F.col("locations")))).alias("l"), "habitats")
            .select("page_id", "l", F.explode(F.array_distinct(or_empty(F.col("habitats")))).alias("h")).where("l is not null and h is not null"))
    numbers = checkpointed(each.select("l", "h").distinct().withColumn("c", F.monotonically_increasing_id()))
    return each.join(numbers, ["l", "h"]).groupBy("page_id").agg(F.sort_array(F.collect_set("c")).alias("held"))


def steps_between(held: DataFrame) -> DataFrame:
    """``c, d, via``: combinations that one entity has both of, and the smallest such entity. Entities with
    equal combinations lead to the same places, so one of them is looked at."""
    kinds = held.groupBy("held").agg(F.min("page_id").alias("via"))
    return (kinds.select("via", "held", F.explode("held").alias("c")).select("via", "c", F.explode("held").alias("d"))
            .where("c <> d").groupBy("c", "d").agg(F.min("via").alias("via")))


def short_chains(pairs: DataFrame, held: DataFrame, steps: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``a, b, chain`` of the pairs that one or two links connect, and ``a, b`` of the others whose two animals have
    combinations at all. Only the animals' own combinations are shuffled, not what can be reached from them."""
    both = pairs
    for end in ("a", "b"):
        both = both.join(held.select(F.col("page_id").alias(end), F.col("held").alias("held_" + end)), end)
    both = checkpointed(both.withColumn("linked", F.arrays_overlap("held_a", "held_b")))
    apart = both.where("not linked")
    crossed = apart.select("a", "b", F.explode("held_a").alias("c"), "held_b").select("a", "b", "c", F.explode("held_b").alias("d"))
    through = checkpointed(crossed.join(steps, ["c", "d"]).groupBy("a", "b").agg(F.min("via").alias("via")))
    found = both.where("linked").select("a", "b", F.array("a", "b").alias("chain")).unionByName(
        through.select("a", "b", F.array("a", "via", "b").alias("chain")))
    return found, apart.select("a", "b").join(through, ["a", "b"], "left_anti")


def shortest_chains(pairs: DataFrame, entities: DataFrame) -> DataFrame:
    """``a, b, chain`` for each distinct pair ``a, b`` of different entities that links lead between.

    ``chain`` has the ids from a to b, both included; it is as short as possible. Ids that name no entity and null
    ids are never linked. After r rounds all chains of up to 2r + 1 links are known.
    """
    held = stored(combinations(entities), "combinations")
    steps = stored(steps_between(held), "combination_steps")
    found, others = short_chains(pairs.select("a", "b").where("a <> b").distinct(), held, steps)
    searched = checkpointed(others)
    start = held.join(_ends(searched), F.col("page_id") == F.col("end"), "left_semi")
    front = checkpointed(start.select(F.col("page_id").alias("end"), F.explode("held").alias("c"), F.array("page_id").alias("path")))
    before, reached = front.limit(0), front.select("end", "c")
    while not searched.isEmpty():
        # shorter chains are known by now, so the sides can only meet in combinations new to a, and new to b or so one round ago
        from_a = front.select(F.col("end").alias("a"), "c", F.col("path").alias("there"))
        from_b = front.unionByName(before).select(F.col("end").alias("b"), "c", F.reverse("path").alias("back"))
        chain = F.concat("there", "back")
        met = checkpointed(searched.join(from_a, "a").join(from_b, ["b", "c"]).groupBy("a", "b").agg(
            F.min(F.struct(F.size(chain).alias("size"), chain.alias("chain"))).alias("best")).select("a", "b", "best.chain"))
        found = found.unionByName(met)
        # an end without new combinations has seen all that links lead to
        alive = front.select("end").distinct()
        searched = checkpointed(searched.join(met, ["a", "b"], "left_anti").join(alive.withColumnRenamed("end", "a"), "a", "left_semi")
                                .join(alive.withColumnRenamed("end", "b"), "b", "left_semi").select("a", "b"))
        reached = reached.join(_ends(searched), "end", "left_semi")
        ahead = (front.join(_ends(searched), "end", "left_semi").join(steps, "c")
                 .groupBy("end", F.col("d").alias("c")).agg(F.min(F.struct("via", "path")).alias("p"))
                 .select("end", "c", F.concat("p.path", F.array("p.via")).alias("path")))
        before, front = front, checkpointed(ahead.join(reached, ["end", "c"], "left_anti"))
        reached = checkpointed(reached.unionByName(front.select("end", "c")))
    return found


def _ends(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.explode(F.array("a", "b")).alias("end")).distinct()
