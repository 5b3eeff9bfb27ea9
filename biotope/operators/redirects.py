"""Where chains of redirects end.

Each redirect starts with a pointer to the next page. In every round a pointer takes over the pointer of the
page that it leads to, so it covers twice as many steps, and a chain of n redirects is followed in log2(n)
rounds. The shorter chains end first; a round that ends none leaves only loops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biotope.sources.tables import checkpointed

OPEN, RESOLVED, MISSING, LOOP = "open", "resolved", "missing", "loop"


def follow_redirects(pages: DataFrame) -> DataFrame:
    """``page_id, title, status, target_id, target_title, hops`` for each redirect of ``pages`` (distinct ``page_id``,
    ``title``, ``redirect_title``).

    A redirect leads to the page whose title equals its redirect_title; of several, to the smallest page_id.
    ``status`` is "resolved", "missing" if a title on the way has no page, or "loop"; the last three columns are
    null unless it is "resolved".
    """
    titles = pages.groupBy(F.col("title").alias("goal")).agg(
        F.min(F.struct("page_id", F.col("redirect_title").isNotNull().alias("more"))).alias("p"))
    redirects = pages.where("redirect_title is not null")
    step = redirects.select("page_id", F.col("redirect_title").alias("goal")).join(titles, "goal", "left")
    links = checkpointed(step.select(
        "page_id", F.col("p.page_id").alias("at"), F.col("goal").alias("name"), F.lit(1).alias("hops"),
        F.when(F.col("p").isNull(), MISSING).when(F.col("p.more"), OPEN).otherwise(RESOLVED).alias("status")))
    ended, following = [links.where(F.col("status") != OPEN)], links.where(F.col("status") == OPEN)
    left = following.count()
    while left:
        ahead = links.select(F.col("page_id").alias("at"), F.struct("at", "name", "hops", "status").alias("next"))
        jumped = following.select("page_id", "at", "hops").join(ahead, "at").select(
            "page_id", F.col("next.at").alias("at"), F.col("next.name").alias("name"), (F.col("hops") + F.col("next.hops")).alias("hops"),
            F.col("next.status").alias("status"))
        jumped = checkpointed(jumped)
        still = jumped.where(F.col("status") == OPEN)
        before, left = left, still.count()
        if left == before:
            ended.append(still.withColumn("status", F.lit(LOOP)))
            break
        ended.append(jumped.where(F.col("status") != OPEN))
        links, following = checkpointed(_all(ended).unionByName(still)), still
    done = F.col("status") == RESOLVED
    return _all(ended).join(redirects.select("page_id", "title"), "page_id").select(
        "page_id", "title", "status", F.when(done, F.col("at")).alias("target_id"), F.when(done, F.col("name")).alias("target_title"),
        F.when(done, F.col("hops")).cast("int").alias("hops"))


def _all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
