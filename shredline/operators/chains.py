"""Order request chains from their links, without walking them one page at a time.

Each answered request names the request that follows it (a cursor or a next URL), so
the requests of a chain form a linked list. :func:`rank_chains` gives every request its
step number from the chain's first request by pointer jumping: each round, every
request jumps to its ancestor's ancestor, so a chain of ``L`` requests is ranked in
about ``log2(L)`` rounds of a join over small rows (no bodies), whatever the length of
the longest chain. A link that points back into the chain (a repeating token) leaves a
cycle with no first request; it is detected and fails the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root


class RepeatingLink(RuntimeError):
    pass


def rank_chains(nodes: DataFrame, group: list[str], max_rounds: int = 64) -> DataFrame:
    """Step numbers of requests reachable from each chain's start.

    ``nodes``: ``group`` columns, ``url``, ``next_url`` (NULL when the chain stops there)
    and ``is_start``. Returns ``group``, ``url``, ``step`` (1-based) for every request
    on the path from the start.
    """
    spark = nodes.sparkSession
    checkpoint_root(spark)
    n = nodes.select(*group, "url", "next_url", "is_start")
    links = n.where(F.col("next_url").isNotNull()).select(
        *group, F.col("next_url").alias("url"), F.col("url").alias("pred"))
    # a request reached from two others means a link repeats
    dup = links.groupBy(*group, "url").count().where("count > 1").limit(1).count()
    if dup:
        raise RepeatingLink("a pagination link is reached twice in one chain")
    state = (
        n.join(links, [*group, "url"], "left")
        .select(*group, "url", "is_start",
                F.coalesce(F.col("pred"), F.col("url")).alias("p"),
                F.when(F.col("pred").isNotNull(), 1).otherwise(0).alias("d"))
        .checkpoint()
    )
    if not state.where("is_start and d > 0").isEmpty():
        raise RepeatingLink("a pagination link leads back to the start of its chain")
    for _ in range(max_rounds):
        anc = state.select(*group, F.col("url").alias("p"), F.col("p").alias("pp"), F.col("d").alias("pd"))
        nxt = state.join(anc, [*group, "p"], "left").select(
            *group, "url", "is_start",
            F.coalesce(F.col("pp"), F.col("p")).alias("p"),
            (F.col("d") + F.when(F.col("pp") != F.col("p"), F.col("pd")).otherwise(0)).alias("d"),
        ).checkpoint()
        moving = nxt.alias("a").join(state.alias("b"), [*group, "url"]).where(F.col("a.p") != F.col("b.p")) \
            .limit(1).count()
        state = nxt
        if not moving:
            break
    else:
        raise RepeatingLink("pagination links form a cycle")
    roots = state.where(F.col("is_start")).select(*group, F.col("url").alias("p"))
    return state.join(roots, [*group, "p"]).select(*group, "url", (F.col("d") + 1).cast("bigint").alias("step"))
