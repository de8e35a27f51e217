"""Connected components of a bipartite graph, by min-label propagation.

Nodes on side ``a`` (for example customers) link through shared values on side ``b``
(for example cards). Each round sends every ``a`` label to its ``b`` values and back,
keeping the minimum, then lets each node jump to its label's label, until no label
changes. Only edges move: no pairs of ``a`` nodes are ever built, so a ``b`` value
shared by a huge number of nodes costs one aggregate (with map-side partial
aggregation), not a quadratic blow-up; a label shared by a whole component is a hot
join key that adaptive execution splits. Lineage is cut every round with a reliable
checkpoint in the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_root


def connected_components(
    spark: SparkSession, nodes: DataFrame, edges: DataFrame, max_rounds: int = 200
) -> DataFrame:
    """Label each ``a`` node with the smallest ``a`` id of its component.

    ``nodes``: column ``a``; ``edges``: columns ``a``, ``b``. Returns ``a, group_id``.
    """
    checkpoint_root(spark)
    edges = edges.select("a", "b").distinct().checkpoint()
    labels = nodes.select("a").distinct().select("a", F.col("a").alias("label")).checkpoint()
    for _ in range(max_rounds):
        via_b = edges.join(labels, "a").groupBy("b").agg(F.min("label").alias("bl"))
        back = edges.join(via_b, "b").groupBy("a").agg(F.min("bl").alias("m"))
        spread = labels.join(back, "a", "left").select(
            "a", F.least(F.col("label"), F.coalesce(F.col("m"), F.col("label"))).alias("label"))
        # shortcut: a node also takes its label's own label, so long paths collapse in
        # about log(diameter) rounds instead of one hop per round
        hop = spread.select(F.col("a").alias("label"), F.col("label").alias("ll"))
        new = spread.join(hop, "label", "left").select(
            "a", F.least(F.col("label"), F.coalesce(F.col("ll"), F.col("label"))).alias("label")
        ).checkpoint()
        changed = (
            new.alias("n").join(labels.alias("o"), "a")
            .where(F.col("n.label") != F.col("o.label"))
            .limit(1)
            .count()
        )
        labels = new
        if changed == 0:
            return labels.select("a", F.col("label").alias("group_id"))
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")
