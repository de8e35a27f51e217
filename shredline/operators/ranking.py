"""Top-k per group without sending a whole group to one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame,
    group: list[str],
    order: list[Column],
    k: int,
    rank_col: str = "rank",
    spread: int = 64,
    spread_key: Column | None = None,
) -> DataFrame:
    """The first ``k`` rows of each group by ``order``, ranked 1..k.

    A group may hold a large share of all rows, so ranking runs in two rounds: first
    within ``spread`` hash slices of each group (by ``spread_key``, default the whole
    row), keeping ``k`` per slice, then over at most ``spread * k`` candidates per
    group. The result is exact: a group's top ``k`` are within its slices' top ``k``.
    """
    key = spread_key if spread_key is not None else F.xxhash64(*df.columns)
    sliced = df.withColumn("_slice", F.pmod(key, F.lit(spread)))
    w1 = Window.partitionBy(*group, "_slice").orderBy(*order)
    cand = sliced.withColumn("_r1", F.row_number().over(w1)).where(F.col("_r1") <= k).drop("_r1", "_slice")
    w2 = Window.partitionBy(*group).orderBy(*order)
    return cand.withColumn(rank_col, F.row_number().over(w2).cast("int")).where(F.col(rank_col) <= k)


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """Global top ``k``: each partition keeps ``k`` rows before the final merge."""
    top = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.withColumn(rank_col, F.row_number().over(w).cast("int"))
