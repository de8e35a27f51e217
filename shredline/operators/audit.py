"""Row validation gates, key-grain audits and user SQL audits.

Audits are aggregations: each shuffles once on the key (with map-side partial
aggregation, so a key holding a large share of rows costs no more than any other) and
returns a handful of numbers per table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .ranking import top_k_per_group


class AuditFailed(RuntimeError):
    """Raised by a load when a validation or audit gate fails."""

    def __init__(self, stage: str, message: str, checks: list[str] | None = None):
        super().__init__(f"{stage}: {message}")
        self.stage = stage
        self.checks = checks or []


def invalid_rows(df: DataFrame, errors_col: str = "_errors") -> DataFrame:
    """Rows with at least one validation problem."""
    return df.where(F.size(F.col(errors_col)) > 0)


def grain_stats(df: DataFrame, key: Sequence[str], per: Sequence[str] = ()) -> DataFrame:
    """Per group of ``per``: ``row_count``, ``distinct_keys`` (tuples, NULL counting as a
    value), ``null_keys`` (rows with any NULL key column) and ``passed``."""
    key = list(key)
    per = list(per)
    any_null = F.lit(False)
    for k in key:
        any_null = any_null | F.col(k).isNull()
    by_key = df.groupBy(*per, *key).agg(
        F.count(F.lit(1)).alias("_n"), F.max(any_null.cast("int")).alias("_null")
    )
    agg = by_key.groupBy(*per).agg(
        F.sum("_n").cast("bigint").alias("row_count"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_keys"),
        F.sum(F.col("_null") * F.col("_n")).cast("bigint").alias("null_keys"),
    )
    return agg.withColumn("passed", (F.col("null_keys") == 0) & (F.col("distinct_keys") == F.col("row_count")))


def grain_passes(df: DataFrame, key: Sequence[str]) -> bool:
    """Eager gate: True when no key column is NULL and no key repeats. Empty passes."""
    key = list(key)
    any_null = F.lit(False)
    for k in key:
        any_null = any_null | F.col(k).isNull()
    bad = (
        df.groupBy(*key)
        .agg(F.count(F.lit(1)).alias("_n"), F.max(any_null.cast("int")).alias("_null"))
        .where((F.col("_n") > 1) | (F.col("_null") == 1))
        .limit(1)
        .count()
    )
    return bad == 0


def duplicate_keys(df: DataFrame, key: Sequence[str], limit: int = 5, per: Sequence[str] = ()) -> DataFrame:
    """Keys occurring more than once with ``duplicate_count``: at most ``limit`` per group,
    highest counts first, then by key ascending."""
    key = list(key)
    counts = df.groupBy(*per, *key).agg(F.count(F.lit(1)).alias("duplicate_count")).where("duplicate_count > 1")
    order = [F.col("duplicate_count").desc()] + [F.col(k).asc_nulls_first() for k in key]
    if not per:
        return counts.orderBy(*order).limit(limit)
    # a run may hold many repeated keys: rank within hash slices first, then per run
    ranked = top_k_per_group(counts, list(per), order, limit, rank_col="_r", spread_key=F.xxhash64(*key))
    return ranked.drop("_r")


def _check_passed(value: Column, dtype: str) -> Column:
    if dtype == "boolean":
        return F.coalesce(value, F.lit(True))
    if dtype in ("tinyint", "smallint", "int", "bigint", "float", "double") or dtype.startswith("decimal"):
        return F.coalesce(value != 0, F.lit(True))
    return F.lit(True)


def sql_audit(spark: SparkSession, table_name: str, audit_sql: str, view_prefix: str = "stage_") -> DataFrame:
    """Run one user audit; each column of its first row is a named check.

    ``{table}`` stands for the table's own stage rows; other stage tables are named
    ``<view_prefix><table>``. A check fails when its value equals 0 or false; NULL
    passes; a query with no row fails every check with a NULL value.
    """
    q = audit_sql.replace("{table}", f"{view_prefix}{table_name}")
    res = spark.sql(q)
    first = res.limit(1)
    names = res.columns
    dtypes = dict(res.dtypes)

    def text(n: str) -> Column:
        # decimals (from AVG over literals, for example) read as plain numbers
        if dtypes[n].startswith("decimal"):
            return F.col(n).cast("double").cast("string")
        return F.col(n).cast("string")

    checks = F.array(
        *[
            F.struct(
                F.lit(n).alias("audit_name"),
                text(n).alias("value"),
                _check_passed(F.col(n), dtypes[n]).alias("passed"),
            )
            for n in names
        ]
    )
    got = first.select(F.inline(checks))
    expected = spark.range(1).select(F.explode(F.array(*[F.lit(n) for n in names])).alias("audit_name"))
    out = expected.join(got, "audit_name", "left").select(
        F.lit(table_name).alias("table_name"),
        "audit_name",
        "value",
        F.coalesce(F.col("passed"), F.lit(False)).alias("passed"),
    )
    return out
