"""Change-detecting upsert of staged rows into a target, and additive schema evolution.

The upsert is one full outer join of target and stage on the key:

* a staged key not in the target is inserted, ``etl_created_at = now``;
* a key in both whose model values differ (null-safe, so NULL differs from empty text)
  takes the staged values and ``etl_updated_at = now``, keeping ``etl_created_at``;
* a key in both with equal values, and a target key no longer staged, stay as they are.

Nothing is ever deleted. ``now`` is an argument, so reruns give the same result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

def target_schema(model: T.StructType, key: Sequence[str], with_hash: bool = False) -> T.StructType:
    """Target columns: the model's, then ``etl_row_hash`` (optional), ``etl_created_at``
    and ``etl_updated_at``. Key columns are never nullable."""
    fields = [T.StructField(f.name, f.dataType, f.nullable and f.name not in key) for f in model.fields]
    if with_hash:
        fields.append(T.StructField("etl_row_hash", T.BinaryType(), False))
    fields.append(T.StructField("etl_created_at", T.TimestampType(), False))
    fields.append(T.StructField("etl_updated_at", T.TimestampType(), True))
    return T.StructType(fields)


def evolve(target: DataFrame, model: T.StructType) -> DataFrame:
    """Add model columns the target lacks, as NULL. Never drops or retypes a column.

    Added columns are nullable even where the model requires a value: rows already
    stored cannot have one. Columns the model no longer has are kept.
    """
    have = set(target.columns)
    added = [F.lit(None).cast(f.dataType).alias(f.name) for f in model.fields if f.name not in have]
    if not added:
        return target
    return target.select("*", *added)


def conform(target: DataFrame, model: T.StructType) -> DataFrame:
    """Evolve, then order columns: model columns first, then any others the target has."""
    t = evolve(target, model)
    names = [f.name for f in model.fields]
    rest = [c for c in t.columns if c not in names]
    return t.select(*names, *rest)


def values_differ(columns: Sequence[str], left: str = "t", right: str = "s") -> Column:
    same = F.lit(True)
    for c in columns:
        same = same & F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
    return ~same


def upsert(
    target: DataFrame,
    stage: DataFrame,
    key: Sequence[str],
    columns: Sequence[str],
    now: Column,
    flag: bool = False,
) -> DataFrame:
    """The new target after merging ``stage`` into ``target`` (see module notes).

    ``target`` must already hold every model column (see :func:`evolve`); ``stage`` holds
    the model columns with one row per key (the grain audit guarantees it). With
    ``flag``, an ``_action`` column says what happened to each row: ``inserted``,
    ``updated``, ``unchanged`` or ``target_only``.
    """
    key = list(key)
    columns = list(columns)
    extra = [c for c in target.columns if c not in columns and c not in ("etl_created_at", "etl_updated_at")]
    t = target.alias("t")
    s = stage.select(*columns).alias("s")
    cond = None
    for k in key:
        c = F.col(f"t.{k}") == F.col(f"s.{k}")
        cond = c if cond is None else cond & c
    j = t.join(s, cond, "full_outer")
    in_t = F.col(f"t.{key[0]}").isNotNull()
    in_s = F.col(f"s.{key[0]}").isNotNull()
    changed = in_t & in_s & values_differ(columns)
    take_stage = (~in_t) | changed
    out = [F.when(take_stage, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c) for c in columns]
    out += [F.when(in_t, F.col(f"t.{c}")).alias(c) for c in extra]
    out.append(F.when(in_t, F.col("t.etl_created_at")).otherwise(now).alias("etl_created_at"))
    out.append(F.when(changed, now).otherwise(F.col("t.etl_updated_at")).alias("etl_updated_at"))
    if flag:
        action = (F.when(~in_t, F.lit("inserted")).when(~in_s, F.lit("target_only"))
                  .when(changed, F.lit("updated")).otherwise(F.lit("unchanged")))
        out.append(action.alias("_action"))
    return j.select(*out)


def change_actions(target: DataFrame, stage: DataFrame, key: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Per key: 'inserted', 'updated', 'unchanged' or 'target_only'."""
    key = list(key)
    t = target.select(*columns).alias("t")
    s = stage.select(*columns).alias("s")
    cond = None
    for k in key:
        c = F.col(f"t.{k}") == F.col(f"s.{k}")
        cond = c if cond is None else cond & c
    j = t.join(s, cond, "full_outer")
    in_t = F.col(f"t.{key[0]}").isNotNull()
    in_s = F.col(f"s.{key[0]}").isNotNull()
    action = (
        F.when(~in_t, F.lit("inserted"))
        .when(~in_s, F.lit("target_only"))
        .when(values_differ(columns), F.lit("updated"))
        .otherwise(F.lit("unchanged"))
    )
    keys = [F.coalesce(F.col(f"t.{k}"), F.col(f"s.{k}")).alias(k) for k in key]
    return j.select(*keys, action.alias("action"))


def changed_columns(target: DataFrame, stage: DataFrame, key: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """For keys in both whose values differ: the differing columns in name order."""
    key = list(key)
    t = target.select(*columns).alias("t")
    s = stage.select(*columns).alias("s")
    j = t.join(s, [F.col(f"t.{k}") == F.col(f"s.{k}") for k in key], "inner")
    diffs = F.array_compact(F.array(*[
        F.when(~F.col(f"t.{c}").eqNullSafe(F.col(f"s.{c}")), F.lit(c)) for c in sorted(columns)
    ]))
    return j.select(*[F.col(f"s.{k}").alias(k) for k in key], diffs.alias("changed")).where(F.size("changed") > 0) \
        .withColumn("n_changed", F.size("changed").cast("int"))
