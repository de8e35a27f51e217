from datetime import datetime

from pyspark.sql import functions as F
from pyspark.sql import types as T

from shredline.operators.upsert import change_actions, changed_columns, conform, evolve, upsert

T0 = datetime(2026, 1, 1)
T1 = datetime(2026, 2, 1)
def strip(x):
    return x.replace(tzinfo=None) if x else None


MODEL = T.StructType([T.StructField("id", T.LongType()), T.StructField("v", T.StringType()),
                      T.StructField("w", T.LongType())])


def test_insert_update_unchanged_target_only(spark):
    target = spark.createDataFrame(
        [(1, "a", T0, None), (2, "b", T0, None), (3, "", T0, None)],
        "id long, v string, etl_created_at timestamp, etl_updated_at timestamp")
    target = conform(target, MODEL)
    stage = spark.createDataFrame([(1, "a", None), (2, "B", None), (3, None, None), (4, "d", 7)],
                                  "id long, v string, w long")
    now = F.lit(T1).cast("timestamp")
    out = {r.id: r for r in upsert(target, stage, ["id"], ["id", "v", "w"], now).collect()}
    assert (out[1].v, strip(out[1].etl_updated_at)) == ("a", None)
    assert (out[2].v, strip(out[2].etl_created_at), strip(out[2].etl_updated_at)) == ("B", T0, T1)
    # NULL differs from empty text
    assert (out[3].v, strip(out[3].etl_updated_at)) == (None, T1)
    assert (out[4].w, strip(out[4].etl_created_at), out[4].etl_updated_at) == (7, T1, None)
    again = upsert(upsert(target, stage, ["id"], ["id", "v", "w"], now), stage, ["id"], ["id", "v", "w"],
                   F.lit(datetime(2027, 1, 1)).cast("timestamp"))
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in out.values())


def test_evolve_adds_nullable_columns_and_keeps_extra(spark):
    target = spark.createDataFrame([(1, "x")], "id long, old string")
    ev = evolve(target, MODEL)
    assert ev.columns == ["id", "old", "v", "w"]
    assert ev.first().v is None


def test_change_actions_and_changed_columns(spark):
    target = spark.createDataFrame([(1, "a", 1), (2, "b", 2), (5, "e", 5)], "id long, v string, w long")
    stage = spark.createDataFrame([(1, "a", 1), (2, "b", 3), (6, "f", 6)], "id long, v string, w long")
    acts = {r.id: r.action for r in change_actions(target, stage, ["id"], ["id", "v", "w"]).collect()}
    assert acts == {1: "unchanged", 2: "updated", 5: "target_only", 6: "inserted"}
    ch = changed_columns(target, stage, ["id"], ["id", "v", "w"]).collect()
    assert [(r.id, r.changed, r.n_changed) for r in ch] == [(2, ["w"], 1)]
