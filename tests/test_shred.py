import json

from pyspark.sql import functions as F

from shredline.operators.shred import records, shred_table
from shredline.sources.specs import ColumnSpec, TableSpec


def col(name, path, t, pos, key=False, nullable=False, max_length=None):
    return ColumnSpec(name, path, t, pos, key, nullable, max_length)


def recs_of(spark, docs, entrypoint=None):
    rows = [(i, 1, json.dumps(d) if not isinstance(d, str) else d) for i, d in enumerate(docs)]
    pages = spark.createDataFrame(rows, "page_id long, run_id long, body string").select(
        "page_id", "run_id", F.try_parse_json("body").alias("doc"))
    return records(pages, entrypoint)


BERTHS = TableSpec("berths", (
    col("berth", "root.berth", "bigint", 1, key=True), col("quay", "root.quay", "string", 2),
    col("depth", "root.depth", "double", 3),
))


def test_flat_records(spark):
    docs = [{"harbour": [{"berth": 71, "quay": "north", "depth": 8.25}, {"berth": 72, "depth": 11, "quay": "mole"}]}]
    out = shred_table(recs_of(spark, docs, "harbour"), BERTHS, keep=()).orderBy("berth").collect()
    assert [tuple(r) for r in out] == [(71, "north", 8.25, []), (72, "mole", 11.0, [])]


def test_nested_objects_and_utc_timestamp(spark):
    spec = TableSpec("tides", (
        col("gauge", "root.gauge", "bigint", 1, key=True),
        col("high_level", "root.high.level", "double", 2),
        col("high_at", "root.high.at", "timestamp", 3),
    ))
    docs = [[{"gauge": 5, "high": {"at": "2031-07-09T16:40:00+02:00", "level": 3.5}}]]
    r = shred_table(recs_of(spark, docs), spec, keep=()).first()
    assert (r.high_level, r.high_at.replace(tzinfo=None).isoformat()) == (3.5, "2031-07-09T14:40:00")


def test_scalar_arrays_as_json_text(spark):
    spec = TableSpec("ships", (
        col("ship", "root.ship", "bigint", 1, key=True), col("flags", "root.flags[*]", "string", 2, nullable=True),
    ))
    docs = [[{"ship": 8, "flags": []}, {"ship": 9}, {"ship": 10, "flags": ["Ørsted \"II\"", "pilot"]}]]
    out = {r.ship: r.flags for r in shred_table(recs_of(spark, docs), spec, keep=()).collect()}
    assert out == {8: "[]", 9: None, 10: '["Ørsted \\"II\\"", "pilot"]'}


def test_child_table_with_parent_key_in_any_order(spark):
    spec = TableSpec("crew", (
        col("ship", "root.ship", "bigint", 1, key=True),
        col("sailor", "root.crew[*].sailor", "string", 2, key=True),
        col("watch", "root.crew[*].watch", "bigint", 3),
    ))
    docs = [{"fleet": [
        {"crew": None, "ship": 20}, {"ship": 21}, {"ship": 22, "crew": []},
        {"crew": [False, {"watch": "2", "sailor": "Ines"}, "x"], "ship": 23},
        {"ship": 24, "crew": [{"sailor": "Tom", "watch": 1}, {"watch": 4, "sailor": "Uwe"}]},
    ]}]
    out = sorted((r.ship, r.sailor, r.watch) for r in
                 shred_table(recs_of(spark, docs, "fleet"), spec, keep=()).collect())
    assert out == [(23, "Ines", 2), (24, "Tom", 1), (24, "Uwe", 4)]


def test_three_levels_with_ancestor_keys(spark):
    keys = (col("voyage", "root.voyage", "bigint", 1, key=True), col("hold", "root.holds[*].hold", "string", 2, key=True))
    crate = col("crate", "root.holds[*].crates[*].crate", "bigint", 3, key=True)
    voyages = [{"voyage": 300, "holds": [{"hold": "aft"}, {"hold": "bow", "crates": [{"crate": 17}]}]},
               {"holds": [{"crates": [{"crate": 4}, {"crate": 6}, {"crate": 5}], "hold": "mid"}], "voyage": 301}]
    recs = recs_of(spark, [{"log": voyages}], "log")
    holds = shred_table(recs, TableSpec("holds", keys), keep=(), with_errors=False).collect()
    crates = shred_table(recs, TableSpec("crates", (*keys, crate)), keep=(), with_errors=False).collect()
    assert sorted(map(tuple, holds)) == [(300, "aft"), (300, "bow"), (301, "mid")]
    assert sorted(map(tuple, crates)) == [(300, "bow", 17), (301, "mid", 4), (301, "mid", 5), (301, "mid", 6)]


def test_validation_lists_every_problem(spark):
    spec = TableSpec("t", (
        col("id", "root.id", "bigint", 1, key=True),
        col("name", "root.name", "string", 2),
        col("code", "root.code", "string", 3, max_length=3),
    ))
    docs = [[{"id": 1, "name": "ok", "code": "abcd"}, {"id": "x", "code": "ab"}, {"id": 3, "name": "n", "code": "a"}]]
    out = {r.code: r._errors for r in shred_table(recs_of(spark, docs), spec, keep=()).collect()}
    assert out == {"abcd": ["code:too_long"], "ab": ["id:type", "name:missing"], "a": []}


def test_entrypoint_shapes(spark):
    # an object at the entrypoint is one record; null or missing gives none; bad JSON no page
    docs = [{"result": {"id": 1}}, {"result": None}, {"other": 1}, {"result": [{"id": 2}, {"id": 3}]}, '{"result": ']
    recs = recs_of(spark, docs, "result")
    assert recs.count() == 3


def test_a_value_is_looked_up_in_its_element_once(spark):
    """Wide tables spend most of their time on look-ups."""
    plan = shred_table(recs_of(spark, [{"berth": 71}]), BERTHS, keep=())._jdf.queryExecution().optimizedPlan().toString()
    assert [plan.count(path) for path in ("$.berth,", "$.quay,", "$.depth,")] == [1, 1, 1]
