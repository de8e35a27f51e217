import json
import os

from pyspark.sql import functions as F

from shredline.operators.upsert import target_schema
from shredline.plans.loads import EndpointLoader
from shredline.session import run_folder
from shredline.sinks.store import SnapshotStore
from shredline.sources.landed import good_responses
from shredline.sources.progress import gaps
from shredline.sources.scan import Pagination
from shredline.sources.specs import ColumnSpec, EndpointSpec, TableSpec

from .conftest import pages_frame

ITEMS = TableSpec("items", (
    ColumnSpec("id", "root.id", "bigint", 1, True, False),
    ColumnSpec("name", "root.name", "string", 2, False, False),
), "src", ("items",), "results")
TAGS = TableSpec("item_tags", (
    ColumnSpec("id", "root.id", "bigint", 1, True, False),
    ColumnSpec("tag", "root.tags[*].t", "string", 2, True, False),
), "src", ("items",), "results")
EP = EndpointSpec("src", "items", "results", {"items": ITEMS, "item_tags": TAGS})


def body(items, nxt=None):
    return json.dumps({"results": items, "next_url": nxt})


def load(spark, store, rows, run_id, buckets=None, **kw):
    pages = good_responses(pages_frame(spark, rows), ["items"])
    loader = EndpointLoader(spark, store, EP, buckets=buckets)
    return loader.run(pages.where(F.col("run_id") == run_id), run_id, **kw)


def final(store, spec):
    return {tuple(r[:-2]): (r[-2], r[-1]) for r in
            store.read(spec.name, target_schema(spec.schema(), spec.key)).collect()}


def test_runs_in_order_insert_update_and_failed_run(spark):
    store = SnapshotStore(spark, run_folder(spark, "t-load"))
    run1 = [(1, "items", 202601010000, 1, 1, "u1", 200, body([{"id": 1, "name": "a", "tags": [{"t": "x"}]},
                                                              {"id": 2, "name": "b"}]))]
    run2 = [(2, "items", 202602010000, 1, 1, "u1", 200, body([{"id": 1, "name": "A"}, {"id": 3, "name": "c"}])),
            # an older attempt of the same request, superseded by the later fetch
            (3, "items", 202602010000, 1, 1, "u1", 200, body([{"id": 1, "name": "stale"}]),
             __import__("datetime").datetime(2026, 11, 30))]
    run3 = [(4, "items", 202603010000, 1, 1, "u1", 200, body([{"id": 1, "name": None}]))]
    assert load(spark, store, run1, 202601010000).ok
    assert load(spark, store, run2, 202602010000).ok
    bad = load(spark, store, run3, 202603010000)
    assert (bad.ok, bad.error_stage) == (False, "validation")
    items = final(SnapshotStore(spark, store.root), ITEMS)
    assert items[(1, "A")][0].strftime("%Y%m%d") == "20260101"
    assert items[(1, "A")][1].strftime("%Y%m%d") == "20260201"
    assert items[(2, "b")][1] is None and (3, "c") in items
    assert set(final(SnapshotStore(spark, store.root), TAGS)) == {(1, "x")}


def test_repeated_key_fails_grain_and_publishes_nothing(spark):
    store = SnapshotStore(spark, run_folder(spark, "t-grain"))
    rows = [(1, "items", 202601010000, 1, 1, "u1", 200, body([{"id": 1, "name": "a"}, {"id": 1, "name": "b"}]))]
    out = load(spark, store, rows, 202601010000)
    assert (out.ok, out.error_stage) == (False, "grain")
    assert SnapshotStore(spark, store.root).path("items") is None


def audit(name, sql, table="items"):
    return table, name, sql


def test_user_audits_gate_the_publish_and_fail_one_run_only(spark):
    """One query that fails, one without a row and one false check keep a run out; the next run goes on."""
    store = SnapshotStore(spark, run_folder(spark, "t-audits"))
    audits = spark.createDataFrame([
        audit("names", "SELECT count(*) = 0 AS no_z, count(*) AS many FROM {table} WHERE name <> 'z'"),
        audit("broken", "SELECT missing_column FROM {table} WHERE name = 'q'"),
        audit("rowless", "SELECT 1 AS one FROM stage_item_tags WHERE tag = 'none'"),
        audit("nothing", "SELECT CAST(NULL AS INT) AS unknown"),
    ], "table_name string, audit_name string, audit_sql string")
    loader = EndpointLoader(spark, store, EP, audits)
    run1 = [(1, "items", 202601010000, 1, 1, "u1", 200, body([{"id": 1, "name": "a"}]))]
    out = loader.run(good_responses(pages_frame(spark, run1), ["items"]), 202601010000)
    assert (out.ok, out.error_stage, out.failed_checks) == (False, "audit", ["broken", "no_z", "rowless"])
    assert SnapshotStore(spark, store.root).path("items") is None
    assert spark.read.parquet(f"{loader.stage_root}/items").count() == 1  # a failed run's stage can be looked into

    loader.audits = loader.audits[3:]
    assert loader.run(good_responses(pages_frame(spark, run1), ["items"]), 202601010000).ok
    assert set(final(SnapshotStore(spark, store.root), ITEMS)) == {(1, "a")}
    assert not os.path.exists(f"{loader.stage_root}/items")
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("stage_")]


def test_any_error_stays_with_its_run(spark):
    loader = EndpointLoader(spark, SnapshotStore(spark, run_folder(spark, "t-error")), EP)
    out = loader.run(spark.range(1), 202601010000)
    assert (out.ok, out.error_stage) == (False, "error") and "doc" in out.message


def test_gaps_of_a_run(spark):
    rows = [(1, "items", 1, 7, 1, "u1", 200, body([{"id": 1}], "u2")), (2, "items", 1, 7, 2, "u2", 200, body([{"id": 2}], "u3")),
            (3, "items", 2, 7, 1, "u1", 503, None), (4, "items", 2, 7, 1, "u1", 200, body([])),
            (5, "items", 3, 7, 1, "u1", 200, body([], "u2")), (6, "items", 3, 7, 2, "u2", 200, '{"results": [')]
    pages = pages_frame(spark, rows)
    found = gaps(pages, good_responses(pages, ["items"]), Pagination("next_url")).collect()
    assert sorted(tuple(r) for r in found) == [(1, 7, "not_requested", "u3"), (3, 7, "unanswered", "u2")]


def test_unchanged_rerun_writes_nothing_and_updates_touch_one_bucket(spark):
    store = SnapshotStore(spark, run_folder(spark, "t-buckets"))
    many = [{"id": i, "name": f"n{i}"} for i in range(200)]
    run1 = [(1, "items", 202601010000, 1, 1, "u1", 200, body(many))]
    assert load(spark, store, run1, 202601010000, buckets=8).ok
    before = dict(SnapshotStore(spark, store.root).path("items")["parts"])
    assert len(before) > 1
    assert load(spark, SnapshotStore(spark, store.root), run1, 202601010000, buckets=8).ok
    assert SnapshotStore(spark, store.root).path("items")["parts"] == before
    changed = [dict(x) for x in many]
    changed[5]["name"] = "changed"
    run2 = [(2, "items", 202602010000, 1, 1, "u1", 200, body(changed))]
    assert load(spark, SnapshotStore(spark, store.root), run2, 202602010000, buckets=8).ok
    after = SnapshotStore(spark, store.root).path("items")["parts"]
    moved = [b for b in before if after[b] != before[b]]
    assert len(moved) == 1
    items = final(SnapshotStore(spark, store.root), ITEMS)
    assert len(items) == 200 and (5, "changed") in items


def test_bucket_count_follows_table_size():
    from shredline.sinks.store import MAX_BUCKETS, ROWS_PER_BUCKET, buckets_for

    assert buckets_for(0) == 1
    assert buckets_for(ROWS_PER_BUCKET) == 1
    assert buckets_for(ROWS_PER_BUCKET * 3) == 4
    assert buckets_for(ROWS_PER_BUCKET * 10**6) == MAX_BUCKETS


def test_compaction_keeps_rows_and_uses_one_version(spark):
    store = SnapshotStore(spark, run_folder(spark, "t-compact"))
    rows1 = [(1, "items", 202601010000, 1, 1, "u1", 200, body([{"id": i, "name": "a"} for i in range(50)]))]
    rows2 = [(2, "items", 202602010000, 1, 1, "u1", 200, body([{"id": 3, "name": "b"}]))]
    assert load(spark, store, rows1, 202601010000, buckets=8).ok
    assert load(spark, SnapshotStore(spark, store.root), rows2, 202602010000, buckets=8).ok
    s = SnapshotStore(spark, store.root)
    before = final(s, ITEMS)
    assert len({p.rsplit("/", 1)[0] for p in s.path("items")["parts"].values()}) == 2
    s.publish({"items": s.compact("items")})
    after = SnapshotStore(spark, store.root)
    assert len({p.rsplit("/", 1)[0] for p in after.path("items")["parts"].values()}) == 1
    assert final(after, ITEMS) == before
