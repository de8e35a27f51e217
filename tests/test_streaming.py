import datetime as dt
import json
import os
import tempfile

import pytest

from shredline.session import run_folder
from shredline.sinks.store import SnapshotStore
from shredline.sources.specs import ColumnSpec, TableSpec
from shredline.streaming.charges import AnswerMerge
from shredline.streaming.landing import INGEST_COLUMNS, ingest, landed_stream

from .conftest import pages_frame

T = dt.datetime(2026, 12, 1, 2, 0)


def test_ingest_once_across_restarts(spark):
    src = tempfile.mkdtemp(prefix="landing-src-")
    out = tempfile.mkdtemp(prefix="landing-out-")
    rows = [(i, "e", 1, 1, i, f"u{i}", 200, "{}", T + dt.timedelta(minutes=i)) for i in range(1, 6)]
    first = pages_frame(spark, rows[:3] + rows[:1])
    first.write.mode("append").parquet(src)
    schema = first.schema

    def run():
        stream = spark.readStream.schema(schema).parquet(src)
        ingest(stream, os.path.join(out, "data"), os.path.join(out, "_checkpoint"), INGEST_COLUMNS).awaitTermination()

    run()
    # more rows arrive, including a repeat of one already ingested, then the job restarts
    pages_frame(spark, rows[2:]).write.mode("append").parquet(src)
    run()
    run()
    got = sorted(r.page_id for r in spark.read.parquet(os.path.join(out, "data")).collect())
    assert got == [1, 2, 3, 4, 5]


def test_small_files_share_a_batch(spark):
    folder = tempfile.mkdtemp(prefix="landing-small-")
    rows = [(i, "e", 1, 1, i, f"u{i}", 200, "{}", T + dt.timedelta(minutes=i)) for i in range(1, 7)]
    pages_frame(spark, rows).repartition(6, "page_id").write.parquet(f"{folder}/landed_pages.parquet")

    def batches(name, **limit):
        query = ingest(landed_stream(spark, folder, **limit), f"{folder}/{name}", f"{folder}/{name}-checkpoint", INGEST_COLUMNS)
        query.awaitTermination()
        assert spark.read.parquet(f"{folder}/{name}").count() == 6
        return sum(p["numInputRows"] > 0 for p in query.recentProgress)

    assert batches("together") == 1
    assert batches("apart", batch_bytes=1) > 1


def test_window_report_counts_late_rows_in_their_own_hour(spark):
    from shredline.streaming.landing import window_report

    src = tempfile.mkdtemp(prefix="landing-win-")
    rows = [
        (1, "e", 1, 1, 1, "u1", 200, "{}", T),
        (2, "e", 1, 1, 2, "u2", 503, None, T + dt.timedelta(minutes=5)),
        (3, "e", 1, 1, 3, "u3", 400, "{}", T + dt.timedelta(hours=1, minutes=1)),
    ]
    pages_frame(spark, rows).write.mode("append").parquet(src)
    # a row fetched in the first hour lands two days later, and a repeat of page 1
    late = pages_frame(spark, [(4, "e", 1, 1, 4, "u4", 200, "{}", T + dt.timedelta(minutes=30))])
    late = late.withColumn("landed_at", late.landed_at + dt.timedelta(days=2))
    late.write.mode("append").parquet(src)
    pages_frame(spark, rows[:1]).write.mode("append").parquet(src)
    schema = spark.read.parquet(src).schema
    root = run_folder(spark, "t-window")
    store = SnapshotStore(spark, f"{root}/store")
    window_report(spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(src), "1 hour", store,
                  "w", f"{root}/_checkpoint").awaitTermination()
    got = {(r.window_start.replace(tzinfo=None), r.rows, r.good, r.failed)
           for r in SnapshotStore(spark, store.root).read("w").collect()}
    assert got == {(T, 3, 2, 1), (T + dt.timedelta(hours=1), 1, 0, 0)}


ITEMS = TableSpec("items", (
    ColumnSpec("id", "root.id", "bigint", 1, True, False),
    ColumnSpec("name", "root.name", "string", 2, False, False),
), "src", ("items",), "results")
RUN1, RUN2 = 202601010000, 202601150000


def items_page(page_id, run, url, items, minutes, status=200):
    body = None if items is None else json.dumps({"results": [{"id": i, "name": n} for i, n in items]})
    return (page_id, "items", run, 1, page_id, url, status, body, T + dt.timedelta(minutes=minutes))


# made-up answers: a request answered twice with other items, one late, one invalid, one that never worked
ANSWERS = [
    items_page(1, RUN1, "u1", [(1, "old"), (2, "b")], 1), items_page(2, RUN1, "u1", [(1, "new"), (3, "c")], 9),
    items_page(3, RUN1, "u2", [(4, "d"), (9, "kept")], 2), items_page(4, RUN2, "u1", [(1, "later"), (3, "c"), (8, "x")], 60),
    items_page(5, RUN2, "u2", [(5, None), (6, "lost with its page")], 61), items_page(6, RUN2, "u3", None, 62, 503),
]


@pytest.mark.parametrize("batches", [
    [[0, 1, 2, 3, 4, 5]], [[0], [1], [2], [3], [4], [5]], [[5, 4, 3], [2, 1], [0, 1]], [[1, 3], [0, 2, 4], [3, 5]],
], ids=["one", "each", "backwards", "mixed"])
def test_answers_merge_alike_however_they_are_cut(spark, batches):
    stored = spark.createDataFrame([(1, "stored", T, None), (7, "unlisted", T, None), (9, "kept", T, None)],
                                   "id long, name string, etl_created_at timestamp, etl_updated_at timestamp")
    store = SnapshotStore(spark, run_folder(spark, "t-answers"))
    merge = AnswerMerge(spark, store, ITEMS, stored)
    for batch in batches:
        merge.merge(pages_frame(spark, [ANSWERS[i] for i in batch]))
    done = SnapshotStore(spark, store.root)
    first, second = dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 15)
    assert {tuple(r) for r in done.read("items").collect()} == {
        (1, "later", T, second), (3, "c", first, None), (4, "d", first, None), (7, "unlisted", T, None),
        (8, "x", second, None), (9, "kept", T, None)}
    assert [tuple(r) for r in done.read("_rejected").collect()] == [(5, ["name:missing"])]
