"""Cases in which rows, columns or failures could be lost without notice."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from shredline.functions.coerce import coerce_sql
from shredline.operators.chains import RepeatingLink, rank_chains
from shredline.session import run_folder
from shredline.sinks.store import SnapshotStore
from shredline.sources.presets import onecall
from shredline.sources.scan import Endpoint, Pagination, RequestFailed, RetryPolicy, walk_chain
from shredline.streaming.landing import INGEST_COLUMNS, ingest

from .conftest import pages_frame


def test_files_out_of_order_are_all_ingested(spark):
    folder, out = tempfile.mkdtemp(prefix="landing-"), run_folder(spark, "t-order")
    for i, hours in enumerate((50, 100, 0)):
        page = pages_frame(spark, [(i, "e", 1, 1, i, f"u{i}", 200, "{}")])
        page.withColumn("landed_at", page.landed_at + dt.timedelta(hours=hours)).write.mode("append").parquet(folder)
    stream = spark.readStream.schema(page.schema).option("maxFilesPerTrigger", 1).parquet(folder)
    ingest(stream, f"{out}/data", f"{out}/state", INGEST_COLUMNS).awaitTermination()
    assert {r.page_id for r in spark.read.parquet(f"{out}/data").collect()} == {0, 1, 2}


def test_failed_request_fails_its_chain():
    def api(request):
        return {"status": 500 if "skip=2" in request["url"] else 200, "headers": {}, "body": "[1, 2]"}

    endpoint = Endpoint("https://api.example/x", pagination=Pagination("offset", limit=2))
    with pytest.raises(RequestFailed):
        list(walk_chain(endpoint, {}, api, RetryPolicy(attempts=1), sleep=lambda s: None))


def test_secret_parameter_is_sent_but_not_landed():
    sent = []

    def api(request):
        sent.append(request["url"])
        return {"status": 200, "headers": {}, "body": "{}"}

    # the key is made up for the test
    page, = walk_chain(onecall("k3y"), {"params": {"lat": 1}}, api, RetryPolicy())
    assert "appid=k3y" in sent[0] and "k3y" not in page["url"] and "lat=1" in page["url"]


def test_column_added_later_survives(spark):
    store = SnapshotStore(spark, run_folder(spark, "t-columns"))
    old = spark.range(40).select("id")
    store.publish({"t": store.stage_buckets("t", old, ["id"], 4)})
    new = store.read("t").withColumn("added", F.lit("x"))
    store.publish({"t": store.stage_buckets("t", new, ["id"], 4, only=[1])})
    read = store.read("t")
    assert read.columns == ["id", "added"] and read.count() == 40 and read.where("added = 'x'").count() > 0


def test_large_bucket_is_written_by_several_tasks(spark):
    store = SnapshotStore(spark, run_folder(spark, "t-large"))
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(size, "100KB")
    try:
        rows = spark.range(0, 400_000, 1, 8).withColumn("text", F.sha2(F.col("id").cast("string"), 256))
        store.publish({"t": store.stage_buckets("t", rows, ["id"], 1)})
    finally:
        spark.conf.unset(size)
    read = store.read("t")
    assert read.count() == 400_000 and len(read.inputFiles()) > 1


@pytest.mark.parametrize("length", [1, 2, 4])
def test_link_back_to_the_start_fails(spark, length):
    nodes = spark.createDataFrame([(1, f"u{i}", f"u{(i + 1) % length}", i == 0) for i in range(length)],
                                  "chain int, url string, next_url string, is_start boolean")
    with pytest.raises(RepeatingLink):
        rank_chains(nodes, ["chain"])


@pytest.mark.parametrize("json_value,kind", [
    ("1.0000000001", "bigint"), ('"1.0000000001"', "bigint"), ('"1d"', "double"), ('"1733"', "timestamp"),
    ('"T10:00"', "timestamp")])
def test_values_are_not_bent_to_fit(spark, json_value, kind):
    value, error = coerce_sql("v", kind)
    row = spark.createDataFrame([(json_value,)], "j string").select(F.parse_json("j").alias("v")).selectExpr(value, error).first()
    assert tuple(row) == (None, True)


def test_cursor_walk_starts_without_a_cursor(spark, tmp_path):
    """The first request was never answered, so nothing was walked, though the second has an answer."""
    from shredline.plans.scan_replay import cursor_scan_walk

    url = "https://api.example/charges?limit=100"
    pages_frame(spark, [(1, "charges", 1, 1, 1, url, 503, None), (2, "charges", 1, 1, 2, url + "&starting_after=a", 200, '{"data": [{"id": "b"}]}'),
                        (3, "charges", 1, 2, 1, url, 200, '{"data": [{"id": "a"}]}'),
                        (4, "charges", 1, 2, 2, url + "&starting_after=a", 400, "{}")]).write.parquet(
        str(tmp_path / "landed_pages.parquet"))
    got = sorted((r.chain_id, r.step, r.starting_after, r.status) for r in cursor_scan_walk(spark, str(tmp_path)).collect())
    assert got == [(2, 1, None, 200), (2, 2, "a", 400)]
