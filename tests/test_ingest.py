import json
import sys
import urllib.parse

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from shredline.operators.upsert import target_schema
from shredline.plans.ingest import fetch_and_land, load_landed_run
from shredline.session import run_folder
from shredline.sinks.store import SnapshotStore
from shredline.sources import presets
from shredline.sources.datasource import ApiPages, scan_options
from shredline.sources.scan import Endpoint, Pagination, RetryPolicy, offset_scan, scan
from shredline.sources.specs import ColumnSpec, EndpointSpec, TableSpec

# made-up posts served by a fake API for the test
POSTS = {1: [{"userId": 1, "id": 1, "title": "a", "body": "x y"}, {"userId": 1, "id": 2, "title": "b", "body": "z"}],
         2: [{"userId": 2, "id": 3, "title": "c", "body": "w"}]}


def posts_api(request):
    q = dict(urllib.parse.parse_qsl(urllib.parse.urlsplit(request["url"]).query))
    return {"status": 200, "headers": {}, "body": json.dumps(POSTS.get(int(q["userId"]), []))}


POSTS_SPEC = TableSpec("posts", (
    ColumnSpec("id", "root.id", "bigint", 1, True, False),
    ColumnSpec("title", "root.title", "string", 2, False, False),
    ColumnSpec("body", "root.body", "string", 3, False, False),
    ColumnSpec("user_id", "root.userId", "bigint", 4, False, False),
), "blogline", ("posts",), None)


def test_fetch_land_and_load(spark):
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    seeds = spark.createDataFrame(
        [(1, "1", json.dumps({"userId": 1})), (2, "2", json.dumps({"userId": 2}))],
        "chain_id long, chain_key string, params string")
    landing = run_folder(spark, "t-landing")
    landed = fetch_and_land(spark, seeds, presets.posts(), "blogline", "posts", 202601010000, landing,
                            transport=posts_api)
    assert landed.count() == 2
    assert landed.select(F.countDistinct("page_id")).first()[0] == 2
    store = SnapshotStore(spark, run_folder(spark, "t-targets"))
    ep = EndpointSpec("blogline", "posts", None, {"posts": POSTS_SPEC})
    assert load_landed_run(spark, landing, ep, store, 202601010000).ok
    out = SnapshotStore(spark, store.root).read("posts", target_schema(POSTS_SPEC.schema(), ("id",)))
    assert sorted((r.id, r.user_id) for r in out.collect()) == [(1, 1), (2, 1), (3, 2)]


ITEMS_SPEC = TableSpec("items", (ColumnSpec("id", "root.id", "bigint", 1, True, False),), "src", ("items",), "items")
ITEMS = EndpointSpec("src", "items", "items", {"items": ITEMS_SPEC})


def listing(count, fail_at=None):
    """A made-up API of ``count`` items in pages of 3, by offset, cursor or next URL, that may fail at an item."""
    def api(request):
        query = dict(urllib.parse.parse_qsl(urllib.parse.urlsplit(request["url"]).query))
        start = int(query.get("skip") or query.get("starting_after") or query.get("from") or 0)
        if start == fail_at:
            return {"status": 404, "headers": {}, "body": None}
        page = [{"id": i} for i in range(start + 1, min(start + 3, count) + 1)]
        following = f"https://api.example/items?from={start + 3}" if start + 3 < count else None
        return {"status": 200, "headers": {}, "body": json.dumps({"items": page, "next_url": following})}

    return api


class Recorded(ApiPages):
    def transport(self):
        return listing(10)


def test_api_as_a_data_source(spark):
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(Recorded)
    chains = spark.createDataFrame([(1,), (2,)], "chain_id long")
    for pagination, concurrency in ((Pagination("offset", limit=3), 1), (Pagination("offset", limit=3), 2), (Pagination("next_url"), 1)):
        endpoint = Endpoint("https://api.example/items", "items", pagination=pagination)
        read = spark.read.format("api_pages").options(
            **scan_options(endpoint, [{"chain_id": 1}, {"chain_id": 2}], RetryPolicy(attempts=1), concurrency)).load()
        want = offset_scan(chains, endpoint, concurrency, listing(10)) if concurrency > 1 else scan(chains, endpoint, listing(10))
        assert read.columns == want.columns and read.rdd.getNumPartitions() == 2 * concurrency
        assert sorted(read.drop("fetched_at").collect()) == sorted(want.drop("fetched_at").collect())
