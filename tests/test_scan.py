import dataclasses
import json
import urllib.parse

import pytest

from shredline.sources import presets
from shredline.sources.scan import (
    Auth,
    Endpoint,
    Pagination,
    RequestFailed,
    RetryPolicy,
    param_requests,
    path_requests,
    retry_after_seconds,
    scan,
    walk_chain,
)

ITEMS = [{"id": i, "name": f"n{i}"} for i in range(1, 13)]
NO_WAIT = RetryPolicy(attempts=3, backoff=0.0, jitter=0.0)


class Recorder:
    """A transport that answers from a function and records every request."""

    def __init__(self, answer):
        self.answer = answer
        self.calls = []

    def __call__(self, request):
        self.calls.append(request)
        return self.answer(request)


def query(url):
    return dict(urllib.parse.parse_qsl(urllib.parse.urlsplit(url).query))


def offset_api(request):
    q = query(request["url"])
    skip, limit = int(q["skip"]), int(q["limit"])
    return {"status": 200, "headers": {}, "body": json.dumps({"items": ITEMS[skip:skip + limit]})}


def test_offset_stops_after_short_page():
    tr = Recorder(offset_api)
    ep = Endpoint("https://api.example/items", "items", pagination=Pagination("offset", limit=5))
    pages = list(walk_chain(ep, {}, tr, NO_WAIT))
    assert [query(c["url"])["skip"] for c in tr.calls] == ["0", "5", "10"]
    assert sum(len(json.loads(p["body"])["items"]) for p in pages) == 12
    assert pages[-1]["next_token"] == "12"


def cursor_api(request):
    q = query(request["url"])
    ids = [f"item_{i}" for i in range(1, 13)]
    start = ids.index(q["starting_after"]) + 1 if "starting_after" in q else 0
    data = [{"id": i} for i in ids[start:start + int(q["limit"])]]
    return {"status": 200, "headers": {}, "body": json.dumps({"data": data})}


def test_cursor_walk_and_resume():
    tr = Recorder(cursor_api)
    ep = Endpoint("https://api.example/items", "data", pagination=Pagination("cursor", limit=5))
    pages = list(walk_chain(ep, {}, tr, NO_WAIT))
    assert [query(c["url"]).get("starting_after") for c in tr.calls] == [None, "item_5", "item_10", "item_12"]
    assert pages[-1]["body"] == json.dumps({"data": []})
    again = Recorder(cursor_api)
    list(walk_chain(ep, {"token": "item_12"}, again, NO_WAIT))
    assert len(again.calls) == 1


def next_url_api(request):
    page = int(query(request["url"]).get("page", 1))
    nxt = f"https://api.example/items?page={page + 1}" if page < 3 else None
    body = {"results": ITEMS[(page - 1) * 5: page * 5], "next_url": nxt}
    return {"status": 200, "headers": {}, "body": json.dumps(body)}


def test_next_url_walk_three_requests():
    tr = Recorder(next_url_api)
    ep = Endpoint("https://api.example/items", "results", pagination=Pagination("next_url"))
    pages = list(walk_chain(ep, {}, tr, NO_WAIT))
    assert len(tr.calls) == 3 and pages[-1]["next_token"] is None


def test_repeating_link_fails():
    def loop(request):
        return {"status": 200, "headers": {}, "body": json.dumps({"results": [1], "next_url": "https://api.example/a"})}

    ep = Endpoint("https://api.example/a", "results", pagination=Pagination("next_url"))
    with pytest.raises(RuntimeError):
        list(walk_chain(ep, {}, Recorder(loop), NO_WAIT))


def test_retry_then_success_and_retry_after():
    answers = iter([
        {"status": 429, "headers": {"Retry-After": "0"}, "body": None},
        {"status": 503, "headers": {}, "body": None},
        {"status": 200, "headers": {}, "body": json.dumps({"items": [{"id": 1}]})},
    ])
    waits = []
    ep = Endpoint("https://api.example/x", "items")
    from shredline.sources import scan as scan_mod

    page = next(iter(scan_mod.walk_chain(ep, {}, lambda r: next(answers), RetryPolicy(attempts=5, backoff=0.0,
                                                                                       jitter=0.0),
                                         sleep=waits.append)))
    assert page["status"] == 200 and page["attempts"] == 3
    assert waits[0] == 0.0
    assert retry_after_seconds("7") == 7.0


def test_exhausted_retries_return_last_failure():
    ep = Endpoint("https://api.example/x", "items")
    page = next(iter(walk_chain(ep, {}, lambda r: {"status": 500, "headers": {}, "body": None}, NO_WAIT,
                                sleep=lambda s: None)))
    assert page["status"] == 500 and page["attempts"] == 3


def test_auth_headers_and_other_host():
    # made-up credentials for the test
    basic = Auth("basic", "user", "pass").header()["Authorization"]
    assert basic == "Basic dXNlcjpwYXNz"
    seen = []

    def api(request):
        seen.append(request)
        if "other" in request["url"]:
            return {"status": 200, "headers": {}, "body": json.dumps({"results": []})}
        return {"status": 200, "headers": {}, "body": json.dumps(
            {"results": [1], "next_url": "https://other.example/p2"})}

    ep = Endpoint("https://api.example/a", "results", auth=Auth("bearer", secret="tok"),
                  pagination=Pagination("next_url"))
    list(walk_chain(ep, {}, api, NO_WAIT))
    assert seen[0]["headers"]["Authorization"] == "Bearer tok"
    assert "Authorization" not in seen[1]["headers"]


def test_graphql_page_posts_and_errors_fail():
    def api(request):
        body = json.loads(request["body"])
        page = body["variables"]["page"]
        if page == 2:
            return {"status": 200, "headers": {}, "body": json.dumps({"errors": [{"message": "boom"}], "data": None})}
        return {"status": 200, "headers": {}, "body": json.dumps({"data": {"items": [{"id": 1}]}})}

    ep = Endpoint("https://api.example/graphql", "data.items", graphql_query="query Q($page: Int) { x }",
                  pagination=Pagination("graphql_page"))
    with pytest.raises(RuntimeError):
        list(walk_chain(ep, {}, api, NO_WAIT))


def test_scan_runs_chains_on_executors(spark):
    import sys

    from pyspark import cloudpickle

    # workers cannot import this test module, so ship its functions by value
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    seeds = spark.createDataFrame([(1,), (2,)], "chain_id long")
    ep = Endpoint("https://api.example/items", "items", pagination=Pagination("offset", limit=5))
    pages = scan(seeds, ep, transport=offset_api, retry=NO_WAIT, partitions=2).collect()
    assert sorted((p.chain_id, p.page_no) for p in pages) == [(c, n) for c in (1, 2) for n in (1, 2, 3)]


def test_query_driven_requests(spark):
    drive = spark.createDataFrame([(1, "10.0.0.1"), (2, "a b/c~"), (3, "10.0.0.1")], "input_id long, ip string")
    path = {r.input_id: r.url for r in path_requests(drive, "https://api.example/{ip}/geo").collect()}
    assert path == {1: "https://api.example/10.0.0.1/geo", 2: "https://api.example/a%20b%2Fc~/geo",
                    3: "https://api.example/10.0.0.1/geo"}
    params = {r.input_id: r.url for r in param_requests(drive, "https://api.example/lookup", ["ip"]).collect()}
    assert params[2] == "https://api.example/lookup?ip=a%20b%2Fc~"


def test_offset_scan_strided_walks_cover_the_chain(spark):
    import sys

    from pyspark import cloudpickle

    from shredline.sources.scan import offset_scan

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    seeds = spark.createDataFrame([(1,)], "chain_id long")
    ep = Endpoint("https://api.example/items", "items", pagination=Pagination("offset", limit=5))
    pages = offset_scan(seeds, ep, concurrency=2, transport=offset_api, retry=NO_WAIT).collect()
    skips = sorted(int(query(p.url)["skip"]) for p in pages)
    assert skips == [0, 5, 10, 15]
    items = sorted(i["id"] for p in pages for i in json.loads(p.body)["items"])
    assert items == list(range(1, 13))
    assert sorted(p.page_no for p in pages) == [1, 2, 3, 4]


def answers(*pages):
    """A transport that gives the pages in turn."""
    left = iter(pages)
    return lambda request: dict(zip(("status", "body"), next(left), strict=True), headers={})


@pytest.mark.parametrize(("pagination", "pages"), [
    (Pagination("single"), [(400, "{}")]),
    (Pagination("offset", limit=1), [(200, '{"items": [1]}'), (400, "{}")]),
    (Pagination("offset", limit=1), [(200, '{"items": [1]}'), (200, '{"items": [2')]),
    (Pagination("cursor", limit=1, next_cursor_key="items[-1]"), [(200, '{"items": [1]}'), (200, "<html>busy</html>")]),
    (Pagination("next_url"), [(200, '{"items": [1], "next_url": "https://api.example/b"}'), (200, '{"data": []}')]),
    (Pagination("single"), [(200, '{"errors": [{"message": "no"}], "items": []}')]),
])
def test_bad_answers_fail_the_chain(pagination, pages):
    with pytest.raises(RequestFailed):
        list(walk_chain(Endpoint("https://api.example/a", "items", pagination=pagination), {}, answers(*pages), NO_WAIT))


@pytest.mark.parametrize(("pagination", "last"), [
    (Pagination("cursor", limit=1, next_cursor_key="items[-1]"), (400, "{}")),
    (Pagination("cursor", limit=1, next_cursor_key="items[-1]"), (200, " ")),
    (Pagination("offset", limit=1), (200, '{"items": []}')),
    (Pagination("offset", limit=1), (200, '{"items": null}')),
])
def test_regular_ends(pagination, last):
    chain = walk_chain(Endpoint("https://api.example/a", "items", pagination=pagination), {}, answers((200, '{"items": [1]}'), last), NO_WAIT)
    assert len(list(chain)) == 2


def test_graphql_cursor_travels_in_the_body_and_endpoint_sets_backoff():
    ep = presets.refunds("made-up-token")
    bodies = iter(['{"data": {"refunds": {"nodes": [{"id": "r1"}], "next_cursor": "r1"}}}', None,
                   '{"data": {"refunds": {"nodes": [{"id": "r2"}], "next_cursor": null}}}'])
    sent, waits = [], []

    def api(request):
        sent.append(json.loads(request["body"])["variables"])
        body = next(bodies)
        return {"status": 200 if body else 503, "headers": {}, "body": body}

    pages = list(walk_chain(dataclasses.replace(ep, backoff=7.0), {"variables": {"account": "a"}}, api,
                            RetryPolicy(attempts=2, jitter=0.0), sleep=waits.append))
    assert sent == [{"account": "a", "first": 10, "after": c} for c in (None, "r1", "r1")]
    assert [p["next_token"] for p in pages] == ["r1", None] and waits == [7.0]
