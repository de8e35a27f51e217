import datetime as dt

from pyspark.sql import functions as F
from shredline.sources.landed import good_responses, run_time, unique_pages

from .conftest import pages_frame

T = dt.datetime(2026, 12, 1, 2, 0)


def test_good_responses_latest_per_request(spark):
    rows = [
        (1, "e", 1, 1, 1, "u", 503, None, T),
        (2, "e", 1, 1, 1, "u", 200, '{"a": 1}', T + dt.timedelta(minutes=1)),
        (3, "e", 1, 1, 1, "u", 200, '{"a": 2}', T + dt.timedelta(minutes=2)),
        (3, "e", 1, 1, 1, "u", 200, '{"a": 2}', T + dt.timedelta(minutes=2)),
        (4, "e", 1, 1, 2, "v", 200, '{"a": ', T),
        (5, "e", 1, 1, 3, "w", 200, '{"errors": [{"m": 1}], "data": null}', T),
        (6, "e", 1, 1, 4, "x", 200, '[1, 2]', T),
    ]
    df = pages_frame(spark, rows)
    assert unique_pages(df).count() == 6
    got = sorted(r.page_id for r in good_responses(df).collect())
    assert got == [3, 6]


def test_run_time_is_utc(spark):
    r = spark.range(1).select(run_time(F.lit(202612150230)).alias("t")).first()
    assert r.t.replace(tzinfo=None) == dt.datetime(2026, 12, 15, 2, 30)


def test_repeated_requests_resolved_with_or_without_broadcast(spark):
    from shredline.sources import landed as L

    rows = [(i, "e", 1, 1, i, f"u{i}", 200, '{"a": 1}', T + dt.timedelta(minutes=i)) for i in range(1, 30)]
    # the same request answered three times, and a copy of one page
    rows += [(100, "e", 1, 1, 1, "u1", 200, '{"a": 2}', T + dt.timedelta(hours=2)),
             (101, "e", 1, 1, 1, "u1", 200, '{"a": 3}', T + dt.timedelta(hours=1)),
             (5, "e", 1, 1, 5, "u5", 200, '{"a": 1}', T + dt.timedelta(minutes=5))]
    df = pages_frame(spark, rows)
    with_broadcast = sorted(r.page_id for r in good_responses(df).collect())
    old = L.REPEATED_KEYS_BROADCAST_LIMIT
    try:
        L.REPEATED_KEYS_BROADCAST_LIMIT = 0
        without = sorted(r.page_id for r in L.good_responses(df).collect())
    finally:
        L.REPEATED_KEYS_BROADCAST_LIMIT = old
    assert with_broadcast == without == sorted([i for i in range(2, 30)] + [100])


def test_answers_of_one_file_are_dealt_among_tasks(spark):
    pages = pages_frame(spark, [(i, "posts", 1, i, 1, f"u{i}", 200, '{"a": 1}') for i in range(40)]).coalesce(1)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # so few rows would be one task again
    try:
        dealt = good_responses(pages, ["posts"], spread=True).select("page_id", F.spark_partition_id().alias("task")).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted(row.page_id for row in dealt) == list(range(40))
    assert len({row.task for row in dealt}) > 1
