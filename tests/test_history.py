"""Version history against a plain walk over the states of made-up rows."""

import random
from datetime import datetime

from shredline.operators.history import extend_history, merge_versions
from shredline.session import run_folder
from shredline.sinks.store import SnapshotStore

SCHEMA = "id long, name string, price double, at timestamp"


def day(n):
    return datetime(2026, 1, n)


def test_history_equals_a_walk_and_reruns_add_nothing(spark):
    rnd = random.Random(2)
    runs = {d: [(i, rnd.choice(["a", None]), rnd.choice([1.0, 2.0, None]), day(d)) for i in range(40) if rnd.random() < 0.8]
            for d in (1, 5, 9, 12)}
    expected = {}
    for rows in runs.values():
        for i, name, price, at in rows:
            versions = expected.setdefault(i, [])
            if not versions or versions[-1][0] != (name, price):
                versions.append(((name, price), at))
    store = SnapshotStore(spark, run_folder(spark, "t-history"))
    for rows in runs.values():
        assert extend_history(store, "h", spark.createDataFrame(rows, SCHEMA), ["id"], ["name", "price"]) > 0

    def read():
        return {(r.id, r.version): ((r.name, r.price), r.valid_from, r.valid_to) for r in store.read("h").collect()}

    want = {(i, n + 1): (row, at, versions[n + 1][1] if n + 1 < len(versions) else None)
            for i, versions in expected.items() for n, (row, at) in enumerate(versions)}
    assert read() == want
    before = store.version
    assert extend_history(store, "h", spark.createDataFrame(runs[12], SCHEMA), ["id"], ["name", "price"]) == 0
    assert store.version == before and read() == want


def test_state_seen_again_with_other_values_replaces_the_former(spark):
    first = merge_versions(None, spark.createDataFrame([(1, "a", 1.0, day(1))], SCHEMA), ["id"], ["name", "price"])
    again = merge_versions(first, spark.createDataFrame([(1, "b", 1.0, day(1))], SCHEMA), ["id"], ["name", "price"])
    assert [(r.name, r.version, r.is_new) for r in again.collect()] == [("b", 1, True)]
