"""Version history: every state a row has had, with the time span in which it held.

States of a run are merged with the versions known so far. A version starts where a state
differs from the one before and ends where the next one starts; a key that is no longer listed
keeps its last version open. Merging the same states again changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sinks.store import BUCKET, SnapshotStore, bucket_of, buckets_for


def merge_versions(history: DataFrame | None, states: DataFrame, key: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Key, ``version`` from 1, ``valid_from``, ``valid_to`` (null while it holds), ``columns`` and ``is_new``.

    ``states`` has one row per key and ``at``, the time it was seen, and comes no earlier than the
    newest version of its key. A state seen again at the same time with other values replaces the
    former. Values are compared null-safe. ``is_new`` marks versions that ``history`` lacks.
    """
    row = F.struct(*columns).alias("row")
    seen = states.select(*key, row, "at", F.lit(True).alias("listed"))
    if history is not None:
        seen = history.select(*key, row, F.col("valid_from").alias("at"), F.lit(False).alias("listed")).unionByName(seen)
    # every window has the same partitions and order, so rows are shuffled and sorted once
    order = Window.partitionBy(*key).orderBy("at", "listed")
    known = F.lag(F.struct("at", "row")).over(order).eqNullSafe(F.struct("at", "row"))
    seen = seen.select("*", (F.col("listed") & ~known).alias("is_new"),
                       F.lead("at").over(order).eqNullSafe(F.col("at")).alias("replaced")).where("not replaced")
    starts = seen.select("*", (~F.col("row").eqNullSafe(F.lag("row").over(order))).alias("differs")).where("differs")
    return starts.select(*key, F.row_number().over(order).alias("version"), F.col("at").alias("valid_from"),
                         F.lead("at").over(order).alias("valid_to"), "row.*", "is_new")


def extend_history(store: SnapshotStore, name: str, states: DataFrame, key: Sequence[str], columns: Sequence[str]) -> int:
    """Merge ``states`` into the history table ``name`` and publish it; returns the number of new versions.

    Only the buckets that hold the states' keys are read, and only those with a new version
    are written again. Without new versions nothing is published.
    """
    buckets = store.buckets(name) or buckets_for(states.count())
    old = None
    if store.path(name) is not None:
        touched = [r[0] for r in states.select(bucket_of(key, buckets)).distinct().collect()]
        old = store.read_buckets(name, touched)
    merged = merge_versions(old, states, key, columns)
    new = merged.where("is_new").groupBy(bucket_of(key, buckets).alias(BUCKET)).count().collect()
    if new:
        entry = store.stage_buckets(name, merged.drop("is_new"), key, buckets, only=[r[BUCKET] for r in new])
        store.publish({name: entry})
    return sum(r["count"] for r in new)
