"""Snapshot tables with atomic multi-table publishing.

Parquet has no row-level ``MERGE`` and a table cannot be overwritten while it is being
read, so a target is a series of immutable snapshots. Publishing an endpoint run
writes each new table snapshot to its own folder first, then writes one manifest that
names the snapshot of every table of the store and the resume state. Readers resolve a
table through the newest complete manifest, so they see the old or the new version of
every table together, never a mix.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKET = "_bucket"
# Rows per hash bucket when a bucketed table is created (a few hundred MB of wide rows).
ROWS_PER_BUCKET = 2_000_000
MAX_BUCKETS = 4096


def buckets_for(rows: int) -> int:
    """Bucket count for a new table of ``rows`` rows: a power of two, 1..MAX_BUCKETS."""
    need = max(1, -(-rows // ROWS_PER_BUCKET))
    n = 1
    while n < need and n < MAX_BUCKETS:
        n *= 2
    return n


def bucket_of(key: Sequence[str], buckets: int) -> Column:
    """The hash bucket of a row's key; the same key always lands in the same bucket."""
    return F.pmod(F.xxhash64(*[F.col(k) for k in key]), F.lit(buckets)).cast("int")


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    df.write.mode(mode).parquet(path)
    return path


class SnapshotStore:
    """Versioned tables under one root folder, published through manifests."""

    MANIFEST_SCHEMA = T.StructType([
        T.StructField("version", T.LongType(), False),
        T.StructField("entries", T.StringType(), False),
    ])

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._version: int | None = None
        self._entries: dict[str, str] = {}
        self._load()

    # manifests -------------------------------------------------------------------
    def _manifest_dir(self) -> str:
        return f"{self.root}/_manifests"

    def _load(self) -> None:
        try:
            m = (self.spark.read.schema(self.MANIFEST_SCHEMA).option("recursiveFileLookup", "true")
                 .json(self._manifest_dir()))
            rows = m.orderBy("version", ascending=False).limit(1).collect()
        except Exception as exc:  # an empty store has no manifest folder yet
            if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                raise
            rows = []
        if rows:
            self._version = rows[0]["version"]
            self._entries = json.loads(rows[0]["entries"])
        else:
            self._version = 0
            self._entries = {}

    @property
    def version(self) -> int:
        return self._version or 0

    def tables(self) -> dict[str, str]:
        return dict(self._entries)

    def path(self, name: str):
        return self._entries.get(name)

    def is_bucketed(self, name: str) -> bool:
        return isinstance(self._entries.get(name), dict)

    def buckets(self, name: str) -> int | None:
        e = self._entries.get(name)
        return e["buckets"] if isinstance(e, dict) else None

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame | None:
        """The published snapshot of a table; an absent table reads as empty with ``schema``."""
        p = self._entries.get(name)
        if p is None:
            if schema is None:
                return None
            return self.spark.createDataFrame([], schema)
        if isinstance(p, dict):
            return self.read_buckets(name, None, schema)
        return self.spark.read.parquet(p)

    def read_buckets(self, name: str, buckets: Sequence[int] | None, schema: T.StructType | None = None
                     ) -> DataFrame:
        """Rows of the given buckets of a bucketed table (all buckets for ``None``)."""
        entry = self._entries[name]
        parts = entry["parts"]
        wanted = parts.keys() if buckets is None else [str(b) for b in buckets]
        paths = sorted({parts[b] for b in wanted if b in parts})
        published = T.StructType.fromJson(json.loads(entry["schema"]))
        if not paths:
            return self.spark.createDataFrame([], schema or published)
        # buckets written before a column was added lack it; the published schema reads it as null
        return self.spark.read.schema(published).parquet(*paths)

    def stage_buckets(self, name: str, df: DataFrame, key: Sequence[str], buckets: int,
                      only: Sequence[int] | None = None) -> dict:
        """Write ``df`` (or its rows in buckets ``only``) one folder per bucket; returns the
        table entry with those buckets replaced, still unseen until :meth:`publish`.

        A large bucket is written by several tasks, as several files in its folder."""
        path = f"{self.root}/{name}/{uuid.uuid4().hex}"
        rows = df.withColumn(BUCKET, bucket_of(key, buckets))
        if only is not None:
            rows = rows.where(F.col(BUCKET).isin(list(only)))
        rows.hint("rebalance", F.col(BUCKET)).write.partitionBy(BUCKET).parquet(path)
        written = only if only is not None else [
            r[0] for r in rows.select(BUCKET).distinct().collect()]
        current = self._entries.get(name)
        parts = dict(current["parts"]) if isinstance(current, dict) else {}
        for b in written:
            parts[str(b)] = f"{path}/{BUCKET}={b}"
        return {"buckets": buckets, "key": list(key), "parts": parts, "schema": df.schema.json()}

    def stage(self, name: str, df: DataFrame) -> str:
        """Write a snapshot that no reader sees until :meth:`publish` names it."""
        path = f"{self.root}/{name}/{uuid.uuid4().hex}"
        write_table(df, path)
        return path

    def compact(self, name: str) -> dict:
        """Rewrite a bucketed table so each bucket is one folder again.

        Runs leave each rewritten bucket in its own version folder; after many runs a
        table spans many folders. Compaction reads every bucket once and writes them all
        into a single new version; publish the returned entry to switch readers over.
        """
        entry = self._entries[name]
        rows = self.read_buckets(name, None)
        return self.stage_buckets(name, rows, entry["key"], entry["buckets"])

    def publish(self, staged: dict[str, str], drop: tuple[str, ...] = ()) -> int:
        """Make staged snapshots visible together by writing the next manifest."""
        entries = dict(self._entries)
        entries.update(staged)  # a value is a snapshot folder or a bucketed table entry
        for name in drop:
            entries.pop(name, None)
        version = self.version + 1
        manifest = self.spark.createDataFrame(
            [(version, json.dumps(entries, sort_keys=True))], self.MANIFEST_SCHEMA
        )
        manifest.coalesce(1).write.mode("errorifexists").json(f"{self._manifest_dir()}/v{version:012d}")
        self._version = version
        self._entries = entries
        return version
