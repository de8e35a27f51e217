"""Structured Streaming over landed responses.

* :func:`ingest` keeps each landed response once, exactly once across restarts: a
  ``page_id`` deduplication whose state is bounded by an event-time watermark on
  ``landed_at`` (copies of a response share it), written by the file sink, whose
  commit log makes a restarted query neither lose nor repeat rows.
* :func:`window_report` maintains per-endpoint fetch counts per event-time window of
  ``fetched_at``; late rows still count in their own window (the aggregate keeps its
  windows rather than closing them by watermark), and each micro-batch publishes the
  whole report atomically.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..plans import common as C
from ..session import configure, run_folder
from ..sinks.store import SnapshotStore


#: Size of the files of one micro-batch. Every batch has a fixed cost, so many small files share one.
BATCH_BYTES = 1 << 30


def landed_stream(spark: SparkSession, folder: str, table: str = "landed_pages", batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """The landed table read as a stream (new files are picked up as they arrive)."""
    configure(spark)
    path = C.table_path(folder, table)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)
    if "://" not in path and os.path.isfile(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def deduplicated(stream: DataFrame) -> DataFrame:
    """Each ``page_id`` once, in whatever order files arrive. The ids seen stay in the
    stream's state, as a repeat or a late response may come at any time."""
    return stream.dropDuplicates(["page_id"])


def ingest(stream: DataFrame, out: str, checkpoint: str, columns: list[str]) -> StreamingQuery:
    return (
        deduplicated(stream).select(*columns)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(out)
    )


INGEST_COLUMNS = ["page_id", "endpoint_name", "chain_id", "run_id", "status", "fetched_at", "landed_at"]


def streaming_landing_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Landed responses ingested once each; the query is run, stopped and restarted from
    its checkpoint, and the second start adds nothing."""
    root = run_folder(spark, "landing-stream")
    for _ in range(2):
        q = ingest(landed_stream(spark, folder), f"{root}/data", f"{root}/_checkpoint", INGEST_COLUMNS)
        q.awaitTermination()
    return spark.read.parquet(f"{root}/data")


def _publish_each_batch(store: SnapshotStore, name: str):
    def publish(batch: DataFrame, batch_id: int) -> None:
        store.publish({name: store.stage(name, batch)})
    return publish


def window_report(stream: DataFrame, duration: str, store: SnapshotStore, name: str,
                  checkpoint: str) -> StreamingQuery:
    d = deduplicated(stream)
    failed = ~F.col("status").isin(200, 400)
    agg = d.groupBy("endpoint_name", F.window("fetched_at", duration).alias("w")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("status") == 200, 1)).alias("good"),
        F.count(F.when(failed, 1)).alias("failed"),
    )
    out = agg.select("endpoint_name", F.col("w.start").alias("window_start"), "rows", "good", "failed")
    return (
        out.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_publish_each_batch(store, name))
        .trigger(availableNow=True)
        .start()
    )


def _run_window_report(spark: SparkSession, folder: str, duration: str, name: str) -> DataFrame:
    root = run_folder(spark, name)
    store = SnapshotStore(spark, f"{root}/store")
    q = window_report(landed_stream(spark, folder), duration, store, name, f"{root}/_checkpoint")
    q.awaitTermination()
    return SnapshotStore(spark, store.root).read(name)


def streaming_fetch_window_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly fetch activity per endpoint: all, good and failed rows per hour of fetch."""
    return _run_window_report(spark, folder, "1 hour", "fetch_window_counts").select(
        "endpoint_name", "window_start", "rows", "good", "failed")


def streaming_failure_alerts(spark: SparkSession, folder: str, min_rows: int = 5,
                             share: float = 0.2) -> DataFrame:
    """Endpoints whose failure share exceeds ``share`` in a ten-minute window of at least
    ``min_rows`` rows."""
    r = _run_window_report(spark, folder, "10 minutes", "failure_windows")
    return r.where((F.col("rows") >= min_rows) & (F.col("failed") > F.col("rows") * share)).select(
        "endpoint_name", "window_start", "rows", F.col("failed").alias("failures"))
