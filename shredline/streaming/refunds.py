"""Changes of a refund's status, followed on the stream of landed refund answers.

Every good answer sights the refunds that it lists. Answers may arrive late or again, so the store
keeps all sightings beside the changes that follow from them. A micro-batch adds its sightings and
works out anew the changes of the refunds concerned; the result depends on the set of sightings
alone, not on how or in which order they arrived. Both tables are bucketed by refund and published
together, and a batch that is repeated after a restart adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.shred import records
from ..plans.refunds import ENTRYPOINT
from ..session import drop_folder, run_folder
from ..sinks.store import SnapshotStore, bucket_of, write_table
from ..sources.landed import good_responses
from .landing import landed_stream

SIGHTINGS, CHANGES = "_refund_sightings", "refund_status_changes"
CHANGES_SCHEMA = "id string, change_no int, previous_status string, status string, seen_at timestamp"
#: Hash buckets of both tables; a batch rewrites those that hold its refunds.
BUCKETS = 64


def sightings(landed: DataFrame) -> DataFrame:
    """``id, status`` of each refund on each good answer, with the place in the order of sightings."""
    listed = records(good_responses(landed, ["refunds"], latest=False), ENTRYPOINT, keep=("fetched_at", "page_id"))
    text = {name: F.try_variant_get("rec", f"$.{name}", "string").alias(name) for name in ("id", "status")}
    return listed.select(text["id"], "fetched_at", "page_id", "position", text["status"]).where("id is not null")


def status_changes(seen: DataFrame) -> DataFrame:
    """The first sighting of each refund and every one whose status differs from the one before."""
    order = Window.partitionBy("id").orderBy("fetched_at", "page_id", "position")
    steps = seen.withColumn("previous_status", F.lag("status").over(order)).withColumn("n", F.row_number().over(order))
    changed = steps.where((F.col("n") == 1) | ~F.col("status").eqNullSafe(F.col("previous_status")))
    number = F.row_number().over(Window.partitionBy("id").orderBy("n"))
    return changed.select("id", number.alias("change_no"), "previous_status", "status", F.col("fetched_at").alias("seen_at"))


def add_sightings(spark: SparkSession, root: str, batch: DataFrame, buckets: int = BUCKETS) -> None:
    """Take one batch of landed answers into the store at ``root``."""
    store, work = SnapshotStore(spark, root), run_folder(spark, "refund-sightings")
    new = spark.read.parquet(write_table(sightings(batch), f"{work}/new"))
    touched = [r[0] for r in new.select(bucket_of(["id"], buckets)).distinct().collect()]
    if touched:
        known = store.read_buckets(SIGHTINGS, touched) if store.path(SIGHTINGS) else new.limit(0)
        seen = spark.read.parquet(write_table(
            known.unionByName(new).dropDuplicates(["id", "page_id", "position"]), f"{work}/seen"))
        store.publish({SIGHTINGS: store.stage_buckets(SIGHTINGS, seen, ["id"], buckets, only=touched),
                       CHANGES: store.stage_buckets(CHANGES, status_changes(seen), ["id"], buckets, only=touched)})
        drop_folder(spark, f"{work}/seen")
    drop_folder(spark, f"{work}/new")


def follow_status_changes(stream: DataFrame, root: str, checkpoint: str) -> StreamingQuery:
    """Keep the table of status changes in the store at ``root`` up to date with a stream of landed answers."""
    spark = stream.sparkSession
    return (stream.writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(lambda batch, _: add_sightings(spark, root, batch)).trigger(availableNow=True).start())


def read_status_changes(spark: SparkSession, root: str) -> DataFrame:
    found = SnapshotStore(spark, root).read(CHANGES)
    return spark.createDataFrame([], CHANGES_SCHEMA) if found is None else found


# Reference SQL of streaming_refund_status_changes over the refund_pages table.
REFUND_STATUS_CHANGES_SQL = """
WITH g AS (
  SELECT * FROM refund_pages
  WHERE status = 200 AND coalesce(json_valid(body), false)
    AND (CASE WHEN json_valid(body) THEN json_extract(body, '$.errors') END) IS NULL
  QUALIFY row_number() OVER (PARTITION BY page_id) = 1),
e AS (
  SELECT fetched_at, page_id, generate_subscripts(nodes, 1) AS position, unnest(nodes) AS n
  FROM (SELECT *, from_json(json_extract(body, '$.data.refunds.nodes'), '["json"]') AS nodes FROM g)),
s AS (
  SELECT n ->> 'id' AS id, n ->> 'status' AS status, fetched_at, row_number() OVER w AS place, lag(n ->> 'status') OVER w AS previous_status
  FROM e WHERE n ->> 'id' IS NOT NULL WINDOW w AS (PARTITION BY n ->> 'id' ORDER BY fetched_at, page_id, position))
SELECT id, CAST(row_number() OVER (PARTITION BY id ORDER BY place) AS INT) AS change_no, previous_status, status, fetched_at AS seen_at
FROM s WHERE place = 1 OR status IS DISTINCT FROM previous_status
"""


def streaming_refund_status_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Every change of a refund's status once, after a streaming read of all landed refund answers."""
    root = run_folder(spark, "refund-changes")
    stream = landed_stream(spark, folder, "refund_pages")
    follow_status_changes(stream, f"{root}/store", f"{root}/_checkpoint").awaitTermination()
    return read_status_changes(spark, f"{root}/store")
