"""Charges kept up to date from the stream of landed answers, whatever way it is cut into batches.

Answers may arrive late, twice, or again with other values. So beside the target the store holds
what the target follows from: for each request its latest good answer, and for each charge the
rows of those answers. A micro-batch replaces the answers that it supersedes and works out the
charges concerned anew, run after run. The result depends on the set of answers alone, which
also makes a batch that is repeated after a restart harmless.

All tables are bucketed by key. A batch reads and writes only the buckets it touches and
publishes them together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.shred import records, shred_table
from ..operators.upsert import conform
from ..plans import common as C
from ..session import drop_folder, run_folder
from ..sinks.store import SnapshotStore, bucket_of, buckets_for, write_table
from ..sources.landed import REQUEST_KEY, good_responses, run_time
from ..sources.specs import TableSpec
from .landing import landed_stream

#: Latest good answer of each request with the keys it lists; rows of these answers; rejected answers.
ANSWERS, VERSIONS, REJECTED = "_answers", "_versions", "_rejected"
FIRST = "run_id is null"


def folded(versions: DataFrame, spec: TableSpec) -> DataFrame:
    """The target's rows: each key's stored row, then what every run listed, in order.

    Of a key listed more than once in a run the latest listing counts. A run that lists other
    values than the ones before sets ``etl_updated_at``.
    """
    key = list(spec.key)
    listed = versions.groupBy(*key, "run_id").agg(
        F.max_by(F.struct("row", "etl_created_at", "etl_updated_at"), F.struct("fetched_at", "page_id", "position")).alias("v"))
    runs = Window.partitionBy(*key).orderBy("run_id")
    steps = listed.select(*key, "run_id", "v.*", F.lag("v.row").over(runs).alias("before"), run_time(F.col("run_id")).alias("at"))
    changed = F.col("before").isNotNull() & ~F.col("before").eqNullSafe(F.col("row"))
    return steps.groupBy(*key).agg(
        F.max_by("row", F.coalesce("run_id", F.lit(-1))).alias("row"),
        F.coalesce(F.max("etl_created_at"), F.min("at")).alias("etl_created_at"),
        F.coalesce(F.max(F.when(changed, F.col("at"))), F.max("etl_updated_at")).alias("etl_updated_at"),
    ).select("row.*", "etl_created_at", "etl_updated_at")


class AnswerMerge:
    """Merges batches of landed answers into one target table of a snapshot store."""

    def __init__(self, spark: SparkSession, store: SnapshotStore, spec: TableSpec, stored: DataFrame):
        """``stored``: the target as earlier loads left it; taken over if the store has none yet."""
        self.spark, self.store, self.spec = spark, store, spec
        self.key = list(spec.key)
        if store.path(spec.name) is None:
            stored = conform(stored, spec.schema())
            n = buckets_for(stored.count())
            first = stored.select(
                *self.key, F.lit(None).cast("long").alias("run_id"), F.lit(None).cast("string").alias("request"),
                F.lit(None).cast("timestamp").alias("fetched_at"), F.lit(0).cast("long").alias("page_id"),
                F.lit(0).alias("position"), F.struct(*spec.column_names).alias("row"), "etl_created_at", "etl_updated_at")
            store.publish({spec.name: store.stage_buckets(spec.name, stored, self.key, n),
                           VERSIONS: store.stage_buckets(VERSIONS, first, self.key, n)})

    def _request(self) -> Column:
        return F.sha2(F.to_json(F.struct(*REQUEST_KEY)), 256)

    def merge(self, batch: DataFrame) -> None:
        """Apply one batch. An answer with an invalid row is recorded and left out as a whole."""
        spec, store = self.spec, SnapshotStore(self.spark, self.store.root)
        pages = good_responses(batch, spec.endpoints).withColumn("request", self._request())
        stage = run_folder(self.spark, f"stream-{spec.name}")
        keep = ("run_id", "request", "fetched_at", "page_id", "position")
        rows = self.spark.read.parquet(write_table(
            shred_table(records(pages, spec.entrypoint, keep=keep), spec, keep=keep), f"{stage}/rows"))
        answers = self.spark.read.parquet(write_table(
            pages.select("request", "run_id", "fetched_at", "page_id"), f"{stage}/answers"))
        invalid = rows.where(F.size("_errors") > 0).select("page_id", F.explode("_errors").alias("error")).groupBy(
            "page_id").agg(F.sort_array(F.collect_set("error")).alias("errors"))
        answers = answers.join(invalid, "page_id", "left_anti")
        n = store.buckets(spec.name)

        # answers newer than the known ones of their requests, and the keys that the known ones listed
        listed = rows.groupBy("page_id").agg(F.collect_set(F.struct(*self.key)).alias("listed"))
        answers = answers.join(listed, "page_id", "left")
        buckets = [r[0] for r in answers.select(bucket_of(["request"], n)).distinct().collect()]
        if buckets:
            known = store.read_buckets(ANSWERS, buckets) if store.path(ANSWERS) else answers.limit(0)
            order = Window.partitionBy("request").orderBy(F.desc("fetched_at"), F.desc("page_id"))
            both = known.withColumn("new", F.lit(False)).unionByName(answers.withColumn("new", F.lit(True)))
            ranked = self.spark.read.parquet(write_table(
                both.dropDuplicates(["request", "page_id"]).select("*", F.row_number().over(order).alias("place")), f"{stage}/ranked"))
            winners = ranked.where("place = 1")
            fresh = rows.join(winners.where("new").select("page_id"), "page_id", "left_semi").select(
                *self.key, "run_id", "request", "fetched_at", "page_id", "position", F.struct(*spec.column_names).alias("row"),
                F.lit(None).cast("timestamp").alias("etl_created_at"), F.lit(None).cast("timestamp").alias("etl_updated_at"))
            entries = {ANSWERS: store.stage_buckets(ANSWERS, winners.drop("place", "new"), ["request"], n, only=buckets)}
            replaced = winners.where("new").select("request")
            touched = [r[0] for r in ranked.join(replaced, "request", "left_semi").select(F.explode("listed").alias("k")).select(
                "k.*").select(bucket_of(self.key, n)).distinct().collect()]
            if touched:
                versions = self.spark.read.parquet(write_table(
                    store.read_buckets(VERSIONS, touched).join(replaced, "request", "left_anti").unionByName(fresh),
                    f"{stage}/versions"))
                entries[VERSIONS] = store.stage_buckets(VERSIONS, versions, self.key, n, only=touched)
                entries[spec.name] = store.stage_buckets(spec.name, folded(versions, spec), self.key, n, only=touched)
                left = {r[0] for r in versions.select(bucket_of(self.key, n)).distinct().collect()}
                for name in (VERSIONS, spec.name):
                    for emptied in set(touched) - left:
                        entries[name]["parts"].pop(str(emptied), None)
            store.publish(entries)
        if not invalid.isEmpty():
            rejected = invalid if store.path(REJECTED) is None else store.read(REJECTED).unionByName(invalid)
            store.publish({REJECTED: store.stage(REJECTED, rejected.dropDuplicates(["page_id"]))})
        for name in ("rows", "answers", "ranked", "versions"):
            drop_folder(self.spark, f"{stage}/{name}")


def charges_upsert(stream: DataFrame, merge: AnswerMerge, checkpoint: str) -> StreamingQuery:
    """Each micro-batch of landed charge answers merged into the target."""
    charges = stream.where(F.col("endpoint_name").isin(list(merge.spec.endpoints)))
    return (
        charges.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, _: merge.merge(batch)).trigger(availableNow=True).start()
    )


def streaming_charges_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The charge store after a streaming load of every landed charge answer."""
    spec = C.specs(spark, folder)["charges"]
    root = run_folder(spark, "charges-stream")
    merge = AnswerMerge(spark, SnapshotStore(spark, f"{root}/store"), spec, C.read_table(spark, folder, "charge_store"))
    charges_upsert(landed_stream(spark, folder), merge, f"{root}/_checkpoint").awaitTermination()
    return SnapshotStore(spark, merge.store.root).read(spec.name).select(*spec.column_names, "etl_created_at", "etl_updated_at")
