"""Landing tables shrunk to one response per request, without changing what a load makes of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import run_folder
from .landed import REQUEST_KEY, dedup_repeated, is_good, parsed_doc


def kept_responses(landed: DataFrame) -> DataFrame:
    """``page_id, attempts, dropped_rows`` of the response that stays of each request.

    A good answer stays before one of status 400, which can end a chain, and that before any other
    failure, which tells a load that the request was never answered. Of several the latest fetched
    stays. Bodies are judged where they are read and not shuffled.
    """
    use = F.when(is_good(F.col("status"), F.col("doc")), 2).when(F.col("status") == 400, 1).otherwise(0)
    rows = landed.withColumn("doc", parsed_doc(F.col("body"))).select(
        *REQUEST_KEY, "page_id", F.struct(use.alias("use"), "fetched_at", "page_id").alias("rank"))
    responses = rows.groupBy(*REQUEST_KEY, "page_id").agg(F.max("rank").alias("rank"), F.count("*").alias("n"))
    return responses.groupBy(*REQUEST_KEY).agg(
        F.max("rank").alias("rank"), F.count("page_id").alias("attempts"), (F.sum("n") - 1).alias("dropped_rows")).select(
        "rank.page_id", "attempts", "dropped_rows")


def compact(landed: DataFrame, out: str) -> DataFrame:
    """Write the compacted copy of a landing table to ``out``, rows as they were.

    Returns :func:`kept_responses`. The responses to drop are few, and Spark broadcasts their ids
    if they are small enough; of the others only those that landed repeatedly are shuffled.
    """
    spark, work = landed.sparkSession, run_folder(landed.sparkSession, "compacted")
    kept_responses(landed).write.parquet(f"{work}/kept")
    kept = spark.read.parquet(f"{work}/kept")
    landed.select("page_id").distinct().join(kept, "page_id", "left_anti").write.parquet(f"{work}/dropped")
    rest = landed.join(spark.read.parquet(f"{work}/dropped"), "page_id", "left_anti")
    dedup_repeated(rest, landed.select("page_id"), ("page_id",), lambda df: df.dropDuplicates(["page_id"])).write.parquet(out)
    return kept
