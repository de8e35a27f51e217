"""Fetch, land and load: the write-audit-publish cycle starting from the API itself.

:func:`fetch_and_land` runs a scan on executors and appends the answers to a landing
table, each with a stable ``page_id``; :func:`load_landed_run` then loads that run's
pages through the same validate, audit and publish steps as any landed data.
:func:`fetch_new` does both for an incremental endpoint: every chain resumes at its committed
token, and the tokens of this run are committed once its tables are published. Landing first means every later step (and every retry of it) reads the pages that were fetched,
never the API again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sinks.state import ResumeState
from ..sinks.store import SnapshotStore
from ..sources.landed import good_responses
from ..sources.progress import resume_tokens
from ..sources.scan import Endpoint, RetryPolicy, offset_scan, scan
from ..sources.specs import EndpointSpec
from .loads import EndpointLoader, RunOutcome


def fetch_and_land(
    spark: SparkSession,
    seeds: DataFrame,
    endpoint: Endpoint,
    source_name: str,
    endpoint_name: str,
    run_id: int,
    landing_path: str,
    transport: Callable[[dict], dict] | None = None,
    retry: RetryPolicy = RetryPolicy(),
    concurrency: int = 1,
) -> DataFrame:
    """Fetch every seed's chain and append the answers to the landing table.

    ``seeds``: ``chain_id``, ``chain_key`` and optionally ``url``, ``token``, ``params``.
    Returns the landed rows of this fetch (read back from the landing table).
    """
    keys = seeds.select("chain_id", "chain_key")
    if endpoint.pagination.kind == "offset" and concurrency > 1:
        pages = offset_scan(seeds, endpoint, concurrency, transport, retry)
    else:
        pages = scan(seeds, endpoint, transport, retry)
    # the same request of the same run has the same id, also when its task is repeated
    page_id = F.xxhash64(F.lit(run_id), "chain_id", "page_no", "url", "request_body")
    landed = pages.join(keys, "chain_id").select(
        page_id.alias("page_id"),
        F.lit(source_name).alias("source_name"),
        F.lit(endpoint_name).alias("endpoint_name"),
        "chain_id", "chain_key",
        F.lit(run_id).cast("bigint").alias("run_id"),
        "page_no",
        F.when(F.col("request_body").isNotNull(), F.lit("POST")).otherwise(F.lit("GET")).alias("method"),
        "url", "request_body", "status", "fetched_at",
        F.current_timestamp().alias("landed_at"),
        "body",
    )
    landed.write.mode("append").partitionBy("run_id").parquet(landing_path)
    return spark.read.parquet(landing_path).where(
        (F.col("run_id") == run_id) & (F.col("endpoint_name") == endpoint_name))


def load_landed_run(
    spark: SparkSession,
    landing_path: str,
    ep: EndpointSpec,
    store: SnapshotStore,
    run_id: int,
) -> RunOutcome:
    """Load one landed run of an endpoint into the store's targets."""
    landed = spark.read.parquet(landing_path).where(F.col("run_id") == run_id)
    pages = good_responses(landed, [ep.endpoint_name])
    return EndpointLoader(spark, store, ep).run(pages, run_id)


def resumed(seeds: DataFrame, committed: DataFrame | None, endpoint: Endpoint) -> DataFrame:
    """The seeds, each starting at its chain's committed token, if there is one."""
    if committed is None:
        return seeds
    start = "url" if endpoint.pagination.kind == "next_url" else "token"
    first = F.col(start) if start in seeds.columns else F.lit(None).cast("string")
    return seeds.join(committed, "chain_id", "left").withColumn(
        start, F.coalesce("watermark_committed", first)).drop("watermark_committed")


def fetch_new(
    spark: SparkSession,
    seeds: DataFrame,
    endpoint: Endpoint,
    ep: EndpointSpec,
    store: SnapshotStore,
    run_id: int,
    landing_path: str,
    transport: Callable[[dict], dict] | None = None,
    retry: RetryPolicy = RetryPolicy(),
) -> RunOutcome:
    """Fetch what an incremental endpoint has listed since the last published run, and load it.

    The page that a chain resumes at is fetched again and its items are kept, as it may have
    grown. A scan that fails raises and leaves target and tokens as they were.
    """
    committed = ResumeState(store).committed(ep.source_name, ep.endpoint_name)
    landed = fetch_and_land(spark, resumed(seeds, committed, endpoint), endpoint, ep.source_name, ep.endpoint_name, run_id,
                            landing_path, transport, retry)
    pages = good_responses(landed, [ep.endpoint_name])
    tokens = resume_tokens(pages, ep.entrypoint, endpoint.pagination).drop("run_id")
    return EndpointLoader(spark, store, ep).run(pages, run_id, tokens)
