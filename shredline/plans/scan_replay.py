"""Pagination replayed over landed answers: which requests a scan makes and where it stops.

A request is answered by its good landed response (status 200, parseable JSON, latest
fetch), else by its latest status-400 row. The offset scan is computed per round of
concurrent offsets; cursor and next-URL chains are ranked from their links (see
:mod:`shredline.operators.chains`), so long chains cost a few joins, not one task each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.json_paths import array_at
from ..operators.chains import rank_chains
from ..session import run_folder
from ..sources.landed import unique_pages
from ..sources.runs import Api, read_runs
from ..sources.scan import Pagination
from ..sources.specs import endpoint_specs
from . import common as C
from . import refunds
from .loads import INCREMENTAL


def answered_requests(spark: SparkSession, folder: str, endpoint: str) -> DataFrame:
    """One row per request (run, chain, url) with its answer: ``status`` and ``doc``."""
    landed = unique_pages(C.landed(spark, folder).where(F.col("endpoint_name") == endpoint))
    doc = F.try_parse_json(F.col("body"))
    good = (F.col("status") == 200) & doc.isNotNull() & F.try_variant_get(doc, "$.errors", "variant").isNull()
    cand = landed.select("run_id", "chain_id", "chain_key", "page_no", "url", "status", "fetched_at", "page_id",
                         good.alias("good"), doc.alias("doc")).where(F.col("good") | (F.col("status") == 400))
    w = Window.partitionBy("run_id", "chain_id", "url").orderBy(
        F.col("good").desc(), F.col("fetched_at").desc(), F.col("page_id").desc())
    return cand.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r")


def offset_scan_requests(
    spark: SparkSession, folder: str, limit: int = 10, concurrency: int = 5
) -> DataFrame:
    """Offsets requested per category chain: rounds of ``concurrency`` offsets, stopping
    after a round whose pages are all empty or hold fewer than ``limit`` items."""
    req = answered_requests(spark, folder, "products")
    skip = F.try_parse_url(F.col("url"), F.lit("QUERY"), F.lit("skip")).try_cast("bigint")
    n = F.when(F.col("status") == 200, F.coalesce(F.size(array_at(F.col("doc"), "$.products")), F.lit(0))) \
        .otherwise(F.lit(0))
    pages = req.select("run_id", "chain_id", "chain_key", skip.alias("skip"), n.cast("bigint").alias("item_count")) \
        .where(F.col("skip").isNotNull())
    rnd = F.floor(F.col("skip") / F.lit(limit * concurrency)).cast("bigint")
    per_round = pages.groupBy("run_id", "chain_id", rnd.alias("round")).agg(
        F.sum(F.when(F.col("item_count") > 0, 1).otherwise(0)).alias("nonempty"),
        F.max(F.when((F.col("item_count") > 0) & (F.col("item_count") < limit), 1).otherwise(0)).alias("partial"),
    )
    chains = pages.groupBy("run_id", "chain_id").agg(
        F.first("chain_key").alias("chain_key"), F.max(rnd).alias("max_round"))
    rounds = chains.select("run_id", "chain_id", "chain_key",
                           F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("max_round") + 1)).alias("round"))
    stops = rounds.join(per_round, ["run_id", "chain_id", "round"], "left").where(
        (F.coalesce(F.col("nonempty"), F.lit(0)) == 0) | (F.col("partial") == 1)
    ).groupBy("run_id", "chain_id").agg(F.min("round").alias("last_round"))
    wanted = chains.join(stops, ["run_id", "chain_id"]).select(
        "run_id", "chain_id", "chain_key",
        F.explode(F.sequence(F.lit(0).cast("bigint"),
                             (F.col("last_round") + 1) * concurrency - 1)).alias("i"),
    ).select("run_id", "chain_id", "chain_key", (F.col("i") * limit).alias("skip"))
    got = pages.groupBy("run_id", "chain_id", "skip").agg(F.max("item_count").alias("item_count"))
    return wanted.join(got, ["run_id", "chain_id", "skip"], "left").select(
        "run_id", "chain_id", "chain_key", "skip", F.coalesce(F.col("item_count"), F.lit(0)).alias("item_count"))


def _first_urls(req: DataFrame) -> DataFrame:
    """The URL each chain's run starts at. An aggregate over metadata only, so a chain
    holding a large share of all pages costs one partial aggregate, not one big task."""
    return req.groupBy("run_id", "chain_id").agg(
        F.min_by("url", F.struct("page_no", "fetched_at")).alias("start_url"))


def cursor_scan_walk(spark: SparkSession, folder: str) -> DataFrame:
    """Charges chains walked by last-id cursor, with the stop rules applied."""
    req = answered_requests(spark, folder, "charges")
    items = array_at(F.col("doc"), "$.data")
    n = F.when(F.col("status") == 200, F.coalesce(F.size(items), F.lit(0))).otherwise(F.lit(0))
    token = F.try_variant_get(F.element_at(items, -1), "$.id", "string")
    # the walk starts without a cursor, whether or not that request was answered
    start = F.regexp_replace("url", "[&?]starting_after=[^&]*", "")
    nxt = F.when((F.col("status") == 200) & (n > 0) & token.isNotNull(), F.concat(start, F.lit("&starting_after="), token))
    nodes = req.select("run_id", "chain_id", "chain_key", "url", "status", n.cast("bigint").alias("item_count"),
                     nxt.alias("next_url"), (F.col("url") == start).alias("is_start"))
    ranked = rank_chains(nodes, ["run_id", "chain_id"])
    cursor = F.try_parse_url(F.col("url"), F.lit("QUERY"), F.lit("starting_after"))
    return ranked.join(nodes, ["run_id", "chain_id", "url"]).select(
        "run_id", "chain_id", "chain_key", "step", cursor.alias("starting_after"), "status", "item_count")


def next_url_scan_walk(spark: SparkSession, folder: str) -> DataFrame:
    """Ticker chains followed link by link from each run's first URL."""
    req = answered_requests(spark, folder, "tickers")
    items = array_at(F.col("doc"), "$.results")
    n = F.when(F.col("status") == 200, F.coalesce(F.size(items), F.lit(0))).otherwise(F.lit(0))
    link = F.try_variant_get(F.col("doc"), "$.next_url", "string")
    first = _first_urls(req)
    r = req.join(first, ["run_id", "chain_id"])
    nxt = F.when((F.col("status") == 200) & (n > 0), link)
    nodes = r.select("run_id", "chain_id", "url", n.cast("bigint").alias("item_count"), nxt.alias("next_url"),
                     (F.col("url") == F.col("start_url")).alias("is_start"))
    ranked = rank_chains(nodes, ["run_id", "chain_id"])
    return ranked.join(nodes, ["run_id", "chain_id", "url"]).select("run_id", "chain_id", "step", "url", "item_count")


def scanned_apis(spark: SparkSession, folder: str) -> list[Api]:
    """Every endpoint of the table models, and refunds, with the paging of its scan."""
    models = endpoint_specs(C.specs(spark, folder)).values()
    return [Api(ep.source_name, ep.endpoint_name, ep.entrypoint, INCREMENTAL.get(ep.endpoint_name, Pagination()))
            for ep in models] + [Api("payhub", "refunds", refunds.ENTRYPOINT, refunds.PAGING)]


def scan_all_apis(spark: SparkSession, folder: str) -> DataFrame:
    """Each run of each API read as a whole; the records of complete runs are written, others have none."""
    landed = C.landed(spark, folder).unionByName(C.read_table(spark, folder, "refund_pages"))
    return read_runs(landed, scanned_apis(spark, folder), f"{run_folder(spark, 'scanned')}/records")
