"""Runs of APIs judged as a whole: only a run whose every page was properly answered hands on records.

The landed attempts of all endpoints are parsed once into a small table, one row per attempt without
its body. From it follow each request's answer, the requests that failed and the pages that
were never asked for. The bodies are read again only for the records of complete runs, and only
responses that landed more than once are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.json_paths import dotted_to_jsonpath, value_at
from ..operators.shred import entry_values
from ..session import run_folder
from .landed import REQUEST_KEY, dedup_repeated, is_good, parsed_doc
from .progress import next_token, sent_token
from .scan import Pagination

RUN = ("source_name", "endpoint_name", "run_id")
#: Chains that continue at a token which each answer names.
LINKED = ("cursor", "next_url", "graphql_cursor")
#: Chains that one of their stop statuses may end.
STOPPABLE = ("cursor", "next_url")


@dataclass(frozen=True)
class Api:
    """Where an endpoint's records are, and how its chains continue."""

    source_name: str
    endpoint_name: str
    entrypoint: str | None = None
    paging: Pagination = Pagination()


def by_api(apis: Sequence[Api], value: Callable[[Api], Column | None]) -> Column:
    """For each row the value that its endpoint's settings give; null where they give none."""
    found = F.when(F.lit(False), None)
    for api in apis:
        if (column := value(api)) is not None:
            found = found.when((F.col("source_name") == api.source_name) & (F.col("endpoint_name") == api.endpoint_name), column)
    return found


def _linked(api: Api, token: Callable[[Pagination], Column]) -> Column | None:
    return token(api.paging) if api.paging.kind in LINKED else None


def attempts(landed: DataFrame, apis: Sequence[Api]) -> DataFrame:
    """One row per landed attempt, without its body.

    ``good``: it can serve as the answer, as it holds the endpoint's entrypoint. ``stop``: its
    status may end the chain. ``sent`` and ``next``: the tokens that it carried and that it names.
    """
    doc = F.col("doc")
    holds = by_api(apis, lambda api: value_at(doc, dotted_to_jsonpath(api.entrypoint)).isNotNull())
    stop = by_api(apis, lambda api: F.col("status").isin(*api.paging.stop_statuses) if api.paging.kind in STOPPABLE else None)
    return landed.withColumn("doc", parsed_doc(F.col("body"))).select(
        "source_name", "endpoint_name", *REQUEST_KEY, "page_no", "page_id", "fetched_at",
        F.coalesce(is_good(F.col("status"), doc) & holds, F.lit(False)).alias("good"),
        F.coalesce(stop, F.lit(False)).alias("stop"),
        by_api(apis, lambda api: F.size(entry_values(doc, api.entrypoint))).alias("n"),
        by_api(apis, lambda api: _linked(api, sent_token)).alias("sent"),
        by_api(apis, lambda api: _linked(api, next_token)).alias("next"))


def requests(tried: DataFrame) -> DataFrame:
    """One row per request: ``answer`` (null if there is none), ``failed`` and its ``pages`` in the chain."""
    at = F.struct("fetched_at", "page_id")
    found = tried.groupBy("source_name", "endpoint_name", *REQUEST_KEY).agg(
        F.max_by(F.struct("page_id", "n", "next"), F.when(F.col("good"), at)).alias("answer"),
        F.max_by("stop", at).alias("stopped"), F.first("sent").alias("sent"), F.collect_set("page_no").alias("pages"))
    return found.withColumn("failed", F.col("answer").isNull() & ~F.col("stopped"))


def judged_runs(asked: DataFrame) -> DataFrame:
    """``ok, requests, failed_requests, records`` of each run.

    A run is complete if no request failed, no page is missing below the highest of its chain, and
    every next page that an answer names was requested in the same run.
    """
    chain = [*RUN, "chain_id"]
    totals = asked.groupBy(*RUN).agg(
        F.count("*").alias("requests"), F.count_if("failed").alias("failed_requests"),
        F.coalesce(F.sum(F.greatest("answer.n", F.lit(0))), F.lit(0)).alias("n"))
    pages = asked.select(*chain, F.explode("pages").alias("page_no")).where("page_no >= 1").distinct()
    skipped = pages.groupBy(*chain).agg(F.max("page_no").alias("last"), F.count("*").alias("n")).where("n < last")
    named = asked.select(*chain, F.col("answer.next").alias("token")).where("token is not null").distinct()
    sent = asked.select(*chain, F.col("sent").alias("token")).where("token is not null")
    unasked = named.join(sent, [*chain, "token"], "left_anti")
    broken = skipped.select(*RUN).unionByName(unasked.select(*RUN)).distinct().withColumn("broken", F.lit(True))
    ok = (F.col("failed_requests") == 0) & F.col("broken").isNull()
    return totals.join(broken, list(RUN), "left").select(
        *RUN, ok.alias("ok"), "requests", "failed_requests", F.when(ok, F.col("n")).otherwise(0).alias("records"))


def complete_records(landed: DataFrame, apis: Sequence[Api], tried: DataFrame, asked: DataFrame, runs: DataFrame) -> DataFrame:
    """The records of complete runs: one row each, with its place and ``rec`` as a variant."""
    page = ("source_name", "endpoint_name", "page_id")  # landing tables number their pages separately
    answers = asked.select(*page[:2], F.col("answer.page_id").alias("page_id"))
    unused = tried.select(*page).distinct().join(answers, list(page), "left_anti")
    wanted = landed.join(runs.where("ok").select(*RUN), list(RUN), "left_semi").join(unused, list(page), "left_anti")
    pages = dedup_repeated(wanted, landed.select(*page), page, lambda df: df.dropDuplicates(list(page)))
    records = by_api(apis, lambda api: entry_values(F.col("doc"), api.entrypoint))
    return pages.withColumn("doc", parsed_doc(F.col("body"))).select(
        *RUN, "chain_id", "chain_key", "page_id", "page_no", "fetched_at", F.posexplode(records).alias("position", "rec"))


def read_runs(landed: DataFrame, apis: Sequence[Api], out: str) -> DataFrame:
    """Judge every landed run and write the records of the complete ones to ``out``.

    Returns one row per run, as :func:`judged_runs`. Records are written in a folder per source, endpoint and
    run. Endpoints without settings in ``apis`` are left out. A run that fails keeps no other from
    being handed on.
    """
    spark = landed.sparkSession
    work = run_folder(spark, "runs")
    known = landed.where(by_api(apis, lambda api: F.lit(True)))

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    tried = kept(attempts(known, apis), "attempts")
    asked = kept(requests(tried), "requests")
    runs = kept(judged_runs(asked), "runs")
    complete_records(known, apis, tried, asked, runs).write.partitionBy(*RUN).parquet(out)
    return runs
