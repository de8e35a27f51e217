"""The landed page table: one row per HTTP response, as it arrived.

Delivery is at least once, so the same response (``page_id``) can land more than once,
and failed attempts land before the retry that succeeded. The helpers here turn that
raw table into the page table every later step reads:

* :func:`unique_pages` keeps each ``page_id`` once;
* :func:`good_responses` keeps answers that can be shredded (status 200, a body that
  parses as JSON, no GraphQL ``errors`` member) and, per request, only the latest one.

Bodies are parsed once into a ``VARIANT`` column ``doc``; everything downstream reads
paths out of it in the JVM, with no Python in the loop.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

REQUEST_KEY = ("run_id", "chain_id", "url", "request_body")
META_COLUMNS = (
    "page_id", "source_name", "endpoint_name", "chain_id", "chain_key", "run_id",
    "page_no", "method", "url", "request_body", "status", "fetched_at", "landed_at",
)


def read_landed(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def unique_pages(landed: DataFrame) -> DataFrame:
    """Each landed response once. Rows equal in ``page_id`` are copies."""
    return landed.dropDuplicates(["page_id"])


def parsed_doc(body: Column) -> Column:
    """The body as a variant, or null when it is not valid JSON."""
    return F.try_parse_json(body)


def has_errors_member(doc: Column) -> Column:
    """True when the document is an object carrying an ``errors`` member."""
    return F.try_variant_get(doc, "$.errors", "variant").isNotNull()


def is_good(status: Column, doc: Column) -> Column:
    return (status == 200) & doc.isNotNull() & ~F.coalesce(has_errors_member(doc), F.lit(False))


def latest_per_request(pages: DataFrame) -> DataFrame:
    """Per request (run, chain, url, body), keep the latest fetched answer.

    One shuffle on the request key. Requests are small groups (a handful of attempts),
    so a hot chain or account does not make a hot partition here.
    """
    w = Window.partitionBy(*REQUEST_KEY).orderBy(F.col("fetched_at").desc(), F.col("page_id").desc())
    return pages.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


# Most requests are answered once; repeated requests (retries, copies) are resolved by a
# shuffle of their rows only, when their keys fit a broadcast of this many rows.
REPEATED_KEYS_BROADCAST_LIMIT = 2_000_000


def _null_safe(keys, left: str, right: str) -> Column:
    cond = None
    for k in keys:
        c = F.col(f"{left}.{k}").eqNullSafe(F.col(f"{right}.{k}"))
        cond = c if cond is None else cond & c
    return cond


def dedup_repeated(candidates: DataFrame, meta: DataFrame, keys: tuple[str, ...], resolve,
                   prepare=lambda d: d, limit: int | None = None) -> DataFrame:
    """``prepare`` every row once, then ``resolve`` only groups of ``keys`` that occur
    more than once.

    ``meta`` holds the key columns of (a superset of) the candidate rows, read without
    the bodies. Keys seen more than once are counted first; when they fit ``limit`` they
    are broadcast: rows of unique keys are prepared and passed through with no shuffle,
    and only rows of repeated keys are shuffled and resolved. Beyond the limit, every
    row is resolved. Rows are split before ``prepare``, so each is prepared once.
    """
    limit = REPEATED_KEYS_BROADCAST_LIMIT if limit is None else limit
    repeated = meta.groupBy(*keys).count().where("count > 1").select(*keys)
    n = repeated.count()
    if n == 0:
        return prepare(candidates)
    if n > limit:
        return resolve(prepare(candidates))
    rep = F.broadcast(repeated).alias("r")
    c = candidates.alias("c")
    cond = _null_safe(keys, "c", "r")
    once = prepare(c.join(rep, cond, "left_anti"))
    many = resolve(prepare(c.join(rep, cond, "left_semi")))
    return once.unionByName(many)


def good_responses(
    landed: DataFrame,
    endpoints: Iterable[str] | None = None,
    source_name: str | None = None,
    latest: bool = True,
    spread: bool = False,
) -> DataFrame:
    """Shreddable answers of the given endpoints, one per request.

    Returns the landed metadata columns plus ``doc`` (variant). The endpoint filter
    and column selection reach the Parquet scan; the body is parsed once, and only the
    rows of requests answered more than once are shuffled (see :func:`dedup_repeated`).

    With ``spread``, the answers are dealt evenly among tasks before they are parsed. Loads do
    so: a file that holds much of one endpoint would leave its costly shredding to one task.
    """
    df = landed
    if endpoints is not None:
        df = df.where(F.col("endpoint_name").isin(list(endpoints)))
    if source_name is not None:
        df = df.where(F.col("source_name") == source_name)
    df = df.where(F.col("status") == 200)
    # keys only, no bodies: a superset of the good answers, enough to find repeats
    meta = df.select(*REQUEST_KEY, "page_id")
    if spread:
        df = df.repartition("page_id")

    def parse_good(d: DataFrame) -> DataFrame:
        d = d.where(F.col("body").isNotNull()).select(*META_COLUMNS, parsed_doc(F.col("body")).alias("doc"))
        return d.where(is_good(F.col("status"), F.col("doc")))

    if latest:
        # copies of a page_id share fetched_at, so this also keeps each page once
        return dedup_repeated(df, meta, REQUEST_KEY, latest_per_request, parse_good)
    return dedup_repeated(df, meta, ("page_id",), lambda d: d.dropDuplicates(["page_id"]), parse_good)


def run_time(run_id: Column) -> Column:
    """The run's time: ``run_id`` read as ``yyyyMMddHHmm`` in UTC."""
    s = F.lpad(run_id.cast("string"), 12, "0")
    return F.make_timestamp(
        F.substring(s, 1, 4).cast("int"),
        F.substring(s, 5, 2).cast("int"),
        F.substring(s, 7, 2).cast("int"),
        F.substring(s, 9, 2).cast("int"),
        F.substring(s, 11, 2).cast("int"),
        F.lit(0),
        F.lit("UTC"),
    )
