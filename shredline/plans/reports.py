"""Reports over the smaller endpoints: posts, invoices, tickers, characters, geo lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.coerce import coerce_at, coerce_sql
from ..functions.text import trim_space
from ..functions.json_paths import array_at, is_object
from ..operators.audit import AuditFailed
from ..operators.shred import records, shred_table
from ..sources.landed import REQUEST_KEY, good_responses
from . import common as C



def _table(spark: SparkSession, folder: str, table: str, keep=("run_id", "page_id", "fetched_at", "position")):
    spec = C.specs(spark, folder)[table]
    recs = records(C.good(spark, folder, *spec.endpoints), spec.entrypoint)
    return shred_table(recs, spec, keep=keep, with_errors=False)


def posts_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """Posts and words written per blog user (each post id once)."""
    p = C.latest_by(_table(spark, folder, "posts").where(F.col("id").isNotNull()), ["id"], C.latest_first())
    words = F.coalesce(F.regexp_count(F.col("body"), F.lit(r"(?U)\S+")), F.lit(0))
    return p.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("posts"),
        F.sum(words).cast("bigint").alias("words"),
    )


def rest_records_per_request(spark: SparkSession, folder: str) -> DataFrame:
    """One record per element of each posts response body (a bare JSON array)."""
    recs = records(C.good(spark, folder, "posts"), None)
    rec = F.col("rec")
    return recs.select(
        "url",
        F.col("position").cast("bigint").alias("position"),
        coerce_at("rec", "$.id", "bigint")[0].alias("post_id"),
        coerce_at("rec", "$.userId", "bigint")[0].alias("user_id"),
    )


def invoice_transactions_unnest(spark: SparkSession, folder: str) -> DataFrame:
    """Invoice lines and their transactions, each row with all ancestor keys."""
    t = _table(spark, folder, "invoice_transactions", keep=())
    return t.select("invoice_id", "line_item_id", "txn_id", "txn_amount", "payment_method")


def invoice_payment_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions and amounts per payment method, compared without case or outer spaces."""
    t = _table(spark, folder, "invoice_transactions", keep=())
    return t.groupBy(F.lower(F.trim(F.col("payment_method"))).alias("method")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum(F.round(F.col("txn_amount") * 100).cast("bigint")).cast("bigint").alias("amount_cents"),
    )


def parent_child_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Invoices whose total differs from the sum of their line amounts, in integer cents.

    Line sums are computed inside each invoice record with higher-order functions, so no
    unnest or join is needed.
    """
    recs = records(C.good(spark, folder, "invoices"), "invoices").where(is_object(F.col("rec")))
    rec = F.col("rec")
    qty = coerce_sql("try_variant_get(li, '$.quantity', 'variant')", "double")[0]
    price = coerce_sql("try_variant_get(li, '$.unit_price', 'variant')", "double")[0]
    cents = F.expr(
        "transform(coalesce(try_variant_get(rec, '$.invoice_line_items', 'array<variant>'), array()), "
        f"li -> CAST(round(({qty}) * ({price}) * 100) AS bigint))"
    )
    inv = recs.select(
        "run_id", "fetched_at", "page_id", "position",
        coerce_at("rec", "$.invoice_id", "bigint")[0].alias("invoice_id"),
        F.round(coerce_at("rec", "$.total_amount", "double")[0] * 100).cast("bigint").alias("total_cents"),
        F.aggregate(cents, F.lit(0).cast("bigint"), lambda a, x: a + F.coalesce(x, F.lit(0).cast("bigint")))
        .alias("lines_cents"),
    ).where(F.col("invoice_id").isNotNull())
    inv = C.latest_by(inv, ["invoice_id"], C.latest_first())
    return inv.where(~F.col("total_cents").eqNullSafe(F.col("lines_cents"))).select(
        "invoice_id", "total_cents", "lines_cents",
        (F.col("total_cents") - F.col("lines_cents")).alias("diff_cents"),
    )


def ticker_market_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Reference tickers by market, type and activity, from each ticker's latest listing."""
    t = _table(spark, folder, "tickers")
    latest = C.latest_by(t, ["ticker", "market"], C.latest_first())
    return latest.groupBy("market", "type", "active").agg(F.count(F.lit(1)).alias("tickers"))


def max_length_check(spark: SparkSession, folder: str) -> DataFrame:
    """Ticker values longer than their declared maximum length."""
    spec = C.specs(spark, folder)["tickers"]
    t = _table(spark, folder, "tickers", keep=("run_id",))
    limited = [c for c in spec.columns if c.max_length is not None and c.data_type == "string"]
    if not limited:
        return t.select("run_id", "ticker", "market", F.lit(None).cast("string").alias("column_name"),
                        F.lit(None).cast("bigint").alias("length")).limit(0)
    checks = F.array(*[
        F.when(F.char_length(F.col(c.name)) > c.max_length,
               F.struct(F.lit(c.name).alias("column_name"), F.char_length(F.col(c.name)).cast("bigint").alias("length")))
        for c in limited
    ])
    return t.select("run_id", "ticker", "market", F.explode(F.array_compact(checks)).alias("x")).select(
        "run_id", "ticker", "market", "x.column_name", "x.length"
    ).distinct()


def graphql_page_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records returned per requested page variable of the characters query.

    Every request must have a good answer; an unanswered request fails the scan.
    """
    landed = C.landed(spark, folder).where(F.col("endpoint_name") == "characters")
    answers = good_responses(landed, ["characters"])
    requests = landed.select(*REQUEST_KEY).distinct()
    a = answers.select(*REQUEST_KEY).alias("a")
    r = requests.alias("r")
    same = None
    for k in REQUEST_KEY:
        c = F.col(f"r.{k}").eqNullSafe(F.col(f"a.{k}"))
        same = c if same is None else same & c
    missing = r.join(a, same, "left_anti").limit(1).count()
    if missing:
        raise AuditFailed("scan", "a characters request never got a good answer")
    page = F.try_variant_get(F.try_parse_json(F.col("request_body")), "$.variables.page", "bigint")
    results = array_at(F.col("doc"), "$.data.characters.results")
    id_sql = coerce_sql("try_variant_get(r, '$.id', 'variant')", "bigint")[0]
    ids = F.expr(f"transform(try_variant_get(doc, '$.data.characters.results', 'array<variant>'), r -> {id_sql})")
    per_request = answers.select(
        "run_id", page.alias("page"),
        F.coalesce(F.size(results), F.lit(0)).cast("bigint").alias("record_count"),
        F.array_min(ids).alias("first_id"),
    )
    return per_request.groupBy("run_id", "page").agg(
        F.sum("record_count").cast("bigint").alias("record_count"),
        F.min("first_id").alias("first_id"),
    )


def geo_country_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct looked-up IPs and lookups per country ('unknown' when null)."""
    t = _table(spark, folder, "geo_lookups", keep=())
    return t.groupBy(F.coalesce(F.col("country"), F.lit("unknown")).alias("country")).agg(
        F.countDistinct("ip").alias("ips"),
        F.count(F.lit(1)).alias("lookups"),
    )


# Reference SQL of input_ip_dedup over the query_inputs table.
INPUT_IP_DEDUP_SQL = """
SELECT regexp_replace(ip, '^\\s+|\\s+$', '', 'g') AS ip,
       count(*)::BIGINT AS inputs,
       min(input_id)::BIGINT AS first_input_id,
       bool_or(active) AS any_active
FROM query_inputs
WHERE kind = 'ip' AND ip IS NOT NULL
GROUP BY 1
"""


def input_ip_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Query-driving IP inputs deduplicated so each address is looked up once."""
    q = C.read_table(spark, folder, "query_inputs")
    ip = trim_space(F.col("ip"))
    return (
        q.where((F.col("kind") == "ip") & F.col("ip").isNotNull())
        .groupBy(ip.alias("ip"))
        .agg(
            F.count(F.lit(1)).alias("inputs"),
            F.min("input_id").alias("first_input_id"),
            F.max(F.col("active").cast("int")).cast("boolean").alias("any_active"),
        )
    )


def input_lookup_join(spark: SparkSession, folder: str) -> DataFrame:
    """Each driving input joined to the answer its lookup got (a lateral lookup join)."""
    t = _table(spark, folder, "geo_lookups", keep=("run_id", "page_id", "fetched_at", "position"))
    answers = C.latest_by(t.where(F.col("id").isNotNull()), ["id"],
                          [F.col("fetched_at").desc(), F.col("run_id").desc(), F.col("page_id").desc()])
    q = C.read_table(spark, folder, "query_inputs").where(F.col("kind") == "ip")
    return q.join(answers, q.input_id == answers.id).select(
        q.input_id, q.ip, answers.country, answers.city, answers.asn
    )
