"""Payments followed over time: retries after a failure, refunds, returning customers, statements.

Charges and refunds are taken from their latest listing. Only the columns that a job needs are
read out of the answers, and they are folded per id before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.shred import records, shred_table
from ..sources.landed import good_responses
from . import common as C
from .refunds import ENTRYPOINT, REFUNDS, latest_listing

FACTS = ("chain_key", "fetched_at", "page_id", "position")


def listed_charges(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """``id`` and the given columns of every charge once, as last listed."""
    return latest_listing(C.stage(spark, folder, "charges", keep=FACTS).where("id is not null"), *columns)


def listed_refunds(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """``id`` and the given columns of every refund once, as last listed."""
    answers = good_responses(C.read_table(spark, folder, "refund_pages"), ["refunds"])
    rows = shred_table(records(answers, ENTRYPOINT), REFUNDS, keep=FACTS, with_errors=False)
    return latest_listing(rows.where("id is not null"), *columns)


def month_of(seconds: Column) -> Column:
    """First day of the UTC month of an epoch second."""
    return F.trunc(F.timestamp_seconds(seconds).cast("date"), "month")


# The latest listing of each charge and refund, as reference SQL over landed_pages and refund_pages.
LISTED_SQL = """
WITH a AS (
  SELECT run_id, chain_id, chain_key, url, request_body, fetched_at, page_id, 'charges' AS kind, body FROM landed_pages
  WHERE endpoint_name = 'charges' AND status = 200
  UNION ALL SELECT run_id, chain_id, chain_key, url, request_body, fetched_at, page_id, 'refunds', body FROM refund_pages
  WHERE status = 200),
g AS (
  SELECT * FROM a
  WHERE coalesce(json_valid(body), false) AND (CASE WHEN json_valid(body) THEN json_extract(body, '$.errors') END) IS NULL
  QUALIFY row_number() OVER (PARTITION BY kind, run_id, chain_id, url, request_body
                             ORDER BY fetched_at DESC, page_id DESC) = 1),
e AS (
  SELECT kind, chain_key, fetched_at, page_id, unnest(from_json(
    json_extract(body, CASE kind WHEN 'charges' THEN '$.data' ELSE '$.data.refunds.nodes' END), '["json"]')) AS n
  FROM g),
l AS (
  SELECT kind, chain_key AS account, n, n ->> 'id' AS id, CAST(TRY_CAST(n ->> 'created' AS DOUBLE) AS BIGINT) AS created
  FROM e WHERE n ->> 'id' IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY kind, n ->> 'id' ORDER BY fetched_at DESC, page_id DESC) = 1)
"""

# Reference SQL of failed_payment_recovery.
FAILED_PAYMENT_RECOVERY_SQL = LISTED_SQL + """,
c AS (
  SELECT id, created, n ->> 'customer' AS customer, n ->> 'status' AS status FROM l
  WHERE kind = 'charges' AND created IS NOT NULL AND n ->> 'customer' IS NOT NULL AND n ->> 'status' IN ('failed', 'succeeded')),
s AS (
  SELECT *, count(*) FILTER (WHERE status = 'succeeded') OVER (PARTITION BY customer ORDER BY created, id) AS series,
         lead(id) OVER w AS next_id, lead(created) OVER w AS next_created, lead(status) OVER w AS next_status
  FROM c WINDOW w AS (PARTITION BY customer ORDER BY created, id)),
f AS (SELECT *, next_status = 'succeeded' AS last FROM s WHERE status = 'failed')
SELECT arg_min(id, (created, id)) AS first_failed, customer, make_timestamp(min(created) * 1000000) AS first_failed_at,
       count(*) AS attempts, max(next_id) FILTER (WHERE last) AS recovered_by,
       max(next_created) FILTER (WHERE last) - min(created) AS recovered_after_seconds
FROM f GROUP BY customer, series
"""


def failed_payment_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's series of failed charges, and the charge that ended it.

    A series is all failed charges with the same succeeded charge next. That charge is looked for
    within the day first and then among the first successes of later days, so that no task sorts
    all charges of one customer.
    """
    at = F.struct("created", "id")
    charges = listed_charges(spark, folder, "customer", "status", "created").where(
        "customer is not null and created is not null and status in ('failed', 'succeeded')").select(
        "customer", F.floor(F.col("created") / 86400).alias("day"), at.alias("at"), (F.col("status") == "failed").alias("failed"))
    success = F.when(~F.col("failed"), F.col("at"))
    days = Window.partitionBy("customer").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    later = charges.groupBy("customer", "day").agg(F.min(success).alias("first"), F.max("failed").alias("any")).select(
        "customer", "day", "any", F.min("first").over(days).alias("later")).where("any").drop("any")
    within = Window.partitionBy("customer", "day").orderBy(F.desc("at")).rowsBetween(Window.unboundedPreceding, 0)
    failed = charges.withColumn("next", F.min(success).over(within)).where("failed").join(later, ["customer", "day"])
    series = failed.groupBy("customer", F.coalesce("next", "later").alias("next")).agg(
        F.min("at").alias("first"), F.count("*").alias("attempts"))
    return series.select(
        F.col("first.id").alias("first_failed"), "customer", F.timestamp_seconds("first.created").alias("first_failed_at"),
        "attempts", F.col("next.id").alias("recovered_by"),
        (F.col("next.created") - F.col("first.created")).alias("recovered_after_seconds"))


# Reference SQL of charge_refund_latency.
CHARGE_REFUND_LATENCY_SQL = LISTED_SQL + """
SELECT c.id AS charge, count(*) AS refunds, make_timestamp(any_value(c.created) * 1000000) AS charge_created_at,
       make_timestamp(min(r.created) * 1000000) AS first_refund_at, min(r.created) - any_value(c.created) AS latency_seconds
FROM l c JOIN l r ON r.n ->> 'charge' = c.id
WHERE c.kind = 'charges' AND r.kind = 'refunds' AND r.created IS NOT NULL GROUP BY c.id
"""


def charge_refund_latency(spark: SparkSession, folder: str) -> DataFrame:
    """How long after its creation each refunded charge was first refunded."""
    refunds = listed_refunds(spark, folder, "charge", "created").where("charge is not null and created is not null").groupBy(
        "charge").agg(F.count("*").alias("refunds"), F.min("created").alias("first"))
    charges = listed_charges(spark, folder, "created").withColumnRenamed("id", "charge")
    return refunds.join(charges, "charge").select(
        "charge", "refunds", F.timestamp_seconds("created").alias("charge_created_at"),
        F.timestamp_seconds("first").alias("first_refund_at"), (F.col("first") - F.col("created")).alias("latency_seconds"))


# Reference SQL of customer_cohort_retention.
CUSTOMER_COHORT_RETENTION_SQL = LISTED_SQL + """,
m AS (
  SELECT DISTINCT n ->> 'customer' AS customer, CAST(date_trunc('month', make_timestamp(created * 1000000)) AS DATE) AS month
  FROM l WHERE kind = 'charges' AND n ->> 'customer' IS NOT NULL AND created IS NOT NULL
    AND lower(n ->> 'paid') IN ('true', 'on')),
f AS (SELECT *, min(month) OVER (PARTITION BY customer) AS cohort_month FROM m)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INT) AS months_after,
       max(count(*)) OVER (PARTITION BY cohort_month) AS cohort_customers, count(*) AS active_customers,
       count(*) / max(count(*)) OVER (PARTITION BY cohort_month) AS retention
FROM f GROUP BY cohort_month, month
"""


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Of the customers who first paid in a month, how many paid again in each later month."""
    paid = listed_charges(spark, folder, "customer", "paid", "created").where("paid and customer is not null and created is not null")
    months = paid.groupBy("customer").agg(F.collect_set(month_of(F.col("created"))).alias("months"))
    cohort = F.array_min("months")
    active = months.select(cohort.alias("cohort_month"), F.explode("months").alias("month")).groupBy("cohort_month", "month").agg(
        F.count("*").alias("active_customers"))
    # every customer of a cohort is active in its first month
    size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return active.select(
        "cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_after"),
        size.alias("cohort_customers"), "active_customers", (F.col("active_customers") / size).alias("retention"))


# Reference SQL of account_statements.
ACCOUNT_STATEMENTS_SQL = LISTED_SQL + """,
m AS (
  SELECT account, n ->> 'currency' AS currency, CAST(date_trunc('month', make_timestamp(created * 1000000)) AS DATE) AS month,
         kind, CAST(TRY_CAST(CASE kind WHEN 'charges' THEN n ->> 'amount_captured' ELSE n ->> 'amount' END AS DOUBLE) AS BIGINT) AS amount
  FROM l WHERE kind = 'charges' OR n ->> 'status' = 'succeeded'),
t AS (
  SELECT account, currency, month, CAST(coalesce(sum(amount) FILTER (WHERE kind = 'charges'), 0) AS BIGINT) AS captured,
         CAST(coalesce(sum(amount) FILTER (WHERE kind = 'refunds'), 0) AS BIGINT) AS refunded
  FROM m WHERE month IS NOT NULL AND currency IS NOT NULL AND amount <> 0 GROUP BY ALL),
b AS (SELECT *, CAST(sum(captured - refunded) OVER (PARTITION BY account, currency ORDER BY month) AS BIGINT) AS closing FROM t)
SELECT account, currency, month, closing - captured + refunded AS opening, captured, refunded, closing FROM b
"""


def account_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly balance of every merchant account in each currency, in minor units."""
    none = F.lit(0).cast("long")
    captured = listed_charges(spark, folder, "chain_key", "currency", "created", "amount_captured").select(
        "chain_key", "currency", "created", F.col("amount_captured").alias("captured"), none.alias("refunded")).where("captured != 0")
    refunded = listed_refunds(spark, folder, "chain_key", "currency", "created", "amount", "status").where(
        "status = 'succeeded' and amount != 0").select(
        "chain_key", "currency", "created", none.alias("captured"), F.col("amount").alias("refunded"))
    months = captured.unionByName(refunded).where("currency is not null and created is not null").groupBy(
        F.col("chain_key").alias("account"), "currency", month_of(F.col("created")).alias("month")).agg(
        F.sum("captured").alias("captured"), F.sum("refunded").alias("refunded"))
    so_far = F.sum(F.col("captured") - F.col("refunded")).over(Window.partitionBy("account", "currency").orderBy("month"))
    return months.withColumn("closing", so_far).select(
        "account", "currency", "month", (F.col("closing") - F.col("captured") + F.col("refunded")).alias("opening"),
        "captured", "refunded", "closing")
