"""Payment charge reports over cursor-paged charge lists.

Charges are read once through the charges table model (lax conversion of numeric text
and boolean text), and each charge id is kept once, from its latest listing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.coerce import coerce_at, was_text_at
from ..functions.hashing import compat_hash, row_hash
from ..functions.json_paths import is_object, value_at
from ..operators.ranking import top_k_per_group
from ..operators.shred import records, shred_table
from . import common as C



def charge_records(spark: SparkSession, folder: str) -> DataFrame:
    return records(C.good(spark, folder, "charges"), "data").where(is_object(F.col("rec")))


def charges_with(spark: SparkSession, folder: str, **extra) -> DataFrame:
    """Each charge once (latest listing), all model columns, plus extra record columns."""
    spec = C.specs(spark, folder)["charges"]
    recs = charge_records(spark, folder)
    for name, col in extra.items():
        recs = recs.withColumn(name, col)
    keep = ("run_id", "page_id", "chain_key", "fetched_at", "position", *extra.keys())
    rows = shred_table(recs, spec, keep=keep, with_errors=False)
    return C.latest_by(rows.where(F.col("id").isNotNull()), ["id"], C.latest_first())


def _day(created: F.Column) -> F.Column:
    return F.date_from_unix_date(F.floor(created / F.lit(86400)).cast("int"))


def charge_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Daily volume per currency: count, captured, refunded and net, in minor units."""
    c = charges_with(spark, folder)
    cap = F.coalesce(F.col("amount_captured"), F.lit(0))
    ref = F.coalesce(F.col("amount_refunded"), F.lit(0))
    return (
        c.groupBy(_day(F.col("created")).alias("day"), "currency")
        .agg(
            F.count(F.lit(1)).alias("charges"),
            F.sum(cap).cast("bigint").alias("captured"),
            F.sum(ref).cast("bigint").alias("refunded"),
        )
        .withColumn("net", (F.col("captured") - F.col("refunded")).cast("bigint"))
    )


def card_brand_risk_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Refund and dispute rates by card brand."""
    c = charges_with(spark, folder)
    return c.groupBy(F.coalesce(F.col("payment_method_details_card_brand"), F.lit("unknown")).alias("brand")).agg(
        F.count(F.lit(1)).alias("charges"),
        F.avg(F.when(F.col("refunded"), 1.0).otherwise(0.0)).alias("refund_rate"),
        F.avg(F.when(F.col("disputed"), 1.0).otherwise(0.0)).alias("dispute_rate"),
        F.avg(F.col("outcome_risk_score").cast("double")).alias("avg_risk_score"),
    )


def top_customers_by_net(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Top ten customers by net captured amount in each currency."""
    c = charges_with(spark, folder).where(F.col("customer").isNotNull())
    net = c.groupBy("currency", "customer").agg(
        F.sum(F.coalesce(F.col("amount_captured"), F.lit(0)) - F.coalesce(F.col("amount_refunded"), F.lit(0)))
        .cast("bigint").alias("net")
    )
    ranked = top_k_per_group(
        net, ["currency"], [F.col("net").desc(), F.col("customer").asc()], k,
        spread_key=F.xxhash64("customer"),
    )
    return ranked.select("currency", "rank", "customer", "net")


def risk_level_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Charge counts and amounts by risk level and outcome type ('none' without an outcome)."""
    c = charges_with(spark, folder, has_outcome=is_object(value_at(F.col("rec"), "$.outcome")))
    level = F.when(F.col("has_outcome"), F.col("outcome_risk_level")).otherwise(F.lit("none"))
    otype = F.when(F.col("has_outcome"), F.col("outcome_type")).otherwise(F.lit("none"))
    return c.groupBy(level.alias("risk_level"), otype.alias("outcome_type")).agg(
        F.count(F.lit(1)).alias("charges"),
        F.sum("amount").cast("bigint").alias("amount"),
        F.count(F.when(F.col("status") == "failed", 1)).alias("failed"),
    )


def account_charge_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Charge volume per merchant account (the chain's natural key), with its share of all charges."""
    c = charges_with(spark, folder)
    per = c.groupBy(F.col("chain_key").alias("account")).agg(
        F.count(F.lit(1)).alias("charges"),
        F.sum("amount_captured").cast("bigint").alias("captured"),
    )
    total = c.count()
    return per.withColumn("share", F.col("charges") / F.lit(float(total) if total else None))


def approx_charge_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile amount per currency."""
    c = charges_with(spark, folder).where(F.col("amount").isNotNull())
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], 10000)
    return c.groupBy("currency").agg(F.count(F.lit(1)).alias("charges"), q.alias("_q")).select(
        "currency", "charges",
        F.col("_q")[0].cast("bigint").alias("p50"),
        F.col("_q")[1].cast("bigint").alias("p90"),
        F.col("_q")[2].cast("bigint").alias("p99"),
    )


def approx_distinct_customers_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Exact charge count and approximate distinct paying customers per UTC day."""
    c = charges_with(spark, folder)
    return c.groupBy(_day(F.col("created")).alias("day")).agg(
        F.count(F.lit(1)).alias("charges"),
        F.approx_count_distinct("customer", 0.01).alias("customers"),
    )


def charge_type_coercion(spark: SparkSession, folder: str) -> DataFrame:
    """Lax conversion of amount and captured, flagging values that arrived as text."""
    recs = charge_records(spark, folder)
    amount, amount_err = coerce_at("rec", "$.amount", "bigint")
    captured, captured_err = coerce_at("rec", "$.captured", "boolean")
    rows = recs.select(
        "run_id", "fetched_at", "page_id", "position",
        coerce_at("rec", "$.id", "string")[0].alias("id"),
        amount.alias("amount"),
        captured.alias("captured"),
        was_text_at("rec", "$.amount").alias("amount_was_text"),
        was_text_at("rec", "$.captured").alias("captured_was_text"),
        (amount_err | captured_err).alias("conversion_error"),
    ).where(F.col("id").isNotNull())
    return C.latest_by(rows, ["id"], C.latest_first()).select(
        "id", "amount", "captured", "amount_was_text", "captured_was_text", "conversion_error"
    )


def row_hash_report(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of each charge's model values; NULL and empty text differ."""
    spec = C.specs(spark, folder)["charges"]
    c = charges_with(spark, folder)
    return c.select("id", row_hash(c, spec.column_names).alias("row_hash"))


def row_hash_compat_report(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of each charge exactly as the original service computed it."""
    spec = C.specs(spark, folder)["charges"]
    c = charges_with(spark, folder)
    return c.select("id", compat_hash(c, spec.column_names).alias("row_hash"))


def shared_card_customer_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Customers linked, directly or through others, by paying with the same card."""
    from ..operators.components import connected_components

    c = charges_with(spark, folder).where(F.col("customer").isNotNull())
    card_cols = [
        "payment_method_details_card_brand", "payment_method_details_card_last4",
        "payment_method_details_card_exp_month", "payment_method_details_card_exp_year",
        "payment_method_details_card_country",
    ]
    has_card = F.lit(True)
    for col in card_cols:
        has_card = has_card & F.col(col).isNotNull()
    card = F.to_json(F.array(*[F.col(col).cast("string") for col in card_cols]))
    edges = c.where(has_card).select(F.col("customer").alias("a"), card.alias("b")).distinct()
    nodes = c.select(F.col("customer").alias("a")).distinct()
    groups = connected_components(spark, nodes, edges)
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "group_id").select(F.col("a").alias("customer"), "group_id", "group_size")
