"""Product catalogue reports over offset-paged catalogue reads (two reads, one per run)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.coerce import coerce_at, coerce_sql
from ..functions.json_paths import array_at, is_object
from ..functions.text import normalized_name
from ..operators.history import extend_history
from ..operators.ranking import top_k
from ..operators.shred import records, shred_table
from ..session import run_folder
from ..sinks.store import SnapshotStore
from ..sources.landed import good_responses, run_time
from . import common as C


def product_records(spark: SparkSession, folder: str) -> DataFrame:
    """Product records (objects) with their id converted; every read, every run."""
    recs = records(C.good(spark, folder, "products"), "products")
    recs = recs.where(is_object(F.col("rec")))
    pid, _ = coerce_at("rec", "$.id", "bigint")
    return recs.withColumn("id", pid)


def latest_products(spark: SparkSession, folder: str) -> DataFrame:
    """Each product id once, from its highest run (latest fetch within it)."""
    return C.latest_by(product_records(spark, folder).where(F.col("id").isNotNull()), ["id"], C.latest_first())


def product_category_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue summary per category from the latest read of each product."""
    p = latest_products(spark, folder)
    rec = F.col("rec")
    price, _ = coerce_at("rec", "$.price", "double")
    stock, _ = coerce_at("rec", "$.stock", "bigint")
    category, _ = coerce_at("rec", "$.category", "string")
    reviews = F.coalesce(array_at(rec, "$.reviews"), F.array().cast("array<variant>"))
    rating_sql = coerce_sql("try_variant_get(r, '$.rating', 'variant')", "double")[0]
    ratings = F.expr(f"transform(coalesce(try_variant_get(rec, '$.reviews', 'array<variant>'), array()), "
                     f"r -> {rating_sql})")
    rated = F.filter(ratings, lambda x: x.isNotNull())
    per_product = p.select(
        category.alias("category"),
        price.alias("price"),
        stock.alias("stock"),
        F.size(reviews).alias("n_reviews"),
        F.size(rated).alias("n_rated"),
        F.aggregate(rated, F.lit(0.0), lambda acc, x: acc + x).alias("sum_rating"),
    )
    return per_product.groupBy("category").agg(
        F.count(F.lit(1)).alias("products"),
        F.avg("price").alias("avg_price"),
        F.sum("stock").cast("bigint").alias("total_stock"),
        F.sum("n_reviews").cast("bigint").alias("reviews"),
        F.try_divide(F.sum("sum_rating"), F.sum("n_rated")).alias("avg_review_rating"),
    )


def product_price_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Products whose price changed between the first and the last catalogue read."""
    p = product_records(spark, folder).where(F.col("id").isNotNull())
    price, _ = coerce_at("rec", "$.price", "double")
    per_run = C.latest_by(
        p.select("id", "run_id", "fetched_at", "page_id", "position", price.alias("price")),
        ["id", "run_id"], C.latest_first()[1:],
    )
    runs = per_run.agg(F.min("run_id").alias("first_run"), F.max("run_id").alias("last_run"))
    first_run, last_run = runs.first()
    before = per_run.where(F.col("run_id") == first_run).select("id", F.col("price").alias("price_before"))
    after = per_run.where(F.col("run_id") == last_run).select("id", F.col("price").alias("price_after"))
    both = before.join(after, "id")
    return both.where(~F.col("price_before").eqNullSafe(F.col("price_after"))).select(
        "id", "price_before", "price_after",
        F.try_divide(F.lit(100.0) * (F.col("price_after") - F.col("price_before")), F.col("price_before")).alias("pct_change"),
    )


def product_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each product with the span in which it held, run after run."""
    spec = C.specs(spark, folder)["products"]
    values = [c for c in spec.column_names if c not in spec.key]
    store = SnapshotStore(spark, run_folder(spark, "history"))
    landed = C.landed(spark, folder).where(F.col("endpoint_name").isin(list(spec.endpoints)))
    for run_id in [r[0] for r in landed.select("run_id").distinct().orderBy("run_id").collect()]:
        pages = good_responses(landed.where(F.col("run_id") == run_id), spec.endpoints)
        rows = shred_table(records(pages, spec.entrypoint), spec, keep=("fetched_at", "page_id", "position"), with_errors=False)
        states = rows.where("id is not null").groupBy(*spec.key).agg(
            F.max_by(F.struct(*values), F.struct("fetched_at", "page_id", "position")).alias("row"))
        extend_history(store, "product_history", states.select(*spec.key, "row.*", run_time(F.lit(run_id)).alias("at")),
                       spec.key, values)
    return store.read("product_history").select(*spec.key, "version", "valid_from", "valid_to", *values)


def review_rows(spark: SparkSession, folder: str, latest_only: bool) -> DataFrame:
    """Review elements of product records, with the product id and run."""
    p = latest_products(spark, folder) if latest_only else product_records(spark, folder)
    return p.select(
        "run_id", "id", F.posexplode(array_at(F.col("rec"), "$.reviews")).alias("rpos", "review")
    ).where(is_object(F.col("review")))


def top_reviewers(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 most active reviewers, names normalised so spacing and case do not split one person."""
    r = review_rows(spark, folder, latest_only=True)
    name, _ = coerce_at("review", "$.reviewerName", "string")
    per = (
        r.select(normalized_name(name).alias("reviewer"), F.col("id"))
        .where(F.col("reviewer").isNotNull())
        .groupBy("reviewer")
        .agg(F.count(F.lit(1)).alias("reviews"), F.countDistinct("id").alias("products"))
    )
    ranked = top_k(per, [F.col("reviews").desc(), F.col("reviewer").asc()], 20)
    return ranked.select("rank", "reviewer", "reviews", "products")


def approx_distinct_reviewers(spark: SparkSession, folder: str) -> DataFrame:
    """Exact review count and approximate distinct reviewers over all catalogue reads."""
    p = product_records(spark, folder)
    reviews = p.select(F.explode(array_at(F.col("rec"), "$.reviews")).alias("review"))
    name, _ = coerce_at("review", "$.reviewerName", "string")
    return reviews.select(normalized_name(name).alias("reviewer")).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.approx_count_distinct("reviewer", 0.005).alias("reviewers"),
    )


def products_path_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Nested product fields flattened into typed columns; missing paths give NULL."""
    p = product_records(spark, folder)
    rec = F.col("rec")
    cols = {
        "price": ("$.price", "double"),
        "dimensions_width": ("$.dimensions.width", "double"),
        "dimensions_height": ("$.dimensions.height", "double"),
        "created_at": ("$.meta.createdAt", "timestamp"),
        "brand": ("$.brand", "string"),
        "barcode": ("$.meta.barcode", "string"),
    }
    return p.select("run_id", "id", *[coerce_at("rec", path, t)[0].alias(n) for n, (path, t) in cols.items()])


def product_arrays_as_text(spark: SparkSession, folder: str) -> DataFrame:
    """Tags and images kept as one JSON text value each, one row per product record."""
    spec = C.specs(spark, folder)["products"]
    recs = records(C.good(spark, folder, "products"), "products")
    rows = shred_table(recs, spec, keep=("run_id",), with_errors=False)
    return rows.select("run_id", "id", "tags", "images")


def reviews_unnest(spark: SparkSession, folder: str) -> DataFrame:
    """One row per review object of each product record, with the product id as foreign key."""
    r = review_rows(spark, folder, latest_only=False)
    rv = F.col("review")
    return r.select(
        "run_id",
        F.col("id").alias("product_id"),
        F.col("rpos").cast("bigint").alias("position"),
        coerce_at("review", "$.reviewerName", "string")[0].alias("reviewer_name"),
        coerce_at("review", "$.rating", "bigint")[0].alias("rating"),
        coerce_at("review", "$.date", "timestamp")[0].alias("date"),
    )


def duplicate_key_examples(spark: SparkSession, folder: str, limit: int = 5) -> DataFrame:
    """Up to five repeated review keys per run, highest counts first, to explain a failed grain audit."""
    from ..operators.audit import duplicate_keys

    spec = C.specs(spark, folder)["reviews"]
    recs = records(C.good(spark, folder, "products"), "products")
    rows = shred_table(recs, spec, keep=("run_id",), with_errors=False)
    return duplicate_keys(rows, ["product_id", "reviewer_name"], limit=limit, per=["run_id"]).select(
        "run_id", "product_id", "reviewer_name", "duplicate_count"
    )
