"""Shared inputs of the ready-made jobs: landed pages, table models and staged rows.

Every job takes the folder that holds the input tables (one Parquet dataset per table,
``<folder>/<table>.parquet``) and builds its plan from there.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.shred import records, shred_table
from ..session import configure
from ..sources.landed import good_responses, read_landed
from ..sources.specs import TableSpec, read_specs


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    configure(spark)
    return spark.read.parquet(table_path(folder, name))


def landed(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return read_landed(spark, table_path(folder, "landed_pages"))


_SPEC_CACHE: dict[tuple[str, str], dict[str, TableSpec]] = {}


def specs(spark: SparkSession, folder: str) -> dict[str, TableSpec]:
    """The table models, read once per application and folder (a small config table)."""
    configure(spark)
    key = (spark.sparkContext.applicationId, table_path(folder, "column_specs"))
    if key not in _SPEC_CACHE:
        _SPEC_CACHE[key] = read_specs(spark, key[1])
    return _SPEC_CACHE[key]


def good(spark: SparkSession, folder: str, *endpoints: str) -> DataFrame:
    """Good answers of the endpoints, latest per request."""
    return good_responses(landed(spark, folder), endpoints)


def stage(
    spark: SparkSession,
    folder: str,
    table: str,
    keep: tuple[str, ...] = ("run_id", "page_id"),
    with_errors: bool = False,
    spec_map: dict[str, TableSpec] | None = None,
) -> DataFrame:
    """Typed rows of one declared table from all good answers of its endpoint(s)."""
    spec_map = spec_map or specs(spark, folder)
    spec = spec_map[table]
    recs = records(good(spark, folder, *spec.endpoints), spec.entrypoint)
    return shred_table(recs, spec, keep=keep, with_errors=with_errors)


def latest_first() -> list:
    """Order that puts a record's latest listing first: highest run, latest fetch, last page
    and position."""
    return [F.col("run_id").desc(), F.col("fetched_at").desc(), F.col("page_id").desc(), F.col("position").desc()]


def latest_by(df: DataFrame, key: list[str], order: list) -> DataFrame:
    """One row per key: the first by ``order`` (one shuffle on the key)."""
    w = Window.partitionBy(*key).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def charges(spark: SparkSession, folder: str, spec_map: dict[str, TableSpec] | None = None) -> DataFrame:
    """Every charge once, typed by the charges model, with the account it was listed under.

    A charge listed on several pages or runs is taken from its latest listing.
    """
    rows = stage(spark, folder, "charges", keep=("run_id", "page_id", "chain_key", "fetched_at", "position"),
                 spec_map=spec_map)
    return latest_by(
        rows, ["id"],
        [F.col("run_id").desc(), F.col("fetched_at").desc(), F.col("page_id").desc(), F.col("position").desc()],
    )


@contextmanager
def persisted(df: DataFrame):
    """``df`` kept (memory, spilling to disk) for the block, so several plans read it once."""
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield df
    finally:
        df.unpersist()


def materialized(spark: SparkSession, df: DataFrame) -> DataFrame:
    """A small result computed now (for reports whose inputs are released afterwards)."""
    return spark.createDataFrame(df.collect(), df.schema)
