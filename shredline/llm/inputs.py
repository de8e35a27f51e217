"""Shared reading and writing steps of the text operators."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from ..plans.common import read_table
from ..session import drop_folder, run_folder

#: Text sent to a Python worker at once; long documents make batches of fewer rows.
BATCH_BYTES = 8 << 20


def small_batches(spark: SparkSession) -> None:
    """Bound the Arrow batches by bytes, so that long texts do not swell a worker."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def documents(spark: SparkSession, folder: str) -> DataFrame:
    small_batches(spark)
    return read_table(spark, folder, "documents")


#: Whether Spark removes what a query shuffled as soon as the query ends.
_DROP_SHUFFLED = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: The folders of the tables that :func:`written` made.
_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the session's shared work folder and read back, so later steps
    neither repeat its work nor depend on an executor that may be lost.

    What was shuffled for it is of no further use and leaves the disks at once.
    """
    spark = df.sparkSession
    path = f"{run_folder(spark, name)}/rows"
    before = spark.conf.get(_DROP_SHUFFLED)
    spark.conf.set(_DROP_SHUFFLED, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_DROP_SHUFFLED, before)
    table = spark.read.schema(df.schema).parquet(path)
    _FOLDERS[table] = path
    return table


def drop_written(*tables: DataFrame | None) -> None:
    """Remove the files of tables that :func:`written` made and nothing reads any more; others are left alone."""
    for table in tables:
        if table is not None and (path := _FOLDERS.pop(table, None)):
            drop_folder(table.sparkSession, path)
