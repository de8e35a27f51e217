"""Loads that publish the sound rows of a run and set the others aside with a reason.

:mod:`shredline.plans.loads` stops a run at its first bad row. Here each row is judged by itself:
*invalid* rows break a rule of the table model, *copies* equal a row that stays, and *conflicting*
rows share their key with a different row of the same run, so that none of them can be trusted.
The rest are upserted run by run. Each table is judged alone; a rejected parent keeps its children.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.hashing import row_hash_bytes
from ..operators.shred import records, shred_table
from ..session import run_folder
from ..sinks.store import SnapshotStore, write_table
from ..sources.landed import good_responses, run_time
from ..sources.specs import EndpointSpec, TableSpec, endpoint_specs
from . import common as C
from .loads import EndpointLoader

#: Endpoints that are loaded at the same time.
AT_ONCE = 4


def sifted(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Each different row of a run once, with ``reason`` (null: sound), ``errors`` and ``n``, how many there were.

    ``rows`` are shredded rows with ``run_id`` and ``_errors``. Equal rows are counted before the
    shuffle, so a row repeated very often costs no more than any other. Keys that repeat are
    found by counting them, and joined, as one key may hold many different rows.
    """
    columns, key = spec.column_names, ["run_id", *spec.key]
    no_key = F.array_compact(F.array(*[F.when(F.col(k).isNull(), F.lit(f"{k}:missing")) for k in spec.key]))
    found = rows.select("run_id", *columns, F.array_union("_errors", no_key).alias("errors"))
    # conversion errors leave nulls, so rows with other errors are different rows
    different = found.withColumn("digest", row_hash_bytes(found, columns)).groupBy("run_id", "digest", "errors").agg(
        F.first(F.struct(*columns)).alias("row"), F.count("*").alias("n")).select("run_id", "row.*", "errors", "n")
    valid = F.size("errors") == 0
    repeated = different.where(valid).groupBy(*key).count().where("count > 1").select(*key, F.lit(True).alias("repeats"))
    reason = F.when(~valid, "invalid").when(F.col("repeats"), "conflicting")
    return different.join(repeated, key, "left").select("run_id", *columns, reason.alias("reason"), "errors", "n")


def rejected(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """The rows set aside: ``table_name, run_id, reason, errors, n, row``, the row as JSON.

    Copies of a valid row stand in a line of their own, with the number beyond the first.
    """
    row = F.to_json(F.struct(*spec.column_names), {"ignoreNullFields": "false"}).alias("row")
    copies = F.when((F.size("errors") == 0) & (F.col("n") > 1), F.struct(F.lit("copy").alias("reason"), (F.col("n") - 1).alias("n")))
    one = F.when(F.size("errors") == 0, F.lit(1).cast("long")).otherwise(F.col("n"))
    itself = F.when(F.col("reason").isNotNull(), F.struct("reason", one.alias("n")))
    return rows.select("run_id", "errors", row, F.explode(F.array_compact(F.array(itself, copies))).alias("x")).select(
        F.lit(spec.name).alias("table_name"), "run_id", "x.reason", "errors", "x.n", "row")


def load_sound_rows(spark: SparkSession, pages: DataFrame, ep: EndpointSpec, store: SnapshotStore, rejects: str) -> DataFrame:
    """Load all runs of an endpoint, in order; rejected rows are added to the table at ``rejects``.

    Returns ``table_name, run_id, staged, invalid, copies, conflicting, published``. The tables of a
    run become visible together.
    """
    work = run_folder(spark, f"sifted-{ep.endpoint_name}")

    def kept(df: DataFrame, name: str) -> DataFrame:
        return spark.read.parquet(write_table(df, f"{work}/{name}"))

    recs = records(pages, ep.entrypoint, keep=("run_id",)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        staged = {name: kept(shred_table(recs, spec, keep=("run_id",)), f"staged/{name}") for name, spec in ep.tables.items()}
    finally:
        recs.unpersist()
    tables = {name: kept(sifted(rows, ep.tables[name]), name) for name, rows in staged.items()}
    counts = None
    for name, rows in tables.items():
        rejected(rows, ep.tables[name]).write.mode("append").parquet(rejects)
        valid = F.size("errors") == 0
        found = rows.groupBy(F.lit(name).alias("table_name"), "run_id").agg(
            F.sum("n").alias("staged"), F.coalesce(F.sum(F.when(~valid, F.col("n"))), F.lit(0)).alias("invalid"),
            F.coalesce(F.sum(F.when(valid, F.col("n") - 1)), F.lit(0)).alias("copies"),
            F.count_if(F.col("reason") == "conflicting").alias("conflicting"), F.count_if(F.col("reason").isNull()).alias("published"))
        counts = found if counts is None else counts.unionByName(found)
    counts = kept(counts, "counts")
    sizes = {(r.run_id, r.table_name): r.published for r in counts.collect()}
    loader = EndpointLoader(spark, store, ep)
    for run_id in sorted({run for run, _ in sizes}):
        merged = {}
        for name, rows in tables.items():
            if size := sizes.get((run_id, name)):
                sound = rows.where((F.col("run_id") == run_id) & F.col("reason").isNull()).select(*ep.tables[name].column_names)
                merged[name] = loader.merge_table(name, sound, run_time(F.lit(run_id)), size)
        store.publish({name: entry for name, entry in merged.items() if entry is not None})
    return counts


def load_with_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Every endpoint loaded although some rows are bad; one row per table and run with what became of its rows.

    Endpoints do not depend on each other, so a few are loaded at a time, each into a store of its own.
    """
    landed = C.landed(spark, folder)
    root = run_folder(spark, "with-rejects")

    def load(names: tuple[str, ...], ep: EndpointSpec) -> DataFrame:
        store = SnapshotStore(spark, f"{root}/{ep.endpoint_name}/targets")
        return load_sound_rows(spark, good_responses(landed, names, spread=True), ep, store, f"{root}/{ep.endpoint_name}/rejected")

    loads = loads_of(endpoint_specs(C.specs(spark, folder)))
    with ThreadPoolExecutor(AT_ONCE) as pool:
        return reduce(DataFrame.unionByName, pool.map(load, loads.keys(), loads.values()))


def loads_of(endpoints: dict[tuple[str, str], EndpointSpec]) -> dict[tuple[str, ...], EndpointSpec]:
    """Endpoints by name; those that fill the same tables are loaded together, as their rows may collide."""
    together: dict[tuple[str, ...], EndpointSpec] = {}
    for ep in endpoints.values():
        together[next(iter(ep.tables.values())).endpoints] = ep
    return together
