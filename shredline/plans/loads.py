"""Write-audit-publish loads of landed responses into target tables.

One endpoint run goes through these steps:

1. **Read** the run's good answers and turn them into records once; the records are
   persisted so that every table of the endpoint is shredded from a single read.
2. **Stage**: each table's typed rows, their validation errors and a 16-byte row
   fingerprint are written to a run-scoped stage folder (replaced if it exists).
3. **Audit**: one aggregation per stage table counts invalid rows and checks the key
   grain; user SQL audits run after every grain audit. Any failure stops the run
   before anything is published.
4. **Publish**: each target is evolved to the model (new columns added as NULL) and
   merged with a change-detecting upsert; all new snapshots become visible together
   through one manifest.
5. **Commit** the resume token staged during the read, only after the publish; then
   drop the stage. The stage of a failed run stays until the next run, to look into.

Runs of one endpoint are applied in ``run_id`` order. A failed run changes neither the
targets nor the committed resume state, and whatever made it fail, the other runs and
endpoints go on.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.hashing import row_hash_bytes
from ..operators.audit import AuditFailed, sql_audit
from ..operators.shred import records, shred_table
from ..operators.upsert import conform, target_schema, upsert
from ..session import configure, drop_folder, run_folder
from ..sinks.state import ResumeState
from ..sinks.store import BUCKET, SnapshotStore, bucket_of, buckets_for, write_table
from ..sources import presets
from ..sources.landed import good_responses, is_good, parsed_doc, run_time
from ..sources.progress import resume_tokens
from ..sources.scan import Pagination
from ..sources.specs import EndpointSpec, TableSpec, endpoint_specs
from . import common as C


# Hash buckets of a new target: None sizes them from the rows of the first load (see
# buckets_for); a run then rewrites only the buckets its keys touch.
DEFAULT_BUCKETS: int | None = None

# How the endpoints that resume where the last run ended are paged; tokens hold no credentials.
INCREMENTAL: dict[str, Pagination] = {
    "products": presets.products().pagination,
    "charges": presets.charges("").pagination,
    "tickers": presets.tickers("").pagination,
}


@dataclass
class RunOutcome:
    source_name: str
    endpoint_name: str
    run_id: int
    ok: bool
    error_stage: str | None = None
    message: str | None = None
    failed_checks: list[str] = field(default_factory=list)


def stage_frames(pages: DataFrame, ep: EndpointSpec) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Typed rows (with ``_errors`` and ``etl_row_hash``) of every table of the endpoint."""
    recs = records(pages, ep.entrypoint, keep=("run_id", "page_id")).persist(StorageLevel.MEMORY_AND_DISK)
    out = {}
    for name, spec in ep.tables.items():
        rows = shred_table(recs, spec, keep=(), with_errors=True)
        out[name] = rows.withColumn("etl_row_hash", row_hash_bytes(rows, spec.column_names))
    return recs, out


def gate(stage: DataFrame, spec: TableSpec) -> tuple[int, int, int]:
    """(invalid rows, rows whose key repeats or is NULL, all rows) in one aggregation."""
    key = list(spec.key)
    any_null = F.lit(False)
    for k in key:
        any_null = any_null | F.col(k).isNull()
    by_key = stage.groupBy(*key).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum((F.size("_errors") > 0).cast("int")).alias("bad"),
        F.max(any_null.cast("int")).alias("nul"),
    )
    r = by_key.agg(
        F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"),
        F.coalesce(F.sum(F.when((F.col("n") > 1) | (F.col("nul") == 1), F.col("n"))), F.lit(0)).alias("dup"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
    ).first()
    return int(r["bad"]), int(r["dup"]), int(r["rows"])


class EndpointLoader:
    """Loads runs of one endpoint into a snapshot store, with two-phase resume state."""

    def __init__(
        self,
        spark: SparkSession,
        store: SnapshotStore,
        ep: EndpointSpec,
        audits: DataFrame | None = None,
        buckets: int | None = DEFAULT_BUCKETS,
    ):
        self.spark = spark
        self.buckets = buckets
        self.store = store
        self.ep = ep
        self.audits = [] if audits is None else audits.where(F.col("table_name").isin(list(ep.tables))).collect()
        self.stage_root = run_folder(spark, f"stage-{ep.endpoint_name}")
        self.state = ResumeState(store)

    def run(
        self,
        pages: DataFrame,
        run_id: int,
        token: DataFrame | None = None,
        stop_before_commit: bool = False,
    ) -> RunOutcome:
        """Load one run's pages. ``token``: the resume tokens staged by the read."""
        ep = self.ep
        outcome = RunOutcome(ep.source_name, ep.endpoint_name, run_id, False)
        try:
            self._load(pages, run_id, token, stop_before_commit)
            outcome.ok = True
        except AuditFailed as exc:
            outcome.error_stage, outcome.message, outcome.failed_checks = exc.stage, str(exc), exc.checks
        except Exception as exc:  # reported with the run; the other runs go on
            outcome.error_stage, outcome.message = "error", f"{type(exc).__name__}: {exc}"
        return outcome

    def _load(self, pages: DataFrame, run_id: int, token: DataFrame | None, stop_before_commit: bool) -> None:
        ep = self.ep
        now = run_time(F.lit(run_id))
        recs, frames = stage_frames(pages, ep)
        try:
            # 2. stage, replacing any earlier stage of this endpoint
            staged = {}
            for name, df in frames.items():
                path = f"{self.stage_root}/{name}"
                write_table(df, path)
                staged[name] = self.spark.read.parquet(path)
            if token is not None:
                self.state.stage(ep.source_name, ep.endpoint_name, token, run_id)
        finally:
            recs.unpersist()
        # 3. audits: validation and grain for every table, then user audits
        found = {name: gate(df, ep.tables[name]) for name, df in staged.items()}
        for problem, which in (("validation", 0), ("grain", 1)):
            if tables := [name for name, counts in found.items() if counts[which]]:
                raise AuditFailed(problem, ", ".join(tables))
        self._user_audits(staged)
        # 4. publish every table together
        snapshots = {}
        for name, df in staged.items():
            entry = self.merge_table(name, df.drop("_errors", "etl_row_hash"), now, found[name][2])
            if entry is not None:
                snapshots[name] = entry
        self.store.publish(snapshots)
        if stop_before_commit:
            raise AuditFailed("stopped", "stopped between publish and commit")
        # 5. commit the resume token of this run only; the stage has served
        if token is not None:
            self.state.commit(ep.source_name, ep.endpoint_name, run_id, now)
        for name in staged:
            drop_folder(self.spark, f"{self.stage_root}/{name}")

    def merge_table(self, name: str, stage: DataFrame, now, stage_rows: int):
        """Upsert one table; returns its new store entry, or None when nothing changed.

        A bucketed target is read and rewritten only in the hash buckets that the stage
        touches, and only buckets holding an inserted or updated row are written, so a
        rerun with no changes writes nothing.
        """
        spec = self.ep.tables[name]
        model = spec.schema()
        schema = target_schema(model, spec.key)
        key = list(spec.key)
        if self.store.path(name) is not None and not self.store.is_bucketed(name):
            target = conform(self.store.read(name), model)
            return self.store.stage(name, upsert(target, stage, key, spec.column_names, now))
        n = self.store.buckets(name) or self.buckets or buckets_for(stage_rows)
        if stage_rows == 0:
            return None
        if self.store.path(name) is None:
            # a new target: every staged row is an insert, nothing to read or compare
            created = stage.select(*spec.column_names, now.alias("etl_created_at"),
                                   F.lit(None).cast("timestamp").alias("etl_updated_at"))
            return self.store.stage_buckets(name, created, key, n)
        keyed = stage.withColumn(BUCKET, bucket_of(key, n))
        touched = [r[0] for r in keyed.select(BUCKET).distinct().collect()]
        current = self.store.read_buckets(name, touched, schema)
        target = conform(current, model)
        merged = upsert(target, stage, key, spec.column_names, now, flag=True).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            changed = [r[0] for r in merged.where(F.col("_action").isin("inserted", "updated"))
                       .select(bucket_of(key, n).alias("b")).distinct().collect()]
            if not changed:
                return None
            return self.store.stage_buckets(name, merged.drop("_action"), key, n, only=changed)
        finally:
            merged.unpersist()

    def _user_audits(self, staged: dict[str, DataFrame]) -> None:
        """Run the users' checks on this run's stage, in a session of their own, so that its
        ``stage_<table>`` views are never those of another run. A query that fails counts as a
        failed check."""
        if not self.audits:
            return
        session = configure(self.spark.newSession())
        for name in staged:
            session.read.parquet(f"{self.stage_root}/{name}").drop("_errors", "etl_row_hash").createOrReplaceTempView(
                f"stage_{name}")
        failed, notes = [], []
        for check in self.audits:
            try:
                checked = sql_audit(session, check["table_name"], check["audit_sql"]).collect()
                # a query without a row has no values, so it is named as a whole
                bad = [check["audit_name"]] if all(r["value"] is None and not r["passed"] for r in checked) else [
                    r["audit_name"] for r in checked if not r["passed"]]
            except Exception as exc:
                bad = [check["audit_name"]]
                notes.append(f"{check['audit_name']}: {type(exc).__name__}")
            failed += bad
        if failed:
            raise AuditFailed("audit", "; ".join([", ".join(sorted(failed)), *notes]), sorted(failed))


def runs_of(pages: DataFrame) -> list[int]:
    """The run ids present, in order (a short list: one per load run)."""
    return [r[0] for r in pages.select("run_id").distinct().orderBy("run_id").collect()]


def replay(
    spark: SparkSession,
    folder: str,
    endpoints: list[str],
    store: SnapshotStore | None = None,
    initial: dict[str, DataFrame] | None = None,
    audits: DataFrame | None = None,
) -> tuple[SnapshotStore, list[RunOutcome]]:
    """Load every landed run of the endpoints, runs in order, into one store.

    Endpoints that resume where the last run ended commit their tokens after each publish.
    """
    spec_map = C.specs(spark, folder)
    eps = endpoint_specs(spec_map)
    store = store or SnapshotStore(spark, run_folder(spark, "targets"))
    if initial:
        store.publish({n: store.stage_buckets(n, df, spec_map[n].key, buckets_for(df.count()))
                       for n, df in initial.items()})
    landed = C.landed(spark, folder)
    outcomes = []
    for key in sorted(k for k in eps if k[1] in endpoints):
        ep = eps[key]
        loader = EndpointLoader(spark, store, ep, audits)
        paging = INCREMENTAL.get(ep.endpoint_name)
        # the runs are listed without reading a body
        for run_id in runs_of(landed.where((F.col("endpoint_name") == ep.endpoint_name) & (F.col("status") == 200))):
            run = landed.where(F.col("run_id") == run_id)
            # reads up to the first good answer, before any body is dealt among tasks
            if run.where((F.col("endpoint_name") == ep.endpoint_name) & is_good(F.col("status"), parsed_doc(F.col("body")))).isEmpty():
                continue
            pages = good_responses(run, [ep.endpoint_name], spread=True)
            token = None if paging is None else resume_tokens(pages, ep.entrypoint, paging).drop("run_id")
            outcomes.append(loader.run(pages, run_id, token))
    return store, outcomes


def _final(store: SnapshotStore, spec: TableSpec) -> DataFrame:
    return store.read(spec.name, target_schema(spec.schema(), spec.key))


def _load_and_read(spark: SparkSession, folder: str, endpoints: list[str], table: str) -> DataFrame:
    store, _ = replay(spark, folder, endpoints)
    spec = C.specs(spark, folder)[table]
    return _final(store, spec).select(*spec.column_names, "etl_created_at", "etl_updated_at")


def posts_load(spark: SparkSession, folder: str) -> DataFrame:
    """Blog posts loaded run by run into the posts target."""
    return _load_and_read(spark, folder, ["posts"], "posts")


def characters_load(spark: SparkSession, folder: str) -> DataFrame:
    """Characters fetched by GraphQL POST loaded into the characters target."""
    return _load_and_read(spark, folder, ["characters"], "characters")


def geo_lookups_load(spark: SparkSession, folder: str) -> DataFrame:
    """IP geolocation answers from both lookup endpoints loaded into one target."""
    return _load_and_read(spark, folder, ["lookup_path", "lookup_params"], "geo_lookups")


def products_load(spark: SparkSession, folder: str) -> DataFrame:
    """The product catalogue into products and reviews targets, published together."""
    return _load_and_read(spark, folder, ["products"], "products")


def invoices_load(spark: SparkSession, folder: str) -> DataFrame:
    """Three-level invoices into invoice, line and transaction targets."""
    return _load_and_read(spark, folder, ["invoices"], "invoice_transactions")


def weather_load(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast responses into current, minute, hourly and daily targets in one pass."""
    return _load_and_read(spark, folder, ["onecall"], "weather_hourly")


def atomic_endpoint_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Rows readers see in the products and reviews targets after each run."""
    spec_map = C.specs(spark, folder)
    ep = endpoint_specs(spec_map)[("shopfront", "products")]
    store = SnapshotStore(spark, run_folder(spark, "targets"))
    pages = good_responses(C.landed(spark, folder), ["products"])
    loader = EndpointLoader(spark, store, ep)
    rows = []
    for run_id in runs_of(pages):
        loader.run(pages.where(F.col("run_id") == run_id), run_id)
        seen = SnapshotStore(spark, store.root)
        counts = [
            seen.read(t, target_schema(spec_map[t].schema(), spec_map[t].key)).count()
            for t in ("products", "reviews")
        ]
        rows.append((run_id, counts[0], counts[1]))
    return spark.createDataFrame(rows, "run_id bigint, products_rows bigint, reviews_rows bigint")


def charge_target_initial(spark: SparkSession, folder: str) -> DataFrame:
    return C.read_table(spark, folder, "charge_store")


def charges_load(spark: SparkSession, folder: str) -> DataFrame:
    """Charges merged into the existing charge store, new model columns added first."""
    spec = C.specs(spark, folder)["charges"]
    initial = conform(charge_target_initial(spark, folder), spec.schema())
    store, _ = replay(spark, folder, ["charges"], initial={"charges": initial})
    return _final(store, spec).select(*spec.column_names, "etl_created_at", "etl_updated_at")


def full_refresh_charges(spark: SparkSession, folder: str) -> DataFrame:
    """Discard the stored charges and their resume state, then rebuild from the landed runs."""
    spec = C.specs(spark, folder)["charges"]
    store = SnapshotStore(spark, run_folder(spark, "targets"))
    ResumeState(store).reset("payhub", "charges", drop=("charges",))
    store, _ = replay(spark, folder, ["charges"], store=store)
    return _final(store, spec).select(*spec.column_names, "etl_created_at", "etl_updated_at")


def audit_gated_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Every endpoint's runs loaded with the users' audits as the last gate before publishing;
    one row per run with the gate and the checks that kept it out."""
    endpoints = sorted({ep for t in C.specs(spark, folder).values() for ep in t.endpoints})
    _, outcomes = replay(spark, folder, endpoints, audits=C.read_table(spark, folder, "audit_checks"))
    return spark.createDataFrame(
        [(o.source_name, o.endpoint_name, o.run_id, o.error_stage, o.failed_checks) for o in outcomes],
        "source_name string, endpoint_name string, run_id bigint, failed_gate string, failed_checks array<string>",
    )


def load_all_endpoints(spark: SparkSession, folder: str) -> DataFrame:
    """Every endpoint's runs loaded in order; one outcome row per endpoint run."""
    spec = C.specs(spark, folder)["charges"]
    initial = conform(charge_target_initial(spark, folder), spec.schema())
    all_eps = sorted({ep for t in C.specs(spark, folder).values() for ep in t.endpoints})
    _, outcomes = replay(spark, folder, all_eps, initial={"charges": initial})
    return spark.createDataFrame(
        [(o.source_name, o.endpoint_name, o.run_id, o.ok, o.error_stage) for o in outcomes],
        "source_name string, endpoint_name string, run_id bigint, ok boolean, error_stage string",
    )


# -- incremental next-URL loads ------------------------------------------------------

def tickers_replay(spark: SparkSession, folder: str, stop_each_run: bool = False) -> SnapshotStore:
    spec_map = C.specs(spark, folder)
    ep = endpoint_specs(spec_map)[("quotefeed", "tickers")]
    store = SnapshotStore(spark, run_folder(spark, "targets"))
    pages = good_responses(C.landed(spark, folder), ["tickers"])
    for run_id in runs_of(pages):
        attempts = 2 if stop_each_run else 1
        for attempt in range(attempts):
            loader = EndpointLoader(spark, SnapshotStore(spark, store.root), ep)
            run_pages = pages.where(F.col("run_id") == run_id)
            token = resume_tokens(run_pages, ep.entrypoint, INCREMENTAL["tickers"]).drop("run_id")
            loader.run(run_pages, run_id, token=token, stop_before_commit=stop_each_run and attempt == 0)
    return SnapshotStore(spark, store.root)


def tickers_incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    """Tickers loaded run by run, each resuming at the committed watermark page."""
    spec = C.specs(spark, folder)["tickers"]
    store = tickers_replay(spark, folder)
    return _final(store, spec).select(*spec.column_names, "etl_created_at", "etl_updated_at")


def load_restart_after_crash(spark: SparkSession, folder: str) -> DataFrame:
    """The ticker load stopped after each publish and before its commit, then rerun."""
    spec = C.specs(spark, folder)["tickers"]
    store = tickers_replay(spark, folder, stop_each_run=True)
    return _final(store, spec).select(*spec.column_names, "etl_created_at", "etl_updated_at")
