"""Records and shredding: from page documents to typed parent and child tables.

* :func:`records` turns each page into its records at the endpoint's entrypoint.
* :func:`shred_table` turns records into one typed table: a ``[*]`` followed by more
  path unnests (``posexplode``, so empty or missing arrays give no rows), ancestors'
  fields are read from the row's own parent element, a trailing ``[*]`` keeps a scalar
  array as JSON text, and only JSON objects become rows. Every value goes through lax
  coercion, and each row carries ``_errors``: the validation problems of that row in
  column order (``col:missing``, ``col:type``, ``col:too_long``).
* :func:`shred` fills every table of one endpoint from a single read of the records.

Everything here is narrow (no shuffle) and stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.coerce import at_path, coerce_sql, sql_literal
from ..functions.json_paths import array_at, dotted_to_jsonpath, is_object, steps_to_jsonpath, value_at
from ..sources.specs import ColumnSpec, Step, TableSpec

RECORD_META = (
    "page_id", "source_name", "endpoint_name", "chain_id", "chain_key", "run_id",
    "page_no", "url", "request_body", "fetched_at",
)


def entry_values(doc: Column, entrypoint: str | None) -> Column:
    """The records of one page as ``array<variant>``.

    An array at the entrypoint gives one record per element; a JSON null or a missing
    path gives none; any other value is a single record.
    """
    path = dotted_to_jsonpath(entrypoint)
    arr = array_at(doc, path)
    one = value_at(doc, path)
    single = F.when(one.isNotNull() & ~F.coalesce(F.is_variant_null(one), F.lit(False)), F.array(one))
    return F.coalesce(arr, single)


def records(pages: DataFrame, entrypoint: str | None, keep: tuple[str, ...] = RECORD_META) -> DataFrame:
    """One row per record: the page's metadata, ``position`` in the page and ``rec``."""
    cols = [c for c in keep if c in pages.columns]
    return pages.select(*cols, F.posexplode(entry_values(F.col("doc"), entrypoint)).alias("position", "rec"))


def record_counts(pages: DataFrame, entrypoint: str | None) -> Column:
    """Number of records a page yields at the entrypoint."""
    return F.coalesce(F.size(entry_values(F.col("doc"), entrypoint)), F.lit(0)).cast("bigint")


def _leaf_path(col: ColumnSpec) -> str:
    """Where the column's value stands in its element; an array kept as text is read whole."""
    leaf = col.leaf
    if col.is_text_array:
        leaf = leaf[:-1] + (Step(leaf[-1].key, leaf[-1].indexes[:-1]),)
    return steps_to_jsonpath(leaf)


def _leaf_sql(raw: str, col: ColumnSpec) -> str:
    """SQL for the value of one column, from the variant ``raw`` as it arrived."""
    if col.is_text_array:
        arr = f"try_variant_get({raw}, '$', 'array<variant>')"
        return (f"CASE WHEN {arr} IS NULL THEN NULL "
                f"ELSE concat('[', array_join(transform({arr}, x -> to_json(x)), ', '), ']') END")
    return coerce_sql(raw, col.data_type)[0]


def error_list_sql(spec: TableSpec) -> str:
    """SQL for the validation problems of a row, in column position order, over the
    shredded value columns and their ``_err_<column>`` flags."""
    items = []
    for c in sorted(spec.columns, key=lambda c: c.position):
        q = f"`{c.name}`"
        e = f"`_err_{c.name}`"
        items.append(f"CASE WHEN {e} THEN {sql_literal(c.name + ':type')} END")
        if not c.nullable:
            items.append(f"CASE WHEN NOT {e} AND {q} IS NULL THEN {sql_literal(c.name + ':missing')} END")
        if c.max_length is not None and c.data_type == "string":
            items.append(f"CASE WHEN char_length({q}) > {int(c.max_length)} THEN {sql_literal(c.name + ':too_long')} END")
    return f"array_compact(array({', '.join(items)}))"


def shred_table(
    recs: DataFrame,
    spec: TableSpec,
    keep: tuple[str, ...] = ("run_id", "page_id"),
    with_errors: bool = True,
    with_positions: bool = False,
    with_types: bool = False,
) -> DataFrame:
    """Shred records into one typed table per the spec (see module notes).

    With ``with_types``, each column also gets ``_type_<column>``: the JSON type of the
    value as it arrived (``schema_of_variant``; NULL when the path is missing).
    """
    grain = spec.grain
    keep = tuple(c for c in keep if c in recs.columns)
    df = recs.where(is_object(F.col("rec"))).select(*keep, "position", F.col("rec").alias("_e0"))
    carried = list(keep) + ["position"]
    # Unnest level by level; each level keeps its element so that every ancestor's
    # fields are read at the row's own index.
    for i, arr_steps in enumerate(grain, start=1):
        parent = f"_e{i - 1}"
        df = df.select(
            *carried,
            *[f"_e{j}" for j in range(i)],
            F.posexplode(array_at(F.col(parent), steps_to_jsonpath(arr_steps))).alias(f"_pos{i}", f"_e{i}"),
        ).where(is_object(F.col(f"_e{i}")))
        carried.append(f"_pos{i}")
    if with_positions:
        df = df.withColumn("_pos0", F.col("position"))
        keep += tuple(f"_pos{i}" for i in range(len(grain) + 1))
    # Each step reads what the one before has found: a value is looked up in its element once,
    # converted once, and only where that gave NULL is it asked whether there was a value.
    raws = [F.expr(at_path(f"_e{len(c.unnest_prefix())}", _leaf_path(c))).alias(f"_raw_{c.name}") for c in spec.columns]
    values = [F.expr(f"CAST(({_leaf_sql(f'`_raw_{c.name}`', c)}) AS {c.data_type})").alias(c.name) for c in spec.columns]
    out, errs = [*keep], []
    for c in spec.columns:
        found = f"schema_of_variant(`_raw_{c.name}`)"
        out.append(F.col(c.name))
        if with_errors:
            errs.append(F.expr(f"`{c.name}` IS NULL AND coalesce({found} <> 'VOID', false)").alias(f"_err_{c.name}"))
        if with_types:
            out.append(F.expr(found).alias(f"_type_{c.name}"))
    typed = df.select(*keep, *raws).select(*keep, *values, *[f"_raw_{c.name}" for c in spec.columns]).select(*out, *errs)
    if not with_errors:
        return typed
    kept = [c for c in typed.columns if not c.startswith("_err_")]
    return typed.select(*kept, F.expr(error_list_sql(spec)).alias("_errors"))


def shred(
    recs: DataFrame,
    tables: dict[str, TableSpec],
    keep: tuple[str, ...] = ("run_id", "page_id"),
    with_errors: bool = True,
) -> dict[str, DataFrame]:
    """Every table of an endpoint from one read of its records.

    The caller persists ``recs`` (or writes it) once; each table is then a narrow
    projection over it, so the landed bodies are read and parsed a single time.
    """
    return {name: shred_table(recs, spec, keep, with_errors) for name, spec in tables.items()}
