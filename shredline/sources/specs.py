"""Declared table models: typed columns bound to JSON paths.

A table model says, for one endpoint, which columns a table has, where each column's
value sits in a record (``root.a.b``, ``root.a[0].b``, ``root.a[*].b``, ``root.tags[*]``),
its type, whether it is part of the key, whether it may be null and an optional
maximum text length. Models are configuration: they are read once on the driver and
turned into Column expressions; no data passes through the driver.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Declared column types and their Spark types.
SPARK_TYPES = {
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "string": T.StringType(),
    "boolean": T.BooleanType(),
    "timestamp": T.TimestampType(),
}

_SEGMENT = re.compile(r"^([^\[\]]+)((?:\[(?:\d+|\*)\])*)$")
_INDEX = re.compile(r"\[(\d+|\*)\]")


@dataclass(frozen=True)
class Step:
    """One path segment: a key, then any number of ``[n]`` or ``[*]`` suffixes."""

    key: str
    indexes: tuple[str, ...] = ()


def parse_path(path: str) -> tuple[Step, ...]:
    """Split ``root.a[0].b[*].c`` into steps, dropping the leading ``root``."""
    if not path.startswith("root"):
        raise ValueError(f"path must start with root: {path!r}")
    parts = path.split(".")
    head = parts[0]
    if not head.startswith("root"):
        raise ValueError(f"bad path {path!r}")
    steps: list[Step] = []
    head_idx = tuple(_INDEX.findall(head[len("root"):]))
    if head_idx:
        steps.append(Step("", head_idx))
    for part in parts[1:]:
        m = _SEGMENT.match(part)
        if not m:
            raise ValueError(f"bad path segment {part!r} in {path!r}")
        steps.append(Step(m.group(1), tuple(_INDEX.findall(m.group(2)))))
    return tuple(steps)


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    path: str
    data_type: str
    position: int
    is_key: bool = False
    nullable: bool = True
    max_length: int | None = None

    @property
    def spark_type(self) -> T.DataType:
        return SPARK_TYPES[self.data_type]

    @property
    def steps(self) -> tuple[Step, ...]:
        return parse_path(self.path)

    @property
    def is_text_array(self) -> bool:
        """A trailing ``[*]`` stores a scalar array as JSON text, with no fan-out."""
        return self.path.endswith("[*]")

    def groups(self) -> tuple[tuple[Step, ...], ...]:
        """The path cut at each unnest: every group but the last ends at an array.

        ``root.a[*].b[*].c`` -> ``((a,), (b,), (c,))``. A trailing ``[*]`` (scalar array
        kept as text) does not cut: ``root.tags[*]`` -> ``((tags[*],),)``.
        """
        steps = self.steps
        groups: list[tuple[Step, ...]] = []
        cur: list[Step] = []
        for i, st in enumerate(steps):
            if "*" in st.indexes and i < len(steps) - 1:
                if st.indexes[-1] != "*" or st.indexes.count("*") != 1:
                    raise ValueError(f"unsupported index mix in {self.path!r}")
                cur.append(Step(st.key, st.indexes[:-1]))
                groups.append(tuple(cur))
                cur = []
            else:
                cur.append(st)
        groups.append(tuple(cur))
        return tuple(groups)

    def unnest_prefix(self) -> tuple[tuple[Step, ...], ...]:
        """The arrays this column unnests, outermost first (each relative to its parent)."""
        return self.groups()[:-1]

    @property
    def leaf(self) -> tuple[Step, ...]:
        return self.groups()[-1]


@dataclass(frozen=True)
class TableSpec:
    """One target table of one endpoint."""

    name: str
    columns: tuple[ColumnSpec, ...]
    source_name: str = ""
    endpoints: tuple[str, ...] = ()
    entrypoint: str | None = None

    @property
    def key(self) -> tuple[str, ...]:
        return tuple(c.name for c in self.columns if c.is_key)

    @property
    def column_names(self) -> tuple[str, ...]:
        return tuple(c.name for c in self.columns)

    def column(self, name: str) -> ColumnSpec:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)

    @property
    def grain(self) -> tuple[tuple[Step, ...], ...]:
        """The arrays that set this table's row grain (the deepest unnest chain)."""
        best: tuple[tuple[Step, ...], ...] = ()
        for c in self.columns:
            p = c.unnest_prefix()
            if len(p) > len(best):
                best = p
        for c in self.columns:
            p = c.unnest_prefix()
            if p != best[: len(p)]:
                raise ValueError(f"table {self.name}: sibling arrays in {c.path}")
        return best

    def schema(self) -> T.StructType:
        return T.StructType(
            [T.StructField(c.name, c.spark_type, c.nullable and not c.is_key) for c in self.columns]
        )


@dataclass
class EndpointSpec:
    """All tables that one endpoint fills from one read of its records."""

    source_name: str
    endpoint_name: str
    entrypoint: str | None
    tables: dict[str, TableSpec] = field(default_factory=dict)


def specs_from_rows(rows) -> dict[str, TableSpec]:
    """Build table specs from rows shaped like the ``column_specs`` table."""
    by_table: dict[str, list] = {}
    for r in rows:
        by_table.setdefault(r["table_name"], []).append(r)
    out: dict[str, TableSpec] = {}
    for name, rs in by_table.items():
        rs = sorted(rs, key=lambda r: r["position"])
        seen: set[str] = set()
        cols = []
        for r in rs:
            if r["column_name"] in seen:
                continue
            seen.add(r["column_name"])
            cols.append(
                ColumnSpec(
                    name=r["column_name"],
                    path=r["json_path"],
                    data_type=r["data_type"],
                    position=int(r["position"]),
                    is_key=bool(r["is_key"]),
                    nullable=bool(r["nullable"]),
                    max_length=None if r["max_length"] is None else int(r["max_length"]),
                )
            )
        first = rs[0]
        # the entrypoint is a table setting repeated on every row; a row may lack it
        entries = Counter(r["entrypoint"] for r in rs if r["entrypoint"] is not None)
        out[name] = TableSpec(
            name=name,
            columns=tuple(cols),
            source_name=first["source_name"],
            endpoints=tuple(first["endpoint_name"].split("|")),
            entrypoint=entries.most_common(1)[0][0] if entries else None,
        )
    return out


def read_specs(spark: SparkSession, path: str) -> dict[str, TableSpec]:
    """Read table models from a ``column_specs`` table (a small configuration table)."""
    df: DataFrame = spark.read.parquet(path)
    cols = [
        "table_name", "position", "column_name", "json_path", "data_type", "is_key",
        "nullable", "source_name", "endpoint_name", "entrypoint", "max_length",
    ]
    return specs_from_rows([r.asDict() for r in df.select(*cols).distinct().collect()])


def endpoint_specs(tables: dict[str, TableSpec]) -> dict[tuple[str, str], EndpointSpec]:
    """Group table specs by the endpoints that feed them."""
    out: dict[tuple[str, str], EndpointSpec] = {}
    for t in tables.values():
        for ep in t.endpoints:
            key = (t.source_name, ep)
            e = out.setdefault(key, EndpointSpec(t.source_name, ep, t.entrypoint))
            e.tables[t.name] = t
    return out
