"""Row fingerprints, so later loads can skip rows that did not change.

Two forms:

* :func:`row_text` / :func:`row_hash` (default): every column in ascending name order
  as ``N`` for NULL or ``V<byte length>:<text>``, concatenated, then MD5. The length
  prefix keeps NULL apart from empty text and a ``|`` inside a value apart from a
  separator. Pure JVM expressions.
* :func:`compat_text` / :func:`compat_hash`: the original service's form, ``''`` for
  NULL, ``True``/``False`` for booleans, joined by ``|``, digested with XXH128 (seed 0).
  Spark has no XXH3, so the digest is an Arrow-batched pandas UDF over ``xxhash``.
"""

from __future__ import annotations

from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def value_text(c: Column, dtype: T.DataType) -> Column:
    """Canonical text of a value: strings as is, integers in decimal, booleans
    ``true``/``false``, timestamps as UTC ISO text with microseconds."""
    if isinstance(dtype, T.BooleanType):
        return F.when(c, F.lit("true")).when(~c, F.lit("false"))
    if isinstance(dtype, T.TimestampType):
        return F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
    if isinstance(dtype, T.BinaryType):
        return F.hex(c)
    return c.cast("string")


def row_text(df: DataFrame, columns: Iterable[str]) -> Column:
    fields = {f.name: f.dataType for f in df.schema.fields}
    parts = []
    for name in sorted(columns):
        txt = value_text(F.col(name), fields[name])
        parts.append(
            F.when(txt.isNull(), F.lit("N")).otherwise(
                F.concat(F.lit("V"), F.octet_length(txt).cast("string"), F.lit(":"), txt)
            )
        )
    return F.concat(*parts) if parts else F.lit("")


def row_hash(df: DataFrame, columns: Iterable[str]) -> Column:
    """Lowercase hex MD5 of :func:`row_text`."""
    return F.md5(F.encode(row_text(df, columns), "UTF-8"))


def row_hash_bytes(df: DataFrame, columns: Iterable[str]) -> Column:
    """The 16-byte digest, as stored beside staged rows (``etl_row_hash``)."""
    return F.unhex(row_hash(df, columns))


def with_row_hash(df: DataFrame, columns: Iterable[str], name: str = "etl_row_hash") -> DataFrame:
    return df.withColumn(name, row_hash_bytes(df, list(columns)))


def _compat_value(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.BooleanType):
        txt = F.when(c, F.lit("True")).when(~c, F.lit("False"))
    elif isinstance(dtype, T.TimestampType):
        txt = F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSSXXX")
    else:
        txt = c.cast("string")
    return F.coalesce(txt, F.lit(""))


def compat_text(df: DataFrame, columns: Iterable[str]) -> Column:
    fields = {f.name: f.dataType for f in df.schema.fields}
    return F.concat_ws("|", *[_compat_value(F.col(n), fields[n]) for n in sorted(columns)])


@F.pandas_udf(T.StringType())
def _xxh128_hex(s: pd.Series) -> pd.Series:
    import xxhash

    return s.map(lambda v: xxhash.xxh3_128_hexdigest(v.encode("utf-8")), na_action="ignore")


def compat_hash(df: DataFrame, columns: Iterable[str]) -> Column:
    """32 lowercase hex digits of XXH128 over :func:`compat_text`."""
    return _xxh128_hex(compat_text(df, columns))
