"""Exact deduplication that shuffles only texts that may repeat.

Pass one hashes each normalised text to a cell of a Bloom filter and marks the cells that
were hit more than once; only cell numbers are exchanged. Pass two reads the texts again
against the marked cells: a text whose cell was hit once is unique and passes straight
through, and only the others meet by their SHA-256 digest. The filter has a fixed size.
With more texts than cells, more unique ones are compared than need be, but the result
stays exact.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Cells of the filter, one bit each (32 MB). Take about 8 or more for each document.
FILTER_CELLS = 1 << 28
#: Cells per bitmap of ``bitmap_construct_agg``.
BITMAP = 32768

GROUP_COLUMNS = ("keep_id", "group_size", "kept", "text_sha256")


def normalised(text: Column) -> Column:
    """The text with A-Z in lower case and all else as it is; null becomes empty."""
    text = F.coalesce(text, F.lit(""))
    ascii_only = F.octet_length(text) == F.length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def _repeated_cells(cells: DataFrame) -> DataFrame:
    """Bitmaps of the cells that more than one row hits: at most FILTER_CELLS / 8 bytes."""
    return (
        cells.groupBy("cell").agg(F.count("*").alias("n")).where("n > 1")
        .groupBy(F.expr(f"cell div {BITMAP}").alias("block"))
        .agg(F.bitmap_construct_agg(F.col("cell") % BITMAP).alias("bitmap"))
    )


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                carry: list[str] | None = None, filter_cells: int = FILTER_CELLS) -> DataFrame:
    """Every row with its group of equal texts; of each group the row with the largest id stays.

    Adds ``keep_id`` (id of the row that stays), ``group_size``, ``kept`` and ``text_sha256``
    to the columns in ``carry`` (default: all); input columns with these names are replaced.
    A null text equals an empty one. A null id is smaller than any other. Where rows share
    the largest id, a hash of the carried columns decides, and of rows that are alike in
    full exactly one is kept. An empty table gives no rows.
    """
    carry = [c for c in (carry or docs.columns) if c not in GROUP_COLUMNS]
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in carry]).alias("row"), F.col(id_col).alias("id"),
        F.sha2(normalised(F.col(text_col)).cast("binary"), 256).alias("sha"),
    ).withColumn("cell", F.pmod(F.xxhash64("sha"), F.lit(filter_cells)))
    # bounded by the filter's fixed size, whatever the number of documents
    marked = F.broadcast(_repeated_cells(rows.select("cell")))
    byte = F.conv(F.hex(F.expr(f"substring(bitmap, cast(cell % {BITMAP} div 8 as int) + 1, 1)")), 16, 10).cast("int")
    tested = rows.withColumn("block", F.expr(f"cell div {BITMAP}")).join(marked, "block", "left").withColumn(
        "suspect", F.coalesce(byte.bitwiseAND(F.expr("shiftleft(1, cast(cell % 8 as int))")) != 0, F.lit(False)))

    unique = tested.where(~F.col("suspect")).select(
        "row.*", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), F.col("sha").alias("text_sha256"))

    suspects = tested.where("suspect").select("row", "id", "sha", F.xxhash64("row").alias("tie"))
    groups = (
        suspects.groupBy("sha", "id", "tie").agg(F.count("*").alias("alike"))
        .groupBy("sha").agg(F.max(F.struct("id", "tie", "alike")).alias("top"), F.sum("alike").alias("group_size"))
    )
    met = suspects.join(groups, "sha").withColumn("first", F.expr("id <=> top.id and tie = top.tie"))
    result = ["row.*", F.col("top.id").alias("keep_id"), "group_size", "kept", F.col("sha").alias("text_sha256")]
    compared = met.where("not first or top.alike = 1").withColumn("kept", F.col("first")).select(*result)
    # rows alike in full: folded into one with their number, then dealt out again, one of them kept
    alike = (
        met.where("first and top.alike > 1").groupBy("sha")
        .agg(F.first("row").alias("row"), F.first("top").alias("top"), F.first("group_size").alias("group_size"))
        .withColumn("copy", F.explode(F.expr("sequence(1, top.alike)")))
        .withColumn("kept", F.col("copy") == 1).select(*result)
    )
    return unique.unionByName(compared).unionByName(alike)


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows that stay, with the columns of ``docs``."""
    groups = docs.select(F.struct("*").alias("document"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return copy_groups(groups, "id", "text", ["document"]).where("kept").select("document.*")
