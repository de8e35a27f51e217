import pytest
from shredline.sources.specs import ColumnSpec, Step, TableSpec, parse_path


def col(name, path, t="bigint", pos=1, key=False, nullable=False, max_length=None):
    return ColumnSpec(name, path, t, pos, key, nullable, max_length)


def test_parse_path_forms():
    assert parse_path("root.a.b") == (Step("a"), Step("b"))
    assert parse_path("root.a[0].b") == (Step("a", ("0",)), Step("b"))
    assert parse_path("root.a[*].b[*].c") == (Step("a", ("*",)), Step("b", ("*",)), Step("c"))


def test_trailing_star_is_text_not_unnest():
    c = col("tags", "root.tags[*]", "string")
    assert c.is_text_array
    assert c.unnest_prefix() == ()


def test_grain_is_deepest_unnest():
    t = TableSpec("t", (
        col("invoice_id", "root.invoice_id", key=True),
        col("line", "root.lines[*].id", pos=2, key=True),
        col("txn", "root.lines[*].txns[*].id", pos=3, key=True),
    ))
    assert [tuple(s.key for s in g) for g in t.grain] == [("lines",), ("txns",)]
