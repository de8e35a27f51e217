"""Column expressions that read declared JSON paths out of a variant.

All of these stay in the JVM: a path becomes ``variant_get`` with a ``$``-path and an
unnest becomes ``posexplode`` over ``array<variant>``.
"""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..sources.specs import Step


def _key_path(key: str) -> str:
    if key == "":
        return ""
    if key.isidentifier():
        return "." + key
    return "[" + json.dumps(key) + "]"


def steps_to_jsonpath(steps: tuple[Step, ...]) -> str:
    """``(a, b[0], c)`` -> ``$.a.b[0].c``. ``[*]`` is not allowed here."""
    out = "$"
    for st in steps:
        out += _key_path(st.key)
        for ix in st.indexes:
            if ix == "*":
                raise ValueError("an unnest cannot be read as one value")
            out += f"[{ix}]"
    return out


def dotted_to_jsonpath(path: str | None) -> str:
    """An entrypoint such as ``data.characters.results`` -> ``$.data.characters.results``."""
    if not path:
        return "$"
    out = "$"
    for part in path.split("."):
        out += _key_path(part)
    return out


def value_at(v: Column, jsonpath: str) -> Column:
    """The variant at a path; SQL NULL when missing, a variant null for JSON null."""
    if jsonpath == "$":
        return v
    return F.try_variant_get(v, jsonpath, "variant")


def array_at(v: Column, jsonpath: str) -> Column:
    """The array at a path as ``array<variant>``; NULL when absent or not an array."""
    return F.try_variant_get(v, jsonpath, "array<variant>")


def is_object(v: Column) -> Column:
    """True when the variant is a JSON object (cheap: no schema is built)."""
    return F.try_variant_get(v, "$", "struct<>").isNotNull()

