"""Text helpers: person-name normalisation and URL building."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_SPACES = re.compile(r"\s+")


def normalize_name_value(s: str | None) -> str | None:
    """NFC, trimmed, inner white space as one space, full Unicode case folding."""
    if s is None:
        return None
    s = unicodedata.normalize("NFC", s)
    s = _SPACES.sub(" ", s.strip())
    return s.casefold()


@F.pandas_udf(T.StringType())
def _normalize_name(s: pd.Series) -> pd.Series:
    return s.map(normalize_name_value, na_action="ignore")


def normalized_name(c: Column) -> Column:
    """A person's name with spacing, case and Unicode composition made uniform.

    Spark has no NFC normalisation or full case folding (``ß`` -> ``ss``), so this is
    an Arrow-batched pandas UDF; it touches one short string per row.
    """
    return _normalize_name(c)


def trim_space(c: Column) -> Column:
    """Text without surrounding white space of any kind (tabs and Unicode spaces too)."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


# Bytes left as they are in a URL component; every other byte is %XX (uppercase hex).
URL_SAFE = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-._~"


def url_component(c: Column) -> Column:
    """Percent-encode a value for a URL path or query (space as ``%20``).

    ``url_encode`` follows form encoding (space as ``+``, ``~`` escaped), so its result
    is adjusted to the component rules: ``+`` -> ``%20`` and ``%7E`` -> ``~``. A literal
    plus was already escaped to ``%2B``, so the swap is safe.
    """
    enc = F.url_encode(c)
    enc = F.replace(enc, F.lit("+"), F.lit("%20"))
    enc = F.replace(enc, F.lit("%7E"), F.lit("~"))
    return F.replace(enc, F.lit("*"), F.lit("%2A"))
