import datetime as dt

import pytest
from pyspark.sql import functions as F

from shredline.functions.coerce import coerce_sql


CASES = [
    # (json value, type, expected value, expected error)
    ('"1"', "bigint", 1, False),
    ("1.5", "bigint", None, True),
    ('"1.0"', "bigint", 1, False),
    ('"40.0"', "bigint", 40, False),
    ("40.0", "bigint", 40, False),
    ('"abc"', "bigint", None, True),
    ("true", "bigint", 1, False),
    ("1", "string", None, True),
    ('{"a": 1}', "string", None, True),
    ('"x"', "string", "x", False),
    ('""', "string", "", False),
    ("2", "boolean", None, True),
    ('"on"', "boolean", True, False),
    ('"OFF"', "boolean", False, False),
    ('" yes "', "boolean", True, False),
    ("0", "boolean", False, False),
    ('"maybe"', "boolean", None, True),
    ('"12.5"', "double", 12.5, False),
    ("3", "double", 3.0, False),
    ('"x1"', "double", None, True),
    ("null", "double", None, False),
    ('"2024-01-01T02:00:00+02:00"', "timestamp", dt.datetime(2024, 1, 1, 0, 0), False),
    ('"2024-01-01T00:00:00Z"', "timestamp", dt.datetime(2024, 1, 1, 0, 0), False),
    ('"2024-01-01T00:00:00.250Z"', "timestamp", dt.datetime(2024, 1, 1, 0, 0, 0, 250000), False),
    ('"yesterday"', "timestamp", None, True),
]


@pytest.mark.parametrize("raw,dtype,value,error", CASES)
def test_lax_coercion(spark, raw, dtype, value, error):
    df = spark.createDataFrame([(f'{{"v": {raw}}}',)], "body string").select(F.parse_json("body").alias("doc"))
    v, e = coerce_sql("try_variant_get(doc, '$.v', 'variant')", dtype)
    got = df.select(F.expr(v).alias("v"), F.expr(e).alias("e")).first()
    if dtype == "timestamp" and got["v"] is not None:
        # sessions run in UTC; compare the wall-clock value
        assert got["v"].replace(tzinfo=None) == value
    else:
        assert got["v"] == value
    assert got["e"] is error


def test_missing_path_is_null_without_error(spark):
    df = spark.createDataFrame([("{}",)], "body string").select(F.parse_json("body").alias("doc"))
    v, e = coerce_sql("try_variant_get(doc, '$.v', 'variant')", "bigint")
    got = df.select(F.expr(v).alias("v"), F.expr(e).alias("e")).first()
    assert got["v"] is None and got["e"] is False
