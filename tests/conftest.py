import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from shredline.session import configure


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="shredline-tests-")
    s = (
        SparkSession.builder.master("local[4]")
        .appName("shredline-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.checkpoint.dir", os.path.join(work, "checkpoints"))
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    configure(s)
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_dir():
    """The folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    d = os.environ.get("TEST_DATA_DIR")
    if not d:
        pytest.skip("TEST_DATA_DIR is not set")
    return d


def pages_frame(spark, rows):
    """A landed page table from (page_id, endpoint, run_id, chain_id, page_no, url, status, body, fetched_at)."""
    from datetime import datetime, timedelta

    base = datetime(2026, 12, 1, 2, 0, 0)
    full = []
    for r in rows:
        page_id, endpoint, run_id, chain_id, page_no, url, status, body = r[:8]
        fetched = r[8] if len(r) > 8 else base + timedelta(seconds=page_id)
        full.append((page_id, "src", endpoint, chain_id, f"chain{chain_id}", run_id, page_no, "GET", url, None,
                     status, fetched, fetched + timedelta(seconds=30), body))
    schema = ("page_id long, source_name string, endpoint_name string, chain_id long, chain_key string, "
              "run_id long, page_no long, method string, url string, request_body string, status int, "
              "fetched_at timestamp, landed_at timestamp, body string")
    return spark.createDataFrame(full, schema)
