"""Session settings the jobs rely on, and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

WORK_SUBDIR = "shredline"


def configure(spark: SparkSession) -> SparkSession:
    """Pin the settings every job depends on.

    Timestamps are compared and reported in UTC, and JSON objects with a repeated
    key keep the last value instead of failing the parse.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    ship_package(spark)
    return spark


#: By application: the folder of its archive, which executors may fetch as long as it runs.
_SHIPPED: dict[str, tempfile.TemporaryDirectory] = {}


def ship_package(spark: SparkSession) -> None:
    """Send this package's modules to the Python workers, once per application.

    Functions that run in workers import the package there, and a worker does not see the
    folders on the path of the process that submits the job.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    package = Path(__file__).resolve().parent
    _SHIPPED[app] = tempfile.TemporaryDirectory(prefix="shredline-")
    archive = os.path.join(_SHIPPED[app].name, "shredline-modules.zip")
    with zipfile.ZipFile(archive, "w") as out:
        for module in sorted(package.rglob("*.py")):
            out.write(module, module.relative_to(package.parent))
    spark.sparkContext.addPyFile(archive)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A cluster names a shared folder there, and every job writes its stage tables,
    snapshots and streaming checkpoints beneath it. When the setting is absent (a
    local session, as in tests) a fresh folder is made and set.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    path = tempfile.mkdtemp(prefix="shredline-")
    sc.setCheckpointDir(path)
    spark.conf.set("spark.checkpoint.dir", path)
    return path


#: Folders made by this application; nothing else is ever removed.
_MADE: set[str] = set()


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one job run."""
    root = checkpoint_root(spark)
    path = f"{root}/{WORK_SUBDIR}/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    _MADE.add(path)
    return path


def drop_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder beneath one that :func:`run_folder` made in this application."""
    if not any(path.startswith(made + "/") for made in _MADE):
        raise ValueError(f"not made by this application: {path}")
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
