"""Spark session helpers and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC calendar days, AQE for runtime re-planning
# (partition coalescing, skew splitting, size-checked broadcast), Arrow for the
# few Python stages.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "navlake", master: str | None = None,
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    It is the cluster's ``spark.checkpoint.dir``. A local session without one
    gets a fresh private folder; on a cluster, whose machines don't share such
    a folder, the setting is required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if sc.master.startswith("local-cluster") or not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
    local = tempfile.mkdtemp(prefix="navlake-")
    sc.setCheckpointDir(local)
    spark.conf.set("spark.checkpoint.dir", local)
    return sc.getCheckpointDir().rstrip("/") if sc.getCheckpointDir() else local


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder name under the work root for one run's output."""
    root = work_root(spark)
    return f"{root}/{label}-{uuid.uuid4().hex[:12]}"


def strip_scheme(path: str) -> str:
    """Local filesystem path for a ``file:`` URI; other paths unchanged."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.normpath(path) if path.startswith("/") else path


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers of ``spark``'s cluster.

    Zips the package once per application into the shared work folder and
    adds it with ``addPyFile``, as ``spark-submit --py-files`` would. Needed
    by the few stages that run Python code (fetch, pairwise statistics,
    XIRR); a package already installed on the workers is unaffected.
    """
    import shutil

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    target = strip_scheme(fresh_folder(spark, "pyfiles"))
    os.makedirs(target, exist_ok=True)
    archive = shutil.make_archive(os.path.join(target, "navlake"), "zip",
                                  root_dir=os.path.dirname(package_dir), base_dir="navlake")
    sc.addPyFile(archive)
    _SHIPPED.add(app)


def ship_by_value(module_name: str) -> None:
    """Serialise a module's functions and classes by value when Spark ships them to Python workers.

    Used by the modules that run code in Python workers (fetch, pairwise
    statistics, XIRR), so workers need not have this package installed.
    """
    import sys

    from pyspark import cloudpickle

    module = sys.modules[module_name]
    if module_name not in _SHIPPED:
        cloudpickle.register_pickle_by_value(module)
        _SHIPPED.add(module_name)


_SHIPPED: set[str] = set()
