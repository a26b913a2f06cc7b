"""Session settings and shared working folders.

Jobs write their tables and streaming checkpoints under the shared folder the
cluster names in ``spark.checkpoint.dir``.  When a session has none (a
notebook or a unit test), a folder below ``spark.sql.warehouse.dir`` is used
and registered as the checkpoint folder.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    # Clock fields are computed from epoch values, but Parquet timestamps are
    # rendered and parsed in the session zone; pin it so text forms are UTC.
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs rely on (UTC session zone, adaptive execution)."""
    for key, value in SESSION_DEFAULTS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job tables.

    Read from ``spark.checkpoint.dir``; set only when the session has none.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.sparkContext.getCheckpointDir()
        except Exception:  # Spark Connect has no SparkContext
            configured = None
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = posixpath.join(warehouse, "_skyfold_shared")
        try:
            spark.sparkContext.setCheckpointDir(configured)
        except Exception:
            spark.conf.set("spark.checkpoint.dir", configured)
    return configured.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return posixpath.join(shared_dir(spark), "skyfold", job, uuid.uuid4().hex)


_SHIPPED_KEY = "skyfold.package.shipped"


def ship_package(spark: SparkSession) -> None:
    """Make the package importable by Python workers (as ``--py-files`` would).

    Operators that run Python on executors (``mapInPandas``, ``applyInPandas``)
    need it there.  A zip of the package is written once per session under
    the shared folder and added with ``addPyFile``.
    """
    import io
    import os
    import zipfile

    if spark.conf.get(_SHIPPED_KEY, None) == "true":
        return
    try:
        context = spark.sparkContext
    except Exception:  # Spark Connect: ship the package with the session's artifacts instead
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    target = posixpath.join(shared_dir(spark), "skyfold", "packages", f"skyfold-{uuid.uuid4().hex}.zip")
    jvm = context._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    fs = path.getFileSystem(context._jsc.hadoopConfiguration())
    out = fs.create(path, True)
    try:
        out.write(bytearray(buf.getvalue()))
    finally:
        out.close()
    context.addPyFile(target)
    spark.conf.set(_SHIPPED_KEY, "true")
