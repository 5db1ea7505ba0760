"""Session helpers: a tuned SparkSession and the shared folders jobs may write to."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock for TIMESTAMP_NTZ arithmetic, adaptive
# execution for runtime coalescing and skew splitting, Arrow for the grouped pandas functions.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

STORE_CONF = "spark.loadlens.store.dir"


def build_session(master: str | None = None, app_name: str = "loadlens",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the cluster in ``spark.checkpoint.dir``.

    Raises when the session names none: lineage cuts and snapshots must land on storage every
    executor can reach, so the caller has to configure it.
    """
    current = spark.sparkContext.getCheckpointDir()
    value = spark.conf.get("spark.checkpoint.dir", None) or current
    if not value:
        raise RuntimeError("spark.checkpoint.dir is not set; configure a shared folder for checkpoints")
    if not current:
        spark.sparkContext.setCheckpointDir(value)
    return value


def store_dir(spark: SparkSession) -> str:
    """Root folder for tables the jobs write (run records, snapshots, saved models).

    ``spark.loadlens.store.dir`` wins when set; otherwise a folder under the checkpoint folder.
    """
    value = spark.conf.get(STORE_CONF, None)
    if value:
        return value
    return os.path.join(checkpoint_dir(spark), "loadlens-store")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever filesystem its URI names (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def file_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of what lies in ``folder``; none if it does not exist."""
    if not path_exists(spark, folder):
        return []
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    found = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(hpath)
    return [file.getPath().getName() for file in found]


def qualified_path(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme and host that Spark would read it from, and no slash at its end."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(hpath).toString().rstrip("/")


def new_output_dir(spark: SparkSession, kind: str) -> str:
    """A fresh, never-reused folder under the store root for one job's output."""
    return os.path.join(store_dir(spark), kind, uuid.uuid4().hex)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (for grouped pandas functions).

    Zips the package once per application into the shared store folder (through the Hadoop
    filesystem API, so any filesystem the cluster uses works) and adds it with ``addPyFile``,
    which distributes it to every executor.
    """
    import io
    import zipfile

    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg_dir):
            for name in sorted(files):
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.join("loadlens", os.path.relpath(full, pkg_dir)))
    target = os.path.join(new_output_dir(spark, "pyfiles"), "loadlens.zip")
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(target)
    out = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(hpath, True)
    try:
        out.write(bytearray(buf.getvalue()))
    finally:
        out.close()
    spark.sparkContext.addPyFile(target)
    _SHIPPED.add(app)
