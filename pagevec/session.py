"""Session settings and the shared working folder.

Jobs that write intermediate or final tables put them under the folder named
by ``spark.checkpoint.dir``, which on a cluster is shared storage. Nothing is
written to a machine-local temporary folder.
"""

from __future__ import annotations

import hashlib
import io
import os
import posixpath
import re
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

# Settings every session of this library should carry: adaptive execution
# (coalescing, skew-join splitting), UTC for timestamps, and Arrow transfer.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # A token matrix of 1024 x 128 floats is 512 KiB: the reader's default of
    # 4,096 rows per batch would hold 2 GiB, 256 rows hold 128 MiB. Arrow
    # batches to Python workers are already capped at 64 MiB by Spark.
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    # Streaming dedupe keeps one key per upload id; RocksDB keeps that state
    # off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "pagevec",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the library's settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster a job cannot run without it, because its outputs must
    survive the loss of any executor. In local mode, where driver and tasks
    are one process, a new temporary folder serves if none is named.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and re.fullmatch(r"local(\[[^-]*\])?", spark.sparkContext.master):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="pagevec-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage")
    return root


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path for this application's outputs under the shared folder.

    The application id keeps concurrent applications apart, while a task or
    job retry inside one application finds its own earlier output.
    """
    app = spark.sparkContext.applicationId
    return posixpath.join(checkpoint_root(spark), "pagevec", app, *parts)


def job_path(spark: SparkSession, job: str, *inputs: str) -> str:
    """The output folder of ``job`` for the given inputs in this application.

    Inputs are hashed into the path, so the same job over other inputs gets
    its own folder, and a retry over the same inputs finds its own output.
    """
    tag = hashlib.sha1("\u001f".join(inputs).encode("utf-8")).hexdigest()[:16]
    return work_path(spark, job, tag)


def run_path(spark: SparkSession, job: str) -> str:
    """A new output folder for one run of ``job``, so that a rerun over changed tables
    never meets an earlier result."""
    return work_path(spark, job, uuid.uuid4().hex)


_SHIPPED: set[str] = set()


def _package_archive() -> bytes:
    """This package's source files as a zip archive, built in memory."""
    package_dir = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in sorted(os.walk(package_dir)):
            for name in sorted(files):
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    return buf.getvalue()


def ship_library(spark: SparkSession) -> None:
    """Make this package importable in the executors' Python workers.

    Operators that run Python on executors (Arrow batches, grouped pandas)
    call this first. The package is zipped in memory, written once per
    application into the shared folder named by ``spark.checkpoint.dir``
    and handed to ``SparkContext.addPyFile``, which fetches it on every
    executor, as ``--py-files`` would. Nothing is done when the package is
    installed on every node and the session says so
    (``spark.pagevec.installed=true``).
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED or spark.conf.get("spark.pagevec.installed", "false") == "true":
        return
    data = _package_archive()
    digest = hashlib.sha1(data).hexdigest()[:16]
    target = work_path(spark, "_lib", digest, "pagevec.zip")
    jvm = sc._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    fs = path.getFileSystem(sc._jsc.hadoopConfiguration())
    if not fs.exists(path):
        out = fs.create(path, True)
        try:
            out.write(bytearray(data))
        finally:
            out.close()
    sc.addPyFile(target)
    _SHIPPED.add(sc.applicationId)
