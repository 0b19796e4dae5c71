"""Session helpers: settings of all jobs, shared work folders and local sessions."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def use_job_settings(spark: SparkSession) -> None:
    """Set what all jobs rely on: UTC, and JSON objects that may repeat a key.

    Calendar days, hours and timestamp text in this package are UTC; the
    session zone decides how Spark renders and truncates timestamps.  Of a
    repeated key the last value counts, as in most JSON parsers.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def _configured_root(spark: SparkSession) -> str | None:
    try:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
        if root:
            return root
    except Exception:
        pass
    try:
        return spark.conf.get("spark.checkpoint.dir") or None
    except Exception:
        return None


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Streaming checkpoints, offline topics and landed tables written by jobs in
    this package live below it, so every executor and a restarted driver see
    the same files.  On a cluster the setting is required: a machine-local
    temporary folder would not survive the loss of an executor.  A local-mode
    session without it (a laptop run) gets a fresh temporary folder, recorded
    in the session so later jobs reuse it.
    """
    root = _configured_root(spark)
    if not root:
        if not spark.conf.get("spark.master", "").startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder for job state")
        root = tempfile.mkdtemp(prefix="gaugeflow-")
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder below the shared root for one run of ``job``."""
    return f"{shared_root(spark)}/gaugeflow/{job}-{uuid.uuid4().hex[:12]}"


def local_session(app: str = "gaugeflow", cores: str = "*", checkpoint_dir: str | None = None) -> SparkSession:
    """A local session with the settings the jobs expect (tests and local runs)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    use_job_settings(spark)
    spark.sparkContext.setLogLevel("ERROR")
    return spark
