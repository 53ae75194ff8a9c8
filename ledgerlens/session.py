"""Session settings and storage locations.

Iterative jobs cut their lineage with reliable checkpoints in the folder the
cluster names in ``spark.checkpoint.dir``; job outputs go under
``spark.ledgerlens.output.dir`` or, when that is unset, a ``ledgerlens-tables``
folder beside the checkpoints.  Only a local session falls back to a fresh
temporary folder when neither is configured.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.ledgerlens.output.dir"


def build_session(app: str = "ledgerlens", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings the jobs assume: UTC, ANSI, adaptive execution."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder, set on the context if only configured.

    Reads ``spark.checkpoint.dir`` from the session.  A local session without
    one gets a fresh temporary folder; a cluster session without one is an
    error, because a machine-local folder would not survive a lost executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not configured:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running iterative jobs")
        configured = tempfile.mkdtemp(prefix="ledgerlens-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def output_root(spark: SparkSession) -> str:
    """Root folder for tables written by the jobs."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get("spark.checkpoint.dir")
    if not base and spark.sparkContext.getCheckpointDir():
        # The context appends a folder of its own to the one that was set.
        base = spark.sparkContext.getCheckpointDir().rstrip("/").rpartition("/")[0]
    if not base:
        if not _is_local(spark):
            raise RuntimeError(f"set {OUTPUT_DIR_CONF} or spark.checkpoint.dir to a shared folder")
        base = tempfile.mkdtemp(prefix="ledgerlens-out-")
        spark.conf.set(OUTPUT_DIR_CONF, f"{base}/ledgerlens-tables")
    return f"{base.rstrip('/')}/ledgerlens-tables"


def dataset_output_dir(spark: SparkSession, data_dir: str, job: str) -> str:
    """Stable output folder of ``job`` for the input folder ``data_dir``.

    Outputs are keyed by the input location so that runs over different data
    sets never mix their stored tables, while a rerun over the same input
    finds (and replaces or extends) what the previous run stored.
    """
    key = hashlib.sha1(os.path.abspath(data_dir).encode("utf-8")).hexdigest()[:16]
    return f"{output_root(spark)}/{key}/{job}"
