"""Session helpers: building a session and locating shared working folders."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

WORK_DIR_CONF = "spark.demoscope.workDir"


def build_session(app_name: str = "demoscope", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or reuse a session with adaptive execution switched on.

    On a cluster the master and resources come from spark-submit; the
    arguments here only serve local runs.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
        if master.startswith("local"):
            builder = builder.config("spark.driver.memory", "8g")
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    # Spark already runs one task per core; NumPy inside a task stays single-threaded.
    for var in ("OMP_NUM_THREADS", "OPENBLAS_NUM_THREADS", "MKL_NUM_THREADS"):
        builder = builder.config(f"spark.executorEnv.{var}", "1")
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    A cluster must name a shared folder there, and a missing setting raises.
    Only a local session without the setting gets a fresh local folder.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        current = spark.sparkContext.getCheckpointDir()
    if not current:
        if re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is None:
            raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
        current = tempfile.mkdtemp(prefix="demoscope-ckpt-")
    spark.sparkContext.setCheckpointDir(current)
    return current


def work_dir(spark: SparkSession, job: str) -> str:
    """A new folder for the tables one run of ``job`` writes.

    The root is ``spark.demoscope.workDir`` when set, else a folder beside
    the checkpoints, so that side tables land on shared storage.
    """
    root = spark.conf.get(WORK_DIR_CONF, None)
    if not root:
        root = os.path.join(checkpoint_dir(spark), "tables")
    return os.path.join(root, f"{job}-{uuid.uuid4().hex[:12]}")
