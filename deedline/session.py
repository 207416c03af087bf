"""Spark session settings used by the command line, the tests and the examples.

On a cluster the session comes from the submitter; ``checkpoint_dir`` then reads the
shared folder named by ``spark.checkpoint.dir`` and never invents a local one.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "deedline") -> SparkSession:
    """A local session for development and tests (UI off, UTC, AQE on)."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for k, v in DEFAULT_CONF.items():
        builder = builder.config(k, v)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", os.environ.get("DEEDLINE_DRIVER_MEMORY", "8g"))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is the folder named by ``spark.checkpoint.dir``. A local session without that
    setting (tests, a laptop) gets a fresh temporary folder, once per session; a cluster
    without it is an error, because executors cannot share a machine-local folder.
    """
    context = spark.sparkContext
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        if context.getCheckpointDir() is None:
            context.setCheckpointDir(value)
        return value.rstrip("/")
    if context.getCheckpointDir() is None:
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="deedline-ckpt-"))
    return context.getCheckpointDir().rstrip("/")
