"""Spark session helpers and the shared working folder for written tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

WORK_DIR_KEY = "spark.fieldcast.workDir"


def build_session(master: str = "local[8]", app_name: str = "fieldcast",
                  shuffle_partitions: int = 8, driver_memory: str = "8g") -> SparkSession:
    """A session configured for these jobs: adaptive execution with skew-join splitting,
    UTC session time and no web UI."""
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", driver_memory)
        .getOrCreate()
    )


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    It is the session's checkpoint folder (``spark.checkpoint.dir`` or the one set on the
    SparkContext), so on a cluster it lies on storage every executor can reach. Only when a
    session has none, as in a local test run, a fresh folder is made and registered as the
    checkpoint folder."""
    configured = spark.conf.get(WORK_DIR_KEY, None)
    if configured:
        return configured
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on storage shared by all executors")
        root = tempfile.mkdtemp(prefix="fieldcast-")
        sc.setCheckpointDir(root)
    spark.conf.set(WORK_DIR_KEY, root)
    return root


def fresh_path(spark: SparkSession, name: str, base: str | None = None) -> str:
    """A new, unused folder path for one written table of this run."""
    root = base or work_dir(spark)
    return os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}")


def write_table(df: DataFrame, name: str, output_dir: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet under a fresh folder and return the table read back.

    Writing cuts the lineage, so later jobs start from the stored table."""
    spark = df.sparkSession
    path = fresh_path(spark, name, output_dir)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
