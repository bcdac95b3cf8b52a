"""Session helpers: shared working folder, fresh run folders and a tuned local session."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def workspace_dir(spark: SparkSession) -> str:
    """The shared folder for tables this library writes and for checkpoints, which the session
    names in ``spark.checkpoint.dir``. All executors must see it."""
    path = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getConf().get(CHECKPOINT_CONF)
    if not path:
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by all executors")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder under the workspace for one run of ``job``."""
    return f"{workspace_dir(spark)}/catfold/{job}/{uuid.uuid4().hex}"


def local_session(work_dir: str, cores: int = 8, app: str = "catfold") -> SparkSession:
    """A local session tuned for small inputs: few shuffle partitions, AQE on, UI off. Jobs
    write below ``work_dir``."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config(CHECKPOINT_CONF, work_dir)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
