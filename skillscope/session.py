"""Session helpers: a tuned local session and the shared output folder."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job relies on: AQE re-plans joins and coalesces shuffles at
# runtime and splits skewed join partitions; UTC keeps dates stable.
JOB_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "skillscope") -> SparkSession:
    """A local session for tests and single-machine runs."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
    )
    for key, value in JOB_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by spark.checkpoint.dir.

    Written tables and checkpoints live there, so they survive the loss of an
    executor. The setting comes from the cluster; a job never invents one.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if path:
            spark.sparkContext.setCheckpointDir(path)
            path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return path.rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Root of the tables a job writes.

    ``spark.skillscope.warehouse`` overrides it; otherwise the tables go into a
    ``warehouse`` folder beside the checkpoints. Spark keeps each session's
    checkpoints in a sub-folder of its own; the tables lie above it, where the
    next session finds them.
    """
    root = spark.conf.get("spark.skillscope.warehouse", None)
    return (root or checkpoint_root(spark).rpartition("/")[0] + "/warehouse").rstrip("/")
