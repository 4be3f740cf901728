"""Spark session settings the jobs are designed for.

On a cluster the session usually exists already and its settings come from
the deployment; ``configure`` only fills in what the jobs rely on and is not
set yet. ``checkpoint_dir`` reads the shared checkpoint folder the cluster
names in ``spark.checkpoint.dir``; tests set their own.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the jobs depend on for correctness or plan quality.
REQUIRED = {
    # Epoch-millisecond times are rendered as UTC timestamps.
    "spark.sql.session.timeZone": "UTC",
}

# Adaptive execution: coalesce small shuffle partitions, split skewed join
# partitions (hot sids such as the '-' placeholder), and switch a join to a
# broadcast only when the runtime size of one side is known to be small.
ADAPTIVE = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64MB",
}


def configure(spark: SparkSession, overrides: dict[str, str] | None = None) -> SparkSession:
    """Apply the settings above where the session does not set them yet."""
    for key, value in {**REQUIRED, **ADAPTIVE, **(overrides or {})}.items():
        if key in REQUIRED or (overrides is not None and key in overrides):
            spark.conf.set(key, value)
        elif spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def local_session(cores: int = 8, shuffle_partitions: int | None = None, app: str = "adledger") -> SparkSession:
    """A local session for development and tests (UI off, small shuffles)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.driver.memory", "8g")
        .config("spark.sql.session.timeZone", "UTC")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return configure(spark)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep streaming state write under it, so it must
    be storage every executor can reach; there is no local fallback.
    """
    value = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder on shared storage")
    return value
