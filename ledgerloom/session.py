"""Spark session settings."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Jobs rely on adaptive query execution (AQE) to split skewed partitions and coalesce small ones.
ADAPTIVE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}

SESSION_SETTINGS = {
    **ADAPTIVE_SETTINGS,
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording the Python call site of every column costs more than building the plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs in the same session share many stages, so keep their generated code cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session for the jobs. ``master`` defaults to the spark-submit setting."""
    builder = SparkSession.builder.appName("ledgerloom")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def enable_adaptive_execution(spark: SparkSession) -> None:
    """Apply the AQE settings to an existing session."""
    for name, value in ADAPTIVE_SETTINGS.items():
        spark.conf.set(name, value)


def shuffle_tasks(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before AQE coalesces small ones."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def create_session_with_shuffle_partitions(
    spark: SparkSession, num_partitions: int
) -> SparkSession:
    """Create a session on the same SparkContext with ``num_partitions`` shuffle partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", num_partitions)
    return session
