"""Spark session setup for the CLI."""

from pyspark.sql import SparkSession

# Static configs that cannot be changed after startup. Every micro-batch builds the same dozen
# plans, so cache their generated code and disable Python call-site capture for expressions.
STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def get_or_create_session(
    app_name: str, builder: SparkSession.Builder | None = None
) -> SparkSession:
    """Return the active session, or create one with the library's defaults."""
    if active_session := SparkSession.getActiveSession():
        return active_session
    spark = (
        (builder or SparkSession.builder)
        .appName(app_name)
        .config(map=STARTUP_CONFIG)
        .getOrCreate()
    )
    context = spark.sparkContext
    if context.master.startswith("local") and not context.getConf().contains(
        SHUFFLE_PARTITIONS
    ):
        spark.conf.set(SHUFFLE_PARTITIONS, context.defaultParallelism)
    return spark
