"""SparkSession setup with the recommended configuration for these jobs."""

from __future__ import annotations

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

# Clean up unreferenced checkpoints and skip per-column stack trace capture when building plans.
STARTUP_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(app_name: str = "twinsift") -> SparkSession:
    """Get or create the SparkSession. ``spark-submit`` and cluster settings take precedence."""
    # The submitted configuration is only readable once the JVM has started.
    SparkContext._ensure_initialized()
    startup_conf = {
        key: SparkConf().get(key, value) for key, value in STARTUP_SETTINGS.items()
    }
    spark = (
        SparkSession.builder.appName(app_name).config(map=startup_conf).getOrCreate()
    )
    existing_conf = spark.sparkContext.getConf()
    for setting, value in RECOMMENDED_SETTINGS.items():
        if not existing_conf.contains(setting):
            spark.conf.set(setting, value)
    return spark
