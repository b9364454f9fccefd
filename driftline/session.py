"""Build a SparkSession tuned for the jobs. The jobs also run on any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Static settings that cannot be changed after the session is created.
_STARTUP_CONF = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column makes wide expressions slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Defaults that apply unless the cluster or the caller overrides them.
_DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # Quotes and headlines compress well, so even a file of a few megabytes is worth splitting.
    "spark.sql.files.openCostInBytes": str(256 << 10),
    # Hashing text takes far longer than shuffling it, so small partitions are still worth a task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": str(256 << 10),
    # The headline streams keep state for every story, which can outgrow the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app_name: str = "driftline", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``settings`` override all other configuration."""
    builder = SparkSession.builder.appName(app_name).config(
        map=_STARTUP_CONF | dict(settings or {})
    )
    spark = builder.getOrCreate()
    defaults = dict(_DEFAULT_CONF)
    if spark.sparkContext.master.startswith("local"):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
