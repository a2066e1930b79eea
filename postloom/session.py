"""Spark session settings tuned for these jobs. They do not affect the jobs' results."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Adaptive query execution picks broadcast joins by runtime size and splits skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join when every partition of the lookup table is below this size, which
    # avoids sorting the invoice lines.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Rows are several times larger in memory than in Parquet, which matters for broadcasts.
    "spark.sql.sources.fileCompressionFactor": "3",
    # A megabyte of Parquet holds about 60,000 lines, enough to justify a task on an idle core.
    "spark.sql.files.openCostInBytes": "1m",
    # Above 2,000 partitions, Spark would otherwise average shuffle block sizes and hide the skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Late invoice lines are never dropped, so streaming state is unbounded and must be kept on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # A job has more distinct stages than the codegen cache holds by default.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session. The master and resources are left to `spark-submit`.

    In local mode, shuffles use one partition per core unless the partition count is set explicitly.
    """
    settings = {**DEFAULT_SPARK_CONF, **(overrides or {})}
    spark = SparkSession.builder.appName("postloom").config(map=settings).getOrCreate()
    sc = spark.sparkContext
    if sc.master.startswith("local") and not sc.getConf().contains(
        SHUFFLE_PARTITIONS_SETTING
    ):
        spark.conf.set(SHUFFLE_PARTITIONS_SETTING, sc.defaultParallelism)
    return spark
