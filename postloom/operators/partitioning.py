"""Hot-key and broadcast thresholds, and partitioning for rows that are expensive to process."""

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame

from postloom.storage import materialize, materialize_in_buckets

# A key with more rows than this session setting allows is hot, and is split over several tasks.
MAX_ROWS_PER_KEY_SETTING = "spark.postloom.maxRowsPerKey"
DEFAULT_MAX_ROWS_PER_KEY = 100_000


def max_rows_per_key(rows: DataFrame) -> int:
    """Return the row count above which a key is considered hot."""
    return int(
        rows.sparkSession.conf.get(
            MAX_ROWS_PER_KEY_SETTING, str(DEFAULT_MAX_ROWS_PER_KEY)
        )
    )


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether the table's file-based size estimate is within the broadcast threshold."""
    return (
        _estimate_size_in_bytes(table)
        <= _get_sql_conf(table).autoBroadcastJoinThreshold()
    )


def has_split_per_core(scan: DataFrame) -> bool:
    """Return whether a scan has enough files or bytes for at least one input split per core."""
    num_cores = scan.sparkSession.sparkContext.defaultParallelism
    is_large = (
        _estimate_size_in_bytes(scan)
        >= num_cores * _get_sql_conf(scan).filesMaxPartitionBytes()
    )
    return is_large or len(scan.inputFiles()) >= num_cores


def measured(table: DataFrame) -> DataFrame:
    """Materialize a table for accurate size statistics, unless it is already broadcastable.

    Intended for tables that are far smaller than their inputs. With an inflated estimate, Spark
    would shuffle the other side of a join before discovering that it could broadcast this one.
    """
    return table if fits_broadcast(table) else materialize(table)


def coalesce_if_small(table: DataFrame) -> DataFrame:
    """Coalesce a broadcastable batch table to one partition, so grouping it needs no shuffle."""
    return (
        table.coalesce(1) if not table.isStreaming and fits_broadcast(table) else table
    )


def repartition_by_keys(rows: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition rows by their keys across all cores.

    The partition count is fixed. Adaptive execution would coalesce partitions by byte size, a poor
    measure of cost when each row represents a workbook to unpack or a file to write.
    """
    return rows.repartition(_target_partition_count(rows), *keys)


def stored_spread(rows: DataFrame, key: str) -> DataFrame:
    """Materialize large rows bucketed by `key`, so `repartition_by_keys` on it needs no shuffle."""
    return materialize_in_buckets(rows, _target_partition_count(rows), key)


def _target_partition_count(rows: DataFrame) -> int:
    spark = rows.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def _estimate_size_in_bytes(rows: DataFrame) -> int:
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _get_sql_conf(rows: DataFrame) -> JavaObject:
    return rows.sparkSession._jsparkSession.sessionState().conf()
