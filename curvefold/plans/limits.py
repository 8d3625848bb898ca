"""Size thresholds that determine the execution strategy, configurable in the Spark session."""

from pyspark.sql import SparkSession

SLICE_ROWS_KEY = "spark.curvefold.sliceRows"
BROADCAST_BYTES_KEY = "spark.curvefold.broadcastBytes"
CONCURRENT_FITS_KEY = "spark.curvefold.concurrentFits"
FIT_CACHE_BYTES_KEY = "spark.curvefold.fitCacheBytes"
LARGE_FIT_BYTES_KEY = "spark.curvefold.largeFitBytes"


def get_slice_rows(spark: SparkSession) -> int:
    """Return the row count above which a group may be split across tasks."""
    return int(spark.conf.get(SLICE_ROWS_KEY, "10000"))


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum size of a single broadcast, in bytes."""
    return int(spark.conf.get(BROADCAST_BYTES_KEY, str(64 << 20)))


def get_concurrent_fits(spark: SparkSession) -> int:
    """Return the maximum number of concurrent tree fits, regardless of available memory."""
    return int(spark.conf.get(CONCURRENT_FITS_KEY, "12"))


def get_fit_cache_bytes(spark: SparkSession) -> int:
    """Return the total cache budget for tree fits: by default, half of executor storage memory."""
    if configured := spark.conf.get(FIT_CACHE_BYTES_KEY, None):
        return int(configured)
    memory_statuses = spark._jsc.sc().getExecutorMemoryStatus().valuesIterator()
    total_bytes = 0
    while memory_statuses.hasNext():
        total_bytes += memory_statuses.next()._1()
    return total_bytes // 2


def get_large_fit_bytes(spark: SparkSession) -> int:
    """Return the per-fit MLlib cache size above which trees are trained on binned blocks."""
    return int(spark.conf.get(LARGE_FIT_BYTES_KEY, str(128 << 20)))


def get_max_tasks(spark: SparkSession) -> int:
    """Return the maximum tasks per step: a few per core, and at least the shuffle partitions."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(4 * spark.sparkContext.defaultParallelism, shuffle_partitions)
