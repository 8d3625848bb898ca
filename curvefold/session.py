"""SparkSession builder with the recommended settings for this library."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Lets a task write all folds concurrently instead of first sorting its wide rows by fold.
    "spark.sql.maxConcurrentOutputFileWriters": "32",
    # With hundreds of columns, the default of 4096 rows overflows the CPU cache and halves scan
    # throughput.
    "spark.sql.parquet.columnarReaderBatchSize": "500",
    # At the default of 10,000 wide rows, the JVM and numpy map new memory for every batch.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, ``spark-submit`` determines it.

    Any other session works too, since results do not depend on these settings.
    """
    builder = SparkSession.builder.appName("curvefold").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
