"""Temporarily apply recommended Spark settings to a session that was started without them."""

import threading
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from curvefold.session import SETTINGS

MAX_OPEN_FILES_KEY = "spark.sql.maxConcurrentOutputFileWriters"
SCAN_BATCH_ROWS_KEY = "spark.sql.parquet.columnarReaderBatchSize"
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

_lock = threading.Lock()
_ref_counts: Counter[tuple[SparkSession, str]] = Counter()


@contextmanager
def recommended(spark: SparkSession, key: str) -> Iterator[None]:
    """Temporarily set a config key to its ``build_session`` value, unless the caller has set it.

    Contexts may overlap across threads. They are reference-counted; the last to exit unsets the key.
    """
    with _lock:
        is_managed = (spark, key) in _ref_counts or spark.conf.get(key, None) is None
        if is_managed:
            spark.conf.set(key, SETTINGS[key])
            _ref_counts[spark, key] += 1
    try:
        yield
    finally:
        if is_managed:
            with _lock:
                _ref_counts[spark, key] -= 1
                if not _ref_counts[spark, key]:
                    del _ref_counts[spark, key]
                    spark.conf.unset(key)


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Use small Parquet scan and Arrow batches so that batches of wide rows fit in CPU cache."""
    with recommended(spark, SCAN_BATCH_ROWS_KEY), recommended(
        spark, ARROW_BATCH_BYTES_KEY
    ):
        yield
