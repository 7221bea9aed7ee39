"""Settings shared by all jobs: default reporting dates and task sizing."""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import SparkSession

# Default reporting dates. Jobs take dates as arguments and never read the system clock, so that
# reruns are deterministic.
BUSINESS_DATE = date(2025, 2, 1)
HISTORY_START = date(2023, 1, 1)
HISTORY_END = date(2024, 12, 31)

MAX_BYTES_PER_TRIGGER_KEY = "spark.tillbook.maxBytesPerTrigger"
SLICE_ROWS_KEY = "spark.tillbook.sliceRows"
DEFAULT_SLICE_ROWS = 1_000_000
TASK_ROWS_KEY = "spark.tillbook.taskRows"
DEFAULT_TASK_ROWS = 250_000

# Caps the number of shuffle blocks. Past this limit, task size grows instead of task count.
MAX_TASKS = 20_000

# Approximate compressed size of a row of a few ids and amounts; Spark sizes tasks by such bytes.
_ROW_BYTES = 32
_BYTE_LIMIT_KEYS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes",
)


def get_slice_rows(spark: SparkSession) -> int:
    """Return the maximum rows per task for an ordered group; larger groups are sliced."""
    rows = int(spark.conf.get(SLICE_ROWS_KEY, str(DEFAULT_SLICE_ROWS)))
    if rows < 1:
        raise ValueError(f"{SLICE_ROWS_KEY} must be positive, got {rows}")
    return rows


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, for shuffles that must not be coalesced."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def small_tasks(spark: SparkSession, rows: int) -> Iterator[None]:
    """Tune partitioning for ``rows`` narrow rows so that task size stays constant as data grows.

    Narrow rows expand to ten or more times their compressed size in a sort or hash table, so
    default-sized tasks spill. Session settings are only ever tightened, and are restored on exit.
    """
    rows_per_task = int(spark.conf.get(TASK_ROWS_KEY, str(DEFAULT_TASK_ROWS)))
    if rows_per_task < 1:
        raise ValueError(f"{TASK_ROWS_KEY} must be positive, got {rows_per_task}")
    rows_per_task = max(rows_per_task, math.ceil(rows / MAX_TASKS))
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    overrides = {
        key: min(parse_bytes(spark.conf.get(key)), rows_per_task * _ROW_BYTES)
        for key in _BYTE_LIMIT_KEYS
    }
    overrides["spark.sql.shuffle.partitions"] = max(
        get_shuffle_partitions(spark), math.ceil(rows / rows_per_task)
    )
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
