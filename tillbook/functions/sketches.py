"""Helpers for two-stage sketch aggregation."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, spark_partition_id

NUM_MERGE_GROUPS = 256


def merge_group_key() -> Column:
    """Return a grouping key for merging per-partition sketches in parallel before the final merge.

    Each sketch is small, but a large scan produces too many for a single reducer to merge.
    """
    return pmod(spark_partition_id(), lit(NUM_MERGE_GROUPS))
