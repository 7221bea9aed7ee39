"""Range partitioning of oversized groups into ordered slices.

Order-dependent operations cannot use random salting. A group too large for one task is instead
range-partitioned by its sort order, so that each task processes one contiguous slice and only a
summary of each slice has to be passed to the next.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, desc, spark_partition_id

from tillbook.operators.joins import skew_join
from tillbook.settings import get_slice_rows
from tillbook.sources.workspace import materialize

SLICE_COLUMN = "_slice"

# Caps the size of the per-slice summary tables. Beyond this limit, slices get larger instead.
MAX_SLICES = 200_000


def assign_range_slices(
    df: DataFrame, order_by: Sequence[Column | str], num_slices: int | None = None
) -> DataFrame:
    """Range-partition rows by ``order_by`` and materialize them with the partition id as slice id."""
    partitioned_df = (
        df.repartitionByRange(num_slices, *order_by)
        if num_slices
        else df.repartitionByRange(*order_by)
    )
    return materialize(partitioned_df.withColumn(SLICE_COLUMN, spark_partition_id()))


def split_hot_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    census: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame | None]:
    """Return the rows of groups that fit in one task, and the sliced rows of hot groups, if any.

    Group sizes are counted from ``df``. If that is expensive to compute, pass a cheaper DataFrame
    as ``census`` in which every group is at least as large, such as the unfiltered input.
    """
    spark = df.sparkSession
    max_slice_rows = get_slice_rows(spark)
    group_sizes_df = (
        (df if census is None else census).groupBy(*keys).agg(count("*").alias("_rows"))
    )
    # A group outside the MAX_SLICES largest is no larger than the resulting slice size.
    largest_df = (
        group_sizes_df.filter(col("_rows") > max_slice_rows)
        .orderBy(desc("_rows"))
        .limit(MAX_SLICES)
    )
    hot_groups = largest_df.toArrow()
    if not hot_groups.num_rows:
        return df, None
    hot_keys_df = spark.createDataFrame(hot_groups, group_sizes_df.schema)
    hot_row_count = sum(hot_groups["_rows"].to_pylist())
    regular_df = skew_join(df, hot_keys_df, keys, "left_anti", match_nulls=True)
    hot_df = skew_join(df, hot_keys_df, keys, "left_semi", match_nulls=True)
    num_slices = min(math.ceil(hot_row_count / max_slice_rows), MAX_SLICES)
    return regular_df, assign_range_slices(hot_df, [*keys, *order_by], num_slices)
