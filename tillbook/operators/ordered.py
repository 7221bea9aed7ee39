"""Skew-resistant row numbering, running sums, lags and ranks."""

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc_nulls_first,
    expr,
    get,
    lag,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from tillbook.operators.joins import skew_join
from tillbook.operators.slicing import (
    SLICE_COLUMN,
    assign_range_slices,
    split_hot_groups,
)
from tillbook.sources.workspace import materialize

# monotonically_increasing_id stores a row's position in its partition in this many low bits.
_POSITION_BITS = 33


def highest_id(df: DataFrame | None, key: str) -> int:
    """Return the highest id in use, or 0 if there is none."""
    return 0 if df is None else df.agg(F.max(key)).first()[0] or 0


def assign_ids(
    df: DataFrame,
    id_col: str,
    order_by: str,
    after: int = 0,
    where: Column | None = None,
) -> DataFrame:
    """Assign consecutive ids from ``after + 1``, ordered by the unique column ``order_by``.

    Rows that fail ``where`` get null and consume no id. Each range partition is numbered
    independently, offset by the row counts of the partitions before it. The result is materialized,
    so it can be read several times without recomputation.
    """
    is_skipped = lit(False) if where is None else ~where.eqNullSafe(True)
    indexed_df = materialize(
        df.withColumn("_skipped", is_skipped)
        .repartitionByRange(order_by)
        .sortWithinPartitions("_skipped", order_by)
        .withColumns(
            {
                SLICE_COLUMN: spark_partition_id(),
                "_place": monotonically_increasing_id(),
            }
        )
    )
    partition_sizes = dict(
        indexed_df.filter("NOT _skipped").groupBy(SLICE_COLUMN).count().collect()
    )
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=after + 1,
    )
    partition_offset = get(
        expr(f"array({', '.join(f'{offset}L' for offset in offsets)})"), SLICE_COLUMN
    )
    row_id = when(
        ~col("_skipped"), partition_offset + col("_place") % 2**_POSITION_BITS
    )
    return indexed_df.withColumn(id_col, row_id).drop(
        "_skipped", "_place", SLICE_COLUMN
    )


def add_running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    values: Mapping[str, Column],
    census: DataFrame | None = None,
) -> DataFrame:
    """Add the running sum of each value within its group, including the current row.

    ``order_by`` must be unique within a group. Nulls are skipped, and a sum is null until the first
    non-null value. See ``split_hot_groups`` for ``census``.
    """

    def sum_prior_slices(name: str, window: WindowSpec) -> Column:
        return F.sum(F.sum(name)).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def running_sum(name: str, window: WindowSpec) -> Column:
        return F.sum(name).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )

    return _apply_sliced_window(
        df, keys, order_by, values, census, sum_prior_slices, running_sum
    )


def add_lag_values(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    values: Mapping[str, Column],
    census: DataFrame | None = None,
) -> DataFrame:
    """Add each value from the previous row of the group, or null for the group's first row."""

    def lag_slice(name: str, window: WindowSpec) -> Column:
        return lag(max_by(name, order_by)).over(window)

    def lag_row(name: str, window: WindowSpec) -> Column:
        return lag(name).over(window)

    return _apply_sliced_window(
        df, keys, [order_by], values, census, lag_slice, lag_row
    )


def rank_descending(
    df: DataFrame, rank_col: str, score_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Rank rows in each group by descending score, nulls first, leaving gaps after ties.

    Ties are aggregated before sorting, so a score that most rows share is sorted as a single row.
    """
    df = materialize(df)
    tie_counts_df = df.groupBy(*keys, score_col).agg(count("*").alias("_tied"))
    cumulative_df = add_running_sums(
        tie_counts_df, keys, [desc_nulls_first(score_col)], {rank_col: col("_tied")}, df
    )
    ranks_df = cumulative_df.select(
        *keys, score_col, (col(rank_col) - col("_tied") + 1).alias(rank_col)
    )
    return skew_join(df, ranks_df, [*keys, score_col], match_nulls=True)


def _apply_sliced_window(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    values: Mapping[str, Column],
    census: DataFrame | None,
    carry_fn: Callable[[str, WindowSpec], Column],
    window_fn: Callable[[str, WindowSpec], Column],
) -> DataFrame:
    """Apply ``window_fn`` over each group, or over each slice of a hot group.

    Every slice is prefixed with a carry row, computed by ``carry_fn``, that summarizes all
    preceding slices. Without keys the whole table is one group, which is always sliced.
    """
    df = df.withColumns(dict(values))
    if keys:
        regular_df, hot_df = split_hot_groups(df, keys, order_by, census)
    else:
        regular_df = df.limit(0)
        hot_df = assign_range_slices(df, order_by)
    if hot_df is None:
        group_window = Window.partitionBy(*keys).orderBy(*order_by)
        return regular_df.withColumns(
            {name: window_fn(name, group_window) for name in values}
        )

    carry_window = Window.partitionBy(*keys).orderBy(SLICE_COLUMN)
    carry_df = hot_df.groupBy(*keys, SLICE_COLUMN).agg(
        lit(True).alias("_lead"),
        *[carry_fn(name, carry_window).alias(name) for name in values],
    )
    slice_window = Window.partitionBy(*keys, SLICE_COLUMN).orderBy(
        asc_nulls_last("_lead"), *order_by
    )
    return (
        regular_df.unionByName(hot_df, allowMissingColumns=True)
        .unionByName(carry_df, allowMissingColumns=True)
        .withColumns({name: window_fn(name, slice_window) for name in values})
        .filter("_lead IS NULL")
        .drop("_lead", SLICE_COLUMN)
    )
