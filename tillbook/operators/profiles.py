"""Single-row table profiles, used to validate a copy without joining it to the source."""

from collections.abc import Callable, Iterable

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import count, length, lit, zeroifnull
from pyspark.sql.types import DecimalType, StringType

from tillbook.functions.hashing import checksum
from tillbook.functions.money import TOTAL_TYPE, sum_money
from tillbook.operators.stacking import union_with_label


class ProfileMismatchError(RuntimeError):
    """Raised when a copy of a table does not match its expected profile."""


def profile_table(df: DataFrame) -> DataFrame:
    """Profile a table in one scan; ``money_total`` sums its first decimal column, if it has one."""
    return df.agg(*_profile_aggregates(df))


def observe_profile(df: DataFrame) -> tuple[DataFrame, Callable[[], DataFrame]]:
    """Collect a table's profile as part of another query, to avoid recomputing the table.

    Returns the DataFrame to use in that query, and a function that returns the profile once it has
    run. No shuffle may follow in the query, since only the final stage counts a retried task once.
    """
    observation = Observation()

    def get_profile() -> DataFrame:
        fallback_df = profile_table(df)
        try:
            metrics = observation.get
        except Py4JJavaError:
            # Spark prunes an empty relation from the plan, and the observation with it.
            return fallback_df
        metric_cols = [
            lit(metrics[name]).cast(dtype).alias(name)
            for name, dtype in fallback_df.dtypes
        ]
        return df.sparkSession.range(1, numPartitions=1).select(metric_cols)

    return df.observe(observation, *_profile_aggregates(df)), get_profile


def profile_tables(tables: Iterable[tuple[str, DataFrame]]) -> DataFrame:
    """Return one profile row per named table."""
    return union_with_label(
        "table_name", ((name, profile_table(df)) for name, df in tables)
    )


def require_matching_profiles(
    expected_df: DataFrame, actual_df: DataFrame, description: str
) -> None:
    """Raise ``ProfileMismatchError`` unless two ``profile_tables`` results match on every metric."""
    rows = union_with_label(
        "side", [("expected", expected_df), ("found", actual_df)]
    ).collect()
    profile_sets = (
        {row[1:] for row in rows if row.side == side} for side in ("expected", "found")
    )
    if mismatched_tables := sorted(
        {name for name, *_ in set.symmetric_difference(*profile_sets)}
    ):
        raise ProfileMismatchError(
            f"{description} does not match in {', '.join(mismatched_tables)}"
        )


def _profile_aggregates(df: DataFrame) -> list[Column]:
    key = df.columns[0]
    string_cols, decimal_cols = (
        [field.name for field in df.schema if isinstance(field.dataType, dtype)]
        for dtype in (StringType, DecimalType)
    )
    null_counts = [count("*") - count(column) for column in df.columns]
    text_lengths = [zeroifnull(F.sum(length(column))) for column in string_cols]
    zero = lit(0).cast("long")
    return [
        count("*").alias("row_count"),
        F.min(key).alias("min_key"),
        F.max(key).alias("max_key"),
        sum(null_counts, zero).alias("null_cells"),
        sum(text_lengths, zero).alias("text_length"),
        (
            sum_money(decimal_cols[0]) if decimal_cols else lit(None).cast(TOTAL_TYPE)
        ).alias("money_total"),
        checksum(df.columns).alias("checksum"),
    ]
