"""Request feeds. Requests are ordered by ``seq`` and may be delivered more than once."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, when

from tillbook.functions.dates import timestamp_ntz_literal


def deduplicate_requests(feed_df: DataFrame) -> DataFrame:
    """Deduplicate requests by ``seq``. Unlike ``distinct``, this allows column pruning."""
    return feed_df.dropDuplicates(["seq"])


def select_requests(feed_df: DataFrame, request_type: str, *columns: str) -> DataFrame:
    """Return ``seq`` and the given columns for requests of one type, without duplicates."""
    return (
        feed_df.filter(col("request_type") == request_type)
        .select("seq", *columns)
        .distinct()
    )


def truncate_feed(feed_df: DataFrame, cutoff: datetime | None) -> DataFrame:
    """Truncate the feed before the first request, in ``seq`` order, made at or after ``cutoff``."""
    if cutoff is None:
        return feed_df
    (cutoff_seq,) = (
        feed_df.filter(col("requested_at") >= timestamp_ntz_literal(cutoff))
        .agg(F.min("seq"))
        .first()
    )
    return feed_df if cutoff_seq is None else feed_df.filter(col("seq") < cutoff_seq)


def filter_unprocessed(
    requests_df: DataFrame, outcomes_df: DataFrame | None
) -> DataFrame:
    """Exclude requests that already have an outcome, so that replaying a feed is idempotent."""
    return (
        requests_df
        if outcomes_df is None
        else requests_df.join(outcomes_df.select("seq"), "seq", "left_anti")
    )


def apply_defaults(requests_df: DataFrame, defaults: Mapping[str, Column]) -> DataFrame:
    """Fill omitted columns with their defaults, preserving explicit nulls.

    A column is omitted if the DataFrame lacks it or the request lists it in ``omitted_columns``.
    """
    fill_exprs = {}
    for column, default in defaults.items():
        if column not in requests_df.columns:
            fill_exprs[column] = default
        elif "omitted_columns" in requests_df.columns:
            is_omitted = array_contains("omitted_columns", column)
            fill_exprs[column] = when(is_omitted, default).otherwise(col(column))
    return requests_df.withColumns(fill_exprs).drop("omitted_columns")
