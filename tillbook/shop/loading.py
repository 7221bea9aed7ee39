"""Key validation for raw shop extracts, and removal of cancelled orders."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, isnotnull, isnull, lit, when

from tillbook.operators.constraints import (
    LOADED,
    TableRules,
    flag_missing_parents,
    repeat_rows,
)
from tillbook.operators.joins import skew_join
from tillbook.sources.workspace import materialize


def classify_rows(
    rows: DataFrame, rules: TableRules, loaded: Mapping[str, DataFrame]
) -> DataFrame:
    """Add an ``outcome`` column with the first constraint each row violates, or 'loaded'.

    Foreign keys are checked against the ``loaded`` rows, so rejections cascade to child tables.
    Only keys are shuffled to detect duplicates; full rows are compared only for duplicate keys.
    """
    key = rows.columns[0]
    key_counts = rows.filter(isnotnull(key)).groupBy(key).count()
    duplicate_keys = materialize(key_counts.filter("count > 1").select(key))
    flagged = rows.withColumn("outcome", when(isnull(key), "null_key"))
    duplicates = flagged.limit(0)
    if not duplicate_keys.isEmpty():
        duplicate_key_rows = skew_join(rows, duplicate_keys, key, "left_semi")
        distinct_rows = materialize(
            duplicate_key_rows.groupBy(*rows.columns).agg(
                (count("*") - 1).alias("_extra")
            )
        )
        duplicates = repeat_rows(distinct_rows, "_extra").withColumn(
            "outcome", lit("repeat")
        )
        unique_key_rows = skew_join(flagged, duplicate_keys, key, "left_anti")
        flagged = unique_key_rows.unionByName(
            _flag_key_conflicts(distinct_rows.drop("_extra"), key)
        )
    foreign_key_outcome = when(col("_orphan"), "no_parent").otherwise(LOADED)
    return (
        flag_missing_parents(flagged, rules, loaded, "_orphan")
        .select(
            *rows.columns, coalesce("outcome", foreign_key_outcome).alias("outcome")
        )
        .unionByName(duplicates)
    )


def purge_cancelled(orders: DataFrame) -> DataFrame:
    """Remove cancelled orders, identified by a null ``order_id``."""
    return orders.filter(isnotnull("order_id"))


def _flag_key_conflicts(distinct_rows: DataFrame, key: str) -> DataFrame:
    """Flag all distinct rows that share a key, since there is no way to tell which is correct."""
    conflict = when(count("*") > 1, "key_conflict").alias("outcome")
    return skew_join(distinct_rows, distinct_rows.groupBy(key).agg(conflict), key)
