"""Keyed changes to a table: merging them in, and finding them between two states."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, max_by, struct, when


def latest_by(rows: DataFrame, key: Sequence[str], order: str) -> DataFrame:
    """Keep each key's last row. ``order`` must be non-null and unique within a key.

    This is an aggregation rather than a window, so a key with many rows shrinks to one in every
    task before the shuffle.
    """
    values = [column for column in rows.columns if column not in key]
    return rows.groupBy(*key).agg(
        *[max_by(column, order).alias(column) for column in values]
    )


def overlay(table: DataFrame, rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Put whole rows in place of the table's rows with the same key, and add those that are new."""
    unchanged = table.join(rows.select(*key), list(key), "left_anti")
    return rows.unionByName(unchanged)


def update_matched(table: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Overwrite the columns that ``updates`` has, nulls too, in the rows whose key it names.

    ``updates`` holds one row per key; keys that the table lacks insert nothing.
    """
    columns = [column for column in updates.columns if column != key]
    matched = table.join(
        updates.select(key, struct(*columns).alias("_new")), key, "left"
    )
    values = {
        column: when(isnull("_new"), col(column)).otherwise(col(f"_new.{column}"))
        for column in columns
    }
    return matched.withColumns(values).select(table.columns)


def diff(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Give the key, ``change_type``, ``old_row`` and ``new_row`` of every row that differs.

    A column that has been widened since is compared in its later type.
    """
    before = before.select(
        [before[field.name].cast(field.dataType) for field in after.schema]
    )
    old = before.select(key, struct(*after.columns).alias("old_row"))
    new = after.select(key, struct(*after.columns).alias("new_row"))
    change_type = (
        when(isnull("old_row"), "insert")
        .when(isnull("new_row"), "delete")
        .otherwise("update")
    )
    return (
        old.join(new, key, "full")
        .filter("NOT old_row <=> new_row")
        .select(key, change_type.alias("change_type"), "old_row", "new_row")
    )


def apply_diff(before: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Rebuild the later state from the earlier one and their ``diff``."""
    unchanged = before.join(changes.select(key), key, "left_anti")
    return (
        changes.filter("change_type != 'delete'")
        .select("new_row.*")
        .unionByName(unchanged)
    )
