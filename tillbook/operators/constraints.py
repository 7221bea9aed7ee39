"""Declarative table constraints, and queries that find the rows violating them.

Parquet does not enforce constraints, so each one is a check that can be rerun whenever a rule or a
table changes. Nulls only violate rules that explicitly cover nulls.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_repeat,
    col,
    count,
    explode,
    inline,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    sequence,
    struct,
    when,
)

from tillbook.operators.joins import flag_orphans, skew_join
from tillbook.settings import get_shuffle_partitions, get_slice_rows

LOADED = "loaded"


@dataclass(frozen=True)
class TableRules:
    """Constraints on a table's rows. ``parents`` maps each foreign key to its parent table."""

    required: Sequence[str] = ()
    allowed: Mapping[str, Sequence[str]] = field(default_factory=dict)
    max_length: Mapping[str, int] = field(default_factory=dict)
    unique: Sequence[str] = ()
    parents: Mapping[str, str] = field(default_factory=dict)


Rules = Mapping[str, TableRules]


def not_listed(column: str, allowed_values: Iterable[str]) -> Column:
    """Check for a non-null value outside the allowed values. Case- and whitespace-sensitive."""
    return isnotnull(column) & ~col(column).isin(*allowed_values)


def exceeds_length(column: str, max_length: int) -> Column:
    """Check for a string longer than ``max_length`` code points."""
    return length(column) > max_length


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with a logical OR."""
    return reduce(or_, conditions, lit(False))


def _find_violations(
    df: DataFrame, key_col: str, checks: Mapping[tuple[str, str], Column]
) -> DataFrame:
    """Return ``column_name``, ``rule`` and ``row_key`` for each violation, using a single scan."""
    violations = [
        when(condition, struct(lit(column), lit(rule)))
        for (column, rule), condition in checks.items()
    ]
    violations_array = array(*violations).cast(
        "array<struct<column_name: string, rule: string>>"
    )
    return df.filter(any_of(checks.values())).select(
        inline(array_compact(violations_array)), col(key_col).alias("row_key")
    )


def find_domain_violations(df: DataFrame, key_col: str, rules: TableRules) -> DataFrame:
    """Return violations of the allowed-value and maximum-length rules."""
    value_checks = {
        (name, "not_listed"): not_listed(name, values)
        for name, values in rules.allowed.items()
    }
    length_checks = {
        (name, "too_long"): exceeds_length(name, limit)
        for name, limit in rules.max_length.items()
    }
    return _find_violations(df, key_col, value_checks | length_checks)


def find_missing_values(
    df: DataFrame, key_col: str, required_cols: Iterable[str]
) -> DataFrame:
    """Return ``column_name`` and ``row_key`` for each null in a required column."""
    null_checks = {(name, "missing"): isnull(name) for name in required_cols}
    return _find_violations(df, key_col, null_checks).drop("rule")


def find_unique_violations(df: DataFrame, column: str, primary: bool) -> DataFrame:
    """Count rows per duplicate value. Nulls compare equal, and any null violates a primary key."""
    counts_df = df.groupBy(column).agg(count("*").alias("row_count"))
    return counts_df.filter(
        (col("row_count") > 1) | (lit(primary) & isnull(column))
    ).select(
        lit(column).alias("column_name"),
        col(column).cast("string").alias("key_value"),
        "row_count",
    )


def find_foreign_key_violations(
    df: DataFrame, key_col: str, column: str, parent_df: DataFrame
) -> DataFrame:
    """Return the rows whose non-null foreign key ``column`` has no match in ``parent_df``."""
    foreign_keys_df = df.filter(isnotnull(column)).select(
        col(key_col).alias("row_key"), col(column).alias("missing_key")
    )
    # Deduplicate the parent keys, since an anti-join cannot split a skewed right side.
    parent_keys_df = parent_df.select(col(column).alias("missing_key")).distinct()
    orphans_df = skew_join(foreign_keys_df, parent_keys_df, "missing_key", "left_anti")
    return orphans_df.select(lit(column).alias("column_name"), "row_key", "missing_key")


def flag_missing_parents(
    df: DataFrame, rules: TableRules, tables: Mapping[str, DataFrame], flag_col: str
) -> DataFrame:
    """Flag rows whose parent row is missing from ``tables``. Parent keys must be unique."""
    orphan_flags = {column: f"_no_{column}" for column in rules.parents}
    for column, parent_table in rules.parents.items():
        df = flag_orphans(df, tables[parent_table], column, orphan_flags[column])
    return df.withColumn(flag_col, any_of(map(col, orphan_flags.values()))).drop(
        *orphan_flags.values()
    )


def flag_duplicate_values(
    df: DataFrame, key_col: str, column: str, flag_col: str
) -> DataFrame:
    """Flag rows whose value duplicates that of a row with a lower key. Nulls compare equal."""
    duplicates_df = (
        df.groupBy(column)
        .agg(F.min(key_col).alias("_first_holder"), count("*").alias("_holders"))
        .filter("_holders > 1")
        .drop("_holders")
    )
    return (
        skew_join(df, duplicates_df, column, "left", match_nulls=True)
        .withColumn(flag_col, (col(key_col) > col("_first_holder")).eqNullSafe(True))
        .drop("_first_holder")
    )


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row by its value in ``count_col``, splitting large counts across tasks."""
    chunk_size = get_slice_rows(df.sparkSession)
    chunks_df = df.filter(col(count_col) > 0).withColumn(
        "_done", explode(sequence(lit(0), col(count_col) - 1, lit(chunk_size)))
    )
    num_copies = least(col(count_col) - col("_done"), lit(chunk_size)).cast("int")
    return (
        chunks_df.repartition(
            get_shuffle_partitions(df.sparkSession), *chunks_df.columns
        )
        .withColumn("_copy", explode(array_repeat(lit(0), num_copies)))
        .drop(count_col, "_done", "_copy")
    )
