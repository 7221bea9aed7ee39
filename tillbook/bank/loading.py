"""Validation of raw bank extracts against table constraints."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, when

from tillbook.operators.constraints import (
    LOADED,
    TableRules,
    any_of,
    flag_duplicate_values,
    flag_missing_parents,
    not_listed,
    exceeds_length,
)


def classify_rows(
    rows: DataFrame, rules: TableRules, loaded: Mapping[str, DataFrame]
) -> DataFrame:
    """Add an ``outcome`` column with the first constraint each row violates, or 'loaded'.

    Foreign keys are checked against the ``loaded`` rows, so rejections cascade to child rows.
    """
    flagged = rows
    # Skip the length check for columns that have a list of allowed values.
    max_lengths = {
        name: limit
        for name, limit in rules.max_length.items()
        if name not in rules.allowed
    }
    outcome = (
        when(any_of(isnull(name) for name in rules.required), "missing_value")
        .when(any_of(exceeds_length(*rule) for rule in max_lengths.items()), "too_long")
        .when(any_of(not_listed(*rule) for rule in rules.allowed.items()), "bad_value")
    )
    for name in rules.unique:
        flagged = flag_duplicate_values(
            flagged, rows.columns[0], name, f"_repeated_{name}"
        )
        outcome = outcome.when(col(f"_repeated_{name}"), f"repeated_{name}")
    flagged = flag_missing_parents(flagged, rules, loaded, "_orphan")
    outcome = outcome.when(col("_orphan"), "no_parent").otherwise(LOADED)
    return flagged.select(*rows.columns, outcome.alias("outcome"))
