"""Checks that list constraint violations. A valid table produces no rows."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.bank.rules import AUDIT_REQUIRED_COLUMNS, BANK_RULES
from tillbook.operators import constraints
from tillbook.operators.constraints import Rules
from tillbook.operators.stacking import union_with_label
from tillbook.shop.rules import SHOP_RULES
from tillbook.sources import Folders, Tables
from tillbook.sources.schemas import get_key_column

ALL_RULES = BANK_RULES | SHOP_RULES


def check_domains(
    spark: SparkSession, data_dir: Folders, rules: Rules = BANK_RULES
) -> DataFrame:
    """List bank table values that are not in the allowed set or exceed the maximum length."""
    tables = Tables.open(spark, data_dir)
    violations = (
        (
            name,
            constraints.find_domain_violations(
                tables[name], get_key_column(name), table_rules
            ),
        )
        for name, table_rules in rules.items()
        if table_rules.allowed or table_rules.max_length
    )
    return union_with_label("table_name", violations)


def check_required(
    spark: SparkSession, data_dir: Folders, rules: Rules = BANK_RULES
) -> DataFrame:
    """List missing required values: branch name and location, and the account id used in audits."""
    tables = Tables.open(spark, data_dir)
    violations = (
        (
            name,
            constraints.find_missing_values(
                tables[name], get_key_column(name), sorted(required_columns)
            ),
        )
        for name, table_rules in rules.items()
        if (
            required_columns := {
                *table_rules.required,
                *AUDIT_REQUIRED_COLUMNS.get(name, ()),
            }
        )
    )
    return union_with_label("table_name", violations)


def check_unique_keys(
    spark: SparkSession, data_dir: Folders, rules: Rules = ALL_RULES
) -> DataFrame:
    """Find duplicate or null primary keys, and duplicate values in other unique columns."""
    tables = Tables.open(spark, data_dir)
    violations = (
        (
            name,
            constraints.find_unique_violations(
                tables[name], column, primary=column == get_key_column(name)
            ),
        )
        for name, table_rules in rules.items()
        for column in (get_key_column(name), *table_rules.unique)
    )
    return union_with_label("table_name", violations)


def check_references(
    spark: SparkSession, data_dir: Folders, rules: Rules = ALL_RULES
) -> DataFrame:
    """List the rows whose foreign key has no matching parent row."""
    tables = Tables.open(spark, data_dir)
    violations = (
        (
            name,
            constraints.find_foreign_key_violations(
                tables[name], get_key_column(name), column, tables[parent]
            ),
        )
        for name, table_rules in rules.items()
        for column, parent in table_rules.parents.items()
    )
    return union_with_label("table_name", violations)
