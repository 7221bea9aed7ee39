"""Jobs that derive balances from the ledger: totals, statements, month ends and reconciliation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillbook.bank import balances
from tillbook.settings import BUSINESS_DATE, HISTORY_END, HISTORY_START
from tillbook.sources import Folders, open_release, read_tables


def account_balances(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Compute every account's balance from its transactions, ignoring the stored balance."""
    return balances.compute_account_balances(
        *read_tables(spark, data_dir, "accounts", "bank_transactions")
    )


def account_balance(
    spark: SparkSession, data_dir: Folders, account_id: int
) -> DataFrame:
    """Compute one account's balance from its transactions."""
    return balances.compute_account_balance(
        *read_tables(spark, data_dir, "bank_transactions"), account_id
    )


def monthly_statements(
    spark: SparkSession, data_dir: Folders, out_dir: str | None = None
) -> DataFrame:
    """Write statements for all accounts, partitioned by month, and return all statement lines."""
    with open_release(spark, data_dir, out_dir) as (tables, release):
        lines_df = balances.build_monthly_statements(tables["bank_transactions"])
        sorted_df = lines_df.sortWithinPartitions(
            "statement_month", "account_id", *balances.STATEMENT_SORT_COLUMNS
        )
        release.replace("statements", sorted_df, partition_by=["statement_month"])
        return release.commit()["statements"]


def monthly_statement(
    spark: SparkSession, data_dir: Folders, account_id: int, year: int, month: int
) -> DataFrame:
    """Build one account's statement for one month from the ledger, in line order."""
    (transactions_df,) = read_tables(spark, data_dir, "bank_transactions")
    return balances.build_monthly_statement(transactions_df, account_id, year, month)


def issued_statement(
    spark: SparkSession, data_dir: Folders, account_id: int, year: int, month: int
) -> DataFrame:
    """Read one statement written by ``monthly_statements``, scanning only that month's partition."""
    (statements_df,) = read_tables(spark, data_dir, "statements")
    month_df = statements_df.filter(col("statement_month") == date(year, month, 1))
    return month_df.filter(col("account_id") == account_id).orderBy(
        *balances.STATEMENT_SORT_COLUMNS
    )


def month_end_balances(
    spark: SparkSession,
    data_dir: Folders,
    start: date = HISTORY_START,
    end: date = HISTORY_END,
) -> DataFrame:
    """Return each account's opening balance, inflows, outflows and closing balance by month."""
    tables = read_tables(spark, data_dir, "accounts", "bank_transactions")
    return balances.compute_month_end_balances(*tables, start, end)


def overdraft_spells(
    spark: SparkSession, data_dir: Folders, today: date = BUSINESS_DATE
) -> DataFrame:
    """Find every period in which an account stayed overdrawn, with its duration and peak overdraft."""
    tables = read_tables(spark, data_dir, "accounts", "bank_transactions")
    return balances.find_overdraft_periods(*tables, today)


def reconcile_balances(
    spark: SparkSession, data_dir: Folders, out_dir: str | None = None
) -> DataFrame:
    """Reconcile stored balances with the ledger, and write exceptions and orphan transactions."""
    with open_release(spark, data_dir, out_dir) as (tables, release):
        ledger_tables = tables["accounts"], tables["bank_transactions"]
        release.replace("reconciliation", balances.reconcile_balances(*ledger_tables))
        release.replace(
            "stray_transactions", balances.find_orphan_transactions(*ledger_tables)
        )
        exceptions_df = release.read_back("reconciliation").filter(
            "status != 'matched'"
        )
        release.replace("reconciliation_exceptions", exceptions_df)
        return release.commit()["reconciliation"]
