"""The bank's standard reports, available individually or as a single publishing job."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tillbook.bank import reports
from tillbook.bank.rules import LARGE_WITHDRAWAL_AMOUNT, LARGE_WITHDRAWAL_COUNT
from tillbook.plans import workflows
from tillbook.sources import Folders, Tables, open_release, read_tables
from tillbook.sources.schemas import BANK_TABLES
from tillbook.sources.workspace import materialize

# Default report parameters.
ACCOUNT_ID = 1
DEPOSITS_START = date(2024, 1, 1)
DEPOSITS_END = date(2024, 1, 31)
TOP_WITHDRAWALS = 5

_BRANCH_LEDGER_TABLES = ("branches", "accounts", "bank_transactions")


def customer_list(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Return the full customer table."""
    return Tables.open(spark, data_dir)["bank_customers"]


def incomplete_customers(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Find the customers whose address or email is missing."""
    return reports.find_incomplete_customers(
        *read_tables(spark, data_dir, "bank_customers")
    )


def customer_count(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Count the distinct customers."""
    return reports.count_customers(*read_tables(spark, data_dir, "bank_customers"))


def account_owners(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """List the accounts with their owners' names."""
    return reports.list_account_owners(
        *read_tables(spark, data_dir, "accounts", "bank_customers")
    )


def inactive_or_empty_accounts(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Find the accounts that are inactive or have a zero balance."""
    return reports.find_inactive_or_empty_accounts(
        *read_tables(spark, data_dir, "accounts")
    )


def total_balance(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Sum the stored balances of all accounts."""
    return reports.total_balance(*read_tables(spark, data_dir, "accounts"))


def average_balance_by_type(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Compute the average stored balance for each account type."""
    return reports.compute_average_balance_by_type(
        *read_tables(spark, data_dir, "accounts")
    )


def account_transactions(
    spark: SparkSession, data_dir: Folders, account_id: int = ACCOUNT_ID
) -> DataFrame:
    """Return all transactions for one account."""
    (transactions,) = read_tables(spark, data_dir, "bank_transactions")
    return reports.get_account_transactions(transactions, account_id)


def suspect_transactions(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Find the transactions with a missing date or a negative amount."""
    return reports.find_suspect_transactions(
        *read_tables(spark, data_dir, "bank_transactions")
    )


def transactions_per_account(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Count the transactions per account."""
    return reports.count_transactions_per_account(
        *read_tables(spark, data_dir, "bank_transactions")
    )


def deposits_in_period(
    spark: SparkSession,
    data_dir: Folders,
    start: date = DEPOSITS_START,
    end: date = DEPOSITS_END,
) -> DataFrame:
    """Sum the deposits made in a date range."""
    (transactions,) = read_tables(spark, data_dir, "bank_transactions")
    return reports.deposits_in_period(transactions, start, end)


def top_withdrawals(
    spark: SparkSession, data_dir: Folders, top: int = TOP_WITHDRAWALS
) -> DataFrame:
    """Find the largest withdrawals."""
    return reports.get_top_withdrawals(
        *read_tables(spark, data_dir, "bank_transactions"), top
    )


def accounts_per_branch(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Count the accounts per branch name."""
    return reports.count_accounts_per_branch(
        *read_tables(spark, data_dir, "branches", "accounts")
    )


def location_activity(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """List the transaction types that each account has used, with its branch location."""
    return reports.list_location_activity(
        *read_tables(spark, data_dir, *_BRANCH_LEDGER_TABLES)
    )


def transactions_per_location(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Count the transactions at each branch location."""
    return reports.count_transactions_per_location(
        *_load_branch_activity(spark, data_dir)
    )


def busiest_branch(spark: SparkSession, data_dir: Folders, top: int = 1) -> DataFrame:
    """Find the branch name with the most transactions."""
    return reports.find_busiest_branch(*_load_branch_activity(spark, data_dir), top)


def customer_flows(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Sum each customer's deposits and withdrawals across all their accounts."""
    tables = read_tables(
        spark, data_dir, "bank_customers", "accounts", "bank_transactions"
    )
    return reports.compute_customer_cash_flows(*tables)


def frequent_large_withdrawals(
    spark: SparkSession,
    data_dir: Folders,
    above: Decimal = LARGE_WITHDRAWAL_AMOUNT,
    more_than: int = LARGE_WITHDRAWAL_COUNT,
) -> DataFrame:
    """Flag the accounts with frequent large withdrawals."""
    tables = read_tables(spark, data_dir, "accounts", "bank_transactions")
    return reports.find_frequent_large_withdrawals(*tables, above, more_than)


def publish_reports(
    spark: SparkSession,
    data_dir: Folders,
    out_dir: str | None = None,
    account_id: int = ACCOUNT_ID,
    start: date = DEPOSITS_START,
    end: date = DEPOSITS_END,
    top: int = TOP_WITHDRAWALS,
    above: Decimal = LARGE_WITHDRAWAL_AMOUNT,
    more_than: int = LARGE_WITHDRAWAL_COUNT,
) -> DataFrame:
    """Write all standard reports in one restartable job, and return their row counts."""
    with open_release(spark, data_dir, out_dir) as (_, release):
        return workflows.publish_reports(
            release,
            BANK_TABLES,
            _standing_reports,
            account_id=account_id,
            start=start,
            end=end,
            top=top,
            above=above,
            more_than=more_than,
        )


def _standing_reports(
    branches: DataFrame,
    customers: DataFrame,
    accounts: DataFrame,
    ledger: DataFrame,
    *,
    account_id: int,
    start: date,
    end: date,
    top: int,
    above: Decimal,
    more_than: int,
) -> dict[str, DataFrame]:
    account_txn_counts = materialize(reports.count_transactions_per_account(ledger))
    branch_activity = (branches, accounts, account_txn_counts)
    return {
        "bank_customer_list": customers,
        "bank_incomplete_customers": reports.find_incomplete_customers(customers),
        "bank_customer_count": reports.count_customers(customers),
        "bank_account_owners": reports.list_account_owners(accounts, customers),
        "bank_inactive_or_empty_accounts": reports.find_inactive_or_empty_accounts(
            accounts
        ),
        "bank_total_balance": reports.total_balance(accounts),
        "bank_average_balance_by_type": reports.compute_average_balance_by_type(
            accounts
        ),
        "bank_account_transactions": reports.get_account_transactions(
            ledger, account_id
        ),
        "bank_suspect_transactions": reports.find_suspect_transactions(ledger),
        "bank_transactions_per_account": account_txn_counts,
        "bank_deposits_in_period": reports.deposits_in_period(ledger, start, end),
        "bank_top_withdrawals": reports.get_top_withdrawals(ledger, top),
        "bank_accounts_per_branch": reports.count_accounts_per_branch(
            branches, accounts
        ),
        "bank_location_activity": reports.list_location_activity(
            branches, accounts, ledger
        ),
        "bank_transactions_per_location": reports.count_transactions_per_location(
            *branch_activity
        ),
        "bank_customer_flows": reports.compute_customer_cash_flows(
            customers, accounts, ledger
        ),
        "bank_busiest_branch": reports.find_busiest_branch(*branch_activity),
        "bank_frequent_large_withdrawals": reports.find_frequent_large_withdrawals(
            accounts, ledger, above, more_than
        ),
    }


def _load_branch_activity(
    spark: SparkSession, data_dir: Folders
) -> tuple[DataFrame, ...]:
    branches, accounts, ledger = read_tables(spark, data_dir, *_BRANCH_LEDGER_TABLES)
    return branches, accounts, reports.count_transactions_per_account(ledger)
