"""Standard reports on customers, accounts, transactions and branches.

Reports that join the ledger to accounts pre-aggregate it to one row per account. The shuffle then
carries partial aggregates rather than transactions, so hot accounts do not cause skew.
"""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    count_distinct,
    desc,
    desc_nulls_last,
    isnull,
)

from tillbook.bank.rules import (
    DEPOSIT,
    INACTIVE,
    LARGE_WITHDRAWAL_AMOUNT,
    LARGE_WITHDRAWAL_COUNT,
    WITHDRAWAL,
    amount_if_type,
    has_type,
    is_large_withdrawal,
)
from tillbook.functions.money import mean, sum_money
from tillbook.operators.joins import skew_join


def find_incomplete_customers(customers: DataFrame) -> DataFrame:
    """Find customers with a null address or email; blank strings do not count as missing."""
    return customers.filter(isnull("address") | isnull("email"))


def count_customers(customers: DataFrame) -> DataFrame:
    """Return the exact count of distinct customer ids."""
    return customers.agg(count_distinct("customer_id").alias("total_customers"))


def list_account_owners(accounts: DataFrame, customers: DataFrame) -> DataFrame:
    """List accounts with their owners' names, excluding accounts with no matching customer."""
    return skew_join(accounts, customers, "customer_id").select(
        "account_id",
        "account_type",
        "balance",
        "account_status",
        "first_name",
        "last_name",
    )


def find_inactive_or_empty_accounts(accounts: DataFrame) -> DataFrame:
    """Find accounts that are inactive or have a zero balance."""
    return accounts.filter((col("account_status") == INACTIVE) | (col("balance") == 0))


def total_balance(accounts: DataFrame) -> DataFrame:
    """Sum the stored balances of all accounts."""
    return accounts.agg(sum_money("balance").alias("total_balance"))


def compute_average_balance_by_type(accounts: DataFrame) -> DataFrame:
    """Average the stored balances by account type, including invalid types."""
    return accounts.groupBy("account_type").agg(
        mean("balance").alias("average_balance")
    )


def get_account_transactions(transactions: DataFrame, account_id: int) -> DataFrame:
    """Return all transactions for the given account."""
    return transactions.filter(col("account_id") == account_id)


def find_suspect_transactions(transactions: DataFrame) -> DataFrame:
    """Find transactions with a null date or a negative amount."""
    return transactions.filter(isnull("transaction_date") | (col("amount") < 0))


def count_transactions_per_account(transactions: DataFrame) -> DataFrame:
    """Count transactions per account id, including unknown and null ids."""
    return transactions.groupBy("account_id").agg(
        count("*").alias("total_transactions")
    )


def deposits_in_period(transactions: DataFrame, start: date, end: date) -> DataFrame:
    """Sum the deposits from ``start`` to ``end`` inclusive; null if there are none."""
    deposits = transactions.filter(
        has_type(DEPOSIT) & col("transaction_date").between(start, end)
    )
    return deposits.agg(sum_money("amount").alias("total_deposits"))


def get_top_withdrawals(transactions: DataFrame, top_n: int) -> DataFrame:
    """Return the largest withdrawals in descending order, breaking ties by lowest id."""
    withdrawals = transactions.filter(has_type(WITHDRAWAL))
    return withdrawals.orderBy(desc_nulls_last("amount"), "transaction_id").limit(top_n)


def count_accounts_per_branch(branches: DataFrame, accounts: DataFrame) -> DataFrame:
    """Count accounts per branch name, merging same-named branches and omitting empty ones."""
    return (
        accounts.groupBy("branch_id")
        .count()
        .join(branches, "branch_id")
        .groupBy("branch_name")
        .agg(F.sum("count").alias("account_count"))
    )


def list_location_activity(
    branches: DataFrame, accounts: DataFrame, transactions: DataFrame
) -> DataFrame:
    """List the distinct transaction types of each account, with its branch location."""
    distinct_types = transactions.select("transaction_type", "account_id").distinct()
    locations = skew_join(accounts, branches, "branch_id").select(
        "account_id", "branch_location"
    )
    return skew_join(distinct_types, locations, "account_id")


def count_transactions_per_location(
    branches: DataFrame, accounts: DataFrame, counts_by_account: DataFrame
) -> DataFrame:
    """Roll up the output of ``count_transactions_per_account`` by branch location."""
    return _count_transactions_by(
        "branch_location", branches, accounts, counts_by_account
    )


def find_busiest_branch(
    branches: DataFrame,
    accounts: DataFrame,
    counts_by_account: DataFrame,
    top_n: int = 1,
) -> DataFrame:
    """Return the ``top_n`` branch names by transaction count; ties sort by name, nulls first."""
    counts = _count_transactions_by(
        "branch_name", branches, accounts, counts_by_account
    )
    return counts.orderBy(
        desc("total_transactions"), asc_nulls_first("branch_name")
    ).limit(top_n)


def compute_customer_cash_flows(
    customers: DataFrame, accounts: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Sum deposits and withdrawals for each customer with at least one transaction."""
    type_by_column = {"total_deposits": DEPOSIT, "total_withdrawals": WITHDRAWAL}
    customer_totals = (
        transactions.groupBy("account_id")
        .agg(
            *[
                F.sum(amount_if_type(txn_type).otherwise(0)).alias(name)
                for name, txn_type in type_by_column.items()
            ]
        )
        .join(accounts, "account_id")
        .groupBy("customer_id")
        .agg(*[sum_money(name).alias(name) for name in type_by_column])
    )
    customer_names = customers.select("customer_id", "first_name", "last_name")
    return customer_names.join(customer_totals, "customer_id")


def find_frequent_large_withdrawals(
    accounts: DataFrame,
    transactions: DataFrame,
    amount_threshold: Decimal = LARGE_WITHDRAWAL_AMOUNT,
    count_threshold: int = LARGE_WITHDRAWAL_COUNT,
) -> DataFrame:
    """Find accounts with more than ``count_threshold`` withdrawals above ``amount_threshold``."""
    return (
        transactions.filter(is_large_withdrawal(amount_threshold))
        .groupBy("account_id")
        .agg(count("*").alias("large_withdrawals"))
        .filter(col("large_withdrawals") > count_threshold)
        .join(accounts.select("account_id"), "account_id")
    )


def _count_transactions_by(
    branch_column: str,
    branches: DataFrame,
    accounts: DataFrame,
    counts_by_account: DataFrame,
) -> DataFrame:
    total_transactions = F.sum("total_transactions").alias("total_transactions")
    return (
        counts_by_account.join(accounts, "account_id")
        .groupBy("branch_id")
        .agg(total_transactions)
        .join(branches, "branch_id")
        .groupBy(branch_column)
        .agg(total_transactions)
    )
