"""Balances derived from the ledger: totals, statements, month-end balances and reconciliation."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count_if,
    date_sub,
    datediff,
    explode,
    greatest,
    isnull,
    lead,
    lit,
    sequence,
    when,
    zeroifnull,
)

from tillbook.bank.rules import (
    DEBIT_TYPES,
    DEPOSIT,
    DEPOSIT_CREDIT_TYPES,
    LITERAL_CREDIT_TYPES,
    amount_if_type,
    posted_amount,
    signed_amount,
)
from tillbook.functions.dates import month_index, trunc_to_month, month_start
from tillbook.functions.money import TOTAL_TYPE, coalesce_zero, sum_money
from tillbook.operators.joins import skew_join
from tillbook.operators.ordered import add_running_sums

STATEMENT_SORT_COLUMNS = ["transaction_date", "transaction_id"]

_CREDIT_TYPES_BY_BALANCE = {
    "balance": LITERAL_CREDIT_TYPES,
    "deposit_balance": DEPOSIT_CREDIT_TYPES,
}


def compute_account_balances(accounts: DataFrame, transactions: DataFrame) -> DataFrame:
    """Compute each account's balance from its transactions, under both definitions of a credit."""
    sums = [
        sum_money(signed_amount(credit_types)).alias(name)
        for name, credit_types in _CREDIT_TYPES_BY_BALANCE.items()
    ]
    balances = transactions.groupBy("account_id").agg(*sums)
    return accounts.select("account_id").join(balances, "account_id", "left")


def compute_account_balance(transactions: DataFrame, account_id: int) -> DataFrame:
    """Return one account's balance as exactly one row, with nulls if it has no amounts."""
    sums = [
        sum_money(signed_amount(credit_types)).alias(name)
        for name, credit_types in _CREDIT_TYPES_BY_BALANCE.items()
    ]
    account_transactions = transactions.filter(col("account_id") == account_id)
    return account_transactions.agg(
        lit(account_id).cast("long").alias("account_id"), *sums
    )


def build_monthly_statements(transactions: DataFrame) -> DataFrame:
    """Add running balances per account and month, dropping rows with a null account or date."""
    lines = transactions.dropna(subset=["account_id", "transaction_date"]).select(
        "account_id",
        trunc_to_month("transaction_date").alias("statement_month"),
        "transaction_id",
        "transaction_date",
        "transaction_type",
        "amount",
    )
    sums = {
        f"running_{name}": signed_amount(credit_types)
        for name, credit_types in _CREDIT_TYPES_BY_BALANCE.items()
    }
    statements = add_running_sums(
        lines, ["statement_month", "account_id"], STATEMENT_SORT_COLUMNS, sums
    )
    return statements.withColumns({name: col(name).cast(TOTAL_TYPE) for name in sums})


def build_monthly_statement(
    transactions: DataFrame, account_id: int, year: int, month: int
) -> DataFrame:
    """Build one account's statement for one month, sorted by date and transaction id."""
    first_day = date(year, month, 1)
    transaction_date = col("transaction_date")
    in_month = (transaction_date >= first_day) & (
        transaction_date < month_start(first_day, 1)
    )
    lines = transactions.filter((col("account_id") == account_id) & in_month)
    return build_monthly_statements(lines).orderBy(*STATEMENT_SORT_COLUMNS)


def find_overdraft_periods(
    accounts: DataFrame, transactions: DataFrame, today: date
) -> DataFrame:
    """Find each account's periods of consecutive days with a negative closing balance, up to today.

    The ledger is first aggregated to one row per account and active day, which also covers the
    inactive days that follow. Each window partition therefore has at most one row per day.
    """
    account_window = Window.partitionBy("account_id").orderBy("day")
    running_window = account_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    last_day = coalesce(date_sub(lead("day").over(account_window), 1), lit(today))
    is_over_limit = col("closing") < -greatest("overdraft_limit", lit(0))
    days_over_limit = when(is_over_limit, datediff("last_day", "day") + 1).otherwise(0)
    return (
        transactions.filter(
            (col("transaction_date") <= today) & posted_amount().isNotNull()
        )
        .groupBy("account_id", col("transaction_date").alias("day"))
        .agg(F.sum(posted_amount()).alias("net"))
        .join(accounts.select("account_id", "overdraft_limit"), "account_id")
        .withColumns(
            {"closing": F.sum("net").over(running_window), "last_day": last_day}
        )
        .withColumn("spell", count_if(col("closing") >= 0).over(running_window))
        .filter("closing < 0")
        .groupBy("account_id", "spell")
        .agg(
            F.min("day").alias("start_date"),
            F.max("last_day").alias("end_date"),
            (F.max("last_day") == today).alias("ongoing"),
            (datediff(F.max("last_day"), F.min("day")) + 1).alias("days_overdrawn"),
            F.min("closing").cast(TOTAL_TYPE).alias("lowest_balance"),
            F.sum(days_over_limit).cast("int").alias("days_over_limit"),
        )
        .drop("spell")
    )


def compute_month_end_balances(
    accounts: DataFrame, transactions: DataFrame, start: date, end: date
) -> DataFrame:
    """Compute each account's ledger balance for every month from ``start`` to ``end``, inclusive.

    Balances are accumulated over active months only, then forward-filled through inactive months.
    All earlier history is collapsed into one month before the first, so the number of months in
    the period bounds the size of each window partition.
    """
    if end < start:
        raise ValueError(f"the period ends on {end}, before it starts on {start}")
    first_month = lit(month_start(start))
    end_exclusive = lit(month_start(end, 1))

    def month_offset(date_col: Column | str) -> Column:
        return month_index(date_col) - month_index(first_month)

    cash_flows = transactions.filter(col("transaction_date") < end_exclusive).select(
        "account_id",
        greatest(month_offset("transaction_date"), lit(-1)).alias("month"),
        amount_if_type(DEPOSIT).alias("paid_in"),
        amount_if_type(*DEBIT_TYPES).alias("paid_out"),
    )
    opening_rows = accounts.selectExpr("account_id", "-1 AS month", "true AS known")
    account_window = Window.partitionBy("account_id").orderBy("month")
    running_window = account_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    active_months = (
        cash_flows.unionByName(opening_rows, allowMissingColumns=True)
        .groupBy("account_id", "month")
        .agg(
            zeroifnull(F.sum("paid_in")).alias("paid_in"),
            zeroifnull(F.sum("paid_out")).alias("paid_out"),
            F.max("known").alias("known"),
        )
        .withColumns(
            {
                "closing": F.sum(col("paid_in") - col("paid_out")).over(running_window),
                "is_account": F.max("known").over(running_window),
                "next_active": lead("month").over(account_window),
            }
        )
        .filter("is_account")
    )
    covered_months = sequence(
        "month", coalesce("next_active", month_offset(end_exclusive)) - 1
    )
    money_in = F.expr("IF(shown = month, paid_in, 0)")
    money_out = F.expr("IF(shown = month, paid_out, 0)")
    metrics = {
        "opening_balance": col("closing") - money_in + money_out,
        "money_in": money_in,
        "money_out": money_out,
        "closing_balance": col("closing"),
    }
    return (
        active_months.withColumn("shown", explode(covered_months))
        .filter("shown >= 0")
        .select(
            "account_id",
            add_months(first_month, col("shown")).alias("statement_month"),
            *[expr.cast(TOTAL_TYPE).alias(name) for name, expr in metrics.items()],
        )
    )


def reconcile_balances(accounts: DataFrame, transactions: DataFrame) -> DataFrame:
    """Compare each account's stored balance with the balance computed from its transactions."""
    ledger_totals = transactions.groupBy("account_id").agg(
        F.sum(posted_amount()).alias("booked"),
        count_if(posted_amount().isNull()).alias("unbooked"),
    )
    difference = col("balance") - coalesce_zero("booked")
    status = (
        when(isnull("balance"), "no_balance")
        .when(difference == 0, "matched")
        .otherwise("mismatched")
    )
    return accounts.join(ledger_totals, "account_id", "left").select(
        "account_id",
        col("balance").alias("stored_balance"),
        coalesce_zero("booked").alias("ledger_balance"),
        difference.alias("difference"),
        zeroifnull("unbooked").alias("unbooked_count"),
        status.alias("status"),
    )


def find_orphan_transactions(accounts: DataFrame, transactions: DataFrame) -> DataFrame:
    """Find transactions whose ``account_id`` is null or missing from ``accounts``."""
    return skew_join(
        transactions, accounts.select("account_id"), "account_id", "left_anti"
    )
