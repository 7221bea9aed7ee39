"""Branch comparison, withdrawal monitoring and approximate aggregates over the full ledger."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    count_distinct,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    unix_date,
)

from tillbook.bank.rules import (
    DEPOSIT,
    LARGE_WITHDRAWAL_AMOUNT,
    LARGE_WITHDRAWAL_COUNT,
    WITHDRAWAL,
    amount_if_type,
    is_large_withdrawal,
)
from tillbook.functions.dates import trunc_to_month
from tillbook.functions.money import MONEY_TYPE, TOTAL_TYPE, coalesce_zero
from tillbook.functions.sketches import merge_group_key
from tillbook.operators.joins import skew_join
from tillbook.operators.ordered import rank_descending

BURST_WINDOW_DAYS = 30
PERCENTILES = (50, 90, 95, 99)

# 2**14 registers give distinct counts a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
# This size keeps the normalized rank error within 0.04% at 99% confidence.
_QUANTILE_SKETCH_SIZE = 8192


def build_branch_scorecard(
    branches: DataFrame, accounts: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Compute account, customer, balance and activity metrics per branch, including empty ones."""
    activity = transactions.groupBy("account_id").agg(
        count("*").alias("total_transactions"),
        F.sum(amount_if_type(DEPOSIT)).alias("total_deposits"),
        F.sum(amount_if_type(WITHDRAWAL)).alias("total_withdrawals"),
    )
    branch_metrics = (
        accounts.join(activity, "account_id", "left")
        .groupBy("branch_id")
        .agg(
            count("*").alias("account_count"),
            count_distinct("customer_id").alias("customer_count"),
            F.sum("balance").alias("total_balance"),
            *[F.sum(name).alias(name) for name in activity.columns[1:]],
        )
    )
    amount_columns = ("total_balance", "total_deposits", "total_withdrawals")
    scorecard = (
        branches.select("branch_id", "branch_name", "branch_location")
        .join(branch_metrics, "branch_id", "left")
        .fillna(0, ["account_count", "customer_count", "total_transactions"])
        .withColumns({name: coalesce_zero(name) for name in amount_columns})
    )
    return rank_descending(scorecard, "activity_rank", "total_transactions")


def find_withdrawal_bursts(
    accounts: DataFrame,
    transactions: DataFrame,
    amount_threshold: Decimal = LARGE_WITHDRAWAL_AMOUNT,
    count_threshold: int = LARGE_WITHDRAWAL_COUNT,
    window_days: int = BURST_WINDOW_DAYS,
) -> DataFrame:
    """Find dates on which an account's rolling large-withdrawal count exceeds ``count_threshold``.

    The window covers the trailing ``window_days`` days. It runs over daily totals, so each
    account's partition has at most one row per day.
    """
    rolling_window = (
        Window.partitionBy("account_id")
        .orderBy(unix_date("transaction_date"))
        .rangeBetween(1 - window_days, 0)
    )
    return (
        transactions.filter(
            is_large_withdrawal(amount_threshold) & isnotnull("transaction_date")
        )
        .groupBy("account_id", "transaction_date")
        .agg(
            F.sum(count("*")).over(rolling_window).alias("large_withdrawals"),
            F.sum(F.sum("amount"))
            .over(rolling_window)
            .cast(TOTAL_TYPE)
            .alias("total_amount"),
        )
        .filter(col("large_withdrawals") > count_threshold)
        .join(accounts.select("account_id"), "account_id")
    )


def approx_active_customers(
    branches: DataFrame, accounts: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Estimate distinct active customers by location and month, with subtotals for each.

    One HyperLogLog sketch is built per location and month; the subtotals merge those sketches to
    avoid rescanning the ledger.
    """
    account_owners = skew_join(accounts, branches, "branch_id").select(
        "account_id", "customer_id", "branch_location"
    )
    activity = transactions.select(
        "account_id", trunc_to_month("transaction_date").alias("activity_month")
    )
    group_keys = ["branch_location", "activity_month"]
    return (
        skew_join(activity.dropna().distinct(), account_owners.dropna(), "account_id")
        .groupBy(*group_keys)
        .agg(hll_sketch_agg("customer_id", _HLL_LG_CONFIG_K).alias("sketch"))
        .groupingSets(
            [group_keys, ["branch_location"], ["activity_month"]], *group_keys
        )
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("active_customers"))
    )


def approx_amount_quantiles(
    transactions: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate amount percentiles per transaction type using a KLL sketch of amounts in cents."""
    probabilities = lit([percentile / 100 for percentile in percentiles])
    merged_sketch = kll_merge_agg_bigint("sketch", _QUANTILE_SKETCH_SIZE)
    cents = (col("amount") * 100).cast("long")
    return (
        transactions.filter(isnotnull("amount"))
        .groupBy("transaction_type", merge_group_key())
        .agg(
            count("*").alias("amounts"),
            kll_sketch_agg_bigint(cents, _QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
        .groupBy("transaction_type")
        .agg(
            F.sum("amounts").alias("amount_count"),
            kll_sketch_get_quantile_bigint(merged_sketch, probabilities).alias("cents"),
            lit(list(percentiles)).alias("percentile"),
        )
        .select(
            "transaction_type",
            "amount_count",
            inline(arrays_zip("percentile", "cents")),
        )
        .withColumn("amount", expr("cents * 0.01").cast(MONEY_TYPE))
        .select("transaction_type", "percentile", "amount_count", "amount")
    )
