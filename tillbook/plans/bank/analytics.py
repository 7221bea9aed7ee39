"""Jobs for branch comparison, withdrawal monitoring, and duplicate transactions and customers."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tillbook.bank import analytics, anomalies, cleaning
from tillbook.bank.rules import LARGE_WITHDRAWAL_AMOUNT, LARGE_WITHDRAWAL_COUNT
from tillbook.sources import Folders, open_release, read_tables
from tillbook.sources.workspace import materialize

_BRANCH_LEDGER_TABLES = ("branches", "accounts", "bank_transactions")


def branch_scorecard(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Compare all branches on accounts, customers, balances and transaction activity."""
    return analytics.build_branch_scorecard(
        *read_tables(spark, data_dir, *_BRANCH_LEDGER_TABLES)
    )


def withdrawal_bursts(
    spark: SparkSession,
    data_dir: Folders,
    above: Decimal = LARGE_WITHDRAWAL_AMOUNT,
    more_than: int = LARGE_WITHDRAWAL_COUNT,
    days: int = analytics.BURST_WINDOW_DAYS,
) -> DataFrame:
    """Find when an account made many large withdrawals within a window of ``days`` days."""
    tables = read_tables(spark, data_dir, "accounts", "bank_transactions")
    return analytics.find_withdrawal_bursts(*tables, above, more_than, days)


def approx_active_customers(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Estimate how many distinct customers transact at each location in each month."""
    return analytics.approx_active_customers(
        *read_tables(spark, data_dir, *_BRANCH_LEDGER_TABLES)
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Estimate the median and upper percentiles of amounts, to help set large-amount thresholds."""
    return analytics.approx_amount_quantiles(
        *read_tables(spark, data_dir, "bank_transactions")
    )


def double_bookings(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Find duplicate transactions and the excess amount booked."""
    return cleaning.find_duplicate_transactions(
        *read_tables(spark, data_dir, "bank_transactions")
    )


def customer_identity_groups(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Group customer records linked transitively by shared email, phone, or name and address."""
    return cleaning.resolve_customer_identities(
        *read_tables(spark, data_dir, "bank_customers")
    )


def unusual_accounts(
    spark: SparkSession, data_dir: Folders, out_dir: str | None = None
) -> DataFrame:
    """Fit and save peer withdrawal baselines, then rank all accounts by anomaly score."""
    with open_release(spark, data_dir, out_dir) as (tables, release):
        features_df = materialize(
            anomalies.compute_account_features(
                tables["accounts"], tables["bank_transactions"]
            )
        )
        release.replace("withdrawal_norms", anomalies.fit_peer_baselines(features_df))
        ranked_df = anomalies.score_accounts(
            features_df, release.read_back("withdrawal_norms")
        )
        release.replace("unusual_accounts", ranked_df)
        return release.commit()["unusual_accounts"].orderBy(
            "anomaly_rank", "account_id"
        )
