"""Peer-group anomaly detection for account withdrawals.

A fixed threshold on large withdrawals flags every high-activity account and misses a low-activity
one that is suddenly drained. Instead, each account's features are compared with those of its peer
group, the accounts with a similar withdrawal count. The baseline for each feature is its median
and upper spread, both of which are robust to outliers.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    floor,
    greatest,
    isnotnull,
    isnull,
    lit,
    log,
    log1p,
    log2,
    percentile_approx,
    sqrt,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from tillbook.bank.rules import DEPOSIT, WITHDRAWAL, amount_if_type
from tillbook.functions.money import coalesce_zero
from tillbook.operators.joins import skew_join
from tillbook.operators.ordered import rank_descending

FEATURE_COLUMNS = (
    "high_share",
    "large_amounts",
    "single_spike",
    "burst",
    "drains_deposits",
)
BURST_WINDOW_DAYS = 14

# Each group's baseline is shrunk toward the global baseline, which is weighted as this many peers.
# Small, noisy groups rely mostly on the global baseline, and less so as they grow.
PRIOR_PEERS = 30

# The z-score of the 90th percentile of a normal distribution.
_P90_Z_SCORE = 1.2816
# Approximate percentiles have a relative rank error of at most 1 / accuracy.
_PERCENTILE_ACCURACY = 1000
# Lower bound on the spread, so that a near-constant feature does not inflate z-scores.
_MIN_SPREAD = 0.25
# Added to amounts before comparing them, so that small amounts do not produce extreme ratios.
_SMOOTHING_AMOUNT = 500


def compute_account_features(accounts: DataFrame, transactions: DataFrame) -> DataFrame:
    """Compute withdrawal features per account; they are null for accounts with no withdrawals.

    No feature scales with volume alone, so an account too active to have peers is not flagged for
    its volume.
    """
    count = col("withdrawals")
    peak = col("peak_withdrawals")
    withdrawn = col("withdrawn")
    largest = col("largest_withdrawal")
    deposited = zeroifnull("deposited")
    ledger_days = transactions.agg(count_distinct("transaction_date")).scalar()
    expected = count * BURST_WINDOW_DAYS / greatest(ledger_days, lit(BURST_WINDOW_DAYS))
    # Poisson deviance of the peak window's count, relative to a constant withdrawal rate.
    deviance = 2 * (peak * log(peak / expected) - peak + expected)
    feature_exprs = {
        "peer_group": floor(log2(count)).cast("int"),
        "high_share": log((count + 1) / (col("movements") - count + 1)),
        "large_amounts": col("log_sizes") / count,
        "single_spike": log(largest) - log(withdrawn - largest + _SMOOTHING_AMOUNT),
        "burst": sqrt(F.abs(deviance)),
        "drains_deposits": log(withdrawn + _SMOOTHING_AMOUNT)
        - log(deposited + _SMOOTHING_AMOUNT),
    }
    features = _aggregate_activity(transactions).withColumns(feature_exprs)
    return accounts.select("account_id").join(features, "account_id", "left")


def fit_peer_baselines(features: DataFrame) -> DataFrame:
    """Compute each feature's ``median`` and ``spread`` per peer group; the null group is global."""

    def build_baseline(feature: str) -> Column:
        quantiles = percentile_approx(feature, [0.5, 0.9], _PERCENTILE_ACCURACY)
        spread = greatest(
            (quantiles[1] - quantiles[0]) / _P90_Z_SCORE, lit(_MIN_SPREAD)
        )
        return struct(quantiles[0].alias("median"), spread.alias("spread")).alias(
            feature
        )

    return (
        features.filter(isnotnull("peer_group"))
        .rollup("peer_group")
        .agg(
            F.count("*").alias("peers"),
            struct(*map(build_baseline, FEATURE_COLUMNS)).alias("norms"),
        )
    )


def score_accounts(features: DataFrame, baselines: DataFrame) -> DataFrame:
    """Rank accounts by anomaly score and report the top contributing feature.

    The score is the L2 norm of the features' robust z-scores, with negative values clipped to zero.
    """
    global_baseline = baselines.filter(isnull("peer_group")).select("norms").scalar()
    joined = skew_join(features, baselines, "peer_group", "left").withColumn(
        "overall", global_baseline
    )
    peer_weight = col("peers") / (col("peers") + PRIOR_PEERS)

    def blend_baselines(field: str) -> Column:
        return peer_weight * col(f"norms.{field}") + (1 - peer_weight) * col(
            f"overall.{field}"
        )

    def clipped_z_score(feature: str) -> Column:
        deviation = col(feature) - blend_baselines(f"{feature}.median")
        return greatest(deviation / blend_baselines(f"{feature}.spread"), lit(0))

    z_scores = {feature: clipped_z_score(feature) for feature in FEATURE_COLUMNS}
    score = sqrt(sum(col(feature) ** 2 for feature in FEATURE_COLUMNS))
    top_feature = greatest(
        *[
            struct(col(feature).alias("excess"), lit(feature).alias("trait"))
            for feature in FEATURE_COLUMNS
        ]
    )
    scored = joined.withColumns(z_scores).select(
        "account_id",
        zeroifnull("withdrawals").alias("withdrawal_count"),
        coalesce_zero("withdrawn").alias("total_withdrawn"),
        "largest_withdrawal",
        zeroifnull("peak_withdrawals").alias("peak_withdrawals"),
        when(score > 0, top_feature["trait"]).alias("main_reason"),
        score.alias("anomaly_score"),
    )
    return rank_descending(scored, "anomaly_rank", "anomaly_score")


def _aggregate_activity(transactions: DataFrame) -> DataFrame:
    """Aggregate positive amounts by day and then by account, keeping accounts with withdrawals."""
    withdrawal_amount = amount_if_type(WITHDRAWAL)
    day = when(withdrawal_amount.isNotNull(), unix_date("transaction_date")).alias(
        "day"
    )
    rolling_window = (
        Window.partitionBy("account_id")
        .orderBy("day")
        .rangeBetween(1 - BURST_WINDOW_DAYS, 0)
    )
    aggregations = {
        "movements": F.count("*"),
        "withdrawals": F.count(withdrawal_amount),
        "withdrawn": F.sum(withdrawal_amount),
        "log_sizes": F.sum(log1p(withdrawal_amount)),
        "deposited": F.sum(amount_if_type(DEPOSIT)),
    }
    return (
        transactions.filter("amount > 0")
        .groupBy("account_id", day)
        .agg(
            F.max(withdrawal_amount).alias("largest"),
            *[expr.alias(name) for name, expr in aggregations.items()],
        )
        .withColumn(
            "in_period",
            when(isnotnull("day"), F.sum("withdrawals").over(rolling_window)),
        )
        .groupBy("account_id")
        .agg(
            F.max("largest").alias("largest_withdrawal"),
            F.max("in_period").alias("peak_withdrawals"),
            *[F.sum(name).alias(name) for name in aggregations],
        )
        .filter("withdrawals > 0")
    )
