"""Streaming jobs for the bank: posting, auditing and large-withdrawal alerts."""

from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, dayofmonth, expr, lit, size
from pyspark.sql.streaming import StreamingQuery

from tillbook.bank import amendments, posting
from tillbook.bank.rules import (
    LARGE_WITHDRAWAL_AMOUNT,
    LARGE_WITHDRAWAL_COUNT,
    is_large_withdrawal,
)
from tillbook.functions.dates import trunc_to_month
from tillbook.functions.money import TOTAL_TYPE, sum_money
from tillbook.operators.changes import get_latest_by_key
from tillbook.operators.feeds import deduplicate_requests
from tillbook.operators.joins import prune_tables_by_keys, skew_join
from tillbook.sources import Folders, Release, Tables, read_tables
from tillbook.sources.workspace import materialize
from tillbook.streaming.batches import (
    get_current_rows,
    get_max_id,
    publish_batches,
    publish_outcomes,
)
from tillbook.streaming.inbox import REPLAY_BATCHES, read_inbox, read_requests, replay


def start_posting(
    spark: SparkSession,
    data_dir: Folders,
    inbox: str,
    out_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Post incoming requests, updating account balances and rejecting debits that would overdraw.

    Maintains ``posting_outcomes``, ``accepted_transactions`` and ``balances``. A request that
    arrives after a later one for the same account was processed is routed to ``late_calls``.
    """

    def flag_late(state: Tables, batch: DataFrame) -> DataFrame:
        (last_seq_df,) = prune_tables_by_keys(
            batch, "account_id", state["balances"].drop("balance")
        )
        is_late = (col("seq") < col("last_seq")).eqNullSafe(True)
        joined_df = skew_join(batch, last_seq_df, "account_id", "left")
        return joined_df.withColumn("late", is_late).drop("last_seq")

    def post_batch(release: Release, batch: DataFrame) -> None:
        (accounts_df,) = read_tables(spark, data_dir, "accounts")
        opening_df = accounts_df.select(
            "account_id",
            col("balance").cast(TOTAL_TYPE),
            lit(None).cast("long").alias("last_seq"),
        )
        current_df = materialize(
            get_current_rows(
                opening_df, release.source.get("balances"), batch, "account_id"
            )
        )
        requests_df = deduplicate_requests(batch)
        evaluated_df = materialize(
            posting.evaluate_guarded_postings(
                requests_df, current_df, posting.DEBIT_GUARD, census=batch
            )
        )
        closing_df = posting.get_closing_balances(evaluated_df).withColumnRenamed(
            "seq", "last_seq"
        )
        balance_updates_df = closing_df.join(current_df, "account_id", "left_semi")
        outcomes_df = evaluated_df.select(
            "seq", "account_id", "status", "balance_after"
        )
        accepted_df = evaluated_df.filter(posting.is_posted()).select(batch.columns)
        release.upsert(
            "balances", balance_updates_df, ["account_id"], initial=opening_df
        )
        release.append("posting_outcomes", outcomes_df)
        release.append("accepted_transactions", accepted_df)

    stream_df = read_inbox(spark, inbox, "posting_requests")
    return publish_outcomes(
        stream_df, out_dir, "posting_outcomes", post_batch, every, flag_late
    )


def start_auditing(
    spark: SparkSession,
    data_dir: Folders,
    inbox: str,
    out_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Audit incoming ledger amendments, recording each transaction's previous values.

    Maintains ``transaction_audit``, ``audit_outcomes`` and ``amended_amounts``, which holds the
    latest amount of each amended transaction.
    """

    def audit_batch(release: Release, batch: DataFrame) -> dict[str, int]:
        state = release.source
        (ledger_df,) = read_tables(spark, data_dir, "bank_transactions")
        current_df = get_current_rows(
            ledger_df, state.get("amended_amounts"), batch, "transaction_id"
        )
        validated_df = materialize(
            amendments.validate_amendment_requests(
                amendments.select_amendment_requests(batch), current_df
            )
        )
        amounts_df = validated_df.filter(col("status") == amendments.AMENDED).select(
            "transaction_id", "seq", col("new_amount").alias("amount")
        )
        max_audit_id = get_max_id(release, state.get("transaction_audit"), "audit_id")
        audit_df = amendments.build_audit_records(validated_df, after=max_audit_id)
        release.append("transaction_audit", audit_df)
        release.append(
            "audit_outcomes", validated_df.select(amendments.OUTCOME_COLUMNS)
        )
        key_cols = ["transaction_id"]
        release.upsert(
            "amended_amounts",
            get_latest_by_key(amounts_df, key_cols, "seq").drop("seq"),
            key_cols,
        )
        return {"audit_id": max_audit_id + audit_df.count()}

    stream_df = read_requests(spark, inbox, "bank_changes", amendments.REQUEST_TYPE)
    return publish_outcomes(stream_df, out_dir, "audit_outcomes", audit_batch, every)


def start_withdrawal_alerts(
    spark: SparkSession,
    data_dir: Folders,
    inbox: str,
    out_dir: str,
    every: str | None = None,
    above: Decimal = LARGE_WITHDRAWAL_AMOUNT,
    more_than: int = LARGE_WITHDRAWAL_COUNT,
) -> StreamingQuery:
    """Maintain ``withdrawal_alerts``: one row per account and month with too many large withdrawals.

    Late data is always accepted, so there is no watermark. The state for each month is a sum and
    a cumulative count per day. It has a fixed size, is partially aggregated before the shuffle, and
    identifies the day the threshold was exceeded even when rows arrive out of order.
    """
    cumulative_counts_sql = ", ".join(f"count_if(day <= {day})" for day in range(1, 32))
    monthly_df = (
        read_inbox(spark, inbox, "bank_transactions")
        .filter(is_large_withdrawal(above))
        .dropna(subset=["account_id", "transaction_date"])
        .withColumn("day", dayofmonth("transaction_date"))
        .groupBy("account_id", trunc_to_month("transaction_date").alias("alert_month"))
        .agg(
            F.count("*").alias("large_withdrawals"),
            sum_money("amount").alias("total_amount"),
            expr(f"array({cumulative_counts_sql})").alias("up_to_day"),
        )
        .filter(col("large_withdrawals") > more_than)
    )
    days_within_limit = size(F.filter("up_to_day", lambda count: count <= more_than))

    def upsert_alerts(release: Release, updates_df: DataFrame) -> None:
        (accounts_df,) = prune_tables_by_keys(
            updates_df, "account_id", Tables.open(spark, data_dir)["accounts"]
        )
        alerts_df = updates_df.join(
            accounts_df.select("account_id"), "account_id"
        ).withColumn("alert_date", date_add("alert_month", days_within_limit))
        release.upsert(
            "withdrawal_alerts",
            alerts_df.drop("up_to_day"),
            ["account_id", "alert_month"],
        )

    return publish_batches(
        monthly_df, out_dir, upsert_alerts, every, output_mode="update"
    )


def post_transactions(
    spark: SparkSession,
    data_dir: Folders,
    out_dir: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay the posting requests through the posting stream and return each request's outcome."""
    start_stream = partial(start_posting, spark, data_dir)
    folder = replay(
        spark, data_dir, ["posting_requests"], start_stream, out_dir, batches
    )
    return Tables.open(spark, folder)["posting_outcomes"]


def audit_updates(
    spark: SparkSession,
    data_dir: Folders,
    out_dir: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay the back-office feed through the audit stream and return the audit trail."""
    start_stream = partial(start_auditing, spark, data_dir)
    folder = replay(spark, data_dir, ["bank_changes"], start_stream, out_dir, batches)
    return Tables.open(spark, folder)["transaction_audit"]


def large_withdrawal_alerts(
    spark: SparkSession,
    data_dir: Folders,
    out_dir: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay the ledger through the alert stream and return the alerts."""
    start_stream = partial(start_withdrawal_alerts, spark, data_dir)
    folder = replay(
        spark, data_dir, ["bank_transactions"], start_stream, out_dir, batches
    )
    return Tables.open(spark, folder)["withdrawal_alerts"]
