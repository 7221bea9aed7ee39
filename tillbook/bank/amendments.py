"""Amendments to transaction amounts, and the audit trail of the previous values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from tillbook.bank.rules import posted_amount
from tillbook.functions.dates import trunc_to_month
from tillbook.functions.money import coalesce_zero
from tillbook.operators.changes import get_latest_by_key
from tillbook.operators.feeds import select_requests
from tillbook.operators.joins import split_by_candidate_keys, skew_join
from tillbook.operators.ordered import assign_ids, add_lag_values

REQUEST_TYPE = "amend_transaction"
AMENDED = "amended"
OUTCOME_COLUMNS = ["seq", "transaction_id", "new_amount", "status"]


def select_amendment_requests(bank_changes: DataFrame) -> DataFrame:
    """Select transaction amendment requests from the back-office feed."""
    columns = ("transaction_id", "new_amount", "requested_by", "requested_at")
    return select_requests(bank_changes, REQUEST_TYPE, *columns)


def amend_transactions(
    transactions: DataFrame, requests: DataFrame, unaffected: DataFrame | None = None
) -> DataFrame:
    """Update each transaction to the amount of its latest amendment, even if that is null.

    A transaction without an account is never amended, since its audit record requires one.
    Balances are not adjusted. If the ledger is already split by candidate keys, pass the
    candidates as ``transactions`` and the remaining rows as ``unaffected``.
    """
    if unaffected is None:
        transactions, unaffected = split_by_candidate_keys(
            transactions, requests, "transaction_id"
        )
    latest = get_latest_by_key(
        requests.select("transaction_id", "seq", "new_amount"),
        ["transaction_id"],
        "seq",
    )
    is_amended = isnotnull("seq") & isnotnull("account_id")
    return (
        transactions.join(latest, "transaction_id", "left")
        .withColumn(
            "amount", when(is_amended, col("new_amount")).otherwise(col("amount"))
        )
        .select(transactions.columns)
        .unionByName(unaffected)
    )


def validate_amendment_requests(
    requests: DataFrame,
    transactions: DataFrame,
    prior_outcomes: DataFrame | None = None,
) -> DataFrame:
    """Join each request to the current state of its transaction and add a ``status``.

    If ``prior_outcomes`` from earlier runs are given, a transaction's latest amendment there
    determines its current amount, and older requests are marked as superseded.
    """
    current = transactions.drop("description").withColumn("found", lit(True))
    status = when(isnull("found"), "unknown_transaction")
    status = status.when(isnull("account_id"), "no_account")
    if prior_outcomes is not None:
        latest = get_latest_by_key(
            prior_outcomes.filter(col("status") == AMENDED), ["transaction_id"], "seq"
        )
        last_applied = latest.selectExpr(
            "transaction_id", "struct(seq, new_amount) AS last"
        )
        current = current.join(last_applied, "transaction_id", "left")
        current = current.withColumn(
            "amount", expr("IF(last IS NULL, amount, last.new_amount)")
        )
        status = status.when(col("seq") < col("last.seq"), "superseded")
    joined = skew_join(requests, current, "transaction_id", "left")
    return joined.withColumn("status", status.otherwise(AMENDED)).drop("found", "last")


def build_audit_records(validated: DataFrame, after: int = 0) -> DataFrame:
    """Build an audit record of the previous values for each amendment, including no-op updates.

    Audit ids are assigned in ``seq`` order, starting at ``after + 1``.
    """
    applied = validated.filter(col("status") == AMENDED)
    # The struct distinguishes a previous amendment to null from no previous amendment.
    lag_columns = {"earlier": struct("new_amount")}
    history = add_lag_values(applied, ["transaction_id"], "seq", lag_columns)
    old_amount = when(isnull("earlier"), col("amount")).otherwise(
        col("earlier.new_amount")
    )
    old_rows = history.select(
        "seq",
        "transaction_id",
        "account_id",
        "transaction_type",
        old_amount.alias("amount"),
        col("transaction_date").cast("timestamp_ntz"),
        lit(None).cast("long").alias("branch_id"),
        lit(None).cast("string").alias("notes"),
        col("requested_by").alias("modified_by"),
        col("requested_at").alias("modified_at"),
    )
    return assign_ids(old_rows, "audit_id", "seq", after).select(
        "audit_id", *old_rows.columns[1:]
    )


def summarize_restatements(
    audit_trail: DataFrame, before: DataFrame, after: DataFrame
) -> DataFrame:
    """Aggregate the audit trail by account and month, with net flow before and after amendment."""
    keys = ["account_id", "statement_month"]
    group_columns = [
        "account_id",
        trunc_to_month(col("transaction_date").cast("date")).alias(keys[1]),
    ]
    restated = audit_trail.groupBy(*group_columns).agg(
        count_distinct("transaction_id").alias("corrected_transactions"),
        count("*").alias("audit_rows"),
        coalesce_zero(F.sum("amount")).alias("audited_total"),
    )
    ledgers = {"net_before": before, "net_after": after}
    old_flows, new_flows = (
        ledgers[name].select(*group_columns, posted_amount().alias(name))
        for name in ledgers
    )
    net_flows = (
        old_flows.unionByName(new_flows, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(*[coalesce_zero(F.sum(name)).alias(name) for name in ledgers])
    )
    return skew_join(restated, net_flows, keys, match_nulls=True)
