"""Evaluate posting requests and derive the resulting ledger rows and account balances.

A batch gives the same result as processing its requests one at a time in ``seq`` order. Evaluation
produces one decision row per request with its ``status``; all other tables derive from those rows.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count_if, isnotnull, isnull, lit, when

from tillbook.bank.rules import (
    DEBIT_TYPES,
    DEPOSIT_CREDIT_TYPES,
    TRANSACTION_TYPES,
    WITHDRAWAL,
    has_type,
    signed_amount,
)
from tillbook.functions.money import TOTAL_TYPE
from tillbook.operators.changes import get_latest_by_key, update_matched
from tillbook.operators.constraints import not_listed
from tillbook.operators.guarded import compute_guarded_balances
from tillbook.operators.joins import skew_join
from tillbook.operators.ordered import assign_ids, highest_id
from tillbook.sources.schemas import get_column_names

ADDED = "added"
ACCEPTED = "accepted"


@dataclass(frozen=True)
class PostingRule:
    """Posting policy: overdraft-checked types, null type handling and transaction date source."""

    guarded_types: tuple[str, ...]
    untyped_is_debit: bool
    dated_by_call: bool


DEBIT_GUARD = PostingRule(DEBIT_TYPES, untyped_is_debit=False, dated_by_call=False)
WITHDRAWAL_GUARD = PostingRule((WITHDRAWAL,), untyped_is_debit=True, dated_by_call=True)


def is_posted() -> Column:
    """Return a predicate matching requests that are posted to the ledger."""
    return col("status").isin(ADDED, ACCEPTED)


def evaluate_unguarded_postings(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Mark requests with a valid type and account as added, without balance checks or updates."""
    return _validate_requests(requests, accounts).select(
        *requests.columns,
        coalesce("fault", lit(ADDED)).alias("status"),
        lit(None).cast(TOTAL_TYPE).alias("balance_after"),
    )


def clear_posted_descriptions(decisions: DataFrame) -> DataFrame:
    """Set the description of posted requests to null, since a plain insert does not take one."""
    return decisions.withColumn("description", when(~is_posted(), col("description")))


def evaluate_guarded_postings(
    requests: DataFrame,
    accounts: DataFrame,
    rule: PostingRule,
    census: DataFrame | None = None,
) -> DataFrame:
    """Accept valid requests that pass the overdraft check and compute the balance after each.

    Account status and overdraft limit are ignored. ``census`` is used to detect hot accounts and
    may be the raw feed, which is cheaper to count than ``requests``.
    """
    affects_balance = isnull("fault") & (
        lit(rule.untyped_is_debit) | isnotnull("transaction_type")
    )
    balance_changes = _validate_requests(requests, accounts).select(
        "seq",
        "account_id",
        "fault",
        "opening",
        when(affects_balance, signed_amount(DEPOSIT_CREDIT_TYPES))
        .otherwise(0)
        .alias("change"),
        (affects_balance & has_type(*rule.guarded_types)).alias("guarded"),
    )
    funds_status = when(col("refused"), "insufficient_funds").otherwise(ACCEPTED)
    outcomes = compute_guarded_balances(balance_changes, census).select(
        "seq", coalesce("fault", funds_status).alias("status"), "balance_after"
    )
    # Join back afterwards to keep long descriptions out of the per-account sort and Python workers.
    decisions = requests.join(outcomes, "seq")
    if rule.dated_by_call:
        request_date = when(is_posted(), col("requested_at").cast("date"))
        return decisions.withColumn(
            "transaction_date", coalesce(request_date, "transaction_date")
        )
    return decisions


def assign_transaction_ids(decisions: DataFrame, transactions: DataFrame) -> DataFrame:
    """Assign the next ledger ids to posted requests in ``seq`` order; rejections consume no id."""
    max_id = highest_id(transactions, "transaction_id")
    return assign_ids(
        decisions, "transaction_id", "seq", after=max_id, where=is_posted()
    )


def build_new_transactions(decisions_with_ids: DataFrame) -> DataFrame:
    """Return the ledger rows for the posted requests."""
    return decisions_with_ids.filter(is_posted()).select(
        get_column_names("bank_transactions")
    )


def get_closing_balances(decisions: DataFrame) -> DataFrame:
    """Return the ``seq`` and resulting ``balance`` of the latest request for each account."""
    balances = decisions.select(
        "account_id", "seq", col("balance_after").alias("balance")
    )
    return get_latest_by_key(
        balances.filter(isnotnull("account_id")), ["account_id"], "seq"
    )


def apply_closing_balances(accounts: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return all accounts with their balances updated from the guarded postings.

    A balance is a sum of amounts, so it uses the total type, decimal(38,2), to avoid overflow.
    """
    balances = get_closing_balances(decisions).drop("seq")
    return update_matched(accounts, balances, "account_id")


def period_summary(
    opening: DataFrame,
    closing: DataFrame,
    transactions: DataFrame,
    decisions: DataFrame,
) -> DataFrame:
    """Summarize a period per account from opening and closing rows, prior ledger and decisions."""
    request_counts = decisions.groupBy("account_id").agg(
        count_if(is_posted()).alias("accepted_count"),
        count_if(~is_posted()).alias("refused_count"),
    )
    return (
        closing.join(
            opening.selectExpr("account_id", "balance AS opening_balance"), "account_id"
        )
        .join(request_counts, "account_id", "left")
        .join(transactions.groupBy("account_id").count(), "account_id", "left")
        .fillna(0, ["accepted_count", "refused_count", "count"])
        .select(
            "account_id",
            "account_status",
            "overdraft_limit",
            "opening_balance",
            col("balance").cast(TOTAL_TYPE).alias("closing_balance"),
            "accepted_count",
            "refused_count",
            (col("count") + col("accepted_count")).alias("transaction_count"),
        )
    )


def _validate_requests(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add the account's ``opening`` balance and the first constraint violation as ``fault``."""
    account_lookup = accounts.selectExpr(
        "account_id", "balance AS opening", "true AS known"
    )
    violation = when(
        not_listed("transaction_type", TRANSACTION_TYPES), "bad_type"
    ).when(isnotnull("account_id") & isnull("known"), "unknown_account")
    return (
        skew_join(requests, account_lookup, "account_id", "left")
        .withColumn("fault", violation)
        .drop("known")
    )
