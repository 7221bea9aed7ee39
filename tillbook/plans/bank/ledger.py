"""Jobs that change the ledger: posting, amending, auditing and closing a period.

Each job is idempotent: it commits every request's outcome in the same version as the tables it
changes, and skips requests that already have an outcome, so replaying a feed posts no duplicates.
With ``strict``, a single rejected request fails the job and nothing is published.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tillbook.bank import amendments, posting
from tillbook.bank.cleaning import fill_missing_statuses
from tillbook.operators.joins import split_by_candidate_keys
from tillbook.plans.bank import steps
from tillbook.plans.bank.backups import back_up_tables
from tillbook.sources import Folders, Release, Tables, open_release
from tillbook.sources.schemas import BANK_FEEDS
from tillbook.sources.workspace import new_scratch_path

_LEDGER_TABLES = ("accounts", "bank_transactions")
_GUARD_RESULT_COLUMNS = [
    "seq",
    "account_id",
    "status",
    "balance_after",
    "transaction_id",
]


def add_transactions(
    spark: SparkSession,
    data_dir: Folders,
    out_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Append the valid posting requests to the ledger with new ids, without updating balances."""
    with open_release(spark, data_dir, out_dir) as (tables, release):
        pending_requests = steps.get_pending_postings(
            tables, tables["posting_requests"]
        )
        outcomes = posting.evaluate_unguarded_postings(
            pending_requests, tables["accounts"]
        )
        _append_to_ledger(release, posting.clear_posted_descriptions(outcomes), strict)
        return release.commit()["posting_outcomes"].select(
            "seq",
            "status",
            "transaction_id",
            "account_id",
            "transaction_date",
            "amount",
            "transaction_type",
        )


def post_debit_guard(
    spark: SparkSession,
    data_dir: Folders,
    out_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Post requests in order, rejecting withdrawals, transfers or purchases that would overdraw."""
    with open_release(spark, data_dir, out_dir) as (_, release):
        return _commit_postings(release, posting.DEBIT_GUARD, strict).select(
            _GUARD_RESULT_COLUMNS
        )


def post_withdrawal_guard(
    spark: SparkSession,
    data_dir: Folders,
    out_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Post requests in order with their request date, rejecting only overdrawing withdrawals."""
    with open_release(spark, data_dir, out_dir) as (_, release):
        posted_date = when(posting.is_posted(), col("transaction_date")).alias(
            "transaction_date"
        )
        return _commit_postings(release, posting.WITHDRAWAL_GUARD, strict).select(
            *_GUARD_RESULT_COLUMNS, posted_date
        )


def amend_transactions(
    spark: SparkSession, data_dir: Folders, out_dir: str | None = None
) -> DataFrame:
    """Merge the latest amount correction for each transaction, and return the updated ledger.

    The audit trail is published in the same version. A correction that arrives after a newer one
    for the same transaction is not applied, and is reported as superseded.
    """
    with open_release(spark, data_dir, out_dir) as (tables, release):
        return _commit_corrections(release, tables["bank_changes"])["bank_transactions"]


def audit_updates(
    spark: SparkSession, data_dir: Folders, out_dir: str | None = None
) -> DataFrame:
    """Record the old values of each corrected transaction, with who changed it and when."""
    with open_release(spark, data_dir, out_dir) as (tables, release):
        candidate_txns, _ = split_by_candidate_keys(
            tables["bank_transactions"], tables["bank_changes"], "transaction_id"
        )
        steps.audit_corrections(release, candidate_txns, tables["bank_changes"])
        return release.commit()["transaction_audit"]


def restate_ledger(
    spark: SparkSession, data_dir: Folders, out_dir: str | None = None, runs: int = 2
) -> DataFrame:
    """Apply a backlog of corrections in ``runs`` batches, and summarize the restated statements.

    Each batch reads the feed up to a higher ``seq`` and commits the ledger and audit trail, so a
    failure loses at most one batch. Returns before and after values per corrected account and month.
    """
    if runs < 1:
        raise ValueError(f"cannot work in {runs} runs")
    input_tables = Tables.open(spark, data_dir)
    target_dir = out_dir or new_scratch_path(spark, "output")
    source_dirs = [target_dir, *(version.folder for version in input_tables.versions)]
    feed = input_tables["bank_changes"]
    seq_cutoffs = feed.approxQuantile(
        "seq", [run / runs for run in range(1, runs + 1)], 0.01
    )[:-1]
    for changes in [
        *(feed.filter(col("seq") <= cutoff) for cutoff in seq_cutoffs),
        feed,
    ]:
        with open_release(spark, source_dirs, target_dir) as (_, release):
            output_tables = _commit_corrections(release, changes)
    ledgers = (tables["bank_transactions"] for tables in (input_tables, output_tables))
    return amendments.summarize_restatements(
        output_tables["transaction_audit"], *ledgers
    )


def period_close(
    spark: SparkSession, data_dir: Folders, out_dir: str | None = None
) -> DataFrame:
    """Close the period: clean statuses, apply overdraft changes and post guarded transactions.

    The opening accounts and ledger are first backed up to ``<out_dir>/backup``. A restart reuses
    any work the interrupted run completed, and rerunning a completed job is a no-op.
    """
    with open_release(spark, data_dir, out_dir) as (tables, release):
        tables.verify_schemas(_LEDGER_TABLES + BANK_FEEDS)
        if (
            committed_tables := release.resume(
                _LEDGER_TABLES + BANK_FEEDS, "period close"
            )
        ) is not None:
            return committed_tables["period_summary"]

        backup_release = Release(tables, f"{release.folder}/backup")
        if backup_release.resume(_LEDGER_TABLES) is None:
            back_up_tables(backup_release, _LEDGER_TABLES, "opening books")

        opening_accounts, ledger = (tables[name] for name in _LEDGER_TABLES)
        outcomes = _append_to_ledger(
            release, _evaluate_guarded_postings(tables, posting.DEBIT_GUARD)
        )
        updated_accounts = steps.apply_overdraft_limits(
            release, fill_missing_statuses(opening_accounts), tables["bank_changes"]
        )
        closing_accounts = posting.apply_closing_balances(updated_accounts, outcomes)
        release.replace("accounts", closing_accounts)
        release.replace(
            "period_summary",
            posting.period_summary(
                opening_accounts, closing_accounts, ledger, outcomes
            ),
        )
        return release.commit()["period_summary"]


def _evaluate_guarded_postings(tables: Tables, rule: posting.PostingRule) -> DataFrame:
    feed = tables["posting_requests"]
    return posting.evaluate_guarded_postings(
        steps.get_pending_postings(tables, feed), tables["accounts"], rule, feed
    )


def _commit_postings(
    release: Release, rule: posting.PostingRule, strict: bool
) -> DataFrame:
    outcomes = _append_to_ledger(
        release, _evaluate_guarded_postings(release.source, rule), strict
    )
    release.replace(
        "accounts", posting.apply_closing_balances(release.source["accounts"], outcomes)
    )
    return release.commit()["posting_outcomes"]


def _append_to_ledger(
    release: Release, outcomes: DataFrame, strict: bool = False
) -> DataFrame:
    outcomes_with_ids = steps.record_postings(release, outcomes, strict)
    release.append(
        "bank_transactions", posting.build_new_transactions(outcomes_with_ids)
    )
    return outcomes_with_ids


def _commit_corrections(release: Release, changes: DataFrame) -> Tables:
    ledger = release.source["bank_transactions"]
    candidate_txns, unaffected_txns = steps.split_ledger_by_corrections(
        release.source, ledger, changes
    )
    corrections = steps.get_unapplied_corrections(release, candidate_txns, changes)
    if corrections.isEmpty():
        release.keep("bank_transactions")
    else:
        amended_txns = amendments.amend_transactions(
            candidate_txns, corrections, unaffected_txns
        )
        release.replace("bank_transactions", amended_txns)
    return release.commit()
