"""Database-level bank jobs: apply all request feeds, and restore from a backup and the log."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit

from tillbook.bank import amendments, posting
from tillbook.functions.money import TOTAL_TYPE, sum_money
from tillbook.operators.feeds import truncate_feed
from tillbook.operators.stacking import union_with_label
from tillbook.plans.bank import steps
from tillbook.plans.bank.backups import (
    RESTORE_POINT,
    full_backup,
    verify_backup,
    write_log,
)
from tillbook.sources import Folders, Release, Tables, open_release, read_tables
from tillbook.sources.schemas import BANK_FEEDS, BANK_TABLES
from tillbook.sources.workspace import new_scratch_path

_DATABASE_TABLES = (*BANK_TABLES, "transaction_audit")


def apply_feeds(
    spark: SparkSession,
    data_dir: Folders,
    out_dir: str | None = None,
    point: datetime | None = None,
) -> DataFrame:
    """Commit postings, corrections, limits and openings as one version, and return table stats.

    If ``point`` is set, each feed is truncated before its first request at or after that time. The
    two feeds have no relative ordering, so accounts and transactions created by one request are not
    visible to other requests. This makes the result independent of how the feeds are batched.
    """
    with open_release(spark, data_dir, out_dir) as (tables, release):
        return _profile_database(
            _apply_and_commit(
                release, *(truncate_feed(tables[feed], point) for feed in BANK_FEEDS)
            )
        )


def restore_database(
    spark: SparkSession,
    data_dir: Folders,
    backup_dir: str,
    out_dir: str | None = None,
    point: datetime | None = None,
) -> DataFrame:
    """Restore all tables and the audit trail from a full backup and the two input feeds.

    The feeds may overlap the backup. Requests already recorded in the backup are skipped, and the
    rest are replayed as in ``apply_feeds``.
    """
    feeds = [
        truncate_feed(feed, point) for feed in read_tables(spark, data_dir, *BANK_FEEDS)
    ]
    with open_release(spark, backup_dir, out_dir) as (backup, release):
        verify_backup(backup, release, BANK_TABLES)
        return _profile_database(_apply_and_commit(release, *feeds))


def recover_database(
    spark: SparkSession,
    data_dir: Folders,
    out_dir: str | None = None,
    point: datetime = RESTORE_POINT,
) -> DataFrame:
    """Run a recovery drill: apply feeds up to ``point``, back up, then restore with the full log.

    Returns per-table statistics as read back from the backup and from the restored database.
    """
    root = out_dir or new_scratch_path(spark, "output")
    working_dir, backup_dir, log_dir, restored_dir = (
        f"{root}/{name}" for name in ("working", "backup", "log", "restored")
    )
    apply_feeds(spark, data_dir, working_dir, point)
    backup_stats = full_backup(
        spark, working_dir, backup_dir, "recovery drill", also=["transaction_audit"]
    )
    write_log(Tables.open(spark, data_dir), log_dir)
    stats_by_stage = {
        "backup": _profile_backup(Tables.open(spark, backup_dir), backup_stats),
        "restored": restore_database(spark, log_dir, backup_dir, restored_dir),
    }
    return union_with_label("stage", stats_by_stage.items())


def _apply_and_commit(
    release: Release, requests: DataFrame, changes: DataFrame
) -> Tables:
    tables = release.source
    candidate_txns, unaffected_txns = steps.split_ledger_by_corrections(
        tables, tables["bank_transactions"], changes
    )
    existing_accounts, created_accounts = _split_existing_and_created(
        tables["accounts"], tables.get("opening_outcomes")
    )
    existing_txns, created_txns = _split_existing_and_created(
        candidate_txns, tables.get("posting_outcomes")
    )
    release.keep("branches")
    release.keep("bank_customers")

    pending_requests = steps.get_pending_postings(tables, requests)
    outcomes = posting.evaluate_guarded_postings(
        pending_requests, existing_accounts, posting.DEBIT_GUARD, census=requests
    )
    outcomes_with_ids = steps.record_postings(release, outcomes, excerpt=candidate_txns)
    corrections = steps.get_unapplied_corrections(release, existing_txns, changes)
    amended_txns = amendments.amend_transactions(
        existing_txns, corrections, unaffected_txns
    )
    created_txns = created_txns.unionByName(
        posting.build_new_transactions(outcomes_with_ids)
    )
    release.replace("bank_transactions", amended_txns.unionByName(created_txns))

    closing_accounts = posting.apply_closing_balances(
        steps.apply_overdraft_limits(release, existing_accounts, changes),
        outcomes_with_ids,
    )
    created_accounts = created_accounts.unionByName(
        steps.open_accounts(release, changes)
    )
    release.replace("accounts", closing_accounts.unionByName(created_accounts))
    return release.commit()


def _split_existing_and_created(
    df: DataFrame, outcomes: DataFrame | None
) -> tuple[DataFrame, DataFrame]:
    """Split a table into pre-existing rows and rows created by earlier requests.

    New ids exceed all existing ones, so only rows at or above the lowest created id are joined.
    """
    if outcomes is None:
        return df, df.limit(0)
    key_col = df.columns[0]
    created_ids = outcomes.select(key_col).dropna()
    (min_created_id,) = created_ids.agg(F.min(key_col)).first()
    is_recent = isnotnull(key_col) & (
        lit(False) if min_created_id is None else col(key_col) >= min_created_id
    )
    recent_df = df.filter(is_recent)
    existing_df = df.filter(~is_recent).unionByName(
        recent_df.join(created_ids, key_col, "left_anti")
    )
    return existing_df, recent_df.join(created_ids, key_col, "left_semi")


def _profile_backup(backup: Tables, backup_stats: DataFrame) -> DataFrame:
    """Profile a backup, reusing its read-back statistics, which lack only the overdraft limits."""
    account_stats = _profile_database(backup, ["accounts"])
    other_stats = backup_stats.filter(col("table_name") != "accounts")
    return account_stats.unionByName(other_stats, allowMissingColumns=True).select(
        account_stats.columns
    )


def _profile_database(
    tables: Tables, table_names: Sequence[str] = _DATABASE_TABLES
) -> DataFrame:
    def profile_table(df: DataFrame) -> DataFrame:
        money_col = next(
            (name for name in ("balance", "amount") if name in df.columns), None
        )
        limit_total = (
            F.sum("overdraft_limit") if "overdraft_limit" in df.columns else lit(None)
        )
        return df.agg(
            count("*").alias("row_count"),
            F.max(df.columns[0]).alias("max_key"),
            (sum_money(money_col) if money_col else lit(None).cast(TOTAL_TYPE)).alias(
                "money_total"
            ),
            limit_total.cast("long").alias("limit_total"),
        )

    return union_with_label(
        "table_name", ((name, profile_table(tables[name])) for name in table_names)
    )
