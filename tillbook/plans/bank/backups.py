"""Full and incremental backups, and point-in-time recovery.

A backup is read back and validated before it is published, so it supersedes the previous one only
when it is known to be complete. Superseded files are left for the operator's retention policy.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillbook.bank import posting
from tillbook.bank.amendments import amend_transactions
from tillbook.functions.dates import timestamp_ntz_literal
from tillbook.functions.money import MONEY_TYPE
from tillbook.operators.changes import apply_diff, diff_tables
from tillbook.operators.profiles import (
    ProfileMismatchError,
    observe_profile,
    profile_tables,
    require_matching_profiles,
)
from tillbook.operators.stacking import union_with_label
from tillbook.plans.bank import steps
from tillbook.sources import Folders, Release, Tables, open_release, read_tables
from tillbook.sources.schemas import BANK_FEEDS, BANK_TABLES, get_key_column
from tillbook.sources.workspace import new_scratch_path, materialize

RESTORE_POINT = datetime(2025, 1, 16)

_PROFILE_TABLE = "backup_profile"
_POST_CHANGE_PROFILE_TABLE = "profile_after_changes"
_LEDGER_TABLES = ("accounts", "bank_transactions")


def full_backup(
    spark: SparkSession,
    data_dir: Folders,
    out_dir: str | None = None,
    name: str = "bank",
    also: Sequence[str] = (),
) -> DataFrame:
    """Write a named backup of the bank's four tables and return the profiles of the copies.

    The audit trail and the records of processed requests are included if the input has any.
    Additional tables listed in ``also`` are backed up and profiled too.
    """
    table_names = (*BANK_TABLES, *also)
    with open_release(spark, data_dir, out_dir) as (tables, release):
        tables.verify_schemas(table_names)
        profiles_df = back_up_tables(release, table_names, name)[_PROFILE_TABLE].drop(
            "checksum"
        )
        return profiles_df.filter(col("table_name").isin(*table_names))


def back_up_tables(
    release: Release, table_names: Sequence[str], backup_name: str
) -> Tables:
    """Copy tables from a release's source, validate them, and publish them with their profiles.

    The source's record tables are included, since they tell a restore which requests were already
    applied. Nothing is carried over from an earlier backup.
    """
    record_tables = [name for name in steps.RECORD_TABLES if name in release.source]
    table_names = list(dict.fromkeys([*table_names, *record_tables]))
    release.start_afresh()
    for name in table_names:
        release.replace(name, release.source[name])
    source_profiles_df = materialize(
        profile_tables((name, release.source[name]) for name in table_names)
    )
    release.replace(
        _PROFILE_TABLE,
        profile_tables((name, release.read_back(name)) for name in table_names),
    )
    require_matching_profiles(
        source_profiles_df, release.read_back(_PROFILE_TABLE), "the backup"
    )
    return release.commit(backup=backup_name)


def change_backup(
    spark: SparkSession, data_dir: Folders, backup_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the rows of the bank's tables that changed since the full backup in ``backup_dir``."""
    current = Tables.open(spark, data_dir)
    tables = {name: current[name] for name in BANK_TABLES}
    return export_changes(Tables.open(spark, backup_dir), tables, out_dir)


def export_changes(
    snapshot: Tables, current: Mapping[str, DataFrame], out_dir: str | None = None
) -> DataFrame:
    """Write each table's inserted, updated and deleted rows in full to ``<table>_changes``.

    The export is published only if applying it to the snapshot reproduces the current state.
    The result lists the changes by key, with the amounts before and after.
    """
    release = Release(snapshot, out_dir)
    profile_getters = {}
    for name, df in current.items():
        # The diff needs this shuffle anyway, and the observation must come after it.
        observed_df, profile_getters[name] = observe_profile(
            df.repartition(get_key_column(name))
        )
        release.replace(
            f"{name}_changes",
            diff_tables(snapshot[name], observed_df, get_key_column(name)),
        )
    diffs = {name: release.read_back(f"{name}_changes") for name in current}
    current_profiles_df = union_with_label(
        "table_name",
        ((name, get_profile()) for name, get_profile in profile_getters.items()),
    )
    release.replace(_POST_CHANGE_PROFILE_TABLE, current_profiles_df)
    rebuilt_tables = (
        (name, apply_diff(snapshot[name], diffs[name], get_key_column(name)))
        for name in current
    )
    require_matching_profiles(
        release.read_back(_POST_CHANGE_PROFILE_TABLE),
        profile_tables(rebuilt_tables),
        "the snapshot plus export",
    )
    release.commit()
    return union_with_label(
        "table_name",
        ((name, _summarize_changes(changes_df)) for name, changes_df in diffs.items()),
    )


def restore_changes(
    spark: SparkSession, data_dir: Folders, backup_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Restore the four tables from a full backup and the ``change_backup`` export in ``data_dir``."""
    with open_release(spark, data_dir, out_dir) as (export, release):
        backup = Tables.open(spark, backup_dir)
        verify_backup(backup, release, BANK_TABLES)
        for name in BANK_TABLES:
            release.replace(
                name,
                apply_diff(
                    backup[name], export[f"{name}_changes"], get_key_column(name)
                ),
            )
        restored_profiles_df = profile_tables(
            (name, release.read_back(name)) for name in BANK_TABLES
        )
        require_matching_profiles(
            export[_POST_CHANGE_PROFILE_TABLE],
            restored_profiles_df,
            "the backup plus export",
        )
        release.commit()
        return export[_POST_CHANGE_PROFILE_TABLE].drop("checksum")


def restore_ledger(
    spark: SparkSession,
    data_dir: Folders,
    backup_dir: str,
    point: datetime,
    out_dir: str | None = None,
) -> DataFrame:
    """Restore the ledger as of ``point`` from a full backup and the two feeds in ``data_dir``.

    Requests already in the backup are skipped. Corrections apply to the backed-up transactions
    and are audited, and valid postings are appended without a balance check.
    """
    before_cutoff = col("requested_at") < timestamp_ntz_literal(point)
    requests_df, changes_df = (
        feed.filter(before_cutoff) for feed in read_tables(spark, data_dir, *BANK_FEEDS)
    )
    with open_release(spark, backup_dir, out_dir) as (backup, release):
        verify_backup(backup, release, _LEDGER_TABLES)
        accounts_df, ledger_df = (backup[name] for name in _LEDGER_TABLES)
        decisions_df = posting.evaluate_unguarded_postings(
            steps.get_pending_postings(backup, requests_df), accounts_df
        )
        candidates_df, unchanged_df = steps.split_ledger_by_corrections(
            backup, ledger_df, changes_df
        )
        new_transactions_df = posting.build_new_transactions(
            steps.record_postings(release, decisions_df, excerpt=candidates_df)
        )
        corrections_df = steps.get_unapplied_corrections(
            release, candidates_df, changes_df
        )
        amended_df = amend_transactions(candidates_df, corrections_df, unchanged_df)
        release.replace(
            "bank_transactions", amended_df.unionByName(new_transactions_df)
        )
        return release.commit()["bank_transactions"]


def restore_to_point(
    spark: SparkSession,
    data_dir: Folders,
    out_dir: str | None = None,
    point: datetime = RESTORE_POINT,
) -> DataFrame:
    """Run a recovery drill: write a full backup and the log, then restore from those alone."""
    tables = Tables.open(spark, data_dir)
    root = out_dir or new_scratch_path(spark, "output")
    back_up_tables(Release(tables, f"{root}/backup"), _LEDGER_TABLES, "recovery drill")
    write_log(tables, f"{root}/log")
    return restore_ledger(
        spark, f"{root}/log", f"{root}/backup", point, f"{root}/restored"
    )


def write_log(tables: Tables, log_dir: str) -> None:
    """Publish a copy of both feeds as the log to replay during a restore."""
    release = Release(tables, log_dir)
    for feed in BANK_FEEDS:
        release.replace(feed, tables[feed])
    release.commit()


def verify_backup(
    backup: Tables, restore_release: Release, table_names: Sequence[str]
) -> None:
    """Raise unless the backup is complete and the given tables and record tables are unchanged."""
    if _PROFILE_TABLE not in backup or not all(name in backup for name in table_names):
        raise ProfileMismatchError(
            f"{backup.versions[0].folder} holds no completed backup of {table_names}"
        )
    if backup.home_of(_PROFILE_TABLE).folder == restore_release.folder:
        raise ValueError("a restore must not be published over its own backup")
    tables_to_verify = [*table_names, *steps.RECORD_TABLES]
    expected_df = backup[_PROFILE_TABLE].filter(
        col("table_name").isin(tables_to_verify)
    )
    actual_df = profile_tables(
        (name, backup[name]) for name in tables_to_verify if name in backup
    )
    require_matching_profiles(expected_df, actual_df, "the backup")


def _summarize_changes(changes_df: DataFrame) -> DataFrame:
    if "amount" in changes_df.schema["new_row"].dataType.fieldNames():
        old_amount = col("old_row.amount")
        new_amount = col("new_row.amount")
    else:
        old_amount = new_amount = lit(None).cast(MONEY_TYPE)
    key = col(changes_df.columns[0]).alias("row_key")
    return changes_df.select(
        key,
        "change_type",
        old_amount.alias("old_amount"),
        new_amount.alias("new_amount"),
    )
