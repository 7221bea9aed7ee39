"""Test that backups restore exactly and that corrupt ones are never published or restored."""

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from tests.made_up import MAX_AMOUNT
from tests.support import (
    make_request,
    write_stream_input,
    make_posting_request,
    read_published_rows,
    collect_sorted_rows,
    stopped_before_commit,
)
from tillbook.operators.profiles import (
    ProfileMismatchError,
    profile_tables,
    require_matching_profiles,
)
from tillbook.plans.bank import backups, database, ledger, steps
from tillbook.sources import Release, Tables
from tillbook.sources.schemas import BANK_TABLES
from tillbook.sources.versions import read_version
from tillbook.streaming.archive import log_backup


@pytest.fixture
def books(extracts):
    return extracts(
        bank_customers=[(1, "A"), (2, "B")],
        accounts=[(1, 1, "Savings", 0)],
        bank_transactions=[(1, 1, None, 10), (2, 1, None, 20), (3, 1, None, None)],
        posting_requests=[
            make_posting_request(1, 1, "Withdrawal", 99),
            make_posting_request(5, 1, "Deposit", 1),
        ],
        bank_changes=[
            make_request(2, "amend_transaction", transaction_id=1, new_amount=11),
            make_request(3, "amend_transaction", transaction_id=4, new_amount=0),
            make_request(5, "amend_transaction", transaction_id=1, new_amount=12),
        ],
    )


def test_full_backup_overwrites_previous_backup_and_preserves_all_values(
    spark, books, awkward_dir, out_dir
):
    backups.full_backup(spark, books, out_dir)
    backups.full_backup(spark, awkward_dir, out_dir)
    for name in BANK_TABLES:
        assert read_published_rows(spark, out_dir, name) == read_published_rows(
            spark, awkward_dir, name
        )
        assert (
            Tables.open(spark, out_dir)[name].dtypes
            == Tables.open(spark, books)[name].dtypes
        )


def test_corrupt_copy_does_not_overwrite_existing_backup(
    spark, books, awkward_dir, out_dir, monkeypatch
):
    backups.full_backup(spark, books, out_dir)
    original_replace = Release.replace

    def replace_with_truncated_accounts(release, name, df):
        original_replace(release, name, df.limit(3) if name == "accounts" else df)

    monkeypatch.setattr(Release, "replace", replace_with_truncated_accounts)
    with pytest.raises(ProfileMismatchError, match="accounts"):
        backups.full_backup(spark, awkward_dir, out_dir)
    assert read_published_rows(spark, out_dir, "accounts") == read_published_rows(
        spark, books, "accounts"
    )


def test_profile_detects_swapped_columns(spark):
    df = spark.createDataFrame(
        [(1, "x", None), (2, None, "y")], "id long, a string, b string"
    )
    swapped_df = df.select("id", col("b").alias("a"), col("a").alias("b"))
    require_matching_profiles(
        profile_tables([("t", df)]),
        profile_tables([("t", df.repartition(3))]),
        "the copy",
    )
    with pytest.raises(ProfileMismatchError):
        require_matching_profiles(
            profile_tables([("t", df)]), profile_tables([("t", swapped_df)]), "the copy"
        )


def test_incremental_backup_stores_changed_rows_in_full(
    spark, books, extracts, out_dir
):
    amounts = {1: None, 2: 20, 3: None, 4: 5}
    current_dir = extracts(
        bank_customers=[(1, "A")],
        accounts=[(1, 1, "Savings", 0)],
        bank_transactions=[(key, 1, None, amount) for key, amount in amounts.items()],
    )
    for _ in range(2):
        assert collect_sorted_rows(
            backups.change_backup(spark, current_dir, books, out_dir)
        ) == [
            ("bank_customers", 2, "delete", None, None),
            ("bank_transactions", 1, "update", 10, None),
            ("bank_transactions", 4, "insert", None, 5),
        ]
    ((deleted_row,),) = read_published_rows(
        spark, out_dir, "bank_customers_changes", "old_row"
    )
    assert deleted_row.first_name == "B"


@pytest.mark.parametrize(
    "before, after, changes",
    [
        ([], [], []),
        ([(1, 1)], [], [(1, "delete")]),
        (
            [],
            [(None, 1), (2, None, None, MAX_AMOUNT, "")],
            [(None, "insert"), (2, "insert")],
        ),
        ([(1, 1), (1, 1), (2, 1)], [(1, 1), (1, 1), (2, None)], [(2, "update")]),
    ],
)
def test_export_profiles_edge_case_rows_exactly(
    spark, extracts, out_dir, before, after, changes
):
    snapshot, current = (
        Tables.open(spark, extracts(bank_transactions=r)) for r in (before, after)
    )
    current_tables = {"bank_transactions": current["bank_transactions"]}
    changes_df = backups.export_changes(snapshot, current_tables, out_dir)
    assert collect_sorted_rows(changes_df, "row_key", "change_type") == changes
    profile_df = Tables.open(spark, out_dir)["profile_after_changes"]
    assert collect_sorted_rows(profile_df) == collect_sorted_rows(
        profile_tables(current_tables.items())
    )
    assert profile_df.dtypes == profile_tables(current_tables.items()).dtypes


def test_export_deletes_all_rows_when_current_tables_are_empty(spark, books):
    snapshot = Tables.open(spark, books)
    customers_df = snapshot["bank_customers"]
    accounts_df = snapshot["accounts"]
    current_tables = {
        "bank_customers": customers_df.limit(0),
        "accounts": accounts_df.join(
            customers_df.filter("customer_id < 0"), "customer_id", "left_semi"
        ),
    }
    assert (
        collect_sorted_rows(
            backups.export_changes(snapshot, current_tables), "change_type"
        )
        == [("delete",)] * 3
    )


def test_export_that_would_drop_duplicate_row_is_not_published(
    spark, extracts, out_dir
):
    single_row_dir, duplicate_row_dir = (
        extracts(bank_transactions=[(1, 1)] * copies) for copies in (1, 2)
    )
    with pytest.raises(ProfileMismatchError, match="bank_transactions"):
        backups.change_backup(spark, duplicate_row_dir, single_row_dir, out_dir)
    assert read_version(spark, out_dir).number == 0


def test_export_restores_current_state_only_with_matching_base_backup(
    spark, books, awkward_dir, empty_dir, tmp_path, out_dir
):
    backup_dir = str(tmp_path / "backup")
    export_dir = str(tmp_path / "export")
    backups.full_backup(spark, books, backup_dir)
    backups.change_backup(spark, awkward_dir, backup_dir, export_dir)
    backups.restore_changes(spark, export_dir, backup_dir, out_dir)
    for name in BANK_TABLES:
        assert read_published_rows(spark, out_dir, name) == read_published_rows(
            spark, awkward_dir, name
        )

    with pytest.raises(ValueError, match="its own backup"):
        backups.restore_changes(spark, export_dir, backup_dir, backup_dir)
    backups.change_backup(spark, empty_dir, empty_dir, export_dir)
    with pytest.raises(ProfileMismatchError, match="bank_transactions"):
        backups.restore_changes(spark, export_dir, backup_dir, out_dir)


def test_log_replay_stops_before_restore_point(spark, books, tmp_path):
    backup_dir = str(tmp_path / "backup")
    log_dir = str(tmp_path / "log")
    backups.full_backup(spark, books, backup_dir)
    log_backup(spark, books, log_dir, batches=1)
    restored_df = backups.restore_ledger(
        spark, log_dir, backup_dir, datetime(2025, 1, 1, 0, 5)
    )
    assert collect_sorted_rows(restored_df, "transaction_id", "amount") == [
        (1, 11),
        (2, 20),
        (3, None),
        (4, 99),
    ]


def test_restore_rejects_missing_or_corrupt_backup(spark, books, out_dir):
    with pytest.raises(ProfileMismatchError, match="no completed backup"):
        backups.restore_ledger(spark, books, out_dir, backups.RESTORE_POINT)
    backups.full_backup(spark, books, out_dir)
    (part,) = read_version(spark, out_dir).tables["bank_transactions"].parts
    # Simulate corruption by adding an extra data file to the backup.
    write_stream_input(out_dir, "bank_transactions", [(9, 1)])
    extra_file = next(Path(out_dir, "bank_transactions").glob("*.parquet"))
    Path(out_dir, part, extra_file.name).write_bytes(extra_file.read_bytes())
    with pytest.raises(ProfileMismatchError, match="bank_transactions"):
        backups.restore_ledger(spark, books, out_dir, backups.RESTORE_POINT)


def test_log_replay_skips_postings_already_in_backup(
    spark, extracts, tmp_path, out_dir
):
    deposits = [
        make_posting_request(1, 1, "Deposit", 5),
        make_posting_request(2, 1, "Deposit", 6),
    ]
    partial_feed_dir, full_feed_dir = (
        extracts(
            accounts=[(1,)],
            bank_transactions=[(13, 1, None, 40)],
            posting_requests=requests,
        )
        for requests in (deposits[:1], deposits)
    )
    backup_dir = str(tmp_path / "backup")
    log_dir = str(tmp_path / "log")
    ledger.add_transactions(spark, [out_dir, partial_feed_dir], out_dir)
    assert (
        backups.full_backup(spark, [out_dir, partial_feed_dir], backup_dir).count() == 4
    )
    ledger.add_transactions(spark, [out_dir, full_feed_dir], out_dir)
    log_backup(spark, full_feed_dir, log_dir, batches=1)
    restored_df = backups.restore_ledger(
        spark, log_dir, backup_dir, backups.RESTORE_POINT
    )
    assert collect_sorted_rows(restored_df, "transaction_id", "amount") == [
        (13, 40),
        (14, 5),
        (15, 6),
    ]
    assert collect_sorted_rows(restored_df) == read_published_rows(
        spark, out_dir, "bank_transactions"
    )


def test_backup_includes_extra_tables_and_drops_stale_tables(
    spark, books, tmp_path, out_dir
):
    backup_dir = str(tmp_path / "backup")
    ledger.period_close(spark, books, out_dir)
    profile_df = backups.full_backup(
        spark, [out_dir, books], backup_dir, also=["period_summary"]
    )
    assert collect_sorted_rows(profile_df, "table_name") == sorted(
        zip([*BANK_TABLES, "period_summary"])
    )
    assert "posting_outcomes" in Tables.open(spark, backup_dir)
    backups.full_backup(spark, books, backup_dir)
    assert "posting_outcomes" not in Tables.open(spark, backup_dir)
    changes_df = backups.change_backup(spark, [out_dir, books], backup_dir)
    assert collect_sorted_rows(changes_df, "table_name", "change_type") == [
        ("accounts", "update"),
        ("bank_transactions", "insert"),
    ]


def test_recovery_profiles_both_stages_and_can_be_retried_after_failure(
    spark, books, out_dir
):
    profile_rows = collect_sorted_rows(
        database.recover_database(spark, books, out_dir, datetime(2025, 1, 1, 0, 5))
    )
    assert [
        row for row in profile_rows if row[1] not in ("branches", "bank_customers")
    ] == [
        ("backup", "accounts", 1, 1, 0, None),
        ("backup", "bank_transactions", 3, 3, 31, None),
        ("backup", "transaction_audit", 1, 1, 10, None),
        ("restored", "accounts", 1, 1, 1, None),
        ("restored", "bank_transactions", 4, 4, 33, None),
        ("restored", "transaction_audit", 2, 2, 21, None),
    ]
    dirs = [f"{out_dir}/{name}" for name in ("log", "backup", "restored")]
    with stopped_before_commit(dirs[-1]):
        database.restore_database(spark, *dirs)
    assert collect_sorted_rows(database.restore_database(spark, *dirs)) == [
        row[1:] for row in profile_rows[5:]
    ]
    with pytest.raises(ProfileMismatchError, match="no completed backup"):
        database.restore_database(spark, dirs[0], f"{out_dir}/working")


def test_recovery_preserves_null_duplicate_and_negative_ids(spark, extracts, out_dir):
    transactions = [(None, 1), (-9, None), (-7, 1), (-7, 1), (-3, 1)]
    amendments = [
        (2, -7, 11),
        (3, None, 12),
        (6, -7, 13),
        (6, -7, 13),
        (7, -2, 14),
        (8, -9, 15),
    ]
    input_dir = extracts(
        accounts=[{"account_id": 1, "balance": 0, "overdraft_limit": 50}],
        bank_transactions=[(key, account, None, 1) for key, account in transactions],
        posting_requests=[
            make_posting_request(1, 1, "Deposit", 2),
            make_posting_request(9, 1, "Deposit", 3),
        ],
        bank_changes=[
            make_request(
                seq, "amend_transaction", transaction_id=key, new_amount=amount
            )
            for seq, key, amount in amendments
        ],
    )
    profile_df = database.recover_database(
        spark, input_dir, out_dir, datetime(2025, 1, 1, 0, 5)
    )
    assert collect_sorted_rows(profile_df)[:5] == [
        ("backup", "accounts", 1, 1, 2, 50),
        ("backup", "bank_customers", 0, None, None, None),
        ("backup", "bank_transactions", 6, -2, 27, None),
        ("backup", "branches", 0, None, None, None),
        ("backup", "transaction_audit", 2, 2, 12, None),
    ]
    restored_df = Tables.open(spark, f"{out_dir}/restored")["bank_transactions"]
    assert collect_sorted_rows(restored_df, "transaction_id", "amount") == [
        (None, 1),
        (-9, 1),
        (-7, 13),
        (-7, 13),
        (-3, 1),
        (-2, 2),
        (-1, 3),
    ]


def test_audited_amendment_is_applied_without_source_feed(
    spark, books, extracts, out_dir
):
    ledger.audit_updates(spark, books, out_dir)
    no_feeds_dir = extracts(bank_transactions=[(1, 1, None, 10), (2, 1, None, 20)])
    database.apply_feeds(spark, [out_dir, no_feeds_dir], out_dir)
    assert read_published_rows(spark, out_dir, "bank_transactions", "amount") == [
        (12,),
        (20,),
    ]
