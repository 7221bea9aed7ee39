"""Tests for posting, amendments, auditing and period close: known cases, outputs and restarts."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest

from tests.made_up import MAX_AMOUNT
from tests.support import (
    assert_matches_sql,
    make_request,
    make_posting_request,
    read_published_rows,
    collect_sorted_rows,
    stopped_before_commit,
)
from tillbook.plans.bank import ledger, upkeep
from tillbook.plans.workflows import RejectedRequestError
from tillbook.sources import Tables
from tillbook.sources.versions import read_version


def make_account(account_id, balance, **columns):
    return {"account_id": account_id, "balance": balance, **columns}


def make_amendment_request(seq, transaction_id, new_amount):
    columns = {
        "transaction_id": transaction_id,
        "new_amount": new_amount,
        "requested_by": "clerk",
    }
    return make_request(seq, "amend_transaction", **columns)


@pytest.fixture
def books(extracts):
    rejected_request = make_posting_request(
        2, 1, "Withdrawal", 50, description="too much"
    )
    return extracts(
        accounts=[
            make_account(1, 100, overdraft_limit=1000),
            make_account(2, 7, account_status="Inactive"),
        ],
        bank_transactions=[(40, 1, "2024-05-01", 100, "Deposit", "old")],
        posting_requests=[
            make_posting_request(3, 1, "Withdrawal", 20),
            make_posting_request(
                1,
                1,
                "Withdrawal",
                80,
                transaction_date="2024-12-24",
                description="rent",
            ),
            rejected_request,
            rejected_request,
            make_posting_request(4, 9, "Deposit", 5),
            make_posting_request(5, 9, "deposit", 5),
            make_posting_request(6, None, "Withdrawal", 5),
        ],
        bank_changes=[
            make_request(1, "set_overdraft", account_id=2, new_limit=-100.75)
        ],
    )


def test_rejected_request_leaves_balance_unchanged(spark, books, out_dir):
    assert collect_sorted_rows(ledger.post_debit_guard(spark, books, out_dir)) == [
        (1, 1, "accepted", 20, 41),
        (2, 1, "insufficient_funds", 20, None),
        (3, 1, "accepted", 0, 42),
        (4, 9, "unknown_account", None, None),
        (5, 9, "bad_type", None, None),
        (6, None, "accepted", None, 43),
    ]
    assert read_published_rows(spark, out_dir, "bank_transactions") == [
        (40, 1, date(2024, 5, 1), 100, "Deposit", "old"),
        (41, 1, date(2024, 12, 24), 80, "Withdrawal", "rent"),
        (42, 1, None, 20, "Withdrawal", None),
        (43, None, None, 5, "Withdrawal", None),
    ]
    assert read_published_rows(spark, out_dir, "accounts", "account_id", "balance") == [
        (1, 0),
        (2, 7),
    ]
    assert read_published_rows(
        spark, out_dir, "refused_postings", "seq", "reason", "description"
    ) == [
        (2, "insufficient_funds", "too much"),
        (4, "unknown_account", None),
        (5, "bad_type", None),
    ]
    for name, widened_types in (
        ("accounts", {"balance": "decimal(38,2)"}),
        ("bank_transactions", {}),
    ):
        output_types, input_types = (
            dict(Tables.open(spark, path)[name].dtypes) for path in (out_dir, books)
        )
        assert output_types == input_types | widened_types


@pytest.mark.parametrize(
    ("job", "closing", "booked_on"),
    [
        (ledger.post_debit_guard, [100, 100, None], date(2024, 3, 3)),
        (ledger.post_withdrawal_guard, [-50, 70, None], date(2025, 1, 1)),
    ],
)
def test_posting_rules_differ_on_purchases_null_types_and_dates(
    spark, extracts, out_dir, job, closing, booked_on
):
    postings = [
        (1, "Purchase", 150),
        (2, None, 30),
        (3, "Withdrawal", None),
        (3, "Withdrawal", 999),
    ]
    requests = [
        make_posting_request(seq, *p, transaction_date="2024-03-03")
        for seq, p in enumerate(postings)
    ]
    accounts = [make_account(key, 100) for key in (1, 2, 3)]
    job(spark, extracts(accounts=accounts, posting_requests=requests), out_dir)
    assert read_published_rows(
        spark, out_dir, "accounts", "account_id", "balance"
    ) == list(enumerate(closing, 1))
    assert set(
        read_published_rows(spark, out_dir, "bank_transactions", "transaction_date")
    ) == {(booked_on,)}


def test_add_transactions_skips_balance_updates_and_drops_descriptions(
    spark, books, out_dir
):
    ledger.add_transactions(spark, books, out_dir)
    transactions = read_published_rows(
        spark, out_dir, "bank_transactions", "transaction_id", "amount", "description"
    )
    assert transactions == [
        (40, 100, "old"),
        (41, 80, None),
        (42, 50, None),
        (43, 20, None),
        (44, 5, None),
    ]
    assert "accounts" not in Tables.open(spark, out_dir)


def test_strict_mode_fails_on_first_rejection_and_publishes_nothing(
    spark, books, out_dir
):
    with pytest.raises(
        RejectedRequestError, match="call 2 was refused: insufficient_funds"
    ):
        ledger.post_debit_guard(spark, books, out_dir, strict=True)
    assert read_version(spark, out_dir).number == 0


def test_balance_exceeding_input_precision_is_preserved(spark, extracts, out_dir):
    deposit = make_posting_request(1, 1, "Deposit", MAX_AMOUNT)
    input_dir = extracts(
        accounts=[make_account(1, MAX_AMOUNT)], posting_requests=[deposit]
    )
    ledger.post_debit_guard(spark, input_dir, out_dir)
    assert read_published_rows(spark, out_dir, "accounts", "balance") == [
        (2 * MAX_AMOUNT,)
    ]


def test_incremental_posting_skips_processed_requests(spark, books, extracts, out_dir):
    with stopped_before_commit(out_dir):
        ledger.post_debit_guard(spark, [out_dir, books], out_dir)
    assert read_version(spark, out_dir).number == 0
    ledger.post_debit_guard(spark, [out_dir, books], out_dir)

    overlapping_dir = extracts(
        posting_requests=[
            make_posting_request(3, 1, "Withdrawal", 20),
            make_posting_request(8, 1, "Deposit", 9),
        ]
    )
    outcomes = collect_sorted_rows(
        ledger.post_debit_guard(spark, [out_dir, overlapping_dir], out_dir)
    )
    assert len(outcomes) == 7 and outcomes[-1] == (8, 1, "accepted", 9, 44)
    assert read_published_rows(
        spark, out_dir, "bank_transactions", "transaction_id"
    ) == [(k,) for k in range(40, 45)]
    assert read_published_rows(spark, out_dir, "accounts", "account_id", "balance") == [
        (1, 9),
        (2, 7),
    ]


def test_no_op_amendments_are_audited(spark, extracts, out_dir):
    amendments = [
        (13, 500),
        (13, 500),
        (14, 1),
        (99, 1),
        (13, None),
        (13, Decimal("7.25")),
    ]
    input_dir = extracts(
        bank_transactions=[(13, 1, "2024-05-01", 40, "Deposit"), (14, None, None, 60)],
        bank_changes=[
            make_amendment_request(seq, *columns)
            for seq, columns in enumerate(amendments, 1)
        ],
    )
    for _ in range(2):
        amended_df = ledger.amend_transactions(spark, [out_dir, input_dir], out_dir)
        assert collect_sorted_rows(amended_df, "transaction_id", "amount") == [
            (13, Decimal("7.25")),
            (14, 60),
        ]
        audit_rows = read_published_rows(spark, out_dir, "transaction_audit")
        assert [(row[0], row[4]) for row in audit_rows] == [
            (1, 40),
            (2, 500),
            (3, 500),
            (4, None),
        ]
    assert audit_rows[0][5:] == (
        datetime(2024, 5, 1),
        None,
        None,
        "clerk",
        datetime(2025, 1, 1, 0, 1),
    )
    statuses = dict(
        read_published_rows(spark, out_dir, "amendment_outcomes", "seq", "status")
    )
    assert (statuses[3], statuses[4]) == ("no_account", "unknown_transaction")


@pytest.fixture
def corrected(spark, extracts, out_dir):
    """Return a function that runs a job in place on a single transaction with amount 40.

    It takes amendments as (seq, amount) pairs and returns the transaction's resulting
    amount and the previous amounts recorded in the audit trail.
    """

    def run(job, *amendments):
        input_dir = extracts(
            bank_transactions=[(13, 1, "2024-05-01", 40, "Deposit")],
            bank_changes=[
                make_amendment_request(seq, 13, amount) for seq, amount in amendments
            ],
        )
        job(spark, [out_dir, input_dir], out_dir)
        ((amount,),) = read_published_rows(
            spark, [out_dir, input_dir], "bank_transactions", "amount"
        )
        audit_rows = read_published_rows(
            spark, out_dir, "transaction_audit", "audit_id", "amount"
        )
        return amount, [old_amount for _, old_amount in audit_rows]

    return run


def test_incremental_audit_resumes_from_latest_amount(corrected):
    assert corrected(ledger.audit_updates, (1, 500)) == (40, [40])
    assert corrected(ledger.audit_updates, (1, 500), (2, 7)) == (40, [40, 500])
    assert corrected(ledger.amend_transactions, (1, 500), (2, 7)) == (7, [40, 500])
    assert corrected(ledger.audit_updates, (1, 500), (2, 7), (3, 9)) == (
        7,
        [40, 500, 7],
    )


def test_late_amendment_is_marked_superseded_without_rewriting_ledger(
    spark, corrected, out_dir
):
    assert corrected(ledger.amend_transactions, (2, 7)) == (7, [40])
    assert corrected(ledger.amend_transactions, (1, 500), (2, 7)) == (7, [40])
    outcomes = read_published_rows(
        spark, out_dir, "amendment_outcomes", "seq", "status"
    )
    assert outcomes == [(1, "superseded"), (2, "amended")]
    assert len(list(Path(out_dir, "bank_transactions").iterdir())) == 1


@pytest.mark.parametrize("cut", range(4))
def test_incremental_amendments_match_single_run_at_any_split(corrected, cut):
    amendments = [(1, 500), (2, None), (3, 7)]
    corrected(ledger.amend_transactions, *amendments[:cut])
    assert corrected(ledger.amend_transactions, *amendments) == (7, [40, 500, None])


def test_interrupted_restatement_does_not_duplicate_audit_rows(
    spark, awkward_dir, out_dir
):
    with stopped_before_commit(out_dir):
        ledger.restate_ledger(spark, awkward_dir, out_dir)
    for num_runs in (3, 1):
        restated_df = ledger.restate_ledger(spark, awkward_dir, out_dir, num_runs)
        assert_matches_sql(restated_df, ledger.restate_ledger, awkward_dir)
    output_tables = Tables.open(spark, out_dir)
    assert_matches_sql(
        output_tables["transaction_audit"], ledger.audit_updates, awkward_dir
    )
    assert_matches_sql(
        output_tables["bank_transactions"], ledger.amend_transactions, awkward_dir
    )


@pytest.mark.parametrize("last_job", [upkeep.set_overdraft, ledger.period_close])
def test_redelivered_feed_does_not_overwrite_newer_overdraft_limit(
    spark, extracts, out_dir, last_job
):
    older_feed, newer_feed = (
        extracts(
            accounts=[make_account(1, 0)],
            bank_changes=[
                make_request(seq, "set_overdraft", account_id=1, new_limit=limit)
            ],
        )
        for seq, limit in ((1, 100), (2, 900))
    )
    jobs = (upkeep.set_overdraft, upkeep.set_overdraft, last_job)
    for job, feed in zip(jobs, (older_feed, newer_feed, older_feed)):
        job(spark, [out_dir, feed], out_dir)
    assert read_published_rows(spark, out_dir, "accounts", "overdraft_limit") == [
        (900,)
    ]


@pytest.mark.parametrize("in_place", [False, True])
def test_interrupted_period_close_commits_one_version_on_retry(
    spark, books, out_dir, in_place
):
    input_dirs = [out_dir, books] if in_place else books
    with stopped_before_commit(out_dir):
        ledger.period_close(spark, input_dirs, out_dir)
    assert read_published_rows(
        spark, f"{out_dir}/backup", "accounts"
    ) == read_published_rows(spark, books, "accounts")

    for _ in range(2):
        assert collect_sorted_rows(ledger.period_close(spark, input_dirs, out_dir)) == [
            (1, "Active", 1000, 100, 0, 2, 1, 3),
            (2, "Inactive", -100, 7, 7, 0, 0, 0),
        ]
    assert (
        read_version(spark, out_dir).number
        == read_version(spark, f"{out_dir}/backup").number
        == 1
    )
    assert len(list(Path(out_dir, "bank_transactions").iterdir())) == 1
    assert len(read_published_rows(spark, out_dir, "bank_transactions")) == 4
    assert read_published_rows(spark, out_dir, "refused_postings", "seq") == [
        (2,),
        (4,),
        (5,),
    ]
