"""Test streaming jobs with duplicate and late data, and their recovery from mid-batch failures."""

from datetime import date, datetime
from functools import partial
from pathlib import Path

import pytest

from tests.support import (
    make_request,
    write_stream_input,
    make_posting_request,
    read_published_rows,
    collect_sorted_rows,
    stopped_before_commit,
)
from tillbook.sources import Release, Tables, files
from tillbook.streaming import archive, bank, shop
from tillbook.streaming.inbox import await_queries


@pytest.fixture
def feed(tmp_path, out_dir):
    """Return a helper that writes input rows and runs a stream from its checkpoint until done."""
    input_dir = str(tmp_path / "inbox")

    def run(start_stream, **tables):
        for name, rows in tables.items():
            write_stream_input(input_dir, name, rows)
        await_queries(start_stream(input_dir, out_dir))

    return run


def inject_failure_after(patch, target, name):
    """Patch a function to raise after it completes, simulating a crash right after the call."""
    original = getattr(target, name)

    def call_then_raise(*args, **kwargs):
        original(*args, **kwargs)
        raise InterruptedError("stopped on purpose")

    patch.setattr(target, name, call_then_raise)


def test_posting_recovers_from_failures_deduplicates_and_quarantines_late_requests(
    spark, extracts, feed, out_dir
):
    accounts = [{"account_id": key, "balance": 100} for key in (1, 2, 3)]
    start = partial(bank.start_posting, spark, extracts(accounts=accounts))
    first = make_posting_request(10, 1, "Withdrawal", 80)
    late = make_posting_request(5, 1, "Deposit", 1000)
    feed(start, posting_requests=[first, make_posting_request(11, 9, "Deposit", 1)])
    with stopped_before_commit(out_dir):
        feed(
            start,
            posting_requests=[first, late, make_posting_request(6, 2, "Transfer", 1)],
        )
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        inject_failure_after(patch, Release, "commit")
        feed(start)
    next_batch = [
        make_posting_request(20, 1, "Purchase", 50),
        make_posting_request(21, 1, "Purchase", 20),
        make_posting_request(22, 9, None, 1),
    ]
    feed(start, posting_requests=[late, *next_batch])

    assert read_published_rows(spark, out_dir, "posting_outcomes") == [
        (6, 2, "accepted", 99),
        (10, 1, "accepted", 20),
        (11, 9, "unknown_account", None),
        (20, 1, "insufficient_funds", 20),
        (21, 1, "accepted", 0),
        (22, 9, "unknown_account", None),
    ]
    assert read_published_rows(spark, out_dir, "late_calls", "seq", "amount") == [
        (5, 1000)
    ]
    assert read_published_rows(spark, out_dir, "accepted_transactions", "seq") == [
        (6,),
        (10,),
        (21,),
    ]
    assert read_published_rows(spark, out_dir, "balances", "account_id", "balance") == [
        (1, 0),
        (2, 99),
        (3, 100),
    ]


def test_auditing_tracks_amounts_and_audit_ids_across_batches(
    spark, extracts, feed, out_dir
):
    start = partial(
        bank.start_auditing, spark, extracts(bank_transactions=[(13, 1, None, 40)])
    )
    first, second, third = (
        make_request(seq, "amend_transaction", transaction_id=13, new_amount=amount)
        for seq, amount in enumerate([500, None, 7])
    )
    feed(start, bank_changes=[second, first])
    feed(start, bank_changes=[make_request(9, "set_overdraft")])
    feed(start, bank_changes=[first, third])
    audit = read_published_rows(
        spark, out_dir, "transaction_audit", "audit_id", "amount"
    )
    assert audit == [(1, 40), (2, 500), (3, None)]


def test_late_withdrawal_moves_alert_to_earlier_date(spark, extracts, feed, out_dir):
    def make_withdrawals(*days):
        return [(day, 1, date(2024, 3, day), 600, "Withdrawal") for day in days]

    start = partial(bank.start_withdrawal_alerts, spark, extracts(accounts=[(1,)]))
    feed(start, bank_transactions=make_withdrawals(10, 20, 30))
    assert read_published_rows(spark, out_dir, "withdrawal_alerts") == []
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        inject_failure_after(patch, Release, "commit")
        feed(start, bank_transactions=make_withdrawals(31))
    assert read_published_rows(spark, out_dir, "withdrawal_alerts", "alert_date") == [
        (date(2024, 3, 31),)
    ]
    feed(start, bank_transactions=make_withdrawals(1, 2))
    alerts = read_published_rows(spark, out_dir, "withdrawal_alerts")
    assert alerts == [(1, date(2024, 3, 1), 6, 3600, date(2024, 3, 20))]


def test_archive_stores_each_request_exactly_once_after_partial_write(
    spark, feed, out_dir
):
    start = partial(archive.start_log_backup, spark)
    timestamps = [datetime(2025, 1, day, 23, 59, 59, 999_999) for day in (1, 2, 3, 1)]
    requests = [
        make_posting_request(seq, 1, "not a type", 5, requested_at=ts)
        for seq, ts in enumerate(timestamps)
    ]
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        inject_failure_after(patch, files, "move")
        feed(start, posting_requests=requests[:3])
    feed(
        start,
        posting_requests=requests[1:],
        bank_changes=[make_request(0, "open_account", omitted_columns=["a"])],
    )

    postings = archive.read_archive(spark, out_dir, "posting_requests")
    assert collect_sorted_rows(postings, "seq", "requested_at") == list(
        enumerate(timestamps)
    )
    assert read_published_rows(
        spark, out_dir, "bank_changes", "seq", "omitted_columns"
    ) == [(0, ["a"])]
    partitions = sorted(
        path.name for path in Path(out_dir, "posting_requests.parquet").iterdir()
    )
    assert partitions == [f"log_date=2025-01-0{day}" for day in (1, 2, 3)]


def test_stock_is_deducted_once_per_request_across_batches(
    spark, extracts, feed, out_dir
):
    data_dir = extracts(
        products=[{"product_id": 1, "stock_quantity": 5}], order_items=[(1, 1, 1, 2)]
    )
    start = partial(shop.start_stock_levels, spark, data_dir)
    requests = [make_request(seq, "deduct_stock", order_id=1) for seq in range(3)]
    feed(start, shop_requests=requests[:1])
    feed(start, shop_requests=requests)
    assert read_published_rows(spark, out_dir, "stock_levels") == [(1, 5, 1, 2)]
    outcomes = read_published_rows(spark, out_dir, "stock_outcomes", "seq", "status")
    assert outcomes == [(0, "accepted"), (1, "accepted"), (2, "insufficient_stock")]


def test_registration_tracks_usernames_and_ids_across_batches(
    spark, extracts, feed, out_dir
):
    def make_requests(*entries):
        return [
            make_request(seq, "add_customer", username=name) for seq, name in entries
        ]

    start = partial(shop.start_registration, spark, extracts(shop_users=[(7, "old")]))
    feed(start, shop_requests=make_requests((2, "ann"), (3, None)))
    with stopped_before_commit(out_dir):
        feed(
            start,
            shop_requests=make_requests(
                (1, "overtaken"), (3, None), (4, "ann"), (5, "bo")
            ),
        )
    feed(start)
    users = read_published_rows(spark, out_dir, "shop_users", "user_id", "username")
    assert users == [(7, "old"), (8, "ann"), (9, None), (10, "bo")]
    assert read_published_rows(spark, out_dir, "late_calls", "username") == [
        ("overtaken",)
    ]


def test_daily_sales_joins_orders_and_items_in_any_arrival_order(spark, feed, out_dir):
    start = partial(shop.start_daily_sales, spark)
    second_day_order = (2, None, "2024-01-02")
    early_item = (1, 1, 5, 2, 10)
    feed(
        start, shop_orders=[second_day_order], order_items=[early_item, (2, 2, 5, 1, 5)]
    )
    assert read_published_rows(spark, out_dir, "daily_sales") == [
        (date(2024, 1, 2), 1, 5, 5)
    ]
    feed(
        start,
        shop_orders=[second_day_order, (1, 7, "2024-01-01")],
        order_items=[early_item, (3, 2, 5, 1)],
    )
    daily_sales = read_published_rows(spark, out_dir, "daily_sales")
    assert daily_sales == [(date(2024, 1, 1), 1, 20, 20), (date(2024, 1, 2), 2, 5, 25)]


def test_running_stream_processes_new_files_and_cleans_up_temp_checkpoints(
    spark, tmp_path, out_dir
):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    initial_paths = set(checkpoint_dir.iterdir())
    query = shop.start_daily_sales(
        spark, str(tmp_path), out_dir, every="100 milliseconds"
    )
    try:
        for name, row in [
            ("order_items", (1, 1, 5, 2, 10)),
            ("shop_orders", (1, 7, "2024-01-01")),
        ]:
            write_stream_input(tmp_path, name, [row])
            query.processAllAvailable()
    finally:
        query.stop()
    assert read_published_rows(spark, out_dir, "daily_sales") == [
        (date(2024, 1, 1), 1, 20, 20)
    ]
    assert set(checkpoint_dir.iterdir()) == initial_paths


def test_stream_rejects_output_dir_used_by_another_job(spark, empty_dir, feed, out_dir):
    Release(Tables.open(spark, empty_dir), out_dir).commit()
    with pytest.raises(Exception, match="do not match its checkpoint"):
        feed(partial(shop.start_daily_sales, spark), shop_orders=[(1, 7, "2024-01-01")])
