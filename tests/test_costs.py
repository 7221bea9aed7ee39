"""Tests for the scan and shuffle cost of jobs, measured in rows."""

from datetime import date, datetime
from functools import partial

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr, spark_partition_id, trunc

from tests.support import (
    assert_matches_sql,
    make_request,
    counted_rows,
    write_stream_input,
    get_final_plan,
    collect_rows,
    make_posting_request,
    read_published_rows,
    session_settings,
)
from tillbook.operators.joins import MAX_LISTED_IDS
from tillbook.plans.bank import backups, database
from tillbook.plans.bank import reports as bank_reports
from tillbook.plans.shop import analytics
from tillbook.plans.shop import reports as shop_reports
from tillbook.settings import (
    MAX_BYTES_PER_TRIGGER_KEY,
    MAX_TASKS,
    TASK_ROWS_KEY,
    small_tasks,
)
from tillbook.shop.analytics import revenue_summary
from tillbook.sources import Release, Tables, read_tables
from tillbook.sources.schemas import BANK_TABLES, SCHEMAS, SHOP_TABLES
from tillbook.sources.versions import read_version
from tillbook.streaming import bank, shop
from tillbook.streaming.inbox import await_queries

STATE_ROWS = 600_000

# Too many IDs for an IN-list lookup: the most recent ones, plus one outlier from the table's start.
RECENT_AND_OUTLIER_IDS = [13, *range(STATE_ROWS - 2 * MAX_LISTED_IDS, STATE_ROWS)]


def write_large_table(spark, path, name, **values):
    """Write a large table ordered by its first column, using SQL expressions over ``id``."""
    columns = [
        expr(values.get(field.name, "NULL" if index else "id"))
        .cast(field.dataType)
        .alias(field.name)
        for index, field in enumerate(SCHEMAS[name])
    ]
    spark.range(0, STATE_ROWS, numPartitions=4).select(columns).write.parquet(str(path))


@pytest.fixture
def share_read(spark, tmp_path, out_dir):
    """Yield a function that measures the rows a micro-batch reads, as a fraction of STATE_ROWS.

    The stream processes its backlog first, so only the new batch is measured.
    """

    def run(start_stream, name, rows):
        inbox = str(tmp_path / "inbox")
        await_queries(start_stream(inbox, out_dir))
        write_stream_input(inbox, name, rows)
        with counted_rows(spark, tmp_path) as counts:
            await_queries(start_stream(inbox, out_dir))
        return counts["read"] / STATE_ROWS

    # Use small Parquet pages so the test tables have as many pages as production tables.
    with session_settings(spark, {"parquet.page.row.count.limit": "1000"}):
        yield run


def test_audit_batch_avoids_full_scan_of_ledger_and_audit_trail(
    spark, tmp_path, out_dir, share_read
):
    write_large_table(
        spark,
        tmp_path / "bank_transactions.parquet",
        "bank_transactions",
        account_id="1",
    )
    change_exprs = {
        "request_type": "'amend_transaction'",
        "transaction_id": "id",
        "new_amount": "5",
    }
    write_large_table(
        spark, tmp_path / "inbox/bank_changes/0", "bank_changes", **change_exprs
    )
    requests = [
        make_request(seq, "amend_transaction", transaction_id=key)
        for seq, key in [(13, 13), *enumerate(RECENT_AND_OUTLIER_IDS, STATE_ROWS)]
    ]
    assert (
        share_read(
            partial(bank.start_auditing, spark, tmp_path), "bank_changes", requests
        )
        < 0.2
    )
    new_audit_df = Tables.open(spark, out_dir)["transaction_audit"].filter(
        col("audit_id") > STATE_ROWS
    )
    assert collect_rows(new_audit_df.groupBy("amount").count()) == [
        (5, len(RECENT_AND_OUTLIER_IDS))
    ]


def test_registration_batch_avoids_full_scan_of_users(
    spark, tmp_path, out_dir, share_read
):
    write_large_table(
        spark, tmp_path / "shop_users.parquet", "shop_users", username="'user ' || id"
    )
    write_stream_input(
        tmp_path / "inbox",
        "shop_requests",
        [make_request(0, "add_customer", username="first")],
    )
    usernames = ["user 13", "first", "second"]
    requests = [
        make_request(seq, "add_customer", username=name)
        for seq, name in enumerate(usernames, 1)
    ]
    start_stream = partial(shop.start_registration, spark, tmp_path)
    assert share_read(start_stream, "shop_requests", requests) < 0.05
    assert read_published_rows(
        spark, out_dir, "customer_outcomes", "seq", "user_id"
    ) == [(0, STATE_ROWS), (1, None), (2, None), (3, STATE_ROWS + 1)]


def test_alert_batch_avoids_full_scan_of_accounts(spark, tmp_path, out_dir, share_read):
    write_large_table(spark, tmp_path / "accounts.parquet", "accounts")
    rows = [(day, 13, date(2024, 3, day), 600, "Withdrawal") for day in range(1, 5)]
    start_stream = partial(bank.start_withdrawal_alerts, spark, tmp_path)
    assert share_read(start_stream, "bank_transactions", rows) < 0.05
    assert read_published_rows(spark, out_dir, "withdrawal_alerts", "account_id") == [
        (13,)
    ]


def test_sales_batch_with_late_line_item_avoids_full_scan_of_orders(
    spark, tmp_path, out_dir, share_read
):
    write_large_table(
        spark,
        tmp_path / "inbox/shop_orders/0",
        "shop_orders",
        order_date="'2024-01-01'",
    )
    line_items = [(key, key, 1, 1, 1) for key in RECENT_AND_OUTLIER_IDS]
    assert (
        share_read(partial(shop.start_daily_sales, spark), "order_items", line_items)
        < 0.2
    )
    assert read_published_rows(spark, out_dir, "daily_sales", "line_count") == [
        (len(line_items),)
    ]


def test_backlog_is_batched_by_max_bytes_per_trigger(spark, tmp_path, out_dir):
    for key in range(2):
        write_stream_input(tmp_path, "shop_orders", [(key, 7, "2024-01-01")])
    with session_settings(spark, {MAX_BYTES_PER_TRIGGER_KEY: "1"}):
        await_queries(shop.start_daily_sales(spark, str(tmp_path), out_dir))
    assert read_version(spark, out_dir).number == 2


def test_revenue_summary_shuffles_at_most_half_as_many_rows_as_cube(
    spark, sample_dir, tmp_path
):
    table_names = ("order_items", "shop_orders", "products")
    items_df, orders_df, products_df = read_tables(spark, sample_dir, *table_names)
    cube_df = (
        items_df.join(orders_df, "order_id")
        .join(products_df.drop("price"), "product_id")
        .cube("category", "supplier_id", trunc("order_date", "month"))
        .agg(F.sum("price"), count_distinct("order_id"), count_distinct("user_id"))
    )
    with counted_rows(spark, tmp_path) as baseline_counts:
        cube_df.toArrow()
    with counted_rows(spark, tmp_path) as counts:
        analytics.revenue_summary(spark, sample_dir)
    assert counts["shuffled"] <= baseline_counts["shuffled"] / 2


def test_revenue_summary_computes_exact_counts_without_sorting(spark, extracts):
    categories = [None, "", "Toys", "toys"]
    days = [None, "2023-02-01", "2024-02-01", "2024-02-29"]
    input_dir = extracts(
        products=[
            {
                "product_id": key,
                "category": categories[key % 4],
                "supplier_id": key % 3 or None,
            }
            for key in range(11)
        ],
        shop_orders=[
            (key % 37, key % 5 or None, days[key % 4]) for key in [*range(45), 3]
        ],
        order_items=[
            (key, key % 40, key % 13, key % 7 - 1, 3) for key in [*range(150), 3]
        ],
    )
    tables = read_tables(spark, input_dir, "products", "shop_orders", "order_items")
    summary_df = revenue_summary(*tables)
    assert_matches_sql(summary_df, analytics.revenue_summary, input_dir)
    assert "Sort [" not in get_final_plan(summary_df)


def test_revenue_summary_does_not_shuffle_subtotals(spark, awkward_dir):
    tables = read_tables(spark, awkward_dir, "products", "shop_orders", "order_items")
    summary_df = revenue_summary(*tables)
    assert_matches_sql(summary_df, analytics.revenue_summary, awkward_dir)
    assert "Exchange" not in get_final_plan(summary_df).partition("Generate")[0]


def test_revenue_summary_keeps_tasks_small_with_skewed_buyer_key(
    spark, extracts, tmp_path
):
    order_exprs = {
        "order_id": "xxhash64(id)",
        "user_id": "IF(id % 5 = 0, 1, xxhash64(id))",
    }
    item_exprs = {
        "order_id": "xxhash64(id)",
        "product_id": "id % 500",
        "quantity": "1",
        "price": "2",
    }
    write_large_table(
        spark, tmp_path / "shop_orders.parquet", "shop_orders", **order_exprs
    )
    write_large_table(
        spark, tmp_path / "order_items.parquet", "order_items", **item_exprs
    )
    products_dir = extracts(products=list(zip(range(500))))
    with session_settings(
        spark, {"spark.sql.shuffle.partitions": "1", TASK_ROWS_KEY: "50000"}
    ):
        with counted_rows(spark, tmp_path) as counts:
            summary_df = analytics.revenue_summary(spark, [tmp_path, products_dir])
    expected_totals = (2 * STATE_ROWS, STATE_ROWS, STATE_ROWS * 4 // 5 + 1)
    assert (
        collect_rows(summary_df, "total_sales", "order_count", "buyer_count")
        == [expected_totals] * 8
    )
    assert counts["largest_task"] < STATE_ROWS / 4


@pytest.mark.parametrize(
    "rows, tasks", [(0, 8), (10**7, 40), (10**8, 400), (10**12, MAX_TASKS)]
)
def test_shuffle_partitions_scale_with_row_count_and_config_is_restored(
    spark, rows, tasks
):
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1m"}):
        original_conf = spark.conf.getAll
        with pytest.raises(InterruptedError), small_tasks(spark, rows):
            assert int(spark.conf.get("spark.sql.shuffle.partitions")) == tasks
            assert int(spark.conf.get("spark.sql.files.maxPartitionBytes")) == 2**20
            raise InterruptedError
        assert spark.conf.getAll == original_conf


def test_recovery_avoids_shuffling_full_ledger(spark, extracts, tmp_path):
    ledger_exprs = {"account_id": "1", "amount": "1"}
    write_large_table(
        spark,
        tmp_path / "bank_transactions.parquet",
        "bank_transactions",
        **ledger_exprs,
    )
    amended_ids = range(0, STATE_ROWS, 1000)
    feeds_dir = extracts(
        accounts=[(1, None, "Savings", 0)],
        posting_requests=[
            make_posting_request(1, 1, "Deposit", 5),
            make_posting_request(500, 1, "Deposit", 6),
        ],
        bank_changes=[
            make_request(seq, "amend_transaction", transaction_id=key, new_amount=2)
            for seq, key in enumerate([*amended_ids, STATE_ROWS])
        ],
    )
    # Disable automatic broadcast joins, as production feeds are too large to broadcast.
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        with counted_rows(spark, tmp_path) as counts:
            recovery_point = datetime(2025, 1, 1, 5)
            stats_df = database.recover_database(
                spark, [tmp_path, feeds_dir], point=recovery_point
            )
    restored_df = stats_df.filter(
        "stage = 'restored' AND table_name = 'bank_transactions'"
    )
    assert collect_rows(restored_df, "row_count", "money_total") == [
        (STATE_ROWS + 2, STATE_ROWS + len(amended_ids) + 11)
    ]
    assert counts["shuffled"] < 0.2 * STATE_ROWS


def test_recovery_scans_ledger_at_most_nine_times(spark, extracts, tmp_path):
    write_large_table(
        spark,
        tmp_path / "bank_transactions.parquet",
        "bank_transactions",
        account_id="1",
    )
    feeds_dir = extracts(
        accounts=[(1, None, "Savings", 0)],
        posting_requests=[
            make_posting_request(1, 1, "Deposit", 5),
            make_posting_request(500, 1, "Deposit", 6),
        ],
        bank_changes=[
            make_request(seq, "amend_transaction", transaction_id=key, new_amount=2)
            for seq, key in enumerate(range(0, STATE_ROWS, 1000))
        ],
    )
    with counted_rows(spark, tmp_path) as counts:
        stats = database.recover_database(
            spark, [tmp_path, feeds_dir], point=datetime(2025, 1, 1, 5)
        )
        stats = collect_rows(stats)
    assert sorted(row for row in stats if row[1] == "bank_transactions") == [
        ("backup", "bank_transactions", STATE_ROWS + 1, STATE_ROWS, 605, None),
        ("restored", "bank_transactions", STATE_ROWS + 2, STATE_ROWS + 1, 1211, None),
    ]
    # Nine ledger scans: a lookup and a rewrite in each of two runs, one copy, three
    # verifications and one to compute statistics.
    assert counts["read"] < 10 * STATE_ROWS


def test_incremental_backup_scans_current_state_once(spark, tmp_path, monkeypatch):
    for input_dir in (tmp_path, tmp_path / "later"):
        write_large_table(
            spark, input_dir / "bank_transactions.parquet", "bank_transactions"
        )
    current_tables = {
        "bank_transactions": Tables.open(spark, tmp_path / "later")["bank_transactions"]
    }
    written_dfs = {}
    original_replace = Release.replace

    def spy_replace(release, name, df):
        written_dfs[name] = df
        original_replace(release, name, df)

    monkeypatch.setattr(Release, "replace", spy_replace)
    with counted_rows(spark, tmp_path) as counts:
        assert backups.export_changes(
            Tables.open(spark, tmp_path), current_tables
        ).isEmpty()
    # The snapshot is read twice: once to compute the diff and once to verify the export.
    assert counts["read"] < 3.1 * STATE_ROWS
    assert counts["shuffled"] < 2.1 * STATE_ROWS

    # A shuffle after CollectMetrics would double-count rows recomputed after an executor is lost.
    plan = get_final_plan(written_dfs["bank_transactions_changes"])
    assert [part.count("Exchange") for part in plan.split("CollectMetrics")] == [1, 1]


def test_published_reports_reuse_aggregates_of_large_tables(spark, awkward_dir):
    def find_reports_scanning(module, table_names, table, **parameters):
        reports = module._standing_reports(
            *read_tables(spark, awkward_dir, *table_names), **parameters
        )
        return {
            name
            for name, report in reports.items()
            if table in "".join(report.inputFiles())
        }

    shop_report_names = find_reports_scanning(
        shop_reports, SHOP_TABLES, "order_items", below=1, top=1
    )
    assert shop_report_names == {"sales_order_lines", "sales_order_products"}
    day = date(2024, 1, 1)
    options = {"start": day, "end": day, "top": 1, "above": 1, "more_than": 1}
    bank_report_names = find_reports_scanning(
        bank_reports, BANK_TABLES, "bank_transactions", account_id=1, **options
    )
    assert not {
        name
        for name in bank_report_names
        if "transactions_per" in name or "busiest" in name
    }


def test_rerunning_completed_publish_reads_no_rows(
    spark, awkward_dir, tmp_path, out_dir
):
    shop_reports.publish_reports(spark, awkward_dir, out_dir)
    with counted_rows(spark, tmp_path) as counts:
        shop_reports.publish_reports(spark, awkward_dir, out_dir)
    assert counts["read"] == 0


def test_filter_on_sorted_report_is_pushed_down(spark, sample_dir):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_final_plan(
            shop_reports.order_lines(spark, sample_dir).filter("order_id = 21")
        )
    assert plan.count("EqualTo(order_id,21)") == 2


def test_tied_sort_keys_are_spread_across_partitions(spark, extracts, small_slices):
    products = [
        {"product_id": key, "stock_quantity": int(key % 10 == 0)} for key in range(8000)
    ]
    low_stock_df = shop_reports.low_stock(spark, extracts(products=products))
    rows = collect_rows(
        low_stock_df.select("stock_quantity", spark_partition_id().alias("task"))
    )
    assert rows == sorted(rows)
    assert len({partition_id for stock, partition_id in rows if stock == 0}) >= 4
