"""Test the shop reports' sort orders and hand-computed cases, and the frequent-product sketch."""

from collections import Counter
from datetime import date

import pytest

from tests.support import (
    get_final_plan,
    collect_rows,
    read_extract,
    collect_sorted_rows,
)
from tillbook.plans.shop import analytics, reports
from tillbook.shop.analytics import find_frequent_products

# Each report's sort columns; a leading minus means descending. Null counts as the highest value.
SORT_ORDERS = {
    reports.stock_listing: ["category", "-stock_quantity"],
    reports.low_stock: ["stock_quantity"],
    reports.supplier_products: ["supplier_name", "product_name"],
    reports.product_frequency: ["-order_count"],
    reports.by_supplier: ["-total_sales"],
    reports.order_history: ["user_id", "-order_date"],
    reports.order_products: ["user_id"],
    reports.order_lines: ["order_id"],
    reports.average_order_by_customer: ["-average_order_amount"],
    reports.running_total: ["order_date"],
    reports.top_customers: ["-total_spent", "user_id"],
}


@pytest.mark.parametrize("report", SORT_ORDERS)
def test_report_rows_are_sorted(spark, awkward_dir, small_slices, report):
    rows = report(spark, awkward_dir).collect()
    expected = list(rows)
    for sort_spec in reversed(SORT_ORDERS[report]):
        column = sort_spec.lstrip("-")
        expected.sort(
            key=lambda row: (row[column] is None, row[column]),
            reverse=column != sort_spec,
        )
    assert len(rows) > 1 and rows == expected


def test_never_ordered_is_empty_when_any_line_has_null_product_id(spark, extracts):
    products = [(1, "sold"), (2, "unsold")]
    never_ordered_df = reports.never_ordered(
        spark, extracts(products=products, order_items=[(1, 1, 1)])
    )
    assert collect_rows(never_ordered_df) == [("unsold", None)]
    assert "NestedLoop" not in get_final_plan(never_ordered_df)
    null_product_dir = extracts(
        products=products, order_items=[(1, 1, 1), (2, 1, None)]
    )
    assert collect_rows(reports.never_ordered(spark, null_product_dir)) == []


def test_category_rank_leaves_gaps_after_ties_and_puts_nulls_first(spark, extracts):
    prices = {"a": 50, "b": 50, "c": 10, "d": None}
    data_dir = extracts(
        products=[(key, name, "Toys") for key, name in enumerate(prices)],
        order_items=[
            (key, 1, key, 1, price) for key, price in enumerate(prices.values())
        ],
    )
    ranks = collect_sorted_rows(
        reports.rank_in_category(spark, data_dir), "product_name", "sales_rank"
    )
    assert ranks == [("a", 2), ("b", 2), ("c", 4), ("d", 1)]


@pytest.fixture
def two_orders(extracts):
    return extracts(
        products=[(1, "mug", "Kitchen", 12, 3), (2, "jug", "Kitchen", 40, 0)],
        shop_orders=[(1, 7, "2024-06-30"), (2, 8, "2024-07-01")],
        order_items=[(1, 1, 1, 1, 10), (2, 1, 2, 1, 30), (3, 2, 1, 5, 10)],
    )


def test_period_report_averages_per_line_and_per_order(spark, two_orders):
    today = date(2030, 1, 1)
    june_df = reports.period_report(
        spark, two_orders, date(2024, 6, 1), date(2024, 6, 30), today
    )
    assert collect_sorted_rows(june_df) == [
        ("catalog", today, 52, 1, 26, 52),
        ("line", today, 40, 1, 20, 40),
    ]
    assert (
        collect_rows(
            reports.period_report(spark, two_orders, date(2020, 1, 1), date(2020, 1, 2))
        )
        == []
    )


def test_customer_orders_pushes_user_filter_down_to_scan(spark, two_orders):
    orders_df = reports.customer_orders(spark, two_orders, user_id=8)
    assert collect_rows(orders_df) == [(8, 2, date(2024, 7, 1), "mug", 5, 60, 50)]
    assert "EqualTo(user_id,8)" in get_final_plan(orders_df)


def test_active_products_registers_uncached_temp_view(spark, two_orders):
    reports.active_products(spark, two_orders, view="in_stock")
    assert collect_rows(spark.sql("SELECT product_name FROM in_stock")) == [("mug",)]
    assert spark.catalog.getTable(
        "in_stock"
    ).isTemporary and not spark.catalog.isCached("in_stock")


def assert_frequency_estimates(estimates, exact_counts):
    line_count = sum(exact_counts.values())
    assert {
        key for key, count in exact_counts.items() if count > 0.002 * line_count
    } <= {row[0] for row in estimates}
    for key, estimate, total in estimates:
        assert total == line_count and exact_counts[key] >= 0.001 * line_count
        assert abs(estimate - exact_counts[key]) <= 0.001 * line_count


def test_frequent_product_estimates_are_close_to_exact_counts(spark, any_dir):
    product_ids = (row["product_id"] for row in read_extract(any_dir, "order_items"))
    exact_counts = Counter(key for key in product_ids if key is not None)
    assert_frequency_estimates(
        collect_rows(analytics.approx_frequent_products(spark, any_dir)), exact_counts
    )


def test_finds_frequent_products_when_cardinality_exceeds_sketch_size(
    spark, small_slices
):
    product_id_expr = "CASE 0 WHEN id % 3 THEN -1 WHEN id % 331 THEN -2 WHEN id % 701 THEN -3 ELSE id END"
    items_df = spark.range(0, 300_000, numPartitions=5).selectExpr(
        f"{product_id_expr} AS product_id"
    )
    exact_counts = Counter(items_df.toArrow()["product_id"].to_pylist())
    estimates = collect_sorted_rows(find_frequent_products(items_df))
    assert [key for key, *_ in estimates] == [-2, -1]
    assert_frequency_estimates(estimates, exact_counts)
