"""Test the shop's period close against a sequential reference, and the view it saves."""

import pytest

from tests import serial
from tests.support import (
    assert_matches_sql,
    make_request,
    sort_nulls_first,
    read_published_rows,
    read_extract,
    collect_sorted_rows,
    stopped_before_commit,
)
from tillbook.plans.shop import reports, upkeep
from tillbook.sources import Tables
from tillbook.sources.versions import read_version
from tillbook.sources.views import save_view


def test_period_close_matches_sequential_reference(spark, any_dir, out_dir):
    requests, products, suppliers, order_items = (
        read_extract(any_dir, name)
        for name in ("shop_requests", "products", "suppliers", "order_items")
    )
    catalog = {row["product_id"]: row for row in products}
    valid_supplier_ids = {None, *(row["supplier_id"] for row in suppliers)}
    for row in sorted(requests, key=lambda row: row["seq"]):
        if (
            row["request_type"] == "add_product"
            and row["supplier_id"] in valid_supplier_ids
        ):
            catalog.setdefault(row["product_id"], row)
    catalog.pop(None, None)
    outcomes, stock, _ = serial.deduct_stock(
        requests, list(catalog.values()), order_items
    )

    columns = ("product_id", "product_name", "supplier_id", "seq", "stock_quantity")
    assert collect_sorted_rows(
        upkeep.period_close(spark, any_dir, out_dir)
    ) == sort_nulls_first(
        (*map(row.get, columns), stock[key], (stock[key] or 0) > 0)
        for key, row in catalog.items()
    )
    assert read_published_rows(
        spark, out_dir, "stock_outcomes", "seq", "status", "units_taken"
    ) == [(seq, *outcome[:2]) for seq, outcome in sorted(outcomes.items())]
    published_tables = Tables.open(spark, out_dir)
    assert_matches_sql(published_tables["shop_orders"], upkeep.purge_orders, any_dir)
    assert_matches_sql(
        published_tables["customer_outcomes"], upkeep.add_customers, any_dir
    )
    assert_matches_sql(
        published_tables["product_outcomes"], upkeep.add_products, any_dir
    )


def test_interrupted_close_commits_once_and_saved_view_stays_current(
    spark, extracts, out_dir
):
    deductions = [make_request(seq, "deduct_stock", order_id=1) for seq in (1, 3, 4)]
    data_dir = extracts(
        products=[{"product_id": 1, "stock_quantity": 9}],
        order_items=[(1, 1, 1, 1), (2, 1, 2, 2), (3, 2, 1, 7)],
        shop_requests=[
            *deductions,
            make_request(2, "add_product", product_id=2, stock_quantity=3),
        ],
    )
    with stopped_before_commit(out_dir):
        upkeep.period_close(spark, [out_dir, data_dir], out_dir)
    for _ in range(2):
        closing_df = upkeep.period_close(spark, [out_dir, data_dir], out_dir)
        stock = collect_sorted_rows(
            closing_df, "product_id", "added_seq", "closing_stock"
        )
        assert stock == [(1, None, 7), (2, 2, 1)]
    assert read_version(spark, out_dir).number == 1
    assert read_published_rows(
        spark, out_dir, "refused_deductions", "seq", "short_product_id"
    ) == [(4, 2)]

    sell_out_request = make_request(9, "deduct_stock", order_id=2)
    next_batch_dir = extracts(
        shop_requests=[sell_out_request], order_items=[(3, 2, 1, 7)]
    )
    upkeep.deduct_stock(spark, [out_dir, next_batch_dir], out_dir)
    session = spark.newSession()
    reports.saved_view(session, out_dir, "active_products")
    assert collect_sorted_rows(
        session.sql("SELECT product_id FROM active_products")
    ) == [(2,)]
    with pytest.raises(FileExistsError):
        save_view(spark, out_dir, "active_products", "SELECT 1")
