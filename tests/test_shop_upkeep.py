"""Test the outcomes and output tables of the shop's load, stock and registration jobs."""

from tests import serial
from tests.support import (
    make_request,
    sort_nulls_first,
    collect_rows,
    read_published_rows,
    read_extract,
    collect_sorted_rows,
)
from tillbook.plans.shop import upkeep
from tillbook.sources.schemas import SHOP_TABLES, get_column_names
from tillbook.streaming.shop import stock_levels


def reference_stock_deduction(data_dir):
    table_names = ("shop_requests", "products", "order_items")
    return serial.deduct_stock(*(read_extract(data_dir, name) for name in table_names))


def test_deductions_and_stock_match_sequential_reference(spark, any_dir, out_dir):
    outcomes, stock, _ = reference_stock_deduction(any_dir)
    actual = collect_sorted_rows(upkeep.deduct_stock(spark, any_dir, out_dir))
    assert [(seq, status, units) for seq, _, status, units, _ in actual] == [
        (seq, status, units) for seq, (status, units, _) in sorted(outcomes.items())
    ]
    assert all(
        short_product_id in outcomes[seq][2] for seq, *_, short_product_id in actual
    )
    assert read_published_rows(
        spark, out_dir, "products", "product_id", "stock_quantity"
    ) == sorted(stock.items())


def test_streaming_stock_matches_sequential_reference(spark, any_dir):
    _, stock, fulfilled = reference_stock_deduction(any_dir)
    opening_stock = {
        row["product_id"]: row["stock_quantity"]
        for row in read_extract(any_dir, "products")
    }
    expected = [
        (key, opening_stock[key], stock[key], fulfilled[key]) for key in sorted(stock)
    ]
    assert collect_sorted_rows(stock_levels(spark, any_dir)) == expected


def test_stock_deduction_is_atomic_per_order_and_idempotent(spark, extracts, out_dir):
    order_lines = [
        (1, 1, 3),
        (1, 2, 2),
        (2, 1, 3),
        (2, 1, 3),
        (3, 1, 4),
        (3, 3, 9),
        (4, 2, -1),
    ]
    data_dir = extracts(
        products=[
            {"product_id": k, "stock_quantity": n}
            for k, n in [(1, 5), (2, 1), (3, None)]
        ],
        order_items=[(key, *line) for key, line in enumerate(order_lines)],
        shop_requests=[
            make_request(seq, "deduct_stock", order_id=order_id)
            for seq, order_id in enumerate([1, 2, 3, 3, 4, None])
        ],
    )
    for _ in range(2):
        assert collect_sorted_rows(
            upkeep.deduct_stock(spark, [out_dir, data_dir], out_dir)
        ) == [
            (0, 1, "insufficient_stock", 0, 2),
            (1, 2, "insufficient_stock", 0, 1),
            (2, 3, "accepted", 4, None),
            (3, 3, "insufficient_stock", 0, 1),
            (4, 4, "bad_quantity", 0, None),
            (5, None, "accepted", 0, None),
        ]
    stock = read_published_rows(
        spark, out_dir, "products", "product_id", "stock_quantity"
    )
    assert stock == [(1, 1), (2, 1), (3, None)]
    assert read_published_rows(spark, out_dir, "refused_deductions", "seq") == [
        (0,),
        (1,),
        (3,),
        (4,),
    ]


def test_add_customers_deduplicates_only_non_null_usernames(spark, extracts, out_dir):
    usernames = ["ann", "Ann", "Ann", None, None, ""]
    requests = [
        make_request(seq, "add_customer", username=name)
        for seq, name in enumerate(usernames)
    ]
    data_dir = extracts(shop_users=[(4, "ann")], shop_requests=requests)
    for _ in range(2):
        upkeep.add_customers(spark, [out_dir, data_dir], out_dir)
    users = read_published_rows(spark, out_dir, "shop_users", "user_id", "username")
    assert users == [(4, "ann"), (5, "Ann"), (6, None), (7, None), (8, "")]


def test_rejected_product_does_not_reserve_its_id(spark, extracts, out_dir):
    product_supplier_pairs = [(1, 1), (2, 9), (2, None), (2, 1), (None, 9)]
    requests = [
        make_request(
            seq,
            "add_product",
            product_id=product_id,
            supplier_id=supplier_id,
            product_name=f"call {seq}",
        )
        for seq, (product_id, supplier_id) in enumerate(product_supplier_pairs)
    ]
    data_dir = extracts(suppliers=[(1,)], products=[(1, "old")], shop_requests=requests)
    for _ in range(2):
        upkeep.add_products(spark, [out_dir, data_dir], out_dir)
    assert read_published_rows(
        spark, out_dir, "products", "product_id", "product_name"
    ) == [(1, "old"), (2, "call 2")]
    reasons = read_published_rows(spark, out_dir, "refused_products", "seq", "reason")
    assert reasons == [
        (0, "id_taken"),
        (1, "unknown_supplier"),
        (3, "id_taken"),
        (4, "missing_id"),
    ]


def test_load_preserves_all_rows_and_output_reloads_without_rejects(
    spark, awkward_dir, out_dir
):
    upkeep.load_tables(spark, awkward_dir, out_dir)
    for name in SHOP_TABLES:
        rejected = read_published_rows(
            spark, out_dir, f"{name}_quarantine", *get_column_names(name)
        )
        assert sort_nulls_first(
            read_published_rows(spark, out_dir, name) + rejected
        ) == read_published_rows(spark, awkward_dir, name)
    assert set(collect_rows(upkeep.load_tables(spark, out_dir), "outcome")) == {
        ("loaded",)
    }


def test_parent_key_conflict_cascades_to_child_tables(spark, extracts):
    data_dir = extracts(
        suppliers=[(1, "a"), (1, "a"), (1, "b"), (None, "c"), (None, "c")],
        products=[{"product_id": 5, "supplier_id": 1}],
        order_items=[(8, None, 5), (9, None, None)],
    )
    assert collect_sorted_rows(upkeep.load_tables(spark, data_dir)) == [
        ("order_items", "loaded", 1, 9, 9),
        ("order_items", "no_parent", 1, 8, 8),
        ("products", "no_parent", 1, 5, 5),
        ("suppliers", "key_conflict", 2, 1, 1),
        ("suppliers", "null_key", 2, None, None),
        ("suppliers", "repeat", 1, 1, 1),
    ]


def test_name_lookup_table_is_complete_and_search_skips_most_rows(
    spark, sample_dir, out_dir
):
    upkeep.product_name_lookup(spark, sample_dir, out_dir)
    products = read_published_rows(spark, sample_dir, "products")
    assert (
        read_published_rows(
            spark, out_dir, "products_by_name", *get_column_names("products")
        )
        == products
    )

    name = products[20][1]
    matches_df = upkeep.find_products(spark, out_dir, [name])
    assert collect_sorted_rows(matches_df) == [
        row for row in products if row[1] == name
    ]
    scan = matches_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < len(products) / 8
    assert (
        collect_rows(
            upkeep.find_products(spark, out_dir, [name.upper(), "no such name"])
        )
        == []
    )
