"""Test demand forecast accuracy on a holdout month and customer segmentation quality."""

import math
from datetime import date

import numpy as np
import pytest

from tests.support import (
    sort_nulls_first,
    collect_rows,
    read_published_rows,
    collect_sorted_rows,
    run_sql,
    arrow_to_tuples,
)
from tillbook.plans.shop import analytics

DEMAND_SQL = """
    SELECT product_id,
        coalesce(sum(quantity) FILTER (month = DATE '2024-12-01'), 0)::BIGINT,
        coalesce(sum(quantity) FILTER (month = DATE '2024-11-01'), 0)::BIGINT
    FROM products
    LEFT JOIN (
        SELECT product_id, quantity, date_trunc('month', order_date) AS month
        FROM order_items JOIN shop_orders USING (order_id)
        WHERE quantity > 0
    ) USING (product_id)
    GROUP BY product_id
"""
PURCHASE_HABITS_SQL = """
    SELECT user_id, DATE '2025-02-01' - max(order_date), count(DISTINCT order_id),
        sum(quantity::DECIMAL(20, 0) * price)
    FROM order_items JOIN shop_orders USING (order_id) JOIN shop_users USING (user_id)
    WHERE quantity > 0 AND price > 0 AND order_date <= DATE '2025-02-01'
    GROUP BY user_id
"""


def test_returns_forecast_and_actual_demand_for_every_product(spark, any_dir):
    rows = collect_sorted_rows(analytics.demand_forecast(spark, any_dir))
    assert [(key, *demand) for key, _, *demand in rows] == sort_nulls_first(
        arrow_to_tuples(run_sql(any_dir, DEMAND_SQL))
    )
    assert all(math.isfinite(units) and units >= 0 for _, units, *_ in rows)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_outperforms_previous_month_baseline(spark, samples, out_dir, scale):
    rows = collect_rows(analytics.demand_forecast(spark, str(samples / scale), out_dir))
    _, forecast, actual, baseline = np.array(rows, dtype=float).T
    errors = abs(forecast - actual).sum(), abs(baseline - actual).sum()
    assert errors[0] < errors[1]
    assert forecast.sum() == pytest.approx(actual.sum(), rel=0.25)
    assert read_published_rows(spark, out_dir, "forecast_errors")[0][
        :2
    ] == pytest.approx(errors)


def test_model_learns_seasonality_without_leakage_and_is_reusable(
    spark, extracts, out_dir
):
    def write_shop_extracts(holdout_units):
        months = [
            date(year, month, 15) for year in (2023, 2024) for month in range(1, 13)
        ]
        seasonal_units = [
            9000 if day.month in (11, 12, 1) else 1000 for day in months[:-1]
        ] + [holdout_units]
        return extracts(
            products=[(1, "sledge", "Winter"), (2, "soap", "Bath")],
            shop_orders=[(key, 1, day) for key, day in enumerate(months)],
            order_items=[
                (key, key, 1, units) for key, units in enumerate(seasonal_units)
            ]
            + [(100 + key, key, 2, 3000) for key in range(24)],
        )

    data_dir = write_shop_extracts(holdout_units=9000)
    december_forecast = dict(
        collect_rows(
            analytics.demand_forecast(spark, data_dir, out_dir),
            "product_id",
            "forecast_units",
        )
    )
    assert december_forecast == pytest.approx({1: 9000, 2: 3000}, rel=0.02)
    altered_holdout_df = analytics.demand_forecast(
        spark, write_shop_extracts(holdout_units=1)
    )
    assert dict(
        collect_rows(altered_holdout_df, "product_id", "forecast_units")
    ) == pytest.approx(december_forecast)
    june_forecast_df = analytics.forecast_month(
        spark, data_dir, out_dir, date(2025, 6, 1)
    )
    assert dict(collect_rows(june_forecast_df)) == pytest.approx(
        {1: 1000, 2: 3000}, rel=0.02
    )


def test_forecast_is_robust_to_single_bulk_order(spark, extracts):
    months = [date(year, month, 15) for year in (2023, 2024) for month in range(1, 13)]
    order_lines = [
        (order_id, product_id, 500) for order_id in range(24) for product_id in (1, 2)
    ]
    data_dir = extracts(
        products=[(1, "soap", "Bath"), (2, "kite", "Toys"), (3, "yo-yo", "Toys")],
        shop_orders=[(key, 1, day) for key, day in enumerate(months)],
        order_items=[
            (key, *line) for key, line in enumerate([*order_lines, (11, 3, 12_000)])
        ],
    )
    forecast = dict(
        collect_rows(
            analytics.demand_forecast(spark, data_dir), "product_id", "forecast_units"
        )
    )
    assert forecast == pytest.approx({1: 500, 2: 500, 3: 0}, abs=15)


def test_oldest_of_sixty_months_contributes_with_decayed_weight(spark, extracts):
    months = [
        date(2019 + (11 + offset) // 12, (11 + offset) % 12 + 1, 15)
        for offset in range(60)
    ]
    order_lines = [(order_id, 1, 1000) for order_id in range(60)] + [
        (0, 2, 100),
        (48, 3, 100),
    ]
    data_dir = extracts(
        products=[(key, "soap", "Bath") for key in (1, 2, 3)],
        shop_orders=[(key, 1, day) for key, day in enumerate(months)],
        order_items=[(key, *line) for key, line in enumerate(order_lines)],
    )
    forecast = dict(
        row[:2] for row in collect_rows(analytics.demand_forecast(spark, data_dir))
    )
    assert 0 < forecast[2] == pytest.approx(forecast[3] / 2**4)


def test_target_stock_meets_service_level_in_every_volume_band(spark, samples):
    data_dir, coverage = str(samples / "sf0.1"), []
    for month in (date(2024, month_number, 1) for month_number in (4, 6, 8, 10, 12)):
        demand = run_sql(data_dir, DEMAND_SQL.replace("2024-12-01", month.isoformat()))
        actual = {key: units for key, units, _ in arrow_to_tuples(demand)}
        plan_df = analytics.reorder_plan(spark, data_dir, month, service_level=0.95)
        rows_by_volume = reversed(
            collect_sorted_rows(plan_df, "forecast_units", "product_id", "target_stock")
        )
        coverage.append([actual[key] <= target for _, key, target in rows_by_volume])
        assert np.mean(coverage[-1]) == pytest.approx(0.95, abs=0.03)
    coverage_by_band = [
        band.mean() for band in np.hsplit(np.array(coverage), [12, 100, 1000])
    ]
    assert coverage_by_band == pytest.approx([0.95] * 4, abs=0.04)


def test_reorder_plan_replenishes_non_null_stock_to_target(spark, any_dir):
    plan = collect_sorted_rows(analytics.reorder_plan(spark, any_dir))
    assert [row[:1] for row in plan] == read_published_rows(
        spark, any_dir, "products", "product_id"
    )
    for _, _, stock, forecast, target, reorder_units in plan:
        assert target >= forecast >= 0
        assert reorder_units == (
            None if stock is None else max(0, target - max(0, stock))
        )


def test_segments_every_buyer_and_saved_model_reproduces_assignments(
    spark, any_dir, out_dir
):
    rows = collect_sorted_rows(analytics.customer_segments(spark, any_dir, out_dir))
    assert [row[:4] for row in rows] == sort_nulls_first(
        arrow_to_tuples(run_sql(any_dir, PURCHASE_HABITS_SQL))
    )
    assert {row[4] for row in rows} <= {1, 2, 3, 4, 5}
    assert (
        collect_sorted_rows(analytics.assign_segments(spark, any_dir, out_dir)) == rows
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_segments_are_compact_and_match_nearest_centroid(spark, samples, scale):
    customers = np.array(
        collect_rows(analytics.customer_segments(spark, str(samples / scale))),
        dtype=float,
    )
    log_features = np.log1p(customers[:, 1:4])
    labels = customers[:, 4].astype(int) - 1
    scaled_features = (log_features - log_features.mean(axis=0)) / log_features.std(
        axis=0
    )
    assert set(labels) == set(range(5))
    centroids = np.array(
        [scaled_features[labels == label].mean(axis=0) for label in range(5)]
    )
    squared_distances = ((scaled_features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(customers)), labels].sum()
        <= 0.35 * (scaled_features**2).sum()
    )


@pytest.mark.parametrize(
    ("spends", "segments"),
    [([10, 10, 10], 1), ([10**12, *range(10_000, 10_100)], 5)],
    ids=["all alike", "crowded beside an outlier"],
)
def test_uses_as_many_segments_as_distinct_customers_allow(
    spark, extracts, spends, segments
):
    data_dir = extracts(
        shop_users=[(key,) for key in range(len(spends))],
        shop_orders=[(key, key, "2024-01-01") for key in range(len(spends))],
        order_items=[(key, key, 1, 1, spend) for key, spend in enumerate(spends)],
    )
    assignments = collect_rows(analytics.customer_segments(spark, data_dir), "segment")
    assert len(assignments) == len(spends)
    assert {segment for (segment,) in assignments} == set(range(1, segments + 1))
