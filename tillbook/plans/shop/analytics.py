"""Jobs for sales trends, stock cover, suppliers, demand forecasting and customer segmentation."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillbook.settings import BUSINESS_DATE, HISTORY_END, small_tasks
from tillbook.shop import analytics, forecast, segments
from tillbook.shop.rules import LOW_STOCK_THRESHOLD
from tillbook.sources import Folders, Tables, open_release, read_tables
from tillbook.sources.workspace import materialize

_PRODUCT_ORDER_TABLES = ("products", "shop_orders", "order_items")
_USER_ORDER_TABLES = ("shop_users", "shop_orders", "order_items")


def monthly_trend(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Compute monthly revenue per category, with month-over-month and year-over-year growth."""
    return analytics.monthly_trend(
        *read_tables(spark, data_dir, *_PRODUCT_ORDER_TABLES)
    )


def revenue_summary(
    spark: SparkSession, data_dir: Folders, out_dir: str | None = None
) -> DataFrame:
    """Write revenue, orders and buyers by category, supplier and month, with all subtotals."""
    with open_release(spark, data_dir, out_dir) as (tables, release):
        with small_tasks(spark, tables["order_items"].count()):
            summary = analytics.revenue_summary(
                *(tables[name] for name in _PRODUCT_ORDER_TABLES)
            )
            release.replace("revenue_summary", summary)
            return release.commit()["revenue_summary"]


def customer_cohorts(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Compute retention and spend for customer cohorts grouped by first order month."""
    return analytics.customer_cohorts(
        *read_tables(spark, data_dir, *_USER_ORDER_TABLES)
    )


def stock_cover(
    spark: SparkSession,
    data_dir: Folders,
    end: date = HISTORY_END,
    days: int = analytics.COVER_DAYS,
    below: int = LOW_STOCK_THRESHOLD,
) -> DataFrame:
    """Estimate each product's days of stock cover at its recent sales rate."""
    return analytics.stock_cover(
        *read_tables(spark, data_dir, *_PRODUCT_ORDER_TABLES), end, days, below
    )


def supplier_scorecard(
    spark: SparkSession, data_dir: Folders, below: int = LOW_STOCK_THRESHOLD
) -> DataFrame:
    """Rate every supplier on catalog size, low stock, unsold products, revenue and best seller."""
    tables = read_tables(spark, data_dir, "suppliers", "products", "order_items")
    return analytics.supplier_scorecard(*tables, below)


def approx_frequent_products(
    spark: SparkSession, data_dir: Folders, share: float = analytics.FREQUENT_SHARE
) -> DataFrame:
    """Find frequent products by their share of all order lines, with approximate counts."""
    return analytics.find_frequent_products(
        *read_tables(spark, data_dir, "order_items"), share
    )


def demand_forecast(
    spark: SparkSession,
    data_dir: Folders,
    out_dir: str | None = None,
    month: date = HISTORY_END,
    half_life: int = forecast.HALF_LIFE_MONTHS,
    ordinary_units: int = forecast.ORDINARY_UNITS,
) -> DataFrame:
    """Train a demand model on the orders before ``month``, and backtest it on that month.

    The model is published with the forecast and ``forecast_errors``, which compares its error to a
    naive previous-month baseline. Order weights halve every ``half_life`` months, and monthly
    demand of up to ``ordinary_units`` is never treated as an outlier.
    """
    with open_release(spark, data_dir, out_dir) as (tables, release):
        demand = materialize(
            forecast.aggregate_monthly_demand(
                *(tables[name] for name in _PRODUCT_ORDER_TABLES)
            )
        )
        model = forecast.fit_demand(demand, month, half_life, ordinary_units).save(
            release
        )
        predictions = model.forecast(tables["products"], month)
        release.replace(
            "demand_forecast", forecast.compare_with_actuals(predictions, demand, month)
        )
        errors = forecast.forecast_errors(release.read_back("demand_forecast"))
        release.replace("forecast_errors", errors)
        return release.commit()["demand_forecast"]


def forecast_month(
    spark: SparkSession, data_dir: Folders, model_dir: str, month: date
) -> DataFrame:
    """Forecast each product's demand for ``month`` using a saved model, without retraining."""
    model = forecast.DemandModel.load(Tables.open(spark, model_dir))
    return model.forecast(*read_tables(spark, data_dir, "products"), month)


def reorder_plan(
    spark: SparkSession,
    data_dir: Folders,
    month: date = BUSINESS_DATE,
    service_level: float = forecast.SERVICE_LEVEL,
    half_life: int = forecast.HALF_LIFE_MONTHS,
    ordinary_units: int = forecast.ORDINARY_UNITS,
) -> DataFrame:
    """Compute the reorder quantity each product needs to cover demand for ``month``."""
    products, orders, items = read_tables(spark, data_dir, *_PRODUCT_ORDER_TABLES)
    demand = materialize(forecast.aggregate_monthly_demand(products, orders, items))
    fit_model = partial(
        forecast.fit_demand, demand, half_life=half_life, ordinary_units=ordinary_units
    )
    return forecast.reorder_plan(products, demand, fit_model, month, service_level)


def customer_segments(
    spark: SparkSession,
    data_dir: Folders,
    out_dir: str | None = None,
    today: date = BUSINESS_DATE,
    count: int = segments.NUM_SEGMENTS,
    seed: int = 0,
) -> DataFrame:
    """Train and save an RFM (recency, frequency, monetary) model, and segment all customers."""
    with open_release(spark, data_dir, out_dir) as (tables, release):
        rfm_features = materialize(
            segments.compute_rfm_features(
                *(tables[name] for name in _USER_ORDER_TABLES), today
            )
        )
        model = segments.fit_segments(rfm_features, count, seed)
        release.replace("segment_model", model)
        release.replace(
            "customer_segments", segments.assign_segments(rfm_features, model)
        )
        return release.commit()["customer_segments"]


def assign_segments(
    spark: SparkSession, data_dir: Folders, model_dir: str, today: date = BUSINESS_DATE
) -> DataFrame:
    """Assign customers, including new ones, to segments using a saved model."""
    rfm_features = segments.compute_rfm_features(
        *read_tables(spark, data_dir, *_USER_ORDER_TABLES), today
    )
    return segments.assign_segments(
        rfm_features, *read_tables(spark, model_dir, "segment_model")
    )
