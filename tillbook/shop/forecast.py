"""A top-down forecast of each product's monthly demand.

Most products have too few sales to estimate their own seasonality, so each factor is fitted at a
level of the hierarchy that has enough data:

    forecast = the shop's units in that season, adjusted for yearly growth
             x the category's share of that season
             x the product's share of its category

A season is a calendar month plus the two adjacent months. All history is used, with exponentially
decaying weights. Level and growth are medians over months, and shares cap a product's outlier
months, so that a single bulk order does not distort the forecast.
"""

from collections.abc import Callable
from dataclasses import dataclass, fields
from datetime import date
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    months_between,
    percentile,
    pmod,
    sequence,
    sqrt,
    when,
    zeroifnull,
)

from tillbook.functions.dates import month_index, trunc_to_month, month_start
from tillbook.operators.joins import skew_join
from tillbook.shop.sales import join_order_attributes
from tillbook.sources import Release, Tables
from tillbook.sources.workspace import materialize

# Half-life of the exponential decay applied to historical sales.
HALF_LIFE_MONTHS = 12

# Strength of the prior, in units, that smooths seasonal category shares toward all-year shares.
PRIOR_UNITS = 250

# Monthly demand up to this many units is never treated as an outlier.
ORDINARY_UNITS = 100

# Target probability that a product's planned stock covers a month's demand.
SERVICE_LEVEL = 0.95

# The weighted median requires integer weights. They decay from this value and never fall below 1.
_WEIGHT_SCALE = 2**30

# Number of holdout months used to measure forecast error.
BACKTEST_MONTHS = 3

# Noise dominates the relative error of small forecasts, so those below the first threshold are
# excluded. Weights level off around the second, so that no best seller dominates the estimate.
_MEASURABLE_UNITS, _TELLING_UNITS = 10, 100


@dataclass(frozen=True)
class DemandModel:
    """Fitted factor tables: twelve seasonal levels, category shares by season, product shares."""

    seasons: DataFrame
    category_shares: DataFrame
    product_shares: DataFrame

    def save(self, release: Release) -> "DemandModel":
        """Write the model to a release and return a copy backed by the written tables."""
        field_names = [field.name for field in fields(self)]
        for name in field_names:
            release.replace(f"demand_{name}", getattr(self, name))
        return DemandModel(
            *(release.read_back(f"demand_{name}") for name in field_names)
        )

    @classmethod
    def load(cls, tables: Tables) -> "DemandModel":
        """Load a previously saved model."""
        return cls(*(tables[f"demand_{field.name}"] for field in fields(cls)))

    def forecast(self, products: DataFrame, month: date) -> DataFrame:
        """Return each product's ``forecast_units`` for a month, or 0 if it has never sold."""
        product_months = products.select(
            "product_id", lit(month_start(month)).alias("month")
        )
        return self.with_forecast(product_months).select("product_id", "forecast_units")

    def with_forecast(self, df: DataFrame) -> DataFrame:
        """Add ``forecast_units`` for each row's ``product_id`` and ``month``, past or future."""
        with_shares = skew_join(
            df.drop("category"), self.product_shares, "product_id", "left"
        )
        seasonal_factors = skew_join(self.category_shares, self.seasons, "season")
        factors = skew_join(
            with_shares.withColumn("season", F.month("month")),
            seasonal_factors,
            ["season", "category"],
            "left",
            match_nulls=True,
        )
        years_ahead = months_between("month", "as_of") / 12
        projected_shop_units = col("shop_units") * F.pow("yearly_growth", years_ahead)
        forecast_units = (
            projected_shop_units * col("category_share") * col("product_share")
        )
        return factors.select(
            *df.columns, zeroifnull(forecast_units).alias("forecast_units")
        )


def aggregate_monthly_demand(
    products: DataFrame, orders: DataFrame, items: DataFrame
) -> DataFrame:
    """Sum positive quantities and their ``squares`` by catalog product and month."""
    dated_orders = orders.filter(isnotnull("order_date"))
    return (
        join_order_attributes(
            dated_orders,
            items.filter("quantity > 0"),
            trunc_to_month("order_date").alias("month"),
        )
        .groupBy("product_id", "month")
        .agg(
            expr("sum(quantity * copies)").alias("units"),
            expr("sum(pow(quantity, 2) * copies)").alias("squares"),
        )
        .join(products.select("product_id", "category"), "product_id")
    )


def fit_demand(
    demand: DataFrame,
    before: date,
    half_life: int = HALF_LIFE_MONTHS,
    ordinary_units: int = ORDINARY_UNITS,
) -> DemandModel:
    """Fit the model to ``aggregate_monthly_demand`` output preceding the month of ``before``.

    A month's weight halves every ``half_life`` months. When fitting shares, a product's monthly
    units are capped at the sum of its other months or ``ordinary_units``, whichever is greater.
    The latest month is not capped, since it may be a product launch.
    """
    as_of = lit(month_start(before))
    weight = greatest(ceil(_WEIGHT_SCALE * F.pow(0.5, col("age") / half_life)), lit(1))
    other_months_units = F.sum("units").over(Window.partitionBy("product_id")) - col(
        "units"
    )
    outlier_cap = when(
        col("age") > 1, greatest(other_months_units, lit(ordinary_units))
    )
    history = (
        demand.withColumn("age", month_index(as_of) - month_index("month"))
        .filter("age >= 1")
        .withColumn("weight", weight)
        .withColumn(
            "usual", least("units", outlier_cap) * (col("weight") / _WEIGHT_SCALE)
        )
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("units", "usual")]
    category_demand = materialize(
        history.groupBy("category", "month", "age", "weight").agg(*sum_exprs)
    )
    return DemandModel(
        _fit_seasons(category_demand).withColumn("as_of", as_of),
        _fit_category_shares(category_demand),
        _fit_product_shares(history),
    )


def compare_with_actuals(
    forecast: DataFrame, demand: DataFrame, month: date
) -> DataFrame:
    """Join a month's forecast to its actual demand, with the previous month's as a baseline."""
    month_by_column = {
        "actual_units": month_start(month),
        "baseline_units": month_start(month, -1),
    }
    sum_exprs = [
        F.sum(when(col("month") == first_day, col("units"))).alias(name)
        for name, first_day in month_by_column.items()
    ]
    actuals = (
        demand.filter(col("month").isin(*month_by_column.values()))
        .groupBy("product_id")
        .agg(*sum_exprs)
    )
    return forecast.join(actuals, "product_id", "left").fillna(0, list(month_by_column))


def forecast_errors(comparison: DataFrame) -> DataFrame:
    """Sum the absolute forecast and baseline errors, and the forecast and actual units."""
    return comparison.agg(
        expr("sum(abs(forecast_units - actual_units))").alias("forecast_error"),
        expr("sum(abs(baseline_units - actual_units))").alias("baseline_error"),
        F.sum("forecast_units").alias("forecast_units"),
        F.sum("actual_units").alias("actual_units"),
    )


def compute_backtest_error(
    demand: DataFrame, fit_model: Callable[[date], DemandModel]
) -> float:
    """Return the forecast's squared relative error on the holdout months, net of sampling noise.

    ``fit_model`` returns a model fitted to the months before a given date. The result is 0 if no
    forecast is large enough to evaluate.
    """
    (last_month,) = demand.agg(F.max("month")).first()
    if last_month is None:
        return 0.0
    holdout_start = month_start(last_month, 1 - BACKTEST_MONTHS)
    forecast_units = col("forecast_units")
    predictions = fit_model(holdout_start).with_forecast(
        demand.filter(col("month") >= holdout_start)
    )
    excess_squared_error = (col("units") - forecast_units) ** 2 - col("squares")
    weight = 1 / (forecast_units + _TELLING_UNITS) ** 2
    error_ratio = F.sum(weight * excess_squared_error) / F.sum(
        weight * forecast_units**2
    )
    (error,) = (
        predictions.filter(forecast_units >= _MEASURABLE_UNITS).agg(error_ratio).first()
    )
    return max(error or 0.0, 0.0)


def reorder_plan(
    products: DataFrame,
    demand: DataFrame,
    fit_model: Callable[[date], DemandModel],
    month: date,
    service_level: float,
) -> DataFrame:
    """Return each product's ``target_stock`` for a month and the units needed to reach it.

    The target is the forecast plus safety stock for two sources of variance. Order lines arrive at
    random and can contain several units, which adds variance proportional to the forecast. Relative
    forecast error adds variance proportional to its square, which matters for best sellers. Both
    are estimated from earlier months. ``reorder_units`` is null where the stock is unknown.
    """
    history = demand.filter(col("month") < month_start(month))
    dispersion_index = history.agg(F.sum("squares") / F.sum("units")).scalar()
    forecast_units = col("forecast_units")
    stock = col("stock_quantity")
    variance = (
        forecast_units * dispersion_index
        + forecast_units**2 * compute_backtest_error(history, fit_model)
    )
    safety_stock = NormalDist().inv_cdf(service_level) * sqrt(variance)
    shortfall = greatest(col("target_stock") - greatest(stock, lit(0)), lit(0))
    return (
        products.select("product_id", "supplier_id", "stock_quantity")
        .join(fit_model(month).forecast(products, month), "product_id")
        .withColumn(
            "target_stock", greatest(ceil(forecast_units + safety_stock), lit(0))
        )
        .withColumn("reorder_units", when(stock.isNotNull(), shortfall))
    )


def _weighted_median(value: Column) -> Column:
    return percentile(value, 0.5, col("weight"))


def _explode_seasons(monthly_demand: DataFrame) -> DataFrame:
    """Explode each monthly row into twelve seasons, flagging the three that contain its month."""
    month_offset = pmod(F.month("month") - col("season"), lit(12))
    exploded = monthly_demand.withColumn("season", explode(sequence(lit(1), lit(12))))
    return exploded.withColumn("in_season", month_offset.isin(11, 0, 1))


def _fit_seasons(category_demand: DataFrame) -> DataFrame:
    prior_year_window = (
        Window.partitionBy(F.month("month")).orderBy("age").rangeBetween(12, 12)
    )
    shop_demand = category_demand.groupBy("month", "age", "weight").agg(
        F.sum("units").alias("units")
    )
    yoy_ratios = shop_demand.withColumn(
        "ratio", col("units") / F.sum("units").over(prior_year_window)
    )
    yearly_growth = yoy_ratios.agg(
        coalesce(_weighted_median(col("ratio")), lit(1.0))
    ).scalar()
    level = col("units") * F.pow("yearly_growth", col("age") / 12)
    seasonal_level = _weighted_median(when(col("in_season"), level))
    return (
        _explode_seasons(shop_demand.withColumn("yearly_growth", yearly_growth))
        .groupBy("season", "yearly_growth")
        .agg(coalesce(seasonal_level, _weighted_median(level)).alias("shop_units"))
    )


def _fit_category_shares(category_demand: DataFrame) -> DataFrame:
    category_totals = (
        _explode_seasons(category_demand)
        .groupBy("season", "category")
        .agg(
            expr("sum(IF(in_season, usual, 0)) AS seasonal"),
            F.sum("usual").alias("all_year"),
        )
    )
    shop_totals = category_totals.groupBy("season").agg(
        F.sum("seasonal").alias("shop_seasonal"),
        F.sum("all_year").alias("shop_all_year"),
    )
    prior = col("all_year") / col("shop_all_year") * PRIOR_UNITS
    smoothed_share = (col("seasonal") + prior) / (col("shop_seasonal") + PRIOR_UNITS)
    with_shop_totals = skew_join(category_totals, shop_totals, "season")
    return with_shop_totals.select(
        "season", "category", smoothed_share.alias("category_share")
    )


def _fit_product_shares(history: DataFrame) -> DataFrame:
    product_weights = history.groupBy("product_id", "category").agg(
        F.sum("usual").alias("weight")
    )
    category_weights = product_weights.groupBy("category").agg(
        F.sum("weight").alias("category_weight")
    )
    return skew_join(
        product_weights, category_weights, "category", match_nulls=True
    ).selectExpr("product_id", "category", "weight / category_weight AS product_share")
