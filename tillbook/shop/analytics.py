"""Trends, stock cover, supplier scorecards and summaries over the full order history."""

from datetime import date, timedelta
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    first,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    min_by,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from tillbook.functions.dates import month_index, trunc_to_month
from tillbook.functions.money import line_value, coalesce_zero
from tillbook.functions.sketches import merge_group_key
from tillbook.operators.joins import skew_join
from tillbook.operators.ordered import rank_descending
from tillbook.settings import get_shuffle_partitions
from tillbook.shop.rules import LOW_STOCK_THRESHOLD
from tillbook.shop.sales import (
    join_order_attributes,
    filter_orders_by_date,
    aggregate_product_totals,
    add_order_revenue,
)
from tillbook.sources.workspace import materialize

COVER_DAYS = 90
FREQUENT_SHARE = 0.002

# For the revenue summary: the non-supplier dimensions, each mapped to the flag marking rows grouped
# by it; their grouping sets; and the id column behind each distinct count.
_DIMENSION_FLAGS = {"category": "by_category", "sales_month": "by_month"}
_GROUPING_SETS = ((), ("category",), ("sales_month",), tuple(_DIMENSION_FLAGS))
_DISTINCT_COUNT_COLUMNS = {"order_count": "order_id", "buyer_count": "user_id"}


def monthly_trend(
    products: DataFrame, orders: DataFrame, items: DataFrame
) -> DataFrame:
    """Return monthly revenue per category, with month-over-month and year-over-year growth.

    Windows use range frames over the month index, so a month without sales is a gap, not skipped.
    """
    category_window = Window.partitionBy("category").orderBy(month_index("sales_month"))

    def sum_sales_between(start_offset: int, end_offset: int) -> Column:
        return F.sum("total_sales").over(
            category_window.rangeBetween(start_offset, end_offset)
        )

    def compute_growth(months_ago: int) -> Column:
        prior_sales = sum_sales_between(-months_ago, -months_ago).cast("double")
        return when(
            prior_sales > 0, col("total_sales").cast("double") / prior_sales - 1
        )

    return (
        _build_monthly_lines(products, orders.filter(isnotnull("order_date")), items)
        .groupBy("category", "sales_month")
        .agg(
            coalesce_zero(F.sum("revenue")).alias("total_sales"),
            count_distinct("order_id").alias("order_count"),
        )
        .withColumns(
            {
                "three_month_sales": sum_sales_between(-2, 0),
                "month_growth": compute_growth(1),
                "year_growth": compute_growth(12),
            }
        )
    )


def revenue_summary(
    products: DataFrame, orders: DataFrame, items: DataFrame
) -> DataFrame:
    """Return a cube of revenue and exact order and buyer counts by category, supplier and month.

    ``cube()`` would replicate each line for every grouping set and distinct count. Instead, each
    order and buyer is counted in exactly one (category, month) cell per subtotal. This makes the
    counts additive, like revenue, so only the pre-aggregated cells need to be rolled up.
    """
    lines = _build_monthly_lines(products, orders, items, "user_id")
    lines = materialize(
        lines.select(
            *_DISTINCT_COUNT_COLUMNS.values(),
            "supplier_id",
            *_DIMENSION_FLAGS,
            "revenue",
        )
    )
    all_supplier_lines = lines.withColumn("supplier_id", lit(None).cast("long"))
    revenue = (
        lines.drop(*_DISTINCT_COUNT_COLUMNS.values())
        .withColumn("by_supplier", explode(lit([True, False])))
        .withColumn("supplier_id", when(col("by_supplier"), col("supplier_id")))
    )
    flagged_cells = [
        _flag_first_cells(df, count_name).withColumn("by_supplier", lit(by_supplier))
        for by_supplier, df in ((True, lines), (False, all_supplier_lines))
        for count_name in _DISTINCT_COUNT_COLUMNS
    ]
    flag_columns = [
        f"{count_name}_{level}"
        for count_name in _DISTINCT_COUNT_COLUMNS
        for level in range(len(_GROUPING_SETS))
    ]
    cells = (
        reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True),
            flagged_cells,
            revenue,
        )
        .groupBy("by_supplier", "supplier_id", *_DIMENSION_FLAGS)
        .agg(
            F.sum("revenue").alias("revenue"),
            *[count_if(flag).alias(flag) for flag in flag_columns],
        )
    )
    subtotals = [
        struct(
            *[
                lit(column in grouping_set).alias(flag)
                for column, flag in _DIMENSION_FLAGS.items()
            ],
            *[
                when(lit(column in grouping_set), col(column)).alias(column)
                for column in _DIMENSION_FLAGS
            ],
            *[
                col(f"{count_name}_{level}").alias(count_name)
                for count_name in _DISTINCT_COUNT_COLUMNS
            ],
        )
        for level, grouping_set in enumerate(_GROUPING_SETS)
    ]
    # A supplier has at most (categories x months) cells, so its rollup fits in a single task.
    return (
        cells.repartition(
            get_shuffle_partitions(lines.sparkSession), "by_supplier", "supplier_id"
        )
        .select("by_supplier", "supplier_id", "revenue", inline(array(*subtotals)))
        .groupBy(
            "by_category",
            "by_supplier",
            "by_month",
            "category",
            "supplier_id",
            "sales_month",
        )
        .agg(
            coalesce_zero(F.sum("revenue")).alias("total_sales"),
            *[
                F.sum(count_name).alias(count_name)
                for count_name in _DISTINCT_COUNT_COLUMNS
            ],
        )
    )


def customer_cohorts(
    users: DataFrame, orders: DataFrame, items: DataFrame
) -> DataFrame:
    """Return monthly active buyers and revenue per cohort, defined by month of first purchase.

    Both windows have at most one row per calendar month in each partition, whatever the order
    volume of a customer or cohort.
    """
    cohort_window = Window.partitionBy("cohort_month").orderBy("months_since")
    months_since = month_index("month") - month_index("cohort_month")
    cohort_size = first("active_users").over(cohort_window)
    return (
        add_order_revenue(orders.filter(isnotnull("order_date")), items)
        .groupBy("user_id", trunc_to_month("order_date").alias("month"))
        .agg(F.sum("revenue").alias("revenue"))
        .join(users.select("user_id"), "user_id")
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy("user_id")))
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(
            count("*").alias("active_users"),
            coalesce_zero(F.sum("revenue")).alias("total_sales"),
        )
        .select(
            "cohort_month",
            "months_since",
            cohort_size.alias("cohort_size"),
            "active_users",
            (col("active_users") / cohort_size).alias("retention"),
            "total_sales",
            F.sum("total_sales").over(cohort_window).alias("running_sales"),
        )
    )


def stock_cover(
    products: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    end: date,
    lookback_days: int = COVER_DAYS,
    low_stock_threshold: int = LOW_STOCK_THRESHOLD,
) -> DataFrame:
    """Estimate days of cover per product from its sales in the ``lookback_days`` up to ``end``."""
    recent_orders = filter_orders_by_date(
        orders, end - timedelta(lookback_days - 1), end
    )
    units_sold = (
        join_order_attributes(recent_orders, items.filter("quantity > 0"))
        .groupBy("product_id")
        .agg(F.sum(col("quantity") * col("copies")).alias("units_sold"))
    )
    stock = col("stock_quantity")
    on_hand = when(stock < 0, 0).otherwise(stock).cast("double")
    return products.join(units_sold, "product_id", "left").select(
        "product_id",
        "supplier_id",
        "stock_quantity",
        zeroifnull("units_sold").alias("units_sold"),
        (on_hand * lookback_days / col("units_sold")).alias("days_of_cover"),
        (stock < low_stock_threshold).eqNullSafe(True).alias("low_stock"),
    )


def supplier_scorecard(
    suppliers: DataFrame,
    products: DataFrame,
    items: DataFrame,
    low_stock_threshold: int = LOW_STOCK_THRESHOLD,
) -> DataFrame:
    """Return each supplier's product, low-stock and unsold counts, revenue and best seller."""
    best_seller_sort_key = when(
        isnotnull("revenue"), struct(-col("revenue"), "product_id")
    )
    supplier_metrics = (
        products.join(aggregate_product_totals(items), "product_id", "left")
        .groupBy("supplier_id")
        .agg(
            count("*").alias("product_count"),
            count_if(col("stock_quantity") < low_stock_threshold).alias(
                "low_stock_count"
            ),
            count_if(isnull("lines")).alias("unsold_count"),
            F.sum("revenue").alias("total_sales"),
            min_by("product_id", best_seller_sort_key).alias("best_product_id"),
        )
    )
    scorecard = (
        suppliers.select("supplier_id", col("name").alias("supplier_name"))
        .join(supplier_metrics, "supplier_id", "left")
        .fillna(0, ["product_count", "low_stock_count", "unsold_count"])
        .withColumn("total_sales", coalesce_zero("total_sales"))
    )
    return rank_descending(scorecard, "sales_rank", "total_sales")


def find_frequent_products(
    items: DataFrame, min_share: float = FREQUENT_SHARE
) -> DataFrame:
    """Find the products on more than ``min_share`` of all order lines, with estimated line counts.

    A single pass builds fixed-size frequent-items sketches, so product ids are never shuffled. A
    sketch with ``n`` counters has an error below ``3.5 / n`` of the line count, which at the size
    used here is under a quarter of ``min_share``. There are no false negatives above ``min_share``
    and no false positives below half of it.
    """
    num_candidates = int(2 / min_share)
    num_counters = int(16 / min_share)
    return (
        items.filter(isnotnull("product_id"))
        .groupBy(merge_group_key())
        .agg(
            expr(f"approx_top_k_accumulate(product_id, {num_counters})").alias(
                "sketch"
            ),
            count("*").alias("lines"),
        )
        # Spark cannot combine zero sketches, which a global aggregate tries on an empty partition.
        .groupBy(lit(True))
        .agg(
            expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
            F.sum("lines").alias("total_lines"),
        )
        .withColumn("leaders", expr(f"approx_top_k_estimate(sketch, {num_candidates})"))
        .select(inline("leaders").alias("product_id", "estimated_lines"), "total_lines")
        .filter(col("estimated_lines") > col("total_lines") * (0.75 * min_share))
    )


def _flag_first_cells(lines: DataFrame, count_name: str) -> DataFrame:
    """Return the distinct cells per id and supplier, flagging the first within each subtotal.

    Partial aggregation reduces an id's lines to a set of cells before the shuffle, so a hot key has
    at most (categories x months) entries. Each set is sorted separately, by category and then by
    month. Window functions would instead buffer all of a task's cells, once per sort order.
    """
    group_keys = [_DISTINCT_COUNT_COLUMNS[count_name], "supplier_id"]

    def is_group_start(dimension: str, cell: Column, index: Column) -> Column:
        return (index == 0) | ~cell[dimension].eqNullSafe(
            get("cells", index - 1)[dimension]
        )

    def rekey_by_month(cell: Column, index: Column) -> Column:
        dimensions = [
            cell[column].alias(column) for column in ("sales_month", "category")
        ]
        return struct(
            *dimensions, is_group_start("category", cell, index).alias("opens_category")
        )

    def add_subtotal_flags(cell: Column, index: Column) -> Column:
        is_first = {
            (): index == 0,
            ("category",): cell["opens_category"],
            ("sales_month",): is_group_start("sales_month", cell, index),
            tuple(_DIMENSION_FLAGS): lit(True),
        }
        return struct(
            *[cell[column].alias(column) for column in _DIMENSION_FLAGS],
            *[
                is_first[grouping_set].alias(f"{count_name}_{level}")
                for level, grouping_set in enumerate(_GROUPING_SETS)
            ],
        )

    return (
        lines.filter(isnotnull(group_keys[0]))
        .groupBy(*group_keys)
        .agg(sort_array(collect_set(struct(*_DIMENSION_FLAGS))).alias("cells"))
        .select(
            "supplier_id", sort_array(transform("cells", rekey_by_month)).alias("cells")
        )
        .select("supplier_id", inline(transform("cells", add_subtotal_flags)))
    )


def _build_monthly_lines(
    products: DataFrame, orders: DataFrame, items: DataFrame, *order_columns: str
) -> DataFrame:
    lines = join_order_attributes(
        orders, items, trunc_to_month("order_date").alias("sales_month"), *order_columns
    )
    lines_with_revenue = lines.withColumn("revenue", line_value() * col("copies"))
    return skew_join(
        lines_with_revenue,
        products.select("product_id", "category", "supplier_id"),
        "product_id",
    )
