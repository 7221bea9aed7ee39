"""Standard reports on stock, products, suppliers, orders and customers.

Revenue is quantity times the price paid on the order line. Most reports use one of two aggregates,
which a job that builds several reports can compute once: ``product_totals`` from
``aggregate_product_totals`` and ``order_revenue`` from ``add_order_revenue``.

Nulls always sort as the highest value: last when ascending, first when descending. Ties are broken
by id, which spreads heavily skewed sort keys across tasks.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    count_distinct,
    desc,
    desc_nulls_first,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from tillbook.functions.money import TOTAL_TYPE, line_value, mean, sum_money
from tillbook.operators.joins import skew_join
from tillbook.operators.ordered import rank_descending
from tillbook.shop.rules import LOW_STOCK_THRESHOLD
from tillbook.shop.sales import join_order_attributes, filter_orders_by_date

# Maps each price basis for an order line to its unit price column.
PRICE_BASES = {"catalog": "catalog_price", "line": "price"}


def stock_listing(products: DataFrame) -> DataFrame:
    """List the catalog by category, highest stock first."""
    sort_keys = [
        asc_nulls_last("category"),
        desc_nulls_first("stock_quantity"),
        "product_id",
    ]
    return products.orderBy(*sort_keys).select(
        "product_name", "category", "stock_quantity"
    )


def low_stock(products: DataFrame, threshold: int = LOW_STOCK_THRESHOLD) -> DataFrame:
    """List the products with fewer than ``threshold`` units, lowest first."""
    return (
        products.filter(col("stock_quantity") < threshold)
        .select("product_id", "product_name", "stock_quantity")
        .orderBy("stock_quantity", "product_id")
    )


def active_products(products: DataFrame) -> DataFrame:
    """Return the products that are in stock."""
    return products.filter(col("stock_quantity") > 0)


def supplier_products(suppliers: DataFrame, products: DataFrame) -> DataFrame:
    """List each supplier's products, sorted by supplier name and product name."""
    listing = skew_join(products, suppliers, "supplier_id").select(
        "supplier_id", col("name").alias("supplier_name"), "product_id", "product_name"
    )
    return listing.orderBy(
        *map(asc_nulls_last, ["supplier_name", "product_name", "product_id"])
    )


def product_frequency(products: DataFrame, product_totals: DataFrame) -> DataFrame:
    """Count each product's order lines, not its units or orders, most frequent first."""
    return (
        products.join(product_totals, "product_id")
        .select("product_id", "product_name", col("lines").alias("order_count"))
        .orderBy(desc("order_count"), "product_id")
    )


def top_category(
    products: DataFrame, product_totals: DataFrame, top_n: int = 1
) -> DataFrame:
    """Return the ``top_n`` categories by revenue, breaking ties by name."""
    return (
        products.join(product_totals, "product_id")
        .groupBy("category")
        .agg(sum_money("revenue").alias("total_sales"))
        .orderBy(desc_nulls_first("total_sales"), asc_nulls_last("category"))
        .limit(top_n)
    )


def sales_by_supplier(
    suppliers: DataFrame, products: DataFrame, product_totals: DataFrame
) -> DataFrame:
    """Sum the revenue of each supplier whose products have order lines, highest first."""
    return (
        products.join(product_totals, "product_id")
        .groupBy("supplier_id")
        .agg(sum_money("revenue").alias("total_sales"))
        .join(suppliers, "supplier_id")
        .select("supplier_id", col("name").alias("supplier_name"), "total_sales")
        .orderBy(desc_nulls_first("total_sales"), "supplier_id")
    )


def never_ordered(products: DataFrame, product_totals: DataFrame) -> DataFrame:
    """Return the products with no order lines, or no rows if any line has a null product id.

    This matches SQL's ``NOT IN``, which Spark would execute by broadcasting each line's product id.
    """
    return (
        products.filter(~product_totals.filter(isnull("product_id")).exists())
        .join(product_totals, "product_id", "left_anti")
        .select("product_name", "category")
    )


def rank_in_category(products: DataFrame, product_totals: DataFrame) -> DataFrame:
    """Rank the products that have order lines by revenue within their category; ties leave gaps."""
    revenues = products.join(product_totals, "product_id").select(
        "product_name", "category", "revenue"
    )
    return rank_descending(revenues, "sales_rank", "revenue", ["category"]).drop(
        "revenue"
    )


def order_history(users: DataFrame, order_revenue: DataFrame) -> DataFrame:
    """Return each customer's orders with their totals, sorted by customer and then newest first."""
    totals = order_revenue.groupBy("user_id", "order_id", "order_date").agg(
        sum_money("revenue").alias("order_total")
    )
    history = skew_join(totals, users, "user_id").select(
        "user_id", "username", "order_id", "order_date", "order_total"
    )
    return history.orderBy("user_id", desc_nulls_first("order_date"), "order_id")


def order_products(
    users: DataFrame, products: DataFrame, orders: DataFrame, items: DataFrame
) -> DataFrame:
    """List the products each customer ordered, sorted by customer."""
    return (
        _join_line_details(skew_join(orders, users, "user_id"), items, products)
        .orderBy("user_id", "order_item_id")
        .select("order_id", "user_id", "product_id", "category", "product_name")
    )


def order_lines(
    users: DataFrame, products: DataFrame, orders: DataFrame, items: DataFrame
) -> DataFrame:
    """Return every order line with its customer, product and amount, sorted by order."""
    lines = _join_line_details(skew_join(orders, users, "user_id"), items, products)
    return lines.orderBy("order_id", "order_item_id").select(
        "order_id",
        "order_date",
        "user_id",
        "username",
        "product_id",
        "product_name",
        "quantity",
        "price",
        line_value().cast(TOTAL_TYPE).alias("total_amount"),
    )


def customer_orders(
    products: DataFrame, orders: DataFrame, items: DataFrame, user_id: int | None = None
) -> DataFrame:
    """Return line amounts at the catalog price and the price paid, for one or all customers."""
    user_filter = isnotnull("user_id") if user_id is None else col("user_id") == user_id
    return _join_line_details(orders.filter(user_filter), items, products).select(
        "user_id",
        "order_id",
        "order_date",
        "product_name",
        "quantity",
        line_value("catalog_price").cast(TOTAL_TYPE).alias("total_amount"),
        line_value().cast(TOTAL_TYPE).alias("paid_amount"),
    )


def average_order_by_customer(users: DataFrame, order_revenue: DataFrame) -> DataFrame:
    """Return each customer's mean order total, highest first, excluding orders without lines."""
    averages = order_revenue.groupBy("user_id").agg(
        mean("revenue").alias("average_order_amount")
    )
    with_usernames = users.select("user_id", "username").join(averages, "user_id")
    return with_usernames.orderBy(desc_nulls_first("average_order_amount"), "user_id")


def above_average_customers(users: DataFrame, order_revenue: DataFrame) -> DataFrame:
    """Return the customers whose total spend is strictly above the mean of all non-null totals."""
    spend = (
        _aggregate_customer_spend(users, order_revenue, "total_spend")
        .drop("username")
        .dropna()
    )
    totals = spend.agg(
        struct(F.sum("total_spend").alias("spend"), count("*").alias("customers"))
    ).scalar()
    # Multiplying instead of dividing keeps the comparison exact.
    return spend.filter(col("total_spend") * totals["customers"] > totals["spend"])


def top_customers(users: DataFrame, order_revenue: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` customers by total spend, breaking ties by lowest id."""
    spend = _aggregate_customer_spend(users, order_revenue, "total_spent")
    return spend.orderBy(desc_nulls_first("total_spent"), "user_id").limit(top_n)


def running_total(order_revenue: DataFrame) -> DataFrame:
    """Return daily revenue and its running total; orders with a null date come last.

    The unpartitioned window processes only one row per calendar day, regardless of order volume.
    """
    by_date = asc_nulls_last("order_date")
    return (
        order_revenue.groupBy("order_date")
        .agg(sum_money("revenue").alias("daily_sales"))
        .withColumn("running_total", F.sum("daily_sales").over(Window.orderBy(by_date)))
        .orderBy(by_date)
    )


def period_report(
    products: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    start: date,
    end: date,
    today: date,
) -> DataFrame:
    """Summarize the orders from ``start`` to ``end`` per price basis; empty if there are none.

    For historical reasons, ``average_order_value`` is the mean value of an order line;
    ``sales_per_order`` is the mean value of an order.
    """
    lines = skew_join(
        join_order_attributes(filter_orders_by_date(orders, start, end), items),
        products.select("product_id", col("price").alias("catalog_price")),
        "product_id",
    )
    basis_aggregates = [
        struct(
            lit(basis).alias("price_basis"),
            sum_money(line_value(price_column) * col("copies")).alias("total_sales"),
            F.sum(when(line_value(price_column).isNotNull(), col("copies"))).alias(
                "valued_lines"
            ),
        )
        for basis, price_column in PRICE_BASES.items()
    ]
    order_count = count_distinct("order_id").alias("total_orders")
    sales = col("total_sales").cast("double")
    return (
        lines.agg(order_count, array(*basis_aggregates).alias("bases"))
        .filter("total_orders > 0")
        .select("total_orders", inline("bases"))
        .select(
            "price_basis",
            lit(today).alias("report_date"),
            "total_sales",
            "total_orders",
            (sales / col("valued_lines")).alias("average_order_value"),
            (sales / col("total_orders")).alias("sales_per_order"),
        )
    )


def _join_line_details(
    orders: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    catalog = products.withColumnRenamed("price", "catalog_price")
    # Neither side is an aggregate, so a plain join allows skew splitting and predicate pushdown.
    return skew_join(items.join(orders, "order_id"), catalog, "product_id")


def _aggregate_customer_spend(
    users: DataFrame, order_revenue: DataFrame, output_column: str
) -> DataFrame:
    spend = order_revenue.groupBy("user_id").agg(
        sum_money("revenue").alias(output_column)
    )
    return users.select("user_id", "username").join(spend, "user_id")
