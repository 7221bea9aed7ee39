"""Order and order line aggregations shared by the shop reports.

Raw extracts may contain duplicate orders or lines, and every matching pair counts. Pre-aggregating
one side and keeping its row count in ``copies`` gives the same totals without a many-to-many join.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count

from tillbook.functions.money import line_value, sum_money
from tillbook.operators.joins import skew_join


def aggregate_order_totals(items: DataFrame) -> DataFrame:
    """Return the ``revenue`` per order id in ``items``; null if all its line values are null."""
    return items.groupBy("order_id").agg(sum_money(line_value()).alias("revenue"))


def aggregate_product_totals(items: DataFrame) -> DataFrame:
    """Return the ``revenue`` and the number of ``lines`` per product id in ``items``."""
    return items.groupBy("product_id").agg(
        sum_money(line_value()).alias("revenue"), count("*").alias("lines")
    )


def add_order_revenue(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Add the order's ``revenue`` to each order row, dropping orders without lines."""
    return skew_join(orders, aggregate_order_totals(items), "order_id")


def filter_orders_by_date(orders: DataFrame, start: date, end: date) -> DataFrame:
    """Return the orders dated from ``start`` to ``end``, inclusive."""
    return orders.filter(col("order_date").between(start, end))


def join_order_attributes(
    orders: DataFrame, items: DataFrame, *attributes: Column | str
) -> DataFrame:
    """Join each line to its order's attributes and the count of such order rows (``copies``)."""
    order_headers = orders.groupBy("order_id", *attributes).agg(
        count("*").alias("copies")
    )
    return skew_join(items, order_headers, "order_id")
