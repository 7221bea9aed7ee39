"""The shop's standard reports, available individually or as a single publishing job."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.plans import workflows
from tillbook.settings import BUSINESS_DATE
from tillbook.shop import reports
from tillbook.shop.rules import LOW_STOCK_THRESHOLD
from tillbook.shop.sales import aggregate_product_totals, add_order_revenue
from tillbook.sources import Folders, open_release, read_tables
from tillbook.sources.schemas import SHOP_TABLES
from tillbook.sources.views import open_view
from tillbook.sources.workspace import materialize

# Default report parameters.
PERIOD_START = date(2024, 1, 1)
PERIOD_END = date(2024, 12, 31)
TOP_CUSTOMERS = 3

_PRODUCT_ORDER_TABLES = ("products", "shop_orders", "order_items")


def stock_listing(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """List all products by category, highest stock first."""
    return reports.stock_listing(*read_tables(spark, data_dir, "products"))


def low_stock(
    spark: SparkSession, data_dir: Folders, below: int = LOW_STOCK_THRESHOLD
) -> DataFrame:
    """List the products whose stock is below a threshold, lowest first."""
    return reports.low_stock(*read_tables(spark, data_dir, "products"), below)


def active_products(
    spark: SparkSession, data_dir: Folders, view: str = "active_products"
) -> DataFrame:
    """Register the in-stock products as a temporary view and return its rows."""
    (products,) = read_tables(spark, data_dir, "products")
    reports.active_products(products).createOrReplaceTempView(view)
    return spark.table(view)


def saved_view(spark: SparkSession, data_dir: str, view: str) -> DataFrame:
    """Return the current rows of a view saved in a directory, e.g. by ``period_close``."""
    return open_view(spark, data_dir, view)


def supplier_products(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """List which products each supplier provides."""
    return reports.supplier_products(
        *read_tables(spark, data_dir, "suppliers", "products")
    )


def product_frequency(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Count how often each product is ordered, most frequent first."""
    return reports.product_frequency(*_load_product_sales(spark, data_dir))


def top_category(spark: SparkSession, data_dir: Folders, top: int = 1) -> DataFrame:
    """Find the product category with the highest revenue."""
    return reports.top_category(*_load_product_sales(spark, data_dir), top)


def by_supplier(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Aggregate product revenue by supplier, highest first."""
    *dimension_tables, items = read_tables(
        spark, data_dir, "suppliers", "products", "order_items"
    )
    return reports.sales_by_supplier(*dimension_tables, aggregate_product_totals(items))


def never_ordered(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Find the products that have never been ordered."""
    return reports.never_ordered(*_load_product_sales(spark, data_dir))


def rank_in_category(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Rank products by revenue within their category."""
    return reports.rank_in_category(*_load_product_sales(spark, data_dir))


def order_history(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Return each customer's orders with their totals, newest first."""
    return reports.order_history(*_load_users_and_orders(spark, data_dir))


def order_products(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """List the products ordered by each customer."""
    return reports.order_products(
        *read_tables(spark, data_dir, "shop_users", *_PRODUCT_ORDER_TABLES)
    )


def order_lines(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Return the details of every order line, including customer, product and amount."""
    return reports.order_lines(
        *read_tables(spark, data_dir, "shop_users", *_PRODUCT_ORDER_TABLES)
    )


def customer_orders(
    spark: SparkSession, data_dir: Folders, user_id: int | None = None
) -> DataFrame:
    """Return order lines at catalog and paid prices, optionally filtered to one customer."""
    return reports.customer_orders(
        *read_tables(spark, data_dir, *_PRODUCT_ORDER_TABLES), user_id
    )


def average_order_by_customer(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Return each customer's average order value, highest first."""
    return reports.average_order_by_customer(*_load_users_and_orders(spark, data_dir))


def above_average_customers(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Find the customers who have spent more than the average customer."""
    return reports.above_average_customers(*_load_users_and_orders(spark, data_dir))


def top_customers(
    spark: SparkSession, data_dir: Folders, top: int = TOP_CUSTOMERS
) -> DataFrame:
    """Find the highest-spending customers."""
    return reports.top_customers(*_load_users_and_orders(spark, data_dir), top)


def running_total(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Return daily revenue and its running total."""
    orders, items = read_tables(spark, data_dir, "shop_orders", "order_items")
    return reports.running_total(add_order_revenue(orders, items))


def period_report(
    spark: SparkSession,
    data_dir: Folders,
    start: date = PERIOD_START,
    end: date = PERIOD_END,
    today: date = BUSINESS_DATE,
) -> DataFrame:
    """Report sales, orders and average values for a date range, at catalog and paid prices."""
    return reports.period_report(
        *read_tables(spark, data_dir, *_PRODUCT_ORDER_TABLES), start, end, today
    )


def publish_reports(
    spark: SparkSession,
    data_dir: Folders,
    out_dir: str | None = None,
    below: int = LOW_STOCK_THRESHOLD,
    top: int = TOP_CUSTOMERS,
) -> DataFrame:
    """Write all standard reports in one restartable job and return their row counts."""
    with open_release(spark, data_dir, out_dir) as (_, release):
        return workflows.publish_reports(
            release, SHOP_TABLES, _standing_reports, below=below, top=top
        )


def _standing_reports(
    users: DataFrame,
    suppliers: DataFrame,
    products: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    *,
    below: int,
    top: int,
) -> dict[str, DataFrame]:
    product_totals = materialize(aggregate_product_totals(items))
    order_totals = materialize(add_order_revenue(orders, items))
    return {
        "sales_stock_listing": reports.stock_listing(products),
        "sales_order_history": reports.order_history(users, order_totals),
        "sales_product_frequency": reports.product_frequency(products, product_totals),
        "sales_low_stock": reports.low_stock(products, below),
        "sales_top_category": reports.top_category(products, product_totals),
        "sales_order_products": reports.order_products(users, products, orders, items),
        "sales_order_lines": reports.order_lines(users, products, orders, items),
        "sales_supplier_products": reports.supplier_products(suppliers, products),
        "sales_by_supplier": reports.sales_by_supplier(
            suppliers, products, product_totals
        ),
        "sales_never_ordered": reports.never_ordered(products, product_totals),
        "sales_average_order_by_customer": reports.average_order_by_customer(
            users, order_totals
        ),
        "sales_above_average_customers": reports.above_average_customers(
            users, order_totals
        ),
        "sales_rank_in_category": reports.rank_in_category(products, product_totals),
        "sales_running_total": reports.running_total(order_totals),
        "sales_top_customers": reports.top_customers(users, order_totals, top),
    }


def _load_product_sales(
    spark: SparkSession, data_dir: Folders
) -> tuple[DataFrame, DataFrame]:
    products, items = read_tables(spark, data_dir, "products", "order_items")
    return products, aggregate_product_totals(items)


def _load_users_and_orders(
    spark: SparkSession, data_dir: Folders
) -> tuple[DataFrame, DataFrame]:
    users, orders, items = read_tables(
        spark, data_dir, "shop_users", "shop_orders", "order_items"
    )
    return users, add_order_revenue(orders, items)
