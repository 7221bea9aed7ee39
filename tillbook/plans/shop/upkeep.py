"""Jobs that load the shop's tables and apply its request feed to them.

Jobs that apply requests are idempotent: they commit each outcome in the same version as the table
they modify, and skip requests that already have an outcome in their input. With ``strict``, a
single rejected request fails the job and nothing is published.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillbook.operators.feeds import filter_unprocessed
from tillbook.operators.ordered import highest_id
from tillbook.plans import workflows
from tillbook.shop import catalog, inventory, loading, registration
from tillbook.shop.rules import SHOP_RULES
from tillbook.sources import Folders, Release, Tables, open_release, read_tables
from tillbook.sources.schemas import SHOP_TABLES
from tillbook.sources.views import open_view, save_view
from tillbook.sources.workspace import materialize

ACTIVE_PRODUCTS_SQL = "SELECT * FROM {products} WHERE stock_quantity > 0"


def load_tables(
    spark: SparkSession, data_dir: Folders, out_dir: str | None = None
) -> DataFrame:
    """Load the five raw extracts, publishing valid rows and quarantining the rest."""
    with open_release(spark, data_dir, out_dir) as (_, release):
        return workflows.load_extracts(release, SHOP_RULES, loading.classify_rows)


def purge_orders(
    spark: SparkSession, data_dir: Folders, out_dir: str | None = None
) -> DataFrame:
    """Delete cancelled orders, identified by a null id, and return the remaining orders."""
    with open_release(spark, data_dir, out_dir) as (tables, release):
        release.replace("shop_orders", loading.purge_cancelled(tables["shop_orders"]))
        return release.commit()["shop_orders"]


def deduct_stock(
    spark: SparkSession,
    data_dir: Folders,
    out_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Deduct stock in request order, rejecting an order if any product has insufficient stock."""
    with open_release(spark, data_dir, out_dir) as (tables, release):
        deductions = _process_stock_deductions(
            release, inventory.decide_deductions, tables["products"], strict
        )
        release.replace(
            "products",
            inventory.compute_remaining_stock(tables["products"], deductions),
        )
        return release.commit()["stock_outcomes"]


def add_customers(
    spark: SparkSession, data_dir: Folders, out_dir: str | None = None
) -> DataFrame:
    """Insert the requested customers with new ids, skipping duplicate usernames."""
    with open_release(spark, data_dir, out_dir) as (_, release):
        _register_customers(release)
        return release.commit()["customer_outcomes"]


def add_products(
    spark: SparkSession,
    data_dir: Folders,
    out_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Insert the requested products whose id is unused and whose supplier exists."""
    with open_release(spark, data_dir, out_dir) as (_, release):
        release.append("products", _process_product_requests(release, strict))
        return release.commit()["product_outcomes"]


def period_close(
    spark: SparkSession, data_dir: Folders, out_dir: str | None = None
) -> DataFrame:
    """Close the period: register customers, add products, deduct stock and purge cancelled orders.

    Requests are applied in ``seq`` order, so a deduction only sees products added before it. The
    job also saves the persistent view ``active_products`` in the output directory. A restart reuses
    the interrupted run's completed work, and rerunning after success is a no-op. Returns each
    product's opening and closing stock, and whether it appears in the view.
    """
    inputs = (*SHOP_TABLES, "shop_requests")
    with open_release(spark, data_dir, out_dir) as (tables, release):
        tables.verify_schemas(inputs)
        committed_tables = release.resume(
            inputs, "period close"
        ) or _commit_period_close(release)
    save_view(spark, release.folder, "active_products", ACTIVE_PRODUCTS_SQL)
    active_products = open_view(spark, release.folder, "active_products")
    active_flags = active_products.select("product_id", lit(True).alias("active"))
    return (
        committed_tables["stock_summary"]
        .join(active_flags, "product_id", "left")
        .fillna(False, ["active"])
    )


def product_name_lookup(
    spark: SparkSession, data_dir: Folders, out_dir: str | None = None
) -> DataFrame:
    """Write the catalog clustered by name, then look up the requested product names in it."""
    with open_release(spark, data_dir, out_dir) as (tables, release):
        clustered_products = catalog.cluster_by_name(tables["products"])
        release.replace(
            "products_by_name",
            clustered_products,
            [catalog.BUCKET_COLUMN],
            catalog.WRITE_OPTIONS,
        )
        requests = registration.select_product_requests(tables["shop_requests"])
        return catalog.join_by_names(release.commit()["products_by_name"], requests)


def find_products(
    spark: SparkSession, data_dir: Folders, names: list[str]
) -> DataFrame:
    """Find products by exact name in the table written by ``product_name_lookup``."""
    return catalog.filter_by_names(
        *read_tables(spark, data_dir, "products_by_name"), names
    )


def _commit_period_close(release: Release) -> Tables:
    tables = release.source
    release.replace("shop_orders", loading.purge_cancelled(tables["shop_orders"]))
    _register_customers(release)
    products = tables["products"].unionByName(_process_product_requests(release))
    added_products = release.read_back("product_outcomes").filter(
        col("status") == registration.ADDED
    )
    products_with_seq = products.join(
        added_products.selectExpr("product_id", "seq AS added_seq"),
        "product_id",
        "left",
    )
    opening_stock = materialize(
        products_with_seq.withColumn("opening_stock", col("stock_quantity"))
    )
    deductions = _process_stock_deductions(
        release, inventory.decide_amid_additions, opening_stock
    )
    closing_stock = materialize(
        inventory.compute_remaining_stock(opening_stock, deductions)
    )
    summary = closing_stock.select(
        "product_id",
        "product_name",
        "supplier_id",
        "added_seq",
        "opening_stock",
        col("stock_quantity").alias("closing_stock"),
    )
    release.replace("products", closing_stock.select(products.columns))
    release.replace("stock_summary", summary)
    return release.commit()


def _register_customers(release: Release) -> None:
    tables = release.source
    requests = registration.select_customer_requests(tables["shop_requests"])
    requests = filter_unprocessed(requests, tables.get("customer_outcomes"))
    users = tables["shop_users"]
    outcomes = registration.validate_customer_requests(
        requests, users, highest_id(users, "user_id")
    )
    release.append("shop_users", registration.get_added_rows(outcomes, "shop_users"))
    release.append("customer_outcomes", outcomes)


def _process_product_requests(release: Release, strict: bool = False) -> DataFrame:
    """Validate unprocessed product requests, record their outcomes and return the new products."""
    tables = release.source
    requests = registration.select_product_requests(tables["shop_requests"])
    requests = filter_unprocessed(requests, tables.get("product_outcomes"))
    outcomes = registration.validate_product_requests(
        requests, tables["suppliers"], tables["products"]
    )
    rejected = outcomes.filter(col("status") != registration.ADDED)
    workflows.record_rejections(release, "refused_products", rejected, strict)
    release.append("product_outcomes", outcomes)
    return registration.get_added_rows(outcomes, "products")


def _process_stock_deductions(
    release: Release,
    evaluate_requests: Callable[..., inventory.DeductionResult],
    products: DataFrame,
    strict: bool = False,
) -> DataFrame:
    """Evaluate unprocessed deductions, record outcomes and return units deducted per product."""
    tables = release.source
    requests = inventory.select_deduction_requests(tables["shop_requests"])
    requests = filter_unprocessed(requests, tables.get("stock_outcomes"))
    result = evaluate_requests(requests, products, tables["order_items"])
    rejected = result.outcomes.filter(col("status") != inventory.ACCEPTED)
    workflows.record_rejections(release, "refused_deductions", rejected, strict)
    release.append("stock_outcomes", result.outcomes)
    return result.taken
