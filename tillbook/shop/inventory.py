"""Stock deduction for placed orders, applied in request order and all-or-nothing per order."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    struct,
    when,
    zeroifnull,
)

from tillbook.operators.allocation import find_rejected_requests
from tillbook.operators.feeds import select_requests
from tillbook.operators.joins import skew_join
from tillbook.sources.workspace import materialize

DEDUCTION_REQUEST = "deduct_stock"
ACCEPTED = "accepted"


@dataclass(frozen=True)
class DeductionResult:
    """Each request's outcome, and the deducted ``units`` and accepted ``requests`` per product."""

    outcomes: DataFrame
    taken: DataFrame


def select_deduction_requests(shop_requests: DataFrame) -> DataFrame:
    """Select the stock deduction requests from the shop's request feed."""
    return select_requests(shop_requests, DEDUCTION_REQUEST, "order_id")


def decide_deductions(
    calls: DataFrame, products: DataFrame, items: DataFrame
) -> DeductionResult:
    """Accept or reject the requests exactly as if they were processed sequentially by ``seq``.

    An order is rejected if it has a null or negative quantity, or exceeds a product's remaining
    stock. Null stock and unknown products are treated as unlimited. Request order matters only for
    products whose total demand exceeds their stock, so only the requests for those products go
    through the first-come, first-served allocation.
    """
    demand = materialize(_aggregate_order_demand(calls, products, items))
    orders = materialize(
        demand.groupBy("order_id").agg(
            bool_or("bad_quantity").alias("bad_quantity"),
            expr("sum(quantity) FILTER (WHERE stock IS NOT NULL)").alias("units"),
            expr("min(product_id) FILTER (WHERE quantity > stock)").alias(
                "never_enough"
            ),
        )
    )
    eligible_orders = orders.filter("NOT bad_quantity AND never_enough IS NULL")
    eligible_demand = skew_join(
        demand.filter(isnotnull("stock")), eligible_orders, "order_id", "left_semi"
    )
    scarce_products = (
        eligible_demand.groupBy("product_id")
        .agg(expr("sum(quantity * calls) > min(stock)").alias("runs_out"))
        .filter("runs_out")
    )
    claims = skew_join(
        calls,
        skew_join(eligible_demand, scarce_products, "product_id", "left_semi"),
        "order_id",
    )

    short_product_id = when(
        ~col("bad_quantity"), coalesce("never_enough", "short_product_id")
    )
    status = (
        when(col("bad_quantity"), "bad_quantity")
        .when(short_product_id.isNotNull(), "insufficient_stock")
        .otherwise(ACCEPTED)
    )
    outcomes = materialize(
        skew_join(calls, orders, "order_id", "left")
        .join(find_rejected_requests(claims), "seq", "left")
        .select(
            "seq",
            "order_id",
            status.alias("status"),
            zeroifnull(when(status == ACCEPTED, col("units"))).alias("units_taken"),
            short_product_id.alias("short_product_id"),
        )
    )
    accepted_counts = (
        outcomes.filter(col("status") == ACCEPTED).groupBy("order_id").count()
    )
    deductions = (
        skew_join(demand, accepted_counts, "order_id")
        .groupBy("product_id")
        .agg(
            expr("sum(quantity * count)").alias("units"),
            F.sum("count").alias("requests"),
        )
    )
    return DeductionResult(outcomes, deductions)


def decide_amid_additions(
    calls: DataFrame, products: DataFrame, items: DataFrame
) -> DeductionResult:
    """Process deductions interleaved with product inserts; a product exists after ``added_seq``.

    Requests for one order that see the same subset of its products have identical demand, so each
    such version of an order is passed to ``decide_deductions`` as a separate order.
    """
    added_products = products.select("product_id", "added_seq").dropna()
    lines = skew_join(items, added_products, "product_id", "left")
    additions = lines.select("order_id", "added_seq").dropna().distinct()
    last_added_seq = F.max(when(col("added_seq") < col("seq"), col("added_seq")))
    versioned_calls = materialize(
        skew_join(calls, additions, "order_id", "left")
        .groupBy("seq", "order_id")
        .agg(last_added_seq.alias("known_through"))
    )
    version_key = struct("order_id", "known_through")
    visible_product_id = when(
        expr("added_seq IS NULL OR added_seq <= known_through"), col("product_id")
    )
    versioned_lines = skew_join(
        lines, versioned_calls.drop("seq").distinct(), "order_id"
    )
    result = decide_deductions(
        versioned_calls.select("seq", version_key.alias("order_id")),
        products,
        versioned_lines.withColumns(
            {"order_id": version_key, "product_id": visible_product_id}
        ),
    )
    outcomes = result.outcomes.withColumn("order_id", col("order_id.order_id"))
    return DeductionResult(outcomes, result.taken)


def compute_remaining_stock(products: DataFrame, deductions: DataFrame) -> DataFrame:
    """Return all products with the deducted units subtracted from stock; null stock stays null."""
    remaining_stock = (col("stock_quantity") - zeroifnull("units")).cast("int")
    with_deductions = products.join(deductions, "product_id", "left")
    return with_deductions.withColumn("stock_quantity", remaining_stock).select(
        products.columns
    )


def _aggregate_order_demand(
    calls: DataFrame, products: DataFrame, items: DataFrame
) -> DataFrame:
    """Sum quantities by requested order and product, adding the ``calls`` count and ``stock``."""
    call_counts = calls.groupBy("order_id").agg(count("*").alias("calls"))
    demand = (
        skew_join(items, call_counts, "order_id")
        .groupBy("order_id", "calls", "product_id")
        .agg(
            F.sum("quantity").alias("quantity"),
            expr("bool_or(quantity IS NULL OR quantity < 0)").alias("bad_quantity"),
        )
    )
    stock = products.select(
        "product_id", col("stock_quantity").cast("long").alias("stock")
    )
    return skew_join(demand, stock, "product_id", "left")
