"""First-come, first-served stock allocation for all-or-nothing, multi-product requests.

Requests share products, so the problem cannot be partitioned by any key. However, most requests can
be resolved without knowing the exact outcome of earlier ones. A request must succeed if stock
covers it even when all earlier pending requests succeed, and must fail if stock is insufficient
even when they all fail. Each iteration resolves these cases in parallel, which tightens both bounds
for the next. The earliest pending request is always resolved, so the loop converges to the result
of sequential processing. The number of iterations equals the length of the longest dependency chain
between requests, and each iteration reads only the pending claims.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from tillbook.operators.joins import skew_join
from tillbook.operators.ordered import add_running_sums
from tillbook.settings import get_slice_rows
from tillbook.sources.workspace import materialize

log = logging.getLogger(__name__)

_CLAIM_COLUMNS = ["seq", "product_id", "quantity", "stock"]


def find_rejected_requests(claims_df: DataFrame) -> DataFrame:
    """Return ``seq`` and one ``short_product_id`` for each request rejected in ``seq`` order.

    ``claims_df`` has one row per request (``seq``) and ``product_id``, with the non-negative
    requested ``quantity`` and the product's non-null opening ``stock``.
    """
    claims_df = materialize(
        claims_df.select(*_CLAIM_COLUMNS, lit(False).alias("accepted"))
    )
    pending_df = claims_df
    shortages_df = claims_df.select(_CLAIM_COLUMNS).limit(0)
    while num_remaining := claims_df.count():
        log.info("%d claims on scarce stock are still open", num_remaining)
        # Skip hot key detection when all claims fit in one slice, since no product can be hot.
        skew_stats_df = (
            claims_df
            if num_remaining > get_slice_rows(claims_df.sparkSession)
            else claims_df.limit(0)
        )
        claims_df = materialize(_compute_queued_demand(pending_df, skew_stats_df))
        shortages_df = shortages_df.union(
            claims_df.filter("quantity > stock").select(_CLAIM_COLUMNS)
        )
        pending_df = _resolve_certain_requests(claims_df)
    return shortages_df.groupBy("seq").agg(
        F.min("product_id").alias("short_product_id")
    )


def _compute_queued_demand(claims_df: DataFrame, skew_stats_df: DataFrame) -> DataFrame:
    """Drop accepted claims and deduct their quantities from the ``stock`` of later claims.

    ``queued`` is the running total of pending demand for the product, including the current claim.
    """
    sum_exprs = {
        "taken": expr("IF(accepted, quantity, 0)"),
        "queued": expr("IF(accepted, 0, quantity)"),
    }
    return (
        add_running_sums(claims_df, ["product_id"], ["seq"], sum_exprs, skew_stats_df)
        .filter("NOT accepted")
        .selectExpr("seq", "product_id", "quantity", "stock - taken AS stock", "queued")
    )


def _resolve_certain_requests(claims_df: DataFrame) -> DataFrame:
    """Drop requests that are certain to fail, and flag those certain to succeed as ``accepted``."""
    feasible_requests_df = (
        claims_df.groupBy("seq")
        .agg(
            expr("bool_and(quantity <= stock)").alias("possible"),
            expr("bool_and(queued <= stock)").alias("accepted"),
        )
        .filter("possible")
    )
    return skew_join(claims_df, feasible_requests_df, "seq").select(
        *_CLAIM_COLUMNS, "accepted"
    )
