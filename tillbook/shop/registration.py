"""Customer and product registration. The first valid request per username or id is accepted."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, when

from tillbook.operators.feeds import select_requests
from tillbook.operators.joins import flag_orphans, skew_join
from tillbook.operators.ordered import assign_ids
from tillbook.sources.schemas import get_column_names
from tillbook.sources.workspace import materialize

CUSTOMER_REQUEST = "add_customer"
PRODUCT_REQUEST = "add_product"
ADDED = "added"


def select_customer_requests(shop_requests: DataFrame) -> DataFrame:
    """Select the requests to add a customer from the shop's request feed."""
    return select_requests(shop_requests, CUSTOMER_REQUEST, "username", "email")


def select_product_requests(shop_requests: DataFrame) -> DataFrame:
    """Select the requests to add a product from the shop's request feed."""
    return select_requests(
        shop_requests, PRODUCT_REQUEST, *get_column_names("products")
    )


def validate_customer_requests(
    requests: DataFrame, users: DataFrame, last_id: int
) -> DataFrame:
    """Add each request's ``status``, and assign a ``user_id`` in ``seq`` order to new usernames.

    Usernames are matched exactly. A null username never matches, so it is always added. ``users``
    only needs the existing usernames that are requested, and ``last_id`` is the highest id in use.
    """
    flagged = _flag_first_valid_request(requests, requests, users, "username")
    status = when(isnull("username") | col("won"), ADDED).otherwise("exists")
    outcomes = flagged.select(*requests.columns, status.alias("status"))
    return assign_ids(outcomes, "user_id", "seq", last_id, col("status") == ADDED)


def validate_product_requests(
    requests: DataFrame, suppliers: DataFrame, products: DataFrame
) -> DataFrame:
    """Add each request's ``status``; it needs a new, non-null id and a null or known supplier."""
    with_orphan_flag = flag_orphans(requests, suppliers, "supplier_id", "orphan")
    flagged = _flag_first_valid_request(
        with_orphan_flag, with_orphan_flag.filter("NOT orphan"), products, "product_id"
    )
    status = (
        when(isnull("product_id"), "missing_id")
        .when(col("orphan"), "unknown_supplier")
        .when(col("won"), ADDED)
        .otherwise("id_taken")
    )
    return materialize(
        flagged.select("seq", status.alias("status"), *get_column_names("products"))
    )


def get_added_rows(outcomes: DataFrame, table: str) -> DataFrame:
    """Return the rows that accepted requests insert into ``shop_users`` or ``products``."""
    return outcomes.filter(col("status") == ADDED).select(get_column_names(table))


def _flag_first_valid_request(
    requests: DataFrame, valid_requests: DataFrame, existing: DataFrame, key: str
) -> DataFrame:
    """Set ``won`` on the first valid request for each key that is not already in ``existing``."""
    first_requests = valid_requests.groupBy(key).agg(F.min("seq").alias("first_seq"))
    existing_keys = skew_join(
        existing.select(key), first_requests, key, "left_semi"
    ).distinct()
    new_keys = first_requests.join(existing_keys, key, "left_anti")
    joined = skew_join(requests, new_keys, key, "left")
    return joined.withColumn("won", col("seq").eqNullSafe(col("first_seq"))).drop(
        "first_seq"
    )
