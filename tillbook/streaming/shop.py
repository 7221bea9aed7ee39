"""Streaming jobs for the shop: stock levels, customer registration and daily sales."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from tillbook.functions.money import line_value, coalesce_zero
from tillbook.operators.joins import prune_tables_by_keys, skew_join
from tillbook.shop import inventory, registration
from tillbook.sources import Folders, Release, Tables, read_tables
from tillbook.sources.workspace import materialize
from tillbook.streaming.batches import (
    get_current_rows,
    get_max_id,
    publish_batches,
    publish_outcomes,
)
from tillbook.streaming.inbox import REPLAY_BATCHES, read_inbox, read_requests, replay


def start_stock_levels(
    spark: SparkSession,
    data_dir: Folders,
    inbox: str,
    out_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Deduct stock for incoming orders, rejecting a whole order if any product has too little stock.

    Maintains ``stock_levels`` (one row per product) and ``stock_outcomes``.
    """

    def deduct_stock(release: Release, batch: DataFrame) -> None:
        products_df, items_df = read_tables(spark, data_dir, "products", "order_items")
        opening_df = products_df.select(
            "product_id",
            col("stock_quantity").alias("opening_stock"),
            "stock_quantity",
            lit(0).cast("long").alias("accepted_requests"),
        )
        lines_df = materialize(*prune_tables_by_keys(batch, "order_id", items_df))
        previous_levels_df = release.source.get("stock_levels")
        levels_df = materialize(
            get_current_rows(opening_df, previous_levels_df, lines_df, "product_id")
        )
        deductions = inventory.decide_deductions(
            inventory.select_deduction_requests(batch), levels_df, lines_df
        )
        updates_df = levels_df.join(deductions.taken, "product_id").select(
            "product_id",
            "opening_stock",
            (col("stock_quantity") - col("units")).cast("int").alias("stock_quantity"),
            (col("accepted_requests") + col("requests")).alias("accepted_requests"),
        )
        release.upsert("stock_levels", updates_df, ["product_id"], initial=opening_df)
        release.append("stock_outcomes", deductions.outcomes)

    stream_df = read_requests(
        spark, inbox, "shop_requests", inventory.DEDUCTION_REQUEST
    )
    return publish_outcomes(stream_df, out_dir, "stock_outcomes", deduct_stock, every)


def start_registration(
    spark: SparkSession,
    data_dir: Folders,
    inbox: str,
    out_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Register incoming customers, assigning the next user id to each available username.

    Maintains ``shop_users``, initialized from the stored table, and ``customer_outcomes``.
    Each batch checks for existing names in the ``usernames`` lookup table, clustered by name hash.
    """

    def hash_usernames(df: DataFrame) -> DataFrame:
        return df.select(xxhash64("username").alias("name_hash"), "username").dropna()

    def register_customers(release: Release, batch: DataFrame) -> dict[str, int]:
        state = release.source
        users_df = (state if "shop_users" in state else Tables.open(spark, data_dir))[
            "shop_users"
        ]
        usernames_df = (
            state["usernames"] if "usernames" in state else hash_usernames(users_df)
        )
        (existing_usernames_df,) = prune_tables_by_keys(
            hash_usernames(batch), "name_hash", usernames_df
        )
        max_user_id = get_max_id(release, users_df, "user_id")
        validated_df = registration.validate_customer_requests(
            registration.select_customer_requests(batch),
            existing_usernames_df,
            max_user_id,
        )
        new_users_df = registration.get_added_rows(validated_df, "shop_users")
        all_users_df = users_df.unionByName(new_users_df)
        release.append(
            "shop_users", new_users_df if "shop_users" in state else all_users_df
        )
        new_usernames_df = hash_usernames(
            new_users_df if "usernames" in state else all_users_df
        )
        release.append("usernames", new_usernames_df, cluster_by=["name_hash"])
        release.append("customer_outcomes", validated_df)
        return {"user_id": max_user_id + new_users_df.count()}

    stream_df = read_requests(
        spark, inbox, "shop_requests", registration.CUSTOMER_REQUEST
    )
    return publish_outcomes(
        stream_df, out_dir, "customer_outcomes", register_customers, every
    )


def start_daily_sales(
    spark: SparkSession, inbox: str, out_dir: str, every: str | None = None
) -> StreamingQuery:
    """Maintain ``daily_sales`` from orders and order lines that may be out of order or duplicated.

    A row may wait indefinitely for its join match, so received rows are stored in the
    ``deliveries`` table rather than in executor memory. Each batch reads the stored rows for its
    order ids and adds the newly matched pairs to the totals.
    """
    orders_df = read_inbox(spark, inbox, "shop_orders").filter(isnotnull("order_date"))
    lines_df = read_inbox(spark, inbox, "order_items")
    stream_df = orders_df.unionByName(lines_df, allowMissingColumns=True).filter(
        isnotnull("order_id")
    )
    return publish_batches(stream_df, out_dir, _update_daily_sales, every)


def stock_levels(
    spark: SparkSession,
    data_dir: Folders,
    out_dir: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay the shop's feed through the stock stream and return each product's final stock."""
    start_stream = partial(start_stock_levels, spark, data_dir)
    folder = replay(spark, data_dir, ["shop_requests"], start_stream, out_dir, batches)
    return Tables.open(spark, folder)["stock_levels"]


def add_customers(
    spark: SparkSession,
    data_dir: Folders,
    out_dir: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay the shop's feed through the registration stream and return the full user table."""
    start_stream = partial(start_registration, spark, data_dir)
    folder = replay(spark, data_dir, ["shop_requests"], start_stream, out_dir, batches)
    return Tables.open(spark, folder)["shop_users"]


def daily_sales(
    spark: SparkSession,
    data_dir: Folders,
    out_dir: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay orders and lines through the sales stream and return daily and cumulative revenue."""
    start_stream = partial(start_daily_sales, spark)
    folder = replay(
        spark, data_dir, ["shop_orders", "order_items"], start_stream, out_dir, batches
    )
    return Tables.open(spark, folder)["daily_sales"]


def _update_daily_sales(release: Release, batch: DataFrame) -> None:
    state = release.source
    flagged_df = batch.withColumn("is_new", lit(True))
    if "deliveries" in state:
        (existing_df,) = prune_tables_by_keys(batch, "order_id", state["deliveries"])
        flagged_df = flagged_df.unionByName(
            existing_df.withColumn("is_new", lit(False))
        )
    flagged_df = materialize(
        flagged_df.groupBy(*batch.columns).agg(bool_and("is_new").alias("is_new"))
    )
    new_df = flagged_df.filter("is_new").drop("is_new")
    release.append("deliveries", new_df, cluster_by=["order_id"])

    sales_df = _aggregate_new_order_lines(flagged_df)
    if "daily_sales" in state:
        sales_df = sales_df.unionByName(state["daily_sales"].drop("running_total"))
    # Recompute the table (one row per day), since a late row changes all later running totals.
    daily_df = (
        sales_df.groupBy("order_date")
        .agg(
            F.sum("line_count").alias("line_count"),
            coalesce_zero(F.sum("daily_sales")).alias("daily_sales"),
        )
        .withColumn(
            "running_total", F.sum("daily_sales").over(Window.orderBy("order_date"))
        )
    )
    release.replace("daily_sales", daily_df)


def _aggregate_new_order_lines(flagged_df: DataFrame) -> DataFrame:
    """Return line counts and sales per order, counting pairs where the order or the line is new."""
    line_amount = line_value()
    line_totals_df = (
        flagged_df.filter(isnotnull("order_item_id"))
        .groupBy("order_id")
        .agg(
            count("*").alias("all_lines"),
            F.sum(line_amount).alias("all_sales"),
            count_if("is_new").alias("new_lines"),
            F.sum(when(col("is_new"), line_amount)).alias("new_sales"),
        )
    )
    return (
        skew_join(
            flagged_df.filter(isnotnull("order_date")), line_totals_df, "order_id"
        )
        .selectExpr(
            "order_date",
            "IF(is_new, all_lines, new_lines) AS line_count",
            "IF(is_new, all_sales, new_sales) AS daily_sales",
        )
        .filter("line_count > 0")
    )
