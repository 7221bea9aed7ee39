"""Streaming, exactly-once backup of the bank's request feeds, partitioned by feed and date.

Duplicates of a request share its timestamp, so each batch is deduplicated only against the dates
and ``seq`` range it covers. Deduplicating against the archive itself means no streaming state grows
with the feed, and a batch retried after a restart is idempotent. The output folder has the same
layout as the raw extracts, so it can serve as the log for a restore.
"""

from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, StructType

from tillbook.functions.money import coalesce_zero
from tillbook.operators.feeds import filter_unprocessed
from tillbook.operators.stacking import union_with_label
from tillbook.sources import Folders, files
from tillbook.sources.schemas import BANK_FEEDS, SCHEMAS
from tillbook.streaming.batches import for_each_batch
from tillbook.streaming.inbox import REPLAY_BATCHES, read_inbox, replay

_AMOUNT_COLUMNS = {"posting_requests": "amount", "bank_changes": "new_amount"}


def start_log_backup(
    spark: SparkSession, inbox: str, out_dir: str, every: str | None = None
) -> list[StreamingQuery]:
    """Start one query per feed that archives every request, valid or not, by request date."""
    request_date = col("requested_at").cast("date")
    return [
        for_each_batch(
            read_inbox(spark, inbox, feed).withColumn("log_date", request_date),
            f"{out_dir}/_checkpoint/{feed}",
            partial(_archive_batch, out_dir, feed),
            every,
        )
        for feed in BANK_FEEDS
    ]


def read_archive(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Read a feed's archived requests, including the ``log_date`` partition column."""
    schema = StructType([*SCHEMAS[feed]]).add("log_date", DateType())
    requests_df = spark.read.schema(schema).parquet(f"{data_dir}/{feed}.parquet")
    return requests_df.select(schema.fieldNames())


def log_backup(
    spark: SparkSession,
    data_dir: Folders,
    out_dir: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay both feeds into the archive and return a summary by feed and date."""
    folder = replay(
        spark, data_dir, BANK_FEEDS, partial(start_log_backup, spark), out_dir, batches
    )
    requests_by_feed = (
        (
            feed,
            read_archive(spark, folder, feed).selectExpr(
                "log_date", "seq", f"{amount_col} AS amount"
            ),
        )
        for feed, amount_col in _AMOUNT_COLUMNS.items()
    )
    return (
        union_with_label("feed", requests_by_feed)
        .groupBy("feed", "log_date")
        .agg(
            count("*").alias("call_count"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
            coalesce_zero(F.sum("amount")).alias("amount_total"),
        )
    )


def _archive_batch(out_dir: str, feed: str, batch: DataFrame, batch_id: int) -> None:
    spark = batch.sparkSession
    archive_dir = f"{out_dir}/{feed}.parquet"
    files.make_folder(spark, archive_dir)
    bounds = batch.agg(
        F.min("log_date"), F.max("log_date"), F.min("seq"), F.max("seq")
    ).first()
    in_batch_range = col("log_date").between(*bounds[:2]) & col("seq").between(
        *bounds[2:]
    )
    new_df = filter_unprocessed(
        batch.distinct(), read_archive(spark, out_dir, feed).filter(in_batch_range)
    )

    # Move each date partition's new files with a single rename so readers never see a partial write.
    with files.temporary_folder(spark, f"{out_dir}/_incoming") as staging_dir:
        new_df.hint("rebalance", "log_date").write.partitionBy("log_date").parquet(
            staging_dir
        )
        for partition in files.list_folder(spark, staging_dir):
            if partition.startswith("log_date="):
                files.make_folder(spark, f"{archive_dir}/{partition}")
                batch_dir = f"batch={batch_id}-{uuid4().hex[:12]}"
                files.move(
                    spark,
                    f"{staging_dir}/{partition}",
                    f"{archive_dir}/{partition}/{batch_dir}",
                )
