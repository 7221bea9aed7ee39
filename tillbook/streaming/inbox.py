"""Read streaming input from an inbox folder, and replay stored tables into it."""

from collections.abc import Callable, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery

from tillbook.settings import MAX_BYTES_PER_TRIGGER_KEY
from tillbook.sources import Folders, Tables, files
from tillbook.sources.schemas import SCHEMAS
from tillbook.sources.workspace import new_scratch_path

REPLAY_BATCHES = 3

_POLL_SECONDS = 5

StreamStarter = Callable[[str, str], StreamingQuery | Sequence[StreamingQuery]]


def read_inbox(spark: SparkSession, inbox: str, table: str) -> DataFrame:
    """Stream the Parquet files that arrive under ``<inbox>/<table>``, with the declared schema.

    If the session sets ``spark.tillbook.maxBytesPerTrigger``, a backlog is processed in batches of
    about that size, oldest files first.
    """
    folder = f"{inbox}/{table}"
    files.make_folder(spark, folder)
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_bytes := spark.conf.get(MAX_BYTES_PER_TRIGGER_KEY, None):
        reader = reader.option("maxBytesPerTrigger", max_bytes)
    return reader.parquet(folder, recursiveFileLookup=True)


def read_requests(
    spark: SparkSession, inbox: str, feed: str, request_type: str
) -> DataFrame:
    """Stream a feed's requests, filtered to ``request_type``."""
    return read_inbox(spark, inbox, feed).filter(col("request_type") == request_type)


def replay(
    spark: SparkSession,
    data_dir: Folders,
    table_names: Sequence[str],
    start_stream: StreamStarter,
    out_dir: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> str:
    """Replay stored tables through a stream one batch at a time and return its output folder.

    Batches are ascending ranges of each table's key, mirroring the original arrival order. The
    queries returned by ``start_stream(inbox, out_dir)`` stop once caught up, so every batch resumes
    from the checkpoint. Rerunning with the same folders completes an interrupted replay.
    """
    tables = Tables.open(spark, data_dir)
    out_dir = out_dir or new_scratch_path(spark, "output")
    inbox = f"{out_dir}/_inbox"
    replay_root = f"{out_dir}/_replay"
    pending_dir = f"{replay_root}/{tables.fingerprint(*table_names)}"
    if not files.exists(spark, pending_dir):
        if any(
            not name.startswith(".") for name in files.list_folder(spark, replay_root)
        ):
            raise ValueError(f"{out_dir} holds the replay of other input")
        staging_dir = f"{replay_root}/.{uuid4().hex}"
        for name in table_names:
            _split_into_batches(tables[name], f"{staging_dir}/{name}", batches)
            files.make_folder(spark, f"{inbox}/{name}")
        files.move(spark, staging_dir, pending_dir)

    pending_ids = {
        name: _list_delivery_ids(spark, f"{pending_dir}/{name}") for name in table_names
    }
    for delivery_id in sorted(set().union(*pending_ids.values())) or [None]:
        for name in table_names:
            if delivery_id in pending_ids[name]:
                files.move(
                    spark,
                    f"{pending_dir}/{name}/delivery={delivery_id}",
                    f"{inbox}/{name}/{delivery_id}",
                )
        await_queries(start_stream(inbox, out_dir))
    return out_dir


def await_queries(query_or_queries: StreamingQuery | Sequence[StreamingQuery]) -> None:
    """Wait for queries to finish; if one fails, stop the others too."""
    queries = (
        [query_or_queries]
        if isinstance(query_or_queries, StreamingQuery)
        else query_or_queries
    )
    try:
        while not all([query.awaitTermination(_POLL_SECONDS) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()


def _split_into_batches(df: DataFrame, folder: str, batches: int) -> None:
    if batches < 1:
        raise ValueError(f"cannot replay in {batches} batches")
    key = df.columns[0]
    upper_bounds = df.approxQuantile(
        key, [(i + 1) / batches for i in range(batches)], 0.01
    )
    delivery_id = sum(
        (when(col(key) > bound, 1).otherwise(0) for bound in upper_bounds[:-1]), lit(0)
    )
    df.withColumn("delivery", delivery_id).write.partitionBy("delivery").parquet(folder)
    if not _list_delivery_ids(df.sparkSession, folder):
        # Write one batch even for an empty table so the stream still creates its output tables.
        df.write.parquet(f"{folder}/delivery=0")


def _list_delivery_ids(spark: SparkSession, folder: str) -> set[int]:
    partition_specs = (name.partition("=") for name in files.list_folder(spark, folder))
    return {int(value) for column, _, value in partition_specs if column == "delivery"}
