"""Exactly-once publishing of each micro-batch as a new version of a folder.

Streams that process requests keep their state in the published tables rather than in Spark's state
store. A stateful operator sends all rows for a key to one task, cannot work across keys (an order
spans several products), and cannot assign row numbers across keys. The batch operators have none of
these limitations, so each stream reuses the batch job's logic and produces the same results.
"""

from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tillbook.operators.changes import update_matched
from tillbook.operators.feeds import filter_unprocessed
from tillbook.operators.joins import prune_tables_by_keys
from tillbook.operators.ordered import highest_id
from tillbook.sources import Release, Tables, open_release
from tillbook.sources.workspace import scratch_space, materialize

LATE_CALLS = "late_calls"

BatchStep = Callable[[Release, DataFrame], Mapping[str, Any] | None]


def for_each_batch(
    stream_df: DataFrame,
    checkpoint_dir: str,
    handler: Callable[[DataFrame, int], None],
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a ``foreachBatch`` query with trigger interval ``every``, or ``availableNow`` if unset.

    Each batch is materialized first. This reads the source and updates any state store exactly
    once, and lets the handler use adaptive query execution, which the stream's session may disable.
    """
    spark = stream_df.sparkSession

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_space(spark):
            handler(materialize(batch, reader=spark), batch_id)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream_df.writeStream.foreachBatch(on_batch)
        .outputMode(output_mode)
        .trigger(**trigger)
    )
    return writer.option("checkpointLocation", checkpoint_dir).start()


def publish_batches(
    stream_df: DataFrame,
    out_dir: str,
    process_batch: BatchStep,
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Write each batch to a release with ``process_batch`` and commit it with any returned metadata.

    Each version records its batch id, so a committed batch retried after a restart is skipped.
    """

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        with open_release(batch.sparkSession, out_dir, out_dir) as (_, release):
            last_batch_id = (
                release.previous.notes.get("batch_id")
                if release.previous.number
                else -1
            )
            if last_batch_id == batch_id - 1:
                release.commit(
                    batch_id=batch_id, **(process_batch(release, batch) or {})
                )
            elif last_batch_id != batch_id:
                raise RuntimeError(
                    f"the versions in {out_dir} do not match its checkpoint"
                )

    return for_each_batch(
        stream_df, f"{out_dir}/_checkpoint", publish_batch, every, output_mode
    )


def publish_outcomes(
    stream_df: DataFrame,
    out_dir: str,
    outcomes_table: str,
    process_batch: BatchStep,
    every: str | None = None,
    flag_late: Callable[[Tables, DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    """Run ``process_batch`` on the new requests of a feed expected to arrive in ``seq`` order.

    ``process_batch`` must append every request it processes to ``outcomes_table``. That history is
    read for deduplication only when a batch has ``seq`` values at or below the high-water mark, and
    only for those values. New requests that arrive too late to process in order go to
    ``late_calls``: by default those below the high-water mark, or, if ``flag_late`` is given, those
    for which it sets ``late`` to true.
    """

    def process_new_requests(release: Release, batch: DataFrame) -> Mapping[str, Any]:
        state = release.source
        high_water_mark = release.previous.notes.get("last_seq")
        min_seq, max_seq = batch.agg(F.min("seq"), F.max("seq")).first()
        if None not in (min_seq, high_water_mark) and min_seq <= high_water_mark:
            history_dfs = (
                state[name] for name in (outcomes_table, LATE_CALLS) if name in state
            )
            for processed_df in prune_tables_by_keys(
                batch.filter(col("seq") <= high_water_mark), "seq", *history_dfs
            ):
                batch = filter_unprocessed(batch, processed_df)
            default_flagged_df = batch.withColumn("late", col("seq") < high_water_mark)
            flagged_df = materialize(
                flag_late(state, batch) if flag_late else default_flagged_df
            )
            release.append(
                LATE_CALLS, flagged_df.filter("late").drop("late").distinct()
            )
            batch = flagged_df.filter("NOT late").drop("late")
        metadata = process_batch(release, batch) or {}
        return {
            **metadata,
            "last_seq": max({high_water_mark, max_seq} - {None}, default=None),
        }

    return publish_batches(stream_df, out_dir, process_new_requests, every)


def get_max_id(release: Release, df: DataFrame | None, id_col: str) -> int:
    """Return the maximum ``id_col`` from the last commit's metadata, falling back to a table scan."""
    metadata = release.previous.notes
    return metadata[id_col] if id_col in metadata else highest_id(df, id_col)


def get_current_rows(
    initial_df: DataFrame, updates_df: DataFrame | None, batch: DataFrame, key: str
) -> DataFrame:
    """Return the ``initial_df`` rows for the batch's keys, with earlier batches' updates applied."""
    if updates_df is None:
        return prune_tables_by_keys(batch, key, initial_df)[0]
    return update_matched(
        *prune_tables_by_keys(batch, key, initial_df, updates_df), key
    )
