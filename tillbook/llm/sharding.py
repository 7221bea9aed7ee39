"""Assign rows to shards with Maglev consistent hashing.

Each shard has its own preference order over the slots of a prime-sized lookup table, and shards
claim their most preferred free slot in round-robin order (Eisenbud et al., "Maglev", NSDI 2016).
Slot counts differ by at most one between shards, and adding or removing a shard remaps few other
slots. Finding a row's shard takes a single lookup in the broadcast table.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import cycle, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, pmod, struct, xxhash64

from tillbook.llm.frames import get_temp_column_name, with_fields

TABLE_SIZE = 65_537
# Limits the size of the lookup table, which is broadcast.
MAX_TABLE_SIZE = 5_000_000


def build_lookup_table(
    shards: int | Iterable[int], size: int = TABLE_SIZE
) -> list[int]:
    """Return the shard for each slot. ``shards`` is a shard count or the ids of the active shards.

    Keep ``size`` fixed when adding or removing shards, and at least 100 times the shard count.
    """
    shard_ids = sorted(set(range(shards) if isinstance(shards, int) else shards))
    if not (
        2 <= size <= MAX_TABLE_SIZE
        and all(size % n for n in range(2, math.isqrt(size) + 1))
    ):
        raise ValueError(
            f"the table size must be a prime up to {MAX_TABLE_SIZE}, got {size}"
        )
    if not 1 <= len(shard_ids) <= size:
        raise ValueError(
            f"a table of {size} slots cannot serve {len(shard_ids)} shards"
        )
    slot_to_shard: dict[int, int] = {}
    round_robin = cycle(
        [(shard, _iter_preferred_slots(shard, size)) for shard in shard_ids]
    )
    for shard, preferred_slots in islice(round_robin, size):
        slot_to_shard[
            next(slot for slot in preferred_slots if slot not in slot_to_shard)
        ] = shard
    return [slot_to_shard[slot] for slot in range(size)]


def assign_shards(
    df: DataFrame,
    shards: int | Iterable[int],
    key: str = "doc_id",
    table_size: int = TABLE_SIZE,
) -> DataFrame:
    """Add each row's ``slot`` and ``shard``, based only on its key and without a shuffle.

    Rows with the same key go to the same shard, as do all rows with a null key. Keys are hashed as
    strings, so widening an id column's type does not change the assignment.
    """
    slot_to_shard = np.array(build_lookup_table(shards, table_size), np.int32)
    lookup_table = pa.table(
        {"slot": np.arange(table_size, dtype=np.int32), "shard": slot_to_shard}
    )
    temp_col = get_temp_column_name(df)
    lookup_df = df.sparkSession.createDataFrame(lookup_table).select(
        struct("*").alias(temp_col)
    )
    slot = pmod(xxhash64(col(key).cast("string")), lit(table_size))
    joined_df = df.join(broadcast(lookup_df), slot == col(temp_col)["slot"])
    return with_fields(joined_df, col(temp_col)).drop(temp_col)


def write_shards(sharded_df: DataFrame, out_dir: str) -> DataFrame:
    """Write rows to a new directory as Parquet partitioned by ``shard``, and read them back.

    Spark splits a shard that is too large for one task, e.g. due to a hot key, into several files.
    """
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(out_dir)
    return sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(out_dir)


def _iter_preferred_slots(shard: int, size: int) -> Iterator[int]:
    """Iterate over slots with a fixed stride, which covers them all because ``size`` is prime."""
    offset, stride = (
        xxhash.xxh64_intdigest(str(shard).encode(), seed) for seed in (0, 1)
    )
    offset, stride = offset % size, stride % (size - 1) + 1
    return ((offset + step * stride) % size for step in range(size))
