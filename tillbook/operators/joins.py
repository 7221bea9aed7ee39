"""Joins and lookups on potentially skewed keys."""

import heapq
from collections.abc import Iterable, Sequence
from itertools import chain, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, broadcast, col, isnotnull, isnull, lit

from tillbook.sources.workspace import materialize

# Up to about this many ids are pushed down as an IN list; more use range predicates and a join.
MAX_LISTED_IDS = 2_000
MAX_RANGES = 16

# Ids are bucketed by dropping low bits, using the smallest shift that leaves few enough buckets.
_BLOCK_BITS = (0, 6, 12, 18, 24, 32, 44, 56)

# A Bloom filter of 64-bit words, in which each id sets a few bits of one word. The false positive
# rate is about 1 in 70, and rises only once the filter reaches its maximum size of 16 MB.
MAX_FILTER_WORDS = 2**21
_IDS_PER_WORD = 6
_BITS_PER_ID = 4


def skew_join(
    left_df: DataFrame,
    right_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    match_nulls: bool = False,
) -> DataFrame:
    """Join on shared columns so that adaptive query execution can split skewed partitions.

    Spark splits a skewed join partition only when both sides come straight from a shuffle and
    nothing downstream relies on the join's partitioning. Joining rows to an aggregate on the same
    key breaks the first condition, and grouping by the key afterwards the second; either way the
    hot key would run in one task. A null-safe comparison is partitioned differently from a
    grouping, which restores both. Sides below Spark's broadcast threshold are still broadcast.

    Supports inner, left, semi and anti joins. Null keys match nothing unless ``match_nulls``.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if not match_nulls:
        keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in keys)
        right_df = right_df.filter(keys_not_null)
        if how in ("inner", "left_semi"):
            left_df = left_df.filter(keys_not_null)
    aliases = {key: f"_other_{key}" for key in keys}
    join_condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    return left_df.join(right_df.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def flag_orphans(
    df: DataFrame, parents: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Flag rows whose non-null key has no match in ``parents``. Parent keys must be unique."""
    parent_keys_df = parents.select(key, lit(True).alias(flag_col))
    return skew_join(df, parent_keys_df, key, "left").withColumn(
        flag_col, isnotnull(key) & isnull(flag_col)
    )


def split_by_candidate_keys(
    df: DataFrame, batch_df: DataFrame, key: str, shared: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Split rows into candidates whose ``key`` may be in the batch, and definite non-matches.

    Only the candidates need to be joined to the batch, so most of a large table avoids the shuffle
    even when the batch is too large to broadcast. Only a Bloom filter of bounded size is broadcast.

    Set ``shared`` to materialize candidates that several steps reuse. This is skipped if the filter
    is saturated, since it may then match so many rows that a copy costs more than it saves.
    """
    ids = batch_df.select(key).dropna()
    num_words = min(ids.count() // _IDS_PER_WORD + 1, MAX_FILTER_WORDS)
    key_hash = f"xxhash64(CAST({key} AS long))"
    bit_positions = (
        f"int(shiftright({key_hash}, {58 - 6 * i}) & 63)" for i in range(_BITS_PER_ID)
    )
    bitmask = F.expr(
        " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    )
    word_index = F.expr(f"pmod({key_hash}, {num_words})")
    bloom_df = broadcast(
        ids.groupBy(word_index.alias("_word")).agg(bit_or(bitmask).alias("_bits"))
    )
    might_match = (word_index == col("_word")) & (
        bitmask.bitwiseAND(col("_bits")) == bitmask
    )
    candidates_df = df.join(bloom_df, might_match, "left_semi")
    unmatched_df = df.join(bloom_df, might_match, "left_anti")
    if shared and num_words < MAX_FILTER_WORDS:
        candidates_df = materialize(candidates_df)
    return candidates_df, unmatched_df


def is_in_ids(column: str, ids: Iterable[int]) -> Column:
    """Build an IN predicate for many ids; ``isin`` would make one JVM call per id."""
    id_list = ", ".join(f"{value:d}L" for value in ids)
    return F.expr(f"{column} IN ({id_list})") if id_list else lit(False)


def prune_tables_by_keys(
    batch_df: DataFrame, key: str, *tables: DataFrame
) -> list[DataFrame]:
    """Filter tables to the ids in the batch's ``key`` column, scanning as little as possible.

    A few ids are pushed down as an IN list. Otherwise the ranges they cluster in are pushed down,
    so that one outlier does not pull in everything between it and the other ids. The scan then
    skips most of a table that is stored in id order, and a small batch never causes it to shuffle.
    """
    ids = batch_df.select(key).dropna()
    bucket_exprs = [f"shiftright({key}, {bits})" for bits in _BLOCK_BITS]
    counts = ids.selectExpr(
        *(f"approx_count_distinct({expr}, 0.15)" for expr in bucket_exprs)
    ).first()
    bucket_expr = next(
        expr for expr, count in zip(bucket_exprs, counts) if count <= MAX_LISTED_IDS
    )
    bucket_bounds = (
        ids.groupBy(F.expr(bucket_expr)).agg(F.min(key), F.max(key)).collect()
    )
    ranges = sorted((low, high) for _, low, high in bucket_bounds)
    if all(low == high for low, high in ranges):
        id_filter = is_in_ids(key, (low for low, _ in ranges))
        return [table.filter(id_filter) for table in tables]
    range_filter = " OR ".join(
        f"({key} >= {low}L AND {key} <= {high}L)" for low, high in _merge_ranges(ranges)
    )
    return [
        skew_join(table.filter(range_filter), ids.distinct(), key, "left_semi")
        for table in tables
    ]


def _merge_ranges(ranges: Sequence[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge sorted ranges into at most ``MAX_RANGES`` by closing all but the widest gaps."""
    gaps = [(high, low) for (_, high), (low, _) in pairwise(ranges)]
    widest_gaps = sorted(
        heapq.nlargest(MAX_RANGES - 1, gaps, key=lambda gap: gap[1] - gap[0])
    )
    bounds = [ranges[0][0], *chain.from_iterable(widest_gaps), ranges[-1][1]]
    return list(zip(bounds[::2], bounds[1::2]))
