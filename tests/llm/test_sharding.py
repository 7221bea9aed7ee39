"""Tests for the shard lookup table's balance and stability, and the shard file round trip."""

from collections import Counter
from pathlib import Path

import pytest
import xxhash
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    read_rows,
    with_conflicting_columns,
)
from tests.support import (
    get_final_plan,
    sort_nulls_first,
    collect_rows,
    collect_sorted_rows,
)
from tillbook.llm import queries, sharding


def test_lookup_table_is_filled_round_robin_by_slot_preference():
    preferences = [
        list(sharding._iter_preferred_slots(shard, 13)) for shard in range(3)
    ]
    assert all(sorted(permutation) == list(range(13)) for permutation in preferences)
    expected = [None] * 13
    for i in range(13):
        expected[
            next(slot for slot in preferences[i % 3] if expected[slot] is None)
        ] = (i % 3)
    assert sharding.build_lookup_table(3, 13) == expected


@pytest.mark.parametrize("shards", [1, 7, 64, 1000])
def test_slots_are_balanced_across_shards(shards):
    slot_counts = Counter(sharding.build_lookup_table(shards))
    assert (
        len(slot_counts) == shards
        and max(slot_counts.values()) - min(slot_counts.values()) <= 1
    )


@pytest.mark.parametrize(
    "changed", [range(65), set(range(64)) - {17}], ids=["added", "retired"]
)
def test_adding_or_removing_a_shard_remaps_few_slots(changed):
    before = sharding.build_lookup_table(64)
    after = sharding.build_lookup_table(changed)
    assert sum(old != new for old, new in zip(before, after)) / len(before) < 1.5 / 64


@pytest.mark.parametrize(("shards", "size"), [(4, 100), (4, 1), (0, 13), (14, 13)])
def test_rejects_invalid_shard_count_or_table_size(shards, size):
    with pytest.raises(ValueError):
        sharding.build_lookup_table(shards, size)


def test_rows_round_trip_through_their_assigned_shards(spark, any_corpus, out_dir):
    result_df = queries.sharded_documents(spark, any_corpus, out_dir, 8)
    lookup_table = sharding.build_lookup_table(8)
    rows = read_rows(any_corpus, "documents", "doc_id", "text")
    assert collect_sorted_rows(result_df, "doc_id", "text") == sort_nulls_first(rows)
    assignments = collect_rows(result_df, "doc_id", "slot", "shard")
    for doc_id, slot, shard in assignments:
        key_hash = (
            42 if doc_id is None else xxhash.xxh64_intdigest(str(doc_id).encode(), 42)
        )
        assert (
            slot == (key_hash - (key_hash >> 63 << 64)) % len(lookup_table)
            and shard == lookup_table[slot]
        )
    partition_dirs = {path.name for path in Path(out_dir).glob("shard=*")}
    assert partition_dirs == {f"shard={shard}" for *_, shard in assignments}


def test_assign_shards_by_custom_key_does_not_shuffle(spark):
    docs = with_conflicting_columns(
        make_documents_df(spark, EDGE_CASE_ROWS)
    ).withColumn("shard", lit("replaced"))
    sharded_df = sharding.assign_shards(docs, [3, 5], key="text")
    assert_conflicting_columns_preserved(sharded_df)
    assert sharded_df.select("text", "shard").distinct().count() == len(
        {text for _, text in EDGE_CASE_ROWS}
    )
    assert set(collect_rows(sharded_df, "shard")) == {(3,), (5,)}
    assert "Exchange hash" not in get_final_plan(sharded_df)
