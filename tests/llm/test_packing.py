"""Tests for sequence packing against ``tokenizers``, naive best fit and exhaustive search."""

import math
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    reference_token_ids,
    generate_text,
    read_rows,
    with_conflicting_columns,
)
from tests.support import sort_nulls_first, collect_rows, collect_sorted_rows
from tillbook.llm import arrays, bin_plan, packing, queries
from tillbook.llm.tokens import WordTokenizer, get_vocabulary_path

EDGE_CASE_CHARS = "aaΣ'sİ<|>.,! \t\n\u0301\u00a0\x1c1"

property_test_settings = settings(max_examples=400, deadline=None, derandomize=True)


@cache
def fewest_bins(lengths, capacity, rooms=()):
    if not lengths:
        return len(rooms)
    first, rest = lengths[0], lengths[1:]
    candidates = [(*rooms, capacity - first)]
    candidates += [
        (*rooms[:i], free_space - first, *rooms[i + 1 :])
        for i, free_space in enumerate(rooms)
        if free_space >= first
    ]
    return min(
        fewest_bins(rest, capacity, tuple(sorted(candidate)))
        for candidate in candidates
    )


def get_packed_items(plan):
    item_counts = Counter()
    for bin_group in plan:
        for length, items_per_bin in bin_group.runs:
            item_counts[length] += items_per_bin * bin_group.count
    return item_counts


def assert_contiguous_offsets(placements, capacity):
    """Assert that pieces are contiguous and fit within capacity; return the sequence count."""
    sequences = defaultdict(list)
    for sequence_id, offset, length in sorted(placements):
        sequences[sequence_id].append((offset, length))
    for pieces in sequences.values():
        offsets, lengths = zip(*pieces)
        assert (
            list(offsets) == [0, *accumulate(lengths)][:-1] and sum(lengths) <= capacity
        )
    return len(sequences)


def test_pieces_match_reference_token_ids_and_pack_contiguously(spark, any_corpus):
    expected = []
    for doc_id, text in read_rows(any_corpus, "documents", "doc_id", "text"):
        ids = np.array(reference_token_ids(text), "<u4")
        for piece, start in enumerate(range(0, len(ids), 4096)):
            piece_ids = ids[start : start + 4096]
            expected.append(
                (doc_id, piece, start, len(piece_ids), zlib.crc32(piece_ids))
            )
    actual = collect_sorted_rows(queries.packed_sequences(spark, any_corpus))
    assert [row[:5] for row in actual] == sort_nulls_first(expected)
    num_sequences = assert_contiguous_offsets(
        [(*row[5:], row[3]) for row in actual], 4096
    )
    assert num_sequences <= math.ceil(sum(row[3] for row in actual) / 4096) + 1


@property_test_settings
@given(st.lists(st.integers(3, 24), max_size=9))
def test_dominance_reduction_preserves_optimal_bin_count(lengths):
    fixed_bins, remainder = bin_plan.reduce_by_dominance(Counter(lengths), 24)
    remaining_lengths = tuple(Counter(remainder).elements())
    assert get_packed_items(fixed_bins) + Counter(remaining_lengths) == Counter(lengths)
    num_bins = sum(bin_group.count for bin_group in fixed_bins) + fewest_bins(
        remaining_lengths, 24
    )
    assert num_bins == fewest_bins(tuple(lengths), 24)


def test_dominance_reduction_packs_singles_pairs_and_triples():
    fixed_bins, remainder = bin_plan.reduce_by_dominance(
        {95: 2, 60: 3, 40: 3, 45: 1, 31: 1, 22: 1}, 100
    )
    assert [(dict(bin_group.runs), bin_group.count) for bin_group in fixed_bins] == [
        ({95: 1}, 2),
        ({60: 1, 40: 1}, 3),
        ({45: 1, 31: 1, 22: 1}, 1),
    ]
    assert remainder == {}


@property_test_settings
@given(st.lists(st.integers(1, 20), max_size=60))
def test_best_fit_on_counts_matches_per_item_best_fit(lengths):
    free_space = []
    for length in sorted(lengths, reverse=True):
        best_fit = min((space for space in free_space if space >= length), default=None)
        if best_fit is not None:
            free_space.remove(best_fit)
        free_space.append((best_fit or 20) - length)
    plan = bin_plan.best_fit_decreasing(Counter(lengths), 20)
    assert get_packed_items(plan) == Counter(lengths)
    assert [
        bin_group.room for bin_group in plan for _ in range(bin_group.count)
    ] == sorted(free_space)


def test_plan_size_is_bounded_for_billions_of_pieces():
    counts = {length: 10**9 // (length + 50) + length % 7 for length in range(1, 4097)}
    plan = bin_plan.plan_bins(counts, 4096)
    assert get_packed_items(plan) == counts and len(plan) <= 3 * 4096
    total_tokens = sum(length * count for length, count in counts.items())
    assert sum(bin_group.count for bin_group in plan) <= 1.001 * total_tokens / 4096


def test_packs_skewed_piece_lengths_across_slices(spark, small_slices):
    length_expr = "IF(id % 3 > 0, 5, 1 + id % 16) length"
    pieces_df = spark.range(900).selectExpr("id div 2 doc_id", "0 piece", length_expr)
    packed_df = packing.pack_pieces(with_conflicting_columns(pieces_df), capacity=16)
    assert_conflicting_columns_preserved(packed_df)
    assert collect_sorted_rows(
        packed_df, "doc_id", "piece", "length"
    ) == collect_sorted_rows(pieces_df)
    assert_contiguous_offsets(
        collect_rows(packed_df, "sequence_id", "offset", "length"), 16
    )


@pytest.mark.parametrize("length", ["0", "17", "NULL"])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="between 1 and 16"):
        packing.pack_pieces(
            spark.sql(f"SELECT 1 doc_id, 0 piece, int({length}) length"), 16
        )


def test_assembled_sequences_round_trip_all_documents(spark):
    rows = [(doc_id, generate_text(doc_id, doc_id)) for doc_id in range(12)]
    pieces_df = packing.tokenize_and_chunk(
        make_documents_df(spark, rows), queries.load_word_tokenizer(), 64
    )
    actual = {}
    sequences_df = packing.assemble_sequences(packing.pack_pieces(pieces_df, 64))
    for _, ids, offsets, doc_ids in collect_rows(sequences_df):
        actual |= zip(
            doc_ids, map(list, np.split(np.frombuffer(ids, "<u4"), offsets[1:]))
        )
    assert actual == {doc_id: reference_token_ids(text) for doc_id, text in rows}


@pytest.fixture(scope="module")
def encode():
    return queries.load_word_tokenizer().encoder()


@property_test_settings
@given(texts=st.lists(st.text() | st.text(EDGE_CASE_CHARS), min_size=1, max_size=5))
def test_per_word_encoding_matches_full_text_encoding(encode, texts):
    actual = [
        np.frombuffer(ids, "<u4").tolist()
        for ids in encode(pa.array(texts)).to_pylist()
    ]
    assert actual == [reference_token_ids(text) for text in texts]


def test_rejects_tokenizer_that_encodes_whitespace():
    with pytest.raises(ValueError, match="independently"):
        WordTokenizer.load(get_vocabulary_path("byte_bpe_50k.json"))


def test_word_cache_stays_correct_after_eviction():
    cache_misses = []

    def to_upper(words):
        cache_misses.extend(words.to_pylist())
        return pa.array([word.upper() for word in words.to_pylist()], pa.string())

    word_cache = arrays.WordCache(to_upper, max_bytes=200)
    for i in range(30):
        words = ["the", f"rare{i}", "the", f"rare{i // 2}"]
        assert word_cache(pa.array(words)).to_pylist() == [
            word.upper() for word in words
        ]
    assert cache_misses.count("the") == 1 and len(cache_misses) > len(set(cache_misses))
