"""Test SimHash clustering against brute-force fingerprints and Hamming distances."""

import re
from itertools import combinations
from random import Random

import numpy as np
import pytest
import xxhash

from tests import serial
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    generate_text,
    read_rows,
    with_conflicting_columns,
)
from tests.support import (
    sort_nulls_first,
    collect_rows,
    collect_sorted_rows,
    session_settings,
)
from tillbook.llm import bit_slices, queries, simhash


def fingerprint(text):
    words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    shingles = [
        b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    bit_counts = (np.count_nonzero(hashes & np.uint64(1 << bit)) for bit in range(64))
    return sum(
        1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(hashes)
    )


def generate_similar_fingerprints(count, seed):
    """Generate distinct fingerprints, most at a small Hamming distance from an earlier one."""
    rng, fingerprints = Random(seed), [0, 2**64 - 1]
    while len(fingerprints) < count:
        flip_mask = sum(
            1 << bit
            for bit in rng.sample(range(64), rng.choice([1, 3, 4, 4, 5, 5, 30]))
        )
        if (candidate := rng.choice(fingerprints) ^ flip_mask) not in fingerprints:
            fingerprints.append(candidate)
    return fingerprints


def close(fingerprints, radius=4):
    pairs = combinations(fingerprints, 2)
    return [
        (left, right)
        for left, right in pairs
        if ((left ^ right) % 2**64).bit_count() <= radius
    ]


def test_fingerprints_and_components_match_brute_force(spark, any_corpus):
    documents = read_rows(any_corpus, "documents", "doc_id", "text")
    rows = [(doc_id, fingerprint(text)) for doc_id, text in documents]
    components = serial.find_connected_components(close({fp for _, fp in rows}))
    roots = {fp: components.get(fp, (fp,))[0] for _, fp in rows}
    component_ids = {
        roots[fp]: doc_id
        for doc_id, fp in reversed(sort_nulls_first(rows))
        if doc_id is not None
    }
    expected = [
        (doc_id, f"{fp:016x}", component_ids.get(roots[fp])) for doc_id, fp in rows
    ]
    result_df = queries.near_duplicates(spark, any_corpus)
    assert result_df.columns == ["doc_id", "fingerprint", "component_id"]
    assert collect_sorted_rows(result_df) == sort_nulls_first(expected)


@pytest.mark.parametrize("radius", range(bit_slices.MAX_RADIUS + 1))
def test_bit_sliced_comparison_finds_exact_pairs_within_radius_per_bucket(radius):
    fingerprints = generate_similar_fingerprints(500, radius)
    bounds = [0, 1, 3, 64, 128, 129, 400, 500]
    batches = bit_slices.iter_pairs_within_radius(
        np.array(fingerprints, np.uint64), np.array(bounds), radius
    )
    actual = [
        (fingerprints[i], fingerprints[j]) for batch in batches for i, j in zip(*batch)
    ]
    buckets = (fingerprints[start:end] for start, end in zip(bounds, bounds[1:]))
    assert sorted(actual) == sorted(
        pair for bucket in buckets for pair in close(bucket, radius)
    )


@pytest.mark.parametrize(
    "part_rows", [simhash.PARTITION_ROWS, 7], ids=["whole", "split"]
)
def test_edges_yield_same_components_as_brute_force(spark, part_rows):
    fingerprints = (
        np.array(generate_similar_fingerprints(700, seed=9), np.uint64)
        .view(np.int64)
        .tolist()
    )
    fingerprints_df = spark.createDataFrame(
        [(fp,) for fp in fingerprints], "fingerprint long"
    )
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
    ):
        edges = collect_rows(
            simhash.link_fingerprints(fingerprints_df, part_rows=part_rows)
        )
    assert serial.find_connected_components(edges) == serial.find_connected_components(
        close(fingerprints)
    )


def test_edge_count_is_linear_in_dense_cluster_size(spark):
    fingerprints = [
        sum(1 << bit for bit in bits) for bits in combinations(range(63), 2)
    ]
    fingerprints_df = spark.createDataFrame(
        [(fp,) for fp in fingerprints], "fingerprint long"
    )
    edges_df = simhash.link_fingerprints(fingerprints_df)
    assert edges_df.count() <= 15 * len(fingerprints)


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    original = generate_text("original", 3000)
    rows = [
        (5, original),
        (3, f"{original.upper()} and one more"),
        (9, original),
        *[(7, generate_text("repeated"))] * 2,
        (7, generate_text("same id, other text")),
        (None, generate_text("repeated")),
        (None, generate_text("no id")),
        (1, None),
        (2, ""),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    deduped_df = simhash.drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_conflicting_columns_preserved(deduped_df)
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == sort_nulls_first(
        rows[i] for i in (1, 3, 5, 7, 8)
    )
    assert collect_rows(simhash.drop_near_duplicates(docs_df.limit(0))) == []
