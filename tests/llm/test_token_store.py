"""Test token store round trips, the shard file format and key lookups."""

import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest

from tests.llm.corpus import (
    make_documents_df,
    reference_token_ids,
    generate_text,
    read_rows,
    with_conflicting_columns,
)
from tests.support import sort_nulls_first, collect_rows, collect_sorted_rows
from tillbook.llm import queries
from tillbook.llm.perfect_hash import PerfectHash
from tillbook.llm.token_store import TokenStore, read_token_store, write_token_store
from tillbook.llm.tokens import WordTokenizer, get_vocabulary_path

ROWS = [(7 * i - 50, generate_text(i, i % 9)) for i in range(2500)]


@pytest.fixture
def store(spark, tmp_path, small_slices):
    store_dir = str(tmp_path / "a store")
    docs_df = with_conflicting_columns(make_documents_df(spark, ROWS[::-1]))
    write_token_store(docs_df, store_dir, queries.load_word_tokenizer())
    return TokenStore(store_dir)


@pytest.mark.parametrize("count", [0, 1, 2, 65, 20_000])
def test_perfect_hash_is_minimal_and_compact(count):
    keys = np.random.default_rng(count).integers(
        2**64, size=(count, 2), dtype=np.uint64
    )
    serialized = PerfectHash.build(keys).to_bytes()
    assert sorted(PerfectHash.from_bytes(serialized).numbers_of(keys)) == list(
        range(count)
    )
    assert serialized == PerfectHash.build(keys[::-1]).to_bytes()
    assert 8 * len(serialized) <= 4 * count + 1000


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.build(np.ones((2, 2), np.uint64))


def test_round_trip_matches_reference_tokenizer_in_doc_id_order(spark, any_corpus):
    rows = read_rows(any_corpus, "documents", "doc_id", "text")
    encoded = [
        (doc_id, np.array(reference_token_ids(text), "<u4")) for doc_id, text in rows
    ]
    stored_df = queries.stored_tokens(spark, any_corpus)
    actual = collect_sorted_rows(stored_df, "start", "doc_id", "n_tokens", "ids_crc32")
    assert sort_nulls_first(row[1:] for row in actual) == sort_nulls_first(
        (doc_id, len(ids), zlib.crc32(ids)) for doc_id, ids in encoded
    )
    assert [row[0] for row in actual] == [0, *accumulate(row[2] for row in actual)][:-1]
    doc_ids = [row[1] for row in actual]
    assert doc_ids == sorted(doc_ids, key=lambda doc_id: (doc_id is None, doc_id))


def test_shards_contain_raw_token_ids_and_support_lookup_without_spark(store):
    shard_paths = [
        Path(store.folder, name) for name in store.manifest.shard_files if name
    ]
    assert len(shard_paths) > 1 and len(store.manifest.index_files) > 1
    payload = np.concatenate([np.fromfile(path, "<u2") for path in shard_paths])
    assert payload.tolist() == [
        token_id for _, text in ROWS for token_id in reference_token_ids(text)
    ]
    for doc_id, text in ROWS:
        assert store.get(doc_id).tolist() == reference_token_ids(text)
        assert store.get(doc_id + 1) is None
    assert store.get(None) is None and store.get(-50, copy=1) is None


def test_read_filters_by_key_and_ignores_orphan_files(spark, store):
    # Simulate a partial file left by a task that failed mid-write.
    Path(store.folder, "payload", "000000-lost.ids").write_bytes(b"half a sha")
    keys_df = spark.createDataFrame(
        [(6,), (6,), (7,), (None,), (13,), (699,)], "doc_id long"
    )
    actual = collect_rows(
        read_token_store(spark, store.folder, keys_df), "doc_id", "ids"
    )
    assert sorted(
        (doc_id, np.frombuffer(ids, "<u4").tolist()) for doc_id, ids in actual
    ) == [(doc_id, reference_token_ids(dict(ROWS)[doc_id])) for doc_id in (6, 13, 699)]


def test_rejects_overwrite_and_detects_truncated_shard(spark, store):
    with pytest.raises(FileExistsError):
        write_token_store(
            make_documents_df(spark, []), store.folder, queries.load_word_tokenizer()
        )
    Path(store.folder, store.manifest.shard_files[0]).write_bytes(b"")
    with pytest.raises(OSError):
        store.get(ROWS[0][0])


def test_skewed_doc_id_is_stored_as_numbered_copies(spark, out_dir, small_slices):
    tokenizer = WordTokenizer.load(
        get_vocabulary_path(queries.WORD_VOCABULARY_FILE), end_id=70_000
    )
    write_token_store(
        make_documents_df(spark, [*[(4, "same")] * 200, (None, "no id")]),
        out_dir,
        tokenizer,
    )
    assert collect_sorted_rows(read_token_store(spark, out_dir), "doc_id", "copy") == [
        (None, 0),
        *((4, copy) for copy in range(200)),
    ]
    assert TokenStore(out_dir).get(4, copy=199).tolist() == [
        *reference_token_ids("same")[:-1],
        70_000,
    ]
    assert (
        TokenStore(out_dir).get(None)[:-1].tolist() == reference_token_ids("no id")[:-1]
    )
