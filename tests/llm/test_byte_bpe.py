"""Tests for byte-level BPE: parity with tiktoken and the encode/decode round trip."""

import unicodedata
from hashlib import sha256
from itertools import product
from random import Random

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, lit

from tests.llm.corpus import (
    make_documents_df,
    generate_text,
    read_rows,
    with_conflicting_columns,
)
from tests.support import (
    get_final_plan,
    sort_nulls_first,
    collect_rows,
    collect_sorted_rows,
)
from tillbook.llm import arrays, byte_bpe, queries
from tillbook.llm.byte_bpe import ByteVocabulary
from tillbook.llm.tokens import get_vocabulary_path
from tillbook.llm.word_split import SPLIT_PATTERN, split_by_pattern

SINGLE_BYTES = [bytes([byte]) for byte in range(256)]


def make_vocabulary(*tokens):
    return ByteVocabulary.from_ranks(
        {t: rank for rank, t in enumerate([*SINGLE_BYTES, *tokens])}
    )


def make_reference_encoder(vocabulary):
    ranks = {token: rank for rank, token in vocabulary.pieces.items()}
    options = {"pat_str": SPLIT_PATTERN, "mergeable_ranks": ranks, "special_tokens": {}}
    return tiktoken.Encoding("test", **options).encode_ordinary


@pytest.fixture(scope="module")
def vocabulary():
    return ByteVocabulary.load(get_vocabulary_path(queries.BYTE_RANKS_FILE))


def test_round_trip_digests_match_tiktoken_and_source_text(
    spark, any_corpus, vocabulary
):
    encode = make_reference_encoder(vocabulary)
    expected = []
    for doc_id, text in read_rows(any_corpus, "documents", "doc_id", "text"):
        ids = encode(text or "")
        parts = (",".join(map(str, ids)), text or "")
        digests = (sha256(part.encode()).hexdigest() for part in parts)
        expected.append((doc_id, len(ids), *digests))
    assert collect_sorted_rows(
        queries.byte_pair_round_trip(spark, any_corpus)
    ) == sort_nulls_first(expected)


def test_encode_matches_tiktoken_on_random_unicode(spark, vocabulary):
    rng = Random(1)
    common = [
        *"aeinst'  \n\t.!1",
        "'s",
        "'ll",
        "\r\n",
        "\u00a0",
        "\u3000",
        "\u0085",
        "\u180e",
    ]
    # Libraries disagree on code points assigned only in the latest Unicode versions.
    characters = map(chr, range(0x33000))
    assigned = [
        char for char in characters if unicodedata.category(char) not in ("Cn", "Cs")
    ]

    def random_char():
        return rng.choice(
            rng.choice([assigned[:10_000], assigned, common, common, common])
        )

    texts = ["".join(random_char() for _ in range(40)) for _ in range(500)]
    encoded_df = byte_bpe.encode(make_documents_df(spark, enumerate(texts)), vocabulary)
    assert dict(collect_rows(encoded_df)) == dict(
        enumerate(map(make_reference_encoder(vocabulary), texts))
    )


def assert_split_matches_regex(texts):
    actual = arrays.to_list_array(
        *split_by_pattern(pa.array(texts, pa.string()))
    ).to_pylist()
    assert actual == list(map(regex.compile(SPLIT_PATTERN).findall, texts))


def test_split_matches_regex_on_all_short_texts():
    texts = [
        "".join(chars)
        for size in range(6)
        for chars in product("' \nslé1!\xa0", repeat=size)
    ]
    Random(1).shuffle(texts)
    assert_split_matches_regex(texts)


@settings(max_examples=300, deadline=None, derandomize=True)
@given(st.lists(st.text() | st.text("'' stmdrvelS\t"), min_size=1, max_size=4))
def test_split_matches_regex_on_arbitrary_text(texts):
    assert_split_matches_regex(texts)


def test_overlapping_and_tied_pairs_merge_left_to_right(spark):
    small_vocab = make_vocabulary(
        b"aa", b"ba", b"bb", b"aaa", b"aaaa", b"baba", b"aab", b"bbb"
    )
    texts = [
        "".join(letters)
        for size in range(1, 9)
        for letters in product("ab", repeat=size)
    ]
    texts += ["".join(Random(seed).choices("aab", k=3000)) for seed in range(5)]
    docs = with_conflicting_columns(
        make_documents_df(spark, enumerate(texts))
    ).withColumn("words", lit(1))
    encoded_df = byte_bpe.encode(docs, small_vocab)
    assert dict(collect_rows(encoded_df)) == dict(
        enumerate(map(make_reference_encoder(small_vocab), texts))
    )
    assert "Exchange" not in get_final_plan(encoded_df)


def test_decode_preserves_partial_utf8_and_rejects_unknown_ids(spark):
    small_vocab = make_vocabulary(b"\xc3\xa9")
    ids_df = spark.createDataFrame(
        [([256, 0xC3, 0],), ([],), (None,)], "ids array<int>"
    )
    assert collect_rows(
        ids_df.select(byte_bpe.decode("ids", small_vocab).alias("bytes"))
    ) == [(b"\xc3\xa9\xc3\x00",), (b"",), (None,)]
    with pytest.raises(Exception, match="not in the vocabulary"):
        spark.range(1).select(
            byte_bpe.decode(array(lit(257)), small_vocab).alias("bytes")
        ).collect()


@pytest.mark.parametrize("shared_words", [0, 300, 10**6])
def test_pre_encoding_common_words_does_not_change_output(
    spark, vocabulary, monkeypatch, shared_words
):
    monkeypatch.setattr(byte_bpe, "BLOCK_BYTES", 2000)
    texts = [generate_text(seed) for seed in range(200)]
    docs = make_documents_df(spark, enumerate(texts))
    common_words = byte_bpe._encode_common_words(docs, vocabulary, shared_words)
    assert min(shared_words, 200) <= len(common_words) <= shared_words
    encoded_df = byte_bpe.encode(docs, vocabulary, shared_words)
    assert dict(collect_rows(encoded_df)) == dict(
        enumerate(map(make_reference_encoder(vocabulary), texts))
    )


def test_rejects_vocabulary_with_missing_bytes_or_unreachable_tokens():
    with pytest.raises(ValueError, match="every single byte"):
        ByteVocabulary.from_ranks({b"a": 0})
    with pytest.raises(ValueError, match="not a merge"):
        make_vocabulary(b"abc")
