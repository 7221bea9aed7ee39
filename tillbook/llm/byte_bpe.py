"""Byte-level byte-pair encoding and decoding as Spark expressions.

Each word starts as an array of single-byte token ids. ``aggregate`` then applies the merges: each
step merges the lowest-ranked adjacent pair and looks up the two new pairs in a literal rank map.

Merging is expensive, so words are deduplicated first: common words are encoded once for the whole
corpus, and rare words once per document that contains them. Texts are never shuffled, and word
counts are pre-aggregated before the shuffle.
"""

import base64
import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_min,
    array_prepend,
    arrow_udf,
    btrim,
    coalesce,
    col,
    concat,
    flatten,
    from_json,
    get,
    lit,
    raise_error,
    replace,
    shiftleft,
    shiftright,
    split,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from tillbook.llm import arrays
from tillbook.llm.frames import (
    concat_binary,
    choose_num_groups,
    let,
    keep_most_frequent,
    sanitized_text,
    with_fields,
)
from tillbook.llm.word_split import split_by_pattern
from tillbook.sources.workspace import materialize

# Row count and word length limits for the common-word table, which is collected and broadcast.
MAX_COMMON_WORDS = 1_000_000
_MAX_COMMON_WORD_BYTES = 32

# Bytes of text that a task processes at a time.
BLOCK_BYTES = 8 << 20

# Above this word length, each step merges all occurrences of its pair to avoid quadratic time.
_LONG_WORD_THRESHOLD = 512
_HASH_MULTIPLIER = 997


@dataclass(frozen=True)
class ByteVocabulary:
    """Maps each token id to its bytes, and each multi-byte token to the pair that merges into it."""

    pieces: dict[int, bytes]
    merges: dict[int, tuple[int, int]]

    @classmethod
    def load(cls, path: str | Path) -> "ByteVocabulary":
        """Read a rank file. Each line holds a base64 piece and its rank, which is also its id."""
        entries = (
            line.split() for line in Path(path).read_bytes().splitlines() if line
        )
        return cls.from_ranks(
            {base64.b64decode(piece): int(rank) for piece, rank in entries}
        )

    @classmethod
    def from_ranks(cls, ranks: dict[bytes, int]) -> "ByteVocabulary":
        """Recover the merges. Raises unless all pieces are built up from the 256 single bytes."""
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a rank for every single byte"
            )
        merges = {
            rank: _find_last_merge(piece, ranks)
            for piece, rank in ranks.items()
            if piece[1:]
        }
        return cls({rank: piece for piece, rank in ranks.items()}, merges)

    @property
    def size(self) -> int:
        """The highest token id plus one."""
        return max(self.pieces) + 1

    @property
    def byte_ids(self) -> np.ndarray:
        """The token id of each of the 256 byte values."""
        piece_to_id = {piece: id_ for id_, piece in self.pieces.items()}
        return np.array([piece_to_id[bytes([byte])] for byte in range(256)], np.int32)


def encode(
    docs: DataFrame,
    vocabulary: ByteVocabulary,
    max_common_words: int = MAX_COMMON_WORDS,
) -> DataFrame:
    """Tokenize each row into ``doc_id`` and an ``ids`` array, without special tokens.

    Each word from ``split_by_pattern`` is encoded independently, and ties merge leftmost first.
    A null or empty text yields no ids. Duplicate rows and rows with a null ``doc_id`` are kept, and
    other columns are dropped. ``max_common_words`` caps the broadcast table size and does not
    affect the output.
    """
    texts = docs.select(col("doc_id").cast("long"), sanitized_text().alias("text"))
    byte_ids = vocabulary.byte_ids
    common_words = _encode_common_words(texts, vocabulary, max_common_words)
    pre_encoded = texts.mapInArrow(
        lambda batches: (
            _pre_encode_block(block, common_words, byte_ids)
            for block in _iter_blocks(batches)
        ),
        "doc_id long, runs array<array<int>>, gaps array<int>, rare array<array<int>>",
    )

    def fill_gaps(rare_ids: Column) -> Column:
        def append_rare_word(run: Column, gap: Column) -> Column:
            return when(gap.isNull(), array(run)).otherwise(array(run, rare_ids[gap]))

        return flatten(flatten(zip_with("runs", "gaps", append_rare_word)))

    ids = let(_encode_words(col("rare"), vocabulary), fill_gaps)
    return with_fields(pre_encoded, struct(ids.alias("ids"))).select("doc_id", "ids")


def decode(ids: Column | str, vocabulary: ByteVocabulary) -> Column:
    """Decode an array of token ids to bytes. Null input returns null; an unknown id raises."""
    pieces_by_id = [
        vocabulary.pieces.get(token_id) for token_id in range(vocabulary.size)
    ]
    pieces = _array_literal(
        [piece and base64.b64encode(piece).decode() for piece in pieces_by_id], "binary"
    )
    unknown_id_error = raise_error("cannot decode an id that is not in the vocabulary")
    piece_strings = pieces.cast("array<string>")
    return concat_binary(
        transform(ids, lambda id_: coalesce(get(piece_strings, id_), unknown_id_error))
    )


def _encode_common_words(
    texts: DataFrame, vocabulary: ByteVocabulary, max_words: int
) -> pa.Table:
    """Return up to ``max_words`` of the corpus's most frequent short words, with their ``ids``."""
    byte_ids = vocabulary.byte_ids

    @arrow_udf("array<int>")
    def byte_ids_udf(words: pa.Array) -> pa.Array:
        return _to_byte_ids(words, byte_ids)

    partial_counts = texts.mapInArrow(_count_words, "word string, n long")
    counts = partial_counts.groupBy("word").agg(F.sum("n").alias("n")).filter("n > 1")
    common = keep_most_frequent(materialize(counts), max_words)
    common = common.repartition(
        choose_num_groups(texts.sparkSession, common.count(), 40_000, 100_000)
    )
    with_byte_ids = common.select("word", byte_ids_udf("word").alias("ids"))
    encoded = with_byte_ids.withColumn(
        "ids", _encode_words(array("ids"), vocabulary)[0]
    )
    return encoded.toArrow().combine_chunks()


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in arrays.iter_weighted_slices(
            arrays.byte_lengths(batch["text"]), BLOCK_BYTES
        ):
            yield batch[row_slice]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in _iter_blocks(batches):
        words, counts = split_by_pattern(block["text"])[0].value_counts().flatten()
        word_counts = pa.record_batch({"word": words, "n": counts})
        yield word_counts.filter(arrays.byte_lengths(words) <= _MAX_COMMON_WORD_BYTES)


def _pre_encode_block(
    block: pa.RecordBatch, shared: pa.Table, byte_ids: np.ndarray
) -> pa.RecordBatch:
    """Encode each text as ``runs`` of common-word token ids, separated by ``gaps`` for rare words.

    Each gap is an index into ``rare``, which holds the text's distinct rare words as byte ids.
    """
    words, word_offsets = split_by_pattern(block["text"])
    words = words.dictionary_encode()
    dictionary_ids = (
        shared["ids"]
        .take(pc.index_in(words.dictionary, shared["word"]))
        .combine_chunks()
    )
    token_ids = dictionary_ids.take(words.indices)
    gaps = np.flatnonzero(token_ids.is_null())
    gap_offsets = np.searchsorted(gaps, word_offsets)
    run_offsets = token_ids.offsets.to_numpy()[
        np.sort(np.concatenate([word_offsets, gaps]))
    ]
    runs = arrays.to_list_array(token_ids.values, run_offsets)

    gap_rows = arrays.offsets_to_segment_ids(gap_offsets)
    row_indices = np.arange(len(word_offsets))
    rare_keys, rare_indices = np.unique(
        gap_rows << 32 | words.indices.to_numpy()[gaps], return_inverse=True
    )
    rare_offsets = np.searchsorted(rare_keys >> 32, row_indices)
    rare_byte_ids = _to_byte_ids(
        words.dictionary.take(rare_keys.astype(np.int32)), byte_ids
    )
    return pa.record_batch(
        {
            "doc_id": block["doc_id"],
            "runs": arrays.to_list_array(runs, gap_offsets + row_indices),
            "gaps": arrays.to_list_array(
                (rare_indices - rare_offsets[gap_rows]).astype(np.int32), gap_offsets
            ),
            "rare": arrays.to_list_array(rare_byte_ids, rare_offsets),
        }
    )


def _to_byte_ids(words: pa.Array, byte_ids: np.ndarray) -> pa.ListArray:
    """Convert each word to a list of single-byte token ids."""
    offsets = arrays.sizes_to_offsets(arrays.byte_lengths(words))
    return arrays.to_list_array(byte_ids[arrays.to_byte_array(words)], offsets)


def _encode_words(words: Column, vocabulary: ByteVocabulary) -> Column:
    """Apply the BPE merges to each word in an array, where each word is a list of byte ids.

    Spark map lookups are linear scans, so the rank map is a hash table: an array of small maps.
    With one bucket per token id, a pair's bucket and left id uniquely determine its right id.
    """
    buckets: list[dict | None] = [None] * vocabulary.size
    for rank, (left, right) in vocabulary.merges.items():
        bucket = (left * _HASH_MULTIPLIER + right) % len(buckets)
        buckets[bucket] = {**(buckets[bucket] or {}), left: rank}

    def encode_all(rank_map: Column) -> Column:
        def lookup_rank(left: Column, right: Column) -> Column:
            return try_element_at(
                rank_map[(left * _HASH_MULTIPLIER + right) % len(buckets)], left
            )

        return transform(
            words, lambda word: _apply_merges(word, lookup_rank, vocabulary.size)
        )

    return let(
        _array_literal(buckets, "map<string, int>").cast("array<map<int, int>>"),
        encode_all,
    )


def _apply_merges(
    word: Column, lookup_rank: Callable[[Column, Column], Column], sentinel: int
) -> Column:
    """Repeatedly merge the lowest-ranked adjacent pair until no mergeable pair remains.

    The accumulator has one entry per token, which packs its id with the rank of the pair it forms
    with the next token. A pair's rank is also the id it merges into. The ``sentinel`` id is
    prepended to the word, never merges, and is removed to mark the word as finished.
    """

    def pack_entry(id_: Column, next_id: Column) -> Column:
        return _pack_ints(coalesce(lookup_rank(id_, next_id), lit(sentinel)), id_)

    def build_entries(ids: Column) -> Column:
        return transform(ids, lambda id_, index: pack_entry(id_, get(ids, index + 1)))

    def merge_pair(entries: Column, merged_id: Column, index: Column) -> Column:
        prev_id, left, right, next_id = (
            _unpack_low(get(entries, index + shift)) for shift in range(-1, 3)
        )
        new_entries = array(
            pack_entry(prev_id, merged_id), pack_entry(merged_id, next_id)
        )
        size = F.size(entries)
        spliced = array(
            F.slice(entries, 1, index - 1),
            new_entries,
            F.slice(entries, index + 3, size),
        )
        all_merged = _merge_all_occurrences(
            transform(entries, _unpack_low), left, right, merged_id
        )
        return (
            when(merged_id == sentinel, F.slice(entries, 2, size))
            .when(size <= _LONG_WORD_THRESHOLD, flatten(spliced))
            .otherwise(let(all_merged, build_entries))
        )

    def merge_step(entries: Column, _: Column) -> Column:
        best_pair = array_min(transform(entries, _replace_low))
        merged = let(
            best_pair,
            lambda best: merge_pair(entries, _unpack_high(best), _unpack_low(best)),
        )
        return when(_unpack_low(entries[0]) == sentinel, merged).otherwise(entries)

    initial = let(array_prepend(word, sentinel), build_entries)
    return aggregate(
        word, initial, merge_step, lambda entries: transform(entries, _unpack_low)
    )


def _pack_ints(high: Column, low: Column) -> Column:
    """Pack two non-negative integers into a long, which Spark handles much faster than a struct."""
    return shiftleft(high.cast("long"), 32).bitwiseOR(low)


def _unpack_high(pair: Column) -> Column:
    return shiftright(pair, 32).cast("int")


def _unpack_low(pair: Column) -> Column:
    return pair.bitwiseAND(0xFFFF_FFFF).cast("int")


def _replace_low(pair: Column, low: Column) -> Column:
    return pair.bitwiseAND(~0xFFFF_FFFF).bitwiseOR(low)


def _merge_all_occurrences(
    ids: Column, left: Column, right: Column, merged_id: Column
) -> Column:
    """Replace every adjacent ``left``, ``right`` pair with ``merged_id``.

    A merge only creates higher-ranked pairs, so merging all occurrences at once is equivalent to
    merging them one by one. Occurrences can only overlap when both ids are equal, which ``replace``
    resolves from left to right.
    """

    def serialize(token_ids: Column) -> Column:
        joined = array_join(token_ids.cast("array<string>"), ",,")
        return concat(lit(","), joined, lit(","))

    replaced = replace(
        serialize(ids), serialize(array(left, right)), serialize(array(merged_id))
    )
    return split(btrim(replaced, lit(",")), ",,").cast("array<int>")


def _array_literal(values: list | tuple, element_type: str) -> Column:
    """Build a large literal array in one call to the JVM; the optimizer parses it once."""
    return from_json(
        lit(json.dumps(values, separators=(",", ":"))), f"array<{element_type}>"
    )


def _find_last_merge(piece: bytes, ranks: dict[bytes, int]) -> tuple[int, int]:
    """Return the two ids that remain after applying all lower-ranked merges to ``piece``."""
    piece_rank = ranks[piece]
    parts = [bytes([byte]) for byte in piece]
    while len(parts) > 2:
        candidates = (left + right for left, right in pairwise(parts))
        rank, index = min(
            (ranks.get(pair, piece_rank), index)
            for index, pair in enumerate(candidates)
        )
        if rank >= piece_rank:
            raise ValueError(f"{piece!r} is not a merge of two pieces of lower rank")
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    return ranks[parts[0]], ranks[parts[1]]
