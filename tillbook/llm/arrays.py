"""Arrow and NumPy helpers for processing text batches within a task, in bounded-size chunks."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from tillbook.llm.frames import sanitized_text

CHUNK_BYTES = 1 << 20

ArrayFunction = Callable[[pa.Array], pa.Array]


def map_text_chunks(
    fn_factory: Callable[[], ArrayFunction], result_type: str
) -> Column:
    """Map the ``text`` column in chunks, using a function built once per task by ``fn_factory``.

    ``fn_factory`` may capture a model of bounded size; Spark broadcasts it with the UDF.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        chunk_fn = None
        for batch in batches:
            # A reused worker would otherwise retain the peak memory of earlier tasks.
            pa.default_memory_pool().release_unused()
            chunk_fn = chunk_fn or fn_factory()
            yield from map(chunk_fn, iter_text_chunks(batch))

    return arrow_udf(process_batches, result_type)(sanitized_text())


def iter_weighted_slices(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield slices with total weight up to ``max_weight``; an oversized item gets its own slice."""
    offsets, start = sizes_to_offsets(weights), 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_weight, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def iter_text_chunks(texts: pa.Array) -> Iterator[pa.Array]:
    """Split a batch into chunks of whole texts to keep intermediate arrays small."""
    return (
        texts[chunk] for chunk in iter_weighted_slices(byte_lengths(texts), CHUNK_BYTES)
    )


def byte_lengths(values: pa.Array) -> np.ndarray:
    """Return the length in bytes of each string or binary value."""
    return pc.binary_length(values).to_numpy()


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def find_run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive elements that are equal in all keys."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return np.flatnonzero(is_boundary)


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers in each segment; an empty segment sums to 0."""
    return np.diff(sizes_to_offsets(values)[offsets])


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array with one list per segment."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def flatten(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened values and the offsets of an array of non-null lists."""
    return lists.flatten(), sizes_to_offsets(pc.list_value_length(lists).to_numpy())


def join_segments(
    values: pa.Array, offsets: np.ndarray, separator: str = ""
) -> pa.Array:
    """Join the strings or binary values in each segment with ``separator``."""
    return pc.binary_join(
        to_list_array(values, offsets), pa.scalar(separator, values.type)
    )


def to_byte_array(values: pa.Array) -> np.ndarray:
    """Concatenate strings or binary values into a single uint8 array."""
    return np.frombuffer(
        join_segments(values, [0, len(values)])[0].as_buffer(), np.uint8
    )


def split_strings_at(
    data: np.ndarray, string_offsets: np.ndarray, split_points: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split a byte buffer at ``string_offsets`` and at the ``split_points`` within those strings.

    Returns the substrings and the offsets that group them by original string.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[string_offsets] = is_boundary[split_points] = True
    offsets = np.flatnonzero(is_boundary).astype(np.int32)
    parts = pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
    return parts, np.searchsorted(offsets, string_offsets.astype(np.int32))


def to_code_points(text: str) -> np.ndarray:
    """Return the code point of each character."""
    return np.frombuffer(text.encode("utf-32-le"), "<i4")


def map_code_points(
    code_points: np.ndarray, char_fn: Callable[[str], object]
) -> np.ndarray:
    """Map code points through ``char_fn``, calling it once per distinct character."""
    unique_codes = np.flatnonzero(np.bincount(code_points.ravel()))
    index_by_code = np.zeros(unique_codes[-1] + 1, np.int32)
    index_by_code[unique_codes] = np.arange(len(unique_codes))
    return np.array([char_fn(chr(code)) for code in unique_codes]).take(
        index_by_code[code_points], axis=0
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace, returning the words and each text's word offsets."""
    tokens, offsets = flatten(pc.ascii_split_whitespace(texts.cast(pa.string())))
    is_word = byte_lengths(tokens) > 0
    return tokens.filter(is_word), sizes_to_offsets(is_word)[offsets]


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Combine equal-length arrays into a struct array, for functions with multiple outputs."""
    return pa.StructArray.from_arrays(
        [pa.array(field) for field in fields.values()], list(fields)
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each word."""
    encoded = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh64_intdigest, encoded), np.uint64, len(words))


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function, to unsigned 64-bit integers."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


class WordCache:
    """Memoize an expensive vectorized function so that it is computed once per distinct word.

    Above ``max_bytes`` the newer half is evicted, since frequent words tend to be seen first.
    """

    def __init__(self, compute_fn: ArrayFunction, max_bytes: int = 32 << 20) -> None:
        self._compute = compute_fn
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.string())
        self._values = compute_fn(self._words)
        # Sorted word hashes and each word's index in the cache. The last entry is a sentinel.
        self._hashes = np.array([2**64 - 1], np.uint64)
        self._places = np.array([-1], np.int32)

    def __call__(self, words: pa.Array) -> pa.Array:
        while (
            len(self._words)
            and self._words.nbytes + self._values.nbytes > self._max_bytes
        ):
            half = len(self._words) // 2
            self._words, self._values = self._words[:half], self._values[:half]
            keep_mask = self._places < half
            self._hashes, self._places = (
                self._hashes[keep_mask],
                self._places[keep_mask],
            )
        encoded = words.dictionary_encode()
        cache_indices = self._find_or_add(encoded.dictionary)
        return self._values.take(cache_indices).take(encoded.indices)

    def _find_or_add(self, words: pa.Array) -> np.ndarray:
        hashes = hash_words(words)
        order = np.argsort(hashes)
        words, hashes = words.take(order), hashes[order]
        slots = np.searchsorted(self._hashes, hashes)
        cache_indices = self._places[slots]
        cached_words = self._words.take(pa.array(cache_indices, mask=cache_indices < 0))
        misses = np.flatnonzero(pc.not_equal(cached_words, words).fill_null(True))
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        self._values = pa.concat_arrays(
            [self._values, self._compute(words.take(misses))]
        )
        self._words = pa.concat_arrays([self._words, words.take(misses)])
        self._hashes = np.insert(self._hashes, slots[misses], hashes[misses])
        self._places = np.insert(self._places, slots[misses], cache_indices[misses])
        return cache_indices[np.argsort(order)]
