"""Text deobfuscation with a noisy-channel model.

Handles homoglyph digits and symbols (``h3ll0``), separators between letters (``h e l l o``,
``h.e.l.l.o``) and repeated letters (``heeelllo``). Each observed character has a few candidate
replacements, each with a cost, which together form a lattice. Viterbi decoding finds the
lowest-cost path under those costs plus a character 6-gram model fitted on the whole corpus.

The model's context resets at every word boundary, so a task decodes each distinct word only once
and vectorizes the search across many words.
"""

import re
import string
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from tillbook.llm import arrays
from tillbook.llm.frames import keep_most_frequent, sanitized_text, with_fields
from tillbook.sources.workspace import materialize

# The letters that each digit or symbol can represent, most likely first.
HOMOGLYPHS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "il",
    "$": "s",
    "(": "c",
    "+": "t",
    "@": "a",
    "|": "li",
    "€": "e",
}

# Channel costs, in nats. The model maps all digits to one symbol, so keeping a digit costs ln 10.
HOMOGLYPH_COST = 2.0
DIGIT_COST = 2.3
SEPARATOR_COST = 2.5
DOUBLED_CHAR_COST = 7.0
ELONGATION_COST = 0.5

# Longer spans are split into sections of this length to bound the number of Viterbi steps.
SECTION_LENGTH = 256

# The model's symbols: a word boundary, a to z, any digit, and four classes of other letters.
_BOUNDARY = 0
_DIGIT = 27
_OTHER_LETTER = 28
_SYMBOLS = 32
_ORDER, _SHORT_ORDER = 6, 4
# Weight of the 4-gram backoff distribution, as a pseudo-count added to the longer context.
_BACKOFF_WEIGHT = 5
_NUM_STATES = _SYMBOLS ** (_ORDER - 1)
# Arc indices for each character: keep it (0), substitute a homoglyph (1 and 2), or drop it (3).
_KEEP, _DROP = 0, 3
_SPAN_END, _SECTION_END = "\n", "\t"
_MIN_SPACED_RUN_LENGTH = 3
_SEARCH_BATCH_BYTES = 1 << 16
_COUNT_BATCH_BYTES = 12 << 20
_PLAIN_PUNCTUATION = "".join(
    char for char in string.punctuation if char not in HOMOGLYPHS
)


@dataclass(frozen=True)
class CharacterModel:
    """Character n-gram model: the probability of a symbol given the previous five in its word.

    Each n-gram is encoded as a base-32 integer. Frequent 6-grams and their contexts are stored in
    ascending order with their counts, and are interpolated with a dense table of smoothed 4-gram
    probabilities.
    """

    short_chances: np.ndarray
    grams: np.ndarray
    gram_counts: np.ndarray
    contexts: np.ndarray
    context_counts: np.ndarray

    def costs(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the cost, in nats, of each n-gram's last symbol. A repeated boundary costs 0."""
        ngram_counts = _lookup_counts(self.grams, self.gram_counts, ngrams)
        context_counts = _lookup_counts(
            self.contexts, self.context_counts, ngrams // _SYMBOLS
        )
        pseudo_counts = (
            _BACKOFF_WEIGHT * self.short_chances[ngrams % len(self.short_chances)]
        )
        return np.log(
            (context_counts + _BACKOFF_WEIGHT) / (ngram_counts + pseudo_counts)
        ) * (ngrams != _BOUNDARY)

    def restorer(self) -> arrays.ArrayFunction:
        """Create a per-task function that deobfuscates an array of texts."""
        cached_decode = arrays.WordCache(self._decode)

        def deobfuscate(texts: pa.Array) -> pa.Array:
            spans, offsets = _split_spans(pc.utf8_lower(texts))
            words = cached_decode(spans)
            is_word = arrays.byte_lengths(words) > 0
            return arrays.join_segments(
                words.filter(is_word), arrays.sizes_to_offsets(is_word)[offsets], " "
            )

        return deobfuscate

    def _decode(self, spans: pa.Array) -> pa.Array:
        decoded = []
        for row_slice in arrays.iter_weighted_slices(
            arrays.byte_lengths(spans), _SEARCH_BATCH_BYTES
        ):
            observed = _SPAN_END.join(
                [*spans[row_slice].to_numpy(zero_copy_only=False), ""]
            )
            observed = re.sub(
                f"(.{{{SECTION_LENGTH}}})", rf"\1{_SECTION_END}", observed
            )
            candidates, costs, section_ends = build_lattice(
                arrays.to_code_points(observed)
            )
            arcs = viterbi_decode(
                arrays.map_code_points(candidates, _to_symbol_id),
                costs,
                section_ends,
                self,
            )
            code_points = candidates[np.arange(len(arcs)), arcs][arcs != _DROP]
            text = (
                code_points.astype("<u4")
                .tobytes()
                .decode("utf-32-le")
                .replace(_SECTION_END, "")
            )
            decoded += re.sub("  +", " ", text).split(_SPAN_END)[:-1]
        return pc.ascii_trim_whitespace(pa.array(decoded, pa.string()))


def fit_character_model(docs: DataFrame, max_ngrams: int = 1_000_000) -> CharacterModel:
    """Count character n-grams across all texts and keep up to ``max_ngrams`` frequent 6-grams.

    Pruned 6-grams still contribute to the 4-gram table, which has at most 32 ** 4 entries. An empty
    corpus gives a uniform distribution.
    """
    partial_counts = docs.select(sanitized_text()).mapInArrow(
        _count_ngrams, "gram int, n long"
    )
    total_counts = materialize(
        partial_counts.groupBy("gram").agg(F.sum("n").alias("n"))
    )
    suffix_counts = (
        total_counts.groupBy(col("gram") % _SYMBOLS**_SHORT_ORDER).sum("n").toArrow()
    )
    backoff_counts = np.bincount(
        *(column.to_numpy() for column in suffix_counts), _SYMBOLS**_SHORT_ORDER
    )
    frequent = keep_most_frequent(total_counts, max_ngrams).toArrow().sort_by("gram")
    ngrams, counts = (column.to_numpy() for column in frequent)
    return CharacterModel(
        _smooth_witten_bell(backoff_counts),
        ngrams,
        counts,
        *_sum_by_key(ngrams // _SYMBOLS, counts),
    )


def deobfuscate_text(docs: DataFrame, model: CharacterModel) -> DataFrame:
    """Add ``restored``: the lowercase decoded words joined by spaces, empty if there are none."""
    restored = arrays.map_text_chunks(model.restorer, "string")
    return with_fields(docs, struct(restored.alias("restored")))


def build_lattice(observed: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the code points and costs of each character's four arcs, and the section end indices.

    Unavailable arcs have infinite cost. Sections without letters get no homoglyph substitutions,
    so numbers are preserved.
    """
    candidates = arrays.map_code_points(
        observed, lambda char: [ord(label) for label, _ in _build_arcs(char)]
    )
    costs = arrays.map_code_points(
        observed, lambda char: np.float32([arc[1] for arc in _build_arcs(char)])
    )
    section_ends = np.flatnonzero(
        (observed == ord(_SPAN_END)) | (observed == ord(_SECTION_END))
    )
    section_offsets = np.concatenate([[0], section_ends + 1])
    is_letter = arrays.map_code_points(observed, str.isalpha)
    in_word = np.repeat(
        arrays.sum_segments(is_letter, section_offsets) > 0, np.diff(section_offsets)
    )
    costs[~in_word, _KEEP + 1 :] = np.inf

    is_homoglyph = np.isfinite(costs[:, _KEEP + 1])
    letter_indices = np.flatnonzero(is_letter | is_homoglyph)
    normalized = np.where(is_homoglyph, candidates[:, _KEEP + 1], observed)
    runs = arrays.find_run_offsets(
        normalized[letter_indices],
        arrays.offsets_to_segment_ids(section_offsets)[letter_indices],
    )
    repeat_costs = np.repeat(
        np.where(np.diff(runs) > 2, ELONGATION_COST, DOUBLED_CHAR_COST), np.diff(runs)
    )
    repeat_costs[runs[:-1]] = np.inf
    costs[letter_indices, _DROP] = np.minimum(
        costs[letter_indices, _DROP], repeat_costs
    )
    return candidates, costs, section_ends


def viterbi_decode(
    symbols: np.ndarray,
    costs: np.ndarray,
    section_ends: np.ndarray,
    model: CharacterModel,
) -> np.ndarray:
    """Run Viterbi decoding on all sections at once and return the best arc for each character.

    A path's state is the last five symbols of its current word. Only the lowest-cost path is kept
    for each position and state. There is no other pruning.
    """
    section_offsets = np.concatenate([[0], section_ends + 1])
    has_arc = np.isfinite(costs)
    is_end = np.zeros(len(costs), bool)
    is_end[section_ends] = True
    positions = section_offsets[:-1][
        arrays.sum_segments(has_arc[:, _KEEP + 1 :].any(axis=1), section_offsets) > 0
    ]
    states = np.zeros(len(positions), np.int64)
    path_costs = np.zeros(len(positions))
    backpointers = np.arange(len(positions))
    steps = []
    while len(positions):
        paths, arcs = np.nonzero(has_arc[positions])
        positions = positions[paths]
        states = states[paths]
        emitted = symbols[positions, arcs]
        is_dropped = arcs == _DROP
        ngrams = states * _SYMBOLS + emitted
        path_costs = (
            path_costs[paths]
            + costs[positions, arcs]
            + np.where(is_dropped, 0, model.costs(ngrams))
        )
        states = np.where(
            is_dropped, states, np.where(emitted == _BOUNDARY, 0, ngrams % _NUM_STATES)
        )
        best = _argmin_by_key(positions * _NUM_STATES + states, path_costs)
        steps.append((backpointers[paths[best]], positions[best], arcs[best]))
        backpointers = np.flatnonzero(~is_end[positions[best]])
        active = best[backpointers]
        positions = positions[active] + 1
        states = states[active]
        path_costs = path_costs[active]

    best_arcs = np.full(len(costs), _KEEP)
    best_paths = np.zeros(0, np.int64)
    for backpointers, positions, arcs in reversed(steps):
        best_paths = np.concatenate([best_paths, np.flatnonzero(is_end[positions])])
        best_arcs[positions[best_paths]] = arcs[best_paths]
        best_paths = backpointers[best_paths]
    return best_arcs


def _argmin_by_key(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of the minimum value for each key, taking the first on ties."""
    order = np.argsort(keys, kind="stable")
    offsets = arrays.find_run_offsets(keys[order])
    values = values[order]
    min_values = np.repeat(np.minimum.reduceat(values, offsets[:-1]), np.diff(offsets))
    min_indices = order[values == min_values]
    return min_indices[arrays.find_run_offsets(keys[min_indices])[:-1]]


def _build_arcs(char: str) -> list[tuple[str, float]]:
    no_arc = (" ", np.inf)
    homoglyph_arcs = [(letter, HOMOGLYPH_COST) for letter in HOMOGLYPHS.get(char, "")]
    if _to_symbol_id(char) != _BOUNDARY or char in (_SPAN_END, _SECTION_END):
        keep_arc = (char, DIGIT_COST if char.isdigit() else 0)
        drop_arc = no_arc
    else:
        keep_arc = (" ", 0)
        drop_arc = (" ", SEPARATOR_COST)
    return [keep_arc, *[*homoglyph_arcs, no_arc, no_arc][:2], drop_arc]


def _to_symbol_id(char: str) -> int:
    if "a" <= char <= "z":
        return ord(char) - ord("a") + 1
    if unicodedata.category(char)[0] in "LM":
        return _OTHER_LETTER + ord(char) % (_SYMBOLS - _OTHER_LETTER)
    return _DIGIT if char.isdigit() else _BOUNDARY


def _split_spans(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words, keeping runs of three or more single characters as one span."""
    words, offsets = arrays.split_words(texts)
    words = pc.ascii_trim(words, _PLAIN_PUNCTUATION)
    is_single_char = (
        pc.utf8_length(pc.ascii_trim(words, string.punctuation)).to_numpy() <= 1
    )
    runs = arrays.find_run_offsets(
        is_single_char, arrays.offsets_to_segment_ids(offsets)
    )
    is_span_start = ~(
        is_single_char
        & np.repeat(np.diff(runs) >= _MIN_SPACED_RUN_LENGTH, np.diff(runs))
    )
    is_span_start[runs[:-1]] = True
    spans = arrays.join_segments(
        words, np.append(np.flatnonzero(is_span_start), len(words)), " "
    )
    return spans, arrays.sizes_to_offsets(is_span_start)[offsets]


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial n-gram counts per slice of texts. Words are left-padded with boundaries."""
    for batch in batches:
        for row_slice in arrays.iter_weighted_slices(
            arrays.byte_lengths(batch[0]), _COUNT_BATCH_BYTES
        ):
            chunk_counts = [
                _count_unique_ngrams(texts)
                for texts in arrays.iter_text_chunks(batch[0][row_slice])
            ]
            yield pa.record_batch(
                [*_sum_by_key(*map(np.concatenate, zip(*chunk_counts)))], ["gram", "n"]
            )


def _count_unique_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    joined = arrays.join_segments(pc.utf8_lower(texts), [0, len(texts)], " ")[0]
    code_points = arrays.to_code_points(f"{joined} ")
    symbols = arrays.map_code_points(
        code_points, lambda char: np.int8(_to_symbol_id(char))
    )
    ngrams, in_word = symbols.astype(np.int32), True
    for lag in range(1, _ORDER):
        prev_symbols = np.roll(symbols, lag) * in_word
        ngrams += prev_symbols * np.int32(_SYMBOLS**lag)
        in_word = prev_symbols != _BOUNDARY
    return np.unique(ngrams[ngrams != _BOUNDARY], return_counts=True)


def _sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys in ascending order, and the total count of each."""
    order = np.argsort(keys, kind="stable")
    offsets = arrays.find_run_offsets(keys[order])
    return keys[order[offsets[:-1]]], arrays.sum_segments(counts[order], offsets)


def _lookup_counts(
    keys: np.ndarray, counts: np.ndarray, query_keys: np.ndarray
) -> np.ndarray:
    if not len(keys):
        return np.zeros(len(query_keys))
    indices = np.searchsorted(keys[:-1], query_keys.astype(keys.dtype))
    return counts[indices] * (keys[indices] == query_keys)


def _smooth_witten_bell(counts: np.ndarray) -> np.ndarray:
    """Convert a dense table of n-gram counts to probabilities with Witten-Bell interpolation."""
    probs = np.full((1, _SYMBOLS), 1 / _SYMBOLS)
    for context_length in range(_SHORT_ORDER):
        ngram_counts = counts.reshape(-1, _SYMBOLS**context_length, _SYMBOLS).sum(
            axis=0
        )
        num_distinct = np.maximum(np.count_nonzero(ngram_counts, axis=1), 1)[:, None]
        backoff_probs = np.tile(probs, (len(ngram_counts) // len(probs), 1))
        probs = (ngram_counts + num_distinct * backoff_probs) / (
            ngram_counts.sum(axis=1)[:, None] + num_distinct
        )
    return probs.astype(np.float32).ravel()
