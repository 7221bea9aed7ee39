"""Pre-tokenization: split texts into the words that a byte-level tokenizer encodes separately.

The words are the matches of ``SPLIT_PATTERN``. A match boundary depends only on the classes of a
few neighbouring characters, so splitting is vectorized over a batch without running the regex.
"""

import numpy as np
import pyarrow as pa
import regex

from tillbook.llm import arrays

# Contractions; runs of letters, digits or symbols with an optional leading space; and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# A character's class is its capture group index. Depends on the ``regex`` package's Unicode version.
_CHAR_CLASS_PATTERN = r"(\s)|(\p{L})|(\p{N})|(.)"
_WHITESPACE_CLASS = 1


def split_by_pattern(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split one or more texts, returning the words and each text's offsets into them."""
    words, offsets = zip(*map(_split_chunk, arrays.iter_text_chunks(texts)))
    return pa.concat_arrays(words), arrays.sizes_to_offsets(
        np.concatenate([*map(np.diff, offsets)])
    )


def _classify_char(char: str) -> np.int8:
    return np.int8(regex.match(_CHAR_CLASS_PATTERN, char).lastindex)


def _split_chunk(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    data = arrays.to_byte_array(texts)
    text_offsets = arrays.sizes_to_offsets(arrays.byte_lengths(texts))
    char_offsets = np.flatnonzero(data & 0xC0 != 0x80)
    # Pad so that lookahead past the last character stays in bounds.
    code_points = arrays.to_code_points(data.tobytes().decode() + "   ")
    char_classes = arrays.map_code_points(code_points, _classify_char)
    is_text_start = np.zeros(len(code_points), bool)
    is_text_start[np.searchsorted(char_offsets, text_offsets)] = True
    is_boundary = is_text_start | (char_classes != np.roll(char_classes, 1))

    # Split off the last whitespace character before a word. If it is a space, it prefixes the word.
    is_whitespace = char_classes == _WHITESPACE_CLASS
    precedes_word = is_whitespace[:-1] & ~is_whitespace[1:] & ~is_text_start[1:]
    is_boundary[:-1] |= precedes_word
    is_boundary[1:] &= ~(precedes_word & (code_points[:-1] == ord(" ")))

    apostrophes = np.flatnonzero(is_boundary & (code_points == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for distance, letter in enumerate(suffix, 1):
            matches = matches[
                (code_points[matches + distance] == ord(letter))
                & ~is_text_start[matches + distance]
            ]
        is_boundary[matches + 1], is_boundary[matches + 1 + len(suffix)] = False, True
    return arrays.split_strings_at(
        data,
        text_offsets,
        char_offsets[np.flatnonzero(is_boundary[: len(char_offsets)])],
    )
