"""Document tokenization using a vocabulary file from the ``tokenizers`` library.

Token ids are packed into one binary value per document, four little-endian bytes per id, so Spark
can slice, checksum and shuffle them without deserializing individual ids.
"""

import os
import string
import sys
from dataclasses import dataclass
from pathlib import Path
from types import ModuleType

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import struct
from tokenizers import Tokenizer

from tillbook.llm import arrays
from tillbook.llm.frames import with_fields

TOKEN_ID_DTYPE = np.dtype("<u4")

_CLOSING_PUNCTUATION = '.,;:!?)"#$%&*'
_IS_MARK, _IS_LETTER = (
    np.isin(np.arange(256), list(characters.encode()))
    for characters in (_CLOSING_PUNCTUATION, string.ascii_letters)
)
_CHARACTERS_PER_CALL = 2_000

# Each task gets a fresh copy of this module's globals, so the cache lives in a separate module.
_ENCODER_CACHE_KEY = "_tillbook_encoders"


def get_vocabulary_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return Path(folder, name)


@dataclass(frozen=True)
class WordTokenizer:
    """A tokenizer that encodes words and punctuation independently, with its end-of-text id.

    It drops whitespace, so a text's token ids are the concatenation of its words' ids. This lets a
    worker encode each distinct word once and cache the result.
    """

    definition: str
    end_id: int
    highest_id: int

    @classmethod
    def load(cls, path: str | Path, end_id: int = 1) -> "WordTokenizer":
        """Load a tokenizer file, which executors do not need. Raises if it is incompatible."""
        definition = Path(path).read_text(encoding="utf-8")
        hf_tokenizer = Tokenizer.from_str(definition)
        probe_words = [word for mark in _CLOSING_PUNCTUATION for word in ("Word", mark)]
        probe_text = " \t\n ".join(f"Word{mark}" for mark in _CLOSING_PUNCTUATION)
        text_ids, *ids_per_word = (
            hf_tokenizer.encode(text, add_special_tokens=False).ids
            for text in [probe_text, *probe_words]
        )
        if hf_tokenizer.truncation or text_ids != [
            token_id for ids in ids_per_word for token_id in ids
        ]:
            raise ValueError(
                f"{path} does not encode words independently of each other"
            )
        return cls(definition, end_id, max(end_id, *hf_tokenizer.get_vocab().values()))

    def encoder(self) -> arrays.ArrayFunction:
        """Return a function that encodes texts to token ids and appends the end id.

        The function is cached per Python worker, both so that later tasks reuse the word cache and
        because the ``tokenizers`` library never fully releases a tokenizer's memory.
        """
        encoders = vars(
            sys.modules.setdefault(_ENCODER_CACHE_KEY, ModuleType(_ENCODER_CACHE_KEY))
        )
        cache_key = f"{self.end_id} {self.definition}"
        if cache_key not in encoders:
            encoders[cache_key] = self._new_encoder()
        return encoders[cache_key]

    def _new_encoder(self) -> arrays.ArrayFunction:
        hf_tokenizer = Tokenizer.from_str(self.definition)
        encode_cached = arrays.WordCache(
            lambda words: _encode_words(hf_tokenizer, words)
        )
        end_bytes = np.array(self.end_id, TOKEN_ID_DTYPE).tobytes()

        def encode(texts: pa.Array) -> pa.Array:
            words, offsets = _split_closing_punctuation(*arrays.split_words(texts))
            return pc.binary_join_element_wise(
                arrays.join_segments(encode_cached(words), offsets), end_bytes, b""
            )

        return encode


def tokenize(docs_df: DataFrame, tokenizer: WordTokenizer) -> DataFrame:
    """Add an ``ids`` column of token ids. A null or empty text yields just the end id."""
    ids = arrays.map_text_chunks(tokenizer.encoder, "binary")
    return with_fields(docs_df, struct(ids.alias("ids")))


def _split_closing_punctuation(
    words: pa.Array, offsets: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split between an ASCII letter and closing punctuation to greatly reduce word cardinality."""
    data = arrays.to_byte_array(words)
    byte_offsets = arrays.sizes_to_offsets(arrays.byte_lengths(words))
    before_punct = np.flatnonzero(_IS_MARK[data[1:]])
    parts, part_offsets = arrays.split_strings_at(
        data, byte_offsets, before_punct[_IS_LETTER[data[before_punct]]] + 1
    )
    return parts, part_offsets[offsets]


def _encode_words(hf_tokenizer: Tokenizer, words: pa.Array) -> pa.Array:
    """Encode words in batches, using character offsets to map each token back to its word."""
    ids, token_counts = [], []
    lengths = pc.utf8_length(words).to_numpy() + 1
    for chunk in arrays.iter_weighted_slices(lengths, _CHARACTERS_PER_CALL):
        text = " ".join(words[chunk].to_numpy(zero_copy_only=False))
        encoding = hf_tokenizer.encode(text, add_special_tokens=False)
        token_starts = [start for start, _ in encoding.offsets]
        ids += encoding.ids
        token_counts += np.diff(
            np.searchsorted(token_starts, arrays.sizes_to_offsets(lengths[chunk]))
        ).tolist()
    byte_offsets = (
        arrays.sizes_to_offsets(token_counts) * TOKEN_ID_DTYPE.itemsize
    ).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.array(ids, TOKEN_ID_DTYPE)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(words), buffers)
