"""Token ids in raw binary files, with constant-time access by document id.

A store is a folder containing:

``payload/*.ids``
    Shards of raw little-endian token ids, 16-bit if the vocabulary fits and 32-bit otherwise, with
    documents sorted by ascending ``doc_id``. A trainer can memory-map them directly.
``index/*.mph``
    Index partitions. Each holds the size of its minimal perfect hash function (8 bytes), the
    serialized function, and one ``INDEX_ENTRY_DTYPE`` record per key. Keys are not stored; each
    entry has a fingerprint that is used to reject keys that are not in the store.
``keys/``
    The keys as Parquet, used for full scans.
``manifest.json``
    The list of committed files. It is written last, which makes the write atomic. Every task
    attempt writes to a unique file name, so files from failed attempts are never read.

A key is a ``doc_id`` and a ``copy`` number, which is 0 unless the id is duplicated. Tasks access
the folder through PyArrow file systems.
"""

import hashlib
import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from itertools import chain, pairwise
from urllib.parse import quote
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    concat_ws,
    conv,
    count,
    expr,
    lit,
    md5,
    spark_partition_id,
    substring,
    unhex,
    xxhash64,
)

from tillbook.llm import arrays
from tillbook.llm.frames import choose_num_groups, sanitized_text
from tillbook.llm.perfect_hash import PerfectHash
from tillbook.llm.tokens import TOKEN_ID_DTYPE, WordTokenizer
from tillbook.operators.ordered import add_running_sums
from tillbook.settings import get_shuffle_partitions
from tillbook.sources import files
from tillbook.sources.workspace import scratch_space, materialize

INDEX_ENTRY_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("offset", "<i8"), ("shard", "<i4"), ("n_tokens", "<i4")]
)

# Approximate maximum number of keys per index partition. Each partition is built by one task.
KEYS_PER_PARTITION = 1_000_000
_MIN_KEYS_PER_PARTITION = 1_000
_MAX_TOKENS_PER_READ = 1 << 20
_MAX_OPEN_PARTITIONS = 64
_KEY_SCHEMA = "doc_id long, copy long"
_LOCATION_SCHEMA = "shard int, offset long, n_tokens long"


@dataclass(frozen=True)
class Manifest:
    """Store metadata: the token id dtype, the file names, and each shard's global token offset.

    Empty shards and index partitions have no file.
    """

    id_type: str
    shard_files: list[str | None]
    shard_starts: list[int]
    index_files: list[str | None]
    keys_folder: str


class TokenStore:
    """Key-based reader for a token store, usable from any process with or without Spark."""

    def __init__(self, folder: str) -> None:
        self.folder = folder
        with _open_file(folder, "manifest.json") as source:
            self.manifest = Manifest(**json.loads(source.read()))
        self._functions: dict[int, tuple[PerfectHash, int]] = {}

    def get(self, doc_id: int | None, copy: int = 0) -> np.ndarray | None:
        """Return a document's token ids, or None. Takes two reads once its partition is cached."""
        key = str(copy) if doc_id is None else f"{copy}:{doc_id}"
        digest = hashlib.md5(key.encode(), usedforsecurity=False).digest()
        partition_id = int.from_bytes(digest[:4], "big") % len(
            self.manifest.index_files
        )
        _, entries = self.locate(
            partition_id, np.frombuffer(digest, "<u8").reshape(1, 2)
        )
        if not len(entries):
            return None
        return self.read(
            *(int(entries[0][field]) for field in ("shard", "offset", "n_tokens"))
        )

    def locate(
        self, partition_id: int, digests: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up digests in one index partition; return the matching indices and their entries."""
        empty_result = np.zeros(0, np.int64), np.zeros(0, INDEX_ENTRY_DTYPE)
        if self.manifest.index_files[partition_id] is None:
            return empty_result
        with _open_file(self.folder, self.manifest.index_files[partition_id]) as source:
            perfect_hash, entries_start = self._function(partition_id, source)
            slots = perfect_hash.numbers_of(digests)
            candidates = np.flatnonzero(slots >= 0)
            if not len(candidates):
                return empty_result
            min_slot = int(slots[candidates].min())
            max_slot = int(slots.max())
            num_bytes = (max_slot - min_slot + 1) * INDEX_ENTRY_DTYPE.itemsize
            data = source.read_at(
                num_bytes, entries_start + min_slot * INDEX_ENTRY_DTYPE.itemsize
            )
        entries = np.frombuffer(data, INDEX_ENTRY_DTYPE)[slots[candidates] - min_slot]
        is_match = entries["fingerprint"] == digests[candidates, 1]
        return candidates[is_match], entries[is_match]

    def read(self, shard: int, offset: int, n_tokens: int) -> np.ndarray:
        """Read a contiguous range of token ids from a shard. Raises if the file is truncated."""
        id_dtype = np.dtype(self.manifest.id_type)
        file_name = self.manifest.shard_files[shard]
        with _open_file(self.folder, file_name) as source:
            data = source.read_at(
                n_tokens * id_dtype.itemsize, offset * id_dtype.itemsize
            )
        if len(data) != n_tokens * id_dtype.itemsize:
            raise OSError(
                f"{file_name} in {self.folder} is shorter than its index says"
            )
        return np.frombuffer(data, id_dtype)

    def _function(
        self, partition_id: int, source: pa.NativeFile
    ) -> tuple[PerfectHash, int]:
        if partition_id not in self._functions:
            if len(self._functions) == _MAX_OPEN_PARTITIONS:
                del self._functions[next(iter(self._functions))]
            size = int.from_bytes(source.read_at(8, 0), "little")
            self._functions[partition_id] = (
                PerfectHash.from_bytes(source.read_at(size, 8)),
                8 + size,
            )
        return self._functions[partition_id]


def write_token_store(
    docs_df: DataFrame, folder: str, tokenizer: WordTokenizer
) -> None:
    """Tokenize every row, including the end id, into a new store. Raises if one already exists.

    A null or empty text is stored as just the end id, and other columns are ignored. Null ids sort
    last. Rows with a duplicate id are all stored, with copy numbers assigned in text hash order.
    Each task tokenizes and writes one range of ids, so the texts are shuffled only once.
    """
    spark = docs_df.sparkSession
    folder = files.qualify_path(spark, folder)
    if files.exists(spark, f"{folder}/manifest.json"):
        raise FileExistsError(f"{folder} already holds a token store")
    id_dtype = "<u2" if tokenizer.highest_id < 2**16 else "<u4"
    for subfolder in ("payload", "index"):
        files.make_folder(spark, f"{folder}/{subfolder}")

    with scratch_space(spark):
        locations_df = materialize(_write_shards(docs_df, folder, tokenizer, id_dtype))
        shard_stats = (
            locations_df.groupBy("shard", "file")
            .agg(F.sum("n_tokens"), count("*"))
            .collect()
        )
        numbered_df = add_running_sums(
            locations_df, ["doc_id"], ["shard", "offset"], {"copy": lit(1)}
        )
        keyed_df = materialize(
            numbered_df.withColumn("copy", col("copy") - 1).drop("file")
        )
        num_partitions = choose_num_groups(
            spark,
            sum(n_rows for *_, n_rows in shard_stats),
            _MIN_KEYS_PER_PARTITION,
            KEYS_PER_PARTITION,
        )
        index_files = dict(
            _add_key_digest(keyed_df, num_partitions)
            .groupBy("part")
            .applyInArrow(
                lambda keys: _write_index_partition(keys, folder),
                "part int, file string",
            )
            .collect()
        )
        keys_folder = f"keys/{uuid4().hex}"
        keyed_df.select("doc_id", "copy").write.parquet(f"{folder}/{keys_folder}")

    written_shards = {
        shard: (file, n_tokens) for shard, file, n_tokens, _ in shard_stats
    }
    all_shards = [
        written_shards.get(shard, (None, 0))
        for shard in range(max(written_shards, default=-1) + 1)
    ]
    manifest = Manifest(
        id_dtype,
        [file for file, _ in all_shards],
        arrays.sizes_to_offsets([n_tokens for _, n_tokens in all_shards])[:-1].tolist(),
        [index_files.get(partition_id) for partition_id in range(num_partitions)],
        keys_folder,
    )
    files.create_text_atomically(
        spark, f"{folder}/manifest.json", json.dumps(asdict(manifest))
    )


def read_token_store(
    spark: SparkSession, folder: str, keys_df: DataFrame | None = None
) -> DataFrame:
    """Read the token ids for the given keys, or for all stored keys by default.

    ``keys_df`` has ``doc_id`` and optionally ``copy``; keys not in the store are skipped. Returns
    ``doc_id``, ``copy``, ``start`` (the global token offset), ``n_tokens`` and ``ids`` (four
    little-endian bytes per token). Reads of adjacent documents are coalesced.
    """
    store = TokenStore(files.qualify_path(spark, folder))
    if keys_df is None:
        keys_path = f"{store.folder}/{store.manifest.keys_folder}"
        keys_df = spark.read.schema(_KEY_SCHEMA).parquet(keys_path)
    copy = coalesce("copy", lit(0)) if "copy" in keys_df.columns else lit(0)
    lookup_keys_df = keys_df.select(
        col("doc_id").cast("long"), copy.cast("long").alias("copy")
    ).distinct()
    locations_df = (
        _add_key_digest(lookup_keys_df, len(store.manifest.index_files))
        .repartition("part")
        .sortWithinPartitions("part")
        .mapInArrow(
            lambda batches: _lookup_locations(batches, store),
            f"{_KEY_SCHEMA}, {_LOCATION_SCHEMA}",
        )
    )
    offset_bucket = expr(f"offset div {_MAX_TOKENS_PER_READ}")
    return (
        locations_df.repartition(get_shuffle_partitions(spark), "shard", offset_bucket)
        .sortWithinPartitions("shard", "offset")
        .mapInArrow(
            lambda batches: _fetch_tokens(batches, store),
            f"{_KEY_SCHEMA}, start long, n_tokens long, ids binary",
        )
    )


def _write_shards(
    docs_df: DataFrame, folder: str, tokenizer: WordTokenizer, id_dtype: str
) -> DataFrame:
    """Write one shard per task and return the location of each document."""

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        shard = TaskContext.get().partitionId()
        encode = tokenizer.encoder()
        offset = 0
        file_name = f"payload/{shard:06d}-{uuid4().hex}.ids"
        with _create_file(folder, file_name) as sink:
            for batch in chain([first_batch], batches):
                sizes = arrays.byte_lengths(batch["text"])
                for chunk in arrays.iter_weighted_slices(sizes, arrays.CHUNK_BYTES):
                    ids = encode(batch["text"][chunk])
                    sink.write(
                        arrays.to_byte_array(ids).view(TOKEN_ID_DTYPE).astype(id_dtype)
                    )
                    doc_offsets = offset + arrays.sizes_to_offsets(
                        arrays.byte_lengths(ids) // TOKEN_ID_DTYPE.itemsize
                    )
                    offset = doc_offsets[-1]
                    yield pa.record_batch(
                        {
                            "doc_id": batch["doc_id"][chunk],
                            "file": pa.repeat(file_name, len(ids)),
                            "shard": np.full(len(ids), shard, np.int32),
                            "offset": doc_offsets[:-1],
                            "n_tokens": np.diff(doc_offsets),
                        }
                    )

    sort_keys = [asc_nulls_last("doc_id"), xxhash64("text")]
    # Exact duplicates are interchangeable, so salt them by source partition to reduce skew.
    source_partition = spark_partition_id().alias("origin")
    return (
        docs_df.select(
            col("doc_id").cast("long"), sanitized_text().alias("text"), source_partition
        )
        .repartitionByRange(*sort_keys, "origin")
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(write_shard, f"doc_id long, file string, {_LOCATION_SCHEMA}")
    )


def _add_key_digest(keys_df: DataFrame, num_partitions: int) -> DataFrame:
    """Add each key's 128-bit ``digest`` and index ``part``. Must match ``TokenStore.get``."""
    hex_digest = md5(concat_ws(":", "copy", "doc_id"))
    partition_id = (
        conv(substring(hex_digest, 1, 8), 16, 10).cast("long") % num_partitions
    )
    return keys_df.withColumns(
        {"digest": unhex(hex_digest), "part": partition_id.cast("int")}
    )


def _digests_to_uint64(digests: pa.Array) -> np.ndarray:
    return arrays.to_byte_array(digests).view("<u8").reshape(-1, 2)


def _write_index_partition(keys: pa.Table, folder: str) -> pa.Table:
    digests = _digests_to_uint64(keys["digest"].combine_chunks())
    perfect_hash = PerfectHash.build(digests)
    slots = perfect_hash.numbers_of(digests)
    entries = np.zeros(len(keys), INDEX_ENTRY_DTYPE)
    entries["fingerprint"][slots] = digests[:, 1]
    for field in ("shard", "offset", "n_tokens"):
        entries[field][slots] = keys[field].to_numpy()
    file_name = f"index/{keys['part'][0].as_py():06d}-{uuid4().hex}.mph"
    header = perfect_hash.to_bytes()
    with _create_file(folder, file_name) as sink:
        sink.write(len(header).to_bytes(8, "little") + header + entries.tobytes())
    return pa.table({"part": keys["part"][:1], "file": [file_name]})


def _lookup_locations(
    batches: Iterator[pa.RecordBatch], store: TokenStore
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        partition_ids = batch["part"].to_numpy()
        for start, end in pairwise(arrays.find_run_offsets(partition_ids).tolist()):
            keys = batch[start:end]
            indices, entries = store.locate(
                int(partition_ids[start]), _digests_to_uint64(keys["digest"])
            )
            matched_keys = {
                name: keys[name].take(indices) for name in ("doc_id", "copy")
            }
            locations = {name: entries[name].copy() for name in ("shard", "offset")}
            token_counts = entries["n_tokens"].astype(np.int64)
            yield pa.record_batch(
                {**matched_keys, **locations, "n_tokens": token_counts}
            )


def _fetch_tokens(
    batches: Iterator[pa.RecordBatch], store: TokenStore
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shards, offsets, token_counts = (
            batch[name].to_numpy() for name in ("shard", "offset", "n_tokens")
        )
        cumulative_gaps = offsets - arrays.sizes_to_offsets(token_counts)[:-1]
        run_offsets = arrays.find_run_offsets(
            shards, cumulative_gaps, offsets // _MAX_TOKENS_PER_READ
        )
        for start, end in pairwise(run_offsets.tolist()):
            shard, doc_offsets = int(shards[start]), arrays.sizes_to_offsets(
                token_counts[start:end]
            )
            ids = store.read(shard, int(offsets[start]), int(doc_offsets[-1])).astype(
                TOKEN_ID_DTYPE
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][start:end],
                    "copy": batch["copy"][start:end],
                    "start": store.manifest.shard_starts[shard] + offsets[start:end],
                    "n_tokens": token_counts[start:end],
                    "ids": [
                        ids[doc_start:doc_end].tobytes()
                        for doc_start, doc_end in pairwise(doc_offsets)
                    ],
                }
            )


def _resolve_file_system(folder: str) -> tuple[fs.FileSystem, str]:
    scheme, _, path = folder.partition(":")
    if not path or scheme == "file":
        return fs.LocalFileSystem(), path.removeprefix("//") or folder
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(path, '/:@')}"
    )


def _open_file(folder: str, file_name: str) -> pa.NativeFile:
    file_system, root = _resolve_file_system(folder)
    return file_system.open_input_file(f"{root}/{file_name}")


def _create_file(folder: str, file_name: str) -> pa.NativeFile:
    file_system, root = _resolve_file_system(folder)
    return file_system.open_output_stream(f"{root}/{file_name}")
