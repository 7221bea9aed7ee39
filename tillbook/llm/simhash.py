"""Near-duplicate detection with SimHash fingerprints.

Fingerprints are deduplicated before comparison, and their 64 bits are split into ``radius + 2``
bands. Two fingerprints within the Hamming radius match in at least two bands, so only those that
share a pair of bands are compared (Manku, Jain and Das Sarma, WWW 2007), using bit slicing.
Each task emits a spanning forest rather than every edge it finds, so the output for a dense group
of near duplicates is linear in the size of the group.
"""

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    ceil,
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    expr,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    xxhash64,
)

from tillbook.llm import arrays
from tillbook.llm.bit_slices import MAX_RADIUS, iter_pairs_within_radius
from tillbook.llm.frames import (
    get_temp_column_name,
    sanitized_text,
    with_fields,
    apply_document_results,
)
from tillbook.operators.components import connected_components
from tillbook.operators.joins import skew_join
from tillbook.settings import get_shuffle_partitions
from tillbook.sources.workspace import materialize

SHINGLE_WORDS = 4
HAMMING_RADIUS = 4
SEED = 42

# Larger buckets are hash-partitioned into parts of about this size; each tile compares two parts.
PARTITION_ROWS = 16_384

_TILE_KEYS = ["mask", "bits", "tile"]


def add_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add each text's ``fingerprint``: the bits set in over half of its shingles' XXH64 hashes.

    Text is ASCII-lowercased and split on ASCII whitespace. A shingle is ``shingle_words``
    consecutive words joined by spaces. A shorter text forms a single shingle, and a text with no
    words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError(f"a shingle needs at least one word, got {shingle_words}")
    fingerprint = arrays.map_text_chunks(
        lambda: lambda texts: _compute_fingerprints(texts, shingle_words), "long"
    )
    return with_fields(docs, struct(fingerprint.alias("fingerprint")))


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = HAMMING_RADIUS
) -> DataFrame:
    """Return only the ``doc_id``, ``fingerprint`` and ``component_id`` of each row.

    Documents are linked if their fingerprints differ in at most ``radius`` bits, and each connected
    component is labelled with its smallest id. Null and empty texts are linked like any other.
    Null ids are ignored when labelling, so ``component_id`` is null only if all its ids are null.
    """
    fingerprints = materialize(
        add_fingerprints(docs.select("doc_id", "text"), shingle_words).drop("text")
    )
    return _add_component_min(fingerprints, "doc_id", radius).withColumnRenamed(
        "least", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = HAMMING_RADIUS
) -> DataFrame:
    """Keep one row, with all its columns, per component of ``find_near_duplicate_groups``.

    The row with the smallest id is kept, with nulls last. Ties are broken by the lowest text hash,
    and then arbitrarily.
    """
    content_hash = xxhash64(sanitized_text())
    row_key = struct(
        isnull("doc_id").alias("no_id"), "doc_id", content_hash.alias("content")
    )
    keyed_df = docs.select(row_key.alias("identity"), "text")
    fingerprints = materialize(add_fingerprints(keyed_df, shingle_words).drop("text"))
    canonical_df = _add_component_min(fingerprints, "identity", radius).filter(
        "identity = least"
    )
    canonical_counts = materialize(
        canonical_df.groupBy("identity.doc_id", "identity.content").count()
    )

    def deduplicate_canonical_rows(df: DataFrame, match: Column) -> DataFrame:
        unique_df = df.filter(match["count"] == 1)
        duplicates_df = df.filter(match["count"] > 1)
        if canonical_counts.filter("count > 1").isEmpty():
            return unique_df
        temp_col = get_temp_column_name(df)
        return unique_df.union(
            duplicates_df.withColumn(temp_col, match)
            .dropDuplicates([temp_col])
            .drop(temp_col)
        )

    return apply_document_results(
        docs, content_hash, canonical_counts, deduplicate_canonical_rows
    )


def link_fingerprints(
    fingerprints: DataFrame,
    radius: int = HAMMING_RADIUS,
    part_rows: int = PARTITION_ROWS,
) -> DataFrame:
    """Return ``node``/``neighbour`` edges with the same connectivity as all pairs within ``radius``.

    ``fingerprints`` must have one row per distinct ``fingerprint``.
    """
    if not 0 <= radius <= MAX_RADIUS:
        raise ValueError(f"the radius must be between 0 and {MAX_RADIUS}, got {radius}")
    bands = [
        sum(1 << bit for bit in range(band, 64, radius + 2))
        for band in range(radius + 2)
    ]
    masks = np.array(
        [band_a | band_b for band_a, band_b in combinations(bands, 2)], np.uint64
    )
    mask = explode(
        array(*(lit(signed).cast("long") for signed in masks.view(np.int64)))
    )
    keyed_df = fingerprints.select("fingerprint", mask.alias("mask"))
    keyed_df = keyed_df.withColumn("bits", expr("fingerprint & mask"))

    part_counts = keyed_df.groupBy("mask", "bits").agg(
        ceil(count("*") / part_rows).alias("parts")
    )
    joined_df = skew_join(
        keyed_df, materialize(part_counts.filter("parts > 1")), ["mask", "bits"], "left"
    )
    own_part = pmod(xxhash64("fingerprint"), col("parts"))
    other_parts = array_remove(sequence(lit(0), col("parts") - 1), own_part)
    tiles = transform(
        other_parts,
        lambda part: least(own_part, part) * 2**32 + greatest(own_part, part),
    )
    return (
        joined_df.select(
            "fingerprint", "mask", "bits", explode_outer(tiles).alias("tile")
        )
        .fillna(0, ["tile"])
        .repartition(get_shuffle_partitions(fingerprints.sparkSession), *_TILE_KEYS)
        .sortWithinPartitions(*_TILE_KEYS, "fingerprint")
        .mapInArrow(
            lambda batches: _link_tiles(batches, radius), "node long, neighbour long"
        )
    )


def _add_component_min(fingerprints: DataFrame, column: str, radius: int) -> DataFrame:
    """Add ``least``, the minimum of ``column`` over each row's connected component."""
    distinct_df = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(column).alias("least"))
    )
    components = connected_components(link_fingerprints(distinct_df, radius))
    labels = components.selectExpr("node AS fingerprint", "lowest_node")
    members = materialize(distinct_df.join(labels, "fingerprint"))
    component_mins = members.groupBy("lowest_node").agg(F.min("least").alias("linked"))
    linked_df = skew_join(members.drop("least"), component_mins, "lowest_node")
    resolved_df = distinct_df.join(linked_df, "fingerprint", "left")
    min_value = coalesce("linked", "least").alias("least")
    return skew_join(
        fingerprints, resolved_df.select("fingerprint", min_value), "fingerprint"
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words, offsets = arrays.split_words(pc.ascii_lower(texts))
    joined = arrays.join_segments(words.cast(pa.binary()), [0, len(words)], " ")[
        0
    ].as_py()
    word_starts = arrays.sizes_to_offsets(arrays.byte_lengths(words) + 1)
    word_counts = np.diff(offsets)
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    shingle_starts = arrays.concat_ranges(offsets[:-1], shingle_counts)
    shingle_ends = np.minimum(
        shingle_starts + shingle_words, np.repeat(offsets[1:], shingle_counts)
    )
    spans = zip(word_starts[shingle_starts].data, (word_starts[shingle_ends] - 1).data)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[start:end], SEED) for start, end in spans), "<u8"
    )

    # Deriving bit counts from per-byte histograms takes 8 passes over the hashes instead of 64.
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1
    ).astype(float)
    bin_offsets = (
        arrays.offsets_to_segment_ids(arrays.sizes_to_offsets(shingle_counts)) * 256
    )
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=len(texts) * 256).reshape(-1, 256)
        @ byte_to_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return pa.array(
        np.packbits(2 * np.hstack(bit_counts) > shingle_counts[:, None]).view("<i8")
    )


def _link_tiles(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Yield edges for rows sorted by tile, buffering each batch's last tile until it is complete."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        last_tile_start = int(_get_tile_bounds(rows)[-2])
        yield _build_spanning_forest(rows[:last_tile_start], radius)
        pending = [rows[last_tile_start:]]
    for rows in pending:
        yield _build_spanning_forest(rows, radius)


def _get_tile_bounds(batch: pa.RecordBatch) -> np.ndarray:
    return arrays.find_run_offsets(*(batch[name].to_numpy() for name in _TILE_KEYS))


def _build_spanning_forest(batch: pa.RecordBatch, radius: int) -> pa.RecordBatch:
    """Link each fingerprint to the first one in its component within the tile, using union-find."""
    fingerprints = batch["fingerprint"].to_numpy()
    roots = np.arange(len(fingerprints))
    for left, right in iter_pairs_within_radius(
        fingerprints.view(np.uint64), _get_tile_bounds(batch), radius
    ):
        while (unmerged := roots[left] != roots[right]).any():
            left = roots[left[unmerged]]
            right = roots[right[unmerged]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := roots[roots]) != roots).any():
                roots = grandparents
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    return pa.record_batch(
        {"node": fingerprints[non_roots], "neighbour": fingerprints[roots[non_roots]]}
    )
