"""Pack tokenized documents into as few fixed-size training sequences as possible.

Only documents longer than a sequence are split. Spark counts the pieces of each length, a bin
packing plan is built from those counts, and each piece is placed by its rank among pieces of the
same length. This packs the whole corpus globally without collecting any pieces to the driver.
"""

from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    crc32,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from tillbook.llm.bin_plan import BinGroup, plan_bins
from tillbook.llm.frames import concat_binary, get_temp_column_name, with_fields
from tillbook.llm.tokens import TOKEN_ID_DTYPE, WordTokenizer, tokenize
from tillbook.operators.ordered import add_running_sums
from tillbook.settings import get_shuffle_partitions
from tillbook.sources.workspace import materialize

SEQUENCE_TOKENS = 4_096

_LENGTH_BUCKET_KEYS = ["length", "share"]
_PLACEMENT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "each",
    "first_sequence",
    "first_offset",
)


def tokenize_and_chunk(
    docs: DataFrame, tokenizer: WordTokenizer, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize documents, including the end token, into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document),
    ``length``, ``ids_crc32`` and ``ids``; other columns are dropped. A null or empty text yields
    one single-token piece. Rows with a duplicate or null id are treated as ordinary documents.
    """
    if capacity < 1:
        raise ValueError(f"a sequence must hold at least one token, got {capacity}")
    id_bytes = TOKEN_ID_DTYPE.itemsize
    last_piece = expr(f"(length(ids) - 1) div {capacity * id_bytes}").cast("int")
    exploded_df = tokenize(docs.select("doc_id", "text"), tokenizer).select(
        "doc_id", "ids", explode(sequence(lit(0), last_piece)).alias("piece")
    )
    piece_ids = substring(
        "ids", col("piece") * capacity * id_bytes + 1, capacity * id_bytes
    )
    return exploded_df.withColumn("ids", piece_ids).select(
        "doc_id",
        "piece",
        (col("piece").cast("long") * capacity).alias("start"),
        expr(f"length(ids) div {id_bytes}").alias("length"),
        crc32("ids").alias("ids_crc32"),
        "ids",
    )


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add each piece's zero-based ``sequence_id`` and its ``offset``, contiguous from 0.

    Pieces require ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; any other length
    raises an error. Duplicate rows are placed separately. To avoid skew on common lengths, pieces
    of the same length are bucketed by a hash of ``doc_id`` and ``piece``, then ranked by bucket and
    by those two columns, which spreads the ranking over many tasks.
    """
    length = col("length").cast("long")
    num_buckets = get_shuffle_partitions(pieces.sparkSession)
    bucketed_df = materialize(
        pieces.select(
            when(length.between(1, capacity), length).otherwise(0).alias("length"),
            pmod(xxhash64("doc_id", "piece"), lit(num_buckets)).alias("share"),
            struct("*").alias("row"),
        )
    )
    bucket_sizes = materialize(bucketed_df.groupBy(*_LENGTH_BUCKET_KEYS).count())
    plan = plan_bins(
        dict(bucket_sizes.groupBy("length").sum("count").collect()), capacity
    )
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("share")
    ) - col("count")
    ranked_df = (
        add_running_sums(
            bucketed_df,
            _LENGTH_BUCKET_KEYS,
            ["row.doc_id", "row.piece"],
            {"place": lit(1)},
        )
        .join(bucket_sizes.withColumn("earlier", rank_offset), _LENGTH_BUCKET_KEYS)
        .withColumn("rank", expr("earlier + place - 1"))
        .join(
            broadcast(
                pieces.sparkSession.createDataFrame(_build_placement_table(plan))
            ),
            "length",
        )
        .filter("rank >= first_rank AND rank < end_rank")
    )
    placement = struct(
        expr("first_sequence + (rank - first_rank) div each").alias("sequence_id"),
        expr("first_offset + (rank - first_rank) % each * length").alias("offset"),
    )
    temp_col = get_temp_column_name(pieces)
    return with_fields(
        ranked_df.select("row.*", placement.alias(temp_col)), col(temp_col)
    ).drop(temp_col)


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return each ``sequence_id`` with its ``ids`` and its pieces' ``offsets`` and ``doc_ids``."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    return (
        packed_df.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            concat_binary(col("pieces.ids")).alias("ids"),
            col("pieces.offset").alias("offsets"),
            col("pieces.doc_id").alias("doc_ids"),
        )
    )


def _build_placement_table(plan: list[BinGroup]) -> pa.Table:
    """Build a table with one row per run in the plan, assigning it a rank range for its length.

    The plan has at most about three bin patterns per length, and a bin has fewer than
    ``sqrt(2 * capacity)`` runs, so the table size is bounded regardless of corpus size.
    """
    placements = []
    next_rank = Counter()
    first_sequence = 0
    for bin_group in plan:
        offset = 0
        for length, pieces_per_bin in bin_group.runs:
            first_rank = next_rank[length]
            next_rank[length] += pieces_per_bin * bin_group.count
            row = (
                length,
                first_rank,
                next_rank[length],
                pieces_per_bin,
                first_sequence,
                offset,
            )
            placements.append(dict(zip(_PLACEMENT_COLUMNS, row)))
            offset += pieces_per_bin * length
        first_sequence += bin_group.count
    return pa.Table.from_pylist(
        placements, pa.schema([(name, pa.int64()) for name in _PLACEMENT_COLUMNS])
    )
