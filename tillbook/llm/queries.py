"""Jobs that run each operator on a data directory with production settings.

The directory contains ``documents.parquet``, ``labels.parquet`` and ``embeddings.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    to_json,
)

from tillbook.llm import byte_bpe, language, neighbours, packing, sharding, toxicity
from tillbook.llm.frames import read_table
from tillbook.llm.line_dedup import remove_repeated_windows
from tillbook.llm.quality import apply_quality_rules
from tillbook.llm.simhash import find_near_duplicate_groups
from tillbook.llm.token_store import read_token_store, write_token_store
from tillbook.llm.tokens import WordTokenizer, get_vocabulary_path
from tillbook.sources.workspace import new_scratch_path

BYTE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
WORD_VOCABULARY_FILE = "word_bpe_49k.json"


def load_word_tokenizer(tokenizer_dir: str | None = None) -> WordTokenizer:
    """Load the tokenizer used for sequence packing and the token store."""
    return WordTokenizer.load(get_vocabulary_path(WORD_VOCABULARY_FILE, tokenizer_dir))


def nearest_neighbours(
    spark: SparkSession, data_dir: str, top: int = 10, query_step: int = 100
) -> DataFrame:
    """Find the nearest neighbours of each vector whose id is a multiple of ``query_step``."""
    vectors = read_table(spark, data_dir, "embeddings")
    index = neighbours.build_index(vectors, neighbours=top)
    return neighbours.search(
        index, vectors.filter(col("vec_id") % query_step == 0), top
    )


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each text; return its token count and digests of the ids and bytes."""
    vocabulary = byte_bpe.ByteVocabulary.load(
        get_vocabulary_path(BYTE_RANKS_FILE, tokenizer_dir)
    )
    return byte_bpe.encode(read_table(spark, data_dir, "documents"), vocabulary).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(btrim(to_json("ids").cast("binary"), lit(b"[]")), 256).alias("ids_sha256"),
        sha2(byte_bpe.decode("ids", vocabulary), 256).alias("decoded_sha256"),
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _is_in_fold(2, of=4)
    )
    model = language.fit_language_model(docs.filter("NOT held_out"))
    predictions = language.identify_language(docs, model)
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out a fifth of the labels from training."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    is_held_out = _is_in_fold(0, of=5)
    model = toxicity.fit_toxicity_model(docs, labels.filter(~is_held_out))
    scored_df = toxicity.score_toxicity(docs, model)
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each text the three-line windows that occur earlier in the corpus."""
    deduped_df = remove_repeated_windows(read_table(spark, data_dir, "documents"))
    return deduped_df.select("doc_id", "text", "n_lines_removed", "emptied")


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assign each document piece a position in a 4,096-token training sequence."""
    docs = read_table(spark, data_dir, "documents")
    return packing.pack_pieces(
        packing.tokenize_and_chunk(docs, load_word_tokenizer(tokenizer_dir)).drop("ids")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it is kept after boilerplate removal."""
    return apply_quality_rules(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "n_lines_removed",
        "depleted",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def sharded_documents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, shards: int = 64
) -> DataFrame:
    """Write the documents as shards and read them back with their slot and shard."""
    sharded_df = sharding.assign_shards(
        read_table(spark, data_dir, "documents"), shards
    )
    return sharding.write_shards(
        sharded_df, out_dir or new_scratch_path(spark, "shards")
    )


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write a token store and read back each document's offset, token count and checksum."""
    store_dir = out_dir or new_scratch_path(spark, "tokens")
    docs = read_table(spark, data_dir, "documents")
    write_token_store(docs, store_dir, load_word_tokenizer(tokenizer_dir))
    stored_df = read_token_store(spark, store_dir)
    return stored_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def _is_in_fold(fold: int, of: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold`` among ``of`` equal folds; false if null."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
