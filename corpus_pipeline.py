"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output and the data directory. Its result is
written to Parquet and read back, so an executor failure never recomputes an earlier stage.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, struct

from tillbook.llm.frames import read_table
from tillbook.llm.language import UNDETERMINED, fit_language_model, identify_language
from tillbook.llm.line_dedup import remove_repeated_windows
from tillbook.llm.packing import tokenize_and_chunk, pack_pieces
from tillbook.llm.queries import load_word_tokenizer
from tillbook.llm.simhash import drop_near_duplicates
from tillbook.llm.toxicity import fit_toxicity_model, score_toxicity
from tillbook.sources import open_release
from tillbook.sources.workspace import new_scratch_path

MIN_LANGUAGE_SCORE = 0.5


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with an identified language and fill null ``lang`` values with the prediction.

    The model is trained on the labelled documents. Null texts and texts without letters are always
    dropped. If no document has a language label, all other documents are kept.
    """
    model = fit_language_model(docs)
    if not model.families:
        return docs.filter(col("text").rlike(r"\p{L}"))
    is_identified = (col("lang_pred") != UNDETERMINED) & (
        col("score") >= MIN_LANGUAGE_SCORE
    )
    identified_df = identify_language(_wrap_rows(docs), model).filter(is_identified)
    return _unwrap_rows(identified_df, lang=coalesce("document.lang", "lang_pred"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. If none is labelled toxic, all are kept."""
    model = fit_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    return _unwrap_rows(score_toxicity(_wrap_rows(docs), model).filter("predicted = 0"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate passages, recompute ``n_chars``, and drop documents left empty."""
    deduped_df = remove_repeated_windows(_wrap_rows(docs)).filter("NOT emptied")
    return _unwrap_rows(
        deduped_df, text=col("text"), n_chars=length("text").cast("long")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each group of near-duplicates."""
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and chunk the documents, then assign each piece a sequence and an offset."""
    return pack_pieces(tokenize_and_chunk(docs, load_word_tokenizer()))


PIPELINE_STAGES = [
    ("language_id", keep_identified),
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_copies),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed pieces.

    Each stage's output is published to ``out_dir`` as a table named after the stage, and the
    stage's intermediate tables are dropped.
    """
    docs = read_table(spark, sf_dir, "documents")
    output_dir = out_dir or new_scratch_path(spark, "corpus")
    for name, stage_fn in PIPELINE_STAGES:
        with open_release(spark, output_dir, output_dir) as (_, release):
            release.replace(name, stage_fn(spark, docs, sf_dir))
            docs = release.commit()[name]
    return docs


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Nest each row in a struct so operator outputs cannot overwrite columns of the same name."""
    return docs.select("doc_id", "text", struct("*").alias("document"))


def _unwrap_rows(df: DataFrame, **updates: Column) -> DataFrame:
    """Restore the original rows, applying ``updates`` only to columns in the original schema."""
    for name in updates.keys() & df.schema["document"].dataType.names:
        df = df.withColumn("document", col("document").withField(name, updates[name]))
    return df.select("document.*")
