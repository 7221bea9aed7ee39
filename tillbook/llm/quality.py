"""Quality rules: per-document checks and per-host boilerplate removal.

Menus, footers and notices appear in many documents from the same host. These lines are detected by
counting documents per host and line hash, and documents that are mostly boilerplate are rejected.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_size,
    col,
    collect_set,
    count,
    least,
    length,
    lit,
    lower,
    posexplode,
    regexp_replace,
    sort_array,
    struct,
    trim,
    when,
    xxhash64,
    zeroifnull,
)

from tillbook.llm import arrays
from tillbook.llm.frames import (
    let,
    text_lines,
    sanitized_text,
    with_fields,
    apply_document_results,
    drop_line_spans,
)
from tillbook.operators.joins import skew_join
from tillbook.sources.workspace import materialize

# The characters that count as symbols.
SYMBOLS = "#*$%&|<>"

_METRICS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality rules.

    A text fails the per-document checks if it has fewer than ``min_words`` words, or if more than
    ``max_repeat_percent`` of its words are in repeated n-grams of ``repeat_window`` words.

    A line is removed if it appears in more than ``line_share`` of its host's documents. Regardless
    of host size, it is kept if it appears in at most ``line_floor`` documents, and removed if it
    appears in more than ``line_ceiling``. A text is flagged as depleted if the removed lines
    account for more than ``max_loss_percent`` of its characters.
    """

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    line_share: float = 0.002
    line_floor: int = 4
    line_ceiling: int = 1_000
    max_loss_percent: int = 50


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules(), host_col: str = "source"
) -> DataFrame:
    """Compute text metrics, remove each host's frequent lines, and add the ``kept`` flag.

    Returns every row, with the columns from ``compute_text_metrics`` (computed before line removal)
    and ``remove_frequent_lines``. A document is kept unless it is ``base_failed`` or ``depleted``.
    A null or empty text has no words and therefore fails; a value equal to a threshold passes.
    """
    cleaned_df = remove_frequent_lines(
        compute_text_metrics(docs, rules), rules, host_col
    )
    return cleaned_df.withColumn("kept", ~col("base_failed") & ~col("depleted"))


def compute_text_metrics(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add per-document metrics and a ``base_failed`` flag for texts that fail the checks on them.

    Words are split on ASCII whitespace. The metrics are ``n_words``, ``word_chars`` (code points in
    words), ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and
    ``n_repeat_words`` (words in any n-gram that occurs more than once). All are 0 for a null text.
    """
    ngram_size = rules.repeat_window
    metrics = arrays.map_text_chunks(
        lambda: lambda texts: _compute_metrics(texts, ngram_size), _METRICS_SCHEMA
    )
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    has_failed = (col("n_words") < rules.min_words) | is_repetitive
    return with_fields(docs, metrics).withColumn("base_failed", has_failed)


def remove_frequent_lines(
    docs: DataFrame, rules: QualityRules = QualityRules(), host_col: str = "source"
) -> DataFrame:
    """Remove each host's frequent lines from ``text``; add ``n_lines_removed`` and ``depleted``.

    Lines are compared after lowercasing, replacing each number with 0 and collapsing whitespace;
    blank lines are kept. Documents with a null host are grouped as one host, and rows with the same
    id, host and text count as one document. Texts with no removed lines, including null texts, are
    unchanged.

    All counts use partial aggregation over hashes, so skewed hosts and lines are handled safely.
    """
    content_hash = xxhash64(host_col, sanitized_text())
    metadata = {
        "content": content_hash,
        "host": col(host_col),
        "size": length("text").cast("long"),
    }
    lines_df = materialize(
        docs.select(
            "doc_id", "text", *(column.alias(name) for name, column in metadata.items())
        )
        .select("doc_id", *metadata, posexplode(text_lines()).alias("number", "line"))
        .withColumns({"hash": _line_hash(col("line")), "chars": length("line")})
        .drop("line")
    )

    def count_documents(df: DataFrame, keys: list[str], count_col: str) -> DataFrame:
        distinct_df = df.select(*keys, "doc_id", "content").distinct()
        return distinct_df.groupBy(*keys).agg(count("*").alias(count_col))

    host_sizes = count_documents(lines_df.filter("number = 0"), ["host"], "host_size")
    line_counts = count_documents(
        lines_df.filter("hash IS NOT NULL"), ["host", "hash"], "holders"
    )
    candidates = line_counts.filter(col("holders") > rules.line_floor)
    threshold = least(col("host_size") * rules.line_share, lit(rules.line_ceiling))
    joined_df = skew_join(candidates, host_sizes, "host", match_nulls=True)
    frequent_lines = joined_df.filter(col("holders") > threshold)
    span = struct(col("number").alias("first"), col("number").alias("last"), "chars")
    removed_chars = aggregate(
        "spans", lit(0).cast("long"), lambda acc, x: acc + x["chars"]
    )
    removals = (
        skew_join(
            lines_df, frequent_lines, ["host", "hash"], "left_semi", match_nulls=True
        )
        .groupBy("doc_id", "content", "size")
        .agg(sort_array(collect_set(span)).alias("spans"))
        .withColumn(
            "depleted", 100 * removed_chars > rules.max_loss_percent * col("size")
        )
    )
    return apply_document_results(docs, content_hash, removals, _remove_line_spans)


def _remove_line_spans(docs: DataFrame, found: Column) -> DataFrame:
    spans = found["spans"]
    cleaned_text = array_join(
        let(text_lines(), lambda lines: drop_line_spans(lines, spans)), "\n"
    )
    return docs.withColumns(
        {
            "text": when(spans.isNull(), col("text")).otherwise(cleaned_text),
            "n_lines_removed": zeroifnull(array_size(spans)).cast("long"),
            "depleted": found["depleted"].eqNullSafe(True),
        }
    )


def _line_hash(line: Column) -> Column:
    """Return the hash of the normalized line, or null for a blank line."""
    collapsed = trim(regexp_replace(line, r"[\t-\r]\s*| \s+", " "))
    normalized = lower(regexp_replace(collapsed, "[0-9]+", "0"))
    return when(line.rlike(r"\S"), xxhash64(normalized))


def _compute_metrics(texts: pa.Array, ngram_size: int) -> pa.StructArray:
    words, offsets = arrays.split_words(texts)
    return arrays.to_struct_array(
        n_words=np.diff(offsets),
        word_chars=arrays.sum_segments(pc.utf8_length(words).to_numpy(), offsets),
        n_symbols=pc.count_substring_regex(texts, f"[{SYMBOLS}]").cast(pa.int64()),
        n_dup_lines=_count_repeated_lines(texts),
        n_repeat_words=arrays.sum_segments(
            _flag_repeated_ngram_words(words, offsets, ngram_size), offsets
        ),
    )


def _count_repeated_lines(texts: pa.Array) -> np.ndarray:
    lines, offsets = arrays.flatten(pc.split_pattern(texts, "\n"))
    has_word = arrays.byte_lengths(pc.ascii_trim_whitespace(lines)) > 0
    keys = (
        arrays.offsets_to_segment_ids(offsets) << 32
        | lines.dictionary_encode().indices.to_numpy()
    )
    keys = np.sort(keys[has_word])
    return np.bincount(keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=len(texts))


def _flag_repeated_ngram_words(
    words: pa.Array, offsets: np.ndarray, ngram_size: int
) -> np.ndarray:
    """Flag the words of every n-gram that occurs more than once in the same text.

    N-grams are grouped by document, then the groups are refined one word at a time and singletons
    are dropped. The result is exact, and few candidates remain after the first few words.
    """
    word_ids = words.dictionary_encode().indices.to_numpy()
    starts = arrays.concat_ranges(
        offsets[:-1], np.maximum(np.diff(offsets) - ngram_size + 1, 0)
    )
    group_ids = arrays.offsets_to_segment_ids(offsets)[starts]
    for position in range(ngram_size):
        keys = group_ids << 32 | word_ids[starts + position]
        _, group_ids, group_sizes = np.unique(
            keys, return_inverse=True, return_counts=True
        )
        is_duplicate = group_sizes[group_ids] > 1
        starts = starts[is_duplicate]
        group_ids = group_ids[is_duplicate]
    in_repeated_ngram = np.zeros(len(words), bool)
    for position in range(ngram_size):
        in_repeated_ngram[starts + position] = True
    return in_repeated_ngram
