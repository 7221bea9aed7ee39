"""Corpus-wide passage deduplication using sliding windows of lines.

Uses only built-in Spark expressions. Only hashes and line numbers are grouped, and each window's
first occurrence is found with partial aggregation, so a passage shared by most documents costs one
row per task. The texts are shuffled at most once, to join them with the spans to remove.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    col,
    collect_set,
    count,
    forall,
    inline,
    isnull,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tillbook.llm.frames import (
    WHITESPACE,
    let,
    text_lines,
    sanitized_text,
    with_fields,
    apply_document_results,
    drop_line_spans,
)
from tillbook.operators.joins import skew_join
from tillbook.sources.workspace import materialize

# Windows are keyed by two 64-bit hashes, since a single hash would collide in a large corpus.
_WINDOW_HASH_COLUMNS = ["hash_a", "hash_b"]


def remove_repeated_windows(docs: DataFrame, window_size: int = 3) -> DataFrame:
    """Remove from ``text`` every run of ``window_size`` lines that occurs earlier in the corpus.

    Lines are split on ``\\n`` and compared with surrounding whitespace trimmed. Blank lines don't
    count towards a window and are removed only if they are inside a removed window. Occurrences are
    ordered by ``doc_id`` (nulls last) and then by line number, so duplicates within a document are
    also removed. Different texts with the same id are ordered by their hash. Rows with the same id
    and text are treated as one document and get the same result.

    Every row is returned, with ``n_lines_removed`` and an ``emptied`` flag that is true if removal
    left only whitespace. Texts with nothing to remove, including null texts and texts shorter than
    the window, are unchanged.
    """
    if window_size < 1:
        raise ValueError(f"a window needs at least one line, got {window_size}")
    content_hash = xxhash64(sanitized_text())
    # Hash in a separate select; alongside the generator it would be recomputed for every window.
    hashed = docs.select("doc_id", content_hash.alias("content"), "text")
    windows = materialize(
        hashed.select("doc_id", "content", inline(_hash_line_windows(window_size)))
    )
    position = struct(isnull("doc_id").alias("no_id"), "doc_id", "content", "first")
    duplicate_windows = (
        windows.groupBy(*_WINDOW_HASH_COLUMNS)
        .agg(F.min(position).alias("earliest"), count("*").alias("times"))
        .filter("times > 1")
    )
    duplicate_spans = (
        skew_join(windows, duplicate_windows, _WINDOW_HASH_COLUMNS)
        .filter(position != col("earliest"))
        .groupBy("doc_id", "content")
        .agg(sort_array(collect_set(struct("first", "last"))).alias("spans"))
    )
    return apply_document_results(
        docs, content_hash, duplicate_spans, _remove_duplicate_spans
    )


def _hash_line_windows(window_size: int) -> Column:
    """Return the hashes and the ``first`` and ``last`` line numbers of each window in a text."""

    def trim_and_number(line: Column, line_number: Column) -> Column:
        return struct(
            btrim(line, lit(WHITESPACE)).alias("line"), line_number.alias("number")
        )

    def build_window(non_blank_lines: Column, start: Column) -> Column:
        lines = [
            non_blank_lines[start + offset]["line"] for offset in range(window_size)
        ]
        return struct(
            *(xxhash64(lit(name), *lines).alias(name) for name in _WINDOW_HASH_COLUMNS),
            non_blank_lines[start]["number"].alias("first"),
            non_blank_lines[start + window_size - 1]["number"].alias("last"),
        )

    def build_all_windows(non_blank_lines: Column) -> Column:
        starts = when(
            size(non_blank_lines) >= window_size,
            sequence(lit(0), size(non_blank_lines) - window_size),
        )
        return transform(starts, lambda start: build_window(non_blank_lines, start))

    lines = transform(text_lines(), trim_and_number)
    return let(F.filter(lines, lambda entry: entry["line"] != ""), build_all_windows)


def _remove_duplicate_spans(docs: DataFrame, found: Column) -> DataFrame:
    spans = found["spans"]

    def build_result(text: Column, num_removed: Column, emptied: Column) -> Column:
        return struct(
            text.alias("text"),
            num_removed.cast("long").alias("n_lines_removed"),
            emptied.alias("emptied"),
        )

    def build_deduplicated_result(lines: Column, kept_lines: Column) -> Column:
        is_blank = forall(kept_lines, lambda line: btrim(line, lit(WHITESPACE)) == "")
        return build_result(
            array_join(kept_lines, "\n"), size(lines) - size(kept_lines), is_blank
        )

    deduplicated = let(
        text_lines(),
        lambda lines: let(
            drop_line_spans(lines, spans),
            lambda kept_lines: build_deduplicated_result(lines, kept_lines),
        ),
    )
    unchanged = build_result(col("text"), lit(0), lit(False))
    return with_fields(docs, when(spans.isNull(), unchanged).otherwise(deduplicated))
