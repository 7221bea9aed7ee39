"""DataFrame and column helpers shared by several operators.

Result columns are added to documents without affecting, or colliding with, their other columns.
"""

import math
from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_join,
    array_prepend,
    coalesce,
    col,
    explode,
    flatten,
    floor,
    lit,
    log2,
    make_valid_utf8,
    pmod,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tillbook.settings import get_shuffle_partitions

WHITESPACE = " \t\n\v\f\r"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet, including any extra columns."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def sanitized_text() -> Column:
    """Return the ``text`` column, replacing null with "" and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8("text"), lit(""))


def text_lines() -> Column:
    """Split the ``text`` column into lines. An empty text yields one empty line."""
    return split(sanitized_text(), "\n")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, avoiding recomputation per array element."""
    return transform(array(value), lambda bound: body(bound))[0]


def get_temp_column_name(rows: DataFrame) -> str:
    """Return a temporary column name that does not collide with an existing column."""
    existing_names = {name.lower() for name in rows.columns}
    return next(
        name for suffix in count() if (name := f"_work{suffix}") not in existing_names
    )


def with_fields(rows: DataFrame, result: Column) -> DataFrame:
    """Add each field of a struct as a column, replacing any existing column of the same name.

    The struct is produced by a generator (``explode``), so a downstream filter on a field does not
    recompute it, while filters on other columns are still pushed down to the scan.
    """
    temp_col = get_temp_column_name(rows)
    rows = rows.withColumn(temp_col, explode(array(result)))
    fields = rows.schema[temp_col].dataType.names
    return rows.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def apply_document_results(
    docs: DataFrame,
    content_hash: Column,
    results: DataFrame,
    apply_fn: Callable[[DataFrame, Column], DataFrame],
) -> DataFrame:
    """Left join ``results`` to the documents and transform them with ``apply_fn``.

    ``apply_fn`` receives each document's matching row as a struct, or null if there is none.
    ``results`` must have at most one row per ``doc_id`` and ``content``, a hash that distinguishes
    documents sharing an id. ``content_hash`` is computed before the join, so the text is not
    shuffled unless it is needed downstream.
    """
    hash_col = get_temp_column_name(docs)
    hashed = docs.withColumn(hash_col, content_hash)
    result_col = get_temp_column_name(hashed)
    result = col(result_col)
    join_condition = col("doc_id").eqNullSafe(result["doc_id"]) & (
        col(hash_col) == result["content"]
    )
    joined = hashed.join(
        results.select(struct("*").alias(result_col)), join_condition, "left"
    )
    return apply_fn(joined, result).drop(hash_col, result_col)


def drop_line_spans(lines: Column, spans: Column) -> Column:
    """Return the lines not covered by any of the ``spans``, in linear time.

    Spans are structs of ``first`` and ``last`` line numbers, and both must be ascending across the
    array. Spans may overlap: only the gaps between one span's end and the next one's start are kept.
    """
    starts = array_prepend(transform(spans, lambda span: span["last"] + 1), 0)
    ends = array_append(
        transform(spans, lambda span: span["first"] - 1), size(lines) - 1
    )
    gaps = zip_with(
        starts, ends, lambda start, end: when(start <= end, sequence(start, end))
    )
    return transform(flatten(array_compact(gaps)), lambda index: lines[index])


def concat_binary(parts: Column) -> Column:
    """Concatenate an array of binary values. The casts change only the type, never the bytes."""
    return array_join(parts.cast("array<string>"), "").cast("binary")


def choose_num_groups(
    spark: SparkSession, rows: int, min_rows: int, max_rows: int
) -> int:
    """Return the shuffle partition count, clamped for ``min_rows`` to ``max_rows`` rows per group."""
    return max(
        1,
        math.ceil(rows / max_rows),
        min(get_shuffle_partitions(spark), rows // min_rows),
    )


def keep_most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """Keep at most ``limit`` rows with the highest ``n``. Ties are kept or dropped together.

    The threshold comes from a histogram with a few hundred buckets, because a sort with a limit
    would send ``limit`` rows from every partition to a single task.
    """
    bucket = floor(8 * log2("n"))
    cumulative_rows = 0
    for bucket_id, num_rows in sorted(
        counts.groupBy(bucket).count().collect(), reverse=True
    ):
        cumulative_rows += num_rows
        if cumulative_rows > limit:
            return counts.filter(bucket > bucket_id)
    return counts


def sample_by_hash(rows: DataFrame, num_rows: int, sample_size: int) -> DataFrame:
    """Keep the ``sample_size`` rows with the lowest hashes, out of ``num_rows`` distinct rows.

    Rows are prefiltered to about twice the sample size, so few reach the task that sorts them.
    """
    hash_fraction = pmod(xxhash64(*rows.columns), lit(1 << 52)) / (1 << 52)
    return (
        rows.filter(hash_fraction * num_rows < 2 * sample_size + 100)
        .orderBy(hash_fraction)
        .limit(sample_size)
    )
