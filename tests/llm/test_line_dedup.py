"""Tests for sliding-window line deduplication against Python and SQL reference implementations."""

from random import Random

import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import (
    assert_matches_sql,
    get_final_plan,
    sort_nulls_first,
    collect_rows,
    collect_sorted_rows,
)
from tillbook.llm import queries
from tillbook.llm.line_dedup import remove_repeated_windows


def reference_line_dedup(rows, window):
    seen, results = set(), []
    for doc_id, text in sorted(rows):
        lines, removed = text.split("\n"), set()
        non_blank = [
            (line_no, line.strip())
            for line_no, line in enumerate(lines)
            if line.strip()
        ]
        for start in range(len(non_blank) - window + 1):
            line_nos, contents = zip(*non_blank[start : start + window])
            if contents in seen:
                removed.update(range(line_nos[0], line_nos[-1] + 1))
            seen.add(contents)
        deduped = "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in removed
        )
        results.append(
            (doc_id, deduped, len(removed), bool(removed) and not deduped.strip())
        )
    return results


def run_line_dedup(spark, rows, window=3):
    result_df = remove_repeated_windows(make_documents_df(spark, rows), window)
    return collect_sorted_rows(
        result_df, "doc_id", "text", "n_lines_removed", "emptied"
    )


@pytest.mark.parametrize("folder", ["sample_dir", "empty_corpus"])
def test_job_matches_reference_sql(spark, request, folder):
    job = queries.deduplicated_lines
    folder = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, folder), job, folder)


def test_keeps_first_occurrence_and_merges_overlapping_windows(spark):
    rows = [
        (3, "x\na\nb\nc\nd\ny"),
        (1, "a\nb\nc\nd"),
        (2, "a\nb\nz\nc\nd"),
        (4, " a\r\n\nb\nc\n"),
    ]
    assert run_line_dedup(spark, rows) == [
        (1, "a\nb\nc\nd", 0, False),
        (2, "a\nb\nz\nc\nd", 0, False),
        (3, "x\ny", 4, False),
        (4, "", 4, True),
    ]


@pytest.mark.parametrize("window", [1, 3, 4])
def test_matches_reference_on_random_texts(spark, window):
    rng = Random(window)
    lines = ["a", "b", " b", "c\r", "d", "e", "ab", "", "\t"]
    rows = [
        (doc_id, "\n".join(rng.choices(lines, k=rng.randrange(16))))
        for doc_id in range(150)
    ]
    assert run_line_dedup(spark, rows, window) == reference_line_dedup(rows, window)


def test_handles_skewed_passage_and_very_long_document(spark):
    rows = [(doc_id, f"own {doc_id}\nhome\nabout\ncontact") for doc_id in range(3000)]
    rows.append((3000, "\n".join(f"{i}\nhome\nabout\ncontact" for i in range(40_000))))
    assert run_line_dedup(spark, rows) == reference_line_dedup(rows, 3)


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(spark):
    rows = [
        (None, "a\nb\nc\nn"),
        *[(7, "a\nb\nc")] * 2,
        *[(8, "a\nb\nc\nx")] * 2,
        (8, "p\nq\nr"),
    ]
    assert [row[:2] for row in run_line_dedup(spark, rows)] == [
        (None, "n"),
        (7, "a\nb\nc"),
        (7, "a\nb\nc"),
        (8, "p\nq\nr"),
        (8, "x"),
        (8, "x"),
    ]


def test_edge_case_rows_are_unchanged_and_plan_has_no_python_udfs(spark):
    result_df = remove_repeated_windows(
        with_conflicting_columns(make_documents_df(spark, EDGE_CASE_ROWS))
    )
    assert_conflicting_columns_preserved(result_df)
    assert collect_sorted_rows(result_df, "doc_id", "text") == sort_nulls_first(
        EDGE_CASE_ROWS
    )
    assert set(collect_rows(result_df, "n_lines_removed", "emptied")) == {(0, False)}
    assert not [
        node
        for node in ("Python", "Pandas", "InArrow")
        if node in get_final_plan(result_df)
    ]
