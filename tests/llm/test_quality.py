"""Tests for the quality rules against Python and SQL reference implementations."""

import re
from collections import Counter
from random import Random

import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import (
    assert_matches_sql,
    get_final_plan,
    sort_nulls_first,
    collect_rows,
    collect_sorted_rows,
    session_settings,
)
from tillbook.llm import queries
from tillbook.llm.quality import (
    QualityRules,
    apply_quality_rules,
    remove_frequent_lines,
)

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_metrics(text):
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


@pytest.mark.parametrize("folder", ["sample_dir", "odd_corpus", "empty_corpus"])
def test_job_matches_reference_sql(spark, request, folder):
    job = queries.quality_verdicts
    folder = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, folder), job, folder)


def test_metrics_match_reference_on_edge_case_and_repetitive_texts(spark):
    rng = Random(1)
    parts = ["a ", "b ", "a\n", "b\r\n", "\n"]
    rows = [
        *EDGE_CASE_ROWS,
        *((doc_id, "".join(rng.choices(parts, k=doc_id))) for doc_id in range(100)),
    ]
    result_df = apply_quality_rules(
        with_conflicting_columns(make_documents_df(spark, rows))
    )
    assert_conflicting_columns_preserved(result_df)
    expected = [(doc_id, *reference_metrics(text or "")) for doc_id, text in rows]
    assert collect_sorted_rows(
        result_df, "doc_id", *METRIC_COLUMNS
    ) == sort_nulls_first(expected)
    assert (True, True) not in collect_rows(result_df, "base_failed", "kept")


def test_removes_per_host_boilerplate_and_rejects_mostly_boilerplate_documents(spark):
    boilerplate = generate_text("notice", 30, line_words=30)
    rows = [
        (
            doc_id,
            f"Page  {doc_id} OF 9\n{generate_text(doc_id)}\n\n{boilerplate}",
            "en",
            "shop",
        )
        for doc_id in range(5)
    ]
    mostly_boilerplate = f"{boilerplate}\nlittle else"
    rows += [
        (5, mostly_boilerplate, "en", "shop"),
        (6, mostly_boilerplate, "en", "blog"),
    ]
    result_df = apply_quality_rules(make_documents_df(spark, rows))
    assert collect_sorted_rows(
        result_df, "doc_id", "text", "n_lines_removed", "depleted", "kept"
    ) == [
        *(
            (doc_id, f"{generate_text(doc_id)}\n", 2, False, True)
            for doc_id in range(5)
        ),
        (5, "little else", 1, True, False),
        (6, f"{boilerplate}\nlittle else", 0, False, True),
    ]


def test_line_frequency_counts_distinct_documents(spark):
    rows = [*[(1, "menu\n" * 9)] * 9, *((doc_id, "menu") for doc_id in (2, 3, None))]
    at_threshold_df = remove_frequent_lines(make_documents_df(spark, rows))
    above_threshold_df = remove_frequent_lines(
        make_documents_df(spark, [*rows, (4, "MENU")])
    )
    assert set(collect_rows(at_threshold_df, "n_lines_removed")) == {(0,)}
    assert (
        collect_sorted_rows(above_threshold_df, "n_lines_removed")
        == [(1,)] * 4 + [(9,)] * 9
    )


@pytest.mark.parametrize(
    ("rules", "left"),
    [
        (QualityRules(line_share=0.1), {"", "rare"}),
        (QualityRules(line_share=0.099), {""}),
        (QualityRules(line_share=0.5, line_ceiling=29), {""}),
    ],
)
def test_frequency_threshold_scales_with_host_size_up_to_ceiling(spark, rules, left):
    rows = [
        (doc_id, "common\nrare" if doc_id < 30 else "common") for doc_id in range(300)
    ]
    result_df = remove_frequent_lines(make_documents_df(spark, rows), rules)
    assert {text for (text,) in collect_rows(result_df, "text")} == left


def test_quality_verdicts_does_not_shuffle_text_column(spark, sample_dir):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_final_plan(queries.quality_verdicts(spark, sample_dir)).splitlines()
    exchange_inputs = [
        child for line, child in zip(plan, plan[1:]) if "Exchange" in line
    ]
    assert exchange_inputs
    assert not [line for line in exchange_inputs if re.search(r"[ \[]text#", line)]
