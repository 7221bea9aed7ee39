"""Tests for language identification on held-out texts."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    assert_conflicting_columns_preserved,
    make_documents_df,
    generate_text,
    read_rows,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import collect_rows, collect_sorted_rows
from tillbook.llm import language, queries

TRAINING_ROWS = [
    (None, generate_text(seed, lang=lang), lang)
    for lang in SYLLABLES
    for seed in range(25)
]


@pytest.fixture(scope="module")
def model(spark):
    unusable_rows = [(1, None, "xx"), (2, "123 ...", "yy"), (3, "no label", None)]
    return language.fit_language_model(
        make_documents_df(spark, TRAINING_ROWS + unusable_rows)
    )


def test_accuracy_on_held_out_sample_documents(spark, sample_dir):
    labels = dict(read_rows(sample_dir, "documents", "doc_id", "lang"))
    actual = collect_sorted_rows(queries.languages(spark, sample_dir))
    is_correct = [
        lang == labels[doc_id] for doc_id, held_out, lang, _ in actual if held_out
    ]
    assert len(actual) == len(labels) and len(is_correct) == pytest.approx(
        len(labels) / 4, rel=0.2
    )
    assert np.mean(is_correct) >= 0.99
    assert all(0 <= score <= 1 for *_, score in actual)


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [(doc_id, generate_text(doc_id), "en") for doc_id in range(30)]
    result_df = queries.languages(spark, write_corpus(tmp_path, documents=rows))
    held_out = dict(collect_rows(result_df, "doc_id", "held_out"))
    relabelled = [
        (doc_id, text, "fr" if held_out[doc_id] else lang)
        for doc_id, text, lang in rows
    ]
    rerun_df = queries.languages(spark, write_corpus(tmp_path, documents=relabelled))
    assert any(held_out.values()) and set(collect_rows(rerun_df, "lang_pred")) == {
        ("en",)
    }


def test_model_has_pairwise_classifiers_between_and_within_families(model):
    assert model.families == [["de", "en", "nl"], ["es", "fr"], ["ru"]]
    assert [
        len(classifier.weights) for classifier in [model.between, *model.within]
    ] == [3, 3, 1, 0]


def test_distinguishes_related_languages_in_short_texts(spark, model):
    seeds = range(50, 80)
    rows = [
        (seed, generate_text(seed, 12, lang).upper(), lang)
        for lang in SYLLABLES
        for seed in seeds
    ]
    actual = collect_rows(
        language.identify_language(make_documents_df(spark, rows), model),
        "lang",
        "lang_pred",
    )
    assert np.mean([lang == predicted for lang, predicted in actual]) >= 0.98


def test_scores_all_edge_case_rows_and_marks_texts_without_letters_undetermined(
    spark, model
):
    docs = with_conflicting_columns(
        make_documents_df(spark, EDGE_CASE_ROWS)
    ).withColumn("score", lit("replaced"))
    result_df = language.identify_language(docs, model)
    assert_conflicting_columns_preserved(result_df)
    predictions = collect_rows(result_df, "text", "lang_pred", "score")
    assert len(predictions) == len(EDGE_CASE_ROWS)
    for text, predicted, score in predictions:
        if any(map(str.isalpha, text or "")):
            assert predicted in SYLLABLES and 0 < score <= 1
        else:
            assert (predicted, score) == ("und", 0)


def test_predictions_are_independent_of_partitioning(spark, model):
    docs = make_documents_df(
        spark, [(seed, generate_text(seed, seed % 5, "de")) for seed in range(40)]
    )
    input_dfs = (docs.coalesce(1), docs.repartition(7))
    coalesced, repartitioned = (
        collect_sorted_rows(language.identify_language(df, model)) for df in input_dfs
    )
    assert coalesced == repartitioned


def test_training_sample_is_capped_and_deduplicated(spark):
    rows = [*TRAINING_ROWS, *[(0, "copied", "xx")] * 500]
    sample_df, languages = language._sample_per_language(
        make_documents_df(spark, rows), 10
    )
    assert dict(collect_rows(sample_df.groupBy("lang").count())) == {
        **dict.fromkeys(SYLLABLES, 10),
        "xx": 1,
    }
    assert languages == sorted([*SYLLABLES, "xx"])


def test_ties_resolve_to_lowest_class_index():
    predictions, confidence = language.OneVsOneClassifier(3, np.zeros((3, 2))).decide(
        np.ones((1, 2))
    )
    assert (predictions.tolist(), confidence.tolist()) == ([0], [0.5])


def test_all_texts_are_undetermined_without_labels(spark, odd_corpus, empty_corpus):
    assert set(
        collect_rows(queries.languages(spark, odd_corpus), "lang_pred", "score")
    ) == {("und", 0)}
    assert collect_rows(queries.languages(spark, empty_corpus)) == []
