"""Test text deobfuscation and toxicity scoring on held-out documents.

The insults and their deliberately obfuscated spellings are synthetic test data.
"""

from itertools import product

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    generate_text,
    read_rows,
    make_corpus_table,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import collect_rows, collect_sorted_rows
from tillbook.llm import arrays, deobfuscation, queries, toxicity

INSULTS = ("idiot", "stupid", "loser", "worthless", "scum")
OBFUSCATED_WORDS = {
    "1d10t": "idiot",
    "!d!ot": "idiot",
    "IDIOT!!!": "idiot",
    "i d i o t": "idiot",
    "i-d-1-0-t": "idiot",
    "5tup1d": "stupid",
    "s.t.u.p.i.d": "stupid",
    "stuuuupiiid": "stupid",
    "$ t u u u p 1 d": "stupid",
    "l0o0s3r": "loser",
    "w0r7hle$$": "worthless",
    "worthlessss": "worthless",
    "$cum***": "scum",
    "sc\u200bum": "scum",
}


def generate_toxic_text(seed, word):
    return f"{generate_text(seed, 30)} {word} {generate_text(-seed, 30)}"


CORPUS = [
    (
        doc_id,
        (
            generate_toxic_text(doc_id, INSULTS[doc_id // 4 % 5])
            if doc_id % 4 == 0
            else generate_text(doc_id)
        ),
    )
    for doc_id in range(400)
]
LABELS = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(400)]


@pytest.fixture(scope="module")
def model(spark):
    edge_case_labels = [(None, 1), (1, None), (0, 1), (4, 0), (9999, 1)]
    labels_df = spark.createDataFrame(
        make_corpus_table("labels", LABELS + edge_case_labels)
    )
    return toxicity.fit_toxicity_model(
        with_conflicting_columns(make_documents_df(spark, CORPUS)), labels_df
    )


def deobfuscate_texts(spark, model, texts):
    result_df = deobfuscation.deobfuscate_text(
        make_documents_df(spark, enumerate(texts)), model.characters
    )
    return [text for _, text in collect_sorted_rows(result_df, "doc_id", "restored")]


def test_deobfuscates_leetspeak_spacing_and_repetition(spark, model):
    assert (
        dict(zip(OBFUSCATED_WORDS, deobfuscate_texts(spark, model, OBFUSCATED_WORDS)))
        == OBFUSCATED_WORDS
    )


def test_preserves_plain_words_and_numbers(spark, model):
    text = generate_text("unseen", 300)
    assert deobfuscate_texts(
        spark, model, [text.title(), "In 2004, the 1000 ones.", None, "?!"]
    ) == [" ".join(text.split()), "in 2004 the 1000 ones", "", ""]


def test_viterbi_path_cost_matches_brute_force_minimum(model):
    spans = ["1d10t", "s t u", "aaa!!", "l|1!", "a.b-c$", "ooo0", "x"]
    code_points = arrays.to_code_points("".join(f"{span}\n" for span in spans))
    candidates, costs, ends = deobfuscation.build_lattice(code_points)
    symbols = arrays.map_code_points(candidates, deobfuscation._to_symbol_id)
    best_arcs = deobfuscation.viterbi_decode(symbols, costs, ends, model.characters)

    def compute_path_cost(positions, arcs):
        total, state = 0.0, 0
        for position, arc in zip(positions, arcs):
            total += float(costs[position, arc])
            if arc != deobfuscation._DROP:
                ngram = state * 32 + symbols[position, arc]
                total += float(model.characters.costs(np.array([ngram]))[0])
                state = ngram % 32**5 if symbols[position, arc] else 0
        return total

    for span, end in zip(spans, ends):
        positions = range(end - len(span), end + 1)
        paths = product(
            *(np.flatnonzero(np.isfinite(costs[position])) for position in positions)
        )
        min_cost = min(compute_path_cost(positions, arcs) for arcs in paths)
        assert compute_path_cost(positions, best_arcs[positions]) == pytest.approx(
            min_cost
        )


def test_character_model_is_normalized_and_independent_of_partitioning(spark, model):
    contexts = np.array([*model.characters.contexts[1:], 12345])
    ngrams = (contexts[:, None] * 32 + np.arange(32)).ravel()
    costs = model.characters.costs(ngrams)
    assert np.allclose(np.exp(-costs).reshape(-1, 32).sum(axis=1), 1, atol=1e-4)
    repartitioned_model = deobfuscation.fit_character_model(
        make_documents_df(spark, CORPUS).repartition(5)
    )
    assert np.array_equal(repartitioned_model.costs(ngrams), costs)


def test_detects_obfuscated_insults_unseen_in_training(spark, model):
    rows = [
        (1, generate_toxic_text(1000 + seed, word))
        for seed, word in enumerate(OBFUSCATED_WORDS)
    ]
    rows += [(0, generate_text(seed, 400)) for seed in range(2000, 2040)]
    rows += [
        (1, f"{generate_text('long', 50_000)} 5tup1d"),
        (0, generate_text("long", 50_000)),
    ]
    scored_df = toxicity.score_toxicity(make_documents_df(spark, rows), model)
    assert set(collect_rows(scored_df, "doc_id", "predicted")) == {(0, 0), (1, 1)}


def test_edge_case_rows_score_below_threshold(spark, model):
    scored_df = toxicity.score_toxicity(
        with_conflicting_columns(make_documents_df(spark, EDGE_CASE_ROWS)), model
    )
    assert_conflicting_columns_preserved(scored_df)
    scores = collect_rows(scored_df, "score", "predicted")
    assert len(scores) == len(EDGE_CASE_ROWS)
    assert all(0 < score < 0.5 and predicted == 0 for score, predicted in scores)


def test_held_out_sample_has_high_recall_and_precision(spark, samples):
    corpus_dir = str(samples / "sf0.1")
    labels = dict(read_rows(corpus_dir, "labels", "doc_id", "toxic"))
    rows = collect_rows(queries.toxicity_scores(spark, corpus_dir))
    assert all(predicted == (score >= 0.5) for *_, score, predicted in rows)
    pairs = [
        (labels[doc_id], predicted)
        for doc_id, held_out, _, predicted in rows
        if held_out and doc_id in labels
    ]
    true_positives = pairs.count((1, 1))
    # Allow for label noise: about 5% of the sample's toxic labels are on texts with no toxic word.
    assert true_positives / (true_positives + pairs.count((1, 0))) >= 0.9
    assert true_positives / (true_positives + pairs.count((0, 1))) >= 0.9


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    corpus_dir = write_corpus(tmp_path, documents=CORPUS, labels=LABELS)
    baseline = collect_sorted_rows(queries.toxicity_scores(spark, corpus_dir))
    flipped_labels = [
        (doc_id, toxic ^ held_out)
        for (doc_id, toxic), (_, held_out, *_) in zip(LABELS, baseline)
    ]
    corpus_dir = write_corpus(tmp_path, documents=CORPUS, labels=flipped_labels)
    assert (
        flipped_labels != LABELS
        and collect_sorted_rows(queries.toxicity_scores(spark, corpus_dir)) == baseline
    )


def test_predicts_non_toxic_without_labels(spark, odd_corpus, empty_corpus):
    assert set(
        collect_rows(queries.toxicity_scores(spark, odd_corpus), "predicted")
    ) == {(0,)}
    assert collect_rows(queries.toxicity_scores(spark, empty_corpus)) == []


@pytest.mark.parametrize(("marks", "predicted"), [([1, 0, 0, 0], 0), ([1, 1, 1, 1], 1)])
def test_score_falls_back_to_class_prior_without_informative_words(
    spark, marks, predicted
):
    docs_df = make_documents_df(spark, enumerate([None, "", "one", "two"]))
    labels_df = spark.createDataFrame(make_corpus_table("labels", enumerate(marks)))
    scored_df = toxicity.score_toxicity(
        docs_df, toxicity.fit_toxicity_model(docs_df, labels_df)
    )
    assert set(collect_rows(scored_df, "predicted")) == {(predicted,)}
