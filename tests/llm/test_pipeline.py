"""End-to-end tests for the five-stage pipeline on a corpus with a known case for each stage.

The insult and its obfuscated spelling are synthetic test data.
"""

import numpy as np

import corpus_pipeline
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    reference_token_ids,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import collect_rows
from tillbook.llm.frames import read_table
from tillbook.sources.workspace import materialize


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    long_line = generate_text("one line", 3000, line_words=3000)
    texts = {
        doc_id: generate_text(doc_id, lang=("en", "fr")[doc_id % 2])
        for doc_id in range(60)
    }
    texts |= {doc_id: f"{generate_text(doc_id)} idiot" for doc_id in range(100, 120, 2)}
    texts |= {
        200: "12345 !!!",
        202: None,
        204: f"{generate_text(204)} 1 d 1 0 t",
        206: texts[0],
    }
    texts |= {
        208: f"{texts[2]}\n{generate_text(208)}",
        210: long_line,
        212: f"{long_line} more",
    }
    rows = [
        (
            doc_id,
            text,
            None if doc_id == 1 else ("en", "fr")[doc_id % 2],
            "web",
            len(text or ""),
        )
        for doc_id, text in texts.items()
    ]
    labels = [(doc_id, int(doc_id >= 100)) for doc_id in texts if doc_id < 200]
    data_dir = write_corpus(tmp_path, documents=rows, labels=labels)

    docs = read_table(spark, data_dir, "documents").selectExpr("*", "'mine' score")
    docs = with_conflicting_columns(docs)
    input_dtypes = docs.dtypes
    remaining_ids = set(texts)
    dropped_by_stage = []
    for _, stage_fn in corpus_pipeline.PIPELINE_STAGES[:-1]:
        docs = materialize(stage_fn(spark, docs, data_dir))
        output_ids = {doc_id for (doc_id,) in collect_rows(docs, "doc_id")}
        assert docs.dtypes == input_dtypes
        dropped_by_stage.append(remaining_ids - output_ids)
        remaining_ids = output_ids
    assert dropped_by_stage == [{200, 202}, {*range(100, 120, 2), 204}, {206}, {212}]
    assert_conflicting_columns_preserved(docs)
    assert set(collect_rows(docs, "score")) == {("mine",)}
    assert collect_rows(docs.filter("doc_id = 1"), "lang") == [("fr",)]
    assert collect_rows(docs.filter("doc_id = 208"), "text", "n_chars") == [
        (generate_text(208), len(generate_text(208)))
    ]

    tokens_by_doc = dict.fromkeys(remaining_ids, b"")
    for doc_id, ids in collect_rows(
        corpus_pipeline.run(spark, data_dir).orderBy("piece"), "doc_id", "ids"
    ):
        tokens_by_doc[doc_id] += ids
    assert {
        doc_id: np.frombuffer(ids, "<u4").tolist()
        for doc_id, ids in tokens_by_doc.items()
    } == {
        doc_id: reference_token_ids(text)
        for doc_id, text in collect_rows(docs, "doc_id", "text")
    }


def test_handles_unlabelled_edge_case_rows(spark, odd_corpus):
    first_pieces = collect_rows(
        corpus_pipeline.run(spark, odd_corpus).filter("piece = 0"), "doc_id"
    )
    expected = {0: 0, 1: 0, 3: 1, 10: 1, 50: 1, 51: 2, None: 1}
    assert {doc_id: first_pieces.count((doc_id,)) for doc_id in expected} == expected


def test_empty_corpus_produces_no_pieces(spark, empty_corpus):
    packed_df = corpus_pipeline.run(spark, empty_corpus)
    assert collect_rows(packed_df) == []
    assert {"doc_id", "sequence_id", "offset", "ids"} <= set(packed_df.columns)
