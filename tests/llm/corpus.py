"""Helpers for building small test corpora. All texts are synthetic."""

import os
from functools import cache
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.support import arrow_to_tuples
from tillbook.llm.queries import WORD_VOCABULARY_FILE

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "labels": pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()}),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    ),
}

SYLLABLES = {
    "en": "the ing er an re on ly wh st ou tion sh".split(),
    "de": "der ung ein sch ge ich ver keit tz au be ü".split(),
    "nl": "der ing een sch ge ij ver heid aa oo be ui".split(),
    "fr": "le eau que ou ent é ai eur oi tre elle ç".split(),
    "es": "el ción que os ado ñ ue ll ar mente ez í".split(),
    "ru": "по ст ов на ен ко ра ли ть ый ж щ".split(),
}


def generate_text(seed, words=60, lang="en", line_words=12):
    """Generate a deterministic text of synthetic words that differs for each seed."""
    rng = Random(f"{lang} {seed}")
    word_list = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words)
    ]
    return "\n".join(
        " ".join(word_list[i : i + line_words]) for i in range(0, words, line_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two  WORDS\n",
    "it's they'RE we've 12345 3.14 !!! ... <|endoftext|> #*$%&|<>",
    "  leading and trailing   \n\n\n   space\u00a0no-break\u2003em\u2028sep\u0085next  ",
    "ÀÉÎ İstanbul ΟΔΟΣ straße e\u0301 \u0301alone 漢字かな 🙂👍🏽 \x00nul \x1cfile",
    "again and again " * 40,
    "a" * 20_001,
    generate_text("very long", words=120_000),
]

# (doc_id, text) rows: edge-case texts, duplicate rows, a duplicate id, null ids and int64 bounds.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    *[(50, generate_text("repeated"))] * 3,
    (51, generate_text("first of a shared id")),
    (51, generate_text("second of a shared id")),
    (None, generate_text("no id")),
    (None, None),
    (-(2**63), generate_text("lowest id")),
    (2**63 - 1, generate_text("highest id")),
]

# Names that collide with the operators' temporary columns.
CONFLICTING_COLUMNS = (
    "_work0 _WORK1 content count hash rank row spans document a.b".split()
)


def make_corpus_table(table_name, rows):
    schema = SCHEMAS[table_name]
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_documents_df(spark, rows):
    """Create a documents DataFrame from tuples; omitted trailing columns are null."""
    return spark.createDataFrame(make_corpus_table("documents", rows))


def write_corpus(data_dir, **tables):
    for name in SCHEMAS:
        pq.write_table(
            make_corpus_table(name, tables.get(name, [])), f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def read_rows(data_dir, table_name, *columns):
    return arrow_to_tuples(
        pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    )


def with_conflicting_columns(df):
    return df.withColumns({name: lit(f"my {name}") for name in CONFLICTING_COLUMNS})


def assert_conflicting_columns_preserved(df):
    actual = (
        df.select(*(f"`{name}`" for name in CONFLICTING_COLUMNS)).distinct().collect()
    )
    assert [tuple(row) for row in actual] == [
        tuple(f"my {name}" for name in CONFLICTING_COLUMNS)
    ]


@cache
def library_tokenizer():
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], WORD_VOCABULARY_FILE))
    )


def reference_token_ids(text):
    """Encode the full text in one ``tokenizers`` call and append the end-of-text token id."""
    return [*library_tokenizer().encode(text or "", add_special_tokens=False).ids, 1]
