"""Corpus pipeline tests. All data is synthetic, including the toxic word and benchmark item."""

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tallygate.llm.tokens import Encoding, vocabulary_path
from tests.llm.support import (
    EDGE_CASE_ROWS,
    generate_text,
    reference_token_ids,
    unpack_token_ids,
    with_conflicting_columns,
)
from tests.support import make_arrow_table, to_multiset, make_dataframe

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
FOOTER = generate_text(12, 1_000)
ITEM = generate_text(15, 1_001)
CLEAN_DOCUMENTS = {
    doc_id: f"{generate_text(40, doc_id)}\n{generate_text(40, doc_id + 500)}"
    for doc_id in range(100)
}
BAD_DOCUMENTS = {
    **{
        doc_id: f"{generate_text(doc_id - 160, doc_id)} grobble"
        for doc_id in range(200, 230)
    },
    300: f"{generate_text(30, 300)}\n{FOOTER}",
    301: f"{generate_text(30, 301)}\n{FOOTER} again",
    302: CLEAN_DOCUMENTS[2],
    303: CLEAN_DOCUMENTS[3].replace("\n", " "),
    304: f"{generate_text(30, 304)} {ITEM.upper().replace('Ö', 'ö')} {generate_text(30, 305)}",
}


def to_document_rows(rows) -> list[tuple]:
    return [
        (doc_id, text, None, "web", len(text) if text else None)
        for doc_id, text in rows
    ]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    texts = CLEAN_DOCUMENTS | BAD_DOCUMENTS
    corpus_dir = tmp_path_factory.mktemp("corpus")
    labels = [
        (doc_id, int("grobble" in text)) for doc_id, text in texts.items() if doc_id % 3
    ]
    tables = {
        "documents": make_arrow_table(SCHEMA, to_document_rows(texts.items())),
        "labels": make_arrow_table("doc_id bigint, toxic int", labels),
        "benchmark": make_arrow_table("item_id bigint, text string", [(1, ITEM)]),
    }
    for name, table in tables.items():
        pq.write_table(table, corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


def test_pipeline_applies_all_stages_and_preserves_clean_documents(spark, data_dir):
    retained_texts = CLEAN_DOCUMENTS | {
        300: BAD_DOCUMENTS[300],
        301: generate_text(30, 301),
    }
    expected = reference_token_ids(
        retained_texts.values(), Encoding(vocabulary_path("word_bpe_49k.json"), 1)
    )
    pieces = corpus_pipeline.run(spark, data_dir).collect()
    assert sorted((p.doc_id, unpack_token_ids(p.ids)) for p in pieces) == list(
        zip(retained_texts, expected)
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd rows", "no rows"])
def test_all_stages_handle_edge_case_rows_and_empty_input(spark, data_dir, rows):
    input_df = docs_df = with_conflicting_columns(
        make_dataframe(SCHEMA, to_document_rows(rows))
    )
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for _, stage in filter_stages:
        docs_df = spark.createDataFrame(stage(spark, docs_df, data_dir).toArrow())
        assert docs_df.dtypes == input_df.dtypes
    assert to_multiset(docs_df.drop("n_chars")) == to_multiset(
        input_df.drop("n_chars").distinct()
    )
    assert docs_df.filter("NOT n_chars <=> length(text)").isEmpty()
    assert pack(spark, docs_df, data_dir).filter("piece = 0").count() == len(set(rows))
