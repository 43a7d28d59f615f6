"""Tests for the end-to-end corpus pipeline and each stage's handling of edge cases."""

import pyarrow as pa
import pytest

import corpus_pipeline
from rooftally.llm.queries import read_documents, load_default_vocabulary
from tests.llm.support import edge_case_rows, sorted_tuples, split_words

STAGES = dict(corpus_pipeline.STAGES)
RESULT_COLUMNS = ["doc_id", "lang", "source", "token_ids", "n_tokens", "round_trip"]


def test_run_tokenizes_a_mix_of_distinct_documents(spark, corpus, corpus_rows):
    result = corpus_pipeline.run(spark, corpus).toArrow()
    assert result.column_names == RESULT_COLUMNS and all(
        result["round_trip"].to_pylist()
    )
    assert bool(len(result)) == bool(corpus_rows)

    texts = {row["doc_id"]: row["text"] for row in corpus_rows}
    doc_ids = result["doc_id"].to_pylist()
    decoded = (
        load_default_vocabulary()
        .decode(result["token_ids"].combine_chunks())
        .cast(pa.string())
    )
    assert all(
        texts[doc_id].startswith(text)
        for doc_id, text in zip(doc_ids, decoded.to_pylist(), strict=True)
    )
    assert len({tuple(split_words(texts[doc_id])) for doc_id in doc_ids}) == len(
        set(doc_ids)
    )
    assert all(
        doc_ids.count(doc_id) <= 3 and any(map(str.isalpha, texts[doc_id]))
        for doc_id in doc_ids
    )


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_edge_case_rows_and_columns(spark, documents, name):
    rows = edge_case_rows()
    docs = documents([*rows, *rows[-3:], (None, "lami nove pami"), (None, None)])
    result = STAGES[name](spark, docs, "")
    assert result.columns == (RESULT_COLUMNS if name == "byte_bpe" else docs.columns)
    assert (
        set()
        < {row["doc_id"] for row in result.collect()}
        <= {row[0] for row in sorted_tuples(docs)}
    )


def test_language_stage_keeps_clean_documents(spark, given_tables):
    docs = read_documents(spark, given_tables).filter("n_chars >= 30")
    assert STAGES["language_id"](spark, docs, given_tables).count() == docs.count()
