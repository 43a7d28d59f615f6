"""Tests that line deduplication keeps each common line only in the document with the largest ID."""

import pytest

from rooftally.llm import queries
from rooftally.llm.line_dedup import drop_common_lines
from rooftally.llm.statements import COMMON_LINES_SQL
from tests.llm.support import sorted_tuples, run_sql
from tests.support import assert_same_rows


def test_query_matches_sql(spark, corpus):
    assert_same_rows(
        queries.line_dedup(spark, corpus), run_sql(COMMON_LINES_SQL, corpus)
    )


@pytest.mark.usefixtures("as_if_huge")
def test_salted_plan_matches_sql(spark, given_tables):
    assert_same_rows(
        queries.line_dedup(spark, given_tables), run_sql(COMMON_LINES_SQL, given_tables)
    )


def test_line_normalization_thresholds_and_removed_positions(documents):
    rows = [
        (1, "menú\nown\n\t MENú\r\n"),
        (2, "menú"),
        (3, "Menú\nmenú"),
        (4, "MENÚ"),
        (5, None),
    ]
    rows += [(6, "twice\ntwice\ntwice\n😀😀😀"), (7, "twice\n😀😀😀"), (8, "😀😀😀")]
    assert sorted_tuples(
        drop_common_lines(documents(rows), min_documents=3, min_length=4)
    ) == [
        (1, "own\n", 4, [0, 2]),
        (2, "", 1, [0]),
        (3, "Menú\nmenú", 2, []),
        (4, "MENÚ", 1, []),
        (5, "", 1, []),
        (6, "twice\ntwice\ntwice\n😀😀😀", 4, []),
        (7, "twice\n😀😀😀", 2, []),
        (8, "😀😀😀", 1, []),
    ]


def test_null_and_duplicate_ids(documents):
    rows = [
        (1, "menu\nmine"),
        (1, "menu\nmine"),
        (1, "mine\nmenu"),
        (2, "menu"),
        (None, "menu\nmine"),
    ]
    result = drop_common_lines(documents(rows), min_documents=2, min_length=1).select(
        "doc_id", "text"
    )
    assert sorted_tuples(result) == [(1, "mine")] * 3 + [(2, "menu"), (None, "mine")]
