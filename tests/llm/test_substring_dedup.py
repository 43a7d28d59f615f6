"""Tests that substring deduplication removes exactly the word windows that occur in a document with a smaller ID."""

import random

import numpy as np
import pytest

from rooftally.llm import queries, substring_dedup
from rooftally.llm.statements import REPEATED_PASSAGES_SQL
from rooftally.llm.substring_dedup import drop_repeated_passages
from rooftally.llm.window_hashes import ROLLING_HASHES, rolling_hashes
from tests.llm.support import sorted_tuples, run_sql, split_words
from tests.support import assert_same_rows


def reference_substring_dedup(rows, width):
    seen = set()
    for doc_id, text in sorted(rows):
        words = split_words(text)
        windows = [
            tuple(words[start : start + width])
            for start in range(len(words) - width + 1)
        ]
        removed_positions = {
            start + offset
            for start, window in enumerate(windows)
            if window in seen
            for offset in range(width)
        }
        seen.update(windows)
        yield doc_id, " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        ), len(words), len(removed_positions)


def test_query_matches_sql(spark, corpus):
    assert_same_rows(
        queries.substring_dedup(spark, corpus), run_sql(REPEATED_PASSAGES_SQL, corpus)
    )


@pytest.mark.parametrize(("modulus", "base"), ROLLING_HASHES)
def test_rolling_hash_matches_polynomial_hash_of_each_window(modulus, base):
    symbols = np.random.default_rng(16).integers(0, 2**32, 500, np.uint32)
    expected = [
        sum(int(symbols[start + j]) * base**j for j in range(13)) % modulus
        for start in range(488)
    ]
    assert rolling_hashes(symbols, 13, modulus, base).tolist() == expected


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize(("width", "fan_out"), [(1, 1024), (6, 1024), (6, 4), (6, 3)])
def test_large_corpus_plans_match_reference(monkeypatch, documents, width, fan_out):
    monkeypatch.setattr(substring_dedup, "FAN_OUT", fan_out)
    monkeypatch.setattr(substring_dedup, "TALLY_WINDOWS", 50)
    rng = random.Random(17)
    parts = ["a ", "A\t", "b\n\n", "é b\v", "c\x1cd \r"]
    rows = [
        (doc_id, "".join(rng.choices(parts, k=rng.randrange(80))))
        for doc_id in rng.sample(range(-999, 999), 300)
    ]
    assert sorted_tuples(
        drop_repeated_passages(documents(rows), width).drop("removed")
    ) == sorted_tuples(reference_substring_dedup(rows, width))


def test_merges_adjacent_windows_and_keeps_within_document_repeats(documents):
    rows = [
        (1, "a b c . d e f . a b c"),
        (2, " a b c d e f x a b c y"),
        (3, "f x a"),
        (4, "a b"),
        (5, None),
    ]
    assert sorted_tuples(drop_repeated_passages(documents(rows), 3)) == [
        (1, "a b c . d e f . a b c", 11, 0, []),
        (2, "x y", 11, 9, [(0, 6), (7, 10)]),
        (3, "", 3, 3, [(0, 3)]),
        (4, "a b", 2, 0, []),
        (5, "", 0, 0, []),
    ]


def test_null_and_duplicate_ids(documents):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "a b c"),
        (2, "d a b"),
        (None, "x y b c"),
        (None, "x y"),
    ]
    result = drop_repeated_passages(documents(rows), 2).select("doc_id", "text")
    assert sorted_tuples(result) == [
        (1, "a b"),
        (1, "a b"),
        (2, "c"),
        (2, "d"),
        (None, "x y"),
        (None, "x y"),
    ]
