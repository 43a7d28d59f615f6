"""Tests for secret detection using regex rules and randomness tests. All credentials here are fake."""

import hashlib
import math
import random
import re
from collections import Counter
from itertools import pairwise

import pytest

from rooftally.llm import queries
from rooftally.llm.randomness import (
    ENCODINGS,
    LEVELS_PER_HALVING,
    filter_random_tokens,
    run_randomness_tests,
)
from rooftally.llm.secret_scan import find_secrets
from tests.llm.support import sorted_tuples

PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}
FAKE_SECRET = "q7Zk2LxV9bTn4RwYc8HdJ3mFs6Ug"
NON_SECRETS = [
    "AbstractSingletonProxyFactoryBean",
    "Donaudampfschifffahrtsgesellschaft",
    "src/main/java/org/Example/Reader",
    "convert_utf8_to_utf16_in_place",
    "quarterlyreportfinal20240131",
    "ABCDEFGHIJKLMnopqrstuvwxyz0123456789",
    "aB3aB3aB3aB3aB3aB3aB3aB3",
    "550e8400-e29b-41d4-a716-446655440000",
    "INTERNATIONALISATIONS",
]


def reference_secret_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_query_matches_reference_regexes(spark, corpus, corpus_rows):
    results_by_id = {
        row["doc_id"]: row for row in queries.secret_scan(spark, corpus).collect()
    }
    assert len(results_by_id) == len(corpus_rows)
    for row in corpus_rows:
        spans, result = (
            reference_secret_spans(row["text"]),
            results_by_id[row["doc_id"]],
        )
        labels = [":".join(map(str, span)) for span in spans]
        assert (
            result["base_sha256"]
            == hashlib.sha256(",".join(labels).encode()).hexdigest()
        )
        assert Counter({kind: result[f"n_{kind}"] for kind in PATTERNS}) == Counter(
            span[0] for span in spans
        )
        assert re.findall(r"(?:assign|access|hex):\d+:\d+", result["spans"]) == labels
    assert (
        sum("random" in row["spans"] for row in results_by_id.values())
        <= len(results_by_id) / 200
    )


def test_rules_handle_edge_case_texts(documents):
    rng = random.Random(3)
    parts = [
        "token",
        "PassWord",
        "api_key",
        "ſecret",
        "=",
        " :",
        '"',
        "abc",
        "0" * 23,
        "AKIA",
        "Z" * 15,
        "😀",
        "\n",
    ]
    texts = ["".join(rng.choices(parts, k=40)) for _ in range(300)]
    texts += [None, "", "token=token :abcdefg", "é secret=hunter22 " * 20_000]
    matches_df = (
        find_secrets(documents(list(enumerate(texts))))
        .filter("kind <> 'random'")
        .drop("encoding", "p_value")
    )
    assert sorted_tuples(matches_df) == sorted_tuples(
        (doc_id, *span)
        for doc_id, text in enumerate(texts)
        for span in reference_secret_spans(text)
    )


def test_flags_random_strings_but_not_ordinary_strings(documents):
    rows = [
        (1, f"😀 {FAKE_SECRET}=="),
        (2, f"token={FAKE_SECRET}"),
        (3, f"download/archive/latest/signed/releases/{FAKE_SECRET}"),
    ]
    rows += [
        (4, " ".join(NON_SECRETS)),
        (5, FAKE_SECRET),
        (5, FAKE_SECRET),
        (5, f" {FAKE_SECRET}"),
        (None, FAKE_SECRET),
    ]
    assert sorted_tuples(find_secrets(documents(rows)).drop("p_value")) == [
        (1, "random", 2, 32, "base62"),
        (2, "assign", 0, 34, None),
        (3, "random", 40, 68, "base62"),
        (5, "random", 0, 28, "base62"),
        (5, "random", 1, 29, "base62"),
        (None, "random", 0, 28, "base62"),
    ]


def test_random_tokens_are_rarely_rejected_across_encodings_and_lengths(spark):
    rng = random.Random(4)
    rows = [
        (encoding, length, "".join(rng.choices("".join(char_classes), k=length)))
        for encoding, char_classes in ENCODINGS.items()
        for length in (24, 128)
        for _ in range(300)
    ]
    results = run_randomness_tests(
        spark.createDataFrame(rows, "made_as string, length int, token string")
    ).collect()
    failures = Counter(
        (row["made_as"], row["length"])
        for row in results
        if (row["p_value"] or 0) < 0.01
    )
    assert failures.total() < 0.02 * len(rows) and max(failures.values()) < 15
    assert (
        sum(
            row["encoding"] == row["made_as"] for row in results if row["length"] == 128
        )
        > 0.98 * len(rows) / 2
    )


def test_each_randomness_test_detects_its_target_pattern(spark):
    cases = {
        "p_classes": "qzkxvbtnrwychdjmfsugpleaQ7",
        "p_symbols": "aaB3BaBBaa3aBBBaaBaB3aBa",
        "p_runs": "qzkxvbtnrwychHDJMFSUGPLE7294",
        "p_serial": "aBCdEfghIJkLmnOPQrStuVWxYzzYXwVutSRqponMLkJihGFEdCba",
    }
    results = run_randomness_tests(
        spark.createDataFrame(cases.items(), "test string, token string")
    ).collect()
    for row in results:
        assert (
            min(cases, key=row.asDict().get) == row["test"] and row[row["test"]] < 0.001
        )
        is_lower = [char.islower() for char in row["token"]]
        mean = 2 * sum(is_lower) * is_lower.count(False) / len(is_lower)
        z = (sum(a != b for a, b in pairwise(is_lower)) - mean) / math.sqrt(
            mean * (mean - 1) / (len(is_lower) - 1)
        )
        assert row["p_runs"] == pytest.approx(
            math.erfc(abs(z) / math.sqrt(2)), abs=1e-6
        )


def test_thresholds_match_benjamini_hochberg_per_family(spark):
    rng = random.Random(5)
    rows, expected = [], []
    for encoding, length, num_structured in (
        ("hex", 20, 0),
        ("hex", 40, 300),
        ("base62", 40, 20),
    ):
        levels = [int(rng.expovariate(0.04)) for _ in range(200)] + rng.choices(
            range(60, 400), k=num_structured
        )
        p_values = sorted(
            0.9999 * 2 ** (-level / LEVELS_PER_HALVING) for level in levels
        )
        num_rejected = max(
            (
                rank
                for rank, p in enumerate(p_values, 1)
                if p <= 0.05 * rank / len(p_values)
            ),
            default=0,
        )
        rows += [(encoding, length, p) for p in p_values]
        expected += [(encoding, length, p) for p in p_values[num_rejected:]]
    p_values_df = spark.createDataFrame(
        rows, "encoding string, length int, p_value double"
    )
    assert sorted_tuples(filter_random_tokens(p_values_df, 0.05)) == sorted_tuples(
        expected
    )
