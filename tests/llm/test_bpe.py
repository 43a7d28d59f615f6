"""Tests that byte-level BPE matches tiktoken's token IDs and decodes back to the original bytes."""

import base64
import hashlib
import os
import random
import struct
from itertools import product
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings, strategies

from rooftally.llm import bpe, queries
from rooftally.llm.pieces import SPLIT_PATTERN, PatternSplitter, StandardSplitter
from tests.llm.support import sorted_tuples

SINGLE_BYTES = {bytes([value]): value for value in range(256)}


def make_reference_encoder(ranks, pattern=SPLIT_PATTERN):
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def expected():
    lines = (
        Path(os.environ["TOKENIZER_DIR"], queries.RANKS_FILE).read_bytes().splitlines()
    )
    return make_reference_encoder(
        {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    ).encode_ordinary


@pytest.fixture(scope="module")
def vocabulary():
    return queries.load_default_vocabulary()


def assert_matches_reference(vocabulary, reference_encode, texts):
    ids = vocabulary.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [reference_encode(text) for text in texts]
    assert vocabulary.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_query_matches_tiktoken(spark, corpus, corpus_rows, expected):
    def build_expected_row(doc_id, text):
        ids = expected(text)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        return (
            doc_id,
            len(ids),
            hashlib.sha256(packed).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    assert sorted_tuples(queries.byte_bpe(spark, corpus)) == sorted_tuples(
        build_expected_row(row["doc_id"], row["text"] or "") for row in corpus_rows
    )


@settings(deadline=None, database=None)
@given(strategies.lists(strategies.text() | strategies.text(" \n\t\x1c\x85 'stre1")))
def test_arbitrary_texts_match_tiktoken(vocabulary, expected, texts):
    assert_matches_reference(vocabulary, expected, texts)


def test_unicode_splitting_matches_tiktoken(vocabulary, expected):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x34000),
        *range(0x34000, 0x110000, 257),
        0x10FFFF,
    ]
    assert_matches_reference(
        vocabulary, expected, [f"a{c}'s  {c}1\n\n{c}" for c in map(chr, code_points)]
    )


def test_standard_splitter_matches_regex_on_all_short_texts():
    texts = [
        "".join(chars)
        for length in range(6)
        for chars in product("'srel1! \n\u3000", repeat=length)
    ]
    standard_splitter = StandardSplitter()
    pattern_splitter = PatternSplitter(SPLIT_PATTERN)
    assert standard_splitter.split(texts).equals(pattern_splitter.split(texts))
    joined = "".join(texts)
    assert pa.concat_arrays(standard_splitter.split_gradually(joined, 100)).equals(
        pattern_splitter.split([joined]).values
    )


@pytest.mark.parametrize(
    "texts", [[], ["", "in 123456 ways"], ["It's 1234567  times,\n\n over. " * 5]]
)
def test_custom_split_pattern(monkeypatch, texts):
    monkeypatch.setattr(bpe, "SLICE_PIECES", 7)
    ranks = SINGLE_BYTES | {b"34": 256, b"12": 257, b"s ": 258}
    pattern = r"\d{1,3}|\D+"
    assert_matches_reference(
        bpe.Vocabulary(ranks, pattern),
        make_reference_encoder(ranks, pattern).encode_ordinary,
        texts,
    )


@pytest.mark.parametrize(
    "length", [bpe.WIDEST_MATRIX - 1, bpe.WIDEST_MATRIX, bpe.WIDEST_MATRIX + 1, 30_000]
)
def test_long_pieces(vocabulary, expected, length):
    letters = "".join(random.Random(length).choices("etaoinshr", k=length))
    assert_matches_reference(
        vocabulary,
        expected,
        [letters, "a" * length, "=" * length, "\n" * length, "<|endoftext|>"],
    )


@pytest.mark.parametrize("widest", [1, 64])
@pytest.mark.parametrize("seed", range(10))
def test_arbitrary_merge_rank_order(monkeypatch, seed, widest):
    monkeypatch.setattr(bpe, "WIDEST_MATRIX", widest)
    rng = random.Random(seed)
    tokens = dict.fromkeys(
        bytes(rng.choices(b"ab", k=rng.randint(2, 5))) for _ in range(25)
    )
    ranks = SINGLE_BYTES | {token: rank for rank, token in enumerate(tokens, 256)}
    texts = ["".join(rng.choices("ab", k=rng.randint(0, 40))) for _ in range(200)]
    assert_matches_reference(
        bpe.Vocabulary(ranks), make_reference_encoder(ranks).encode_ordinary, texts
    )


@pytest.mark.parametrize(
    "text", ["", "one", "It's a long  text,\n\n cut anywhere. " * 20]
)
def test_single_text_is_encoded_in_chunks(monkeypatch, vocabulary, expected, text):
    monkeypatch.setattr(bpe, "SLICE_PIECES", 7)
    assert_matches_reference(vocabulary, expected, [text])


def test_vocabulary_rejects_capture_groups_and_missing_bytes():
    with pytest.raises(ValueError, match="groups"):
        bpe.Vocabulary(SINGLE_BYTES, "(a)b")
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.Vocabulary({b"a": 0})


def test_null_and_duplicate_rows(documents, vocabulary):
    docs = documents([(1, "Hello world"), (1, "Hello world"), (None, None)])
    encoded_df = docs.select("doc_id", bpe.encode("text", vocabulary))
    assert sorted_tuples(encoded_df) == [
        (1, [15496, 995]),
        (1, [15496, 995]),
        (None, []),
    ]


def test_unknown_ids_decode_to_null(spark, vocabulary):
    id_lists = [[15496], [], None, [None], [-1], [15496, 10**6]]
    decoded_df = (
        spark.createDataFrame(zip(id_lists), "ids array<int>")
        .coalesce(1)
        .select(bpe.decode("ids", vocabulary))
    )
    assert [row[0] for row in decoded_df.collect()] == [
        b"Hello",
        b"",
        None,
        None,
        None,
        None,
    ]
