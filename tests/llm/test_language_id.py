"""Tests for supervised language identification at the document and span level."""

import random
import zlib
from itertools import pairwise, product

import numpy as np
import pytest

from rooftally.llm import queries
from rooftally.llm.language_id import (
    identify_language,
    filter_by_language_score,
    train_language_model,
    viterbi,
)
from tests.llm.support import SYLLABLES, sorted_tuples, documents_table, generate_text


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(6)
    rows = [
        (0, generate_text(rng, 200, lang), lang) for lang in SYLLABLES for _ in range(5)
    ]
    rows += [(1, "123", "numbers"), (2, None, "nothing"), (3, "unlabelled", None)]
    return train_language_model(spark.createDataFrame(documents_table(rows)))


@pytest.fixture
def predict(documents, model):
    def predict_texts(*texts):
        docs = documents(list(enumerate(texts))).coalesce(1)
        return [
            row[0] for row in docs.select(identify_language("text", model)).collect()
        ]

    return predict_texts


def test_query_is_accurate_on_held_out_documents(spark, corpus, corpus_rows):
    results_by_id = {
        row["doc_id"]: row for row in queries.language_id(spark, corpus).collect()
    }
    assert len(results_by_id) == len(corpus_rows)
    misclassified = []
    for row in corpus_rows:
        result = results_by_id[row["doc_id"]]
        has_letter = any(map(str.isalpha, row["text"] or ""))
        assert result["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)
        assert (result["lang_pred"] != "und") == has_letter and 0 <= result[
            "score"
        ] <= 1
        if result["held_out"] and has_letter and row["lang"]:
            misclassified.append(result["lang_pred"] != row["lang"])
    assert sum(misclassified) <= 0.02 * len(misclassified)


@pytest.mark.parametrize("penalty", [0.0, 1.0, 50.0])
def test_viterbi_matches_brute_force(penalty):
    rng = np.random.default_rng(7)
    lengths = rng.integers(0, 7, 30)
    priors = rng.normal(size=3)
    scores = rng.normal(size=(lengths.sum(), 3)) * 2
    scores[rng.random(len(scores)) < 0.2, 0] = -np.inf

    def find_best_path(emissions):
        def score_path(path):
            switches = sum(a != b for a, b in pairwise(path))
            return (
                priors[path[0]]
                + emissions[np.arange(len(emissions)), path].sum()
                - penalty * switches
            )

        return (
            max(product(range(3), repeat=len(emissions)), key=score_path)
            if len(emissions)
            else ()
        )

    expected = [
        state
        for emissions in np.split(scores, np.cumsum(lengths))
        for state in find_best_path(emissions)
    ]
    assert viterbi(scores, lengths, priors, penalty).tolist() == expected


def test_multilingual_text_is_segmented_into_spans(predict):
    rng = random.Random(8)
    parts = [
        ("south", generate_text(rng, 40)),
        ("north", generate_text(rng, 12, "north").upper()),
        ("east", generate_text(rng, 1, "east")),
    ]
    text = "😀 " + ", ".join(part for _, part in parts)
    _, prediction = predict("lami", text)
    assert [
        (span["lang"], text[span["start"] : span["end"]])
        for span in prediction["spans"]
    ] == parts
    assert prediction["lang"] == "south"
    assert prediction["score"] == pytest.approx(
        sum(map(str.isalpha, parts[0][1])) / sum(map(str.isalpha, text))
    )


def test_single_foreign_word_does_not_start_new_span(predict):
    (prediction,) = predict("lami nove cipa mino skørnkjar vela pami cinó")
    assert sorted_tuples(prediction["spans"]) == [("south", 0, 45)]


def test_texts_without_letters_or_in_an_unknown_script(model, predict):
    *no_letter_predictions, greek_prediction = predict(None, "", "12 + ́ 😀", "αβγ δεζ")
    assert sorted_tuples(no_letter_predictions) == [("und", 0.0, [])] * 3
    assert model.languages == sorted(SYLLABLES)
    assert (
        greek_prediction["lang"] in model.languages and greek_prediction["score"] == 0
    )


def test_filter_scores_each_row_by_text(documents, model):
    docs = documents(
        [
            (1, "lami nove", "east"),
            (1, "lami nove"),
            (None, "рани"),
            (2, None),
            (3, "?"),
            (4, "αβγ"),
        ]
    )
    filtered_df = filter_by_language_score(docs, model)
    assert filtered_df.columns == docs.columns
    assert sorted_tuples(filtered_df.select("doc_id")) == [(1,), (1,), (None,)]


def test_model_without_labels_rejects_only_texts_without_letters(documents):
    docs = documents([(1, "lami nove"), (2, "12")])
    empty_model = train_language_model(docs)
    assert (
        sorted_tuples(docs.select(identify_language("text", empty_model)["lang"]))
        == [("und",)] * 2
    )
    assert sorted_tuples(
        filter_by_language_score(docs, empty_model).select("doc_id")
    ) == [(1,)]
