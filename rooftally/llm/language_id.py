"""Language identification per text, and per span for mixed-language texts.

A word's script restricts the candidates to languages written in that script, and its character
n-grams score it against each candidate. Viterbi decoding then labels all words of a text jointly,
penalising each language switch, so a quoted sentence gets its own span but a foreign name does not.

Training aggregates counts into a fixed-size table. Prediction requires no shuffle.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, make_valid_utf8

from rooftally.llm.batches import (
    to_list_array,
    map_texts,
    offsets,
    positions_within_items,
    find_runs,
    slice_by_size,
)
from rooftally.llm.columns import text_or_empty
from rooftally.llm.scripts import (
    MAX_NGRAM_LENGTH,
    SCRIPT_COUNT,
    Alphabet,
    Words,
    ngram_buckets,
)

UNDETERMINED = "und"
PREDICTION_TYPE = "struct<lang: string, score: double, spans: array<struct<lang: string, start: bigint, end: bigint>>>"

# Maximum number of n-gram cells in the model. More languages means fewer hash buckets per language.
MODEL_CELLS = 2**22
MAX_BUCKET_BITS = 18
MAX_LANGUAGES = 4096

# Minimum fraction of a language's words that must use a script for it to be a candidate for that script.
MIN_SCRIPT_SHARE = 0.02
# Interpolation weight of the distribution pooled over all languages in each n-gram's probability.
SMOOTHING = 0.01
# Maximum penalty one word can contribute to a language, in natural log units like the switch penalty.
WORD_EVIDENCE = 6.0
# Size of the slice that a task decodes at once, as text bytes times number of languages.
SLICE_CELLS = 2**24


class LanguageModel(NamedTuple):
    """Trained model parameters. Each table has one column per language."""

    languages: list[str]
    alphabet: Alphabet
    bucket_bits: int
    priors: np.ndarray
    written_in: np.ndarray
    gram_scores: np.ndarray


def train_language_model(labelled_df: DataFrame) -> LanguageModel:
    """Train a model on ``text`` and ``lang``. Rows missing either are ignored; duplicates are counted.

    Raises ``ValueError`` for more than ``MAX_LANGUAGES`` distinct labels, which cannot all be languages.
    """
    training_df = labelled_df.filter(col("lang").isNotNull()).select(
        "lang", make_valid_utf8(text_or_empty()).alias("text")
    )
    labels = sorted(
        row["lang"]
        for row in training_df.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(labels) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    alphabet = Alphabet()
    bucket_bits = min(
        MAX_BUCKET_BITS, (MODEL_CELLS // max(len(labels), 1)).bit_length() - 1
    )
    partial_counts_df = training_df.mapInArrow(
        lambda batches: _count_features(batches, labels, alphabet, bucket_bits),
        "cell bigint, count bigint",
    )
    totals = (
        partial_counts_df.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = _init_counts(len(labels), bucket_bits)
    counts.flat[totals["cell"].to_numpy()] = totals["count"].to_numpy()

    trained_mask = _split_counts(counts)[1].any(axis=1)
    text_counts, script_counts, ngram_counts = _split_counts(counts[trained_mask])
    frequencies = ngram_counts[:, :-1] / ngram_counts[:, :-1].sum(axis=1, keepdims=True)
    pooled_frequencies = (
        frequencies.sum(axis=0) / max(len(frequencies), 1) + 2.0**-bucket_bits
    )
    ngram_scores = np.log(
        (1 - SMOOTHING) * frequencies / pooled_frequencies + SMOOTHING
    )
    return LanguageModel(
        languages=[
            label
            for label, has_words in zip(labels, trained_mask, strict=True)
            if has_words
        ],
        alphabet=alphabet,
        bucket_bits=bucket_bits,
        priors=np.log(text_counts[:, 0] / text_counts.sum()).astype(np.float32),
        written_in=(
            script_counts >= MIN_SCRIPT_SHARE * script_counts.sum(axis=1, keepdims=True)
        ).T,
        gram_scores=np.ascontiguousarray(
            np.pad(ngram_scores, [(0, 0), (0, 1)]).T, np.float32
        ),
    )


def identify_language(
    text: Column | str, model: LanguageModel, switch_penalty: float = 12.0
) -> Column:
    """Return a struct of the text's primary ``lang``, a ``score`` from 0 to 1, and its language ``spans``.

    The primary language is the one with the most letters, with ties broken by name. The score is
    its fraction of the letters times the posterior probability that they are in this language.
    Letters in a script that no language uses lower the score. Span offsets are zero-based,
    end-exclusive and measured in code points.

    A text that is null or has no letters yields ``und``, with score 0 and no spans, as does every
    text if the model has no languages. The text is the only column used for prediction.
    """
    slice_bytes = SLICE_CELLS // max(len(model.languages), 6)
    return map_texts(
        text,
        lambda texts: _predict(texts, model, switch_penalty),
        PREDICTION_TYPE,
        slice_bytes,
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.4
) -> DataFrame:
    """Keep rows whose language score is positive and at least ``min_score``.

    Rows are scored independently. If the model has no languages, only texts without letters are dropped.
    """
    if not model.languages:
        return docs.filter(text_or_empty().rlike(r"\p{L}"))
    return docs.filter(
        identify_language("text", model)["score"]
        >= max(min_score, np.finfo(float).tiny)
    )


def viterbi(
    scores: np.ndarray, lengths: np.ndarray, priors: np.ndarray, switch_penalty: float
) -> np.ndarray:
    """Decode the best state for each row of ``scores``, which holds concatenated sequences of the given lengths.

    Decoding is vectorised across sequences. Rows are packed in time-major order, longest sequence
    first, so that the sequences still active at each step form a contiguous slice.
    """
    longest_first = np.argsort(-lengths, kind="stable")
    active_counts = np.searchsorted(
        -lengths[longest_first], -np.arange(lengths.max(initial=0))
    )
    packed_indices = offsets(lengths)[longest_first][
        positions_within_items(active_counts)
    ] + np.repeat(np.arange(len(active_counts)), active_counts)
    steps = list(
        zip(offsets(active_counts).tolist(), active_counts.tolist(), strict=False)
    )

    path_scores = scores[packed_indices]
    incoming_scores = np.tile(priors, (len(lengths), 1))
    for start, count in steps:
        step_scores = path_scores[start : start + count]
        step_scores += incoming_scores[:count]
        step_scores -= step_scores.max(axis=1, keepdims=True)
        incoming_scores = np.maximum(step_scores, -switch_penalty)

    states = path_scores.argmax(axis=1).astype(np.int16)
    backpointers = np.where(
        path_scores >= -switch_penalty,
        np.arange(len(priors), dtype=np.int16),
        states[:, None],
    )
    row_indices = np.arange(len(states))
    for (prev_start, _), (start, count) in zip(
        steps[-2::-1], steps[:0:-1], strict=True
    ):
        states[prev_start : prev_start + count] = backpointers[
            row_indices[prev_start : prev_start + count], states[start : start + count]
        ]
    result = np.empty_like(states)
    result[packed_indices] = states
    return result


def _init_counts(num_languages: int, bucket_bits: int) -> np.ndarray:
    return np.zeros((num_languages, 1 + SCRIPT_COUNT + 2**bucket_bits + 1))


def _split_counts(counts: np.ndarray) -> list[np.ndarray]:
    """Return views of the text counts, word counts per script, and n-gram counts per bucket."""
    return np.split(counts, [1, 1 + SCRIPT_COUNT], axis=-1)


def _count_features(
    batches: Iterable[pa.RecordBatch],
    labels: list[str],
    alphabet: Alphabet,
    bucket_bits: int,
) -> Iterator[pa.RecordBatch]:
    """Count the features in one partition and yield the non-zero cells of the count table."""
    counts = _init_counts(len(labels), bucket_bits)
    for batch in batches:
        for label in batch["lang"].unique():
            text_counts, script_counts, ngram_counts = _split_counts(
                counts[labels.index(label.as_py())]
            )
            label_texts = batch["text"].filter(pc.equal(batch["lang"], label))
            for text_slice in slice_by_size(pc.binary_length(label_texts)):
                words = alphabet.split(label_texts[text_slice])
                spelling_counts = np.bincount(words.spellings)
                text_counts += np.count_nonzero(words.per_text)
                script_counts += np.bincount(
                    words.spelling_scripts, spelling_counts, len(script_counts)
                )
                weights = np.repeat(
                    spelling_counts.astype(float), words.spelling_lengths + 2
                )
                for buckets in ngram_buckets(words, bucket_bits):
                    ngram_counts += np.bincount(buckets, weights, len(ngram_counts))
    cells = np.flatnonzero(counts)
    yield pa.record_batch({"cell": cells, "count": counts.flat[cells].astype(np.int64)})


def _score_words(words: Words, model: LanguageModel) -> np.ndarray:
    """Return each word's log-likelihood per language, relative to the word's best-scoring language."""
    spelling_starts = offsets(words.spelling_lengths + 2)[:-1]
    position_scores = sum(
        model.gram_scores.take(buckets, axis=0)
        for buckets in ngram_buckets(words, model.bucket_bits)
    )
    # Scale down because overlapping n-grams count each letter several times.
    scores = np.add.reduceat(position_scores, spelling_starts) / MAX_NGRAM_LENGTH
    candidates = model.written_in[words.spelling_scripts]
    excluded = ~candidates & candidates.any(axis=1, keepdims=True)
    scores[~candidates] = 0
    scores[excluded] = -np.inf
    scores = np.maximum(scores - scores.max(axis=1, keepdims=True), -WORD_EVIDENCE)
    scores[excluded] = -np.inf
    return scores.take(words.spellings, axis=0)


def _predict(
    texts: pa.Array, model: LanguageModel, switch_penalty: float
) -> pa.StructArray:
    words = model.alphabet.split(texts)
    if not model.languages or not len(words.starts):
        empty_offsets = np.zeros(0, np.int64)
        spans = _build_span_array(
            np.zeros(len(texts), int),
            pa.array([], pa.string()),
            empty_offsets,
            empty_offsets,
        )
        return _build_prediction_array(
            pa.repeat(UNDETERMINED, len(texts)), np.zeros(len(texts)), spans
        )

    scores = _score_words(words, model)
    states = viterbi(scores, words.per_text, model.priors, switch_penalty)
    text_indices = np.repeat(np.arange(len(texts)), words.per_text)
    span_starts, span_lengths = find_runs(text_indices, states)
    span_text_indices = text_indices[span_starts]
    span_states = states[span_starts]

    word_lengths = words.ends - words.starts
    letter_counts = np.zeros((len(texts), len(model.languages)))
    np.add.at(
        letter_counts,
        (span_text_indices, span_states),
        np.add.reduceat(word_lengths, span_starts),
    )
    primary_states = letter_counts.argmax(axis=1)
    is_primary = span_states == primary_states[span_text_indices]
    has_known_script = model.written_in.any(axis=1)[words.spelling_scripts][
        words.spellings
    ]
    primary_letter_counts = np.bincount(
        span_text_indices,
        np.add.reduceat(word_lengths * has_known_script, span_starts) * is_primary,
        len(texts),
    )
    logits = np.tile(model.priors.astype(float), (len(texts), 1))
    np.add.at(
        logits,
        span_text_indices[is_primary],
        np.add.reduceat(scores, span_starts)[is_primary],
    )
    posterior = np.exp(
        logits[np.arange(len(texts)), primary_states]
        - np.logaddexp.reduce(logits, axis=1)
    )

    labels = pa.array([*model.languages, UNDETERMINED])
    span_counts = np.bincount(span_text_indices, minlength=len(texts))
    return _build_prediction_array(
        labels.take(np.where(words.per_text > 0, primary_states, len(model.languages))),
        posterior * primary_letter_counts / np.maximum(letter_counts.sum(axis=1), 1),
        _build_span_array(
            span_counts,
            labels.take(span_states),
            words.starts[span_starts],
            words.ends[span_starts + span_lengths - 1],
        ),
    )


def _build_span_array(
    span_counts: np.ndarray, languages: pa.Array, starts: np.ndarray, ends: np.ndarray
) -> pa.ListArray:
    return to_list_array(
        span_counts,
        pa.StructArray.from_arrays([languages, starts, ends], ["lang", "start", "end"]),
    )


def _build_prediction_array(
    languages: pa.Array, scores: np.ndarray, spans: pa.ListArray
) -> pa.StructArray:
    return pa.StructArray.from_arrays(
        [languages, scores, spans], ["lang", "score", "spans"]
    )
