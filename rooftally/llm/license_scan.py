"""License notice detection using conditional compression.

Blocks of words around keywords such as "license" are compressed with each template as a raw
Zstandard dictionary. A template that improves compression shares wording with the block. Templates
are ranked by bytes saved, and the top candidates are verified with a word-level diff, which
distinguishes licenses that differ by a word or a version. No shuffle is required, and only texts
that contain a keyword are sent to Python.
"""

import re
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import Column
from pyspark.sql.functions import col, lower, when
from pyspark.sql.pandas.types import from_arrow_type

from rooftally.llm.batches import map_texts
from rooftally.llm.license_templates import Template, standard_templates

# Every notice contains at least one of these substrings.
LICENSE_KEYWORDS = (
    "licen",
    "copyright",
    "reserved",
    "permission",
    "distribut",
    "released",
    "published",
    "domain",
)

# Words ignored during matching, and words mapped to a canonical form.
STOP_WORDS = frozenset({"a", "an", "the", "v", "version"})
SYNONYMS = {
    "licence": "license",
    "licenced": "licensed",
    "released": "licensed",
    "distributed": "licensed",
    "published": "licensed",
    "gplv": "gpl",
    "lgplv": "lgpl",
    "agplv": "agpl",
}

# A template is diffed only if it saves at least this fraction of the bytes it saves on its own text.
MIN_COMPRESSION_SAVING = 0.3

_TOKEN = re.compile(r"\d+(?:\.\d+)?|[^\W\d_]+")
_NOTICES_TYPE = pa.list_(
    pa.struct(
        {
            "license": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "saved_bytes": pa.int64(),
            "similarity": pa.float64(),
            "differences": pa.list_(
                pa.struct({"expected": pa.string(), "found": pa.string()})
            ),
        }
    )
)


def find_licenses(
    text: Column | str,
    templates: Sequence[Template] | None = None,
    min_similarity: float = 0.8,
    cues: Sequence[str] = LICENSE_KEYWORDS,
) -> Column:
    """Return notices in text order: ``license``, ``start``, ``end``, ``saved_bytes``, ``similarity``, ``differences``.

    Offsets are zero-based, end-exclusive and measured in code points. Matching ignores case,
    punctuation and line breaks. ``differences`` lists the ``expected`` and ``found`` words wherever a
    notice differs from its template, and is empty for an exact match. Notices never overlap: among
    overlapping matches, the one with the most matching and fewest differing words is kept.

    A null or empty text has no notices. Every row is scanned independently, including long and duplicate rows.
    """
    templates = standard_templates() if templates is None else list(templates)
    keyword_pattern = "|".join(map(re.escape, cues))
    if undetectable_licenses := [
        template.license
        for template in templates
        if not re.search(keyword_pattern, template.wording.lower())
    ]:
        raise ValueError(
            f"no cue occurs in a template of {', '.join(undetectable_licenses)}"
        )

    def scan_batch(texts: pa.Array) -> pa.Array:
        scanner = _LicenseScanner(templates, keyword_pattern, min_similarity)
        return pa.array(
            [scanner.scan(doc_text) for doc_text in texts.to_pylist()], _NOTICES_TYPE
        )

    text = col(text) if isinstance(text, str) else text
    return map_texts(
        when(lower(text).rlike(keyword_pattern), text),
        scan_batch,
        from_arrow_type(_NOTICES_TYPE).simpleString(),
    )


def _normalise_token(token: str) -> str:
    word = token.lower().removesuffix(".0")
    return SYNONYMS.get(word, word)


def _tokens(text: str) -> list[re.Match]:
    return [
        token for token in _TOKEN.finditer(text) if token[0].lower() not in STOP_WORDS
    ]


def _normalised_words(text: str) -> list[str]:
    return [_normalise_token(token[0]) for token in _tokens(text)]


def _encode_words(words: Sequence[str]) -> bytes:
    return f" {' '.join(words)} ".encode()


class _Compressor:
    """Measures compressed sizes. Literals are not entropy-coded, so every matched character saves a byte."""

    # Padding is needed because Zstandard finds no matches in the last bytes of a dictionary or an input.
    _DICTIONARY_TAIL, _INPUT_TAIL = bytes(16), bytes(range(16))

    def __init__(self, dictionary_bytes: bytes = b""):
        params = zstandard.ZstdCompressionParameters(
            strategy=zstandard.STRATEGY_FAST,
            target_length=1,
            min_match=5,
            hash_log=13,
            window_log=17,
        )
        dictionary = zstandard.ZstdCompressionDict(
            dictionary_bytes + self._DICTIONARY_TAIL, zstandard.DICT_TYPE_RAWCONTENT
        )
        self._compressor = zstandard.ZstdCompressor(
            dict_data=dictionary, compression_params=params
        )

    def size(self, data: bytes) -> int:
        return len(self._compressor.compress(data + self._INPUT_TAIL))


class _Match(NamedTuple):
    """A verified notice covering words ``[first, stop)``. ``merit`` is the score used to resolve overlaps."""

    merit: int
    first: int
    stop: int
    fields: dict


class _TemplateMatcher:
    """A template preprocessed for compressing and diffing blocks."""

    def __init__(self, template: Template, baseline_compressor: _Compressor):
        self.license = template.license
        self.words = _normalised_words(template.wording)
        self.required = [
            _encode_words(_normalised_words(phrase)) for phrase in template.required
        ]
        template_bytes = _encode_words(self.words)
        self.compressor = _Compressor(template_bytes)
        self.min_saving = MIN_COMPRESSION_SAVING * (
            baseline_compressor.size(template_bytes)
            - self.compressor.size(template_bytes)
        )

    def locate(self, block: list[str]) -> tuple[int, int]:
        """Return the span of a block that maximises the number of matching minus non-matching words."""
        best_score, best_span = 0, (0, 0)
        score = start = stop = 0
        for _, match_start, size in SequenceMatcher(
            None, self.words, block, autojunk=False
        ).get_matching_blocks()[:-1]:
            score -= match_start - stop
            if score <= 0:
                score, start = 0, match_start
            score, stop = score + 2 * size, match_start + size
            if score > best_score:
                best_score, best_span = score, (start, stop)
        return best_span

    def compare(self, words: list[str]) -> tuple[int, list[dict]]:
        """Diff ``words`` against the template and return the number of matching words and the differences."""
        matcher = SequenceMatcher(None, self.words, words, autojunk=False)
        differences = [
            {
                "expected": " ".join(self.words[expected_start:expected_stop]),
                "found": " ".join(words[found_start:found_stop]),
            }
            for tag, expected_start, expected_stop, found_start, found_stop in matcher.get_opcodes()
            if tag != "equal"
        ]
        return sum(block.size for block in matcher.get_matching_blocks()), differences


class _LicenseScanner:
    """Scans texts for license notices, one text at a time.

    Blocks are limited to a few times the template length, since the bytes saved by a short notice
    would be lost in the noise of a long block.
    """

    def __init__(
        self, templates: Sequence[Template], keyword_pattern: str, min_similarity: float
    ):
        self._cue = re.compile(keyword_pattern)
        self._min_similarity = min_similarity
        self._plain = _Compressor()
        self._by_stride: dict[int, list[_TemplateMatcher]] = {}
        for matcher in (
            _TemplateMatcher(template, self._plain) for template in templates
        ):
            self._by_stride.setdefault(
                2 ** (3 * len(matcher.words) // 2).bit_length(), []
            ).append(matcher)

    def scan(self, text: str) -> list[dict]:
        tokens = _tokens(text)
        words = [_normalise_token(token[0]) for token in tokens]
        keyword_indices = [
            index
            for index, token in enumerate(tokens)
            if self._cue.search(token[0].lower())
        ]
        matches = []
        for stride, matchers in self._by_stride.items():
            # Blocks overlap by half, so every notice fits entirely in one of the two that contain its keyword.
            for start in sorted(
                {
                    max(index // stride - lookback, 0) * stride
                    for index in keyword_indices
                    for lookback in (0, 1)
                }
            ):
                matches += self._matches(matchers, words, start, start + 2 * stride)
        covered_indices, notices = set(), []
        for match in sorted(matches, key=lambda match: -match.merit):
            if covered_indices.isdisjoint(range(match.first, match.stop)):
                covered_indices.update(range(match.first, match.stop))
                span = {
                    "start": tokens[match.first].start(),
                    "end": tokens[match.stop - 1].end(),
                }
                notices.append(match.fields | span)
        return sorted(notices, key=lambda notice: notice["start"])

    def _matches(
        self, matchers: list[_TemplateMatcher], words: list[str], start: int, stop: int
    ) -> Iterator[_Match]:
        """Yield the best match in a block, then repeat the search on the ranges to its left and right."""
        pending = [(start, min(stop, len(words)))]
        while pending:
            start, stop = pending.pop()
            if start < stop and (
                match := self._best_match(matchers, words[start:stop], start)
            ):
                yield match
                pending += [(start, match.first), (match.stop, stop)]

    def _best_match(
        self, matchers: list[_TemplateMatcher], block: list[str], block_offset: int
    ) -> _Match | None:
        data = _encode_words(block)
        baseline_size = self._plain.size(data)
        savings = [
            (baseline_size - matcher.compressor.size(data), matcher)
            for matcher in matchers
        ]
        best = None
        for saved_bytes, matcher in sorted(savings, key=lambda pair: -pair[0]):
            if saved_bytes < matcher.min_saving or not all(
                phrase in data for phrase in matcher.required
            ):
                continue
            start, stop = matcher.locate(block)
            matched_words, differences = matcher.compare(block[start:stop])
            total_words = len(matcher.words) + stop - start
            similarity = 2 * matched_words / total_words
            score = 3 * matched_words - total_words
            has_required_phrases = all(
                phrase in _encode_words(block[start:stop])
                for phrase in matcher.required
            )
            if (
                has_required_phrases
                and similarity >= self._min_similarity
                and (best is None or score > best.merit)
            ):
                fields = dict(
                    license=matcher.license,
                    saved_bytes=saved_bytes,
                    similarity=similarity,
                    differences=differences,
                )
                best = _Match(score, block_offset + start, block_offset + stop, fields)
                if not differences:
                    break
        return best
