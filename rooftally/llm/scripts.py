"""Tokenize texts into single-script words, and hash the words' character n-grams."""

import unicodedata
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from rooftally.llm.batches import offsets

# The Unicode ranges of each script. Non-letter code points in these ranges are ignored.
SCRIPT_RANGES = {
    "latin": [
        (0x0041, 0x02FF),
        (0x1E00, 0x1EFF),
        (0x2C60, 0x2C7F),
        (0xA720, 0xA7FF),
        (0xFB00, 0xFB06),
    ],
    "greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "cyrillic": [(0x0400, 0x052F), (0xA640, 0xA69F)],
    "armenian": [(0x0530, 0x058F)],
    "hebrew": [(0x0590, 0x05FF), (0xFB1D, 0xFB4F)],
    "arabic": [
        (0x0600, 0x06FF),
        (0x0750, 0x077F),
        (0x08A0, 0x08FF),
        (0xFB50, 0xFDFF),
        (0xFE70, 0xFEFF),
    ],
    "devanagari": [(0x0900, 0x097F)],
    "bengali": [(0x0980, 0x09FF)],
    "gurmukhi": [(0x0A00, 0x0A7F)],
    "gujarati": [(0x0A80, 0x0AFF)],
    "oriya": [(0x0B00, 0x0B7F)],
    "tamil": [(0x0B80, 0x0BFF)],
    "telugu": [(0x0C00, 0x0C7F)],
    "kannada": [(0x0C80, 0x0CFF)],
    "malayalam": [(0x0D00, 0x0D7F)],
    "sinhala": [(0x0D80, 0x0DFF)],
    "thai": [(0x0E00, 0x0E7F)],
    "lao": [(0x0E80, 0x0EFF)],
    "tibetan": [(0x0F00, 0x0FFF)],
    "myanmar": [(0x1000, 0x109F)],
    "georgian": [(0x10A0, 0x10FF), (0x1C90, 0x1CBF)],
    "hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7FF)],
    "ethiopic": [(0x1200, 0x139F)],
    "khmer": [(0x1780, 0x17FF)],
    "kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "han": [(0x3005, 0x3007), (0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x33FFF)],
}
NO_LETTER = 0
OTHER_SCRIPT = 1
FIRST_NAMED_SCRIPT = 2
SCRIPT_COUNT = FIRST_NAMED_SCRIPT + len(SCRIPT_RANGES)
MAX_NGRAM_LENGTH = 4

_MARK = 255
# All letters are in the first four Unicode planes.
_CODE_POINTS = 0x40000
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """The words of a batch of texts, dictionary-encoded so that each distinct spelling is scored only once."""

    per_text: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    spellings: np.ndarray
    spelling_scripts: np.ndarray
    spelling_lengths: np.ndarray
    spelling_letters: np.ndarray


class Alphabet:
    """Lookup tables from each code point to its script and lowercase form."""

    def __init__(self):
        characters = list(map(chr, range(_CODE_POINTS)))
        categories = np.array(
            [unicodedata.category(character)[0] for character in characters]
        )
        self._scripts = np.full(_CODE_POINTS, OTHER_SCRIPT, np.uint8)
        for script, ranges in enumerate(SCRIPT_RANGES.values(), FIRST_NAMED_SCRIPT):
            for first, last in ranges:
                self._scripts[first : last + 1] = script
        self._scripts[categories != "L"] = NO_LETTER
        self._scripts[categories == "M"] = _MARK
        self._lower = np.array(
            [ord(character.lower()[0]) for character in characters], np.uint32
        )

    def split(self, texts: pa.Array) -> Words:
        """Split texts into runs of same-script letters, including combining marks. Offsets are in code points."""
        strings = texts.to_pylist()
        code_points = np.frombuffer(
            "\n".join(["", *strings, ""]).encode("utf-32-le"), np.uint32
        )
        text_starts = offsets([len(string) + 1 for string in strings]) + 1
        scripts = self._scripts.take(code_points, mode="clip")
        if (is_mark := scripts == _MARK).any():
            scripts = scripts[
                np.maximum.accumulate(
                    np.where(is_mark, 0, np.arange(len(code_points), dtype=np.int32))
                )
            ]

        boundaries = np.concatenate(
            [[0], np.flatnonzero(scripts[1:] != scripts[:-1]) + 1]
        )
        is_word = scripts[boundaries[:-1]] != NO_LETTER
        starts = boundaries[:-1][is_word]
        ends = boundaries[1:][is_word]
        buffers = [
            None,
            pa.py_buffer(boundaries * code_points.itemsize),
            pa.py_buffer(code_points),
        ]
        encoded = (
            pa.Array.from_buffers(pa.large_binary(), len(is_word), buffers)
            .filter(is_word)
            .dictionary_encode()
        )
        spelling_ids = encoded.indices.to_numpy()
        word_index_by_spelling = np.empty(len(encoded.dictionary), np.int64)
        word_index_by_spelling[spelling_ids] = np.arange(len(spelling_ids))
        letters = self._lower.take(
            np.frombuffer(b"".join(encoded.dictionary.to_pylist()), np.uint32)
        )

        word_counts = np.diff(np.searchsorted(starts, text_starts))
        base_offsets = np.repeat(text_starts[:-1], word_counts)
        return Words(
            word_counts,
            starts - base_offsets,
            ends - base_offsets,
            spelling_ids,
            scripts[starts[word_index_by_spelling]],
            ends[word_index_by_spelling] - starts[word_index_by_spelling],
            letters,
        )


def ngram_buckets(words: Words, hash_bits: int) -> Iterator[np.ndarray]:
    """For each n-gram length, yield the hash bucket of the n-gram at every position of every spelling.

    Each spelling is padded with a space on both sides, which adds two positions. Positions where
    no n-gram of that length fits get the sentinel bucket ``2 ** hash_bits``.
    """
    bounds = offsets(words.spelling_lengths + 2)
    is_letter = np.ones(bounds[-1], bool)
    is_letter[bounds[:-1]] = is_letter[bounds[1:] - 1] = False
    padded = np.full(bounds[-1], ord(" "), np.uint64)
    padded[is_letter] = words.spelling_letters
    remaining_chars = np.repeat(bounds[1:], words.spelling_lengths + 2) - np.arange(
        bounds[-1]
    )
    hashes = np.zeros_like(padded)
    for offset in range(MAX_NGRAM_LENGTH):
        hashes = (hashes + np.roll(padded, -offset)) * _HASH_MULTIPLIER
        yield np.where(
            remaining_chars > offset,
            (hashes >> np.uint64(64 - hash_bits)).view(np.int64),
            2**hash_bits,
        )
