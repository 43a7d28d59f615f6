"""Pre-tokenization: splitting texts into the pieces that BPE encodes independently."""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from rooftally.llm.batches import to_list_array, offsets

# The split pattern used by the public 50,000-token byte-level vocabularies, and the contractions it matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")

_OTHER, _LETTER, _NUMBER, _WHITE, _BORDER = range(5)
# Texts are joined with a byte that never occurs in UTF-8.
_SEPARATOR_BYTE = b"\xff"
# All letters, numbers and whitespace are in the first four Unicode planes.
_CODE_POINTS = 0x40000
_SURROGATES = range(0xD800, 0xE000)
# Word ends are safe chunk boundaries: no piece crosses one or depends on what follows it.
_WORD_END = regex.compile(r"\S(?=\s)")


class PatternSplitter:
    """Splits texts with an arbitrary regex, producing one piece per match."""

    def __init__(self, pattern: str):
        self._pattern = regex.compile(pattern)
        if self._pattern.groups:
            raise ValueError("the split pattern must have no capturing groups")

    def split(self, texts: list[str]) -> pa.ListArray:
        """Return the pieces of each text as bytes."""
        return pa.array(
            [self._pattern.findall(text, concurrent=False) for text in texts],
            pa.list_(pa.binary()),
        )

    def split_gradually(self, text: str, chunk_size: int) -> Iterator[pa.Array]:
        """Yield the pieces of one text in chunks of up to ``chunk_size`` pieces."""
        pieces = (match[0] for match in self._pattern.finditer(text, concurrent=False))
        while chunk := list(islice(pieces, chunk_size)):
            yield pa.array(chunk, pa.binary())


class StandardSplitter:
    """Vectorised equivalent of ``SPLIT_PATTERN`` that marks the first byte of each piece in all texts at once.

    No Python objects are created for the pieces. Letters and numbers follow Arrow's Unicode tables,
    because the ``regex`` package adopts new characters sooner than tiktoken and would split differently.
    """

    def __init__(self):
        characters = [
            "\0" if code_point in _SURROGATES else chr(code_point)
            for code_point in range(_CODE_POINTS)
        ]
        self._kinds = np.full(_CODE_POINTS, _OTHER, np.uint8)
        self._kinds[np.asarray(pc.utf8_is_alpha(characters))] = _LETTER
        self._kinds[np.asarray(pc.utf8_is_numeric(characters))] = _NUMBER
        self._kinds[
            [match.start() for match in regex.finditer(r"\s", "".join(characters))]
        ] = _WHITE

    def split(self, texts: list[str]) -> pa.ListArray:
        """Return the pieces of each text as bytes."""
        data = np.frombuffer(
            _SEPARATOR_BYTE.join([b"", *map(str.encode, texts), b""]), np.uint8
        )
        char_classes = self._kinds_of_bytes(data)
        is_start = _find_run_starts(data, char_classes)
        _mark_contractions(data, is_start)

        is_content = char_classes != _BORDER
        content = data[is_content]
        piece_offsets = np.append(
            np.flatnonzero(is_start[is_content]), len(content)
        ).astype(np.int32)
        pieces = pa.Array.from_buffers(
            pa.binary(),
            len(piece_offsets) - 1,
            [None, *map(pa.py_buffer, (piece_offsets, content))],
        )
        text_offsets = offsets(np.diff(np.flatnonzero(~is_content)) - 1)
        return to_list_array(
            np.diff(np.searchsorted(piece_offsets, text_offsets)), pieces
        )

    def split_gradually(self, text: str, chunk_size: int) -> Iterator[pa.Array]:
        """Yield the pieces of one text in chunks that stop at the first word end after ``chunk_size`` characters."""
        start = 0
        while start < len(text):
            word_end = _WORD_END.search(text, start + chunk_size)
            stop = word_end.end() if word_end else len(text)
            yield self.split([text[start:stop]]).values
            start = stop

    def _kinds_of_bytes(self, data: np.ndarray) -> np.ndarray:
        """Return, for each byte, the class of the character it belongs to."""
        char_classes = self._kinds[data]
        is_separator = data == ord(_SEPARATOR_BYTE)
        char_classes[is_separator] = _BORDER
        is_multibyte = (data >= 0x80) & ~is_separator
        code_points = np.frombuffer(
            data[is_multibyte].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        char_classes[is_multibyte] = np.repeat(
            self._kinds.take(code_points, mode="clip"),
            2 + (code_points >= 0x800) + (code_points >= 0x10000),
        )
        return char_classes


def get_splitter(pattern: str) -> PatternSplitter | StandardSplitter:
    """Return the fastest splitter that supports the pattern."""
    return StandardSplitter() if pattern == SPLIT_PATTERN else PatternSplitter(pattern)


def _find_run_starts(data: np.ndarray, char_classes: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes where the character class changes.

    When whitespace is followed by more text, its last character starts a new piece. If that
    character is a space, the piece also includes the following run.
    """
    is_start = np.append(True, char_classes[1:] != char_classes[:-1])
    last_whitespace = np.flatnonzero(
        (char_classes[:-1] == _WHITE) & (char_classes[1:] < _WHITE)
    )
    is_start[last_whitespace[data[last_whitespace] == ord(" ")] + 1] = False
    while (is_continuation_byte := data[last_whitespace] & 0xC0 == 0x80).any():
        last_whitespace -= is_continuation_byte
    is_start[last_whitespace] = True
    return is_start


def _mark_contractions(data: np.ndarray, is_start: np.ndarray) -> None:
    """Update ``is_start`` in place so that each contraction whose apostrophe starts a piece is a single piece."""
    apostrophes = np.flatnonzero(is_start & (data == ord("'")))
    for contraction in CONTRACTIONS:
        match_starts = apostrophes
        for offset, byte in enumerate(contraction):
            match_starts = match_starts[data[match_starts + offset] == byte]
        is_start[match_starts + 1], is_start[match_starts + len(contraction)] = (
            False,
            True,
        )
