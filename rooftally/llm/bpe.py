"""Byte-level BPE encoding and decoding using a given table of merge ranks.

Text is pre-tokenized into pieces with a regex. The distinct pieces of a batch are bucketed by length
into padded matrices. Each iteration merges the leftmost lowest-ranked pair in every row, then shrinks
the matrix by one column and drops the finished rows. No shuffle is required.
"""

import base64
import heapq
from collections.abc import Mapping
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from rooftally.llm.batches import to_list_array, map_texts, offsets, slice_by_size
from rooftally.llm.pieces import SPLIT_PATTERN, get_splitter

# Matrix merging is quadratic in the width. Longer pieces use an equivalent heap-based merge.
WIDEST_MATRIX = 1024
# Short pieces are common enough to justify one matrix per length. Longer ones are padded to a power of two.
MAX_UNPADDED_WIDTH = 16

# Pre-tokenizing a slice uses up to 20x the memory of its text.
SLICE_BYTES = 2**20
SLICE_PIECES = 2**18

PAD = -1
NO_MERGE = np.iinfo(np.int32).max


class Vocabulary:
    """A BPE vocabulary indexed by rank, with a hash table mapping each token pair to its merged token."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        single_bytes = [bytes([value]) for value in range(256)]
        if not all(token in ranks for token in single_bytes):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        merges = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._splitter = get_splitter(pattern)
        self._tokens = pa.array(
            [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)],
            pa.binary(),
        )
        self._byte_ids = np.array([ranks[token] for token in single_bytes], np.int32)
        self._pairs = pd.Index(np.fromiter(merges, np.int64))
        # A failed lookup returns -1, which indexes the trailing NO_MERGE sentinel.
        self._merged = np.array([*merges.values(), NO_MERGE], np.int32)

    @classmethod
    def from_file(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Load a ``.tiktoken`` file, where each line contains a base64-encoded token and its rank."""
        entries = (
            line.split() for line in Path(path).read_bytes().splitlines() if line
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token IDs."""
        if len(texts) != 1:
            pieces = self._splitter.split(texts.to_pylist())
            ids = self._encode_pieces(pieces.values)
            return pa.ListArray.from_arrays(
                ids.offsets.take(pieces.offsets), ids.values
            )
        # A single-text slice can be arbitrarily large, so encode its pieces in chunks.
        chunks = self._splitter.split_gradually(texts[0].as_py(), SLICE_PIECES)
        ids = pa.chunked_array(
            (self._encode_pieces(chunk).values for chunk in chunks), pa.int32()
        ).combine_chunks()
        return to_list_array([len(ids)], ids)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token IDs to bytes."""
        flat_ids = ids.flatten()
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._tokens))
        )
        tokens = self._tokens.take(pc.if_else(in_range, flat_ids, None))
        decoded = pc.binary_join(
            to_list_array(ids.value_lengths().fill_null(0).to_numpy(), tokens), b""
        )
        return pc.if_else(ids.is_valid(), decoded, None)

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Return the token IDs of each piece, encoding duplicates only once."""
        dict_array = pieces.dictionary_encode()
        return self._encode_distinct(dict_array.dictionary).take(dict_array.indices)

    def _encode_distinct(self, pieces: pa.Array) -> pa.ListArray:
        """Encode distinct pieces. A piece in the vocabulary maps directly to its token ID, bypassing merges."""
        lengths = pc.binary_length(pieces).to_numpy()
        direct_ids = pc.index_in(pieces, self._tokens).fill_null(PAD).to_numpy()
        widths = np.where(direct_ids == PAD, _matrix_widths(lengths), 0)
        encoded = [
            to_list_array(
                np.ones(np.sum(widths == 0), np.int32), direct_ids[widths == 0]
            )
        ]
        for width in np.unique(widths[widths > 0]):
            bucket = pieces.filter(widths == width)
            if width > WIDEST_MATRIX:
                encoded.append(
                    pa.array(
                        [self._merge_long(piece.as_py()) for piece in bucket],
                        pa.list_(pa.int32()),
                    )
                )
                continue
            token_mask = np.arange(width + 1) < lengths[widths == width, None]
            matrix = np.full(token_mask.shape, PAD, np.int32)
            matrix[token_mask] = self._byte_ids[
                np.frombuffer(bucket.buffers()[-1], np.uint8, token_mask.sum())
            ]
            merged = self._merge_rows(matrix)
            encoded.append(
                to_list_array(np.sum(merged != PAD, axis=1), merged[merged != PAD])
            )
        return pa.concat_arrays(encoded).take(
            np.argsort(np.argsort(widths, kind="stable"))
        )

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        return self._merged[self._pairs.get_indexer(keys.ravel())].reshape(keys.shape)

    def _merge_rows(self, ids: np.ndarray) -> np.ndarray:
        """Merge each row until no mergeable pair remains. The last column pads both ends, as indexing wraps."""
        result = np.full_like(ids, PAD)
        active_rows = np.arange(len(ids))
        ranks = self._pair_ranks(ids, np.roll(ids, -1, axis=1))
        while len(active_rows):
            pos = ranks.argmin(axis=1)
            merged_ids = ranks[np.arange(len(active_rows)), pos]
            is_done = merged_ids == NO_MERGE
            result[active_rows[is_done], : ids.shape[1]] = ids[is_done]

            keep_mask = ~is_done[:, None] & (
                np.arange(ids.shape[1]) != pos[:, None] + 1
            )
            active_rows = active_rows[~is_done]
            pos = pos[~is_done]
            merged_ids = merged_ids[~is_done]
            shape = len(active_rows), ids.shape[1] - 1
            ids = ids[keep_mask].reshape(shape)
            ranks = ranks[keep_mask].reshape(shape)

            row_idx = np.arange(len(active_rows))
            ids[row_idx, pos] = merged_ids
            ranks[row_idx, pos] = self._pair_ranks(merged_ids, ids[row_idx, pos + 1])
            ranks[row_idx, pos - 1] = self._pair_ranks(
                ids[row_idx, pos - 1], merged_ids
            )
        return result

    def _merge_long(self, piece: bytes) -> list[int]:
        """Merge a long piece using a doubly linked list and a min-heap of pairs keyed by rank and position."""
        initial_ids = np.append(self._byte_ids[np.frombuffer(piece, np.uint8)], PAD)
        ids = initial_ids.tolist()
        ranks = self._pair_ranks(initial_ids, np.roll(initial_ids, -1)).tolist()
        prev_pos = list(range(-1, len(piece)))
        next_pos = list(range(1, len(piece) + 2))
        heap = sorted((rank, pos) for pos, rank in enumerate(ranks) if rank != NO_MERGE)
        while heap:
            rank, pos = heapq.heappop(heap)
            if ranks[pos] != rank:
                continue
            removed_pos = next_pos[pos]
            ids[pos], ranks[removed_pos] = rank, NO_MERGE
            next_pos[pos], prev_pos[next_pos[removed_pos]] = next_pos[removed_pos], pos
            for left, right in (prev_pos[pos], pos), (pos, next_pos[pos]):
                key = ids[left] << 32 | ids[right]
                ranks[left] = (
                    int(self._merged[self._pairs.get_loc(key)])
                    if key in self._pairs
                    else NO_MERGE
                )
                if ranks[left] != NO_MERGE:
                    heapq.heappush(heap, (ranks[left], left))
            ids[removed_pos] = PAD
        return [token_id for token_id in ids if token_id != PAD]


def _matrix_widths(lengths: np.ndarray) -> np.ndarray:
    padded_widths = 2 ** np.ceil(np.log2(np.maximum(lengths, 1))).astype(np.int64)
    return np.where(lengths > MAX_UNPADDED_WIDTH, padded_widths, np.maximum(lengths, 1))


def encode(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Encode text as token IDs, without special tokens. Null or empty text yields an empty array.

    Rows are encoded independently, so duplicate rows and other columns do not affect the result.
    """
    return map_texts(text, vocabulary.encode, "array<int>", SLICE_BYTES)


def encode_and_decode(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Round-trip text in a single UDF, returning a struct of ``token_ids`` and their ``decoded`` bytes.

    Chaining ``encode`` and ``decode`` would send the IDs through a second Python worker.
    """

    def apply(texts: pa.Array) -> pa.StructArray:
        ids = vocabulary.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, vocabulary.decode(ids)], ["token_ids", "decoded"]
        )

    return map_texts(
        text, apply, "struct<token_ids: array<int>, decoded: binary>", SLICE_BYTES
    )


def decode(token_ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode token IDs to bytes. IDs produced by ``encode`` decode to the original text as UTF-8.

    Returns null if the array is null, or contains a null or an out-of-vocabulary ID.
    """

    def apply(ids: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                vocabulary.decode(ids[chunk])
                for chunk in slice_by_size(ids.value_lengths())
            ]
        )

    return arrow_udf(apply, "binary")(token_ids)
