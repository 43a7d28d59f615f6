"""Rabin-Karp hashing of sliding word windows, with compact serialization for shuffling."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard

from rooftally.llm.batches import positions_within_items

# (prime modulus, base) for each of three independent 32-bit rolling hashes.
ROLLING_HASHES = (
    (4294967291, 2654435761),
    (4294967279, 2246822519),
    (4294967231, 3266489917),
)

# Window record: 64-bit hash, 32-bit bucketing hash, document id, document version and start offset in words.
WINDOW_DTYPE = np.dtype(
    [
        ("hash", "<u8"),
        ("route", "<u4"),
        ("owner", "<i8"),
        ("version", "<i4"),
        ("start", "<i4"),
    ]
)


def hash_windows(docs: pa.RecordBatch, window_size: int) -> np.ndarray:
    """Hash every window of ``window_size`` words in a batch with ``owner``, ``version`` and ``text`` columns."""
    tokens = pc.ascii_split_whitespace(docs["text"])
    is_word = pc.greater(pc.binary_length(tokens.flatten()), 0)
    words = tokens.flatten().filter(is_word).dictionary_encode()
    doc_indices = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
    digests = b"".join(
        map(
            xxhash.xxh3_128_digest, words.dictionary.cast(pa.large_binary()).to_pylist()
        )
    )
    symbols = np.frombuffer(digests, "<u4").reshape(-1, 4).T

    doc_lengths = np.bincount(doc_indices, minlength=len(docs))
    positions = positions_within_items(doc_lengths)
    starts = np.flatnonzero(positions + window_size <= doc_lengths[doc_indices])
    high, low, bucket_hash = (
        rolling_hashes(
            symbols[i][words.indices.to_numpy()], window_size, modulus, base
        )[starts]
        for i, (modulus, base) in enumerate(ROLLING_HASHES)
    )
    windows = np.empty(len(starts), WINDOW_DTYPE)
    windows["hash"], windows["route"], windows["start"] = (
        high << np.uint64(32) | low,
        bucket_hash,
        positions[starts],
    )
    for name in "owner", "version":
        windows[name] = docs[name].to_numpy()[doc_indices[starts]]
    return windows


def rolling_hashes(
    symbols: np.ndarray, window_size: int, modulus: int, base: int
) -> np.ndarray:
    """Compute ``sum(symbols[i + j] * base ** j for j in range(window_size)) % modulus`` for each full window.

    Each hash is the difference of two prefix sums, multiplied by the modular inverse of ``base ** i``.
    """
    count = max(len(symbols) - window_size + 1, 0)
    prefix_sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(
        symbols * _modular_powers(base, len(symbols), modulus) % modulus,
        out=prefix_sums[1:],
    )
    return (
        (prefix_sums[window_size:] - prefix_sums[:count])
        % modulus
        * _modular_powers(pow(base, -1, modulus), count, modulus)
        % modulus
    )


def serialize_windows(windows: np.ndarray) -> bytes:
    """Serialize windows to about ten bytes each, transposing them into byte planes for better compression."""
    return zstandard.compress(
        windows.view(np.uint8).reshape(-1, WINDOW_DTYPE.itemsize).T.tobytes(), 1
    )


def deserialize_windows(payload: bytes) -> np.ndarray:
    """Decode the output of ``serialize_windows``."""
    byte_planes = np.frombuffer(zstandard.decompress(payload), np.uint8).reshape(
        WINDOW_DTYPE.itemsize, -1
    )
    return byte_planes.T.flatten().view(WINDOW_DTYPE)


def _modular_powers(base: int, count: int, modulus: int) -> np.ndarray:
    powers = np.ones(1, np.uint64)
    while len(powers) < count:
        powers = np.concatenate(
            [
                powers,
                powers[: count - len(powers)]
                * pow(base, len(powers), modulus)
                % modulus,
            ]
        )
    return powers[:count]
