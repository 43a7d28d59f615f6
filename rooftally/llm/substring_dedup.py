"""Substring deduplication: remove passages that already occur in a document with a smaller id.

Every sliding window of a fixed number of words gets a 96-bit Rabin-Karp hash. 32 bits select the
bucket by which Spark groups the windows, and the other 64 distinguish windows within a bucket. The
number of buckets scales with the corpus, so the collision probability per window stays near 1e-13.

Windows are first deduplicated map-side within each slice of texts, and only those with the smallest
document id for a hash are sent to that hash's bucket. This avoids task skew even when a third of
all documents share a passage.

Windows are shuffled in serialized blocks, because one row per window would be several times the
size of the corpus. To keep blocks large, each slice is partitioned into at most ``FAN_OUT`` of them.
With more buckets than that, windows are routed through several shuffles, each of which subdivides
the buckets of the previous one.
"""

import math
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    flatten,
    get,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
    zip_with,
)

from rooftally.llm.batches import find_runs, slice_by_size
from rooftally.llm.columns import bind_once, text_or_empty, words
from rooftally.llm.window_hashes import (
    WINDOW_DTYPE,
    hash_windows,
    serialize_windows,
    deserialize_windows,
)
from rooftally.operators.skew import LookupTable

# Target bytes of text per bucket, which is about a million windows.
BUCKET_TEXT_BYTES = 6 * 2**20
# Deduplicate a bucket whenever this many windows are buffered, so only those with the smallest owner stay in memory.
TALLY_WINDOWS = 2**19
FAN_OUT = 2**14

_MAX_ID = 2**63 - 1
_KEY = ["owner", "version"]
_BLOCK_SCHEMA = "bucket bigint, lost boolean, block binary"


def drop_repeated_passages(docs: DataFrame, window_words: int = 13) -> DataFrame:
    """Return each row's ``doc_id``, deduplicated ``text``, original ``n_words``, ``n_removed`` and ``removed`` intervals.

    Words are split on ASCII whitespace and compared without normalization. A word is removed if it is
    in a window that also occurs in a document with a smaller id; repeats within one document are kept.
    Intervals are maximal and use zero-based word offsets with an exclusive ``end``. The remaining words
    are joined by single spaces. No words are removed from a text shorter than one window.

    Rows with the same id are not deduplicated against each other, and each gets the result for its own text.
    A null id is treated as the largest.
    """
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    owner = coalesce(col("doc_id").cast("bigint"), lit(_MAX_ID))
    n_rows, n_ids, text_bytes = docs.agg(
        count("*"), count_distinct(owner), F.sum(octet_length(text_or_empty()))
    ).first()
    # Unique ids need no disambiguation, so use a constant version, which takes no space in the shuffle.
    version = lit(0) if n_rows == n_ids else F.hash(text_or_empty())
    keyed_docs = docs.select(
        "doc_id",
        owner.alias("owner"),
        version.alias("version"),
        text_or_empty().alias("text"),
    )
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = max(2 * n_partitions, (text_bytes or 0) // BUCKET_TEXT_BYTES)

    duplicate_starts = (
        _find_repeated_windows(keyed_docs.drop("doc_id"), window_words, n_buckets)
        .groupBy(*_KEY)
        .agg(sort_array(collect_set("start")).alias("starts"))
    )
    intervals = bind_once(
        col("starts"), lambda starts: _merge_windows(starts, window_words)
    ).alias("removed")
    with_intervals = LookupTable(
        duplicate_starts.select(*_KEY, intervals), _KEY
    ).attach(keyed_docs, "left")

    removed = coalesce("removed", array().cast("array<struct<start: int, end: int>>"))
    return with_intervals.withColumn("words", words(col("text"))).select(
        "doc_id",
        bind_once(
            col("words"), lambda all_words: _remove_intervals(all_words, removed)
        ).alias("text"),
        size("words").cast("bigint").alias("n_words"),
        aggregate(
            removed,
            lit(0).cast("bigint"),
            lambda acc, interval: acc + interval["end"] - interval["start"],
        ).alias("n_removed"),
        removed.alias("removed"),
    )


def _find_repeated_windows(
    keyed_docs: DataFrame, width: int, n_buckets: int
) -> DataFrame:
    """Return the ``owner``, ``version`` and ``start`` of each window that also occurs under a smaller owner id."""
    n_shuffles = max(1, math.ceil(math.log(n_buckets, FAN_OUT)))
    fan_out = math.ceil(n_buckets ** (1 / n_shuffles))

    def hash_and_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_size(pc.binary_length(batch["text"])):
                windows = hash_windows(batch[row_slice], width)
                windows["route"] = windows["route"] % np.uint64(fan_out**n_shuffles)
                yield from _deduplicate_and_partition(windows, 0, fan_out)

    def repartition_bucket(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for is_duplicate, windows in _iter_window_batches(batches):
            yield from (
                _forward_duplicates if is_duplicate else _deduplicate_and_partition
            )(windows, key[0].as_py(), fan_out)

    blocks = keyed_docs.mapInArrow(hash_and_partition, _BLOCK_SCHEMA)
    for remaining_shuffles in range(n_shuffles - 1, 0, -1):
        # Salt each intermediate bucket across as many groups as it will have final buckets.
        salted = blocks.withColumn(
            "share", pmod(xxhash64("block"), lit(fan_out**remaining_shuffles))
        )
        blocks = salted.groupBy("bucket", "share").applyInArrow(
            repartition_bucket, _BLOCK_SCHEMA
        )
    return blocks.groupBy("bucket").applyInArrow(
        _find_repeats_in_bucket, "owner bigint, version int, start int"
    )


def _is_duplicate_window(windows: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the windows whose hash also occurs under a smaller owner id."""
    order = np.argsort(windows["hash"])
    starts, counts = find_runs(windows["hash"][order])
    owners = windows["owner"][order]
    duplicate_mask = np.empty(len(windows), bool)
    duplicate_mask[order] = owners > np.repeat(
        np.minimum.reduceat(owners, starts), counts
    )
    return duplicate_mask


def _deduplicate_and_partition(
    windows: np.ndarray, bucket: int, fan_out: int
) -> Iterator[pa.RecordBatch]:
    """Forward the duplicates in a batch of windows, and partition the rest into one block per sub-bucket."""
    duplicate_mask = _is_duplicate_window(windows)
    yield from _forward_duplicates(windows.compress(duplicate_mask), bucket, fan_out)
    windows["route"], sub_buckets = np.divmod(windows["route"], fan_out)
    order = np.flatnonzero(~duplicate_mask)[
        np.argsort(sub_buckets[~duplicate_mask], kind="stable")
    ]
    if len(order):
        starts, _ = find_runs(sub_buckets[order])
        blocks = [
            serialize_windows(windows.take(indices))
            for indices in np.split(order, starts[1:])
        ]
        bucket_ids = bucket * fan_out + sub_buckets[order[starts]].astype(np.int64)
        yield pa.record_batch(
            {"bucket": bucket_ids, "lost": [False] * len(blocks), "block": blocks}
        )


def _forward_duplicates(
    lost: np.ndarray, bucket: int, fan_out: int
) -> Iterator[pa.RecordBatch]:
    """Send the known duplicates in ``lost`` to an arbitrary sub-bucket, zeroing the hashes they no longer need."""
    if len(lost):
        lost["hash"] = lost["route"] = 0
        block = serialize_windows(lost)
        target_bucket = bucket * fan_out + zlib.crc32(block) % fan_out
        yield pa.record_batch(
            {"bucket": [target_bucket], "lost": [True], "block": [block]}
        )


def _iter_window_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[bool, np.ndarray]]:
    """Deserialize blocks and yield ``(is_duplicate, windows)``, buffering all but known duplicates into larger batches."""
    buffer, n_buffered = [], 0
    for batch in batches:
        for is_duplicate, block in zip(
            batch["lost"].to_pylist(), batch["block"], strict=True
        ):
            windows = deserialize_windows(block.as_py())
            if is_duplicate:
                yield True, windows
                continue
            buffer.append(windows)
            n_buffered += len(windows)
            if n_buffered >= TALLY_WINDOWS:
                windows = np.concatenate(buffer)
                buffer = []
                n_buffered = 0
                yield False, windows
    if buffer:
        yield False, np.concatenate(buffer)


def _find_repeats_in_bucket(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    retained_windows = np.empty(0, WINDOW_DTYPE)
    for is_duplicate, windows in _iter_window_batches(batches):
        if not is_duplicate:
            retained_windows = np.concatenate([retained_windows, windows])
            duplicate_mask = _is_duplicate_window(retained_windows)
            retained_windows, windows = retained_windows.compress(
                ~duplicate_mask
            ), retained_windows.compress(duplicate_mask)
        yield pa.record_batch(
            {name: np.ascontiguousarray(windows[name]) for name in (*_KEY, "start")}
        )


def _merge_windows(starts: Column, width: int) -> Column:
    """Merge overlapping or adjacent windows into maximal intervals. ``starts`` must be sorted."""
    first_starts = F.filter(
        starts, lambda start, i: coalesce(start - get(starts, i - 1) > width, lit(True))
    )
    last_starts = F.filter(
        starts, lambda start, i: coalesce(get(starts, i + 1) - start > width, lit(True))
    )
    return zip_with(
        first_starts,
        last_starts,
        lambda first, last: struct(first.alias("start"), (last + width).alias("end")),
    )


def _remove_intervals(all_words: Column, intervals: Column) -> Column:
    starts = array_prepend(intervals["end"], 0)
    ends = array_append(intervals["start"], size(all_words))
    retained_slices = zip_with(
        starts, ends, lambda start, end: F.slice(all_words, start + 1, end - start)
    )
    return array_join(flatten(retained_slices), " ")
