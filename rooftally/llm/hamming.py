"""Link 64-bit fingerprints within a Hamming radius using a meet-in-the-middle search.

Two fingerprints are within a given distance if and only if some variant is within half that distance
of both. Each fingerprint therefore emits all its bit-flip variants within half the radius (2,081 at
radius 4), and equal variants are grouped together.

To reduce shuffle size, the shuffle key is a block of the variant's bits, whose value is called a cell.
One row represents all variants of a fingerprint in one cell, and the receiving task enumerates them.
Each flip pattern within the block costs a row, and more fingerprints need a wider block. Several blocks
are therefore used, and a variant is emitted only for blocks in which it flips few or no bits.

Oversized cells, such as those from a large near-duplicate cluster, are split by widening the key, up
to all 64 bits. This bounds the number of variants a task processes at a time.
"""

import math
from collections import Counter
from functools import reduce
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, lit, sequence

from rooftally.llm.batches import find_runs
from rooftally.operators.skew import LookupTable
from rooftally.sources.scratch import materialize

BITS = 64
MAX_VARIANTS_PER_CELL = 2**21
# Key bits added when splitting an oversized cell, and the factor by which the average cell starts below the limit.
SPLIT_BITS = 8
HEADROOM = 4
# More blocks would save a few more rows, but each regenerates some variants, which is costly for dense clusters.
MAX_BLOCKS = 3


class _Block(NamedTuple):
    """The start bit of a block's cell key, and the flip masks for the variants assigned to that block."""

    start: int
    masks: np.ndarray

    def key(self, key_bits: int) -> int:
        """Return the bitmask for a cell key of ``key_bits`` bits, wrapping from the highest bit to the lowest."""
        return _bit_range_mask(self.start, key_bits)

    def masks_by_cell(self, key_bits: int) -> np.ndarray:
        """Return the masks sorted by the key bits they flip."""
        return self.masks[np.argsort(self.masks & self.key(key_bits))]


def build_hamming_edges(
    fingerprints_df: DataFrame, radius: int, cell_variants: int = MAX_VARIANTS_PER_CELL
) -> DataFrame:
    """Return (``fingerprint``, ``other``) edges with the same connected components as all pairs within the radius.

    ``fingerprints_df`` must have unique ``fingerprint`` values and is scanned several times. Candidate
    pairs are verified within each cell and reduced to a spanning forest, so a dense cluster never
    emits all its pairs.
    """
    if not 0 <= radius <= BITS:
        raise ValueError(f"the radius must be from 0 to {BITS}")
    masks = _flip_masks(math.ceil(radius / 2))
    target_cell_count = fingerprints_df.count() * len(masks) * HEADROOM // cell_variants
    key_bits = min(target_cell_count.bit_length(), BITS)
    blocks = _plan_blocks(masks, key_bits, radius)
    block_idx = explode(sequence(lit(0), lit(len(blocks) - 1))).alias("block")
    unassigned_df = fingerprints_df.select(
        "fingerprint", block_idx, lit(0).cast("bigint").alias("flipped")
    )
    pending_df = _split_cells(unassigned_df, blocks, 0, key_bits)
    dfs_by_key_bits: dict[int, DataFrame] = {}
    while key_bits < BITS:
        sizes_df = pending_df.groupBy("block", "cell").agg(
            F.sum("variants").alias("variants")
        )
        oversized = LookupTable(
            sizes_df.filter(col("variants") > cell_variants).drop("variants"),
            ["block", "cell"],
        )
        if not oversized.row_count:
            break
        dfs_by_key_bits[key_bits] = oversized.attach(pending_df, "left_anti")
        next_bits = min(key_bits + SPLIT_BITS, BITS)
        pending_df, key_bits = (
            _split_cells(
                materialize(oversized.attach(pending_df, "left_semi")),
                blocks,
                key_bits,
                next_bits,
            ),
            next_bits,
        )
    dfs_by_key_bits[key_bits] = pending_df

    # A grid is one block at one key width.
    grids = [
        (block.key(key_bits), block.masks_by_cell(key_bits))
        for key_bits in dfs_by_key_bits
        for block in blocks
    ]
    level_dfs = [
        df.select(
            "fingerprint", "cell", (level * len(blocks) + col("block")).alias("grid")
        )
        for level, df in enumerate(dfs_by_key_bits.values())
    ]

    def build_cell_edges(cell: pa.Table) -> pa.Table:
        fingerprints = np.sort(cell["fingerprint"].to_numpy())
        variants, source_idx = _generate_variants(
            fingerprints, cell["cell"][0].as_py(), *grids[cell["grid"][0].as_py()]
        )
        roots = _find_component_roots(
            len(fingerprints),
            *_verified_pairs(fingerprints, variants, source_idx, radius),
        )
        is_non_root = roots != np.arange(len(fingerprints))
        return pa.table(
            {
                "fingerprint": fingerprints[is_non_root],
                "other": fingerprints[roots[is_non_root]],
            }
        )

    assigned_df = reduce(DataFrame.unionByName, level_dfs)
    return assigned_df.groupBy("cell", "grid").applyInArrow(
        build_cell_edges, "fingerprint bigint, other bigint"
    )


def _bit_range_mask(start: int, count: int) -> int:
    """Return a signed 64-bit mask of ``count`` bits from ``start``, wrapping from the highest bit to the lowest."""
    overflow_bits, low_bits = divmod((2**count - 1) << start, 2**BITS)
    return int(np.uint64(low_bits | overflow_bits).view(np.int64))


def _flip_masks(max_flips: int) -> np.ndarray:
    """Return all masks with at most ``max_flips`` bits set."""
    bit_combinations = (
        bits
        for count in range(max_flips + 1)
        for bits in combinations(range(BITS), count)
    )
    return np.array(
        [sum(1 << bit for bit in bits) for bits in bit_combinations], np.uint64
    ).view(np.int64)


def _plan_blocks(masks: np.ndarray, key_bits: int, radius: int) -> list[_Block]:
    """Plan adjacent blocks so that any two fingerprints within the radius share a variant in at least one.

    Assign a pair's differing bits alternately to each fingerprint, from the lowest bit up. Flipping them
    gives a shared midpoint variant, with the flips in any bit range split evenly. A block that allows
    ``max_flips`` per fingerprint therefore misses the pair only if they differ in more than twice that many
    of its bits. Blocks are added until a miss would require a distance greater than the radius. Each block
    needs only the variants of pairs that earlier blocks missed.

    At radius 4 the first block allows one flip. A pair that it misses differs in three or four of its
    bits, and so matches exactly in the second or third block, which allow no flips.
    """
    block_limit = min(MAX_BLOCKS, BITS // key_bits) if key_bits else 1
    blocks: list[_Block] = []
    min_missed_distance = 0
    while min_missed_distance <= radius:
        start = len(blocks) * key_bits
        max_flips = (
            math.ceil((radius + 1 - min_missed_distance) / (block_limit - len(blocks)))
            // 2
        )
        masks = masks[
            _hamming_distance(masks & _bit_range_mask(0, start), 0)
            >= min_missed_distance // 2
        ]
        blocks.append(
            _Block(
                start,
                masks[
                    _hamming_distance(masks & _bit_range_mask(start, key_bits), 0)
                    <= max_flips
                ],
            )
        )
        min_missed_distance += 2 * max_flips + 1
    return blocks


def _split_cells(
    df: DataFrame, blocks: list[_Block], key_bits: int, next_bits: int
) -> DataFrame:
    """Expand each row into one row per ``cell`` of ``next_bits`` bits that contains any of its ``variants``.

    ``flipped`` holds the bits in which a row's cell differs from its fingerprint. The broadcast table has
    at most one row per block and mask, regardless of the number of fingerprints.
    """
    splits = []
    for block_idx, block in enumerate(blocks):
        old_key = block.key(key_bits)
        new_key = block.key(next_bits)
        for mask, count in Counter((block.masks & new_key).tolist()).items():
            splits.append(
                {
                    "block": block_idx,
                    "flipped": mask & old_key,
                    "mask": mask,
                    "key": new_key,
                    "variants": count,
                }
            )
    splits_df = df.sparkSession.createDataFrame(pa.Table.from_pylist(splits))
    joined_df = df.select("fingerprint", "block", "flipped").join(
        broadcast(splits_df), ["block", "flipped"]
    )
    cell = col("fingerprint").bitwiseXOR(col("mask")).bitwiseAND(col("key"))
    return joined_df.select(
        "fingerprint",
        "block",
        cell.alias("cell"),
        col("mask").alias("flipped"),
        "variants",
    )


def _hamming_distance(left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64))


def _generate_variants(
    fingerprints: np.ndarray, cell: int, key_mask: int, masks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Generate all variants in one cell, each with the index of its source fingerprint.

    ``masks`` must be sorted by their key bits, so that those mapping a fingerprint to the cell are contiguous.
    """
    starts, stops = (
        np.searchsorted(masks & key_mask, (fingerprints & key_mask) ^ cell, side)
        for side in ("left", "right")
    )
    variants, source_idx = [], []
    for count in np.unique(stops - starts):
        indices = np.flatnonzero(stops - starts == count).astype(np.int32)
        variants.append(
            (
                fingerprints[indices, None]
                ^ sliding_window_view(masks, count)[starts[indices]]
            ).ravel()
        )
        source_idx.append(np.repeat(indices, count))
    return np.concatenate(variants), np.concatenate(source_idx)


def _find_duplicate_indices(values: np.ndarray) -> np.ndarray:
    """Return the indices of all values that occur more than once, grouped by value."""
    order = np.argsort(values)
    sorted_values = values[order]
    equals_next = sorted_values[1:] == sorted_values[:-1]
    return order[np.append(equals_next, False) | np.append(False, equals_next)]


def _verified_pairs(
    fingerprints: np.ndarray, variants: np.ndarray, source_idx: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pair the fingerprints sharing a variant with the one nearest that variant, keeping pairs within the radius.

    Any two fingerprints within the radius share a midpoint variant. Its nearest source fingerprint is
    within the radius of both, even for an odd radius, so they end up in the same connected component.
    """
    duplicate_idx = _find_duplicate_indices(variants)
    variants = variants[duplicate_idx]
    source_idx = source_idx[duplicate_idx].astype(np.int64)
    run_starts, run_lengths = find_runs(variants)
    sort_keys = (
        _hamming_distance(fingerprints[source_idx], variants).astype(np.int64)
        * len(fingerprints)
        + source_idx
    )
    nearest_idx = np.repeat(
        np.minimum.reduceat(sort_keys, run_starts) % len(fingerprints), run_lengths
    )
    left, right = np.divmod(
        np.unique(nearest_idx * len(fingerprints) + source_idx), len(fingerprints)
    )
    within_radius = _hamming_distance(fingerprints[left], fingerprints[right]) <= radius
    return left[within_radius], right[within_radius]


def _find_component_roots(
    node_count: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's connected component."""
    roots = np.arange(node_count)
    while not np.array_equal(left_roots := roots[left], right_roots := roots[right]):
        np.minimum.at(
            roots,
            np.maximum(left_roots, right_roots),
            np.minimum(left_roots, right_roots),
        )
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots
