"""Tests that SimHash fingerprints and near-duplicate clusters match a brute-force pairwise reference."""

import math
import random
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import xxhash64

from rooftally.llm import queries
from rooftally.llm.hamming import _plan_blocks, _flip_masks, build_hamming_edges
from rooftally.llm.simhash import drop_near_duplicates, label_near_duplicates
from tests.llm.support import sorted_tuples, lower_ascii, generate_text, split_words
from tests.event_log import measured


def simhash(text):
    words = split_words(lower_ascii(text or ""))
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), seed=42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & (1 << bit)) > len(hashes)
    )


def distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def assert_links_connect_close_pairs(spark, fingerprints, radius, **options):
    signed_fingerprints = sorted(
        {(fingerprint + 2**63) % 2**64 - 2**63 for fingerprint in fingerprints}
    )
    edges = sorted_tuples(
        build_hamming_edges(
            spark.createDataFrame(zip(signed_fingerprints), "fingerprint bigint"),
            radius,
            **options,
        )
    )
    close_pairs = [
        pair
        for pair in combinations(signed_fingerprints, 2)
        if distance(*pair) <= radius
    ]
    assert connected_components(signed_fingerprints, edges) == connected_components(
        signed_fingerprints, close_pairs
    )
    return len(set(edges)), len(close_pairs)


def test_query_matches_brute_force(spark, corpus, corpus_rows):
    fingerprints = {row["doc_id"]: simhash(row["text"]) for row in corpus_rows}
    component_ids = connected_components(
        fingerprints,
        (
            pair
            for pair in combinations(fingerprints, 2)
            if distance(*map(fingerprints.get, pair)) <= 4
        ),
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", component_ids[doc_id])
        for doc_id, fingerprint in fingerprints.items()
    ]
    assert sorted_tuples(queries.simhash_dedup(spark, corpus)) == sorted_tuples(
        expected
    )


@pytest.mark.parametrize("radius", range(6))
def test_near_duplicates_are_connected_transitively(spark, radius):
    rng = random.Random(radius)
    fingerprints = [0, 2**63, 2**64 - 1]
    for _ in range(40):
        fingerprints.append(rng.getrandbits(64))
        for _ in range(6):
            fingerprints.append(
                fingerprints[-1]
                ^ sum(
                    1 << bit
                    for bit in rng.sample(range(64), rng.randint(1, radius + 1))
                )
            )
    assert_links_connect_close_pairs(spark, fingerprints, radius)


@pytest.mark.parametrize("cell_variants", [20, 20_000])
def test_dense_cluster_is_split_without_generating_all_pairs(spark, cell_variants):
    rng = random.Random(9)
    centre = rng.getrandbits(64)
    variable_bits = [0, 9, 20, 31, 40, 47, 55, 61, 62, 63]
    fingerprints = [
        centre ^ sum(1 << bit for bit in rng.sample(variable_bits, rng.randint(0, 3)))
        for _ in range(400)
    ]
    fingerprints += [
        centre ^ sum(1 << bit for bit in rng.sample(range(64), 5)) for _ in range(40)
    ]
    num_edges, num_pairs = assert_links_connect_close_pairs(
        spark, fingerprints, 4, cell_variants=cell_variants
    )
    assert num_edges < num_pairs / 2


def test_shuffle_records_per_fingerprint_grow_slowly(spark):
    def measure_shuffle_ratio(count):
        fingerprints_df = spark.range(count, numPartitions=2).select(
            xxhash64("id").alias("fingerprint")
        )
        with measured(spark) as metrics:
            assert build_hamming_edges(fingerprints_df, 4).collect() == []
        return metrics.records_shuffled / count

    small_input_ratio = measure_shuffle_ratio(3_000)
    large_input_ratio = measure_shuffle_ratio(24_000)
    assert large_input_ratio < 11 and large_input_ratio - small_input_ratio < 3.5


@pytest.mark.parametrize("width", [0, 1, 10, 21, 22, 32, 33, 64])
def test_blocks_cover_all_flip_masks_and_bit_differences(width):
    flip_masks = _flip_masks(2)
    blocks = _plan_blocks(flip_masks, width, 4)
    assert set(np.concatenate([block.masks for block in blocks])) == set(flip_masks)
    pairwise_xors = np.concatenate(
        [np.bitwise_xor.outer(block.masks, block.masks).ravel() for block in blocks]
    )
    assert len(np.unique(pairwise_xors)) == sum(
        math.comb(64, num_bits) for num_bits in range(5)
    )


@pytest.mark.parametrize("radius", range(1, 6))
def test_close_pairs_are_connected_regardless_of_bit_positions(spark, radius):
    rng, fingerprints = random.Random(radius), []
    for num_bits in (radius, radius + 1):
        for bits in combinations([0, 1, 2, 3, 6, 8, 11, 13, 17, 63], num_bits):
            fingerprints += [
                base := rng.getrandbits(64),
                base ^ sum(1 << bit for bit in bits),
            ]
    num_variants = len(fingerprints) * len(_flip_masks(math.ceil(radius / 2)))
    assert_links_connect_close_pairs(
        spark, fingerprints, radius, cell_variants=num_variants // 10
    )


@pytest.mark.parametrize("rows", [[], [(None, None)], [(1, ""), (1, ""), (None, None)]])
def test_empty_input_and_empty_texts(documents, rows):
    labelled_df = label_near_duplicates(documents(rows)).select(
        "doc_id", "fingerprint", "component_id", "group_size"
    )
    assert sorted_tuples(labelled_df) == sorted_tuples(
        [(doc_id, 0, rows[0][0], len(rows)) for doc_id, _ in rows]
    )


@pytest.mark.parametrize("plan", ["spark", "as_if_huge"])
def test_dedup_keeps_one_row_per_cluster(request, documents, plan):
    request.getfixturevalue(plan)
    rng = random.Random(10)
    base_text, other_text, null_id_text = (generate_text(rng, 3000) for _ in range(3))
    rows = [
        (5, base_text),
        (2, f"{base_text} lami"),
        (None, base_text),
        (7, other_text),
        (7, other_text),
        (7, "alone"),
        (9, None),
        (8, " "),
    ]
    docs = documents(
        [
            *rows,
            (None, null_id_text),
            (None, null_id_text),
            *((doc_id, base_text) for doc_id in range(10, 70)),
        ]
    )
    labelled_df = label_near_duplicates(docs).select("component_id", "group_size")
    assert sorted_tuples(labelled_df) == [(2, 63)] * 63 + [
        (7, 1),
        (7, 2),
        (7, 2),
        (8, 2),
        (8, 2),
        (None, 2),
        (None, 2),
    ]
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    expected = [
        (2, f"{base_text} lami"),
        (7, other_text),
        (7, "alone"),
        (8, " "),
        (None, null_id_text),
    ]
    assert sorted_tuples(deduped_df.select("doc_id", "text")) == sorted_tuples(expected)
