"""Near-duplicate detection: transitively group documents whose SimHash fingerprints are close in Hamming distance.

Fingerprints are deduplicated first, so exact copies add no comparisons. Texts without words have
fingerprint zero, which is matched like any other. A group is identified by its smallest id, with
null ids sorted last.
"""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, min_by, when

from rooftally.llm.batches import map_texts
from rooftally.llm.columns import document_key, row_struct
from rooftally.llm.hamming import BITS, build_hamming_edges
from rooftally.operators.components import connected_components
from rooftally.operators.skew import LookupTable
from rooftally.sources.scratch import materialize, materialize_and_clean_up

SEED = 42
_SHINGLE_BATCH_SIZE = 2**15


def fingerprint(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute a text's SimHash as a bigint: the bits set in over half of the XXH64 hashes of its word shingles.

    Words are split on ASCII whitespace, and A-Z is lowercased. Repeated shingles count each
    time, and a text with fewer than ``shingle_words`` words is a single shingle.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        values = [
            _simhash(text_bytes, shingle_words)
            for text_bytes in texts.cast(pa.large_binary()).to_pylist()
        ]
        return pa.array(values, pa.int64())

    return map_texts(text, fingerprint_batch, "bigint")


def label_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``group_size`` for every row, including duplicates."""
    return _assign_duplicate_groups(docs, shingle_words, max_distance).select(
        "document.doc_id",
        "fingerprint",
        coalesce("keep_id", "document.doc_id").alias("component_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the row with the smallest id in each group, with all its columns. If several rows tie, keep one."""
    grouped = _assign_duplicate_groups(docs, shingle_words, max_distance).filter(
        col("group").isNotNull()
    )
    has_min_id = col("document.doc_id").eqNullSafe(col("keep_id"))
    tied_groups = LookupTable(
        grouped.filter(has_min_id).groupBy("group").count().filter(col("count") > 1),
        ["group"],
    )
    duplicates_or_ties = tied_groups.attach(grouped, "left").filter(
        ~has_min_id | col("count").isNotNull()
    )
    drop_candidates = duplicates_or_ties.select(
        "document", when(has_min_id, col("group")).alias("tied_in")
    ).distinct()
    lookup = LookupTable(drop_candidates, ["document"])
    keyed_docs = docs.select(document_key(), row_struct())
    retained_docs = lookup.attach(keyed_docs, "left_anti").select("row.*")
    if not tied_groups.row_count:
        return retained_docs
    tied_docs = lookup.attach(keyed_docs).filter(col("tied_in").isNotNull())
    return retained_docs.union(
        tied_docs.groupBy("tied_in")
        .agg(min_by("row", "document").alias("row"))
        .select("row.*")
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join,
        zip(*(islice(words, offset, None) for offset in range(width)), strict=False),
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(SEED))
    votes = np.zeros(BITS, np.int64)
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        set_bit_counts = (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        votes += 2 * set_bit_counts.astype(np.int64) - len(batch)
    return int.from_bytes(np.packbits(votes > 0), "little", signed=True)


def _cluster_fingerprints(
    distinct_fingerprints: DataFrame, max_distance: int
) -> DataFrame:
    """Return fingerprints that have a neighbour or multiple rows, with their component's smallest as ``group``."""
    components = connected_components(
        build_hamming_edges(distinct_fingerprints, max_distance)
    )
    return (
        distinct_fingerprints.join(
            components.selectExpr("node AS fingerprint", "component"),
            "fingerprint",
            "left",
        )
        .filter(col("component").isNotNull() | (col("rows") > 1))
        .select(
            "fingerprint",
            "first_id",
            "rows",
            coalesce("component", "fingerprint").alias("group"),
        )
    )


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return ``document`` and ``fingerprint`` per row, plus ``group``, ``keep_id``, ``group_size`` (null for singletons)."""
    fingerprints = materialize(
        docs.select(
            document_key(), fingerprint("text", shingle_words).alias("fingerprint")
        )
    )
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min("document.doc_id").alias("first_id"), count("*").alias("rows")
        )
    )
    members = materialize_and_clean_up(
        docs.sparkSession,
        lambda: _cluster_fingerprints(distinct_fingerprints, max_distance),
    )
    groups = members.groupBy("group").agg(
        F.min("first_id").alias("keep_id"), F.sum("rows").alias("group_size")
    )
    labels = LookupTable(groups, ["group"]).attach(
        members.select("fingerprint", "group")
    )
    return LookupTable(labels, ["fingerprint"]).attach(fingerprints, "left")
