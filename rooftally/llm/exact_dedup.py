"""Skew-aware exact deduplication that keeps heavy hitters out of the shuffle.

Misra-Gries summaries identify all candidate heavy-hitter digests, which are then counted exactly. The
canonical ID of each confirmed heavy hitter is broadcast so its duplicates can be resolved map-side.
All other digests are shuffled, and none accounts for more than ``1 / (counters + 1)`` of the rows.

Texts are duplicates if they match after collapsing each run of ASCII whitespace to a single space. The
row with the smallest ID is kept. Null IDs sort last, and exactly one row is kept in a tie.
"""

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    lower,
    min_by,
    monotonically_increasing_id,
    regexp_replace,
    sha2,
    unhex,
)

from rooftally.llm.columns import row_struct, text_or_empty
from rooftally.sources.scratch import materialize, materialize_with_metrics

# Also caps the number of broadcast rows, each under 100 bytes.
DEFAULT_COUNTERS = 10_000

# Matches any whitespace run except a single space, which is already normalized.
_IRREGULAR_WHITESPACE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def label_exact_duplicates(
    docs: DataFrame, counters: int = DEFAULT_COUNTERS
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the normalized text's ``text_sha256`` per row."""
    digests_df, heavy_hitters_df = _get_digests_and_heavy_hitters(docs, counters)
    window = Window.partitionBy("digest")
    non_skewed_df = digests_df.join(
        broadcast(heavy_hitters_df), "digest", "left_anti"
    ).withColumns(
        {
            "keep_id": F.min("doc_id").over(window),
            "group_size": count("*").over(window),
            "kept": F.row_number().over(window.orderBy(asc_nulls_last("doc_id"))) == 1,
        }
    )
    is_canonical = col("serial") == col("keep_serial")
    skewed_df = (
        digests_df.join(broadcast(heavy_hitters_df), "digest")
        .withColumn("kept", is_canonical)
        .drop("keep_serial")
    )
    return non_skewed_df.unionByName(skewed_df).select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame, counters: int = DEFAULT_COUNTERS
) -> DataFrame:
    """Deduplicate documents by normalized text, preserving all columns."""
    _, heavy_hitters_df = _get_digests_and_heavy_hitters(docs, counters)
    joined_df = docs.select(row_struct(), _digest()).join(
        broadcast(heavy_hitters_df), "digest", "left"
    )
    row_number = F.row_number().over(
        Window.partitionBy("digest").orderBy(asc_nulls_last("row.doc_id"))
    )
    is_candidate = col("group_size").isNull() | col("row.doc_id").eqNullSafe(
        col("keep_id")
    )
    # Spark reduces rows tied on the canonical ID to one per task before the shuffle.
    return (
        joined_df.filter(is_candidate)
        .withColumn("place", row_number)
        .filter("place = 1")
        .select("row.*")
    )


def misra_gries(
    batches: Iterable[pa.RecordBatch], counters: int
) -> Iterator[pa.RecordBatch]:
    """Yield a Misra-Gries summary of at most ``counters`` rows of ``digest`` and ``weight``.

    The summary includes every digest that accounts for more than ``1 / (counters + 1)`` of the input.
    Whole batches are merged at a time, following Agarwal et al., "Mergeable summaries" (2012).
    """
    summary = None
    for batch in batches:
        batch_weights = pa.table(
            {"digest": batch["digest"], "weight": pa.repeat(1, len(batch))}
        )
        merged = (
            batch_weights
            if summary is None
            else pa.concat_tables([summary, batch_weights])
        )
        summary = merged.group_by("digest", use_threads=False).aggregate(
            [("weight", "sum")]
        )
        digests = summary["digest"]
        weights = summary["weight_sum"]
        if len(summary) > counters:
            weights = pc.subtract(weights, weights.sort("descending")[counters])
        summary = pa.table({"digest": digests, "weight": weights}).filter(
            pc.greater(weights, 0)
        )
    if summary is not None:
        yield from summary.to_batches()


def _digest() -> Column:
    return unhex(
        sha2(regexp_replace(text_or_empty(), _IRREGULAR_WHITESPACE, " "), 256)
    ).alias("digest")


def _get_digests_and_heavy_hitters(
    docs: DataFrame, counters: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``digest``, and the ``keep_id`` and ``group_size`` of at most ``counters`` heavy hitters.

    ``serial`` is a materialized surrogate key, unique even for identical rows; ``keep_serial`` identifies the row to keep.
    """
    if counters < 1:
        raise ValueError("counters must be at least 1")
    serial = monotonically_increasing_id().alias("serial")
    digests_df, metrics = materialize_with_metrics(
        docs.select("doc_id", _digest(), serial), rows=count("*")
    )
    summaries_df = digests_df.select("digest").mapInArrow(
        lambda batches: misra_gries(batches, counters), "digest binary, weight bigint"
    )
    merged_df = summaries_df.groupBy("digest").agg(F.sum("weight").alias("weight"))
    candidates_df = merged_df.orderBy(desc("weight"), "digest").limit(counters)
    keep_serial = coalesce(min_by("serial", "doc_id"), F.min("serial")).alias(
        "keep_serial"
    )
    heavy_hitters_df = (
        digests_df.join(broadcast(candidates_df), "digest", "left_semi")
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("keep_id"),
            keep_serial,
            count("*").alias("group_size"),
        )
        .filter(col("group_size") > max(1, metrics["rows"] // (counters + 1)))
    )
    return digests_df, materialize(heavy_hitters_df)
