"""Exact-size stratified sampling that is independent of row order.

Randomness comes from a hash of each row's content. Duplicate rows share a hash, so each stratum is
divided into classes of rows with the same number of copies. Each class gets a proportional quota of
the stratum's sample and allocates it in hash order. Every row, duplicate or not, then has the same
inclusion probability. Only hashes are sorted; full rows are fetched afterwards.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    explode,
    expr,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from rooftally.operators.ordered import OrderedGroups, apply_to_ordered_groups
from rooftally.operators.skew import LookupTable
from rooftally.sources.scratch import materialize

# Copies of a row are generated in blocks to keep array sizes bounded.
COPIES_PER_BLOCK = 100_000

# Sampled rows with fewer copies than this fall in the lowest MAX_TYPICAL_COPIES / one_in of the hash range.
MAX_TYPICAL_COPIES = 4

_CLASS_KEYS = ["stratum", "copies"]
_ROW_KEYS = ["stratum", "content"]


def stratified_sample(
    df: DataFrame, strata: Sequence[str], one_in: int, seed: int = 0
) -> DataFrame:
    """Sample exactly ``ceil(n / one_in)`` of the ``n`` rows in each stratum, without replacement."""
    # xxhash64 skips nulls, so include a null indicator for each column.
    content_hash = xxhash64(*df.columns, *map(isnull, df.columns), lit(seed))
    hashed = df.withColumns({"stratum": struct(*strata), "content": content_hash})
    hash_counts = materialize(
        hashed.groupBy(*_ROW_KEYS).agg(count("*").alias("copies"))
    )

    def distribute_quota(members: DataFrame, classes: OrderedGroups) -> DataFrame:
        ranked = classes.with_running_sums(members, rank=lit(1))
        sample_count = expr("quota div members + int(rank <= quota % members)")
        return ranked.select(*_ROW_KEYS, sample_count.alias("picks")).filter(
            col("picks") > 0
        )

    members = LookupTable(_allocate_quotas(hash_counts, one_in), _CLASS_KEYS).attach(
        hash_counts
    )
    sampled_keys = LookupTable(
        apply_to_ordered_groups(
            members, _CLASS_KEYS, "content", distribute_quota, sized_by=hash_counts
        ),
        _ROW_KEYS,
    )
    sampled_rows = (
        _fetch_sampled_rows(hashed, sampled_keys, one_in)
        .groupBy(*_ROW_KEYS, "picks")
        .agg(F.max(struct(*df.columns)).alias("row"))
    )
    blocks = sampled_rows.withColumn(
        "first", explode(sequence(lit(1), "picks", lit(COPIES_PER_BLOCK)))
    )
    block_copies = sequence(
        "first", least("picks", col("first") + COPIES_PER_BLOCK - 1)
    )
    return (
        blocks.repartition("content", "first")
        .select("row", explode(block_copies))
        .select("row.*")
    )


def _allocate_quotas(hash_counts: DataFrame, one_in: int) -> DataFrame:
    """Return each class's distinct row count (``members``) and sample ``quota``.

    Uses systematic sampling over a stratum's ordered classes: equal intervals from a pseudo-random start.
    """
    classes = hash_counts.groupBy(*_CLASS_KEYS).agg(
        count("*").alias("members"),
        F.sum("copies").alias("rows"),
        bit_xor("content").alias("mixed"),
    )
    stratum_window = Window.partitionBy("stratum")
    stratum_size = F.sum("rows").over(stratum_window)
    cumulative_counts = classes.withColumns(
        {
            "size": stratum_size,
            "through": F.sum("rows").over(stratum_window.orderBy("copies")),
            "start": pmod(bit_xor("mixed").over(stratum_window), stratum_size),
        }
    )
    # Cast to decimal because row count times sample size can overflow 64 bits.
    sample_size = f"CAST((size + {one_in - 1}) div {one_in} AS decimal(18))"
    quota = expr(
        f"(through * {sample_size} + start) div size - ((through - rows) * {sample_size} + start) div size"
    )
    return cumulative_counts.select(*_CLASS_KEYS, "members", quota.alias("quota"))


def _fetch_sampled_rows(
    hashed: DataFrame, sampled_keys: LookupTable, one_in: int
) -> DataFrame:
    """Return the rows that match the sampled keys, including all duplicates.

    If the keys are too large to broadcast, a plain join would shuffle the whole table. Nearly all of them
    have low hashes, so those are joined only with the low-hash rows, and the few others are joined separately.
    """
    if sampled_keys.fits_broadcast:
        return sampled_keys.attach(hashed)
    is_low_hash = col("content") / 2.0**64 + 0.5 < MAX_TYPICAL_COPIES / one_in
    low, high = (
        LookupTable(sampled_keys.table.filter(condition), _ROW_KEYS).attach(
            hashed.filter(condition)
        )
        for condition in (is_low_hash, ~is_low_hash)
    )
    return low.unionByName(high)
