"""Hot key detection and skew-resistant joins."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    when,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from rooftally.functions.logic import all_not_null
from rooftally.functions.parsing import quoted
from rooftally.sources.scratch import materialize_with_metrics

# Session config keys and their defaults.
HOT_KEY_ROWS_SETTING = "spark.rooftally.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 500_000
BROADCAST_BYTES_SETTING = "spark.rooftally.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 2**20

# A key outside the top 10,000 holds less than 1/10,000 of the rows, so the
# default plan is balanced enough for it.
MAX_HOT_KEYS = 10_000

# Maximum number of salts per hot key in a join. The key's single lookup row is replicated for each.
MAX_SALTS = 10_000

# Expected number of sampled rows for a key at the hot key threshold.
SAMPLES_PER_HOT_KEY = 200


@dataclass(frozen=True)
class HotKeys:
    """Keys with more rows than a single task should process."""

    condition: Column
    """Predicate that matches rows with a hot key."""

    pieces: int
    """Number of tasks needed to process those rows."""


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], *, max_rows: int | None = None
) -> HotKeys | None:
    """Estimate which keys are hot, or return None if there are none.

    The estimate uses a small sample. It only selects between equivalent plans, so a misclassified
    key affects performance but not correctness. Callers whose plan requires small groups can
    lower the session's threshold to ``max_rows``.
    """
    row_threshold = int(
        df.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS))
    )
    if max_rows is not None:
        row_threshold = min(row_threshold, max_rows)
    sample_threshold = min(row_threshold, SAMPLES_PER_HOT_KEY)
    key_hash = f"xxhash64({', '.join(map(quoted, keys))})"
    key_counts = (
        df.sample(sample_threshold / row_threshold, seed=0)
        .groupBy(expr(key_hash).alias("key_hash"))
        .count()
    )
    hot_keys = (
        key_counts.filter(col("count") > sample_threshold)
        .orderBy(desc("count"))
        .take(MAX_HOT_KEYS)
    )
    if not hot_keys:
        return None
    hashes = ", ".join(f"{row['key_hash']}L" for row in hot_keys)
    return HotKeys(
        expr(f"{key_hash} IN ({hashes})"),
        math.ceil(2 * sum(row["count"] for row in hot_keys) / sample_threshold),
    )


def _estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate a row's size in a hash table: one slot per column, plus variable-length data."""
    variable_length_types = (StringType, BinaryType, ArrayType, MapType, StructType)
    lengths = [
        coalesce(octet_length(col(field.name).cast("string")), lit(0))
        for field in df.schema
        if isinstance(field.dataType, variable_length_types)
    ]
    return sum(lengths, lit(32 + 8 * len(df.columns)).cast("bigint"))


class LookupTable:
    """A table with one row per key, used in many-to-one joins.

    The table is materialized once and its size is measured during the write. A small table is broadcast
    to avoid shuffling the other side. Otherwise a sort-merge join is used, with hot keys salted
    across several tasks. Null keys never match; wrap nullable keys in a struct.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str]):
        self.keys = list(keys)
        self.table, metrics = materialize_with_metrics(
            table, rows=count("*"), bytes=F.sum(_estimate_row_bytes(table))
        )
        self.row_count: int = metrics["rows"]
        broadcast_threshold = int(
            table.sparkSession.conf.get(
                BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)
            )
        )
        self.fits_broadcast = (metrics["bytes"] or 0) <= broadcast_threshold

    def attach(
        self, df: DataFrame, how: str = "inner", *, sized_by: DataFrame | None = None
    ) -> DataFrame:
        """Join the table onto ``df``; ``how`` is inner, left, left_semi or left_anti.

        If ``df`` is expensive to compute, pass a scan with the same keys as ``sized_by`` for hot key detection.
        """
        if self.fits_broadcast:
            return df.join(broadcast(self.table), self.keys, how)
        hot_keys = find_hot_keys(df if sized_by is None else sized_by, self.keys)
        if hot_keys is None:
            return df.join(self.table.hint("merge"), self.keys, how)
        num_salts = when(hot_keys.condition, min(hot_keys.pieces, MAX_SALTS)).otherwise(
            1
        )
        # Salting by partition id spreads even identical rows, and is stable across task retries.
        salted = df.withColumn("_salt", spark_partition_id() % num_salts)
        replicated = self.table.withColumn(
            "_salt", explode(sequence(lit(0), num_salts - 1))
        )
        return salted.join(replicated.hint("merge"), [*self.keys, "_salt"], how).drop(
            "_salt"
        )

    def keep_matching(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose key is in the table.

        A table too large to broadcast often contains nearly every key. In that case the few unmatched keys are
        found from the key columns alone and removed with a broadcast anti join, to avoid shuffling full rows.
        """
        if not self.fits_broadcast:
            non_null_df = df.filter(all_not_null(*self.keys))
            unmatched_keys = LookupTable(
                non_null_df.select(*self.keys)
                .distinct()
                .join(self.table, self.keys, "left_anti"),
                self.keys,
            )
            if unmatched_keys.fits_broadcast:
                return unmatched_keys.attach(non_null_df, "left_anti")
        return self.attach(df, "left_semi")
