"""Weighted data mixing, where each source contributes a configured fraction of the words.

Every document gets a pseudo-random hash key. Within a source, documents are sampled in key order
until the source's word budget is met exactly. If the budget exceeds the source's size, the source
is repeated for one or more full epochs, followed by a partial epoch.

The running word count is distributed: keys are bucketed into ranges, each range is sorted
independently, and the totals of the preceding ranges are added as an offset. This spreads a source
of any size over all tasks. Per-source data stays in DataFrames, so the number of sources is unbounded.

Only keys and sizes are sorted, with duplicate rows aggregated first. This yields a cutoff key per
source, and the texts are then kept, repeated or dropped map-side.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_join,
    array_repeat,
    asc_nulls_last,
    broadcast,
    call_function,
    col,
    concat,
    count_if,
    explode,
    greatest,
    least,
    length,
    lit,
    row_number,
    shiftright,
    spark_partition_id,
    split,
    struct,
    when,
    xxhash64,
    zip_with,
)

from rooftally.llm.columns import WORD, row_struct, text_or_empty, words
from rooftally.operators.skew import LookupTable
from rooftally.sources.scratch import materialize, materialize_with_metrics

RANGES_PER_PARTITION = 4


@dataclass(frozen=True)
class MixConfig:
    """Configuration for mixing sources.

    ``weights`` has ``source`` and ``weight`` columns. A null source is treated as a regular source.
    Weights are summed per source, and sources without a positive weight are excluded. The total
    budget is ``total_share`` of all words, allocated by weight. Each source is capped at
    ``max_epochs`` times its size, and any excess is redistributed among the other sources.
    """

    weights: DataFrame
    total_share: float = 1.0
    max_epochs: int = 3
    seed: int = 0


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to the distinct sources, sorted by code point with null last."""
    order = asc_nulls_last("source")
    sources_df = materialize(
        docs.select("source")
        .distinct()
        .repartitionByRange(order)
        .withColumn("part", spark_partition_id())
    )
    # One row per partition.
    offsets_df = (
        sources_df.groupBy("part")
        .count()
        .select("part", _exclusive_running_sum("count", [], ["part"]).alias("first"))
    )
    source_index = (
        col("first") + row_number().over(Window.partitionBy("part").orderBy(order)) - 1
    )
    weight = lit([float(value) for value in cycle])[
        (source_index % len(cycle)).cast("int")
    ]
    return sources_df.join(broadcast(offsets_df), "part").select(
        "source", weight.alias("weight")
    )


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each row's ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and number of words ``taken``.

    Sizes count words separated by ASCII whitespace, and ``taken`` includes repeats. Per source,
    ``taken`` sums to the target, rounded to the nearest word. Duplicate rows and rows with a null id
    each count as a document. The result depends on the seed, but not on row order or partitioning.
    """
    keyed_df = materialize(docs.select("doc_id", *_sampling_columns(config)))
    allocated_df = _allocate_word_budget(
        keyed_df, _compute_cutoffs(keyed_df, config), col("size")
    )
    words_at_cutoff = least("size", greatest("wanted", lit(0)))
    sampled_words = col("epochs") * col("size") + when(
        col("key") < col("cut.key"), col("size")
    ).otherwise(words_at_cutoff)
    return allocated_df.select(
        "doc_id",
        "origin.source",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
    )


def mix_documents(
    docs: DataFrame, config: MixConfig, length_column: str | None = None
) -> DataFrame:
    """Return the rows selected by ``plan_mix``, once for each time they are sampled, with their original ids.

    At most one row per source is truncated at a word boundary to meet the budget exactly. Its
    ``length_column``, if given, is updated to the new length in code points. Rows without words
    are never sampled.
    """
    cutoffs = _compute_cutoffs(
        materialize(docs.select(*_sampling_columns(config))), config
    )
    keyed_df = (
        docs.filter(text_or_empty().rlike(WORD))
        .select(row_struct(), *_sampling_columns(config))
        .drop("size")
    )
    size = _word_count(col("row.text"))
    allocated_df = _allocate_word_budget(keyed_df, cutoffs, size)

    has_full_extra_copy = (col("key") < col("cut.key")) | when(
        col("wanted").isNotNull(), col("wanted") >= size
    )
    truncated_text = _truncate_to_words(col("row.text"), col("wanted").cast("int"))
    truncated_row = col("row").withField("text", truncated_text)
    if length_column:
        truncated_row = truncated_row.withField(
            length_column,
            length(truncated_text).cast(docs.schema[length_column].dataType),
        )
    is_extra_truncated = when(has_full_extra_copy, False).when(col("wanted") > 0, True)
    truncation_flags = array_compact(
        array_append(
            array_repeat(lit(False), col("epochs").cast("int")), is_extra_truncated
        )
    )
    sampled_df = allocated_df.withColumn("is_cut", explode(truncation_flags))
    return sampled_df.select(
        when(col("is_cut"), truncated_row).otherwise(col("row")).alias("row")
    ).select("row.*")


def _word_count(text: Column) -> Column:
    return F.size(words(text)).cast("bigint")


def _truncate_to_words(text: Column, count: Column) -> Column:
    """Truncate the text after ``count`` words, preserving its whitespace."""
    separators = F.slice(split(text, WORD), 1, count)
    leading_words = F.slice(words(text), 1, count)
    return array_join(
        zip_with(
            separators, leading_words, lambda separator, word: concat(separator, word)
        ),
        "",
    )


def _sampling_columns(config: MixConfig) -> list[Column]:
    return [
        struct("source").alias("origin"),
        _word_count(text_or_empty()).alias("size"),
        xxhash64(lit(config.seed), "doc_id", text_or_empty()).alias("key"),
    ]


def _exclusive_running_sum(
    value_column: str, partition_by: Sequence[str], order_by: Sequence[str]
) -> Column:
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(value_column).over(window) - col(value_column)


def _range_sizes(df: DataFrame) -> DataFrame:
    return df.groupBy("origin", "range").agg(F.sum("size").alias("range_size"))


def _with_positions(df: DataFrame, ranges_df: DataFrame) -> DataFrame:
    """Join each row to its range and add ``position``, the number of preceding words in its source."""
    offsets_df = ranges_df.withColumn(
        "start", _exclusive_running_sum("range_size", ["origin"], ["range"])
    )
    position = col("start") + _exclusive_running_sum(
        "size", ["origin", "range"], ["key", "size"]
    )
    return df.join(offsets_df, ["origin", "range"]).withColumn("position", position)


def _compute_cutoffs(df: DataFrame, config: MixConfig) -> LookupTable:
    """Compute each source's ``source_size``, ``target``, full ``epochs`` and, if any budget remains, its ``cut``.

    ``cut`` holds the last sampled ``key``, the word budget remaining at that key (``wanted``), and
    whether the key is ``shared`` by several rows.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    df = df.withColumn(
        "range",
        shiftright("key", 64 - (RANGES_PER_PARTITION * num_partitions).bit_length()),
    )
    ranges_df = materialize(_range_sizes(df))
    targets_df = _compute_source_targets(
        ranges_df.groupBy("origin").agg(F.sum("range_size").alias("source_size")),
        config,
    )
    key_sizes_df = df.groupBy("origin", "range", "key").agg(
        F.sum("size").alias("size"), (F.count("*") > 1).alias("shared")
    )

    budget = F.round("target").cast("bigint")
    source_size = greatest("source_size", lit(1))
    remaining_budget = budget % source_size - col("position")
    cutoff = F.max(
        when(
            remaining_budget > 0,
            struct("key", remaining_budget.alias("wanted"), "shared"),
        )
    ).alias("cut")
    cutoffs_df = (
        _with_positions(key_sizes_df, ranges_df.join(targets_df, "origin"))
        .groupBy("origin", "source_size", "target")
        .agg(cutoff)
    )
    return LookupTable(
        cutoffs_df.withColumn("epochs", call_function("div", budget, source_size)),
        ["origin"],
    )


def _allocate_word_budget(
    df: DataFrame, cutoffs: LookupTable, size: Column
) -> DataFrame:
    """Join each row to its source's cutoff. For rows at the cutoff key, ``wanted`` is the remaining word budget."""
    df = cutoffs.attach(df).withColumn(
        "wanted", when(col("key") == col("cut.key"), col("cut.wanted"))
    )
    if cutoffs.table.filter("cut.shared").isEmpty():
        return df
    # Any number of duplicate rows can share a key, so treat each partition as a separate range to avoid skew.
    is_tied = col("wanted").isNotNull() & col("cut.shared")
    tied_df = materialize(
        df.filter(is_tied).withColumns({"size": size, "range": spark_partition_id()})
    )
    allocated_df = _with_positions(tied_df, _range_sizes(tied_df)).withColumn(
        "wanted", col("wanted") - col("position")
    )
    return df.filter(~is_tied).unionByName(allocated_df.select(*df.columns))


def _compute_source_targets(sizes_df: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's ``target``, redistributing the excess of capped sources until no more reach their cap."""
    weights_df = config.weights.groupBy(struct("source").alias("origin")).agg(
        F.sum("weight").alias("weight")
    )
    weighted_df = sizes_df.join(weights_df, "origin", "left").withColumn(
        "weight", greatest("weight", lit(0.0))
    )
    sources_df, totals = materialize_with_metrics(
        weighted_df, words=F.sum("source_size"), weight=F.sum("weight")
    )
    total_budget = config.total_share * (totals["words"] or 0)
    max_words = col("source_size") * config.max_epochs

    prev_capped_count = 0
    words_per_weight = total_budget / (totals["weight"] or 1)
    while True:
        is_capped = col("weight") * words_per_weight > max_words
        capped_count, capped_words, uncapped_weight = sources_df.agg(
            count_if(is_capped),
            F.sum(when(is_capped, max_words)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if capped_count <= prev_capped_count or not uncapped_weight:
            break
        prev_capped_count = capped_count
        words_per_weight = (total_budget - capped_words) / uncapped_weight
    return sources_df.select(
        "origin",
        "source_size",
        least(col("weight") * words_per_weight, max_words).alias("target"),
    )
