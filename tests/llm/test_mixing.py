"""Tests that mixing meets each source's target word count regardless of partitioning."""

import random
from collections import Counter
from fractions import Fraction
from itertools import cycle

import pytest
from pyspark.sql.functions import lit, spark_partition_id, xxhash64

from rooftally.llm import queries
from rooftally.llm.mixing import MixConfig, cyclic_weights, mix_documents, plan_mix
from tests.event_log import measured
from tests.llm.support import sorted_tuples, generate_text, split_words


def exact_targets(sizes):
    """Compute reference word targets with exact fractions, capping one source at a time at three epochs."""
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([5, 2, 1])
        )
    )
    targets = {}
    while weights:
        words_per_weight = Fraction(
            sizes.total() - sum(targets.values()), sum(weights.values())
        )
        over_cap = [
            source
            for source, weight in weights.items()
            if weight * words_per_weight > 3 * sizes[source]
        ]
        if not over_cap:
            return targets | {
                source: weight * words_per_weight for source, weight in weights.items()
            }
        targets[over_cap[0]] = 3 * sizes[over_cap[0]]
        del weights[over_cap[0]]
    return targets


@pytest.fixture
def uneven(documents):
    rng = random.Random(15)
    sources = ["a"] * 3 + ["b"] * 25 + ["c"] * 200 + [None] * 40
    rows = [
        (
            doc_id,
            generate_text(rng, rng.randrange(30)).replace("a ", "a\n\t"),
            None,
            source,
        )
        for doc_id, source in enumerate(sources)
    ]
    return documents(
        [*rows, *rows[:9], (None, "no id", None, "b"), (999, None, None, "d")]
    )


def test_query_meets_exact_targets(spark, corpus, corpus_rows):
    plan_rows = queries.source_mix(spark, corpus).collect()
    assert sorted_tuples(
        (row["doc_id"], row["source"], row["size"]) for row in plan_rows
    ) == sorted_tuples(
        (row["doc_id"], row["source"], len(split_words(row["text"])))
        for row in corpus_rows
    )
    sizes = Counter()
    sampled_words = Counter()
    truncated_counts = Counter()
    for row in plan_rows:
        sizes[row["source"]] += row["size"]
        sampled_words[row["source"]] += row["taken"]
        truncated_counts[row["source"]] += bool(row["taken"] % max(row["size"], 1))
    targets = exact_targets(sizes)
    for row in plan_rows:
        source = row["source"]
        assert row["source_size"] == sizes[source] and row["target"] == pytest.approx(
            targets[source], rel=1e-12
        )
        assert (
            abs(sampled_words[source] - targets[source]) <= 0.5
            and truncated_counts[source] <= 1
        )
        assert 0 <= row["taken"] <= 3 * row["size"]


def test_sources_are_ordered_by_code_point_with_null_last(documents):
    sources = ["", "Z", "a", "src10", "src2", "～", "😀", None]
    docs = documents([(1, "x", None, source) for source in reversed(sources * 2)])
    assert sorted_tuples(cyclic_weights(docs, [5, 2, 1])) == sorted_tuples(
        zip(sources, cycle([5.0, 2.0, 1.0]))
    )


def test_excess_is_redistributed_until_no_source_exceeds_max_epochs(spark, documents):
    sizes = {"tiny": 1, "small": 15, "large": 84, "unwanted": 20}
    docs = documents(
        [
            (doc_id, "w " * size, None, source)
            for doc_id, (source, size) in enumerate(sizes.items())
        ]
    )
    weights = spark.createDataFrame(
        [("tiny", 1), ("small", 1), ("large", 1), ("absent", 7)], ["source", "weight"]
    )
    assert sorted_tuples(
        plan_mix(docs, MixConfig(weights)).select("source", "taken")
    ) == sorted_tuples([("tiny", 3), ("small", 45), ("large", 72), ("unwanted", 0)])
    capped_plan_df = plan_mix(docs, MixConfig(weights, total_share=50, max_epochs=2))
    assert sorted_tuples(capped_plan_df.select("taken")) == sorted_tuples(
        zip([2, 30, 168, 0])
    )


def test_running_sum_matches_sequential_scan_in_key_order(uneven):
    plan_rows = plan_mix(uneven, queries.default_mix_config(uneven)).collect()
    budgets = {
        row["source"]: divmod(int(row["target"] + 0.5), max(row["source_size"], 1))
        for row in plan_rows
    }
    expected = []
    for row in uneven.orderBy(xxhash64(lit(0), "doc_id", "text")).collect():
        (epochs, remainder), size = budgets[row["source"]], len(
            split_words(row["text"])
        )
        budgets[row["source"]] = epochs, max(remainder - size, 0)
        expected.append((row["doc_id"], epochs * size + min(remainder, size)))
    assert sorted_tuples(
        (row["doc_id"], row["taken"]) for row in plan_rows
    ) == sorted_tuples(expected)


def test_plan_depends_on_seed_but_not_partitioning(uneven):
    weights = cyclic_weights(uneven, [5, 2, 1])
    plan_rows = sorted_tuples(plan_mix(uneven, MixConfig(weights)))
    assert (
        sorted_tuples(plan_mix(uneven.repartition(7), MixConfig(weights))) == plan_rows
    )
    assert sorted_tuples(plan_mix(uneven, MixConfig(weights, seed=1))) != plan_rows


def test_mixed_documents_match_planned_word_counts(uneven):
    config = queries.default_mix_config(uneven)
    mixed_df = mix_documents(uneven, config, "n_chars")
    texts = dict(sorted_tuples(uneven.select("doc_id", "text")))
    assert mixed_df.columns == uneven.columns
    planned_counts = Counter()
    actual_counts = Counter()
    for row in plan_mix(uneven, config).collect():
        planned_counts[row["doc_id"]] += row["taken"]
    for row in mixed_df.collect():
        assert 0 < len(row["text"]) == row["n_chars"] and texts[
            row["doc_id"]
        ].startswith(row["text"])
        actual_counts[row["doc_id"]] += len(split_words(row["text"]))
    assert actual_counts == planned_counts


@pytest.mark.parametrize("budget", [0, 2, 6, 7, 12, 23])
def test_duplicate_rows_at_cutoff_fill_budget_sequentially(documents, budget):
    docs = documents([(None, "one two three")] * 4 + [(1, " "), (2, None)])
    mixed_df = mix_documents(
        docs,
        MixConfig(
            docs.select("source", lit(1).alias("weight")), total_share=budget / 12
        ),
    )
    full_copies, remainder = divmod(budget, 3)
    assert sorted_tuples(mixed_df.select("text")) == sorted_tuples(
        zip(["one two three"] * full_copies + [[], ["one"], ["one two"]][remainder])
    )


def test_heavily_duplicated_row_at_cutoff_is_spread_across_partitions(spark, request):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    request.addfinalizer(
        lambda: spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    )
    docs = spark.range(3200, numPartitions=32).selectExpr(
        "7L AS doc_id", "'one two three' AS text", "'web' AS source"
    )
    plan_df = plan_mix(
        docs, MixConfig(cyclic_weights(docs, [1]), total_share=5000 / 9600)
    )
    rows = plan_df.select("taken", spark_partition_id().alias("task")).collect()
    assert Counter(row["taken"] for row in rows) == {3: 1666, 2: 1, 0: 1533}
    assert max(Counter(row["task"] for row in rows).values()) < len(rows) / 2


def test_mix_scans_documents_once_without_shuffling_them(spark, given_tables):
    docs = queries.read_documents(spark, given_tables)
    mixed_df = mix_documents(docs, queries.default_mix_config(docs))
    with measured(spark) as metrics:
        mixed_df.write.format("noop").mode("overwrite").save()
    assert metrics.records_shuffled < 10 and metrics.records_read < 1.1 * docs.count()


def test_mix_is_identical_with_and_without_broadcast(request, uneven):
    config = queries.default_mix_config(uneven)
    broadcast_rows = sorted_tuples(mix_documents(uneven, config))
    request.getfixturevalue("as_if_huge")
    assert sorted_tuples(mix_documents(uneven, config)) == broadcast_rows
