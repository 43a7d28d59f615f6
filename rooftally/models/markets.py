"""Market similarity and clustering by price, days on market, supply and sale-to-list ratio."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_max, avg, col, lit, log, stddev_pop

from rooftally.functions.logic import all_of, all_not_null
from rooftally.functions.measures import is_finite, is_positive
from rooftally.operators.neighbours import find_nearest_neighbours
from rooftally.schema import SERIES_KEYS
from rooftally.sources.scratch import materialize_with_metrics

PLAIN_FEATURES = ("median_dom", "months_of_supply", "avg_sale_to_list")
FEATURES = (*PLAIN_FEATURES, "log_price")

# A standard deviation this small relative to the mean is treated as floating-point noise in a constant feature.
ZERO_VARIANCE_TOLERANCE = 1e-12


def build_market_features(facts: DataFrame) -> DataFrame:
    """Return each series' ``row_count`` and a ``vector`` of its feature means, standardised across series."""
    is_valid = (
        all_not_null(*SERIES_KEYS)
        & all_of(map(is_finite, PLAIN_FEATURES))
        & is_positive("median_sale_price")
    )
    means = (
        facts.filter(is_valid)
        .withColumn("log_price", log("median_sale_price"))
        .groupBy(*SERIES_KEYS)
        .agg(
            F.count("*").alias("row_count"),
            *(avg(name).alias(name) for name in FEATURES)
        )
    )
    means, global_stats = materialize_with_metrics(
        means, mean=array(*map(avg, FEATURES)), spread=array(*map(stddev_pop, FEATURES))
    )
    standardised = (
        (
            (col(name) - mean) / stddev
            if stddev and stddev > ZERO_VARIANCE_TOLERANCE * abs(mean)
            else lit(0.0)
        )
        for name, mean, stddev in zip(
            FEATURES, global_stats["mean"], global_stats["spread"], strict=True
        )
    )
    return means.select(*SERIES_KEYS, "row_count", array(*standardised).alias("vector"))


def find_comparable_markets(facts: DataFrame, count: int = 5) -> DataFrame:
    """Find each series' ``count`` nearest neighbours among other series of the same property type."""
    points = build_market_features(facts).selectExpr(
        "property_type_id AS group", "table_id AS id", "vector"
    )
    return find_nearest_neighbours(points, len(FEATURES), count).select(
        col("id").alias("table_id"),
        col("group").alias("property_type_id"),
        col("rank").alias("neighbour_rank"),
        col("other_id").alias("other_table_id"),
        "distance",
    )


def segment_markets(facts: DataFrame, count: int = 5, seed: int = 0) -> DataFrame:
    """Cluster the series into ``count`` segments using k-means on the standardised features."""
    markets = build_market_features(facts)
    if markets.filter(array_max("vector") > 0).isEmpty():
        # No market differs from the mean, and k-means fails without two distinct points.
        return markets.select(*SERIES_KEYS, "row_count", lit(0).alias("segment"))
    markets = markets.withColumn("vector", array_to_vector(col("vector")))
    kmeans = KMeans(
        k=count,
        featuresCol="vector",
        predictionCol="segment",
        maxIter=100,
        tol=0.01,
        seed=seed,
    )
    return kmeans.fit(markets).transform(markets).drop("vector")
