"""Queries that fit a model and return its results. A market is one city and property type."""

from pyspark.sql import DataFrame, SparkSession

from rooftally.models import forecast, imputation, markets, regression
from rooftally.operators.cleaning import select_core_typed
from rooftally.sources.files import repartition_for_parsing
from rooftally.sources.tables import read_table


def comparable_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each market's five nearest neighbors of the same property type, regardless of location.

    Similarity is based on price level, days on market, supply and bidding. Comparables provide a
    benchmark for markets with few sales.
    """
    return markets.find_comparable_markets(read_table(spark, data_dir, "market_facts"))


def market_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster markets into five segments by price level, days on market, supply and bidding.

    Segments group markets by behavior rather than location.
    """
    return markets.segment_markets(read_table(spark, data_dir, "market_facts"))


def sale_price_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress sale price on list price, supply and days on market for each property type.

    The latest six months are held out to measure out-of-sample error.
    """
    return regression.fit_sale_price(read_table(spark, data_dir, "market_facts"))


def forecast_homes_sold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each market's sales for the latest six months from the preceding months.

    Each forecast is returned with the actual value and a naive baseline (the last known value),
    which it should outperform.
    """
    return forecast.forecast_sales(read_table(spark, data_dir, "market_facts"))


def predict_above_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that a market's homes sell above list price, one month ahead.

    Gives early warning of bidding wars. Returns predictions and actual outcomes for each of the
    latest six months.
    """
    return forecast.predict_above_list(read_table(spark, data_dir, "market_facts"))


def impute_missing_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast every extract row to the warehouse types and impute missing or unparseable measures.

    Retains the low-volume markets that cleaning would drop. ``imputed_columns`` lists the columns
    imputed in each row.
    """
    return imputation.impute_measures(
        select_core_typed(
            repartition_for_parsing(read_table(spark, data_dir, "market_extract"))
        )
    )
