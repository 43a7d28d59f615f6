"""Per-market forecasts, evaluated on a holdout of the latest months.

Both models pool data across all series, because a single small market's history is too short and
noisy to estimate its own seasonality.
"""

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    cos,
    count,
    count_if,
    exp,
    get,
    greatest,
    least,
    lit,
    max_by,
    sin,
)

from rooftally.functions.calendar import month_index, month_start
from rooftally.functions.logic import all_not_null
from rooftally.functions.measures import is_finite
from rooftally.reports.series import monthly_window
from rooftally.schema import OBSERVATION_KEYS, SERIES_KEYS
from rooftally.sources.scratch import materialize_with_metrics

# Half-life, in months, of the exponential weights used to estimate a series' level.
LEVEL_HALF_LIFE = 12

# Sale-to-list ratios further than this from 1 are treated as errors and clipped in the features.
MAX_MARGIN = 0.15


def _monthly_max(facts: DataFrame, measure: str, is_valid: Column) -> DataFrame:
    valid_df = facts.filter(all_not_null(*OBSERVATION_KEYS) & is_valid)
    return valid_df.groupBy(
        *SERIES_KEYS, month_start("period_begin").alias("month")
    ).agg(F.max(measure).alias("actual"))


def _split_by_time(df: DataFrame, test_months: int) -> tuple[DataFrame, DataFrame]:
    """Split into train and test sets, holding out the latest ``test_months`` calendar months."""
    materialized_df, metrics = materialize_with_metrics(
        df, newest=F.max(month_index("month"))
    )
    is_test = month_index("month") > (metrics["newest"] or 0) - test_months
    return materialized_df.filter(~is_test), materialized_df.filter(is_test)


def _seasonal_factor(train_df: DataFrame) -> Column:
    """Return the seasonal factor for ``month``: sales in that calendar month relative to the series means."""
    with_mean_df = train_df.withColumn(
        "usual", avg("actual").over(Window.partitionBy(*SERIES_KEYS))
    )
    # Add-one smoothing keeps the factor positive, and near 1 where data is sparse.
    factor = (F.sum("actual") + 1) / (F.sum("usual") + 1)
    factors = dict(with_mean_df.groupBy(F.month("month")).agg(factor).collect())
    return get(
        lit([factors.get(month, 1.0) for month in range(1, 13)]), F.month("month") - 1
    )


def forecast_sales(facts: DataFrame, test_months: int = 6) -> DataFrame:
    """Forecast homes sold in the latest ``test_months`` months from the preceding months.

    ``forecast`` is the series' exponentially weighted, seasonally adjusted level times the month's
    seasonal factor. ``baseline`` is a naive forecast for comparison: the last training value.
    """
    is_valid = is_finite("homes_sold") & (col("homes_sold") >= 0)
    train_df, test_df = _split_by_time(
        _monthly_max(facts, "homes_sold", is_valid), test_months
    )
    seasonality = _seasonal_factor(train_df)
    age_months = month_index(
        F.max("month").over(Window.partitionBy(*SERIES_KEYS))
    ) - month_index("month")
    levels = (
        train_df.withColumn("weight", F.pow(0.5, age_months / LEVEL_HALF_LIFE))
        .groupBy(*SERIES_KEYS)
        .agg(
            max_by("actual", "month").alias("baseline"),
            (
                F.sum(col("weight") * col("actual"))
                / F.sum(col("weight") * seasonality)
            ).alias("level"),
        )
    )
    return (
        test_df.join(levels, list(SERIES_KEYS))
        .withColumn("forecast", col("level") * seasonality)
        .drop("level")
    )


def _build_bidding_features(monthly_df: DataFrame) -> DataFrame:
    """Add the ``above_list`` label and lagged and seasonal ``features``, dropping each series' first month.

    Lagged features use only earlier months, to avoid target leakage.
    """
    margin = greatest(least(col("actual") - 1, lit(MAX_MARGIN)), lit(-MAX_MARGIN))
    lookbacks = [
        monthly_window(*SERIES_KEYS).rowsBetween(start, -1)
        for start in (-1, -3, -12, Window.unboundedPreceding)
    ]
    angle = F.month("month") * (2 * math.pi / 12)
    features = [avg(margin).over(window) for window in lookbacks]
    features += [
        avg((margin > 0).cast("double")).over(lookbacks[2]),
        sin(angle),
        cos(angle),
    ]
    features_df = monthly_df.withColumns(
        {"above_list": col("actual") > 1, "features": array(*features)}
    ).drop("actual")
    return features_df.filter(col("features")[0].isNotNull())


def _fit_logistic_regression(train_df: DataFrame) -> Column:
    """Fit the model and return its log-odds as an expression over ``features``, so scoring needs no UDF."""
    num_rows, num_positive = train_df.agg(count("*"), count_if("above_list")).first()
    if num_positive in (0, num_rows):
        # With fewer than two classes, fall back to the smoothed prior log-odds.
        return lit(math.log((num_positive + 1) / (num_rows - num_positive + 1)))
    features = col("features")
    labelled_df = train_df.withColumns(
        {
            "label": col("above_list").cast("double"),
            "features": array_to_vector(features),
        }
    )
    model = LogisticRegression(regParam=1e-3, tol=1e-4, maxIter=50).fit(labelled_df)
    return model.intercept + sum(
        features[i] * float(weight) for i, weight in enumerate(model.coefficients)
    )


def predict_above_list(facts: DataFrame, test_months: int = 6) -> DataFrame:
    """Predict the ``probability`` that homes sell above list on average in each of the latest ``test_months`` months.

    Trains a logistic regression on the preceding months, using each series' recent margins over
    list price and the month of the year as features.
    """
    monthly_df = _monthly_max(facts, "avg_sale_to_list", is_finite("avg_sale_to_list"))
    train_df, test_df = _split_by_time(_build_bidding_features(monthly_df), test_months)
    return test_df.select(
        *SERIES_KEYS,
        "month",
        "above_list",
        (1 / (1 + exp(-_fit_logistic_regression(train_df)))).alias("probability")
    )
