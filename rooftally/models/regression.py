"""Linear regression of log sale price on log list price, supply and days on market, per property type.

Both the least-squares fit and its test error depend only on means and covariances, so a single
aggregation fits and evaluates the models for all property types.
"""

from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    greatest,
    lit,
    log,
    sqrt,
    struct,
    when,
    zeroifnull,
)

from rooftally.functions.calendar import month_index
from rooftally.functions.logic import all_of, all_not_null
from rooftally.functions.measures import is_finite, is_positive

PREDICTORS = ("list", "supply", "dom")
TARGET = "sale"
VARIABLES = (*PREDICTORS, TARGET)

# Predictors are treated as collinear when the determinant of their correlation matrix is below this.
COLLINEARITY_TOLERANCE = 1e-12


def _covariance(split: str, a: str, b: str) -> Column:
    return col(split)["_".join(sorted((a, b), key=VARIABLES.index))]


def _determinant(columns: list[str]) -> Column:
    """Return the determinant of the 3x3 training covariance matrix between the predictors and ``columns``."""
    (a, b, c), (d, e, f), (g, h, i) = (
        [_covariance("train", row, column) for column in columns] for row in PREDICTORS
    )
    return a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)


def _slope(predictor: str) -> Column:
    """Compute a predictor's coefficient using Cramer's rule."""
    return _determinant(
        [TARGET if name == predictor else name for name in PREDICTORS]
    ) / col("determinant")


def _compute_moments(facts: DataFrame, test_months: int) -> DataFrame:
    """Compute the row count, means and covariances of the ``train`` and ``test`` splits per property type."""
    valid_df = facts.filter(
        all_not_null("property_type", "period_begin")
        & all_of(map(is_finite, ("months_of_supply", "median_dom")))
        & all_of(map(is_positive, ("median_sale_price", "median_list_price")))
    )
    latest_month = valid_df.agg(month_index(F.max("period_begin"))).scalar()
    variables_df = valid_df.select(
        "property_type",
        (month_index("period_begin") > latest_month - test_months).alias("is_test"),
        log("median_list_price").alias("list"),
        col("months_of_supply").alias("supply"),
        col("median_dom").alias("dom"),
        log("median_sale_price").alias(TARGET),
    )
    moments = struct(
        count("*").alias("rows"),
        all_of(F.min(name) < F.max(name) for name in PREDICTORS).alias("all_vary"),
        *(avg(name).alias(name) for name in VARIABLES),
        *(
            covar_pop(a, b).alias(f"{a}_{b}")
            for a, b in combinations_with_replacement(VARIABLES, 2)
        ),
    )
    moments_by_split = variables_df.groupBy("property_type", "is_test").agg(
        moments.alias("moments")
    )
    is_test = col("is_test")
    return moments_by_split.groupBy("property_type").agg(
        F.max(when(~is_test, col("moments"))).alias("train"),
        F.max(when(is_test, col("moments"))).alias("test"),
    )


def fit_sale_price(facts: DataFrame, test_months: int = 6) -> DataFrame:
    """Fit log sale price and return the coefficients and the RMSE on the latest ``test_months`` months.

    Coefficients and RMSE are null where the training rows do not determine a unique solution.
    """
    determinant = _determinant(list(PREDICTORS))
    list_var, supply_var, dom_var = (
        _covariance("train", name, name) for name in PREDICTORS
    )
    is_full_rank = (
        (col("train.rows") > len(PREDICTORS))
        & col("train.all_vary")
        & (determinant > COLLINEARITY_TOLERANCE * list_var * supply_var * dom_var)
    )
    slopes = {f"{name}_coef": _slope(name) for name in PREDICTORS}
    fitted_df = (
        _compute_moments(facts, test_months)
        .withColumn("determinant", when(is_full_rank, determinant))
        .withColumns(slopes)
    )

    # The residual is a linear combination of the variables, so its mean and variance follow from their moments.
    weights = {TARGET: lit(1.0)} | {name: -col(f"{name}_coef") for name in PREDICTORS}
    intercept, test_intercept = (
        sum(weights[name] * col(split)[name] for name in VARIABLES)
        for split in ("train", "test")
    )
    test_variance = sum(
        weights[a] * weights[b] * _covariance("test", a, b)
        for a, b in product(VARIABLES, repeat=2)
    )
    return fitted_df.select(
        "property_type",
        zeroifnull("train.rows").alias("train_rows"),
        zeroifnull("test.rows").alias("test_rows"),
        intercept.alias("intercept"),
        *slopes,
        sqrt(
            greatest(test_variance, lit(0.0)) + (test_intercept - intercept) ** 2
        ).alias("test_rmse"),
    )
