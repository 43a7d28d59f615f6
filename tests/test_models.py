"""Tests that validate the models against brute-force solutions and holdout data."""

import math
import random
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import array_contains, col, lit, split, when, xxhash64

from rooftally.models.forecast import forecast_sales, predict_above_list
from rooftally.models.imputation import impute_measures
from rooftally.models.markets import build_market_features, segment_markets
from rooftally.models.regression import fit_sale_price
from rooftally.operators.cleaning import select_core_typed
from rooftally.plans import models, reports
from rooftally.plans.sql import load_duckdb_sql
from rooftally.reports.indexes import constant_mix_index
from rooftally.schema import MEASURE_COLUMNS, OBSERVATION_KEYS, SERIES_KEYS
from rooftally.sources.tables import read_table
from tests.made_up import make_fact, months_from
from tests.support import assert_matches_sql, assert_same_rows, run_sql


def holdout_sql(measure, predicate, columns):
    """Build SQL for each series' values in the latest six months, with its last pre-holdout value and lagged value."""
    return f"""
        WITH months AS (
            SELECT table_id, property_type_id, date_trunc('month', period_begin)::DATE AS month,
                   max({measure}) AS actual
            FROM market_facts
            WHERE {load_duckdb_sql("shared/is_observation")} AND isfinite({measure}) AND {predicate}
            GROUP BY ALL
        ),
        split AS (SELECT *, date_diff('month', month, max(month) OVER ()) < 6 AS held_out FROM months),
        compared AS (
            SELECT *, arg_max(actual, month) FILTER (NOT held_out) OVER series AS baseline,
                   lag(actual) OVER (series ORDER BY month) AS previous
            FROM split
            WINDOW series AS (PARTITION BY table_id, property_type_id)
        )
        SELECT table_id, property_type_id, month, {columns} FROM compared WHERE held_out
    """


def test_constant_mix_index_matches_least_squares_solution(spark, tables):
    prices_pdf = run_sql(
        "SELECT state_code, " + load_duckdb_sql("shared/month_and_price"), tables
    ).to_pandas()
    result = {
        row[:2]: row[2:]
        for row in reports.constant_mix_price_index(spark, tables).collect()
    }
    for state, group in prices_pdf.groupby("state_code"):
        months = pd.get_dummies(group["month"])
        series = pd.get_dummies(group.groupby(list(SERIES_KEYS)).ngroup())
        design = np.hstack([months, series]).astype(float)
        pseudoinverse = np.linalg.pinv(design, rcond=1e-10)
        effects = pseudoinverse @ np.log(group["price"])
        projection = pseudoinverse @ design
        for i, month in enumerate(months.columns):
            # A contrast between two effects is estimable only if it lies in the row space of the design matrix.
            is_estimable = (
                math.isclose(
                    projection[i, i] - 2 * projection[i, 0] + projection[0, 0], 2
                )
                or i == 0
            )
            expected_index = (
                pytest.approx(100 * math.exp(effects[i] - effects[0]))
                if is_estimable
                else None
            )
            assert result.pop((state, month)) == (months[month].sum(), expected_index)
    assert not result


def test_constant_mix_index_is_null_for_disconnected_months(frame):
    prices = [
        (1, 1, 100.0),
        (1, 2, 110.0),
        (2, 2, 500.0),
        (2, 4, 1000.0),
        (3, 3, 70.0),
        (4, 5, 10.0),
        (4, 6, 20.0),
    ]
    rows = [
        make_fact(
            table_id=city, period_begin=date(2024, month, 1), median_sale_price=price
        )
        for city, month, price in prices
    ]
    indexes = [
        row.price_index
        for row in constant_mix_index(frame(rows)).orderBy("month").collect()
    ]
    assert indexes == [100, pytest.approx(110), None, pytest.approx(220), None, None]


def test_regression_matches_least_squares_solution(spark, tables):
    samples_pdf = run_sql(
        """
        SELECT property_type, 1.0::DOUBLE AS one, ln(median_list_price) AS list, months_of_supply, median_dom,
               ln(median_sale_price) AS sale, date_diff('month', period_begin, max(period_begin) OVER ()) < 6 AS is_test
        FROM market_facts
        WHERE property_type IS NOT NULL AND period_begin IS NOT NULL AND median_sale_price > 0 AND median_list_price > 0
          AND isfinite(COLUMNS('_price$|supply|dom'))
        """,
        tables,
    ).to_pandas()
    result = {
        row[0]: row[1:] for row in models.sale_price_regression(spark, tables).collect()
    }
    for property_type, group in samples_pdf.groupby("property_type"):
        design = group.iloc[:, 1:5].to_numpy()
        target = group["sale"].to_numpy()
        is_test = group["is_test"].to_numpy()
        coefficients = np.linalg.lstsq(design[~is_test], target[~is_test])[0]
        rmse = (
            np.sqrt(np.mean((design[is_test] @ coefficients - target[is_test]) ** 2))
            if is_test.any()
            else None
        )
        assert result.pop(property_type) == pytest.approx(
            ((~is_test).sum(), is_test.sum(), *coefficients, rmse), rel=1e-7
        )
    assert not result


def test_regression_returns_null_coefficients_when_rank_deficient(frame):
    def make_training_row(property_type, i, supply):
        features = {
            "median_list_price": 1e5 + i**3,
            "median_dom": 0.1 * i,
            "months_of_supply": supply,
        }
        return make_fact(
            property_type=property_type, period_begin=date(2020, 1, 1), **features
        )

    rows = [make_training_row("collinear", i, 0.3 * i + 1) for i in range(50)]
    rows += [make_training_row("constant", i, 0.1) for i in range(50)]
    rows += [make_training_row("few", i, i % 2) for i in range(3)]
    rows += [
        make_fact(property_type=property_type)
        for property_type in ("collinear", "untrained")
    ]
    result = {
        row[0]: row[1:] for row in fit_sale_price(frame(rows).repartition(4)).collect()
    }
    counts = {
        "collinear": (50, 1),
        "constant": (50, 0),
        "few": (3, 0),
        "untrained": (0, 1),
    }
    assert result == {
        property_type: (*count, None, None, None, None, None)
        for property_type, count in counts.items()
    }


def test_segments_have_low_within_cluster_variance(spark, given_tables):
    features_df = build_market_features(
        read_table(spark, given_tables, "market_facts")
    ).drop("row_count")
    rows = (
        models.market_segments(spark, given_tables)
        .join(features_df, list(SERIES_KEYS))
        .collect()
    )
    points = np.array([row.vector for row in rows])
    labels = np.array([row.segment for row in rows])
    assert len(rows) == features_df.count()
    assert set(labels) == set(range(5))
    distances = np.stack(
        [
            ((points - points[labels == label].mean(axis=0)) ** 2).sum(axis=1)
            for label in range(5)
        ]
    )
    assert (distances.argmin(axis=0) == labels).mean() >= 0.95
    assert np.choose(labels, distances).sum() <= 0.5 * (points**2).sum()


def test_segmentation_recovers_five_synthetic_clusters(frame):
    rng = random.Random(5)
    centers = [(1e5, 10, 1), (1e5, 90, 1), (1e6, 10, 1), (1e6, 90, 1), (3e5, 50, 12)]
    rows = [
        make_fact(
            table_id=city,
            median_sale_price=price,
            median_dom=days + rng.random(),
            months_of_supply=float(supply),
        )
        for city, (price, days, supply) in enumerate(centers * 20)
    ]
    rows += [
        make_fact(table_id=None),
        make_fact(table_id=0, median_dom=math.nan),
        make_fact(table_id=999, median_sale_price=0.0),
    ]
    labels = [
        row.segment
        for row in segment_markets(frame(rows)).orderBy("table_id").collect()
    ]
    assert sorted(labels[:5]) == [0, 1, 2, 3, 4]
    assert labels == labels[:5] * 20


@pytest.mark.parametrize("cities", [0, 1, 3])
def test_segmentation_handles_fewer_markets_than_clusters(frame, cities):
    rows = [
        make_fact(table_id=city, months_of_supply=0.1)
        for city in range(cities)
        for _ in range(city + 1)
    ]
    assert sorted(map(tuple, segment_markets(frame(rows)).collect())) == [
        (city, 22, city + 1, 0) for city in range(cities)
    ]


def test_forecast_covers_holdout_months(spark, tables):
    forecast_df = models.forecast_homes_sold(spark, tables)
    sql = (
        holdout_sql("homes_sold", "homes_sold >= 0", "actual, baseline")
        + " AND baseline IS NOT NULL"
    )
    assert_matches_sql(forecast_df.drop("forecast"), sql, tables)
    assert all(0 <= row.forecast < math.inf for row in forecast_df.collect())


def test_forecast_beats_naive_baseline_without_data_leakage(spark, given_tables):
    facts_df = read_table(spark, given_tables, "market_facts")
    forecast_df = forecast_sales(facts_df)
    metrics_df = forecast_df.selectExpr(
        "avg(abs(forecast - actual))", "avg(abs(baseline - actual))", "min(month)"
    )
    mae, baseline_mae, holdout_start = metrics_df.first()
    assert mae <= 0.8 * baseline_mae
    is_holdout = col("period_begin") >= holdout_start
    perturbed_df = facts_df.withColumn(
        "homes_sold", col("homes_sold") * when(is_holdout, 7).otherwise(1)
    )
    assert_same_rows(
        forecast_sales(perturbed_df).drop("actual"), forecast_df.drop("actual")
    )


def test_models_learn_seasonality_despite_gaps_and_duplicates(frame):
    def make_seasonal_fact(city, month):
        is_summer = 5 <= month.month <= 9
        measures = {
            "homes_sold": city * (20.0 if is_summer else 10.0),
            "avg_sale_to_list": 1.02 if is_summer else 0.98,
        }
        return make_fact(table_id=city, period_begin=month, **measures)

    all_rows = [
        make_seasonal_fact(city, month)
        for city in range(1, 21)
        for month in months_from(date(2020, 1, 1), 48)
    ]
    sampled_rows = random.Random(2).choices(all_rows, k=2500)
    facts_df = frame(
        [
            *sampled_rows,
            make_fact(homes_sold=math.nan, avg_sale_to_list=None),
            make_fact(period_begin=None),
        ]
    )
    assert all(
        row.forecast == pytest.approx(row.actual, rel=0.05)
        for row in forecast_sales(facts_df).collect()
    )
    assert (
        np.mean(
            [
                (row.probability > 0.5) == row.above_list
                for row in predict_above_list(facts_df).collect()
            ]
        )
        > 0.9
    )


def test_above_list_prediction_covers_holdout_months(spark, tables):
    predictions_df = models.predict_above_list(spark, tables)
    sql = (
        holdout_sql("avg_sale_to_list", "true", "actual > 1 AS above_list")
        + " AND previous IS NOT NULL"
    )
    assert_matches_sql(predictions_df.drop("probability"), sql, tables)
    assert all(0 <= row.probability <= 1 for row in predictions_df.collect())


def test_above_list_prediction_meets_auc_threshold_without_data_leakage(
    spark, given_tables
):
    facts_df = read_table(spark, given_tables, "market_facts")
    sort_keys = [*SERIES_KEYS, "month"]
    scores_pdf = predict_above_list(facts_df).orderBy(sort_keys).toPandas()
    positives, negatives = (
        scores_pdf["probability"][scores_pdf["above_list"] == label].to_numpy()
        for label in (True, False)
    )
    assert (np.sign(np.subtract.outer(positives, negatives)).mean() + 1) / 2 >= 0.75

    is_last_month = col("period_begin") >= scores_pdf["month"].max()
    perturbed_df = facts_df.withColumn(
        "avg_sale_to_list",
        col("avg_sale_to_list") * when(is_last_month, 0.5).otherwise(1),
    )
    perturbed_scores_pdf = (
        predict_above_list(perturbed_df).orderBy(sort_keys).toPandas()
    )
    assert list(perturbed_scores_pdf["probability"]) == pytest.approx(
        list(scores_pdf["probability"])
    )


def test_imputation_preserves_rows_and_observed_values(spark, tables):
    typed_df = select_core_typed(read_table(spark, tables, "market_extract"))
    imputed_df = models.impute_missing_measures(spark, tables)
    is_observed = {
        name: ~array_contains(split("imputed_columns", ","), name)
        for name in MEASURE_COLUMNS
    }
    observed_df = imputed_df.withColumns(
        {name: when(is_observed[name], col(name)) for name in MEASURE_COLUMNS}
    )
    assert_same_rows(
        observed_df.drop("imputed_columns"), typed_df.replace(math.nan, None)
    )
    assert np.isfinite(
        imputed_df.select(*MEASURE_COLUMNS).toPandas().to_numpy(float)
    ).all()


def test_imputation_beats_series_mean_on_masked_values(spark, given_tables):
    typed_df = select_core_typed(read_table(spark, given_tables, "market_extract"))
    masked_cols = {
        name: when(xxhash64(*OBSERVATION_KEYS, lit(name)) % 10 != 0, col(name))
        for name in MEASURE_COLUMNS
    }
    ground_truth_cols = {f"true_{name}": col(name) for name in MEASURE_COLUMNS}
    imputed_pdf = impute_measures(
        typed_df.withColumns(ground_truth_cols).withColumns(masked_cols)
    ).toPandas()
    for name in MEASURE_COLUMNS:
        is_imputed = (
            imputed_pdf["imputed_columns"]
            .str.split(",")
            .map(lambda names, name=name: name in names)
        )
        series_mean = (
            imputed_pdf[name]
            .mask(is_imputed)
            .groupby([imputed_pdf[key] for key in SERIES_KEYS])
            .transform("mean")
        )
        true_values = imputed_pdf[f"true_{name}"].where(
            is_imputed & series_mean.notna()
        )
        mae, baseline_mae = (
            (estimate - true_values).abs().mean()
            for estimate in (imputed_pdf[name], series_mean)
        )
        assert mae < 0.9 * baseline_mae, name


@pytest.mark.usefixtures("as_if_huge")
def test_imputation_recovers_sale_price_from_list_price(frame):
    rng, rows = random.Random(4), []
    for city in range(1, 9):
        for month in months_from(date(2021, 1, 1), 30):
            list_price = city * rng.uniform(1e5, 2e5)
            sale_price = (
                rng.choice([None, math.nan])
                if rng.random() < 0.05
                else 0.9 * list_price
            )
            rows.append(
                make_fact(
                    table_id=city,
                    period_begin=month,
                    median_list_price=list_price,
                    median_sale_price=sale_price,
                )
            )
    imputed_rows = (
        impute_measures(frame(rows))
        .where("imputed_columns = 'median_sale_price'")
        .collect()
    )
    assert len(imputed_rows) > 5
    assert all(
        row.median_sale_price == pytest.approx(0.9 * row.median_list_price, rel=0.05)
        for row in imputed_rows
    )


def test_imputation_leaves_entirely_missing_measure_null(frame):
    rows = [
        make_fact(inventory=None),
        make_fact(inventory=math.nan, homes_sold=math.inf, table_id=None),
    ]
    imputed_rows = impute_measures(frame(rows)).orderBy("imputed_columns").collect()
    assert [
        (row.inventory, row.homes_sold, row.imputed_columns) for row in imputed_rows
    ] == [
        (None, 4.0, ""),
        (None, pytest.approx(4.0), "homes_sold"),
    ]
