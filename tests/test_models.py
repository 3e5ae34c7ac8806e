"""Tests for the fitted models against exhaustive search, simple baselines and held-out rows."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, run_duckdb_query
from viatica.definitions import load_definition
from viatica.model import COST_DOCUMENTS, COST_COLUMNS
from viatica.models.prices import (
    expected_cost_model,
    impute_missing_lodging,
    predict_lodging,
    score_cost_premium,
)
from viatica.models.profiles import SHARE_COLUMNS, cluster_rows, cost_profile_clusters
from viatica.models.trends import robust_cost_trend
from viatica.operators.correlation import fit_least_squares
from viatica.operators.median_regression import fit_median_regression
from viatica.reports.daily_cost import COST, read_daily_costs
from viatica.sources.documents import with_prices
from viatica.sources.store import Store


def min_mean_absolute_error(x, y):
    """Return the minimum MAE of any linear fit, using ternary search since MAE is convex in the slope."""

    def compute_mae(slope):
        residuals = y - slope * x
        return np.abs(residuals - np.median(residuals)).mean()

    low, high = -1e11, 1e11
    for _ in range(200):
        left = low + (high - low) / 3
        right = high - (high - low) / 3
        low, high = (
            (low, right) if compute_mae(left) < compute_mae(right) else (left, high)
        )
    return compute_mae(low)


def assert_fits_near_optimal(fits, points):
    groups = {
        group: np.array([point[1:] for point in points if point[0] == group], float).T
        for group in {point[0] for point in points}
    }
    assert sorted(fit[0] for fit in fits) == sorted(
        group for group, (x, _) in groups.items() if len(set(x)) > 1
    )
    for group, n, intercept, slope, mae in fits:
        x, y = groups[group]
        assert n == len(x)
        assert mae == pytest.approx(
            np.abs(y - intercept - slope * x).mean(), rel=1e-9, abs=1e-6
        )
        assert mae <= 1.001 * min_mean_absolute_error(x, y) + 0.001


def test_robust_trends_are_near_optimal(spark, any_tables):
    sql = f"SELECT continente, precio_big_mac, cost FROM ({load_definition('placed_facts')}) WHERE precio_big_mac IS NOT NULL"
    assert_fits_near_optimal(
        robust_cost_trend(spark, any_tables).collect(),
        run_duckdb_query(sql, any_tables)[1],
    )


def test_median_regression_handles_degenerate_groups(spark):
    rng = random.Random(3)
    points = [
        *(("two points", x, y) for x, y in ((1.0, 5.0), (1.01, 900.0))),
        *(("flat", float(x), 7.0) for x in range(5)),
        *(("one price", 3.0, float(y)) for y in range(5)),
        *(
            ("exact but for a typo", float(x), 1e8 if x == 3 else 2.0 + 3 * x)
            for x in range(40)
        ),
        *(
            ("far price", x, rng.gauss(50, 9))
            for x in (1e8, *(rng.uniform(1, 9) for _ in range(40)))
        ),
    ]
    fits_df = fit_median_regression(
        spark.createDataFrame(points, ["g", "x", "y"]), ["g"], "x", "y"
    )
    assert_fits_near_optimal(fits_df.collect(), points)


def test_least_squares_is_numerically_stable_for_near_constant_x(spark):
    x_low = math.log10(100_000_000)
    x_high = math.log10(100_000_001)
    points_df = spark.createDataFrame(
        [("g", x_high, 19.0), ("g", x_low, 22.5)] * 2, ["g", "x", "y"]
    )
    fit = fit_least_squares(points_df, ["g"], "x", "y").first()
    assert (fit.slope, fit.r_squared) == pytest.approx(
        (-3.5 / (x_high - x_low), 1), rel=1e-6
    )


def test_every_fact_with_positive_prices_gets_an_expected_cost(spark, any_tables):
    scored_rows = expected_cost_model(spark, any_tables).collect()
    facts_sql = (
        f"({load_definition('costed_facts')}) WHERE cost > 0 AND precio_big_mac > 0"
    )
    sql = f"SELECT id_hecho, id_pais % 5 = 0, cost FROM {facts_sql}"
    assert_same_rows(
        [row[:3] for row in scored_rows], run_duckdb_query(sql, any_tables)[1]
    )
    assert all(0 < row.predicted_cost < math.inf for row in scored_rows)
    assert all(
        row.premium == pytest.approx(float(row[COST]) / row.predicted_cost)
        for row in scored_rows
    )


def test_expected_cost_outperforms_big_mac_baseline_on_held_out_countries(
    spark, sample_tables
):
    prices_df = read_daily_costs(spark, sample_tables).select(
        "id_hecho", "precio_big_mac"
    )
    scored_pdf = (
        expected_cost_model(spark, sample_tables).join(prices_df, "id_hecho").toPandas()
    )
    x, y = (np.log(scored_pdf[name].astype(float)) for name in ("precio_big_mac", COST))
    baseline_coeffs = np.polyfit(x[~scored_pdf.held_out], y[~scored_pdf.held_out], 1)
    assert scored_pdf.held_out.sum() >= 500
    assert (
        np.abs(np.log(scored_pdf.premium))[scored_pdf.held_out].mean()
        < np.abs(y - np.polyval(baseline_coeffs, x))[scored_pdf.held_out].mean()
    )


def test_every_document_gets_a_lodging_price(spark, any_tables):
    imputed_rows = impute_missing_lodging(spark, any_tables).collect()
    sql = f"SELECT doc_id, doc_id[-1] IN ('0', '8'), hospedaje FROM ({load_definition('priced_documents')})"
    assert_same_rows(
        [row[:3] for row in imputed_rows], run_duckdb_query(sql, any_tables)[1]
    )
    assert all(0 < row.predicted < math.inf for row in imputed_rows)
    assert all(
        row.filled == (row.predicted if row.hospedaje is None else row.hospedaje)
        for row in imputed_rows
    )


def test_lodging_predictions_halve_the_median_baseline_error(spark, sample_tables):
    labeled_pdf = (
        impute_missing_lodging(spark, sample_tables).where("hospedaje > 0").toPandas()
    )
    held_out_pdf = labeled_pdf[labeled_pdf.held_out]
    train_median = labeled_pdf.hospedaje[~labeled_pdf.held_out].median()
    model_error, baseline_error = (
        np.abs(np.log(prediction / held_out_pdf.hospedaje)).mean()
        for prediction in (held_out_pdf.predicted, train_median)
    )
    assert len(held_out_pdf) >= 500
    assert model_error < 0.5 * baseline_error


def test_held_out_labels_do_not_leak_into_predictions(spark, awkward_tables):
    facts_df = (
        read_daily_costs(spark, awkward_tables)
        .where(f"{COST} > 0")
        .withColumn("held_out", F.expr("id_pais < 9"))
    )
    documents_df = with_prices(
        Store(spark, awkward_tables).read(COST_DOCUMENTS)
    ).withColumn("held_out", F.expr("doc_id LIKE '%a'"))
    for model, df, label_col, output_cols in (
        (score_cost_premium, facts_df, COST, ("id_hecho", "predicted_cost")),
        (predict_lodging, documents_df, "hospedaje", ("doc_id", "predicted")),
    ):
        perturbed_df = df.withColumn(
            label_col, F.expr(f"if(held_out, 12345, {label_col})")
        )
        assert_same_rows(
            model(perturbed_df).select(*output_cols), model(df).select(*output_cols)
        )


def test_predictions_are_null_without_training_rows(spark, awkward_tables):
    facts_df = read_daily_costs(spark, awkward_tables).withColumn(
        "held_out", F.lit(True)
    )
    assert {row.predicted_cost for row in score_cost_premium(facts_df).collect()} == {
        None
    }


def test_countries_are_assigned_to_the_nearest_centroid(spark, any_tables):
    clustered_df = cost_profile_clusters(spark, any_tables)
    shares_sql = ", ".join(
        f"sum({cost_col})::DOUBLE / sum(cost)::DOUBLE" for cost_col in COST_COLUMNS
    )
    facts_sql = f"({load_definition('costed_facts')}) WHERE nombre_pais IS NOT NULL AND COLUMNS('^costo_.*') > 0"
    assert_same_rows(
        clustered_df.select("nombre_pais", *SHARE_COLUMNS),
        run_duckdb_query(
            f"SELECT nombre_pais, {shares_sql} FROM {facts_sql} GROUP BY 1", any_tables
        )[1],
    )

    countries_pdf = clustered_df.toPandas()
    if len(countries_pdf):
        centroids = countries_pdf.groupby("cluster")[list(SHARE_COLUMNS)].mean()
        points = countries_pdf[list(SHARE_COLUMNS)].to_numpy()
        min_distances = np.linalg.norm(
            points[:, None] - centroids.to_numpy(), axis=2
        ).min(axis=1)
        assert set(centroids.index) <= set(range(5))
        assert np.allclose(
            countries_pdf.distance,
            np.linalg.norm(
                points - centroids.loc[countries_pdf.cluster].to_numpy(), axis=1
            ),
        )
        assert (countries_pdf.distance <= min_distances + 1e-12).mean() >= 0.98


def test_clusters_explain_at_least_half_of_the_variance(spark, sample_tables):
    countries_pdf = cost_profile_clusters(spark, sample_tables).toPandas()
    assert (countries_pdf.distance**2).mean() <= 0.5 * countries_pdf[
        list(SHARE_COLUMNS)
    ].var(ddof=0).sum()


@pytest.mark.parametrize("distinct", [1, 2])
def test_fewer_distinct_rows_than_clusters(spark, distinct):
    clustered_rows = cluster_rows(
        spark.range(6).selectExpr(f"double(id % {distinct}) AS x"), ["x"], k=5
    ).collect()
    assert len({row.cluster for row in clustered_rows}) == distinct
    assert {row.distance for row in clustered_rows} == {0.0}


def test_clustering_raises_when_not_converged(spark):
    with pytest.raises(ArithmeticError):
        cluster_rows(
            spark.range(500).selectExpr("sqrt(id) AS x"), ["x"], k=5, max_passes=2
        )
