"""Test the models against dense linear algebra references and holdout data published after the training cutoff."""

from collections import defaultdict
from datetime import date, datetime, timedelta
from statistics import median_low

import numpy as np
import pytest

from serieslake.models import fetch_failures, queries
from serieslake.models.forecast import forecast_year
from serieslake.models.trend import apply_hp_filter
from serieslake.period import Period
from serieslake.plans.records import monthly_prices
from serieslake.sources.tables import Tables
from tests.awkward import make_edge_case_tables
from tests.builders import delivery, rows, series
from tests.comparison import select

DATA = ["medium_dir", "awkward_dir"]
FIRST_YEAR = 2015


def read_timelines(data_dir, condition="regra = 'repasse'"):
    """Return the monthly values for 2015-2026 by series key, with NaN for missing months."""
    timelines = defaultdict(lambda: np.full(144, np.nan))
    for key, month, value in select(
        f"chave, month_no, value FROM monthly_values WHERE {condition}", data_dir
    ):
        timelines[key][month - 12 * FIRST_YEAR] = value
    return dict(timelines)


def years(values, start_year, end_year):
    return values[12 * (start_year - FIRST_YEAR) : 12 * (end_year + 1 - FIRST_YEAR)]


def standardize_vector(vector):
    centred = vector - vector.mean()
    return centred / np.linalg.norm(centred)


def dense_trend(values):
    second_diff = np.diff(np.eye(len(values)), 2, axis=0)
    return np.linalg.solve(
        np.diag(~np.isnan(values)) + 14_400 * second_diff.T @ second_diff,
        np.nan_to_num(values),
    )


def median_error(estimates, actuals):
    return np.nanmedian(np.abs(np.array(estimates, float) - np.array(actuals, float)))


@pytest.mark.parametrize("data", DATA)
def test_trends_match_penalised_least_squares_solution(spark, request, data):
    data_dir = request.getfixturevalue(data)
    expected_keys, expected_values = [], []
    for key, values in sorted(read_timelines(data_dir, "grupo IS NOT NULL").items()):
        observed_indices = np.flatnonzero(~np.isnan(values))
        if len(observed_indices) >= 24:
            span = np.arange(observed_indices[0], observed_indices[-1] + 1)
            trend = dense_trend(values[span])
            expected_keys += [
                (key, FIRST_YEAR + month // 12, month % 12 + 1) for month in span
            ]
            expected_values += zip(
                values[span], trend, values[span] - trend, strict=True
            )

    result = rows(queries.trend_cycle_split(spark, data_dir))
    assert [row[:3] for row in result] == expected_keys
    np.testing.assert_allclose(
        np.array([row[3:] for row in result], float), expected_values, atol=1e-7
    )


def test_hp_filter_preserves_linear_trend_across_long_gap():
    line = 3 - 0.5 * np.arange(144)
    line_with_gap = np.where(
        (np.arange(144) < 12) | (np.arange(144) >= 132), line, np.nan
    )
    long_trend, short_trend = apply_hp_filter([line_with_gap, line[:24]], 14_400)
    np.testing.assert_allclose(long_trend, line, atol=1e-7)
    np.testing.assert_allclose(short_trend, line[:24], atol=1e-7)


@pytest.mark.parametrize("data", ["large_dir", "awkward_dir"])
def test_similar_series_meet_recall_threshold(spark, request, data):
    data_dir = request.getfixturevalue(data)
    recent = {
        key: years(values, 2023, 2025)
        for key, values in read_timelines(data_dir).items()
    }
    vectors = {
        key: standardize_vector(values)
        for key, values in recent.items()
        if np.ptp(values) > 0
    }
    k = min(5, len(vectors) - 1)
    matrix = np.array(list(vectors.values()))

    result = rows(queries.approx_similar_series(spark, data_dir))
    assert [row[:2] for row in result] == [
        (key, rank + 1) for key in sorted(vectors) for rank in range(k)
    ]
    np.testing.assert_allclose(
        [row[3] for row in result],
        [vectors[key] @ vectors[neighbour] for key, _, neighbour, _ in result],
    )
    hits = [
        similarity >= np.sort(matrix @ vectors[key])[-k - 1] - 1e-9
        for key, _, _, similarity in result
    ]
    assert np.mean(hits) >= 0.9


@pytest.mark.parametrize("data", DATA)
def test_common_factor_matches_first_singular_vector(spark, request, data):
    data_dir = request.getfixturevalue(data)
    changes = (
        years(values, 2023, 2025) - years(values, 2022, 2024)
        for values in read_timelines(data_dir).values()
    )
    matrix = np.array(
        [standardize_vector(change) for change in changes if np.ptp(change) >= 1e-9]
    )
    _, singular_values, components = np.linalg.svd(matrix, full_matrices=False)
    factor = components[0] * np.sign(max(components[0], key=abs))
    expected = [
        (
            2023 + i // 12,
            i % 12 + 1,
            factor[i],
            singular_values[0] ** 2 / len(matrix),
            len(matrix),
        )
        for i in range(36)
    ]
    np.testing.assert_allclose(
        rows(queries.common_price_factor(spark, data_dir)), expected, atol=1e-8
    )


@pytest.mark.parametrize("data", DATA)
def test_clusters_are_compact_converged_and_independent_of_partitioning(
    spark, request, configure, data
):
    data_dir = request.getfixturevalue(data)
    by_month = {
        key: values.reshape(-1, 12) for key, values in read_timelines(data_dir).items()
    }
    medians = {
        key: np.nanmedian(matrix, 0)
        for key, matrix in by_month.items()
        if np.isfinite(matrix).sum(0).min() >= 3
    }
    profiles = {
        key: standardize_vector(values)
        for key, values in sorted(medians.items())
        if np.ptp(values) >= 1e-9
    }

    result = rows(queries.seasonal_clusters(spark, data_dir))
    keys, clusters, distances = (
        np.array(column) for column in zip(*result, strict=True)
    )
    assert list(keys) == list(profiles) and set(clusters) <= set(range(6))
    points = np.array(list(profiles.values()))
    centroid_distances = [
        np.linalg.norm(points - points[clusters == cluster].mean(0), axis=1)
        for cluster in set(clusters)
    ]
    np.testing.assert_allclose(distances, np.min(centroid_distances, axis=0), atol=1e-9)
    assert (distances**2).sum() <= 0.5 * ((points - points.mean(0)) ** 2).sum()

    configure(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    assert rows(queries.seasonal_clusters(spark, data_dir), "chave", "cluster_id") == [
        row[:2] for row in result
    ]


def test_forecast_outperforms_median_baseline_and_saves_metrics(
    spark, medium_dir, lake
):
    history = {
        key: values
        for key, values in read_timelines(medium_dir).items()
        if np.isfinite(years(values, 2015, 2025)).sum() >= 36
        and np.isfinite(years(values, 2025, 2025)).any()
    }
    tables = Tables(spark, medium_dir)
    result = rows(
        forecast_year(monthly_prices(tables.registry, tables.records), lake, 2026)
    )
    assert [row[:3] for row in result] == [
        (key, 2026, month) for key in sorted(history) for month in range(1, 7)
    ]

    actuals = [
        years(history[key], 2026, 2026)[month - 1] for key, _, month, _, _ in result
    ]
    np.testing.assert_array_equal(np.array([row[4] for row in result], float), actuals)
    error = median_error([row[3] for row in result], actuals)
    baseline_error = median_error(
        [np.nanmedian(years(history[row[0]], 2015, 2025)) for row in result], actuals
    )
    assert error <= 0.8 * baseline_error

    metrics = spark.read.parquet(lake.path("reports/forecast")).first()
    assert (metrics.forecast_error, metrics.baseline_error) == pytest.approx(
        (error, baseline_error), rel=0.02
    )
    assert spark.read.parquet(lake.path("models/forecast")).count() == len(history)


def test_forecasts_are_finite_and_have_no_target_year_leakage(
    spark, awkward_dir, make_tables
):
    tables = make_edge_case_tables()
    tables["bronze_records"] = [
        (*row[:4], "77") if str(row[3]).endswith("2026") else row
        for row in tables["bronze_records"]
    ]
    original, altered = (
        rows(queries.monthly_forecast(spark, data_dir), "chave", "mes", "forecast")
        for data_dir in (awkward_dir, make_tables(**tables).folder)
    )
    assert original and original == altered
    assert np.isfinite([row[2] for row in original]).all()


def test_backtest_scores_match_single_year_forecasts(spark, awkward_dir):
    expected = []
    for year in (2024, 2025):
        forecasts = rows(
            queries.monthly_forecast(
                spark, awkward_dir, Period(FIRST_YEAR, year)
            ).dropna()
        )
        for month in range(1, 7):
            errors = [
                abs(forecast - actual)
                for _, _, forecast_month, forecast, actual in forecasts
                if forecast_month == month
            ]
            expected.append((year, month, len(errors), median_low(errors)))
    scores = queries.forecast_backtest(spark, awkward_dir, Period(2024, 2025))
    assert rows(scores, "ano", "mes", "scored_rows", "forecast_error") == expected


def test_nowcasts_outperform_seasonal_baseline_and_improve_with_new_releases(
    spark, large_dir
):
    estimates = (
        queries.mixed_frequency_nowcast(spark, large_dir)
        .toArrow()
        .to_pandas()
        .sort_values("as_of")
    )
    assert not estimates.duplicated(["chave", "ano", "mes", "as_of"]).any()
    assert np.isfinite(estimates.nowcast).all() and estimates.actual.isna().any()
    by_series_month = estimates.groupby(["chave", "ano", "mes"])
    first = by_series_month.head(1)
    last = by_series_month.tail(1)
    final_error = median_error(last.nowcast, last.actual)
    assert final_error < median_error(first.nowcast, first.actual)
    assert final_error < median_error(last.seasonal_norm, last.actual)


def test_nowcasts_late_series_from_early_releases_despite_invalid_records(
    spark, make_tables
):
    shocks = np.random.default_rng(11).normal(size=84)
    release_lags = {f"early_{i}": 35 + i % 2 for i in range(6)} | {"late": 50}
    records = []
    for offset, shock in enumerate(shocks):
        month = date(2020 + offset // 12, offset % 12 + 1, 1)
        for key, lag_days in release_lags.items():
            records.append(
                (key, f"{month:%d/%m/%Y}", str(shock), str(month + timedelta(lag_days)))
            )
    # Synthetic edge cases: unparseable fields, a future-dated record, a later revision and an unregistered key.
    records += [
        ("late", "01/03/2026", value, "2026-04-01") for value in (None, "NaN", "0,5")
    ]
    records += [
        ("late", None, "1", "2026-04-01"),
        ("late", "01/05/2026", "9", "2026-01-01"),
    ]
    records += [
        ("late", "01/02/2026", "9", "2026-12-01"),
        ("LATE", "01/02/2026", "9", "2026-03-01"),
    ]
    deliveries = [
        delivery(record_id, *record) for record_id, record in enumerate(records)
    ]
    tables = make_tables(
        series_registry=[series(key, "repasse") for key in release_lags],
        bronze_records=deliveries * 2,
    )

    estimates = queries.mixed_frequency_nowcast(spark, tables.folder).where(
        "chave = 'late'"
    )
    result = rows(
        estimates, "mes", "published_series", "nowcast", "seasonal_norm", "actual"
    )
    assert [row[:2] for row in result] == [
        (month, published_count) for month in range(1, 13) for published_count in (3, 6)
    ]
    nowcasts, baselines, actuals = zip(*(row[2:] for row in result[1::2]), strict=True)
    np.testing.assert_array_equal(actuals, shocks[-12:])
    assert median_error(nowcasts, actuals) < 0.25 * median_error(baselines, actuals)


def test_nowcast_ignores_records_received_after_as_of_date(
    spark, medium_dir, make_tables
):
    as_of_date = date(2026, 4, 12)
    records = select("* FROM bronze_records", medium_dir)
    snapshot_records = [record for record in records if record[2].date() <= as_of_date]
    snapshot = make_tables(
        series_registry=select("* FROM series_registry", medium_dir),
        bronze_records=snapshot_records,
    )
    snapshot_result, full_result = (
        rows(
            queries.mixed_frequency_nowcast(spark, data_dir)
            .where(f"as_of <= '{as_of_date}' AND mes < 4")
            .drop("actual")
        )
        for data_dir in (snapshot.folder, medium_dir)
    )
    assert len(snapshot_result) > 1000 and [row[:5] for row in snapshot_result] == [
        row[:5] for row in full_result
    ]
    np.testing.assert_allclose(
        [row[5:] for row in snapshot_result],
        [row[5:] for row in full_result],
        atol=1e-9,
    )


def test_failure_model_meets_auc_and_calibration_thresholds_on_holdout(
    spark, large_dir, lake
):
    scored = rows(
        fetch_failures.train_and_score_calls(
            Tables(spark, large_dir).responses, lake, date(2026, 5, 1)
        )
    )
    holdout_sql = "response_id, status_code IS DISTINCT FROM 200 FROM calls WHERE requested_at >= '2026-05-01'"
    assert [row[:2] for row in scored] == sorted(select(holdout_sql, large_dir))

    _, failed, probabilities = (
        np.array(column) for column in zip(*scored, strict=True)
    )
    auc = (
        np.sign(probabilities[failed][:, None] - probabilities[~failed]).mean() + 1
    ) / 2
    assert auc >= 0.6 and abs(probabilities.mean() - failed.mean()) <= 0.05
    report = spark.read.parquet(lake.path("reports/fetch_failures")).drop("run").first()
    assert tuple(report) == pytest.approx(
        (len(scored), failed.mean(), probabilities.mean(), auc), abs=1e-3
    )


def test_failure_model_has_no_label_leakage(spark, awkward_dir, make_tables):
    calls = make_edge_case_tables()["api_responses"]
    altered_calls = [
        (*call[:4], 500, 1, "") if call[3] >= datetime(2026, 5, 1) else call
        for call in calls
    ]
    original, altered = (
        rows(
            queries.fetch_failure_model(spark, data_dir),
            "response_id",
            "failure_probability",
        )
        for data_dir in (awkward_dir, make_tables(api_responses=altered_calls).folder)
    )
    assert original and original == altered


@pytest.mark.parametrize(
    "query",
    [
        queries.trend_cycle_split,
        queries.approx_similar_series,
        queries.seasonal_clusters,
        queries.common_price_factor,
        queries.monthly_forecast,
        queries.forecast_backtest,
        queries.mixed_frequency_nowcast,
        queries.fetch_failure_model,
    ],
)
def test_empty_input_returns_no_rows(spark, make_tables, query):
    assert rows(query(spark, make_tables().folder)) == []
