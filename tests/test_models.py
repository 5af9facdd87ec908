"""Validate the fitted models against brute-force references or held-out data."""

import math
import statistics
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from tests.support.rows import (
    assert_rows_equal,
    timestamp_at,
    frame,
    group_rows,
    is_finite,
    index_by_key,
    make_reading,
    make_readings_df,
    records,
    read_table_records,
)
from vaultpulse.plans.models.failure_risk import (
    failure_risk_model,
    evaluate_risk_scores,
    score_holdout_days,
)
from vaultpulse.plans.models.health_profiles import (
    disk_health_clusters,
    cluster_health_profiles,
)
from vaultpulse.plans.models.imputation import (
    impute_temperatures,
    temperature_imputation,
)
from vaultpulse.plans.models.lifetime import disk_lifetime_weibull
from vaultpulse.schema import (
    ARCHIVED_READING_SCHEMA,
    ERROR_COUNTERS,
    HOURS,
    TEMPERATURE,
)
from vaultpulse.sources.tables import read_table


def first_failure_date(rows):
    return min((row["date"] for row in rows if row["failure"] == 1), default=None)


def get_survival_record(rows):
    """Return a disk's entry and exit ages in hours, and whether it failed."""
    first_day, entry_age = min((row["date"], row[HOURS]) for row in rows)
    last_day = first_failure_date(rows) or max(row["date"] for row in rows)
    return (
        entry_age,
        entry_age + 24 * ((last_day - first_day).days + 1),
        first_failure_date(rows) is not None,
    )


def log_likelihood(lifetimes, shape, scale):
    log_hazards = (
        math.log(shape / scale) + (shape - 1) * math.log(exit_age / scale)
        for _, exit_age, failed in lifetimes
        if failed
    )
    return math.fsum(log_hazards) - math.fsum(
        (exit_age / scale) ** shape - (entry_age / scale) ** shape
        for entry_age, exit_age, _ in lifetimes
    )


def test_weibull_fit_maximizes_likelihood(spark, tables):
    fits = index_by_key(disk_lifetime_weibull(spark, tables), "model")
    complete_rows = (
        row
        for row in read_table_records(tables, "smart_archive")
        if None not in map(row.get, ("date", "serial_number"))
    )
    valid_rows = (
        row
        for row in complete_rows
        if row["model"] is not None and is_finite(row[HOURS]) and 1 <= row[HOURS] <= 1e6
    )
    rows_by_model = group_rows(valid_rows, lambda row: row["model"])
    assert fits.keys() == rows_by_model.keys()
    for model, fit in fits.items():
        lifetimes = [
            get_survival_record(rows)
            for rows in group_rows(
                rows_by_model[model], lambda row: row["serial_number"]
            ).values()
        ]
        failures = sum(failed for *_, failed in lifetimes)
        assert (fit["n_disks"], fit["n_failed"]) == (len(lifetimes), failures)
        if failures < 3:
            assert (fit["shape"], fit["scale_hours"]) == (None, None)
            continue
        assert 0.1 <= fit["shape"] <= 10
        fitted_log_likelihood = log_likelihood(
            lifetimes, fit["shape"], fit["scale_hours"]
        )
        for shape in np.clip(
            [*np.linspace(0.1, 10, 100), fit["shape"] - 1e-3, fit["shape"] + 1e-3],
            0.1,
            10,
        ):
            scale = (
                math.fsum(
                    exit_age**shape - entry_age**shape
                    for entry_age, exit_age, _ in lifetimes
                )
                / failures
            ) ** (1 / shape)
            assert (
                log_likelihood(lifetimes, shape, scale) <= fitted_log_likelihood + 1e-9
            )


def standardised_features(archive):
    rows_by_disk = group_rows(
        (row for row in archive if row["serial_number"] is not None),
        lambda row: row["serial_number"],
    )
    feature_columns = (*ERROR_COUNTERS, HOURS)
    maxima = [
        [
            max([0, *filter(is_finite, (row[name] for row in rows))])
            for name in feature_columns
        ]
        for rows in rows_by_disk.values()
    ]
    log_maxima = np.log1p(np.array(maxima, dtype=float))
    return list(rows_by_disk), (log_maxima - log_maxima.mean(axis=0)) / np.where(
        np.ptp(log_maxima, axis=0) > 0, log_maxima.std(axis=0), np.inf
    )


@pytest.mark.parametrize("name", ["sample", "awkward", "extreme"])
def test_disks_are_assigned_to_nearest_centroid(spark, request, name):
    tables = request.getfixturevalue(f"{name}_tables")
    actual = index_by_key(disk_health_clusters(spark, tables), "serial_number")
    serials, features = standardised_features(
        read_table_records(tables, "smart_archive")
    )
    clusters = np.array([actual[serial]["cluster_no"] for serial in serials])
    assert (len(actual), set(clusters)) == (len(serials), set(range(5)))

    centroids = np.array(
        [features[clusters == cluster_no].mean(axis=0) for cluster_no in range(5)]
    )
    distances_sq = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assigned_distances_sq = distances_sq[np.arange(len(serials)), clusters]
    assert [actual[serial]["distance_sq"] for serial in serials] == pytest.approx(
        assigned_distances_sq, abs=1e-9
    )
    assert [actual[serial]["norm_sq"] for serial in serials] == pytest.approx(
        (features**2).sum(axis=1), abs=1e-9
    )
    assert (distances_sq.argmin(axis=1) == clusters).mean() >= 0.98
    if name == "sample":
        assert assigned_distances_sq.sum() <= 0.45 * (features**2).sum()


@pytest.mark.parametrize("kinds", [0, 1, 3, 5, 6])
def test_clustering_groups_identical_disks_without_empty_clusters(spark, kinds):
    rows = [
        {"serial_number": f"{profile}-{i}", HOURS: 10.0**profile}
        for profile in range(kinds)
        for i in range(40 - profile)
    ]
    actual = records(
        cluster_health_profiles(frame(spark, ARCHIVED_READING_SCHEMA, rows))
    )
    assert (
        len({(row["serial_number"][0], row["cluster_no"]) for row in actual}) == kinds
    )
    assert {row["cluster_no"] for row in actual} == set(range(min(kinds, 5)))


def expected_labels(archive):
    valid_rows = [
        row for row in archive if row["date"] and row["serial_number"] is not None
    ]
    latest_date = max((row["date"] for row in valid_rows), default=None)
    labels = {}
    for serial, rows in group_rows(
        valid_rows, lambda row: row["serial_number"]
    ).items():
        failure_date = first_failure_date(rows)
        for day in {
            row["date"] for row in rows if 7 <= (latest_date - row["date"]).days <= 20
        }:
            if failure_date is None or day < failure_date:
                labels[serial, day] = (
                    failure_date is not None and (failure_date - day).days <= 7
                )
    return labels


def test_risk_model_returns_probability_for_each_holdout_row(spark, tables):
    actual = index_by_key(failure_risk_model(spark, tables), "serial_number", "date")
    assert {key: row["label"] for key, row in actual.items()} == expected_labels(
        read_table_records(tables, "smart_archive")
    )
    assert all(0 <= row["risk"] <= 1 for row in actual.values())


def test_risk_model_meets_auc_threshold(spark, sample_tables):
    scored_df = failure_risk_model(spark, sample_tables)
    rows_by_label = group_rows(records(scored_df), lambda row: row["label"])
    positive_scores, negative_scores = (
        np.array([row["risk"] for row in rows_by_label[label]])
        for label in (True, False)
    )
    auc = (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2
    assert auc >= 0.75
    assert evaluate_risk_scores(scored_df).area_under_roc == pytest.approx(
        auc, abs=0.005
    )


def test_risk_scores_have_no_future_data_leakage(spark, sample_tables):
    archive_df = read_table(spark, sample_tables, "smart_archive")
    holdout_start = archive_df.agg(F.max("date")).first()[0] - timedelta(20)
    is_future = col("date") > lit(holdout_start)
    signal_columns = ("failure", *ERROR_COUNTERS)
    perturbed_df = archive_df.withColumns(
        {name: when(is_future, 1).otherwise(col(name)) for name in signal_columns}
    )
    expected_df, actual_df = (
        score_holdout_days(df).filter(~is_future).drop("label")
        for df in (archive_df, perturbed_df)
    )
    assert_rows_equal(actual_df, map(tuple, expected_df.collect()))


def test_risk_is_constant_with_single_class_training_data(spark):
    rows = [
        {
            "serial_number": "A",
            "date": timestamp_at(day).date(),
            ERROR_COUNTERS[0]: day**2,
        }
        for day in range(50)
    ]
    assert [
        row["risk"]
        for row in records(
            score_holdout_days(frame(spark, ARCHIVED_READING_SCHEMA, rows))
        )
    ] == [0.0] * 14


def test_imputes_all_missing_and_holdout_temperatures(spark, tables):
    actual = index_by_key(temperature_imputation(spark, tables), "reading_id")
    temperatures = {
        row["reading_id"]: row[TEMPERATURE]
        for row in read_table_records(tables, "disk_readings")
    }
    expected = {
        reading_id: degrees
        for reading_id, degrees in temperatures.items()
        if degrees is None or reading_id % 10 == 0
    }
    training_values = sorted(
        degrees
        for reading_id, degrees in temperatures.items()
        if reading_id not in expected
    )
    assert {
        reading_id: row["actual_s194"] for reading_id, row in actual.items()
    } == expected
    assert all(
        row["held_out"] == (row["actual_s194"] is not None) for row in actual.values()
    )
    assert all(
        training_values[0] <= row["estimate_s194"] <= training_values[-1]
        for row in actual.values()
    )


@pytest.mark.parametrize(
    ("training", "error"), [([127] * 9, 0), ([-40] * 4 + [127] * 4 + [None], 83.5)]
)
def test_median_baseline_uses_all_training_temperatures(spark, training, error):
    readings_df = make_readings_df(
        spark, [make_reading(degrees=degrees) for degrees in (*training, 127)]
    )
    assert impute_temperatures(readings_df).median_error == error


def test_imputation_outperforms_median_baseline_without_holdout_leakage(
    spark, sample_tables
):
    readings_df = read_table(spark, sample_tables, "disk_readings")
    imputation = impute_temperatures(readings_df)
    observed_rows = [
        row for row in records(readings_df) if row[TEMPERATURE] is not None
    ]
    median = statistics.median(
        row[TEMPERATURE] for row in observed_rows if row["reading_id"] % 10
    )
    holdout_rows = records(imputation.estimates.filter("held_out"))
    model_mae = statistics.fmean(
        abs(row["actual_s194"] - row["estimate_s194"]) for row in holdout_rows
    )
    baseline_mae = statistics.fmean(
        abs(row["actual_s194"] - median) for row in holdout_rows
    )
    assert (imputation.held_out_error, imputation.median_error) == pytest.approx(
        (model_mae, baseline_mae)
    )
    assert model_mae <= 0.6 * baseline_mae

    shifted_df = readings_df.withColumn(
        TEMPERATURE, expr(f"{TEMPERATURE} + if(reading_id % 10 = 0, 17, 0)")
    )
    estimates = imputation.estimates.drop("actual_s194").collect()
    assert_rows_equal(
        impute_temperatures(shifted_df).estimates.drop("actual_s194"),
        map(tuple, estimates),
    )


@pytest.mark.parametrize(("known", "estimate"), [(None, None), (255, 255.0)])
def test_imputation_falls_back_without_valid_training_temperatures(
    spark, known, estimate
):
    rows = [
        make_reading(degrees=None, serial_number=None),
        make_reading(degrees=known),
        make_reading(reading_id=10),
    ]
    actual = records(impute_temperatures(make_readings_df(spark, rows)).estimates)
    assert {row["estimate_s194"] for row in actual} == {estimate}
