"""Validate approximate counts against exact counts, and fitted models against held-out rows."""

import math
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from palimpsest.definitions import load_definition
from palimpsest.learning import queries as learning
from palimpsest.learning.clusters import cluster_revision_profiles
from palimpsest.learning.revision_models import (
    TEST_FROM,
    estimate_flip_risk,
    forecast_revisions,
    provisional_estimates,
)
from palimpsest.models.graph import Models
from palimpsest.reports import queries as reports
from palimpsest.sources.workspace import stage
from tests.builders import frame, collect_rows
from tests.comparing import assert_same_rows, run_sql

KEY = ["series_id", "observation_date"]
PROFILE_SCHEMA = "series_id string, share_revised double, share_sign_flipped double, mean_versions double"


@pytest.fixture(scope="module")
def settled(spark, medium):
    return stage(Models.of(spark, medium).settled)


@pytest.fixture(params=["medium", "messy"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_counts_are_within_five_percent(spark, folder):
    exact = {
        row.pop("vintage_month"): row
        for row in run_sql(load_definition("exact_lake_counts"), folder).to_pylist()
    }
    approx_rows = reports.approx_lake_counts(spark, folder).collect()
    assert sorted(row.vintage_month for row in approx_rows) == sorted(exact)
    for row in approx_rows:
        expected = exact[row.vintage_month]
        assert row.row_count == expected["row_count"]
        for name in ("series", "observations", "versions"):
            assert row[f"approx_{name}"] == pytest.approx(
                expected[name], rel=0.05, abs=2
            )


@pytest.mark.parametrize("fit", [forecast_revisions, estimate_flip_risk])
def test_predictions_are_independent_of_row_order_and_test_outcomes(lake, settled, fit):
    outcome_columns = [
        "revision",
        "latest_value",
        "latest_prior",
        "latest_headline",
        "versions",
    ]
    is_test = F.col("first_release_date") >= TEST_FROM
    perturbed_df = settled.withColumns(
        {name: F.when(is_test, -7).otherwise(F.col(name)) for name in outcome_columns}
    )
    expected = fit(lake, settled)
    actual = fit(lake, perturbed_df.repartition(5, "observation_date"))
    assert_same_rows(
        expected.select(*KEY, expected.columns[-1]),
        actual.select(*KEY, expected.columns[-1]),
    )


def test_models_learn_synthetic_pattern_and_score_or_skip_edge_case_series(spark, lake):
    rng = Random(8)
    rows = []
    for series_id, bias, scale, months in [
        ("LOW", 1, 1, 120),
        ("HIGH", -1, 1e6, 120),
        ("SHORT", 1, 1, 30),
    ]:
        for month in range(120 - months, 120):
            true_value = rng.gauss(0, 1)
            noise = rng.gauss(0, 1)
            rows.append(
                (
                    series_id,
                    month,
                    "change",
                    scale * (true_value + noise - bias),
                    scale * true_value,
                )
            )
    rows += [
        ("UNREVISED", month, "change", 1.0 * month, 1.0 * month) for month in range(120)
    ]
    rows += [
        ("ALWAYS ZERO", month, "change", 0.0, rng.gauss(0, 1)) for month in range(120)
    ]
    rows += [
        ("NO PRIOR", month, "value", 50.0, rng.gauss(50, 1)) for month in range(120)
    ]
    schema = "series_id string, month int, measure string, first double, latest double"
    releases = frame(spark, schema, rows).selectExpr(
        "series_id",
        "measure",
        "add_months(date '2014-01-01', month) as observation_date",
        "observation_date as first_release_date",
        "first as first_value",
        "double(null) as first_prior",
        "first as first_headline",
        "latest as latest_headline",
        "latest - first as revision",
    )

    forecasts = forecast_revisions(lake, releases).toPandas().set_index("series_id")
    assert set(forecasts.index) == {"LOW", "HIGH", "ALWAYS ZERO", "NO PRIOR"}
    assert np.isfinite(forecasts.predicted_revision).all()
    for series_id in ("LOW", "HIGH"):
        actual = forecasts.revision[series_id]
        predicted = forecasts.predicted_revision[series_id]
        assert ((actual - predicted) ** 2).sum() < 0.6 * (actual**2).sum()

    is_recent = F.col("first_release_date") >= TEST_FROM
    estimates = provisional_estimates(
        releases.where(~is_recent), releases.where(is_recent)
    ).toPandas()
    expected_revisions = estimates.expected_headline - estimates.first_headline
    assert sorted(expected_revisions) == pytest.approx(
        sorted(forecasts.predicted_revision)
    )

    risks = (
        estimate_flip_risk(lake, releases)
        .toPandas()
        .groupby("series_id")
        .flip_probability.mean()
    )
    assert (
        risks["ALWAYS ZERO"]
        == 0
        < risks["NO PRIOR"]
        < 0.05
        < min(risks["LOW"], risks["HIGH"])
    )


def test_provisional_estimates_have_lower_error_than_first_releases(
    spark, medium, settled
):
    estimates = learning.provisional_estimates(spark, medium)
    assert estimates.join(settled, KEY).isEmpty()
    estimates_pdf = estimates.dropna().toPandas()
    first_release_error, provisional_error = (
        (
            (
                (estimates_pdf[column] - estimates_pdf.latest_headline)
                / estimates_pdf.scale
            )
            ** 2
        ).sum()
        for column in ("first_headline", "expected_headline")
    )
    assert len(estimates_pdf) > 1000 and provisional_error <= 0.85 * first_release_error


def test_flip_risk_is_negligible_without_sign_flips(lake, settled):
    same_sign_df = settled.where("first_headline * latest_headline > 0")
    assert (
        estimate_flip_risk(lake, same_sign_df).agg(F.max("flip_probability")).first()[0]
        < 0.01
    )


def test_clustering_recovers_four_imbalanced_clusters(spark):
    groups = {
        "a": (60, 0.0, 0.0, 1.0),
        "b": (20, 1.0, 0.0, 2.0),
        "c": (5, 1.0, 0.5, 2.0),
        "d": (2, 0.5, 0.1, 90.0),
    }
    rows = [
        (f"{group}{i}", share_revised, share_flipped, mean_versions + i % 2 / 100)
        for group, (size, share_revised, share_flipped, mean_versions) in groups.items()
        for i in range(size)
    ]
    assignments = {
        (row.series_id[0], row.cluster)
        for row in cluster_revision_profiles(
            frame(spark, PROFILE_SCHEMA, rows)
        ).collect()
    }
    assert sorted(cluster for _, cluster in assignments) == [0, 1, 2, 3]


def test_identical_profiles_form_one_cluster(spark):
    clustered_df = cluster_revision_profiles(
        frame(
            spark, PROFILE_SCHEMA, [(series_id, 0.1, 0.0, 3.0) for series_id in "abc"]
        )
    )
    assert collect_rows(clustered_df.drop("series_id")) == [(0.0, 0.0, 0.0, 0)] * 3
