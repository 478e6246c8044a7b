"""Models that predict how a first release will be revised, using data available on its release date.

There are two predictors: a series' historical bias, and how unusual the first value is, since outliers
tend to contain noise that later revisions remove. Both are normalised against a profile of the series'
own history, so a single regression can be pooled across all series.
"""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from palimpsest.functions.calendar import date_literal
from palimpsest.functions.headline import TOLERANCE, VALUE, is_flipped, share
from palimpsest.operators.joins import Dimension
from palimpsest.sources.lake import Lake
from palimpsest.sources.schemas import OBSERVATION_KEY
from palimpsest.sources.workspace import checkpoint

log = logging.getLogger(__name__)

# Observations first released before this date form the training set; the rest form the test set.
TEST_FROM = date(2022, 1, 1)
MIN_TRAINING_ROWS = 12

_MAX_SURPRISE = 4.0

# Distributed floating-point sums vary slightly between runs. Rounding keeps predictions reproducible.
_DIGITS = 8


@dataclass(frozen=True)
class RevisionModel:
    """A fitted regression and the profiles of the series it can score."""

    profiles: Dimension
    regression: PipelineModel

    def score(self, first_releases: DataFrame) -> DataFrame:
        """Add ``scale`` and ``prediction``, using only columns known on the first release date."""
        scored = self.regression.transform(
            _with_features(first_releases, self.profiles)
        )
        return scored.withColumn("prediction", F.round("prediction", _DIGITS))

    def save(self, path: str) -> None:
        """Save the model to a new directory."""
        self.profiles.rows.write.parquet(f"{path}/profiles")
        self.regression.save(f"{path}/regression")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RevisionModel:
        """Load a saved model."""
        profiles = Dimension(spark.read.parquet(f"{path}/profiles"), "series_id")
        return cls(profiles, PipelineModel.load(f"{path}/regression"))


def forecast_revisions(
    lake: Lake, mature: DataFrame, test_from: date = TEST_FROM
) -> DataFrame:
    """Return the test rows with their ``predicted_revision``.

    Saves the model and reports its squared error relative to a baseline that predicts no revision.
    """
    train_df, test_df, profiles = _train_test_split(mature, test_from)
    model = _fit_forecast(train_df, profiles)
    scored = _score(model, test_df, profiles)
    actual = _scaled_revision()
    error_ratio = F.try_divide(
        F.sum((actual - F.col("prediction")) ** 2), F.sum(actual**2)
    )
    _save_model_and_metrics(
        lake, "revision_forecast", model, scored, error_ratio=error_ratio
    )
    predicted = F.col("prediction") * F.col("scale")
    return scored.select(
        *OBSERVATION_KEY, "revision", "scale", predicted.alias("predicted_revision")
    )


def estimate_flip_risk(
    lake: Lake, mature: DataFrame, test_from: date = TEST_FROM
) -> DataFrame:
    """Return the test rows with their ``flip_probability``.

    Saves the model and reports its ROC AUC and calibration metrics.
    """
    train_df, test_df, profiles = _train_test_split(mature, test_from)
    flipped = is_flipped(F.col("first_headline"), F.col("latest_headline"))
    can_flip = F.col("first_headline") != 0
    model = _fit(
        train_df.filter(can_flip), profiles, ["margin", "tailwind"], flipped, "binomial"
    )
    scored = _score(model, test_df, profiles).withColumns(
        {
            "flipped": flipped,
            "flip_probability": F.when(can_flip, F.col("prediction")).otherwise(0.0),
        }
    )
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="flip_probability")
    auc = evaluator.evaluate(
        scored.withColumn("label", F.col("flipped").cast("double"))
    )
    metrics = {
        "area_under_roc": F.lit(auc),
        "mean_probability": F.avg("flip_probability"),
        "share_flipped": share(F.col("flipped")),
    }
    _save_model_and_metrics(lake, "sign_flip_risk", model, scored, **metrics)
    return scored.select(
        *OBSERVATION_KEY, "first_headline", "flipped", "flip_probability"
    )


def provisional_estimates(mature: DataFrame, immature: DataFrame) -> DataFrame:
    """Train on all mature observations and predict the final ``expected_headline`` of each immature one."""
    train_df, _, profiles = _train_test_split(mature, date.max)
    scored = _score(
        _fit_forecast(train_df, profiles),
        immature.dropna(subset="first_headline"),
        profiles,
    )
    expected = F.col("first_headline") + F.col("prediction") * F.col("scale")
    return scored.select(
        *OBSERVATION_KEY,
        "first_release_date",
        "first_headline",
        "latest_headline",
        expected.alias("expected_headline"),
        "scale",
    )


def _scaled_revision() -> Column:
    return F.col("revision") / F.col("scale")


def _fit_forecast(train_df: DataFrame, profiles: Dimension) -> RevisionModel | None:
    return _fit(
        train_df, profiles, ["bias", "surprise"], _scaled_revision(), "gaussian"
    )


def _first_release_change() -> Column:
    """Return the first headline or, for a series tracked as a level, the change from its prior value."""
    level_change = F.col("first_value") - F.col("first_prior")
    return F.when(F.col("measure") == VALUE, level_change).otherwise(
        F.col("first_headline")
    )


def _train_test_split(
    mature: DataFrame, test_from: date
) -> tuple[DataFrame, DataFrame, Dimension]:
    """Return the training rows, test rows, and profiles of the series with enough revision history to train on."""
    df = checkpoint(mature)
    is_training = F.col("first_release_date") < date_literal(test_from)
    profiles = (
        df.filter(is_training)
        .groupBy("series_id")
        .agg(
            F.count("*").alias("training_rows"),
            F.sqrt(F.avg(F.col("revision") ** 2)).alias("scale"),
            F.avg("revision").alias("mean_revision"),
            F.avg(_first_release_change()).alias("usual_move"),
            F.stddev_pop(_first_release_change()).alias("move_spread"),
        )
        .filter(
            (F.col("training_rows") >= MIN_TRAINING_ROWS) & (F.col("scale") > TOLERANCE)
        )
    )
    return (
        df.filter(is_training),
        df.filter(~is_training),
        Dimension(profiles, "series_id"),
    )


def _with_features(df: DataFrame, profiles: Dimension) -> DataFrame:
    bias = F.col("mean_revision") / F.col("scale")
    surprise = F.coalesce(
        F.try_divide(_first_release_change() - F.col("usual_move"), "move_spread"),
        F.lit(0.0),
    )
    return profiles.join(df, spread_by=["observation_date"]).withColumns(
        {
            "bias": bias,
            "surprise": F.greatest(
                F.lit(-_MAX_SURPRISE), F.least(F.lit(_MAX_SURPRISE), surprise)
            ),
            # The headline's log-scaled distance from zero in RMS revisions, and the bias in the direction of its sign.
            "margin": F.log1p(F.abs("first_headline") / F.col("scale")),
            "tailwind": F.signum("first_headline") * bias,
        }
    )


def _fit(
    train_df: DataFrame,
    profiles: Dimension,
    features: list[str],
    label: Column,
    family: str,
) -> RevisionModel | None:
    """A regression of the label on the features, or None if there is nothing to learn from."""
    examples = checkpoint(
        _with_features(train_df, profiles).select(
            *features, label.cast("double").alias("label")
        )
    )
    if examples.isEmpty():
        return None
    stages = [
        VectorAssembler(inputCols=features, outputCol="features"),
        GeneralizedLinearRegression(family=family, regParam=1e-4),
    ]
    return RevisionModel(profiles, Pipeline(stages=stages).fit(examples))


def _score(
    model: RevisionModel | None, df: DataFrame, profiles: Dimension
) -> DataFrame:
    return (
        model.score(df)
        if model
        else _with_features(df, profiles).withColumn("prediction", F.lit(0.0))
    )


def _save_model_and_metrics(
    lake: Lake,
    name: str,
    model: RevisionModel | None,
    scored: DataFrame,
    **metrics: Column,
) -> None:
    """Save the model and append its path and test metrics to the named report."""
    if model is None:
        log.warning("%s has no training rows", name)
        return
    path = f"{lake.root}/models/{name}/{uuid.uuid4().hex}"
    model.save(path)
    columns = {
        "model_path": F.lit(path),
        "fitted_at": F.current_timestamp(),
        "test_rows": F.count("*"),
        **metrics,
    }
    report = lake.report(name).append(
        scored.agg(*[column.alias(alias) for alias, column in columns.items()])
    )
    log.info("%s: %s", name, report.first().asDict())
