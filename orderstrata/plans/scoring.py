"""Train models on an environment's silver table and score it with the latest model version.

Each training run writes to its own folder, so a failed run leaves the previous version active.
"""

from collections.abc import Callable
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame

from orderstrata import schemas
from orderstrata.functions import dates, rules
from orderstrata.models import anomalies, cancellation, customer_outlook, segments
from orderstrata.sources.environments import Environment
from orderstrata.sources.folders import materialize


class Model(NamedTuple):
    """Training and scoring functions, each taking silver, the run time and the model folder."""

    train: Callable[[DataFrame, datetime, str], None]
    score: Callable[[DataFrame, datetime, str], DataFrame]


class NotTrainedError(Exception):
    """Raised when the environment has no trained version of the requested model."""


def _build_outlook_model(
    fit: Callable[[DataFrame, str], None],
    predict: Callable[[DataFrame, str], DataFrame],
) -> Model:
    """Build a model that predicts customer behaviour from the run date onward."""

    def train_model(silver: DataFrame, as_of: datetime, folder: str) -> None:
        cutoffs = customer_outlook.get_training_cutoffs(dates.run_date(as_of))
        fit(materialize(customer_outlook.build_snapshots(silver, *cutoffs)), folder)

    def score_customers(silver: DataFrame, as_of: datetime, folder: str) -> DataFrame:
        return predict(
            customer_outlook.build_snapshots(silver, dates.run_date(as_of)), folder
        )

    return Model(train_model, score_customers)


def _train_segments(silver: DataFrame, as_of: datetime, folder: str) -> None:
    segments.train(materialize(segments.build_customer_profiles(silver, as_of)), folder)


def _build_anomaly_features(silver: DataFrame) -> DataFrame:
    return anomalies.with_feature_bins(silver.select(*schemas.ORDER_COLUMNS))


MODELS = {
    "segments": Model(
        _train_segments,
        lambda silver, as_of, folder: segments.score(
            segments.build_customer_profiles(silver, as_of), folder
        ),
    ),
    "cancellation": Model(
        lambda silver, _, folder: cancellation.train(silver, folder),
        lambda silver, _, folder: cancellation.score(
            silver.where(rules.is_open()), folder
        ),
    ),
    "repeat_purchase": _build_outlook_model(
        customer_outlook.train_repeat_purchase, customer_outlook.score_repeat_purchase
    ),
    "customer_value": _build_outlook_model(
        customer_outlook.train_value_forecast, customer_outlook.score_value_forecast
    ),
    "anomalies": Model(
        lambda silver, _, folder: anomalies.train(
            _build_anomaly_features(silver), folder
        ),
        lambda silver, _, folder: anomalies.score(
            _build_anomaly_features(silver), folder
        ),
    ),
}


def train(environment: Environment, model_name: str, as_of: datetime) -> str:
    """Train a model from ``MODELS``, activate the new version and return its folder."""
    versions = environment.versions(f"model_{model_name}")
    folder = versions.new()
    MODELS[model_name].train(environment.silver.read(), as_of, folder)
    versions.mark(folder)
    return folder


def score(environment: Environment, model_name: str, as_of: datetime) -> DataFrame:
    """Score the customers or orders in silver. The cancellation model scores only open orders."""
    model_folders = environment.versions(f"model_{model_name}").in_force()
    if not model_folders:
        raise NotTrainedError(
            f"Train the model {model_name} in {environment.name} first"
        )
    return MODELS[model_name].score(environment.silver.read(), as_of, model_folders[-1])
