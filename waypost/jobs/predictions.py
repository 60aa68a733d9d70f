"""Jobs that train a model, save it with its evaluation metrics, and return its predictions."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waypost.functions.times import parse_utc
from waypost.operators.text_classifier import Classifier
from waypost.plans import predictions
from waypost.plans.predictions import TrainingResult
from waypost.sources.editions import VersionedOutput, get_job_output
from waypost.sources.tables import GEOCODING_INPUTS, read_table, read_tables

_log = logging.getLogger(__name__)


def predict_place_category(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    learn_until: datetime | str = "2024-11-01",
) -> DataFrame:
    """Train a classifier on place names to categorize places geocoded with only an address type.

    Saves the ``model`` and its ``evaluation`` on a time-based holdout under ``category_model``.
    """
    catalog = read_table(spark, data_dir, "catalog_places")
    result = predictions.train_category_model(catalog, parse_utc(learn_until))
    return _save_forecast(result, get_job_output(spark, out_dir, "category_model"))


def predict_geocode_misses(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    learn_until: datetime | str = "2025-05-01",
) -> DataFrame:
    """Train a model to predict geocoder misses, so addresses can be fixed before a paid call.

    Saves the ``model`` and its ``evaluation`` on a time-based holdout under ``miss_model``.
    """
    records, lookups = read_tables(spark, data_dir, *GEOCODING_INPUTS)
    result = predictions.train_geocode_miss_model(
        records, lookups, parse_utc(learn_until)
    )
    return _save_forecast(result, get_job_output(spark, out_dir, "miss_model"))


def load_model(spark: SparkSession, out_dir: str, name: str) -> Classifier:
    """Load the latest version of a saved model.

    Use ``category_model`` with `predictions.predict_categories` and ``miss_model`` with
    `predictions.predict_miss_risk`.
    """
    return Classifier.load(
        spark, f"{get_job_output(spark, out_dir, name).latest().path}/model"
    )


def _save_forecast(result: TrainingResult, output: VersionedOutput) -> DataFrame:
    evaluation = output.spark.range(1, numPartitions=1).select(
        F.lit(result.metric).alias("metric"),
        F.lit(result.score).cast("double").alias("score"),
        F.lit(result.judged_rows).cast("bigint").alias("judged_rows"),
    )
    with output.writing() as version:
        if result.model is not None:
            result.model.save(f"{version.path}/model")
        evaluation.write.parquet(f"{version.path}/evaluation")
    _log.info(
        "%s is %s on %d later rows", result.metric, result.score, result.judged_rows
    )
    return result.predictions
