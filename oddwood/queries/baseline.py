"""Supervised baseline queries on the applications. Tests validate them by held-out accuracy."""

from pyspark.sql import DataFrame, SparkSession

from oddwood.classifier import train_classifier
from oddwood.forest import ForestSettings
from oddwood.functions.numbers import is_labelled, is_valid_vector
from oddwood.jobs import baseline
from oddwood.sources.tables import NUM_FEATURES, read_table


def _read_examples(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "applications").select(
        "app_id", "label", "features"
    )


def rf_train(spark: SparkSession, folder: str) -> DataFrame:
    """Train a random forest on all valid, labelled applications and return its nodes."""
    labelled_df = _read_examples(spark, folder).filter(
        is_labelled() & is_valid_vector(NUM_FEATURES)
    )
    return train_classifier(labelled_df, ["app_id"]).nodes(spark)


def rf_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Train on 80% of the labelled data and predict arrears for every valid application."""
    return baseline.predict_all(
        _read_examples(spark, folder), ["app_id"], NUM_FEATURES
    ).drop("features")


def detector_vs_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the ROC AUC of the detector and the classifier on the same held-out applications."""
    settings = ForestSettings(NUM_FEATURES)
    return baseline.compare_with_detector(
        _read_examples(spark, folder), ["app_id"], settings
    )
