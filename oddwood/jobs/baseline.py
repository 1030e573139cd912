"""Holdout evaluation of the supervised baseline, alone and against the anomaly detector."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddwood.classifier import ClassifierSettings, train_classifier
from oddwood.forest import ForestSettings, fit_forest
from oddwood.functions.numbers import is_labelled, is_valid_vector
from oddwood.jobs.ingest import RECORD_KEY, read_records
from oddwood.operators.numeric_csv import CREDIT_LAYOUT, CsvLayout
from oddwood.operators.roc import compute_confusion_matrix, roc_auc_of_columns
from oddwood.operators.sampling import TEST, TRAIN, assign_split
from oddwood.plans.scratch import stage


def _split_train_test(
    df: DataFrame, key_cols: Sequence[str], seed: int
) -> tuple[DataFrame, DataFrame]:
    subset = assign_split(key_cols, seed=seed)
    return df.filter(subset == TRAIN), df.filter(subset == TEST)


def evaluate_classifier(
    spark: SparkSession,
    input_path: str,
    layout: CsvLayout = CREDIT_LAYOUT,
    settings: ClassifierSettings = ClassifierSettings(),
) -> DataFrame:
    """Train on 80% of the labelled CSV records and return the confusion matrix for the rest."""
    labelled_df = read_records(spark, input_path, layout).placed.filter(is_labelled())
    n_rows, n_positive = labelled_df.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    train_df, test_df = _split_train_test(labelled_df, RECORD_KEY, settings.seed)
    classifier = train_classifier(train_df, RECORD_KEY, settings)
    row_counts = {
        "n_rows": n_rows,
        "n_positive": n_positive,
        "n_train": classifier.num_rows,
    }
    return compute_confusion_matrix(
        classifier.predict(test_df),
        *(
            F.lit(count).cast("bigint").alias(name)
            for name, count in row_counts.items()
        ),
    )


def predict_all(
    df: DataFrame,
    key_cols: Sequence[str],
    num_features: int,
    settings: ClassifierSettings = ClassifierSettings(),
) -> DataFrame:
    """Train on 80% of the labelled rows, then predict every valid row and add its `subset`."""
    subset = F.when(
        is_labelled(), assign_split(key_cols, seed=settings.seed)
    ).otherwise("unlabelled")
    valid_df = df.filter(is_valid_vector(num_features)).withColumn("subset", subset)
    return train_classifier(
        valid_df.filter(F.col("subset") == TRAIN), key_cols, settings
    ).predict(valid_df)


def compare_with_detector(
    df: DataFrame,
    key_cols: Sequence[str],
    detector_settings: ForestSettings,
    baseline_settings: ClassifierSettings = ClassifierSettings(),
) -> DataFrame:
    """Fit both models on the same 80% of labelled rows and return their ROC AUC on the rest."""
    labelled_df = df.filter(
        is_labelled() & is_valid_vector(detector_settings.num_features)
    )
    train_df, test_df = _split_train_test(labelled_df, key_cols, baseline_settings.seed)
    classifier = train_classifier(train_df, key_cols, baseline_settings)
    forest = fit_forest(train_df, key_cols, detector_settings, classifier.num_rows)

    score_cols = {
        "isolation_forest": forest.score(),
        "random_forest": F.col("probability"),
    }
    scored_df = stage(
        classifier.predict(test_df).withColumns(score_cols).select("label", *score_cols)
    )
    n_test = F.col("n_positive") + F.col("n_negative")
    return roc_auc_of_columns(scored_df, list(score_cols), "model_name").select(
        "model_name",
        (n_test + classifier.num_rows).alias("n_rows"),
        n_test.alias("n_test"),
        "auc",
    )
