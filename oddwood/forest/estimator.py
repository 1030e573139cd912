"""The isolation forest as a `pyspark.ml` stage, for use in pipelines and hyperparameter tuning."""

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasHandleInvalid, HasSeed
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLReadable,
    MLWritable,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddwood.forest.model import Forest
from oddwood.forest.settings import PROFILES, ForestSettings, Profile
from oddwood.forest.storage import load_forest, save_models
from oddwood.forest.training import fit_forest
from oddwood.functions.numbers import all_finite, is_valid_vector


def _make_param(name: str, doc: str, converter=TypeConverters.toString) -> Param:
    return Param(Params._dummy(), name, doc, converter)


class _ForestParams(HasFeaturesCol, HasHandleInvalid, HasSeed):
    idCol = _make_param(
        "idCol", "a unique column; without one, samples depend on the partitioning"
    )
    scoreCol = _make_param("scoreCol", "the name of the added score column")
    profile = _make_param("profile", "'standard' or 'whole_number'")
    numTrees = _make_param("numTrees", "the number of trees", TypeConverters.toInt)
    sampleSize = _make_param(
        "sampleSize", "the expected rows per tree", TypeConverters.toInt
    )

    def __init__(self):
        super().__init__()
        self._setDefault(
            scoreCol="score",
            handleInvalid="keep",
            profile=ForestSettings.profile.name,
            numTrees=ForestSettings.num_trees,
            sampleSize=ForestSettings.sample_size,
            seed=ForestSettings.seed,
        )

    def _profile(self) -> Profile:
        return PROFILES[self.getOrDefault(self.profile)]

    def _features(self, dataset: DataFrame) -> Column:
        col_name = self.getFeaturesCol()
        if isinstance(dataset.schema[col_name].dataType, VectorUDT):
            return F.when(
                dataset[col_name].isNotNull(), vector_to_array(dataset[col_name])
            )
        return dataset[col_name].cast("array<double>")

    def _screened(self, dataset: DataFrame, col_name: str, width: int) -> DataFrame:
        """Add the features as an array column, validating them if `handleInvalid` is 'error'."""
        features_df = dataset.withColumn(col_name, self._features(dataset))
        if self.getHandleInvalid() == "keep":
            return features_df
        if self.getHandleInvalid() != "error":
            raise ValueError("handleInvalid must be 'keep' or 'error'")
        error = F.raise_error(f"a row's features are not {width} finite numbers")
        validated = F.when(is_valid_vector(width, col_name), F.col(col_name)).otherwise(
            error
        )
        return features_df.withColumn(col_name, validated)


class IsolationForest(
    Estimator, _ForestParams, DefaultParamsReadable, DefaultParamsWritable
):
    """Fits an isolation forest on a vector or array column.

    The feature count is inferred from the most common vector length. With `handleInvalid='keep'`,
    invalid rows are excluded from training and get a null score. With 'error', they fail the job.
    """

    def __init__(self, **params):
        super().__init__()
        self._set(**params)

    def _fit(self, dataset: DataFrame) -> "IsolationForestModel":
        features = self._features(dataset)
        finite_df = dataset.filter(all_finite(features))
        width_counts_df = finite_df.groupBy(F.size(features).alias("width")).count()
        width, num_rows = width_counts_df.orderBy(F.desc("count"), "width").first() or (
            1,
            0,
        )
        settings = ForestSettings(
            num_features=width,
            num_trees=self.getOrDefault(self.numTrees),
            sample_size=self.getOrDefault(self.sampleSize),
            seed=self.getSeed(),
            profile=self._profile(),
        )
        row_id = F.monotonically_increasing_id()
        if self.isSet(self.idCol):
            row_id = F.col(self.getOrDefault(self.idCol))
        train_df = self._screened(dataset, "features", width).withColumn(
            "_row_id", row_id
        )
        forest = fit_forest(train_df, ["_row_id"], settings, num_rows)
        return self._copyValues(IsolationForestModel(forest))


class IsolationForestModel(Model, _ForestParams, MLReadable, MLWritable):
    """Adds an anomaly score column to a batch or streaming DataFrame."""

    def __init__(self, forest: Forest | None = None):
        super().__init__()
        self.forest = forest

    def _transform(self, dataset: DataFrame) -> DataFrame:
        df = self._screened(dataset, "_features", self.forest.num_features)
        score_column = self.getOrDefault(self.scoreCol)
        return df.withColumn(score_column, self.forest.score("_features")).drop(
            "_features"
        )

    def write(self) -> DefaultParamsWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _ModelReader(cls)


class _ModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        save_models(self.instance.forest.nodes(self.sparkSession), path)


class _ModelReader(DefaultParamsReader):
    def load(self, path: str) -> IsolationForestModel:
        model = super().load(path)
        model.forest = load_forest(self.sparkSession, path, profile=model._profile())
        return model
