import pytest
from pyspark.errors import PySparkException
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler

from oddwood.forest.estimator import IsolationForest


@pytest.fixture
def lists(spark):
    rows = [(n, [float(n % 7), float(n % 5)]) for n in range(50)]
    rows += [(50, [99.0, 99.0]), (51, None), (52, [1.0]), (53, [1.0, float("nan")])]
    return spark.createDataFrame(rows, "id INT, numbers ARRAY<FLOAT>")


def test_pipeline_save_and_load_preserves_scores(spark, tmp_path):
    df = spark.range(400).selectExpr(
        "id", "id % 7 AS x", "if(id = 3, 500, id % 11) AS y"
    )
    stages = [
        VectorAssembler(inputCols=["x", "y"], outputCol="features"),
        IsolationForest(
            idCol="id", numTrees=20, scoreCol="oddness", profile="whole_number"
        ),
    ]
    Pipeline(stages=stages).save(str(tmp_path / "pipeline"))
    fitted = Pipeline.load(str(tmp_path / "pipeline")).fit(df)
    fitted.save(str(tmp_path / "model"))
    loaded = PipelineModel.load(str(tmp_path / "model"))
    assert loaded.stages[1].forest.num_trees == 20
    assert loaded.transform(df).columns == ["id", "x", "y", "features", "oddness"]
    assert loaded.transform(df).collect() == fitted.transform(df).collect()


def test_invalid_rows_score_null_by_default(lists):
    scores = (
        IsolationForest(featuresCol="numbers").fit(lists).transform(lists).collect()
    )
    assert [row.id for row in scores if row.score is None] == [51, 52, 53]
    assert max(scores, key=lambda row: row.score or 0).id == 50


def test_fit_raises_on_invalid_rows_in_error_mode(lists):
    with pytest.raises(PySparkException, match="not 2 finite numbers"):
        IsolationForest(featuresCol="numbers", idCol="id", handleInvalid="error").fit(
            lists
        )


def test_fit_accepts_param_overrides(lists):
    estimator = IsolationForest(featuresCol="numbers", idCol="id")
    assert estimator.fit(lists, {estimator.numTrees: 3}).forest.num_trees == 3
