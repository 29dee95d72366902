"""Adapters for using any probabilistic MLlib classifier as a residence classifier."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, element_at, struct, when, zeroifnull

from loadloom.domain import RESIDENCE_TYPES, TRAIN, VALIDATION
from loadloom.functions.numbers import all_finite
from loadloom.models.classifiers import Classifier, TrainingSet


@dataclass(frozen=True)
class PipelineClassifier(Classifier):
    """Scores rows with the MLlib model saved at `path`."""

    path: str

    def with_probability(self, df: DataFrame, scaled_cols: Sequence[str]) -> DataFrame:
        feature_vector = array_to_vector(
            array(*(zeroifnull(name) for name in scaled_cols))
        )
        input_df = df.select(struct("*").alias("row"), feature_vector.alias("features"))
        predictions_df = PipelineModel.load(self.path).transform(input_df)
        scored_df = predictions_df.select(
            "row.*", vector_to_array(col("probability"))[1].alias("_chance")
        )
        probability = when(all_finite(scaled_cols), col("_chance"))
        return scored_df.withColumn("prob_rs", probability).drop("_chance")


@dataclass(frozen=True)
class MllibTrainer:
    """Fits an estimator, which must use MLlib's default column names, and saves the model to `path`."""

    estimator: Estimator
    path: str

    def fit(self, dataset: TrainingSet) -> PipelineClassifier:
        dataset.require_both_classes(TRAIN, VALIDATION)
        train_df = dataset.part(TRAIN, VALIDATION).select(
            array_to_vector(dataset.scaler.vector()).alias("features"),
            element_at(dataset.row(), -1).alias("label"),
        )
        Pipeline(stages=[self.estimator]).fit(train_df).save(self.path)
        return PipelineClassifier(dataset.scaler, list(RESIDENCE_TYPES), self.path)
