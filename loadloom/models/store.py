"""Model persistence. Each fitted model is stored as one self-contained JSON file."""

import dataclasses
import typing
from typing import Any

from pyspark.sql import SparkSession

from loadloom.errors import ModelNotFoundError
from loadloom.models.autoencoder import DayGenerator
from loadloom.models.classifiers import LogisticClassifier, NetworkClassifier
from loadloom.models.mllib import PipelineClassifier
from loadloom.models.pca import Projection
from loadloom.models.regression import PooledRegression
from loadloom.models.segmentation import ResidenceLabeller, Segmenter
from loadloom.operators.scaling import Scaler
from loadloom.sources import filesystem

_MODEL_CLASSES = {
    model_class.__name__: model_class
    for model_class in (
        DayGenerator,
        LogisticClassifier,
        NetworkClassifier,
        PipelineClassifier,
        PooledRegression,
        Projection,
        ResidenceLabeller,
        Scaler,
        Segmenter,
    )
}


def save_model(spark: SparkSession, model: Any, path: str) -> None:
    document = {"kind": type(model).__name__, "model": dataclasses.asdict(model)}
    filesystem.write_json(spark, path, document)


def load_model(spark: SparkSession, path: str) -> Any:
    if not filesystem.exists(spark, path):
        raise ModelNotFoundError(f"no saved model at {path}")
    document = filesystem.read_json(spark, path)
    return _deserialize(_MODEL_CLASSES[document["kind"]], document["model"])


def _deserialize(target_type: Any, value: Any) -> Any:
    """Rebuild a `target_type` from `dataclasses.asdict` output using the declared field types."""
    if dataclasses.is_dataclass(target_type):
        fields = dataclasses.fields(target_type)
        return target_type(
            **{f.name: _deserialize(f.type, value[f.name]) for f in fields}
        )
    if typing.get_origin(target_type) is list:
        return [_deserialize(typing.get_args(target_type)[0], item) for item in value]
    return value
