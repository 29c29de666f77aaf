"""Versioned model persistence, so that retraining never affects a running scoring job."""

import uuid
from typing import TypeVar

from pyspark.ml.util import MLReadable, MLWritable
from pyspark.sql import SparkSession

from turnmeter.storage import manifests

_Model = TypeVar("_Model", bound=MLReadable)


def save_parameters(spark: SparkSession, parameters: dict, path: str) -> None:
    manifests.publish(spark, path, manifests.latest(spark, path)[0] + 1, parameters)


def load_parameters(spark: SparkSession, path: str) -> dict:
    version, parameters = manifests.latest(spark, path)
    if not version:
        raise FileNotFoundError(f"no model has been saved to {path}")
    return parameters


def save_model(spark: SparkSession, model: MLWritable, path: str) -> None:
    folder = f"model-{uuid.uuid4().hex}"
    model.save(f"{path}/{folder}")
    save_parameters(spark, {"folder": folder}, path)


def load_model(spark: SparkSession, model_class: type[_Model], path: str) -> _Model:
    return model_class.load(f"{path}/{load_parameters(spark, path)['folder']}")
