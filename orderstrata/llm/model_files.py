"""Save and load trained models on shared storage, for reuse across corpora.

Models are serialized as JSON, which, unlike pickle, executes no code on load. Each save creates a
new version, and incomplete versions are never loaded.
"""

import json
from dataclasses import fields, is_dataclass
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from orderstrata.llm.html_text import Weights
from orderstrata.llm.language import LanguageModel
from orderstrata.llm.toxicity import ToxicityModel
from orderstrata.sources import folders
from orderstrata.sources.versions import Versions

Model = TypeVar("Model", LanguageModel, ToxicityModel, Weights)


def save_model(spark: SparkSession, model: Model, model_dir: str) -> str:
    """Save ``model`` as a new version under ``model_dir`` and return the version's directory."""
    version_store = Versions(spark, model_dir)
    version_dir = version_store.new()
    payload = {"kind": type(model).__name__, "model": _to_json(model)}
    folders.write_text(
        spark, f"{version_dir}/model.json", json.dumps(payload, separators=(",", ":"))
    )
    version_store.mark(version_dir)
    return version_dir


def load_model(spark: SparkSession, model_class: type[Model], model_dir: str) -> Model:
    """Load the latest model saved in ``model_dir``, which must be of type ``model_class``."""
    version_dir = Versions(spark, model_dir).newest()
    if version_dir is None:
        raise FileNotFoundError(f"No model was saved in {model_dir}")
    payload = json.loads(folders.read_text(spark, f"{version_dir}/model.json"))
    if payload["kind"] != model_class.__name__:
        raise ValueError(
            f"{model_dir} holds a {payload['kind']}, not a {model_class.__name__}"
        )
    return _from_json(model_class, payload["model"])


def _to_json(value: Any) -> Any:
    if is_dataclass(value):
        return {
            field.name: _to_json(getattr(value, field.name)) for field in fields(value)
        }
    if isinstance(value, Weights):
        return sorted(value.items())
    if isinstance(value, np.ndarray):
        return {
            "dtype": value.dtype.name,
            "shape": value.shape,
            "values": value.ravel().tolist(),
        }
    return value.to_pylist() if isinstance(value, pa.Array) else value


def _from_json(target_type: type, payload: Any) -> Any:
    if is_dataclass(target_type):
        return target_type(
            *(
                _from_json(field.type, payload[field.name])
                for field in fields(target_type)
            )
        )
    if target_type is Weights:
        return Weights((tuple(feature), weight) for feature, weight in payload)
    if target_type is np.ndarray:
        return np.array(payload["values"], payload["dtype"]).reshape(payload["shape"])
    return pa.array(payload, pa.string()) if target_type is pa.Array else payload
