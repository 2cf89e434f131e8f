"""Model weights stored as a table: one row per tensor, with its shape and its values in row-major order."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from foreglass.sources.files import create_small_dataframe
from foreglass.sources.schemas import MODEL_WEIGHTS

Tensors = dict[str, np.ndarray]


def get_layer_tensor_names(layers: Sequence[str]) -> list[str]:
    """Return the weight and bias tensor names for the given layers."""
    return [f"{layer}_{suffix}" for layer in layers for suffix in ("weight", "bias")]


def load_tensors(
    weights: DataFrame, model_name: str, tensor_names: Sequence[str]
) -> Tensors:
    """Load a model's named tensors as float64 arrays. Raise an error if any are missing or malformed."""
    tensors_df = weights.filter(
        (col("model_name") == model_name) & col("tensor_name").isin(list(tensor_names))
    )
    table = tensors_df.select("tensor_name", "shape", "weights").toArrow()
    tensors = {}
    for name, shape, values in zip(
        table["tensor_name"].to_pylist(), table["shape"].to_pylist(), table["weights"]
    ):
        flat = values.values.to_numpy(zero_copy_only=False).astype(np.float64)
        if flat.size != math.prod(shape):
            raise ValueError(
                f"Tensor {name} of model {model_name} has {flat.size} values but the shape {shape}"
            )
        if not np.isfinite(flat).all():
            raise ValueError(
                f"Tensor {name} of model {model_name} has missing or infinite values"
            )
        tensors[name] = flat.reshape(shape)
    missing_names = [name for name in tensor_names if name not in tensors]
    if missing_names:
        raise ValueError(
            f"Model {model_name} lacks the tensors {', '.join(missing_names)}"
        )
    return {name: tensors[name] for name in tensor_names}


def require_shape(
    tensors: Mapping[str, np.ndarray], name: str, expected: Sequence[int]
) -> None:
    """Raise ``ValueError`` if a tensor does not have the expected shape."""
    if tensors[name].shape != tuple(expected):
        raise ValueError(
            f"Tensor {name} has the shape {list(tensors[name].shape)}, but {list(expected)} is needed"
        )


def tensors_to_dataframe(
    spark: SparkSession, model_name: str, tensors: Mapping[str, np.ndarray]
) -> DataFrame:
    """Convert tensors to a DataFrame with the schema that :func:`load_tensors` expects."""
    rows = [
        (model_name, name, list(tensor.shape), tensor.astype(np.float32).ravel())
        for name, tensor in tensors.items()
    ]
    return create_small_dataframe(spark, rows, MODEL_WEIGHTS)
