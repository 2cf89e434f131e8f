"""The readmission neural network and its feature scaler."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from foreglass.functions.columns import checksum
from foreglass.functions.risk import predicted_class
from foreglass.models.perceptron import (
    LAYERS,
    FullBatchGradientDescent,
    validate_layers,
    mlp_score,
)
from foreglass.operators.scaling import SCALING_SCHEMA, StandardScaler
from foreglass.operators.splits import is_train
from foreglass.plans.readmission.records import FEATURES, READMITTED
from foreglass.runtime import materialise
from foreglass.sources.stored import AppendTable
from foreglass.sources.tensors import (
    Tensors,
    get_layer_tensor_names,
    load_tensors,
    require_shape,
    tensors_to_dataframe,
)

MODEL_NAME = "readmission_net"
INITIAL_MODEL_NAME = "readmission_start"
SCALING_TENSORS = ("input_mean", "input_scale")
SCALED_FEATURES = tuple(f"z_{name}" for name in FEATURES)


@dataclass(frozen=True)
class ReadmissionNetwork:
    """A fitted scaler and layer weights for scoring encoded patient records."""

    scaler: StandardScaler
    layers: Tensors

    @classmethod
    def fit(
        cls,
        split_df: DataFrame,
        start: Tensors,
        checkpoint_root: str,
        optimiser: FullBatchGradientDescent,
    ) -> tuple[ReadmissionNetwork, list[float]]:
        """Fit the scaler and network on the training split, and return the model and the loss per epoch.

        Floating-point rounding makes the means depend on partitioning, so the scaler is saved with the training
        checkpoints, keyed by a checksum of the unscaled rows, and reloaded on reruns.
        """
        spark = split_df.sparkSession
        train_df = materialise(
            split_df.filter(is_train()).select(*FEATURES, READMITTED)
        )
        checkpoint_dir = (
            f"{checkpoint_root}/{train_df.agg(checksum(*train_df.columns)).first()[0]}"
        )
        scaler_table = AppendTable(spark, f"{checkpoint_dir}/scaling", SCALING_SCHEMA)
        if not scaler_table.commits():
            scaler_table.append(
                "fitted", StandardScaler.fit(train_df, FEATURES).to_table(spark)
            )
        scaler = StandardScaler.from_table(scaler_table.read())
        layers, losses = optimiser.fit(
            scaler.transform(train_df),
            SCALED_FEATURES,
            READMITTED,
            start,
            checkpoint_dir,
        )
        return cls(scaler, layers), losses

    @classmethod
    def from_table(
        cls, weights: DataFrame, model_name: str = MODEL_NAME
    ) -> ReadmissionNetwork:
        """Load a network from a tensor table, raising an error on incompatible shapes or a zero scale."""
        tensors = load_tensors(
            weights, model_name, [*get_layer_tensor_names(LAYERS), *SCALING_TENSORS]
        )
        for name in SCALING_TENSORS:
            require_shape(tensors, name, [len(FEATURES)])
        means, scales = (tensors.pop(name).tolist() for name in SCALING_TENSORS)
        if 0 in scales:
            raise ValueError(f"Tensor input_scale of model {model_name} holds a zero")
        validate_layers(tensors, len(FEATURES))
        return cls(StandardScaler(FEATURES, means, scales), tensors)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialise the layer weights and scaler parameters to a tensor table."""
        scaler_params = np.array([self.scaler.means, self.scaler.scales], dtype=float)
        return tensors_to_dataframe(
            spark,
            MODEL_NAME,
            {**self.layers, **dict(zip(SCALING_TENSORS, scaler_params))},
        )

    def score(self, patients: DataFrame) -> DataFrame:
        """Add ``risk`` and ``predicted``, which are null for a patient with a missing feature."""
        scored_df = mlp_score(
            self.scaler.transform(patients), SCALED_FEATURES, self.layers
        ).drop(*SCALED_FEATURES)
        return scored_df.withColumn("predicted", predicted_class("risk"))
