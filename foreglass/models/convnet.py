"""A small convolutional classifier: two blocks of 3x3 convolution, ReLU and 2x2 max pooling, then two dense layers."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, array_position, arrow_udf, col, when

from foreglass.operators.arrays import from_matrix, to_matrix
from foreglass.operators.images import IMAGE_SIDE, is_valid_image, standardise
from foreglass.operators.splits import SEED
from foreglass.sources.tensors import Tensors, require_shape

BLOCKS = ("conv1", "conv2")
DENSE_LAYERS = ("dense1", "dense2")
LAYERS = BLOCKS + DENSE_LAYERS
KERNEL_SIZE = 3

# Layer output sizes: conv1 channels, conv2 channels, hidden units and classes.
WIDTHS = (16, 32, 128, 10)

IMAGES_PER_BATCH = 32


def _weight_shapes(widths: Sequence[int], side: int) -> list[tuple[int, ...]]:
    conv1_channels, conv2_channels, n_hidden, n_classes = widths
    return [
        (conv1_channels, 1, KERNEL_SIZE, KERNEL_SIZE),
        (conv2_channels, conv1_channels, KERNEL_SIZE, KERNEL_SIZE),
        (n_hidden, conv2_channels * (side // 4) ** 2),
        (n_classes, n_hidden),
    ]


def init_network(
    widths: Sequence[int] = WIDTHS, side: int = IMAGE_SIDE, seed: int = SEED
) -> Tensors:
    """Initialise the network with variance-preserving (LeCun normal) weights and zero biases."""
    rng = np.random.default_rng(seed)
    network = {}
    for layer, shape in zip(LAYERS, _weight_shapes(widths, side)):
        network[f"{layer}_weight"] = rng.normal(0, math.prod(shape[1:]) ** -0.5, shape)
        network[f"{layer}_bias"] = np.zeros(shape[0])
    return network


def validate_layers(network: Tensors, side: int = IMAGE_SIDE) -> None:
    """Raise an error if a layer's input shape does not match the previous layer's output shape."""
    widths = [network[f"{layer}_bias"].size for layer in LAYERS]
    for layer, shape in zip(LAYERS, _weight_shapes(widths, side)):
        require_shape(network, f"{layer}_weight", shape)
        require_shape(network, f"{layer}_bias", shape[:1])


def cnn_score(
    images: DataFrame, network: Tensors, pixels: str = "pixels", side: int = IMAGE_SIDE
) -> DataFrame:
    """Add the class ``probabilities``, the ``predicted`` class and its ``confidence``; null for an invalid image."""
    validate_layers(network, side)

    @arrow_udf("array<double>")
    def classify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            valid_images = batch.drop_null()
            chunks = [
                from_matrix(
                    forward(
                        network,
                        to_matrix(valid_images[start : start + IMAGES_PER_BATCH]),
                    )[0]
                )
                for start in range(0, len(valid_images), IMAGES_PER_BATCH)
            ]
            is_valid = batch.is_valid().to_numpy(zero_copy_only=False)
            predictions = pa.chunked_array(
                chunks, pa.list_(pa.float64())
            ).combine_chunks()
            yield predictions.take(pa.array(is_valid.cumsum() - 1, mask=~is_valid))

    # Marked non-deterministic so that a later filter on the result does not run the network a second time.
    probabilities = classify.asNondeterministic()(
        when(is_valid_image(pixels, side), col(pixels))
    )
    scored = images.withColumn("probabilities", probabilities)
    confidence = array_max("probabilities")
    predicted = (array_position("probabilities", confidence) - 1).cast("int")
    return scored.withColumns({"predicted": predicted, "confidence": confidence})


def forward(network: Tensors, pixels: np.ndarray) -> tuple[np.ndarray, list]:
    """Return class probabilities for rows of raw pixels, and the cached activations needed for backpropagation."""
    side = math.isqrt(pixels.shape[1])
    feature_maps = (
        standardise(pixels)
        .astype(network["conv1_bias"].dtype)
        .reshape(-1, side, side, 1)
    )
    cache = []
    for block in BLOCKS:
        patches = _extract_patches(feature_maps)
        conv_output = (patches @ _kernel_matrix(network[f"{block}_weight"])).reshape(
            *feature_maps.shape[:3], -1
        )
        pooled_rows = np.maximum(conv_output[:, 0::2], conv_output[:, 1::2])
        pooled = np.maximum(pooled_rows[:, :, 0::2], pooled_rows[:, :, 1::2])
        feature_maps = np.maximum(pooled + network[f"{block}_bias"], 0)
        cache.append((patches, conv_output, pooled, feature_maps))
    flattened = feature_maps.transpose(0, 3, 1, 2).reshape(len(feature_maps), -1)
    hidden = np.maximum(
        flattened @ network["dense1_weight"].T + network["dense1_bias"], 0
    )
    logits = hidden @ network["dense2_weight"].T + network["dense2_bias"]
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True), [
        *cache,
        flattened,
        hidden,
    ]


def cross_entropy_gradient(
    network: Tensors, pixels: np.ndarray, labels: np.ndarray
) -> tuple[float, Tensors]:
    """Return the mean cross-entropy loss of a batch and its gradient."""
    probabilities, cache = forward(network, pixels)
    one_hot = labels[:, None] == np.arange(probabilities.shape[1])
    loss = -np.log(np.maximum(probabilities[one_hot], 1e-30)).mean()

    gradient = {}
    grad_output = (probabilities - one_hot) / len(labels)
    for layer in reversed(DENSE_LAYERS):
        layer_input = cache.pop()
        gradient[f"{layer}_weight"], gradient[f"{layer}_bias"] = (
            grad_output.T @ layer_input,
            grad_output.sum(axis=0),
        )
        grad_output = (grad_output @ network[f"{layer}_weight"]) * (layer_input > 0)
    batch_size, height, width, channels = cache[-1][-1].shape
    grad_output = grad_output.reshape(batch_size, channels, height, width).transpose(
        0, 2, 3, 1
    )

    for block in reversed(BLOCKS):
        patches, conv_output, pooled, feature_maps = cache.pop()
        weight = network[f"{block}_weight"]
        grad_output = grad_output.reshape(feature_maps.shape) * (feature_maps > 0)
        gradient[f"{block}_bias"] = grad_output.sum(axis=(0, 1, 2))
        grad_output = _unpool(grad_output, conv_output, pooled)
        grad_kernel = patches.T @ grad_output.reshape(len(patches), -1)
        gradient[f"{block}_weight"] = grad_kernel.reshape(
            KERNEL_SIZE, KERNEL_SIZE, -1, len(weight)
        ).transpose(3, 2, 0, 1)
        if cache:
            grad_output = _extract_patches(grad_output) @ _kernel_matrix(
                weight[:, :, ::-1, ::-1].swapaxes(0, 1)
            )
    return float(loss), gradient


def _extract_patches(feature_maps: np.ndarray) -> np.ndarray:
    """Flatten the zero-padded patch around each position of NHWC feature maps into one row (im2col)."""
    padded = np.pad(feature_maps, ((0, 0), (1, 1), (1, 1), (0, 0)))
    windows = sliding_window_view(padded, (KERNEL_SIZE, KERNEL_SIZE), axis=(1, 2))
    return windows.transpose(0, 1, 2, 4, 5, 3).reshape(
        -1, KERNEL_SIZE * KERNEL_SIZE * feature_maps.shape[3]
    )


def _kernel_matrix(weight: np.ndarray) -> np.ndarray:
    return weight.transpose(2, 3, 1, 0).reshape(-1, len(weight))


def _unpool(
    grad_output: np.ndarray, conv_output: np.ndarray, pooled: np.ndarray
) -> np.ndarray:
    """Backpropagate through max pooling, routing each gradient to the first maximum in its 2x2 window."""
    grad_input = np.empty_like(conv_output)
    for row, column in ((0, 0), (0, 1), (1, 0), (1, 1)):
        masked_grad = grad_output * (conv_output[:, row::2, column::2] == pooled)
        grad_input[:, row::2, column::2] = masked_grad
        grad_output = grad_output - masked_grad
    return grad_input
