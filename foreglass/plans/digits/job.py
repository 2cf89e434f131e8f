"""Entry points for the digit image jobs. Images are read from Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from foreglass.models.convnet import LAYERS, WIDTHS, cnn_score, init_network
from foreglass.models.convnet_training import STEPS_PER_CYCLE, WORKERS, AveragedAdam
from foreglass.operators.images import profile_images, is_valid_image, normalise_images
from foreglass.operators.splits import SPLIT, is_test, is_train
from foreglass.runtime import repartition_across_cores
from foreglass.sources import schemas
from foreglass.sources.files import read_parquet, create_small_dataframe
from foreglass.sources.outputs import OutputStore
from foreglass.sources.tensors import (
    Tensors,
    get_layer_tensor_names,
    load_tensors,
    tensors_to_dataframe,
)

IMAGE, DIGIT = "image_id", "digit"
MODEL_NAME = "digit_net"


def read_network(spark: SparkSession, weights: str, model: str = MODEL_NAME) -> Tensors:
    """Load CNN weights from a tensor table, either pretrained or saved by :func:`train_digit_classifier`."""
    return load_tensors(
        read_parquet(spark, weights, schemas.MODEL_WEIGHTS),
        model,
        get_layer_tensor_names(LAYERS),
    )


def _quarantine_invalid_images(images_df: DataFrame, store: OutputStore) -> None:
    invalid_df = store.table(
        "invalid_images", images_df.filter(~is_valid_image("pixels"))
    )
    store.report("invalid_count", invalid_df.selectExpr("count(*) AS n_invalid"))


def prepare_images(spark: SparkSession, images: str, output: str) -> DataFrame:
    """Write the valid images with normalised pixels; quarantine and count the invalid ones."""
    images_df = read_parquet(spark, images, schemas.DIGIT_IMAGES)
    store = OutputStore(spark, output)
    _quarantine_invalid_images(images_df, store)
    return store.table(
        "normalised_images", normalise_images(repartition_across_cores(images_df))
    )


def score_images(
    spark: SparkSession, images: str, weights: str, output: str, model: str = MODEL_NAME
) -> DataFrame:
    """Score each image with a saved CNN and write its class probabilities."""
    scored_df = cnn_score(
        repartition_across_cores(read_parquet(spark, images, schemas.DIGIT_IMAGES)),
        read_network(spark, weights, model),
    )
    return OutputStore(spark, output).table(
        "scores", scored_df.select(IMAGE, "predicted", "confidence", "probabilities")
    )


def train_digit_classifier(
    spark: SparkSession,
    images: str,
    output: str,
    workers: int = WORKERS,
    steps_per_cycle: int = STEPS_PER_CYCLE,
) -> DataFrame:
    """Train a CNN for one epoch, save its weights and first-layer filters, and classify the test images.

    Training runs on ``workers`` parallel workers, which average their weights about every ``steps_per_cycle`` batches.
    """
    images_df = read_parquet(spark, images, schemas.DIGIT_IMAGES)
    store = OutputStore(spark, output)
    store.report("profile", profile_images(images_df, SPLIT, DIGIT))
    _quarantine_invalid_images(images_df, store)

    valid_df = images_df.filter(is_valid_image("pixels"))
    train_df = valid_df.filter(is_train() & col(DIGIT).between(0, WIDTHS[-1] - 1))
    trainer = AveragedAdam(workers=workers, steps_per_cycle=steps_per_cycle)
    network, loss_history = trainer.fit(train_df, IMAGE, DIGIT, init_network())
    filters = enumerate(network["conv1_weight"][:, 0].tolist())
    predictions_df, *_ = store.tables(
        predictions=cnn_score(
            repartition_across_cores(valid_df.filter(is_test())), network
        ).select(IMAGE, DIGIT, "predicted", "confidence"),
        model_weights=tensors_to_dataframe(spark, MODEL_NAME, network),
        filters=create_small_dataframe(
            spark, filters, "filter_no int, weights array<array<float>>"
        ),
        losses=create_small_dataframe(
            spark, loss_history, "images_seen bigint, loss double"
        ),
    )
    return predictions_df
