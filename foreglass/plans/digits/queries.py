"""Digit queries over the ``digit_images`` and ``model_weights`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foreglass.models import convnet
from foreglass.operators import evaluation, images
from foreglass.operators.splits import SPLIT
from foreglass.plans.digits import job
from foreglass.plans.digits.job import DIGIT, IMAGE
from foreglass.runtime import new_scratch_dir, repartition_across_cores
from foreglass.sources.files import read_table, table_path

TABLE, WEIGHTS = "digit_images", "model_weights"


def _score_images(spark: SparkSession, data_dir: str) -> DataFrame:
    network = job.read_network(spark, table_path(data_dir, WEIGHTS))
    return convnet.cnn_score(
        repartition_across_cores(read_table(spark, data_dir, TABLE)), network
    )


def image_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile image counts, validity, sizes and pixel range by split and digit."""
    return images.profile_images(read_table(spark, data_dir, TABLE), SPLIT, DIGIT)


def normalise_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid images with pixels normalised for model input."""
    return job.prepare_images(
        spark, table_path(data_dir, TABLE), new_scratch_dir(spark, "normalised-images")
    )


def cnn_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each image's digit with the pretrained CNN."""
    return _score_images(spark, data_dir).select(
        IMAGE, "predicted", "confidence", "probabilities"
    )


def digit_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pretrained CNN's confusion matrix for each split."""
    return evaluation.class_confusion(
        _score_images(spark, data_dir), [SPLIT], DIGIT, "predicted"
    ).withColumnRenamed("n_rows", "n_images")


def digit_training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the training job and return the new model's prediction for each valid test image."""
    return job.train_digit_classifier(
        spark, table_path(data_dir, TABLE), new_scratch_dir(spark, "digit-training")
    )
