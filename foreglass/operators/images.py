"""Validate, normalise and profile square greyscale images stored as flat arrays of pixel values from 0 to 255."""

from __future__ import annotations

from typing import TypeVar

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    array_size,
    coalesce,
    count,
    count_if,
    lit,
    transform,
)

IMAGE_SIDE = 28
MAX_PIXEL_VALUE = 255

# The conventional MNIST mean and standard deviation, for pixels scaled to [0, 1].
PIXEL_MEAN, PIXEL_DEVIATION = 0.1307, 0.3081

UNLABELLED = -1

Pixels = TypeVar("Pixels")


def is_valid_image(pixels_col: str, side: int = IMAGE_SIDE) -> Column:
    """Return whether an image has exactly ``side * side`` pixels, all non-null and in range. Never returns null."""
    # array_contains returns null when there is no match and the array contains a null.
    has_no_nulls = array_contains(pixels_col, -1).isNotNull()
    in_range = (array_min(pixels_col) >= 0) & (array_max(pixels_col) <= MAX_PIXEL_VALUE)
    return coalesce(
        (array_size(pixels_col) == side * side) & in_range & has_no_nulls, lit(False)
    )


def standardise(pixel: Pixels) -> Pixels:
    """Scale pixel values to [0, 1], then standardise them for model input. Accepts a Column or a NumPy array."""
    return (pixel / MAX_PIXEL_VALUE - PIXEL_MEAN) / PIXEL_DEVIATION


def normalise_images(
    images: DataFrame, pixels_col: str = "pixels", side: int = IMAGE_SIDE
) -> DataFrame:
    """Drop invalid images and replace ``pixels_col`` with a ``normalised`` column."""
    normalised = transform(pixels_col, lambda pixel: standardise(pixel).cast("float"))
    return (
        images.filter(is_valid_image(pixels_col, side))
        .withColumn("normalised", normalised)
        .drop(pixels_col)
    )


def profile_images(
    images: DataFrame,
    split_col: str,
    label_col: str,
    pixels_col: str = "pixels",
    side: int = IMAGE_SIDE,
) -> DataFrame:
    """Compute image count, split share, valid count, and min/max array length and pixel value per split and label."""
    n_images = count("*")
    return images.groupBy(
        split_col, coalesce(label_col, lit(UNLABELLED)).alias(label_col)
    ).agg(
        n_images.alias("n_images"),
        (n_images / F.sum(n_images).over(Window.partitionBy(split_col))).alias(
            "split_share"
        ),
        count_if(is_valid_image(pixels_col, side)).alias("n_valid"),
        F.min(array_size(pixels_col)).alias("min_length"),
        F.max(array_size(pixels_col)).alias("max_length"),
        F.min(array_min(pixels_col)).alias("min_pixel"),
        F.max(array_max(pixels_col)).alias("max_pixel"),
    )
