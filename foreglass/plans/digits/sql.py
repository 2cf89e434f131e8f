"""DuckDB SQL for the digit image queries."""

IS_VALID = "len(pixels) = 784 AND len(list_filter(pixels, lambda p: p BETWEEN 0 AND 255)) = 784"

IMAGE_TABLE_PROFILE = f"""
SELECT split_name, label AS digit, count(*) AS n_images,
       count(*) / sum(count(*)) OVER (PARTITION BY split_name) AS split_share, count(*) FILTER ({IS_VALID}) AS n_valid,
       min(len(pixels))::INT AS min_length, max(len(pixels))::INT AS max_length,
       min(list_min(pixels)) AS min_pixel, max(list_max(pixels)) AS max_pixel
FROM (SELECT *, coalesce(digit, -1) AS label FROM digit_images)
GROUP BY split_name, label
"""

NORMALISE_IMAGES = f"""
SELECT image_id, split_name, digit, list_transform(pixels, lambda p: ((p / 255 - 0.1307) / 0.3081)::FLOAT) AS normalised
FROM digit_images
WHERE {IS_VALID}
"""
