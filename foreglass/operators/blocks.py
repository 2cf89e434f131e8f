"""Range-partition the rows of large keys into blocks so that no window partition has to hold an entire key.

Block boundaries come from a bounded sample. They affect only how work is distributed, never the results.
"""

from __future__ import annotations

import json
import math
import operator
from collections.abc import Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    row_number,
    sort_array,
    struct,
    to_json,
    when,
)

from foreglass.runtime import get_core_count, materialise

BLOCK = "_block"
UNSPLIT_BLOCK_ID = 0

# Block size targets two blocks per core, clamped to these value counts (rows times columns).
MIN_BLOCK_VALUES = 1_000_000
MAX_BLOCK_VALUES = 16_000_000
BLOCK_ROWS_SETTING = "spark.foreglass.blockRows"

# Block size grows to stay within this count, which limits the sample, boundary list and per-block summaries.
MAX_BLOCKS = 50_000
SAMPLES_PER_BLOCK = 20


def assign_blocks(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> tuple[DataFrame, bool]:
    """Return ``df`` with a block ID column, and whether any key was split.

    Keys that fit in one block get ``UNSPLIT_BLOCK_ID``. Blocks of split keys get unique IDs that increase with the
    sort order.
    """
    n_rows = df.count()
    block_size = _get_rows_per_block(df, n_rows)
    bounds = (
        _sample_boundaries(df, keys, order_by, block_size)
        if n_rows > block_size
        else []
    )
    if any(left == right for left, right in pairwise(bounds)):
        # Rows with identical sort keys exceed one block. Materialise a unique tiebreaker so they can be split.
        df = materialise(df.withColumn("_serial", monotonically_increasing_id()))
        order_by = [*order_by, "_serial"]
        bounds = _sample_boundaries(df, keys, order_by, block_size)
    result = (
        _assign_block_ids(df, keys, order_by, bounds)
        if bounds
        else df.withColumn(BLOCK, lit(UNSPLIT_BLOCK_ID))
    )
    return result.drop("_serial"), bool(bounds)


def _get_rows_per_block(df: DataFrame, n_rows: int) -> int:
    spark, n_cols = df.sparkSession, len(df.columns)
    block_values = min(
        max(n_rows * n_cols // (2 * get_core_count(spark)), MIN_BLOCK_VALUES),
        MAX_BLOCK_VALUES,
    )
    return max(
        int(spark.conf.get(BLOCK_ROWS_SETTING, str(block_values // n_cols))),
        math.ceil(n_rows / MAX_BLOCKS),
    )


def _sample_boundaries(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], block_size: int
) -> list[dict]:
    """Sample the blocks' lower bounds. They are collected as JSON so that any type can round-trip into a literal."""
    stride = min(SAMPLES_PER_BLOCK, block_size)
    sample = df.select(*keys, *order_by).sample(stride / block_size, seed=0)
    numbered = sample.withColumn(
        "_nth", row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    json_options = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    bounds_json = to_json(
        sort_array(collect_list(struct(*keys, *order_by))), json_options
    )
    return json.loads(
        numbered.filter(col("_nth") % stride == 0).agg(bounds_json).first()[0]
    )


def _assign_block_ids(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], bounds: list[dict]
) -> DataFrame:
    """Assign ID 2n to the block starting at the n-th boundary. If that is its key's first, earlier rows get 2n - 1."""
    sort_key = struct(*keys, *order_by)
    search_index = col(BLOCK)
    array_type = df.select(array(sort_key)).schema[0].dataType

    def get_bound(candidates: list[dict], index: Column) -> Column:
        return get(from_json(lit(json.dumps(candidates)), array_type), index)

    def matches_row_key(bound: Column) -> Column:
        return reduce(
            operator.and_,
            [bound[key].eqNullSafe(col(key)) for key in keys],
            bound.isNotNull(),
        )

    # Binary search in generated code: each step adds one bit to the count of boundaries at or before the row.
    rows = df.withColumn(BLOCK, lit(0))
    for bit in reversed(range(len(bounds).bit_length())):
        mids = bounds[2**bit - 1 :: 2 ** (bit + 1)]
        rows = rows.withColumn(
            BLOCK,
            2 * search_index
            + when(get_bound(mids, search_index) <= sort_key, 1).otherwise(0),
        )
    block_id = (
        when(matches_row_key(get_bound(bounds, search_index - 1)), 2 * search_index)
        .when(matches_row_key(get_bound(bounds, search_index)), 2 * search_index + 1)
        .otherwise(UNSPLIT_BLOCK_ID)
    )
    # explode stops predicate pushdown, which would inline a block filter into every step, doubling its size each time.
    return rows.withColumn(BLOCK, explode(array(block_id)))
