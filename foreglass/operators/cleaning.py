"""Median imputation and timestamp normalisation. These transformations never drop rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, trim, when

from foreglass.functions.numeric import clip, nan_to_null
from foreglass.functions.temporal import parse_timestamp
from foreglass.operators.quantiles import medians

# Formats are tried in order, so 04/03/2023 parses as month first. Swap the MM/dd and dd/MM formats for day first.
TIMESTAMP_LAYOUTS = (
    "yyyy-MM-dd HH:mm:ss",
    "MM/dd/yyyy HH:mm",
    "dd/MM/yyyy HH:mm",
    "MM-dd-yyyy HH:mm",
    "yyyy/MM/dd HH:mm:ss",
)


@dataclass(frozen=True)
class MedianImputationRule:
    """Impute a column's missing values with its exact median, computed before imputation and clipping."""

    bounds: tuple[float, float] | None = None
    """The range that values are clipped to after imputation."""
    sentinel: float | None = None
    """A placeholder for "not measured" that is also imputed."""
    sentinel_in_median: bool = True
    """Whether to include sentinel values when computing the median."""

    def measured(self, column: str) -> Column:
        """Return the column with NaN and sentinel values replaced by null."""
        value = nan_to_null(column)
        return value if self.sentinel is None else when(value != self.sentinel, value)

    def repaired(self, column: str, median: float | None) -> Column:
        """Return the column after imputation and clipping."""
        imputed = coalesce(self.measured(column), lit(median).cast("double"))
        return imputed if self.bounds is None else clip(imputed, *self.bounds)


def impute_medians(
    df: DataFrame, rules: Mapping[str, MedianImputationRule]
) -> DataFrame:
    """Apply each column's imputation rule, computing all medians in one pass. All-null columns stay null."""
    masked_cols = {
        name: rule.measured(name)
        for name, rule in rules.items()
        if not rule.sentinel_in_median
    }
    median_by_col = medians(df.withColumns(masked_cols), list(rules))
    return df.withColumns(
        {name: rule.repaired(name, median_by_col[name]) for name, rule in rules.items()}
    )


def normalise_timestamps(
    df: DataFrame,
    input_col: str,
    output_col: str,
    formats: Sequence[str] = TIMESTAMP_LAYOUTS,
) -> DataFrame:
    """Parse ``input_col`` into ``output_col`` with the first matching format, whose 1-based index is ``layout_no``.

    Leading and trailing spaces are ignored. Both output columns are null if no format matches.
    """
    parsed = [parse_timestamp(trim(input_col), fmt) for fmt in formats]
    format_indices = [
        when(timestamp.isNotNull(), index)
        for index, timestamp in enumerate(parsed, start=1)
    ]
    return df.withColumns(
        {output_col: coalesce(*parsed), "layout_no": coalesce(*format_indices)}
    )
