import numpy as np
import pyarrow as pa
import pytest

from foreglass.operators import quantiles
from foreglass.operators.quantiles import (
    PERCENTS,
    bracketed_counts,
    medians,
    percentile_grid,
    sketched_brackets,
)
from tests.support import collect_pandas

N_ROWS = 120_000


@pytest.fixture(scope="module")
def columns() -> dict[str, np.ndarray]:
    rng = np.random.default_rng(1)
    return {
        "distinct": rng.standard_cauchy(N_ROWS),
        "sorted": np.arange(N_ROWS, dtype=float),
        "a third alike": np.where(
            rng.random(N_ROWS) < 1 / 3, 0.25, rng.normal(size=N_ROWS)
        ),
        "steps": rng.integers(0, 7, N_ROWS).astype(float),
        "constant": np.full(N_ROWS, -3.0),
        "rare": np.where(rng.random(N_ROWS) < 0.001, rng.normal(size=N_ROWS), np.nan),
        "absent": np.full(N_ROWS, np.nan),
    }


@pytest.fixture(scope="module")
def table(spark, columns, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("values") / "table")
    spark.createDataFrame(pa.table(columns)).write.parquet(path)
    return spark.read.parquet(path)


def assert_exact_percentiles(grid, columns):
    grid = collect_pandas(grid, "pct_no").groupby("column_name")
    assert set(grid.groups) == set(columns) - {"absent"}
    for name, actual in grid:
        np.testing.assert_allclose(
            actual["pct_value"], np.nanpercentile(columns[name], PERCENTS), rtol=1e-11
        )
        assert set(actual["n_values"]) == {np.isfinite(columns[name]).sum()}


def test_bracketed_percentiles_are_exact(table, columns):
    assert_exact_percentiles(percentile_grid(table, list(columns)), columns)
    assert medians(table, ["sorted", "absent"]) == {
        "sorted": (N_ROWS - 1) / 2,
        "absent": None,
    }


@pytest.mark.parametrize(
    ("percents", "share"), [(PERCENTS, 0.15), ([50], 0.02)], ids=["grid", "median"]
)
def test_most_distinct_values_are_not_shuffled(table, percents, share):
    brackets = sketched_brackets(table, ["distinct"], percents)
    counts = collect_pandas(bracketed_counts(table, ["distinct"], brackets))
    assert counts["n"].sum() == N_ROWS and len(counts) < share * N_ROWS


def test_percentiles_are_exact_when_sketch_is_inaccurate(table, columns, monkeypatch):
    sorted_values = np.sort(columns["distinct"])
    # The first column's brackets are far from the target ranks; the second column's start one rank too high.
    far_off = [
        (sorted_values[1200 * percent + 50], sorted_values[1200 * percent + 90])
        for percent in PERCENTS
    ]
    off_by_one = [(1200.0 * percent, 1200.0 * percent + 9) for percent in PERCENTS]
    monkeypatch.setattr(
        quantiles,
        "sketched_brackets",
        lambda *_: [far_off, off_by_one, quantiles.UNBOUNDED_BRACKETS],
    )
    selected_columns = {name: columns[name] for name in ("distinct", "sorted", "steps")}
    assert_exact_percentiles(
        percentile_grid(table, list(selected_columns)), selected_columns
    )
