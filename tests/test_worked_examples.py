"""Small test cases with hand-calculated expected results. All text and records are synthetic."""

import datetime as dt
import math

import pytest
from pyspark.sql.functions import expr, lit

from foreglass.functions.numeric import coerce_numeric, strip_units
from foreglass.functions.risk import risk_band
from foreglass.functions.temporal import duration_days
from foreglass.functions.text import canonical_category, encode_category, keyword_flag
from foreglass.models.word_vectors import WordEncoder
from foreglass.operators import evaluation, images, scaling, selection, sequences
from foreglass.operators.autocorrelation import acf
from foreglass.operators.backtest import add_forecast_band
from foreglass.operators.profiling import top_variance_columns
from foreglass.operators.series import weekday_profile
from foreglass.plans.churn.customers import compute_cohort_means, aggregate_customers
from foreglass.plans.pumps.logs import PumpLog
from foreglass.sources import schemas
from foreglass.sources.files import create_small_dataframe
from tests.support import NAN, day, timestamp_at_minute, collect_tuples

COLUMN_CASES = {
    "risk_band": (
        risk_band,
        "double",
        {
            0.2999: "GREEN",
            0.3: "YELLOW",
            0.7: "YELLOW",
            0.7001: "RED",
            NAN: None,
            None: None,
        },
    ),
    "coerce_numeric": (
        coerce_numeric,
        "string",
        {
            " 61 ": 61,
            "-5": -5,
            "2.5e2": 250,
            ".5": 0.5,
            "nan": None,
            "3d": None,
            "45 yrs": None,
            "": None,
        },
    ),
    "strip_units": (
        lambda text: strip_units(text, " kg/m2"),
        "string",
        {"27.3 kg/m2": 27.3, "27.3": 27.3, "27.3kg/m2": None, "27,3": None, None: None},
    ),
    "canonical_category": (
        lambda text: canonical_category(text, {"m": "Male", "male": "Male"}, "Unknown"),
        "string",
        {"M": "Male", "mAlE": "Male", " m": "Unknown", "x": "Unknown", None: "Unknown"},
    ),
    "encode_category": (
        lambda text: encode_category(
            text, {"Male": 0.0, "Female": 1.0, "Unknown": 0.5}
        ),
        "string",
        {"Male": 0, "Female": 1, "Unknown": 0.5, "male": None, None: None},
    ),
    "keyword_flag": (
        lambda text: keyword_flag(text, "cancel"),
        "string",
        {"Please CANCEL": 1, "uncancelled": 1, "can cel": 0, "": 0, None: 0},
    ),
    "duration_days": (
        lambda end: duration_days(
            lit(str(timestamp_at_minute(0))).cast("timestamp_ntz"), end
        ),
        "timestamp_ntz",
        {
            timestamp_at_minute(0): 0,
            timestamp_at_minute(360): 0.25,
            timestamp_at_minute(-2880): -2,
            None: None,
        },
    ),
}


def assert_close(df, expected):
    for row, expected_row in zip(collect_tuples(df), expected, strict=True):
        assert list(row) == [pytest.approx(value, abs=1e-6) for value in expected_row]


def series(spark, *values):
    """Create a daily time series that starts on a Monday."""
    return create_small_dataframe(
        spark, [(day(n), float(y)) for n, y in enumerate(values)], "ds date, y double"
    )


@pytest.mark.parametrize(
    ("function", "kind", "answers"), COLUMN_CASES.values(), ids=COLUMN_CASES
)
def test_column_functions(spark, function, kind, answers):
    df = create_small_dataframe(spark, enumerate(answers), f"place int, value {kind}")
    assert collect_tuples(df.select("place", function("value"))) == list(
        enumerate(answers.values())
    )


def test_source_harmonisation_and_column_selection_by_prefix(spark):
    raw_df = spark.sql(
        "SELECT 'hi' AS comment, 1 AS sensor_b, 2 AS my_sensor_c, 3 AS sensor_a"
    )
    harmonised_df = selection.harmonise_source(
        raw_df.select("comment"), {"comment": "text"}, platform="forum"
    )
    assert harmonised_df.first().asDict() == {"text": "hi", "platform": "forum"}
    assert selection.select_by_prefix(raw_df, "sensor_") == ["sensor_b", "sensor_a"]


def test_images_are_profiled_and_normalised(spark):
    rows = [
        ("train", 3, [0, 255, 51, 0]),
        ("train", 3, [7, None]),
        ("train", None, None),
        ("test", 1, [0, 0, 0, 256]),
    ]
    df = create_small_dataframe(
        spark, rows, "split string, digit int, pixels array<int>"
    )
    assert collect_tuples(images.profile_images(df, "split", "digit", side=2)) == [
        ("test", 1, 1, 1, 0, 4, 4, 0, 256),
        ("train", -1, 1, 1 / 3, 0, None, None, None, None),
        ("train", 3, 2, 2 / 3, 1, 2, 4, 0, 255),
    ]
    assert_close(
        images.normalise_images(df, side=2),
        [("train", 3, [-0.424213, 2.821487, 0.224927, -0.424213])],
    )


def test_weekday_index_starts_on_monday(spark):
    profile_df = weekday_profile(series(spark, 10, 1, 2, 3, 4, 5, 6, 0), [], "y")
    assert collect_tuples(profile_df) == [(0, 2, 5), *[(n, 1, n) for n in range(1, 7)]]


def test_autocorrelation_uses_same_mean_and_denominator_for_all_lags(spark):
    confidence_bands = [
        1.96 * math.sqrt(variance_factor / 4) for variance_factor in (1, 1.125, 1.305)
    ]
    assert_close(
        acf(series(spark, 1, 2, 3, 4), [], "y"),
        zip([1, 2, 3], [0.25, -0.3, -0.45], confidence_bands),
    )


def test_forecast_band_is_proportional_to_forecast(spark):
    assert_close(
        add_forecast_band(spark.sql("VALUES 50D, -10D").toDF("forecast")),
        [(-10, -8, -12), (50, 40, 60)],
    )


def test_series_are_scaled_and_split_into_sliding_windows(spark):
    series_df = series(spark, 10, 30, 20, 50, 10, 40, 30)
    sequences_df = sequences.build_sequence_dataset(series_df, [], "ds", "y", window=2)
    assert collect_tuples(sequences_df, "ds", "history", "target", "split_name") == [
        (day(2), [0, 0.5], 0.25, "train"),
        (day(3), [0.5, 0.25], 1, "train"),
        (day(4), [0.25, 1], 0, "train"),
        (day(5), [1, 0], 0.75, "train"),
        (day(6), [0, 0.75], 0.5, "test"),
    ]
    assert collect_tuples(sequences.sliding_sequences(series_df, [], "ds", "y", 6)) == [
        (day(6), 30, [10, 30, 20, 50, 10, 40])
    ]
    scaled_constant_df = scaling.minmax_scale(series(spark, 7, 7), [], "y")
    assert collect_tuples(
        scaled_constant_df.select("scaled", scaling.minmax_restore("scaled"))
    ) == [(0, 7), (0, 7)]


def test_top_variance_columns_ignores_missing_values_and_breaks_ties_by_name(spark):
    rows = [
        (1.0, 0.0, 5.0, 9.0, 1.0),
        (3.0, 2.0, 5.0, None, 7.0),
        (NAN, None, 5.0, NAN, 4.0),
    ]
    df = create_small_dataframe(
        spark, rows, "b double, a double, flat double, single double, wide double"
    )
    assert collect_tuples(top_variance_columns(df, df.columns, 5)) == [
        (1, "wide", 9, 3),
        (2, "a", 2, 2),
        (3, "b", 2, 2),
        (4, "flat", 0, 3),
    ]


def test_pump_log_audit_for_single_pump(spark):
    rows = [
        (
            1,
            7,
            timestamp_at_minute(0),
            1.0,
            None,
            1.0,
            "NORMAL",
            timestamp_at_minute(0),
        ),
        (
            1,
            7,
            timestamp_at_minute(0),
            1.0,
            None,
            1.0,
            "NORMAL",
            timestamp_at_minute(0),
        ),
        (
            2,
            7,
            timestamp_at_minute(3),
            NAN,
            None,
            None,
            "BROKEN",
            timestamp_at_minute(3),
        ),
        (3, 7, timestamp_at_minute(4), 1.0, NAN, None, None, timestamp_at_minute(4)),
        (
            4,
            7,
            timestamp_at_minute(9.5),
            1.0,
            None,
            1.0,
            "idle",
            timestamp_at_minute(10),
        ),
    ]
    pump_log = PumpLog(
        create_small_dataframe(
            spark, rows, schemas.pump_readings(["sensor_a", "sensor_b", "sensor_c"])
        )
    )
    assert collect_tuples(pump_log.audit()) == [
        (7, 5, 1, 10, 5, 2, 1, 0, 2, False, 1, 1, 1, False)
    ]


def test_customer_aggregates_and_cohort_means(spark):
    rows = [
        (1, "a", "2023-01-01 00:00:00", "cancel it", 0),
        (2, "a", "01/02/2023 12:00", "help", 1),
        (3, "a", "soon", "CANCEL", None),
        (4, "b", "soon", None, 1),
        (5, "c", "2023/05/06 07:08:09", "", None),
        (6, None, "2023-01-01 00:00:00", "cancel", 0),
    ]
    customers_df = aggregate_customers(
        create_small_dataframe(spark, rows, schemas.CHAT_LOGS)
    )
    single_chat_ts = dt.datetime(2023, 5, 6, 7, 8, 9)
    assert collect_tuples(customers_df) == [
        ("a", 2, dt.datetime(2023, 1, 1), dt.datetime(2023, 1, 2, 12), 1.5, 2, 1),
        ("b", 0, None, None, None, 0, 1),
        ("c", 1, single_chat_ts, single_chat_ts, 0, 0, None),
    ]
    assert collect_tuples(compute_cohort_means(customers_df)) == [(1, 2, 1, 1)]


def test_class_weights_and_classification_metrics(spark):
    predictions_df = create_small_dataframe(
        spark, [(1, 0.8), (0, 0.8), (0, 0.5), (0, 0.2)], "label int, score double"
    )
    weights = scaling.balanced_weights(
        "label", scaling.class_sizes(predictions_df, "label")
    )
    assert collect_tuples(predictions_df.select("label", weights).distinct()) == [
        (0, 2 / 3),
        (1, 2),
    ]
    assert_close(
        evaluation.classification_report(
            predictions_df, [], "label", expr("int(score > 0.5)")
        ),
        [
            ("0", 1, 2 / 3, 0.8, 3),
            ("1", 0.5, 1, 2 / 3, 1),
            ("macro", 0.75, 5 / 6, 11 / 15, 4),
            ("weighted", 0.875, 0.75, 23 / 30, 4),
        ],
    )
    assert collect_tuples(
        evaluation.pr_curve(predictions_df, [], "label", "score")
    ) == [
        (0.2, 1, 3, 1 / 4, 1),
        (0.5, 1, 2, 1 / 3, 1),
        (0.8, 1, 1, 1 / 2, 1),
    ]
    assert_close(
        evaluation.weighted_log_loss(predictions_df, [], "label", "score"),
        [(4, -math.log(0.8**6 * 0.2 * 0.5) / 4)],
    )


@pytest.fixture(scope="module")
def encoder(spark):
    word_vectors = [("north", [0.0, 2.0]), ("nord", [0.0, 4.0]), ("east", [3.0, 0.0])]
    return WordEncoder.of(
        create_small_dataframe(
            spark, word_vectors, "token string, vector array<double>"
        )
    )
