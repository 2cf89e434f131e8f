"""Odd rows for every table. All of them, the posts and chat messages included, are made up for the tests."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import NAN, day, timestamp_at_minute, read


def _make_reading(
    reading_id: int,
    pump_id: int,
    minute: float,
    status: str | None = "NORMAL",
    delay: float = 1,
    **sensors,
) -> dict:
    timestamps = {
        "ts": timestamp_at_minute(minute),
        "received_at": timestamp_at_minute(minute + delay),
    }
    return {
        "reading_id": reading_id,
        "pump_id": pump_id,
        **timestamps,
        "machine_status": status,
        **sensors,
    }


def _make_readings() -> list[dict]:
    return [
        _make_reading(1, -1, 0, sensor_01=NAN),
        _make_reading(2, -1, 45, "BROKEN", sensor_01=700.0),
        _make_reading(3, -1, 45, sensor_01=710.0),
        _make_reading(4, -1, 100.25, "normal", delay=3000),
        _make_reading(5, -1, 101, "", sensor_01=-0.0),
        _make_reading(6, -1, 200),
        _make_reading(7, -1, 200.5, sensor_01=0.0),
        _make_reading(8, -1, 1640.5, None, sensor_01=1e6),
        *[_make_reading(9, -2, 50, "RECOVERING", sensor_10=900.0)] * 60,
        _make_reading(10, -3, 0, None),
    ]


def _make_orders_and_payments() -> tuple[list[dict], list[dict]]:
    sales = [
        (-1, "delivered", dt.datetime(2016, 12, 30, 23, 59), [5.0]),
        (-1, "delivered", dt.datetime(2017, 1, 2), [1.005, 2.675, -0.125]),
        (-1, "delivered", dt.datetime(2017, 3, 12, 2, 30), [NAN, None]),
        (-1, "Delivered", dt.datetime(2017, 6, 1), [9.0]),
        (-1, "delivered", None, [9.0]),
        (-2, None, dt.datetime(2017, 6, 1), [9.0]),
        (-3, "delivered", dt.datetime(2017, 6, 1), []),
        (-4, "delivered", dt.datetime(2017, 6, 1), [0.0]),
        (-4, "delivered", dt.datetime(2017, 9, 1), [0.0]),
        (-5, "delivered", dt.datetime(2017, 6, 1), [1e12]),
    ]
    orders = [
        {
            "order_id": f"odd{index}",
            "shop_id": shop_id,
            "order_status": status,
            "order_purchase_timestamp": purchased_at,
        }
        for index, (shop_id, status, purchased_at, _) in enumerate(sales)
    ]
    payments = [
        {
            "order_id": f"odd{index}",
            "payment_sequential": sequence_no,
            "payment_value": amount,
            "received_at": dt.datetime(2017, 4 * sequence_no, 1),
        }
        for index, (*_, amounts) in enumerate(sales)
        for sequence_no, amount in enumerate(amounts, start=1)
    ]
    return orders, [*payments, payments[1], {**payments[0], "order_id": "unknown"}]


def _edge_case_patients() -> list[dict]:
    ages = [
        "nan",
        "3d",
        " 61 ",
        "61\n",
        "-5",
        "2.5e2",
        ".5",
        "7.",
        "+8",
        "",
        None,
        "٦١",
        "inf",
    ]
    bmi_values = [
        "27.3 kg/m2",
        "27.3kg/m2",
        "27,3",
        "273",
        "2 kg/m27",
        " kg/m2",
        "27.3 KG/M2",
        "",
        None,
        "1e-3",
        "n/a",
        "20",
        "30",
    ]
    genders = [
        "m",
        "FEMALE",
        " M",
        "",
        None,
        "féminin",
        "f",
        "Male",
        "male ",
        "X",
        "F",
        "M",
        "mAlE",
    ]
    return [
        {
            "patient_id": -index,
            "age": age,
            "bmi": bmi,
            "gender": gender,
            "blood_pressure": [0.0, NAN, None, 120.0][index % 4],
            "cholesterol": [200.0, 180.0, 190.0, None, NAN][index % 5],
            "followup_charge": [NAN, None, 10.0][index % 3],
            "readmitted": [0, 1, 0, 1, 0, None, 2][index % 7],
        }
        for index, (age, bmi, gender) in enumerate(
            zip(ages, bmi_values, genders, strict=True)
        )
    ]


def _edge_case_messages() -> list[dict]:
    timestamps = [
        "04/03/2023 10:20",
        "25/03/2023 10:20",
        "31/02/2023 10:15",
        "2023-03-12 02:30:00",
        " 03-04-2023 10:20 ",
        "2023/11/05 01:30:00",
        "2023-01-01 23:59:60",
        "2023-01-01 24:00:00",
        "2023-1-1 10:00:00",
        "2023-01-01 10:00:00\n",
        "0000-01-01 10:00:00",
        "1582-10-10 10:00:00",
        "",
        None,
    ]
    messages = [
        {
            "message_id": -index,
            "customer_id": ["odd", "ODD", "", None][index % 4],
            "sent_at": sent_at,
            "intent": ["CanCel_order", None, "", 'no, not\n"cancelled"', "refund"][
                index % 5
            ],
            "churn": [None, 0, 1][index % 3],
        }
        for index, sent_at in enumerate(timestamps)
    ]
    return [*messages, messages[0], {"message_id": -99, "customer_id": "silent"}]


def _edge_case_scored_cases() -> list[dict]:
    scores = [
        0.0,
        -0.0,
        1.0,
        0.5,
        0.3,
        0.7,
        0.1,
        0.07,
        0.06,
        0.99,
        0.01,
        NAN,
        None,
        1.5,
        -0.25,
        0.5,
    ]
    return [
        {
            "case_id": -index,
            "model_name": "odd" if index < len(scores) else "unjudged",
            "scored_at": timestamp_at_minute(45),
            "score": score,
            "reading": [1.0, 1.0, NAN, 2.5, None][index % 5],
            "outcome": (
                [1, 0, 0, 1, 1, 0, None, 2][index % 8] if index < len(scores) else None
            ),
        }
        for index, score in enumerate([*scores, 0.9])
    ]


EDGE_CASE_TEXTS = [
    None,
    "",
    "  ",
    "null",
    "NA",
    '"quoted", back\\slash\\',
    "tab\tand\nline",
    "#a b 🙂",
    "नमस्ते École école",
]


def _edge_case_posts(source_table: pa.Table) -> list[dict]:
    repost_text = next(
        row["post_text"]
        for row in source_table.to_pylist()
        if row["hate_speech_flag"] == 1 and row["post_text"]
    )
    return [
        {
            "post_id": index,
            "post_text": text,
            "sentiment": [NAN, None, 1.0][index % 3],
            "platform": "forum",
            "lang": [None, "", "en", "xx"][index % 4],
            "hate_speech_flag": [1, 1, 1, 0, None, 2][index % 6],
            "report_count": index % 2,
            "posted_at": timestamp_at_minute(45) + dt.timedelta(microseconds=index),
        }
        for index, text in enumerate(
            [*EDGE_CASE_TEXTS, *[repost_text, repost_text.upper()] * 15]
        )
    ]


def _edge_case_images() -> list[dict]:
    pixel_arrays = [
        None,
        [],
        [0] * 783,
        [0] * 785,
        [None] + [0] * 783,
        [256] * 784,
        [-1] * 784,
        [0] * 784,
        [255] * 784,
    ]
    return [
        {
            "image_id": -index,
            "split_name": ["train", "test", "Test"][index % 3],
            "digit": [None, 3, 12, 0][index % 4],
            "pixels": pixels,
        }
        for index, pixels in enumerate(pixel_arrays)
    ]


def _edge_case_prices() -> list[dict]:
    prices_by_ticker = {
        "flat": [3.0] * 30,
        "short": [1.0] * 21,
        "one_target": list(map(float, range(22))),
        "holes": [NAN, None, 0.0, 2.0, 5.0] * 9,
    }
    rows = [
        {"ticker": ticker, "trade_date": day(index), "close_price": price}
        for ticker, prices in prices_by_ticker.items()
        for index, price in enumerate(prices)
    ]
    return [*rows, rows[-1], rows[0]]


def write_edge_case_tables(source_dir: Path, target_dir: Path) -> None:
    """Copy the tables in ``source_dir`` to ``target_dir``, appending edge-case rows and reversing the row order."""
    orders, payments = _make_orders_and_payments()
    categories = [1.0, 0.0, -1.0, NAN, None, 1.0, 1.0, 0.0, 0.0]
    labelled_texts = list(
        enumerate(
            zip(EDGE_CASE_TEXTS, categories, strict=True), start=-len(EDGE_CASE_TEXTS)
        )
    )
    edge_cases_by_table = {
        "pump_readings": _make_readings(),
        "shop_orders": orders,
        "order_payments": payments,
        "hospital_records": _edge_case_patients(),
        "chat_logs": _edge_case_messages(),
        "scored_cases": _edge_case_scored_cases(),
        "social_posts": _edge_case_posts(read(source_dir, "social_posts")),
        "forum_comments": [
            {"row_no": row_no, "clean_comment": text, "category": category}
            for row_no, (text, category) in labelled_texts
        ],
        "microblog_posts": [
            {"row_no": row_no, "clean_text": text, "category": category}
            for row_no, (text, category) in labelled_texts
        ],
        "digit_images": _edge_case_images(),
        "stock_prices": _edge_case_prices(),
        "model_weights": [],
    }
    for table_name, rows in edge_cases_by_table.items():
        source_table = read(source_dir, table_name)
        table = pa.concat_tables(
            [source_table, pa.Table.from_pylist(rows, source_table.schema)]
        )
        pq.write_table(table[::-1], target_dir / f"{table_name}.parquet")
