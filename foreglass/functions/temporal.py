"""Arithmetic and parsing for timestamps without a zone. Nothing here depends on the session's zone."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    expr,
    hour,
    lit,
    make_dt_interval,
    raise_error,
    substring,
    try_make_timestamp_ntz,
    when,
)

from foreglass.functions.columns import ColumnOrName, as_column

SECONDS_PER_DAY = 86_400

# The fields of a layout, from the largest unit down, and the digits each may hold.
FIELD_PATTERNS = {
    "yyyy": "(?!0000)[0-9]{4}",
    "MM": "(?:0[1-9]|1[0-2])",
    "dd": "(?:0[1-9]|[12][0-9]|3[01])",
    "HH": "(?:[01][0-9]|2[0-3])",
    "mm": "[0-5][0-9]",
    "ss": "[0-5][0-9]",
}


def minutes(count: int) -> Column:
    """A fixed interval."""
    return expr(f"INTERVAL {int(count)} MINUTES")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Fractional seconds from ``start`` to ``end``."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)").cast("double")


def duration_days(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Fractional days from ``start`` to ``end``."""
    return seconds_between(start, end) / SECONDS_PER_DAY


def period_index(moment: ColumnOrName, length_minutes: int) -> Column:
    """Number consecutive periods of a fixed length."""
    return call_function(
        "div", _interval_since_year_one(moment), minutes(length_minutes)
    )


def microsecond_index(moment: ColumnOrName) -> Column:
    """Number consecutive microseconds."""
    return call_function("div", _interval_since_year_one(moment), microsecond())


def microsecond() -> Column:
    """The step from one timestamp to the next."""
    return expr("INTERVAL 1 MICROSECOND")


def _interval_since_year_one(moment: ColumnOrName) -> Column:
    return as_column(moment) - expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'")


def start_of_hour(moment: ColumnOrName) -> Column:
    """Truncate to the clock hour. ``date_trunc`` would pass through the session's zone."""
    moment = as_column(moment)
    return moment.cast("date").cast("timestamp_ntz") + make_dt_interval(
        hours=hour(moment)
    )


def parse_day(name: str) -> Column:
    """The calendar day of a timestamp or its ISO text. Unreadable text fails the job, naming the value."""
    raw = col(name)
    parsed = raw.try_cast("timestamp_ntz")
    complaint = raise_error(
        concat(lit(f"Unreadable time in {name}: "), raw.cast("string"))
    )
    return when(raw.isNotNull(), coalesce(parsed, complaint)).cast("date")


def parse_timestamp(text: ColumnOrName, layout: str) -> Column:
    """Read text that matches a fixed-width ``layout`` wholly and names a real time. Anything else is null."""
    text = as_column(text)
    pieces = re.split(f"({'|'.join(FIELD_PATTERNS)})", layout)
    pattern = "".join(FIELD_PATTERNS.get(piece) or re.escape(piece) for piece in pieces)
    fields = [
        (
            substring(text, layout.index(field) + 1, len(field)).try_cast("int")
            if field in layout
            else lit(0)
        )
        for field in FIELD_PATTERNS
    ]
    return when(text.rlike(rf"\A{pattern}\z"), try_make_timestamp_ntz(*fields))
