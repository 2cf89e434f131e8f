"""A keyed permutation of mixed-radix digit strings, as a Spark SQL expression.

Each *digit* is a value with a fixed range: 0 to 9 for a decimal digit, 97 to 122 for a letter's code point, or a day in
a century. The Feistel network splits the digits into even and odd positions. Each round shifts every digit in one half,
modulo its range, by a keyed SHA-256 of the other half, as in the FFX mode of Bellare, Rogaway and Spies.
Every round is invertible, so distinct strings of the same format never collide.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    array_min,
    concat_ws,
    conv,
    lit,
    pmod,
    sha2,
    struct,
    substring,
    transform,
    when,
)

ROUNDS = 10


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` uses it repeatedly or in a loop."""
    return transform(array(value), lambda bound: body(bound))[0]


def bounded_value(value: Column, *boundaries: int) -> Column:
    """Return a struct of ``value`` and the adjacent ``boundaries`` that enclose it, as the range ``[low, high)``."""
    value, bounds = value.cast("int"), lit(list(boundaries))
    low = array_max(F.filter(bounds, lambda bound: bound <= value))
    high = array_min(F.filter(bounds, lambda bound: bound > value))
    return struct(value.alias("value"), low.alias("low"), high.alias("high"))


def permute(digits: Column, key: Column, inverse: bool = False) -> Column:
    """Encrypt an array of two or more digits, or decrypt it if ``inverse``, and return the values. Null returns null.

    ``digits`` is evaluated many times, so it should come from :func:`bind`.
    """
    format_spec = array_join(
        transform(digits, lambda digit: concat_ws("-", digit["low"], digit["high"])),
        ",",
    )

    def apply_round(values: Column, round_id: Column, prefix: Column) -> Column:
        fixed_half = array_join(
            F.filter(values, lambda _, i: (i + round_id) % 2 == 1).cast(
                "array<string>"
            ),
            ",",
        )

        def shift_digit(value: Column, i: Column, seed: Column) -> Column:
            offset = conv(
                substring(sha2(concat_ws("|", seed, i), 256), 1, 15), 16, 10
            ).cast("long")
            low, high = digits[i]["low"], digits[i]["high"]
            shifted = low + pmod(
                value - low + (-offset if inverse else offset), high - low
            )
            return when((i + round_id) % 2 == 0, shifted.cast("int")).otherwise(value)

        return bind(
            concat_ws("|", prefix, round_id, fixed_half),
            lambda seed: transform(
                values, lambda value, i: shift_digit(value, i, seed)
            ),
        )

    round_ids = lit(list(range(ROUNDS))[:: -1 if inverse else 1])
    return bind(
        concat_ws("|", key, format_spec),
        lambda prefix: aggregate(
            round_ids,
            digits["value"],
            lambda acc, round_id: apply_round(acc, round_id, prefix),
        ),
    )
