"""PII formats: detection patterns, validation, parsing into bounded values, and format-preserving rendering."""

from __future__ import annotations

import calendar
from collections.abc import Callable
from dataclasses import dataclass
from itertools import accumulate, groupby

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_position,
    char,
    coalesce,
    concat,
    concat_ws,
    conv,
    find_in_set,
    format_string,
    get,
    left,
    lit,
    lpad,
    map_from_arrays,
    regexp_extract_all,
    reverse,
    size,
    split,
    substr,
    substring,
    transform,
    when,
    zip_with,
)

from foreglass.functions.columns import constant_array
from foreglass.llm.feistel import bind, bounded_value

OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
MONTH_NAMES = "January February March April May June July August September October November December".split()
MONTH = f"(?:{'|'.join(f'{name[:3]}(?:{name[3:]})?' for name in MONTH_NAMES)})"
YEAR = r"(?:19|20)\d\d"

# Matches the ASCII letters and digits before the last dot of an email address.
MAILBOX_CHARACTER = r"[A-Za-z0-9](?=.*\.)"

# A year followed by the first three groups of a card also matches the card pattern and would shadow the real card.
NO_YEAR_BEFORE_CARD = r"(?!20\d\d(?: \d{4}){4})"

# Country codes by IBAN length, per ISO 13616.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}

DATE_FIELD = r"\d+|[A-Za-z]+"
DATE_PATTERNS = (
    rf"{YEAR}(?:-\d\d-|/\d\d/)\d\d",
    rf"\d\d?(?:/\d\d?/|-\d\d?-| {MONTH} ){YEAR}",
    rf"(?<!\d\.)\d\d?\.\d\d?\.{YEAR}",
    rf"{MONTH} \d\d?, {YEAR}",
)
FIRST_YEAR, END_YEAR = 1900, 2100
LEAP_DAY = 229


@dataclass(frozen=True)
class PiiFormat:
    """A PII format. ``read`` parses a match of ``pattern`` into bounded values, or returns null if it is invalid.

    ``write`` renders replacements for those values in the layout of the original match.
    """

    kind: str
    pattern: str
    read: Callable[[Column], Column]
    write: Callable[[Column, Column], Column]


def interleave(separators: Column, tokens: Column) -> Column:
    """Concatenate alternating elements of ``separators`` and ``tokens``, starting with a separator."""
    return array_join(
        zip_with(
            separators, tokens, lambda separator, token: concat_ws("", separator, token)
        ),
        "",
    )


def _extract_numbers(value: Column, pattern: str = r"\d") -> Column:
    return regexp_extract_all(value, lit(pattern), 0).cast("array<int>")


def _replace_matches(value: Column, pattern: str, replacements: Column) -> Column:
    return interleave(split(value, pattern), replacements.cast("array<string>"))


def _bounded_digits(digits: Column) -> Column:
    return transform(digits, lambda digit: bounded_value(digit, 0, 10))


def _luhn_remainder(digits: Column) -> Column:
    terms = transform(reverse(digits), lambda digit, i: digit * (1 + i % 2))
    return (
        aggregate(
            terms,
            lit(0),
            lambda total, term: total + when(term > 9, term - 9).otherwise(term),
        )
        % 10
    )


def _read_card(value: Column) -> Column:
    """Parse all digits except the first and last. The bounds avoid introducing a leading 20, which resembles a year."""

    def bound_digit(digit: Column, i: Column) -> Column:
        return when(
            (i == 0) & value.startswith("2"), bounded_value(digit, 0, 1, 10)
        ).otherwise(bounded_value(digit, 0, 10))

    digits = _extract_numbers(value)
    return when(
        _luhn_remainder(digits) == 0,
        transform(F.slice(digits, 2, size(digits) - 2), bound_digit),
    )


def _write_card(value: Column, middle: Column) -> Column:
    body = concat(F.slice(_extract_numbers(value), 1, 1), middle)
    return _replace_matches(
        value,
        r"\d",
        array_append(body, (10 - _luhn_remainder(array_append(body, 0))) % 10),
    )


def _iban_pattern() -> str:
    """Build the IBAN regex. Matches stop at the country's IBAN length, so a trailing amount is not included.

    Unlisted countries have no fixed length but must be uppercase, to avoid false positives on hexadecimal strings.
    """
    country_patterns = [
        rf"(?<=(?:{'|'.join(countries.split())})\d\d)(?: ?[A-Z0-9]){{{length - 4}}}"
        for length, countries in IBAN_COUNTRIES.items()
    ]
    fallback_pattern = r"(?<=[A-Z]{2}\d\d)(?: ?[A-Z0-9]{4}){2,7}(?: ?\d{1,3})?"
    return rf"[A-Za-z]{{2}}\d\d(?:(?i:{'|'.join(country_patterns)})|{fallback_pattern})"


def _iban_remainder(value: Column) -> Column:
    """Compute the ISO 13616 checksum: move the first four characters to the end, map A-Z to 10-35 and take mod 97."""
    characters = regexp_extract_all(
        concat(substr(value, lit(5)), left(value, lit(4))), lit(r"\w"), 0
    )
    numbers = transform(characters, lambda character: conv(character, 36, 10))
    return aggregate(
        numbers,
        lit(0),
        lambda acc, number: concat(acc.cast("string"), number).cast("int") % 97,
    )


def _read_iban(value: Column) -> Column:
    digits = _extract_numbers(substr(value, lit(5)))
    has_valid_checksum = (_iban_remainder(value) == 1) & ~substring(value, 3, 2).isin(
        "00", "01", "99"
    )
    return when(has_valid_checksum & (size(digits) > 1), _bounded_digits(digits))


def _write_iban(value: Column, digits: Column) -> Column:
    country = left(value, lit(2))
    account = _replace_matches(substr(value, lit(5)), r"\d", digits)
    check_digits = 98 - _iban_remainder(concat(country, lit("00"), account))
    return concat(country, lpad(check_digits.cast("string"), 2, "0"), account)


def _read_social_security(value: Column) -> Column:
    area, group, serial = (_extract_numbers(value, r"\d+")[i] for i in range(3))
    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    return when(
        is_valid,
        array(
            bounded_value(area, 1, 666, 667, 900),
            bounded_value(group, 1, 100),
            bounded_value(serial, 1, 10_000),
        ),
    )


def _write_social_security(value: Column, numbers: Column) -> Column:
    separator = substring(value, 4, 1)
    return format_string(
        "%03d%s%02d%s%04d", numbers[0], separator, numbers[1], separator, numbers[2]
    )


def _read_american_phone(value: Column) -> Column:
    """Parse the last ten digits. Area and exchange codes start with 2-9, which their pseudonyms preserve."""
    return transform(
        F.slice(_extract_numbers(value), -10, 10),
        lambda digit, i: when(i.isin(0, 3), bounded_value(digit, 0, 2, 10)).otherwise(
            bounded_value(digit, 0, 10)
        ),
    )


def _read_international_phone(value: Column) -> Column:
    """Parse all digits except the first two, which identify the country or zone."""
    return _bounded_digits(F.slice(_extract_numbers(value), 3, 15))


def _write_phone(value: Column, tail: Column) -> Column:
    digits = _extract_numbers(value)
    return _replace_matches(
        value, r"\d", concat(F.slice(digits, 1, size(digits) - size(tail)), tail)
    )


def _read_ip_address(value: Column) -> Column:
    return transform(
        _extract_numbers(value, r"\d+"),
        lambda octet: bounded_value(octet, 0, 10, 100, 256),
    )


def _write_ip_address(_: Column, octets: Column) -> Column:
    return array_join(octets.cast("array<string>"), ".")


def _day_format_signature(month_and_day: int) -> tuple[bool, ...]:
    """Return the properties that affect formatting: day/month ambiguity, digit counts and a three-letter month name.

    A pseudonym has the same signature as the original date, so it round-trips through the same format.
    """
    month, day = divmod(month_and_day, 100)
    return day > 12, day > 9, month > 9, month == 5


# The days of a non-leap year as 100 * month + day, grouped by format signature, and the offsets of those groups.
DAYS = sorted(
    (
        100 * month + day
        for month in range(1, 13)
        for day in range(1, calendar.mdays[month] + 1)
    ),
    key=_day_format_signature,
)
DAY_EDGES = (
    0,
    *accumulate(len(list(group)) for _, group in groupby(DAYS, _day_format_signature)),
)


def _date_fields(value: Column) -> Column:
    return regexp_extract_all(value, lit(DATE_FIELD), 0)


def _date_field_order(value: Column) -> Column:
    """Infer the field order (0 = year, 1 = month, 2 = day). Ambiguous dates are treated as month-first."""
    is_day_first = value.rlike(r"^(?:\d+[. ]|1[3-9]|[2-9]\d)")
    year_last_order = when(is_day_first, lit([2, 1, 0])).otherwise(lit([1, 2, 0]))
    return when(value.rlike(r"^\d{4}"), lit([0, 1, 2])).otherwise(year_last_order)


def _date_numbers(value: Column) -> Column:
    """Parse a date into the map ``{0: year, 1: month, 2: day}``."""

    def parse_field(field: Column) -> Column:
        month = find_in_set(
            left(field, lit(3)), lit(",".join(name[:3] for name in MONTH_NAMES))
        )
        return coalesce(field.try_cast("int"), month)

    return map_from_arrays(
        _date_field_order(value), transform(_date_fields(value), parse_field)
    )


def _read_date(value: Column) -> Column:
    """Parse the day, bounded by its format group, and the year. The 49 leap days (1904-2096) use two base-7 digits."""

    def to_bounded_values(date: Column) -> Column:
        year, day = date[0], 100 * date[1] + date[2]
        position = array_position(constant_array(DAYS, "int"), day)
        leap_index = (year - FIRST_YEAR) / 4 - 1
        is_leap_day = (day == LEAP_DAY) & (year % 4 == 0) & (year > FIRST_YEAR)
        regular_day = when(
            position > 0,
            array(
                bounded_value(position - 1, *DAY_EDGES),
                bounded_value(year, FIRST_YEAR, END_YEAR),
            ),
        )
        return regular_day.when(
            is_leap_day,
            array(
                bounded_value(leap_index % 7, 0, 7), bounded_value(leap_index / 7, 0, 7)
            ),
        )

    return bind(_date_numbers(value), to_bounded_values)


def _write_date(value: Column, numbers: Column) -> Column:
    def decode_date(original: Column) -> Column:
        day = constant_array(DAYS, "int")[numbers[0]]
        leap_day = array(
            FIRST_YEAR + 4 * (1 + numbers[0] + 7 * numbers[1]), original[1], original[2]
        )
        regular_day = array(numbers[1], (day / 100).cast("int"), day % 100)
        return when(100 * original[1] + original[2] == LEAP_DAY, leap_day).otherwise(
            regular_day
        )

    def format_field(field: Column, number: Column) -> Column:
        month_name = get(constant_array(MONTH_NAMES, "string"), number - 1)
        digits = when(
            field.rlike(r"\d"), lpad(number.cast("string"), F.length(field), "0")
        )
        return digits.when(F.length(field) == 3, left(month_name, lit(3))).otherwise(
            month_name
        )

    def format_fields(date: Column) -> Column:
        return zip_with(
            _date_fields(value),
            _date_field_order(value),
            lambda field, i: format_field(field, date[i]),
        )

    return _replace_matches(
        value, DATE_FIELD, bind(bind(_date_numbers(value), decode_date), format_fields)
    )


def _mailbox_codes(value: Column) -> Column:
    return transform(
        regexp_extract_all(value, lit(MAILBOX_CHARACTER), 0),
        lambda character: F.ascii(character),
    )


def _case_offset(code: Column) -> Column:
    return when(code.between(ord("A"), ord("Z")), ord("a") - ord("A")).otherwise(0)


def _read_email(value: Column) -> Column:
    bounds = ord("0"), ord("9") + 1, ord("a"), ord("z") + 1
    return transform(
        _mailbox_codes(value),
        lambda code: bounded_value(code + _case_offset(code), *bounds),
    )


def _write_email(value: Column, codes: Column) -> Column:
    characters = zip_with(
        _mailbox_codes(value), codes, lambda old, new: char(new - _case_offset(old))
    )
    return _replace_matches(value, MAILBOX_CHARACTER, characters)


# PII kinds whose check digits are used to locate a value among adjacent numbers.
CHECKED_KINDS = ("iban", "card")

# If two patterns match at the same position, the one listed first takes precedence.
FORMATS = (
    PiiFormat(
        "email",
        r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}",
        _read_email,
        _write_email,
    ),
    PiiFormat("iban", _iban_pattern(), _read_iban, _write_iban),
    PiiFormat(
        "card",
        NO_YEAR_BEFORE_CARD
        + r"[2-6]\d{3}(?:\d{9,15}|(?: \d{4}){3}|(?:-\d{4}){3}|[ -]\d{6}[ -]\d{4,5})",
        _read_card,
        _write_card,
    ),
    PiiFormat(
        "ssn",
        r"\d{3}(?:-\d\d-| \d\d )\d{4}",
        _read_social_security,
        _write_social_security,
    ),
    PiiFormat(
        "ipv4",
        rf"(?<!\d\.){OCTET}(?:\.{OCTET}){{3}}(?!\.\d)",
        _read_ip_address,
        _write_ip_address,
    ),
    PiiFormat("date", "|".join(DATE_PATTERNS), _read_date, _write_date),
    PiiFormat(
        "phone",
        r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+1 ?\d{10}",
        _read_american_phone,
        _write_phone,
    ),
    PiiFormat(
        "phone",
        r"\+[2-9](?:[ .()-]{0,2}\d){7,14}",
        _read_international_phone,
        _write_phone,
    ),
)
