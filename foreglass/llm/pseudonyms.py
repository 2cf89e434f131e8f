"""Format-preserving pseudonymisation of PII, using only Spark SQL expressions and no shuffle.

Each valid value is permuted within its format using a secret key. Card numbers and IBANs get valid check digits, dates
remain valid, and separators and case are preserved. Equal values get the same pseudonym in every document, even when
formatted differently, and distinct values with the same format never collide. Anyone with the key can restore the text.

Cards and IBANs are detected first, by matching at every position and then resolving overlaps between valid candidates.
The other kinds are matched in the remaining text.

The key is part of the query plan, so Spark event logs need the same protection as the key. Small domains such as
dates remain vulnerable to frequency analysis: this is pseudonymisation, not anonymisation.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_extract_all,
    size,
    split,
    struct,
    substr,
    transform,
    try_element_at,
    when,
    zip_with,
)

from foreglass.llm.feistel import bind, permute
from foreglass.llm.personal_formats import CHECKED_KINDS, FORMATS, PiiFormat, interleave

KINDS = tuple(dict.fromkeys(fmt.kind for fmt in FORMATS))

# A match must not be part of a longer word or number. The only exception is a time suffix, as in ISO 8601 timestamps.
BEFORE_VALUE = r"(?<![\p{L}\p{N}])"
AFTER_VALUE = r"(?:(?![\p{L}\p{N}])|(?=T\d\d:))"

# Digits after "+" belong to a phone number and digits before "@" to an email address, even if they pass a checksum.
IN_NO_OTHER_VALUE = r"(?<![+@])(?![\p{L}\p{N}._%+-]{1,64}+@[A-Za-z0-9-]+\.)"

# A year-like number after a card is probably its expiry year.
ENDS_IN_YEAR = r"[ -]20\d\d$"


def pseudonymised(
    text: Column, key: str, kinds: Collection[str] = KINDS, inverse: bool = False
) -> Column:
    """Return a struct of the pseudonymised ``text`` and the ``kinds`` of the replaced values, in order of appearance.

    ``kinds`` selects from email addresses, IBANs, payment cards, US social security numbers, IPv4 addresses, dates
    from 1900 to 2099 and phone numbers. Values that fail checksum, range or calendar validation are left unchanged, as
    are a card's first digit, a phone's country prefix, and an email's top-level domain and non-ASCII letters. Dates
    preserve the digit counts of the day and month, and whether they fall after the 12th, in May or on a leap day. Null
    text stays null.

    In up to 10% of cases, part of a card combined with adjacent four-digit numbers also passes the checksum. The last
    four groups are then treated as the card, unless they end in a year. A card followed by such numbers may therefore
    keep its leading groups, get an inconsistent pseudonym or fail to be restored.
    """
    if not key:
        raise ValueError("The key must not be empty")
    if not kinds or not set(kinds) <= set(KINDS):
        raise ValueError(f"Choose one or more kinds among {', '.join(KINDS)}")
    checksum_formats = [
        fmt for fmt in FORMATS if fmt.kind in kinds and fmt.kind in CHECKED_KINDS
    ]
    other_formats = [
        fmt for fmt in FORMATS if fmt.kind in kinds and fmt.kind not in CHECKED_KINDS
    ]

    def pseudonymise_part(part: Column) -> Column:
        replacement = when(
            part["value"] != "", _replace(part["value"], checksum_formats, key, inverse)
        )
        return struct(
            replacement.alias("own"),
            _with_pseudonyms(part["rest"], other_formats, key, inverse).alias("rest"),
        )

    def concat_parts(parts: Column) -> Column:
        texts = transform(
            parts,
            lambda part: concat_ws("", part["own"]["value"], part["rest"]["text"]),
        )
        matched_kinds = transform(
            parts,
            lambda part: concat(array(part["own"]["kind"]), part["rest"]["kinds"]),
        )
        full_text = when(text.isNotNull(), array_join(texts, ""))
        return struct(
            full_text.alias("text"),
            array_compact(flatten(matched_kinds)).alias("kinds"),
        )

    if not checksum_formats:
        return _with_pseudonyms(text, other_formats, key, inverse)
    return bind(
        transform(_split_at_valid_values(text, checksum_formats), pseudonymise_part),
        concat_parts,
    )


def pseudonymise(
    docs: DataFrame, key: str, kinds: Collection[str] = KINDS
) -> DataFrame:
    """Apply :func:`pseudonymised` to ``text``, keeping all rows and columns. Text without PII is unchanged."""
    return docs.withColumn("text", pseudonymised(col("text"), key, kinds)["text"])


def restore(docs: DataFrame, key: str, kinds: Collection[str] = KINDS) -> DataFrame:
    """Undo :func:`pseudonymise`, given the same key and kinds."""
    return docs.withColumn(
        "text", pseudonymised(col("text"), key, kinds, inverse=True)["text"]
    )


def _combined_pattern(formats: Sequence[PiiFormat]) -> str:
    return f"{BEFORE_VALUE}(?:{'|'.join(fmt.pattern for fmt in formats)}){AFTER_VALUE}"


def _with_pseudonyms(
    text: Column, formats: Sequence[PiiFormat], key: str, inverse: bool
) -> Column:
    """Replace matches from left to right, returning the new ``text`` and the ``kinds`` of the valid matches."""
    if not formats:
        return struct(text.alias("text"), array().cast("array<string>").alias("kinds"))
    pattern = _combined_pattern(formats)

    def rebuild_text(replacements: Column) -> Column:
        new_text = when(
            size(replacements) > 0,
            interleave(split(text, pattern), replacements["value"]),
        ).otherwise(text)
        return struct(
            new_text.alias("text"), array_compact(replacements["kind"]).alias("kinds")
        )

    # Cheap pre-filter: every format contains a digit or "@", and a lot of prose has neither.
    matches = when(
        text.rlike("[0-9@]"), regexp_extract_all(text, lit(pattern), 0)
    ).otherwise(array())
    return bind(
        transform(matches, lambda value: _replace(value, formats, key, inverse)),
        rebuild_text,
    )


def _split_at_valid_values(text: Column, formats: Sequence[PiiFormat]) -> Column:
    """Split text into parts, each a valid ``value`` and the ``rest`` up to the next. The first part's value is empty.

    The text is first split at the start of every candidate, so candidate ``i`` begins segment ``i + 1``.
    """
    lookahead = f"(?=({_combined_pattern(formats)})){IN_NO_OTHER_VALUE}"

    def make_part(value: Column, rest: Column) -> Column:
        return struct(value.alias("value"), rest.alias("rest"))

    def build_parts(candidates: Column, segments: Column) -> Column:
        def merge_segments(start: Column, end: Column) -> Column:
            value = coalesce(get(candidates, start), lit(""))
            span = array_join(
                F.slice(segments, start + 2, coalesce(end, size(candidates)) - start),
                "",
            )
            return make_part(value, substr(span, greatest(length(value), lit(1)) + 1))

        return bind(
            _resolve_overlaps(candidates, segments, formats),
            lambda selected: zip_with(
                concat(array(lit(-1)), selected), selected, merge_segments
            ),
        )

    # Prepend a space so that a candidate at position 0 still produces a leading segment.
    candidates_and_segments = array(
        regexp_extract_all(text, lit(lookahead), 1),
        split(concat(lit(" "), text), lookahead),
    )
    parts = bind(candidates_and_segments, lambda pair: build_parts(pair[0], pair[1]))
    return when(text.rlike(r"\d\d"), parts).otherwise(array(make_part(lit(""), text)))


def _resolve_overlaps(
    candidates: Column, segments: Column, formats: Sequence[PiiFormat]
) -> Column:
    """Return indices of valid, non-overlapping candidates, preferring the earliest except for a card's last four groups."""

    def is_valid(value: Column) -> Column:
        return _case_when(
            (_matches_format(value, fmt), fmt.read(value).isNotNull())
            for fmt in formats
        )

    def make_state(selected: Column, overlap: Column) -> Column:
        return struct(selected.alias("chosen"), overlap.alias("covered"))

    def update_state(acc: Column, i: Column) -> Column:
        value = candidates[i]
        segment = segments[i + 1]
        selected = acc["chosen"]
        overlap = acc["covered"]
        previous_index = try_element_at(selected, lit(-1))
        trailing_text = substr(
            array_join(F.slice(segments, i + 2, 5), ""), length(value) + 1, lit(6)
        )
        is_last_group = ~value.rlike(ENDS_IN_YEAR) & ~trailing_text.rlike(
            r"^[ -]\d{4}(?!\d)"
        )
        replaces_previous = (
            get(candidates, previous_index).rlike(r"^\d") & is_last_group
        )
        non_overlapping = when(overlap <= 0, selected).otherwise(
            F.slice(selected, 1, size(selected) - 1)
        )
        accept_state = make_state(
            concat(non_overlapping, array(i)), length(value) - length(segment)
        )
        skip_state = make_state(selected, overlap - length(segment))
        return when(
            ((overlap <= 0) | replaces_previous) & is_valid(value), accept_state
        ).otherwise(skip_state)

    indices = transform(candidates, lambda _, i: i)
    return aggregate(
        indices, make_state(array().cast("array<int>"), lit(0)), update_state
    )["chosen"]


def _matches_format(value: Column, fmt: PiiFormat) -> Column:
    return value.rlike(f"^(?:{fmt.pattern})$")


def _case_when(cases: Iterable[tuple[Column, Column]]) -> Column:
    first, *rest = cases
    return reduce(lambda acc, case: acc.when(*case), rest, when(*first))


def _replace(
    value: Column, formats: Sequence[PiiFormat], key: str, inverse: bool
) -> Column:
    """Return a struct of the pseudonymised ``value`` and its ``kind``. Invalid values pass through with a null kind."""

    def apply_format(format_index: Column) -> Column:
        def dispatch(build_expr: Callable[[PiiFormat], Column]) -> Column:
            return _case_when(
                (format_index == i, build_expr(fmt)) for i, fmt in enumerate(formats)
            )

        def render(permuted: Column) -> Column:
            pseudonym = when(
                permuted.isNotNull(), dispatch(lambda fmt: fmt.write(value, permuted))
            ).otherwise(value)
            return struct(
                pseudonym.alias("value"), when(permuted.isNotNull(), kind).alias("kind")
            )

        kind = dispatch(lambda fmt: lit(fmt.kind))
        bounded_values = dispatch(lambda fmt: fmt.read(value))
        return bind(
            bind(
                bounded_values,
                lambda parsed: permute(parsed, concat_ws("|", lit(key), kind), inverse),
            ),
            render,
        )

    format_cases = (
        (_matches_format(value, fmt), lit(i)) for i, fmt in enumerate(formats)
    )
    return bind(_case_when(format_cases), apply_format)
