"""All names, addresses and numbers in these tests are synthetic."""

import datetime as dt
import hashlib
import random
import re

import pytest
from pyspark.sql.functions import array, col, expr, lit

from foreglass.llm import queries
from foreglass.llm.feistel import bind, permute, bounded_value
from foreglass.llm.pseudonyms import pseudonymise, pseudonymised, restore
from foreglass.runtime import materialise_as_parquet
from tests.llm.corpora import EDGE_CASE_ROWS, documents, sort_rows
from tests.support import get_query_plan, read, collect_tuples

TEST_SECRET_KEY = "made up for the test"

VALID_IDENTIFIERS = {
    "4111111111111111": "card",
    "4111 1111 1111 1111": "card",
    "3782-822463-10005": "card",
    "DE89 3704 0044 0532 0130 00": "iban",
    "GB82WEST12345698765432": "iban",
    "de89 3704 0044 0532 0130 00": "iban",
    "123-45-6789": "ssn",
    "123 45 6789": "ssn",
    "+4915112345676": "phone",
    "+1 (536) 555-0362": "phone",
    "536.555.0362": "phone",
    "+49 30 1234567": "phone",
    "192.0.2.17": "ipv4",
    "2000-02-29": "date",
    "29.02.2000": "date",
    "02/29/2000": "date",
    "February 29, 2000": "date",
    "1 January 1900": "date",
    "3/4/1985": "date",
    "4.3.1985": "date",
    "03-04-1985": "date",
    "04 January 1985": "date",
    "4 Mar 1985": "date",
    "17 May 1985": "date",
    "4111111111111111@example.com": "email",
    "jo.81@mail7.example.com": "email",
    "JO.81@Mail7.example.com": "email",
    "josé@example.org": "email",
}
INVALID_IDENTIFIERS = [
    "4111111111111112",
    "x4111111111111111",
    "DE88 3704 0044 0532 0130 00",
    "666-45-6789",
    "123-00-6789",
    "256.1.1.1",
    "1.2.3.4.5",
    "1900-02-29",
    "31.04.2020",
    "version 2.0, 12345 of 2024",
    "me@home",
]


def shape(text):
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub("[0-9]", "9", text)))


def extract_digits(text):
    return re.sub(r"\D", "", text)


def passes_luhn(number):
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(number[::-1])
        )
        % 10
        == 0
    )


@pytest.fixture(scope="module")
def results(spark):
    docs = documents(
        spark,
        enumerate(
            f"See ({value})." for value in [*VALID_IDENTIFIERS, *INVALID_IDENTIFIERS]
        ),
    )
    rows = docs.select("text", pseudonymised(col("text"), TEST_SECRET_KEY)).collect()
    return {
        text[5:-2]: (result["text"][5:-2], result["kinds"]) for text, result in rows
    }


def test_feistel_network_is_an_invertible_keyed_permutation(spark):
    def apply_permutation(values, key, inverse=False):
        bounded_values = array(
            bounded_value(values[0], 0, 7),
            bounded_value(values[1], 0, 10, 15),
            bounded_value(values[2], 0, 3),
        )
        return bind(bounded_values, lambda bound: permute(bound, lit(key), inverse))

    df = spark.range(105).select(
        expr("array(int(id % 7), int(10 + id % 5), int(id % 3))").alias("old")
    )
    df = df.withColumns(
        {
            "new": apply_permutation(col("old"), "a"),
            "other": apply_permutation(col("old"), "b"),
        }
    )
    original, permuted_a, permuted_b, restored = zip(
        *df.withColumn(
            "back", apply_permutation(col("new"), "a", inverse=True)
        ).collect()
    )
    assert (
        sorted(permuted_a) == sorted(permuted_b) == sorted(original)
        and restored == original
    )
    assert (
        sum(
            left == right
            for left, right in zip(original + permuted_b, permuted_a + permuted_a)
        )
        < 10
    )


def test_feistel_network_matches_python_reference(spark):
    def reference_permute(values, bounds):
        for round_index in range(10):
            unchanged_half = ",".join(
                str(value) for i, value in enumerate(values) if (i + round_index) % 2
            )
            for i, (low, high) in list(enumerate(bounds))[round_index % 2 :: 2]:
                seed = f"{TEST_SECRET_KEY}|{','.join(f'{low}-{high}' for low, high in bounds)}|{round_index}|{unchanged_half}|{i}"
                shift = int(hashlib.sha256(seed.encode()).hexdigest()[:15], 16)
                values[i] = low + (values[i] - low + shift) % (high - low)
        return values

    id_col = col("id")
    bounded_values = array(
        bounded_value(id_col % 7, 0, 7),
        bounded_value(id_col, 0, 10, 100),
        bounded_value(id_col + 97, 97, 200),
    )
    actual_df = spark.range(40).select(
        "id", bind(bounded_values, lambda bound: permute(bound, lit(TEST_SECRET_KEY)))
    )
    bounds = [[(0, 7), (0, 10) if n < 10 else (10, 100), (97, 200)] for n in range(40)]
    assert collect_tuples(actual_df) == [
        (n, reference_permute([n % 7, n, n + 97], bounds[n])) for n in range(40)
    ]


def test_replaces_only_valid_identifiers_and_preserves_format(results):
    for value, kind in VALID_IDENTIFIERS.items():
        pseudonym, kinds = results[value]
        assert kinds == [kind] and pseudonym != value
        assert shape(pseudonym) == shape(value) or "uary" in value
    assert [results[value] for value in INVALID_IDENTIFIERS] == [
        (value, []) for value in INVALID_IDENTIFIERS
    ]


def test_detects_identifiers_adjacent_to_numbers_or_words(spark):
    cases = [
        ("pay ", "BE68 5390 0754 7034", " 250 EUR"),
        ("", "AT61 1904 3002 3457 3201", " SEPA"),
        ("to ", "MT84 MALT 0110 0001 2345 MTLC AST0 01S", "."),
        ("since 2020 ", "4111 1111 1111 1111", ""),
        ("", "2223 0000 4840 0011", " 2027"),
    ]
    texts = [*("".join(parts) for parts in cases), *(value for _, value, _ in cases)]
    pseudonymised_df = materialise_as_parquet(
        pseudonymise(documents(spark, enumerate(texts)), TEST_SECRET_KEY), "hidden"
    )
    pseudonyms = dict(
        zip(
            texts,
            dict(collect_tuples(pseudonymised_df, "doc_id", "text")).values(),
            strict=True,
        )
    )
    for prefix, value, suffix in cases:
        assert (
            pseudonyms[value] != value
            and pseudonyms[prefix + value + suffix]
            == prefix + pseudonyms[value] + suffix
        )
    assert collect_tuples(
        restore(pseudonymised_df, TEST_SECRET_KEY), "doc_id", "text"
    ) == list(enumerate(texts))


def test_identifiers_after_random_numbers_and_codes_are_replaced_and_restored(
    spark, results
):
    rng = random.Random(0)
    card = "4111 1111 1111 1111"
    cases = [
        ("order 3456 ", card),
        ("ref AB12 ", card),
        *((f"{number} ", card) for number in range(3000, 3040)),
    ]
    for value in 6 * list(VALID_IDENTIFIERS):
        number, code = (
            rng.randrange(10**4, 10**5) // 10 ** rng.randint(0, 1),
            f"{rng.choice(['AB', 'DE'])}01",
        )
        cases.append(
            (
                rng.choice([f"order {number} ", f"ref {code} ", f"{code} {number} "]),
                value,
            )
        )
    cases += [("123 456 ", card), ("123 45 ", card)]
    texts = [*(prefix + value for prefix, value in cases), f"{card} {card} {card} 2027"]

    pseudonymised_df = materialise_as_parquet(
        pseudonymise(documents(spark, enumerate(texts)), TEST_SECRET_KEY), "hidden"
    )
    expected = [
        *(prefix + results[value][0] for prefix, value in cases),
        texts[-1].replace(card, results[card][0]),
    ]
    assert collect_tuples(pseudonymised_df, "doc_id", "text") == list(
        enumerate(expected)
    )
    assert collect_tuples(
        restore(pseudonymised_df, TEST_SECRET_KEY), "doc_id", "text"
    ) == list(enumerate(texts))


def test_card_pseudonyms_avoid_year_like_prefixes(spark):
    cards = [
        number
        for number in map(str, range(2223 * 10**12, 2223 * 10**12 + 1000))
        if passes_luhn(number)
    ]
    pseudonyms = collect_tuples(
        pseudonymise(documents(spark, enumerate(cards)), TEST_SECRET_KEY), "text"
    )
    assert {text[:2] for (text,) in pseudonyms} == set(map(str, range(21, 30))) and len(
        set(pseudonyms)
    ) == len(cards)


def test_pseudonyms_pass_validation_for_their_kind(results):
    for value, kind in VALID_IDENTIFIERS.items():
        normalised = re.sub("[ -]", "", results[value][0])
        if kind == "card":
            assert passes_luhn(normalised)
        if kind == "iban":
            assert (
                int(
                    "".join(
                        str(int(character, 36))
                        for character in normalised[4:] + normalised[:4]
                    )
                )
                % 97
                == 1
            )
    assert all(int(octet) < 256 for octet in results["192.0.2.17"][0].split("."))
    assert results["+49 30 1234567"][0].startswith("+49 ") and results[
        "josé@example.org"
    ][0].endswith(".org")


def test_pseudonyms_are_consistent_across_formats(results):
    pseudonyms = {value: pseudonym for value, (pseudonym, _) in results.items()}
    day = dt.date.fromisoformat(pseudonyms["2000-02-29"])
    assert pseudonyms["4111111111111111"] == extract_digits(
        pseudonyms["4111 1111 1111 1111"]
    )
    assert extract_digits(pseudonyms["+1 (536) 555-0362"]) == "1" + extract_digits(
        pseudonyms["536.555.0362"]
    )
    assert (
        pseudonyms["JO.81@Mail7.example.com"].lower()
        == pseudonyms["jo.81@mail7.example.com"]
    )
    assert (pseudonyms["29.02.2000"], pseudonyms["02/29/2000"]) == (
        f"{day:%d.%m.%Y}",
        f"{day:%m/%d/%Y}",
    )
    assert pseudonyms["February 29, 2000"] == f"{day:%B} {day.day}, {day.year}"
    assert (
        pseudonyms["de89 3704 0044 0532 0130 00"].upper()
        == pseudonyms["DE89 3704 0044 0532 0130 00"]
    )
    assert extract_digits(pseudonyms["123 45 6789"]) == extract_digits(
        pseudonyms["123-45-6789"]
    )
    date_formats = {
        "3/4/1985": "%m/%d/%Y",
        "4.3.1985": "%d.%m.%Y",
        "03-04-1985": "%m-%d-%Y",
        "4 Mar 1985": "%d %b %Y",
    }
    assert (
        len(
            {
                dt.datetime.strptime(pseudonyms[value], fmt)
                for value, fmt in date_formats.items()
            }
        )
        == 1
    )


def test_edge_case_rows_round_trip(spark):
    mixed_text = " and ".join(
        [
            *VALID_IDENTIFIERS,
            *INVALID_IDENTIFIERS,
            "2020-01-31T10:00",
            "+1 (208) 555-1177 4111111111111111",
        ]
    )
    rows = [
        *EDGE_CASE_ROWS,
        (20, mixed_text),
        (20, mixed_text),
        (21, f"{dict(EDGE_CASE_ROWS)[8]} {'7' * 50_000} {mixed_text}"),
    ]
    docs = documents(spark, rows)
    pseudonymised_df = materialise_as_parquet(
        pseudonymise(docs, TEST_SECRET_KEY), "hidden"
    )
    changed = set(collect_tuples(pseudonymised_df, "doc_id", "text")) - set(rows)
    assert pseudonymised_df.columns == docs.columns and sorted(
        doc_id for doc_id, _ in changed
    ) == [20, 21]
    assert not any(
        f" {value}" in f" {text}"
        for value in [*VALID_IDENTIFIERS, "2020-01-31"]
        for _, text in changed
    )
    assert collect_tuples(
        restore(pseudonymised_df, TEST_SECRET_KEY), "doc_id", "text"
    ) == sort_rows(rows)


def test_kind_selection_empty_table_and_invalid_arguments(spark):
    ((text,),) = collect_tuples(
        pseudonymise(
            documents(spark, [(1, "2000-02-29 123-45-6789")]), TEST_SECRET_KEY, ["ssn"]
        ),
        "text",
    )
    assert text.startswith("2000-02-29 ") and not text.endswith("123-45-6789")
    assert pseudonymise(documents(spark, []), TEST_SECRET_KEY, ["ssn"]).collect() == []
    for key, kinds in (
        ("", ["ssn"]),
        (TEST_SECRET_KEY, ["name"]),
        (TEST_SECRET_KEY, []),
    ):
        with pytest.raises(ValueError):
            pseudonymised(col("text"), key, kinds)


def test_query_replaces_all_injected_pii_without_python_udfs_or_shuffle(spark, tables):
    result = queries.pseudonymised_texts(spark, tables)
    original_texts = dict(
        zip(*read(tables, "documents").select(["doc_id", "text"]).to_pydict().values())
    )
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\b\d{16}\b|\(\d{3}\) \d{3}-\d{4}|\d+(?:\.\d+){3}"
    )
    for doc_id, text, n_replaced in collect_tuples(
        result, "doc_id", "text", "n_replaced"
    ):
        values = [
            value
            for value in pii_pattern.findall(original_texts[doc_id])
            if not value.isdigit() or passes_luhn(value)
        ]
        assert n_replaced == len(values) and not any(value in text for value in values)
        assert pii_pattern.sub("", text) == pii_pattern.sub("", original_texts[doc_id])
    assert not re.search("Python|Arrow|Exchange", get_query_plan(result))


def test_slash_separated_dates_get_unique_pseudonyms_and_round_trip(spark):
    days = spark.range(73_049, numPartitions=4).selectExpr(
        "date_add(DATE'1900-01-01', int(id)) AS day"
    )
    formatted_dates_expr = "array(date_format(day, 'MM/dd/yyyy'), if(day(day) > 12, date_format(day, 'dd/MM/yyyy'), NULL))"
    docs = days.selectExpr(
        f"explode(array_compact({formatted_dates_expr})) AS text"
    ).selectExpr("text", "text AS original")
    pseudonymised_df = materialise_as_parquet(
        pseudonymise(docs, TEST_SECRET_KEY), "dates"
    ).selectExpr("*", "text AS pseudonym")
    dates = restore(pseudonymised_df, TEST_SECRET_KEY).toArrow().to_pydict()
    assert dates["text"] == dates["original"] and sorted(dates["pseudonym"]) == sorted(
        dates["original"]
    )
    assert (
        sum(
            original == pseudonym
            for original, pseudonym in zip(dates["original"], dates["pseudonym"])
        )
        < 30
    )
