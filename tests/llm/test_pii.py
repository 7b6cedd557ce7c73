"""Tests that pseudonyms preserve format, validity and linkability, and are reversible with the key.

All identifiers, addresses and keys in this file are synthetic test data.
"""

import re
from datetime import datetime
from ipaddress import IPv4Address
from itertools import product

import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpora import create_corpus_df, make_edge_case_rows
from twinsift.llm.pii import (
    make_date_format,
    feistel,
    pseudonymize,
    pseudonymize_column,
)

SECRET_KEY = "a key for tests"


def extract_digits(value):
    return re.sub(r"\D", "", value)


def passes_luhn(value):
    digits = map(int, reversed(extract_digits(value)))
    return (
        sum(sum(divmod(digit << i % 2, 10)) for i, digit in enumerate(digits)) % 10 == 0
    )


def is_iban(value):
    symbols = (value[4:] + value[:4]).replace(" ", "")
    return int("".join(str(int(symbol, 36)) for symbol in symbols)) % 97 == 1


def make_pattern_validator(pattern):
    return re.compile(pattern).fullmatch


def make_date_validator(date_format):
    return lambda value: 1900 <= datetime.strptime(value, date_format).year < 2100


IDENTIFIER_VALIDATORS = {
    "4111111111111111": passes_luhn,
    "4111 1111 1111 1111": passes_luhn,
    "3782-822463-10005": passes_luhn,
    "3056 930902 5904": passes_luhn,
    "BE68 5390 0754 7034": is_iban,
    "MT84 MALT 0110 0001 2345 MTLC AST0 01S": is_iban,
    "DE89 3704 0044 0532 0130 00": is_iban,
    "GB82WEST12345698765432": is_iban,
    "123-45-6789": make_pattern_validator(
        r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}"
    ),
    "899-99-9999": make_pattern_validator(
        r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}"
    ),
    "192.0.2.255": IPv4Address,
    "+1 (017) 555-7713": make_pattern_validator(r"\+1 \(\d{3}\) \d{3}-\d{4}"),
    "017.555.7713": make_pattern_validator(r"\d{3}\.\d{3}\.\d{4}"),
    "1-017-555-7713": make_pattern_validator(r"1-\d{3}-\d{3}-\d{4}"),
    "+49 30 1234567": make_pattern_validator(r"\+49 \d\d \d{7}"),
    "+353 1 5550123": make_pattern_validator(r"\+353 \d \d{7}"),
    "Jo.81@mail.example.com": make_pattern_validator(
        r"[A-Z][a-z]\.\d\d@mail\.example\.com"
    ),
    "señor+x@example.org": make_pattern_validator(
        r"[a-z]{2}ñ[a-z]{2}\+[a-z]@example\.org"
    ),
    f'token = "{"0123456789abcdef" * 2}': make_pattern_validator(
        r'token = "[0-9a-f]{32}'
    ),
    f'TOKEN = "{"0123456789ABCDEF" * 2}': make_pattern_validator(
        r'TOKEN = "[0-9A-F]{32}'
    ),
    "2000-02-29": make_date_validator("%Y-%m-%d"),
    "29.02.2000": make_date_validator("%d.%m.%Y"),
    "02/29/2000": make_date_validator("%m/%d/%Y"),
    "2000/02/29": make_date_validator("%Y/%m/%d"),
    "29 February 2000": make_date_validator("%d %B %Y"),
    "May 3, 1980": make_date_validator("%B %d, %Y"),
    "1900-01-01": make_date_validator("%Y-%m-%d"),
    "2099-12-31": make_date_validator("%Y-%m-%d"),
}
NON_PII_TEXT = (
    "4111111111111112, 666-12-3456, 300.1.2.3, 1.2.3.4.5, 2001-02-29, 1850-01-01, version 2.0, "
    f"DE88 3704 0044 0532 0130 00, x4111111111111111, {'9' * 5000}, @home, 12345, {'ab12' * 10}"
)


def pseudonymize_texts(spark, texts, **options):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    result_col = pseudonymize_column(col("text"), **{"key": SECRET_KEY, **options})
    return [row[0] for row in df.select(result_col).collect()]


@pytest.fixture(scope="module")
def pseudonyms(spark):
    results = pseudonymize_texts(
        spark, [f"See {value}. End" for value in IDENTIFIER_VALIDATORS]
    )
    assert {row.n_pseudonyms for row in results} == {1}
    return {value: row.text[4:-5] for value, row in zip(IDENTIFIER_VALIDATORS, results)}


def test_feistel_network_permutes_mixed_radix_domain(spark):
    domain = [list(symbols) for symbols in product(range(3), range(10), range(7))]
    df = spark.createDataFrame([(symbols,) for symbols in domain], "symbols array<int>")
    permuted_df = df.select(feistel(df.symbols, lit([3, 10, 7]), SECRET_KEY))
    outputs = [row[0] for row in permuted_df.collect()]
    assert sorted(outputs) == domain
    assert sum(output == symbols for output, symbols in zip(outputs, domain)) < 8


@pytest.mark.parametrize("value", IDENTIFIER_VALIDATORS)
def test_pseudonym_is_different_valid_value_in_same_format(pseudonyms, value):
    assert pseudonyms[value] != value
    assert IDENTIFIER_VALIDATORS[value](pseudonyms[value])
    assert re.sub(r"\w+", "", pseudonyms[value]) == re.sub(r"\w+", "", value)


def test_pseudonyms_are_consistent_across_formats(pseudonyms):
    assert (
        extract_digits(pseudonyms["4111 1111 1111 1111"])
        == pseudonyms["4111111111111111"]
    )
    assert extract_digits(pseudonyms["+1 (017) 555-7713"])[1:] == extract_digits(
        pseudonyms["017.555.7713"]
    )
    year, month, day = pseudonyms["2000-02-29"].split("-")
    assert pseudonyms["29.02.2000"] == f"{day}.{month}.{year}"
    assert pseudonyms["02/29/2000"] == f"{month}/{day}/{year}"
    long_form_date = datetime.strptime(pseudonyms["29 February 2000"], "%d %B %Y")
    assert long_form_date == datetime.fromisoformat(pseudonyms["2000-02-29"])
    assert extract_digits(pseudonyms["1-017-555-7713"]) == extract_digits(
        pseudonyms["+1 (017) 555-7713"]
    )
    assert (
        len({new.lower() for old, new in pseudonyms.items() if "token" in old.lower()})
        == 1
    )


def test_detects_identifiers_adjacent_to_other_words_and_values(spark, pseudonyms):
    cases = [
        ("{} BANK", ["BE68 5390 0754 7034"]),
        ("{} 12 times", ["BE68 5390 0754 7034"]),
        ("{} {}", ["BE68 5390 0754 7034", "4111 1111 1111 1111"]),
        ("{}-{}", ["192.0.2.255", "192.0.2.255"]),
        ("{}-{}", ["29.02.2000", "02/29/2000"]),
    ]
    actual = pseudonymize_texts(
        spark, [template.format(*values) for template, values in cases]
    )
    expected = [
        template.format(*map(pseudonyms.get, values)) for template, values in cases
    ]
    assert [row.text for row in actual] == expected


def test_custom_date_format_is_consistent_with_builtin_formats(spark, pseudonyms):
    [actual] = pseudonymize_texts(
        spark, ["29/02/2000"], formats=[make_date_format("dd/MM/yyyy")]
    )
    assert actual.text == pseudonyms["29.02.2000"].replace(".", "/")


def test_undo_restores_text_only_with_correct_key(spark):
    text = "; ".join([*IDENTIFIER_VALIDATORS, NON_PII_TEXT, "2020-05-06T07:08"])
    [pseudonymized] = pseudonymize_texts(spark, [text])
    assert pseudonymized.n_pseudonyms == len(IDENTIFIER_VALIDATORS) + 1
    assert NON_PII_TEXT in pseudonymized.text
    assert pseudonymize_texts(spark, [pseudonymized.text], undo=True)[0].text == text
    assert (
        pseudonymize_texts(spark, [pseudonymized.text], key="another", undo=True)[
            0
        ].text
        != text
    )


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_non_pii_rows_are_unchanged_and_plan_has_no_udf_or_shuffle(spark, rows):
    docs = create_corpus_df(spark, rows)
    pseudonymized_df = pseudonymize(docs, SECRET_KEY)
    assert pseudonymized_df.collect() == docs.collect()
    plan = pseudonymized_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Exchange", plan)
