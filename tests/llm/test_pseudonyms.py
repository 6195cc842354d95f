"""Test that pseudonyms are format-preserving, consistent and reversible only with the key. All values are synthetic."""

import re
from datetime import date

import pytest
from hypothesis import given
from hypothesis import strategies as st

from haulcast.llm import jobs
from haulcast.llm.corpus import read_documents
from haulcast.llm.feistel import FeistelCipher
from haulcast.llm.personal_formats import iban_check_digits, luhn_check_digit
from haulcast.llm.pseudonyms import pseudonymise, pseudonymise_text
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    create_empty_documents_df,
    create_edge_case_documents_df,
)
from tests.support import session_settings, collect_sorted_rows

KEY = b"a key made up for the tests"
PII_TYPE_BY_VALUE = {
    "4111 1111 1111 1111": "card",
    "378282246310005": "card",
    "DE89 3704 0044 0532 0130 00": "iban",
    "GB82WEST12345698765432": "iban",
    "+1 (415) 555-0132": "phone",
    "415-555-0132": "phone",
    "+49 30 901820": "phone",
    "219-09-9999": "ssn",
    "203.0.113.7": "ip_address",
    "Jo.Doe7@example.com": "email",
    "1987-06-05": "date",
    "05.06.1987": "date",
    "06/05/1987": "date",
}


def pseudonymize_text(text: str, key: bytes = KEY) -> str:
    return pseudonymise_text(text, FeistelCipher(key))[0]


def shape(text: str) -> str:
    return re.sub(r"\d", "0", re.sub("[a-z]", "a", re.sub("[A-Z]", "A", text)))


@pytest.mark.parametrize("size", [1, 2, 10, 97, 1_000])
def test_cipher_permutes_entire_domain(size):
    assert sorted(
        FeistelCipher(KEY).number(value, size, "t") for value in range(size)
    ) == [*range(size)]


@given(st.integers(0, 10**40), st.integers(1, 10**40))
def test_inverse_cipher_restores_original_value(value, domain_margin):
    encrypted = FeistelCipher(KEY).number(value, value + domain_margin, "t")
    assert (
        FeistelCipher(KEY, inverse=True).number(encrypted, value + domain_margin, "t")
        == value
    )


@pytest.mark.parametrize("value", PII_TYPE_BY_VALUE)
def test_pseudonym_preserves_format_and_round_trips(value):
    text, spans = pseudonymise_text(f"é, then {value}. End", FeistelCipher(KEY))
    assert spans == [(PII_TYPE_BY_VALUE[value], 8, 8 + len(value))]
    assert value not in text and shape(text) == shape(f"é, then {value}. End")
    assert (
        pseudonymise_text(text, FeistelCipher(KEY, inverse=True))[0]
        == f"é, then {value}. End"
    )
    assert pseudonymize_text(value, KEY[::-1]) != pseudonymize_text(value)


def test_pseudonyms_have_valid_checksums_and_ranges():
    card = pseudonymize_text("4111111111111111")
    iban = pseudonymize_text("GB82WEST12345698765432")
    assert card[0] == "4" and card[-1] == luhn_check_digit(card[:-1])
    assert iban[:4] == "GB" + iban_check_digits("GB", iban[4:])
    assert all(
        int(octet) < 256 for octet in pseudonymize_text("203.199.113.250").split(".")
    )


def test_pseudonyms_are_consistent_across_formats():
    assert pseudonymize_text("4111-1111-1111-1111").replace(
        "-", ""
    ) == pseudonymize_text("4111111111111111")
    international, national = (
        re.sub(r"\D", "", pseudonymize_text(phone))
        for phone in ("+1 (415) 555-0132", "415.555.0132")
    )
    assert international == f"1{national}"
    assert pseudonymize_text("JO@Example.com").lower() == pseudonymize_text(
        "jo@example.com"
    )
    pseudonym_date = date.fromisoformat(pseudonymize_text("1987-06-15"))
    assert (
        pseudonymize_text("15 June 1987")
        == f"{pseudonym_date.day} {pseudonym_date:%B %Y}"
    )
    assert (
        pseudonymize_text("Jun 15, 1987")
        == f"{pseudonym_date:%b} {pseudonym_date.day}, {pseudonym_date:%Y}"
    )
    assert pseudonymize_text("1987-06-15T10:00") == f"{pseudonym_date}T10:00"


@pytest.mark.parametrize(
    "text",
    [
        "4111 1111 1111 1112",
        "DE88 3704 0044 0532 0130 00",
        "666-12-3456",
        "300.1.2.3 and 1.2.3.4.5",
        "2023-02-30",
        "version 4.0. in 1999, 12345 items at 3.14159",
    ],
)
def test_invalid_values_are_unchanged(text):
    assert pseudonymise_text(text, FeistelCipher(KEY)) == (text, [])


def test_detects_all_adjacent_pii_values():
    text = "+1 (269) 555-3296 4111111111111111 10.1.2.3 2020 4111 1111 1111 1111"
    pii_types = [
        pii_type for pii_type, _, _ in pseudonymise_text(text, FeistelCipher(KEY))[1]
    ]
    assert pii_types == ["phone", "card", "ip_address", "card"]


def test_pseudonyms_are_consistent_across_partitions(spark):
    texts = [f"text {number}\nmail jo@example.com" for number in range(9)]
    rows = pseudonymise(create_documents_df(spark, texts), KEY).collect()
    assert {row.text[slice(*row.pii_spans[0][1:])] for row in rows} == {
        pseudonymize_text("jo@example.com")
    }


def test_sample_corpus_round_trips_and_leaks_no_contact_details(spark, small_dir):
    with session_settings(spark, {jobs.PSEUDONYM_KEY_SETTING: KEY.decode()}):
        result_df = jobs.pseudonymised_documents(spark, small_dir)
    original_rows = collect_sorted_rows(
        read_documents(spark, small_dir), "doc_id", "text"
    )
    assert (
        collect_sorted_rows(
            pseudonymise(result_df, KEY, restore=True), "doc_id", "text"
        )
        == original_rows
    )
    pii_pattern = re.compile(
        r"[\w.]+@\w+|\(\d{3}\) 555-\d{4}|\d+\.\d+\.\d+\.\d+", re.ASCII
    )
    for (_, original), (_, pseudonymised, pii_count) in zip(
        original_rows, collect_sorted_rows(result_df, "doc_id", "text", "n_pii")
    ):
        assert not any(
            value in pseudonymised for value in pii_pattern.findall(original)
        )
        assert (original != pseudonymised) == (pii_count > 0)


def test_edge_case_rows_pass_through_unchanged(spark):
    edge_case_df = create_edge_case_documents_df(spark)
    result_df = pseudonymise(edge_case_df, KEY)
    assert result_df.columns == [*edge_case_df.columns, "pii_spans"]
    assert collect_sorted_rows(result_df.drop("pii_spans")) == collect_sorted_rows(
        edge_case_df
    )
    assert collect_sorted_rows(result_df, "pii_spans") == [([],)] * len(EDGE_CASE_ROWS)
    assert pseudonymise(create_empty_documents_df(spark), KEY).collect() == []
    with pytest.raises(ValueError, match="key"):
        pseudonymise(edge_case_df, b"short")
