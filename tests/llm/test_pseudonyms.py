"""Every number, date, address and key in these tests is synthetic or a published test value."""

import re
from datetime import date, datetime, timedelta
from ipaddress import IPv4Address
from itertools import product

import pytest
from pyspark.sql.functions import col, lit

from logweir.llm.corpus import read_documents
from logweir.llm.feistel import permute
from logweir.llm.pseudonyms import pseudonymise
from logweir.llm.queries import pseudonymised_texts
from tests.compare import evaluate, frame, tuples
from tests.llm.made_up import documents, edge_case_rows
from tests.plan_text import physical_plan

KEY = "made-up key"
DATES = {
    "2024-02-29": "%Y-%m-%d",
    "29.02.2024": "%d.%m.%Y",
    "02/29/2024": "%m/%d/%Y",
    "29/02/2024": "%d/%m/%Y",
    "February 29, 2024": "%B %d, %Y",
    "29 February 2024": "%d %B %Y",
}
VALID = {
    "card": [
        "4111111111111111",
        "4111 1111 1111 1111",
        "4111-1111-1111-1111",
        "3782 822463 10005",
    ],
    "iban": [
        "GB82WEST12345698765432",
        "GB82 WEST 1234 5698 7654 32",
        "DE89370400440532013000",
    ],
    "phone": ["+1 (212) 555-0147", "212-555-0147", "+12125550147", "+44 20 7946 0958"],
    "ssn": ["123-45-6789", "665-01-0001", "899-99-9999"],
    "ip": ["192.0.2.77", "255.255.255.255"],
    "email": ["Jo.Doe+81@mail.example.com"],
    "date": list(DATES),
}
INVALID = [
    *(
        "4111111111111112",
        "x4111111111111111",
        "0.4111111111111111",
        "GB83WEST12345698765432",
    ),
    *(
        "000-45-6789",
        "666-45-6789",
        "123-00-6789",
        "256.1.1.1",
        "1.2.3.4.5",
        "+1 555 0147 12",
    ),
    *(
        "2023-02-29",
        "1899-12-31",
        "13/13/2020",
        "April 31, 2020",
        "version 2.0",
        "a@b",
        "1234",
    ),
]


def rewritten(spark, texts, key=KEY, **options) -> dict:
    return evaluate(spark, pseudonymise(col("value"), key, **options), texts)


def digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def passes_luhn(card: str) -> bool:
    weighted = (int(digit) * (1 + i % 2) for i, digit in enumerate(digits(card)[::-1]))
    return sum(sum(divmod(value, 10)) for value in weighted) % 10 == 0


@pytest.fixture(scope="module")
def pseudonyms(spark):
    kinds = {f"({value}).": kind for kind, values in VALID.items() for value in values}
    results = rewritten(spark, kinds)
    assert {text: result["kinds"] for text, result in results.items()} == {
        text: [kind] for text, kind in kinds.items()
    }
    return {text[1:-2]: result["text"][1:-2] for text, result in results.items()}


def test_pseudonyms_change_values_and_preserve_format(pseudonyms):
    def to_format_mask(value: str) -> str:
        return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub("[0-9]", "0", value)))

    for value, pseudonym in pseudonyms.items():
        assert pseudonym != value
        assert "February" in value or to_format_mask(pseudonym) == to_format_mask(value)


def test_pseudonyms_pass_validation(pseudonyms):
    assert all(passes_luhn(pseudonyms[card]) for card in VALID["card"])
    for iban in (pseudonyms[value].replace(" ", "") for value in VALID["iban"]):
        assert (
            int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
        )
    assert all(IPv4Address(pseudonyms[address]) for address in VALID["ip"])


def test_pseudonyms_are_consistent_across_formats(pseudonyms):
    for variants in (VALID["card"][:3], VALID["iban"][:2], VALID["phone"][:3]):
        assert len({digits(pseudonyms[value])[-10:] for value in variants}) == 1
    assert (
        len({datetime.strptime(pseudonyms[day], fmt) for day, fmt in DATES.items()})
        == 1
    )


def test_reversing_pseudonyms_requires_the_original_key(spark, pseudonyms):
    values = [value for value in pseudonyms if value != "29/02/2024"]
    text = "; ".join(pseudonyms[value] for value in values)
    assert rewritten(spark, [text], inverse=True)[text]["text"] == "; ".join(values)
    wrong_key_text = rewritten(spark, [text], "another key", inverse=True)[text]["text"]
    assert set(wrong_key_text.split("; ")).isdisjoint(values)


def test_invalid_identifiers_are_unchanged(spark):
    assert rewritten(spark, INVALID) == {
        text: {"text": text, "kinds": []} for text in INVALID
    }


def test_distinct_dates_in_long_text_get_distinct_pseudonyms(spark):
    days = [
        str(date(1900, 1, 1) + timedelta(days=offset))
        for offset in range(0, 73_049, 46)
    ]
    text = "T10:00 é\n".join(days)
    actual = rewritten(spark, [text])[text]["text"].split("T10:00 é\n")
    assert len({date.fromisoformat(day) for day in actual}) == len(days)


def test_feistel_network_is_a_permutation(spark):
    domain = [
        list(combination) for combination in product(range(3), range(7), range(10))
    ]
    permuted = permute(col("digits"), lit([3, 7, 10]), KEY, lit("tweak")).alias(
        "permuted"
    )
    rows = tuples(
        frame(spark, zip(domain), "digits ARRAY<INT>").select("digits", permuted)
    )
    assert sorted(new for _, new in rows) == domain
    assert sum(old == new for old, new in rows) < 8


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd", "none"])
def test_rows_without_identifiers_pass_through(spark, rows):
    docs = documents(spark, rows)
    result_df = docs.withColumn("text", pseudonymise(col("text"), KEY)["text"])
    assert sorted(tuples(result_df), key=repr) == sorted(tuples(docs), key=repr)


def test_replaces_all_sample_identifiers_and_preserves_other_text(spark, sample_dir):
    pii_pattern = re.compile(
        r"\S+@\S+|\b\d{16}\b|\(\d{3}\) \d{3}-\d{4}|\b\d+\.\d+\.\d+\.\d+\b"
    )
    originals = dict(tuples(read_documents(spark, sample_dir).select("doc_id", "text")))
    report_df = pseudonymised_texts(spark, sample_dir)
    assert not re.search("Python|Exchange", physical_plan(report_df))
    for doc_id, text, replaced_count, *counts_by_kind in tuples(report_df):
        matches = pii_pattern.findall(originals[doc_id])
        identifiers = [
            value for value in matches if not value.isdigit() or passes_luhn(value)
        ]
        assert replaced_count == sum(counts_by_kind) == len(identifiers)
        assert not any(value in text for value in identifiers)
        assert pii_pattern.sub("", text) == pii_pattern.sub("", originals[doc_id])
