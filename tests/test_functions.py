"""Tests for scalar column functions. All tax IDs are synthetic."""

import re
import unicodedata
from datetime import date
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rateio.functions import money, months, tax_ids, text

CASES = {
    "text_key": (
        text.text_key,
        "string",
        {
            None: "",
            "  São\t joão ": "SAO JOAO",
            "1º andar": "1O ANDAR",
            "1° andar": "1 ANDAR",
            "A – B": "A B",
            "A - B": "A - B",
            "– A": " A",
            "straße": "STRAE",
            "oﬁcina": "OFICINA",
            "a\xa0b": "A B",
            "Łódź": "ODZ",
            "東京": "",
            "\x1fa\x1c\x1db\x85": "A B",
        },
    ),
    "trimmed": (
        text.trimmed,
        "string",
        {None: "", "\xa0\t a  b\n\N{IDEOGRAPHIC SPACE}": "a  b", " ": ""},
    ),
    "label_value": (
        text.label_value,
        "string",
        {
            "Período: a 10:30 ": "a 10:30",
            "Período 07/2025": "Período 07/2025",
            "Período:": "",
            "a\nb: c": "c",
        },
    ),
    "safe_name": (
        text.safe_name,
        "string",
        {
            "A/B": "A_B",
            "A:*?B": "A_B",
            "A\\B": "A_B",
            " a \xa0 b ": "a b",
            "  ": "SEM_NOME",
            "Ação [1]": "Ação [1]",
        },
    ),
    "clean_tax_id": (
        tax_ids.clean_tax_id,
        "string",
        {
            None: "",
            "s/n": "",
            "000.000.001-00": "00000000100",
            "42": "00000000042",
            "123456789012": "123456789012",
            "12.5": "00000000125",
            "٤٢": "000000000٤٢",
            "²": "",
        },
    ),
    "tax_id_fault": (
        tax_ids.tax_id_fault,
        "string",
        {
            "00000000191": None,
            "00000000192": "check_digit",
            "00000000181": "check_digit",
            "": "missing",
            "77777777777": "repeated_digit",
            "123456789012": "shape",
            "000000000٤٢": "shape",
        },
    ),
    "parse_amount": (
        money.parse_amount,
        "string",
        {
            None: 0,
            "": 0,
            "R$ 1.234,56": Decimal("1234.56"),
            "300.25": Decimal("300.25"),
            "1.234": Decimal("1.234"),
            "1,234.56": Decimal("1.23456"),
            "1.234.567": 0,
            "1,2,3": 0,
            "-R$ 5,00": -5,
            "(5,00)": 0,
            "r$ 5": 0,
            "R$\xa05,50": Decimal("5.5"),
            "1 000,5": Decimal("1000.5"),
            "1e3": 1000,
            ",5": Decimal("0.5"),
            "-0,0000005": Decimal("-0.000001"),
            "1e18": 0,
            "1e-999999999": 0,
            "٤٢": 0,
        },
    ),
    "amount_outcome": (
        money.amount_outcome,
        "string",
        {
            None: "missing",
            " R$\t": "missing",
            "0": "parsed",
            "0e400": "parsed",
            "inf": "invalid",
            "1e18": "invalid",
            ",": "invalid",
            "1f": "invalid",
            "999999999999999999": "parsed",
        },
    ),
    "format_brl": (
        money.format_brl,
        "decimal(34, 6)",
        {
            Decimal(0): "R$ 0,00",
            Decimal("1234567.5"): "R$ 1.234.567,50",
            Decimal(-5): "R$ -5,00",
            Decimal("0.125"): "R$ 0,12",
            Decimal("2.675"): "R$ 2,68",
        },
    ),
    "month_after": (
        months.month_after,
        "date",
        {
            date(2025, 6, 20): date(2025, 7, 1),
            date(2025, 1, 31): date(2025, 2, 1),
            date(2025, 12, 31): date(2026, 1, 1),
        },
    ),
    "month_label": (months.month_label, "date", {date(2026, 1, 1): "01-2026"}),
    "month_name": (
        months.month_name,
        "date",
        {date(2026, 3, 1): "Março", date(2026, 12, 1): "Dezembro"},
    ),
}


def evaluate(spark, function, data_type: str, values) -> dict:
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return dict(df.select("value", function("value")).collect())


def reference_text_key(value: str) -> str:
    ascii_text = "".join(
        filter(str.isascii, unicodedata.normalize("NFKD", value.strip()))
    )
    return re.sub(r"\s+", " ", ascii_text).upper()


@pytest.mark.parametrize("name", CASES)
def test_known_values(spark, name):
    function, data_type, expected = CASES[name]
    assert evaluate(spark, function, data_type, expected) == expected


def test_text_key_matches_reference_for_all_decomposable_characters(spark):
    values = [
        f"a{character}b"
        for character in map(chr, range(0x20000))
        if unicodedata.decomposition(character)
    ]
    assert evaluate(spark, text.text_key, "string", values) == {
        value: reference_text_key(value) for value in values
    }


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.text(st.characters(max_codepoint=0x3000), max_size=12),
        min_size=100,
        max_size=100,
    )
)
def test_text_key_matches_reference_for_arbitrary_text(spark, values):
    assert evaluate(spark, text.text_key, "string", values) == {
        value: reference_text_key(value) for value in values
    }


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.decimals(-(10**15), 10**15, places=2), min_size=50, max_size=50))
def test_formatted_amounts_round_trip_exactly(spark, amounts):
    round_trip = evaluate(
        spark,
        lambda value: money.parse_amount(money.format_brl(value)),
        "decimal(24, 6)",
        amounts,
    )
    assert round_trip == {amount: amount for amount in amounts}


def test_month_and_year_overrides_apply_independently(spark):
    overrides = [(None, None), (3, None), (None, 2030), (13, 2030), (3, 2019)]
    df = spark.createDataFrame(overrides, "month INT, year INT")
    month = months.benefit_month(
        F.lit(date(2025, 12, 5)), F.col("month"), F.col("year")
    )
    assert [row[0] for row in df.select(month).collect()] == [
        date(2026, 1, 1),
        date(2026, 3, 1),
        date(2030, 1, 1),
        date(2030, 1, 1),
        date(2026, 3, 1),
    ]
