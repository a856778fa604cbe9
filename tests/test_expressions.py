"""Tests for the timestamp, payload and JSON helpers and the registered SQL functions."""

from datetime import date, datetime

import pytest

from ledgerloom.functions import payloads, times
from ledgerloom.functions.expressions import literal, tier_label
from ledgerloom.functions.json_text import parse_json_object, extract_json_value
from ledgerloom.functions.sql_functions import register_sql_functions
from tests.support.records import MAX_DECIMAL_38, address, call_data


@pytest.fixture
def evaluate(spark):
    return lambda sql: spark.sql(f"SELECT {sql}").first()[0]


def binary(data: bytes) -> str:
    return f"X'{data.hex()}'"


@pytest.mark.parametrize(
    "value",
    [
        None,
        True,
        -3,
        0.1,
        "it's a \\ back\nslash",
        date(1, 1, 1),
        datetime(2024, 2, 29, 23, 30),
    ],
)
def test_literal_round_trips(evaluate, value):
    assert evaluate(literal(value)) == value


def test_tier_label_applies_thresholds(evaluate):
    thresholds = [(1, "low"), (10, "high")]
    assert [
        evaluate(tier_label(x, thresholds, "none"))
        for x in ("0", "1", "10", "int(NULL)")
    ] == [
        "none",
        "low",
        "high",
        None,
    ]
    assert evaluate(tier_label("10", thresholds, inclusive=False)) == "low"


def test_time_helpers_ignore_session_timezone_transitions(evaluate):
    before = literal(datetime(2024, 2, 29, 22, 30, 59, 9))
    after = literal(datetime(2024, 3, 1, 1))
    assert evaluate(times.truncate_to_minute(before)) == datetime(2024, 2, 29, 22, 30)
    assert evaluate(times.truncate_to_hour(before)) == datetime(2024, 2, 29, 22)
    assert evaluate(times.month_of(before)) == date(2024, 2, 1)
    assert evaluate(times.seconds_between(before, after)) == 8_940
    assert evaluate(times.seconds_between(after, before)) == -8_940
    assert evaluate(times.from_epoch(times.to_epoch(after))) == datetime(2024, 3, 1, 1)
    assert evaluate(times.from_epoch(str(2**32))) is None


@pytest.mark.parametrize(
    "number", [0, 2**63, 2**64, MAX_DECIMAL_38, MAX_DECIMAL_38 + 1, 2**128, 2**256 - 1]
)
def test_amount_argument_is_null_beyond_38_digits(evaluate, number):
    data = binary(call_data("0x01020304", address(9), number))
    assert evaluate(payloads.decode_amount_argument(data, 1)) == (
        number if number <= MAX_DECIMAL_38 else None
    )


def test_truncated_call_data_arguments_are_null(evaluate):
    data = binary(call_data("0x01020304", address(9)) + b"\x01")
    assert evaluate(payloads.decode_address_argument(data, 0)) == address(9)
    assert evaluate(payloads.decode_address_argument(data, 1)) is None
    assert evaluate(payloads.decode_amount_argument(data, 1)) is None


@pytest.mark.parametrize(
    "data", [b"", b"\0\0", b"\0\x01\0\x10\0", b"\xe2\0\0\xff", b"\x10\x01"]
)
def test_unpadded_length_and_calldata_gas(evaluate, data):
    assert evaluate(payloads.unpadded_length(binary(data))) == len(data.strip(b"\0"))
    assert evaluate(payloads.calldata_gas(binary(data))) == sum(
        16 if byte else 4 for byte in data
    )


# These inputs are synthetic and intentionally invalid.
@pytest.mark.parametrize(
    "text",
    [
        '{"a":"1"',
        '{"a":"1"}}',
        '{"a":"1"} x',
        '{"a":"1"},{}',
        '[{"a":"1"}]',
        "{'a':'1'}",
        '{"a":1}',
        "",
    ],
)
def test_json_extraction_requires_valid_object_with_string_field(evaluate, text):
    def extract_field(raw_json: str) -> str | None:
        return evaluate(
            extract_json_value(
                f"{parse_json_object(literal(raw_json), {'a': 'variant'})}.a"
            )
        )

    assert extract_field(' {"b": [{}], "a": "1"} ') == "1"
    assert extract_field(text) is None


def test_registered_functions_are_callable_from_sql(spark, evaluate):
    register_sql_functions(spark)
    assert (
        evaluate("explorer_url('alder', '0x1')") == "https://alder.example/address/0x1"
    )
    assert evaluate("explorer_tx_url('alder', '0x2')") == "https://alder.example/tx/0x2"
    assert evaluate("html_link('/?a&b', '<i>')") == '<a href="/?a&amp;b">&lt;i&gt;</a>'
    assert evaluate("token_units(raw_amount('2500'), 3)") == 2.5
    assert evaluate("array(native_symbol('birch'), native_symbol('rowan'))") == [
        "ALD",
        None,
    ]
    assert evaluate("method_selector(X'A9059CBB00')") == "0xa9059cbb"
    assert evaluate("calldata_gas(X'0001')") == 20
