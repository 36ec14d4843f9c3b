"""Test number, timestamp, JSON and CSV parsing against Python's standard library. All malformed input is synthetic."""

from __future__ import annotations

import csv
import io
import json
from datetime import datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation, localcontext

from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ordermill.functions.parsing import parse_decimal, iso_time, whole_number
from ordermill.functions.times import (
    to_naive_utc,
    format_iso_timestamp,
    seconds_between,
    truncate_timestamp,
    timestamp_literal,
)
from ordermill.operators.csv_records import parse_lines
from ordermill.operators.documents import with_document
from ordermill.operators.events import (
    ORDER_COLUMNS,
    encode_orders,
    extract_orders,
    screen_events,
    validate_messages,
)
from ordermill.schemas import (
    CUSTOMERS_CSV,
    EVENTS,
    LINES,
    MESSAGES,
    ORDER_RECORD,
    PRICE,
)
from tests.awkward_tables import INVALID_TIMES, EDGE_CASE_DOCUMENTS
from tests.builders import (
    NOW,
    SOLD,
    to_multiset,
    make_event,
    make_df,
    message,
    make_payload,
)

LONGS = st.integers(-(2**63), 2**63 - 1)
DATETIMES = st.datetimes(datetime(2, 1, 1), datetime(9998, 12, 31))


def draw_examples(strategy: st.SearchStrategy, count: int = 400) -> list:
    """Generate a batch of Hypothesis examples so that a single Spark job can check them all."""
    examples = []

    @settings(
        max_examples=count,
        derandomize=True,
        database=None,
        deadline=None,
        phases=[Phase.generate],
    )
    @given(strategy)
    def collect_examples(value):
        examples.append(value)

    collect_examples()
    return examples


def evaluate_column_function(spark, function, values, data_type="string") -> dict:
    df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return dict(df.select("value", function(F.col("value"))).collect())


def as_decimal(text: str) -> Decimal | None:
    try:
        return Decimal(text) if set(text) <= set("0123456789+-. ") else None
    except InvalidOperation:
        return None


def generate_numeric_strings() -> list[str]:
    edge_cases = [
        str(2**63 - 1),
        str(2**63),
        str(-(2**63)),
        "99999999.994",
        "99999999.995",
        "-0.004",
        "1.005",
        "1\n",
        "٣",
    ]
    long_numbers = draw_examples(st.from_regex(r"\A-?[0-9]{1,22}\.[05]{0,4}\Z"))
    return edge_cases + long_numbers + draw_examples(st.text("0159+-. e,", max_size=6))


def test_integer_parsing(spark):
    for text, actual in evaluate_column_function(
        spark, whole_number, generate_numeric_strings()
    ).items():
        number = as_decimal(text)
        is_valid_long = (
            number is not None and number == int(number) and -(2**63) <= number < 2**63
        )
        assert actual == (int(number) if is_valid_long else None), text


def test_parse_decimal_rounds_half_away_from_zero(spark):
    for text, actual in evaluate_column_function(
        spark, lambda col: parse_decimal(col, PRICE), generate_numeric_strings()
    ).items():
        with localcontext(prec=60):
            number = as_decimal(text)
            rounded = (
                None
                if number is None
                else number.quantize(Decimal("0.01"), ROUND_HALF_UP)
            )
        assert actual == (
            rounded if rounded is not None and abs(rounded) < 10**8 else None
        ), text


def test_iso_timestamps_are_converted_to_utc(spark):
    timezones = st.none() | st.integers(-1439, 1439).map(
        lambda minutes: timezone(timedelta(minutes=minutes))
    )
    examples = draw_examples(st.tuples(DATETIMES, timezones, st.sampled_from("T ")))
    texts = [
        timestamp.replace(tzinfo=tz).isoformat(separator)
        for timestamp, tz, separator in examples
    ]
    assert evaluate_column_function(spark, iso_time, texts) == {
        text: to_naive_utc(datetime.fromisoformat(text)) for text in texts
    }


def test_invalid_timestamps_parse_to_null(spark):
    texts = [
        *INVALID_TIMES,
        "0000-01-01T00:00:00",
        "2025-01-01T00:00:60",
        "2025-01-01T00:00:00+0200",
        "2025-1-1T00:00:00",
    ]
    assert set(evaluate_column_function(spark, iso_time, texts).values()) == {None}


def test_time_functions_ignore_session_timezone(spark):
    def apply_time_functions(col):
        return F.struct(
            format_iso_timestamp(col),
            truncate_timestamp("hour", col),
            seconds_between(timestamp_literal(NOW), col),
        )

    timestamps = [
        datetime(2025, 3, 9, 2, 30),
        datetime(1969, 12, 31, 23, 59, 59, 100),
        *draw_examples(DATETIMES),
    ]
    for timestamp, (text, hour, seconds) in evaluate_column_function(
        spark, apply_time_functions, timestamps, "timestamp_ntz"
    ).items():
        assert text == timestamp.isoformat(timespec="microseconds") + "Z"
        assert hour == timestamp.replace(minute=0, second=0, microsecond=0)
        assert seconds * 10**6 == (timestamp - NOW) // timedelta(microseconds=1)


def is_standard_json(text: str) -> bool:
    def reject(_):
        raise ValueError

    try:
        json.loads(
            text,
            parse_constant=reject,
            object_pairs_hook=lambda pairs: len(dict(pairs)) == len(pairs)
            or reject(pairs),
        )
    except ValueError:
        return False
    return True


def test_with_document_requires_exactly_one_standard_json_value(spark):
    fragments = st.sampled_from([*'{}[],:10- "', '"a"', '"a":1', "{}", "null", "NaN"])
    texts = EDGE_CASE_DOCUMENTS + draw_examples(
        st.lists(fragments, max_size=6).map("".join), 1500
    )
    parsed_df = with_document(
        make_df(spark, "text string", [(text,) for text in texts]), F.col("text")
    )
    assert dict(parsed_df.select("text", F.isnotnull("document")).collect()) == {
        t: is_standard_json(t) for t in texts
    }


def test_order_serialization_round_trip(spark):
    prices = st.decimals("-99999999.99", "99999999.99", places=2)
    records = draw_examples(
        st.tuples(
            *[
                st.none() | strategy
                for strategy in (LONGS, LONGS, LONGS, LONGS, prices, DATETIMES)
            ]
        )
    )
    messages_df = encode_orders(make_df(spark, ORDER_RECORD, records), NOW)
    decoded_df = extract_orders(
        messages_df.select(
            "msg_key", F.col("msg_value").cast("string").alias("payload")
        )
    )
    expected = [
        (None if record[0] is None else str(record[0]), *record) for record in records
    ]
    assert to_multiset(decoded_df, "msg_key", *ORDER_COLUMNS) == to_multiset(expected)


def test_validate_messages_reports_first_rejection_reason(spark):
    expected = {
        None: (None, "empty"),
        b"": (None, "empty"),
        b'{"a": "\xe9"}': (None, "not_utf8"),
        b"{}{}": (None, "not_json"),
        b"null": (None, "not_object"),
        b'{"event_type": null}': (None, "bad_event_type"),
        b'{"test": "message"}': ("unknown", None),
        b'{"event_type": ""}': ("", None),
    }
    messages = [message(offset, value) for offset, value in enumerate(expected)]
    validated_df = validate_messages(make_df(spark, MESSAGES, messages))
    assert [row[-2:] for row in validated_df.orderBy("topic_offset").collect()] == list(
        expected.values()
    )


def test_invalid_events_include_rejection_reason(spark):
    expected_reasons = {
        make_payload("7", quantity=2.0, unit_price="-1.005"): None,
        make_payload("TEST_001", quantity=True): "bad_fields:id,quantity",
        make_payload(
            1, unit_price=123456789.1, sold_at=1709475555
        ): "bad_fields:unit_price,sold_at",
        json.dumps(json.loads(make_payload(1))["order"]): "no_envelope",
        '{"order": []}': "no_order",
    }
    validated_df = screen_events(
        make_df(spark, EVENTS, [make_event(0, payload) for payload in expected_reasons])
    )
    assert dict(validated_df.select("payload", "reason").collect()) == expected_reasons


def test_json_numbers_parse_exactly_in_any_notation(spark):
    numbers = [
        "9007199254740993e0",
        "1e-400",
        "1.004" + "9" * 40,
        "2." + "0" * 50,
        "1E+400",
        "0e999",
        "-0.0e-1",
    ]
    numbers += draw_examples(
        st.from_regex(r"\A-?(0|[1-9][0-9]{0,19})(\.[0459]{1,4})?[eE][+-]?[0-2]?[0-9]\Z")
    )
    rows = [
        (number, f'{{"id": {number}, "unit_price": {number}}}') for number in numbers
    ]
    rows += [
        (number, f'{{"note": "a \\" 1e5", "order": {flat_payload}}}')
        for number, flat_payload in rows
    ]
    extracted_df = extract_orders(make_df(spark, "number string, payload string", rows))
    for text, order_id, price in extracted_df.select(
        "number", "order_id", "unit_price"
    ).collect():
        number = Decimal(text)
        with localcontext(prec=500):
            rounded = number.quantize(Decimal("0.01"), ROUND_HALF_UP)
        assert order_id == (
            number if number == int(number) and -(2**63) <= number < 2**63 else None
        ), text
        assert price == (rounded if abs(rounded) < 10**8 else None), text


def test_csv_string_fields_round_trip(spark):
    records = draw_examples(
        st.lists(st.text('a ,"\\#\té😀', max_size=5), min_size=4, max_size=4)
    )
    lines = []
    for key, fields in enumerate(records):
        csv.writer(buffer := io.StringIO(), lineterminator="").writerow([key, *fields])
        lines.append(("file", key + 2, buffer.getvalue()))
    expected = [
        (key, *[field or None for field in fields], None)
        for key, fields in enumerate(records)
    ]
    assert to_multiset(
        parse_lines(make_df(spark, LINES, lines), CUSTOMERS_CSV),
        *CUSTOMERS_CSV.names,
        "reason",
    ) == to_multiset(expected)


def test_malformed_order_lines(spark):
    expected = {
        f' 1.0 ,"2",,4, 1.005 ,{SOLD}': (1, 2, None, 4, Decimal("1.01"), SOLD, None),
        '1,2,3,2.5,"1,50",': (
            1,
            2,
            3,
            None,
            None,
            None,
            "unreadable:quantity,unit_price",
        ),
        "1,2,3,4,5,,": (*[None] * 6, "field_count"),
        '1,2,"3,4,5,': (*[None] * 6, "field_count"),
        "," * 30_000: (*[None] * 6, "field_count"),
        f'1, "2" ,3,4,5, "{SOLD}"': (1, 2, 3, 4, Decimal(5), SOLD, None),
        f'1,2,"{"," * 30_000}",4,5,{SOLD}': (
            1,
            2,
            None,
            4,
            Decimal(5),
            SOLD,
            "unreadable:customer_id",
        ),
        '1,2,"'
        + '"",' * 30_000
        + '",4,5,': (1, 2, None, 4, Decimal(5), None, "unreadable:customer_id"),
    }
    lines_df = make_df(
        spark,
        LINES,
        [("file", 2, text) for text in [*expected, ""]] + [("file", 1, "a header")],
    )
    parsed_df = parse_lines(lines_df, ORDER_RECORD).select(
        "line_text", *ORDER_RECORD.names, "reason"
    )
    assert {row[0]: row[1:] for row in parsed_df.collect()} == expected
