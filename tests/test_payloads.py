"""Test message decoding and encoding. The corrupt payloads are synthetic test data."""

import json

from hypothesis import given, settings
from hypothesis import strategies as st

from riskdesk.operators.messages import build_insert_messages, parse_messages
from riskdesk.plans.feed import repair_invalid_messages
from tests.comparison import collect_sorted_rows
from tests.datasets import (
    LONG_MAX,
    LONG_MIN,
    START_TIME,
    make_dataframe,
    make_record,
    write_tables,
)

PARSING_CASES = {
    b'{"id" : 7, "client_id" : 8}': (7, 8, None),
    b' {\n"client_id":8,\t"id":7}\r\n': (7, 8, None),
    b'{"id": 7, "client_id": 8, "trace": {"id": 1}}': (7, 8, None),
    b'{"\\u0069d": 7}': (7, None, None),
    b'{"id": 0, "client_id": -3}': (0, -3, None),
    b'{"id": 9223372036854775807, "client_id": -9223372036854775808}': (
        LONG_MAX,
        LONG_MIN,
        None,
    ),
    b'{"id": 7, "client_id": "8"}': (7, None, None),
    b'{"client_id": [8], "id": 7}': (7, None, None),
    b'{"client_id": {"id": 9}, "id": 7}': (7, None, None),
    b'{"client_id": 9223372036854775808, "id": 7}': (7, None, None),
    b'{"id": "7", "client_id": 8}': (None, 8, "no_id"),
    b'{"id": "", "client_id": 8}': (None, 8, "no_id"),
    b'{"id": 1.5, "client_id": 8}': (None, 8, "no_id"),
    b'{"id": 1e3, "client_id": 8}': (None, 8, "no_id"),
    b'{"id": true, "client_id": 8}': (None, 8, "no_id"),
    b'{"id": 9223372036854775808, "client_id": 8}': (None, 8, "no_id"),
    b'{"row_id": 7, "ID": 7, "client_id": 8}': (None, 8, "no_id"),
    b'{"record": {"id": 7}}': (None, None, "no_id"),
    b"{}": (None, None, "no_id"),
    b'{"id": 7, "client_id": 8': (None, None, "malformed"),
    b'{"id": 7, "client_id": "8': (None, None, "malformed"),
    b'{"id": 7, "note": "cut': (None, None, "malformed"),
    b'{"id": 7, "client_id": 8,}': (None, None, "malformed"),
    b'{"id": 07, "client_id": 8}': (None, None, "malformed"),
    b'{"id": 7, "client_id": NaN}': (None, None, "malformed"),
    b'[{"id": 7, "client_id": 8}]': (None, None, "malformed"),
    b"[]": (None, None, "malformed"),
    b"null": (None, None, "malformed"),
    b"7": (None, None, "malformed"),
    b" ": (None, None, "malformed"),
    b"\xc3\x28\xff": (None, None, "malformed"),
    '{"id": 7}'.encode("utf-16"): (None, None, "malformed"),
    b"": (None, None, "empty"),
    None: (None, None, "empty"),
}


def make_messages(payloads):
    return [
        {"msg_offset": offset, "payload": payload, "sent_at": START_TIME}
        for offset, payload in enumerate(payloads)
    ]


def read(spark, payloads):
    parsed = parse_messages(
        make_dataframe(spark, "notifications", make_messages(payloads))
    )
    return [
        row[1:]
        for row in collect_sorted_rows(
            parsed, "msg_offset", "id", "client_id", "problem"
        )
    ]


def test_payloads_parse_to_expected_ids_and_error_codes(spark):
    assert dict(zip(PARSING_CASES, read(spark, PARSING_CASES))) == PARSING_CASES


values = st.one_of(
    st.integers(-(2**64), 2**64),
    st.floats(allow_nan=False, allow_infinity=False),
    st.none(),
    st.booleans(),
    st.text(),
    st.lists(st.integers()),
)
json_objects = st.dictionaries(
    st.sampled_from(["id", "client_id", "Id", "note"]), values
)
json_separators = st.sampled_from([(",", ":"), (", ", " : "), (" ,\n", ":\t")])


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(json_objects, min_size=30, max_size=60), json_separators)
def test_parses_ids_from_arbitrary_json_objects(spark, objects, separators):
    def to_long_or_none(value):
        return value if type(value) is int and LONG_MIN <= value <= LONG_MAX else None

    payloads = [json.dumps(obj, separators=separators).encode() for obj in objects]
    expected = [
        (to_long_or_none(obj.get("id")), to_long_or_none(obj.get("client_id")))
        for obj in objects
    ]
    assert [row[:2] for row in read(spark, payloads)] == expected


def test_insert_message_ids_round_trip(spark):
    ids = [(LONG_MIN, None), (0, LONG_MAX), (10**18 - 1, 10**18), (LONG_MAX, -1)]
    messages = build_insert_messages(
        make_dataframe(spark, "needs", [make_record(*pair) for pair in ids])
    )
    parsed = collect_sorted_rows(parse_messages(messages), "id", "client_id", "problem")
    assert parsed == [(*pair, None) for pair in ids]


def test_repairs_only_unambiguous_messages(spark, tmp_path):
    payloads = [
        b'{"row_id": 5, "client_id": 8}',
        b'{"id": "6", "client_id": "9"}',
        b'{"id": null, "ID": 7}',
        b'{"id": 7, "row_id": 8}',
        b'{"id": 7.0}',
        b'{"id": " 7"}',
        b'{"row_id": 5, "client_id": 8',
    ]
    data_dir = write_tables(tmp_path, notifications=make_messages(payloads))
    assert collect_sorted_rows(
        repair_invalid_messages(spark, data_dir), "msg_offset", "member", "payload"
    ) == [
        (0, "row_id", '{"id":5,"client_id":8}'),
        (1, "id", '{"id":6,"client_id":9}'),
        (2, "ID", '{"id":7,"client_id":null}'),
    ]
