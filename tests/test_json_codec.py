"""Tests for the JSON codec. Payloads are synthetic, and many are intentionally malformed."""

import json
import random

from pyspark.sql import functions as F

from crankwatch.operators.json_codec import (
    collections_to_json,
    decode_json,
    decode_records,
    encode_keyed_json,
    explode_top_level_fields,
)
from crankwatch.schemas import KEYED_MESSAGE, TELEMETRY, USER
from tests.support import collect_rows

NON_OBJECT_PAYLOADS = [
    None,
    "",
    "null",
    "42",
    '"text"',
    '[{"msgid": "a"}]',
    '{"msgid": "a"',
    '{"msgid": "a", "data": [{"id": "x"',
    '{"msgid": "a"} junk',
    '{"msgid": "a"}{"msgid": "b"}',
    '{"msgid": "a"},{"msgid": "b"}',
    '{"msgid": "a"},{"_seal": "0"}]}',
    '{"msgid":"x"}],"items":[{"msgid":"y"}',
    '{}],"items":[{},{"msgid":"y"}',
    '],"items":[{"msgid":"y"}',
    '{"msgid":"x"},{}],"other":[1',
    '{"msgid": "a",}',
    '{"msgid": 1.}',
    '{1.5: 2, "msgid": 1.5}',
    "{'msgid': 'a'}",
    '{"msgid": "a", "time": NaN}',
    '{"msgid": "a", "time": 01}',
    '{"msgid": "a\tb"}',
    '{"note": "\\q", "msgid": "a"}',
]


def make_payloads_df(spark, payloads):
    return spark.createDataFrame(list(enumerate(payloads)), "seq long, payload string")


def decoded(spark, payloads, schema, *columns):
    rows = collect_rows(
        decode_json(make_payloads_df(spark, payloads), schema), "seq", *columns
    )
    return [row[1:] for row in rows]


def test_malformed_or_non_object_payloads_return_null_fields(spark):
    for schema in (KEYED_MESSAGE, TELEMETRY):
        actual = decoded(spark, NON_OBJECT_PAYLOADS, schema, "is_object", "msgid")
        assert actual == [(False, None)] * len(NON_OBJECT_PAYLOADS)


def test_fields_are_parsed_by_exact_name_and_type(spark):
    expected = {
        " {}\n": (None, None),
        '{"MsgId": "a", "link": {"msgid": "inner"}, "_seal": [], "_error": 1}': (
            None,
            None,
        ),
        '{"msgid": 1, "time": "1"}': ("1", None),
        '{"msgid": {"a": [1, null]}, "time": 1.5}': ('{"a":[1,null]}', None),
        '{"time": 9223372036854775808, "msgid": "\\u00f6"}': ("ö", None),
        '{"data": [1, {"msgid": "inner"}], "time": -5}': (None, -5),
        '{"msgid": "a", "time": "x", "msgid": "b", "time": 2}': ("b", 2),
        '{"msgid": "a", "time": 2, "msgid": null, "time": "x"}': (None, None),
    }
    actual = decoded(spark, expected, TELEMETRY, "is_object", "msgid", "time")
    assert actual == [(True, *fields) for fields in expected.values()]


def test_numeric_literals_in_string_fields_are_preserved_verbatim(spark):
    literals = [
        "47.50",
        "12345678.5",
        "1e400",
        "-0",
        "-1.0E+2",
        '[1.10,{"a\\"":"2.50, 1.0"},7]',
    ]
    payloads = [
        f'{{"msgid": {value}, "time": -12, "data": [{{"v":{value}}}]}}'
        for value in literals
    ]
    actual = decoded(spark, payloads, TELEMETRY, "msgid", "time", F.col("data")[0]["v"])
    assert actual == [(value, -12, value) for value in literals]
    assert decoded(spark, ['{"time": -0}', '{"time": 1.0}'], TELEMETRY, "time") == [
        (0,),
        (None,),
    ]


def make_corrupt_payloads(count: int) -> list[str]:
    choice = random.Random(1).choice
    valid_json = '{"rpi": "d", "time": 15, "x": [1, {"y": "z"}], "data": [{"id": "a", "v": "1"}, {}], '
    valid_json += '"msgid": "m\\n"}'
    tokens = [
        "",
        "",
        "",
        *'{}[]",:\\ 0-\t',
        "null",
        '"time":',
        '"data":',
        "[]",
        "{}",
        '""',
        "},{",
    ]
    payloads = []
    for _ in range(count):
        text = valid_json
        for _ in range(choice([1, 1, 2, 3])):
            offset = choice(range(len(text) + 1))
            text = (
                text[:offset]
                + choice(tokens)
                + text[offset + choice([0, 1, 1, 2, 3]) :]
            )
        payloads.append(text)
    return payloads


def decoded_by_python(text: str) -> tuple:
    try:
        fields = json.loads(text)
        time, data = fields.get("time"), fields.get("data")
    except (ValueError, AttributeError):
        return False, False, None, None
    is_list = isinstance(data, list) and all(
        isinstance(entry, dict | None) for entry in data
    )
    time = time if isinstance(time, int) else None
    return True, fields.get("msgid") is not None, time, len(data) if is_list else None


def test_decoding_fuzzed_payloads_matches_python_json(spark):
    payloads = make_corrupt_payloads(30_000)
    columns = ("is_object", F.isnotnull("msgid"), "time", F.array_size("data"))
    expected = list(map(decoded_by_python, payloads))
    for schema, count in ((TELEMETRY, 4), (KEYED_MESSAGE, 2)):
        actual = decoded(spark, payloads, schema, *columns[:count])
        assert [
            case
            for case in zip(payloads, actual, expected)
            if case[1] != case[2][:count]
        ] == []


def test_integer_overflow_decodes_to_null(spark):
    payloads = [
        '{"type":32767, "sex":true}',
        '{"type":32768, "sex":false}',
        '{"type":1, "sex":1}',
    ]
    assert decoded(spark, payloads, USER, "type", "sex") == [
        (32767, True),
        (None, False),
        (1, None),
    ]


def test_cleaning_preserves_order_and_nulls_and_is_idempotent(spark):
    raw = '{"data": [{"v":1, "id":"\\u0159", "v":2}, null, {"v":null}], "time": "x", "rpi": "d"}'
    clean = '{"rpi":"d","data":[{"v":"2","id":"ř"},null,{"v":null}]}'
    messages_df = decode_json(make_payloads_df(spark, [raw, clean, "junk"]), TELEMETRY)
    records_df = encode_keyed_json(messages_df, "msgid", TELEMETRY.names, ["seq"])
    assert collect_rows(records_df, "seq", "value") == [
        (0, clean),
        (1, clean),
        (2, "{}"),
    ]


def test_encode_decode_round_trip(spark):
    rows = [
        (1, "a", 0.1 + 0.2),
        (2, None, None),
        (3, '"\\', 5e-324),
        (4, "", float("inf")),
    ]
    records_df = encode_keyed_json(
        spark.createDataFrame(rows, "seq long, id string, x double"),
        "id",
        headers=["seq"],
    )
    assert collect_rows(decode_records(records_df, "id string, x double")) == rows


def test_top_level_field_types_are_inferred_from_last_value(spark):
    text = '{"a": 1, "a": "1", "b\\"": "[", "": -1e3, "c": {"x": 1, "x": 2}, "d": [], "e": null, '
    text += f'"f": false, "g": "null", "h": {json.dumps(chr(92) * 100_000)}}}'
    assert dict(
        collect_rows(
            explode_top_level_fields(make_payloads_df(spark, [text, "{}"])),
            "field",
            "json_type",
        )
    ) == {
        **dict.fromkeys(["a", 'b"', "g", "h"], "string"),
        **{"": "number", "c": "object", "d": "array", "e": "null", "f": "boolean"},
    }


def test_array_and_map_columns_are_serialised_to_json(spark):
    rows = [(1, [1, None], {"k": None}), (2, [], None)]
    df = spark.createDataFrame(rows, "id int, `a.b` array<int>, m map<string,string>")
    assert collect_rows(collections_to_json(df)) == [
        (1, "[1,null]", '{"k":null}'),
        (2, "[]", None),
    ]
