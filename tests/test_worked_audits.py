"""Test raw message audits and relays against hand-computed rows, using synthetic payloads."""

from datetime import date

from crankwatch.periods import DAY_MS, HOUR_MS, LOOKBACK_MS
from tests.support import START, STOP, message, record

FIRST_DAY = date(2020, 4, 20)


def test_payload_quality_report_and_field_catalog(inputs, expect):
    payloads = [
        None,
        " \t",
        "[1]",
        '{"MsgId":1}',
        '{"msgid":"1"}',
        '{"msgid":1}',
        '{"msgid":"b"}',
    ]
    inputs.add(
        "broker_records", *(record(seq, "t", text) for seq, text in enumerate(payloads))
    )
    expect("payload_quality_report", ("t", 7, 2, 1, 1, 3, 2, 1, 1))
    expect(
        "payload_field_catalog",
        ("t", "MsgId", "number", 1, 3, 3),
        ("t", "msgid", "string", 2, 4, 6),
        ("t", "msgid", "number", 1, 5, 5),
    )


def test_archiving_routing_and_cleaning_streams(inputs, expect):
    payload = (
        '{"data": [{"id": "x", "v": 47.50}], "extra": 1, "time": "soon", "msgid": "m"}'
    )
    inputs.add(
        "broker_records", record(1, "messenger", payload), record(2, "messenger", "{")
    )
    inputs.add("broker_records", record(3, "Messenger", payload))
    archived = [
        ("messenger", 1, payload),
        ("messenger", 2, "{"),
        ("Messenger", 3, payload),
    ]
    expect(
        "partitioned_log_archive",
        *((topic, 0, seq, STOP, text) for topic, seq, text in archived),
    )
    expect("broker_route_stream", ("messenger", 1, "m", payload))
    cleaned_payload = '{"msgid":"m","data":[{"id":"x","v":"47.50"}]}'
    expect("telemetry_clean_stream", (1, "m", cleaned_payload), (2, None, "{}"))


def test_restarted_stream_stamps_records_with_processing_time_of_their_run(
    inputs, expect
):
    stop_ms = STOP + DAY_MS
    resume_ms = STOP + 2 * DAY_MS
    inputs.add(
        "broker_records", record(1, "status", {"msgid": "é", "status": 1}, stop_ms - 1)
    )
    inputs.add("broker_records", record(2, "status", "junk", stop_ms))
    expect(
        "status_stream_restart",
        (1, 1, "é", f'{{"status":"1","msgid":"é","time":{stop_ms}}}'),
        (2, 2, None, f'{{"time":{resume_ms}}}'),
    )


def test_metric_catalog_and_json_export(inputs, expect):
    inputs.add(
        "messenger",
        message("a", ("x", 1), ("x", -2), ("X", None)),
        message("b", data=None),
    )
    expect(
        "metric_catalog",
        ("x", 2, 1, 1, 0, -2.0, 1.0, START),
        ("X", 1, 1, 1, 1, None, None, START),
    )
    data_json = '[{"id":"x","v":"1"},{"id":"x","v":"-2"},{"id":"X","v":null}]'
    expect(
        "messenger_json_export",
        ("a", "s", "d", START, "electrical", data_json, START),
        ("b", "s", "d", START, "electrical", None, START),
    )


def test_message_id_audit(inputs, expect):
    ids = ["d-1-5-kind", "D-1-6-kind", "d-1-6-other", "d-1-5-other", "d-1-5-Kind"]
    inputs.add(
        "messenger", *(message(msgid, rpi="d-1", time=5, type="kind") for msgid in ids)
    )
    expect(
        "message_id_audit",
        (ids[0], "d-1", 5, "kind", "ok"),
        (ids[1], "D-1", 6, "kind", "device_differs"),
        (ids[2], "d-1", 6, "other", "time_differs"),
        (ids[3], "d-1", 5, "other", "kind_differs"),
        (ids[4], None, None, None, "malformed"),
    )


def test_delivery_lag_profile(inputs, expect):
    lags = [-1, *range(18), LOOKBACK_MS]
    inputs.add(
        "messenger",
        *(message(str(lag), time=START - lag, stored_ms=START) for lag in lags),
    )
    inputs.add("messenger", message("untimed", time=None))
    expect(
        "delivery_lag_profile",
        (FIRST_DAY, 21, 1, 1, 1, 8, 17, LOOKBACK_MS, LOOKBACK_MS),
    )


def test_late_delivery_is_not_classified_as_clock_skew(inputs, expect):
    late_offset = -3 * HOUR_MS
    offsets_by_device = {"delayed": [0] + [late_offset] * 7, "slow": [late_offset] * 8}
    offsets_by_device |= {"fast": [HOUR_MS], "one wild": [0] * 7 + [DAY_MS]}
    for rpi, offsets in offsets_by_device.items():
        fields = {"rpi": rpi, "stored_ms": START}
        rows = [
            message(f"{rpi}{n}", time=START + offset, **fields)
            for n, offset in enumerate(offsets)
        ]
        inputs.add("messenger", *rows)
    expect(
        "device_clock_offsets",
        ("delayed", FIRST_DAY, late_offset, 0, 8, "unknown"),
        ("slow", FIRST_DAY, late_offset, late_offset, 8, "behind"),
        ("fast", FIRST_DAY, HOUR_MS, HOUR_MS, 1, "ahead"),
        ("one wild", FIRST_DAY, 0, DAY_MS, 8, "ok"),
    )
