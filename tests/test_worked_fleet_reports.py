"""Test the ownership, run and connectivity reports against hand-calculated expected rows."""

import json
from datetime import date

import pytest

from crankwatch.periods import DAY_MS, HOUR_MS, LOOKBACK_MS, MINUTE_MS
from tests.support import START, STOP, closing_message, message, record, status

MONDAY = date(2020, 4, 20)
TUESDAY = date(2020, 4, 21)


def at(hours: float) -> int:
    return START + round(hours * HOUR_MS)


def run(msgid: str, start_hour: float, end_hour: float, **fields: object) -> dict:
    return closing_message(msgid, at(start_hour), at(end_hour), **fields)


@pytest.fixture
def active_fleet(inputs):
    """Ann and Bob tie at 2s of truncated runtime, Cy only disconnects, one device has no owner."""
    owners = {"a": "ann", "b": "bob", "c": "cy", "n": None}
    inputs.add(
        "gensets",
        *({"msgid": rpi, "userid": user, "city": 9} for rpi, user in owners.items()),
    )
    inputs.add(
        "user_profiles", {"msgid": "ann", "city": 1}, {"msgid": "bob", "city": 1}
    )
    inputs.add(
        "messenger",
        closing_message("first", 1, 1_501, rpi="a"),
        closing_message("second", 1, 601, rpi="a", time=STOP - 1),
        closing_message("long", 1, 3_000, rpi="b"),
        closing_message("too late", 1, 9_000, rpi="b", time=STOP),
        closing_message("backwards", 9_000, 1, rpi="b"),
        closing_message("ownerless", 1, 9_000, rpi="n"),
    )
    outages = [
        ("c", START),
        ("c", START),
        ("c", START - 1),
        ("b", START + 5),
        ("n", START),
    ]
    return inputs.add(
        "status_messages", *(status(rpi, time, "offline") for rpi, time in outages)
    )


def test_user_rollup(active_fleet, expect):
    totals = [("ann", 1, 2, 0), ("bob", 1, 2, 1), ("cy", 3, 0, 1)]
    expect("user_rollup_ranked", *((f"{row[0]}-{STOP}", *row, STOP) for row in totals))


def test_city_and_fleet_rollups(active_fleet, expect):
    expect("city_rollup", (f"1-{STOP}", "1", 2, 4, "ann", STOP))
    expect("fleet_rollup", (f"fleet-{STOP}", 3, START, STOP, 2, "ann", STOP))


def test_status_history(inputs, expect):
    inputs.add("gensets", {"msgid": "d", "userid": "u"}).add(
        "status_messages",
        status("d", 1, "online", 1_000),
        status("d", 1, "offline", 2_999),
        status("d", 2, "offline", 5),
        status("d", 2, "online", 5),
        status("x", 3, "ONLINE", -1),
        {**status("d", 4, "online"), "msgid": None},
    )
    expect(
        "status_history_table",
        ("d-1-status", "d", "u", 2_000, 0, "offline"),
        ("d-2-status", "d", "u", 0, 1, "online"),
        ("x-3-status", "x", None, -1_000, None, "ONLINE"),
    )


def test_owner_enrichment_keeps_partially_matched_rows(inputs, expect):
    lines = ["cut off", " ", json.dumps({"properties": {"name": "Ely"}})]
    inputs.add(
        "map_lines",
        *({"line_no": line_no, "line": line} for line_no, line in enumerate(lines)),
    )
    inputs.add(
        "gensets",
        {"msgid": "d", "userid": "u", "city": 0},
        {"msgid": "e", "userid": "gone"},
    )
    inputs.add("user_profiles", {"msgid": "u", "name": "Una", "city": 1})
    inputs.add("messenger", *(message(rpi, rpi=rpi) for rpi in "deD"))
    expect(
        "owner_enrichment",
        ("d", "d", "u", "Una", 1, "Ely"),
        ("e", "e", "gone", None, None, None),
        ("D", "D", None, None, None, None),
    )


def test_registry_link_audit_and_linked_account_groups(inputs, expect):
    inputs.add("messenger", message("m", rpi="stray"), message("n", rpi=None))
    inputs.add(
        "gensets",
        {"msgid": "d", "userid": "u", "city": 1},
        {"msgid": "e", "userid": "gone"},
    )
    inputs.add("gensets", {"msgid": "f"}).add(
        "user_profiles",
        {"msgid": "u", "generator_id": "sold", "city": 2},
        {"msgid": "v", "generator_id": "d"},
    )
    expect(
        "registry_link_audit",
        ("unregistered_device", "stray", None),
        ("no_owner", "f", None),
        ("unknown_owner", "e", "gone"),
        ("city_differs", "d", "u"),
        ("unknown_device", "u", "sold"),
        ("owner_differs", "v", "d"),
    )
    linked_members = [("device", "d"), ("device", "sold"), ("user", "u"), ("user", "v")]
    expect(
        "linked_account_groups",
        *((*member, "device:d", 2, 2) for member in linked_members),
        ("device", "e", "device:e", 1, 1),
        ("user", "gone", "device:e", 1, 1),
        ("device", "f", "device:f", 0, 1),
    )


def test_ownership_history_and_point_in_time_run_attribution(inputs, expect):
    owner_updates = [("outvoted", at(5)), ("new", at(5)), ("old", at(2)), (None, at(9))]
    for seq, (user, time) in enumerate(owner_updates):
        payload = {"msgid": "d", "userid": user, "time": time}
        inputs.add("broker_records", record(seq, "generator", payload))
    inputs.add("gensets", {"msgid": "d", "userid": "old", "time": at(1)})
    inputs.add(
        "messenger", run("a", 0, 2), run("b", 4, 7), run("c", 5, 5.5), run("e", 9, 10)
    )
    expect(
        "ownership_history",
        ("d", 1, "old", at(1), at(5)),
        ("d", 2, "new", at(5), at(9)),
        ("d", 3, None, at(9), None),
    )
    expect("run_hours_by_owner_at_time", ("old", 1, 1, 3.0), ("new", 1, 1, 0.5))


def test_runtime_reports_handle_overlapping_and_overnight_runs(inputs, expect):
    inputs.add("gensets", {"msgid": "d", "city": 7, "size": 60})
    inputs.add(
        "messenger", run("a", 1, 4), run("b", 2, 3), run("c", 4, 5), run("e", 22, 30)
    )
    expect(
        "run_hour_meter",
        ("a", "d", 1, 3.0, None),
        ("b", "d", 2, 4.0, 0),
        ("c", "d", 3, 5.0, 0),
        ("e", "d", 4, 13.0, 17 * HOUR_MS),
    )
    daily_usage = (6 * HOUR_MS, 0.25)
    expect(
        "device_daily_runtime",
        ("d", MONDAY, *daily_usage, 4),
        ("d", TUESDAY, *daily_usage, 1),
    )
    expect(
        "city_peak_concurrency", (7, MONDAY, 2, at(2), 120), (7, TUESDAY, 1, at(24), 60)
    )


def test_start_wave_requires_three_devices_within_gap_threshold(inputs, expect):
    inputs.add("gensets", *({"msgid": rpi, "city": 7} for rpi in "abc"))
    starts = [
        ("a", 1),
        ("a", 1),
        ("b", 120_001),
        ("a", 120_002),
        ("c", 240_002),
        ("b", 360_003),
    ]
    inputs.add(
        "messenger",
        *(
            closing_message(str(i), ms, 0, rpi=rpi)
            for i, (rpi, ms) in enumerate(starts)
        ),
    )
    expect("city_start_waves", (7, 1, 240_002, 4, 3))


def test_usage_cube(inputs, expect):
    inputs.add("gensets", {"msgid": "d", "city": 7})
    inputs.add("holidays", *({"holiday_date": MONDAY, "name": name} for name in "ab"))
    inputs.add("messenger", run("a", 0, 1), run("b", 0, 2, time=START + 5 * DAY_MS))
    day_type_totals = [
        ("holiday", 1, 1, 1.0),
        ("weekend", 1, 1, 2.0),
        ("all", 2, 1, 3.0),
    ]
    group_keys = [
        (city, model) for city in ("7", "all") for model in ("unknown", "all")
    ]
    expect(
        "usage_cube",
        *((*key, *totals) for key in group_keys for totals in day_type_totals),
    )


def test_operation_pairs_preview_and_closes_missed_by_schedule(inputs, expect):
    missed_ms = START - LOOKBACK_MS
    inputs.add(
        "messenger",
        closing_message("seen", 1, 2, time=missed_ms + 1, stored_ms=START - 5),
        closing_message("missed", 1, 1 + HOUR_MS, time=missed_ms, stored_ms=START),
        closing_message("open", "x", 0),
    )
    inputs.add(
        "messenger", closing_message("untimed", 1, 1, time=None, stored_ms=START + 1)
    )
    preview_rows = [
        (1, "open", "s", "d", None, 0, START),
        (2, "seen", "s", "d", 1, 2, missed_ms + 1),
        (3, "missed", "s", "d", 1, 1 + HOUR_MS, missed_ms),
        (4, "untimed", "s", "d", 1, 1, None),
    ]
    expect("operation_pairs_preview", *preview_rows)
    expect("operation_pairs_preview", *preview_rows[:2], count=2)
    expect(
        "closes_missed_by_schedule",
        ("missed", "s", "d", missed_ms, 1.0, START, LOOKBACK_MS + 1),
        ("untimed", "s", "d", None, 0.0, at(0.5), None),
    )


def test_device_availability_and_message_status_asof_join(inputs, expect):
    events = [
        (10, "online"),
        (30, "offline"),
        (30, "offline"),
        (35, "online"),
        (35, "offline"),
    ]
    inputs.add(
        "status_messages", *(status("d", START + ms, state) for ms, state in events)
    )
    inputs.add(
        "status_messages",
        status("e", START - 1, "offline"),
        status("e", START, "standby"),
    )
    inputs.add("messenger", *(message(str(ms), time=START + ms) for ms in (9, 34, 35)))
    period_ms = STOP - START
    expect(
        "device_availability",
        ("d", period_ms - 15, 5, 10, 1),
        ("e", 0, period_ms, 0, 0),
    )
    expect(
        "message_status_asof",
        ("9", "d", START + 9, None, None),
        ("34", "d", START + 34, "offline", START + 30),
        ("35", "d", START + 35, "online", START + 35),
    )


def test_user_active_intervals(inputs, expect):
    events = [
        (0, False),
        (1, True),
        (2, True),
        (2, True),
        (3, False),
        (23, True),
        (26, False),
    ]
    rows = [
        {"user_id": "u", "time": at(hour), "type": is_login}
        for hour, is_login in events
    ]
    inputs.add("user_activity", *rows, {"user_id": "u", "time": at(2.5)})
    expect("user_active_spells", ("u", MONDAY, 3, 1, 4 * HOUR_MS, 3 * HOUR_MS))


def test_start_reliability(inputs, expect):
    inputs.add("gensets", {"msgid": "d", "type": 2})
    attempts = {
        "prompt": (30_000, 1425),
        "late": (30_001, 1500),
        "failed": (1, 1424),
        "odd": (-1, 1500),
    }
    for name, (delay_ms, speed) in attempts.items():
        entries = [("g01opetb", START), ("g01elef", speed)]
        inputs.add(
            "messenger", message(name, *entries, sessionid=name, time=START + delay_ms)
        )
    expect("start_reliability", (2, 4, 1, 1, 1, 1, 1 / 3))


def test_load_duration_curve_groups_by_model_and_rating(inputs, expect):
    inputs.add(
        "gensets",
        {"msgid": "a", "type": 1, "size": 60},
        {"msgid": "b", "type": 1, "size": 250},
    )
    for rpi, power_readings in (("a", [50.9, 40, 0]), ("b", [50, 0])):
        for step, power in enumerate(power_readings):
            fields = {
                "rpi": rpi,
                "sessionid": rpi,
                "time": START + 3 * step * MINUTE_MS,
            }
            inputs.add(
                "messenger", message(f"{rpi}{step}", ("g01eles", power), **fields)
            )
    expect(
        "load_duration_curve",
        (1, 60, 40.0, 0.05, 0.1, 1.0),
        (1, 60, 50.0, 0.05, 0.05, 0.5),
        (1, 250, 50.0, 0.05, 0.05, 1.0),
    )
