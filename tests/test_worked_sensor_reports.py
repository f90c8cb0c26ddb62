"""Test the sensor reading, fault and session reports against hand-calculated expected rows."""

import itertools
import math
from datetime import date

import pytest

from crankwatch.metrics import FEATURES
from crankwatch.periods import DAY_MS, HOUR_MS, MINUTE_MS
from tests.support import START, STOP, closing_message, message, record, status


def minute(offset: float) -> int:
    return START + round(offset * MINUTE_MS)


def make_metric_series(
    metric: str, values: list, step_ms: int = MINUTE_MS
) -> list[dict]:
    return [
        message(f"m{i:02}", (metric, value), time=START + i * step_ms)
        for i, value in enumerate(values)
    ]


@pytest.fixture
def faulty_series(inputs):
    """Add readings a minute apart: at upper bound, two high, one low, infinite, at lower bound."""
    inputs.add("fault_rules", {"metric": "x", "lo": 1.0, "hi": 5.0}, {"metric": "free"})
    inputs.add("gensets", {"msgid": "d", "userid": "u", "type": 2, "insatll": 0})
    return inputs.add(
        "messenger", *make_metric_series("x", [5, 6, " 9 ", 0, "Infinity", 1])
    )


def test_fault_detection_table_and_episodes(faulty_series, expect):
    faulty_series.add(
        "messenger", message("odd", ("x", 7), ("x", 2), ("free", 9), rpi="?", time=None)
    )
    expect(
        "fault_detection_table",
        ("m01-x", "u", "d", "x:high", minute(1)),
        ("m02-x", "u", "d", "x:high", minute(2)),
        ("m03-x", "u", "d", "x:low", minute(3)),
        ("odd-x", None, "?", "x:high", None),
    )
    expect(
        "fault_episodes",
        ("m01", "x", "s", "high", minute(1), minute(2), 2, 9.0, minute(3)),
        ("m03", "x", "s", "low", minute(3), minute(3), 1, 0.0, minute(5)),
    )


def test_fault_rates_and_faults_before_disconnects(faulty_series, expect):
    offline_times = [minute(12), minute(13) + 1]
    faulty_series.add(
        "status_messages", *(status("d", time, "offline") for time in offline_times)
    )
    expect("fault_rate_by_model", (2, 1970, "x", 5, 3, 600.0, 1, 1))
    expect(
        "faults_before_disconnect",
        ("d", offline_times[0], 2, 1, minute(3), "x"),
        ("d", offline_times[1], 0, 0, None, None),
    )


def test_time_to_first_fault(faulty_series, expect):
    session_bounds = [("brief", 0), ("brief", 0.9), ("long", 0), ("long", 7)]
    faulty_series.add(
        "messenger",
        *(message(f"{s}{m}", sessionid=s, time=minute(m)) for s, m in session_bounds),
    )
    expect(
        "time_to_first_fault", (0, 3, 0, 1, 1.0), (1, 2, 1, 0, 0.5), (7, 1, 0, 1, 0.5)
    )


def test_fault_alerts_are_deduplicated_unless_value_changes(faulty_series, expect):
    for seq, value in enumerate(["6", "6.0", "3", "0"]):
        faulty_series.add(
            "broker_records", record(seq, "messenger", message("m", ("x", value)))
        )
    faults = [(6.0, "high"), (0.0, "low")]
    expect(
        "stream_fault_alerts",
        *(("m", "d", START, "x", *fault, "u") for fault in faults),
    )


@pytest.mark.parametrize("length", [8, 9])
def test_duplicate_entry_keys_are_accepted_regardless_of_array_length(
    inputs, expect, length
):
    entry = [("id", "x"), ("v", " 1e1"), ("unit", "a"), ("unit", "b")]
    inputs.add(
        "messenger",
        message("m", data=[entry, *[None] * (length - 1)]),
        message("empty"),
    )
    null_rows = [
        ("m", pos, "s", "d", START, "electrical", None, None, None)
        for pos in range(1, length)
    ]
    expect(
        "readings_long_table",
        ("m", 0, "s", "d", START, "electrical", "x", " 1e1", 10.0),
        *null_rows,
    )


def test_latest_readings_ignore_invalid_values_and_future_timestamps(inputs, expect):
    inputs.add(
        "messenger",
        *make_metric_series("x", [1, 2, "junk"]),
        message("ahead", ("x", 9), time=STOP + 1),
    )
    inputs.add("messenger", message("a tie", ("x", 3), time=minute(1)))
    expect(
        "device_latest_readings", ("d", "x", 2.0, minute(1), "m01", STOP - minute(1))
    )


def test_phase_imbalance(inputs, expect):
    inputs.add("gensets", *({"msgid": rpi, "city": 7} for rpi in "abcdef"))
    samples = [
        ("f", (5, 10, 15)),
        ("f", (0, 1, 1)),
        *((rpi, (2, 2, 2)) for rpi in "abcdef"),
    ]
    rows = [
        message(str(i), *zip(FEATURES, amps), rpi=rpi)
        for i, (rpi, amps) in enumerate(samples)
    ]
    inputs.add("messenger", *rows)
    balanced_rows = [(7, rank, rpi, 1, 0.0, 0.0) for rank, rpi in enumerate("abcd", 2)]
    expect("phase_imbalance_leaders", (7, 1, "f", 2, 0.25, 0.5), *balanced_rows)


def test_spike_detection_requires_ten_preceding_readings(inputs, expect):
    inputs.add("messenger", *make_metric_series("g01eles", [7, 13] * 5 + [30, 13]))
    expect(
        "rolling_spike_detection",
        ("m10", "g01eles", "s", minute(10), 30.0, 10.0, math.sqrt(40)),
    )


def test_drift_trend(inputs, expect):
    inputs.add(
        "messenger",
        *make_metric_series("g01envo2", [3 + day / 2 for day in range(10)], DAY_MS),
    )
    expect("sensor_drift_trend", ("d", "g01envo2", 10, 0.5, 7.5))


def test_stuck_sensor_detection_ignores_invalid_values_and_number_formatting(
    inputs, expect
):
    inputs.add(
        "messenger",
        *make_metric_series(
            "x", [1] * 4 + ["47.5", "47.50", "junk", 47.5, 47.5, 47.5, 1]
        ),
    )
    expect("stuck_sensor_spells", ("m04", "x", "s", minute(4), minute(9), 5, 47.5))


def test_session_summaries_and_features(inputs, expect):
    inputs.add(
        "messenger",
        closing_message("opens", START, 0),
        message(
            "slow", ("g01elef", 1424), ("g01envtw", 20), time=START + 1_000, rpi="c"
        ),
        message("fast", ("g01elef", 1425), time=START + 2_500),
        message("untimed", ("g01envtw", 80), ("g01envtw", 0), time=None),
        closing_message("closes", START, START + HOUR_MS, time=START + HOUR_MS),
        closing_message("live", STOP - HOUR_MS // 2, 0, sessionid="live", time=STOP),
        message("lost", sessionid="lost"),
    )
    end_ms = START + HOUR_MS
    expect(
        "session_summary",
        ("s", "c", 5, START, end_ms, True, START, end_ms, "closed", 1.0),
        ("live", "d", 1, STOP, STOP, True, STOP - HOUR_MS // 2, None, "running", 0.5),
        ("lost", "d", 1, START, START, False, None, None, "abandoned", None),
    )
    null_feature_rows = [
        (name, name, None, None, None, None) for name in ("live", "lost")
    ]
    expect(
        "session_features_table", ("s", "s", 2.5, 80.0, 20.0, 50.0), *null_feature_rows
    )


def test_long_gap_is_reported_and_excluded_from_energy_and_resampling(inputs, expect):
    for i, (offset, value) in enumerate([(0, 10), (0, 30), (3, 50), (8.5, 90)]):
        entries = [("g01eles", value), ("g01envtw", value)]
        inputs.add("messenger", message(str(i), *entries, time=minute(offset)))
    expect("session_energy", ("s", 3 * MINUTE_MS, 1.75, 35.0, 90.0))
    resampled = [(0, 20.0, False), (1, 30.0, True), (2, 40.0, True), (3, 50.0, False)]
    expect(
        "temperature_resample",
        *(("s", minute(offset), *rest) for offset, *rest in resampled),
    )
    expect("telemetry_gaps", ("s", minute(3), minute(8.5), 330_000, "d"))


def test_alignment_breaks_nearest_match_ties_by_later_timestamp(inputs, expect):
    for name, ms in (("between", 0), ("beyond", 8_001)):
        inputs.add("messenger", message(name, ("g01eles", 5), time=START + ms))
    for name, ms in (("before", -4_000), ("later a", 4_000), ("later b", 4_000)):
        inputs.add(
            "messenger",
            message(name, ("g01envtw", 70), type="environmental", time=START + ms),
        )
    expect(
        "electrical_environment_alignment",
        ("between", "later a", 4_000, 5.0, 70.0, None),
        ("beyond", None, None, 5.0, None, None),
    )


def test_legacy_rows_are_deduplicated_and_combined_with_current_history(inputs, expect):
    row = {
        "id": "r",
        "generator_id": "d",
        "created": START,
        "i_a": 1.0,
        "momen": math.nan,
        "type": 4,
    }
    inputs.add(
        "legacy_readings", row, row, {**row, "i_a": 2.0, "momen": None}, {"id": "bare"}
    )
    inputs.add("messenger", message("m", ("g01eleia", 6)))
    values = [("i_a", 1.0), ("i_a", 2.0), ("momen", math.nan)]
    expect("legacy_unpivot", *(("r", None, "d", START, *value) for value in values))
    expect("legacy_current_history", ("d", date(2020, 4, 20), "g01eleia", 2, 1, 3.0))


def test_correlations_use_pairwise_finite_rows(inputs, expect):
    rows = [(1.0, 6.0, 7.0), (2.0, 4.0, 7.0), (3.0, 2.0, math.inf)]
    inputs.add(
        "ml_readings", *({"id": str(row), **dict(zip(FEATURES, row))} for row in rows)
    )
    a, b, c = FEATURES[:3]
    stats = {(a, b): (3, -2.0, -1.0), (a, c): (2, 0.0, None), (b, c): (2, 0.0, None)}
    pairs = itertools.combinations(FEATURES, 2)
    expect(
        "feature_correlations",
        *((*pair, *stats.get(pair, (0, None, None))) for pair in pairs),
    )


def test_feature_drift(inputs, expect):
    inputs.add(
        "ml_readings",
        *({"id": str(n), "g01eles": n} for n in (1.0, 2.0, 3.0, 4.0, math.nan)),
    )
    daily_values = [[1, 2, "3.00000001", 4], [3.5, 3.5, "1e39"], [9]]
    for day, values in enumerate(daily_values):
        for i, value in enumerate(values):
            stored_ms = START + day * DAY_MS
            inputs.add(
                "messenger",
                message(f"{day} {i}", ("g01eles", value), stored_ms=stored_ms),
            )
    inputs.add("messenger", message("no baseline", ("g01elef", 5)))
    expect(
        "feature_drift_report",
        (date(2020, 4, 20), "g01eles", 4, 4, 2.5, 2.5, 0.0),
        (date(2020, 4, 21), "g01eles", 2, 4, 3.5, 2.5, 0.75),
        (date(2020, 4, 22), "g01eles", 1, 4, 9.0, 2.5, 1.0),
        (date(2020, 4, 20), "g01elef", 1, 0, 5.0, None, None),
    )
