import math
import random

import pytest

from crankwatch.facts.engine_lives import compute_engine_lifetimes, build_meter_log
from crankwatch.learning.wear import (
    LIFE_QUALITY,
    LifetimeMetrics,
    remaining_life_estimate,
)
from crankwatch.periods import DAY_MS, HOUR_MS
from crankwatch.sources.inputs import read_tables
from tests.support import (
    START,
    STOP,
    assert_same_rows,
    closing_message,
    message,
    collect_rows,
)


def overhaul(rpi: str, overhauled_ms: float, meter_hours: float | None) -> dict:
    return {"rpi": rpi, "overhauled_ms": int(overhauled_ms), "meter_hours": meter_hours}


def test_engine_lifetimes_handle_duplicate_and_invalid_meter_records(spark, inputs):
    overhauls = [
        (10, 20.0),
        (10, 20.0),
        (25, 500.0),
        (45, math.nan),
        (70, 140.0),
        (100, 200.0),
    ]
    inputs.add("gensets", {"msgid": "d", "insatll": 0})
    inputs.add(
        "overhauls", *(overhaul("d", day * DAY_MS, hours) for day, hours in overhauls)
    )
    for day, hours in ((80, -1.0), (90, 181.0)):
        inputs.add(
            "meter_readings",
            {"rpi": "d", "read_ms": day * DAY_MS, "meter_hours": hours},
        )
    tables = read_tables(spark, inputs.path, "overhauls", "meter_readings", "gensets")
    lifetimes_df = compute_engine_lifetimes(
        build_meter_log(*tables, 100 * DAY_MS), 100 * DAY_MS
    )
    expected = [(20.0, True), (30.0, True), (40.0, True), (50.0, True), (61.0, False)]
    assert_same_rows(collect_rows(lifetimes_df, "hours", "ended"), expected)


def test_estimate_uses_full_history_and_deduplicates_runs(spark, inputs):
    old_session = {"time": START - 400 * DAY_MS, "sessionid": "old"}
    run = (START, START + 10 * HOUR_MS)
    inputs.add(
        "messenger", closing_message("run", *run), closing_message("resent", *run)
    )
    inputs.add(
        "messenger",
        closing_message("old", 1, 1 + HOUR_MS, **old_session),
        message("m", ("x", 9), **old_session),
    )
    inputs.add(
        "run_inspections", {"sessionid": "old", "inspected_ms": START, "faulty": True}
    )
    inputs.add("gensets", {"msgid": "d"}).add("fault_rules", {"metric": "x", "hi": 5.0})
    columns = ("observed_hours", "faults", "faulty_inspections", "remaining_hours")
    assert collect_rows(remaining_life_estimate(spark, inputs.path), *columns) == [
        (11.0, 1, 1, None)
    ]


def test_age_usage_faults_and_failed_inspections_each_reduce_remaining_life(
    spark, inputs
):
    """Each risk factor halves the simulated lifetime. One genset per cohort has no overhaul record."""
    cohorts = ["usual", "older", "busier", "out of range", "found faulty"]
    rng = random.Random(1)
    tables = {
        name: [] for name in ("messenger", "gensets", "run_inspections", "overhauls")
    }
    for cohort in cohorts:
        for name in [cohort, *(f"{cohort} {i}" for i in range(30))]:
            fields = {"rpi": name, "sessionid": name}
            end_ms = START + (90 if cohort == "busier" else 30) * HOUR_MS
            reading = ("x", 9 if cohort == "out of range" else 1)
            installed_ms = STOP - (2000 if cohort == "older" else 700) * DAY_MS
            lifetime_hours = rng.weibullvariate(80 if cohort == "usual" else 40, 5)
            tables["messenger"].append(
                closing_message(f"end of {name}", START, end_ms, **fields)
            )
            tables["messenger"].append(message(name, reading, **fields))
            tables["gensets"].append({"msgid": name, "insatll": installed_ms})
            tables["run_inspections"].append(
                {"sessionid": name, "faulty": cohort == "found faulty"}
            )
            tables["overhauls"] += [overhaul(name, START, lifetime_hours)] * (
                name != cohort
            )
    for name, rows in tables.items():
        inputs.add(name, *rows)
    inputs.add("gensets", {"msgid": "nothing known"}).add(
        "fault_rules", {"metric": "x", "hi": 5.0}
    )
    estimates = {
        row.rpi: row for row in remaining_life_estimate(spark, inputs.path).collect()
    }
    assert all(
        estimates[cohort].remaining_hours < estimates["usual"].remaining_hours
        for cohort in cohorts[1:]
    )
    assert all(
        0 < row.safe_hours < row.remaining_hours < math.inf
        for row in estimates.values()
    )
    assert len(estimates) == 5 * 31 + 1


def test_estimates_beat_constant_baseline_on_held_out_overhauls(
    spark, sample_tables, reopen
):
    remaining_life_estimate(spark, str(sample_tables / "sf0.1"), workspace=reopen())
    metrics = reopen().model(LIFE_QUALITY).load(LifetimeMetrics)
    assert metrics.gensets > 1_000 and metrics.error < 0.85 * metrics.error_of_constant
    assert metrics.share_outliving_estimate == pytest.approx(0.5, abs=0.06), metrics
    assert metrics.share_outliving_safe_hours == pytest.approx(0.9, abs=0.04), metrics
