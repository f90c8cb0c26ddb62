"""Validate sketches and models against exact results, simple baselines or held-out data."""

import itertools
import math
from collections import defaultdict

import numpy as np
import pytest

from crankwatch.learning.diagnosis import (
    RISK_QUALITY,
    ClassificationMetrics,
    evaluate_risk_scores,
)
from crankwatch.learning.features import assemble_features, filter_complete_features
from crankwatch.learning.modes import OperatingModes
from crankwatch.learning.projection import PrincipalAxes
from crankwatch.learning.warmup import fit_warmup
from crankwatch.metrics import FEATURES
from crankwatch.periods import DAY_MS, HOUR_MS
from crankwatch.registry import all_jobs
from crankwatch.sources.inputs import read_table
from crankwatch.sql_specs import list_spec_names, sql_spec
from tests.awkward_fleet import EdgeCaseFleet
from tests.support import (
    START,
    STOP,
    Inputs,
    assert_same_rows,
    reference_sigma_clip,
    message,
    query,
    record,
    collect_rows,
)

JOBS = all_jobs()
FEATURE_LIST = ", ".join(FEATURES)
COMPLETE_READINGS_SQL = (
    f"SELECT id, {FEATURE_LIST} FROM ml_readings WHERE isfinite(COLUMNS('^g01'))"
)
PIVOT_COLUMNS_SQL = ", ".join(
    f"max(value) FILTER (metric = '{name}')" for name in FEATURES
)


@pytest.fixture(scope="module")
def sample_dir(sample_tables) -> str:
    return str(sample_tables / "sf0.01")


@pytest.fixture(scope="module", params=["sample", "awkward"])
def data_dir(request, sample_dir, tmp_path_factory) -> str:
    if request.param == "sample":
        return sample_dir
    return EdgeCaseFleet(seed=3).write(Inputs(tmp_path_factory.mktemp("fleet"))).path


def select(data_dir: str, sql: str, *spec_names: str) -> list[tuple]:
    """Run a SQL query, replacing each ``{}`` with the corresponding SQL spec as a subquery."""
    return query(data_dir, sql.format(*(f"({sql_spec(name)})" for name in spec_names)))[
        1
    ]


def to_matrix(rows: list[tuple]) -> np.ndarray:
    return np.array(
        [row[1:] for row in sorted(rows, key=lambda row: row[0])], dtype=float
    )


def standardise(values: np.ndarray) -> np.ndarray:
    return (values - values.mean(axis=0)) / values.std(axis=0, ddof=1)


@pytest.mark.parametrize("name", sorted(JOBS.keys() - list_spec_names()))
def test_empty_input_returns_empty_result(spark, inputs, name):
    assert JOBS[name](spark, inputs.path).collect() == []


def test_approx_active_device_counts_are_within_tolerance(spark, data_dir):
    messages = select(
        data_dir, "SELECT epoch_ms(stored_ms)::DATE, rpi, sessionid FROM messenger"
    )
    actual = collect_rows(JOBS["approx_active_devices"](spark, data_dir))
    assert [row[0] for row in actual] == sorted({row[0] for row in messages})
    for day, message_count, *estimates in actual:
        day_rows = [row for row in messages if row[0] == day]
        week_rows = [row for row in messages if 0 <= (day - row[0]).days < 7]
        id_sets = [
            {row[1] for row in day_rows},
            {row[2] for row in day_rows},
            {row[1] for row in week_rows},
        ]
        assert message_count == len(day_rows)
        assert estimates == pytest.approx(
            [len(ids - {None}) for ids in id_sets], rel=0.03
        )


def test_approx_metric_quantiles_are_within_rank_error(spark, data_dir):
    sql = """SELECT coalesce(g.type, -1), metric, list(value ORDER BY value)
        FROM {} LEFT JOIN gensets g ON g.msgid = rpi
        WHERE metric NOT IN ('g01opetb', 'g01opete') GROUP BY ALL"""
    groups = {row[:2]: row[2] for row in select(data_dir, sql, "readings")}
    actual = collect_rows(JOBS["approx_metric_quantiles"](spark, data_dir))
    assert len(actual) == 7 * len(groups)
    for model, metric, percentile, count, value in actual:
        values = groups[model, metric]
        tolerance = 0.002 * count + 1
        rank = values.index(value) + 1
        assert count == len(values)
        assert (
            rank - tolerance
            <= count * percentile / 100
            <= rank + values.count(value) - 1 + tolerance
        )


def test_detects_all_heavy_hitter_devices(spark, data_dir):
    sql = """SELECT day, rpi, count(*), sum(count(*)) OVER (PARTITION BY day)
        FROM (SELECT epoch_ms(stored_ms)::DATE AS day, rpi FROM messenger)
        WHERE rpi IS NOT NULL GROUP BY day, rpi"""
    actual = {
        row[:2]: row[2:]
        for row in collect_rows(JOBS["approx_chatty_devices"](spark, data_dir))
    }
    for day, rpi, count, total in select(data_dir, sql):
        if (day, rpi) in actual:
            assert actual.pop((day, rpi)) == (
                pytest.approx(count, abs=0.002 * total),
                total,
            )
            assert count >= 0.008 * total
        else:
            assert count < 0.01 * total
    assert not actual


def test_invalid_feature_rows_raise_unless_keep_is_requested(spark, inputs):
    inputs.add("ml_readings", {"id": "a", **dict.fromkeys(FEATURES[1:], 0.0)})
    df = read_table(spark, inputs.path, "ml_readings")
    with pytest.raises(Exception, match="Encountered null"):
        assemble_features(df).collect()
    assert math.isnan(assemble_features(df, "keep").first().features[0])


def test_principal_components_match_svd(spark, data_dir, reopen):
    scaled = standardise(to_matrix(select(data_dir, COMPLETE_READINGS_SQL)))
    _, singular_values, axes = np.linalg.svd(scaled, full_matrices=False)
    expected = scaled @ axes[:2].T
    actual = to_matrix(
        collect_rows(JOBS["electrical_principal_components"](spark, data_dir, reopen()))
    )
    assert actual[:, :2] * np.sign(actual[0, :2] * expected[0]) == pytest.approx(
        expected, abs=1e-8
    )
    assert actual[:, 2] == pytest.approx(
        np.linalg.norm(scaled - expected @ axes[:2], axis=1)
    )
    variance_ratios = (
        reopen().model("principal_axes").load(PrincipalAxes).variance_shares
    )
    assert variance_ratios == pytest.approx(
        singular_values**2 / (singular_values**2).sum()
    )


def test_operating_modes_converge_and_are_no_worse_than_power_quartiles(
    spark, data_dir, reopen
):
    scaled = standardise(to_matrix(select(data_dir, COMPLETE_READINGS_SQL)))

    def distances_to_centroids(modes):
        centroids = np.array([scaled[modes == mode].mean(axis=0) for mode in range(4)])
        return np.linalg.norm(scaled[:, None] - centroids, axis=2)

    actual = to_matrix(
        collect_rows(JOBS["operating_modes"](spark, data_dir, workspace=reopen()))
    )
    modes = actual[:, 0].astype(int)
    indices = np.arange(len(scaled))
    quartiles = scaled[:, -1].argsort(kind="stable").argsort() * 4 // len(scaled)
    assert actual[:, 1] == pytest.approx(distances_to_centroids(modes)[indices, modes])
    assert (actual[:, 1] ** 2).sum() <= (
        distances_to_centroids(quartiles)[indices, quartiles] ** 2
    ).sum()
    saved_model = reopen().model("operating_modes").load(OperatingModes)
    features_df = filter_complete_features(read_table(spark, data_dir, "ml_readings"))
    reassigned = to_matrix(collect_rows(saved_model.assign(features_df)))
    assert (reassigned[:, 0] == distances_to_centroids(modes).argmin(axis=1)).all()
    assert (reassigned[:, 0] == modes).mean() >= 0.98


def test_anomaly_scores_are_squared_mahalanobis_distances(spark, data_dir):
    history = to_matrix(select(data_dir, COMPLETE_READINGS_SQL))
    sql = f"SELECT seq, {PIVOT_COLUMNS_SQL} FROM {{}} WHERE is_first AND seq IS NOT NULL GROUP BY seq"
    stream_rows = [
        row for row in select(data_dir, sql, "all_entries") if None not in row
    ]
    centred = to_matrix(stream_rows) - history.mean(axis=0)
    expected = (centred @ np.linalg.inv(np.cov(history.T)) * centred).sum(axis=1)
    scored_df = JOBS["stream_anomaly_scores"](spark, data_dir)
    actual = to_matrix(collect_rows(scored_df, "seq", "score", "anomalous"))
    assert actual[:, 0] == pytest.approx(expected, rel=1e-8)
    assert (actual[:, 1] == (expected > 22.46)).all()


def test_singular_covariance_returns_null_scores(spark, inputs):
    values = np.random.default_rng(1).integers(100, size=(30, 6)).astype(float)
    values[:, 5] = values[:, 0] + values[:, 1]
    inputs.add(
        "ml_readings", *({"id": str(row), **dict(zip(FEATURES, row))} for row in values)
    )
    inputs.add(
        "broker_records", record(1, "messenger", message("m", *zip(FEATURES, range(6))))
    )
    assert collect_rows(JOBS["stream_anomaly_scores"](spark, inputs.path)) == [
        (1, "m", None, None)
    ]


def test_power_estimates_are_no_worse_than_least_squares(spark, data_dir):
    training = to_matrix(
        select(
            data_dir,
            f"{COMPLETE_READINGS_SQL} AND id NOT IN (SELECT msgid FROM messenger)",
        )
    )
    stored = select(
        data_dir,
        f"SELECT msgid, {PIVOT_COLUMNS_SQL} FROM {{}} GROUP BY msgid",
        "readings",
    )
    holdout = to_matrix([row for row in stored if None not in row[:-1]])
    weights = np.linalg.lstsq(
        np.insert(training[:, :-1], 0, 1, axis=1), training[:, -1]
    )[0]
    baseline = np.insert(holdout[:, :-1], 0, 1, axis=1) @ weights
    actual, predicted = to_matrix(
        collect_rows(JOBS["power_estimate_model"](spark, data_dir))
    ).T
    np.testing.assert_array_equal(actual, holdout[:, -1])
    assert np.isfinite(predicted).all()
    assert np.nanmean(abs(predicted - actual)) <= 1.001 * np.nanmean(
        abs(baseline - actual)
    )


def test_risk_scores_meet_auc_threshold_on_held_out_sessions(spark, sample_dir, reopen):
    scored = JOBS["faulty_session_classifier"](
        spark, sample_dir, workspace=reopen()
    ).collect()
    assert [(len(scored),)] == select(
        sample_dir, "SELECT count(DISTINCT sessionid) FROM messenger"
    )
    assert all(0 <= row.risk <= 1 for row in scored)
    negative_scores, positive_scores = (
        [row.risk for row in scored if row.split == "test" and row.label == label]
        for label in (False, True)
    )
    auc = np.mean(
        [pos > neg for neg, pos in itertools.product(negative_scores, positive_scores)]
    )
    assert auc >= 0.85
    saved_metrics = reopen().model(RISK_QUALITY).load(ClassificationMetrics)
    assert saved_metrics.area_under_roc == pytest.approx(auc, abs=1e-3)


def test_held_out_labels_do_not_leak_into_risk_scores(spark, inputs):
    def add_inspection(inspection_id, session, inspected_ms, faulty):
        fields = {
            "sessionid": f"s{session}",
            "inspected_ms": inspected_ms,
            "faulty": faulty,
        }
        inputs.add("run_inspections", {"inspection_id": inspection_id, **fields})

    rising_temp_messages = [
        message(f"m{n}", ("g01envtw", 9 * n), sessionid=f"s{n}") for n in range(8)
    ]
    inputs.add("messenger", *rising_temp_messages)
    for session in range(7):
        add_inspection(session, session, STOP if session == 6 else START, session > 2)
    before_df = JOBS["faulty_session_classifier"](spark, inputs.path)
    add_inspection(10, 6, STOP, False)
    add_inspection(11, 6, STOP + 1, None)
    after_df = JOBS["faulty_session_classifier"](spark, inputs.path)
    risks = [
        to_matrix(collect_rows(df, "sessionid", "risk")).ravel()
        for df in (before_df, after_df)
    ]
    assert (
        risks[0] == pytest.approx(risks[1], abs=1e-12) and (np.diff(risks[0]) > 0).all()
    )
    labels = collect_rows(after_df.filter("sessionid >= 's5'"), "label", "split")
    assert labels == [(None, "unlabelled"), (False, "test"), (True, "train")]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_demand_forecast_is_no_worse_than_hourly_averages(spark, sample_tables, scale):
    sample_dir = str(sample_tables / scale)
    sql = """SELECT DISTINCT city, rpi, whole FROM {} JOIN gensets g ON g.msgid = rpi
        WHERE metric = 'g01opetb' AND is_first AND city IS NOT NULL AND whole IS NOT NULL"""
    hourly_avg = defaultdict(float)
    start_counts = defaultdict(int)
    for city, _, begin_ms in select(sample_dir, sql, "entries"):
        start_counts[city, begin_ms // HOUR_MS] += 1
        if START <= begin_ms < START + 10 * DAY_MS:
            hourly_avg[city, begin_ms // HOUR_MS % 24] += 0.1
    first_hour = (START + 10 * DAY_MS) // HOUR_MS
    cities = sorted({city for city, _ in hourly_avg})
    city_hours = list(itertools.product(cities, range(first_hour, first_hour + 48)))
    forecast_rows = collect_rows(JOBS["city_demand_forecast"](spark, sample_dir))
    expected = [
        (city, hour * HOUR_MS, start_counts[city, hour]) for city, hour in city_hours
    ]
    assert [row[:3] for row in forecast_rows] == expected
    actual, predicted = np.array([row[2:] for row in forecast_rows]).T
    baseline = np.array([hourly_avg[city, hour % 24] for city, hour in city_hours])
    assert predicted.min() >= 0 and predicted.sum() == pytest.approx(baseline.sum())
    assert np.linalg.norm(predicted - actual) <= np.linalg.norm(baseline - actual)


def assert_best_fits(fits: list[tuple], points: list[tuple]) -> None:
    sessions = defaultdict(list)
    for session, time, value in points:
        sessions[session].append((time, value))
    eligible_ids = [
        name for name, rows in sessions.items() if len({time for time, _ in rows}) >= 12
    ]
    assert [fit[0] for fit in fits] == sorted(eligible_ids)
    for session, count, base, rise, tau_s, rmse in fits:
        times, values = np.array(sessions[session]).T
        elapsed_s = (times - times.min()) / 1000
        residuals = base + rise * (1 - np.exp(-elapsed_s / tau_s)) - values
        assert count == len(values) and 60 <= tau_s <= 7200
        assert rmse == pytest.approx(np.sqrt(np.mean(residuals**2)), abs=1e-6)
        curves = np.exp(-elapsed_s / np.geomspace(60, 7200, 2000)[:, None])
        curves -= curves.mean(axis=1, keepdims=True)
        explained_variance = (
            (curves @ values) ** 2 / (curves**2).sum(axis=1)
        ).max() / count
        assert (
            rmse <= 1.002 * np.sqrt(max(values.var() - explained_variance, 0)) + 0.005
        )


def test_warmup_curve_fits_are_near_optimal(spark, data_dir):
    sql = "SELECT sessionid, time, value FROM {} WHERE metric = 'g01envtw'"
    fits = collect_rows(JOBS["warmup_curve_fit"](spark, data_dir))
    assert_best_fits(fits, select(data_dir, sql, "session_readings"))


def test_noiseless_warmup_curves_are_recovered(spark):
    points = [
        (
            f"{tau_s} {step_s} {rise}",
            1000 * step_s * n,
            20 - rise * math.expm1(-step_s * n / tau_s),
        )
        for tau_s in (10, 60, 61, 333, 1234, 7000, 50_000)
        for step_s in (4, 120, 2000)
        for rise in (0, 80)
        for n in range(15)
    ]
    df = spark.createDataFrame(points, "sessionid string, time long, value double")
    assert_best_fits(collect_rows(fit_warmup(df)), points)


def test_similar_sessions_match_exact_nearest_neighbours(spark, sample_dir):
    sql = """SELECT sessionid, avg(value) FILTER (metric = 'g01eles'),
        avg(value) FILTER (metric = 'g01elevab'), avg(value) FILTER (metric = 'g01envh2s'),
        max(value) FILTER (metric = 'g01envtw'), min(value) FILTER (metric = 'g01envtw')
        FROM {} GROUP BY sessionid"""
    profiles = [row for row in select(sample_dir, sql, "readings") if None not in row]
    scaled = standardise(to_matrix(profiles))
    nearest_distances = np.sort(np.linalg.norm(scaled[:, None] - scaled, axis=2))[
        :, 1:6
    ]
    actual = collect_rows(JOBS["similar_sessions"](spark, sample_dir))
    assert [row[3] for row in actual] == pytest.approx(nearest_distances.ravel())


def test_proposed_limits_match_reference_sigma_clipping(spark, data_dir):
    sql = """SELECT metric, list(value) FROM {} GROUP BY metric
        HAVING count(*) >= 30 AND metric NOT IN ('g01opetb', 'g01opete', 'g01envpo')"""
    metrics = select(data_dir, sql, "readings")
    expected = [(name, *reference_sigma_clip(values, 20)) for name, values in metrics]
    assert_same_rows(
        collect_rows(JOBS["normal_limits_by_clipping"](spark, data_dir)), expected
    )


def test_auc_distinguishes_nearly_equal_risk_scores(spark, as_if_huge):
    rows = [(0.5 + step * 1e-9, step >= 5) for step in range(10)] + [
        (0.5 + 9e-9, False)
    ]
    metrics = evaluate_risk_scores(
        spark.createDataFrame(rows, "risk double, label boolean")
    )
    assert metrics.area_under_roc == pytest.approx(25.5 / 30)


def test_modes_fall_back_to_power_quartiles_and_raise_if_unconverged(
    spark, sample_dir, monkeypatch
):
    monkeypatch.setattr("crankwatch.learning.modes._ATTEMPTS", 0)
    scaled = standardise(to_matrix(select(sample_dir, COMPLETE_READINGS_SQL)))
    quartiles = np.array_split(scaled[scaled[:, -1].argsort(kind="stable")], 4)
    actual = to_matrix(collect_rows(JOBS["operating_modes"](spark, sample_dir)))
    assert (actual[:, 1] ** 2).sum() <= sum(
        len(group) * group.var(axis=0).sum() for group in quartiles
    )
    monkeypatch.setattr("crankwatch.learning.modes._STEPS", 1)
    with pytest.raises(RuntimeError, match="settle"):
        JOBS["operating_modes"](spark, sample_dir)


@pytest.mark.parametrize("levels", [[1.0], [1.0, 2.0, 9.0], [1.0] * 50 + [2.0]])
def test_distinct_rows_become_centroids_when_fewer_than_modes(spark, inputs, levels):
    rows = [
        {"id": str(n), **dict.fromkeys(FEATURES, level)}
        for n, level in enumerate(levels)
    ]
    inputs.add("ml_readings", *rows)
    _, modes, distances = zip(
        *collect_rows(JOBS["operating_modes"](spark, inputs.path))
    )
    assert len(set(modes)) == len(set(levels))
    assert distances == pytest.approx([0] * len(levels))
