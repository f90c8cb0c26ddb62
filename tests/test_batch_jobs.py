"""Tests for the workspace outputs and rerun behaviour of batch jobs."""

import json
import re
from datetime import date

import pytest

from crankwatch.facts.runs import extract_reported_times
from crankwatch.functions.times import utc_day
from crankwatch.periods import DAY_MS, HOUR_MS, LOOKBACK_MS, Period
from crankwatch.plans import (
    dimensions,
    durations,
    exports,
    hourly,
    ingest,
    rollups,
    usage,
)
from crankwatch.session import session_settings
from crankwatch.sources.inputs import read_table
from crankwatch.sources.tables import AppendOnlyTable
from crankwatch.streaming.runs import stream_run_durations
from tests.support import (
    START,
    STOP,
    closing_message,
    sort_rows,
    message,
    get_query_plan,
    record,
    collect_rows,
)


def test_edge_case_durations_are_written_to_topic_and_table(spark, inputs, reopen):
    begin = STOP - HOUR_MS
    duplicate_begin_entries = [
        ("g01opetb", begin),
        ("g01opetb", begin + HOUR_MS // 2),
        ("g01opete", STOP),
    ]
    inputs.add(
        "messenger",
        closing_message("hour", begin, STOP, time=STOP),
        closing_message("brief", STOP - 36, STOP, time=STOP + DAY_MS),
        closing_message("just in", begin, STOP, time=STOP - LOOKBACK_MS + 1),
        closing_message("backwards", STOP, begin, time=STOP),
        closing_message("no begin", "abc", STOP, time=STOP),
        message("twice", *duplicate_begin_entries, time=STOP),
        closing_message("just out", begin, STOP, time=STOP - LOOKBACK_MS),
        closing_message("untimed", begin, STOP, time=None),
        closing_message("open", begin, 0, time=STOP),
        closing_message("no end", begin, "abc", time=STOP),
        message("only end", ("g01opete", STOP), time=STOP),
        message("no data", time=STOP, data=None),
    )
    expected_stored = {
        "hour": 1.0,
        "brief": 1e-5,
        "just in": 1.0,
        "backwards": -1.0,
        "no begin": None,
    }
    expected_stored["twice"] = 1.0
    expected_published = sort_rows([*expected_stored.items(), ("twice", 0.5)])

    result_df = durations.run_durations_batch(spark, inputs.path, workspace=reopen())
    assert collect_rows(result_df, "id", "duration") == expected_published
    records = collect_rows(reopen().topic("analyticoperation").read(), "key", "value")
    assert (
        sort_rows((key, json.loads(value).get("duration")) for key, value in records)
        == expected_published
    )
    stored_df = reopen().table("analyticoperation").read()
    assert collect_rows(stored_df, "id", "duration") == sort_rows(
        expected_stored.items()
    )


def test_recent_durations_use_predicate_pushdown_without_shuffle(spark, inputs):
    messages_df = read_table(
        spark, inputs.path, "messenger", durations.recent(STOP, LOOKBACK_MS)
    )
    plan = get_query_plan(durations.to_topic_rows(extract_reported_times(messages_df)))
    assert f"GreaterThanOrEqual(time,{STOP - LOOKBACK_MS + 1})" in plan
    assert "Exchange" not in plan and "stored_ms" not in plan


def test_prunes_old_day_partitions(spark, inputs, tmp_path):
    times = [START, STOP - 1, STOP + DAY_MS, None]
    inputs.add(
        "messenger", *(closing_message(f"at {time}", 1, 2, time=time) for time in times)
    )
    messages_df = read_table(spark, inputs.path, "messenger").withColumn(
        "day", utc_day("time")
    )
    messages_df.write.partitionBy("day").parquet(f"{tmp_path}/messenger.parquet")
    assert stream_run_durations(spark, str(tmp_path)).count() == 4
    # This deliberately corrupt file fails the job unless its partition is pruned.
    (tmp_path / "messenger.parquet/day=2020-04-20/broken.parquet").write_text(
        "no Parquet"
    )
    result_df = durations.run_durations_batch(spark, str(tmp_path))
    assert collect_rows(result_df, "time") == [(STOP - 1,), (STOP + DAY_MS,)]


def test_periodic_job_resumes_and_is_idempotent(spark, inputs, reopen):
    half_hour_ms = HOUR_MS // 2
    inputs.add(
        "messenger",
        closing_message("seen twice", 1, 2, time=STOP - half_hour_ms - 1),
        closing_message("too late", 1, 2, time=STOP - HOUR_MS, stored_ms=STOP),
    )
    for now_ms in (STOP - half_hour_ms, STOP, STOP, STOP - half_hour_ms):
        result_df = durations.run_durations_periodic(
            spark, inputs.path, now_ms, due_runs=2, workspace=reopen()
        )
    assert collect_rows(result_df, "id", "last_run_ms") == [("seen twice", STOP)]
    assert reopen().topic("analyticoperation").read().count() == 2


def test_backfill_updates_only_requested_days(spark, inputs, reopen):
    def add_runs(prefix):
        rows = [
            closing_message(f"{prefix}{day}", 1, 2, time=START + day * DAY_MS)
            for day in range(3)
        ]
        inputs.add("messenger", *rows)

    add_runs("first")
    durations.run_durations_backfill(spark, inputs.path, workspace=reopen())
    add_runs("late")
    middle_day = Period(START + DAY_MS, START + 2 * DAY_MS)
    totals_df = durations.run_durations_backfill(
        spark, inputs.path, middle_day, reopen()
    )
    assert [runs for _, runs in collect_rows(totals_df, "day", "runs")] == [1, 2, 1]


def test_routing_publishes_keyed_records_and_quarantines_unkeyed_records(
    spark, inputs, reopen
):
    inputs.add(
        "broker_records",
        record(1, "status", '{ "msgid": "a" }'),
        record(2, "messenger", {"link": {"msgid": "inner"}}),
        record(3, "Status", "ignored"),
    )
    ingest.broker_route_messages(spark, inputs.path, strict=True, workspace=reopen())
    inputs.add("broker_records", record(4, "messenger", "not json"))
    with pytest.raises(ingest.BadPayloadError, match="record 4"):
        ingest.broker_route_messages(
            spark, inputs.path, strict=True, workspace=reopen()
        )
    assert collect_rows(reopen().topic("status").read()) == [
        ("a", '{ "msgid": "a" }', 1)
    ]
    assert collect_rows(reopen().topic("messenger").read()) == []
    assert collect_rows(reopen().quarantine("routing").read(), "seq", "outcome") == [
        (2, "no_key")
    ]


def test_telemetry_upsert_is_idempotent(spark, inputs, reopen):
    for msgid in ("keys", "order", "left"):
        inputs.add("messenger", message(msgid, ("a", 1), ("b", 2)))
    keys_swapped = [{"v": "1", "id": "a"}, {"v": 2, "id": "b"}]
    inputs.add(
        "broker_records",
        record(1, "messenger", message("keys", data=keys_swapped)),
        record(2, "messenger", message("order", ("b", 2), ("a", 1))),
        record(4, "messenger", {"msgid": "new"}),
        record(3, "messenger", message("new")),
    )
    first_run_df = ingest.messenger_upsert(spark, inputs.path, reopen())
    second_run_df = ingest.messenger_upsert(spark, inputs.path, reopen())
    expected_actions = [
        ("keys", "unchanged"),
        ("new", "inserted"),
        ("order", "updated"),
    ]
    assert collect_rows(first_run_df, "msgid", "action") == expected_actions
    assert collect_rows(second_run_df, "action") == [("unchanged",)] * 3
    merged_df = reopen().table("messenger", ["msgid"]).read()
    assert collect_rows(merged_df, "msgid", "rpi", "stored_ms") == sort_rows(
        [
            ("keys", "d", STOP),
            ("left", "d", START),
            ("new", None, STOP),
            ("order", "d", STOP),
        ]
    )


def test_export_crash_before_saving_cursor_creates_no_duplicates(
    spark, reopen, monkeypatch
):
    source_df = spark.createDataFrame(
        zip("abcd", [1, 2, 3, None]), "id string, time long"
    )
    export = exports.IncrementalExport(reopen(), "t")
    export.poll(source_df, 1)
    original_append = AppendOnlyTable.append

    def append_then_fail(*args):
        original_append(*args)
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(AppendOnlyTable, "append", append_then_fail)
        export.poll(source_df, 2)
    assert export.cursor() == 1
    for until_ms in (3, 3, 2):
        exports.IncrementalExport(reopen(), "t").poll(source_df, until_ms)
    assert collect_rows(reopen().topic("t").read(), "key", "poll_ms") == [
        ("a", 1),
        ("b", 2),
        ("c", 3),
    ]


def test_analytic_tables_use_independent_export_cursors(spark, inputs, reopen):
    first_period = Period(START, START + DAY_MS)
    second_period = Period(START + DAY_MS, STOP)
    inputs.add("messenger", closing_message("m", 1, 2)).add(
        "gensets", {"msgid": "d", "userid": "u"}
    )
    rollups.fleet_rollup(spark, inputs.path, first_period, reopen())
    exports.export_analytic_tables(reopen(), first_period.stop_ms)
    rollups.fleet_rollup(spark, inputs.path, second_period, reopen())
    rollups.user_rollup_ranked(spark, inputs.path, first_period, reopen())
    exports.export_analytic_tables(reopen(), STOP)
    fleet_keys = collect_rows(reopen().topic("analyticadmin").read(), "key")
    assert fleet_keys == [(f"fleet-{first_period.stop_ms}",), (f"fleet-{STOP}",)]
    assert collect_rows(reopen().topic("analyticuser").read(), "key") == [
        (f"u-{first_period.stop_ms}",)
    ]


def test_late_and_null_timestamp_faults_are_stored_but_not_published(
    spark, inputs, reopen
):
    inputs.add("fault_rules", {"metric": "x", "hi": 5.0}).add(
        "messenger", message("a", ("x", 9))
    )
    exports.period_close_export(
        spark, inputs.path, Period(START, START + DAY_MS), reopen()
    )
    inputs.add(
        "messenger", message("late", ("x", 9)), message("untimed", ("x", 9), time=None)
    )
    exported_df = exports.period_close_export(
        spark, inputs.path, Period(START + DAY_MS, STOP), reopen()
    )
    stored_ids = collect_rows(reopen().table("detectfalse").read(), "id")
    assert stored_ids == [("a-x",), ("late-x",), ("untimed-x",)]
    assert collect_rows(exported_df.filter("topic = 'detectfalse'"), "id") == [("a-x",)]


@pytest.mark.parametrize("maintained", [False, True])
def test_export_without_new_input_writes_nothing(
    spark, inputs, reopen, tmp_path, maintained
):
    inputs.add("fault_rules", {"metric": "x", "lo": 5.0}).add(
        "messenger", message("a", ("x", 1))
    )
    if maintained:
        ingest.messenger_upsert(spark, inputs.path, reopen())
    exports.analytics_incremental_export(spark, inputs.path, (START,), reopen())
    files_before = set(tmp_path.glob("workspace/**/*.parquet"))
    exports.analytics_incremental_export(spark, inputs.path, (START,), reopen())
    assert set(tmp_path.glob("workspace/**/*.parquet")) == files_before

    new_message = message("b", ("x", 2), time=STOP)
    if maintained:
        inputs.add("broker_records", record(1, "messenger", new_message))
        ingest.messenger_upsert(spark, inputs.path, reopen())
    else:
        inputs.add("messenger", new_message)
    exported_df = exports.analytics_incremental_export(
        spark, inputs.path, (STOP,), reopen()
    )
    assert collect_rows(exported_df) == [
        ("a-x", START, "x:low", START),
        ("b-x", STOP, "x:low", STOP),
    ]


def test_rejects_json_injection_payloads(spark, inputs, reopen):
    # Synthetic payloads crafted to break out of a JSON array they might be interpolated into.
    payloads = ['{"msgid":"x"}],"items":[{"msgid":"u"}', '],"items":[{"msgid":"u"}']
    topics = ["user", "user", "status", "status"]
    inputs.add("broker_records", *map(record, range(4), topics, payloads * 2))
    inputs.add("user_profiles", {"msgid": "u", "name": "kept"})
    profiles_df = ingest.user_profile_upsert(spark, inputs.path, reopen())
    assert collect_rows(profiles_df, "msgid", "name") == [("u", "kept")]
    assert (
        collect_rows(reopen().quarantine("user_profiles").read(), "outcome")
        == [("bad_json",)] * 2
    )
    assert (
        collect_rows(ingest.broker_route_messages(spark, inputs.path), "outcome")
        == [("bad_json",)] * 2
    )
    with pytest.raises(ingest.BadPayloadError):
        ingest.broker_route_messages(spark, inputs.path, strict=True)


def test_uuids_are_unique_and_stable_across_runs(spark, inputs, reopen):
    inputs.add("messenger", *(message(f"m{i}", rpi=None) for i in range(200)))
    assigned_df = exports.message_uuid_assignment(spark, inputs.path, reopen())
    first_uuids = dict(collect_rows(assigned_df, "msgid", "uuid"))
    inputs.add("messenger", message("later"))
    assigned_df = exports.message_uuid_assignment(spark, inputs.path, reopen())
    second_uuids = dict(collect_rows(assigned_df, "msgid", "uuid"))
    assert (
        first_uuids.items() < second_uuids.items()
        and len(set(second_uuids.values())) == 201
    )
    uuid4_pattern = re.compile(
        r"[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}"
    )
    assert all(map(uuid4_pattern.fullmatch, second_uuids.values()))


def test_hourly_rollup_counts_late_messages_exactly_once(spark, inputs, reopen):
    late_message = message("late", ("x", 3), time=START + 1, stored_ms=STOP)
    inputs.add("messenger", message("early", ("x", 1), time=START + 2), late_message)
    for _ in range(2):
        rollup_df = hourly.metric_hourly_rollup(spark, inputs.path, workspace=reopen())
        assert collect_rows(rollup_df) == [("d", "x", START, 2, 1.0, 3.0, 2.0, 1.0)]
    inputs.add(
        "messenger",
        message("later still", ("x", 8), time=START + 3, stored_ms=STOP + 1),
    )
    rollup_df = hourly.metric_hourly_rollup(spark, inputs.path, workspace=reopen())
    assert collect_rows(rollup_df) == [("d", "x", START, 3, 1.0, 8.0, 4.0, 8.0)]
    inputs.add(
        "messenger",
        message("as late", ("x", 2), stored_ms=STOP + 1),
        message("old", ("x", 1)),
    )
    rollup_df = hourly.metric_hourly_rollup(spark, inputs.path, workspace=reopen())
    assert collect_rows(rollup_df) == [("d", "x", START, 5, 1.0, 8.0, 3.0, 8.0)]


def test_speed_layer_hours_can_be_rebuilt_independently(spark, inputs, reopen):
    inputs.add("messenger", closing_message("stored", 1, 1 + HOUR_MS))
    usage.serving_view_run_hours(spark, inputs.path, reopen())
    for seq, msgid in enumerate(["stored", "fresh", "fresh"]):
        inputs.add(
            "broker_records",
            record(seq, "messenger", closing_message(msgid, 1, 1 + seq * HOUR_MS)),
        )
    source_dfs = [
        read_table(spark, inputs.path, name) for name in ("broker_records", "messenger")
    ]
    usage.rebuild_speed_hours(*source_dfs, reopen())
    assert collect_rows(usage.read_serving_hours(reopen())) == [
        ("d", 1, 1, 1.0, 2.0, 3.0)
    ]


def test_city_ids_follow_line_order_regardless_of_input_splits(
    spark, inputs, reopen, tmp_path
):
    (tmp_path / "map").mkdir()
    for filename, city_ids in (("a.json", range(10)), ("b.json", range(10, 60))):
        features = [json.dumps({"properties": {"name": f"city {i}"}}) for i in city_ids]
        (tmp_path / "map" / filename).write_text("\n \n".join(features))
    for split_bytes in ("300", "128m"):
        with session_settings(
            spark, {"spark.sql.files.maxPartitionBytes": split_bytes}
        ):
            cities_df = dimensions.city_dimension_load(
                spark, inputs.path, f"{tmp_path}/map", reopen()
            )
        assert collect_rows(cities_df, "id", "name") == [
            (i, f"city {i}") for i in range(60)
        ]


def test_city_load_treats_embedded_carriage_return_as_whitespace(
    spark, inputs, tmp_path
):
    (tmp_path / "map").write_bytes(
        b'{"properties":\r{"name":"a"}}\r\n{"properties":{"name":"b"}}'
    )
    cities_df = dimensions.city_dimension_load(spark, inputs.path, f"{tmp_path}/map")
    assert collect_rows(cities_df, "id", "name") == [(0, "a"), (1, "b")]


def test_calendar_dimension_handles_year_boundary(spark, inputs):
    calendar_df = dimensions.calendar_dimension(
        spark, inputs.path, date(2020, 12, 30), days=2
    )
    assert collect_rows(calendar_df) == [
        (18627, "Thursday", 31, None, 53, 12, "winter", 4, 2, 2020),
        (18628, "Friday", 1, None, 53, 1, "winter", 1, 1, 2021),
    ]
