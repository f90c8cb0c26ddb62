"""Test streams whose output is only partly specified, and when streams emit results."""

import json
import time

import pytest

from crankwatch.cli import main
from crankwatch.periods import DAY_MS, HOUR_MS, MINUTE_MS
from crankwatch.registry import all_jobs
from crankwatch.schemas import TELEMETRY
from crankwatch.streaming import flapping, presence, readings, relays, runs, silence
from crankwatch.streaming.service import ServiceConfig, monitor_service_run
from tests.support import (
    START,
    STOP,
    closing_message,
    uncommit_last_batch,
    message,
    record,
    collect_rows,
    corrupt_parquet_files,
    status,
)


def test_every_status_record_is_stamped_with_processing_time(spark, inputs, reopen):
    inputs.add(
        "broker_records",
        record(1, "status", {"status": 1, "msgid": " Ö", "time": 5}),
        record(2, "status", '{"msgid": "cut off'),
        record(3, "Status", {"msgid": "other topic"}),
    )
    start_ms = int(time.time()) * 1000
    stamped_df = relays.status_stamp_stream(spark, inputs.path, reopen())
    assert collect_rows(stamped_df, "seq", "status", "msgid") == [
        (1, "1", " Ö"),
        (2, None, None),
    ]
    ((timestamp_ms,),) = set(collect_rows(stamped_df, "time"))
    assert timestamp_ms % 1000 == 0 and start_ms <= timestamp_ms <= time.time() * 1000
    assert collect_rows(reopen().topic("statusAnalytic").read(), "key") == [
        (None,),
        (" Ö",),
    ]


@pytest.mark.parametrize(
    ("horizon", "pause_ms"), [(None, 400 * DAY_MS), ("1 day", HOUR_MS)]
)
def test_redeliveries_are_deduplicated_across_restarts(
    spark, inputs, reopen, horizon, pause_ms
):
    for run in range(3):
        keys = [("status", msgid) for msgid in ("a", "a", run, None)] + [
            ("messenger", "a")
        ]
        for seq, (topic, msgid) in enumerate(keys, 10 * run):
            payload = {"msgid": msgid, "sent_as": seq}
            inputs.add(
                "broker_records", record(seq, topic, payload, STOP + run * pause_ms)
            )
        deduplicated_df = relays.redelivery_dedupe_stream(
            spark, inputs.path, horizon, reopen()
        )
        if run == 1:
            uncommit_last_batch(reopen())
    expected = [("messenger", "a")] + [
        ("status", msgid) for msgid in ("0", "1", "2", "a")
    ]
    assert collect_rows(deduplicated_df, "topic", "msgid") == expected
    assert all(
        json.loads(row.payload)["sent_as"] == row.seq
        for row in deduplicated_df.collect()
    )
    assert collect_rows(reopen().quarantine("deduplication").read(), "seq") == [
        (3,),
        (13,),
        (23,),
    ]


def test_silent_session_is_reported_as_soon_as_timeout_is_exceeded(
    spark, inputs, reopen
):
    deadline_ms = START + 10 * MINUTE_MS
    inputs.add(
        "messenger",
        message("heard"),
        message("tick", sessionid=None, stored_ms=deadline_ms),
    )
    assert (
        collect_rows(silence.stream_silent_sessions(spark, inputs.path, reopen())) == []
    )
    inputs.add("messenger", message("tock", sessionid=None, stored_ms=deadline_ms + 1))
    alerts_df = silence.stream_silent_sessions(spark, inputs.path, reopen())
    assert collect_rows(alerts_df) == [("s", START, deadline_ms, 1)]


def test_late_disconnect_merges_two_open_bursts(spark, inputs, reopen):
    def make_offline_status(event_minute, arrival_minute):
        return status(
            "d",
            START + event_minute * MINUTE_MS,
            "offline",
            START + arrival_minute * MINUTE_MS,
        )

    expected = [("d", START, START + 10 * MINUTE_MS, 3)]
    inputs.add(
        "status_messages", make_offline_status(0, 0), make_offline_status(10, 10)
    )
    assert (
        collect_rows(flapping.stream_flapping_bursts(spark, inputs.path, reopen()))
        == []
    )
    inputs.add(
        "status_messages",
        make_offline_status(5, 30),
        make_offline_status(10, 31),
        make_offline_status(500, 500),
    )
    assert (
        collect_rows(flapping.stream_flapping_bursts(spark, inputs.path, reopen()))
        == expected
    )
    assert collect_rows(reopen().collection("flapping_bursts").read()) == expected


def test_late_status_updates_since_timestamp_but_not_current_status(
    spark, inputs, reopen
):
    inputs.add(
        "status_messages",
        *(status("d", event_ms, "online") for event_ms in (10, 20, 30, 40)),
    )
    presence.stream_device_presence(spark, inputs.path, reopen())
    inputs.add("status_messages", status("d", 25, "offline"), status("d", 40, "online"))
    presence_df = presence.stream_device_presence(spark, inputs.path, reopen())
    assert collect_rows(presence_df) == [("d", "online", 40, 30, 5)]


def test_correction_retracts_run_from_previous_owner(spark, inputs, reopen):
    inputs.add("gensets", {"msgid": "d", "userid": "u"}, {"msgid": "e", "userid": "v"})
    versions = [
        closing_message("m", 1, 11),
        closing_message("m", 1, 21, rpi="e"),
        closing_message("m", 1, 0),
    ]
    for seq, (version, expected) in enumerate(
        zip(versions, [[("u", 10)], [("v", 20)], []])
    ):
        inputs.add("broker_records", record(seq, "messenger", version))
        totals_df = runs.stream_user_run_totals(spark, inputs.path, reopen())
        assert collect_rows(totals_df, "user_id", "active_ms") == expected


def test_out_of_order_retraction_applies_and_state_holds_only_runs(
    spark, inputs, reopen
):
    inputs.add("gensets", {"msgid": "d", "userid": "u"})
    for seq, payload in (
        (5, message("m")),
        (6, closing_message("run", 1, 3)),
        (4, closing_message("m", 1, 11)),
    ):
        inputs.add("broker_records", record(seq, "messenger", payload))
        totals_df = runs.stream_user_run_totals(spark, inputs.path, reopen())
    assert collect_rows(totals_df, "runs", "active_ms") == [(1, 2)]
    assert collect_rows(reopen().state("run_credits", ["msgid"]).read(), "msgid") == [
        ("run",)
    ]
    assert not reopen().checkpoint("user-run-totals").find("state/*")


@pytest.mark.parametrize(
    "name",
    [
        "stream_user_run_totals",
        "stream_close_offline_match",
        "stream_device_presence",
        "redelivery_dedupe_stream",
        "metric_hourly_rollup",
    ],
)
def test_micro_batch_prunes_state_partitions_of_other_days(spark, inputs, reopen, name):
    inputs.add("gensets", {"msgid": "d", "userid": "u"})
    for seq, event_ms in enumerate([START + HOUR_MS, STOP + HOUR_MS]):
        entries = [("g01opetb", 1), ("g01opete", event_ms), ("x", 1)]
        closing_msg = message(f"d-{event_ms}-operation", *entries, time=event_ms)
        inputs.add("messenger", closing_msg).add(
            "broker_records", record(seq, "messenger", closing_msg)
        )
        inputs.add("status_messages", status("d", event_ms, "offline"))
        all_jobs()[name](spark, inputs.path, workspace=reopen())
        assert reopen().root.find(f"state/*/*/key_part={event_ms // DAY_MS}")
        corrupt_parquet_files(reopen(), f"state/*/*/key_part={START // DAY_MS}")


def test_rows_older_than_watermark_are_quarantined(spark, inputs, reopen):
    inputs.add("messenger", message("now", ("x", 1), time=STOP))
    readings.stream_metric_windows(spark, inputs.path, reopen())
    inputs.add(
        "messenger",
        message("old", ("x", 1)),
        message("recent", ("x", 1), time=STOP - 1),
    )
    windows_df = readings.stream_metric_windows(spark, inputs.path, reopen())
    assert sum(count for (count,) in collect_rows(windows_df, "readings")) == 2 * 3
    assert collect_rows(reopen().quarantine("metric_windows").read(), "time") == [
        (START,)
    ]


@pytest.mark.parametrize("name", ["status_stamp_stream", "stream_flapping_bursts"])
def test_stream_without_input_files_returns_no_rows(spark, tmp_path, name):
    for table in ("broker_records", "status_messages"):
        (tmp_path / f"{table}.parquet").mkdir()
    assert all_jobs()[name](spark, str(tmp_path)).collect() == []


def test_service_runs_both_jobs_from_one_config(spark, inputs, reopen, tmp_path):
    config_path = tmp_path / "service.toml"
    config_path.write_text(
        'status_topic = "in"\nstamped_status_topic = "out"\nbatch_interval_ms = 50\n'
    )
    inputs.add(
        "broker_records", record(1, "in", {"msgid": "a"}), record(2, "status", {})
    )
    inputs.add("messenger", closing_message("m", 1, 2, time=STOP))
    path_args = [
        "--data",
        inputs.path,
        "--workspace",
        reopen().root.path,
        "--config",
        str(config_path),
    ]
    main(["serve", *path_args, "--batch-runs", "2", "--clock-ms", str(STOP)], spark)
    assert collect_rows(reopen().topic("out").read(), "key") == [("a",)]
    assert collect_rows(reopen().table("analyticoperation").read(), "last_run_ms") == [
        (STOP + 50,)
    ]
    assert not spark.streams.active


def test_service_reads_and_writes_configured_database(spark, inputs, tmp_path):
    """Use directories of ORC files to simulate the database tables."""
    config_path = tmp_path / "service.toml"
    config_path.write_text(
        f'[database]\nformat = "orc"\noptions.path = "{tmp_path}/db/{{table}}"\n'
    )
    messages_df = spark.createDataFrame(
        [closing_message("m", 1, 1 + HOUR_MS, time=STOP)], TELEMETRY
    )
    messages_df.write.orc(f"{tmp_path}/db/messenger")
    target_path = f"{tmp_path}/db/analyticoperation"
    spark.createDataFrame([], "id string, duration double").write.orc(target_path)
    monitor_service_run(spark, inputs.path, ServiceConfig.load(str(config_path)))
    assert collect_rows(spark.read.option("mergeSchema", True).orc(target_path)) == [
        ("m", 1.0)
    ]


def test_cli_passes_options_to_job(spark, inputs, tmp_path):
    output_path = str(tmp_path / "result")
    options = ["--data", inputs.path, "--period", "5,9", "--output", output_path]
    main(["run", "fleet_rollup", *options], spark)
    assert collect_rows(spark.read.parquet(output_path)) == [
        ("fleet-9", 0, 5, 9, 0, None, 9)
    ]
