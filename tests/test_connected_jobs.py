"""Integration tests for jobs that read each other's output through a shared workspace."""

import json

import pytest

from crankwatch.cli import main
from crankwatch.learning import features
from crankwatch.metrics import FEATURES
from crankwatch.periods import HOUR_MS, MINUTE_MS
from crankwatch.plans import durations, exports, faults
from crankwatch.plans.ingest import messenger_upsert, wire_to_run_durations
from crankwatch.sources.tables import AppendOnlyTable
from crankwatch.streaming import service
from crankwatch.streaming.ingest import topic_ingest_to_tables
from tests.support import (
    START,
    STOP,
    Inputs,
    closing_message,
    message,
    record,
    collect_rows,
)


def electrical(msgid: str, first_value: float | None, **fields: object) -> dict:
    return message(msgid, *zip(FEATURES, [first_value, 2, 3, 4, 5, 6]), **fields)


def test_ingested_closing_message_reaches_downstream_jobs(
    spark, inputs, reopen, tmp_path
):
    inputs.add(
        "messenger", closing_message("stored", 1, 2), closing_message("corrected", 1, 2)
    )
    inputs.add(
        "broker_records",
        record(2, "messenger", closing_message("corrected", 1, 1 + HOUR_MS, time=STOP)),
        record(1, "messenger", closing_message("corrected", 1, 0)),
        record(3, "generator", {"msgid": "d", "userid": "u", "time": "soon"}),
        record(4, "user", {"name": "no key"}),
    )
    assert collect_rows(topic_ingest_to_tables(spark, inputs.path, reopen())) == [
        ("gensets", "d", None, 3),
        ("messenger", "corrected", STOP, 2),
        ("messenger", "stored", START, None),
    ]
    assert collect_rows(
        reopen().quarantine("user_profiles").read(), "seq", "outcome"
    ) == [(4, "no_key")]
    batch_df = durations.run_durations_batch(spark, inputs.path, workspace=reopen())
    assert collect_rows(batch_df, "id", "duration") == [("corrected", 1.0)]
    service_df = service.monitor_service_run(spark, inputs.path, workspace=reopen())
    assert collect_rows(service_df) == [("analyticoperation", "corrected", 2)]
    path_args = [
        "--data",
        inputs.path,
        "--workspace",
        reopen().root.path,
        "--output",
        f"{tmp_path}/out",
    ]
    main(["run", "owner_enrichment", *path_args], spark)
    assert (
        collect_rows(spark.read.parquet(f"{tmp_path}/out"), "user_id") == [("u",)] * 2
    )


def test_backfilled_run_appears_in_live_table(spark, inputs, reopen):
    inputs.add(
        "messenger",
        closing_message("old", 1, 1 + HOUR_MS),
        closing_message("new", 1, 2, time=STOP),
    )
    durations.run_durations_batch(spark, inputs.path, workspace=reopen())
    durations.run_durations_backfill(spark, inputs.path, workspace=reopen())
    live_df = durations.run_durations_periodic(
        spark, inputs.path, due_runs=1, workspace=reopen()
    )
    assert collect_rows(live_df, "id", "last_run_ms") == [("new", STOP), ("old", None)]


def test_duration_pipeline_processes_valid_records_and_quarantines_invalid(
    spark, inputs, reopen
):
    inputs.add(
        "messenger",
        closing_message("stored", 1, 1 + HOUR_MS),
        closing_message("reopened", 1, 2),
    )
    payloads = [
        closing_message("new", 1, 1 + 2 * HOUR_MS),
        closing_message("reopened", 1, 0),
        "[]",
        {},
    ]
    inputs.add(
        "broker_records",
        *(record(seq, "messenger", msg) for seq, msg in enumerate(payloads)),
    )
    result = wire_to_run_durations(spark, inputs.path, reopen())
    assert collect_rows(result, "id", "duration", "from_topic") == [
        ("new", 2, True),
        ("stored", 1, False),
    ]
    quarantined_df = reopen().quarantine("messenger").read()
    assert collect_rows(quarantined_df, "payload", "outcome") == [
        ("[]", "bad_json"),
        ("{}", "no_key"),
    ]


def test_vector_assembly_reads_new_wide_rows_and_fails_on_nulls_by_default(
    spark, inputs, reopen
):
    inputs.add(
        "ml_readings",
        {"id": "replaced"},
        {"id": "kept", **dict.fromkeys(FEATURES, 0.5)},
    )
    inputs.add(
        "messenger",
        electrical("replaced", 1),
        electrical("other", 1, type="Electrical"),
    )
    wide_df = features.electrical_wide_table(spark, inputs.path, reopen())
    assert collect_rows(wide_df) == [
        ("kept", *[0.5] * 6),
        ("replaced", 1, 2, 3, 4, 6, 5),
    ]
    vectors_df = features.feature_vector_assembly(
        spark, inputs.path, workspace=reopen()
    )
    assert collect_rows(vectors_df) == [
        ("kept", *[0.5] * 6),
        ("replaced", 1, 2, 3, 4, 5, 6),
    ]
    assert (
        dict(reopen().snapshot("feature_vectors").read().dtypes)["features"] == "vector"
    )
    with pytest.raises(Exception, match="handleInvalid"):
        features.feature_vector_assembly(spark, inputs.path)


def test_broker_correction_updates_or_deletes_vector(spark, inputs, reopen):
    inputs.add("ml_readings", {"id": "a", **dict.fromkeys(FEATURES, 0.5)})
    inputs.add("messenger", *(electrical(msgid, 1) for msgid in "bcd"))
    payloads = [electrical("c", 7), electrical("d", None)]
    inputs.add(
        "broker_records",
        *(record(seq, "messenger", msg) for seq, msg in enumerate(payloads)),
    )
    expected = [
        ("a", "ml_readings", 0.5),
        ("b", "messenger", 1.0),
        ("c", "broker_records", 7.0),
    ]
    for _ in range(2):
        vectors_df = features.wire_to_feature_vectors(
            spark, inputs.path, "skip", reopen()
        )
        assert collect_rows(vectors_df, "id", "source", "x0") == expected


def test_message_type_correction_retracts_vector(spark, inputs, reopen):
    inputs.add("ml_readings", {"id": "a", **dict.fromkeys(FEATURES, 0.5)})
    inputs.add("messenger", *(electrical(msgid, 1) for msgid in "abc"))
    assert (
        features.wire_to_feature_vectors(spark, inputs.path, workspace=reopen()).count()
        == 3
    )
    payloads = [electrical("a", 1, type="environmental"), electrical("b", 1, type=None)]
    inputs.add(
        "broker_records",
        *(record(seq, "messenger", msg) for seq, msg in enumerate(payloads)),
    )
    vectors_df = features.wire_to_feature_vectors(
        spark, inputs.path, workspace=reopen()
    )
    expected = [("a", "ml_readings", 0.5), ("c", "messenger", 1.0)]
    assert collect_rows(vectors_df, "id", "source", "x0") == expected


def test_correction_or_rule_change_retracts_fault(spark, inputs, reopen, tmp_path):
    timestamped_id = f"d-{START}-electrical"
    inputs.add("fault_rules", {"metric": "x", "hi": 5.0}, {"metric": "y", "hi": 5.0})
    inputs.add(
        "messenger",
        *(message(msgid, ("x", 9), ("y", 9)) for msgid in (timestamped_id, "m")),
    )
    messenger_upsert(spark, inputs.path, reopen())
    exports.analytics_incremental_export(spark, inputs.path, (START,), reopen())
    payloads = [message(timestamped_id, ("x", 1)), message("m", ("x", 1), ("y", 9))]
    inputs.add(
        "broker_records",
        *(record(seq, "messenger", msg) for seq, msg in enumerate(payloads)),
    )
    messenger_upsert(spark, inputs.path, reopen())
    exports.analytics_incremental_export(spark, inputs.path, (STOP,), reopen())
    assert collect_rows(faults.fault_table(reopen()).read(), "id") == [("m-y",)]
    published = collect_rows(reopen().topic(faults.FAULT_TABLE).read(), "value")
    fields = [list(json.loads(value)) for (value,) in published]
    assert fields == [["id", "generator_id", "false_detail", "time"]] * 4

    updated_inputs = Inputs(tmp_path / "changed").add(
        "fault_rules", {"metric": "x", "lo": 5.0}
    )
    faults_df = faults.fault_detection_table(spark, updated_inputs.path, reopen())
    assert collect_rows(faults_df) == [
        (f"{msgid}-x", None, "d", "x:low", START) for msgid in (timestamped_id, "m")
    ]


def test_scheduled_runs_read_table_as_of_run_time(spark, inputs, reopen, monkeypatch):
    first_ms, second_ms, third_ms = (STOP + step * 30 * MINUTE_MS for step in range(3))
    for seq, received_ms in enumerate([first_ms, first_ms + 1, third_ms], 1):
        payload = closing_message("m", 1, 1 + seq * HOUR_MS, time=third_ms)
        inputs.add("broker_records", record(seq, "messenger", payload, received_ms))

    def run_until(clock_ms: int) -> list[tuple]:
        job = service.ingest_with_scheduled_durations
        config = service.ServiceConfig()
        return collect_rows(
            job(spark, inputs.path, config, clock_ms, 2, reopen()), "run_ms", "duration"
        )

    def failing_append(table, rows, label=""):
        if label.startswith("ingested"):
            raise ConnectionError
        original_append(table, rows, label)

    assert run_until(second_ms) == [(first_ms, 1.0), (second_ms, 2.0)]
    original_append = AppendOnlyTable.append
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(AppendOnlyTable, "append", failing_append)
        run_until(third_ms)
    fourth_ms = third_ms + 30 * MINUTE_MS
    expected = [(first_ms, 1.0), (second_ms, 2.0), (third_ms, 3.0), (fourth_ms, 3.0)]
    assert run_until(third_ms + HOUR_MS) == expected


def test_service_runs_ingest_when_enabled(spark, inputs, reopen):
    inputs.add("broker_records", record(1, "messenger", message("m")))
    config = service.ServiceConfig(ingest=True)
    service.monitor_service_run(spark, inputs.path, config, workspace=reopen())
    assert collect_rows(reopen().table("messenger").read(), "msgid") == [("m",)]
    assert not spark.streams.active
