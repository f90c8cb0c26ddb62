"""Test that jobs return exact results on skewed, dirty data using large-cluster code paths."""

import pytest

from crankwatch.periods import DAY_MS
from crankwatch.session import session_settings
from crankwatch.streaming.backlog import BATCH_BYTES_SETTING, RANGE_MS_SETTING
from tests.awkward_fleet import EdgeCaseFleet
from tests.support import JOBS_WITH_SPECS, Inputs, assert_matches_spec

# Maps each streaming job to the tables it reads incrementally.
STREAMED_TABLES = {
    "broker_route_stream": ("broker_records",),
    "telemetry_clean_stream": ("broker_records",),
    "document_sink_copy": ("broker_records",),
    "topic_ingest_to_tables": ("broker_records",),
    "stream_fault_alerts": ("broker_records",),
    "stream_user_run_totals": ("broker_records",),
    "stream_run_durations": ("messenger",),
    "stream_metric_windows": ("messenger",),
    "stream_silent_sessions": ("messenger",),
    "stream_device_presence": ("status_messages",),
    "stream_flapping_bursts": ("status_messages",),
    "stream_close_offline_match": ("messenger", "status_messages"),
}
# Maps each watermarked streaming job to its checkpoint name.
NEEDS_ARRIVAL_ORDER = {
    "stream_metric_windows": "metric_windows",
    "stream_silent_sessions": "silence",
    "stream_flapping_bursts": "flapping_bursts",
}


@pytest.fixture(scope="module")
def fleet_dir(tmp_path_factory) -> str:
    return EdgeCaseFleet(seed=1).write(Inputs(tmp_path_factory.mktemp("fleet"))).path


@pytest.mark.parametrize("name", NEEDS_ARRIVAL_ORDER)
def test_processes_out_of_order_backlog_in_multiple_batches(
    spark, inputs, reopen, name
):
    fleet, (table,) = EdgeCaseFleet(seed=3), STREAMED_TABLES[name]
    fleet.write(inputs, without=[table])
    fleet.random.shuffle(rows := fleet.tables[table])
    for file_index in range(3):
        inputs.add(table, *rows[file_index::3])
    with session_settings(
        spark, {BATCH_BYTES_SETTING: "1", RANGE_MS_SETTING: str(5 * DAY_MS)}
    ):
        result_df = JOBS_WITH_SPECS[name](spark, inputs.path, workspace=reopen())
    assert_matches_spec(result_df, name, inputs.path)
    assert len(reopen().checkpoint(NEEDS_ARRIVAL_ORDER[name]).find("sources/0/*")) > 1
