"""Tests for the shuffle, caching and write behaviour of jobs on large tables."""

import base64
import random
import threading
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import pytest

from crankwatch.metrics import FEATURES, RUN_BEGIN, RUN_END
from crankwatch.operators import keyed
from crankwatch.periods import DAY_MS
from crankwatch.registry import all_jobs
from crankwatch.session import session_settings
from crankwatch.sources import files
from crankwatch.sources.keyed_table import GATHER_BYTES_SETTING
from tests.support import (
    JOBS_WITH_SPECS,
    START,
    STOP,
    assert_matches_spec,
    closing_message,
    message,
    record,
    collect_rows,
)

_MESSAGES, _TEXT_BYTES = 2_000, 10_000


@contextmanager
def shuffling_less_than(spark, limit):
    local_dirs = (
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    )
    existing_files = {
        file for path in local_dirs for file in Path(path).glob("*/shuffle_*.data")
    }
    sizes, stop_event = {}, threading.Event()

    def record_shuffle_sizes() -> None:
        current_files = {
            file for path in local_dirs for file in Path(path).glob("*/shuffle_*.data")
        }
        for file in current_files - existing_files:
            try:
                sizes[file] = file.stat().st_size
            except FileNotFoundError:
                continue

    # Poll because Spark may delete a completed stage's shuffle files long before the job ends.
    def poll_shuffle_files() -> None:
        while not stop_event.wait(0.25):
            record_shuffle_sizes()
        record_shuffle_sizes()

    with ThreadPoolExecutor(1) as pool:
        poll_future = pool.submit(poll_shuffle_files)
        try:
            yield
        finally:
            stop_event.set()
    poll_future.result()
    assert sum(sizes.values()) < limit


@pytest.fixture
def expect_no_bulk_shuffle(spark, inputs, as_if_huge):
    """Check a job's output and shuffle size when it applies a few corrections to a large table."""
    rng = random.Random(1)
    timestamps = range(START, START + _MESSAGES)
    ids = [f"d-{ts}-e" for ts in timestamps]
    # Synthetic, incompressible sensor values.
    texts = (base64.b64encode(rng.randbytes(_TEXT_BYTES)).decode() for _ in ids)
    stored = (
        message(key, ("dump", text), time=ts)
        for key, text, ts in zip(ids, texts, timestamps)
    )
    inputs.add("messenger", *stored)
    for seq, key in enumerate([ids[0], ids[-1], "new", ids[0]]):
        received_ms = STOP + 1 + seq // 3 * DAY_MS
        payload = closing_message(key, 1, 2 + seq, time=received_ms)
        inputs.add("broker_records", record(seq, "messenger", payload, received_ms))

    def check_job(name: str) -> None:
        with shuffling_less_than(spark, _MESSAGES * _TEXT_BYTES // 20):
            result = JOBS_WITH_SPECS[name](spark, inputs.path)
        assert_matches_spec(result, name, inputs.path)

    return check_job


@pytest.fixture
def expect_backlog_to_stay_put(spark, inputs, reopen, as_if_huge):
    """Check a job's output and shuffle size on large new messages with a few duplicate keys."""
    rng, count = random.Random(2), _MESSAGES // 4
    corrected_id = f"d-{START}-e"
    inputs.add(
        "messenger", message(corrected_id), closing_message(f"d-{START + 1}-e", 1, 2)
    )

    def check_job(name: str, first_ms: int = STOP) -> None:
        timestamps = range(first_ms, first_ms + count)
        ids = [
            *(f"d-{ts}-e" for ts in timestamps[:-3]),
            corrected_id,
            f"d-{STOP}-e",
            "malformed",
        ]
        records = []
        for key, time in zip(ids, timestamps):
            # A synthetic, incompressible sensor value.
            dump = ("dump", base64.b64encode(rng.randbytes(_TEXT_BYTES)).decode())
            values = [
                (RUN_BEGIN, START),
                (RUN_END, time),
                *((metric, time - STOP) for metric in FEATURES),
            ]
            records.append(
                record(time, "messenger", message(key, dump, *values, time=time), time)
            )
        inputs.add("broker_records", *records)
        with (
            session_settings(spark, {GATHER_BYTES_SETTING: "0"}),
            shuffling_less_than(spark, count * _TEXT_BYTES // 10),
        ):
            result = all_jobs()[name](spark, inputs.path, workspace=reopen())
        assert result.count() >= count - 1
        assert_matches_spec(result, name, inputs.path)

    return check_job


@pytest.mark.parametrize("filter_blocks", [1, 2**19])
def test_large_table_upsert_is_exact_regardless_of_key_filter_saturation(
    spark, reopen, tmp_path, monkeypatch, filter_blocks
):
    def make_df(start, stop, version, key_type="long"):
        return spark.range(start, stop).selectExpr(
            f"cast(id AS {key_type})", f"int({version}) AS v"
        )

    monkeypatch.setattr(keyed, "_FILTER_BLOCKS", filter_blocks)
    make_df(0, 900, "NULL").write.parquet(seed_path := str(tmp_path / "the seed"))
    table = reopen().table("t", seed=spark.read.parquet(seed_path), version="v")
    with session_settings(spark, {GATHER_BYTES_SETTING: "0"}):
        table.upsert(make_df(800, 950, 5, "int")).upsert(make_df(700, 850, 4))
    assert collect_rows(table.read()) == list(
        enumerate([None] * 700 + [4] * 100 + [5] * 150)
    )


@pytest.fixture
def stored_texts(spark, tmp_path):
    """Return a factory for Parquet-backed DataFrames of ids and incompressible hash strings."""

    def make_parquet_df(start: int, stop: int, num_hashes: int):
        text_expr = f"array_join(transform(sequence(1, {num_hashes}), n -> sha2(id || '-' || n, 512)), '')"
        path = str(tmp_path / f"texts-{start}")
        spark.range(start, stop, 1, 2).selectExpr(
            "id", f"{text_expr} AS text"
        ).write.parquet(path)
        return spark.read.parquet(path)

    return make_parquet_df


def text_lengths(table) -> dict[int, int]:
    lengths = table.read().selectExpr("id", "length(text)").collect()
    assert len(dict(lengths)) == len(lengths)
    return dict(lengths)


def test_upsert_into_small_table_does_not_shuffle_large_batch(
    spark, reopen, stored_texts
):
    table = reopen().table("t", seed=stored_texts(0, 10, 1))
    batch_df = stored_texts(5, 2_000, 80)
    with shuffling_less_than(spark, 2**20):
        table.upsert(batch_df)
    assert text_lengths(table) == dict(enumerate([128] * 5 + [10_240] * 1_995))


def test_upsert_with_many_new_keys_does_not_shuffle_stored_rows(
    spark, reopen, stored_texts, monkeypatch
):
    monkeypatch.setattr(keyed, "_FILTER_BLOCKS", 256)
    table = reopen().table("t", seed=stored_texts(0, 2_000, 80))
    with shuffling_less_than(spark, 2**20):
        table.upsert(stored_texts(1_995, 40_000, 1))
    assert text_lengths(table) == dict(enumerate([10_240] * 1_995 + [128] * 38_005))


def test_overlapping_writes_preserve_session_config(spark):
    first = files.unsorted_writes(spark)
    second = files.unsorted_writes(spark)
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert int(spark.conf.get(files.OPEN_FILES_SETTING)) > 0
    assert spark.conf.get(files.OPEN_FILES_SETTING, None) is None
    with session_settings(
        spark, {files.OPEN_FILES_SETTING: "0"}
    ), files.unsorted_writes(spark):
        assert spark.conf.get(files.OPEN_FILES_SETTING) == "0"


def test_scheduled_ingest_does_not_shuffle_stored_telemetry(expect_no_bulk_shuffle):
    expect_no_bulk_shuffle("ingest_with_scheduled_durations")


def test_reporting_upsert_actions_does_not_shuffle_stored_telemetry(
    expect_no_bulk_shuffle,
):
    expect_no_bulk_shuffle("messenger_upsert")


def test_inactivity_alerts_split_high_volume_day_into_bounded_files(
    spark, reopen, tmp_path
):
    messages_df = spark.range(300_000).selectExpr(
        "string(id) AS msgid",
        "'s' AS sessionid",
        f"{START + 1} + if(id = 0, 1e6, id) AS stored_ms",
    )
    messages_df = messages_df.withColumn(
        "stored_ms", messages_df.stored_ms.cast("long")
    )
    messages_df.write.parquet(str(tmp_path / "messenger.parquet"))
    alerts_df = JOBS_WITH_SPECS["stream_silent_sessions"](
        spark, str(tmp_path), reopen()
    )
    assert collect_rows(alerts_df) == [("s", START + 300_000, START + 900_000, 299_999)]
    backlog_df = spark.read.parquet(
        f"{reopen().root.path}/collections/silence-backlog/released/*"
    )
    row_counts = [
        row["count"]
        for row in backlog_df.groupBy("_metadata.file_path").count().collect()
    ]
    assert sum(row_counts) == 300_000 and max(row_counts) <= 250_000


def test_feature_pipeline_does_not_shuffle_stored_telemetry(expect_no_bulk_shuffle):
    expect_no_bulk_shuffle("wire_to_feature_vectors")


def test_feature_pipeline_does_not_shuffle_new_messages(expect_backlog_to_stay_put):
    expect_backlog_to_stay_put("wire_to_feature_vectors")


@pytest.mark.parametrize("filter_blocks", [1, 2**19])
def test_large_batch_delivery_counts_are_exact_regardless_of_key_filter_saturation(
    spark, inputs, monkeypatch, filter_blocks
):
    monkeypatch.setattr(keyed, "_FILTER_BLOCKS", filter_blocks)
    payloads = [*(closing_message(str(n % 600), 1, n) for n in range(900)), {}, None]
    inputs.add("messenger", closing_message("0", 1, 600), closing_message("599", 1, 2))
    inputs.add(
        "broker_records",
        *(record(n, "messenger", msg) for n, msg in enumerate(payloads)),
    )
    with session_settings(spark, {GATHER_BYTES_SETTING: "0"}):
        actions_df = JOBS_WITH_SPECS["messenger_upsert"](spark, inputs.path)
    assert_matches_spec(actions_df, "messenger_upsert", inputs.path)


def test_topic_ingest_does_not_shuffle_stored_telemetry(expect_no_bulk_shuffle):
    expect_no_bulk_shuffle("topic_ingest_to_tables")


def test_topic_ingest_neither_shuffles_nor_caches_new_messages(
    spark, expect_backlog_to_stay_put, monkeypatch
):
    write_rows = files.Folder.write_rows
    initial_rdds = set(spark._jsc.getPersistentRDDs())
    cached_rdds = []

    def write_and_record_cached_rdds(folder, rows, split_by=()):
        write_rows(folder, rows, split_by)
        cached_rdds.append(set(spark._jsc.getPersistentRDDs()) - initial_rdds)

    monkeypatch.setattr(files.Folder, "write_rows", write_and_record_cached_rdds)
    expect_backlog_to_stay_put("topic_ingest_to_tables")
    assert cached_rdds and not any(cached_rdds)


def test_duration_pipeline_does_not_shuffle_stored_telemetry(expect_no_bulk_shuffle):
    expect_no_bulk_shuffle("wire_to_run_durations")


def test_duration_pipeline_does_not_shuffle_new_messages(expect_backlog_to_stay_put):
    expect_backlog_to_stay_put("wire_to_run_durations")


def test_readings_write_allows_one_open_file_per_day_partition(
    spark, inputs, monkeypatch
):
    write_rows = files.Folder.write_rows
    open_file_limits = []

    def write_and_record_open_file_limit(folder, rows, split_by=()):
        open_file_limits.append(int(spark.conf.get(files.OPEN_FILES_SETTING)))
        write_rows(folder, rows, split_by)

    monkeypatch.setattr(files.Folder, "write_rows", write_and_record_open_file_limit)
    timestamps = [START + day % 30 * DAY_MS for day in range(60)] + [None]
    inputs.add(
        "messenger",
        *(message(str(n), ("a", n), time=ts) for n, ts in enumerate(timestamps)),
    )
    readings_df = JOBS_WITH_SPECS["readings_long_table"](spark, inputs.path)
    assert_matches_spec(readings_df, "readings_long_table", inputs.path)
    assert open_file_limits and min(open_file_limits) > len(set(timestamps))
