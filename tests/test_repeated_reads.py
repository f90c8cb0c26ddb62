"""Test how often large writes scan their rows, and that they handle edge cases like small writes."""

from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from crankwatch.metrics import FEATURES
from crankwatch.operators import keyed
from crankwatch.periods import DAY_MS, Period
from crankwatch.session import session_settings
from crankwatch.sources.keyed_table import GATHER_BYTES_SETTING
from crankwatch.sources.scratch import ScratchFolder
from tests.support import (
    JOBS_WITH_SPECS,
    START,
    assert_matches_spec,
    closing_message,
    sort_rows,
    message,
    record,
    collect_rows,
)


@pytest.fixture(autouse=True)
def every_file_is_bulky(spark, as_if_huge):
    with session_settings(spark, {GATHER_BYTES_SETTING: "0"}):
        yield


@pytest.fixture
def store(spark, tmp_path_factory):
    def create_parquet_df(rows, schema="id long, v long"):
        path = str(tmp_path_factory.mktemp("stored") / "rows")
        spark.createDataFrame(list(rows), schema).coalesce(2).write.parquet(path)
        return spark.read.parquet(path)

    return create_parquet_df


@pytest.fixture
def reads(spark):
    return spark.sparkContext.accumulator(0)


def with_read_counter(df, reads):
    """Return the same rows, incrementing the ``reads`` accumulator each time a row is read."""

    def count_read() -> bool:
        reads.add(1)
        return True

    return df.filter(F.udf(count_read, "boolean").asNondeterministic()())


@pytest.fixture
def count_staged(reads, monkeypatch):
    """Return a function that enables read counting for staged DataFrames with a given column."""
    original_store = ScratchFolder.store

    def track_staged_reads(column: str) -> None:
        def store_with_counter(folder, df):
            staged_df = original_store(folder, df)
            return (
                with_read_counter(staged_df, reads)
                if column in staged_df.columns
                else staged_df
            )

        monkeypatch.setattr(ScratchFolder, "store", store_with_counter)

    return track_staged_reads


def test_each_upsert_reads_stored_rows_once(reopen, store, reads, monkeypatch):
    seed_df = with_read_counter(store((n, None) for n in range(2_000)), reads)
    table = reopen().table("t", seed=seed_df, version="v")
    read_folders = table.commits.read_folders
    monkeypatch.setattr(
        table.commits,
        "read_folders",
        lambda folders: with_read_counter(read_folders(folders), reads),
    )
    table.upsert(store((n, 2) for n in range(1_900, 2_100)))
    assert reads.value == 2_000
    table.upsert(store((n, 1) for n in range(1_800, 2_000)))
    assert reads.value == 2_000 + 2_100
    assert collect_rows(table.read()) == list(
        enumerate([None] * 1_800 + [1] * 100 + [2] * 200)
    )


def test_prediction_pipeline_reads_large_batch_of_new_feature_rows_once(
    spark, inputs, reads, count_staged
):
    ids = [f"d-{START + n}-e" for n in range(2_000)]
    features = dict.fromkeys(FEATURES, 1.0)
    inputs.add("messenger", *(message(key, *features.items()) for key in ids))
    inputs.add(
        "ml_readings", *({"id": key, **features} for key in (ids[0], ids[1], "kept"))
    )
    inputs.add("broker_records", record(1, "messenger", message(ids[1])))
    count_staged(FEATURES[0])
    vectors_df = JOBS_WITH_SPECS["wire_to_feature_vectors"](spark, inputs.path)
    assert_matches_spec(vectors_df, "wire_to_feature_vectors", inputs.path)
    assert reads.value == len(ids)


def test_batch_pipeline_deduplicates_redeliveries_once(
    spark, inputs, reopen, reads, count_staged
):
    ids = [f"d-{START + n}-e" for n in range(5_010)]
    inputs.add("messenger", *(closing_message(key, 1, 2) for key in ids[:5_000]))
    payloads = [
        closing_message(key, 1, 3 + n) for n, key in enumerate(ids[-20:] + ids[-15:-5])
    ]
    # Synthetic payloads: one with a null timestamp and three that must be rejected.
    payloads += [closing_message(ids[0], 1, 9, time=None), {"msgid": None}, "{", None]
    inputs.add(
        "broker_records",
        *(record(n, "messenger", payload) for n, payload in enumerate(payloads)),
    )
    count_staged("outcome")
    durations_df = JOBS_WITH_SPECS["wire_to_run_durations"](
        spark, inputs.path, reopen()
    )
    assert_matches_spec(durations_df, "wire_to_run_durations", inputs.path)
    assert reopen().quarantine("messenger").read().count() == 3
    # One scan for the quarantine, one for the keys and three for the deduplicated rows.
    assert reads.value <= 5 * len(payloads)


@pytest.mark.parametrize("added", [200, 3_000])
@pytest.mark.parametrize("filter_blocks", [1, 2**19])
def test_large_upsert_preserves_null_keys_duplicates_and_edge_case_timestamps(
    reopen, store, monkeypatch, filter_blocks, added
):
    monkeypatch.setattr(keyed, "_FILTER_BLOCKS", filter_blocks)
    schema = "id string, time long"
    next_day_ms = START + DAY_MS
    duplicate_id, updated_id, new_id = (f"{name}-{START}-e" for name in "abc")
    unchanged = [
        (None, START),
        (None, None),
        ("", -1),
        (duplicate_id, START),
        (duplicate_id, START),
    ]
    unchanged += [(f"d-{START + n}-e", START) for n in range(900)]
    batch = [
        (updated_id, next_day_ms),
        (new_id, START),
        (new_id, START),
        (None, 5),
        ("untimed", None),
    ]
    batch += [(f"e-{START + n}-e", START) for n in range(added)]
    seed_df = store([*unchanged, (updated_id, START), (updated_id, None)], schema)
    reopen().table("messenger", seed=seed_df).upsert(store(batch, schema)).upsert(
        store([], schema)
    )
    table = reopen().table("messenger")
    assert collect_rows(table.read()) == sort_rows(unchanged + batch)
    assert collect_rows(table.read(during=Period.after(START))) == [
        (updated_id, next_day_ms)
    ]


@pytest.mark.parametrize(
    "seeded, written", [([], [(1, 2.5)]), ([(1, 2)], []), ([], [])]
)
def test_large_upsert_handles_empty_inputs_and_widens_types(
    reopen, store, seeded, written
):
    reopen().table("t", seed=store(seeded)).upsert(store(written, "id int, v double"))
    result_df = reopen().table("t").read()
    assert result_df.dtypes == [("id", "bigint"), ("v", "double")]
    assert collect_rows(result_df) == seeded + written


def test_failed_large_upsert_is_not_committed_and_can_be_retried(spark, reopen, store):
    seed_rows = [(n, 0) for n in range(500)]
    table = reopen().table("t", seed=store(seed_rows))
    batch_df = store([(499, 1), (500, 1)])
    with pytest.raises(SparkRuntimeException):
        table.upsert(batch_df.withColumn("v", F.raise_error("lost").cast("long")), "x")
    assert not reopen().table("t").exists()
    assert collect_rows(table.upsert(batch_df, "x").read()) == [
        *seed_rows[:-1],
        (499, 1),
        (500, 1),
    ]
    commit_files = map(str, Path(table.commits.latest().path).rglob("*.parquet"))
    assert spark.read.parquet(*commit_files).count() == 501
