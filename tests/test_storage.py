from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from crankwatch.periods import DAY_MS, Period
from crankwatch.sources import commits
from crankwatch.sources.scratch import materialize, shared_folder, staged
from crankwatch.sources.workspace import Workspace
from tests.support import (
    START,
    sort_rows,
    get_query_plan,
    collect_rows,
    corrupt_parquet_files,
)


@pytest.fixture
def frame(spark):
    return lambda *rows: spark.createDataFrame(rows, "id string, time long")


def test_latest_upsert_replaces_entire_row(frame, reopen):
    seed_df = frame(("a", 1), ("b", 1), ("c", 1))
    reopen().table("t", seed=seed_df).upsert(frame(("a", 2), ("d", 2))).upsert(
        frame(("a", None))
    )
    table = reopen().table("t", seed=seed_df)
    assert collect_rows(table.read()) == [("a", None), ("b", 1), ("c", 1), ("d", 2)]
    table.upsert(frame(("b", 3))).upsert(frame(("c", 4)))
    assert collect_rows(reopen().table("t").read()) == [
        ("a", None),
        ("b", 3),
        ("c", 4),
        ("d", 2),
    ]


def test_upsert_persists_seed_rows(frame, reopen):
    reopen().table("t", seed=frame(("a", 1))).upsert(frame(("b", 2)))
    assert collect_rows(reopen().table("t").read()) == [("a", 1), ("b", 2)]


def test_versioned_upsert_ignores_older_rows(frame, reopen):
    table = reopen().table("t", seed=frame(("a", None), ("b", None)), version="time")
    table.upsert(frame(("a", 5))).upsert(frame(("a", 4), ("b", 4)))
    assert collect_rows(table.upsert(frame(("a", 3), ("b", 6))).read()) == [
        ("a", 5),
        ("b", 6),
    ]


def test_replace_deletes_only_keys_in_scope_and_prunes_other_days(frame, reopen):
    old_id, deleted_id, updated_id, unchanged_id, last_day_id = (
        f"{name}-{START + day * DAY_MS}-r"
        for name, day in zip("abcde", (0, 1, 1, 1, 2))
    )
    table = reopen().table("t").upsert(frame((old_id, 1)))
    table.upsert(
        frame(
            *((key, 1) for key in (deleted_id, updated_id, unchanged_id, last_day_id))
        )
    )
    corrupt_parquet_files(reopen(), "tables/t/commit_no=1")
    scope_df = frame(
        *((key, 1) for key in (deleted_id, deleted_id, updated_id, last_day_id, None))
    ).select("id")
    table.replace(frame((updated_id, 2)), scope_df)
    later_keys_df = frame(
        *((key, 1) for key in (deleted_id, updated_id, unchanged_id, last_day_id))
    ).select("id")
    assert collect_rows(reopen().table("t").read(only=later_keys_df)) == [
        (updated_id, 2),
        (unchanged_id, 1),
    ]


def test_retried_write_is_skipped_and_prior_snapshot_is_readable(frame, reopen):
    table = (
        reopen()
        .table("t")
        .upsert(frame(("a", 1)), "one")
        .upsert(frame(("a", 2)), "two")
    )
    assert collect_rows(table.upsert(frame(("a", 9)), "one").read()) == [("a", 2)]
    assert collect_rows(table.read(before="two")) == [("a", 1)]
    assert not table.exists(before="one")


def test_writer_deletes_only_its_own_superseded_partitions(frame, reopen, monkeypatch):
    monkeypatch.setattr(commits, "_RETENTION_S", 0)
    reopen().table("t").upsert(frame(("a", 0)))
    table = reopen().table("t")
    for batch_id in (1, 2, 3, 2):
        table.upsert(frame(("a", batch_id)), f"batch-{batch_id}")
    assert collect_rows(table.read()) == [("a", 3)]
    commits_with_data = {
        path.partition("/")[0] for path in table.commits.folder.find("*/key_part=*")
    }
    assert commits_with_data == {"commit_no=1", "commit_no=4"}


def test_failed_write_is_not_committed_and_can_be_retried(frame, reopen):
    topic = reopen().topic("t")
    topic.append(frame(("a", 1)))
    with pytest.raises(SparkRuntimeException):
        topic.append(
            frame(("b", 2)).withColumn("time", F.raise_error("lost").cast("long")), "x"
        )
    assert collect_rows(topic.read()) == [("a", 1)]
    topic.append(frame(("b", 2)), "x")
    assert collect_rows(reopen().topic("t").read()) == [("a", 1), ("b", 2)]


def test_read_after_many_upserts_needs_no_shuffle_or_join(frame, reopen, as_if_huge):
    table = reopen().table("t", seed=frame(("seeded", 0)))
    for day in range(5):
        table.upsert(frame((f"d-{START + day * DAY_MS}-x", day), ("again", day)))
    plan = get_query_plan(table.upsert(frame()).read())
    assert table.read().count() == 7 and "Exchange" not in plan and "Join" not in plan


def test_small_upserts_and_filtered_reads_prune_other_partitions(frame, reopen):
    old_id = f"d-{START}-x"
    new_id = f"d-{START + DAY_MS}-x"
    table = (
        reopen()
        .table("messenger")
        .upsert(frame((old_id, START), (new_id, START + DAY_MS)))
    )
    corrupt_parquet_files(reopen(), f"tables/messenger/*/key_part={START // DAY_MS}")
    table.upsert(frame((new_id, START + DAY_MS + 1)))
    expected = [(new_id, START + DAY_MS + 1)]
    assert collect_rows(table.read(only=frame((new_id, 0)).select("id"))) == expected
    assert collect_rows(table.read(during=Period.after(START + DAY_MS))) == expected


def test_correction_moves_key_to_another_day_or_null_timestamp(frame, reopen):
    table = reopen().table("analyticoperation")
    key = f"d-{START}-x"
    for time_ms in (START, START + 3 * DAY_MS, None, -5):
        assert collect_rows(table.upsert(frame((key, time_ms))).read()) == [
            (key, time_ms)
        ]
        assert table.read(during=Period(START, START + 1)).count() == (time_ms == START)
    table.upsert(frame(("untimed", None), ("stale", 5), ("other day", DAY_MS)))
    table.replace_days(frame((key, 7), ("outside", -1)), Period(0, DAY_MS))
    assert collect_rows(table.read()) == [
        (key, 7),
        ("other day", DAY_MS),
        ("untimed", None),
    ]


def test_replacing_days_preserves_other_days_and_null_timestamps(frame, reopen):
    initial_rows = [("old", day * DAY_MS) for day in range(-1, 4)] + [("old", None)]
    reopen().daily_table("t").replace(frame(*initial_rows))
    table = reopen().daily_table("t")
    table.replace(frame(("new", DAY_MS), ("outside", 0)), Period(DAY_MS, 3 * DAY_MS))
    table.replace(frame(), Period(-DAY_MS, 0))
    expected = sort_rows(
        [("old", 0), ("new", DAY_MS), ("old", 3 * DAY_MS), ("old", None)]
    )
    assert collect_rows(table.read(), "id", "time") == expected
    assert collect_rows(reopen().daily_table("t").read(), "id", "time") == expected
    with pytest.raises(ValueError, match="midnight"):
        table.replace(frame(), Period(1, DAY_MS))


def test_intermediate_results_use_configured_checkpoint_dir(spark, frame, tmp_path):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in file for file in materialize(frame(("a", 1))).inputFiles()
    )
    assert Workspace(spark).root.path.startswith(checkpoint_dir)
    with staged(spark, frame(("a", 1))) as staged_df:
        file = Path(staged_df.inputFiles()[0].removeprefix("file://"))
        assert file.exists()
    assert not file.exists()


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(
        master="local-cluster[2,1,512]", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))
