import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from crankwatch.llm.queries import shard_index
from crankwatch.llm.sharding import assign_shard, write_shuffled_shards
from crankwatch.session import session_settings
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import sort_rows, collect_rows


def assert_contiguous_slots(sharded_df) -> None:
    positions = collect_rows(sharded_df, "shard", "slot")
    sizes = Counter(shard for shard, _ in positions)
    assert positions == [
        (shard, slot) for shard in sorted(sizes) for slot in range(sizes[shard])
    ]


@pytest.mark.parametrize("shards", [1, 8, 100])
def test_shards_are_balanced_and_rows_move_only_to_added_shard(spark, shards):
    shards_df = spark.range(50_000).select(
        assign_shard("id", shards), assign_shard("id", shards + 1)
    )
    before, after = np.array(shards_df.collect()).T
    assert ((after == before) | (after == shards)).all()
    assert np.bincount(after) == pytest.approx(
        [50_000 / (shards + 1)] * (shards + 1), rel=0.2
    )


def test_bucket_files_store_shuffled_documents_in_slot_order(spark, tmp_path):
    documents_df = spark.range(4_000).selectExpr("id AS doc_id", "'copy' AS text")
    sharded_df = write_shuffled_shards(
        documents_df, str(tmp_path / "out"), 2, bucket_bytes=30_000
    )
    assert_contiguous_slots(sharded_df)
    tables = [
        pq.read_table(file)
        for file in sorted((tmp_path / "out/shard=1").glob("*.parquet"))
    ]
    assert len(tables) == 5 and max(map(len, tables)) < 500
    slots, ids = (
        np.concatenate([table[name] for table in tables]) for name in ("slot", "doc_id")
    )
    assert slots.tolist() == list(range(len(slots)))
    assert abs(np.corrcoef(slots, ids)[0, 1]) < 0.1
    assert np.mean(np.diff(ids) > 0) == pytest.approx(0.5, abs=0.05)


def test_shuffle_order_depends_on_seed_not_partitioning(spark, tmp_path):
    documents_df = spark.range(500).selectExpr("id AS doc_id", "string(id) AS text")

    def shuffle_and_collect(name: str, num_partitions: int, seed: int) -> list[tuple]:
        with session_settings(
            spark, {"spark.sql.shuffle.partitions": str(num_partitions)}
        ):
            df = documents_df.repartition(num_partitions)
            path = str(tmp_path / name)
            return collect_rows(
                write_shuffled_shards(df, path, 3, seed, bucket_bytes=5_000)
            )

    assert (
        shuffle_and_collect("a", 1, seed=7)
        == shuffle_and_collect("b", 23, seed=7)
        != shuffle_and_collect("c", 1, seed=8)
    )


def test_handles_duplicate_ids_null_ids_and_conflicting_columns(spark, tmp_path):
    rows = [(1, "a"), (1, "a"), (1, "b"), (None, None), (None, "")]
    documents_df = with_conflicting_columns(make_documents_df(spark, rows)).withColumn(
        "slot", F.lit("old")
    )
    sharded_df = write_shuffled_shards(documents_df, str(tmp_path / "out"), 4)
    assert collect_rows(sharded_df, "doc_id", "text") == sort_rows(rows)
    assert_contiguous_slots(sharded_df)
    assert_conflicting_columns_preserved(sharded_df)


def test_shard_index_describes_every_written_document(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, "long " * 400_000]
    index_df = shard_index(spark, write_corpus(tmp_path, enumerate(texts)))
    encoded = [(text or "").encode() for text in texts]
    expected = [
        (n, len(text) + 1, zlib.crc32(text), "key") for n, text in enumerate(encoded)
    ]
    assert collect_rows(index_df, "doc_id", "size", "text_crc32", "law") == expected
    assert index_df.filter("grown_shard NOT IN (shard, 8) OR shard > 7").isEmpty()
    assert_contiguous_slots(index_df)
    assert shard_index(spark, write_corpus(tmp_path)).collect() == []
