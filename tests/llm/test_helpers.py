import itertools
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from crankwatch.llm import ragged
from crankwatch.llm.columns import running
from crankwatch.llm.graph import find_component_roots
from crankwatch.llm.tiles import assign_tiles
from tests.llm.support import connected_component_ids
from tests.support import collect_rows


def test_running_totals_span_block_boundaries(spark):
    arrays = [list(range(length)) for length in (0, 1, 255, 256, 257, 512, 700)]
    df = spark.createDataFrame([(values,) for values in arrays], "values array<int>")
    totals = df.select(running(F.col("values"), lambda acc, x: acc + x)).collect()
    assert [row[0] for row in totals] == [
        [0, *itertools.accumulate(values)] for values in arrays
    ]


def test_word_cache_returns_correct_values_at_capacity(monkeypatch):
    monkeypatch.setattr(ragged, "_REMEMBERED_WORDS", 2)
    cache_misses = []

    def compute_lengths(words):
        cache_misses.extend(words.to_pylist())
        return pa.array(map(len, words.to_pylist()), pa.int64())

    cache = ragged.WordCache(compute_lengths)
    assert cache(pa.array([b"a", b"bb", b"a", b"ccc"])).to_pylist() == [1, 2, 1, 3]
    assert cache(pa.array([b"ccc", b"bb", b"dddd"])).to_pylist() == [3, 2, 4]
    assert cache_misses == [b"a", b"bb", b"ccc", b"ccc", b"dddd"]


@pytest.mark.usefixtures("as_if_huge")
def test_finds_connected_components_in_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    chain = rng.sample(range(150), 150)
    edges = [*zip(chain, chain[1:]), *((399, leaf) for leaf in range(300, 399)), (7, 7)]
    edges += [tuple(rng.sample(range(150, 300), 2)) for _ in range(70)]
    component_ids = connected_component_ids(list(range(400)), edges)
    edges_df = spark.createDataFrame(edges * 2, "a long, b long").repartition(8)
    expected = [(node, root) for node, root in enumerate(component_ids) if node != root]
    assert collect_rows(find_component_roots(edges_df)) == expected


def test_tiling_yields_each_join_pair_once_and_bounds_tile_size(spark):
    entries_df = spark.range(700).selectExpr(
        "id AS node", "IF(id < 600, 0, id % 10) AS bucket", "id % 3 = 0 AS resident"
    )
    tiles_df = assign_tiles(entries_df, side=50)

    def collect_join_pairs(df, *join_keys):
        probe_df = df.filter("NOT resident").selectExpr(*join_keys, "node AS visitor")
        return collect_rows(
            df.filter("resident").join(probe_df, list(join_keys)), "node", "visitor"
        )

    assert collect_join_pairs(tiles_df, "bucket", "tile") == collect_join_pairs(
        entries_df, "bucket"
    )
    assert (
        tiles_df.groupBy("bucket", "tile", "resident")
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 75
    )
