"""Test operators against brute-force Python, with and without splitting of skewed groups."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from crankwatch.operators.asof import asof_join
from crankwatch.operators.clipping import sigma_clip
from crankwatch.operators.components import find_pointer_components
from crankwatch.operators.lookup import left_join_dimension
from crankwatch.operators.neighbours import nearest_neighbours
from crankwatch.operators.ordered import (
    OrderedGroups,
    preceding_sum,
    following,
    previous,
)
from crankwatch.operators.ranking import exact_percentiles, with_rank
from crankwatch.operators.slicing import plan_slices
from crankwatch.session import session_settings
from tests.support import (
    assert_same_rows,
    reference_sigma_clip,
    sort_rows,
    get_query_plan,
    collect_rows,
)


@pytest.fixture(params=["whole", "sliced"])
def either_way(request):
    if request.param == "sliced":
        request.getfixturevalue("as_if_huge")


@pytest.fixture
def series(spark):
    """Return a (key, place, value) DataFrame with long runs of equal values, and its rows by key."""
    choice = random.Random(3).choice
    keys, value = ["hot", "hot", "hot", None, "a", "b"], 0
    rows = [
        (choice(keys), i, value := choice([value] * 12 + [0, 1, None]))
        for i in range(600)
    ]
    rows.append(("alone", 0, 1))
    groups = {
        key: [row for row in rows if row[0] == key] for key in {row[0] for row in rows}
    }
    return spark.createDataFrame(rows, "key string, place int, value int"), groups


def test_skewed_group_is_split_evenly_with_identical_timestamps(spark):
    key_expr = "IF(id % 3 = 0, -1, id div 50) AS key"
    df = spark.range(600_000).selectExpr(key_expr, "0 AS time", "id")
    slices = plan_slices(df, ["key"], ["time", "id"])
    sizes_df = (
        slices.numbered(df, "n")
        .groupBy("key", "n", slices.is_split.alias("split"))
        .count()
    )
    assert sizes_df.agg(F.max("count")).first()[0] < 100_000
    assert collect_rows(sizes_df.filter("split").select("key").distinct()) == [(-1,)]
    assert plan_slices(df.filter("key >= 0"), ["key"], ["time", "id"]) is None


def test_window_aggregates_span_slices(series, either_way):
    df, groups = series
    expected = []
    for rows in groups.values():
        for index, row in enumerate(rows):
            before = [value for *_, value in rows[:index] if value is not None]
            after = [value for *_, value in rows[index + 1 :] if value is not None]
            preceding_aggs = (sum(before), before[-1]) if before else (None, None)
            expected.append((*row, *preceding_aggs, after[0] if after else None))
    annotated_df = OrderedGroups.sized_on(df, ["key"], ["place"]).annotate(
        df,
        total=preceding_sum("value"),
        last=previous("value"),
        next=following("value"),
    )
    assert collect_rows(annotated_df) == sort_rows(expected)


def test_trailing_window_spans_multiple_slices(series, either_way):
    df, groups = series
    expected = {
        (key, row[1]): [prev_row[1] for prev_row in rows[max(index - 90, 0) : index]]
        for key, rows in groups.items()
        for index, row in enumerate(rows)
    }
    result_df = OrderedGroups.sized_on(df, ["key"], ["place"]).trailing(
        df.withColumn("copy", F.col("place")), "copy", 90, "last"
    )
    assert {(row.key, row.place): row.last for row in result_df.collect()} == expected


@pytest.mark.parametrize("min_length", [1, 4])
def test_runs_of_equal_values_are_merged_across_slices(series, either_way, min_length):
    df, groups = series
    expected = []
    for key, rows in groups.items():
        runs = [list(run) for _, run in itertools.groupby(rows, key=lambda row: row[2])]
        for run, next_run in itertools.zip_longest(runs, runs[1:]):
            if len(run) >= min_length and run[0][2] is not None:
                (_, start, label), end, next_start = (
                    run[0],
                    run[-1][1],
                    next_run and next_run[0][1],
                )
                expected.append((key, label, len(run), start, end, next_start))
    runs_df = OrderedGroups.sized_on(df, ["key"], ["place"]).stretches(
        df, "value", "place", min_length
    )
    actual = collect_rows(
        runs_df, "key", "label", "length", "lowest", "last.place", "next"
    )
    assert actual == sort_rows(expected)


@pytest.mark.parametrize(
    ("direction", "tolerance"), [("backward", None), ("forward", 2), ("nearest", 2)]
)
def test_asof_join(spark, either_way, direction, tolerance):
    choice = random.Random(4).choice
    keys = ["hot", "hot", "a", "b", None]
    times = [*range(60), *[30] * 40, None]
    rows = [(row_id, choice(keys), choice(times)) for row_id in range(400)]
    events = list({(choice(keys), choice(times)) for _ in range(50)})

    def find_match(key, time):
        candidates = [
            ts for k, ts in events if k == key and None not in (key, ts, time)
        ]
        signs = {"backward": (-1, 0), "forward": (0, 1), "nearest": (-1, 0, 1)}[
            direction
        ]
        in_direction = [ts for ts in candidates if np.sign(ts - time) in signs]
        in_range = [
            ts
            for ts in in_direction
            if tolerance is None or abs(ts - time) <= tolerance
        ]
        return min(in_range, key=lambda ts: (abs(ts - time), -ts), default=None)

    left_df = spark.createDataFrame(rows, "id int, key string, time long")
    right_df = spark.createDataFrame(events, "key string, at long")
    joined_df = asof_join(
        left_df, right_df, "key", "time", "at", direction, tolerance, row_id="id"
    )
    assert collect_rows(joined_df) == sort_rows(
        (*row, find_match(*row[1:])) for row in rows
    )


def test_ranks_and_percentiles_are_exact(spark, either_way):
    scores = sorted([0] * 100 + random.Random(5).choices(range(-50, 200), k=200))
    df = spark.createDataFrame(
        [("all", score) for score in scores], "key string, score long"
    )
    ranks = [
        ("all", score, 1 + sum(other > score for other in scores)) for score in scores
    ]
    assert collect_rows(with_rank(df, "score")) == ranks
    counts_df = df.groupBy("key", "score").count()
    result_df = exact_percentiles(
        counts_df, ["key"], "score", {"p7": 7, "p50": 50, "p100": 100}
    )
    assert collect_rows(result_df) == [("all", scores[20], scores[149], scores[299])]


@pytest.mark.parametrize(
    ("settings", "marker"),
    [
        ({}, "BroadcastHashJoin"),
        ({"spark.sql.autoBroadcastJoinThreshold": "10"}, "SortMergeJoin"),
        (
            {
                "spark.sql.autoBroadcastJoinThreshold": "10",
                "spark.sql.adaptive.enabled": "false",
            },
            "_salt",
        ),
    ],
)
def test_dimension_join_broadcasts_only_small_tables(spark, settings, marker):
    facts_df = spark.range(300).selectExpr(
        "id", "IF(id < 200, 1, nullif(id, 299)) AS key"
    )
    with session_settings(spark, settings):
        joined_df = left_join_dimension(
            facts_df, spark.range(250).selectExpr("id AS key", "-id AS name"), "key"
        )
        assert marker in get_query_plan(joined_df)
        expected_names = [-1] * 200 + [-key for key in range(200, 250)] + [None] * 50
        assert collect_rows(joined_df, "id", "name") == sort_rows(
            enumerate(expected_names)
        )


def test_pointer_components_handle_chains_cycles_and_stars(spark):
    nodes = [f"n{i:03}" for i in range(700)]
    random.Random(6).shuffle(nodes)
    chain = nodes[:300]
    tailed_cycle = nodes[300:400]
    star = nodes[400:600]
    sorted_chain = sorted(nodes[600:699])
    edges = [
        *itertools.pairwise(chain),
        *itertools.pairwise([*tailed_cycle, tailed_cycle[37]]),
    ]
    edges += [(leaf, star[0]) for leaf in star[1:]]
    edges += [*itertools.pairwise(sorted_chain), (nodes[699], None)]
    result_df = find_pointer_components(
        spark.createDataFrame(edges, "node string, target string")
    )
    components = (
        result_df.groupBy("component")
        .agg(F.sort_array(F.collect_list("node")))
        .collect()
    )
    expected = [chain, tailed_cycle, star, sorted_chain, nodes[699:]]
    assert sorted(row[1] for row in components) == sorted(map(sorted, expected))


@pytest.mark.parametrize(("bins", "max_steps"), [(2**19, 20), (16, 4)])
def test_sigma_clipping_is_exact_regardless_of_bin_count(spark, bins, max_steps):
    rng = np.random.default_rng(7)
    groups = {
        "heavy tails": rng.standard_cauchy(2000).tolist(),
        "far from zero": (1e9 + rng.normal(size=1000)).tolist(),
        "one wild value": [*rng.normal(size=500).tolist(), -1e17],
        "constant but for one": [0.1] * 99 + [5.0],
        "never settles": [0.0] * 5 + [3.0**power for power in range(40)],
    }
    rows = [(key, value) for key, values in groups.items() for value in values] + [
        ("tiny", 1.0)
    ]
    df = spark.createDataFrame(rows, "key string, value double")
    result_df = sigma_clip(df, max_steps=max_steps, min_size=2, bins=bins)
    expected = [
        (key, *reference_sigma_clip(values, max_steps))
        for key, values in groups.items()
    ]
    assert_same_rows(collect_rows(result_df), expected)


@pytest.mark.parametrize(
    ("size", "cell_points"), [(1, 20), (4, 20), (1200, 20), (1200, 5000)]
)
def test_nearest_neighbours_are_exact(spark, size, cell_points):
    points = np.random.default_rng(8).normal(size=(size, 3)).round(1)
    points[: size // 3] = 0.5
    points[-1] = 1e6
    rows = [(f"p{index}", *point) for index, point in enumerate(points.tolist())]
    expected = []
    for point_id, *point in rows:
        distances = np.sqrt(((points - point) ** 2).sum(axis=1)).tolist()
        neighbours = sorted(
            (dist, row[0]) for dist, row in zip(distances, rows) if row[0] != point_id
        )
        expected += [
            (point_id, rank, other_id, dist)
            for rank, (dist, other_id) in enumerate(neighbours[:5], 1)
        ]
    df = spark.createDataFrame(rows, "id string, x double, y double, z double")
    assert_same_rows(
        collect_rows(nearest_neighbours(df, "id", "xyz", 5, cell_points)), expected
    )


def test_skew_join_applies_between_aggregations_on_join_key(spark):
    facts_df = spark.range(200_000, numPartitions=8).selectExpr(
        "id", "nullif(id % 3 * id, 1) AS key"
    )
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with session_settings(spark, settings):
        means_df = facts_df.groupBy("key").agg(F.avg("id").alias("mean"))
        spreads_df = (
            left_join_dimension(facts_df, means_df, "key")
            .groupBy("key")
            .agg(F.expr("max(id - mean) AS spread"))
        )
        max_spread_df = spreads_df.agg(F.max("spread"))
        assert max_spread_df.collect() == [(99_999.0,)]
        assert "skew=true" in get_query_plan(max_spread_df)
