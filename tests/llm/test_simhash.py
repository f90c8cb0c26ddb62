import itertools
import re

import numpy as np
import pytest
import xxhash

from crankwatch.llm.pigeonhole import (
    SearchPlan,
    allocate_thresholds,
    unpack_bits,
    compute_chunk_histograms,
    group_correlated_bits,
    choose_partition_count,
)
from crankwatch.llm.queries import read_corpus_table, simhash_duplicates
from crankwatch.llm.simhash import find_near_duplicate_pairs, drop_near_duplicates
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    connected_component_ids,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import collect_rows


def reference_simhash(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_pairs_within_distance(
    fingerprints: np.ndarray, max_distance: int
) -> np.ndarray:
    unsigned = fingerprints.view(np.uint64)
    return np.argwhere(np.bitwise_count(unsigned[:, None] ^ unsigned) <= max_distance)


def make_clustered_fingerprints() -> np.ndarray:
    """Generate a dense cluster, many fingerprints with equal low 32 bits, and random near pairs."""
    rng = np.random.default_rng(1)
    samples = rng.integers(-(2**63), 2**63, 1_500)
    centres = np.r_[np.repeat(samples[0], 400), samples[:300], samples[300:] << 32]
    flip_masks = np.bitwise_xor.reduce(1 << rng.integers(64, size=(2, len(centres))))
    return np.unique(np.r_[centres, centres ^ flip_masks])


def test_thresholds_minimize_cost_with_full_recall():
    costs = np.random.default_rng(1).uniform(size=(3, 50, 4)).cumsum(axis=2)
    feasible = [
        combo
        for combo in itertools.product(range(-1, 4), repeat=3)
        if sum(combo) == 3 - 3 + 1
    ]
    for row, chosen in enumerate(map(tuple, allocate_thresholds(costs).T)):
        totals = [
            sum(costs[i, row, t] for i, t in enumerate(combo) if t >= 0)
            for combo in feasible
        ]
        assert chosen == feasible[np.argmin(totals)]


def test_correlated_bits_share_partition_skipped_by_skewed_fingerprints():
    rng = np.random.default_rng(1)
    fingerprints = rng.integers(-(2**63), 2**63, 30_000)
    correlated_bits = set(range(1, 64, 3))
    fingerprints[:10_000] |= sum(1 << bit for bit in correlated_bits)
    bits = unpack_bits(fingerprints).astype(float)
    partitions = group_correlated_bits(bits.T @ bits, len(bits), 3)
    assert correlated_bits <= set(partitions[0]) and sorted(
        np.concatenate(partitions)
    ) == list(range(64))
    plan = SearchPlan.from_counts(
        partitions, 2, compute_chunk_histograms(partitions, fingerprints)
    )
    thresholds = plan.thresholds(unpack_bits(fingerprints))
    assert (thresholds[0, :10_000] == -1).all() and (
        thresholds[:, 10_000:] == 0
    ).mean() > 0.99


def test_large_corpus_uses_fewer_bit_partitions():
    assert [
        choose_partition_count(count, 2) for count in (0, 10**6, 3 * 10**10)
    ] == [3, 3, 2]


@pytest.mark.parametrize("count", [2, 3])
def test_every_neighbour_is_in_a_probed_bucket(count):
    fingerprints = make_clustered_fingerprints()
    partitions = np.array_split(np.arange(64), count)
    plan = SearchPlan.from_counts(
        partitions, 2, compute_chunk_histograms(partitions, fingerprints)
    )
    buckets = {
        (node, is_indexed): set()
        for node in fingerprints
        for is_indexed in (False, True)
    }
    for nodes, keys, is_indexed in plan.buckets(fingerprints):
        for node, key in zip(nodes, keys):
            buckets[node, is_indexed].add(key)
    assert all(
        buckets[a, False] & buckets[b, True]
        for a, b in fingerprints[find_pairs_within_distance(fingerprints, 2)]
    )


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("distance", [0, 2, 4])
def test_near_duplicate_pairs_match_brute_force(spark, distance):
    fingerprints = make_clustered_fingerprints()
    nodes_df = spark.createDataFrame(fingerprints[:, None].tolist(), "node long")
    expected = {
        (a, b)
        for a, b in fingerprints[find_pairs_within_distance(fingerprints, distance)]
        if a > b
    }
    assert (
        set(collect_rows(find_near_duplicate_pairs(nodes_df, distance, tile_side=60)))
        == expected
    )


def test_duplicate_groups_match_brute_force(spark, sample_tables, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "TWO\twords ",
        "ÄB",
        "äb",
        generate_text(40_000, 1),
        generate_text(40_000, 1) + " more",
    ]
    edge_case_dir = write_corpus(tmp_path, [*enumerate(texts), (5, texts[5])])
    for data_dir in (edge_case_dir, str(sample_tables / "sf0.001")):
        ids, texts = zip(
            *read_corpus_table(spark, data_dir).select("doc_id", "text").collect()
        )
        fingerprints = np.array([reference_simhash(text) for text in texts], np.uint64)
        expected = zip(
            ids,
            map("{:016x}".format, fingerprints),
            connected_component_ids(ids, find_pairs_within_distance(fingerprints, 2)),
        )
        assert collect_rows(simhash_duplicates(spark, data_dir)) == sorted(expected)
    assert simhash_duplicates(spark, write_corpus(tmp_path)).collect() == []


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    text = generate_text(5_000, 1)
    other_text = generate_text(50, 2)
    rows = [
        (5, text),
        (3, text + " edited"),
        (None, text),
        *[(7, other_text)] * 3,
        (7, "unrelated"),
    ]
    rows += [(8, None), (9, ""), (None, "no id"), (None, "no id")]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(make_documents_df(spark, rows))
    )
    expected = [
        (None, "no id"),
        (3, text + " edited"),
        (7, other_text),
        (7, "unrelated"),
        (8, None),
    ]
    assert collect_rows(deduplicated_df, "doc_id", "text") == expected
    assert_conflicting_columns_preserved(deduplicated_df)
