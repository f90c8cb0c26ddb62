"""Detect near-duplicate documents by the Hamming distance between 64-bit SimHash fingerprints."""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crankwatch.llm.columns import nest_row, text_or_empty, unnest_row
from crankwatch.llm.graph import assign_component_ids
from crankwatch.llm.pigeonhole import (
    BITS,
    SearchPlan,
    unpack_bits,
    compute_chunk_histograms,
    group_correlated_bits,
    choose_partition_count,
)
from crankwatch.llm.tiles import assign_tiles
from crankwatch.llm.totals import sum_batch_counts
from crankwatch.operators.lookup import left_join_dimension
from crankwatch.operators.ranking import top_n_per_group
from crankwatch.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
TILE_SIZE = 2_000

_HASH_SEED = 42
_HASHES_PER_BATCH = 2**15


def _simhash(text: bytes, shingle_words: int) -> bytes:
    # On bytes, `lower` and `split` handle only ASCII letters and ASCII whitespace.
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    digests = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_HASH_SEED))
    hashes = np.fromiter(digests, "<u8")
    votes = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _HASHES_PER_BATCH):
        votes += unpack_bits(hashes[start : start + _HASHES_PER_BATCH]).sum(
            axis=0, dtype=np.uint16
        )
    return np.packbits(2 * votes > len(hashes), bitorder="little").tobytes()


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the full text's SimHash, setting each bit set in over half its XXH64 shingle hashes.

    Text is ASCII-lowercased and split on ASCII whitespace. Shingles are not deduplicated. Text with
    too few words forms a single shingle, and null, empty or blank text has fingerprint zero.
    """

    @F.arrow_udf("long")
    def simhash_texts(texts: pa.Array) -> pa.Array:
        packed = b"".join(_simhash(value.as_py(), shingle_words) for value in texts)
        return pa.array(np.frombuffer(packed, "<i8"))

    return simhash_texts(text_or_empty(text).cast("binary"))


def find_near_duplicate_pairs(
    nodes: DataFrame, max_distance: int = MAX_DISTANCE, tile_side: int = TILE_SIZE
) -> DataFrame:
    """Find all pairs of the distinct fingerprints in ``node`` within ``max_distance`` bits.

    Each pair is returned with ``other < node`` and may appear more than once. The search statistics
    (see `pigeonhole`) are computed over all fingerprints and affect only cost, not results.
    """
    nodes = nodes.select("node")

    def count_bit_pairs(batch: pa.RecordBatch) -> np.ndarray:
        bits = unpack_bits(batch["node"].to_numpy()).astype(float)
        return np.append(bits.T @ bits, len(bits)).astype(np.int64)

    *cooccurrence, total = sum_batch_counts(nodes, count_bit_pairs, BITS * BITS + 1)
    num_partitions = choose_partition_count(total, max_distance)
    partitions = group_correlated_bits(
        np.reshape(cooccurrence, (BITS, BITS)), total, num_partitions
    )
    counts = sum_batch_counts(
        nodes,
        lambda batch: compute_chunk_histograms(partitions, batch["node"].to_numpy()),
        size=len(compute_chunk_histograms(partitions, np.zeros(0, np.int64))),
    )
    plan = SearchPlan.from_counts(partitions, max_distance, counts)

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for node, bucket, is_index_entry in plan.buckets(batch["node"].to_numpy()):
                index_flags = np.full(len(node), is_index_entry)
                yield pa.record_batch(
                    {"node": node, "bucket": bucket, "resident": index_flags}
                )

    entries = materialize(
        nodes.mapInArrow(assign_buckets, "node long, bucket long, resident boolean")
    )
    tiles = assign_tiles(entries, tile_side)
    index_entries = tiles.filter("resident").select(
        "bucket", "tile", F.col("node").alias("other")
    )
    # Every fingerprint finds all its neighbours, so keep each edge in one direction only.
    is_match = F.expr(f"other < node AND bit_count(node ^ other) <= {max_distance}")
    probes = tiles.filter("NOT resident")
    return (
        probes.join(index_entries, ["bucket", "tile"])
        .filter(is_match)
        .select("node", "other")
    )


def cluster_by_simhash(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    tile_side: int = TILE_SIZE,
) -> DataFrame:
    """Cluster near duplicates, returning ``doc_id``, ``fingerprint`` and ``component_id`` per row.

    Clusters are the connected components of fingerprints within Hamming distance ``max_distance``,
    identified by their minimum non-null ``doc_id``. Texts without words share fingerprint zero and
    are clustered like any others. Duplicate rows are preserved and other columns are ignored.

    Texts are read once and never shuffled. Fingerprints are deduplicated before the search, so
    exact duplicates form a single node, and skewed buckets are split into tiles.
    """
    fingerprints = documents.select(
        "doc_id", simhash("text", shingle_words).alias("node")
    )
    clustered = _with_components(materialize(fingerprints), max_distance, tile_side)
    return clustered.select(
        "doc_id", F.col("node").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per `cluster_by_simhash` cluster, preserving all columns.

    The row with the smallest ``doc_id`` is kept, nulls last, with ties broken by text hash.
    """
    row_key = F.struct(F.isnull("doc_id"), "doc_id", F.xxhash64("text"))
    rows = nest_row(documents, identity=row_key)
    fingerprints = rows.select(
        "identity", "row.doc_id", simhash("row.text", shingle_words).alias("node")
    )
    clustered = _with_components(materialize(fingerprints), max_distance, TILE_SIZE)
    key_counts = clustered.groupBy("root", "identity").agg(
        F.count("*").alias("repeats")
    )
    min_keys = key_counts.groupBy("root").agg(
        F.min(F.struct("identity", "repeats")).alias("first")
    )
    representatives = materialize(min_keys.select("first.*"))
    deduplicated = left_join_dimension(rows, representatives, "identity").filter(
        "repeats IS NOT NULL"
    )
    if not representatives.filter("repeats > 1").isEmpty():
        deduplicated = top_n_per_group(
            deduplicated, ["identity"], ["repeats"], 1, "place"
        )
    return unnest_row(deduplicated)


def _with_components(
    fingerprints: DataFrame, max_distance: int, tile_side: int
) -> DataFrame:
    nodes = materialize(
        fingerprints.groupBy("node").agg(F.min("doc_id").alias("first_id"))
    )
    edges = find_near_duplicate_pairs(nodes, max_distance, tile_side)
    return left_join_dimension(fingerprints, assign_component_ids(nodes, edges), "node")
