"""Pack tokenized documents into training sequences with little padding and few splits.

Sum-of-squares bin packing (Csirik et al., 2006) counts open sequences by remaining capacity (gap)
and places each piece to minimize the sum of the squared counts. This keeps a variety of gap sizes
available, so later pieces are likely to find an exact fit.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crankwatch.llm.columns import nest_row, unnest_row
from crankwatch.llm.ragged import to_binary_array, spread
from crankwatch.llm.tokenizer import DocumentTokenizer
from crankwatch.sources.scratch import materialize

SEQUENCE_LENGTH = 1024
PIECES_PER_GROUP = 50_000


def tokenize_and_split(
    documents: DataFrame, tokenizer: DocumentTokenizer, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Tokenize whole documents and split those over ``capacity`` tokens, without a shuffle.

    Each piece has ``doc_id``, its index ``piece``, its ``start`` and ``length`` within the
    document, and its token ``ids`` as little-endian uint32. Only a document's first piece can be
    shorter than ``capacity``. Null or empty text yields one piece holding the end token. Duplicate
    rows are each processed, a null ``doc_id`` stays null, and other columns are ignored.
    """

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, token_ids, offsets in tokenizer.encode(batches):
            piece_counts = -(-np.diff(offsets) // capacity)
            doc_index = np.repeat(np.arange(len(piece_counts)), piece_counts)
            piece_index = spread(np.zeros_like(piece_counts), piece_counts)
            ends = (
                offsets[doc_index + 1]
                - (piece_counts[doc_index] - 1 - piece_index) * capacity
            )
            bounds = np.append(0, ends)
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.take(doc_index),
                    "piece": piece_index.astype(np.int32),
                    "start": bounds[:-1] - offsets[doc_index],
                    "length": np.diff(bounds),
                    "ids": to_binary_array(token_ids, bounds),
                }
            )

    df = documents.select(F.col("doc_id").cast("long"), "text")
    return df.mapInArrow(
        split_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    group_pieces: int = PIECES_PER_GROUP,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, filling sequences contiguously from 0.

    Requires ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``. Other columns are
    preserved, but existing ``sequence_id`` and ``offset`` columns are overwritten. Pieces are
    hash-partitioned into groups of about ``group_pieces``, which are packed independently, longest
    first and then by id. The result does not depend on input partitioning, and duplicate rows are
    each assigned their own position.
    """
    keys = {name: F.col(name) for name in ("length", "doc_id", "piece")}
    materialized = materialize(
        nest_row(pieces, **keys).withColumn("row_no", F.monotonically_increasing_id())
    )
    num_groups = max(1, math.ceil(materialized.count() / group_pieces))

    def pack_group(key: tuple, table: pa.Table) -> pa.Table:
        order = [
            ("length", "descending"),
            ("doc_id", "ascending"),
            ("piece", "ascending"),
        ]
        table = table.sort_by(order)
        sequences, offsets = place_by_sum_of_squares(
            table["length"].to_pylist(), capacity
        )
        sequence_ids = sequences * num_groups + key[0].as_py()
        return pa.table(
            {"row_no": table["row_no"], "sequence_id": sequence_ids, "offset": offsets}
        )

    group = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(num_groups)).cast("int")
    assignments = (
        materialized.select(*keys, "row_no", group.alias("group"))
        .repartitionById(num_groups, "group")
        .groupBy("group")
        .applyInArrow(pack_group, "row_no long, sequence_id long, offset long")
    )
    packed_pieces = materialized.join(assignments, "row_no")
    return unnest_row(
        packed_pieces, sequence_id=F.col("sequence_id"), offset=F.col("offset")
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return each sequence's concatenated ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def place_by_sum_of_squares(
    lengths: list[int], capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Assign each length a sequence and offset in input order, breaking ties by best fit.

    Once the sequence count reaches the minimum that the total length requires, a new sequence is
    opened only if a piece fits nowhere else, because the gap it would leave is no longer needed.
    """
    if not all(length and 0 < length <= capacity for length in lengths):
        raise ValueError(f"every piece must have a length from 1 to {capacity}")
    infeasible_cost = np.iinfo(np.int64).max
    min_sequences = math.ceil(sum(lengths) / capacity)
    num_sequences = 0
    gap_counts = np.zeros(capacity + 1, np.int64)
    sequences_by_gap: list[list[int]] = [[] for _ in range(capacity)]
    sequences, offsets = np.zeros((2, len(lengths)), np.int64)
    for i, length in enumerate(lengths):
        # Change in the sum of squares for each gap >= `length`, excluding full and empty sequences.
        delta = 2 * (gap_counts[: capacity - length + 1] - gap_counts[length:] + 1)
        delta[0] -= 1
        delta[-1] = (
            delta[-1] - 1 if num_sequences < min_sequences else infeasible_cost - 1
        )
        delta[:-1][gap_counts[length:-1] == 0] = infeasible_cost
        remaining = int(delta.argmin())
        gap = remaining + length
        if gap == capacity:
            sequence = num_sequences
            num_sequences = num_sequences + 1
        else:
            sequence = sequences_by_gap[gap].pop()
            gap_counts[gap] -= 1
        if remaining:
            sequences_by_gap[remaining].append(sequence)
            gap_counts[remaining] += 1
        sequences[i], offsets[i] = sequence, capacity - gap
    return sequences, offsets
