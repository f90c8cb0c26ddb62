import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from crankwatch.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
    place_by_sum_of_squares,
)
from crankwatch.llm.queries import BYTE_PAIR_TOKENIZER, packed_documents
from crankwatch.llm.tokenizer import DocumentTokenizer, resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    reference_token_ids,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import collect_rows


def validate_and_count_sequences(plan_df, capacity: int) -> int:
    """Count the sequences, asserting that each is contiguous from offset 0 and within capacity."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in collect_rows(
        plan_df, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id] and offset + length <= capacity
        sequence_lengths[sequence_id] += length
    return len(sequence_lengths)


def test_each_placement_minimizes_sum_of_squares():
    capacity, rng = 20, random.Random(1)
    lengths = [rng.randint(1, capacity) for _ in range(300)]
    min_sequences, gaps = math.ceil(sum(lengths) / capacity), []

    def compute_cost(sequence_id: int, length: int) -> int:
        new_gaps = [*gaps, capacity]
        new_gaps[sequence_id] -= length
        return sum(
            count**2 for gap, count in Counter(new_gaps).items() if 0 < gap < capacity
        )

    for length, sequence_id, offset in zip(
        lengths, *place_by_sum_of_squares(lengths, capacity)
    ):
        candidates = [i for i, gap in enumerate(gaps) if gap >= length]
        if len(gaps) < min_sequences or not candidates:
            candidates.append(len(gaps))
        assert sequence_id in candidates
        assert compute_cost(sequence_id, length) == min(
            compute_cost(i, length) for i in candidates
        )
        gaps += [capacity] * int(sequence_id == len(gaps))
        assert offset == capacity - gaps[sequence_id]
        gaps[sequence_id] -= length


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(length):
    with pytest.raises(ValueError):
        place_by_sum_of_squares([3, length], 10)


def test_pieces_cover_each_document_and_only_first_is_partial(spark, tmp_path):
    boundary_texts = [
        " a" * (num_tokens - 1) for num_tokens in (1023, 1024, 1025, 2048)
    ]
    texts = [*EDGE_CASE_TEXTS, *boundary_texts, generate_text(20_000, seed=1)]
    expected = []
    for doc_id, token_ids in enumerate(reference_token_ids(texts)):
        end_offsets = range((len(token_ids) - 1) % 1024 + 1, len(token_ids) + 1, 1024)
        for piece_index, end in enumerate(end_offsets):
            piece = np.array(token_ids[max(end - 1024, 0) : end], "<u4")
            expected.append(
                (doc_id, piece_index, end - len(piece), len(piece), zlib.crc32(piece))
            )
    plan_df = packed_documents(spark, write_corpus(tmp_path, enumerate(texts)))
    assert (
        collect_rows(plan_df, "doc_id", "piece", "start", "length", "ids_crc32")
        == expected
    )
    assert validate_and_count_sequences(plan_df, 1024) < len(expected)


def test_packs_sample_corpus_within_one_percent_of_lower_bound(spark, sample_tables):
    plan_df = packed_documents(spark, str(sample_tables / "sf0.01"))
    assert (
        validate_and_count_sequences(plan_df, 1024)
        <= 1.01 * plan_df.agg(F.sum("length")).first()[0] / 1024
    )


def test_grouped_packing_with_ties_and_duplicates_is_independent_of_partitioning(spark):
    rows = [(doc_id, 0, doc_id % 9 + 1) for doc_id in range(300)] + [
        (None, 0, 5),
        (1, 0, 2),
    ]
    pieces_df = spark.createDataFrame(rows, "doc_id long, piece int, length long")
    pieces_df = with_conflicting_columns(pieces_df).withColumn(
        "offset", F.lit("replaced")
    )
    plans = [
        pack_pieces(pieces_df.repartition(num_partitions), 10, group_pieces=80)
        for num_partitions in (1, 5)
    ]
    assert collect_rows(plans[0]) == collect_rows(plans[1]) and plans[0].count() == len(
        rows
    )
    assert (
        validate_and_count_sequences(plans[0], 10)
        < 1.1 * sum(row[2] for row in rows) / 10
    )
    assert_conflicting_columns_preserved(plans[0])


def test_assembled_sequences_preserve_document_token_ids(spark):
    texts = [generate_text(seed, seed) for seed in range(12)]
    tokenizer = DocumentTokenizer(spark, resolve_tokenizer_path(BYTE_PAIR_TOKENIZER))
    docs_df = with_conflicting_columns(make_documents_df(spark, list(enumerate(texts))))
    tokens_by_doc = {}
    for row in assemble_sequences(
        pack_pieces(tokenize_and_split(docs_df, tokenizer, 64), 64)
    ).collect():
        tokens_by_doc |= zip(
            row.doc_ids, np.split(np.frombuffer(row.ids, "<u4"), row.offsets[1:])
        )
    assert [
        tokens_by_doc[doc_id].tolist() for doc_id in range(12)
    ] == reference_token_ids(texts)


def test_empty_corpus_returns_no_pieces(spark, tmp_path):
    assert packed_documents(spark, write_corpus(tmp_path)).collect() == []
