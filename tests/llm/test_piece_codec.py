import dataclasses
import math
import random
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from crankwatch.llm.piece_codec import decode_pieces, encode_pieces
from crankwatch.llm.piece_lattice import segment_words
from crankwatch.llm.piece_model import Piece, PieceModel
from crankwatch.llm.queries import SENTENCE_PIECE_MODEL, sentence_piece_ids
from crankwatch.llm.tokenizer import resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import collect_rows

# Appending these protobuf bytes to a model file overrides its model type to "unigram".
AS_UNIGRAM = b"\x12\x02\x18\x01"


@pytest.fixture(scope="module")
def model():
    return PieceModel.from_file(resolve_tokenizer_path(SENTENCE_PIECE_MODEL))


@pytest.fixture(scope="module")
def unigram_file(tmp_path_factory):
    model_path = tmp_path_factory.mktemp("pieces") / "unigram.model"
    model_path.write_bytes(
        resolve_tokenizer_path(SENTENCE_PIECE_MODEL).read_bytes() + AS_UNIGRAM
    )
    return model_path


def best_segmentation_score(text: str, model: PieceModel) -> float:
    """Return the maximum segmentation score for the full text, without splitting it into words."""
    scores = {piece.text: piece.score for piece in model.pieces}
    unknown_score = model.unknown_score
    best_scores = [0]
    for end in range(1, len(text) + 1):
        candidates = [
            best_scores[start] + scores.get(text[start:end], -math.inf)
            for start in range(end)
        ]
        best_scores.append(
            max(*candidates, best_scores[-1] + scores.get(text[end - 1], unknown_score))
        )
    return best_scores[-1]


def test_viterbi_finds_optimal_segmentation_and_breaks_ties(spark):
    pieces = [
        ("a", 1, -3.0),
        ("b", 2, -3.0),
        ("c", 3, -3.0),
        ("ab", 4, -2.0),
        ("bc", 5, -1.0),
    ]
    pieces.append(("aa", 6, -6.0))
    pieces = [Piece(*fields) for fields in pieces]
    small_model = PieceModel(
        pieces, surfaces=[], byte_ids=[], unknown_id=0, leading_space=False
    )
    words_df = spark.createDataFrame([("abc",), ("aaa",), ("aéb",)], "word string")
    assert collect_rows(segment_words(words_df, small_model)) == [
        ("aaa", [1, 6]),
        ("abc", [1, 5]),
        ("aéb", [1, 0, 2]),
    ]
    byte_fallback_model = dataclasses.replace(
        small_model, byte_ids=list(range(1000, 1256))
    )
    assert collect_rows(segment_words(words_df, byte_fallback_model))[2] == (
        "aéb",
        [1, 1195, 1169, 2],
    )


def test_bpe_token_ids_match_sentencepiece(spark, model, sample_tables):
    reference = SentencePieceProcessor(
        str(resolve_tokenizer_path(SENTENCE_PIECE_MODEL))
    )
    rng = random.Random(1)
    pieces = [piece.text for piece in model.pieces]
    alphabets = [pieces, pieces[:800], " a", "-=*. ", "ablest \n😀é"]
    texts = [
        "".join(rng.choices(alphabet, k=12))
        for alphabet in alphabets
        for _ in range(1_500)
    ]
    texts += [
        char * length + suffix
        for char in " -a"
        for length in range(70)
        for suffix in ("", "the")
    ]
    texts += pq.read_table(sample_tables / "sf0.001/documents.parquet")[
        "text"
    ].to_pylist()
    encoded_df = encode_pieces(
        make_documents_df(spark, list(enumerate(texts))), model, block_bytes=200_000
    )
    comparisons = zip(
        texts,
        collect_rows(encoded_df, "doc_id", "ids"),
        reference.encode(texts),
        strict=True,
    )
    assert [
        text for text, (_, token_ids), expected in comparisons if token_ids != expected
    ] == []


def test_unigram_token_ids_match_sentencepiece(spark, unigram_file):
    model = PieceModel.from_file(unigram_file)
    reference = SentencePieceProcessor(str(unigram_file))
    texts = [generate_text(40, seed).replace("\n", " ") for seed in range(20)]
    encoded_df = encode_pieces(
        make_documents_df(spark, list(enumerate(texts))), model, block_bytes=1_000
    )
    assert collect_rows(encoded_df, "doc_id", "ids") == list(
        enumerate(reference.encode(texts))
    )


def test_edge_case_texts_segment_optimally_and_round_trip(spark, unigram_file):
    model = PieceModel.from_file(unigram_file)
    texts = [*EDGE_CASE_TEXTS, generate_text(20_000, seed=1), "é" * 999, " " * 700]
    rows = [*enumerate(texts), (None, "no id"), (4, "a"), (4, "a")]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows)).withColumn(
        "given", F.col("text")
    )
    encoded_df = encode_pieces(
        docs_df.withColumn("ids", F.lit(0)), model, block_bytes=40_000
    )
    result_df = encoded_df.withColumn("decoded", decode_pieces("ids", model)).cache()
    assert collect_rows(result_df, "doc_id", "decoded") == collect_rows(
        docs_df.fillna(""), "doc_id", "text"
    )
    assert_conflicting_columns_preserved(result_df)
    scores = {piece.id: piece.score for piece in model.pieces}
    for byte, piece_id in enumerate(model.byte_ids):
        scores[piece_id] = 0 if byte >> 6 == 0b10 else model.unknown_score
    for text, token_ids in (
        result_df.filter("length(given) BETWEEN 1 AND 200")
        .select("given", "ids")
        .collect()
    ):
        assert sum(map(scores.get, token_ids)) == best_segmentation_score(
            " " + text, model
        )
    assert collect_rows(result_df.filter("decoded = ''"), "ids") == [([],), ([],)]
    result_df.unpersist()


def test_decodes_control_unknown_and_invalid_ids(spark, model):
    lead_byte_id = model.byte_ids[0xC3]
    rows = [(None,), ([1, 2],), ([None, 10**6],), ([lead_byte_id],)]
    decoded_df = spark.createDataFrame(rows, "ids array<int>").select(
        decode_pieces("ids", model)
    )
    assert [row[0] for row in decoded_df.collect()] == ["", "", "⁇  ⁇ ", "\ufffd"]


def test_sample_edge_case_and_empty_corpora_round_trip(spark, sample_tables, tmp_path):
    texts = pq.read_table(sample_tables / "sf0.001/documents.parquet")[
        "text"
    ].to_pylist()
    result_df = sentence_piece_ids(
        spark, write_corpus(tmp_path, enumerate(texts + EDGE_CASE_TEXTS))
    )
    assert collect_rows(result_df.groupBy("round_trip").count()) == [
        (True, 200 + len(EDGE_CASE_TEXTS))
    ]
    assert sentence_piece_ids(spark, write_corpus(tmp_path)).collect() == []


def test_segmentation_avoids_copying_full_paths_per_lattice_edge(spark, model):
    word = " " + "".join(random.Random(1).choices("etaoinshr", k=5_000))
    reference = SentencePieceProcessor(
        model_file=str(resolve_tokenizer_path(SENTENCE_PIECE_MODEL))
    )
    segmented_df = segment_words(spark.createDataFrame([(word,)], "word string"), model)
    start_time = time.monotonic()
    assert segmented_df.first().ids == reference.encode(word.strip())
    assert time.monotonic() - start_time < 45
