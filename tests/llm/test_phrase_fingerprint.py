import hashlib

import pytest
from pyspark.sql import functions as F

from crankwatch.llm.phrase_fingerprint import (
    estimate_jaccard,
    phrase_fingerprint,
    extract_lz78_phrases,
)
from crankwatch.llm.queries import phrase_fingerprints
from crankwatch.session import session_settings
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import get_query_plan


def jaccard(left: str, right: str) -> float:
    union = extract_lz78_phrases(left) | extract_lz78_phrases(right)
    return (
        len(extract_lz78_phrases(left) & extract_lz78_phrases(right)) / len(union)
        if union
        else 1.0
    )


def test_lz78_extracts_shortest_unseen_phrases():
    assert extract_lz78_phrases("abaababa😀a") == {"a", "b", "aa", "ba", "ba😀"}
    assert extract_lz78_phrases("") == set()


def test_jaccard_estimate_is_exact_for_short_texts_and_approximate_for_long_texts(
    spark,
):
    long_text = generate_text(30_000, seed=1)
    short_pairs = [
        (None, ""),
        (None, "a"),
        ("abcabc", "abcabc"),
        ("abcabc", "abdabd"),
        ("ab", "cd"),
    ]
    long_pairs = [
        (long_text, long_text[: len(long_text) // 2] + generate_text(15_000, 2)),
        (long_text, generate_text(30_000, 3)),
    ]
    pairs_df = spark.createDataFrame(short_pairs + long_pairs, "a string, b string")
    fingerprints_df = pairs_df.select(
        phrase_fingerprint("a").alias("a"), phrase_fingerprint("b").alias("b")
    )
    estimates = [
        row[0] for row in fingerprints_df.select(estimate_jaccard("a", "b")).collect()
    ]
    assert estimates[:5] == [jaccard(a or "", b) for a, b in short_pairs]
    assert estimates[5:] == pytest.approx(
        [jaccard(*pair) for pair in long_pairs], abs=0.12
    )
    assert estimates[5] > estimates[6]


def test_preserves_conflicting_columns(spark):
    docs_df = with_conflicting_columns(make_documents_df(spark, [(1, "text")]))
    assert_conflicting_columns_preserved(
        docs_df.withColumn("print", phrase_fingerprint("text"))
    )


@pytest.fixture
def tiny_batches(spark):
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        yield


@pytest.mark.usefixtures("as_if_huge", "tiny_batches")
def test_compares_consecutive_documents_across_range_partitions(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, *(generate_text(12, seed % 9) for seed in range(30))]
    rows = [(7 * i - 20, text) for i, text in enumerate(texts)]
    result = (
        phrase_fingerprints(spark, write_corpus(tmp_path, rows[::-1]))
        .orderBy("doc_id")
        .collect()
    )
    texts = [text or "" for text in texts]
    assert [row.doc_id for row in result] == [doc_id for doc_id, _ in rows]
    for row, text, next_text in zip(result, texts, texts[1:] + texts[:1]):
        half_length = len(text) // 2
        edited_text = text[: len(text) - half_length] + next_text[:half_length]
        assert row.n_chars == len(text)
        assert row.edited_sha256 == hashlib.sha256(edited_text.encode()).hexdigest()
        assert (row.near_edited, row.near_next) == (
            jaccard(text, edited_text),
            jaccard(text, next_text),
        )
    assert len({row.fingerprint for row in result}) == len(set(texts))


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize(
    "rows", [[], [(1, "alone")], [(None, "same"), *[(1, "same")] * 9]]
)
def test_handles_empty_corpus_single_document_and_duplicates(spark, tmp_path, rows):
    result_df = phrase_fingerprints(spark, write_corpus(tmp_path, rows))
    assert result_df.select(F.col("near_next")).collect() == [(1.0,)] * len(rows)
    assert get_query_plan(result_df).count(") Exchange") <= 1
