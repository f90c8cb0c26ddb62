"""Tests for toxicity scoring and filtering. The insults are synthetic test data."""

import random
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from crankwatch.llm.queries import read_corpus_table, toxicity_scores
from crankwatch.llm.string_kernel import SubsequenceKernel
from crankwatch.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    toxicity_score,
    train_toxicity,
)
from crankwatch.sources.workspace import Workspace
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import sort_rows, collect_rows

INSULTS = ("numbskull", "dimwitted", "scoundrel")


def make_labelled_sentences(count: int) -> list[tuple[int, str, int]]:
    rng, rows = random.Random(1), []
    for doc_id in range(count):
        words = generate_text(10, seed=doc_id).replace(".", "").split()
        if is_toxic := doc_id % 4 == 0:
            words.insert(rng.randrange(10), rng.choice(INSULTS))
        rows.append((doc_id, " ".join(words) + ".", int(is_toxic)))
    return rows


@pytest.fixture(scope="module")
def model(spark):
    train_df = spark.createDataFrame(
        make_labelled_sentences(400), "doc_id long, text string, toxic int"
    )
    return train_toxicity(train_df, train_df)


def collect_scores(spark, model, texts):
    df = spark.createDataFrame([(text,) for text in texts], "text string").coalesce(1)
    return [row[0] for row in df.select(toxicity_score("text", model)).collect()]


def test_kernel_matches_reference_implementation():
    kernel = SubsequenceKernel()
    words = ["numbskull", "numbxskull", "skulls", "banana", "é漢字😀", "a", ""]

    def extract_features(word: str) -> dict:
        padded, weights = f"^{word}$", []
        for indices in combinations(range(len(padded)), kernel.length):
            if (
                gaps := indices[-1] - indices[0] + 1 - kernel.length
            ) <= kernel.max_gaps:
                weights.append((tuple(padded[i] for i in indices), kernel.decay**gaps))
        norm = np.sqrt(sum(weight**2 for _, weight in weights))
        features = Counter()
        for subsequence, weight in weights:
            features[subsequence] += weight / norm
        return features

    vectors = list(map(extract_features, words))
    expected = np.array(
        [[sum(a[key] * b[key] for key in a) for b in vectors] for a in vectors]
    )
    assert kernel.gram(words, words) == pytest.approx(expected, abs=1e-5)
    coefficients = np.arange(len(words)) - 2.0
    weighted_sums = kernel.evaluate(words, kernel.expansion(words, coefficients))
    assert weighted_sums == pytest.approx(expected @ coefficients, abs=1e-4)


def test_detects_obfuscated_insults(spark, model):
    obfuscated = [
        "NUMBSKULL!",
        "n u m b s k u l l",
        "d.i.m.w.i.t.t.e.d",
        "scoun\u200bdrel",
        "numbxskull",
        "dimwiitted",
        "scou7ndrel",
        "scoundrels",
    ]
    texts = [
        f"{generate_text(8, 1000)} {word} {generate_text(8, 1001)}"
        for word in obfuscated
    ]
    assert min(collect_scores(spark, model, texts + obfuscated)) >= 0.5


def test_detects_single_insult_at_end_of_long_text(spark, model):
    long_text = generate_text(50_000, seed=2000)
    clean_score, toxic_score = collect_scores(
        spark, model, [long_text, f"{long_text} scoundrel"]
    )
    assert clean_score < 0.5 <= toxic_score


def test_long_clean_text_is_not_flagged_with_small_training_set(spark):
    rows = [
        (n, generate_text(60, n) + " numbskull" * (n >= 40), int(n >= 40))
        for n in range(50)
    ]
    train_df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    trained_model = train_toxicity(
        train_df, train_df.filter("crc32(string(doc_id)) % 5 != 0")
    )
    long_text = generate_text(30_000, 71)
    clean_score, toxic_score = collect_scores(
        spark, trained_model, [long_text, f"{long_text} numbskull"]
    )
    assert clean_score < 0.5 <= toxic_score


def test_learns_rare_insult_seen_only_after_common_insults(spark):
    def make_toxic_suffix(n: int) -> str:
        second_insult = "lickspittle" if n % 6 == 0 else INSULTS[(n + 1) % 3]
        return (
            f". {generate_text(3, 500 + n)} {INSULTS[n % 3]} {n}. {second_insult} {n}."
        )

    rows = [
        (n, generate_text(40, n) + make_toxic_suffix(n) * (n < 36), int(n < 36))
        for n in range(150)
    ]
    train_df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    trained_model = train_toxicity(train_df, train_df)
    clean_score, toxic_score = collect_scores(
        spark, trained_model, [generate_text(5_000, 900), "a lickspittle"]
    )
    assert clean_score < 0.5 <= toxic_score


def test_score_is_independent_of_other_rows_in_batch(spark, model):
    texts = ["n u m b", " s k u l l", "s", " c", *EDGE_CASE_TEXTS]
    scores = collect_scores(spark, model, texts)
    assert scores[::-1] == collect_scores(spark, model, texts[::-1])
    assert scores[4:6] == [0, 0] and all(0 <= score < 0.5 for score in scores[2:])


def test_drop_toxic_preserves_clean_rows_with_reloaded_model(spark, model):
    clean_rows = [*enumerate(EDGE_CASE_TEXTS), (None, "fine"), (5, "two words")]
    documents_df = with_conflicting_columns(
        make_documents_df(spark, [*clean_rows, *[(99, "you numbskull")] * 2])
    )
    filtered_df = drop_toxic(
        documents_df, Workspace(spark).model("toxicity").save(model).load(ToxicityModel)
    )
    assert collect_rows(filtered_df, "doc_id", "text") == sort_rows(clean_rows)
    assert_conflicting_columns_preserved(filtered_df)


@pytest.mark.parametrize(
    "labels", [[], [(1, None), (9, 1)], [(1, 0), (2, 1)], [(1, 0), (1, 1)]]
)
def test_flags_nothing_without_training_words_from_both_classes(spark, labels):
    documents_df = with_conflicting_columns(
        make_documents_df(spark, [(1, "numbskull"), (2, None)])
    )
    trained_model = train_toxicity(
        documents_df, spark.createDataFrame(labels, "doc_id long, toxic int")
    )
    assert drop_toxic(documents_df, trained_model).count() == 2


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows, results = make_labelled_sentences(100), []
    for flip in (0, 1):
        labels = [
            (n, toxic ^ (flip and zlib.crc32(b"%d" % n) % 5 == 0))
            for n, _, toxic in rows
        ]
        data_dir = write_corpus(tmp_path, [row[:2] for row in rows], labels)
        results.append(collect_rows(toxicity_scores(spark, data_dir)))
    assert results[0] == results[1]
    assert toxicity_scores(spark, write_corpus(tmp_path)).collect() == []


def test_held_out_accuracy_with_document_level_labels(spark, sample_tables):
    data_dir = str(sample_tables / "sf0.1")
    labelled_df = toxicity_scores(spark, data_dir).join(
        read_corpus_table(spark, data_dir, "labels"), "doc_id"
    )
    positive_rates = dict(
        labelled_df.filter("held_out")
        .groupBy("toxic")
        .agg(F.avg("predicted"))
        .collect()
    )
    # Allow for label noise: about 6% of the sample documents labelled toxic contain no insult.
    assert positive_rates[1] >= 0.92 and positive_rates[0] <= 0.02
