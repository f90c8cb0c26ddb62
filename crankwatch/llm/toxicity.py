"""Toxicity filter based on a subsequence-kernel SVM with a Nystrom approximation.

Scores are max-pooled from words to sentences and from sentences to texts, so a long text does not
dilute a toxic word. The kernel compares words by gapped subsequences, so a known toxic word is
still detected with a different suffix or inserted characters.

The SVM is trained on labelled sentences, each represented by its top-scoring word, as in
multiple-instance learning (Andrews et al., 2002). A document-level label is propagated to the few
sentences that the previous model ranks highest: these contain the toxic words in a toxic document,
and the hard negatives in a clean one.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crankwatch.llm.ragged import map_slices, flatten_bytes, slices
from crankwatch.llm.sentences import SentenceRanker, split_into_words, normalize_words
from crankwatch.llm.string_kernel import SLOTS, SubsequenceKernel, fit_nystrom_svm
from crankwatch.llm.totals import sum_batch_counts
from crankwatch.session import parallelism
from crankwatch.sources.scratch import staged

MAX_TRAINING_TEXTS = 10_000
LANDMARKS = 512
THRESHOLD = 0.5

_SENTENCES_PER_TEXT = 5
_PASSES = 3
_COST = 2.0
_OBFUSCATED_SHARE = 0.3
_STEEPNESS = 1.5
_SUBSTRING_KERNEL = SubsequenceKernel(length=5, max_gaps=0)

Scorer = Callable[[list[str]], np.ndarray]


@dataclass(frozen=True)
class ToxicityModel:
    """Trained SVM. A word's margin is the weighted sum of its landmark kernels plus the bias."""

    kernel: SubsequenceKernel
    landmarks: list[str]
    coefficients: list[float]
    bias: float

    def scorer(self) -> Scorer:
        expansion = self.kernel.expansion(self.landmarks, np.array(self.coefficients))
        return lambda words: self.kernel.evaluate(words, expansion) + self.bias


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_texts: int = MAX_TRAINING_TEXTS,
    landmarks: int = LANDMARKS,
    kernel: SubsequenceKernel = SubsequenceKernel(),
) -> ToxicityModel:
    """Train on the sentences or documents that ``labels`` marks as ``toxic`` (1) or clean (0).

    At most ``max_texts`` labelled texts are sampled by a hash of ``doc_id``. They stay on the
    cluster: each pass collects only one word from each of a few sentences per text. Null labels,
    null texts and labels without a document are ignored. Conflicting labels resolve to toxic, and
    texts are deduplicated. Without words from both classes, the model classifies nothing as toxic.
    """
    spark = documents.sparkSession
    texts = documents.where(F.col("text").isNotNull()).select("doc_id", "text")
    sampled_labels = (
        labels.groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("boolean")).alias("toxic"))
        .where("toxic IS NOT NULL")
        .join(documents.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_texts)
    )
    labelled = texts.join(F.broadcast(sampled_labels), "doc_id")
    deduplicated = labelled.groupBy("text").agg(F.max("toxic").alias("toxic"))
    model = ToxicityModel(kernel, [], [], -1.0)
    with staged(spark, deduplicated.repartition(parallelism(spark))) as sample:
        make_scorer, pass_results = _build_initial_scorer(sample), []
        for _ in range(_PASSES):
            pass_results.append(_select_top_scoring_words(sample, make_scorer))
            word_weights = pd.concat(pass_results).groupby("word").max()
            if not word_weights.any().all():
                break
            model = _fit_model(kernel, landmarks, word_weights)
            make_scorer = model.scorer
    return model


def toxicity_score(text: Column | str, model: ToxicityModel) -> Column:
    """Score a full text's toxicity from 0 to 1, with the SVM decision boundary at THRESHOLD.

    The score depends only on the text and the model. A null or empty text scores 0.
    """

    @F.arrow_udf("double")
    def score_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        ranker = SentenceRanker(model.scorer())

        def score_chunk(texts: pa.Array) -> pa.Array:
            return pa.array((1 + np.tanh(_STEEPNESS * ranker.top_scores(texts))) / 2)

        return (map_slices(score_chunk, texts) for texts in batches)

    return score_texts(text)


def drop_toxic(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Drop rows that score at or above THRESHOLD and return the rest unchanged."""
    return documents.where(toxicity_score("text", model) < THRESHOLD)


def _build_initial_scorer(sample: DataFrame) -> Callable[[], Scorer]:
    """Return a factory for the first-pass scorer, which ranks words by substring log-odds."""

    def count_substrings(batch: pa.RecordBatch) -> np.ndarray:
        counts = np.zeros((2, SLOTS), np.int64)
        for label in (False, True):
            texts = batch["text"].filter(
                batch["toxic"].to_numpy(zero_copy_only=False) == label
            )
            for chunk in slices(flatten_bytes(texts)[1]):
                words, freqs = (
                    split_into_words(texts[chunk])[0].value_counts().flatten()
                )
                normalized, indices = normalize_words(words)
                counts[int(label)] += _SUBSTRING_KERNEL.occurrences(
                    normalized, freqs.to_numpy()[indices]
                )
        return counts.ravel()

    counts = sum_batch_counts(sample, count_substrings, 2 * SLOTS).reshape(2, SLOTS)
    slots = np.flatnonzero(counts[1])
    clean_counts, toxic_counts = counts[:, slots] + 0.5
    prior = np.log((counts[1].sum() + 1) / (counts[0].sum() + 1))
    # Conservative lower bound on each substring's log-likelihood ratio (toxic vs. clean).
    log_ratios = np.log(toxic_counts / clean_counts) - prior - 4 / np.sqrt(toxic_counts)
    slots, log_ratios = slots[log_ratios > 0], log_ratios[log_ratios > 0]

    def make_scorer() -> Scorer:
        expansion = np.zeros(SLOTS, np.float32)
        expansion[slots] = log_ratios**2
        return lambda words: _SUBSTRING_KERNEL.evaluate(words, expansion)

    return make_scorer


def _select_top_scoring_words(
    sample: DataFrame, make_scorer: Callable[[], Scorer]
) -> pd.DataFrame:
    """Return the top ``word`` of each text's highest-ranked sentences, with per-class weights."""

    def rank_sentences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranker = SentenceRanker(make_scorer())
        for batch in batches:
            for chunk in slices(flatten_bytes(batch["text"])[1]):
                top_k = ranker.highest(batch["text"][chunk], _SENTENCES_PER_TEXT)
                labelled = top_k.append_column(
                    "toxic", batch["toxic"][chunk].take(top_k["row"])
                )
                yield from labelled.drop_columns("row").to_batches()

    # Deduplicate sentences shared by near-duplicate texts, or their benign words would look toxic.
    sentences = (
        sample.mapInArrow(
            rank_sentences, "place long, sentence binary, word string, toxic boolean"
        )
        .groupBy(F.xxhash64("sentence"), "word", "toxic")
        .agg(F.min("place").alias("place"))
    )
    counts = sentences.groupBy("word", "place").agg(
        F.expr("count_if(toxic) AS toxic"), F.expr("count_if(NOT toxic) AS clean")
    )
    counts = counts.toArrow().to_pandas().sort_values("place")
    weighted = counts.assign(toxic=counts.toxic * _label_confidence(counts))
    weights = weighted.groupby("word")[["toxic", "clean"]].sum()
    return weights[weights.any(axis=1)].reset_index()


def _label_confidence(counts: pd.DataFrame) -> pd.Series:
    """Return the confidence that a text's toxic label applies at each sentence rank (``place``).

    The top-ranked sentence is enough to explain the label. Lower ranks are down-weighted and count
    only to the extent that their words also rank first in toxic texts. This avoids learning benign
    lower-ranked words as toxic when each toxic text contains a single toxic word.
    """
    top_words = counts.word[(counts.place == 1) & (counts.toxic > 0)]
    confirmed = (
        (counts.toxic * counts.word.isin(top_words))
        .groupby(counts.place)
        .transform("sum")
    )
    fraction = confirmed / counts.toxic.groupby(counts.place).transform("sum").clip(
        lower=1
    )
    return np.minimum(2 * fraction, 1 / counts.place)


def _fit_model(
    kernel: SubsequenceKernel, num_landmarks: int, words: pd.DataFrame
) -> ToxicityModel:
    """Fit on `_select_top_scoring_words` output, using the most discriminative words as landmarks.

    The training data is augmented by inserting a character at each interior position of every
    toxic landmark, so the SVM relies on subsequences that are robust to such obfuscation.
    """
    net_weights = (words.toxic - words.clean).sort_values(kind="stable")
    toxic_words = net_weights[net_weights > 0][::-1][: num_landmarks // 2]
    landmarks = list(dict.fromkeys([*toxic_words.index, *net_weights.index]))[
        :num_landmarks
    ]
    obfuscated = {
        f"{word[:pos]}_{word[pos:]}": _OBFUSCATED_SHARE
        * max(net_weight - 1, 0)
        / len(word)
        for word, net_weight in toxic_words.items()
        for pos in range(1, len(word))
    }
    weights = pd.Series([*words.toxic, *-words.clean, *obfuscated.values()])
    weights = weights.set_axis([*words.index, *words.index, *obfuscated]).loc[
        lambda w: w != 0
    ]
    labels = np.sign(weights.to_numpy())
    costs = _COST * weights.abs().to_numpy()
    coefficients, bias = fit_nystrom_svm(
        kernel, landmarks, list(weights.index), labels, costs
    )
    return ToxicityModel(kernel, landmarks, coefficients.tolist(), bias)
