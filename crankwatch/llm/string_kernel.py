"""Gap-weighted subsequence kernel (Lodhi et al., 2002) and an SVM that uses it."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

from crankwatch.llm.ragged import lengths_to_offsets, spread

SLOT_BITS = 22
SLOTS = 2**SLOT_BITS

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_WORDS_PER_BATCH = 2048
_NEWTON_STEPS = 30


@dataclass(frozen=True)
class SubsequenceKernel:
    """String kernel that compares words by their shared subsequences of ``length`` characters.

    A subsequence may skip up to ``max_gaps`` characters, and each skip multiplies its weight by
    ``decay``. The start and end markers of a word count as characters. Each word's features are
    L2-normalized, treating repeated subsequences as separate features. Subsequences are hashed to
    `SLOTS` slots, which bounds the model size.
    """

    length: int = 4
    max_gaps: int = 2
    decay: float = 0.7

    def gram(self, words: Sequence[str], landmarks: Sequence[str]) -> np.ndarray:
        """Compute the Gram matrix between words (rows) and landmarks (columns)."""
        columns, slots, values = self._sparse(landmarks)
        order = np.argsort(slots)
        columns = columns[order]
        slots = slots[order]
        values = values[order]
        gram = np.zeros((len(words), len(landmarks)), np.float32)
        for start in range(0, len(words), _WORDS_PER_BATCH):
            rows, query_slots, weights = self._sparse(
                words[start : start + _WORDS_PER_BATCH]
            )
            match_starts = np.searchsorted(slots, query_slots)
            counts = np.searchsorted(slots, query_slots, side="right") - match_starts
            matches = spread(match_starts, counts)
            flat_indices = (start + np.repeat(rows, counts)) * len(landmarks) + columns[
                matches
            ]
            np.add.at(
                gram.ravel(), flat_indices, np.repeat(weights, counts) * values[matches]
            )
        return gram

    def expansion(
        self, landmarks: Sequence[str], coefficients: np.ndarray
    ) -> np.ndarray:
        """Convert a weighted sum of landmark kernels into one weight per hash slot."""
        rows, slots, values = self._sparse(landmarks)
        return np.bincount(slots, values * coefficients[rows], SLOTS).astype(np.float32)

    def evaluate(self, words: Sequence[str], expansion: np.ndarray) -> np.ndarray:
        """Evaluate a kernel expansion for each word, in time independent of the landmark count."""
        scores = np.zeros(len(words))
        for start in range(0, len(words), _WORDS_PER_BATCH):
            chunk = slice(start, start + _WORDS_PER_BATCH)
            rows, slots, values = self._sparse(words[chunk])
            scores[chunk] = np.bincount(
                rows, values * expansion[slots], len(scores[chunk])
            )
        return scores

    def occurrences(self, words: Sequence[str], word_counts: np.ndarray) -> np.ndarray:
        """Count the occurrences of each hash slot, weighted by ``word_counts``."""
        totals = np.zeros(SLOTS, np.int64)
        for rows, slots, _ in self._subsequences(words):
            np.add.at(totals, slots, word_counts[rows])
        return totals

    def _sparse(
        self, words: Sequence[str]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return normalized features in sparse COO format: word indices, slots and values."""
        rows, slots, weights = zip(*self._subsequences(words))
        values = np.repeat(np.array(weights, np.float32), list(map(len, rows)))
        rows = np.concatenate(rows)
        norms = np.sqrt(np.bincount(rows, values**2)).astype(np.float32)
        return rows, np.concatenate(slots), values / norms[rows]

    def _subsequences(
        self, words: Sequence[str]
    ) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        """Yield the word indices, hash slots and weight of each gap pattern's subsequences."""
        sizes = np.fromiter(map(len, words), np.int64, len(words)) + 2
        delimited = f"^{'$^'.join(words)}$".encode("utf-32-le")
        char_hashes = np.frombuffer(delimited, "<u4")[: sizes.sum()] * _HASH_MULTIPLIER
        rows = np.repeat(np.arange(len(words)), sizes)
        remaining_chars = lengths_to_offsets(sizes)[1:][rows] - np.arange(len(rows))
        for gaps in range(self.max_gaps + 1):
            span = self.length + gaps
            starts = np.flatnonzero(remaining_chars >= span)
            window = [char_hashes[starts + i] for i in range(span)]
            word_indices = rows[starts]
            for inner_positions in combinations(range(1, span - 1), self.length - 2):
                hashes = window[0]
                for i in (*inner_positions, span - 1):
                    hashes = ((hashes ^ hashes >> 15) + window[i]) * _HASH_MULTIPLIER
                yield word_indices, hashes >> (32 - SLOT_BITS), self.decay**gaps


def fit_nystrom_svm(
    kernel: SubsequenceKernel,
    landmarks: Sequence[str],
    words: Sequence[str],
    labels: np.ndarray,
    costs: np.ndarray,
) -> tuple[np.ndarray, float]:
    """Fit a soft-margin SVM on words labelled +1 or -1; return landmark coefficients and bias.

    The Nystrom feature map (word-landmark kernel values times the inverse square root of the
    landmark Gram matrix) makes the SVM linear. Newton's method minimizes its squared hinge loss.
    """
    eigvals, eigvecs = np.linalg.eigh(kernel.gram(landmarks, landmarks).astype(float))
    is_stable = eigvals > 1e-4
    whitening = (eigvecs[:, is_stable] / np.sqrt(eigvals[is_stable])).astype(np.float32)
    features = np.ones((len(words), whitening.shape[1] + 1), np.float32)
    for start in range(0, len(words), _WORDS_PER_BATCH):
        chunk = slice(start, start + _WORDS_PER_BATCH)
        features[chunk, :-1] = kernel.gram(words[chunk], landmarks) @ whitening

    def hinge_losses(weights: np.ndarray) -> np.ndarray:
        return np.maximum(1 - labels * (features @ weights.astype(np.float32)), 0)

    def loss(weights: np.ndarray) -> float:
        return weights @ weights + costs @ hinge_losses(weights) ** 2

    weights = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        support_indices = np.flatnonzero(hinge_losses(weights))
        hessian = np.eye(len(weights))
        rhs = np.zeros(len(weights))
        for chunk in np.array_split(
            support_indices, len(support_indices) // _WORDS_PER_BATCH + 1
        ):
            weighted = features[chunk].T * costs[chunk].astype(np.float32)
            hessian = hessian + weighted @ features[chunk]
            rhs = rhs + weighted @ labels[chunk]
        step = np.linalg.solve(hessian, rhs) - weights
        candidate = min(
            (weights + step / 2**halvings for halvings in range(6)), key=loss
        )
        if loss(candidate) > loss(weights) * (1 - 1e-4):
            break
        weights = candidate
    return whitening @ weights[:-1], float(weights[-1])
