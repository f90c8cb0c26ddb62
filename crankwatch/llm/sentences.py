"""Find a text's top-scoring sentences, scoring each sentence by its maximum word score."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from crankwatch.llm.ragged import WordCache, to_binary_array, split_words, flatten_bytes

_IS_WHITESPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_ENDS_SENTENCE = np.isin(np.arange(256), list(b".!?\n"))
_NON_ALPHANUMERIC_PATTERN = r"[^\pL\pM\pN]+"
_WINDOW = 32


def split_into_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the words, including leading whitespace, and each text's word offsets.

    Runs of single letters, as in "f o o l", are treated as one word.
    """

    def mark_word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        is_space = _IS_WHITESPACE[data]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        padded = np.pad(is_space, 1)
        is_isolated = (
            ~is_space
            & (padded[:-2] | is_boundary[:-1])
            & (padded[2:] | is_boundary[1:])
        )
        is_joiner = np.zeros(len(data), bool)
        is_joiner[1:-1] = (
            is_isolated[:-2] & is_isolated[2:] & ~is_boundary[1:-2] & ~is_boundary[2:-1]
        )
        return is_space & ~is_joiner

    return split_words(texts, mark_word_starts)


def normalize_words(words: pa.Array) -> tuple[list[str], np.ndarray]:
    """Return lowercase alphanumeric strings for the kernel, and the word index of each string.

    The first ``len(words)`` strings correspond to the words in order. Long words, such as sentences
    in scripts without spaces, are split into overlapping windows, with the extra windows appended.
    """
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(words.cast(pa.string())), _NON_ALPHANUMERIC_PATTERN, ""
    )
    strings = normalized.to_numpy(zero_copy_only=False).tolist()
    word_indices = []
    for word_index in np.flatnonzero(pc.utf8_length(normalized).to_numpy() > _WINDOW):
        word, stride = strings[word_index], _WINDOW // 2
        windows = [
            word[start : start + _WINDOW]
            for start in range(0, len(word) - stride, stride)
        ]
        strings[word_index] = windows[0]
        strings += windows[1:]
        word_indices += [word_index] * (len(windows) - 1)
    return strings, np.r_[np.arange(len(words)), word_indices].astype(np.int64)


class SentenceRanker:
    """Rank sentences using a string scoring function, evaluated once per distinct word."""

    def __init__(self, score: Callable[[list[str]], np.ndarray]) -> None:
        self.score = score
        self.word_scores = WordCache(
            lambda words: pa.array(self._best_spellings(words)[1])
        )

    def top_scores(self, texts: pa.Array) -> np.ndarray:
        """Return each text's maximum sentence score, or negative infinity for empty text."""
        words, offsets = split_into_words(texts)
        scores = np.full(len(texts), -np.inf)
        has_words = np.diff(offsets) > 0
        starts = offsets[:-1][has_words]
        scores[has_words] = np.maximum.reduceat(
            self.word_scores(words).to_numpy(), starts
        )
        return scores

    def highest(self, texts: pa.Array, top_n: int) -> pa.Table:
        """Return the ``top_n`` highest-scoring sentences of each text.

        Columns are ``row`` (text index), ``place`` (one-based rank), ``sentence`` and ``word``
        (the sentence's highest-scoring word).
        """
        words, offsets = split_into_words(texts)
        scores = self.word_scores(words).to_numpy()
        data, byte_offsets = flatten_bytes(words)
        is_sentence_start = np.append(
            (data[byte_offsets[:-1]] == ord("\n"))
            | _ENDS_SENTENCE[data[byte_offsets[:-1] - 1]],
            True,
        )
        is_sentence_start[offsets] = True
        sentence_offsets = np.flatnonzero(is_sentence_start)
        top_word_indices = _segmented_argmax(scores, sentence_offsets)
        rows = np.searchsorted(offsets, top_word_indices, side="right") - 1
        ranks = np.arange(len(rows)) - np.searchsorted(rows, rows)
        selected = np.lexsort((-scores[top_word_indices], rows))[ranks < top_n]
        top_words, _ = self._best_spellings(words.take(top_word_indices[selected]))
        return pa.table(
            {
                "row": rows[selected],
                "place": ranks[ranks < top_n] + 1,
                "sentence": to_binary_array(data, byte_offsets[sentence_offsets]).take(
                    selected
                ),
                "word": pa.array(top_words, pa.string()),
            }
        )

    def _best_spellings(self, words: pa.Array) -> tuple[list[str], np.ndarray]:
        strings, word_indices = normalize_words(words)
        scores = self.score(strings)
        for window in range(len(words), len(strings)):
            if scores[window] > scores[word_index := word_indices[window]]:
                strings[word_index], scores[word_index] = (
                    strings[window],
                    scores[window],
                )
        return strings[: len(words)], scores[: len(words)]


def _segmented_argmax(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the index of the first maximum in each segment. Segments must be non-empty."""
    maxima = np.maximum.reduceat(values, offsets[:-1])
    max_indices = np.flatnonzero(values == np.repeat(maxima, np.diff(offsets)))
    return max_indices[np.searchsorted(max_indices, offsets[:-1])]
