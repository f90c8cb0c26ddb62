"""Ragged array helpers for use within a task: strings and lists as flat arrays with offsets."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SLICE_BYTES = 4 * 2**20
_REMEMBERED_WORDS = 400_000


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each item, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and offsets of a string or binary array, treating nulls as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from ``data``, split at ``offsets``."""
    byte_offsets = pa.array(offsets * data.itemsize, pa.int32())
    buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of a list array, treating nulls as empty."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return lists.flatten().to_numpy(), lengths_to_offsets(lengths)


def to_int_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), pa.array(values, pa.int32())
    )


def slices(offsets: np.ndarray, size: int = _SLICE_BYTES) -> Iterator[slice]:
    """Group whole items into slices of total length about ``size`` to bound task memory."""
    starts = np.flatnonzero(np.diff(offsets[:-1] // size)) + 1
    return map(slice, [0, *starts], [*starts, len(offsets) - 1])


def map_slices(func: Callable[[pa.Array], pa.Array], texts: pa.Array) -> pa.Array:
    """Apply ``func`` to batches of a few megabytes, without splitting individual texts."""
    return pa.concat_arrays(
        [func(texts[batch]) for batch in slices(flatten_bytes(texts)[1])]
    )


def split_words(
    texts: pa.Array, mark_word_starts: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words losslessly, returning the words and each text's word offsets.

    ``mark_word_starts`` takes the bytes and text offsets and returns a mask of word starts.
    """
    data, offsets = flatten_bytes(texts)
    is_boundary = np.append(mark_word_starts(data, offsets), True)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)


def concat_lists_by_group(lists: pa.Array, group_offsets: np.ndarray) -> pa.Array:
    """Concatenate the integer lists within each group defined by ``group_offsets``."""
    values, offsets = flatten_lists(lists)
    return to_int_list_array(values, offsets[group_offsets])


class WordCache:
    """Memoize an expensive function per distinct word, keeping the earliest words once full."""

    def __init__(self, func: Callable[[pa.Array], pa.Array]) -> None:
        self.function = func
        self.words = pa.array([], pa.binary())
        self.results = func(self.words)

    def __call__(self, words: pa.Array) -> pa.Array:
        num_cached = len(self.words)
        encoded = pa.concat_arrays([self.words, words]).dictionary_encode()
        results = pa.concat_arrays(
            [self.results, self.function(encoded.dictionary[num_cached:])]
        )
        self.words, self.results = (
            encoded.dictionary[:_REMEMBERED_WORDS],
            results[:_REMEMBERED_WORDS],
        )
        return results.take(encoded.indices[num_cached:])
