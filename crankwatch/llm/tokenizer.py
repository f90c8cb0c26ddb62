"""Tokenize full documents using a Hugging Face ``tokenizers`` file."""

import os
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from crankwatch.llm.ragged import (
    WordCache,
    to_binary_array,
    split_words,
    flatten_bytes,
    flatten_lists,
    to_int_list_array,
    concat_lists_by_group,
    lengths_to_offsets,
    slices,
)

END_OF_DOCUMENT = 2

_SPACE = ord(" ")
# UTF-8 lead bytes that never start a whitespace character.
_IS_VISIBLE_LEAD_BYTE = np.isin(np.arange(256), np.r_[0x21:0x7F, 0xC3:0xE1, 0xE4:0xF5])
_WORDS_PER_CALL = 64
_BYTES_PER_BATCH = 2**17


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return Path(folder, name)


class DocumentTokenizer:
    """Tokenizer for Spark tasks. Its fixed-size definition file is read once and broadcast."""

    def __init__(
        self, spark: SparkSession, path: Path | str, end_id: int = END_OF_DOCUMENT
    ):
        definition = Path(path).read_text(encoding="utf-8")
        self.end_id = end_id
        self.id_count = (
            max(end_id, *Tokenizer.from_str(definition).get_vocab().values()) + 1
        )
        self._definition = spark.sparkContext.broadcast(definition)

    def encode(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Tokenize a partition, yielding chunks of ``doc_id``s, token ids and per-document offsets.

        ``end_id`` is appended to every document and is the only token for a null or empty text.
        No other special tokens are added, and any that appear in the text are encoded as plain text.
        """
        encoder = _Encoder(self._definition.value)
        for batch in batches:
            for chunk in slices(flatten_bytes(batch["text"])[1]):
                ids, offsets = flatten_lists(encoder(batch["text"][chunk]))
                terminated_ids = np.insert(ids, offsets[1:], self.end_id).astype("<u4")
                yield batch["doc_id"][chunk], terminated_ids, offsets + np.arange(
                    len(offsets)
                )


class _Encoder:
    """Encoder that caches token ids per word and matches the library's output for full texts.

    A byte-level tokenizer splits at every space followed by a visible character, so the words
    between those spaces can be encoded independently. Other tokenizers fall back to full texts.
    """

    def __init__(self, definition: str) -> None:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        vocab = self.tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocab.values()) + 1, np.int64)
        self.token_bytes[list(vocab.values())] = list(map(len, vocab))
        self.memo = (
            WordCache(self._encode_words) if self._restarts_at_spaces(vocab) else None
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        if self.memo is None:
            return self._encode_texts(texts.fill_null(""))
        words, offsets = split_words(texts, _word_boundary_mask)
        return concat_lists_by_group(self.memo(words), offsets)

    def _restarts_at_spaces(self, vocab: dict[str, int]) -> bool:
        pre_tokenizer = self.tokenizer.pre_tokenizer
        return (
            self.tokenizer.normalizer is None
            and isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and vocab.keys() >= set(ByteLevel.alphabet())
            and all(
                token.special
                for token in self.tokenizer.get_added_tokens_decoder().values()
            )
        )

    def _encode_texts(self, texts: pa.Array) -> pa.Array:
        encoded_chunks = []
        for chunk in slices(flatten_bytes(texts)[1], _BYTES_PER_BATCH):
            batch = texts[chunk].cast(pa.string()).to_pylist()
            encodings = self.tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            id_lists = [encoding.ids for encoding in encodings]
            ids = np.fromiter(chain.from_iterable(id_lists), np.int32)
            encoded_chunks.append(
                to_int_list_array(ids, lengths_to_offsets(list(map(len, id_lists))))
            )
        return pa.concat_arrays(encoded_chunks)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words in concatenated groups, then split the token ids per word by byte offset."""
        data, offsets = flatten_bytes(words)
        is_group_start = np.append(
            ~_word_boundary_mask(data, offsets)[offsets[:-1]], True
        )
        is_group_start[::_WORDS_PER_CALL] = True
        ids, _ = flatten_lists(
            self._encode_texts(to_binary_array(data, offsets[is_group_start]))
        )
        return to_int_list_array(
            ids, np.searchsorted(lengths_to_offsets(self.token_bytes[ids]), offsets)
        )


def _word_boundary_mask(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the spaces followed by a visible character in the same text."""
    is_visible = np.append(_IS_VISIBLE_LEAD_BYTE[data], False)
    is_visible[offsets] = False
    return (data == _SPACE) & is_visible[1:]
