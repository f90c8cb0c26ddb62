"""Encode whole documents to SentencePiece token ids and decode them back to text.

Each distinct word in the corpus is segmented once by `piece_lattice`. Joining the result back with
one row per occurrence would shuffle several times the corpus size. Instead, documents are
hash-partitioned into blocks and words into shards (the ``shelf`` column). Each block sends each
shard one batched request with its distinct words in that shard, and gets one response with their
ids. A word is thus looked up once per block regardless of its frequency, and the texts are shuffled
once, compressed.
"""

import base64
import json
import math
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

from crankwatch.llm.columns import text_or_empty, unnest_row
from crankwatch.llm.piece_lattice import segment_words
from crankwatch.llm.piece_model import PieceModel
from crankwatch.llm.ragged import (
    split_words,
    flatten_bytes,
    flatten_lists,
    to_int_list_array,
    concat_lists_by_group,
    lengths_to_offsets,
    slices,
)

BLOCK_BYTES = 8 * 2**20
MAX_WORD_CHARACTERS = 256

_ROW_OVERHEAD_BYTES = 64
# This byte never occurs in valid UTF-8.
_WORD_SEPARATOR = b"\xff"


def encode_pieces(
    documents: DataFrame, model: PieceModel, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Replace ``text`` with its SentencePiece token ``ids``, preserving the other columns.

    Text is not normalized and a literal U+2581 (SentencePiece's whitespace marker) is not treated
    as a space, so the encoding is lossless if the model has byte fallback.

    Words are split at boundaries that no piece can span, which never changes the best segmentation.
    Words longer than MAX_WORD_CHARACTERS are segmented in chunks of that length. Null or empty text
    has no ids, duplicate rows are each encoded, and an existing ``ids`` column is overwritten.
    """
    text = text_or_empty()
    total_bytes = documents.agg(
        F.sum(F.octet_length(text) + _ROW_OVERHEAD_BYTES)
    ).first()[0]
    num_partitions = math.ceil((total_bytes or 1) / block_bytes)
    is_break = model.word_breaks()
    if model.leading_space:
        text = F.when(text != "", F.concat(F.lit(" "), text)).otherwise("")

    @F.arrow_udf("binary")
    def compress_texts(texts: pa.Array) -> pa.Array:
        compress = zstandard.ZstdCompressor().compress
        return pa.array([compress(value.as_py()) for value in texts], pa.binary())

    def build_requests(block: pa.Table) -> pa.Table:
        return _build_word_requests(block, is_break, shelves=num_partitions)

    def assemble_ids(block: pa.Table, responses: pa.Table) -> pa.Table:
        return _assemble_document_ids(
            block, responses, is_break, shelves=num_partitions
        )

    blocks = documents.select(
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(num_partitions))
        .cast("int")
        .alias("block"),
        F.struct("*").dropFields("text").alias("row"),
        compress_texts(text.cast("binary")).alias("text"),
    ).repartitionById(num_partitions, "block")
    requests = (
        blocks.groupBy("block")
        .applyInArrow(build_requests, "block int, shelf int, words binary")
        .repartitionById(num_partitions, "shelf")
    )
    words = requests.groupBy("shelf").applyInArrow(
        _distinct_words, "shelf int, word string"
    )
    responses = (
        _group_with_fresh_aliases(requests, "shelf")
        .cogroup(
            segment_words(
                words.repartitionById(num_partitions, "shelf"), model
            ).groupBy("shelf")
        )
        .applyInArrow(_build_word_responses, "block int, shelf int, ids binary")
        .repartitionById(num_partitions, "block")
    )
    schema = StructType([blocks.schema["row"]]).add("ids", ArrayType(IntegerType()))
    cogrouped = _group_with_fresh_aliases(blocks, "block").cogroup(
        responses.groupBy("block")
    )
    return unnest_row(cogrouped.applyInArrow(assemble_ids, schema), ids=F.col("ids"))


def decode_pieces(ids: Column | str, model: PieceModel) -> Column:
    """Decode token ids to text. A null or empty array decodes to the empty string.

    Control tokens are skipped, null or out-of-vocabulary ids decode as the unknown token, and
    invalid UTF-8 bytes become the replacement character.
    """
    surfaces_json = json.dumps(
        [base64.b64encode(surface).decode() for surface in model.surfaces]
    )
    surfaces = F.from_json(F.lit(surfaces_json), "array<binary>").cast("array<string>")
    unknown = F.lit(model.surfaces[model.unknown_id].decode())
    pieces = F.transform(
        ids, lambda piece_id: F.coalesce(F.get(surfaces, piece_id), unknown)
    )
    text = text_or_empty(F.make_valid_utf8(F.array_join(pieces, "")))
    return F.regexp_replace(text, r"\A ", "") if model.leading_space else text


def _group_with_fresh_aliases(df: DataFrame, key: str) -> GroupedData:
    """Re-alias columns and group, so a cogroup with data derived from ``df`` is unambiguous."""
    return df.toDF(*df.columns).groupBy(key)


def _build_word_requests(
    block: pa.Table, is_break: np.ndarray, shelves: int
) -> pa.Table:
    """Batch a block's distinct words into one compressed request per shard they hash to."""
    words, word_shards, _ = _build_block_vocabulary(block, is_break, shelves)
    shards, starts = np.unique(word_shards, return_index=True)
    word_lists = pa.ListArray.from_arrays([*starts, len(words)], words)
    payloads = map(
        zstandard.compress, pc.binary_join(word_lists, _WORD_SEPARATOR).to_pylist()
    )
    blocks = pa.repeat(block["block"][0], len(shards))
    return pa.table(
        {"block": blocks, "shelf": shards, "words": pa.array(payloads, pa.binary())}
    )


def _distinct_words(requests: pa.Table) -> pa.Table:
    words = _opened(requests).flatten().unique().cast(pa.string())
    return pa.table(
        {"shelf": pa.repeat(requests["shelf"][0], len(words)), "word": words}
    )


def _build_word_responses(requests: pa.Table, segmented: pa.Table) -> pa.Table:
    """Build a compressed int32 payload per request: word count, token count per word, token ids."""
    requested_words = _opened(requests)
    indices = pc.index_in(
        requested_words.flatten(), segmented["word"].cast(pa.binary())
    )
    ids_by_word = segmented["ids"].combine_chunks().take(indices)
    payloads = []
    for id_lists in pa.ListArray.from_arrays(requested_words.offsets, ids_by_word):
        ids, offsets = flatten_lists(id_lists.values)
        values = np.concatenate([[len(id_lists)], np.diff(offsets), ids], dtype="<i4")
        payloads.append(zstandard.compress(values.tobytes()))
    return requests.select(["block", "shelf"]).append_column(
        "ids", pa.array(payloads, pa.binary())
    )


def _assemble_document_ids(
    block: pa.Table, responses: pa.Table, is_break: np.ndarray, shelves: int
) -> pa.Table:
    """Assemble the token ids of a block's documents from the per-word ids in the responses."""
    chunks = [pa.array([], pa.list_(pa.int32()))]
    for payload in responses.sort_by("shelf")["ids"].to_pylist():
        values = np.frombuffer(zstandard.decompress(payload), "<i4")
        lengths, ids = np.split(values[1:], values[:1])
        chunks.append(to_int_list_array(ids, lengths_to_offsets(lengths)))
    ids_by_word = pa.concat_arrays(chunks)
    _, _, encoded_batches = _build_block_vocabulary(block, is_break, shelves)
    ids = [
        concat_lists_by_group(ids_by_word.take(indices), offsets)
        for indices, offsets in encoded_batches
    ]
    return pa.table({"row": block["row"], "ids": pa.chunked_array(ids)})


def _opened(requests: pa.Table) -> pa.Array:
    payloads = pa.array(
        map(zstandard.decompress, requests["words"].to_pylist()), pa.binary()
    )
    return pc.split_pattern(payloads, _WORD_SEPARATOR)


def _build_block_vocabulary(
    block: pa.Table, is_break: np.ndarray, shelves: int
) -> tuple[pa.Array, np.ndarray, Iterator[tuple[np.ndarray, np.ndarray]]]:
    """Return a block's distinct words, their shards, and batches of its dictionary-encoded texts.

    Words are sorted by shard and text, so their order does not depend on the row order.
    """
    decompress = zstandard.ZstdDecompressor().decompress
    texts = pa.array(
        (decompress(value.as_py()) for value in block["text"]), pa.binary()
    )
    find_word_starts = partial(_word_start_mask, is_break)
    chunks = slices(flatten_bytes(texts)[1])
    word_batches, offsets = zip(
        *(split_words(texts[chunk], find_word_starts) for chunk in chunks)
    )
    encoded = pa.concat_arrays(word_batches).dictionary_encode()
    hashes = np.fromiter(
        map(zlib.crc32, encoded.dictionary.to_numpy(zero_copy_only=False)), np.uint32
    )
    words = pa.table(
        {"shelf": (hashes % shelves).astype(np.int32), "word": encoded.dictionary}
    )
    order = pc.sort_indices(
        words, [("shelf", "ascending"), ("word", "ascending")]
    ).to_numpy()
    indices = np.argsort(order).astype(np.int32)[encoded.indices.to_numpy()]
    encoded_batches = zip(
        np.split(indices, np.cumsum(list(map(len, word_batches)))), offsets
    )
    return (
        encoded.dictionary.take(order),
        words["shelf"].to_numpy()[order],
        encoded_batches,
    )


def _word_start_mask(
    is_break: np.ndarray, data: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    is_start = np.ones(len(data) + 1, bool)
    is_start[1:-1] = is_break.ravel()[data[:-1].astype(np.uint16) << 8 | data[1:]]
    is_start[offsets] = True
    boundaries = np.flatnonzero(is_start)
    for i in np.flatnonzero(np.diff(boundaries) > MAX_WORD_CHARACTERS):
        char_offsets = np.flatnonzero(
            data[boundaries[i] : boundaries[i + 1]] >> 6 != 0b10
        )
        is_start[boundaries[i] + char_offsets[::MAX_WORD_CHARACTERS]] = True
    return is_start[:-1]
