"""Read and write compressed token id files, sorted by ``doc_id``.

Token ids are replaced by their frequency rank in the corpus, so the most frequent take one byte,
and are encoded with `stream_vbyte`. A token directory contains two Parquet tables:

- ``vocabulary``: the ``id`` and ``count`` of each ``rank``;
- ``tokens``: one row per document with ``doc_id``, ``start`` (global token offset), ``n_tokens``,
  and the ``control`` and ``data`` bytes. Rows are sorted within files and across files by name.

Parquet is only the container format. It lets Spark commit the files safely on any storage system,
and lets readers use file statistics to skip to a document or token offset.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crankwatch.llm.id_order import IdRanges
from crankwatch.llm.ragged import to_binary_array, lengths_to_offsets, slices
from crankwatch.llm.stream_vbyte import decode, encode
from crankwatch.llm.tokenizer import DocumentTokenizer
from crankwatch.llm.totals import sum_batch_counts
from crankwatch.sources.scratch import ScratchFolder, shared_folder

_ENCODED_SCHEMA = "doc_id long, n_tokens long, control binary, data binary"
_TOKEN_FILE_SCHEMA = (
    "doc_id long, start long, n_tokens long, control binary, data binary"
)
_IDS_PER_BATCH = 2**20


def write_token_files(
    documents: DataFrame, tokenizer: DocumentTokenizer, path: str
) -> None:
    """Tokenize each full text once and write the token tables to ``path``, which must not exist.

    A null or empty text produces only the end-of-document token. Null ``doc_id``s sort first, and
    rows with duplicate ``doc_id``s are all written, ordered by their encoded bytes. Other columns
    are ignored. Empty input produces empty tables.
    """
    spark = documents.sparkSession

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_encode_batch(*chunk) for chunk in tokenizer.encode(batches))

    def count_ids(batch: pa.RecordBatch) -> np.ndarray:
        return sum(
            np.bincount(ids, minlength=tokenizer.id_count)
            for _, ids, _ in _decode_batches([batch])
        )

    scratch = ScratchFolder(shared_folder(spark))
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    tokenized = scratch.store(
        texts.mapInArrow(tokenize, _ENCODED_SCHEMA), compression="zstd"
    )
    counts = sum_batch_counts(tokenized, count_ids, tokenizer.id_count)
    rank_to_id = np.argsort(-counts, kind="stable")
    id_to_rank = np.argsort(rank_to_id).astype("<u4")

    def map_to_ranks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, ids, offsets in _decode_batches(batches):
            yield _encode_batch(rows["doc_id"], id_to_rank[ids], offsets)

    used_ids = rank_to_id[: np.count_nonzero(counts)]
    vocab = pa.table(
        {"rank": np.arange(len(used_ids)), "id": used_ids, "count": counts[used_ids]}
    )
    spark.createDataFrame(vocab).coalesce(1).write.parquet(f"{path}/vocabulary")
    ordered = _sort_and_add_offsets(
        tokenized.mapInArrow(map_to_ranks, _ENCODED_SCHEMA), sizes=tokenized
    )
    ordered.write.parquet(f"{path}/tokens", compression="zstd")
    scratch.discard()


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start``, ``n_tokens`` and original token ``ids``.

    The ids are little-endian unsigned 32-bit integers, ready for ``numpy.frombuffer``.
    """
    vocab = spark.read.parquet(f"{path}/vocabulary").toArrow().sort_by("rank")
    rank_to_id = vocab["id"].to_numpy().astype("<u4")

    def restore_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, ranks, offsets in _decode_batches(batches):
            metadata = rows.select(["doc_id", "start", "n_tokens"])
            yield metadata.append_column(
                "ids", to_binary_array(rank_to_id[ranks], offsets)
            )

    tokens = spark.read.schema(_TOKEN_FILE_SCHEMA).parquet(f"{path}/tokens")
    return tokens.mapInArrow(
        restore_ids, "doc_id long, start long, n_tokens long, ids binary"
    )


def _sort_and_add_offsets(encoded: DataFrame, sizes: DataFrame) -> DataFrame:
    """Range-partition and sort by ``doc_id``, and add the global token offset as ``start``."""
    ranges = IdRanges.of(sizes)
    totals = dict(ranges.numbered(sizes).groupBy("range_no").sum("n_tokens").collect())
    offsets = lengths_to_offsets(
        [totals.get(range_no, 0) for range_no in range(ranges.count)]
    )
    range_offset = F.from_json(F.lit(str(offsets.tolist())), "array<long>")[
        F.col("range_no")
    ]
    window = Window.partitionBy("range_no").orderBy("doc_id", "data", "control")
    running_total = F.sum("n_tokens").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    start = (range_offset + running_total - F.col("n_tokens")).alias("start")
    return ranges.dealt(ranges.numbered(encoded)).select(
        "doc_id", start, "n_tokens", "control", "data"
    )


def _encode_batch(
    doc_ids: pa.Array, values: np.ndarray, offsets: np.ndarray
) -> pa.RecordBatch:
    control, data = encode(values, offsets)
    return pa.record_batch(
        {
            "doc_id": doc_ids,
            "n_tokens": np.diff(offsets),
            "control": control,
            "data": data,
        }
    )


def _decode_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield chunks of encoded rows with their decoded values and per-row offsets."""
    for batch in batches:
        counts = batch["n_tokens"].to_numpy()
        for chunk in slices(lengths_to_offsets(counts), _IDS_PER_BATCH):
            rows, lengths = batch[chunk], counts[chunk]
            yield rows, decode(
                rows["control"], rows["data"], lengths
            ), lengths_to_offsets(lengths)
