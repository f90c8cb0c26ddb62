import itertools
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crankwatch.llm import stream_vbyte
from crankwatch.llm.queries import BYTE_PAIR_TOKENIZER, token_file_index
from crankwatch.llm.ragged import lengths_to_offsets
from crankwatch.llm.token_files import read_token_files, write_token_files
from crankwatch.llm.tokenizer import DocumentTokenizer, resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_table,
    make_documents_df,
    reference_token_ids,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import collect_rows


@pytest.mark.parametrize("name", [BYTE_PAIR_TOKENIZER, "word_bpe_49k.json"])
def test_per_word_encoding_matches_reference_full_text_encoding(spark, name):
    rng = np.random.default_rng(1)
    alphabet = [
        *"   ab1.'s\n\t\r\x1c\x85\u00a0\u1680\u2003\u2028\u3000é漢😀—",
        "<|endoftext|>",
    ]
    random_texts = [
        "".join(rng.choice(alphabet, size=size % 30)) for size in range(4_000)
    ]
    texts = [*EDGE_CASE_TEXTS, generate_text(5_000, seed=1), *random_texts]
    batches = make_documents_table(list(enumerate(texts))).to_batches(max_chunksize=700)
    encoded = DocumentTokenizer(spark, resolve_tokenizer_path(name)).encode(
        iter(batches)
    )
    actual = [
        part.tolist()
        for _, ids, offsets in encoded
        for part in np.split(ids, offsets[1:-1])
    ]
    assert actual == reference_token_ids(texts, name)


def test_stream_vbyte_byte_layout():
    values = np.array([1, 256, 65_536, 2**32 - 1, 255, 7])
    control, data = stream_vbyte.encode(values, np.array([0, 5, 5, 6]))
    assert control.to_pylist() == [bytes([0b11_10_01_00, 0]), b"", b"\0"]
    assert data.to_pylist() == [bytes.fromhex("01 0001 000001 ffffffff ff"), b"", b"\7"]


@settings(database=None, deadline=None)
@given(st.lists(st.lists(st.integers(0, 2**32 - 1))))
def test_stream_vbyte_round_trip(sequences):
    values = np.array([*itertools.chain(*sequences)], np.uint32)
    counts = np.array([len(sequence) for sequence in sequences], np.int64)
    encoded = stream_vbyte.encode(values, lengths_to_offsets(counts))
    assert stream_vbyte.decode(*encoded, counts).tolist() == values.tolist()


@pytest.mark.parametrize("control, data", [(b"", b"\1"), (b"\1", b"\1")])
def test_decode_rejects_truncated_input(control, data):
    # The inputs are synthetic and deliberately truncated.
    with pytest.raises(ValueError):
        stream_vbyte.decode(pa.array([control]), pa.array([data]), np.array([1]))


@pytest.mark.usefixtures("as_if_huge")
def test_files_store_all_tokens_in_order_and_frequent_tokens_use_one_byte(
    spark, tmp_path
):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(30_000, seed=0),
        *(generate_text(50, seed) for seed in range(30)),
    ]
    rows = [(3 * i - 9, text) for i, text in enumerate(texts)]
    output_dir = tmp_path / "tokens"
    index_df = token_file_index(
        spark, write_corpus(tmp_path, rows[::-1]), str(output_dir)
    )
    token_sequences = reference_token_ids(texts)
    offsets = lengths_to_offsets(list(map(len, token_sequences)))
    assert collect_rows(index_df) == [
        (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for (doc_id, _), start, ids in zip(rows, offsets, token_sequences)
    ]

    files = sorted((output_dir / "tokens").glob("*.parquet"))
    token_table = pa.concat_tables(map(pq.read_table, files))
    assert len(files) > 4 and token_table["doc_id"].to_pylist() == [
        doc_id for doc_id, _ in rows
    ]
    counts = Counter(itertools.chain(*token_sequences))
    ranked_tokens = sorted(counts, key=lambda token: (-counts[token], token))
    assert pq.read_table(output_dir / "vocabulary")["id"].to_pylist() == ranked_tokens
    rare_token_count = sum(counts[token] for token in ranked_tokens[256:])
    assert (
        sum(map(len, token_table["data"].to_pylist()))
        == counts.total() + rare_token_count
    )


def test_handles_duplicate_ids_null_ids_and_conflicting_columns(spark, tmp_path):
    documents_df = with_conflicting_columns(
        make_documents_df(spark, [(1, "a"), (None, None), (1, "a")])
    )
    tokenizer = DocumentTokenizer(spark, resolve_tokenizer_path(BYTE_PAIR_TOKENIZER))
    write_token_files(documents_df, tokenizer, str(tmp_path / "out"))
    actual = collect_rows(
        read_token_files(spark, str(tmp_path / "out")), "doc_id", "start", "n_tokens"
    )
    assert actual == [(None, 0, 1), (1, 1, 2), (1, 3, 2)]


def test_empty_corpus_produces_empty_index(spark, tmp_path):
    assert token_file_index(spark, write_corpus(tmp_path)).collect() == []
