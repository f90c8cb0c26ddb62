"""Helpers for building small test corpora. All text in this directory is synthetic."""

import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from crankwatch.llm.queries import BYTE_PAIR_TOKENIZER
from crankwatch.llm.tokenizer import resolve_tokenizer_path

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)
EMBEDDINGS_SCHEMA = pa.schema(
    {"vec_id": "int64", "embedding": pa.list_(pa.float32()), "label": "int32"}
)
LABELS_SCHEMA = pa.schema({"doc_id": "int64", "toxic": "int32"})

SYLLABLES = "ba be bo da di fa ge ha ka ke le li ma mi na ne or pa ra re sa se ta te un wo".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "a",
    "two words",
    "  leading, double  and trailing  ",
    "tabs\tand\r\nline ends\x0b\x0c\x00\x1f",
    "no\u00a0break \u00a0 \u2003 em \u3000wide \u0085 next",
    "Ünïcödé İ ß 漢字かな 😀 e\u0301 \ufeff ▁mark",
    "it's we'll 'quoted' 12,345.6 <|endoftext|> <s>",
    "x" * 3_000,
]

# Names that collide with the operators' intermediate and output columns, or that need quoting.
CONFLICTING_COLUMNS = (
    "row results page host hash line line_nos count share bucket tile node root identity repeats "
    "block shelf word arrival places first_slot group row_no range_no toxic score a.b"
).split()


def generate_text(num_words: int, seed: int) -> str:
    """Generate sentences of synthetic words with a skewed word frequency distribution."""
    rng = random.Random(seed)

    def generate_word() -> str:
        num_syllables = rng.choice([1, 1, 2, 3, 4])
        separator = rng.choice([" "] * 12 + [", ", ". ", ".\n"])
        return "".join(rng.choices(SYLLABLES, k=num_syllables)) + separator

    return "".join(generate_word() for _ in range(num_words)).rstrip()


def make_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text[, source]) tuples."""
    return spark.createDataFrame(make_documents_table(rows))


def make_documents_table(rows: list[tuple]) -> pa.Table:
    return pa.Table.from_pylist(
        [
            {
                "doc_id": doc_id,
                "text": text,
                "lang": "en",
                "source": source[0] if source else "site",
                "n_chars": None if text is None else len(text),
            }
            for doc_id, text, *source in rows
        ],
        DOCUMENTS_SCHEMA,
    )


def write_corpus(data_dir, documents=(), labels=(), embeddings=()) -> str:
    """Write tuples as Parquet corpus tables and return the directory. Omitted tables are empty."""
    pq.write_table(
        make_documents_table(list(documents)), data_dir / "documents.parquet"
    )
    for name, schema, rows in (
        ("labels", LABELS_SCHEMA, labels),
        ("embeddings", EMBEDDINGS_SCHEMA, embeddings),
    ):
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(f"own {name}") for name in CONFLICTING_COLUMNS})


def assert_conflicting_columns_preserved(df: DataFrame) -> None:
    actual = (
        df.select(*(f"`{name}`" for name in CONFLICTING_COLUMNS)).distinct().collect()
    )
    assert [tuple(row) for row in actual] == [
        tuple(f"own {name}" for name in CONFLICTING_COLUMNS)
    ]


def reference_token_ids(
    texts: list[str | None], tokenizer_name: str = BYTE_PAIR_TOKENIZER
) -> list[list[int]]:
    """Encode each full text with the tokenizers library and append the EOS token ID."""
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(tokenizer_name)))
    tokenizer.encode_special_tokens = True
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]


def query_duckdb(data_dir: str, sql: str) -> list[tuple]:
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        return connection.sql(sql).fetchall()


def connected_component_ids(ids: list[int], edges: list[tuple[int, int]]) -> list[int]:
    """Return the minimum ID in each node's connected component. Edges index into `ids`."""
    components = [{node} for node in range(len(ids))]
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            for node in merged:
                components[node] = merged
    return [min(ids[node] for node in component) for component in components]
