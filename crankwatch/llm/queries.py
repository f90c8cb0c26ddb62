"""Queries that run each operator with its production settings on a full corpus table.

The corpus directory contains ``documents.parquet`` (doc_id, text, lang, source, n_chars),
``labels.parquet`` (doc_id, toxic) and ``embeddings.parquet`` (vec_id, embedding, label). Large
operator outputs are reported as checksums so that runs can be compared.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crankwatch.llm.boilerplate import drop_boilerplate_lines
from crankwatch.llm.columns import text_or_empty
from crankwatch.llm.embedding_dedup import cluster_embeddings
from crankwatch.llm.id_order import build_document_ring, with_next_value
from crankwatch.llm.packing import tokenize_and_split, pack_pieces
from crankwatch.llm.phrase_fingerprint import (
    fingerprint_hex,
    estimate_jaccard,
    phrase_fingerprint,
)
from crankwatch.llm.piece_codec import decode_pieces, encode_pieces
from crankwatch.llm.piece_model import PieceModel
from crankwatch.llm.pii import CORE_RECOGNIZERS, pii_spans
from crankwatch.llm.sharding import assign_shard, write_shuffled_shards
from crankwatch.llm.simhash import cluster_by_simhash
from crankwatch.llm.token_files import read_token_files, write_token_files
from crankwatch.llm.tokenizer import DocumentTokenizer, resolve_tokenizer_path
from crankwatch.llm.toxicity import (
    THRESHOLD,
    ToxicityModel,
    toxicity_score,
    train_toxicity,
)
from crankwatch.sources.scratch import ScratchFolder, shared_folder

BYTE_PAIR_TOKENIZER = "byte_bpe_50k.json"
SENTENCE_PIECE_MODEL = "piece_bpe_32k.model"
SHARDS = 8


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def phrase_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and two Jaccard estimates for tuning a threshold.

    ``near_next`` is the similarity to the next document by id, which is usually unrelated.
    ``near_edited`` is the similarity to a copy whose second half is replaced with the start of
    the next document.
    """
    documents = read_corpus_table(spark, data_dir).withColumn("text", text_or_empty())
    half = F.shiftright(F.length("text"), 1)
    edited_text = F.concat(
        F.left("text", F.length("text") - half), F.left("next_text", half)
    )
    fingerprints = build_document_ring(documents).select(
        "doc_id",
        "is_lent",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2(edited_text, 256).alias("edited_sha256"),
        phrase_fingerprint("text").alias("own"),
        phrase_fingerprint(edited_text).alias("of_edited"),
    )
    return with_next_value(fingerprints, "own", "of_next").select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        fingerprint_hex("own").alias("fingerprint"),
        fingerprint_hex("of_edited").alias("edited_fingerprint"),
        estimate_jaccard("own", "of_edited").alias("near_edited"),
        estimate_jaccard("own", "of_next").alias("near_next"),
    )


def with_text_length(documents: DataFrame) -> DataFrame:
    """Set ``n_chars`` to the text length, keeping the existing value where the text is null."""
    return documents.withColumn(
        "n_chars", F.coalesce(F.length("text").cast("long"), "n_chars")
    )


def boilerplate_free_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines within each ``source`` and count the lines dropped per document."""
    documents = read_corpus_table(spark, data_dir)
    return with_text_length(
        drop_boilerplate_lines(documents, "source", count_as="lines_dropped")
    )


def sentence_piece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and report whether the text round-trips."""
    model = PieceModel.from_file(
        resolve_tokenizer_path(SENTENCE_PIECE_MODEL, tokenizer_dir)
    )
    documents = read_corpus_table(spark, data_dir).select(
        "doc_id", "text", F.unhex(F.md5(text_or_empty())).alias("digest")
    )
    round_trip = F.unhex(F.md5(decode_pieces("ids", model))) == F.col("digest")
    return encode_pieces(documents, model).select(
        "doc_id",
        "ids",
        F.size("ids").cast("long").alias("n_pieces"),
        round_trip.alias("round_trip"),
    )


def build_packing_plan(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the training sequences and its token id checksum."""
    pieces = tokenize_and_split(
        documents, _load_tokenizer(documents.sparkSession, tokenizer_dir)
    )
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the packing plan for all documents."""
    return build_packing_plan(read_corpus_table(spark, data_dir), tokenizer_dir)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate embeddings within each label and pick a representative per cluster."""
    return cluster_embeddings(
        read_corpus_table(spark, data_dir, "embeddings"), within="label"
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the core recognizers."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    core_kinds = [recognizer.kind for recognizer in CORE_RECOGNIZERS]
    detections = read_corpus_table(spark, data_dir).select(
        "doc_id", pii_spans("text").alias("found")
    )
    return detections.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in core_kinds
        ),
        F.sha2(format_spans(filter_spans(*core_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("found")).alias("spans"),
    )


def train_corpus_toxicity_model(documents: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the documents' corpus labels, excluding the 20% holdout set."""
    labels = read_corpus_table(documents.sparkSession, data_dir, "labels")
    return train_toxicity(documents, labels.filter(~_is_held_out()))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity. Use the ``held_out`` rows to evaluate accuracy."""
    documents = read_corpus_table(spark, data_dir)
    score = toxicity_score("text", train_corpus_toxicity_model(documents, data_dir))
    scored = documents.select(
        "doc_id", _is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def token_file_index(
    spark: SparkSession,
    data_dir: str,
    files_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as token files and return a document index read back from them.

    Files are written to ``files_dir``, which must not exist, or by default to a scratch directory
    that lasts until the application ends.
    """
    path = files_dir or _scratch_path(spark)
    write_token_files(
        read_corpus_table(spark, data_dir), _load_tokenizer(spark, tokenizer_dir), path
    )
    return (
        read_token_files(spark, path)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def shard_index(
    spark: SparkSession, data_dir: str, files_dir: str | None = None
) -> DataFrame:
    """Write the corpus as shuffled shards and return each document's shard and position.

    ``grown_shard`` is the assignment after adding one shard. Shards are written to ``files_dir``,
    which must not exist, or by default to a scratch directory that lasts until the application
    ends.
    """
    documents = read_corpus_table(spark, data_dir)
    text = text_or_empty().cast("binary")
    return write_shuffled_shards(
        documents, files_dir or _scratch_path(spark), SHARDS
    ).select(
        "doc_id",
        (F.length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        assign_shard("doc_id", SHARDS + 1).alias("grown_shard"),
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash fingerprint and near-duplicate cluster."""
    clusters = cluster_by_simhash(read_corpus_table(spark, data_dir))
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def _load_tokenizer(
    spark: SparkSession, tokenizer_dir: str | None
) -> DocumentTokenizer:
    return DocumentTokenizer(
        spark, resolve_tokenizer_path(BYTE_PAIR_TOKENIZER, tokenizer_dir)
    )


def _scratch_path(spark: SparkSession) -> str:
    return (ScratchFolder(shared_folder(spark)) / "output").path
