"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. All stages except the last preserve the input
schema and keep ``n_chars`` up to date. Null and empty texts are handled as documented by each
operator, and an empty input produces an empty result.
"""

from pyspark.sql import DataFrame, SparkSession

from crankwatch.llm.boilerplate import drop_boilerplate_lines
from crankwatch.llm.pii import redact_pii
from crankwatch.llm.queries import (
    build_packing_plan,
    read_corpus_table,
    train_corpus_toxicity_model,
    with_text_length,
)
from crankwatch.llm.simhash import drop_near_duplicates
from crankwatch.llm.toxicity import drop_toxic
from crankwatch.sources.scratch import ScratchFolder, shared_folder


def filter_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the toxicity classifier on the labelled documents and drop the documents it flags."""
    return drop_toxic(docs, train_corpus_toxicity_model(docs, sf_dir))


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines repeated within a source. Documents are kept even if they become empty."""
    return with_text_length(drop_boilerplate_lines(docs, host="source"))


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash cluster, keeping the lowest id. Empty documents form one cluster."""
    return drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholder tags. No documents are dropped."""
    return with_text_length(redact_pii(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk a position in a training sequence."""
    return build_packing_plan(docs)


STAGES = [
    ("toxicity", filter_toxic),
    ("line_dedup", strip_boilerplate),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("pii", redact_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(
    spark: SparkSession, sf_dir: str, documents_dir: str | None = None
) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packing plan.

    Each stage is checkpointed to the cluster's shared folder, so losing an executor recomputes
    only part of one stage. A checkpoint is deleted once the next stage completes. The cleaned
    documents that the plan references are also written to ``documents_dir``, if given, which must
    not already exist.
    """
    docs = read_corpus_table(spark, sf_dir)
    previous_checkpoint = None
    for _, stage in STAGES:
        if documents_dir and stage is pack_sequences:
            docs.write.parquet(documents_dir)
        checkpoint = ScratchFolder(shared_folder(spark))
        docs = checkpoint.store(stage(spark, docs, sf_dir))
        if previous_checkpoint:
            previous_checkpoint.discard()
        previous_checkpoint = checkpoint
    return docs
