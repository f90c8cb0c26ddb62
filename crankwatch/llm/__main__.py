"""Run one corpus query over a folder of tables and write its result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from crankwatch.llm import queries
from crankwatch.session import build_session

QUERIES = (
    queries.phrase_fingerprints,
    queries.boilerplate_free_documents,
    queries.sentence_piece_ids,
    queries.packed_documents,
    queries.embedding_duplicates,
    queries.personal_data_report,
    queries.toxicity_scores,
    queries.token_file_index,
    queries.shard_index,
    queries.simhash_duplicates,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the CLI, creating a SparkSession if none is provided."""
    parser = argparse.ArgumentParser(prog="crankwatch.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        doc = inspect.getdoc(query)
        subparser = subparsers.add_parser(
            query.__name__, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(query=query)
        subparser.add_argument(
            "--data", dest="data_dir", required=True, help="the corpus folder"
        )
        subparser.add_argument(
            "--output", required=True, help="a new folder for the result"
        )
        for name in list(inspect.signature(query).parameters)[2:]:
            subparser.add_argument(f"--{name.replace('_', '-')}")
    options = vars(parser.parse_args(argv))
    query = options.pop("query")
    output = options.pop("output")
    query(spark or build_session("corpus"), **options).write.parquet(output)


if __name__ == "__main__":
    main()
