"""Readers for the input tables, each a Parquet file or folder at ``<data_dir>/<name>.parquet``.

Large tables should be partitioned into ``day=YYYY-MM-DD`` folders by the UTC date of ``time``, so
that jobs filtering on a period benefit from partition pruning.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crankwatch.periods import Period
from crankwatch.schemas import INPUT_TABLES
from crankwatch.session import parallelism
from crankwatch.sources.external import DatabaseTable
from crankwatch.sources.files import Folder
from crankwatch.sources.keyed_table import KeyedTable
from crankwatch.sources.workspace import Workspace

# Input tables for which jobs maintain an up-to-date copy in the workspace.
_MAINTAINED_TABLES = ("messenger", "user_profiles", "gensets", "ml_readings")
BATCH_BYTES_PER_TASK = 256 * 2**20
# By default, the file source skips files more than a week older than the newest one it has seen.
UNLIMITED_MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class LiveInputs:
    """A data folder overlaid with a workspace's current data. Any job accepts it as ``data_dir``.

    Tables maintained by the workspace are read from there, and raw records come from its broker.
    Jobs that are given a workspace read their inputs this way automatically.
    """

    data_dir: str
    workspace: Workspace

    def __str__(self) -> str:
        return self.data_dir


def maintained_table(
    data_dir: str | LiveInputs, name: str
) -> KeyedTable | DatabaseTable | None:
    """Return the workspace's copy of an input table, or None if it has no copy."""
    if isinstance(data_dir, LiveInputs) and name in _MAINTAINED_TABLES:
        if (table := data_dir.workspace.table(name)).exists():
            return table
    return None


def read_table(
    spark: SparkSession,
    data_dir: str | LiveInputs,
    name: str,
    during: Period | None = None,
) -> DataFrame:
    """Read a table with its declared schema, optionally filtering ``time`` to the ``during`` period."""
    schema = INPUT_TABLES[name]
    if table := maintained_table(data_dir, name):
        df = table.read(during=during)
        missing_fields = [field for field in schema if field.name not in df.columns]
        null_columns = {
            field.name: F.lit(None).cast(field.dataType) for field in missing_fields
        }
        return df.withColumns(null_columns).select(*schema.names)
    df = spark.read.schema(schema).parquet(f"{data_dir}/{name}.parquet")
    if during:
        df = df.filter(during.contains("time"))
        if "day" in df.columns:
            df = df.filter(during.touches_day("day"))
    return df.select(*schema.names)


def read_tables(
    spark: SparkSession, data_dir: str | LiveInputs, *names: str
) -> list[DataFrame]:
    """Read several tables in full, returning them in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession, data_dir: str | LiveInputs, name: str
) -> DataFrame:
    """Stream a table's files from the data folder, oldest first, in bounded micro-batches."""
    path = f"{data_dir}/{name}.parquet"
    if Folder(spark, path).is_file():
        # The streaming file source accepts only folders and globs, so match the file with a glob.
        path = f"{data_dir}/{{{name}.parquet}}"
    return (
        spark.readStream.schema(INPUT_TABLES[name])
        .option("maxFileAge", UNLIMITED_MAX_FILE_AGE)
        .option("maxBytesPerTrigger", parallelism(spark) * BATCH_BYTES_PER_TASK)
        .parquet(path)
        .select(*INPUT_TABLES[name].names)
    )


def stream_records(
    spark: SparkSession, data_dir: str | LiveInputs, *topics: str
) -> DataFrame:
    """Stream the topics' raw records from the workspace's broker, falling back to input files."""
    if isinstance(data_dir, LiveInputs) and data_dir.workspace.broker:
        return data_dir.workspace.broker.subscribe(spark, *topics)
    return stream_table(spark, data_dir, "broker_records").filter(
        F.col("topic").isin(*topics)
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file or folder as one row per ``line``, with ``line_no`` as the sort key.

    Only a line feed terminates a line. ``line_no`` orders rows by file path and then by position,
    regardless of how Spark splits the files.
    """
    line_no = F.struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("row"),
    )
    lines_df = spark.read.text(path, lineSep="\n")
    return lines_df.select(line_no.alias("line_no"), F.col("value").alias("line"))
