"""File operations for any Hadoop-compatible file system that Spark can access."""

from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, closing
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from crankwatch.session import session_default

OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

_OPEN_FILES_PER_TASK = 100


class Folder:
    """A path on HDFS, an object store or a local disk."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        fs, path = self._locate()
        return fs.exists(path)

    def is_file(self) -> bool:
        fs, path = self._locate()
        return fs.getFileStatus(path).isFile()

    def size(self) -> int:
        """Return the total size in bytes of all files under this path."""
        fs, path = self._locate()
        return fs.getContentSummary(path).getLength()

    def find(self, pattern: str) -> list[str]:
        """Return the relative paths that match a glob pattern."""
        fs, path = (self / pattern)._locate()
        depth = pattern.count("/") + 1
        matches = [status.getPath().toString() for status in fs.globStatus(path) or ()]
        return ["/".join(match.split("/")[-depth:]) for match in matches]

    def mark(self, name: str) -> None:
        """Create an empty marker file, failing if it exists. It appears atomically on any store."""
        fs, path = (self / name)._locate()
        fs.create(path, False).close()

    def write_rows(self, df: DataFrame, partition_columns: Sequence[str] = ()) -> None:
        """Write a Parquet table to this folder, which must not already exist."""
        # Partitioned tables are the large ones, where better compression is worth the CPU cost.
        codec = "zstd" if partition_columns else None
        df.write.partitionBy(*partition_columns).parquet(self.path, compression=codec)

    def add_rows(self, df: DataFrame, partition_columns: Sequence[str]) -> None:
        """Append rows to the partitioned Parquet table in this folder."""
        df.write.partitionBy(*partition_columns).parquet(
            self.path, mode="append", compression="zstd"
        )

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file, which must not already exist."""
        fs, path = (self / name)._locate()
        with closing(fs.create(path, False)) as stream:
            stream.write(text.encode())

    def read_text(self, name: str) -> str:
        fs, path = (self / name)._locate()
        with closing(fs.open(path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def move_to(self, target: "Folder") -> None:
        """Rename this folder within the same file system. The target must not already exist."""
        fs, path = self._locate()
        _, target_path = target._locate()
        if not (fs.mkdirs(target_path.getParent()) and fs.rename(path, target_path)):
            raise OSError(f"could not move {self.path} to {target.path}")

    def _locate(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


class OwnedFolder(Folder):
    """A folder created by the current run. A run may delete only the folders it created."""

    def discard(self) -> None:
        fs, path = self._locate()
        fs.delete(path, True)
        fs.cancelDeleteOnExit(path)


def unsorted_writes(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which partitioned writes skip sorting by keeping a writer open per partition.

    By default, Spark buffers and sorts all of a task's rows first. It falls back to sorting the
    remaining rows if a task writes to more partitions than `OPEN_FILES_SETTING` allows.
    """
    return session_default(spark, OPEN_FILES_SETTING, str(_OPEN_FILES_PER_TASK))


def file_sizes(df: DataFrame) -> Iterator[int]:
    """Yield the size in bytes of each of the DataFrame's input files."""
    return (Folder(df.sparkSession, unquote(file)).size() for file in df.inputFiles())


def input_size_exceeds(df: DataFrame, threshold_bytes: int) -> bool:
    """Return whether the total size of the DataFrame's input files exceeds ``threshold_bytes``."""
    return any(total > threshold_bytes for total in accumulate(file_sizes(df)))
