"""Intermediate results, written to the cluster's shared storage to survive executor loss."""

import functools
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from crankwatch.sources.files import Folder, OwnedFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> Folder:
    """Return the session's checkpoint directory, which must be configured except in local mode."""
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return Folder(spark, checkpoint_dir)
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return _create_local_fallback(spark)


@functools.cache
def _create_local_fallback(spark: SparkSession) -> Folder:
    return ScratchFolder(Folder(spark, f"file://{tempfile.gettempdir()}"))


class ScratchFolder(OwnedFolder):
    """A uniquely named temporary folder that is deleted when the application exits."""

    def __init__(self, parent: Folder) -> None:
        super().__init__(parent.spark, f"{parent.path}/scratch-{uuid.uuid4().hex}")
        fs, path = self._locate()
        fs.mkdirs(path)
        fs.deleteOnExit(path)

    def store(self, rows: DataFrame, compression: str | None = None) -> DataFrame:
        """Write ``rows`` to the folder as Parquet and return a DataFrame that reads them back."""
        path = (self / "rows").path
        rows.write.parquet(path, compression=compression)
        return self.spark.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and return a Parquet-backed DataFrame with truncated lineage.

    Unlike a cache, the result survives executor loss, uses no memory afterwards and gives the
    optimizer accurate size statistics.
    """
    return ScratchFolder(shared_folder(rows.sparkSession)).store(rows)


@contextmanager
def staged(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the files on exit, for repeated use in long-running services.

    The rows are read back through ``spark``. This lets a stateful micro-batch use adaptive query
    execution, which is disabled in the stream's own session.
    """
    folder = ScratchFolder(shared_folder(spark))
    try:
        yield folder.store(rows)
    finally:
        folder.discard()
