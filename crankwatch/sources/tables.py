"""Plain Parquet output tables supporting append, full overwrite or overwrite by day."""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crankwatch.functions.times import utc_day
from crankwatch.periods import Period
from crankwatch.sources.commits import COMMIT_NO, CommitLog
from crankwatch.sources.files import unsorted_writes


@dataclass(frozen=True)
class AppendOnlyTable:
    """An append-only table. Retrying an append with the same label is idempotent."""

    commits: CommitLog

    def append(self, df: DataFrame, label: str = "") -> None:
        self.commits.write(df, label)

    def read(self) -> DataFrame:
        return self.commits.read(self.commits.current()).drop(COMMIT_NO)


@dataclass(frozen=True)
class SnapshotTable:
    """A table that is fully overwritten on every write."""

    commits: CommitLog

    def replace(self, df: DataFrame) -> "SnapshotTable":
        self.commits.write(df, full=True)
        return self

    def read(self) -> DataFrame:
        return self.commits.read(self.commits.current()).drop(COMMIT_NO)


@dataclass(frozen=True)
class DailyTable:
    """A table partitioned by the UTC ``day`` of ``time`` that supports overwriting a date range."""

    commits: CommitLog

    def replace(self, df: DataFrame, days: Period | None = None) -> "DailyTable":
        """Overwrite the given whole days, even those with no rows in ``df``, or the entire table."""
        label = ""
        if days:
            days.require_whole_days()
            df = df.filter(days.contains("time"))
            label = f"{days.start_ms}_{days.stop_ms}_{uuid.uuid4().hex}"
        df = df.withColumn("day", utc_day("time"))
        with unsorted_writes(df.sparkSession):
            self.commits.write(df, label, full=days is None, split_by=["day"])
        return self

    def read(self) -> DataFrame:
        """Read all current rows. Overwritten data is skipped by partition pruning."""
        commits = self.commits.current()
        df = self.commits.read(commits)
        for commit in commits[1:]:
            days = Period(*map(int, commit.label.split("_")[:2]))
            is_replaced = (F.col(COMMIT_NO) < commit.number) & days.touches_day("day")
            df = df.filter(F.col("day").isNull() | ~is_replaced)
        return df.drop(COMMIT_NO)
