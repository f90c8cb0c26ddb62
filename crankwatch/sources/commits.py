"""Append-only output folders made up of atomic, numbered commits.

Nothing is overwritten. Each write goes to a new ``commit_no=N`` folder and becomes visible once its
marker file exists, so readers never see partial or failed writes. Each folder supports only one
writer at a time.
"""

import json
import re
import threading
import time
from collections import deque
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from crankwatch.sources.files import Folder, OwnedFolder

COMMIT_NO = "commit_no"

_SCHEMA_FILE = "_schema.json"
_MARKER = re.compile(rf"{COMMIT_NO}=(\d+)/_DONE_(.*)\.(full|part)")
_LABEL = re.compile(r"[\w.-]*")
# How long superseded data is retained so that in-flight reads can finish.
_RETENTION_S = 6 * 3600


@dataclass(frozen=True, order=True)
class Commit:
    """A completed write. A full commit is a complete snapshot that supersedes earlier commits."""

    number: int
    is_full: bool
    label: str


class CommitLog:
    """Commit log for a table, topic or model. Pass ``schema`` to allow reading an empty log."""

    def __init__(self, folder: Folder, schema: StructType | str | None = None) -> None:
        self.folder = folder
        self.schema = schema
        self._finished: list[Commit] | None = None
        self._next_number = 1
        self._listing = threading.Lock()
        self._own_numbers: set[int] = set()
        self._retired: deque[tuple[float, OwnedFolder]] = deque()

    def history(self) -> list[Commit]:
        """Return all commits. The folder is listed once; later calls check only for newer commits."""
        with self._listing:
            if self._finished is None:
                self._finished = self._marked("*")
            commit_no = self._finished[-1].number + 1 if self._finished else 1
            while self.folder_of(commit_no).exists():
                self._finished = self._finished + self._marked(commit_no)
                commit_no += 1
            self._next_number = commit_no
            return self._finished

    def current(self, before: str = "") -> list[Commit]:
        """Return the non-superseded commits, as of now or just before the one labelled ``before``."""
        commits: list[Commit] = []
        for commit in self.history():
            if before and commit.label == before:
                break
            if commit.is_full:
                commits.clear()
            commits.append(commit)
        return commits

    def commit(
        self, write_fn: Callable[[int], None], label: str = "", full: bool = False
    ) -> None:
        """Write a new commit unless its label already exists, making labelled retries idempotent."""
        if not _LABEL.fullmatch(label):
            raise ValueError(
                f"a label may hold only letters, digits, '_', '.' and '-': {label!r}"
            )
        if any(label and commit.label == label for commit in self.history()):
            return
        commit_no = self._next_number
        write_fn(commit_no)
        self.folder_of(commit_no).mark(f"_DONE_{label}.{'full' if full else 'part'}")
        self._own_numbers.add(commit_no)

    def retire(self, commit_no: int, name: str) -> None:
        """Queue a superseded subfolder for deletion if this instance wrote it, and purge expired ones."""
        if commit_no in self._own_numbers:
            path = (self.folder_of(commit_no) / name).path
            self._retired.append(
                (time.monotonic(), OwnedFolder(self.folder.spark, path))
            )
        while self._retired and self._retired[0][0] + _RETENTION_S <= time.monotonic():
            self._retired.popleft()[1].discard()

    def latest(self) -> Folder:
        commits = self.history()
        if not commits:
            raise FileNotFoundError(f"nothing has been written to {self.folder.path}")
        return self.folder_of(commits[-1].number)

    def folder_of(self, commit_no: int) -> Folder:
        return self.folder / f"{COMMIT_NO}={commit_no}"

    def fill(self, commit_no: int, df: DataFrame, split_by: Sequence[str] = ()) -> None:
        self.folder_of(commit_no).write_rows(df, split_by)
        self.note_schema(commit_no, df.schema)

    def note_schema(self, commit_no: int, schema: StructType) -> None:
        """Persist the schema, since an empty commit may have no data files to infer it from."""
        self.folder_of(commit_no).write_text(_SCHEMA_FILE, schema.json())
        self.schema = schema

    def write(
        self,
        df: DataFrame,
        label: str = "",
        full: bool = False,
        split_by: Sequence[str] = (),
    ) -> None:
        self.commit(lambda commit_no: self.fill(commit_no, df, split_by), label, full)

    def read(self, commits: Sequence[Commit]) -> DataFrame:
        """Read the given commits using the latest schema, including each row's `COMMIT_NO`."""
        return self.read_folders([self.folder_of(commit.number) for commit in commits])

    def read_folders(self, folders: Sequence[Folder]) -> DataFrame:
        if self.schema is None:
            self.schema = StructType.fromJson(
                json.loads(self.latest().read_text(_SCHEMA_FILE))
            )
        reader = self.folder.spark.read.schema(self.schema)
        if folders:
            reader = reader.option("basePath", self.folder.path)
        return reader.parquet(*(folder.path for folder in folders))

    def _marked(self, commit_no: int | str) -> list[Commit]:
        matches = map(
            _MARKER.fullmatch, self.folder.find(f"{COMMIT_NO}={commit_no}/_DONE_*")
        )
        return sorted(
            Commit(int(match[1]), match[3] == "full", match[2]) for match in matches
        )
