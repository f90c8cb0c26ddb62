"""Keyed tables stored as partitioned Parquet, with copy-on-write upserts."""

import json
import uuid
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crankwatch.functions.numbers import floor_div
from crankwatch.functions.times import utc_day
from crankwatch.operators.keyed import (
    MAY_MATCH,
    prefilter_matching_keys,
    split_by_key_match,
    upsert,
)
from crankwatch.periods import DAY_MS, Period
from crankwatch.session import session_default
from crankwatch.sources.commits import COMMIT_NO, CommitLog
from crankwatch.sources.fanout import cached
from crankwatch.sources.files import (
    Folder,
    OwnedFolder,
    file_sizes,
    input_size_exceeds,
    unsorted_writes,
)

GATHER_BYTES_SETTING = "spark.crankwatch.gatherBytes"

_GATHER_BYTES = 16 * 2**20
_KEY_PARTITION = "key_part"
_DAY_PARTITION = "time_day"
_GATHER = "_gather"
_PARTITION_MANIFEST_FILE = "_parts.json"
_HASH_BUCKETS = 16

# Maps each partition to the number of the commit that contains its current rows.
PartitionManifest = dict[int, int]


def partition_by_day(time_col: str) -> Column:
    """Partition by the day of an epoch-millisecond column, which must be immutable per key."""
    return floor_div(F.col(time_col), DAY_MS)


def partition_by_id(id_col: str) -> Column:
    """Partition by the day embedded in an id like ``device-ms-kind``, or else by hash bucket."""
    embedded_ms = F.regexp_extract(
        F.col(id_col).cast("string"), "-([0-9]{13})(?:-|$)", 1
    )
    bucket = -1 - F.pmod(F.xxhash64(id_col), F.lit(_HASH_BUCKETS))
    return F.coalesce(
        F.call_function("div", embedded_ms.try_cast("long"), F.lit(DAY_MS)), bucket
    )


def is_large_input(df: DataFrame) -> bool:
    """Return whether the input files are large enough for a shuffle to be worth avoiding."""
    threshold_bytes = int(
        df.sparkSession.conf.get(GATHER_BYTES_SETTING, str(_GATHER_BYTES))
    )
    return input_size_exceeds(df, threshold_bytes)


@contextmanager
def _write_settings(spark: SparkSession) -> Iterator[None]:
    # With Spark's default open cost, many small files would push the large ones into very few tasks.
    with session_default(
        spark, "spark.sql.files.openCostInBytes", "128k"
    ), unsorted_writes(spark):
        yield


class KeyedTable:
    """A table with one row per key, where an upsert replaces the entire row.

    Each key maps to a fixed partition, ``part``, derived by default from the first key column. A
    write merges and rewrites only the partitions containing its keys, and records the locations of
    the others in a manifest. A read is therefore a plain scan regardless of the number of writes.
    With ``by_day``, data is subpartitioned by the day of ``time``, which may change for a key, so
    that reads of a period can use partition pruning.

    If the existing and incoming rows are each at most `GATHER_BYTES_SETTING` bytes, they are
    shuffled into one file per partition. If either side is larger, unchanged rows and inserts are
    copied without a shuffle or sort. The same pass stages the remaining rows, and only those are
    read again for the merge.

    ``seed`` provides the table's contents until the first write, which copies it. With ``version``,
    the highest version wins instead of the last write, and null versions rank lowest.
    """

    def __init__(
        self,
        commits: CommitLog,
        key: Sequence[str],
        seed: DataFrame | None = None,
        version: str | None = None,
        part: Column | None = None,
        by_day: bool = False,
    ) -> None:
        self.commits = commits
        self.key = key
        self.seed = seed
        self.version = version
        self.part = (
            partition_by_id(key[0]) if part is None else F.zeroifnull(part.cast("long"))
        )
        self.by_day = by_day

    def exists(self, before: str = "") -> bool:
        return self.seed is not None or bool(self.commits.current(before))

    def read(
        self,
        before: str = "",
        only: DataFrame | None = None,
        during: Period | None = None,
    ) -> DataFrame:
        """Read the current rows, or the snapshot just before the write labelled ``before``.

        ``only`` holds the values to select for columns that determine the partition; all other
        partitions are pruned. ``during`` filters to rows whose ``time`` is in the given period.
        """
        if self.seed is not None and not self.commits.current(before):
            df = self.seed
        else:
            manifest = self._parts(before)
            df = self._scan(
                manifest, manifest if only is None else self._parts_of(only), during
            )
        if only is not None:
            df = df.join(only.distinct(), only.columns, "left_semi").select(*df.columns)
        return df.filter(during.contains("time")) if during else df

    def written_after(self, commit_no: int) -> tuple[int, DataFrame]:
        """Return the latest commit number and the rows of partitions written after ``commit_no``."""
        latest_commit_no = self.commits.history()[-1].number
        manifest = self._parts()
        return latest_commit_no, self._scan(
            manifest, [part for part in manifest if manifest[part] > commit_no]
        )

    def upsert(
        self, df: DataFrame, label: str = "", keys: DataFrame | None = None
    ) -> "KeyedTable":
        """Upsert rows with unique, non-null keys. A retry with the same label is a no-op.

        A large first write needs the keys up front and does not cache ``df``. To avoid computing
        it twice, pass ``keys``: any DataFrame that contains at least all the keys in ``df``.
        """
        if self.commits.current():
            with cached(df):
                return self._merge(df, label, lambda existing_df: existing_df)

        def write_commit(commit_no: int) -> None:
            if self.seed is None:
                self._fill(commit_no, self._gathered(df))
            else:
                self._fill_upserted(
                    commit_no, self.seed, df, gather=self._is_stray(), keys=keys
                )
            self._note_parts(commit_no, {})

        self.commits.commit(write_commit, label, full=True)
        return self

    def replace(self, df: DataFrame, scope_df: DataFrame) -> "KeyedTable":
        """Upsert ``df`` and delete any other previously written rows that match ``scope_df``.

        ``scope_df`` holds values of columns that determine the partition, such as the ids of the
        messages from which ``df`` was recomputed.
        """
        if not self.commits.current():
            return self.upsert(df)

        def exclude_scope(existing_df: DataFrame) -> DataFrame:
            return existing_df.join(scope_df, scope_df.columns, "left_anti").select(
                *existing_df.columns
            )

        with cached(df):
            candidates_df = self._scan(self._parts(), self._parts_of(scope_df))
            matched_partitions = self._parts_of(
                candidates_df.join(scope_df, scope_df.columns, "left_semi")
            )
            return self._merge(df, "", exclude_scope, matched_partitions)

    def replace_days(self, df: DataFrame, days: Period | None = None) -> "KeyedTable":
        """Overwrite the given whole days, or all days. Existing rows with a null ``time`` are kept."""
        if days:
            days.require_whole_days()
        is_replaced = days.contains("time") if days else F.isnotnull("time")
        if not self.commits.current():
            return self.upsert(df.filter(is_replaced))
        with cached(df.filter(is_replaced)) as incoming_df:
            replaced_partitions = self._parts_of(self.read(during=days))
            is_retained = F.isnull("time") | ~is_replaced
            return self._merge(
                incoming_df,
                "",
                lambda existing_df: existing_df.filter(is_retained),
                replaced_partitions,
            )

    def _merge(
        self,
        incoming_df: DataFrame,
        label: str,
        filter_existing: Callable[[DataFrame], DataFrame],
        extra_partitions: Collection[int] = (),
    ) -> "KeyedTable":
        manifest = self._parts()
        affected_partitions = set()

        def write_commit(commit_no: int) -> None:
            affected_partitions.update(self._parts_of(incoming_df), extra_partitions)
            # The scan also loads the schema, which an empty write carries forward.
            existing_df = filter_existing(self._scan(manifest, affected_partitions))
            if affected_partitions:
                self._fill_upserted(commit_no, existing_df, incoming_df, self.version)
            else:
                self.commits.note_schema(commit_no, self.commits.schema)
            self._note_parts(
                commit_no,
                {
                    part: manifest[part]
                    for part in manifest.keys() - affected_partitions
                },
            )

        self.commits.commit(write_commit, label, full=True)
        for part in manifest.keys() & affected_partitions:
            self.commits.retire(manifest[part], f"{_KEY_PARTITION}={part}")
        return self

    def _fill_upserted(
        self,
        commit_no: int,
        existing_df: DataFrame,
        incoming_df: DataFrame,
        version: str | None = None,
        gather: Column | bool = False,
        keys: DataFrame | None = None,
    ) -> None:
        """Write the merged rows. Existing rows that satisfy ``gather`` are also shuffled."""
        if not (is_large_input(existing_df) or is_large_input(incoming_df)):
            self._fill(
                commit_no,
                self._gathered(upsert(existing_df, incoming_df, self.key, version)),
            )
            return
        # The two sides are written separately, so their files must use the same column types.
        folder = self.commits.folder_of(commit_no)
        union_df = existing_df.unionByName(incoming_df)
        aligned_cols = [
            F.col(field.name).cast(field.dataType) for field in union_df.schema
        ]
        is_day_mismatch = self._is_stray()
        existing_df = existing_df.select(*aligned_cols).withColumn(
            _GATHER, F.lit(gather)
        )
        incoming_df = incoming_df.select(*aligned_cols).withColumn(
            _GATHER, F.lit(is_day_mismatch)
        )
        # Write the schema first, because this fails if another writer has started the same commit.
        self.commits.note_schema(commit_no, union_df.withColumns(self._split()).schema)
        with ExitStack() as stack:

            def stage_candidates(flagged_df: DataFrame) -> DataFrame:
                return stack.enter_context(self._copy_unmatched(folder, flagged_df))

            # Building the prefilter requires a scan of one side's keys, so use the smaller side.
            # Its false positive rate grows with that side, so the candidates are filtered again.
            if input_size_exceeds(existing_df, sum(file_sizes(incoming_df))):
                incoming_keys = (incoming_df if keys is None else keys).select(
                    *self.key
                )
                updates_df, candidates_df = prefilter_matching_keys(
                    incoming_df, incoming_keys, existing_df, stage_candidates
                )
                affected_df, unmatched_df = split_by_key_match(
                    candidates_df, updates_df.select(*self.key), gather
                )
            else:
                existing_keys = existing_df.select(*self.key)
                affected_df, candidates_df = prefilter_matching_keys(
                    existing_df, existing_keys, incoming_df, stage_candidates
                )
                updates_df, unmatched_df = split_by_key_match(
                    candidates_df, affected_df.select(*self.key), is_day_mismatch
                )
            merged_df = self._gathered(
                upsert(affected_df, updates_df, self.key, version)
            )
            self._add(
                folder, unmatched_df.withColumns(self._split()).unionByName(merged_df)
            )

    @contextmanager
    def _copy_unmatched(
        self, folder: Folder, flagged_df: DataFrame
    ) -> Iterator[DataFrame]:
        """Yield the rows flagged for a merge or shuffle, and copy the rest to their partitions.

        To do both in one scan, flagged rows go to a staging partition that is deleted on exit.
        """
        staging_name = f"aside-{uuid.uuid4().hex}"
        needs_staging = F.col(MAY_MATCH) | F.col(_GATHER)
        partition_cols = {
            column: F.when(~needs_staging, expr)
            for column, expr in self._split().items()
        }
        partition_cols[_KEY_PARTITION] = F.coalesce(
            partition_cols[_KEY_PARTITION].cast("string"), F.lit(staging_name)
        )
        staging_folder = OwnedFolder(
            folder.spark, (folder / f"{_KEY_PARTITION}={staging_name}").path
        )
        reader = folder.spark.read.schema(flagged_df.drop(MAY_MATCH, _GATHER).schema)
        try:
            self._add(
                folder, flagged_df.withColumns(partition_cols).drop(MAY_MATCH, _GATHER)
            )
            paths = [staging_folder.path] if staging_folder.exists() else []
            yield reader.parquet(*paths, recursiveFileLookup=True)
        finally:
            staging_folder.discard()

    def _is_stray(self) -> Column | bool:
        """Flag rows whose day differs from their key's. Unshuffled, they create many small files."""
        return ~self.part.eqNullSafe(partition_by_day("time")) if self.by_day else False

    def _split(self) -> dict[str, Column]:
        return {_KEY_PARTITION: self.part} | (
            {_DAY_PARTITION: utc_day("time")} if self.by_day else {}
        )

    def _gathered(self, df: DataFrame) -> DataFrame:
        return df.withColumns(self._split()).hint("rebalance", *self._split())

    def _fill(self, commit_no: int, df: DataFrame) -> None:
        with _write_settings(df.sparkSession):
            self.commits.fill(commit_no, df, [*self._split()])

    def _add(self, folder: Folder, df: DataFrame) -> None:
        with _write_settings(df.sparkSession):
            folder.add_rows(df, [*self._split()])

    def _note_parts(self, commit_no: int, unchanged: PartitionManifest) -> None:
        folder = self.commits.folder_of(commit_no)
        written = {
            int(name.partition("=")[2]): commit_no
            for name in folder.find(f"{_KEY_PARTITION}=*")
        }
        folder.write_text(
            _PARTITION_MANIFEST_FILE, json.dumps(sorted((unchanged | written).items()))
        )

    def _parts(self, before: str = "") -> PartitionManifest:
        for commit in self.commits.current(before):
            return dict(
                json.loads(
                    self.commits.folder_of(commit.number).read_text(
                        _PARTITION_MANIFEST_FILE
                    )
                )
            )
        return {}

    def _parts_of(self, df: DataFrame) -> set[int]:
        return {part for (part,) in df.select(self.part).distinct().collect()}

    def _scan(
        self,
        manifest: PartitionManifest,
        partitions: Collection[int],
        during: Period | None = None,
    ) -> DataFrame:
        existing_partitions = [part for part in partitions if part in manifest]
        folders = [
            self.commits.folder_of(manifest[part]) / f"{_KEY_PARTITION}={part}"
            for part in existing_partitions
        ]
        df = self.commits.read_folders(folders)
        if during and _DAY_PARTITION in df.columns:
            df = df.filter(during.touches_day(_DAY_PARTITION))
        return df.drop(COMMIT_NO, _KEY_PARTITION, _DAY_PARTITION)
