"""Helpers for building small test inputs and comparing results."""

import contextlib
import io
import json
import math
import os
from collections.abc import Iterable
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from crankwatch.learning.features import (
    valid_feature_vectors,
    wire_to_valid_feature_vectors,
)
from crankwatch.periods import DEFAULT_PERIOD
from crankwatch.registry import all_jobs
from crankwatch.schemas import INPUT_TABLES
from crankwatch.sources.workspace import Workspace
from crankwatch.sql_specs import list_spec_names, sql_spec
from crankwatch.streaming.service import ingest_with_twice_daily_durations

START = DEFAULT_PERIOD.start_ms
STOP = DEFAULT_PERIOD.stop_ms

# All jobs that have a SQL spec, configured with the settings the spec assumes.
JOBS_WITH_SPECS = {
    **{name: job for name, job in all_jobs().items() if name in list_spec_names()},
    "feature_vector_assembly": valid_feature_vectors,
    "wire_to_feature_vectors": wire_to_valid_feature_vectors,
    "ingest_with_scheduled_durations": ingest_with_twice_daily_durations,
}


class Inputs:
    """A directory of initially empty input tables. Each `add` call appends one Parquet file."""

    def __init__(self, folder: Path) -> None:
        self.folder = folder
        self.path = str(folder)
        self.files = 0
        for table_name in INPUT_TABLES:
            (folder / f"{table_name}.parquet").mkdir(parents=True)
            self.add(table_name)

    def add(self, table_name: str, *rows: dict) -> "Inputs":
        self.files += 1
        file = self.folder / f"{table_name}.parquet" / f"{self.files:05}.parquet"
        pq.write_table(
            pa.Table.from_pylist(list(rows), to_arrow_schema(INPUT_TABLES[table_name])),
            file,
        )
        return self


def message(msgid: str, *entries: tuple[str, object], **fields: object) -> dict:
    """Build a stored telemetry message with realistic defaults."""
    data = [{"id": metric, "v": None if v is None else str(v)} for metric, v in entries]
    time = fields.get("time", START)
    defaults = {
        "sessionid": "s",
        "rpi": "d",
        "time": time,
        "type": "electrical",
        "data": data,
    }
    return {
        "msgid": msgid,
        **defaults,
        "stored_ms": START if time is None else time,
        **fields,
    }


def closing_message(msgid: str, begin: object, end: object, **fields: object) -> dict:
    return message(
        msgid, ("g01opetb", begin), ("g01opete", end), type="operation", **fields
    )


def status(rpi: str, event_ms: int, text: str, received_ms: int | None = None) -> dict:
    fields = {
        "msgid": f"{rpi}-{event_ms}-status",
        "rpi": rpi,
        "type": "status",
        "status": text,
    }
    return {**fields, "received_ms": event_ms if received_ms is None else received_ms}


def record(
    seq: int, topic: str, payload: dict | str | None, received_ms: int = STOP
) -> dict:
    serialized = json.dumps(payload) if isinstance(payload, dict) else payload
    return {
        "seq": seq,
        "topic": topic,
        "payload": serialized,
        "received_ms": received_ms,
    }


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order."""
    return sort_rows(map(tuple, df.select(*columns or ["*"]).collect()))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, comparing float columns last so rounding rarely affects order."""
    rows = list(rows)
    has_floats = [
        any(isinstance(value, float) for value in column) for column in zip(*rows)
    ]
    column_order = sorted(range(len(has_floats)), key=has_floats.__getitem__)

    def sort_key(value: object) -> tuple:
        return (0,) if value is None else (1, value) if value == value else (2,)

    return sorted(
        rows, key=lambda row: [sort_key(row[column]) for column in column_order]
    )


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that rows are equal, ignoring row order and small floating-point differences."""

    def values_match(a: object, b: object) -> bool:
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (a != a and b != b)
        return a == b

    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def query(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run SQL in DuckDB over the input tables and return the column names and rows."""
    with duckdb.connect() as connection:
        for table_name in INPUT_TABLES:
            path = f"{data_dir}/{table_name}.parquet"
            files = f"{path}/*.parquet" if os.path.isdir(path) else path
            connection.execute(
                f"CREATE VIEW {table_name} AS SELECT * FROM read_parquet('{files}')"
            )
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_matches_spec(result_df: DataFrame, spec_name: str, data_dir: str) -> None:
    columns, expected = query(data_dir, sql_spec(spec_name))
    assert result_df.columns == columns
    assert_same_rows(collect_rows(result_df), expected)


def corrupt_parquet_files(workspace: Workspace, pattern: str) -> None:
    """Overwrite matching Parquet files with invalid data so any job that reads them fails."""
    files = list(Path(workspace.root.path).glob(f"{pattern}/**/*.parquet"))
    assert files
    for file in files:
        file.write_text("no Parquet")


def uncommit_last_batch(workspace: Workspace) -> None:
    """Delete each checkpoint's last commit to simulate a post-write crash and force a replay."""
    for commits_dir in Path(workspace.root.path).glob("checkpoints/*/commits"):
        last_batch_id = max(
            int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
        )
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink()


def get_query_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def reference_sigma_clip(values: list[float], max_steps: int) -> tuple:
    """Apply standard 3-sigma clipping; return total and inlier counts, steps and final bounds."""
    inliers = np.array(values)
    for step in range(1, max_steps + 1):
        mean, stddev = (
            (inliers[0], 0)
            if inliers.min() == inliers.max()
            else (inliers.mean(), inliers.std())
        )
        lo = mean - 3 * stddev
        hi = mean + 3 * stddev
        previous_count = len(inliers)
        inliers = inliers[(inliers >= lo) & (inliers <= hi)]
        if len(inliers) == previous_count:
            break
    return len(values), len(inliers), step, float(lo), float(hi)
