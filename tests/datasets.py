"""Synthetic test data: individual rows, empty exports and fuzzed exports."""

import random
from collections import defaultdict
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path
from time import sleep
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from opslake.sources.exports import export_path
from opslake.sources.schemas import ALL_EXPORTS, PEOPLE, PEOPLE_LOG, Export

START = datetime(2025, 3, 9)
DOCUMENT_COLUMNS = ("event_data", "target_data")


def at(seconds: float = 0, **more: float) -> datetime:
    """Return the timestamp at the given offset from `START`."""
    return START + timedelta(seconds=seconds, **more)


def _arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples, using Arrow so that no Python worker is needed."""
    arrow_schema = _arrow_schema(schema)
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table, schema)


def create_export_df(
    spark: SparkSession, export: Export, *rows: Mapping[str, Any]
) -> DataFrame:
    """Create an export DataFrame; `server_name` defaults to `s` and other columns to null."""
    rows_with_defaults = [{"server_name": "s", **row} for row in rows]
    table = pa.Table.from_pylist(rows_with_defaults, _arrow_schema(export.schema))
    return spark.createDataFrame(table, export.schema)


def create_people_df(spark: SparkSession, *rows: tuple) -> DataFrame:
    """Create a people DataFrame from `(people_id, fname, lname)`; trailing fields are optional."""
    return create_export_df(
        spark,
        PEOPLE,
        *(dict(zip(("people_id", "fname", "lname"), row)) for row in rows),
    )


def record(
    lsn, txn_id, op, people_id=None, fname=None, ts=START, site="central"
) -> dict:
    """Build a change log record for the people table."""
    return dict(
        lsn=lsn,
        txn_id=txn_id,
        op=op,
        people_id=people_id,
        fname=fname,
        ts=ts,
        site=site,
    )


def append_export_file(
    data_dir, export: Export, rows: pa.Table | Iterable[Mapping[str, Any]]
) -> str:
    """Add a Parquet file to an export in `data_dir` and return the file name."""
    export_dir = Path(export_path(data_dir, export))
    export_dir.mkdir(parents=True, exist_ok=True)
    if not isinstance(rows, pa.Table):
        rows = pa.Table.from_pylist(list(rows), _arrow_schema(export.schema))
    file_name = f"{len(list(export_dir.iterdir())):04d}.parquet"
    # The streaming source orders files by modification time, which has only millisecond precision.
    sleep(0.005)
    pq.write_table(rows, export_dir / f".{file_name}")
    (export_dir / f".{file_name}").rename(export_dir / file_name)
    return file_name


def write_empty_exports(output_dir: Path) -> str:
    """Write a zero-row file for every export and return the data directory."""
    for export in ALL_EXPORTS:
        append_export_file(output_dir, export, [])
    return str(output_dir)


class _DataFuzzer:
    """Randomly nulls, duplicates, replaces and mutates values at any nesting depth."""

    def __init__(self, seed: int):
        self._random = random.Random(seed)
        self._seen = defaultdict(list)

    def _happens(self, probability: float) -> bool:
        return self._random.random() < probability

    def value(self, value: Any, path: str, nullable: bool = True) -> Any:
        if value is None or (nullable and self._happens(0.03)):
            return None
        if isinstance(value, dict):
            return {
                name: self.value(child, f"{path}.{name}")
                for name, child in value.items()
            }
        if isinstance(value, list):
            entries = [self.value(entry, path) for entry in value]
            duplicates = [entry for entry in entries if self._happens(0.08)]
            return [] if self._happens(0.03) else entries + duplicates
        self._seen[path].append(value)
        if self._happens(0.06):
            return self._random.choice(self._seen[path][-12:])
        should_mutate = self._happens(0.04) and not path.endswith(DOCUMENT_COLUMNS)
        return self._distorted(value) if should_mutate else value

    def _distorted(self, value: Any) -> Any:
        if isinstance(value, str):
            return self._random.choice(
                [value.swapcase(), f"{value} ", f" {value}", "", "]\\\t%"]
            )
        if isinstance(value, float):
            return self._random.choice(
                [float("nan"), float("inf"), float("-inf"), 0.0, -value]
            )
        if isinstance(value, int):
            return self._random.choice([0, -value, value + 1])
        if isinstance(value, datetime):
            return self._random.choice(
                [at(hours=2, minutes=30), value + timedelta(microseconds=1)]
            )
        return self._random.choice([b"", b"\x00", b"\xff" + value])


def write_fuzzed_exports(source_dir: str, output_dir: Path, seed: int) -> str:
    """Write a fuzzed copy of `source_dir`, keeping keys intact and required columns non-null."""
    for export in ALL_EXPORTS:
        fuzzer, source = _DataFuzzer(seed), pq.read_table(
            export_path(source_dir, export)
        )
        rows_by_key = {
            tuple(row[name] for name in export.key) or row_index: row
            for row_index, row in enumerate(source.to_pylist())
        }
        rows = [
            {
                name: (
                    value
                    if name in export.key
                    else fuzzer.value(value, name, nullable=name not in export.required)
                )
                for name, value in row.items()
            }
            for row in rows_by_key.values()
        ]
        if export.time or export in (PEOPLE, PEOPLE_LOG):
            rows += rows[::9]
        random.Random(seed).shuffle(rows)
        for part in range(3):
            append_export_file(
                output_dir, export, pa.Table.from_pylist(rows[part::3], source.schema)
            )
    return str(output_dir)
