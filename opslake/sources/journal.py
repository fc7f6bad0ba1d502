"""Track completed work as a sequence of small, numbered JSON records in a directory."""

import json
from bisect import bisect_left
from typing import Any

from pyspark.sql import SparkSession

from opslake.sources import files

Record = dict[str, Any]


class Journal:
    """An append-only log of immutable records, written atomically and numbered from 1 without gaps."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def _path(self, number: int) -> str:
        return f"{self._folder}/{number:010d}.json"

    def _is_free(self, number: int) -> bool:
        return not files.exists(self._spark, self._path(number))

    def last_number(self) -> int:
        """Return the latest sequence number, or 0 if the journal is empty.

        Uses exponential search to avoid listing the directory.
        """
        upper_bound = 1
        while not self._is_free(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=self._is_free
            )
            - 1
        )

    def get(self, number: int) -> Record:
        """Return the record with the given sequence number."""
        return json.loads(files.read_text(self._spark, self._path(number)))

    def last(self) -> Record | None:
        """Return the latest record, or None if the journal is empty."""
        number = self.last_number()
        return self.get(number) if number else None

    def records(self) -> list[Record]:
        """Return all records, oldest first."""
        return [self.get(number) for number in range(1, self.last_number() + 1)]

    def add(self, record: Record, number: int | None = None) -> None:
        """Append a record. Pass the expected `number` to fail on a concurrent write conflict."""
        path = self._path(number or self.last_number() + 1)
        files.write_text_atomically(self._spark, path, json.dumps(record))
