"""An idempotent streaming sink that writes each micro-batch exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from opslake.errors import OpslakeError
from opslake.sources.tables import Part, Table

MergeFunction = Callable[[DataFrame], DataFrame]
# Part count that triggers compaction of a table's smaller parts. The session config can override it.
MAX_PARTS = 32
MAX_PARTS_SETTING = "spark.opslake.stream.maxParts"


def with_batch_id(schema: StructType) -> StructType:
    """Return the schema with a `batch_id` column identifying each row's micro-batch."""
    return StructType([*schema, StructField("batch_id", LongType())])


def sorted_by(*columns: str) -> MergeFunction:
    """Return a `merge` function that sorts rows to enable data skipping in later batches."""
    return lambda rows: rows.orderBy(*columns)


class BatchTable:
    """A table that records the last batch ID in each version so that replayed batches are skipped.

    Each batch appends only its own rows. If they update earlier rows, `fold` combines the batches
    into their net result at read time. It must give the same result however the batches are
    grouped, because it is also used to compact small parts. `merge` is applied only during
    compaction, after `fold`, to drop obsolete rows or sort the remaining ones.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        fold: MergeFunction = lambda rows: rows,
        max_parts: int | None = None,
        merge: MergeFunction = lambda rows: rows,
    ):
        self.table = Table(spark, path)
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._fold, self._merge = fold, merge
        self._max_parts = max_parts or int(
            spark.conf.get(MAX_PARTS_SETTING, str(MAX_PARTS))
        )

    def last_batch(self) -> int:
        """Return the ID of the last batch written, or -1 if there is none."""
        return self.table.notes().get("batch_id", -1)

    def read(
        self, prefilter: MergeFunction = lambda rows: rows, **options: str
    ) -> DataFrame:
        """Return the rows as of the last complete batch. Safe to call while the stream runs.

        `prefilter` runs before `fold` and must not split a group of rows that `fold` combines.
        """
        parts = self._parts()
        rows = prefilter(self.table.read_parts(parts, self._schema, **options))
        return self._shaped(self._fold(rows)) if len(parts) > 1 else rows

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Append a batch's rows, which must already be combined as `fold` would combine them.

        Columns are matched by name, and those not in the table schema are dropped.
        """
        if not self._is_new(batch_id):
            return
        parts = list(self._parts())
        new_part = self.table.write_part(self._shaped(rows))
        if len(parts) >= self._max_parts:
            parts.sort(key=lambda part: part.rows, reverse=True)
            large_parts = parts[: self._max_parts // 2]
            small_parts = parts[self._max_parts // 2 :]
            compacted_df = self._merge(
                self._fold(self.table.read_parts(small_parts, self._schema))
            )
            parts = [*large_parts, self.table.write_part(self._shaped(compacted_df))]
        self.table.publish(
            [*parts, new_part], self._schema, batch_id=batch_id, added=new_part.path
        )

    def last_added(self) -> DataFrame:
        """Return the rows appended by the last batch, without applying `fold`."""
        version = self.table.version()
        parts = [
            part for part in version.parts if part.path == version.notes.get("added")
        ]
        return self.table.read_parts(parts, self._schema)

    def stored_rows(self) -> int:
        """Return the total row count of all parts, before `fold` is applied."""
        return sum(part.rows for part in self._parts())

    def clear(self) -> None:
        """Truncate the table once its rows are stored elsewhere, preserving the last batch ID."""
        self.table.publish([], self._schema, batch_id=self.last_batch())

    def replace(self, rows: DataFrame, batch_id: int) -> None:
        """Overwrite the table with a batch's rows. Intended for results that stay small."""
        if self._is_new(batch_id):
            self.table.replace(self._shaped(rows), batch_id=batch_id)

    def _is_new(self, batch_id: int) -> bool:
        last_batch_id = self.last_batch()
        # Only the last batch is ever replayed. Skipping an earlier batch ID would lose its rows.
        if batch_id < last_batch_id:
            raise OpslakeError(
                f"{self.table.path} is ahead of its stream; was a checkpoint lost?"
            )
        return batch_id > last_batch_id

    def _parts(self) -> tuple[Part, ...]:
        return self.table.version().parts if self.table.exists() else ()

    def _shaped(self, rows: DataFrame) -> DataFrame:
        return rows.to(self._schema.toNullable())
