"""Versioned Parquet tables with atomic commits.

Each write goes to its own directory (a part). A version is a journal record that lists parts and
is committed only after they are fully written. Readers therefore never see a partial write, a
failed job leaves the previous version current, and no data is overwritten or deleted.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, substring_index
from pyspark.sql.types import StructType

from opslake.errors import AlreadyExistsError, NotFoundError, ReadOnlyError, SchemaError
from opslake.functions import ColumnOrName, named
from opslake.sources import files
from opslake.sources.journal import Journal


@dataclass(frozen=True)
class Part:
    """A directory or file path, relative to the table's data directory, and its row count."""

    path: str
    rows: int


@dataclass(frozen=True)
class Version:
    """A table snapshot and its commit metadata (`notes`)."""

    number: int
    schema: StructType
    parts: tuple[Part, ...]
    notes: dict[str, Any]

    @property
    def rows(self) -> int:
        """The total row count of this version."""
        return sum(part.rows for part in self.parts)


def part_path(file_path: ColumnOrName) -> Column:
    """Convert a data file's full path to the relative form used by `Part.path`."""
    return substring_index(file_path, "/data/", -1)


class Table:
    """A directory-backed versioned table that supports a single writer and concurrent readers."""

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Sequence[str] = ()
    ):
        self.spark = spark
        self.path = str(path)
        self.data_folder = f"{path}/data"
        self._partition_by = list(partition_by)
        self._journal = Journal(spark, f"{path}/versions")

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self._journal.last_number() > 0

    def version(self, number: int | None = None) -> Version:
        """Return the version with the given number, defaulting to the current version."""
        number = number or self._journal.last_number()
        if not number:
            raise NotFoundError(f"there is no table at {self.path}")
        record = self._journal.get(number)
        parts = tuple(Part(**part) for part in record["parts"])
        return Version(
            number, StructType.fromJson(record["schema"]), parts, record["notes"]
        )

    def notes(self) -> dict[str, Any]:
        """Return the current commit metadata, or an empty dict if the table does not exist."""
        return (self._journal.last() or {}).get("notes", {})

    def latest_note(self, key: str, default: Any = None) -> Any:
        """Return the commit metadata value for `key` from the latest version that has it."""
        version_numbers = range(self._journal.last_number(), 0, -1)
        notes_history = (
            self._journal.get(number)["notes"] for number in version_numbers
        )
        return next((notes[key] for notes in notes_history if key in notes), default)

    def location(self, part: Part) -> str:
        """Return the full path of a part."""
        return f"{self.data_folder}/{part.path}"

    def read(self, version: Version | None = None) -> DataFrame:
        """Read a version, defaulting to the current one. Later writes do not affect the result."""
        version = version or self.version()
        return self.read_parts(version.parts, version.schema)

    def read_parts(
        self, parts: Sequence[Part], schema: StructType, **options: Any
    ) -> DataFrame:
        """Read the given parts, whether or not they have been committed."""
        reader = self.spark.read.schema(schema).options(**options)
        paths = [self.location(part) for part in parts]
        if self._partition_by and paths:
            df = reader.option("basePath", self.data_folder).parquet(*paths)
            return df.select(*map(named, schema.names))
        return reader.option("recursiveFileLookup", True).parquet(*paths)

    def write_part(self, rows: DataFrame, split_by: Sequence[str] = ()) -> Part:
        """Write an uncommitted part, using `split_by` as additional partition columns."""
        path = f"part={uuid4().hex}"
        observation = Observation()
        writer = rows.observe(observation, count("*").alias("rows")).write
        writer.partitionBy(*self._partition_by, *split_by).parquet(
            f"{self.data_folder}/{path}"
        )
        return Part(path, observation.get["rows"])

    def publish(
        self,
        parts: Sequence[Part],
        schema: StructType,
        follows: int | None = None,
        **notes: Any,
    ) -> Version:
        """Commit a new version made up of `parts`. Passing `read_only=True` blocks later writes.

        If `follows` is set, the commit fails unless it is still the current version number.
        """
        current_number = self._writable_number()
        next_number = (current_number if follows is None else follows) + 1
        non_empty_parts = tuple(part for part in parts if part.rows)
        record = {
            "schema": schema.jsonValue(),
            "parts": list(map(asdict, non_empty_parts)),
            "notes": notes,
        }
        self._journal.add(record, next_number)
        return Version(next_number, schema, non_empty_parts, notes)

    def _writable_number(self) -> int:
        number = self._journal.last_number()
        if number and self._journal.get(number)["notes"].get("read_only"):
            raise ReadOnlyError(f"the table at {self.path} is read-only")
        return number

    def require_absent(self) -> None:
        """Raise `AlreadyExistsError` if the table exists."""
        if self.exists():
            raise AlreadyExistsError(f"there already is a table at {self.path}")

    def declare(self, schema: StructType | str, replace: bool = False) -> Version:
        """Create an empty table. An existing table is replaced only if `replace` is set."""
        if not replace:
            self.require_absent()
        return self.publish(
            [], StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )

    def create(self, rows: DataFrame, replace: bool = False, **notes: Any) -> Version:
        """Create the table from a DataFrame, inheriting its schema."""
        if not replace:
            self.require_absent()
        return self.replace(rows, **notes)

    def replace(self, rows: DataFrame, **notes: Any) -> Version:
        """Replace the table's contents with `rows`, which may be derived from this table."""
        current_number = self._writable_number()
        return self.publish(
            [self.write_part(rows)], rows.schema, current_number, **notes
        )

    def append(self, rows: DataFrame, **notes: Any) -> Version:
        """Append rows, matching columns by name and casting them to the table's types."""
        current = self.version(self._writable_number())
        if sorted(rows.columns) != sorted(current.schema.names):
            raise SchemaError(
                f"expected the columns {current.schema.names}, not {rows.columns}"
            )
        part = self.write_part(rows.to(current.schema.toNullable()))
        return self.publish(
            [*current.parts, part], current.schema, current.number, **notes
        )

    def truncate(self) -> Version:
        """Empty the table and keep its schema."""
        return self.publish([], self.version().schema)

    def unused_folders(self, keep_versions: int = 2) -> list[str]:
        """List data directories the latest versions don't reference, for a retention job to expire."""
        latest = self._journal.last_number()
        retained = [
            self.version(number)
            for number in range(latest, max(latest - keep_versions, 0), -1)
        ]
        referenced_dirs = {
            part.path.split("/")[0] for version in retained for part in version.parts
        }
        existing_dirs = files.children(self.spark, self.data_folder)
        return [
            f"{self.data_folder}/{name}"
            for name in existing_dirs
            if name not in referenced_dirs
        ]
