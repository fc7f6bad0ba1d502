"""Named captures that filter events by rules and write the selected fields to files."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from opslake.errors import AlreadyExistsError, NotFoundError
from opslake.functions import any_true, named
from opslake.functions.xml import event_fields
from opslake.operators.nested import with_column_evaluated_once
from opslake.sources.journal import Journal, Record
from opslake.streaming.runner import CONTINUOUSLY, Inbox, Pacing

EVENT_HEADER = ("event_id", "server_name", "ts", "event_name")


@dataclass(frozen=True, eq=False)
class EventRule:
    """Matches events by name and a predicate on their fields. Fields in `omit` are set to null."""

    event_name: str
    where: Column | bool = True
    omit: Collection[str] = ()


def select_events(
    events: DataFrame,
    field_types: Mapping[str, str],
    rules: Sequence[EventRule],
    greatest: bool = False,
    keep_xml: bool = False,
) -> DataFrame:
    """Filter a batch or streaming DataFrame to the events that match at least one rule.

    `field_types` maps each field to extract to its data type. Values that fail the cast become null.
    The result has those fields as columns, or the original XML instead if `keep_xml` is set.
    Repeated fields resolve to the first value, or the maximum string value if `greatest` is set.
    """

    def matches_event_name(event_rules: Sequence[EventRule]) -> Column:
        return col("event_name").isin([rule.event_name for rule in event_rules])

    def null_if_omitted(name: str) -> Column:
        omitting_rules = [rule for rule in rules if name in rule.omit]
        return when(~matches_event_name(omitting_rules), named(name)).alias(name)

    raw_fields = event_fields("event_data", list(field_types), greatest)
    parsed = with_column_evaluated_once(
        events.filter(matches_event_name(rules)), "_texts", raw_fields
    ).withColumns(
        {
            name: col("_texts")[name].try_cast(data_type)
            for name, data_type in field_types.items()
        }
    )
    matched = parsed.filter(
        any_true(matches_event_name([rule]) & rule.where for rule in rules)
    )
    return matched.select(
        *EVENT_HEADER,
        *(["event_data"] if keep_xml else map(null_if_omitted, field_types)),
    )


class Capture:
    """Manages a capture's output files and checkpoint.

    The files are retained when the capture is stopped, dropped or replaced.
    """

    def __init__(self, spark: SparkSession, folder: str, name: str):
        self._spark, self._name = spark, name
        self._folder = f"{folder}/{name}"
        self._definitions = Journal(spark, f"{self._folder}/definitions")

    def is_defined(self) -> bool:
        """Return whether the capture has been created and not dropped."""
        return not (self._definitions.last() or {"dropped": True})["dropped"]

    def create(self, schema: StructType, replace: bool = False) -> None:
        """Create an empty capture. Fails if the name is already in use, unless `replace` is set."""
        if self.is_defined() and not replace:
            raise AlreadyExistsError(f"there already is a capture named {self._name}")
        self._definitions.add(
            {"id": uuid4().hex, "schema": schema.jsonValue(), "dropped": False}
        )

    def start(
        self, events: DataFrame, options: Pacing = CONTINUOUSLY
    ) -> StreamingQuery:
        """Start or resume writing a stream from `select_events`, creating the capture if needed."""
        if not self.is_defined():
            self.create(events.schema)
        return self._target().start(events, options)

    def drop(self) -> None:
        """Permanently drop a stopped capture. Its files remain readable."""
        self._definitions.add({**self._definition(), "dropped": True})

    def read(self, pattern: str = "*") -> DataFrame:
        """Read events from the capture's committed files whose names match the glob pattern."""
        return self._target().read(pathGlobFilter=pattern)

    def _definition(self) -> Record:
        definition = self._definitions.last()
        if definition is None:
            raise NotFoundError(f"there has never been a capture named {self._name}")
        return definition

    def _target(self) -> Inbox:
        definition = self._definition()
        schema = StructType.fromJson(definition["schema"])
        return Inbox(
            self._spark, f"{self._folder}/{definition['id']}", schema, "event_id"
        )
