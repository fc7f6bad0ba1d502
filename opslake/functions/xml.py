"""Parse XML event documents and capture-buffer headers.

Spark's `from_xml` accepts text after the root element, cannot distinguish both blank from empty
values and escaped markup from nested elements, and loses the relative order of `data` and `action`
children. The standard library's C parser handles all of these correctly and is no slower, so it
is used instead, one Arrow batch at a time.
"""

from collections.abc import Collection, Iterator, Sequence
from datetime import UTC, datetime
from xml.etree.ElementTree import Element, ParseError, fromstring

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StringType, StructField, StructType

from opslake.functions import ColumnOrName
from opslake.session import register_pickle_by_value

register_pickle_by_value(__name__)

_FIELD_TAGS = ("data", "action")
_ATTRIBUTES_TYPE = "array<struct<name: string, value: string>>"
_ATTRIBUTES_ARROW_TYPE = pa.list_(
    pa.struct([("name", pa.string()), ("value", pa.string())])
)


def _parse_roots(documents: pa.Array) -> Iterator[Element | None]:
    for document in documents.to_pylist():
        try:
            yield fromstring(document) if document else None
        except ParseError:
            yield None


def _get_direct_text(element: Element) -> str | None:
    if len(element) == 0:
        return element.text or None
    text = (element.text or "") + "".join(child.tail or "" for child in element)
    return text if text.strip() else None


def _extract_field_values(root: Element) -> list[tuple[str | None, str | None]]:
    return [
        (field.get("name"), _get_direct_text(value))
        for field in root
        if field.tag in _FIELD_TAGS
        for value in field.findall("value")
    ]


def _get_first_field_values(
    root: Element, field_names: Collection[str]
) -> dict[str, str | None]:
    field_values = {}
    for field in root:
        name = field.get("name")
        if (
            name in field_names
            and name not in field_values
            and field.tag in _FIELD_TAGS
        ):
            value = field.find("value")
            field_values[name] = None if value is None else _get_direct_text(value)
    return field_values


def _get_max_field_values(root: Element) -> dict[str, str | None]:
    sorted_fields = sorted(_extract_field_values(root), key=lambda pair: pair[1] or "")
    return {name: text for name, text in sorted_fields if name is not None}


def _parse_utc_timestamp(text: str | None) -> datetime | None:
    try:
        timestamp = datetime.fromisoformat(text or "")
        return (
            timestamp.astimezone(UTC).replace(tzinfo=None)
            if timestamp.tzinfo
            else timestamp
        )
    except (ValueError, OverflowError):
        return None


def parse_event(document: ColumnOrName) -> Column:
    """Parse an event into `{name, timestamp, fields: [{name, value}]}`, preserving field order.

    `fields` is null for a null or malformed document, and empty for an event without fields.
    """

    @arrow_udf(f"name string, timestamp timestamp_ntz, fields {_ATTRIBUTES_TYPE}")
    def parse_events(documents: pa.Array) -> pa.Array:
        events = [
            (
                (None, None, None)
                if root is None
                else (
                    root.get("name"),
                    _parse_utc_timestamp(root.get("timestamp")),
                    _extract_field_values(root),
                )
            )
            for root in _parse_roots(documents)
        ]
        schema = {
            "name": pa.string(),
            "timestamp": pa.timestamp("us"),
            "fields": _ATTRIBUTES_ARROW_TYPE,
        }
        return pa.array(events, pa.struct(schema))

    return parse_events(document)


def event_fields(
    document: ColumnOrName, field_names: Sequence[str], greatest: bool = False
) -> Column:
    """Extract the given event fields as a struct of strings; empty or missing fields are null.

    For duplicate fields, use the first value, or the lexicographic maximum if `greatest` is set.
    """
    field_names = list(field_names)

    def get_field_values(root: Element) -> dict[str, str | None]:
        return (
            _get_max_field_values(root)
            if greatest
            else _get_first_field_values(root, field_names)
        )

    @arrow_udf(StructType([StructField(name, StringType()) for name in field_names]))
    def read_fields(documents: pa.Array) -> pa.Array:
        field_maps = [
            {} if root is None else get_field_values(root)
            for root in _parse_roots(documents)
        ]
        return pa.array(
            field_maps, pa.struct([(name, pa.string()) for name in field_names])
        )

    return read_fields(document)


def event_cells(document: ColumnOrName) -> Column:
    """Map each event field name to its lexicographic maximum value; empty for malformed XML."""

    @arrow_udf("map<string, string>")
    def read_field_maps(documents: pa.Array) -> pa.Array:
        field_maps = [
            {} if root is None else _get_max_field_values(root)
            for root in _parse_roots(documents)
        ]
        return pa.array(field_maps, pa.map_(pa.string(), pa.string()))

    return read_field_maps(document)


def extract_root_attributes(document: ColumnOrName) -> Column:
    """Extract root attributes as `{name, value}` without namespaces; null for malformed XML."""

    @arrow_udf(_ATTRIBUTES_TYPE)
    def read_attributes(documents: pa.Array) -> pa.Array:
        attributes = [
            (
                None
                if root is None
                else [(key.rpartition("}")[2], text) for key, text in root.items()]
            )
            for root in _parse_roots(documents)
        ]
        return pa.array(attributes, _ATTRIBUTES_ARROW_TYPE)

    return read_attributes(document)
