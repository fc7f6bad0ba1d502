"""Small synthetic inputs and hand-computed expected results for each job.

`server_name` defaults to `s`, and other omitted columns are null. Every telemetry row is written
twice to simulate duplicate delivery. `at()` is one week before the report's as-of timestamp.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from opslake.sources.schemas import Export


@dataclass(frozen=True)
class Example:
    """A job test case. `expected` holds every output row, projected to the `shown` columns."""

    given: Mapping[Export, Sequence[dict]]
    shown: str
    expected: Sequence[tuple]
    options: Mapping[str, Any] = field(default_factory=dict)


def rows(columns: str, *values: Iterable, **defaults: Any) -> list[dict]:
    """Build dicts for rows or array elements from tuples, which may omit trailing columns."""
    return [{**defaults, **dict(zip(columns.split(), row))} for row in values]


def make_event_xml(*fields: tuple[str, Any], **extra_fields: Any) -> str:
    """Build an event XML payload containing the given fields."""
    pairs = (*fields, *extra_fields.items())
    elements = (
        f'<data name="{name}"><value>{text}</value></data>' for name, text in pairs
    )
    return f"<event>{''.join(elements)}</event>"
