"""Tests for column expressions, covering edge cases where Spark built-ins behave differently."""

from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from opslake.functions import numbers, text, times, xml
from tests.comparison import collect_rows
from tests.datasets import at, create_df


@pytest.fixture
def apply(spark):
    def evaluate(column_fn, data_type, *values):
        df = create_df(spark, f"x {data_type}", [(value,) for value in values])
        return [result for (result,) in collect_rows(df.select(column_fn(col("x"))))]

    return evaluate


def test_matching_ignores_case_only(apply):
    names = ("TOM", "tom ", "tóm", "tomas", None)
    assert apply(lambda x: text.isin_ignore_case(x, "Tom"), "string", *names) == [
        True,
        *[False] * 3,
        None,
    ]
    assert apply(
        lambda x: text.contains_ignore_case(x, "A_%"), "string", "\na_%b", "abc"
    ) == [True, False]
    assert apply(
        lambda x: text.starts_with_ignore_case(x, "usp_"), "string", "USP_a", "uspXa"
    ) == [True, False]


def test_length_counts_code_points_without_trailing_spaces(apply):
    assert apply(text.unpadded_length, "string", " é🌿  ", "a\t", "  ", None) == [
        3,
        2,
        0,
        None,
    ]


def test_bracket_quoting_and_hex_literals(apply):
    assert apply(text.bracketed, "string", "a]b[", None) == ["[a]]b[]", None]
    assert apply(text.hex_literal, "binary", b"\x00\xab", b"", None) == [
        "0x00AB",
        "0x",
        None,
    ]


def test_sibling_path_and_file_name(apply):
    paths = ("D:\\a\\log_7.trc", "bare", "a\\", "a\\b\n")
    assert apply(lambda x: text.sibling_path(x, "log.trc"), "string", *paths) == [
        "D:\\a\\log.trc",
        "bare\\log.trc",
        "a\\log.trc",
        "a\\log.trc",
    ]
    assert apply(text.file_name, "string", *paths) == ["log_7.trc", "bare", "", "b\n"]


def test_division_is_exact(apply):
    max_long = 2**63 - 1
    quotients = apply(
        lambda x: numbers.integer_divide(x, 1000), "long", 1999, -1999, max_long
    )
    assert quotients == [1, -1, max_long // 1000]
    rounded = apply(
        lambda x: numbers.decimal_divide(x, 128, "decimal(4,2)"), "long", 16, -16, 12800
    )
    assert rounded == [Decimal("0.13"), Decimal("-0.13"), None]


def test_numeric_predicates_return_false_for_nan(apply):
    values = (float("nan"), float("inf"), float("-inf"), 31.0)
    assert apply(numbers.is_finite, "double", *values) == [False, False, False, True]
    assert apply(lambda x: numbers.exceeds(x, 30), "double", *values) == [
        False,
        True,
        False,
        True,
    ]


def test_formatting_preserves_timestamps_in_session_dst_gap(apply):
    timestamps = (
        at(hours=2, minutes=30),
        datetime(2025, 3, 13, 12, 5, 59, 999999),
        at(),
        None,
    )
    assert apply(times.english_text, "timestamp_ntz", *timestamps) == [
        "Mar  9 2025  2:30AM",
        "Mar 13 2025 12:05PM",
        "Mar  9 2025 12:00AM",
        None,
    ]
    assert apply(times.sortable_text, "timestamp_ntz", *timestamps[:2]) == [
        "2025-03-09 02:30:00",
        "2025-03-13 12:05:59",
    ]


def test_timestamp_arithmetic_has_microsecond_precision(apply):
    timestamps = [
        at(0.000001, hours=4),
        at(-1.5),
        datetime(1901, 1, 1, 0, 0, 0, 1),
        datetime(9000, 1, 1),
    ]
    elapsed_seconds = apply(
        lambda x: times.seconds_between(times.timestamp_literal(at()), x),
        "timestamp_ntz",
        *timestamps,
    )
    assert elapsed_seconds[:2] == [4 * 3600, -1]
    round_tripped = apply(
        lambda x: times.from_epoch_micros(times.epoch_micros(x)),
        "timestamp_ntz",
        *timestamps,
    )
    assert round_tripped == timestamps


def test_ceil_timestamp_rounds_up_unless_already_aligned(apply):
    half_hour = timedelta(minutes=30)
    rounded = apply(
        lambda x: times.ceil_timestamp(x, half_hour),
        "timestamp_ntz",
        at(),
        at(0.000001),
    )
    assert rounded == [at(), at(minutes=30)]


def test_add_millis_returns_null_when_out_of_range(apply):
    offsets_ms = (1500, 2**63 - 1, -(10**14), 3 * 10**14, None)
    shifted = apply(
        lambda x: times.add_millis(times.timestamp_literal(at()), x),
        "long",
        *offsets_ms,
    )
    assert shifted == [at(1.5), None, None, None, None]


@pytest.mark.parametrize(
    ("content", "texts"),
    [
        ("<value> 007 </value>", [" 007 "]),
        ("<value>  </value>", ["  "]),
        ("<value/>", [None]),
        ("<value> <frames><frame/></frames> </value>", [None]),
        ("<value>&lt;frames/&gt;</value>", ["<frames/>"]),
        (
            "<value>a<![CDATA[<b>&]]>&amp;&#8211;<!-- note -->\nc</value>",
            ["a<b>&&–\nc"],
        ),
        (
            "<type name='t'/><value>1</value><text><value>9</value></text><value>2</value>",
            ["1", "2"],
        ),
        ("", []),
    ],
)
def test_parse_event_extracts_field_values(apply, content, texts):
    (event,) = apply(
        xml.parse_event, "string", f'<event><data name="f">{content}</data></event>'
    )
    assert event["fields"] == [{"name": "f", "value": value} for value in texts]


def test_parse_event_returns_null_fields_for_malformed_xml(apply):
    # Deliberately malformed variants of one synthetic event.
    valid_xml = '<event><data name="f"><value>1</value></data></event>'
    malformed = (
        valid_xml[:-1],
        valid_xml + "junk",
        valid_xml + "<event/>",
        valid_xml.replace("1", "&x;"),
        "",
        None,
    )
    assert [
        event["fields"] for event in apply(xml.parse_event, "string", *malformed)
    ] == [None] * 6


def test_parse_event_normalizes_timestamps_to_utc(apply):
    timestamps = (
        "2025-03-09T02:30:00.500Z",
        "2025-03-09T03:30:00.5+01:00",
        "yesterday",
    )
    events = apply(
        xml.parse_event, "string", *(f'<event timestamp="{ts}"/>' for ts in timestamps)
    )
    assert [event["timestamp"] for event in events] == [at(9000.5), at(9000.5), None]


def test_duplicate_fields_resolve_by_document_order_or_lexicographic_max(apply):
    document = (
        '<event><action name="f"><text/></action><data name="f"><value>9</value></data>'
        '<data name="f"><value>10</value></data><data><value>unnamed</value></data></event>'
    )
    assert apply(lambda x: xml.event_fields(x, ["f", "F"]), "string", document) == [
        {"f": None, "F": None}
    ]
    max_values = apply(
        lambda x: xml.event_fields(x, ["f"], greatest=True), "string", document
    )
    assert max_values == [{"f": "9"}]
    assert apply(xml.event_cells, "string", document, "<cut") == [[("f", "9")], []]
