"""Tests that CSV traces and line-delimited XML events match their Parquet equivalents."""

import pytest

from opslake.plans.text_loading import TextLoad
from opslake.reports import jobs
from opslake.sources import text_exports
from opslake.sources.exports import export_path, read_export, read_exports
from opslake.sources.schemas import EVENTS, SERVERS, TRACE
from tests.comparison import assert_rows, collect_rows
from tests.datasets import at, create_export_df
from tests.work_done import work_done

# Synthetic values that exercise CSV parsing edge cases.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    ' a,"b"" ',
    "\\",
    '\\"',
    "\\N",
    "a\r\nb\rc\n",
    "\n",
    "#x",
    "é😀\x00",
    '""',
]
DOCUMENT = '<event name="e" timestamp="2025-03-09T00:00:01.5Z">\r\n</event>'


def test_values_round_trip_and_malformed_lines_are_quarantined(spark, tmp_path):
    traces = [
        dict(row_id=n, text_data=text, filter_cols=[text], start_time=at(7200.000001))
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    traces += [
        dict(row_id=50, binary_data=b"", filter_cols=[]),
        dict(row_id=51, binary_data=b"\0"),
    ]
    documents = enumerate([DOCUMENT, None, "<cut <?row x?>"])
    events = [
        dict(event_id=n, ts=at(), event_name="x", event_data=text)
        for n, text in documents
    ]
    text_exports.write_csv(
        create_export_df(spark, TRACE, *traces, *traces), f"{tmp_path}/trace"
    )
    text_exports.write_event_lines(
        create_export_df(spark, EVENTS, *events, *events), f"{tmp_path}/events"
    )
    loader = TextLoad(spark, str(tmp_path))
    result = loader.load(f"{tmp_path}/trace", f"{tmp_path}/events/*.txt")
    assert_rows(loader.trace.read(), create_export_df(spark, TRACE, *traces))
    assert_rows(
        result.filter("source = 'event'").select(
            "record_id", "outcome", "event_time", "text"
        ),
        [
            (0, "loaded", at(1.5), DOCUMENT.replace("\r\n", "  ")),
            (1, "rejected", None, ""),
            (2, "rejected", None, "<cut <?row x?>"),
        ],
    )
    source_files = collect_rows(loader.rejected_lines.read(), "file_name")
    assert all(name.endswith(".txt") for (name,) in source_files)


def test_event_lines_without_metadata_infer_server_from_file_name(spark, tmp_path):
    (tmp_path / "xe_events.xml").mkdir()
    (tmp_path / "xe_events.xml" / "east-01_0_1337.xml").write_text(
        DOCUMENT.replace("\r\n", "")
    )
    events = read_export(spark, str(tmp_path), EVENTS)
    assert collect_rows(events, "server_name", "ts", "event_name") == [
        ("east-01", at(1.5), "e")
    ]


@pytest.fixture(scope="module")
def text_data(spark, small_data, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("text"))
    trace, events, servers = read_exports(spark, small_data, TRACE, EVENTS, SERVERS)
    text_exports.write_csv(trace, export_path(folder, TRACE, "csv"))
    text_exports.write_csv(servers, export_path(folder, SERVERS, "csv"))
    text_exports.write_event_lines(events, export_path(folder, EVENTS, "xml"))
    return folder


def test_load_shuffles_less_than_full_row_distinct(spark, usual_data, tmp_path):
    text_exports.write_csv(read_export(spark, usual_data, TRACE), f"{tmp_path}/trace")
    with work_done(spark) as metrics:
        TextLoad(spark, str(tmp_path)).load_trace(f"{tmp_path}/trace")
    with work_done(spark) as baseline_metrics:
        read_export(spark, usual_data, TRACE).distinct().collect()
    assert metrics["shuffled_bytes"] < baseline_metrics["shuffled_bytes"] / 5


@pytest.mark.parametrize(
    "job", [jobs.growth_time_bands, jobs.slow_query_report, jobs.captured_field_names]
)
def test_reports_from_text_match_parquet(spark, small_data, text_data, job):
    expected = collect_rows(job(spark, small_data))
    assert expected
    assert_rows(job(spark, text_data), expected)
