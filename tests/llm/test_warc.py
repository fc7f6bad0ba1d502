"""Tests that archives conform to the WARC format and round-trip every payload."""

import base64
import hashlib
import struct
from datetime import datetime
from pathlib import Path

import pytest
import zstandard
from pyspark.errors import PythonException
from pyspark.sql.functions import lit

from opslake.errors import AlreadyExistsError
from opslake.llm import jobs, warc
from opslake.llm.corpus import read_pages
from tests.comparison import assert_rows, collect_rows
from tests.llm.samples import prose
from tests.test_lost_executors import losing_shuffle_output

PAGES_SCHEMA = "page_id long, url string, html string"
BOILERPLATE_TEMPLATE = (
    f"<html><nav>{prose(0, 150)}</nav><p>{{}}</p><footer>{prose(1, 80)}</footer></html>"
)


def test_edge_case_pages_round_trip(spark, tmp_path):
    # This payload mimics the boundary between two WARC records.
    fake_boundary = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00"
    pages = [
        (1, "http://a.test/1", "same"),
        (3, "http://a.test/3", "same"),
        (2, None, "same"),
        (None, "http://a.test/0", "same"),
        (4, "http://a.test/4", None),
        (5, "http://a.test/5", ""),
        (6, "http://a.test/ é\r\nWARC-Type: revisit", fake_boundary),
        (7, "http://a.test/7", "twice"),
        (7, "http://a.test/7", "twice"),
        (8, "", prose(2, 3000) * 100),
    ]
    conflicting_cols = {name: lit(1) for name in ("payload", "original", "content")}
    warc.write_archives(
        spark.createDataFrame(pages, PAGES_SCHEMA).withColumns(conflicting_cols),
        str(tmp_path),
    )
    records_df = warc.read_archives(spark, str(tmp_path))
    revisit_targets = {1: 3, 2: 3, None: 3, 4: 5}
    expected = [
        (
            page_id,
            "revisit" if page_id in revisit_targets else "response",
            revisit_targets.get(page_id),
            payload := (html or "").encode(),
            len(payload),
            warc.payload_digest(payload),
        )
        for page_id, _, html in pages
    ]
    columns = (
        "page_id",
        "record_type",
        "refers_to",
        "payload",
        "payload_bytes",
        "payload_digest",
    )
    assert_rows(warc.resolve_revisit_payloads(records_df).select(*columns), expected)
    assert warc.payload_digest(b"") == "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"
    with pytest.raises(AlreadyExistsError):
        warc.write_archives(spark.createDataFrame(pages, PAGES_SCHEMA), str(tmp_path))


def test_small_payloads_are_not_deduplicated(spark, tmp_path):
    rows = [(1, "", "ab"), (2, "", "ab"), (3, "", "aé"), (4, "", "aé")]
    pages_df = spark.createDataFrame(rows, PAGES_SCHEMA)
    output_dir = str(tmp_path / "with space")
    warc.write_archives(pages_df, output_dir, revisit_from_bytes=3)
    actual_df = warc.read_archives(spark, output_dir).select("page_id", "refers_to")
    assert_rows(actual_df, [(1, None), (2, None), (3, 4), (4, None)])


def test_empty_input_writes_no_files(spark, tmp_path):
    assert (
        warc.write_archives(
            spark.createDataFrame([], PAGES_SCHEMA), str(tmp_path)
        ).collect()
        == []
    )
    assert warc.read_archives(spark, str(tmp_path)).collect() == []


def test_each_record_is_a_zstd_frame_using_embedded_dictionary(spark, tmp_path):
    pages = [
        (n, f"http://a.test/{n}", BOILERPLATE_TEMPLATE.format(prose(n, 60)))
        for n in range(400)
    ]
    archives_df = warc.write_archives(
        spark.createDataFrame(pages, PAGES_SCHEMA).coalesce(1),
        str(tmp_path),
        captured_at=datetime(2025, 1, 2, 3, 4, 5),
        file_bytes=warc.DICTIONARY_BYTES + 40_000,
    )
    record_counts = [count for (count,) in collect_rows(archives_df, "records")]
    assert len(record_counts) > 1 and sum(record_counts) == 400
    (archive_uri, offset), *_ = collect_rows(
        warc.read_archives(spark, str(tmp_path)).filter("page_id = 250"),
        "archive",
        "offset",
    )
    archive_path = Path(archive_uri.removeprefix("file:"))
    content = archive_path.read_bytes()
    magic, size = struct.unpack_from("<II", content)
    dictionary = zstandard.ZstdCompressionDict(content[8 : 8 + size])
    assert magic == 0x184D2A5D
    assert (
        zstandard.get_frame_parameters(content[offset:]).dict_id
        == dictionary.dict_id()
        != 0
    )
    decompressor = zstandard.ZstdDecompressor(dictionary).decompressobj()
    record = decompressor.decompress(content[offset:])
    assert record.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
    assert b"\r\nWARC-Date: 2025-01-02T03:04:05Z\r\n" in record
    assert record.endswith(pages[250][2].encode() + b"\r\n\r\n")
    assert (
        len(content) - offset - len(decompressor.unused_data)
        < len(zstandard.compress(record)) / 2
    )

    # Deliberately corrupt the archive by truncating its last record.
    archive_path.write_bytes(content[:-5])
    with pytest.raises(PythonException, match="cut off"):
        warc.read_archives(spark, str(tmp_path)).collect()


def test_dictionary_training_includes_end_of_long_pages(spark, tmp_path):
    footer = prose(1, 80, "north")
    pages = [(n, "", f"{prose(n, 4000)}<footer>{footer}</footer>") for n in range(40)]
    warc.write_archives(
        spark.createDataFrame(pages, PAGES_SCHEMA).coalesce(1), str(tmp_path)
    )
    (archive_path,) = tmp_path.iterdir()
    assert any(
        line.encode() in archive_path.read_bytes() for line in footer.splitlines()
    )


def test_failed_write_leaves_no_temp_file(tmp_path):
    with pytest.raises(ZeroDivisionError):
        warc._write_archive(
            f"file:{tmp_path}/a.warc.zst", b"", (bytes(1 // n) for n in (1, 0)), 99
        )
    assert not list(tmp_path.iterdir())


def test_job_indexes_every_page_despite_stage_retries(spark, usual_data):
    pages = collect_rows(read_pages(spark, usual_data), "page_id", "html")
    response_ids = {html: page_id for page_id, html in sorted(pages)}
    expected = [
        (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        + (
            ("response", None)
            if response_ids[html] == page_id
            else ("revisit", response_ids[html])
        )
        for page_id, html in pages
        for payload in [html.encode()]
    ]
    with losing_shuffle_output(spark) as count_stage_retries:
        assert_rows(jobs.archived_pages(spark, usual_data).drop("record_id"), expected)
    assert count_stage_retries() > 0
