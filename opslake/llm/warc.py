"""Write web pages to WARC 1.1 archives compressed with a Zstandard dictionary, and read them back.

The layout follows "Zstandard Compression for WARC Files 1.0": a skippable frame with the
dictionary, then one frame per record. This allows random access to any record by offset, while the
dictionary recovers the compression ratio lost by compressing small records individually.
"""

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator, Mapping
from datetime import UTC, datetime
from itertools import chain, count
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    length,
    make_valid_utf8,
    pmod,
    sha2,
    unhex,
    when,
    xxhash64,
)

from opslake.errors import AlreadyExistsError
from opslake.llm import batches, task_files
from opslake.operators.joins import skew_join
from opslake.sources import files
from opslake.sources.workspace import Stager, stage, temporary_stages

DICTIONARY_FRAME_MAGIC = 0x184D2A5D
DICTIONARY_BYTES = 110 * 1024
SAMPLE_BYTES = 4 * 1024 * 1024
FILE_BYTES = 64 * 1024 * 1024
RECORD_SCHEMA = (
    "archive string, offset bigint, record_id string, record_type string, page_id bigint, "
    "url string, payload binary, payload_bytes bigint, payload_digest string, "
    "refers_to_record string, refers_to bigint"
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_PUNCTUATION = "!#$%&'()*+,/:;=?@[]"
_BLANK_LINE = b"\r\n\r\n"
_MIN_SAMPLES = 32
_HEADER_BYTES = 400
_READ_CHUNK_BYTES = 8 * 1024


def payload_digest(payload: bytes) -> str:
    """Return the SHA-1 digest of a payload in uppercase base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _encode_header(first_line: str, fields: Mapping[str, object]) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join((first_line, *lines)).encode() + _BLANK_LINE


def _target(page: Mapping) -> str:
    return quote(page["url"] or "about:blank", _URI_PUNCTUATION)


def _record_id(page: Mapping, digest: str) -> str:
    name = f"{page['page_id']} {_target(page)} {digest}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _record(page: Mapping, date: str) -> bytes:
    """Serialize a page as a response record, or as a revisit record if it has an `original`."""
    payload = page["payload"]
    original = page["original"]
    digest = payload_digest(payload)
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _encode_header("HTTP/1.1 200 OK", http_headers) + (
        b"" if original else payload
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _target(page),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page["page_id"],
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, digest),
            "WARC-Refers-To-Target-URI": _target(original),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _encode_header("WARC/1.1", fields) + block + _BLANK_LINE


def _with_revisit_targets(
    pages_df: DataFrame, revisit_from_bytes: int, store: Stager
) -> DataFrame:
    """Add `original`, each page's revisit target. The join lookup holds only duplicate payloads."""
    page_key = F.struct("page_id", "url")
    hashed_df = pages_df.withColumn("content", unhex(sha2("payload", 256)))
    duplicates_df = (
        hashed_df.filter(length("payload") >= revisit_from_bytes)
        .groupBy("content")
        .agg(F.max(page_key).alias("original"), F.count("*").alias("pages"))
        .filter(col("pages") > 1)
    )
    original = when(~col("original").eqNullSafe(page_key), col("original"))
    joined_df = skew_join(hashed_df, store(duplicates_df), ["content"], "left")
    return joined_df.select(*pages_df.columns, original.alias("original"))


def _train_dictionary(pages_df: DataFrame, date: str, sample_bytes: int) -> bytes:
    record_size = length("payload") + _HEADER_BYTES
    eligible_df = pages_df.filter(record_size <= sample_bytes)
    hash_fraction = pmod(xxhash64("*"), 2**53) / 2**53
    sampled_df = eligible_df.filter(
        hash_fraction * (eligible_df.agg(F.sum(record_size)).first()[0] or 0)
        < sample_bytes
    )
    empty_page = {"page_id": 0, "url": None, "payload": b"", "original": None}
    samples = sorted(
        _record(empty_page | row.asDict(), date)
        for row in sampled_df.distinct().collect()
    )
    # Training fails with too few samples, so pad with empty records to support tiny tables.
    samples += [_record(empty_page, date)] * _MIN_SAMPLES
    return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=256, d=8).as_bytes()


def _write_archive(
    path: str, dictionary: bytes, frames: Iterator[bytes], target_bytes: int
) -> dict:
    """Write frames to a temporary file until it reaches `target_bytes`, then rename it to `path`."""
    (filesystem, fs_path), record_count = task_files.resolve_filesystem(path), 0
    with task_files.draft_file(filesystem, fs_path.rpartition("/")[0]) as temp_path:
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as output:
            size = output.write(
                struct.pack("<II", DICTIONARY_FRAME_MAGIC, len(dictionary)) + dictionary
            )
            for frame in frames:
                size, record_count = size + output.write(frame), record_count + 1
                if size >= target_bytes:
                    break
        filesystem.move(temp_path, fs_path)
    return {"archive": path, "records": record_count, "bytes": size}


def write_archives(
    pages_df: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    revisit_from_bytes: int = 0,
    file_bytes: int = FILE_BYTES,
    sample_bytes: int = SAMPLE_BYTES,
    compression_level: int = 3,
) -> DataFrame:
    """Write one WARC record per row of `page_id`, `url` and `html` to a new shared folder.

    Identical payloads of at least `revisit_from_bytes` are deduplicated: the page with the largest
    ID (then URL) becomes the response record and the others become revisit records. Null HTML is
    written as an empty payload and a null URL as `about:blank`. A null ID is omitted from its record
    and sorts lowest. Duplicate rows produce duplicate records, empty input produces no files, and
    other columns are ignored.

    The dictionary is trained on a hash-based sample of complete records from all pages, totalling
    about `sample_bytes`. Task retries are idempotent, writing the same files under the same names.
    Returns one row per file: `archive`, `records` and `bytes`.
    """
    spark = pages_df.sparkSession
    if files.children(spark, folder):
        raise AlreadyExistsError(f"{folder} is not empty")
    files.make_folder(spark, folder)
    folder = files.qualify_path(spark, folder)
    date = (captured_at or datetime.now(UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")
    pages_df = pages_df.select(
        col("page_id").cast("bigint"),
        make_valid_utf8("url").alias("url"),
        batches.sanitize_text("html").cast("binary").alias("payload"),
    )
    dictionary = _train_dictionary(pages_df, date, sample_bytes)

    def write_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(
            compression_level,
            zstandard.ZstdCompressionDict(dictionary),
            write_checksum=True,
        )
        frames = (
            compressor.compress(_record(page, date))
            for batch in record_batches
            for row_slice in batches.iter_slices(batch["payload"])
            for page in batch[row_slice].to_pylist()
        )
        for file_index, first_frame in zip(count(), frames):
            path = f"{folder}/part-{TaskContext.get().partitionId():06}-{file_index:04}.warc.zst"
            file_stats = _write_archive(
                path, dictionary, chain([first_frame], frames), file_bytes
            )
            yield pa.RecordBatch.from_pylist([file_stats])

    with temporary_stages(spark) as store:
        records_df = _with_revisit_targets(pages_df, revisit_from_bytes, store)
        sorted_df = records_df.sortWithinPartitions("page_id", "url", "payload")
        return stage(
            sorted_df.mapInArrow(
                write_partition, "archive string, records bigint, bytes bigint"
            )
        )


def _read_frames(archive: memoryview) -> Iterator[tuple[int, bytes]]:
    """Yield the offset and decompressed content of each record frame."""
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    while offset < len(archive):
        magic, size = struct.unpack_from("<II", archive, offset)
        if magic >> 4 == DICTIONARY_FRAME_MAGIC >> 4:
            content = bytes(archive[offset + 8 : offset + 8 + size])
            offset = offset + 8 + size
            if magic == DICTIONARY_FRAME_MAGIC:
                if content.startswith(zstandard.FRAME_HEADER):
                    content = zstandard.decompress(content)
                decompressor = zstandard.ZstdDecompressor(
                    zstandard.ZstdCompressionDict(content)
                )
            continue
        start = offset
        frame_decoder = decompressor.decompressobj()
        parts = []
        while not frame_decoder.eof:
            chunk = archive[offset : offset + _READ_CHUNK_BYTES]
            if not chunk:
                raise ValueError(f"the record at offset {start} is cut off")
            parts.append(frame_decoder.decompress(chunk))
            offset += len(chunk) - len(frame_decoder.unused_data)
        yield start, b"".join(parts)


def _split_header(message: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = message.partition(_BLANK_LINE)
    lines = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in lines}, body


def _parse_record(record: bytes) -> dict:
    fields, body = _split_header(record)
    payload = body[: int(fields["content-length"])]
    size = None
    if fields.get("content-type", "").startswith("application/http"):
        http_headers, payload = _split_header(payload)
        size = http_headers.get("content-length")
    algorithm, _, declared_digest = fields.get("warc-payload-digest", "").partition(":")
    if fields["warc-type"] == "revisit":
        payload, digest = None, declared_digest
    else:
        size = len(payload)
        digest = payload_digest(payload)
        if algorithm == "sha1" and declared_digest != digest:
            raise ValueError(
                f"the payload of {fields['warc-record-id']} does not match its digest"
            )
    int_fields = {
        "page_id": fields.get("page-id"),
        "payload_bytes": size,
        "refers_to": fields.get("refers-to-page-id"),
    }
    return {
        name: int(value) for name, value in int_fields.items() if value is not None
    } | {
        "record_id": fields["warc-record-id"],
        "record_type": fields["warc-type"],
        "url": fields.get("warc-target-uri"),
        "payload": payload,
        "payload_digest": digest,
        "refers_to_record": fields.get("warc-refers-to"),
    }


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the `.warc.zst` files in a folder, returning one `RECORD_SCHEMA` row per record.

    Payloads are measured and verified against their digests; a corrupt archive fails the job. A
    revisit record has a null `payload` but reports the size and digest of the referenced payload.
    """
    schema = batches.parse_arrow_schema(RECORD_SCHEMA)

    def read_partition(
        file_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in file_batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                records, size = [], 0
                for offset, record in _read_frames(memoryview(content.as_buffer())):
                    records.append(
                        {"archive": path, "offset": offset} | _parse_record(record)
                    )
                    size += len(record)
                    if size >= batches.SLICE_SIZE:
                        yield pa.RecordBatch.from_pylist(records, schema)
                        records, size = [], 0
                yield pa.RecordBatch.from_pylist(records, schema)

    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.zst")
        .load(folder)
    )
    return files_df.select("path", "content").mapInArrow(read_partition, RECORD_SCHEMA)


def resolve_revisit_payloads(records_df: DataFrame) -> DataFrame:
    """Fill each revisit's `payload` from its response, leaving it null if the response is missing."""
    is_revisit = col("record_type") == "revisit"
    revisits_df = records_df.filter(is_revisit).drop("payload")
    non_revisits_df = records_df.filter(~is_revisit)
    originals_df = non_revisits_df.select(
        col("record_id").alias("refers_to_record"), "payload"
    )
    join_key = ["refers_to_record"]
    return non_revisits_df.unionByName(
        skew_join(revisits_df, originals_df.dropDuplicates(join_key), join_key, "left")
    )
