"""Text export formats: CSV with a header for any export, and line-delimited XML for events.

CSV follows RFC 4180. An empty field is null and `""` is an empty string. Arrays and structs are
encoded as JSON, binary as hex, and timestamps as ISO 8601. Values may contain line breaks, so
Spark's reader uses a single task per file. Files too large for that are read with `split_csv`.

An event line may end in a `<?row ...?>` processing instruction, which stores the columns missing
from the document while keeping the line well-formed. Without it, the server name is derived from
the file name.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    left,
    length,
    lit,
    regexp_replace,
    struct,
    substring_index,
    translate,
    url_decode,
    url_encode,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from opslake.functions import named
from opslake.functions.text import concat_text
from opslake.functions.xml import parse_event
from opslake.operators.nested import with_column_evaluated_once
from opslake.sources import split_csv
from opslake.sources.delimited import from_text, to_text
from opslake.sources.schemas import EVENTS, Export

SPLIT_ABOVE_BYTES = 128 * 1024 * 1024
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Spark also reads a quoted empty string as null unless `nullValue` is a value no export contains.
_NO_VALUE_SENTINEL = "\uffff\ufffe\uffff"
_ROW_START, _ROW_END = "<?row ", "?>"


def write_csv(df: DataFrame, path: str) -> None:
    """Write a DataFrame as CSV files. The output directory must not already exist."""
    string_cols = (
        to_text(named(field.name), field.dataType).alias(field.name)
        for field in df.schema
    )
    df.select(*string_cols).write.options(**_CSV_OPTIONS).csv(path)


def read_csv(
    spark: SparkSession,
    pattern: str,
    export: Export,
    split_above: int = SPLIT_ABOVE_BYTES,
) -> DataFrame:
    """Read CSV files with the export's schema, failing on a header mismatch or malformed value.

    Files larger than `split_above` bytes are split across tasks, which does not change the result.
    """
    schema = StructType.fromDDL(export.schema)
    is_large = col("_metadata.file_size") > split_above
    raw_df = spark.read.options(**_CSV_OPTIONS).csv(
        pattern,
        ", ".join(f"{name} string" for name in schema.names),
        enforceSchema=False,
        mode="FAILFAST",
        multiLine=True,
        nullValue=_NO_VALUE_SENTINEL,
    )
    large_file_lines = spark.read.text(pattern, lineSep="\n").filter(is_large)
    if not large_file_lines.isEmpty():
        raw_df = raw_df.filter(~is_large).select(schema.names)
        raw_df = raw_df.union(split_csv.parse_lines(large_file_lines, schema.names))
    return raw_df.select(
        *(
            from_text(col(field.name), field.dataType).alias(field.name)
            for field in schema
        )
    )


def _event_metadata_schema() -> StructType:
    event_schema = StructType.fromDDL(EVENTS.schema)
    return StructType([field for field in event_schema if field.name != "event_data"])


def write_event_lines(events: DataFrame, path: str) -> None:
    """Write one line per event. Line breaks become spaces and null documents become empty strings."""
    metadata_schema = _event_metadata_schema()
    encoded_metadata = url_encode(
        to_text(struct(*metadata_schema.names), metadata_schema)
    )
    document = translate(coalesce("event_data", lit("")), "\r\n", "  ")
    events.select(
        concat_text(document, _ROW_START, encoded_metadata, _ROW_END)
    ).write.text(path)


def _derive_event_metadata(document: Column) -> Column:
    """Derive metadata for a line without `<?row ...?>`. Duplicate lines on a server share an ID."""
    server_name = regexp_replace("file_name", r"(?:_[0-9]+)*(?:\.[^.]*)?$", "")
    return struct(
        xxhash64(server_name, "line").alias("event_id"),
        server_name.alias("server_name"),
        document["timestamp"].alias("ts"),
        document["name"].alias("event_name"),
        lit(None).cast("bigint").alias("session_id"),
    )


def read_event_lines(spark: SparkSession, pattern: str) -> DataFrame:
    """Read line-delimited events, adding `file_name` and the `document` parsed by `parse_event`."""
    lines = spark.read.text(pattern).select(
        col("value").alias("line"), "_metadata.file_name"
    )
    suffix = substring_index("line", _ROW_START, -1)
    has_metadata = col("line").contains(_ROW_START) & suffix.rlike(
        r"^%7B[\w%+.*-]*\?>\z"
    )
    with_suffix = with_column_evaluated_once(lines, "tail", when(has_metadata, suffix))
    xml_length = length("line") - coalesce(length("tail") + len(_ROW_START), lit(0))
    parsed = with_suffix.withColumn("event_data", left("line", xml_length))
    parsed = parsed.withColumn("document", parse_event("event_data"))
    metadata_json = url_decode(left("tail", length("tail") - len(_ROW_END)))
    metadata = coalesce(
        from_text(metadata_json, _event_metadata_schema()),
        _derive_event_metadata(col("document")),
    )
    return with_column_evaluated_once(parsed, "row", metadata).select(
        "row.*", "event_data", "file_name", "document"
    )
