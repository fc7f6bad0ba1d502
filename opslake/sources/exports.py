"""Batch and streaming readers that apply each export's declared schema.

An export is stored in its data directory as `<name>.parquet`, either a file or a directory. If that
is missing, reports fall back to `<name>.csv` or, for events, `<name>.xml`; see `text_exports`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from opslake.errors import NotFoundError, SchemaError
from opslake.sources import files, text_exports
from opslake.sources.schemas import EVENTS, Export

ROW_GROUP_BYTES = 128 * 1024 * 1024
# By default, Spark skips late-arriving files modified more than a week before the newest file.
UNLIMITED_FILE_AGE = "36500d"


def export_path(data_dir: str, export: Export, file_format: str = "parquet") -> str:
    """Return the path of an export within a data directory."""
    return f"{str(data_dir).rstrip('/')}/{export.name}.{file_format}"


def find_export(spark: SparkSession, data_dir: str, export: Export) -> str | None:
    """Return the export's path in the first available format, or None if it is missing."""
    paths = (
        export_path(data_dir, export, file_format)
        for file_format in ("parquet", "csv", "xml")
    )
    return next((path for path in paths if files.exists(spark, path)), None)


def read_files(spark: SparkSession, pattern: str, export: Export) -> DataFrame:
    """Read a file, a directory of rollover files or a glob pattern into one DataFrame."""
    if pattern.endswith(".csv"):
        return text_exports.read_csv(spark, pattern, export)
    if pattern.endswith(".xml") and export == EVENTS:
        return text_exports.read_event_lines(spark, pattern).drop(
            "file_name", "document"
        )
    return spark.read.schema(export.schema).parquet(pattern)


def _repartition_if_small(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    is_small = files.size_in_bytes(spark, path) < cores * ROW_GROUP_BYTES
    return (
        df.repartition(cores)
        if is_small and files.file_count(spark, path) < cores
        else df
    )


def read_export(
    spark: SparkSession, data_dir: str, export: Export, spread: bool = False
) -> DataFrame:
    """Read one export from a data directory.

    Set `spread` before expensive per-row work: an export too small to give each core a file or a
    row group is then repartitioned across all cores. Larger exports are not repartitioned.
    """
    path = find_export(spark, data_dir, export) or export_path(data_dir, export)
    df = read_files(spark, path, export)
    return _repartition_if_small(df, path) if spread else df


def read_optional_export(
    spark: SparkSession, data_dir: str, export: Export, spread: bool = False
) -> DataFrame:
    """Read an export, or return an empty DataFrame with its schema if it is missing."""
    if find_export(spark, data_dir, export):
        return read_export(spark, data_dir, export, spread)
    return spark.read.schema(export.schema).parquet()


def read_exports(
    spark: SparkSession, data_dir: str, *exports: Export
) -> list[DataFrame]:
    """Read several exports from a data directory."""
    return [read_export(spark, data_dir, export) for export in exports]


def stream_export(
    spark: SparkSession,
    data_dir: str,
    export: Export,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read an export's Parquet files as a streaming DataFrame."""
    path = export_path(data_dir, export)
    if not files.exists(spark, path):
        raise NotFoundError(f"there is no export at {path}")
    reader = spark.readStream.schema(export.schema).option(
        "maxFileAge", UNLIMITED_FILE_AGE
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A plain path must be a directory, whereas a glob pattern can also match a single file.
    return reader.parquet(path.removesuffix("parquet") + "{parquet}")


def check_schema(spark: SparkSession, data_dir: str, export: Export) -> None:
    """Raise `SchemaError` unless the export's files have exactly the declared columns and types."""

    def get_column_definitions(schema: StructType) -> set[str]:
        return {f"{field.name} {field.dataType.simpleString()}" for field in schema}

    stored_df = spark.read.option("mergeSchema", True).parquet(
        export_path(data_dir, export)
    )
    actual = get_column_definitions(stored_df.schema)
    expected = get_column_definitions(StructType.fromDDL(export.schema))
    if actual != expected:
        raise SchemaError(
            f"{export.name} lacks {sorted(expected - actual)} "
            f"and has undeclared {sorted(actual - expected)}"
        )
