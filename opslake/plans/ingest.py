"""Ingest raw telemetry exports into a deduplicated store."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, isnotnull, isnull, lit

from opslake.errors import SchemaError
from opslake.functions import any_null
from opslake.sources.exports import check_schema, read_export
from opslake.sources.schemas import SERVER_KEY, Export
from opslake.sources.tables import Table
from opslake.sources.workspace import stage


def deduplicate_and_sort_new_rows(
    view: Export, incoming_df: DataFrame, stored_df: DataFrame
) -> DataFrame:
    """Return rows not yet stored, deduplicated and sorted by day, server and time in one shuffle.

    The sort columns include the key, so a skewed server is split across many range partitions,
    while duplicates and any matching stored key end up in the same partition.
    """
    sort_cols = list(dict.fromkeys(["day", *SERVER_KEY, view.time, *view.key]))
    stored_keys = stored_df.select(*sort_cols, lit(True).alias("is_stored"))
    row_number = F.row_number().over(
        Window.partitionBy(*sort_cols).orderBy(desc("is_stored"))
    )
    partitioned_df = incoming_df.unionByName(
        stored_keys, allowMissingColumns=True
    ).repartitionByRange(*sort_cols)
    deduplicated_df = partitioned_df.withColumn("place", row_number).filter("place = 1")
    return deduplicated_df.filter(isnull("is_stored")).select(*incoming_df.columns)


class TelemetryStore:
    """Stores one table per view, partitioned by day and clustered by server."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def table(self, view: Export) -> Table:
        """Return the table that stores a view."""
        return Table(self._spark, f"{self._folder}/{view.name}", partition_by=["day"])

    def read(
        self,
        view: Export,
        servers: Sequence[str] | None = None,
        days: Sequence[date | None] | None = None,
    ) -> DataFrame:
        """Read a view, optionally filtered by server and day; `None` in `days` matches null dates."""
        df = self.table(view).read()
        if servers is not None:
            df = df.filter(col("server_name").isin(list(servers)))
        if days is not None:
            date_literals = [lit(day.isoformat()).cast("date") for day in days if day]
            df = df.filter(
                col("day").isin(date_literals) | (isnull("day") & (None in days))
            )
        return df

    def load(self, data_dir: str, view: Export) -> DataFrame:
        """Validate an export, append its new rows, and return a load summary.

        The summary has the received and stored row counts for each server and day in the export.
        Duplicates share the same day, so only the partitions for the export's days are scanned.
        """
        check_schema(self._spark, data_dir, view)
        df = read_export(self._spark, data_dir, view)
        df = df.withColumn("day", col(view.time).cast("date"))
        received_counts = stage(
            df.groupBy(*SERVER_KEY, "day").agg(
                count("*").alias("rows_received"),
                count_if(any_null({*view.key, *view.required})).alias("incomplete"),
            )
        )
        incomplete_by_day = dict(
            received_counts.groupBy("day").agg(F.sum("incomplete")).collect()
        )
        if incomplete_count := sum(incomplete_by_day.values()):
            raise SchemaError(
                f"{incomplete_count} rows of {view.name} lack a required value"
            )
        days = list(incomplete_by_day)
        self._add(view, df, days)
        return self._account(view, received_counts, days)

    def _add(self, view: Export, df: DataFrame, days: Sequence[date | None]) -> None:
        table = self.table(view)
        if not table.exists():
            table.declare(df.schema)
        table.append(
            deduplicate_and_sort_new_rows(view, df, self.read(view, days=days))
        )

    def _account(
        self, view: Export, received_counts: DataFrame, days: Sequence[date | None]
    ) -> DataFrame:
        stored_df = self.read(view, days=days).select(
            *SERVER_KEY, "day", col(view.time).alias("time")
        )
        return (
            stored_df.unionByName(received_counts, allowMissingColumns=True)
            .groupBy(lit(view.name).alias("view_name"), *SERVER_KEY, "day")
            .agg(
                F.sum("rows_received").alias("rows_received"),
                count_if(isnull("rows_received")).alias("rows_stored"),
                F.min("time").alias("first_time"),
                F.max("time").alias("last_time"),
            )
            .filter(isnotnull("rows_received"))
        )
