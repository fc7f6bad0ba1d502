"""Create read-only table snapshots and revert tables to them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from opslake.operators.compare import require_same_rows, diff_row_counts_sparse
from opslake.sources.tables import Table


def take_snapshot(df: DataFrame, snapshot: Table) -> None:
    """Copy the rows into a new read-only table."""
    snapshot.create(df, read_only=True)


def revert_to_snapshot(live_table: Table, snapshot: Table) -> DataFrame:
    """Overwrite the live table with the snapshot's rows.

    Returns the distinct affected rows, labeled `lost` or `regained`, with their count in `copies`.
    """
    snapshot_df = snapshot.read()
    previous_df = live_table.read()
    part = live_table.write_part(snapshot_df)
    require_same_rows(
        snapshot_df,
        live_table.read_parts([part], snapshot_df.schema),
        f"the revert of {live_table.path}",
    )
    live_table.publish([part], snapshot_df.schema, reverted_to=snapshot.path)
    return diff_row_counts_sparse(snapshot_df, previous_df).select(
        *snapshot_df.columns,
        when(col("surplus") > 0, "regained").otherwise("lost").alias("effect"),
        F.abs("surplus").alias("copies"),
    )
