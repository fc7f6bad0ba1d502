"""Write bulk updates, deletes and inserts with identity values to versioned tables."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from opslake.operators.ordered import number_rows
from opslake.operators.row_changes import Statement, apply_statements, with_defaults
from opslake.sources.tables import Table, Version


def run_statements(
    df: DataFrame, statements: Mapping[str, Statement], target: Table
) -> Version:
    """Apply all statements to `df` and atomically publish the result as the target's next version.

    `df` may be read from the target itself. The `affected` note records each statement's row count.
    """
    observation = Observation()
    part = target.write_part(apply_statements(df, statements, observation))
    return target.publish([part], df.schema, affected=observation.get)


def append_load(target: Table, df: DataFrame, load_number: int) -> None:
    """Append a load unless the table already has it or a later one. Load numbers start at 1."""
    if not target.exists():
        target.declare(df.schema)
    if load_number > target.latest_note("load_number", 0):
        target.append(df, load_number=load_number)


def append_with_identity(
    target: Table,
    df: DataFrame,
    identity_col: str,
    source_key: str,
    defaults: Mapping[str, Any] | None = None,
    seed: int = 1,
    step: int = 1,
) -> Version:
    """Append rows with gapless `identity_col` values, after the current maximum or from `seed`.

    `source_key` must exist on both sides; it orders and uniquely identifies the new rows. Rows
    whose key is already in the target are skipped, so reruns are idempotent.
    """
    existing_df = target.read()
    max_id = existing_df.agg(F.max(identity_col)).first()[0]
    start_id = seed if max_id is None else max_id + step
    new_df = df.join(existing_df.select(source_key), source_key, "anti")
    numbered_df = number_rows(new_df, [source_key], identity_col)
    numbered_df = numbered_df.withColumn(
        identity_col, start_id + (col(identity_col) - 1) * step
    )
    return target.append(with_defaults(numbered_df, existing_df.schema, defaults or {}))
