"""Fleet health summary with one row per server."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if

from opslake.functions import is_true
from opslake.functions.numbers import exceeds
from opslake.functions.times import timestamp_literal
from opslake.operators.layout import REBUILD_THRESHOLD_PERCENT
from opslake.reports.backup_history import with_last_backup
from opslake.reports.catalog import index_partitions, is_user_database
from opslake.reports.logs import SERVER_LOG, SEVERITY_CLASSES
from opslake.reports.sessions import blocked_sessions
from opslake.reports.traces import DATA_FILE_GROWTH, LOG_FILE_GROWTH
from opslake.sources.schemas import CAPTURE_KEY, SERVER_KEY


def fleet_health_summary(
    servers: DataFrame,
    databases: DataFrame,
    backup_sets: DataFrame,
    objects: DataFrame,
    trace: DataFrame,
    log: DataFrame,
    sessions: DataFrame,
    backups_since: datetime,
) -> DataFrame:
    """Count overdue backups, fragmented index partitions, file growths, severe errors and blocking.

    Each metric is aggregated to one row per server before the results are joined.
    """
    backup_status = with_last_backup(
        databases.filter(is_user_database()), backup_sets, "FULL"
    )
    is_overdue = ~is_true(col("last_backup") >= timestamp_literal(backups_since))
    fragmented_partitions = index_partitions(objects).filter(
        exceeds("partition.avg_fragmentation_in_percent", REBUILD_THRESHOLD_PERCENT)
    )
    growth_events = trace.filter(
        col("event_class").isin(DATA_FILE_GROWTH, LOG_FILE_GROWTH)
    )
    severe_errors = log.filter(
        (col("kind") == SERVER_LOG)
        & col("severity").between(*SEVERITY_CLASSES["system"])
    )
    blocked_counts = blocked_sessions(sessions).groupBy(*CAPTURE_KEY).count()
    metric_dfs = (
        backup_status.groupBy(*SERVER_KEY).agg(
            count("*").alias("user_databases"),
            count_if(is_overdue).alias("without_recent_full"),
        ),
        fragmented_partitions.groupBy(*SERVER_KEY).agg(
            count("*").alias("partitions_to_rebuild")
        ),
        growth_events.groupBy(*SERVER_KEY).agg(
            count_distinct("row_id").alias("file_growths")
        ),
        severe_errors.groupBy(*SERVER_KEY).agg(
            count_distinct("line_id").alias("severe_errors")
        ),
        blocked_counts.groupBy(*SERVER_KEY).agg(
            F.max("count").alias("peak_blocked_sessions")
        ),
    )
    summary = servers.select(*SERVER_KEY)
    for metric_df in metric_dfs:
        summary = summary.join(metric_df, list(SERVER_KEY), "left")
    return summary.fillna(0)
