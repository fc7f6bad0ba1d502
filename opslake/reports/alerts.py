"""Server alert reports: match log lines to alerts and find coverage gaps for severe errors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    bool_or,
    col,
    count_distinct,
    explode,
    greatest,
    inline,
    isnull,
    lit,
    posexplode,
    sequence,
    struct,
    when,
)

from opslake.functions import is_true
from opslake.functions.numbers import null_to_zero
from opslake.operators.joins import skew_join
from opslake.reports.logs import SERVER_LOG, SEVERITY_CLASSES
from opslake.sources.schemas import SERVER_KEY


def _trigger_key(by_message: Column, code: Column) -> Column:
    return struct(by_message.alias("by_message"), code.alias("code"))


def get_enabled_alerts(servers: DataFrame) -> DataFrame:
    """Return enabled alerts with their trigger code: the message ID if set, otherwise the severity."""
    alerts = servers.select(
        *SERVER_KEY, posexplode("alerts").alias("alert_number", "alert")
    )
    by_message = is_true(col("alert.message_id") > 0)
    code = when(by_message, col("alert.message_id")).otherwise(col("alert.severity"))
    return alerts.filter(col("alert.enabled") == 1).select(
        *SERVER_KEY,
        "alert_number",
        greatest("alert.delay_between_responses", lit(0)).alias("delay"),
        col("alert.name").alias("alert_name"),
        "alert.recipients",
        by_message.alias("by_message"),
        code.alias("code"),
    )


def match_alert_firings(log_lines: DataFrame, alerts: DataFrame) -> DataFrame:
    """Return one row per log line and triggered alert, equi-joined on error number or severity."""
    trigger_keys = array(
        _trigger_key(lit(True), col("error_number")),
        _trigger_key(lit(False), col("severity")),
    )
    return skew_join(
        log_lines.select("*", inline(trigger_keys)),
        alerts,
        [*SERVER_KEY, "by_message", "code"],
    )


def alert_coverage(servers: DataFrame, log: DataFrame) -> DataFrame:
    """Return each server's system severities that notify no operator, with their log line counts."""
    severity_key = [*SERVER_KEY, "severity"]
    severity_range = SEVERITY_CLASSES["system"]
    expected = servers.withColumn(
        "severity", explode(sequence(*map(lit, severity_range)))
    )
    severity_alerts = (
        get_enabled_alerts(servers)
        .filter(~col("by_message"))
        .groupBy(*SERVER_KEY, col("code").alias("severity"))
        .agg(
            bool_or(is_true(array_contains("recipients.enabled", 1))).alias("is_heard")
        )
    )
    log_counts = (
        log.filter(
            (col("kind") == SERVER_LOG) & col("severity").between(*severity_range)
        )
        .groupBy(*severity_key)
        .agg(count_distinct("line_id").alias("lines"))
    )
    coverage_gaps = expected.join(severity_alerts, severity_key, "left").filter(
        ~is_true(col("is_heard"))
    )
    return coverage_gaps.join(log_counts, severity_key, "left").select(
        *severity_key,
        null_to_zero("lines").alias("lines_logged"),
        when(isnull("is_heard"), "no_alert").otherwise("no_recipient").alias("gap"),
    )
