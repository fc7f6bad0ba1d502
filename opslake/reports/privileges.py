"""Compare users' table permissions with the usage recorded in traces."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lower, regexp_extract, upper, when

from opslake.functions.numbers import null_to_zero
from opslake.operators.joins import skew_join
from opslake.reports.catalog import (
    explode_database_entries,
    is_user_table,
    explode_server_entries,
)
from opslake.reports.logins import ACCOUNT_TYPES
from opslake.reports.permissions import effective_permissions
from opslake.reports.traces import STATEMENT_CLASSES
from opslake.sources.schemas import DATABASE_KEY, OBJECT, SERVER_KEY

DATA_PERMISSIONS = ("SELECT", "INSERT", "UPDATE", "DELETE")
OWNER_PRINCIPAL_ID = 1
ACCESS_KEY = (*OBJECT, "principal_id", "permission_name")
_FIRST_WORD_PATTERN = r"^(?:\s++|--[^\r\n]*+)*+(\w++)"


def _aggregate_login_usage(trace: DataFrame) -> DataFrame:
    """Aggregate usage count and last use by object, `login` and permission (leading SQL keyword)."""
    group_keys = (*OBJECT, "login", "permission_name")
    statement_type = upper(regexp_extract("text_data", _FIRST_WORD_PATTERN, 1))
    return (
        trace.filter(col("event_class").isin(*STATEMENT_CLASSES))
        .withColumns({"login": lower("login_name"), "permission_name": statement_type})
        .filter(col("permission_name").isin(*DATA_PERMISSIONS))
        .select(*group_keys, "row_id", "start_time")
        .distinct()
        .groupBy(*group_keys)
        .agg(count("*").alias("uses"), F.max("start_time").alias("last_used"))
    )


def _map_logins_to_users(servers: DataFrame, databases: DataFrame) -> DataFrame:
    logins = explode_server_entries(servers, "logins").withColumn(
        "login", lower("name")
    )
    users = explode_database_entries(databases, "principals").filter(
        col("type").isin(*ACCOUNT_TYPES)
    )
    matched_users = skew_join(
        users, logins.select(*SERVER_KEY, "sid", "login"), [*SERVER_KEY, "sid"]
    )
    return matched_users.select(*DATABASE_KEY, "login", "principal_id").distinct()


def least_privilege_review(
    trace: DataFrame, servers: DataFrame, databases: DataFrame, objects: DataFrame
) -> DataFrame:
    """Return one `finding` per table, user and data permission that is either held or used.

    The finding is `unused` if the permission is held but never used, `unexplained` if it is used
    but not held, and `needed` otherwise. Database owners need no grants and are excluded.
    """
    tables = objects.filter(is_user_table())
    allowed_permissions = effective_permissions(tables, databases).filter("allowed")
    data_permissions = allowed_permissions.filter(
        col("permission_name").isin(*DATA_PERMISSIONS)
    )
    login_usage = skew_join(
        _aggregate_login_usage(trace), tables.select(*OBJECT), OBJECT, "semi"
    )
    user_usage = skew_join(
        login_usage, _map_logins_to_users(servers, databases), [*DATABASE_KEY, "login"]
    )
    finding = (
        when(count("uses") == 0, "unused")
        .when(count("allowed") == 0, "unexplained")
        .otherwise("needed")
    )
    return (
        data_permissions.unionByName(user_usage, allowMissingColumns=True)
        .filter(col("principal_id") != OWNER_PRINCIPAL_ID)
        .groupBy(*ACCESS_KEY)
        .agg(
            null_to_zero(F.sum("uses")).alias("uses"),
            F.max("last_used").alias("last_used"),
            finding.alias("finding"),
        )
    )
