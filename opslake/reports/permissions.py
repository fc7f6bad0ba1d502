"""Reports on database permissions granted directly or inherited through roles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    explode_outer,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    transform,
    when,
)

from opslake.functions import any_true, is_true
from opslake.functions.lists import flatten_entries
from opslake.functions.text import isin_ignore_case
from opslake.operators.graphs import reachable
from opslake.operators.joins import fan_out_join, skew_join
from opslake.operators.nested import unnest, with_column_evaluated_once
from opslake.reports.catalog import explode_database_entries, explode_server_entries
from opslake.reports.logins import ACCOUNT_TYPES, DOMAIN_USER, OWN_LOGIN
from opslake.sources.schemas import DATABASE_KEY, OBJECT, SERVER_KEY
from opslake.sources.workspace import stage

PUBLIC_ROLE = "public"
PUBLIC_PRINCIPAL_ID = 0
GRANTING_STATES = ("GRANT", "GRANT_WITH_GRANT_OPTION")
# Report labels for each user type and for the public role.
OWN_USER_LABEL = "SQL User"
DOMAIN_USER_LABEL = "Windows User"
EVERYONE_LABEL = "{All Users}"

_USER_COLUMNS = ("user_name", "user_type", "database_user_name")
_GRANT_COLUMNS = (
    "permission_name",
    "permission_state",
    "object_type",
    "object_name",
    "column_name",
)
# Sentinel precedence values that sort below any 32-bit sequence number.
_CATALOG_STATE = -(2**33)
_UNNUMBERED_STATEMENT = -(2**32)


def permission_report(
    databases: DataFrame, objects: DataFrame, servers: DataFrame
) -> DataFrame:
    """List permissions held directly, through direct role membership or through the public role."""
    user_grantees = _get_user_grantees(databases, servers)
    user_grants = fan_out_join(
        user_grantees, _extract_grants(objects), [*DATABASE_KEY, "grantee"]
    )
    sort_columns = (
        "user_name",
        "object_name",
        "column_name",
        "permission_name",
        "permission_state",
    )
    return (
        user_grants.filter(isnull("is_everyone") | (col("is_ms_shipped") == 0))
        .select(*DATABASE_KEY, *_USER_COLUMNS, "role", *_GRANT_COLUMNS)
        .distinct()
        .orderBy(*DATABASE_KEY, *sort_columns, "object_type")
    )


def _get_user_grantees(databases: DataFrame, servers: DataFrame) -> DataFrame:
    """Map each user to itself and its direct roles as `grantee`, plus an all-users row for public."""
    principals = explode_database_entries(databases, "principals")
    logins = explode_server_entries(servers, "logins").select(
        *SERVER_KEY, "sid", col("name").alias("login")
    )
    is_sql_user = col("type") == OWN_LOGIN
    is_domain_user = col("type") == DOMAIN_USER
    domain_sids = principals.withColumn("sid", when(is_domain_user, col("sid")))
    users = skew_join(domain_sids, logins, [*SERVER_KEY, "sid"], "left").select(
        *DATABASE_KEY,
        col("principal_id").alias("member_principal_id"),
        when(is_sql_user, col("name"))
        .when(is_domain_user, col("login"))
        .alias("user_name"),
        when(is_sql_user, OWN_USER_LABEL)
        .when(is_domain_user, DOMAIN_USER_LABEL)
        .alias("user_type"),
        col("name").alias("database_user_name"),
    )
    roles = principals.select(
        *DATABASE_KEY,
        col("principal_id").alias("grantee"),
        col("name").alias("role"),
        "type",
    )
    accounts = users.filter(isnotnull("user_type"))
    direct_grantees = accounts.withColumnRenamed("member_principal_id", "grantee")
    role_grantees = (
        explode_database_entries(databases, "role_members")
        .withColumnRenamed("role_principal_id", "grantee")
        .join(roles, [*DATABASE_KEY, "grantee"])
        .join(users, [*DATABASE_KEY, "member_principal_id"])
    )
    public_grantees = roles.filter(
        (col("type") == "R") & (col("role") == PUBLIC_ROLE)
    ).withColumns(
        {"is_everyone": lit(True), **dict.fromkeys(_USER_COLUMNS, lit(EVERYONE_LABEL))}
    )
    explicit_grantees = direct_grantees.unionByName(
        role_grantees, allowMissingColumns=True
    )
    user_grantees = explicit_grantees.unionByName(
        public_grantees, allowMissingColumns=True
    )
    return stage(
        user_grantees.select(
            *DATABASE_KEY, "grantee", *_USER_COLUMNS, "role", "is_everyone"
        )
    )


def _extract_grants(objects: DataFrame) -> DataFrame:
    target_columns = F.filter(
        "table_columns",
        lambda column: column["column_id"] == col("permission.minor_id"),
    )
    permissions = unnest(objects, "permissions", "permission")
    return permissions.select(
        *DATABASE_KEY,
        col("permission.grantee_principal_id").alias("grantee"),
        "permission.permission_name",
        col("permission.state_desc").alias("permission_state"),
        col("type_desc").alias("object_type"),
        col("name").alias("object_name"),
        explode_outer(target_columns["name"]).alias("column_name"),
        "is_ms_shipped",
    )


def _build_role_graphs(
    databases: DataFrame, memberships: Column, source_field: str, target_field: str
) -> DataFrame:
    edges = F.filter(
        transform(
            memberships,
            lambda edge: struct(
                edge[source_field].alias("source"), edge[target_field].alias("target")
            ),
        ),
        lambda edge: edge["source"].isNotNull() & edge["target"].isNotNull(),
    )
    return with_column_evaluated_once(databases, "links", edges).select(
        *DATABASE_KEY, "links"
    )


def role_membership(databases: DataFrame, role: str | None = None) -> DataFrame:
    """List the transitive members of all roles, or only `role`. Direct members have depth 1."""
    id_fields = ("role_principal_id", "member_principal_id")
    referenced_ids = concat(*(col("role_members")[field] for field in id_fields))
    unknown_ids = array_except(referenced_ids, "principals.principal_id")
    with_unknown_ids = with_column_evaluated_once(databases, "unknown", unknown_ids)

    def has_known_principals(edge: Column) -> Column:
        return ~is_true(
            any_true(array_contains("unknown", edge[field]) for field in id_fields)
        )

    graphs = _build_role_graphs(
        with_unknown_ids, F.filter("role_members", has_known_principals), *id_fields
    )
    principals = explode_database_entries(databases, "principals")
    principal_names = principals.groupBy(*DATABASE_KEY, "principal_id").agg(
        F.min("name")
    )
    roles = principal_names.toDF(*DATABASE_KEY, "source", "role_name")
    if role is not None:
        roles = roles.filter(isin_ignore_case("role_name", role))
    paths = skew_join(reachable(graphs, DATABASE_KEY), roles, [*DATABASE_KEY, "source"])
    members = principal_names.toDF(*DATABASE_KEY, "target", "member_name")
    return skew_join(paths, members, [*DATABASE_KEY, "target"]).select(
        *DATABASE_KEY,
        col("source").alias("role_principal_id"),
        col("target").alias("member_principal_id"),
        "role_name",
        "member_name",
        "depth",
    )


def effective_permissions(objects: DataFrame, databases: DataFrame) -> DataFrame:
    """Resolve effective permissions per user and object. A DENY via any role overrides all grants."""
    user_permissions = skew_join(
        _get_latest_permission_states(objects),
        _get_transitive_grantees(databases),
        [*DATABASE_KEY, "grantee"],
    )
    return (
        user_permissions.groupBy(*OBJECT, "principal_id", "permission_name")
        .agg(
            count_if("grants").alias("granted_by"),
            count_if("denies").alias("denied_by"),
        )
        .withColumn("allowed", col("denied_by") == 0)
    )


def _get_latest_permission_states(objects: DataFrame) -> DataFrame:
    """Return each grantee's grant and deny states after applying the grant log to the catalog."""

    def build_entry(
        grantee: Column, permission_name: Column, state: Column, precedence: Column
    ) -> Column:
        return struct(
            grantee.alias("grantee"),
            permission_name.alias("permission_name"),
            state.alias("state"),
            precedence.cast("long").alias("precedence"),
        )

    def build_catalog_entry(permission: Column) -> Column:
        return build_entry(
            permission.grantee_principal_id,
            permission.permission_name,
            permission.state_desc,
            lit(_CATALOG_STATE),
        )

    def build_log_entry(statement: Column) -> Column:
        precedence = coalesce(statement.seq, lit(_UNNUMBERED_STATEMENT))
        return build_entry(
            statement.principal_id,
            statement.permission_name,
            statement.action,
            precedence,
        )

    def has_latest_state(*states: str) -> Column:
        max_state_precedence = F.max(
            when(col("state").isin(*states), col("precedence"))
        )
        return is_true(max_state_precedence == F.max("precedence"))

    object_permissions = F.filter(
        "permissions", lambda permission: permission.minor_id == 0
    )
    history = array(
        transform(object_permissions, build_catalog_entry),
        transform("grant_log", build_log_entry),
    )
    return (
        objects.select(*OBJECT, inline(flatten_entries(history)))
        .dropna(subset=["grantee", "permission_name"])
        .groupBy(*OBJECT, "grantee", "permission_name")
        .agg(
            has_latest_state(*GRANTING_STATES).alias("grants"),
            has_latest_state("DENY").alias("denies"),
        )
        .filter(col("grants") | col("denies"))
    )


def _get_transitive_grantees(databases: DataFrame) -> DataFrame:
    """Map each user to every applicable `grantee`: itself, public and its direct or nested roles."""
    users = explode_database_entries(databases, "principals").filter(
        col("type").isin(*ACCOUNT_TYPES)
    )
    users = users.select(*DATABASE_KEY, "principal_id").dropna()
    graphs = _build_role_graphs(
        databases, col("role_members"), "member_principal_id", "role_principal_id"
    )
    roles = reachable(graphs, DATABASE_KEY).withColumnRenamed("source", "principal_id")
    grantee_ids = array("principal_id", lit(PUBLIC_PRINCIPAL_ID), "target")
    return (
        users.join(roles, [*DATABASE_KEY, "principal_id"], "left")
        .select(*DATABASE_KEY, "principal_id", explode(grantee_ids).alias("grantee"))
        .distinct()
    )
