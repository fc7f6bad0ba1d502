"""Reports on server logins, login migration scripts and orphaned database users."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count_distinct,
    create_map,
    format_string,
    isnotnull,
    isnull,
    lit,
    lower,
    when,
)

from opslake.functions.numbers import null_to_zero
from opslake.functions.text import bracketed, concat_text, hex_literal, isin_ignore_case
from opslake.operators.joins import skew_join
from opslake.reports.catalog import explode_database_entries, explode_server_entries
from opslake.reports.replicas import (
    SHIPPED_DATABASE_KEY,
    with_shipping_primary_keys,
    get_standby_databases,
)
from opslake.sources.schemas import DATABASE_KEY, SERVER_KEY

# Principal type codes shared by logins and database users.
OWN_LOGIN, DOMAIN_USER, DOMAIN_GROUP = ACCOUNT_TYPES = ("S", "U", "G")
ADMINISTRATOR = "sa"
# Security identifier (SID) of built-in users that intentionally have no login.
NO_LOGIN_SID = b"\x00"


def login_inventory(servers: DataFrame, databases: DataFrame) -> DataFrame:
    """List each login with its account type, SID and number of mapped databases."""
    logins = explode_server_entries(servers, "logins").filter(
        col("type").isin(*ACCOUNT_TYPES)
    )
    users = explode_database_entries(databases, "principals")
    database_counts = users.groupBy(*SERVER_KEY, "sid").agg(
        count_distinct("database_id").alias("databases")
    )
    return logins.join(database_counts, [*SERVER_KEY, "sid"], "left").select(
        *SERVER_KEY,
        col("name").alias("login_name"),
        col("type_desc").alias("account_type"),
        "is_disabled",
        hex_literal("sid").alias("sid"),
        null_to_zero("databases").alias("mapped_databases"),
    )


def login_scripts(servers: DataFrame, login_name: str | None = None) -> DataFrame:
    """Generate a CREATE LOGIN script for each login, preserving its SID and password hash.

    The built-in administrator is included only when requested through `login_name`.
    """
    quoted_name = bracketed("name")
    database_clause = concat_text(
        "DEFAULT_DATABASE = [", col("default_database_name"), "]"
    )

    def format_binary(column: str) -> Column:
        return coalesce(hex_literal(column), lit("0x"))

    def format_option(option: str, flag_column: str) -> Column:
        setting = when(col(flag_column) == 1, "ON").when(col(flag_column) == 0, "OFF")
        return coalesce(concat_text(f", {option} = ", setting), lit(""))

    password_clause = concat_text(
        format_string(
            "WITH PASSWORD = %s HASHED, SID = %s, ",
            format_binary("password_hash"),
            format_binary("sid"),
        ),
        database_clause,
        format_option("CHECK_POLICY", "is_policy_checked"),
        format_option("CHECK_EXPIRATION", "is_expiration_checked"),
    )
    auth_clause = when(col("type") == OWN_LOGIN, password_clause).otherwise(
        concat_text("FROM WINDOWS WITH ", database_clause)
    )
    connect_action = when(col("denylogin") == 1, "DENY").when(
        col("hasaccess") == 0, "REVOKE"
    )
    script = concat_ws(
        "; ",
        concat_text("CREATE LOGIN ", quoted_name, " ", auth_clause),
        concat_text(connect_action, " CONNECT SQL TO ", quoted_name),
        when(
            col("is_disabled") == 1,
            concat_text("ALTER LOGIN ", quoted_name, " DISABLE"),
        ),
    )
    name_filter = (
        ~isin_ignore_case("name", ADMINISTRATOR)
        if login_name is None
        else isin_ignore_case("name", login_name)
    )
    logins = explode_server_entries(servers, "logins").filter(
        col("type").isin(*ACCOUNT_TYPES) & name_filter
    )
    return logins.select(
        *SERVER_KEY,
        col("name").alias("login_name"),
        when(isnotnull("default_database_name"), script).alias("script"),
    )


def _needs_login() -> Column:
    return (col("type") == OWN_LOGIN) & (col("sid") != lit(NO_LOGIN_SID))


def _get_distinct_login_sids(servers: DataFrame) -> DataFrame:
    """Return the distinct login SIDs per server, with a `has_login` flag."""
    sids = (
        explode_server_entries(servers, "logins").select(*SERVER_KEY, "sid").distinct()
    )
    return sids.withColumn("has_login", lit(True))


def _get_sql_logins(servers: DataFrame) -> DataFrame:
    logins = explode_server_entries(servers, "logins").filter(col("type") == OWN_LOGIN)
    return logins.select(*SERVER_KEY, lower("name").alias("login"), "sid")


def find_orphans(principals: DataFrame, servers: DataFrame) -> DataFrame:
    """Filter exploded principals to those that require a login but have none on their server."""
    users = principals.filter(_needs_login())
    return skew_join(
        users, _get_distinct_login_sids(servers), [*SERVER_KEY, "sid"], "anti"
    )


def orphaned_users(databases: DataFrame, servers: DataFrame) -> DataFrame:
    """Return database users whose SID matches no login on their server."""
    return find_orphans(
        explode_database_entries(databases, "principals"), servers
    ).select(
        *DATABASE_KEY,
        "database_name",
        "principal_id",
        col("name").alias("user_name"),
        hex_literal("sid").alias("user_sid"),
    )


def remap_orphaned_principals(
    databases: DataFrame,
    servers: DataFrame,
    logins_by_user: Mapping[str, str] | None = None,
) -> DataFrame:
    """Explode all principals and remap each orphan's `sid` when exactly one login matches.

    Orphans are matched through `logins_by_user`, falling back to the login with the same name.
    `outcome` (remapped, no_login or ambiguous) and `old_sid` are populated for orphans only.
    """
    map_literals = [
        lit(name.lower()) for pair in (logins_by_user or {}).items() for name in pair
    ]
    login_override = create_map(*map_literals).cast("map<string, string>")[
        lower("name")
    ]
    principals = explode_database_entries(databases, "principals")
    candidates = (
        _get_sql_logins(servers)
        .groupBy(*SERVER_KEY, "login")
        .agg(F.min("sid").alias("lowest_sid"), F.max("sid").alias("highest_sid"))
    )
    joined = skew_join(
        principals, _get_distinct_login_sids(servers), [*SERVER_KEY, "sid"], "left"
    )
    is_orphan = _needs_login() & isnull("has_login")
    joined = joined.withColumn("login", coalesce(login_override, lower("name")))
    is_unique = col("lowest_sid") == col("highest_sid")
    outcome = (
        when(is_unique, "remapped").when(~is_unique, "ambiguous").otherwise("no_login")
    )
    remap_columns = {
        "outcome": when(is_orphan, outcome),
        "old_sid": when(is_orphan, col("sid")),
        "sid": when(is_orphan & is_unique, col("lowest_sid")).otherwise(col("sid")),
    }
    remapped = skew_join(
        joined, candidates, [*SERVER_KEY, "login"], "left"
    ).withColumns(remap_columns)
    return remapped.select(*principals.columns, "outcome", "old_sid")


def remap_report(remapped_principals: DataFrame) -> DataFrame:
    """Report the outcome for each orphan in the output of `remap_orphaned_principals`."""
    return remapped_principals.filter(isnotnull("outcome")).select(
        *DATABASE_KEY,
        "principal_id",
        col("name").alias("user_name"),
        "outcome",
        hex_literal("old_sid").alias("old_sid"),
        hex_literal("sid").alias("new_sid"),
    )


def failover_orphans(databases: DataFrame, servers: DataFrame) -> DataFrame:
    """Find users of log-shipped databases with no login on the standby and suggest a remedy."""
    users = explode_database_entries(databases, "principals").filter(_needs_login())
    users = with_shipping_primary_keys(users, "database_name").withColumn(
        "login", lower("name")
    )
    users = skew_join(
        users, _get_distinct_login_sids(servers), [*SERVER_KEY, "sid"], "left"
    ).drop(*SERVER_KEY)
    standby_users = skew_join(
        get_standby_databases(databases), users, SHIPPED_DATABASE_KEY
    )
    orphans = find_orphans(
        standby_users.withColumn("server_name", col("secondary_server")), servers
    )
    login_names = _get_sql_logins(servers).select(
        *SERVER_KEY, "login", lit(True).alias("has_namesake")
    )
    remedy = (
        when(col("has_namesake"), "remap")
        .when(col("has_login"), "transfer_login")
        .otherwise("no_login")
    )
    return skew_join(
        orphans, login_names.distinct(), [*SERVER_KEY, "login"], "left"
    ).select(
        "primary_server",
        "primary_database",
        "secondary_server",
        "secondary_database",
        col("name").alias("user_name"),
        hex_literal("sid").alias("user_sid"),
        remedy.alias("remedy"),
    )
