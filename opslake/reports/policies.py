"""Find databases and objects that violate configuration or naming policies."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from opslake.functions.numbers import has_bit
from opslake.functions.text import starts_with_ignore_case, isin_ignore_case
from opslake.operators.joins import skew_join
from opslake.reports.catalog import is_user_database
from opslake.sources.schemas import DATABASE_KEY, OBJECT, SERVER_KEY

# Version 8 exposes database options only through the `status` bitmask.
OLD_PRODUCT_VERSION = "8"
AUTO_SHRINK_BIT = 4194304
OFFLINE_BIT = 512


def autoshrink_violations(databases: DataFrame, servers: DataFrame) -> DataFrame:
    """Return online user databases with auto-shrink enabled and the detection rule that matched."""
    versions = servers.select(*SERVER_KEY, "product_version")
    has_catalog_flags = ~col("product_version").startswith(OLD_PRODUCT_VERSION)
    flag_violation = (col("is_auto_shrink_on") == 1) & isin_ignore_case(
        "state_desc", "ONLINE"
    )
    bitmask_violation = has_bit("status", AUTO_SHRINK_BIT) & ~has_bit(
        "status", OFFLINE_BIT
    )
    candidates = databases.filter(
        is_user_database() & (flag_violation | bitmask_violation)
    )
    return (
        skew_join(candidates, versions, SERVER_KEY, "left")
        .filter(when(has_catalog_flags, flag_violation).otherwise(bitmask_violation))
        .select(
            *DATABASE_KEY,
            col("name").alias("database_name"),
            "product_version",
            when(has_catalog_flags, "catalog_flag")
            .otherwise("status_bits")
            .alias("rule"),
        )
    )


def naming_violations(objects: DataFrame, object_type: str, prefix: str) -> DataFrame:
    """Return user objects of `object_type` whose names lack the literal `prefix`, ignoring case."""
    user_objects = objects.filter(
        (col("type") == object_type) & (col("is_ms_shipped") == 0)
    )
    violations = user_objects.filter(~starts_with_ignore_case("name", prefix))
    return violations.select(*OBJECT, col("name").alias("object_name"))
