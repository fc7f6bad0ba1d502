"""Defaults for the built-in jobs: reporting dates and settings for the people table.

Job dates are either absolute timestamps or offsets from the reporting time. That time comes from
the session config `spark.opslake.now`, so no job reads the system clock and runs are reproducible.
"""

import inspect
import logging
from collections.abc import Callable
from datetime import datetime, timedelta
from functools import wraps
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from opslake.operators.constraints import INT32_RANGE, ColumnRule

logger = logging.getLogger(__name__)

TimeSpec = datetime | timedelta

NOW_CONFIG_KEY = "spark.opslake.now"
SAMPLE_EXPORT_TIME = datetime(2025, 3, 16)

WEEK = timedelta(days=7)
NOW = timedelta()
WEEK_AGO = NOW - WEEK
HALF_DAY_AGO = NOW - timedelta(hours=12)
HISTORY_CUTOFF = NOW - timedelta(days=30)


def get_reporting_time(spark: SparkSession) -> datetime:
    """Return the session's reporting time in UTC. If unset, warn and use `SAMPLE_EXPORT_TIME`."""
    if configured_time := spark.conf.get(NOW_CONFIG_KEY, None):
        return datetime.fromisoformat(configured_time)
    logger.warning(
        "%s is not set; using the samples' date, %s", NOW_CONFIG_KEY, SAMPLE_EXPORT_TIME
    )
    return SAMPLE_EXPORT_TIME


def with_moments(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to resolve relative `TimeSpec` arguments against the reporting time."""
    signature = inspect.signature(job)

    @wraps(job)
    def wrapper(spark: SparkSession, *args: Any, **kwargs: Any) -> DataFrame:
        bound = signature.bind(spark, *args, **kwargs)
        bound.apply_defaults()
        for name, value in bound.arguments.items():
            if signature.parameters[name].annotation is TimeSpec and isinstance(
                value, timedelta
            ):
                bound.arguments[name] = get_reporting_time(spark) + value
        return job(*bound.args, **bound.kwargs)

    return wrapper


# Sites that host the people table; the first is the replication publisher.
SITES = ("central", "east", "north", "west")
PUBLISHER, SUBSCRIBERS = SITES[0], SITES[1:]

# Last name replacements applied by the sample bulk update.
RENAMED_LAST_NAMES = {
    "Dremmick": "RENAMED_A",
    "Oskarel": "RENAMED_B",
    "Varnholt": "RENAMED_C",
}

# Small sample updates and deletes, each filtered by a predicate, an id range, or both.
SMALL_EDITS = {
    "rename_one_person": {
        "assignments": {"lname": "'RENAMED'"},
        "where": (
            "lower(lname) = 'dremmick' AND lower(fname) = 'orsk' AND lower(city) = 'port veldrin'"
        ),
    },
    "clear_one_phone": {"assignments": {"phone": "NULL"}, "keys": (100, 100)},
    "renumber_range": {
        "assignments": {"people_id": "people_id + 5000000"},
        "keys": (29_740_284, 30_250_000),
    },
    "delete_range": {"delete": True, "keys": (35_000_000, 36_250_000)},
    "delete_negative_ids": {"delete": True, "keys": (None, -1)},
}

# Primary key and column constraints that the people table is expected to satisfy.
PEOPLE_KEY = ("people_id",)
PEOPLE_RULES = (
    ColumnRule("people_id", required=True, value_range=INT32_RANGE),
    ColumnRule("fname", max_length=20),
    ColumnRule("lname", max_length=20),
    ColumnRule("address1", max_length=100),
    ColumnRule("city", max_length=50),
    ColumnRule("state", max_length=50),
    ColumnRule("zip", max_length=10),
    ColumnRule("country", max_length=50),
    ColumnRule("phone", max_length=20),
)
