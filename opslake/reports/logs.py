"""Search the servers' logs, message catalogs and outgoing mail."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    lower,
    size,
    struct,
    when,
)

from opslake.functions.text import isin_ignore_case, contains_ignore_case
from opslake.operators.joins import skew_join
from opslake.operators.nested import unnest
from opslake.reports.catalog import explode_server_entries
from opslake.sources.schemas import SERVER_KEY

# Values of the log's `kind` column.
SERVER_LOG = 1
AGENT_LOG = 2
JOB_HISTORY = 3
SHIPPING_ERROR_DETAIL = 4
CURRENT_ARCHIVE = 0
LOG_SHIPPING_CATEGORY = 6
# Inclusive severity range for each message class.
SEVERITY_CLASSES = {"information": (10, 10), "user": (11, 16), "system": (17, 25)}
# Delivery statuses in each mail listing; any other status is classified as "other".
MAIL_LISTINGS = {
    "sent": ("sent",),
    "unsent": ("unsent", "retrying"),
    "failed": ("failed",),
}


def error_log_search(
    log: DataFrame,
    archive: int = CURRENT_ARCHIVE,
    kind: int = SERVER_LOG,
    first_phrase: str | None = None,
    second_phrase: str | None = None,
) -> DataFrame:
    """Search one log archive and kind for lines containing all given phrases, ignoring case."""
    lines = log.filter((col("archive") == archive) & (col("kind") == kind))
    for phrase in (first_phrase, second_phrase):
        if phrase is not None:
            lines = lines.filter(contains_ignore_case("text", phrase))
    return lines.select(
        "line_id", *SERVER_KEY, "ts", "error_number", "severity", "text"
    ).distinct()


def job_error_report(
    log: DataFrame,
    servers: DataFrame,
    phrase: str,
    category_id: int = LOG_SHIPPING_CATEGORY,
) -> DataFrame:
    """Return job history and error-detail lines containing `phrase` for one job category."""
    job_key = lower("job_name").alias("job")
    jobs = explode_server_entries(servers, "jobs").filter(
        col("category_id") == category_id
    )
    source = when(col("kind") == JOB_HISTORY, "history").otherwise("error_detail")
    lines = log.filter(
        col("kind").isin(JOB_HISTORY, SHIPPING_ERROR_DETAIL)
        & contains_ignore_case("text", phrase)
    ).select(
        "line_id",
        *SERVER_KEY,
        "ts",
        source.alias("source"),
        "job_name",
        col("text").alias("message"),
    )
    matched_lines = skew_join(
        lines.select("*", job_key),
        jobs.select(*SERVER_KEY, job_key),
        [*SERVER_KEY, "job"],
        "semi",
    )
    return matched_lines.select(*lines.columns).distinct()


def message_search(servers: DataFrame, phrase: str) -> DataFrame:
    """Return catalog messages containing `phrase`, with their severity class."""
    severity_cases = [
        when(col("severity").between(*bounds), label)
        for label, bounds in SEVERITY_CLASSES.items()
    ]
    messages = explode_server_entries(servers, "messages").filter(
        contains_ignore_case("description", phrase)
    )
    return messages.select(
        *SERVER_KEY,
        "message_id",
        "severity",
        coalesce(*severity_cases).alias("severity_class"),
        "description",
    )


def _classify_mail_status(item: Column) -> Column:
    status_cases = [
        when(isin_ignore_case(item["status"], *statuses), name)
        for name, statuses in MAIL_LISTINGS.items()
    ]
    return when(item.isNotNull(), coalesce(*status_cases, lit("other")))


def mail_status_report(servers: DataFrame, listing: str | None = None) -> DataFrame:
    """List outgoing mail with its status category (`listing`) and the category's per-server count."""

    def build_listing(name: str) -> Column:
        items = F.filter("mail_items", lambda item: _classify_mail_status(item) == name)
        return struct(lit(name).alias("listing"), items.alias("items"))

    listing_names = [*MAIL_LISTINGS, "other"] if listing is None else [listing.lower()]
    listings = servers.select(
        *SERVER_KEY, inline(array(*map(build_listing, listing_names)))
    )
    listings_with_size = listings.withColumn("listing_size", size("items").cast("long"))
    return unnest(listings_with_size, "items", "item").select(
        *SERVER_KEY,
        "item.item_id",
        "item.recipient",
        "item.ts",
        "listing",
        "listing_size",
    )
