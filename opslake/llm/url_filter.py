"""Judge URLs by site rules and by a list of blocked URLs, with built-in functions only.

The list may be far too large to broadcast. A blocked Bloom filter of bounded size stands in for
it, so that only the possible hits are shuffled into the exact join that removes false positives.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    regexp_replace,
    rtrim,
    sort_array,
    split,
    struct,
    translate,
    when,
)

from opslake.functions import ColumnOrName
from opslake.llm.bloom import MAX_FILTER_BYTES, BloomFilter
from opslake.operators.joins import skew_join
from opslake.operators.nested import with_column_evaluated_once
from opslake.sources.workspace import stage

ALLOW, BLOCK = "allow", "block"
# Query parameters that tell how a visitor came, not which page they get.
_TRACKING_PARAM_PATTERN = r"(?i)^(utm_[a-z]*|gclid|fbclid|msclkid)(=|$)"
_LETTERS = "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class SiteRule:
    """A verdict for a host and all its subdomains, where the path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {self.verdict!r}")

    @property
    def name(self) -> str:
        return self.host + self.path


def extract_host(url: ColumnOrName) -> Column:
    """What follows the first `://` up to `/`, `?` or `#`, with A to Z lower-cased; else empty."""
    written = regexp_extract(coalesce(url, lit("")), r"://([^/?#]*)", 1)
    return translate(written, _LETTERS.upper(), _LETTERS)


def extract_path(url: ColumnOrName) -> Column:
    """What follows the host up to `?` or `#`; empty without `://`."""
    return regexp_extract(coalesce(url, lit("")), r"://[^/?#]*([^?#]*)", 1)


def canonical_url(url: ColumnOrName) -> Column:
    """One spelling for the URLs of a page; null for a text without a host.

    It leaves out the scheme, credentials, `www.`, a default port, doubled and trailing slashes,
    tracking parameters and the fragment, and sorts the other parameters.
    """
    host = regexp_replace(extract_host(url), r"^(.*@)?(www\.)?|\.?(:80|:443)?\z", "")
    path = regexp_replace(extract_path(url), r"/\.?(?=/|\z)", "")
    query = regexp_extract(url, r"://[^?#]*\??([^#]*)", 1)
    wanted = F.filter(
        split(query, "&"),
        lambda entry: (entry != "") & ~entry.rlike(_TRACKING_PARAM_PATTERN),
    )
    parameters = array_join(sort_array(wanted), "&")
    whole = rtrim(concat(host, path, lit("?"), parameters), lit("?"))
    return when(extract_host(url) != "", whole)


def _longest_matching_rule(
    host: Column, path: Column, rules: Sequence[SiteRule]
) -> Column:
    """The `name` and `verdict` of the longest rule that fits; among equals, one that blocks."""
    fitting = [
        when(
            concat(lit("."), host).endswith(f".{rule.host.lower()}")
            & path.startswith(rule.path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.name), rule.verdict == ALLOW)
        )
    ]
    return coalesce(*fitting, lit(None).cast("struct<name: string, verdict: string>"))


@dataclass(frozen=True)
class Blocklist:
    """Distinct canonical URLs, and their Bloom filter."""

    urls: DataFrame
    bloom: BloomFilter


def build_blocklist(
    listed: DataFrame, url: str = "url", max_filter_bytes: int = MAX_FILTER_BYTES
) -> Blocklist:
    """Prepare a list of URLs of any length for `judge_urls`. Entries without a host are ignored."""
    canonical = with_column_evaluated_once(
        listed.select(url), "canonical_url", canonical_url(url)
    )
    urls = stage(canonical.select("canonical_url").dropna().distinct())
    return Blocklist(urls, BloomFilter.of(urls, "canonical_url", max_filter_bytes))


def classify_urls(
    rows: DataFrame,
    blocklist: Blocklist,
    rules: Sequence[SiteRule] = (),
    url: str = "url",
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict`, `canonical_url` and `listed`.

    The longest of the few hand-written `rules` that fits decides; without one, a URL is blocked if
    it is listed. A null URL, or one without `://`, has an empty host and path and is allowed. Every
    row comes back once, repeated rows too, and no rows give no rows. Columns with the names above
    are replaced.
    """
    carried = rows.select(struct("*").alias("row"), col(url).alias("url"))
    probed = blocklist.bloom.with_possible_hit(
        with_column_evaluated_once(carried, "canonical_url", canonical_url("url"))
    )
    exact = blocklist.urls.withColumn("listed", lit(True)).hint("shuffle_hash")
    checked = skew_join(
        probed.filter("possible_hit"), exact, ["canonical_url"], "left"
    ).unionByName(probed.filter(~col("possible_hit")), allowMissingColumns=True)
    ruled = checked.withColumns(
        {"host": extract_host("url"), "path": extract_path("url")}
    ).withColumn("rule", _longest_matching_rule(col("host"), col("path"), rules))
    is_listed = col("listed").isNotNull()
    added = {
        "host": col("host"),
        "path": col("path"),
        "rule": col("rule.name"),
        "verdict": coalesce("rule.verdict", when(is_listed, BLOCK).otherwise(ALLOW)),
        "canonical_url": col("canonical_url"),
        "listed": is_listed,
    }
    return ruled.select(
        *(
            col("row")[name].alias(name)
            for name in rows.columns
            if name.lower() not in added
        ),
        *(column.alias(name) for name, column in added.items()),
    )
