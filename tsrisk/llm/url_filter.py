"""Filter web pages for the corpus by applying a small set of site rules, then a URL blocklist of any size."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tsrisk.errors import InvalidSettingError
from tsrisk.functions.columns import evaluate_once, unique_column_name
from tsrisk.llm.bloom import MAX_BLOCKS, bloom_left_join
from tsrisk.llm.columns import ascii_lower
from tsrisk.storage import materialise

# Captures the host, path and query after the first "://".
URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Query parameters that only identify the traffic source.
TRACKING_PARAMETER_PATTERN = r"^(utm_[a-z]+|gclid|fbclid|msclkid|ref)(=|\z)"


@dataclass(frozen=True)
class SiteRule:
    """Allow or block rule for a `path` prefix on `host` and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in ("allow", "block"):
            raise InvalidSettingError(
                f"A rule's verdict is allow or block, not {self.verdict}."
            )

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def url_host(url: Column) -> Column:
    """Extract the part between the first `://` and the next `/`, `?` or `#`, with A-Z lowercased. Empty if absent."""
    return ascii_lower(_extract_url_part(url, 1))


def url_path(url: Column) -> Column:
    return _extract_url_part(url, 2)


def canonical_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Strips the scheme, user info, leading `www.`, default port, trailing host dot, trailing slashes, fragment and
    tracking parameters, and sorts the remaining query parameters.
    """
    host = F.regexp_replace(url_host(url), r"^(?s:.*@)?(www\.)?|\.?(:80|:443)?\z", "")
    parameters = F.filter(
        F.split(_extract_url_part(url, 3), "&"),
        lambda param: (param != "") & ~param.rlike(TRACKING_PARAMETER_PATTERN),
    )
    query = F.array_join(F.sort_array(parameters), "&")
    normalised_url = F.concat(
        F.nullif(host, F.lit("")), F.rtrim(url_path(url), F.lit("/")), F.lit("?"), query
    )
    return F.regexp_replace(normalised_url, r"\?\z", "")


def filter_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[SiteRule] = (),
    max_blocks: int = MAX_BLOCKS,
) -> DataFrame:
    """Classify each page by `url`, adding `host`, `path`, `canonical_url`, `listed`, `rule` and `verdict`.

    The longest matching rule takes precedence, and block rules win ties. If no rule matches, a page is blocked when its
    canonical URL matches that of a `url` in `blocklist`. A URL that is null or lacks `://` gets an empty host and path
    and is allowed; as a blocklist entry it matches nothing. The blocklist is deduplicated; duplicate pages are kept.

    A blocked Bloom filter over the blocklist, capped at `max_blocks`, rules out most pages without a shuffle. Only
    candidate matches go through the exact join, which eliminates false positives.
    """
    match_col = unique_column_name(pages, "found")
    blocked_urls = (
        blocklist.select(
            evaluate_once(canonical_url(F.col("url"))).alias("canonical_url")
        )
        .dropna()
        .distinct()
    )
    url = F.col("url")
    host = F.col("host")
    path = F.col("path")
    parsed_df = pages.withColumns({"host": url_host(url), "path": url_path(url)})
    parsed_df = parsed_df.withColumn("canonical_url", evaluate_once(canonical_url(url)))
    joined_df = bloom_left_join(
        parsed_df,
        materialise(blocked_urls.withColumn(match_col, F.lit(True))),
        "canonical_url",
        max_blocks,
    )

    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != "block", rule.name)
    )
    blocklist_verdict = F.when(F.col(match_col), "block").otherwise("allow")
    output_columns = {
        "listed": F.isnotnull(match_col),
        "rule": F.coalesce(
            *(F.when(rule.fits(host, path), rule.name) for rule in sorted_rules),
            F.lit(None).cast("string"),
        ),
        "verdict": F.coalesce(
            *(F.when(rule.fits(host, path), rule.verdict) for rule in sorted_rules),
            blocklist_verdict,
        ),
    }
    return joined_df.withColumns(output_columns).drop(match_col)


def _extract_url_part(url: Column, group_index: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), URL_PARTS_PATTERN, group_index)
