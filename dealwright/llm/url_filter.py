"""Filter URLs against lists of any size using a blocked Bloom filter and an exact hash join.

Lists contain exact URLs to block and rules matching a host, its subdomains and a path prefix. Both
are normalized to string keys. Each URL is expanded into a few lookup keys, and the Bloom filter
discards nearly all unlisted keys before the join with the list.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealwright.functions.expressions import alias_columns
from dealwright.llm.bloom import BloomFilter
from dealwright.llm.tables import materialize_compressed
from dealwright.llm.text import lower_ascii
from dealwright.primitives.frames import attach, fits_broadcast

# Maximum host length allowed by DNS, and maximum length of a rule's path prefix.
MAX_HOST_LENGTH = 253
MAX_RULE_PATH_LENGTH = 2048

# Tracking query parameters, which do not affect page content.
_TRACKING_PARAM_PATTERN = "(?i)^(utm_[a-z]+|fbclid|gclid|msclkid)(=|$)"
_URL_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, between the first ``://`` and ``/``, ``?`` or ``#``."""
    return lower_ascii(_extract_url_part(url, 1))


def url_path(url: Column) -> Column:
    """Extract the path, between the host and ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def canonical_url(url: Column) -> Column:
    """Normalize a URL so that equivalent addresses compare equal.

    Strips the scheme, user info, ``www.``, default port, trailing slash, fragment and tracking
    parameters, and sorts the remaining query parameters.
    """
    host = F.regexp_replace(url_host(url), r"^(.*@)?(www\.)?|\.?(:80|:443)?\z", "")
    path = F.regexp_replace(url_path(url), r"/\z", "")
    parameters = F.filter(
        F.split(_extract_url_part(url, 3), "&"),
        lambda p: (p != "") & ~p.rlike(_TRACKING_PARAM_PATTERN),
    )
    query = F.nullif(F.array_join(F.sort_array(parameters), "&"), F.lit(""))
    return F.concat_ws("?", F.concat(host, path), query)


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    blocked_urls: DataFrame | None = None,
    bits_per_entry: float = 16,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``listed`` for each page.

    ``pages`` has ``page_id`` and ``url``. ``rules`` has ``host``, ``path`` (starting with ``/``)
    and ``verdict`` (``allow`` or ``block``). The longest matching rule applies, and ties resolve
    to ``block``. If no rule matches, a page is blocked if it is ``listed`` as a ``url`` in
    ``blocked_urls``, and allowed otherwise. A URL that is null or lacks ``://`` has an empty host
    and path, and is allowed. Rule and blocklist rows with nulls are ignored. Duplicate pages are
    preserved.
    """
    rules = materialize_compressed(_normalize_rules(rules))
    entries = rules.select(
        *alias_columns(entry="concat(host, path)", is_rule="true"), "verdict"
    )
    if blocked_urls is not None:
        exact_keys = (
            blocked_urls.filter(url_host(F.col("url")) != "")
            .select(_exact_url_key())
            .distinct()
        )
        entries = materialize_compressed(
            entries.union(exact_keys.select("*", F.lit(False), F.lit("block")))
        )

    urls = pages.select(
        "page_id",
        "url",
        *alias_columns(host=url_host(F.col("url")), path=url_path(F.col("url"))),
    )
    lookup_keys = urls.select("url", F.explode(_url_lookup_keys(rules)).alias("entry"))
    candidates = BloomFilter.of(entries, "entry", bits_per_entry).possible(lookup_keys)
    longest_match = "max(if(is_rule, struct(length(entry), verdict, entry), NULL))"
    matches = (
        candidates.join(
            entries if fits_broadcast(entries) else entries.hint("shuffle_hash"),
            "entry",
        )
        .groupBy("url")
        .agg(*alias_columns(decisive=longest_match, listed="bool_or(NOT is_rule)"))
    )
    return attach(urls, materialize_compressed(matches), "url").select(
        "page_id",
        "host",
        "path",
        *alias_columns(
            rule="decisive.entry",
            verdict="coalesce(decisive.verdict, if(listed, 'block', 'allow'))",
            listed="coalesce(listed, false)",
        ),
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL_PATTERN, group), F.lit(""))


def _exact_url_key() -> Column:
    """Build the exact-match key. No host contains ``#``, so the prefix avoids rule collisions."""
    return F.concat(F.lit("#"), canonical_url(F.col("url")))


def _normalize_rules(rules: DataFrame) -> DataFrame:
    is_valid = F.expr(
        f"host RLIKE '^[^/?#]{{1,{MAX_HOST_LENGTH}}}$' AND startswith(path, '/')"
        f" AND length(path) <= {MAX_RULE_PATH_LENGTH} AND verdict IN ('allow', 'block')"
    )
    validation_error = F.raise_error(
        F.concat_ws(" ", F.lit("Not a URL rule:"), "verdict", "host", "path")
    )
    return (
        rules.select(lower_ascii(F.col("host")).alias("host"), "path", "verdict")
        .dropna()
        .groupBy("host", "path")
        .agg(
            F.max(F.when(is_valid, F.col("verdict")).otherwise(validation_error)).alias(
                "verdict"
            )
        )
    )


def _url_lookup_keys(rules: DataFrame) -> Column:
    """Build a URL's lookup keys: its exact-match key and its host suffix and path prefix pairs.

    Only suffix and prefix lengths that occur in the rules are generated. The rule length limits
    bound the number of distinct lengths, regardless of the number of rules.
    """
    label_counts, path_lengths = rules.selectExpr(
        "collect_set(size(split(host, '[.]')))", "collect_set(length(path))"
    ).first()
    host_suffixes = F.transform(
        F.lit(label_counts).cast("array<int>"),
        lambda count: F.call_function(
            "substring_index", F.col("host"), F.lit("."), -count
        ),
    )
    prefix_lengths = F.filter(
        F.lit(path_lengths).cast("array<int>"), lambda n: n <= F.length("path")
    )
    rule_keys = F.transform(
        F.array_distinct(host_suffixes),
        lambda host: F.transform(
            prefix_lengths, lambda n: F.concat(host, F.left("path", n))
        ),
    )
    return F.array_append(F.flatten(rule_keys), _exact_url_key())
