"""Rule-based URL filtering that also blocks the aliases of blocked URLs.

Uses only native DataFrame operations, so no Python runs on the executors.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonetrail.llm.stars import star_components
from zonetrail.llm.urls import (
    normalise_url,
    extract_url_aliases,
    extract_host,
    extract_path,
    resolve_url,
)
from zonetrail.operators.skew import salted_join
from zonetrail.sources.scratch import materialise, materialise_and_aggregate

ALLOW, BLOCK = "allow", "block"


def create_rules_df(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a few (verdict, host, path) rules. Load long lists from files."""
    rule_array = F.array(*(F.struct(*map(F.lit, rule)) for rule in rules))
    typed_rules = rule_array.cast(
        "array<struct<verdict: string, host: string, path: string>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(typed_rules))


def classify_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Return each page's ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``blocked_with``.

    A rule (``verdict``, ``host``, ``path``) matches URLs on its host or a subdomain by path prefix.
    The longest match takes precedence, and ties go to allow rules. Redirects and canonical links
    make URLs equivalent, symmetrically and transitively. They are read from the pages' ``html`` and
    from ``redirects`` (``url``, ``target``), such as a crawl log; their endpoints need not be in
    ``pages``. A page with no matching rule is blocked if a rule blocks any equivalent URL, and
    ``blocked_with`` is the first such URL in sort order. Otherwise it is allowed. An explicit allow
    overrides an inherited block but does not propagate, so a page cannot bypass the filter by
    pointing to an allowed site.

    A URL that is null or lacks ``://`` has an empty host and path, and is allowed. Rows are
    deduplicated by ``page_id`` and URL. Other columns are ignored, as are rules with no host or an
    unknown verdict.
    """
    rules, max_labels = materialise_and_aggregate(
        _normalise_rules(rules), F.max(_count_host_labels("domain"))
    )
    aliases = extract_url_aliases(pages)
    if redirects is not None:
        aliases = aliases.unionByName(redirects.select("url", "target"))
    url, address = F.col("url"), F.col("address")
    resolved = materialise(
        aliases.withColumn("target", resolve_url(url, F.col("target")))
    )
    edges = resolved.select(
        *(normalise_url(F.col(name)).alias(name) for name in resolved.columns)
    )
    components = star_components(edges).toDF("address", "class")

    members = components.withColumns(
        {"host": extract_host(address), "path": extract_path(address)}
    )
    blocked_components = (
        _with_matching_rule(members, rules, max_labels)
        .filter(F.col("verdict") == BLOCK)
        .groupBy("class")
        .agg(F.min("address").alias("culprit"))
    )
    blocked_urls = materialise(
        salted_join(components, blocked_components, ["class"]).select(
            "address", "culprit"
        )
    )

    url_columns = (
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
        normalise_url(url).alias("address"),
    )
    pages_with_rules = materialise(
        _with_matching_rule(pages.select("page_id", *url_columns), rules, max_labels)
    )
    inherits_block = F.isnull("rule") & F.isnotnull("culprit")
    return salted_join(pages_with_rules, blocked_urls, ["address"], "left").select(
        "page_id",
        "host",
        "path",
        "rule",
        F.coalesce("verdict", F.when(inherits_block, BLOCK).otherwise(ALLOW)).alias(
            "verdict"
        ),
        F.when(inherits_block, F.regexp_replace("culprit", "^://", "")).alias(
            "blocked_with"
        ),
    )


def _normalise_rules(rules: DataFrame) -> DataFrame:
    domain = extract_host(F.concat(F.lit("://"), "host")).alias("domain")
    prefix = F.coalesce("path", F.lit("")).alias("prefix")
    valid_rules = rules.filter(F.col("verdict").isin(ALLOW, BLOCK))
    return valid_rules.select("verdict", domain, prefix).filter("domain != ''")


def _with_matching_rule(
    urls: DataFrame, rules: DataFrame, max_labels: int | None
) -> DataFrame:
    """Deduplicate rows and add the best ``rule`` for their host and path, with its ``verdict``."""
    depths = F.sequence(
        F.lit(1), F.least(_count_host_labels("host"), F.lit(max_labels or 1))
    )
    domains = urls.withColumn("labels", F.explode(depths)).select(
        *urls.columns, F.expr("substring_index(host, '.', -labels)").alias("domain")
    )
    rule = F.concat("domain", "prefix")
    priority = F.struct(
        F.length(rule), F.col("verdict") == ALLOW, rule.alias("rule"), "verdict"
    )
    return (
        salted_join(domains, rules, ["domain"], "left")
        .groupBy(*urls.columns)
        .agg(F.max(F.when(F.startswith("path", "prefix"), priority)).alias("best"))
        .select(*urls.columns, "best.rule", "best.verdict")
    )


def _count_host_labels(host_col: str) -> Column:
    return F.size(F.split(host_col, r"\."))
