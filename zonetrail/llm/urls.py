"""Column functions to parse, normalise and resolve URLs, and to extract URL aliases from HTML."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
_TRACKING_PARAM_PATTERN = r"^(utm_[^=]*|gclid|fbclid)=|^$"
# Match comments and scripts without capturing them, so that tags inside them are skipped.
_HEAD_TAG_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*+)>)"
)
_REFRESH_TARGET_PATTERN = r"""(?is)^[\s\d.]*[;,]\s*(?:url\s*=\s*)?['"]?([^'"]*)"""


def extract_host(url: Column) -> Column:
    """Return the ASCII-lowercased host (from the first ``://`` to ``/``, ``?`` or ``#``), or ''."""
    return F.translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def extract_path(url: Column) -> Column:
    """Return the path (after the host, up to ``?`` or ``#``), or '' if there is none."""
    return _extract_url_part(url, 2)


def normalise_url(url: Column) -> Column:
    """Normalise a URL to ``://host/path?query``, removing tracking parameters.

    Common variants of a URL map to the same value. Returns null if the URL has no host.
    """
    parameters = F.filter(
        F.split(_extract_url_part(url, 3), "&"),
        lambda param: ~param.rlike(_TRACKING_PARAM_PATTERN),
    )
    query = F.nullif(F.array_join(parameters, "&"), F.lit(""))
    path = F.coalesce(F.nullif(extract_path(url), F.lit("")), F.lit("/"))
    normalised = F.concat_ws(
        "?", F.concat(F.lit("://"), extract_host(url), path), query
    )
    return F.when(extract_host(url) != "", normalised)


def resolve_url(base: Column, link: Column) -> Column:
    """Resolve ``link`` against ``base`` and return the absolute URL."""
    link_path = F.regexp_extract(link, "^[^?#]*", 0)
    base_dir = F.regexp_extract(extract_path(base), "(?s)^/(.*/)", 1)
    path = (
        F.when(link_path == "", extract_path(base))
        .when(link_path.startswith("/"), link_path)
        .otherwise(F.concat(F.lit("/"), base_dir, link_path))
    )
    origin = F.regexp_extract(base, "(?s)^.*?://[^/?#]*", 0)
    query_and_fragment = F.regexp_extract(link, "(?s)[?#].*", 0)
    return (
        F.when(link.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), link)
        .when(
            link.startswith("//"), F.concat(F.regexp_extract(base, "^[^:]*:", 0), link)
        )
        .when(link.rlike(r"^(#|\z)"), base)
        .otherwise(F.concat(origin, _remove_dot_segments(path), query_and_fragment))
    )


def extract_url_aliases(pages: DataFrame) -> DataFrame:
    """Return ``url`` and unresolved ``target`` per canonical link or meta refresh in ``html``."""
    tags = F.array_remove(F.regexp_extract_all("html", F.lit(_HEAD_TAG_PATTERN), 1), "")
    tag = F.col("tag")
    is_canonical = tag.rlike("(?i)^link") & _extract_attribute(tag, "rel").rlike(
        r"(?i)(^|\s)canonical(\s|$)"
    )
    is_refresh = tag.rlike("(?i)^meta") & (
        F.lower(_extract_attribute(tag, "http-equiv")) == "refresh"
    )
    target = F.when(is_canonical, _extract_attribute(tag, "href")).when(
        is_refresh,
        F.regexp_extract(
            _extract_attribute(tag, "content"), _REFRESH_TARGET_PATTERN, 1
        ),
    )
    return (
        pages.select("url", F.explode_outer(tags).alias("tag"))
        .select(
            "url", F.replace(F.trim(target), F.lit("&amp;"), F.lit("&")).alias("target")
        )
        .filter("target != ''")
    )


def _extract_url_part(url: Column, group_index: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS_PATTERN, group_index)


def _extract_attribute(tag: Column, name: str) -> Column:
    value = F.regexp_extract(tag, rf"""(?i)\s{name}\s*=\s*("[^"]*"|'[^']*'|\S+)""", 1)
    return F.regexp_replace(value, r"""^["']|["']\z""", "")


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(1)))
        dot_cases = F.when(segment == "..", parent).when(segment == ".", acc)
        return dot_cases.otherwise(F.array_append(acc, segment))

    segments = F.split(F.regexp_replace(path, r"(/\.\.?)\z", "$1/"), "/")
    return F.array_join(
        F.aggregate(segments, F.array().cast("array<string>"), apply_segment), "/"
    )
