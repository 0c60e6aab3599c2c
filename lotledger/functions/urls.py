"""Lenient, browser-style parsing of URLs and query strings.

Spark's ``parse_url`` is not used because it fails on URLs containing a space or an unescaped '%'.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCHEME_PATTERN = "[a-z][a-z0-9+.-]*:"
_UNESCAPED_PERCENT_PATTERN = "%(?![0-9A-Fa-f]{2})"


def resolve_link_path(link: Column | str, host: str) -> Column:
    """Resolve a link against the root URL of ``host`` and return its path without the leading slash.

    Relative links and dot segments are resolved, and the query and fragment are dropped. Links to
    any other host, subdomain or port return an empty string.
    """
    cleaned = F.regexp_replace(link, r"^[\x00-\x20]+|[\t\r\n]", "")
    absolute_prefix = rf"(?:{_SCHEME_PATTERN})?//{re.escape(host)}/"
    relative_prefix = rf"(?:https:)?+(?!//|{_SCHEME_PATTERN})/?"
    path = F.regexp_extract(
        cleaned, rf"(?i)^(?:{absolute_prefix}|{relative_prefix})([^?#]*)", 1
    )
    return F.substr(
        F.aggregate(F.split(path, "/"), F.lit(""), _apply_path_segment), F.lit(2)
    )


def _apply_path_segment(path: Column, segment: Column) -> Column:
    return (
        F.when(segment == ".", path)
        .when(segment == "..", F.regexp_replace(path, r"/[^/]*\z", ""))
        .otherwise(F.concat_ws("/", path, segment))
    )


def percent_decode(text: Column) -> Column:
    """Percent-decode a path component, preserving '+' and any '%' that does not start a valid escape."""
    return F.url_decode(
        F.regexp_replace(
            F.regexp_replace(text, _UNESCAPED_PERCENT_PATTERN, "%25"), r"\+", "%2B"
        )
    )


def parse_query_parameters(url: Column | str) -> Column:
    """Parse a URL's query string into ordered, decoded (name, value) pairs, skipping empty values."""
    query = F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    escaped = F.regexp_replace(query, _UNESCAPED_PERCENT_PATTERN, "%25")
    pair_pattern = F.lit("(?:^|&)([^&=]*)=([^&]+)")
    return F.zip_with(
        F.regexp_extract_all(escaped, pair_pattern, 1),
        F.regexp_extract_all(escaped, pair_pattern, 2),
        lambda name, value: F.struct(
            F.url_decode(name).alias("name"), F.url_decode(value).alias("value")
        ),
    )


def get_parameter_values(parameters: Column | str, name: str) -> Column:
    """Return all values for ``name`` from the output of :func:`parse_query_parameters`."""
    return F.filter(parameters, lambda pair: pair["name"] == name)["value"]
