"""Column expressions for parsing URLs. Missing components are returned as empty strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scheme and userinfo are optional. Group 1 captures the host and group 2 the path.
URL_PATTERN = (
    r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:]*)[^/?#]*([^?#]*)"
)
# A top-level domain, or a generic country-code second-level domain such as co.uk.
SUFFIX_PATTERN = r"(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]+)"


def extract_host(url: Column) -> Column:
    return F.lower(_extract_group(url, URL_PATTERN, 1))


def extract_path(url: Column) -> Column:
    return _extract_group(url, URL_PATTERN, 2)


def extract_first_path_segment(url: Column) -> Column:
    """Extract the first directory of the URL path."""
    return _extract_group(extract_path(url), r"^/([^/]*)/", 1)


def extract_suffix(host: Column) -> Column:
    return _extract_group(host, rf"\.({SUFFIX_PATTERN})$", 1)


def extract_domain(host: Column) -> Column:
    """Extract the registered domain: the suffix and the label preceding it."""
    return _extract_group(host, rf"(?:^|\.)([^.]+\.{SUFFIX_PATTERN})$", 1)


def _extract_group(text: Column, pattern: str, group: int) -> Column:
    return F.coalesce(F.regexp_extract(text, pattern, group), F.lit(""))
