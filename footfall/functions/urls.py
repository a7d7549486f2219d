"""Column expressions for parsing the shop's URLs. All of them read the ``page_url`` column."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    rtrim,
    trim,
    try_url_decode,
    when,
)

_REPLACEMENT_CHARACTER = "\N{REPLACEMENT CHARACTER}"


def _extract_url_part(pattern: str) -> Column:
    return nullif(regexp_extract("page_url", pattern, 1), lit(""))


def section() -> Column:
    """Extract the lowercase letters after the leading slash (e.g. ``product``), or ``other``."""
    return coalesce(_extract_url_part(r"^/([a-z]+)"), lit("other"))


def product_id() -> Column:
    """Extract the digits after a leading ``/product/`` as a string, or null if absent."""
    return _extract_url_part(r"^/product/([0-9]+)")


def category() -> Column:
    """Extract the name after a leading ``/category/``, or null if absent."""
    return _extract_url_part(r"^/category/([^/?# ]+)")


def bare_path() -> Column:
    """Return the lowercase URL path without host, query, fragment or trailing slashes/spaces."""
    path = regexp_extract(lower("page_url"), r"^(?:[a-z]+://[^/]*)?([^?#]*)", 1)
    return rtrim(path, lit("/ "))


def search_term() -> Column:
    """Extract the site search term, URL-decoded and lowercased, with spaces normalized.

    Returns null for non-search pages, empty terms, and truncated or non-UTF-8 percent escapes.
    """
    encoded = regexp_extract("page_url", r"^/search\?q=([^&#]*)", 1)
    # Decoding turns invalid bytes into the replacement character, so mask existing ones first.
    masked = regexp_replace(encoded, f"(?i)%EF%BF%BD|{_REPLACEMENT_CHARACTER}", "_")
    is_invalid_utf8 = try_url_decode(masked).contains(_REPLACEMENT_CHARACTER)
    has_truncated_escape = encoded.rlike(r"%(?![0-9A-Fa-f]{2})")
    term = trim(regexp_replace(lower(try_url_decode(encoded)), " +", " "))
    return when(~has_truncated_escape & ~is_invalid_utf8, nullif(term, lit("")))
