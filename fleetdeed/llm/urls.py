"""URL parsing and normalization. The scheme, user info, port and fragment are ignored.

Per RFC 3986, percent-encoded unreserved characters are decoded, other escapes are uppercased, and
the path segments "." and ".." are resolved. Internationalized hosts are only lowercased: Unicode
and Punycode forms are treated as different hosts, so lists must include the forms captures use.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_remove,
    concat,
    get,
    greatest,
    lit,
    lower,
    nullif,
    regexp_extract,
    size,
    split,
    substr,
    substring,
    transform,
    trim,
    unhex,
    upper,
    when,
)

# Capture groups: host, path, query. The scheme is optional because list entries omit it.
_URL_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#]*@)?"
    r"(\[[^\]]*\]|[^/?#:\s]*)(?::\d*)?([^?#]*)(?:\?([^#]*))?"
)
# These match a percent-encoded letter, digit or one of "-._~", and any escape, respectively.
_UNRESERVED_ESCAPE_PATTERN = r"(?i)^%(?:2[DE]|3[0-9]|[46][1-9A-F]|[57][0-9A]|5F|7E)"
_ESCAPE_PATTERN = r"(?i)^%[0-9A-F]{2}"


def host_labels(url: Column) -> Column:
    """Return the host's dot-separated labels in lowercase."""
    return array_remove(split(lower(_extract_url_part(url, 1)), r"\."), "")


def path_segments(url: Column) -> Column:
    """Return the resolved path segments, dropping empty ones caused by extra slashes."""

    def resolve_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, greatest(size(acc) - 1, lit(0)))
        extended = when(segment == ".", acc).otherwise(array_append(acc, segment))
        return when(segment == "..", parent).otherwise(extended)

    root = array().cast("array<string>")
    return array_remove(
        aggregate(split(_extract_url_part(url, 2), "/"), root, resolve_segment), ""
    )


def query_string(url: Column) -> Column:
    """Return the query string, or an empty string if there is none."""
    return _extract_url_part(url, 3)


def extract_host_and_path_prefix(url: Column) -> tuple[Column, Column]:
    """Return the URL's host (null if missing) and first path segment."""
    host = nullif(array_join(host_labels(url), "."), lit(""))
    return host, get(path_segments(url), 0)


def _extract_url_part(url: Column, group: int) -> Column:
    def normalize_escape(chunk: Column) -> Column:
        hex_digits = substring(chunk, 2, 2)
        suffix = substr(chunk, lit(4))
        return (
            when(
                chunk.rlike(_UNRESERVED_ESCAPE_PATTERN),
                concat(unhex(hex_digits).cast("string"), suffix),
            )
            .when(
                chunk.rlike(_ESCAPE_PATTERN),
                concat(lit("%"), upper(hex_digits), suffix),
            )
            .otherwise(chunk)
        )

    chunks = split(regexp_extract(trim(url), _URL_PATTERN, group), "(?=%)")
    return array_join(transform(chunks, normalize_escape), "")
