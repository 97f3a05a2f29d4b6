"""URL, status code and client IP expressions. Inputs are not URL-decoded or case-folded."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    btrim,
    coalesce,
    col,
    concat,
    contains,
    length,
    lit,
    lower,
    octet_length,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    repeat,
    replace,
    split,
    startswith,
    substr,
    substring,
    substring_index,
    when,
)

REFUSED_STATUSES = ("403", "404")
DENIED_STATUSES = ("401", "403")

_IPV4_PATTERN = r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}"


def url_path(url: Column | str = "url") -> Column:
    """Strip the scheme, host, query and fragment from a URL; return ``/`` for an empty path."""
    base_url = substring_index(substring_index(url, "?", 1), "#", 1)
    has_host = startswith(url, lit("https://")) | startswith(url, lit("http://"))
    origin_bytes = octet_length(substring_index(url, "/", 3))
    path = substr(
        base_url.cast("binary"), when(has_host, origin_bytes + 1).otherwise(1)
    )
    return when(length(path) == 0, "/").otherwise(path.cast("string"))


def url_route(url: Column | str = "url") -> Column:
    """Return the URL path with every all-digit segment replaced by ``:id``."""
    # The lookbehind runs only after a digit matches, which is faster than at every position.
    return regexp_replace(url_path(url), r"[0-9](?<![^/].)[0-9]*+(?![^/])", ":id")


def url_query(url: Column | str = "url") -> Column:
    """Extract the query string between the first ``?`` and the fragment; empty if absent."""
    query = regexp_extract(url, r"\A[^?#]*+\?([^#]*)", 1)
    return when(contains(url, lit("?")), query).otherwise("")


def query_params(query: Column) -> Column:
    """Split a query string into its non-empty ``name=value`` parameters."""
    return array_remove(split(query, "&"), "")


def query_param_names(query: Column) -> Column:
    """Return the distinct parameter names in a query string."""
    return array_distinct(regexp_extract_all(query, lit(r"(?=[^&])([^&=]*)[^&]*"), 1))


def has_status_class(digit: int, status_col: str = "status") -> Column:
    """Check whether the status is three ASCII digits starting with ``digit``.

    The prefix predicate is pushed down to the Parquet scan, so most rows skip the regex.
    """
    return col(status_col).startswith(str(digit)) & col(status_col).rlike(
        r"\A[0-9]{3}\z"
    )


def is_server_error(status_col: str = "status") -> Column:
    """Check whether the status is in the range 500 to 599."""
    return has_status_class(5, status_col)


def status_class(status_col: str = "status") -> Column:
    """Classify the status as ``1xx`` to ``5xx``, or ``other`` if it is not a valid status code."""
    is_valid = col(status_col).rlike(r"\A[1-5][0-9]{2}\z")
    return when(is_valid, concat(substring(status_col, 1, 1), lit("xx"))).otherwise(
        "other"
    )


def ipv4_to_int(ip: Column) -> Column:
    """Convert a dotted IPv4 address to its 32-bit value, or null if invalid.

    Octets with leading zeros are parsed as decimal.
    """
    octet_pattern = "(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
    octets = split(ip, r"\.")
    ip_int = sum(octets[i].cast("bigint") * 256 ** (3 - i) for i in range(4))
    return when(ip.rlike(rf"\A{octet_pattern}(?:\.{octet_pattern}){{3}}\z"), ip_int)


def mask_ip_address(ip: Column) -> Column:
    """Mask an IPv4 address to /24 or an IPv6 address to /48; otherwise return an empty string.

    IPv4-mapped IPv6 addresses are masked as IPv4.
    """
    is_ipv4 = ip.rlike(rf"\A(?:(?:::|(?:0{{1,4}}:){{5}})[fF]{{4}}:)?{_IPV4_PATTERN}\z")
    ipv4_network = concat(substring_index(ip, ".", 3), lit(".0"))
    return when(is_ipv4, ipv4_network).otherwise(coalesce(_ipv6_network(ip), lit("")))


def _ipv6_network(ip: Column) -> Column:
    """Return the /48 prefix in compressed notation, or null for an invalid IPv6 address."""
    normalized = regexp_replace(
        lower(substring_index(ip, "%", 1)), rf"(?<=:){_IPV4_PATTERN}\z", "0:0"
    )
    omitted_group_count = 8 - regexp_count(normalized, lit("[^:]+"))
    zeros = concat(lit(":"), repeat(lit("0:"), omitted_group_count))
    expanded = btrim(replace(normalized, lit("::"), zeros), lit(":"))
    prefix = regexp_replace(
        substring_index(expanded, ":", 3), "(?<![^:])0+(?=[^:])", ""
    )
    network = concat(regexp_replace(prefix, r"(?:(?:\A|:)0)+\z", ""), lit("::"))
    return when(expanded.rlike(r"\A[0-9a-f]{1,4}(?::[0-9a-f]{1,4}){7}\z"), network)
