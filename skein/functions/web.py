"""Column expressions for web-server logs: URL hosts and IPv4 address numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# scheme "://" optional user info and "@", then the host, which stops at the first '/', '?', '#' or ':'
HOST_PATTERN = r"^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@\s]*@)?([^/?#:@\s]+)"

# exactly four dot-separated groups of one to three ASCII digits, nothing else
IPV4_PATTERN = r"^(\d{1,3})\.(\d{1,3})\.(\d{1,3})\.(\d{1,3})\z"


def url_host(url: Column) -> Column:
    """Host part of a URL exactly as written (case kept); null for relative, empty or broken URLs."""
    return F.nullif(F.regexp_extract(url, HOST_PATTERN, 1), F.lit(""))


def url_path(url: Column) -> Column:
    """The URL before its query string."""
    return F.substring_index(url, "?", 1)


def ip_number(ip: Column) -> Column:
    """Dotted IPv4 text to its 32-bit number ``a*2^24 + b*2^16 + c*2^8 + d``.

    Null for anything that is not exactly four groups of 1-3 digits in 0..255
    (spaces, three groups, octets over 255, letters, null).
    """
    octets = [F.regexp_extract(ip, IPV4_PATTERN, i).cast("long") for i in range(1, 5)]
    number = octets[0] * 16777216 + octets[1] * 65536 + octets[2] * 256 + octets[3]
    return F.when(ip.rlike(IPV4_PATTERN) & (F.greatest(*octets) <= 255), number)
