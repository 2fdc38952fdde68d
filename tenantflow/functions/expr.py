"""Reusable Column expressions.

Everything here builds JVM-side Catalyst expressions, so jobs that use them stay inside
whole-stage code generation; nothing calls back into Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ---------------------------------------------------------------------------
# HTTP status and latency
# ---------------------------------------------------------------------------


def is_success(status: Column | str) -> Column:
    """True for 200..299; False for any other code, NULL included."""
    s = F.col(status) if isinstance(status, str) else status
    return F.coalesce(s.between(200, 299), F.lit(False))


def status_class(status: Column | str) -> Column:
    """'success', 'redirect', 'client_error', 'server_error' or 'other' (NULL included)."""
    s = F.col(status) if isinstance(status, str) else status
    return (
        F.when(s.between(200, 299), "success")
        .when(s.between(300, 399), "redirect")
        .when(s.between(400, 499), "client_error")
        .when(s.between(500, 599), "server_error")
        .otherwise("other")
    )


def truncated_mean(total: Column, count: Column) -> Column:
    """Integer mean truncated toward zero, as integer division does; NULL when total is."""
    return F.when(count > 0, (total / count).cast("bigint"))


# ---------------------------------------------------------------------------
# URLs
# ---------------------------------------------------------------------------

# Scheme and host, then the path up to the query string.
_URL_PATH = r"^(?:[A-Za-z][A-Za-z0-9+.\-]*://)?[^/?]*([^?]*)"


def url_path(url: Column | str) -> Column:
    """Path of a URL: after scheme and host, before '?'; '/' when empty. NULL stays NULL."""
    u = F.col(url) if isinstance(url, str) else url
    p = F.regexp_extract(u, _URL_PATH, 1)
    return F.when(u.isNotNull(), F.when(p == "", F.lit("/")).otherwise(p))


def url_strip_query(url: Column | str) -> Column:
    """The URL without its query string."""
    u = F.col(url) if isinstance(url, str) else url
    return F.regexp_extract(u, r"^([^?]*)", 1)


# ---------------------------------------------------------------------------
# IPv4 addresses and networks
# ---------------------------------------------------------------------------

_IPV4 = r"^(\d{1,3})\.(\d{1,3})\.(\d{1,3})\.(\d{1,3})$"
_CIDR = r"^(\d{1,3})\.(\d{1,3})\.(\d{1,3})\.(\d{1,3})/(\d{1,2})$"


def _octets_to_long(text: Column, pattern: str) -> Column:
    parts = [F.regexp_extract(text, pattern, i).cast("bigint") for i in (1, 2, 3, 4)]
    ok = text.rlike(pattern)
    for p in parts:
        ok = ok & (p <= 255)
    value = parts[0] * 16777216 + parts[1] * 65536 + parts[2] * 256 + parts[3]
    return F.when(ok, value)


def ipv4_to_long(ip: Column | str) -> Column:
    """Dotted IPv4 text to its 32-bit value as a long; NULL when malformed."""
    c = F.col(ip) if isinstance(ip, str) else ip
    return _octets_to_long(F.trim(c), _IPV4)


def cidr_network(addrs: Column | str) -> Column:
    """'a.b.c.d/n' to struct(network long, prefix_len int), host bits masked off."""
    c = F.col(addrs) if isinstance(addrs, str) else addrs
    prefix = F.regexp_extract(c, _CIDR, 5).cast("int")
    base = _octets_to_long(F.regexp_extract(c, r"^([^/]*)/", 1), _IPV4)
    valid = c.rlike(_CIDR) & (prefix <= 32) & base.isNotNull()
    network = mask_to_prefix(base, prefix)
    return F.when(valid, F.struct(network.alias("network"), prefix.alias("prefix_len")))


def mask_to_prefix(addr: Column, prefix: Column) -> Column:
    """Keep the first ``prefix`` bits of a 32-bit address held in a long."""
    block = F.pow(F.lit(2), F.lit(32) - prefix).cast("bigint")
    return addr - F.pmod(addr, block)


# ---------------------------------------------------------------------------
# JSON text
# ---------------------------------------------------------------------------


def json_fields(text: Column | str) -> Column:
    """Top-level fields of a JSON object as map<string, variant>.

    Repeated keys are kept as separate entries in document order, so callers can apply
    last-occurrence-wins. NULL when the text is not a JSON object.
    """
    c = F.col(text) if isinstance(text, str) else text
    return F.from_json(c, "map<string,variant>")


def json_last_value(fields: Column, key: str) -> Column:
    """Variant value of the last occurrence of top-level ``key`` in a ``json_fields`` map."""
    entries = F.filter(F.map_entries(fields), lambda e: e["key"] == F.lit(key))
    return F.try_element_at(entries, F.lit(-1))["value"]


def json_has_key(fields: Column, key: str) -> Column:
    """True if top-level ``key`` is present (even with a null value); False when unparseable."""
    return F.coalesce(F.exists(F.map_keys(fields), lambda k: k == F.lit(key)), F.lit(False))


def variant_text(v: Column) -> Column:
    """Text of a scalar variant: strings unquoted, true/false, numbers; JSON null gives NULL."""
    return v.cast("string")


def variant_type(v: Column) -> Column:
    """Type name of a variant value: BIGINT, DECIMAL(p,s), DOUBLE, STRING, BOOLEAN, VOID,
    OBJECT<...>, ARRAY<...>."""
    return F.schema_of_variant(v)


def variant_is_number(v: Column) -> Column:
    t = F.schema_of_variant(v)
    return t.rlike(r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL)")


def variant_is_scalar(v: Column) -> Column:
    t = F.schema_of_variant(v)
    return ~(t.startswith("OBJECT") | t.startswith("ARRAY"))


# ---------------------------------------------------------------------------
# Text
# ---------------------------------------------------------------------------

# Units of human-readable sizes, in order of growth by 1024.
SIZE_UNITS = ["bytes", "kB", "MB", "GB", "TB"]


def size_pretty(num_bytes: Column | str) -> Column:
    """Bytes as text: under 10240 'N bytes'; otherwise divide by 1024 rounding half away
    from zero while the value is at least 10240, through kB, MB, GB and TB."""
    b = (F.col(num_bytes) if isinstance(num_bytes, str) else num_bytes).cast("decimal(38,0)")
    out = None
    value = b
    for i, unit in enumerate(SIZE_UNITS):
        text = F.concat(value.cast("string"), F.lit(" " + unit))
        if out is None:
            out = F.when(F.abs(value) < 10240, text)
        elif i < len(SIZE_UNITS) - 1:
            out = out.when(F.abs(value) < 10240, text)
        else:
            out = out.otherwise(text)
        value = F.round(value / 1024, 0).cast("decimal(38,0)")
    return F.when(b.isNotNull(), out)


def word_trigrams(text: Column) -> Column:
    """Set of trigrams of a text: each word padded with two spaces before and one after,
    every 3-character window, distinct."""
    words = F.filter(F.split(text, r"\s+"), lambda w: w != "")
    padded = F.transform(words, lambda w: F.concat(F.lit("  "), w, F.lit(" ")))
    grams = F.transform(
        padded,
        lambda p: F.transform(
            F.sequence(F.lit(1), F.length(p) - 2), lambda i: F.substring(p, i, 3)
        ),
    )
    return F.array_distinct(F.flatten(grams))


def letters_soundex(text: Column) -> Column:
    """American Soundex code of the ASCII letters of a text (case ignored); NULL when the
    text has no letters."""
    letters = F.regexp_replace(F.lower(text), "[^a-z]", "")
    return F.when(letters != "", F.soundex(letters))
