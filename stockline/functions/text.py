"""Column expressions for text: money parsing, whitespace, casing, hashing ids.

All of them are built-in Spark SQL expressions (JVM side, whole-stage codegen);
none needs a Python UDF.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode-aware white space (tabs, newlines, no-break spaces ...).
_WS = r"(?U)\s"


def squeeze_ws(c: Column) -> Column:
    """Collapse every Unicode white-space run to one space and trim the ends."""
    return F.trim(F.regexp_replace(c, _WS + "+", " "))


def strip_ws(c: Column) -> Column:
    """Remove Unicode white space at both ends (``trim`` only removes blanks)."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def parse_money(c: Column) -> Column:
    """Money text to double.

    Surrounding white space is dropped and at most the first two commas are
    removed; the rest must be an optional minus, digits and an optional
    fractional part, else the value is null (``N/A``, ``$9.99``, empty text,
    three or more commas).
    """
    text = F.regexp_replace(strip_ws(c.cast("string")), r"^([^,]*),([^,]*),?", "$1$2")
    return F.when(text.rlike(r"^-?[0-9]+(\.[0-9]+)?\z"), text.cast("double"))


def sentence_case(c: Column) -> Column:
    """First character upper case, the rest lower case."""
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 1 << 30)))


def title_case(c: Column) -> Column:
    """Capitalise every run of letters and lower-case the rest of it.

    Unlike ``initcap``, a letter after a digit or a hyphen also starts a new
    word (``cr-v`` -> ``Cr-V``), as in common title-casing of vehicle names.
    """
    tokens = F.regexp_extract_all(c, F.lit(r"(\p{L}+|\P{L}+)"), 1)
    return F.when(
        c.isNotNull(),
        F.array_join(F.transform(tokens, lambda t: F.concat(F.upper(F.substring(t, 1, 1)), F.lower(F.substring(t, 2, 1 << 30)))), ""),
    )


def uuid5_dns(c: Column) -> Column:
    """Name-based UUID version 5 in the DNS namespace, lower-case hex with hyphens."""
    ns_hex = uuid.NAMESPACE_DNS.hex
    digest = F.sha1(F.concat(F.unhex(F.lit(ns_hex)), F.encode(c, "UTF-8")))
    h = F.substring(digest, 1, 32)
    version = F.concat(F.lit("5"), F.substring(h, 14, 3))
    variant_nibble = F.lower(F.hex((F.conv(F.substring(h, 17, 1), 16, 10).cast("int").bitwiseAND(3)).bitwiseOR(8)))
    variant = F.concat(variant_nibble, F.substring(h, 18, 3))
    return F.when(
        c.isNotNull(),
        F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), version, variant, F.substring(h, 21, 12)),
    )


def salted_sha256(salt: Column, value: Column) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 text ``salt`` followed by ``value``."""
    return F.when(value.isNotNull(), F.sha2(F.concat(salt, value), 256))
