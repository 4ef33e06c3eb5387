"""Deterministic identifiers as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.functions.text import col_or_name

# RFC 4122 name-space UUID for URLs (uuid.NAMESPACE_URL).
NAMESPACE_URL_HEX = "6ba7b8119dad11d180b400c04fd430c8"


def uuid5(name, namespace_hex: str = NAMESPACE_URL_HEX) -> Column:
    """UUID version 5 of a string column: SHA-1 of name space bytes + UTF-8 name.

    Returns lower-case hex with hyphens, equal to Python's ``uuid.uuid5``.
    """
    h = F.sha1(F.concat(F.unhex(F.lit(namespace_hex)), F.encode(col_or_name(name), "UTF-8")))
    variant = F.lower(
        F.hex(
            (F.conv(F.substring(h, 17, 1), 16, 10).cast("int").bitwiseAND(3)).bitwiseOR(8)
        )
    )
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.concat(F.lit("5"), F.substring(h, 14, 3)),
        F.concat(variant, F.substring(h, 18, 3)),
        F.substring(h, 21, 12),
    )


def fingerprint(*cols) -> Column:
    """SHA-1 of canonical JSON of a struct of the given columns (sorted by name)."""
    named = sorted(cols, key=lambda c: c[0])
    return F.sha1(F.to_json(F.struct(*[col_or_name(c).alias(n) for n, c in named])))
