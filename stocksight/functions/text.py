"""Text normalisation: store codes, item names and hashed name keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stands in for a NULL name when hashing, so a NULL name has one fixed key.
NULL_NAME_SENTINEL = "\u0000<null>"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def canon_code(c) -> Column:
    """Store code with edge white space (spaces, tabs, newlines) removed, upper-cased; NULL stays NULL."""
    return F.upper(F.regexp_replace(_col(c), r"^\s+|\s+$", ""))


def clean_item_name(c) -> Column:
    """Quote runs become a space, spaces are trimmed, white space runs collapse to one space.

    The order matters: trimming removes spaces only, so a leading tab survives
    the trim and then becomes a single leading space.
    """
    c = _col(c)
    return F.regexp_replace(F.trim(F.regexp_replace(c, "[\"']+", " ")), r"\s+", " ")


def name_key(c) -> Column:
    """Non-negative 60-bit key of upper(trim(name)); trim removes spaces only.

    The first 15 hex digits of the MD5 digest make a stable, well spread key
    that any engine can reproduce.  NULL hashes a fixed sentinel.
    """
    norm = F.coalesce(F.upper(F.trim(_col(c))), F.lit(NULL_NAME_SENTINEL))
    return F.conv(F.substring(F.md5(norm), 1, 15), 16, 10).cast("long")
