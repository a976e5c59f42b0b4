"""Cleaning of typed identifiers: postal codes, country codes and bodies."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Surrounding white space, Unicode-aware (``(?U)`` widens ``\s`` beyond ASCII).
_EDGE_BLANKS = r"(?U)^\s+|\s+$"

# A well-formed postal code: five digits, a hyphen, three digits.
ZIP_PATTERN = r"^[0-9]{5}-[0-9]{3}$"


def strip_blanks(c: Column) -> Column:
    """Remove surrounding white space only; inner characters are kept."""
    return F.regexp_replace(c, _EDGE_BLANKS, "")


def lower_country(c: Column) -> Column:
    """Country code with surrounding blanks removed, lower-cased."""
    return F.lower(strip_blanks(c))


def well_formed_zip(c: Column) -> Column:
    """True when the code is exactly ``NNNNN-NNN``; leading zeros count as digits."""
    return F.coalesce(c.rlike(ZIP_PATTERN), F.lit(False))


def is_blank(c: Column) -> Column:
    """True for an empty text or one made only of white space."""
    return ~c.rlike(r"(?U)\S")
