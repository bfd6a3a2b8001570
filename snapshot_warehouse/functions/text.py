"""Text normalisation used for comparisons.  Raw values are never rewritten."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..spec import TOTAL_LABEL, WHITESPACE_CHARS


def ustrip(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (tabs and no-break
    spaces included); null stays null.  A character-set trim, no regex."""
    return F.btrim(F.col(c) if isinstance(c, str) else c, F.lit(WHITESPACE_CHARS))


def rtrim_spaces(c: Column | str) -> Column:
    """Remove trailing ASCII spaces only, as a padded text comparison does."""
    return F.rtrim(F.col(c) if isinstance(c, str) else c)


def code_key(c: Column | str) -> Column:
    """Business-key comparison form: lower-cased, trailing spaces removed."""
    return F.lower(rtrim_spaces(c))


def compare_key(c: Column | str, exact: bool = False) -> Column:
    """Comparison form of a tracked value for the dimension load.

    ``exact`` keeps the value as it is; otherwise case and trailing spaces are
    ignored.  Null stays null, so null differs from ''.
    """
    col = F.col(c) if isinstance(c, str) else c
    return col if exact else code_key(col)


def identity_key(c: Column | str) -> Column:
    """Audit identity form: null as '', Unicode-stripped, lower-cased."""
    col = F.col(c) if isinstance(c, str) else c
    return F.lower(ustrip(F.coalesce(col, F.lit(""))))


def is_total(period: Column | str) -> Column:
    """True on a totals line: the stripped, upper-cased period reads TOTAL. Never null."""
    p = F.col(period) if isinstance(period, str) else period
    return F.coalesce(F.upper(ustrip(p)) == F.lit(TOTAL_LABEL), F.lit(False))


def differs(a: Column, b: Column) -> Column:
    """Null-safe inequality: two nulls are equal, null differs from any value."""
    return ~a.eqNullSafe(b)
