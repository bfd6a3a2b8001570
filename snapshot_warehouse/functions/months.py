"""Month arithmetic: period text, file-name months and calendar attributes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..spec import MONTH_NAMES

_MONTH_ALT = "|".join(m.lower() for m in MONTH_NAMES)
# After the first hyphen: a full month name, a hyphen and a four-digit year, nothing else.
_PERIOD_TAIL = rf"(?i)^({_MONTH_ALT})-([0-9]{{4}})\z"
_YEAR_MONTH = r"^[0-9]{4}-(0[1-9]|1[0-2])\z"


def month_tail(p: Column) -> Column:
    """Text after the first hyphen, or null when there is none."""
    pos = F.instr(p, "-")
    return F.when(pos > 0, p.substr(pos + 1, F.lit(1 << 30)))


def period_report_month(period: Column | str) -> Column:
    """'MSitAE-MAY-2025' -> '2025-05'; null when the text after the first
    hyphen is not a full month name, a hyphen and four digits."""
    p = F.col(period) if isinstance(period, str) else period
    rest = month_tail(p)
    ok = rest.rlike(_PERIOD_TAIL)
    name = F.lower(F.regexp_extract(rest, _PERIOD_TAIL, 1))
    year = F.regexp_extract(rest, _PERIOD_TAIL, 2)
    names = F.array(*[F.lit(m.lower()) for m in MONTH_NAMES])
    num = F.array_position(names, name)
    return F.when(ok, F.concat(year, F.lit("-"), F.lpad(num.cast("string"), 2, "0")))


def strip_csv_suffix(f: Column | str) -> Column:
    """File name with its final '.csv' removed (the caller guarantees it is there)."""
    f = F.col(f) if isinstance(f, str) else f
    return f.substr(F.lit(1), F.length(f) - 4)


def is_year_month(c: Column) -> Column:
    """Exactly four digits, a hyphen and a month number 01 to 12."""
    return F.coalesce(c.rlike(_YEAR_MONTH), F.lit(False))


def month_start(year_month: Column) -> Column:
    """'YYYY-MM' -> first day of that month."""
    return F.to_date(F.concat(year_month, F.lit("-01")), "yyyy-MM-dd")


def month_seq(d: Column) -> Column:
    """year * 12 + month of a date: a calendar-month counter."""
    return F.year(d) * 12 + F.month(d)


def month_name(d: Column) -> Column:
    """Full English month name with an initial capital."""
    names = F.array(*[F.lit(m) for m in MONTH_NAMES])
    return F.element_at(names, F.month(d))


def month_attributes(month_start_col: Column) -> list[Column]:
    """The month dimension's columns for a first-of-month date."""
    d = month_start_col
    return [
        d.alias("month_start"),
        month_seq(d).cast("int").alias("month_sequence"),
        F.year(d).cast("int").alias("calendar_year"),
        F.month(d).cast("int").alias("month_number"),
        month_name(d).alias("month_name"),
    ]
