"""Month helpers: names, numbers and month ends as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockline.schema import MONTH_NAMES


def month_number(name: Column) -> Column:
    """Month number (1-12) of an English month name or its three-letter abbreviation, any case; else null."""
    key = F.lower(F.substring(F.trim(name), 1, 3))
    mapping = F.create_map(*[x for i, m in enumerate(MONTH_NAMES) for x in (F.lit(m[:3].lower()), F.lit(i + 1))])
    full_ok = F.lower(F.trim(name)).isin(*[m.lower() for m in MONTH_NAMES]) | (F.length(F.trim(name)) == 3)
    return F.when(full_ok, F.try_element_at(mapping, key))


def month_end(year: Column, month: Column) -> Column:
    """Last day of the month (null for a month number outside 1-12)."""
    valid = month.between(1, 12)
    return F.when(valid, F.last_day(F.make_date(year, F.when(valid, month).otherwise(F.lit(1)), F.lit(1))))


def month_name(month: Column, full: bool = True) -> Column:
    """English month name (``January``) or abbreviation (``Jan``) of a month number."""
    names = F.array(*[F.lit(m if full else m[:3]) for m in MONTH_NAMES])
    return F.try_element_at(names, month.cast("int"))


def days_in_month(year: Column, month: Column) -> Column:
    return F.dayofmonth(month_end(year, month))
