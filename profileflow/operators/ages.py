"""Whole calendar years between two instants."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_US = 86_400_000_000


def _is_leap(year: Column) -> Column:
    return ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)


def whole_years_between(start: Column, end: Column) -> Column:
    """The largest n with ``start`` plus n years not after ``end`` (UTC fields).

    A 29 February start is reached on 1 March in years without that day.
    """
    ys, ye = F.year(start), F.year(end)
    md_start = F.month(start) * 100 + F.dayofmonth(start)
    md_start = F.when((md_start == 229) & ~_is_leap(ye), F.lit(301)).otherwise(md_start)
    md_end = F.month(end) * 100 + F.dayofmonth(end)
    tod_start = F.unix_micros(start) - F.unix_micros(F.date_trunc("day", start))
    tod_end = F.unix_micros(end) - F.unix_micros(F.date_trunc("day", end))
    key_start = md_start.cast("bigint") * _DAY_US + tod_start
    key_end = md_end.cast("bigint") * _DAY_US + tod_end
    return (ye - ys - F.when(key_end < key_start, 1).otherwise(0)).cast("int")
