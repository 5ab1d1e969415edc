"""Calendar arithmetic with the registry's conventions.

Sessions run in UTC (see ``ledgerfold.session``), so ``to_date`` of a timestamp
is its UTC date. Statutory steps come in two flavours:

* *rolled*: a day missing from the target month rolls forward to the first of
  the next month (Feb 29 + 1 year = Mar 1), as the registry's own date
  arithmetic does;
* *clamped*: Spark's ``add_months``, which clamps to the month's last day
  (Feb 29 + 1 year = Feb 28), as the SQL-based reminder jobs do.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerfold import LOCAL_ZONE


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp (the session zone is UTC)."""
    return F.to_date(ts)


def local_wall_clock(ts: Column) -> Column:
    """Wall-clock time in the legislation's zone, as a zone-less timestamp."""
    return F.from_utc_timestamp(ts, LOCAL_ZONE).cast("timestamp_ntz")


def local_date(ts: Column) -> Column:
    """Calendar date in the legislation's zone."""
    return F.to_date(F.from_utc_timestamp(ts, LOCAL_ZONE))


def next_local_midnight(ts: Column) -> Column:
    """First local midnight strictly after ``ts``, as a UTC instant."""
    day_after = F.date_add(local_date(ts), 1)
    return F.to_utc_timestamp(day_after.cast("timestamp"), LOCAL_ZONE)


def add_months_rolled(d: Column, months) -> Column:
    """``d`` plus whole months; a missing day rolls to the 1st of the next month."""
    shifted = F.add_months(d, months)
    return F.when(F.dayofmonth(shifted) < F.dayofmonth(d), F.date_add(F.last_day(shifted), 1)).otherwise(shifted)


def add_years_clamped(d: Column, years) -> Column:
    """``d`` plus whole years; Feb 29 clamps to Feb 28."""
    return F.add_months(d, F.lit(12) * years if isinstance(years, Column) else 12 * years)


def make_date_rolled(year: Column, month: Column, day: Column) -> Column:
    """``make_date`` that rolls a missing day forward (Feb 29 of 2021 is Mar 1)."""
    return F.date_add(F.make_date(year, month, F.lit(1)), day - 1)


def shift_timestamp_to_date(ts: Column, new_date: Column) -> Column:
    """Move ``ts`` to ``new_date`` keeping its UTC time of day."""
    return ts + F.make_dt_interval(F.datediff(new_date, utc_date(ts)))


def add_ymd_rolled(ts: Column, years: int = 0, months: int = 0, days: int = 0) -> Column:
    """Timestamp plus years, then months, then days, each step rolling forward."""
    d = utc_date(ts)
    if years:
        d = add_months_rolled(d, 12 * years)
    if months:
        d = add_months_rolled(d, months)
    if days:
        d = F.date_add(d, days)
    return shift_timestamp_to_date(ts, d)
