"""Reporting periods derived from a trip's start.

Weeks follow the US convention: they start on Sunday, and week 1 of a year is
the week holding 1 January, so the last days of December can belong to week 1
of the next year.  Spark's ``weekofyear`` is ISO-8601 and is not used.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trip_date(ts: Column | str = "trip_start_ts") -> Column:
    """The calendar date of a timestamp; null stays null."""
    return F.to_date(ts if isinstance(ts, Column) else F.col(ts))


def month_label(d: Column) -> Column:
    """'MM/yyyy', e.g. '05/2014'."""
    return F.date_format(d, "MM/yyyy")


def quarter_label(d: Column) -> Column:
    """'Q1' (January to March) to 'Q4'."""
    return F.concat(F.lit("Q"), F.quarter(d).cast("string"))


def _week_saturday(d: Column) -> Column:
    # dayofweek: Sunday = 1 ... Saturday = 7, so this is the Saturday ending d's week.
    return F.date_add(d, (F.lit(7) - F.dayofweek(d)).cast("int"))


def us_week_year(d: Column) -> Column:
    """The year a Sunday-start week belongs to: the year of its Saturday."""
    return F.year(_week_saturday(d))


def us_week_of_calendar_year(d: Column) -> Column:
    """Sunday-start week number within d's own calendar year (week 1 holds 1 January)."""
    jan1 = F.trunc(d, "year")
    return ((F.dayofyear(d) + F.dayofweek(jan1) - 2) / 7).cast("int") + 1


def us_week(d: Column) -> Column:
    """Week number: 1 for late-December days in the week of the next 1 January."""
    return (F.when(us_week_year(d) > F.year(d), F.lit(1))
            .otherwise(us_week_of_calendar_year(d)))


def swapped_day_month(d: Column) -> Column:
    """d read with day and month swapped, as a lenient parser would.

    A day D of month M in year Y becomes 1 January of Y plus D-1 months plus
    M-1 days, so 2014-05-24 gives 2015-12-05.
    """
    jan1 = F.make_date(F.year(d), F.lit(1), F.lit(1))
    return F.date_add(F.add_months(jan1, F.dayofmonth(d) - 1), F.month(d) - 1)
