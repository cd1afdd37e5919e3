"""Calendar-boundary date arithmetic as built-in Column expressions.

Clinical definitions often count calendar boundaries crossed ("within one month"
means this or the previous calendar month; 10:59 to 11:01 crosses one hour
boundary), which differs from Spark's ``timestampdiff`` that counts whole elapsed
units. These helpers express the boundary counts with ``year``/``month``/``hour``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def year_boundaries(a: Column | str, b: Column | str) -> Column:
    """Year boundaries crossed from ``a`` to ``b``."""
    return F.year(_c(b)) - F.year(_c(a))


def month_boundaries(a: Column | str, b: Column | str) -> Column:
    """Month boundaries crossed from ``a`` to ``b``: 12*(year diff) + month diff."""
    return year_boundaries(a, b) * 12 + F.month(_c(b)) - F.month(_c(a))


def day_boundaries(a: Column | str, b: Column | str) -> Column:
    """Days between the calendar dates of ``a`` and ``b``."""
    return F.datediff(F.to_date(_c(b)), F.to_date(_c(a)))


def hour_boundaries(a: Column | str, b: Column | str) -> Column:
    """Hour boundaries crossed: 24*(days between the dates) + hour diff."""
    return day_boundaries(a, b).cast("bigint") * 24 + F.hour(_c(b)) - F.hour(_c(a))


def minute_boundaries(a: Column | str, b: Column | str) -> Column:
    """Minute boundaries crossed: 60*(hour boundaries) + minute diff."""
    return hour_boundaries(a, b) * 60 + F.minute(_c(b)) - F.minute(_c(a))


def boundary_diff(unit: str, a: Column | str, b: Column | str) -> Column:
    """Boundaries of ``unit`` (year, month, day, hour, minute) crossed from ``a`` to ``b``."""
    fns = {
        "year": year_boundaries,
        "month": month_boundaries,
        "day": day_boundaries,
        "hour": hour_boundaries,
        "minute": minute_boundaries,
    }
    return fns[unit](a, b)


def unit_number(unit: str, ts: Column | str) -> Column:
    """The number of the calendar unit that holds ``ts``; two times' numbers differ by the boundaries between them."""
    return boundary_diff(unit, F.lit("1970-01-01").cast("timestamp_ntz"), ts)


def _micros_of_day(ts: Column) -> Column:
    seconds = F.date_part(F.lit("SECOND"), ts)  # seconds with microsecond fraction
    return (F.hour(ts) * 3600 + F.minute(ts) * 60).cast("bigint") * 1_000_000 + (seconds * 1_000_000).cast("bigint")


def elapsed_micros(a: Column | str, b: Column | str) -> Column:
    """Microseconds from ``a`` to ``b`` on the wall clock.

    Built from calendar days and time-of-day fields, so for timestamps without a
    zone the result never depends on the session time zone (no daylight-saving
    hour appears or disappears).
    """
    x, y = _c(a), _c(b)
    return day_boundaries(x, y).cast("bigint") * 86_400_000_000 + _micros_of_day(y) - _micros_of_day(x)


def elapsed_minutes(a: Column | str, b: Column | str) -> Column:
    """Whole elapsed minutes from ``a`` to ``b``, rounded down."""
    return elapsed_unit("minute", a, b)


def elapsed_unit(unit: str, a: Column | str, b: Column | str) -> Column:
    """Whole elapsed units from ``a`` to ``b``, rounded down (minute, hour or day)."""
    micros = {"minute": 60_000_000, "hour": 3_600_000_000, "day": 86_400_000_000}[unit]
    return F.floor(elapsed_micros(a, b) / F.lit(micros)).cast("bigint")


def hour_start(ts: Column | str) -> Column:
    """The timestamp truncated to its hour, from its calendar fields (no time-zone conversion)."""
    t = _c(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))


def age_years(birth: Column | str, at: Column | str) -> Column:
    """Age in whole years: year boundaries, less 1 if the anniversary lies after ``at``.

    The anniversary is ``birth`` plus that many years, clamped to the month end, so a
    person born on 29 February is 23 on 2023-02-28.
    """
    n = year_boundaries(birth, at)
    anniversary = F.timestamp_add("YEAR", n, _c(birth))
    return (n - F.when(anniversary > _c(at), 1).otherwise(0)).cast("int")


def weeks_and_days(days: Column | str) -> tuple[Column, Column]:
    """Whole weeks and remaining days of a day count."""
    d = _c(days)
    return F.floor(d / 7).cast("int"), (d % 7).cast("int")
