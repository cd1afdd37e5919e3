"""Reading numbers out of free text, as built-in Column expressions.

Flowsheet and lab values are free text (``120/80``, ``98.6``, ``refused``, ``<0.5``).
A value reads as a number only when the whole text is a plain decimal: optional
sign, digits, optional point and digits, with surrounding spaces. Anything else
gives NULL instead of an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number with optional sign and surrounding spaces.
DECIMAL_PATTERN = r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$"
# Whole number with surrounding spaces.
INTEGER_PATTERN = r"^ *[0-9]+ *$"
# One to three digits (a blood-pressure part after trimming).
PRESSURE_PART_PATTERN = r"^[0-9]{1,3}$"


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def is_decimal_text(value: Column | str) -> Column:
    """True when the text reads as a decimal number; NULL text gives NULL."""
    return _c(value).rlike(DECIMAL_PATTERN)


def to_decimal(value: Column | str, scale: int = 10) -> Column:
    """The decimal number in the text, exactly, or NULL when it does not read as one."""
    v = _c(value)
    return F.when(v.rlike(DECIMAL_PATTERN), F.trim(v).try_cast(f"decimal(38,{scale})"))


def to_double(value: Column | str) -> Column:
    """The number in the text as a double, or NULL."""
    v = _c(value)
    return F.when(v.rlike(DECIMAL_PATTERN), F.trim(v).try_cast("double"))


def to_number(value: Column | str, scale: int = 0, precision: int = 18) -> Column:
    """The number in the text as a decimal, rounded half away from zero to ``scale`` places."""
    return F.round(to_decimal(value), scale).try_cast(f"decimal({precision},{scale})")


def to_whole(value: Column | str) -> Column:
    """The number in the text rounded half away from zero to a whole number."""
    return to_number(value)


def to_int(value: Column | str) -> Column:
    """A whole number written with digits only (surrounding spaces allowed), else NULL."""
    v = _c(value)
    return F.when(v.rlike(INTEGER_PATTERN), F.trim(v).try_cast("int"))


def split_pair(value: Column | str, sep: str = "/") -> tuple[Column, Column]:
    """Text before and after the first ``sep``; both NULL when ``sep`` is absent."""
    v = _c(value)
    pos = F.instr(v, sep)
    has = pos > 0
    before = F.when(has, F.substring_index(v, sep, 1))
    after = F.when(has, F.substr(v, pos + F.lit(len(sep))))
    return before, after


def pressure_parts(value: Column | str) -> tuple[Column, Column, Column]:
    """Systolic and diastolic numbers of a blood-pressure text, and a parse status.

    Status is ``null`` for a NULL value, ``empty`` for blank text, ``no_slash`` when
    there is no ``/``, ``ok`` when both trimmed parts are one to three digits, else
    ``bad_part``.
    """
    v = _c(value)
    before, after = split_pair(v)
    sb, db = F.trim(before), F.trim(after)
    systolic = F.when(sb.rlike(PRESSURE_PART_PATTERN), sb.cast("int"))
    diastolic = F.when(db.rlike(PRESSURE_PART_PATTERN), db.cast("int"))
    status = (
        F.when(v.isNull(), F.lit("null"))
        .when(F.trim(v) == "", F.lit("empty"))
        .when(F.instr(v, "/") == 0, F.lit("no_slash"))
        .when(systolic.isNotNull() & diastolic.isNotNull(), F.lit("ok"))
        .otherwise(F.lit("bad_part"))
    )
    return systolic, diastolic, status


def to_study_date(text: Column | str) -> Column:
    """A date-time text narrowed to its date (the time of day is dropped)."""
    return F.substring(_c(text), 1, 10).cast("date")


def convert_unit(value: Column | str, factor: str) -> Column:
    """Multiply by an exact decimal factor given as text (e.g. ounces to kilograms)."""
    from decimal import Decimal

    return _c(value) * F.lit(Decimal(factor))
