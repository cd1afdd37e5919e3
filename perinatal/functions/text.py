"""Free-text comparison helpers.

Clinical answers are compared as a case-insensitive database would: ignoring case
and trailing spaces. Ordering by ``(lower(rtrim(v)), v)`` gives a total order that
agrees with that comparison and breaks its ties deterministically.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def fold(value: Column | str) -> Column:
    """The comparison form of a text: lower case, trailing spaces removed."""
    return F.lower(F.rtrim(_c(value)))


def equals_ci(value: Column | str, text: str) -> Column:
    """Text equality ignoring case and trailing spaces."""
    return fold(value) == F.lit(text.rstrip(" ").lower())


def contains_ci(value: Column | str, text: str) -> Column:
    """Substring test ignoring case."""
    return F.contains(F.lower(_c(value)), F.lit(text.lower()))


def ci_key(value: Column | str) -> Column:
    """A struct that orders texts case-insensitively, ties broken by the raw text."""
    v = _c(value)
    return F.struct(fold(v).alias("k"), v.alias("v"))


def join_labels(values: Column | str, sep: str = ";") -> Column:
    """Join a list of labels with ``sep``; NULL when the list is empty or NULL."""
    a = _c(values)
    return F.when(F.size(a) > 0, F.array_join(a, sep))
