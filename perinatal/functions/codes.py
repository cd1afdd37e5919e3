"""Code-set matching and recoding as Column expressions.

Code sets are written as text (see ``perinatal.config.DIAGNOSIS_SETS``):
``X`` is an exact code, ``X*`` a prefix, and ``X+`` the code itself or the prefix
``X.``. They compile into ``isin`` and ``startswith`` tests that Catalyst folds and
evaluates inside generated code.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def parse_code_set(spec: str) -> tuple[list[str], list[str]]:
    """Split a code-set text into exact codes and prefixes."""
    exact: list[str] = []
    prefixes: list[str] = []
    for token in spec.split():
        if token.endswith("*"):
            prefixes.append(token[:-1])
        elif token.endswith("+"):
            exact.append(token[:-1])
            prefixes.append(token[:-1] + ".")
        else:
            exact.append(token)
    return exact, prefixes


def matches_code_set(code: Column | str, spec: str) -> Column:
    """True when ``code`` is in the set (exact, case-sensitive text comparison)."""
    c = _c(code)
    exact, prefixes = parse_code_set(spec)
    cond = c.isin(exact) if exact else F.lit(False)
    for p in prefixes:
        cond = cond | c.startswith(p)
    return cond


def normalize_icd10(code: Column | str) -> Column:
    """Upper-case, trim spaces and insert the dot after the third character when absent."""
    c = F.upper(F.trim(_c(code)))
    return F.when(
        (F.instr(c, ".") == 0) & (F.length(c) > 3),
        F.concat(F.substring(c, 1, 3), F.lit("."), F.substr(c, F.lit(4))),
    ).otherwise(c)


def in_codes(col: Column | str, codes: Iterable, negate: bool = False) -> Column:
    """``IN`` / ``NOT IN`` over a code list."""
    cond = _c(col).isin(list(codes))
    return ~cond if negate else cond


def recode(col: Column | str, groups: Mapping[str, Sequence], default: object = None) -> Column:
    """Map many codes to one label per group; other codes give ``default``."""
    c = _c(col)
    expr = None
    for label, codes in groups.items():
        cond = c.isin(list(codes))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def any_flag(*conditions: Column) -> Column:
    """1 when any condition holds, else 0, never NULL."""
    expr = None
    for cond in conditions:
        expr = F.when(cond, 1) if expr is None else expr.when(cond, 1)
    return expr.otherwise(0)


def matches(col: Column | str, patterns: Sequence[str], unless: Sequence[str] = ()) -> Column:
    """Case-insensitive ``LIKE`` against any of ``patterns`` (``%`` and ``_`` wildcards), and none of ``unless``."""
    c = _c(col)
    cond = None
    for p in patterns:
        t = c.ilike(p)
        cond = t if cond is None else cond | t
    for p in unless:
        cond = cond & ~c.ilike(p)
    return cond


def classify_text(col: Column | str, rules: Sequence[tuple[Column, object]], default: object = None) -> Column:
    """The label of the first rule whose test holds, else ``default`` (an ordered ``CASE``)."""
    expr = None
    for cond, label in rules:
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def first_available(*cols: Column | str, default: object = None) -> Column:
    """The first non-NULL of ``cols``, else ``default``."""
    parts = [_c(c) for c in cols]
    if default is not None:
        parts.append(F.lit(default))
    return F.coalesce(*parts)


def exclude_status(col: Column | str, code: object) -> Column:
    """``col != code`` under three-valued logic: a NULL status fails the test too."""
    return _c(col) != F.lit(code)
