"""Relational operators: collapses, conditional pivots, lookups and flags.

Each pivot is one ``groupBy().agg()`` of conditional expressions, so every feature
of a stage comes out of a single partial-plus-final aggregation instead of one
pass per feature. Lookups join without hints: Spark broadcasts a side only when
its measured size is under ``spark.sql.autoBroadcastJoinThreshold`` (and AQE
re-checks at runtime), and falls back to a shuffle join beyond it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perinatal.functions.codes import matches_code_set
from perinatal.functions.text import join_labels


def shuffled(df: DataFrame) -> DataFrame:
    """Mark a table that grows with the number of patients or orders: its next join shuffles it and never broadcasts it.

    Spark takes the size of a few Parquet columns for their size in memory, which can be twenty times as much, so it
    would send such a table whole through the driver to every executor.
    """
    return df.hint("merge")


def collapse(df: DataFrame, keys: Sequence[str], cols: Mapping[str, Column]) -> DataFrame:
    """One row per key; each output column is the minimum of its expression, taken on its own."""
    return df.groupBy(*keys).agg(*[F.min(expr).alias(name) for name, expr in cols.items()])


_SETS_PER_MASK = 62


def code_flags(df: DataFrame, keys: Sequence[str], code: str, code_sets: Mapping[str, str], codes: DataFrame | None = None) -> DataFrame:
    """A 0/1 column per code set: 1 when any row's code matches the set.

    Every distinct code is tested against the sets once and gets a bit mask of those it is in; rows look up their code's
    mask, and each group's masks are merged bit by bit. ``codes`` may name where to read the distinct codes from when that
    is cheaper than ``df``.
    """
    names = list(code_sets)
    chunks = [names[i : i + _SETS_PER_MASK] for i in range(0, len(names), _SETS_PER_MASK)]

    def mask(chunk: Sequence[str]) -> Column:
        bits = [F.when(matches_code_set(code, code_sets[name]), F.lit(1 << k)).otherwise(0).cast("bigint") for k, name in enumerate(chunk)]
        return reduce(lambda left, right: left + right, bits)

    masks = (df if codes is None else codes).select(code).distinct().select(code, *[mask(c).alias(f"_mask{i}") for i, c in enumerate(chunks)])
    merged = df.join(masks, code, "left").groupBy(*keys).agg(*[F.coalesce(F.bit_or(f"_mask{i}"), F.lit(0)).alias(f"_mask{i}") for i in range(len(chunks))])
    flags = [F.getbit(f"_mask{i}", F.lit(k)).cast("int").alias(name) for i, chunk in enumerate(chunks) for k, name in enumerate(chunk)]
    return merged.select(*keys, *flags)


def pivot_sum(
    df: DataFrame, keys: Sequence[str], code: str, value: Column, spec: Mapping[str, str], out_type: str = "decimal(38,0)"
) -> DataFrame:
    """Sum of ``value`` per code into one column per code; 0 when a code has no row."""
    return df.groupBy(*keys).agg(
        *[
            F.coalesce(F.sum(F.when(F.col(code) == c, value)), F.lit(0)).cast(out_type).alias(name)
            for name, c in spec.items()
        ]
    )


def count_distinct_by(df: DataFrame, keys: Sequence[str], item: str, groups: Mapping[str, Column]) -> DataFrame:
    """Exact distinct count of ``item`` per condition, one column per condition."""
    return df.groupBy(*keys).agg(
        *[F.count_distinct(F.when(cond, F.col(item))).alias(name) for name, cond in groups.items()]
    )


def exists_flag(df: DataFrame, other: DataFrame, key: str, name: str) -> DataFrame:
    """Add ``name`` = 1 when ``other`` has a row with the same key, else 0."""
    present = other.select(F.col(key)).distinct().withColumn(name, F.lit(1))
    return df.join(present, key, "left").withColumn(name, F.coalesce(F.col(name), F.lit(0)))


def count_or_zero(anchors: DataFrame, counts: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """Left-join per-key counts back to every anchor and fill missing counts with 0."""
    joined = anchors.join(counts, key, "left")
    for c in cols:
        joined = joined.withColumn(c, F.coalesce(F.col(c), F.lit(0).cast("bigint")))
    return joined


def unique_lookup(lookup: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """A lookup with one value per key (the least), so decoding never multiplies rows."""
    return lookup.groupBy(*keys).agg(F.min(value).alias(value))


def decode(df: DataFrame, lookup: DataFrame, on: Sequence[str], name: str, alias: str) -> DataFrame:
    """Left lookup of ``name`` by ``on``; unknown codes give NULL."""
    lk = unique_lookup(lookup, on, name).withColumnRenamed(name, alias)
    return df.join(lk, list(on), "left")


def list_labels(
    df: DataFrame,
    key: str,
    lists: Mapping[str, tuple[str, str]],
    code_names: DataFrame,
    sep: str = ";",
) -> DataFrame:
    """Decode code-list columns into sorted ``sep``-joined name lists, one row per key.

    ``lists`` maps output name to (list column, lookup category). Unknown codes are
    dropped, repeats kept, NULL when no name remains.
    """
    tagged = F.array(
        *[
            F.struct(F.lit(out).alias("out"), F.lit(cat).alias("category"), F.col(col).alias("codes"))
            for out, (col, cat) in lists.items()
        ]
    )
    exploded = (
        df.select(F.col(key), F.explode(tagged).alias("t"))
        .select(key, "t.out", "t.category", F.explode("t.codes").alias("code"))
    )
    names = unique_lookup(code_names, ["category", "code"], "name")
    decoded = exploded.join(names, ["category", "code"], "inner")
    agg = decoded.groupBy(key).agg(
        *[F.sort_array(F.collect_list(F.when(F.col("out") == out, F.col("name")))).alias(out) for out in lists]
    )
    return agg.select(key, *[join_labels(out, sep).alias(out) for out in lists])


def resolve_multi(df: DataFrame, keys: Sequence[str], col: str, label: str) -> DataFrame:
    """The single distinct non-NULL value per key, ``label`` when there are several, NULL when none."""
    return df.groupBy(*keys).agg(
        F.when(F.count_distinct(F.col(col)) > 1, F.lit(label)).otherwise(F.max(F.col(col))).alias(col)
    )


def union_events(*dfs: DataFrame) -> DataFrame:
    """Distinct union by column name."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    return out.distinct()


def assemble(base: DataFrame, stages: Sequence[tuple[DataFrame, str | Sequence[str]]]) -> DataFrame:
    """Left-join each stage onto ``base`` by its key columns."""
    out = base
    for stage, key in stages:
        out = out.join(stage, key if isinstance(key, (list, tuple)) else [key], "left")
    return out


def project_features(df: DataFrame, spec: Mapping[str, Column | str]) -> DataFrame:
    """Select and rename: output name to source column name or expression."""
    return df.select(*[(F.col(v) if isinstance(v, str) else v).alias(k) for k, v in spec.items()])


def distinct_rows(df: DataFrame) -> DataFrame:
    """Remove whole-row duplicates."""
    return df.distinct()


def order_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort for presentation at a sink; jobs never depend on row order."""
    return df.orderBy(*keys)


def join_role(df: DataFrame, table: DataFrame, left_key: str, right_key: str, prefix: str, cols: Sequence[str]) -> DataFrame:
    """Left-join ``table`` a second time in another role (for example the newborn), its columns prefixed."""
    role = table.select(F.col(right_key).alias(f"{prefix}{right_key}"), *[F.col(c).alias(f"{prefix}{c}") for c in cols])
    return df.join(role, df[left_key] == role[f"{prefix}{right_key}"], "left").drop(f"{prefix}{right_key}")


def link_events(start: DataFrame, *hops: tuple[DataFrame, str | Sequence[str] | Column]) -> DataFrame:
    """Inner equi-join chain from ``start`` through bridge tables to facts."""
    out = start
    for table, on in hops:
        out = out.join(table, on, "inner")
    return out


def value_set_join(
    events: DataFrame, members: str, include: Sequence, exclude_col: str | None = None, exclude: Sequence = ()
) -> Column:
    """Membership of a row's group list ``members`` in any ``include`` group, unless ``exclude_col`` is in ``exclude``.

    Groups are held as an array per item (the many-to-many link pre-aggregated),
    so the test is one ``arrays_overlap`` and never multiplies rows.
    """
    groups = F.array(*[F.lit(g) for g in include])
    cond = F.coalesce(F.arrays_overlap(F.col(members), groups.cast(events.schema[members].dataType)), F.lit(False))
    if exclude_col and exclude:
        cond = cond & ~F.col(exclude_col).isin(list(exclude))
    return cond


def _pick(fn, code: str, c, order: Sequence[Column], value: Column) -> Column:
    fields = [o.alias(f"o{i}") for i, o in enumerate(order)] + [value.alias("v")]
    return fn(F.when(F.col(code) == c, F.struct(*fields)))["v"]


def measure_aggs(code: str, order: Sequence[Column], spec: Mapping[str, tuple[str, str, Column]]) -> list[Column]:
    """The aggregate expressions of ``pivot_measures``, for use inside a larger aggregation."""
    aggs = []
    for name, (c, kind, value) in spec.items():
        if kind == "first":
            aggs.append(_pick(F.min, code, c, order, value).alias(name))
        elif kind == "last":
            aggs.append(_pick(F.max, code, c, order, value).alias(name))
        elif kind == "min":
            aggs.append(F.min(F.when(F.col(code) == c, value)).alias(name))
        else:
            aggs.append(F.max(F.when(F.col(code) == c, value)).alias(name))
    return aggs


def pivot_measures(
    df: DataFrame,
    keys: Sequence[str],
    code: str,
    order: Sequence[Column],
    spec: Mapping[str, tuple[str, str, Column]],
) -> DataFrame:
    """First, last, minimum or maximum of a value per code, all in one aggregation.

    ``spec`` maps output name to (code value, kind, value expression), kind one of
    ``first``/``last`` (by ``order``, NULL lowest; the chosen row counts even with a
    NULL value) or ``min``/``max`` (over non-NULL values).
    """
    return df.groupBy(*keys).agg(*measure_aggs(code, order, spec))


def extreme_of(code: str, codes: Sequence, value: Column, kind: str = "max", field: str | None = None) -> Column:
    """Aggregate: greatest (``max``) or least (``min``) ``value`` over rows whose ``code`` is in ``codes``.

    ``value`` may be a struct that orders rows (for example a case-folded key and
    the raw text); ``field`` then names the struct field to return.
    """
    fn = F.max if kind == "max" else F.min
    picked = fn(F.when(F.col(code).isin(list(codes)), value))
    return picked[field] if field else picked


def pivot_extreme(
    df: DataFrame, keys: Sequence[str], code: str, spec: Mapping[str, tuple[Sequence, Column, str, str | None]]
) -> DataFrame:
    """Greatest or least value per code set in one aggregation: output name to (codes, value, kind, field)."""
    return df.groupBy(*keys).agg(*[extreme_of(code, codes, value, kind, field).alias(name) for name, (codes, value, kind, field) in spec.items()])


def merge_synonyms(
    latest: DataFrame, keys: Sequence[str], code: str, value: str, groups: Mapping[str, Sequence], extra: Sequence[Column] = ()
) -> DataFrame:
    """Fold the values of synonym codes into one column per analyte (the greatest value), plus ``extra`` aggregates."""
    return latest.groupBy(*keys).agg(
        *[F.max(F.when(F.col(code).isin(list(codes)), F.col(value))).alias(name) for name, codes in groups.items()], *extra
    )
