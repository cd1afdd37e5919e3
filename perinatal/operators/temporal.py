"""Operators for events relative to an anchor time.

All operators are compositions of DataFrame joins, aggregates and windows. Groups may be
very uneven: one patient, stay or order can hold a large share of all rows.

* ``range_join`` / ``window_join``: equi-join on the entity key and on a bucket of time, then
  the exact test. An event only meets the anchors whose window touches its bucket.
* ``top_one`` / ``latest_per_group``: the top row per group as one
  aggregate of ``max``/``min`` over a struct of (order keys, payload). The
  aggregate is computed partially on the map side, so a group holding a third of
  all rows never lands in one task.
* ``sequence_events``, ``next_event``, ``previous_event``: a plain window would sort a hot group
  in a single task, so the windows run over (group, bucket of time). What a bucket must know
  of the others (how many rows come before it, the first row after it) is a small aggregate;
  it joins the bucket as one more row, which the window reads and the result leaves out.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from perinatal.functions.parse import to_study_date
from perinatal.functions.time import elapsed_micros, minute_boundaries, unit_number


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(n) if isinstance(n, str) else n for n in names]


def in_window(ts: str, start, end) -> Column:
    """``start <= ts < end``, from midnight to midnight. Bounds are dates or ISO texts, whose time of day is dropped."""
    return (F.col(ts) >= to_study_date(F.lit(str(start)))) & (F.col(ts) < to_study_date(F.lit(str(end))))


def study_window(df: DataFrame, ts: str, start, end) -> DataFrame:
    """Rows whose time lies in the half-open window; see :func:`in_window`."""
    return df.where(in_window(ts, start, end))


_OPS = {
    "<": lambda a, b: a < b,
    "<=": lambda a, b: a <= b,
    ">": lambda a, b: a > b,
    ">=": lambda a, b: a >= b,
}


def anchor_join(anchors: DataFrame, events: DataFrame, on: Sequence[str], ts: str, anchor: str, op: str, how: str = "inner") -> DataFrame:
    """Join events to anchors on shared keys, keeping events with ``ts <op> anchor``.

    The time test is part of the join condition, so a left join keeps anchors without qualifying events.
    """
    cond = _OPS[op](events[ts], anchors[anchor])
    for key in on:
        cond = cond & (anchors[key] == events[key])
    joined = anchors.join(events, cond, how)
    for key in on:
        joined = joined.drop(events[key])
    return joined


def range_join(
    anchors: DataFrame, events: DataFrame, on: Sequence[str], position: Column, low: Column, high: Column, width: int
) -> DataFrame:
    """Inner join of events to the anchors with equal ``on`` and ``low <= position <= high`` (whole numbers).

    Positions are cut into buckets of ``width``. An anchor is repeated for each bucket that its range touches, which is at
    most two where ``width`` is at least the range, and rows meet by key and bucket. Rows with a null bound, position
    or key match nothing. Other columns must differ between the two sides.
    """
    buckets = F.sequence(F.floor(low / F.lit(width)), F.floor(high / F.lit(width)))
    ranged = anchors.withColumns({"_low": low, "_high": high, "_bucket": F.explode(buckets)})
    placed = events.withColumn("_position", position).withColumn("_bucket", F.floor(F.col("_position") / F.lit(width)))
    joined = ranged.join(placed, [*on, "_bucket"], "inner").where(F.col("_position").between(F.col("_low"), F.col("_high")))
    return joined.drop("_low", "_high", "_position", "_bucket")


def window_join(
    anchors: DataFrame, events: DataFrame, on: Sequence[str], ts: str, anchor: str, op: str, unit: str, lo: int, hi: int
) -> DataFrame:
    """Events within a range of calendar boundaries of an anchor: ``lo <= boundaries from ts to anchor <= hi`` and ``ts <op> anchor``.

    Events after the anchor have negative counts, so "4 to 48 hours after" is ``lo=-48, hi=-4``.
    """
    at = unit_number(unit, anchor)
    joined = range_join(anchors, events, on, unit_number(unit, ts), at - F.lit(hi), at - F.lit(lo), hi - lo + 1)
    return joined.where(_OPS[op](F.col(ts), F.col(anchor)))


def top_one(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], payload: Sequence[str], latest: bool = True) -> DataFrame:
    """One row per group: the payload of the row with the greatest (or least) ``order`` tuple; NULL sorts lowest."""
    fields = [c.alias(f"_o{i}") for i, c in enumerate(_cols(order))] + [F.col(p).alias(p) for p in payload]
    top = df.groupBy(*keys).agg((F.max if latest else F.min)(F.struct(*fields)).alias("_top"))
    return top.select(*keys, *[F.col(f"_top.{p}").alias(p) for p in payload])


def latest_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], payload: Sequence[str]) -> DataFrame:
    """One row per group: the payload of the row with the greatest ``order`` tuple (NULL lowest)."""
    return top_one(df, keys, order, payload)


def _bucket_of(df: DataFrame, order: Sequence[str], bucket: Column | None) -> Column:
    """``bucket``, or the day of the first order column."""
    return F.to_date(F.col(order[0])) if bucket is None else bucket


def sequence_events(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column | None = None,
    row_num: str = "row_num",
    rev_row_num: str | None = "rev_row_num",
) -> DataFrame:
    """Number rows per group from the earliest (``row_num``) and latest (``rev_row_num``).

    ``order`` must make rows unique within a group (add tiebreak columns), so the
    numbering is deterministic. NULL sorts lowest. ``bucket`` must not fall where ``order``
    rises; by default it is the day of the first order column.

    Rows are numbered inside (group, bucket), starting from the number of rows in the
    group's earlier buckets.
    """
    rows = df.withColumn("_bucket", _bucket_of(df, order, bucket))
    by_bucket = Window.partitionBy(*keys).orderBy("_bucket")
    starts = (
        rows.groupBy(*keys, "_bucket")
        .agg(F.count(F.lit(1)).alias("_n"))
        .select(
            *keys,
            "_bucket",
            (F.sum("_n").over(by_bucket) - F.col("_n")).alias("_before"),
            F.sum("_n").over(Window.partitionBy(*keys)).alias("_total"),
        )
    )
    inside = Window.partitionBy(*keys, "_bucket").orderBy(F.col("_before").isNull(), *order).rowsBetween(Window.unboundedPreceding, 0)
    numbered = rows.unionByName(starts, allowMissingColumns=True).withColumns(
        {"_number": F.sum(F.coalesce("_before", F.lit(1))).over(inside), "_size": F.max("_total").over(inside)}
    )
    out = numbered.where(F.col("_before").isNull()).withColumn(row_num, F.col("_number").cast("int"))
    if rev_row_num:
        out = out.withColumn(rev_row_num, (F.col("_size") - F.col("_number") + 1).cast("int"))
    return out.drop("_bucket", "_before", "_total", "_number", "_size")


def _neighbour(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], carry: Sequence[str], prefix: str, bucket: Column | None, following: bool
) -> DataFrame:
    """Attach columns of the row after (or before) each row of a group.

    The row at a bucket's edge has its neighbour in the next bucket that holds rows, so each
    bucket's nearest row is copied there first.
    """
    rows = df.withColumn("_bucket", _bucket_of(df, order, bucket)).withColumn("_guest", F.lit(False))
    nearest = F.min if following else F.max
    by_bucket = Window.partitionBy(*keys).orderBy("_bucket" if following else F.desc("_bucket"))
    columns = list(dict.fromkeys([*order, *carry]))
    guests = (
        rows.groupBy(*keys, "_bucket")
        .agg(nearest(F.struct(*[F.col(c).alias(f"_c{i}") for i, c in enumerate(columns)])).alias("_row"))
        .withColumns({"_place": F.row_number().over(by_bucket), "_bucket": F.lag("_bucket").over(by_bucket)})
        .where(F.col("_place") > 1)
        .select(*[k for k in keys if k not in columns], "_bucket", F.lit(True).alias("_guest"), *[F.col(f"_row._c{i}").alias(c) for i, c in enumerate(columns)])
    )
    # a guest comes after all rows of its bucket, or before them
    inside = Window.partitionBy(*keys, "_bucket").orderBy(F.col("_guest") if following else F.desc("_guest"), *order)
    step = F.lead if following else F.lag
    joined = rows.unionByName(guests, allowMissingColumns=True).withColumns({prefix + c: step(c).over(inside) for c in carry})
    return joined.where(~F.col("_guest")).drop("_guest", "_bucket")


def next_event(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], carry: Sequence[str], prefix: str = "next_", bucket: Column | None = None
) -> DataFrame:
    """Attach the ``carry`` columns of the following row in the group as ``next_*``; order and buckets as in ``sequence_events``."""
    return _neighbour(df, keys, order, carry, prefix, bucket, following=True)


def previous_event(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], carry: Sequence[str], prefix: str = "previous_", bucket: Column | None = None
) -> DataFrame:
    """Attach the ``carry`` columns of the preceding row in the group as ``previous_*``."""
    return _neighbour(df, keys, order, carry, prefix, bucket, following=False)


def asof_latest(
    anchors: DataFrame,
    events: DataFrame,
    on: Sequence[str],
    ts: str,
    anchor: str,
    op: str,
    group: Sequence[str],
    ties: Sequence[str | Column],
    payload: Sequence[str],
    max_age: dt.timedelta | None = None,
) -> DataFrame:
    """As-of join: per ``group`` of anchors, the nearest event with ``ts <op> anchor``, at most ``max_age`` away (the limit included).

    ``<`` and ``<=`` look back for the latest event, ``>`` and ``>=`` ahead for the earliest. Among equal times the greatest
    ``ties`` wins. With a limit, events only meet the anchors whose window touches their bucket of time. One partial
    aggregation per group picks the event; no group is sorted.
    """
    if max_age is None:
        kept = anchor_join(anchors, events, on, ts, anchor, op)
    else:
        epoch = F.lit("1970-01-01").cast("timestamp_ntz")
        at, reach = elapsed_micros(epoch, anchor), max_age // dt.timedelta(microseconds=1)
        low, high = (at - F.lit(reach), at) if op in ("<", "<=") else (at, at + F.lit(reach))
        kept = range_join(anchors, events, on, elapsed_micros(epoch, ts), low, high, reach + 1).where(_OPS[op](F.col(ts), F.col(anchor)))
    nearness = F.col(ts) if op in ("<", "<=") else elapsed_micros(ts, anchor)
    return latest_per_group(kept, group, [nearness, *ties], payload)


def linked_records(
    anchors: DataFrame, links: DataFrame, anchor_link: str, link_key: str, anchor_id: str, record_id: str, extra: Column | None = None
) -> DataFrame:
    """Other records sharing a link value with each anchor (equi-join on the link, anchor's own record excluded)."""
    cond = (links[link_key] == anchors[anchor_link]) & (links[record_id] != anchors[anchor_id])
    if extra is not None:
        cond = cond & extra
    return anchors.join(links, cond, "inner")


def interval_end(start: Column, next_ts: Column, order_end: Column, cutoff: Column | None = None) -> Column:
    """When an infusion segment stops.

    Without a cut-off: the next row's time, else a later order end, else the start.
    With a cut-off D: the next row's time if before D, else the order end if it
    lies between the start and D, else D.
    """
    if cutoff is None:
        return F.when(next_ts.isNotNull(), next_ts).when(order_end > start, order_end).otherwise(start)
    return F.when(next_ts < cutoff, next_ts).when((order_end < cutoff) & (order_end > start), order_end).otherwise(cutoff)


def integrate_rate(rate: Column, single: Column, start: Column, stop: Column, factor: Column, elapsed: bool = False) -> Column:
    """Sixty times a segment's amount, exactly: ``single x 60`` without a rate, else ``rate x minutes x factor``.

    Minutes count minute boundaries crossed, or with ``elapsed`` the time that really passed. Summing these and dividing by 60 once
    keeps totals exact.
    """
    if elapsed:
        minutes = (elapsed_micros(start, stop) / F.lit(60_000_000)).cast("decimal(14,6)")
    else:
        minutes = minute_boundaries(start, stop).cast("decimal(20,0)")
    infused = rate * minutes * factor
    return F.when(rate.isNull(), single * F.lit(60)).otherwise(infused).cast("decimal(38,6)")
