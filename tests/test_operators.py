"""Generic operators against brute-force versions on small rows that include a hot group."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import defaultdict

from pyspark.sql import functions as F

from perinatal.operators.graph import connected_components
from perinatal.operators.temporal import asof_latest, latest_per_group, next_event, previous_event, sequence_events, window_join


def _rows(n_hot=400, n_small=60, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n_hot):  # one group holds most of the rows
        rows.append(("hot", rnd.randint(0, 50), i, None if i % 17 == 0 else f"v{rnd.randint(0, 9)}"))
    for g in range(n_small):
        for i in range(rnd.randint(1, 4)):
            rows.append((f"g{g}", rnd.randint(0, 5), i, f"v{i}"))
    return rows


def test_sequence_events_matches_sorting(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "k string, t int, line int, v string")
    got = {
        (r.k, r.line): (r.row_num, r.rev_row_num)
        for r in sequence_events(df, ["k"], ["t", "line"], bucket=F.floor(F.col("t") / 7)).collect()
    }
    groups = defaultdict(list)
    for k, t, line, v in rows:
        groups[k].append((t, line))
    want = {}
    for k, items in groups.items():
        items.sort()
        for i, (t, line) in enumerate(items):
            want[(k, line)] = (i + 1, len(items) - i)
    assert got == want


def test_next_event_is_following_row(spark):
    rows = _rows(seed=3)
    df = spark.createDataFrame(rows, "k string, t int, line int, v string")
    got = {(r.k, r.line): r.next_t for r in next_event(df, ["k"], ["t", "line"], ["t"], bucket=F.floor(F.col("t") / 5)).collect()}
    groups = defaultdict(list)
    for k, t, line, v in rows:
        groups[k].append((t, line))
    want = {}
    for k, items in groups.items():
        items.sort()
        for i, (t, line) in enumerate(items):
            want[(k, line)] = items[i + 1][0] if i + 1 < len(items) else None
    assert got == want


def test_previous_event_is_preceding_row_also_without_a_time(spark):
    rows = [("a", None if i % 40 == 0 else dt.datetime(2023, 1, 1 + i * 7 % 25, i % 24), i) for i in range(300)] + [(None, dt.datetime(2023, 1, 1), 0)]
    df = spark.createDataFrame(rows, "k string, t timestamp_ntz, line int")
    order = sorted((r for r in rows if r[0]), key=lambda r: (r[1] is not None, r[1] or 0, r[2]))
    got = {(r.k, r.line): (r.previous_t, r.previous_line) for r in previous_event(df, ["k"], ["t", "line"], ["t", "line"]).collect()}
    assert got == {("a", r[2]): before[1:] for r, before in zip(order, [(None, None, None), *order])} | {(None, 0): (None, None)}


def _times(rnd, n):
    """Times around month ends, midnight and full hours, some missing."""
    base = dt.datetime(2023, 2, 28, 22)
    steps = [dt.timedelta(minutes=m) for m in (0, 1, 59, 60, 119, 120, 1439, 1440, 1441, 2879, 2880, 2881, 43200, 44640)]
    return [None if rnd.random() < 0.05 else base + rnd.choice([-1, 1]) * (rnd.choice(steps) + rnd.choice(steps)) for _ in range(n)]


def _anchors_and_events(spark, seed):
    rnd = random.Random(seed)
    anchors = [(i % 7, i, t) for i, t in enumerate(_times(rnd, 60))]
    events = [(rnd.choice([0, 0, 0, 1, 2, 3, None]), i, t) for i, t in enumerate(_times(rnd, 500))]
    frames = spark.createDataFrame(anchors, "k int, a int, at timestamp_ntz"), spark.createDataFrame(events, "k int, e int, ts timestamp_ntz")
    return anchors, events, *frames


def test_window_join_counts_boundaries_like_all_pairs(spark):
    anchors, events, a, e = _anchors_and_events(spark, 1)
    hour, month = (lambda t: t.toordinal() * 24 + t.hour), (lambda t: t.year * 12 + t.month)
    for unit, number, lo, hi, op, test in (("hour", hour, -48, -4, ">", lambda t, at: t > at), ("month", month, 0, 1, "<=", lambda t, at: t <= at)):
        got = sorted((r.a, r.e) for r in window_join(a, e, ["k"], "ts", "at", op, unit, lo, hi).collect())
        pairs = [(i, j) for k, i, at in anchors for k2, j, t in events if k == k2 and at and t and test(t, at) and lo <= number(at) - number(t) <= hi]
        assert got == sorted(pairs) and got


def test_asof_latest_takes_the_nearest_event_up_to_the_limit(spark):
    anchors, events, a, e = _anchors_and_events(spark, 2)
    tests = {"<=": lambda t, at: t <= at, "<": lambda t, at: t < at, ">": lambda t, at: t > at}
    for op, test in tests.items():
        for limit in (dt.timedelta(hours=24), None):
            got = {r.a: r.e for r in asof_latest(a, e, ["k"], "ts", "at", op, ["a"], ["e"], ["e"], limit).collect()}
            want = {}
            for k, i, at in anchors:
                near = [(-abs(t - at), j) for k2, j, t in events if k == k2 and at and t and test(t, at) and (limit is None or abs(t - at) <= limit)]
                want |= {i: max(near)[1]} if near else {}
            assert got == want and got


def test_latest_per_group_breaks_ties_and_keeps_nulls_lowest(spark):
    df = spark.createDataFrame(
        [("a", 1, None), ("a", 1, "x"), ("a", 0, "z"), ("b", None, "q"), ("b", 2, None)], "k string, t int, v string"
    )
    got = {r.k: r.v for r in latest_per_group(df, ["k"], ["t", "v"], ["v"]).collect()}
    assert got == {"a": "x", "b": None}


def test_connected_components_matches_union_find(spark):
    rnd = random.Random(11)
    edges = [(n, rnd.randint(0, 40)) for n in range(120) for _ in range(rnd.randint(0, 2))]
    edges += [(n, 999) for n in range(0, 120, 3)]  # one value shared by a third of the nodes
    df = spark.createDataFrame(edges, "n long, v long")
    got = {r.n: r.group_id for r in connected_components(df, "n", "v").collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    by_value = defaultdict(list)
    for n, v in edges:
        by_value[v].append(n)
    for nodes in by_value.values():
        for other in nodes[1:]:
            ra, rb = find(nodes[0]), find(other)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for n, _ in edges:
        members[find(n)].append(n)
    want = {n: min(ns) for ns in members.values() for n in ns}
    assert got == want


def test_quantiles_within_rank_error(spark, data_root):
    import os

    from perinatal import queries
    from perinatal.functions.parse import to_double

    root = os.path.join(data_root, "sf0.01")
    got = {r.flo_meas_id: r for r in queries.approx_measure_quantiles(spark, root).collect()}
    values = defaultdict(list)
    fv = spark.read.parquet(os.path.join(root, "flowsheet_values.parquet"))
    for r in fv.select("flo_meas_id", to_double("meas_value").alias("x")).where("x is not null").collect():
        values[r.flo_meas_id].append(r.x)
    import math

    for meas, xs in values.items():
        xs.sort()
        n = len(xs)
        assert got[meas].n_values == n
        for q, name in [(0.05, "p05"), (0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.95, "p95")]:
            target = max(1, math.ceil(q * n))
            value = getattr(got[meas], name)
            ranks = [i + 1 for i, x in enumerate(xs) if x == value]
            assert ranks, (meas, name)
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1, (meas, name)


def test_distinct_patients_per_category_close(spark, data_root):
    import os

    from perinatal import queries

    root = os.path.join(data_root, "sf0.01")
    got = {r.category: r for r in queries.approx_distinct_patients_per_code(spark, root).collect()}
    dx = spark.read.parquet(os.path.join(root, "diagnosis_entries.parquet"))
    exact = (
        dx.select("pat_id", F.explode(F.array_distinct(F.transform("icd10_codes", lambda c: F.upper(F.substring(c, 1, 3))))).alias("c"))
        .groupBy("c")
        .agg(F.count_distinct("pat_id").alias("n"), F.count(F.lit(1)).alias("e"))
        .collect()
    )
    for r in exact:
        est = got[r.c]
        assert est.n_entries == r.e
        allowed = 2 if r.n < 100 else 0.05 * r.n
        assert abs(est.n_patients - r.n) <= allowed


def test_connected_components_follow_a_long_chain(spark):
    edges = spark.createDataFrame([(i, v) for i in range(300) for v in (i, i + 1)], "n long, v long")
    assert connected_components(edges, "n", "v").select("group_id").distinct().collect() == [(0,)]


def test_long_stay_is_aggregated_before_its_rows_meet(spark, data_root):
    """Without broadcasts, a partial aggregation must stand between the join and the last shuffle by stay."""
    from perinatal import queries

    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")
    before = [spark.conf.get(k) for k in keys]
    spark.conf.set(keys[0], "-1")
    spark.conf.set(keys[1], "false")
    try:
        plan = queries.admission_vitals(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in zip(keys, before, strict=True):
            spark.conf.set(key, value)
    above = plan[: plan.index("_part")]
    assert "partial_" in above and "Exchange hashpartitioning(pat_id" in above
