"""Drift and refresh of feature tables, on small made-up tables."""

from __future__ import annotations

import datetime as dt

from builders import T
from perinatal.plans.drift import monthly_drift
from perinatal.plans.refresh import changed_stays


def test_monthly_drift_by_hand(spark):
    rows = [
        (1, T("2023-07-06 01:00:00"), 1, " 2.5 "),
        (2, T("2023-07-31 23:59:00"), None, "refused"),
        (3, T("2023-08-01 00:00:00"), 4, ""),
        (4, T("2023-10-02 00:00:00"), 5, "7"),
        (5, None, 100, "100"),
    ]
    features = spark.createDataFrame(rows, "pat_enc_csn_id long, born timestamp_ntz, n int, txt string")
    got = {(r.column_name, r.delivery_month.month): tuple(r)[2:] for r in monthly_drift(features, "born").collect()}
    assert got == {
        ("n", 7): (2, 0.5, None, 1.0, None),
        ("n", 8): (1, 0.0, -0.5, 4.0, 3.0),
        ("n", 10): (1, 0.0, None, 5.0, None),
        ("txt", 7): (2, 0.0, None, 2.5, None),
        ("txt", 8): (1, 0.0, 0.0, None, None),
        ("txt", 10): (1, 0.0, None, 7.0, None),
        ("born", 7): (2, 0.0, None, None, None),
        ("born", 8): (1, 0.0, 0.0, None, None),
        ("born", 10): (1, 0.0, None, None, None),
    }
    assert {r.delivery_month for r in monthly_drift(features, "born").collect()} == {dt.date(2023, m, 1) for m in (7, 8, 10)}


def test_changed_stays_by_hand(spark):
    schema = "pat_enc_csn_id long, b double, a string, c array<int>"
    old = spark.createDataFrame([(1, 1.0, "x", [1]), (2, None, None, None), (3, 5.0, "x", [1]), (4, 0.0, "x", None)], schema)
    new = spark.createDataFrame([(1, 1.0000001, "x", [1]), (2, None, None, None), (3, 5.1, None, [1]), (4, 0.0, "x", [2]), (5, 1.0, "x", None)], schema)
    got = {(r.pat_enc_csn_id, r.change, tuple(r.changed_columns)) for r in changed_stays(old, new).collect()}
    assert got == {(3, "changed", ("a", "b")), (4, "changed", ("c",)), (5, "added", ())}
