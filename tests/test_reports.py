"""Report jobs against brute-force versions computed in Python from the same rows."""

from __future__ import annotations

import os
from collections import Counter

from perinatal.config import DEFAULT_CONFIG, DIAGNOSIS_SETS
from perinatal.plans import history, table
from perinatal.sources.tables import load_sources


def _in_set(code: str, spec: str) -> bool:
    for token in spec.split():
        if token.endswith("*") and code.startswith(token[:-1]):
            return True
        if token.endswith("+") and (code == token[:-1] or code.startswith(token[:-1] + ".")):
            return True
        if token[-1] not in "*+" and code == token:
            return True
    return False


def _normalize(code: str) -> str:
    c = code.strip(" ").upper()
    if "." not in c and len(c) > 3:
        c = c[:3] + "." + c[3:]
    return c


def test_code_set_matches_by_brute_force(spark, data_root):
    root = os.path.join(data_root, "odd")
    src = load_sources(spark, root)
    counts = Counter()
    for r in src.diagnosis_entries.select("icd10_codes").collect():
        for code in set(r.icd10_codes or []):
            counts[code] += 1
    want = set()
    for flag, spec in DIAGNOSIS_SETS.items():
        for code, n in counts.items():
            if code is None:
                continue
            if _in_set(code, spec):
                want.add((flag, code, "match", n))
            elif _in_set(_normalize(code), spec):
                want.add((flag, code, "near_miss", n))
    got = {tuple(r) for r in history.code_set_matches(src, DEFAULT_CONFIG).collect()}
    assert got == want
    assert any(k == "near_miss" for _, _, k, _ in got)


def test_feature_coverage_by_brute_force(spark, data_root):
    src = load_sources(spark, os.path.join(data_root, "sf0.01"))
    ft = table.feature_table_one_row(src, DEFAULT_CONFIG)
    ints = {f.name for f in ft.schema.fields if f.dataType.simpleString() in ("int", "bigint")}
    rows = ft.collect()
    got = {r.column_name: r for r in table.feature_coverage(src, DEFAULT_CONFIG).collect()}
    assert set(got) == set(ft.columns)
    for c in ft.columns:
        values = [r[c] for r in rows]
        non_null = [v for v in values if v is not None]
        g = got[c]
        assert (g.n_rows, g.non_null) == (len(values), len(non_null)), c
        assert g.distinct_values == len({str(v) for v in non_null}), c
        assert g.ones == (sum(1 for v in non_null if v == 1) if c in ints else None), c
