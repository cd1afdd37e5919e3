"""Each job with a reference statement returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from compare import diff
from perinatal import queries
from perinatal.plans.reference_sql import all_reference_sql

CASES = sorted(all_reference_sql())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_matches_reference_sql(spark, data_root, name, scale):
    root = os.path.join(data_root, scale)
    problems = diff(getattr(queries, name)(spark, root), all_reference_sql()[name], root)
    assert not problems, "\n".join(problems)
