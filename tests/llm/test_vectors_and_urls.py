"""Vector search and URL rules against brute force; vectors and addresses are made up for the tests."""

from __future__ import annotations

import random
import re

import numpy as np

from perinatal.llm import url_filter, vector_search


def test_nearest_vectors_match_all_pairs(spark):
    dice = np.random.default_rng(1)
    rows = dice.normal(size=(700, 16)) * 0.3
    rows[100:300] = rows[100]  # many ties
    data = [(i, [float(x) for x in v]) for i, v in enumerate(rows)]
    data += [(900, None), (901, [float("nan")] * 16), (902, [None] * 16), (None, [1.0] * 16)]
    table = spark.createDataFrame(data, "vec_id long, embedding array<float>").repartition(4)
    got = vector_search.nearest(vector_search.whole_numbers(table, 64), "vec_id % 20 = 0", 20).collect()
    whole = np.floor(rows.astype(np.float32).astype(float) * 64).astype(int)
    want = set()
    for q in range(0, 700, 20):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(700), -scores)).tolist() if i != q][:20]
        want |= {(q, rank + 1, i, int(scores[i])) for rank, i in enumerate(best)}
    assert {tuple(r) for r in got} == want


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0]), (20, [2.0]), (21, [2.0])], "vec_id long, embedding array<float>")
    vectors = vector_search.whole_numbers(table, 1)
    got = {tuple(r) for r in vector_search.nearest(vectors, "vec_id % 20 = 0", 20).collect()}
    assert got == {(0, 1, 20, 2), (0, 2, 21, 2), (20, 1, 21, 4), (20, 2, 0, 2)}
    assert vector_search.nearest(vectors.limit(0), "vec_id % 20 = 0", 20).count() == 0


def test_rules_match_a_plain_reading(spark):
    rules = [url_filter.HostRule("allow", "com", "/"), url_filter.HostRule("block", "a.com", "/en/"), url_filter.HostRule("allow", "www.a.com", "/en/")]
    dice = random.Random(1)
    parts = ["a", "www", "com", "net", "casino", "xa"]
    urls = [f"http://{'.'.join(dice.choices(parts, k=dice.randint(1, 4)))}{dice.choice(['', '/', '/en/x', '/en', '?a.com/en/', '/b.a.com/en/'])}" for _ in range(400)]
    urls += [None, "", "a.com/en/", "HTTP://WWW.A.COM/en/?q", "x://a.com/en/" + "y" * 5000]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    for row in url_filter.judge(pages, rules, ["*casino*/*"]).collect():
        url = urls[row.page_id] or ""
        found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url)
        host, path = (found[1].lower(), found[2]) if found else ("", "")
        fits = [r for r in rules if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)]
        best = max(fits, key=lambda r: len(r.name), default=None)
        verdict = best.verdict if best else "block" if "casino" in host else "allow"
        assert (row.host, row.path, row.rule, row.verdict) == (host, path, best and best.name, verdict)
