"""Target-like draws against a plain count of every feature; all texts here are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from perinatal.llm import resampling

SCHEMA = "doc_id long, text string, weight string, range string, rank string"


def features_of(text, longest):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return words, [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def expected(rows, target, longest, buckets, percent, seed):
    bucket = lambda f: zlib.crc32(f.encode()) % buckets
    source = Counter(bucket(f) for _, t in rows for f in features_of(t, longest)[1])
    wanted = Counter(bucket(f) for t in target for f in features_of(t, longest)[1])
    all_s, all_t = source.total() + buckets, wanted.total() + buckets
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * all_s / ((source[b] + 1) * all_t)))
    out, eligible = [], []
    for doc_id, text in rows:
        words, features = features_of(text, longest)
        weight = sum(gain(bucket(f)) for f in features)
        h = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        out.append((doc_id, len(features), weight, score))
        if len(words) >= 20:
            eligible.append((-score, doc_id))
    ranks = {d: k for k, (_, d) in enumerate(sorted(eligible)[: len(eligible) * percent // 100], 1)}
    return {(*row, ranks.get(row[0])) for row in out}


@pytest.mark.parametrize("longest", [1, 2, 3])
def test_draws_match_counting_every_feature(spark, longest, monkeypatch):
    monkeypatch.setattr(resampling, "HEAD_SIZE", 15)  # most words stay outside the head
    dice = random.Random(longest)
    vocabulary = ["the", "The", "of", "É", "é", "zig-zag", "x" * 60, "a b", "日本", *(f"w{i}" for i in range(80))]
    text = lambda n: dice.choice([" ", ", ", "\n"]).join(dice.choices(vocabulary, [200 / (k + 1) for k in range(len(vocabulary))], k=n))
    rows = [(i, text(dice.randint(0, 60))) for i in range(400)] + [(400, None), (401, ""), (402, "?!"), (403, text(30_000))]
    target = [text(40).replace("w1", "w7") for _ in range(20)] + [None]
    docs = spark.createDataFrame([(*r, "a", "b", "c") for r in rows], SCHEMA).repartition(7)
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    got = resampling.resample(docs, wanted, 10, 2024, features=resampling.Features(longest, 500)).collect()
    assert {tuple(r) for r in got} == expected(rows, target, longest, 500, 10, 2024)


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    long_text = " ".join(f"w{i}" for i in range(30))
    docs = spark.createDataFrame([(1, long_text)] * 3 + [(None, long_text), (2, "short")], "doc_id long, text string")
    target = spark.createDataFrame([("w1 w2",)], "text string")
    got = resampling.resample(docs, target, 100, 1).collect()
    assert sorted((r.doc_id or 0, r["rank"] or 0) for r in got) == [(0, 0), (1, 1), (1, 2), (1, 3), (2, 0)]
    assert resampling.resample(docs, target.limit(0), 100, 1).count() == 5
    assert resampling.resample(docs.limit(0), target, 100, 1).count() == 0
