"""Text operators against brute force, held-out labels and odd input; all texts here are made up for the tests."""

from __future__ import annotations

import os
import random
from collections import Counter
from fractions import Fraction
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from perinatal.llm import (
    decontamination,
    jaccard_join,
    language_id,
    language_model,
    license_scan,
    packing,
    quality,
    queries,
    toxicity,
)

# other columns of the documents have names that the operators use themselves
SCHEMA = "doc_id long, text string, lang string, score string, group string, part string"
TOKENIZER = queries.tokenizer_file()


def documents(spark, texts, lang="en"):
    return spark.createDataFrame([(i, t, lang, "x", "y", "z") for i, t in enumerate(texts)], SCHEMA)


def prose(dice, words):
    return " ".join(dice.choice("abcdefgh") + dice.choice("aeiou") + dice.choice("klmnprst") + dice.choice(["", "ing", "er"]) for _ in range(words))


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls, empty and wordless texts, one very long word, a long text and a repeated row."""
    dice = random.Random(1)
    texts = [None, "", " \n\t ", "!?.,", "x" * 50_000, prose(dice, 30_000), "one two", "one two"]
    df = documents(spark, texts)
    return df.unionAll(df.where("doc_id = 6")).unionAll(df.limit(1).withColumn("doc_id", F.lit(None).cast("long")))


def test_every_operator_takes_odd_and_empty_input(spark, odd):
    labels = spark.createDataFrame([(5, 1, 1), (6, 1, 0), (7, None, None), (None, 1, 1)], "doc_id long, quality int, toxic int")
    items = spark.createDataFrame([(1, None), (2, ""), (None, "a b c"), (3, "alpha beta gamma delta epsilon zeta")], "item_id long, text string")
    for docs in (odd, odd.limit(0)):
        n = docs.count()
        assert language_id.identify(docs, language_id.fit(docs)).count() == n
        assert toxicity.score(docs, toxicity.fit(docs, labels)).where("score between 0 and 1").count() == n
        assert quality.score(docs, quality.fit(docs, labels, docs)).where("score between 0 and 1").count() == n
        assert jaccard_join.similar_documents(docs, jaccard_join.Similarity(3, Fraction(9, 10))).count() == n
        assert decontamination.find_leaks(docs, items).count() == 0
        assert license_scan.scan(docs).count() == 0
        assert language_model.score(docs).count() == docs.select("doc_id").distinct().count()
        assert packing.pack(docs, TOKENIZER).where("piece = 0").count() == n
    found = {r.doc_id: r for r in language_id.identify(odd, language_id.fit(odd)).collect()}
    assert [found[i].lang_pred for i in range(4)] == ["und"] * 4


def test_held_out_documents_are_classified(spark, data_root):
    root = os.path.join(data_root, "sf0.1")
    languages = queries.document_languages(spark, root).where("held_out").join(spark.read.parquet(f"{root}/documents.parquet"), "doc_id")
    assert languages.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98
    labels = spark.read.parquet(f"{root}/labels.parquet")
    for job, label in ((queries.document_quality, "quality"), (queries.toxic_documents, "toxic")):
        scored = job(spark, root).where("held_out").join(labels, "doc_id").where(f"{label} is not null")
        assert scored.agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0] > 0.95


def test_only_texts_in_no_labelled_language_are_dropped(spark):
    dice = random.Random(7)
    texts = [prose(dice, 80) for _ in range(40)] + ["zqxv wjyq vvzx qjwz xyvq " * 5, "Все люди рождаются свободными", "12 345", None]
    docs = documents(spark, texts).withColumn("lang", F.when(F.col("doc_id") < 40, "en"))
    kept = lambda d: {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, d, "").collect()}
    assert kept(docs) == set(range(40))
    assert kept(docs.withColumn("lang", F.lit(None).cast("string"))) == set(range(42))


def test_toxic_spans_point_at_the_words(spark):
    dice = random.Random(2)
    texts = [prose(dice, 60) + ("." if i % 3 else " grumblefink. ") + prose(dice, 40) for i in range(240)]
    labels = spark.createDataFrame([(i, 1, int(i % 3 == 0)) for i in range(240)], "doc_id long, quality int, toxic int")
    docs = documents(spark, texts)
    for row in toxicity.score(docs, toxicity.fit(docs, labels)).collect():
        words = [texts[row.doc_id][s.start : s.start + 11] for s in row.spans]
        assert words == ["grumblefink"] * (row.doc_id % 3 == 0)
        assert (row.score >= 0.7) == (row.doc_id % 3 == 0)


def test_toxic_words_of_a_rare_language_are_learned():
    import numpy as np

    dice = np.random.default_rng(8)
    toxic = np.arange(2500) < 500
    telling = [1] * 491 + [2] * 9 + [3] * 2000
    texts = [np.unique(np.append(dice.integers(10, 500, 40), word)).astype(np.uint64) for word in telling]
    assert toxicity.toxic_words(texts, toxic).tolist() == [1, 2]


@pytest.mark.parametrize(("n", "least"), [(3, Fraction(9, 10)), (5, Fraction(4, 5))])
def test_similar_documents_match_all_pairs(spark, n, least):
    dice, texts = random.Random(3), []
    for size in (5, 40, 200, 600):
        base = prose(dice, size).split()
        for copy in range(40):
            words = [w if dice.random() > 0.0012 * copy else "new" + w for w in base]
            texts.append(" ".join(words))
    sets = [{tuple(w[i : i + n]) for i in range(max(1, len(w) - n + 1))} for w in (t.split() for t in texts)]
    label = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if len(sets[a] & sets[b]) * least.denominator >= least.numerator * len(sets[a] | sets[b]) and label[a] != label[b]:
                low, high = sorted((label[a], label[b]))
                label = [low if x == high else x for x in label]
    got = jaccard_join.similar_documents(documents(spark, texts), jaccard_join.Similarity(n, least)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(s), label[i]) for i, s in enumerate(sets)}


def test_very_small_sets_link_at_the_threshold(spark):
    texts = [" ".join(f"w{pair}x{k}" for k in range(size)) for pair in range(1000) for size in (4, 5)]
    got = jaccard_join.similar_documents(documents(spark, texts), jaccard_join.Similarity(1, Fraction(4, 5))).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: i - i % 2 for i in range(2000)}


def test_documents_that_only_share_a_passage_are_not_compared_across_groups(spark, monkeypatch, tmp_path):
    dice = random.Random(9)
    passage = prose(dice, 150)
    texts = [prose(dice, 45) + " " + passage for _ in range(400)]
    monkeypatch.setattr(jaccard_join, "new_work_path", lambda _, name: str(tmp_path / name))
    got = jaccard_join.similar_documents(documents(spark, texts), jaccard_join.Similarity(5, Fraction(4, 5))).collect()
    assert all(r.component_id == r.doc_id for r in got)
    assert spark.read.parquet(str(tmp_path / "jaccard" / "asking")).isEmpty()


def test_leaks_are_found_and_parts_are_not(spark):
    dice = random.Random(4)
    items = [prose(dice, dice.randint(15, 60)) + ". " + prose(dice, 5) + "." for _ in range(50)]
    texts = [prose(dice, 300) for _ in range(60)]
    for i in range(0, 60, 3):
        texts[i] = texts[i][:700] + " " + items[i % 50].upper() + " " + texts[i][700:]
    texts[1] += " " + items[0][:40]
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = decontamination.find_leaks(documents(spark, texts), table).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, i % 50) for i in range(0, 60, 3)}


def test_short_items_are_found_word_for_word(spark):
    dice = random.Random(6)
    items = ["What is the capital of France? Paris.", "Who wrote Emma? Jane Austen."]
    texts = [f"{prose(dice, 50)} {inside} {prose(dice, 50)}" for inside in (items[0], items[1].lower(), items[0][:-6], "")]
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = decontamination.find_leaks(documents(spark, texts), table).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(0, 0), (1, 1)}


def test_packing_keeps_every_token_and_fills_sequences(spark):
    from tokenizers import Tokenizer

    dice = random.Random(5)
    texts = [prose(dice, dice.randint(0, 700)) + "\n <|endoftext|> it's é 日本 " for _ in range(150)]
    ids = [[*Tokenizer.from_file(TOKENIZER).encode(t, add_special_tokens=False).ids, 2] for t in texts]
    rows = packing.pack(documents(spark, texts), TOKENIZER).collect()
    import zlib

    import numpy as np

    places, covered = {}, Counter()
    for r in rows:
        piece = ids[r.doc_id][r.start : r.start + r.length]
        assert len(piece) == r.length and zlib.crc32(np.array(piece, "<u4").tobytes()) == r.ids_crc32
        covered[r.doc_id] += r.length
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert covered == {i: len(x) for i, x in enumerate(ids)}
    for parts in places.values():
        parts.sort()
        assert parts[0][0] == 0 and all(a + n == b for (a, n), (b, _) in pairwise(parts)) and sum(parts[-1]) <= 1024
    assert len(places) <= -(-sum(covered.values()) // 1024) + 2


@pytest.mark.parametrize("filler", [0, 1_600_000])
def test_language_model_scores_match_counting(spark, filler):
    """Also where most words are less than a millionth of the corpus."""
    import math

    texts = ["a b a b c", "a b d", "b c", "e", "a b a b c", "q r s a", "q r t", "a q", "x y " * filler]
    docs = [["<s>", *t.split()] for t in texts]
    single = Counter(w for d in docs for w in d[1:])
    total = sum(single.values())
    pairs = Counter(p for d in docs for p in pairwise(d))
    got = {r.doc_id: r.log_score for r in language_model.score(documents(spark, texts)).collect()}
    for i, d in enumerate(docs):
        own, logs = Counter(pairwise(d)), []
        for before, word in pairwise(d):
            other = pairs[before, word] - own[before, word]
            context = total if before == "<s>" else single[before]
            logs.append(min(0.0, math.log(other / context) if other else math.log(0.4 * single[word] / total)))
        assert got[i] == (pytest.approx(sum(logs) / len(logs)) if logs else None)


def test_license_notices_are_found(spark):
    texts = ["Some text.\nReleased under the MIT License.\nMore.", "A licence to dream, permitted by none.", "released UNDER the mit license"]
    got = {(r.doc_id, r.license, r.dice) for r in license_scan.scan(documents(spark, texts)).collect()}
    assert got == {(0, "MIT", 1.0), (2, "MIT", 1.0)}


def test_notices_of_almost_the_same_wording_are_told_apart(spark):
    gpl = "This {} is free software{} you can redistribute it and/or modify it under the terms of the GNU {}General Public License as published by the Free Software Foundation{} either version {} of the License, or (at your option) any later version."
    cc = "This work is licensed under a Creative Commons Attribution{} 4.0 International License."
    bsd = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:\n\n1. Redistributions of source code must retain the above copyright notice.\n2. Redistributions in binary form must reproduce it."
    third = "\n3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."
    wanted = {
        "This project is licensed under the Apache License.": "Apache",
        "Licensed under CC BY 4.0.": "CC-BY-4.0",
        gpl.format("program", ";", "", ";", "2"): "GPL-2.0",
        gpl.format("library", ";", "Lesser ", ";", "2.1"): "LGPL-2.1",
        gpl.format("program", ":", "", ",", "3") + " This program comes without any warranty, see the manual.": "GPL-3.0",
        cc.format(""): "CC-BY-4.0",
        cc.format("-ShareAlike"): "CC-BY-SA-4.0",
        cc.format("-NonCommercial"): "CC-BY-NC-4.0",
        bsd: "BSD-2-Clause",
        bsd + third: "BSD-3-Clause",
    }
    got = sorted((r.doc_id, r.license) for r in license_scan.scan(documents(spark, list(wanted))).collect())
    assert got == list(enumerate(wanted.values()))


def test_license_notices_need_no_common_word_and_may_wrap(spark):
    gpl = next(t for name, t in license_scan.TEMPLATES if name == "GPL-3.0" and t.startswith("This program"))
    wrapped = "# Tool for this and that.\n# " + gpl.replace(" the ", " the\n# ") + "\n# It comes with a manual of many\n# pages. " + "Read it well. " * 30
    texts = ["Released under CC BY-NC 4.0.", "Some text. All rights reserved.", wrapped]
    got = {(r.doc_id, r.license) for r in license_scan.scan(documents(spark, texts)).collect()}
    assert got == {(0, "CC-BY-NC-4.0"), (1, "All-Rights-Reserved"), (2, "GPL-3.0")}
