"""Licence notices in texts, by the Dice coefficient of word bigrams against licence templates.

Texts are cut into lines, paragraphs and sentences, each normalised to lower-case words. A passage is compared
only with templates of a size that can still reach the threshold: with a share ``t`` of common bigrams required,
sizes may differ by a factor of ``(2 - t) / t`` at most. All steps are built-in SQL functions.

A passage that reaches the threshold shares at least ``t / (2 - t)`` of the template's bigrams. So each template
has some words of which any such passage holds one, and passages without any of them are not compared.

Many notices differ by a word only. So a passage must also have the same telling words (name, variant, version) as
the template, and counts for its closest licence alone.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from perinatal.llm.licenses import PARTS, TELLING_WORDS, TEMPLATES

MIN_DICE = 0.7


def words_of(text: Column) -> Column:
    """The lower-cased words without punctuation."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def telling_words(words: Column) -> Column:
    """The distinct words that tell licences apart."""
    return F.array_sort(F.array_intersect(words, F.array(*map(F.lit, TELLING_WORDS))))


def word_bigrams(words: Column) -> Column:
    """Distinct pairs of neighbouring words; a single word pairs with nothing."""
    pairs = F.arrays_zip(words.alias("a"), F.slice(words, F.lit(2), F.greatest(F.size(words) - 1, F.lit(0))).alias("b"))
    return F.array_distinct(F.transform(F.filter(pairs, lambda p: p["b"].isNotNull()), lambda p: F.concat_ws(" ", p["a"], p["b"])))


def markers(template: str, least: float) -> set[str]:
    """Words of a template, longest first, without which too few of its bigrams are left to reach ``least``."""
    words = re.findall(r"[^\W_]+", template.lower())
    pairs = set(pairwise(words))
    needed, found = len(pairs) * least / (2 - least), set()
    for word in sorted(set(words), key=lambda w: (-len(w), w)):
        if sum(found.isdisjoint(p) for p in pairs) < needed - 1e-9:
            break
        found.add(word)
    return found


def may_hold(text: Column, templates: Sequence[tuple[str, str]], least: float) -> Column:
    """Whether a text has, for any template, one of its markers and one of its telling words, as plain strings."""
    by_name: dict[str, set[str]] = {}
    for _, template in templates:
        words = set(re.findall(r"[^\W_]+", template.lower()))
        name = next((w for w in TELLING_WORDS if w in words), "")
        by_name.setdefault(name, set()).update(markers(template, least))

    def found(lowered: Column) -> Column:
        held = lambda word: F.contains(lowered, F.lit(word))
        return reduce(or_, [held(name) & reduce(or_, map(held, sorted(words))) for name, words in by_name.items()])

    return F.exists(F.array(F.lower(text)), found)  # the text is lower-cased once, not for every word


def scan(documents: DataFrame, templates: Sequence[tuple[str, str]] = TEMPLATES, least: float = MIN_DICE) -> DataFrame:
    """Licences named in each text: (doc_id, license, dice, passage), one row per document and licence.

    ``passage`` is the one that comes closest; equally close ones go to the one that sorts last. A licence whose notice is
    only a part of another one found in the same document is left out. Texts that are null,
    empty or without a notice give no row. Rows that repeat a doc_id are one document of several texts.
    """
    spark = documents.sparkSession
    known = spark.createDataFrame(list(templates), "license string, template string")
    known = known.withColumn("words", words_of(F.col("template"))).select(
        "license", word_bigrams(F.col("words")).alias("wanted"), telling_words(F.col("words")).alias("telling")
    )
    known = known.withColumn("size", F.size("wanted"))
    words = "|".join(sorted(set().union(*(markers(template, least) for _, template in templates))))
    marked = lambda text: F.lower(text).rlike(rf"(?<![\p{{L}}\p{{N}}])(?:{words})(?![\p{{L}}\p{{N}}])")
    text = F.col("text").cast("string")
    blocks = F.array_distinct(F.filter(F.concat(F.split(text, r"\n"), F.split(text, r"\n\s*\n")), marked))
    # sentences of lines and of paragraphs, as one may go on in the next line or follow a line without a full stop
    block = F.col("block")
    passages = F.concat(F.array(block), F.split(block, r"(?<=[.!?])\s+"), F.split(block, r"(?<=[.!?:;])\s+"))
    found = (
        documents.where(may_hold(text, templates, least))  # plain strings cost less than patterns, which then see few texts
        .select("doc_id", F.explode(blocks).alias("block"))
        .select("doc_id", F.explode(F.array_distinct(F.filter(passages, marked))).alias("passage"))
        .withColumn("words", words_of(F.col("passage")))
        .select("doc_id", "passage", word_bigrams(F.col("words")).alias("bigrams"), telling_words(F.col("words")).alias("told"))
    )
    bound = (2 - least) / least
    near = found.join(F.broadcast(known), F.size("bigrams").between(F.col("size") / bound, F.col("size") * bound) & (F.col("told") == F.col("telling")))
    dice = 2 * F.size(F.array_intersect("bigrams", "wanted")) / (F.size("bigrams") + F.col("size"))
    close = near.withColumn("dice", dice).where(F.col("dice") >= least)
    closest = close.groupBy("doc_id", "passage").agg(F.max(F.struct("dice", "license")).alias("c")).select("doc_id", "passage", "c.*")
    best = closest.groupBy("doc_id", "license").agg(F.max(F.struct("dice", "passage")).alias("best"))
    of_document = F.collect_set("license").over(Window.partitionBy("doc_id"))
    whole = reduce(or_, [(F.col("license") == part) & F.array_contains("licenses", other) for part, other in PARTS.items()])
    best = best.withColumn("licenses", of_document).where(~whole)
    return best.select("doc_id", "license", "best.dice", "best.passage")
