"""Drawing documents that resemble a target corpus: importance weights over hashed word runs.

Every run of up to ``longest`` words is a feature; its bucket is the CRC-32 of its text modulo the number of
buckets. A document's weight adds up how much commoner its buckets are in the target than in all documents, and
Gumbel noise from the document's id turns the highest scores into a weighted draw without replacement.

Words are very unevenly spread, so tasks get a head vocabulary: the CRC states of the most frequent words and
word pairs. A run outside it takes its CRC directly, carried on from the state of its first words. The head saves
time and changes no bucket, so all totals are exact.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from perinatal.sources.sinks import cut_lineage

#: The head holds at most so many words and so many pairs, none with a longer word.
HEAD_SIZE = 20_000
MAX_HEAD_BYTES = 40
#: A batch of texts reports the words that make up at least this share of it.
BATCH_SHARE = 2e-5
#: Scores are ranked in so many ranges of about equal size.
RANK_RANGES = 1000
_RARE_IN_BATCH = 2
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


@dataclass(frozen=True)
class Features:
    """Runs of 1 to ``longest`` words, hashed into ``buckets``."""

    longest: int = 2
    buckets: int = 10_000


def words_of(text: bytes) -> list[bytes]:
    """Runs of digits, ASCII letters (A-Z lower-cased) and characters beyond ASCII."""
    return _WORD.findall(text.lower())


class Head:
    """CRC states by word and by word pair; what is not held is computed from its text."""

    def __init__(self, words: Iterable[bytes] = (), pairs: Iterable[tuple[bytes, bytes]] = ()):
        class States(dict):
            def __missing__(self, word: bytes) -> int:
                return zlib.crc32(word)

        states = States((word, zlib.crc32(word)) for word in words)

        class PairStates(dict):
            def __missing__(self, pair: tuple[bytes, bytes]) -> int:
                return zlib.crc32(b" " + pair[1], states[pair[0]])

        self.words = states
        self.pairs = PairStates((pair, zlib.crc32(b" ".join(pair))) for pair in pairs)

    def buckets(self, words: list[bytes], features: Features) -> np.ndarray:
        """The bucket of every run in a text, repeats included."""
        states = list(map(self.words.__getitem__, words))
        found = [states]
        for length in range(2, features.longest + 1):
            if length == 2:
                states = list(map(self.pairs.__getitem__, pairwise(words)))
            else:
                states = [zlib.crc32(b" " + word, state) for word, state in zip(words[length - 1 :], states, strict=False)]
            found.append(states)
        return np.array([s for states in found for s in states], np.int64) % features.buckets


def _texts(batch: pa.RecordBatch) -> Iterator[bytes]:
    for text in batch.column("text"):
        yield text.as_py() or b""


def _as_bytes(texts: DataFrame) -> Column:
    return texts["text"].cast("string").cast("binary").alias("text")


def find_head(texts: DataFrame, features: Features) -> tuple[list[bytes], list[tuple[bytes, bytes]]]:
    """The most frequent words and pairs of all texts: at most ``HEAD_SIZE`` of each reach the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs: list[Counter] = [Counter() for _ in range(min(features.longest, 2))]
            for text in _texts(batch):
                words = words_of(text)
                runs[0].update(words)
                if len(runs) > 1:
                    runs[1].update(pairwise(words))
            least = max(_RARE_IN_BATCH, BATCH_SHARE * runs[0].total())
            often = [([run] if k == 0 else list(run), n) for k, counts in enumerate(runs) for run, n in counts.items() if n >= least]
            often = [(run, n) for run, n in often if max(map(len, run)) <= MAX_HEAD_BYTES]
            yield pa.RecordBatch.from_arrays([pa.array([x[0] for x in often], pa.list_(pa.binary())), pa.array([x[1] for x in often], pa.int64())], ["run", "n"])

    counted = texts.select(_as_bytes(texts)).mapInArrow(count, "run array<binary>, n long").groupBy("run").agg(F.sum("n").alias("n"))
    head: list[list] = []
    for length in (1, 2):
        top = counted.where(F.size("run") == length).orderBy(F.desc("n"), "run").limit(HEAD_SIZE) if length <= features.longest else None
        head.append([tuple(map(bytes, r.run)) for r in top.collect()] if top is not None else [])
    return [word for (word,) in head[0]], head[1]


def bucket_totals(texts: DataFrame, head: tuple, features: Features) -> np.ndarray:
    """How many features of all texts fall into each bucket. Each task adds up its own first."""

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        states, totals = Head(*head), np.zeros(features.buckets, np.int64)
        for batch in batches:
            for text in _texts(batch):
                totals += np.bincount(states.buckets(words_of(text), features), minlength=features.buckets)
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], ["bucket", "n"])

    totals = np.zeros(features.buckets, np.int64)
    for row in texts.select(_as_bytes(texts)).mapInArrow(total, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        totals[row.bucket] = row.n
    return totals


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, a thousand times the log of its share in the target over its share in the source, each with one more in every bucket."""
    buckets = len(source)
    ratio = ((target + 1.0) * (source.sum() + buckets)) / ((source + 1.0) * (target.sum() + buckets))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def weigh(documents: DataFrame, target: DataFrame, features: Features = Features()) -> DataFrame:
    """(doc_id, n_words, n_features, weight) of every document, by the bucket totals of all documents and of all target texts."""
    head = find_head(documents, features)
    gains = bucket_gains(bucket_totals(documents, head, features), bucket_totals(target, head, features))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        states = Head(*head)
        for batch in batches:
            rows = []
            for text in _texts(batch):
                words = words_of(text)
                found = states.buckets(words, features)
                rows.append((len(words), len(found), int(gains[found].sum())))
            columns = zip(*rows, strict=True) if rows else [()] * 3
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in columns)], ["doc_id", "n_words", "n_features", "weight"])

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), _as_bytes(documents))
    return rows.mapInArrow(add_up, "doc_id long, n_words long, n_features long, weight long")


def noisy_score(seed: int) -> Column:
    """The weight plus a thousandth-step Gumbel draw that depends on ``seed`` and the document's id alone."""
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10).cast("long")
    return F.col("weight") + F.floor(F.lit(-1000.0) * F.log(-F.log((drawn + F.lit(0.5)) / F.lit(4294967296.0)))).cast("long")


def resample(
    documents: DataFrame, target: DataFrame, percent: int, seed: int, least_words: int = 20, features: Features = Features()
) -> DataFrame:
    """Draw ``percent`` of the documents that have ``least_words``, likelier the more they resemble the target texts.

    Returns every document: (doc_id, n_features, weight, score, rank). ``rank`` counts the drawn documents from the
    highest score on, ties to the smaller id; it is null for the others. Null and empty texts have no features and
    weigh nothing, repeated rows count and are drawn each on its own, and documents without an id have no score and
    are never drawn. An empty target or document table gives equal buckets.

    The noise spreads equal weights widely (no score takes over 0.04 % of them), so ranges of scores split any
    table evenly: documents are numbered inside their range, after the documents of the higher ranges.
    """
    weighed = cut_lineage(weigh(documents, target, features).withColumn("score", noisy_score(seed)))
    eligible = (F.col("n_words") >= least_words) & F.col("score").isNotNull()
    cuts = weighed.where(eligible).agg(F.percentile_approx("score", [i / RANK_RANGES for i in range(1, RANK_RANGES)], 10 * RANK_RANGES)).first()[0]
    bounds = np.unique(cuts or [])

    @F.pandas_udf("int")
    def range_of(score: pd.Series) -> pd.Series:
        return pd.Series(len(bounds) - np.searchsorted(bounds, score.to_numpy(), side="right"))

    ranged = weighed.where(eligible).withColumn("range", range_of("score"))
    sizes = np.zeros(len(bounds) + 2, np.int64)
    for row in ranged.groupBy("range").count().collect():
        sizes[row.range + 1] = row["count"]
    ahead, drawn = np.cumsum(sizes), int(sizes.sum()) * percent // 100
    number = F.row_number().over(Window.partitionBy("range").orderBy(F.desc("score"), "doc_id")) + F.lit(ahead.tolist())[F.col("range")]
    ranked = ranged.withColumn("rank", F.when(number <= drawn, number).cast("long"))
    columns = ["doc_id", "n_features", "weight", "score", "rank"]
    return ranked.select(columns).unionAll(weighed.where(~eligible).withColumn("rank", F.lit(None).cast("long")).select(columns))
