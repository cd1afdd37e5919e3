"""Language-model scores of documents by stupid backoff over the whole corpus.

A word that follows another as in some other document scores its share among the words that follow it:
count(pair) / count(first word). Else it scores ``BACKOFF`` times its share of all words.

Pairs of words are exploded from the texts, dealt by hash to partitions, counted there, joined to the counts
and summed per document. Pairs travel packed: one row holds a slice's pairs of one partition, and one row comes
back with the sums of the slice's documents. The slice's document ids and word counts travel once, in a row of their own.

Every word keeps its own count. Those of common words, with a share of at least ``COMMON_SHARE`` of the corpus,
are at most 1 / ``COMMON_SHARE`` numbers, which every task holds. Any other word has a home partition, which
gets all pairs that the word is part of and so knows its count. A pair of two such words goes to both homes:
the first word's home scores it if it occurs elsewhere, the second word's home if it does not.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perinatal.llm.words import PLAIN, hash_words, mix, text_slices

COMMON_SHARE = 1e-6
BACKOFF = 0.4
PARTITION_PAIRS = 4_000_000
SLICE_BYTES = 1 << 22
_HELD_WORDS = 1_000_000
_MERGED_ENTRIES = 500_000
#: Common words are numbered from 1, after the start of a text; other words go by their hash with the top bit set.
_START, _RARE = np.uint64(0), np.uint64(1 << 63)


def count_words(texts: DataFrame) -> DataFrame:
    """(word, count): hashes of all words of ``text``; each task adds up what it holds before anything is shuffled."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in batches:
            for _, _, data, offsets in text_slices(pc.utf8_lower(batch.column("text"))):
                new, times = np.unique(hash_words(data, offsets, PLAIN)[0], return_counts=True)
                words, which = np.unique(np.concatenate([words, new]), return_inverse=True)
                counts = np.bincount(which, np.concatenate([counts, times]), minlength=len(words)).astype(np.int64)
                if len(words) > _HELD_WORDS:
                    yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], ["word", "count"])
                    words, counts = words[:0], counts[:0]
        yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], ["word", "count"])

    return texts.mapInArrow(count, "word long, count long").groupBy("word").agg(F.sum("count").alias("count"))


def score(documents: DataFrame) -> DataFrame:
    """Score every whole ``text`` against the rest of the corpus: (doc_id, n_words, log_score).

    ``log_score`` is the mean natural logarithm per word; it is null for texts that are null or without words.
    Rows that repeat a doc_id are one document of several texts and give one row, null ids likewise.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    counted = count_words(texts.select("text")).persist()
    total = counted.agg(F.sum("count")).first()[0] or 0
    common = counted.where(F.col("count") >= COMMON_SHARE * total).toArrow()
    counted.unpersist()
    order = np.argsort(common.column("word").to_numpy().view(np.uint64))
    vocabulary = common.column("word").to_numpy().view(np.uint64)[order]
    single = np.append(max(1, total), common.column("count").to_numpy()[order]).astype(np.float64)
    partitions = max(spark.sparkContext.defaultParallelism, -(-total // PARTITION_PAIRS))

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = itertools.count(TaskContext.get().partitionId() << 32)
        for batch in batches:
            for first, end, data, offsets in text_slices(pc.utf8_lower(batch.column("text")), SLICE_BYTES):
                number = next(slices)
                hashes, _, bounds = hash_words(data, offsets, PLAIN)
                yield _row(number, number % partitions, batch.column("doc_id").slice(first, end - first), np.diff(bounds), None)
                words, word = np.unique(hashes, return_inverse=True)
                numbers = np.append(_numbers(vocabulary, words), _START)
                before = np.append(len(words), word)[: len(word)]
                before[bounds[:-1][np.diff(bounds) > 0]] = len(words)
                document = np.repeat(np.arange(end - first), np.diff(bounds))
                pairs, times = np.unique((before * len(numbers) + word) * (end - first) + document, return_counts=True)
                pairs, document = np.divmod(pairs, end - first)
                before, word = (numbers[x] for x in np.divmod(pairs, len(numbers)))
                # at home with the second word or, if both are common, anywhere; at home with the first word
                at_second, at_first = np.flatnonzero((before < _RARE) | (word >= _RARE)), np.flatnonzero(before >= _RARE)
                home = np.where(word >= _RARE, word, mix(before) + word)[at_second]
                part = (mix(np.append(home, before[at_first])) % np.uint64(partitions)).astype(np.int32)
                order = np.argsort(part, kind="stable")
                part, chosen = part[order], np.append(at_second, at_first)[order]
                with_first = order >= len(at_second)
                starts = np.flatnonzero(np.diff(part, prepend=-1))
                for a, b in pairwise([*starts.tolist(), len(part)]):
                    own = chosen[a:b]
                    rest = times[own] << 32 | document[own] << 1 | with_first[a:b]
                    yield _row(number, int(part[a]), None, None, _pack(before[own], word[own], rest.astype(np.uint64)))

    def add_up(table: pa.Table) -> pa.Table:
        """Count the partition's pairs and words first, then score slice by slice; only one slice is unpacked at a time."""
        pair_counts, rare_counts = _Sums(), _Sums()
        for packed in table.column("packed").drop_null():
            before, word, _, times, with_first = _entries(packed)
            pair_counts.add(_pair_key(before, word, with_first), times)
            at_home = ~with_first & (word >= _RARE)
            rare_counts.add(word[at_home], times[at_home])

        def log_count(words: np.ndarray, here: np.ndarray) -> np.ndarray:
            """Not a number for words whose home is elsewhere: the pair is scored there."""
            counts, common = np.full(len(words), np.nan), words < _RARE
            counts[common] = single[words[common].astype(np.int64)]
            counts[here & ~common] = rare_counts.of(words[here & ~common])
            return np.log(counts)

        def log_sums(packed: pa.Scalar) -> bytes | None:
            if not packed.is_valid:
                return None
            before, word, document, times, with_first = _entries(packed)
            elsewhere = pair_counts.of(_pair_key(before, word, with_first)) - times
            follows, value = elsewhere > 0, np.empty(len(word))
            value[follows] = np.log(elsewhere[follows]) - log_count(before[follows], with_first[follows])
            value[~follows] = np.log(BACKOFF) + log_count(word[~follows], ~with_first[~follows]) - np.log(max(1, total))
            sums = np.bincount(document, np.nan_to_num(value, copy=False) * times)
            return pa.compress(sums.astype(np.float32).tobytes(), codec="zstd", asbytes=True)

        sums = pa.array([log_sums(packed) for packed in table.column("packed")], pa.binary())
        return table.select(["slice", "doc_ids", "n_words"]).append_column("packed", sums)

    def gather(table: pa.Table) -> pa.Table:
        doc_ids, n_words = (table.column(name).combine_chunks().flatten() for name in ("doc_ids", "n_words"))
        whole = np.zeros(len(doc_ids))
        for packed in table.column("packed").drop_null():
            sums = np.frombuffer(pa.input_stream(packed.as_buffer(), compression="zstd").read(), np.float32)
            whole[: len(sums)] += sums
        return pa.table({"doc_id": doc_ids, "n_words": n_words, "log_sum": whole})

    columns = "slice long, doc_ids array<long>, n_words array<long>, packed binary"
    parts = texts.mapInArrow(explode, f"part int, {columns}")
    sums = parts.groupBy("part").applyInArrow(add_up, columns)
    sums = sums.groupBy("slice").applyInArrow(gather, "doc_id long, n_words long, log_sum double")
    whole = sums.groupBy("doc_id").agg(F.sum("n_words").alias("n_words"), F.sum("log_sum").alias("log_sum"))
    return whole.select("doc_id", "n_words", F.when(F.col("n_words") > 0, F.col("log_sum") / F.col("n_words")).alias("log_score"))


def _numbers(vocabulary: np.ndarray, words: np.ndarray) -> np.ndarray:
    if not len(vocabulary):
        return words | _RARE
    at = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
    return np.where(vocabulary[at] == words, at.astype(np.uint64) + np.uint64(1), words | _RARE)


class _Sums:
    """Sums of numbers by 64-bit key, in sorted arrays; new entries are merged once they outnumber the keys held."""

    def __init__(self) -> None:
        self.keys, self.sums = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.new: list[tuple[np.ndarray, np.ndarray]] = []
        self.waiting = 0

    def add(self, keys: np.ndarray, values: np.ndarray) -> None:
        self.new.append((keys, values))
        self.waiting += len(keys)
        if self.waiting > max(_MERGED_ENTRIES, len(self.keys)):
            self._merge()

    def of(self, keys: np.ndarray) -> np.ndarray:
        """The sums of keys that were all added before."""
        self._merge()
        return self.sums[np.searchsorted(self.keys, keys)]

    def _merge(self) -> None:
        if not self.new:
            return
        keys, sums = (np.concatenate(x) for x in zip((self.keys, self.sums), *self.new, strict=True))
        self.new, self.waiting = [], 0
        self.keys, which = np.unique(keys, return_inverse=True)
        self.sums = np.bincount(which, sums, minlength=len(self.keys)).astype(np.int64)


def _pair_key(before: np.ndarray, word: np.ndarray, with_first: np.ndarray) -> np.ndarray:
    return mix(mix(before) + word) ^ with_first.astype(np.uint64)


def _entries(packed: pa.Scalar) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A slice's pairs: first word, second word, document within the slice, times, and whether this is the first word's home."""
    before, word, rest = _unpack(packed.as_buffer())
    document = (rest >> np.uint64(1) & np.uint64((1 << 31) - 1)).astype(np.int64)
    return before, word, document, (rest >> np.uint64(32)).astype(np.int64), rest & np.uint64(1) == 1


def _pack(*columns: np.ndarray) -> bytes:
    """Three columns of 64-bit numbers, compressed with all first bytes first, as most other bytes are zeros."""
    return pa.compress(np.stack(columns, axis=1).view(np.uint8).T.tobytes(), codec="zstd", asbytes=True)


def _unpack(packed: pa.Buffer) -> np.ndarray:
    data = pa.input_stream(packed, compression="zstd").read()
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(3, 8, -1).transpose(0, 2, 1)).view(np.uint64)[..., 0]


def _row(number: int, part: int, doc_ids: pa.Array | None, n_words: np.ndarray | None, packed: bytes | None) -> pa.RecordBatch:
    columns = [pa.array([part], pa.int32()), pa.array([number])]
    for values in (doc_ids, n_words):
        ends = pa.array([0, 0 if values is None else len(values)], pa.int32())
        columns.append(pa.ListArray.from_arrays(ends, pa.array([] if values is None else values, pa.int64())))
    return pa.RecordBatch.from_arrays([*columns, pa.array([packed], pa.binary())], ["part", "slice", "doc_ids", "n_words", "packed"])
