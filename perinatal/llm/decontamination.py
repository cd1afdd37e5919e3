"""Benchmark decontamination: find training passages that hold test items.

The test items form a BM25 inverted index. Each training text is cut into overlapping passages, and each
passage is a query: block-max WAND retrieves every item that scores above a threshold, skipping postings
whose upper bounds cannot reach it. A retrieved item counts as leaked only if enough of the word runs of
both its question and its answer stand in the passage.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perinatal.llm.words import PLAIN, hash_words, shingles, text_slices

#: Share of an item's own BM25 score that a passage must reach.
MIN_SCORE = 0.6
MIN_OVERLAP = 0.5
RUN_WORDS = 3
BLOCK = 16
#: Items in one index, which every task holds; more items make several indexes, searched one after the other.
ITEMS_PER_INDEX = 20_000
#: Share of an item's weight, taken from its most widespread words, that the first bound grants unseen.
GRANTED = 0.35
K1, B = 1.2, 0.75


@dataclass
class ItemIndex:
    """Postings by term, items ascending. An item's term weights are divided by its own whole score, so they sum to 1.

    ``best`` is each term's greatest weight. ``telling`` marks the postings left after each item's most widespread
    words, which together weigh ``granted``.
    """

    item_ids: np.ndarray
    terms: np.ndarray
    best: np.ndarray
    bounds: np.ndarray
    items: np.ndarray
    weights: np.ndarray
    telling: np.ndarray
    granted: np.ndarray
    question: list[np.ndarray]
    answer: list[np.ndarray]
    run_words: list[int]
    longest: int

    @classmethod
    def of(cls, item_ids: list[int], texts: list[str]) -> ItemIndex:
        parts = [_question_and_answer(text) for text in texts]
        words = [np.concatenate(p) for p in parts]
        sizes = np.array([len(w) for w in words])
        counts = [np.unique(w, return_counts=True) for w in words]
        item = np.repeat(np.arange(len(words)), [len(t) for t, _ in counts])
        term = np.concatenate([t for t, _ in counts] or [np.zeros(0, np.uint64)])
        count = np.concatenate([c for _, c in counts] or [np.zeros(0)])
        terms, which, spread = np.unique(term, return_inverse=True, return_counts=True)
        rarity = np.log1p((len(words) - spread + 0.5) / (spread + 0.5))
        weight = rarity[which] * count * (K1 + 1) / (count + K1 * (1 - B + B * sizes[item] / max(1, sizes.mean() if len(sizes) else 1)))
        weight /= np.bincount(item, weight, minlength=len(words))[item]
        order = np.lexsort((item, which))
        bounds = np.searchsorted(which[order], np.arange(len(terms) + 1))
        by_item = np.lexsort((-spread[which[order]], item[order]))
        weight, item = weight[order], item[order]
        so_far = np.cumsum(weight[by_item])
        so_far -= np.concatenate([[0], so_far])[np.searchsorted(item[by_item], item[by_item])]
        telling = np.empty(len(item), bool)
        telling[by_item] = so_far > GRANTED
        granted = np.bincount(item[~telling], weight[~telling], minlength=len(words))
        # an item too short for a run in either part must stand in the passage as a whole
        short = [min(map(len, p)) < RUN_WORDS for p in parts]
        run_words = [len(w) if s else RUN_WORDS for w, s in zip(words, short, strict=True)]
        runs = lambda k: [shingles(w if s else p[k], n) for p, w, s, n in zip(parts, words, short, run_words, strict=True)]
        best = np.maximum.reduceat(weight, bounds[:-1]) if len(terms) else np.zeros(0)
        longest = int(sizes.max(initial=1))
        return cls(np.array(item_ids, np.int64), terms, best, bounds, item, weight, telling, granted, runs(0), runs(1), run_words, longest)

    def may_reach(self, passage: np.ndarray, term: np.ndarray, least: float) -> np.ndarray:
        """Passages that may hold an item scoring ``least``, from all (passage, distinct term) pairs of a slice.

        Adds up the telling postings of every passage at once and grants each item its widespread words.
        """
        count = self.bounds[term + 1] - self.bounds[term]
        posting = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(self.bounds[term], count)
        told = self.telling[posting]
        posting, passage = posting[told], np.repeat(passage, count)[told]
        pairs, which = np.unique(passage * len(self.item_ids) + self.items[posting], return_inverse=True)
        passage, item = np.divmod(pairs, len(self.item_ids))
        return np.unique(passage[np.bincount(which, self.weights[posting], minlength=len(pairs)) + self.granted[item] >= least])

    def retrieve(self, terms: np.ndarray, least: float) -> list[tuple[int, float]]:
        """Block-max WAND: all (item, score) of at least ``least`` for a passage with these distinct index terms."""
        lists = [[int(self.bounds[t]), int(self.bounds[t + 1]), float(self.best[t])] for t in terms]
        found = []
        while True:
            lists = sorted((x for x in lists if x[0] < x[1]), key=lambda x: self.items[x[0]])
            bound, pivot = 0.0, -1
            for k, x in enumerate(lists):
                bound += x[2]
                if bound >= least:
                    pivot = k
                    break
            if pivot < 0:
                return found
            item = self.items[lists[pivot][0]]
            while pivot + 1 < len(lists) and self.items[lists[pivot + 1][0]] == item:
                pivot += 1
            # what the current blocks can give; if too little, no item before the nearest block end can qualify
            block_bound, reach = 0.0, self.items[lists[pivot + 1][0]] if pivot + 1 < len(lists) else len(self.item_ids)
            for x in lists[: pivot + 1]:
                x[0] += int(np.searchsorted(self.items[x[0] : x[1]], item))
                end = min(x[0] + BLOCK, x[1])
                if x[0] < end:
                    block_bound += float(self.weights[x[0] : end].max())
                    reach = min(reach, int(self.items[end - 1]) + 1)
            if block_bound < least:
                for x in lists[: pivot + 1]:
                    x[0] += int(np.searchsorted(self.items[x[0] : x[1]], max(reach, item + 1)))
                continue
            score = sum(float(self.weights[x[0]]) for x in lists[: pivot + 1] if x[0] < x[1] and self.items[x[0]] == item)
            if score >= least:
                found.append((int(item), score))
            for x in lists[: pivot + 1]:
                x[0] += int(x[0] < x[1] and self.items[x[0]] == item)


def _words(text: str) -> np.ndarray:
    _, _, data, offsets = next(text_slices(pa.array([text.lower()]), max(1, 4 * len(text))))
    return hash_words(data, offsets, PLAIN)[0]


def _question_and_answer(text: str) -> tuple[np.ndarray, np.ndarray]:
    """An item's last sentence is its answer; if that or the rest is under three words, its last third is."""
    cut = max(text.rstrip(" .!?\n").rfind(end) for end in ".!?\n") + 1
    question, answer = _words(text[:cut]), _words(text[cut:])
    if len(question) < RUN_WORDS or len(answer) < RUN_WORDS:
        words = np.concatenate([question, answer])
        question, answer = np.split(words, [len(words) - len(words) // 3])
    return question, answer


def _share(runs: np.ndarray, passage: np.ndarray) -> float:
    return float(np.isin(runs, passage).mean()) if len(runs) else 1.0


def leaks_of_slice(index: ItemIndex, data: np.ndarray, offsets: np.ndarray) -> dict[tuple[int, int], tuple[float, float, float, int]]:
    """Leaked items of each text of a slice: (text, item) -> (score, question share, answer share, first word)."""
    hashes, _, bounds = hash_words(data, offsets, PLAIN)
    found: dict[tuple[int, int], tuple[float, float, float, int]] = {}
    if not len(hashes) or not len(index.terms):
        return found
    term = np.minimum(np.searchsorted(index.terms, hashes), len(index.terms) - 1)
    at = np.flatnonzero(index.terms[term] == hashes)
    if not len(at):
        return found
    text = np.searchsorted(bounds, at, side="right") - 1
    # passages overlap by half, so that each run of `longest` words lies within one
    half = index.longest
    number = (at - bounds[text]) // half
    first_number = np.cumsum(np.diff(bounds) // half + 2)
    base = np.concatenate([[0], first_number[:-1]])
    passage = np.concatenate([base[text] + number, base[text] + number + 1])
    keys = np.unique(passage * len(index.terms) + np.tile(term[at], 2))
    passage, term = np.divmod(keys, len(index.terms))
    for where in index.may_reach(passage, term, MIN_SCORE).tolist():
        own = slice(*np.searchsorted(passage, [where, where + 1]))
        for item, score in index.retrieve(term[own], MIN_SCORE):
            text_at = int(np.searchsorted(base, where, side="right")) - 1
            first = max(0, (where - int(base[text_at]) - 1) * half)
            words = hashes[bounds[text_at] + first : min(bounds[text_at] + first + 2 * half, bounds[text_at + 1])]
            runs = shingles(words, index.run_words[item])
            row = (score, _share(index.question[item], runs), _share(index.answer[item], runs), first)
            if min(row[1:3]) >= MIN_OVERLAP and row > found.get((text_at, item), (0.0,)):
                found[text_at, item] = row
    return found


def find_leaks(documents: DataFrame, items: DataFrame) -> DataFrame:
    """Test items that stand in training texts: (doc_id, item_id, score, question_overlap, answer_overlap, first_word).

    One row per document and item, for the passage that holds it best. ``items`` has (item_id, text); items and
    documents that are null or without words match nothing. Repeated documents give repeated rows; repeated
    items are one item. The index is built from the items alone and bounded by ``ITEMS_PER_INDEX``.
    """
    schema = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double, first_word int"
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    kept = items.where("item_id is not null and text is not null").select("item_id", "text").distinct()
    shards = max(1, -(-kept.count() // ITEMS_PER_INDEX))
    found = []
    for shard in range(shards):
        part = kept.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(shards)) == shard).orderBy("item_id", "text").collect()
        part = [r for r in part if len(_words(r["text"]))]
        found.append(rows.mapInArrow(_search(ItemIndex.of([r["item_id"] for r in part], [r["text"] for r in part])), schema))
    leaks = found[0]
    for more in found[1:]:
        leaks = leaks.unionAll(more)
    return leaks


def _search(index: ItemIndex):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_slices(pc.utf8_lower(batch.column("text").fill_null(""))):
                found = leaks_of_slice(index, data, offsets)
                if found:
                    texts, items = (np.array(x, np.int64) for x in zip(*found, strict=True))
                    score, question, answer, word = zip(*found.values(), strict=True)
                    yield pa.RecordBatch.from_arrays(
                        [
                            batch.column("doc_id").slice(first, end - first).take(pa.array(texts)),
                            pa.array(index.item_ids[items]),
                            *(pa.array(x, pa.float64()) for x in (score, question, answer)),
                            pa.array(word, pa.int32()),
                        ],
                        ["doc_id", "item_id", "score", "question_overlap", "answer_overlap", "first_word"],
                    )

    return search
