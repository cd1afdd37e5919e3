"""Toxic spans by a linear-chain conditional random field.

Each word carries a tag, toxic or not. The tags of a sentence depend on the words and on each other;
forward and backward sums over all taggings give every word's marginal probability. A document scores
as its worst sentence: the probability that at least one of its words is toxic.

A word is known by its spelling and by its first letters, so that unseen endings of a known stem count.

Labels exist for documents only, so the training words get theirs from them: words and stems that occur in
more toxic documents than luck explains, and hardly in clean ones, are tagged toxic where they occur.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perinatal.llm.samples import labelled_sample
from perinatal.llm.words import PLAIN, hash_words, text_slices

PER_CLASS = 1500
VOCABULARY = 4096
MAX_RUN = 64
#: Chance at which a harmless word's texts may all be toxic by luck.
LUCK = 2e-4
STEMS = (4, 5, 6, 7)
#: Texts that begin with the same so many words count as copies of one another.
OPENING = 8
_ENDS = np.isin(np.arange(256), list(b".!?\n"))


@dataclass
class Tagger:
    """Weights for the tag "toxic" against "not": of known words and stems, of every word, and of tag changes.

    ``steps[a, b]`` is the weight of tag ``b`` after tag ``a``; ``steps[0, 0]`` is 0.
    """

    words: np.ndarray
    weights: np.ndarray
    other: float
    steps: np.ndarray

    def find(self, features: np.ndarray) -> np.ndarray:
        """Places of (kind x word) features among the known ones; unknown ones get the place after the last."""
        if not len(self.words):
            return np.zeros(features.shape, np.int64)
        at = np.minimum(np.searchsorted(self.words, features), len(self.words) - 1)
        return np.where(self.words[at] == features, at, len(self.words))

    def weigh(self, at: np.ndarray) -> np.ndarray:
        return np.append(self.weights, 0.0)[at].sum(axis=0) + self.other


def word_features(data: np.ndarray, starts: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Every word's features (kind x word): its hash and one of its first bytes for each size in ``STEMS``."""
    out = np.empty((1 + len(STEMS), len(starts)), np.uint64)
    out[0] = hashes
    padded = np.append(data, np.zeros(max(STEMS), np.uint8))
    following = np.append(starts[1:], len(data))
    stem, inside = np.zeros(len(starts), np.uint64), np.ones(len(starts), bool)
    for k in range(max(STEMS)):
        byte = padded[starts + k]
        inside &= (PLAIN[byte] != 0) & (starts + k < following)
        stem = stem * np.uint64(256) + np.where(inside, byte, 0)
        if k + 1 in STEMS:
            out[1 + STEMS.index(k + 1)] = np.where(inside, stem, 0)
    return out


@dataclass
class Sentences:
    """Words of some texts laid out by sentence, longest sentence first: word ``rank`` of ``sentence``."""

    sentence: np.ndarray
    rank: np.ndarray
    live: np.ndarray
    text: np.ndarray

    def grid(self, values: np.ndarray) -> np.ndarray:
        out = np.zeros((len(self.live), len(self.text)))
        out[self.rank, self.sentence] = values
        return out


def split_sentences(data: np.ndarray, starts: np.ndarray, bounds: np.ndarray) -> Sentences:
    """Sentences end at ``.``, ``!``, ``?``, a new line or the text's end; runs of over ``MAX_RUN`` words are cut."""
    n = len(starts)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    mark = np.searchsorted(np.flatnonzero(_ENDS[data]), starts)
    place = np.arange(n)
    for _ in range(2):  # first whole sentences, then runs within them
        new = np.ones(n, bool)
        new[1:] = (mark[1:] != mark[:-1]) | (text[1:] != text[:-1])
        first = np.flatnonzero(new)
        number = np.cumsum(new) - 1
        rank = place - first[number]
        mark = number * (n + 1) + rank // MAX_RUN
    sizes = np.diff(np.append(first, n))
    order = np.argsort(-sizes, kind="stable")
    position = np.empty_like(order)
    position[order] = np.arange(len(order))
    live = np.searchsorted(-sizes[order], -np.arange(sizes.max(initial=0)), side="left")
    return Sentences(position[number], rank, live, text[first][order])


def forward_backward(grid: np.ndarray, live: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of word weights (word rank x sentence): P(toxic) of each word, log of the sum over taggings, expected tag changes.

    ``live[t]`` sentences have a word ``t``. The all-clean tagging weighs 1, so the log is 0 where nothing is toxic.
    """
    ranks, sentences = grid.shape
    odds, change = np.exp(np.clip(grid, -30, 30)), np.exp(steps)
    ahead = np.zeros((ranks, 2, sentences))
    log_sum = np.zeros(sentences)
    scales = np.ones((ranks, sentences))
    for t in range(ranks):
        k = live[t]
        if t == 0:
            clean, toxic = np.ones(k), odds[0, :k].copy()
        else:
            a, b = ahead[t - 1, 0, :k], ahead[t - 1, 1, :k]
            clean = a * change[0, 0] + b * change[1, 0]
            toxic = (a * change[0, 1] + b * change[1, 1]) * odds[t, :k]
        scale = clean + toxic
        ahead[t, 0, :k], ahead[t, 1, :k], scales[t, :k] = clean / scale, toxic / scale, scale
        log_sum[:k] += np.log(scale)
    marginal = np.zeros((ranks, sentences))
    expected = np.zeros((2, 2))
    back = np.ones((2, sentences))
    for t in range(ranks - 1, -1, -1):
        k = live[t]
        both = ahead[t, :, :k] * back[:, :k]
        marginal[t, :k] = both[1] / both.sum(axis=0)
        if t:
            clean, toxic = back[0, :k] / scales[t, :k], back[1, :k] * odds[t, :k] / scales[t, :k]
            a, b = ahead[t - 1, 0, :k], ahead[t - 1, 1, :k]
            pairs = np.stack([a * clean * change[0, 0], a * toxic * change[0, 1], b * clean * change[1, 0], b * toxic * change[1, 1]])
            expected += (pairs / pairs.sum(axis=0)).sum(axis=1).reshape(2, 2)
            back[0, :k], back[1, :k] = clean * change[0, 0] + toxic * change[0, 1], clean * change[1, 0] + toxic * change[1, 1]
    return marginal, log_sum, expected


def toxic_words(texts: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """Hashes of the words that tell toxic texts from clean ones, given each text's distinct words."""
    if not toxic.any() or toxic.all():
        return np.zeros(0, np.uint64)
    text_of = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    words, which = np.unique(np.concatenate(texts), return_inverse=True)
    in_clean = np.bincount(which[~toxic[text_of]], minlength=len(words)) / (~toxic).sum()
    in_toxic = np.bincount(which[toxic[text_of]], minlength=len(words)) / toxic.sum()
    # a number of texts, not a share of them, so that words of languages with few toxic texts count too
    support = max(3, int(np.ceil(np.log(LUCK) / np.log(toxic.mean()))))
    telling = in_toxic >= 20 * in_clean + (support - 0.5) / toxic.sum()
    return words[telling]


def fit(documents: DataFrame, labels: DataFrame, per_class: int = PER_CLASS, rounds: int = 50) -> Tagger:
    """Fit on a sample of at most ``per_class`` toxic and as many clean documents of ``labels`` (doc_id, toxic)."""
    rows = labelled_sample(documents, labels, "toxic", per_class).select("label", "text").toArrow()
    toxic_text = rows.column("label").to_numpy().astype(bool)
    texts = rows.column("text").combine_chunks()
    texts = texts if isinstance(texts, pa.Array) else pa.array([], pa.string())
    slices = [(first, data, *hash_words(data, offsets, PLAIN)) for first, _, data, offsets in text_slices(pc.utf8_lower(texts))]
    slices = [(first, data, h, starts, b, word_features(data, starts, h)) for first, data, h, starts, b in slices]
    distinct = [np.setdiff1d(f[:, b[i] : b[i + 1]], [0]) for *_, b, f in slices for i in range(len(b) - 1)]
    openings = [hash(h[b[i] : min(b[i] + OPENING, b[i + 1])].tobytes()) for _, _, h, _, b, _ in slices for i in range(len(b) - 1)]
    once = np.unique(np.array(openings, np.int64), return_index=True)[1]  # copies of one text would make all its words telling
    bad = toxic_words([distinct[i] for i in once], toxic_text[once])
    if not len(bad):
        return Tagger(np.zeros(0, np.uint64), np.zeros(0), -12.0, np.zeros((2, 2)))
    common, counts = np.unique(np.concatenate(distinct), return_counts=True)
    words = np.union1d(bad, common[np.argsort(-counts, kind="stable")[:VOCABULARY]])
    model = Tagger(words, np.zeros(len(words)), -6.0, np.zeros((2, 2)))
    examples = []
    for first, data, _, starts, bounds, features in slices:
        lay = split_sentences(data, starts, bounds)
        toxic = np.isin(features, bad).any(axis=0) & np.repeat(toxic_text[first : first + len(bounds) - 1], np.diff(bounds))
        examples.append((lay, model.find(features), toxic, lay.grid(toxic)))
    total = sum(len(toxic) for _, _, toxic, _ in examples)
    # gradient ascent on the tags' conditional likelihood, each weight's step scaled by its own past gradients
    past, past_other, past_steps = np.full(len(words), 1e-12), 1e-12, np.full((2, 2), 1e-12)
    for _ in range(rounds):
        slope, slope_other, slope_steps = -1e-7 * model.weights, 0.0, -1e-7 * model.steps
        for lay, at, toxic, tags in examples:
            marginal, _, expected = forward_backward(lay.grid(model.weigh(at)), lay.live, model.steps)
            missing = (toxic - marginal[lay.rank, lay.sentence]) / total
            slope_other += missing.sum()
            for kind in at:
                slope += np.bincount(kind, missing, minlength=len(words) + 1)[:-1]
            seen = np.zeros((2, 2))
            for t in range(1, len(lay.live)):
                k = lay.live[t]
                seen += np.bincount((2 * tags[t - 1, :k] + tags[t, :k]).astype(int), minlength=4).reshape(2, 2)
            slope_steps += (seen - expected) / total
        past, past_other, past_steps = past + slope**2, past_other + slope_other**2, past_steps + slope_steps**2
        model.weights += 0.5 * slope / np.sqrt(past)
        model.other += slope_other / np.sqrt(past_other)
        model.steps += 0.3 * slope_steps / np.sqrt(past_steps)
        model.steps[0, 0] = 0
    return model


def score(documents: DataFrame, model: Tagger) -> DataFrame:
    """Tag every whole ``text``: (doc_id, score, spans).

    ``score`` (0 to 1) is the probability that the worst sentence has a toxic word; texts that are null or
    without words score 0. ``spans`` lists the first character (from 0) of each word that is toxic with
    probability 0.5 or more, and that probability. Each input row gives one row, repeated ones too.
    """

    def tag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_slices(pc.utf8_lower(batch.column("text"))):
                hashes, starts, bounds = hash_words(data, offsets, PLAIN)
                scores = np.zeros(end - first)
                spans: list[list[dict]] = [[] for _ in scores]
                if len(hashes):
                    weights = model.weigh(model.find(word_features(data, starts, hashes)))
                    lay = split_sentences(data, starts, bounds)
                    marginal, log_sum, _ = forward_backward(lay.grid(weights), lay.live, model.steps)
                    np.maximum.at(scores, lay.text, -np.expm1(-np.maximum(log_sum, 0)))
                    toxic = marginal[lay.rank, lay.sentence]
                    for word in np.flatnonzero(toxic >= 0.5):
                        text = int(np.searchsorted(bounds, word, side="right")) - 1
                        before = data[offsets[text] : starts[word]]
                        spans[text].append({"start": int(((before & 0xC0) != 0x80).sum()), "probability": float(toxic[word])})
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(first, end - first),
                        pa.array(np.clip(scores, 0.0, 1.0)),
                        pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("probability", pa.float64())]))),
                    ],
                    ["doc_id", "score", "spans"],
                )

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(tag, "doc_id long, score double, spans array<struct<start: int, probability: double>>")
