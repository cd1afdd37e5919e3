"""Language identification by cross-parsing entropy.

For each language a suffix automaton recognises every substring of some labelled text. A text is
parsed greedily into the longest phrases that an automaton knows: in its own language the phrases
are long, so few are needed. With ``c`` phrases for ``m`` letters and ``n`` letters of labelled text,
``c * log2(n) / m`` estimates the cross entropy in bits per letter; the language with the least wins.

Phrases do not cross words (a word is taken with the blanks around it). So each distinct word of a
slice of texts is parsed once per language, all words side by side in numpy, and every word of every
text counts in full.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perinatal.llm.words import byte_codes, hash_words, text_slices

SAMPLE_PARTS = 32
PART_CHARS = 640
#: Bits of cross entropy per letter by which another language must be worse to count e times less.
SHARPNESS = 8.0
#: Texts that need more bits per letter than evenly random letters are in none of the languages.
MAX_BITS = math.log2(27)

_LETTERS = byte_codes(bytes(b for b in range(128) if not chr(b).isalpha()))
_BLANK = 0


def suffix_automaton(symbols: bytes, size: int) -> np.ndarray:
    """Transitions of the automaton of all substrings: row = state, column = symbol, -1 = none; state 0 starts."""
    following: list[dict[int, int]] = [{}]
    link, length = [-1], [0]
    last = 0
    for symbol in symbols:
        new = len(following)
        following.append({})
        length.append(length[last] + 1)
        link.append(0)
        state = last
        while state != -1 and symbol not in following[state]:
            following[state][symbol] = new
            state = link[state]
        if state != -1:
            target = following[state][symbol]
            if length[target] == length[state] + 1:
                link[new] = target
            else:
                copy = len(following)
                following.append(dict(following[target]))
                length.append(length[state] + 1)
                link.append(link[target])
                while state != -1 and following[state].get(symbol) == target:
                    following[state][symbol] = copy
                    state = link[state]
                link[target] = link[new] = copy
        last = new
    table = np.full((len(following), size), -1, np.int32)
    for state, row in enumerate(following):
        for symbol, target in row.items():
            table[state, symbol] = target
    return table


@dataclass
class LanguageModel:
    """Labels in order, one automaton for each, the symbol of every byte, and log2 of each sample's length."""

    labels: list[str]
    automata: list[np.ndarray]
    symbol_of: np.ndarray
    bits: np.ndarray


def fit(labelled: DataFrame, parts: int = SAMPLE_PARTS, part_chars: int = PART_CHARS) -> LanguageModel:
    """Fit on (text, lang): for each language the first ``part_chars`` characters of up to ``parts`` documents.

    The documents are picked by a hash of their text with one combining aggregation, so the driver gets
    at most ``parts * part_chars`` characters per language whatever the size of the table.
    """
    text = F.col("text")
    rows = (
        labelled.where("text is not null and lang is not null")
        .select("lang", F.xxhash64(text).alias("h"), F.substring(text, 1, part_chars).alias("part"))
        .groupBy("lang", F.pmod("h", F.lit(parts)).alias("slot"))
        .agg(F.min(F.struct("h", "part")).alias("first"))
        .select("lang", "slot", "first.part")
        .collect()
    )
    texts: dict[str, bytes] = {}
    for row in sorted(rows, key=lambda r: (r["lang"], r["slot"])):
        words = bytes(b if _LETTERS[b] else 32 for b in row["part"].lower().encode())
        texts[row["lang"]] = texts.get(row["lang"], b" ") + b" ".join(words.split()) + b" "
    texts = {lang: text for lang, text in texts.items() if text.strip()}
    seen = sorted(set(b"".join(texts.values())) - {32})
    symbol_of = np.full(256, len(seen) + 1, np.int32)
    symbol_of[seen] = np.arange(1, len(seen) + 1)
    symbol_of[32] = _BLANK
    automata = [suffix_automaton(bytes(symbol_of[list(text)].astype(np.uint8)), len(seen) + 2) for text in texts.values()]
    return LanguageModel(list(texts), automata, symbol_of, np.array([math.log2(max(2, len(t))) for t in texts.values()]))


def count_phrases(automaton: np.ndarray, letters: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Phrases needed for each word ``letters[start:start + length]`` taken with a blank on either side.

    All words advance together, one letter a step; where no known phrase goes on, a new one begins.
    """
    phrases = np.ones(len(starts), np.int32)
    state = np.full(len(starts), max(automaton[0, _BLANK], 0), np.int32)
    width = automaton.shape[1]
    flat, root = automaton.ravel(), np.maximum(automaton[0], 0)
    order = np.argsort(-lengths, kind="stable")
    longest_first = lengths[order]
    at = starts[order]
    state, phrases = state[order], phrases[order]
    for step in range(int(longest_first[0]) + 1 if len(order) else 0):
        live = int(np.searchsorted(-longest_first, -step, side="right"))
        inside = int(np.searchsorted(-longest_first, -step, side="left"))
        symbol = np.zeros(live, np.int32)
        symbol[:inside] = letters[at[:inside] + step]
        following = flat[state[:live] * width + symbol]
        ended = following < 0
        phrases[:live] += ended
        state[:live] = np.where(ended, root[symbol], following)
    out = np.empty_like(phrases)
    out[order] = phrases
    return out


def entropies(model: LanguageModel, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bits per letter of each text under each language (texts x languages), and the texts' letters."""
    hashes, starts, bounds = hash_words(data, offsets, _LETTERS)
    texts = len(offsets) - 1
    if not len(starts):
        return np.zeros((texts, len(model.labels))), np.zeros(texts)
    gaps = np.flatnonzero(_LETTERS[data] == 0)
    after = np.append(gaps, len(data))[np.searchsorted(gaps, starts)]
    lengths = np.minimum(after, np.append(starts[1:], len(data))) - starts
    _, first, which = np.unique(hashes, return_index=True, return_inverse=True)
    letters = model.symbol_of[data]
    text_of = np.repeat(np.arange(texts), np.diff(bounds))
    size = np.bincount(text_of, lengths + 1, minlength=texts)
    bits = np.empty((texts, len(model.labels)))
    for k, automaton in enumerate(model.automata):
        phrases = count_phrases(automaton, letters, starts[first], lengths[first])
        bits[:, k] = np.bincount(text_of, phrases[which], minlength=texts) * model.bits[k]
    return bits / np.maximum(size, 1)[:, None], size


def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of every ``text``: (doc_id, lang_pred, score, bits_per_letter).

    ``lang_pred`` is one of the model's labels; ``und`` with score 0 if the text is null or has no letter, or if
    there is no labelled language. ``score`` (0 to 1) is the winner's share when languages are weighed by their
    entropy; equal entropies go to the label that sorts first. Each input row gives one row, repeated ones too.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").fill_null("")
            lettered = pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False)
            for first, end, data, offsets in text_slices(pc.utf8_lower(texts)):
                known = lettered[first:end].copy()
                if model.labels:
                    bits, _ = entropies(model, data, offsets)
                    best = bits.argmin(axis=1)
                    least = bits[np.arange(len(best)), best]
                    score = 1 / np.exp(-SHARPNESS * (bits - least[:, None])).sum(axis=1)
                else:
                    known[:] = False
                    best, least, score = np.zeros(end - first, int), np.zeros(end - first), np.zeros(end - first)
                names = np.array([*model.labels, "und"], dtype=object)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(first, end - first),
                        pa.array(names[np.where(known, best, len(model.labels))], pa.string()),
                        pa.array(np.where(known, score, 0.0)),
                        pa.array(np.where(known, least, 0.0)),
                    ],
                    ["doc_id", "lang_pred", "score", "bits_per_letter"],
                )

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(predict, "doc_id long, lang_pred string, score double, bits_per_letter double")
