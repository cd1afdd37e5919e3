"""Words of many texts at once: boundaries and 64-bit hashes, computed with numpy on Arrow's UTF-8 bytes.

Tasks get their texts as Arrow batches. :func:`text_slices` cuts a batch into slices of bounded
size (one longer text makes a slice of its own), and :func:`hash_words` finds every word of a
slice without a Python loop over words or texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that any of their bits can serve as a hash (splitmix64's last steps)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_codes(separators: bytes) -> np.ndarray:
    """One random-looking code per byte for :func:`hash_words`: 0 for separators, A-Z like a-z."""
    codes = mix(np.arange(1, 257, dtype=np.uint64))
    codes[65:91] = codes[97:123]
    codes[list(separators)] = 0
    return codes


#: Words are what lies between ASCII white space.
SPACED = byte_codes(b" \t\n\v\f\r")
#: Words are runs of ASCII letters and digits and of any characters beyond ASCII.
PLAIN = byte_codes(bytes(b for b in range(128) if not chr(b).isalnum()))


def _powers(base: int, n: int) -> np.ndarray:
    table = np.full(n, base % (1 << 64), np.uint64)
    table[0] = 1
    return np.multiply.accumulate(table)


_STEP = 1024
_UP, _DOWN = _powers(_BASE, _STEP), _powers(_BASE_INVERSE, _STEP)


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut an Arrow string array into (first row, end row, bytes, offsets) of at most ``max_bytes`` text.

    ``offsets`` has one entry more than rows and counts from the slice's first byte; null texts are empty.
    A text longer than ``max_bytes`` is a slice of its own.
    """
    if len(texts) == 0:
        return
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        end = int(np.searchsorted(offsets, offsets[first] + max_bytes, side="right")) - 1
        end = min(max(end, first + 1), len(texts))
        yield first, end, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end


def hash_words(data: np.ndarray, offsets: np.ndarray, codes: np.ndarray = SPACED) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash every word of a slice: (hashes, first byte of each word, bounds).

    Text ``i`` has the words ``bounds[i]:bounds[i + 1]``.
    """
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    values = codes[data]
    inside = values != 0
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < len(data)]
    first[heads] = inside[heads]
    starts = np.flatnonzero(first)
    bounds = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.zeros(0, np.uint64), starts, bounds
    # the byte at i counts times base ** i; dividing by base ** start leaves a sum that depends on the word alone
    steps = len(data) // _STEP + 1
    values *= np.multiply.outer(_powers(_BASE**_STEP, steps), _UP).ravel()[: len(data)]
    back = _powers(_BASE_INVERSE**_STEP, steps)
    return mix(np.add.reduceat(values, starts) * back[starts // _STEP] * _DOWN[starts % _STEP]), starts, bounds


def shingle_sets(words: np.ndarray, bounds: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct runs of ``n`` words: (sorted hashes text by text, bounds).

    A text of fewer words is one run of all its words; one without words has none.
    """
    runs = np.zeros(len(words), np.uint64)
    for k in range(n):
        runs = mix(runs + np.append(words[k:], np.zeros(min(k, len(words)), np.uint64))) * np.uint64(_BASE)
    whole = np.ones(len(words), bool)
    for k in range(1, n):
        cut = bounds[1:] - k
        whole[cut[cut >= bounds[:-1]]] = False
    size = np.diff(bounds)
    for text in np.flatnonzero((size > 0) & (size < n)):
        first, run = bounds[text], np.zeros(1, np.uint64)
        for word in words[first : bounds[text + 1]]:
            run = mix(run + word) * np.uint64(_BASE)
        runs[first], whole[first] = mix(run + np.uint64(size[text]))[0], True
    bounds = np.concatenate([[0], np.cumsum(whole)])[bounds]
    runs = runs[whole]
    for first, end in zip(bounds[:-1], bounds[1:], strict=True):
        runs[first:end].sort()
    new = np.ones(len(runs), bool)
    new[1:] = runs[1:] != runs[:-1]
    new[bounds[:-1][bounds[:-1] < len(runs)]] = True
    return runs[new], np.concatenate([[0], np.cumsum(new)])[bounds]


def shingles(words: np.ndarray, n: int) -> np.ndarray:
    """:func:`shingle_sets` of one text."""
    return shingle_sets(words, np.array([0, len(words)]), n)[0]
