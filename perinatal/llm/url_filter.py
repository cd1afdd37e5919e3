"""URL filtering: all wildcard rules at once by a bit-parallel automaton.

Every rule is a glob over a URL's host and path (``*`` any characters, ``?`` one). All rules are packed
into shared 64-bit words, one bit for each state "matched so far up to here". One shift and two masks per
character advance every rule, and numpy does that for all URLs of a batch side by side.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perinatal.llm.words import text_slices

#: Hosts that are blocked where no host rule applies.
BLOCKED_GLOBS = ("*casino*/*", "*-bets.*/*", "*poker*/*", "*porn*/*", "*xxx*/*", "*torrent*/*", "*phishing*/*")


@dataclass(frozen=True)
class HostRule:
    """A verdict for a host and its subdomains, where the path starts with ``path`` (which begins with ``/``)."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path

    @property
    def globs(self) -> tuple[str, str]:
        return f"{self.name}*", f"*.{self.name}*"


@dataclass
class GlobAutomaton:
    """Shift-And masks (byte x word): where a byte moves a state on, where it leaves a state as it is."""

    start: np.ndarray
    moves: np.ndarray
    stays: np.ndarray
    finals: np.ndarray

    @classmethod
    def of(cls, globs: Sequence[str]) -> GlobAutomaton:
        """A ``*`` before a glob's first ``/`` stands for characters of the host only, so it never matches ``/``."""
        states = sum(len(g.encode().replace(b"*", b"")) + 1 for g in globs)
        words = max(1, -(-states // 64))
        start = np.zeros(words, np.uint64)
        moves, stays = np.zeros((256, words), np.uint64), np.zeros((256, words), np.uint64)
        finals = np.zeros(len(globs), np.int64)
        state = 0
        for k, glob in enumerate(globs):
            in_host = True
            start[state // 64] |= np.uint64(1 << state % 64)
            for c in glob.encode():
                if c == ord("*"):
                    loops = np.arange(256) != ord("/") if in_host else np.ones(256, bool)
                    stays[loops, state // 64] |= np.uint64(1 << state % 64)
                    continue
                state += 1
                matched = np.ones(256, bool) if c == ord("?") else np.arange(256) == c
                moves[matched, state // 64] |= np.uint64(1 << state % 64)
                in_host = in_host and c != ord("/")
            finals[k] = state
            state += 1
        return cls(start, moves, stays, finals)

    def matches(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Which globs match each whole text of a slice (texts x globs)."""
        sizes = np.diff(offsets)
        order = np.argsort(-sizes, kind="stable")
        at, longest_first = offsets[:-1][order], -sizes[order]
        states = np.repeat(self.start[None], len(order), axis=0)
        for step in range(int(sizes.max(initial=0))):
            live = int(np.searchsorted(longest_first, -step, side="left"))
            byte = data[at[:live] + step]
            now = states[:live]
            shifted = now << np.uint64(1)
            shifted[:, 1:] |= now[:, :-1] >> np.uint64(63)
            states[:live] = shifted & self.moves[byte] | now & self.stays[byte]
        hit = np.empty((len(order), len(self.finals)), bool)
        hit[order] = states[:, self.finals // 64] >> (self.finals % 64).astype(np.uint64) & np.uint64(1) == 1
        return hit


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty if it is null or has no ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda group: F.coalesce(F.regexp_extract(url, pattern, group), F.lit(""))
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def judge(pages: DataFrame, rules: Sequence[HostRule], blocked: Sequence[str] = BLOCKED_GLOBS) -> DataFrame:
    """Judge every ``url``: (page_id, host, path, rule, verdict).

    The longest rule that fits gives the verdict. Where none fits, ``rule`` is null and the URL is blocked if
    one of the ``blocked`` globs matches it, else allowed; that goes for null and malformed URLs too, which have
    an empty host and path. Each input row gives one row, repeated ones too.
    """
    by_length = sorted(rules, key=lambda r: (-len(r.name), r.name))
    # a URL without a path stands for the path "/", which a glob of a host and any path matches by its host alone
    hosts_only = [g.rstrip("*").removesuffix("/") for g in blocked if g.rstrip("*").find("/") == len(g.rstrip("*")) - 1]
    automaton = GlobAutomaton.of([g for rule in by_length for g in rule.globs] + [*blocked, *hosts_only])
    names = np.array([r.name for r in by_length] + [None, None], dtype=object)
    verdicts = np.array([r.verdict for r in by_length] + ["block", "allow"], dtype=object)

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_slices(batch.column("canonical")):
                hits = automaton.matches(data, offsets)
                fits = hits[:, : 2 * len(by_length)].reshape(end - first, len(by_length), 2).any(axis=2)
                fits = np.hstack([fits, hits[:, 2 * len(by_length) :].any(axis=1)[:, None], np.ones((end - first, 1), bool)])
                chosen = fits.argmax(axis=1)
                kept = [batch.column(c).slice(first, end - first) for c in ("page_id", "host", "path")]
                yield pa.RecordBatch.from_arrays(
                    [*kept, pa.array(names[chosen], pa.string()), pa.array(verdicts[chosen], pa.string())],
                    ["page_id", "host", "path", "rule", "verdict"],
                )

    host, path = host_and_path(F.col("url").cast("string"))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), host.alias("host"), path.alias("path"))
    return rows.withColumn("canonical", F.concat("host", "path")).mapInArrow(
        match, "page_id long, host string, path string, rule string, verdict string"
    )
