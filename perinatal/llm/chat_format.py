"""Conversations as token ids with a loss mask, ready for supervised training.

Every turn reads ``<|start|>role<|message|>text<|end|>``. The three marks are reserved ids after the vocabulary; they are
put between separately encoded segments, so no text can produce them. Control strings that stand in a text (of this
template or of other usual ones) also get a backslash after their first character, so that the text stays harmless where
the ids are written out and encoded again. One more backslash is added to what looks escaped already, which makes
escaping reversible.

The loss mask covers the texts of assistant turns: each starts with a step up and ends with a step down, and the mask is
the running sum of the steps.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perinatal.llm.streams import batches_of, rows_of

START, MESSAGE, END = "<|start|>", "<|message|>", "<|end|>"
MARKS = (START, MESSAGE, END)
#: Strings that this or other chat templates read as controls.
CONTROL_STRINGS = (*MARKS, "<|endoftext|>", "<|im_start|>", "<|im_end|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
TRAINED_ROLE = "assistant"
#: A row holds whole turns; a conversation that would exceed so many ids goes on in further rows.
ROW_IDS = 1 << 18

_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_CONTROLS = "|".join(rf"{re.escape(s[0])}(?:\\*)(?={re.escape(s[1:])})" for s in CONTROL_STRINGS)
_ESCAPE = re.compile(_CONTROLS)
_UNESCAPE = re.compile(_CONTROLS.replace(r"(?:\\*)", r"(?:\\+)"))


def escape(text: str) -> str:
    """``text`` without control strings."""
    if "<" not in text and "[" not in text:
        return text
    return _ESCAPE.sub(lambda found: found[0] + "\\", text)


def unescape(text: str) -> str:
    """Take back :func:`escape`."""
    if "\\" not in text:
        return text
    return _UNESCAPE.sub(lambda found: found[0][:-1], text)


class Codec:
    """A byte-pair vocabulary (a file of base64 tokens with their ranks) and the reserved ids behind it."""

    def __init__(self, ranks_file: str):
        import tiktoken

        with open(ranks_file, "rb") as f:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        self.encoding = tiktoken.Encoding("chat", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
        # the first id behind a vocabulary usually ends texts
        self.start, self.message, self.end = range(len(ranks) + 1, len(ranks) + 1 + len(MARKS))

    def encode(self, text: str) -> list[int]:
        return self.encoding.encode_ordinary(escape(text))

    def decode(self, ids: np.ndarray) -> str:
        """The text of a segment without marks, still escaped."""
        return self.encoding.decode_bytes(ids.tolist()).decode()


def _assembled(turns: Iterable[tuple[str, np.ndarray]]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Join encoded turns (role, ids with marks) into rows: (number of turns, ids, loss mask)."""

    def row(held: list[tuple[str, np.ndarray]]) -> tuple[int, np.ndarray, np.ndarray]:
        ids = np.concatenate([ids for _, ids in held])
        ends = np.cumsum([len(ids) for _, ids in held])
        message = np.flatnonzero(ids == ids[ends[-1] - 1] - 1)  # the marks' ids follow each other
        trained = np.array([role == TRAINED_ROLE for role, _ in held])
        steps = np.zeros(len(ids), np.int8)
        steps[message[trained] + 1] += 1
        steps[ends[trained] - 1] -= 1
        return len(held), ids, np.cumsum(steps, dtype=np.int8)

    held: list[tuple[str, np.ndarray]] = []
    size = 0
    for turn in turns:
        if held and size + len(turn[1]) > ROW_IDS:
            yield row(held)
            held, size = [], 0
        held.append(turn)
        size += len(turn[1])
    yield row(held)


_ENCODED = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("role", pa.string()), ("begins", pa.string()), ("ids", pa.binary())])
_FORMATTED = pa.schema(
    [("conv_id", pa.int64()), ("part", pa.int32()), ("n_turns", pa.int32()), ("ids", pa.list_(pa.int32())), ("loss_mask", pa.list_(pa.int8()))]
)


def format_conversations(conversations: DataFrame, ranks_file: str) -> DataFrame:
    """Every conversation as (conv_id, part, n_turns, ids, loss_mask); ``part`` counts the rows of very long ones.

    ``conversations`` has (conv_id, turn, role, text). Turns come by number, those without one first, ties by role and text.
    Null roles and texts are empty, repeated rows are turns of their own, and rows without a conv_id are left out, as they
    belong to no conversation. Turns are encoded where they are read; only ids travel to their conversation.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(ranks_file)

        def encoded() -> Iterator[tuple]:
            for conv_id, turn, role, text in rows_of(batches):
                ids = [codec.start, *codec.encode(role), codec.message, *codec.encode(text), codec.end]
                yield conv_id, turn, role, text[:64], np.array(ids, np.uint32 if codec.end >> 16 else np.uint16).tobytes()

        return batches_of(encoded(), _ENCODED)

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = np.uint32 if Codec(ranks_file).end >> 16 else np.uint16

        def rows() -> Iterator[tuple]:
            for conv_id, turns in groupby(rows_of(batches), key=lambda row: row[0]):
                for part, (n, ids, mask) in enumerate(_assembled((role, np.frombuffer(ids, kind)) for *_, role, _, ids in turns)):
                    yield conv_id, part, n, ids.astype(np.int32), mask

        return batches_of(rows(), _FORMATTED)

    turns = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text")]
    )
    encoded = turns.mapInArrow(encode, "conv_id long, turn long, role string, begins string, ids binary")
    in_order = encoded.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "begins", "ids")
    return in_order.mapInArrow(assemble, "conv_id long, part int, n_turns int, ids array<int>, loss_mask array<byte>")


def _numbers(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(conv_id, ids, loss mask) of every row, the lists as views of the batch."""
    for batch in batches:
        lists = [batch.column(name) for name in ("ids", "loss_mask")]
        values, bounds = [x.values.to_numpy() for x in lists], [x.offsets.to_pylist() for x in lists]
        for k, conv_id in enumerate(batch.column("conv_id").to_pylist()):
            yield conv_id, *(v[b[k] : b[k + 1]] for v, b in zip(values, bounds, strict=True))


def read_turns(ids: np.ndarray, codec: Codec) -> Iterator[tuple[str, str]]:
    """The (role, text) of every turn in a row's ids, still escaped."""
    starts, messages, ends = (np.flatnonzero(ids == mark) for mark in (codec.start, codec.message, codec.end))
    for start, message, end in zip(starts, messages, ends, strict=True):
        yield codec.decode(ids[start + 1 : message]), codec.decode(ids[message + 1 : end])


def trained_texts(ids: np.ndarray, mask: np.ndarray, codec: Codec) -> Iterator[str]:
    """The texts under a row's loss mask, one for each run of ones."""
    steps = np.flatnonzero(np.diff(mask, prepend=0, append=0))
    for first, end in zip(steps[::2], steps[1::2], strict=True):
        yield unescape(codec.decode(ids[first:end]))


_DIGEST = pa.schema(
    [("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())]
)


def digest(formatted: DataFrame, ranks_file: str) -> DataFrame:
    """Read formatted conversations back, to compare them with their source: one row each.

    ``turns_sha256`` is of ``role``, newline, ``text``, newline of every turn, ``loss_chars`` and ``loss_sha256`` are of all text
    under the loss mask, and ``formatted_chars`` is the length of the whole with its marks written out.
    """
    marks = sum(map(len, MARKS))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(ranks_file)

        def digests() -> Iterator[tuple]:
            for conv_id, parts in groupby(_numbers(batches), key=lambda row: row[0]):
                n_turns = loss_chars = chars = 0
                turns, loss = hashlib.sha256(), hashlib.sha256()
                for _, ids, mask in parts:
                    for role, text in read_turns(ids, codec):
                        turns.update(f"{unescape(role)}\n{unescape(text)}\n".encode())
                        n_turns, chars = n_turns + 1, chars + len(role) + len(text) + marks
                    for text in trained_texts(ids, mask, codec):
                        loss.update(text.encode())
                        loss_chars += len(text)
                yield conv_id, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars

        return batches_of(digests(), _DIGEST)

    in_order = formatted.select("conv_id", "part", "ids", "loss_mask").repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return in_order.mapInArrow(read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
