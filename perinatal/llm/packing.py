"""Packing documents into training sequences by a grouping genetic algorithm.

Tokenized documents are cut into pieces of at most one sequence; pieces that fill a sequence stand alone.
The others are dealt into blocks of bounded size. For each block, islands evolve populations of packings:
crossover puts well-filled sequences of one parent whole into the other, drops the sequences that then hold
a piece twice, and places the displaced pieces by best fit. Between epochs every island sends its best
packing to the next one. Only piece lengths travel, so a block's islands cost little to shuffle.
"""

from __future__ import annotations

import json
import random
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from perinatal.session import new_work_path

CAPACITY = 1024
END_OF_TEXT = 2
BLOCK_PIECES = 2048
ISLANDS = 2
EPOCHS = 2
POPULATION = 4
CHILDREN = 8

_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def load_encoder(tokenizer_file: str):
    """The byte-level BPE of a tokenizer file as a tiktoken encoding: the same ids, several times as fast."""
    import tiktoken

    with open(tokenizer_file, encoding="utf-8") as f:
        spec = json.load(f)
    visible = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255]
    byte_of = {chr(b): b for b in visible}  # byte-level vocabularies write other bytes as characters from 256 on
    byte_of |= {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in visible)}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): rank for token, rank in spec["model"]["vocab"].items() if token not in special}
    encoding = tiktoken.Encoding("byte-level", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=special)
    return lambda text: encoding.encode(text, allowed_special="all", disallowed_special=())


def cut_pieces(documents: DataFrame, tokenizer_file: str, capacity: int = CAPACITY) -> DataFrame:
    """Tokenize and cut: (doc_id, piece, start, length, ids_crc32). Only the first of several pieces may be short."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_encoder(tokenizer_file)
        for batch in batches:
            rows: list[tuple[int, int, int, int, int]] = []
            for row, text in enumerate(batch.column("text")):
                ids = np.array([*encode(text.as_py() or ""), END_OF_TEXT], "<u4")
                first = (len(ids) - 1) % capacity + 1
                for piece, end in enumerate(range(first, len(ids) + 1, capacity)):
                    start = max(0, end - capacity)
                    rows.append((row, piece, start, end - start, zlib.crc32(ids[start:end].tobytes())))
            row, piece, start, length, crc = zip(*rows, strict=True) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(row, pa.int64())),
                    pa.array(piece, pa.int32()),
                    *(pa.array(x, pa.int64()) for x in (start, length, crc)),
                ],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


class _OpenSequences:
    """Sequences by the room they have left; finds the fullest one that still takes a piece."""

    def __init__(self, capacity: int):
        self.by_room: list[list[list[int]]] = [[] for _ in range(capacity + 1)]
        self.rooms = 0

    def add(self, sequence: list[int], room: int) -> None:
        self.by_room[room].append(sequence)
        self.rooms |= 1 << room

    def place(self, piece: int, length: int, capacity: int) -> None:
        fitting = self.rooms >> length
        if not fitting:
            self.add([piece], capacity - length)
            return
        room = length + (fitting & -fitting).bit_length() - 1
        sequence = self.by_room[room].pop()
        if not self.by_room[room]:
            self.rooms ^= 1 << room
        sequence.append(piece)
        self.add(sequence, room - length)

    def sequences(self) -> list[list[int]]:
        return [s for same_room in self.by_room for s in same_room]


Packing = list[list[int]]


def best_fit(lengths: list[int], order: list[int], kept: Packing, capacity: int) -> Packing:
    """Place the pieces of ``order`` one by one into the fullest sequence that takes them; fullest sequences first."""
    open_sequences = _OpenSequences(capacity)
    for sequence in kept:
        open_sequences.add(list(sequence), capacity - sum(lengths[i] for i in sequence))
    for piece in order:
        open_sequences.place(piece, lengths[piece], capacity)
    return open_sequences.sequences()


def fitness(packing: Packing, lengths: list[int]) -> tuple[int, int]:
    """Fewer sequences are better; of equally many, unevenly filled ones, as they leave more room in one place."""
    return len(packing), -sum(sum(lengths[i] for i in s) ** 2 for s in packing)


def cross(giver: Packing, taker: Packing, lengths: list[int], capacity: int, dice: random.Random) -> Packing:
    """A child with some of the giver's well-filled sequences whole and what they leave of the taker's."""
    well_filled = giver[: max(1, len(giver) // 2)]  # packings list their fullest sequences first
    injected = dice.sample(well_filled, max(1, len(well_filled) // 2))
    taken = {i for s in injected for i in s}
    kept = [s for s in taker if taken.isdisjoint(s)]
    displaced = [i for s in taker if not taken.isdisjoint(s) for i in s if i not in taken]
    displaced.sort(key=lambda i: -lengths[i] * dice.uniform(0.9, 1.0))
    return best_fit(lengths, displaced, injected + kept, capacity)


def evolve(lengths: list[int], population: list[Packing], capacity: int, seed: int) -> list[Packing]:
    """One epoch on an island: the fittest packings, best first. Stops where no packing could be better."""
    dice = random.Random(seed)
    least = -(-sum(lengths) // capacity)
    while len(population) < POPULATION and not any(len(p) <= least for p in population):
        spread = 0.0 if not population and seed % ISLANDS == 0 else 0.2
        order = sorted(range(len(lengths)), key=lambda i: -lengths[i] * dice.uniform(1 - spread, 1.0))
        population.append(best_fit(lengths, order, [], capacity))
    population.sort(key=lambda p: fitness(p, lengths))
    for _ in range(CHILDREN):
        if len(population[0]) <= least:
            break
        giver, taker = dice.sample(population, 2)
        population.append(cross(giver, taker, lengths, capacity, dice))
        population.sort(key=lambda p: fitness(p, lengths))
        del population[POPULATION:]
    return population


def _to_numbers(packing: Packing, pieces: int) -> list[int]:
    numbers = [0] * pieces
    for k, sequence in enumerate(packing):
        for i in sequence:
            numbers[i] = k
    return numbers


def _to_packing(numbers: list[int], lengths: list[int]) -> Packing:
    packing: Packing = [[] for _ in range(max(numbers, default=-1) + 1)]
    for i, k in enumerate(numbers):
        packing[k].append(i)
    return sorted(packing, key=lambda s: -sum(lengths[i] for i in s))


def _epoch(islands: DataFrame, capacity: int, epoch: int) -> DataFrame:
    """Evolve every (block, island) row; its own packings and arrived ones are numbers of the pieces' sequences."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                lengths = row["lengths"]
                start = [_to_packing(p, lengths) for p in row["packings"] or []]
                best = evolve(lengths, start, capacity, (row["block"] * EPOCHS + epoch) * ISLANDS + row["island"])
                row |= {"packings": [_to_numbers(p, len(lengths)) for p in best], "sequences": len(best[0])}
                yield pa.RecordBatch.from_pylist([row], schema=schema)

    schema = pa.schema(
        [("block", pa.int64()), ("island", pa.int32()), ("lengths", pa.list_(pa.int32())), ("packings", pa.list_(pa.list_(pa.int32()))), ("sequences", pa.int32())]
    )
    return islands.mapInArrow(run, "block long, island int, lengths array<int>, packings array<array<int>>, sequences int")


def pack(documents: DataFrame, tokenizer_file: str, capacity: int = CAPACITY) -> DataFrame:
    """Pack all documents: (doc_id, piece, start, length, ids_crc32, sequence_id, offset), one row per piece.

    Every document's ids end with ``END_OF_TEXT``; a null text counts as empty. Documents over ``capacity`` ids
    are cut, the first piece taking what is over. ``offset`` is the piece's place in its sequence. Repeated rows
    are packed each on its own. The pieces are written to the shared work folder once, as all later steps use them.
    """
    spark = documents.sparkSession
    path = new_work_path(spark, "pieces")
    cut_pieces(documents, tokenizer_file, capacity).withColumn("number", F.monotonically_increasing_id()).write.parquet(path)
    pieces = spark.read.parquet(path)
    full = pieces.where(F.col("length") == capacity).withColumn("sequence_id", -1 - F.col("number")).withColumn("offset", F.lit(0).cast("long"))
    short = pieces.where(F.col("length") < capacity)
    blocks = max(1, -(-short.count() // BLOCK_PIECES))
    member = F.struct("number", "doc_id", "piece", "start", "length", "ids_crc32")
    members_path = new_work_path(spark, "blocks")
    (
        short.groupBy(F.pmod(F.xxhash64("number"), F.lit(blocks)).alias("block"))
        .agg(F.sort_array(F.collect_list(member)).alias("members"))
        .write.parquet(members_path)
    )
    members = spark.read.parquet(members_path)
    islands = members.select(
        "block",
        F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"),
        F.col("members.length").cast("array<int>").alias("lengths"),
        F.lit(None).cast("array<array<int>>").alias("packings"),
    )
    tasks = -(-blocks * ISLANDS // 4)  # by work, as the rows are small
    islands = _epoch(islands.repartition(tasks, "block", "island"), capacity, 0)
    for epoch in range(1, EPOCHS):
        arriving = islands.select(
            "block", ((F.col("island") + 1) % ISLANDS).alias("island"), F.slice("packings", 1, 1).alias("elite")
        )
        islands = islands.join(arriving, ["block", "island"]).select(
            "block", "island", "lengths", F.concat("packings", "elite").alias("packings")
        )
        islands = _epoch(islands.repartition(tasks, "block", "island"), capacity, epoch)
    best = islands.groupBy("block").agg(F.min(F.struct("sequences", "island", F.col("packings")[0].alias("numbers"))).alias("best"))
    placed = (
        members.join(best, "block")
        .select("block", F.explode(F.arrays_zip("members", F.col("best.numbers").alias("sequence"))).alias("p"))
        .select(F.col("block").cast("long"), "p.members.*", (F.col("block") * 2 * BLOCK_PIECES * capacity + F.col("p.sequence")).alias("sequence_id"))
    )
    in_sequence = Window.partitionBy("sequence_id").orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    packed = placed.withColumn("offset", F.coalesce(F.sum("length").over(in_sequence), F.lit(0).cast("long")))
    columns = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    return full.select(columns).unionAll(packed.select(columns))
