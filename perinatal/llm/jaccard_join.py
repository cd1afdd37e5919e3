"""Exact similarity join of documents on word runs (shingles), by a token-group matrix.

Documents with the same set of runs are joined first and stand for one another. The rest are partitioned
into bounded groups of similar documents, and each group stores the union of its tokens. For a document and
a group, the tokens that the document shares with that union bound its overlap with every member; only groups
whose bound qualifies are opened and compared member by member.

A band is the least hashes in a few slices of the hash range; the smallest id with a band leads it. Documents of
like size that follow the same leader form groups, and each group also holds the leader. That joins a large family of
near copies through few comparisons. There are as many bands as it takes for two documents at the threshold to agree on
``AGREEING`` with a probability of all but 1e-10. Popular words or a shared passage alone rarely make that many bands agree.

Documents that also agree on bands with another component may still link with it. These meet on their tokens, rarest
first: what two documents have in common is at most what follows their rarest common token. Documents that share a
passage but differ too much in the rest never meet, however many there are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from perinatal.llm.words import SPACED, hash_words, mix, shingle_sets, text_slices
from perinatal.operators.graph import connected_components
from perinatal.session import new_work_path

GROUP_DOCUMENTS = 128
#: Documents of other groups that are compared with a group at a time.
ASKING_DOCUMENTS = 256
#: More of them cost more bands, but keep documents apart that only share a passage.
AGREEING = 12
#: Of these, each document's least widespread ones tell whether it may link with other components.
MEETING = 3
MISSED = 1e-10
#: Groups of up to so many documents (16 bytes each) are sent to every task; more are joined by a shuffle.
BROADCAST_ROWS = 500_000


@dataclass(frozen=True)
class Similarity:
    """Runs of ``run_words`` words; documents link when their sets' Jaccard similarity is at least ``least``."""

    run_words: int
    least: Fraction

    @property
    def band_slices(self) -> int:
        return max(1, round(math.log(0.5) / math.log(self.least))) if self.least < 1 else 8

    @property
    def bands(self) -> int:
        agree = min(float(self.least) ** self.band_slices, 0.9)
        bands = AGREEING
        while sum(math.comb(bands, k) * agree**k * (1 - agree) ** (bands - k) for k in range(AGREEING)) > MISSED:
            bands += 1
        return bands

    def links(self, overlap: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Whether sets link, from their overlap and the sum of their sizes."""
        return self.least.denominator * overlap >= self.least.numerator * (sizes - overlap)


def band_keys(runs: np.ndarray, bounds: np.ndarray, similarity: Similarity) -> np.ndarray:
    """Band keys of each set (sets x bands); 0 where a set has no token in the band."""
    slices = similarity.bands * similarity.band_slices
    sets = len(bounds) - 1
    place = (runs >> np.uint64(32)) * np.uint64(slices) >> np.uint64(32)
    place = place.astype(np.int64) + np.repeat(np.arange(sets) * slices, np.diff(bounds))
    first = np.flatnonzero(np.diff(place, prepend=-1))
    least = np.zeros(sets * slices, np.uint64)
    least[place[first]] = runs[first]
    least = least.reshape(sets, similarity.bands, similarity.band_slices)
    keys = np.broadcast_to(np.arange(similarity.bands, dtype=np.uint64), least.shape[:2])
    for k in range(similarity.band_slices):
        keys = mix(keys + least[:, :, k] + np.uint64(k + 1))
    return np.where(least.any(axis=2), keys, np.uint64(0))


def _sets(texts: pa.Array, similarity: Similarity) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    for first, end, data, offsets in text_slices(texts):
        words, _, bounds = hash_words(data, offsets, SPACED)
        yield first, end, *shingle_sets(words, bounds, similarity.run_words)


def describe(documents: DataFrame, similarity: Similarity) -> DataFrame:
    """(doc_id, n_shingles, key_a, key_b, bands): the keys are equal for equal sets only."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, runs, bounds in _sets(batch.column("text"), similarity):
                sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(x)])[bounds] for x in (runs, mix(runs))]
                keys = band_keys(runs, bounds, similarity)
                bands = pa.ListArray.from_arrays(
                    pa.array(np.arange(len(keys) + 1) * similarity.bands, pa.int32()), pa.array(keys.view(np.int64).ravel())
                )
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(first, end - first),
                        pa.array(np.diff(bounds), pa.int64()),
                        *(pa.array(np.diff(s).view(np.int64)) for s in sums),
                        bands,
                    ],
                    ["doc_id", "n_shingles", "key_a", "key_b", "bands"],
                )

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, n_shingles long, key_a long, key_b long, bands array<long>")


@dataclass
class Group:
    """Documents of a group, their tokens one after the other, and the union of all tokens."""

    docs: np.ndarray
    tokens: np.ndarray
    bounds: np.ndarray
    union: np.ndarray

    @classmethod
    def of(cls, docs: np.ndarray, sets: list[np.ndarray]) -> Group:
        tokens = np.concatenate(sets)
        return cls(docs, tokens, np.concatenate([[0], np.cumsum([len(s) for s in sets])]), np.unique(tokens))

    def qualifying(self, group: Group, similarity: Similarity) -> np.ndarray:
        """Own documents that may link with a member of ``group``, by their overlap with its union."""
        sizes = np.diff(self.bounds)
        at = np.minimum(np.searchsorted(group.union, self.tokens), len(group.union) - 1)
        shared = np.add.reduceat(group.union[at] == self.tokens, self.bounds[:-1], dtype=np.int64)
        smallest = np.maximum(np.diff(group.bounds).min(), np.ceil(float(similarity.least) * sizes - 1e-6))
        return np.flatnonzero(similarity.links(shared, sizes + smallest))

    def overlaps(self, mine: np.ndarray, group: Group, theirs: np.ndarray) -> np.ndarray:
        """Tokens shared by each pair of chosen documents, from 0/1 matrices over the tokens that both sides have."""
        both = np.intersect1d(self.union, group.union, assume_unique=True)
        sides = []
        for side, chosen in ((self, mine), (group, theirs)):
            marks = np.zeros((len(chosen), len(both)), np.float32)
            for row, doc in enumerate(chosen):
                own = side.tokens[side.bounds[doc] : side.bounds[doc + 1]]
                at = np.searchsorted(both, own)
                known = at < len(both)
                marks[row, at[known][both[at[known]] == own[known]]] = 1
            sides.append(marks)
        return (sides[0] @ sides[1].T).astype(np.int64)


def link(one: Group, other: Group, similarity: Similarity) -> list[tuple[int, int]]:
    """Links between the documents of two groups (or within one), thinned to those that keep them connected."""
    mine = one.qualifying(other, similarity)
    theirs = mine if one is other else other.qualifying(one, similarity)
    if not len(mine) or not len(theirs):
        return []
    sizes = np.diff(one.bounds)[mine][:, None] + np.diff(other.bounds)[theirs][None]
    linked = similarity.links(one.overlaps(mine, other, theirs), sizes)
    docs = np.concatenate([one.docs[mine], other.docs[theirs]])
    near = np.zeros((len(docs), len(docs)), bool)
    near[: len(mine), len(mine) :] = linked
    near |= near.T
    np.fill_diagonal(near, True)
    label = docs.copy()
    while True:
        new = np.where(near, label, np.iinfo(np.int64).max).min(axis=1)
        if (new == label).all():
            break
        label = new
    pairs = np.unique(np.stack([docs, label])[:, docs != label], axis=1)
    return list(zip(*pairs.tolist(), strict=True))


def _open_groups(similarity: Similarity):
    def read(rows: pa.Table) -> Group:
        return Group.of(rows.column("doc_id").to_numpy(), [np.frombuffer(t.as_buffer(), np.uint64) for t in rows.column("tokens")])

    def compare(rows: pa.Table) -> pa.Table:
        asks = rows.column("asks")
        group = read(rows.filter(pc.invert(asks)))
        pairs = link(read(rows.filter(asks)) if pc.any(asks).as_py() else group, group, similarity)
        return pa.table([pa.array([p[side] for p in pairs], pa.int64()) for side in (0, 1)], ["a", "b"])

    return compare


def _small(df: DataFrame) -> DataFrame:
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def _tokens(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """(doc_id, size, token): a row for each token of each text, with the size of the text's set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, runs, bounds in _sets(batch.column("text"), similarity):
                sizes = np.diff(bounds)
                docs = batch.column("doc_id").slice(first, end - first).take(pa.array(np.repeat(np.arange(end - first), sizes)))
                sizes = pa.array(np.repeat(sizes, sizes), pa.int64())
                yield pa.RecordBatch.from_arrays([docs, sizes, pa.array(runs.view(np.int64))], ["doc_id", "size", "token"])

    return texts.mapInArrow(run, "doc_id long, size long, token long")


def links_in_groups(texts: DataFrame, members: DataFrame, similarity: Similarity) -> DataFrame:
    """Links (a, b) in each (group, part) of ``members``: of the documents that ask with the others, or among all if none asks.

    ``members`` has (doc_id, group, part, asks) and at least one document of each (group, part) that does not ask.
    """

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, runs, bounds in _sets(batch.column("text"), similarity):
                sets = [runs[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, end - first), pa.array(sets, pa.binary())], ["doc_id", "tokens"]
                )

    needed = texts.join(_small(members.select("doc_id").distinct()), "doc_id", "left_semi")
    sets = needed.mapInArrow(tokens, "doc_id long, tokens binary").where("length(tokens) > 0")
    return sets.join(_small(members), "doc_id").groupBy("group", "part").applyInArrow(_open_groups(similarity), "a long, b long")


def similar_documents(documents: DataFrame, similarity: Similarity) -> DataFrame:
    """Group documents by similarity: (doc_id, n_shingles, component_id), one row per input row.

    ``component_id`` is the smallest doc_id reachable by links, the document's own included. Words lie between
    ASCII white space, with A-Z lower-cased. Texts that are null or have no words have no runs and link with
    nothing. A null doc_id gets a null component and links nothing; rows that repeat a doc_id are one document.
    """
    spark = documents.sparkSession
    path = new_work_path(spark, "jaccard")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{path}/{name}")
        return spark.read.schema(df.schema).parquet(f"{path}/{name}")

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    facts = written(describe(documents, similarity), "facts")
    keys = ["key_a", "key_b", "n_shingles"]
    filled = facts.where("n_shingles > 0 and doc_id is not null")
    copies = filled.groupBy(keys).agg(F.min("doc_id").alias("copy_of"))
    distinct = filled.join(copies, keys).where("doc_id = copy_of")

    # sets that link are in the same or neighbouring size classes; the step is a little wider against rounding
    step = max(-math.log(similarity.least), 1e-3) * 1.0001
    size_class = F.floor(F.log("n_shingles") / step).cast("int").alias("size_class")
    # a token that only one of two linked sets has changes one band at most, so small sets must agree on most of their bands
    differing = F.floor(F.col("n_shingles") * float(1 / similarity.least - 1) + 1e-6)
    fewest = F.when(F.col("n_shingles") < 2 * similarity.bands, 1).otherwise(AGREEING)  # small sets leave bands empty
    needs = F.greatest(fewest, F.size(F.filter("bands", lambda b: b != 0)) - differing).cast("int").alias("needs")
    banded = distinct.select("doc_id", size_class, needs, F.explode("bands").alias("band")).where("band != 0").repartition("band")
    leaders = banded.groupBy("band").agg(F.min("doc_id").alias("leader"), F.count("*").alias("meets")).where("meets > 1")
    met = written(banded.join(leaders, "band"), "met")

    # a document follows the first leader with which it shares enough bands, or itself if there is none
    agreeing = met.repartition("doc_id").groupBy("doc_id", "size_class", "needs", "leader").agg(F.count("*").alias("bands"))
    followed = agreeing.groupBy("doc_id", "size_class", "needs").agg(
        F.min(F.when(F.col("bands") >= F.col("needs"), F.col("leader"))).alias("leader"),
        F.max_by("leader", F.struct("bands", "leader")).alias("nearest"),
        F.sum("bands").alias("all_bands"),
    )
    followed = followed.where("all_bands >= needs").withColumn("leader", F.coalesce("leader", "doc_id")).drop("all_bands")
    followed = written(followed, "followed")
    parts = followed.groupBy("leader", "size_class").agg(F.ceil(F.count("*") / GROUP_DOCUMENTS).alias("parts"), F.count("*").alias("size"))
    part = F.pmod(F.xxhash64("doc_id"), F.col("parts"))
    groups = followed.join(_small(parts), ["leader", "size_class"]).withColumn("group", F.xxhash64("leader", "size_class", part))
    groups = written(groups.drop("parts"), "groups")

    # a group also holds its leader and its documents' nearest leaders, which tie the groups of one large family together
    several = groups.where("size > 1 or leader != doc_id or nearest != doc_id")
    members = several.select("group", F.explode(F.array("doc_id", "leader", "nearest")).alias("doc_id")).distinct()
    members = members.select("doc_id", "group", F.lit(0).alias("part"), F.lit(False).alias("asks"))
    links = written(links_in_groups(texts, members, similarity), "links")
    components = _join_up(links).withColumnRenamed("group_id", "component")

    # what is left are links between different components in different groups: a cell is a component's part of a group
    cells = groups.join(_small(components), "doc_id", "left").select(
        "doc_id", "size_class", "needs", "group", "component", F.xxhash64("group", "component").alias("cell")
    )
    cells = written(cells.join(_small(cells.groupBy("cell").agg(F.count("*").alias("documents"))), "cell"), "cells")
    # sets that agree on `needs` bands agree on MEETING still (or on all, if fewer) when each leaves out its most widespread other ones
    spread = Window.partitionBy("doc_id").orderBy(F.desc("meets"), "band")
    kept = met.select("band", "meets", "doc_id").join(_small(cells), "doc_id").withColumn("place", F.row_number().over(spread))
    family = F.coalesce("component", "doc_id").alias("family")
    kept = written(kept.where(F.col("place") > F.col("needs") - MEETING).select("band", "doc_id", "needs", family), "kept")
    mixed = kept.groupBy("band").agg(F.min("family").alias("least"), F.max("family").alias("most")).where("least < most").select("band")
    meeting = kept.join(mixed, "band").groupBy("doc_id").agg(F.count("*").alias("bands"), F.min("needs").alias("needs"))
    meeting = written(meeting.where(F.col("bands") >= F.least("needs", F.lit(MEETING))).select("doc_id"), "meeting")

    # sets link by tokens that several families have; `rest` counts a set's ones from the most widespread to this one
    cell = ["cell", "documents", "size_class", "group", "component"]
    tokens = _tokens(texts.join(_small(meeting), "doc_id", "left_semi"), similarity)
    tokens = written(tokens.join(_small(cells.join(meeting, "doc_id", "left_semi")), "doc_id").select("doc_id", "size", "token", family, *cell), "tokens")
    shared = tokens.groupBy("token").agg(F.count("*").alias("spread"), F.min("family").alias("least"), F.max("family").alias("most"))
    rarest_last = Window.partitionBy("doc_id").orderBy(F.desc("spread"), "token")
    shared = tokens.join(shared.where("least < most").select("token", "spread"), "token").withColumn("rest", F.dense_rank().over(rarest_last))
    # if this is the rarest token of both, they have at most `rest` in common: too little to link if their slacks add up to less than 0
    least, all_of = similarity.least.numerator, similarity.least.denominator
    slack = (least + all_of) * F.col("rest") - 2 * least * F.col("size")
    rare = shared.where(all_of * F.col("rest") >= least * F.col("size")).groupBy("token", *cell).agg(F.max(slack).alias("slack"))
    rare = written(rare, "rare")
    best = rare.groupBy("token").agg(F.max("slack").alias("best"), F.count("*").alias("cells")).where("cells > 1").select("token", "best")
    rare = written(rare.join(best, "token").where("slack + best >= 0").drop("best"), "close")
    other = rare.select("token", *[F.col(c).alias(f"other_{c}") for c in [*cell, "slack"]])
    pairs = rare.join(other, "token").where(  # the cell with fewer documents asks the other one
        "(documents, cell) < (other_documents, other_cell) and abs(size_class - other_size_class) <= 1 and group != other_group"
        " and (component is null or other_component is null or component != other_component) and slack + other_slack >= 0"
    )
    pairs = written(pairs.select("cell", "other_cell").distinct(), "pairs")
    in_cell = cells.select("doc_id", "cell")
    asking = in_cell.join(_small(pairs), "cell").select("doc_id", F.col("other_cell").alias("group")).distinct()
    asking = written(asking, "asking")
    parts = asking.groupBy("group").agg(F.ceil(F.count("*") / ASKING_DOCUMENTS).cast("int").alias("parts"))
    asking = asking.join(_small(parts), "group").select(
        "doc_id", "group", F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int").alias("part"), F.lit(True).alias("asks")
    )
    each_part = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")
    asked = in_cell.withColumnRenamed("cell", "group").join(_small(parts), "group").select("doc_id", "group", each_part, F.lit(False).alias("asks"))
    more = written(links_in_groups(texts, asking.unionAll(asked), similarity), "more")
    if not more.isEmpty():
        components = _join_up(components.toDF("a", "b").unionAll(more)).withColumnRenamed("group_id", "component")

    joined = components.withColumnRenamed("doc_id", "copy_of")
    classes = copies.join(joined, "copy_of", "left").select(*keys, F.coalesce("component", "copy_of").alias("component_id"))
    with_class = facts.drop("bands").join(classes, keys, "left")
    component = F.when(F.col("doc_id").isNull(), None).otherwise(F.coalesce("component_id", "doc_id"))
    return with_class.select("doc_id", "n_shingles", component.alias("component_id"))


def _join_up(links: DataFrame) -> DataFrame:
    """Components (doc_id, group_id) of documents linked as (a, b)."""
    return connected_components(links.unionAll(links.select("b", "b")).toDF("doc_id", "other"), "doc_id", "other")
