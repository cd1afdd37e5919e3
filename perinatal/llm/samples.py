"""Folds of documents and bounded samples of rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Longer texts are left out of the samples, so that a sample's size is bounded in bytes too.
MAX_CHARS = 20_000


def fold_of(doc_id: Column, folds: int) -> Column:
    """A document's fold: crc32 of its id as text, modulo ``folds``; null ids fall into fold 0."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds, F.lit(0)).cast("int")


def pick(ids: DataFrame, most: int) -> DataFrame:
    """At most ``most`` distinct rows of ``ids`` (with a ``doc_id``), chosen by a hash of the id."""
    return ids.where("doc_id is not null").distinct().orderBy(F.xxhash64("doc_id"), *ids.columns).limit(most)


def texts_of(documents: DataFrame, chosen: DataFrame) -> DataFrame:
    """The texts of a bounded number of picked ids, with the other columns of ``chosen``.

    ``chosen`` is few rows by construction, so the texts need no shuffle.
    """
    texts = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    return texts.where(F.length("text") <= MAX_CHARS).join(F.broadcast(chosen), "doc_id")


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """(doc_id, text, label) of at most ``per_class`` documents of either value of a 0/1 ``label``.

    Labels that are null or whose document is missing take no part.
    """
    ids = labels.select("doc_id", F.col(label).cast("int").alias("label"))
    return texts_of(documents, pick(ids.where("label = 0"), per_class).unionAll(pick(ids.where("label = 1"), per_class)))
