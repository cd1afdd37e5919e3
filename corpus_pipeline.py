"""From raw documents to packed training sequences, in stages that are each written and read again.

A stage is a function of (spark, docs, data folder) that returns a DataFrame; all but the last return the
columns of ``docs``. ``run`` applies them to the folder's documents.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perinatal.llm import decontamination, jaccard_join, language_id, packing, quality
from perinatal.llm.queries import read, tokenizer_file
from perinatal.session import new_work_path

#: Only documents that are clearly bad go; the classifier's doubtful ones stay.
REJECT_BELOW = 0.1
#: Near duplicates share four fifths of their five-word runs.
SIMILARITY = jaccard_join.Similarity(5, Fraction(4, 5))


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = quality.fit(docs, read(spark, root, "labels"), docs)
    return _without(docs, quality.score(docs, model).where(F.col("score") < REJECT_BELOW))


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without letters and, if any language is labelled, those in none of the labelled ones."""
    model = language_id.fit(docs.select("text", "lang"))
    if not model.labels:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    unknown = (F.col("lang_pred") == "und") | (F.col("bits_per_letter") > language_id.MAX_BITS)
    return _without(docs, language_id.identify(docs, model).where(unknown))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return _without(docs, jaccard_join.similar_documents(docs, SIMILARITY).where("component_id < doc_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    return _without(docs, decontamination.find_leaks(docs, read(spark, root, "benchmark")))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return packing.pack(docs, tokenizer_file())


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    return docs.join(rejected.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


STAGES = [
    ("quality classifier", keep_good),
    ("language identification", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the folder's documents, each written to the shared work folder."""
    docs = read(spark, root, "documents")
    path = new_work_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
