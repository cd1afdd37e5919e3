"""Entry points: one function per job over a folder of tables (documents, labels, benchmark, embeddings, pages)."""

from __future__ import annotations

import os
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perinatal.llm import (
    decontamination,
    jaccard_join,
    language_id,
    language_model,
    license_scan,
    packing,
    quality,
    resampling,
    toxicity,
    url_filter,
    vector_search,
)
from perinatal.llm.samples import fold_of

LANGUAGE_FOLDS, LANGUAGE_HELD_OUT = 5, 0
LABEL_FOLDS, LABEL_HELD_OUT = 3, 1
#: Scores from which a document counts as toxic or as good.
TOXIC_FROM, GOOD_FROM = 0.7, 0.5
HOST_RULES = (
    url_filter.HostRule("allow", "com", "/"),
    url_filter.HostRule("block", "example.com", "/en/"),
    url_filter.HostRule("allow", "www.example.com", "/en/"),
    url_filter.HostRule("block", "net", "/es/"),
    url_filter.HostRule("block", "net", "/fr/"),
)


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{table}.parquet")


def tokenizer_file() -> str:
    """The byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _held_out(folds: int, fold: int):
    return fold_of(F.col("doc_id"), folds) == fold


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items that stand in training documents."""
    return decontamination.find_leaks(read(spark, root, "documents"), read(spark, root, "benchmark"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from the documents outside the held-out fold."""
    documents = read(spark, root, "documents")
    model = language_id.fit(documents.where(~_held_out(LANGUAGE_FOLDS, LANGUAGE_HELD_OUT)).select("text", "lang"))
    return language_id.identify(documents, model).withColumn("held_out", _held_out(LANGUAGE_FOLDS, LANGUAGE_HELD_OUT))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licences that documents name or quote."""
    return license_scan.scan(read(spark, root, "documents"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word runs."""
    return jaccard_join.similar_documents(read(spark, root, "documents"), jaccard_join.Similarity(3, Fraction(9, 10)))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, by inner product of whole numbers."""
    vectors = vector_search.whole_numbers(read(spark, root, "embeddings"), scale=64)
    return vector_search.nearest(vectors, "vec_id % 20 = 0", k=20)


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's URL may be used."""
    return url_filter.judge(read(spark, root, "pages"), HOST_RULES)


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document with its toxic words, learned from labels outside the held-out fold."""
    documents, labels = read(spark, root, "documents"), read(spark, root, "labels")
    model = toxicity.fit(documents, labels.where(~_held_out(LABEL_FOLDS, LABEL_HELD_OUT)))
    scored = toxicity.score(documents, model)
    return scored.select(
        "doc_id", _held_out(LABEL_FOLDS, LABEL_HELD_OUT).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "spans"
    )


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learned from trusted and unlabelled documents outside the held-out fold."""
    documents, learn = read(spark, root, "documents"), ~_held_out(LABEL_FOLDS, LABEL_HELD_OUT)
    model = quality.fit(documents, read(spark, root, "labels").where(learn), documents.where(learn))
    scored = quality.score(documents, model)
    return scored.select(
        "doc_id", _held_out(LABEL_FOLDS, LABEL_HELD_OUT).alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted")
    )


def document_log_scores(spark: SparkSession, root: str) -> DataFrame:
    """How well the rest of the corpus predicts each document."""
    return language_model.score(read(spark, root, "documents"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents as pieces packed into sequences of 1024 tokens."""
    return packing.pack(read(spark, root, "documents"), tokenizer_file())


def target_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """A tenth of the documents, drawn by how much their words resemble the benchmark's."""
    words = resampling.Features(longest=1, buckets=10_000)
    return resampling.resample(read(spark, root, "documents"), read(spark, root, "benchmark"), percent=10, seed=2024, features=words)
