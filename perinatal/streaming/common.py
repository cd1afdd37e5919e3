"""Shared pieces of the streaming jobs: file sources and a keyed upsert table.

Sources are folders where Parquet files of one table arrive; ``max_files`` limits
the new files of a micro-batch. Results are merged into a stored table
keyed by the job's key: every micro-batch writes the rows whose values changed
into its own ``batch_id=<n>`` folder, replacing that folder when a batch is
replayed after a failure, and readers take the row of the greatest batch per key.
Together with the streaming checkpoint this gives exactly-once results across
stops, restarts and task retries.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from perinatal.sources.schemas import SCHEMAS


def file_stream(spark: SparkSession, folder: str, table: str, glob: str | None = None, max_files: int | None = None) -> DataFrame:
    """A streaming DataFrame over Parquet files of ``table`` arriving in ``folder``, with the declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(folder)


def stored_table(spark: SparkSession, root: str, table: str) -> tuple[str, str | None]:
    """Where to stream ``<root>/<table>.parquet`` from: (folder, file-name pattern).

    A table stored as a folder of part files is streamed as it is. Spark takes no single
    file as a streaming source, so such a table is its parent folder limited to that name.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root}/{table}.parquet")
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.getFileStatus(path).isDirectory():
        return f"{root}/{table}.parquet", None
    return root, f"{table}.parquet"


def batch_writer(table_path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each micro-batch's rows to ``table_path/batch_id=<n>``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(table_path, f"batch_id={batch_id}"))

    return write


def seed_table(spark: SparkSession, table_path: str, schema) -> None:
    """Create the keyed table empty (as batch -1) unless it exists, so readers work before any batch."""
    spark.createDataFrame([], schema).write.mode("ignore").parquet(os.path.join(table_path, "batch_id=-1"))


def start_upserts(
    updates: DataFrame, table_path: str, checkpoint: str, available_now: bool = True, output_mode: str = "update"
) -> StreamingQuery:
    """Start a query that merges each micro-batch of changed rows into the keyed table."""
    seed_table(updates.sparkSession, table_path, updates.schema)
    writer = updates.writeStream.outputMode(output_mode).foreachBatch(batch_writer(table_path)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_upserts(spark: SparkSession, table_path: str, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """The current table: per key, the row written by the greatest batch."""
    raw = spark.read.parquet(table_path)
    payload = [c for c in columns if c not in keys]
    latest = raw.groupBy(*keys).agg(F.max(F.struct(F.col("batch_id").alias("_b"), *[F.col(c) for c in payload])).alias("_r"))
    return latest.select(*[F.col(k) for k in keys], *[F.col(f"_r.{c}").alias(c) for c in payload]).select(*columns)
