"""Writing tables: intermediate stages with a life span, and results that are checked before anyone reads them.

Everything is written as Parquet to shared storage, so a lost executor costs no recomputation of earlier stages and
later readers fetch only the columns they use.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perinatal.session import new_work_path, work_dir


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and continue from the copy."""
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _delete_folder(spark: SparkSession, path: str) -> None:
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


class StageStore:
    """Named intermediate tables of one run, in a new folder of their own under the shared work folder.

    A stage that several jobs read is written once for each configuration it is made with. ``release`` deletes the folder; frames that still read from it fail
    afterwards, so release it when the results are written.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder: str | None = None
        self._frames: dict[tuple[str, str], DataFrame] = {}

    def get(self, name: str, cfg: object) -> DataFrame | None:
        """The stage of this name that was made with an equal ``cfg``."""
        return self._frames.get((name, repr(cfg)))

    def materialize_stage(self, df: DataFrame, name: str, cfg: object) -> DataFrame:
        """Write the stage, unless :func:`get` finds it, and return a frame that reads the copy."""
        key = name, repr(cfg)
        if key not in self._frames:
            self._folder = self._folder or new_work_path(self._spark, "stages")
            path = f"{self._folder}/{len(self._frames)}-{name}"
            df.write.parquet(path)
            self._frames[key] = self._spark.read.schema(df.schema).parquet(path)
        return self._frames[key]

    def release(self) -> None:
        if self._folder is not None:
            _delete_folder(self._spark, self._folder)
        self._folder, self._frames = None, {}


def write_features(df: DataFrame, path: str, check: Callable[[DataFrame], None] | None = None) -> DataFrame:
    """Publish a result as the newest version of the table at ``path``, and return the version as read from there.

    The rows are first written to a folder of their own. ``check`` gets that copy and raises to stop: the copy is then
    deleted, and readers keep the version before. A passed version becomes current with one row in the table's log, so readers
    never see half of it. Earlier versions stay where they are, for readers that have begun.
    """
    spark = df.sparkSession
    version = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    staged = f"{path}/versions/{version}"
    df.write.parquet(staged)
    copy = spark.read.schema(df.schema).parquet(staged)
    try:
        if check is not None:
            check(copy)
    except Exception:
        _delete_folder(spark, staged)
        raise
    spark.range(1).select(F.lit(version).alias("version")).write.mode("append").parquet(f"{path}/published")
    return copy


def read_features(spark: SparkSession, path: str) -> DataFrame:
    """The current version of a table written by :func:`write_features`."""
    version = spark.read.schema("version string").parquet(f"{path}/published").agg(F.max("version")).first()[0]
    return spark.read.parquet(f"{path}/versions/{version}")
