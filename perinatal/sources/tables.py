"""Reading the source tables (one Parquet dataset per table) with declared schemas.

``Sources`` is a small lazy catalog: each table is read on first use with its
declared schema, so Catalyst prunes columns and pushes filters into the scan. A
caller can pass ready DataFrames (``overrides``) instead, for example a stream's
micro-batch or tables from a metastore.

Stages that several jobs share are written once per catalog. Used as a context manager, the
catalog deletes them at the end, so write results inside the ``with`` block.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perinatal.sources.schemas import SCHEMAS
from perinatal.sources.sinks import StageStore


class Sources:
    """Named source relations, read lazily from ``root/<name>.parquet``."""

    def __init__(self, spark: SparkSession, root: str | None, overrides: Mapping[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self.stages = StageStore(spark)
        self._frames: dict[str, DataFrame] = dict(overrides or {})

    def path(self, name: str) -> str:
        if self.root is None:
            raise KeyError(f"no root folder and no DataFrame given for {name}")
        return os.path.join(self.root, f"{name}.parquet")

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            schema = SCHEMAS[name]
            df = self.spark.read.schema(schema).parquet(self.path(name))
            self._frames[name] = df.select([F.col(f.name) for f in schema.fields])
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.table(name)
        raise AttributeError(name)

    def replaced(self, tables: Mapping[str, DataFrame]) -> Sources:
        """The same catalog and stages with other DataFrames for some tables."""
        other = Sources(self.spark, self.root, {**self._frames, **tables})
        other.stages = self.stages
        return other

    def __enter__(self) -> Sources:
        return self

    def __exit__(self, *_: object) -> None:
        self.stages.release()


def load_sources(spark: SparkSession, root: str | None, overrides: Mapping[str, DataFrame] | None = None) -> Sources:
    """Open the source catalog at ``root``; ``overrides`` replace tables by name."""
    return Sources(spark, root, overrides)
