"""Bringing a stored feature table up to date, and telling which deliveries to score again."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField

from perinatal.config import Config, Fixes
from perinatal.plans.table import assert_invariants, check_features, corrected_feature_table
from perinatal.sources.sinks import read_features, write_features
from perinatal.sources.tables import Sources

KEY = "pat_enc_csn_id"
#: Floating-point numbers this close to each other, relative to the greater one, count as equal.
TOLERANCE = 1e-6


def _differs(field: StructField) -> Column:
    old, new = F.col(f"old.{field.name}"), F.col(f"new.{field.name}")
    if isinstance(field.dataType, (DoubleType, FloatType)):
        close = F.abs(new - old) <= TOLERANCE * F.greatest(F.abs(old), F.abs(new))
        return ~(old.eqNullSafe(new) | F.coalesce(close, F.lit(False)))
    return ~old.eqNullSafe(new)


def changed_stays(old: DataFrame, new: DataFrame) -> DataFrame:
    """(pat_enc_csn_id, change, changed_columns) of the stays that ``new`` adds or changes; both have one row per stay."""
    names = sorted((f for f in new.schema.fields if f.name != KEY), key=lambda f: f.name)
    changed = F.array_compact(F.array(*[F.when(_differs(f), F.lit(f.name)) for f in names]))
    added = F.col(f"old.{KEY}").isNull()
    joined = new.alias("new").join(old.alias("old"), F.col(f"new.{KEY}") == F.col(f"old.{KEY}"), "left")
    compared = joined.select(
        F.col(f"new.{KEY}").alias(KEY),
        F.when(added, "added").otherwise("changed").alias("change"),
        F.when(added, F.array().cast("array<string>")).otherwise(changed).alias("changed_columns"),
    )
    return compared.where((F.col("change") == "added") | (F.size("changed_columns") > 0))


def publish_corrected_features(src: Sources, cfg: Config, path: str, previous: DataFrame | None = None) -> DataFrame:
    """Build the corrected feature table and publish it at ``path`` once its written copy passes the checks.

    The copy must hold one row per stay, every stay of ``previous`` and no null in a derived flag. If it fails, the version
    before stays current.
    """
    with src:
        features = corrected_feature_table(src, replace(cfg, fixes=Fixes.all()))
        return write_features(features, path, lambda copy: assert_invariants(check_features(copy, copy if previous is None else previous)))


def refresh_features(src: Sources, cfg: Config, path: str) -> DataFrame:
    """Publish a new version of the table at ``path`` from the current sources, and list the stays that it adds or changes.

    The table is built anew from all sources, so late corrections of old rows count too, in whatever order they came.
    """
    old = read_features(src.spark, path)
    return changed_stays(old, publish_corrected_features(src, cfg, path, previous=old))
