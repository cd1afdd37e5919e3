"""How a feature table changes from month to month, before a model is trained on it again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, StructField

from perinatal.config import Config
from perinatal.functions.parse import to_double
from perinatal.plans.table import feature_table_one_row
from perinatal.sources.tables import Sources

ID_COLUMNS = ("pat_mrn_id", "pat_enc_csn_id")


def _number(field: StructField) -> Column:
    if isinstance(field.dataType, NumericType):
        return F.col(field.name).cast("double")
    return to_double(field.name) if isinstance(field.dataType, StringType) else F.lit(None).cast("double")


def monthly_drift(features: DataFrame, time: str) -> DataFrame:
    """Share of nulls and mean per column and calendar month of ``time``, and their change since the month before.

    Texts count in the mean where they read as decimal numbers. Rows without a time are left out. A change is null where the
    month before has no rows or either value is missing.
    """
    cells = [
        F.struct(F.lit(f.name).alias("column_name"), F.col(f.name).isNull().cast("int").alias("missing"), _number(f).alias("number"))
        for f in features.schema.fields
        if f.name not in ID_COLUMNS
    ]
    month = F.trunc(time, "month").alias("delivery_month")
    monthly = (
        features.where(F.col(time).isNotNull())
        .select(month, F.inline(F.array(*cells)))
        .groupBy("column_name", "delivery_month")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.avg("missing").alias("null_share"), F.avg("number").alias("mean"))
    )
    by_month = Window.partitionBy("column_name").orderBy("delivery_month")
    follows = F.lag("delivery_month").over(by_month) == F.add_months("delivery_month", -1)

    def change(value: str) -> Column:
        return F.round(F.when(follows, F.col(value) - F.lag(value).over(by_month)), 6).alias(f"{value}_change")

    return monthly.select(
        "column_name",
        "delivery_month",
        "n_rows",
        F.round("null_share", 6).alias("null_share"),
        change("null_share"),
        F.round("mean", 6).alias("mean"),
        change("mean"),
    )


def delivery_feature_drift(src: Sources, cfg: Config) -> DataFrame:
    """Monthly drift of the one-row feature table, to notice changed charting before a model is trained again."""
    return monthly_drift(feature_table_one_row(src, cfg), "ob_delivery_date")
