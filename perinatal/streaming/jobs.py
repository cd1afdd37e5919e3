"""Streaming jobs: results that stay current while source rows keep arriving.

* ``current_lab_results_stream``: the current version of each lab order
  component. State holds the distinct versions seen (a streaming deduplication)
  and the running maximum per key; a version arriving after a newer one never
  replaces it, because the current version is a maximum.
* ``vitals_hourly_stream``: hourly per-encounter vital-sign windows of values
  filed at most six hours late. Lateness is a property of each row (entry time
  against recorded time), so the result does not depend on arrival order.
* ``postpartum_transfusions_stream``: running distinct unit counts per cohort
  delivery (stream-static join to the fixed cohort).
* ``postpartum_doses_stream``: postpartum uterotonic totals. A later row can close
  an earlier infusion segment, so each micro-batch appends its rows to a stored
  log and recomputes the stays it touched from their full log with the batch job.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from perinatal.config import DEFAULT_CONFIG, Config
from perinatal.functions.parse import pressure_parts, to_double
from perinatal.functions.time import hour_start
from perinatal.plans import medications
from perinatal.plans.cohort import anchors, keep_cohort
from perinatal.plans.labs import LAB_COLUMNS
from perinatal.sources.schemas import SCHEMAS
from perinatal.sources.tables import load_sources
from perinatal.streaming.common import file_stream, seed_table, start_upserts

CURRENT_LAB_KEYS = ["order_proc_id", "component_id"]
CURRENT_LAB_COLUMNS = [*LAB_COLUMNS, "n_versions"]


def current_lab_results_stream(
    spark: SparkSession, source: str, table_path: str, checkpoint: str, glob: str | None = None, max_files: int | None = None
) -> StreamingQuery:
    """Merge arriving lab results into the stored current-results table keyed by order and component."""
    labs = file_stream(spark, source, "lab_results", glob, max_files).dropDuplicates()
    payload = ["pat_id", "pat_enc_csn_id", "proc_id", "order_inst", "order_status_c"]
    cur = labs.groupBy(*CURRENT_LAB_KEYS).agg(
        F.max(F.struct("line", "result_time", "ord_value", *payload)).alias("cur"), F.count(F.lit(1)).alias("n_versions")
    )
    updates = cur.select(
        *CURRENT_LAB_KEYS,
        *[F.col(f"cur.{p}").alias(p) for p in payload],
        F.col("cur.ord_value").alias("ord_value"),
        F.col("cur.result_time").alias("result_time"),
        F.col("cur.line").alias("line"),
        "n_versions",
    )
    return start_upserts(updates, table_path, checkpoint)


def vital_measures(cfg: Config) -> list[str]:
    """Measures summed up by the hour."""
    return [cfg.codes.blood_pressure, *cfg.codes.vital_signs.values()]


VITALS_HOURLY_KEYS = ["pat_enc_csn_id", "flo_meas_id", "window_start"]
VITALS_HOURLY_COLUMNS = [*VITALS_HOURLY_KEYS, "n_values", "min_number", "max_number"]


def vitals_hourly_stream(
    spark: SparkSession,
    source: str,
    table_path: str,
    checkpoint: str,
    glob: str | None = None,
    max_files: int | None = None,
    watermark: str | None = None,
    cfg: Config = DEFAULT_CONFIG,
) -> StreamingQuery:
    """Hourly per-encounter vital-sign windows from values filed at most six hours after the time they describe.

    Without ``watermark`` every window stays open, so rows may arrive in any order.
    A feed that arrives roughly in time order can pass a delay such as
    ``"1 day"``: windows older than the newest recorded time minus the delay are
    then final and their state is dropped, bounding the state.
    """
    fv = file_stream(spark, source, "flowsheet_values", glob, max_files)
    window_start = hour_start("recorded_time")
    if watermark:  # event times need a zone; counting from the epoch gives them UTC whatever the session's zone
        epoch = "timestamp_ntz'1970-01-01 00:00:00'"
        fv = fv.withColumn("_at", F.expr(f"timestamp_micros(timestampdiff(MICROSECOND, {epoch}, recorded_time))"))
        fv = fv.withWatermark("_at", watermark)
        window_start = F.window("_at", "1 hour")
    on_time = F.col("entry_time").isNotNull() & (F.col("entry_time") <= F.col("recorded_time") + F.expr("INTERVAL 6 HOURS"))
    fv = fv.where(on_time & F.col("pat_enc_csn_id").isNotNull() & F.col("flo_meas_id").isin(vital_measures(cfg))).dropDuplicates()
    systolic, _, _ = pressure_parts("meas_value")
    number = F.when(F.col("flo_meas_id") == cfg.codes.blood_pressure, systolic.cast("double")).otherwise(to_double("meas_value"))
    agg = (
        fv.withColumn("window_start", window_start)
        .withColumn("x", number)
        .groupBy(*VITALS_HOURLY_KEYS)
        .agg(F.count(F.lit(1)).alias("n_values"), F.min("x").alias("min_number"), F.max("x").alias("max_number"))
    )
    if watermark:
        start = F.expr(f"timestampadd(MICROSECOND, unix_micros(window_start.start), {epoch})")
        agg = agg.withColumn("window_start", start)
    return start_upserts(agg, table_path, checkpoint)


TRANSFUSION_KEYS = ["pat_enc_csn_id"]
TRANSFUSION_COLUMNS = ["pat_id", "pat_enc_csn_id", "rbc", "platelets", "ffp", "cryo"]


def postpartum_transfusions_stream(
    spark: SparkSession,
    source: str,
    table_path: str,
    checkpoint: str,
    cohort_root: str,
    cfg: Config,
    glob: str | None = None,
    max_files: int | None = None,
) -> StreamingQuery:
    """Running distinct blood-unit counts per cohort delivery as unit scans arrive."""
    cohort_src = load_sources(spark, cohort_root)
    keep_cohort(cohort_src, cfg)
    a = anchors(cohort_src, cfg).select("pat_id", "pat_enc_csn_id", "d_time")
    units = file_stream(spark, source, "blood_units", glob, max_files).drop("pat_id")
    kept = units.where(
        F.col("order_status_c").isNotNull()
        & (F.col("order_status_c") != cfg.codes.canceled_order_status)
        & F.col("future_or_stand").isNull()
    ).join(a, "pat_enc_csn_id", "inner").where(F.col("blood_start_instant") >= F.col("d_time"))
    distinct_units = kept.select("pat_id", "pat_enc_csn_id", "proc_id", "blood_unit_num").dropDuplicates()
    counts = distinct_units.groupBy("pat_id", "pat_enc_csn_id").agg(
        *[
            F.count(F.when(F.col("proc_id") == proc, F.lit(1))).cast("bigint").alias(name)
            for name, proc in cfg.codes.blood_products.items()
        ]
    )
    return start_upserts(counts, table_path, checkpoint)


DOSE_KEYS = ["pat_enc_csn_id"]
DOSE_COLUMNS = [
    "pat_id",
    "pat_enc_csn_id",
    "oxytocin_total_postpartum",
    "methergine_total_postpartum",
    "hemabate_total_postpartum",
    "cytotec_total_postpartum",
    "txa_postpartum",
]


def postpartum_doses_stream(
    spark: SparkSession,
    source: str,
    table_path: str,
    checkpoint: str,
    cohort_root: str,
    cfg: Config,
    glob: str | None = None,
    max_files: int | None = None,
) -> StreamingQuery:
    """Postpartum uterotonic totals, revised when a later administration row closes a segment."""
    log_path = os.path.join(table_path, "_admins")
    result_path = table_path
    rows = file_stream(spark, source, "medication_admins", glob, max_files)
    schema_cols = [f.name for f in SCHEMAS["medication_admins"].fields]
    cohort_src = load_sources(spark, cohort_root)
    keep_cohort(cohort_src, cfg)
    empty = cohort_src.replaced({"medication_admins": spark.createDataFrame([], SCHEMAS["medication_admins"])})
    seed_table(spark, result_path, medications.postpartum_medications(empty, cfg).schema)

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(log_path, f"batch_id={batch_id}"))
        session = batch.sparkSession
        logged = session.read.schema(SCHEMAS["medication_admins"]).parquet(log_path).select(*schema_cols)
        batch_orders = session.read.parquet(os.path.join(log_path, f"batch_id={batch_id}")).select("order_med_id").distinct()
        # stays touched through their orders, then every row of every order of those stays
        touched = logged.join(batch_orders, "order_med_id", "left_semi").select("pat_enc_csn_id").distinct()
        stay_orders = logged.join(touched, "pat_enc_csn_id", "left_semi").select("order_med_id").distinct()
        admins = logged.join(stay_orders, "order_med_id", "left_semi")
        totals = medications.postpartum_medications(cohort_src.replaced({"medication_admins": admins}), cfg).join(touched, "pat_enc_csn_id", "left_semi")
        totals.write.mode("overwrite").parquet(os.path.join(result_path, f"batch_id={batch_id}"))

    return (
        rows.writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
