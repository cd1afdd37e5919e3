"""Lab jobs: pregnancy labs, pre-delivery analytes, blood type, postpartum labs,
as-of lookups, the current version of corrected results, and range summaries.

Lab results join the cohort by patient and time bucket, so a result only meets
the deliveries whose window may hold it. Per-component "latest" picks are aggregates of ``max`` over a struct
(order keys, value), computed partially before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perinatal.config import Config
from perinatal.functions.codes import matches
from perinatal.functions.parse import to_double
from perinatal.functions.text import equals_ci
from perinatal.functions.time import elapsed_unit, hour_boundaries
from perinatal.operators.relational import merge_synonyms, pivot_extreme
from perinatal.operators.temporal import anchor_join, asof_latest, latest_per_group, window_join
from perinatal.plans.cohort import anchors
from perinatal.session import new_work_path
from perinatal.sources.tables import Sources


def patient_labs(src: Sources, components: list[int] | None = None) -> DataFrame:
    """Lab results of patients from any encounter, without the encounter's id."""
    labs = src.lab_results.drop("pat_enc_csn_id")
    return labs if components is None else labs.where(F.col("component_id").isin(components))


def _deliveries(src: Sources, cfg: Config) -> DataFrame:
    return anchors(src, cfg).select("pat_id", "pat_enc_csn_id", "d_time")


def pregnancy_labs(src: Sources, cfg: Config) -> DataFrame:
    """Group B strep status and the latest glucose tolerance results ordered during pregnancy."""
    comps = [cfg.codes.gbs_component, *cfg.codes.glucose_tolerance.values()]
    rows = window_join(_deliveries(src, cfg), patient_labs(src, comps), ["pat_id"], "order_inst", "d_time", "<", "month", 0, 9)
    v = F.col("ord_value")
    gbs = F.when(equals_ci(v, "Positive"), 1).when(equals_ci(v, "Negative"), 0)
    order = [F.col("order_inst"), F.col("result_time"), F.col("line"), v]

    def latest(component: int) -> Column:
        fields = [c.alias(f"o{i}") for i, c in enumerate(order)]
        return F.max(F.when(F.col("component_id") == component, F.struct(*fields)))["o3"]

    return rows.groupBy("pat_id", "pat_enc_csn_id").agg(
        F.max(F.when(F.col("component_id") == cfg.codes.gbs_component, gbs)).alias("gbs"),
        *[latest(comp).alias(name) for name, comp in cfg.codes.glucose_tolerance.items()],
    )


def _month_before_delivery(src: Sources, cfg: Config) -> DataFrame:
    """Results ordered by delivery, in its calendar month or the one before."""
    return window_join(_deliveries(src, cfg), patient_labs(src), ["pat_id"], "order_inst", "d_time", "<=", "month", 0, 1)


def predelivery_labs(src: Sources, cfg: Config) -> DataFrame:
    """Latest result per component within one month boundary of delivery, merged into analytes as text."""
    kept = latest_per_group(
        _month_before_delivery(src, cfg),
        ["pat_id", "pat_enc_csn_id", "component_id", "d_time"],
        ["order_inst", "result_time", "line", "ord_value"],
        ["order_inst", "ord_value"],
    )
    glucose_recent = F.col("component_id").isin(list(cfg.codes.glucose_components)) & (hour_boundaries("order_inst", "d_time") <= 24)
    out = merge_synonyms(
        kept,
        ["pat_id", "pat_enc_csn_id"],
        "component_id",
        "ord_value",
        cfg.codes.lab_analytes,
        extra=[F.max(F.when(glucose_recent, F.col("ord_value"))).alias("max_glucose")],
    )
    return out.select("pat_id", *cfg.codes.lab_analytes, "max_glucose", "pat_enc_csn_id")


def numeric_labs(src: Sources, cfg: Config) -> DataFrame:
    """Pre-delivery analytes as numbers: latest value across synonym components; true glucose maximum."""
    rows = _month_before_delivery(src, cfg).withColumn("x", to_double("ord_value"))
    rows = rows.where(F.col("x").isNotNull())
    comp = F.col("component_id")
    glucose_recent = comp.isin(list(cfg.codes.glucose_components)) & (hour_boundaries("order_inst", "d_time") <= 24)
    analyte_comps = [c for ids in cfg.codes.lab_analytes.values() for c in ids]
    rows = rows.where(comp.isin(analyte_comps) | glucose_recent)
    order = [F.col("result_time"), F.col("order_inst"), F.col("line"), F.col("x")]
    fields = [c.alias(f"o{i}") for i, c in enumerate(order)]
    return rows.groupBy("pat_id", "pat_enc_csn_id").agg(
        *[F.max(F.when(comp.isin(list(ids)), F.struct(*fields)))["o3"].alias(name) for name, ids in cfg.codes.lab_analytes.items()],
        F.max(F.when(glucose_recent, F.col("x"))).alias("max_glucose"),
    )


def abo_group(value: Column | str) -> Column:
    """ABO group from typing text: AB, A, B, O by prefix (case ignored), else NULL."""
    v = F.upper(F.col(value) if isinstance(value, str) else value)
    return (
        F.when(v.startswith("AB"), "AB")
        .when(v.startswith("A"), "A")
        .when(v.startswith("B"), "B")
        .when(v.startswith("O"), "O")
    )


def rh_factor(value: Column | str, component: Column | str, cfg: Config) -> Column:
    """Rh factor from a typing or screen result (case ignored), else NULL."""
    v = F.upper(F.col(value) if isinstance(value, str) else value)
    comp = F.col(component) if isinstance(component, str) else component
    from_screen = F.when(v.startswith("NEG"), "Negative").when(v.startswith("POS"), "Positive")
    negative = matches(v, ["%N"]) | matches(v, ["%NEG%"], unless=["%GEL%"])
    positive = matches(v, ["%P", "%POS%"])
    from_type = F.when(negative, "Negative").when(positive, "Positive")
    return F.when(comp.isin(list(cfg.codes.rh_components)), from_screen).when(comp == cfg.codes.rh_from_type_component, from_type)


def blood_type_rows(src: Sources, cfg: Config, by_delivery: bool = False) -> DataFrame:
    """Typing results of each cohort patient, from any time or only those known by delivery."""
    comps = sorted({*cfg.codes.abo_components, *cfg.codes.rh_components, cfg.codes.rh_from_type_component})
    deliveries, typed = _deliveries(src, cfg), patient_labs(src, comps)
    return anchor_join(deliveries, typed, ["pat_id"], "result_time", "d_time", "<=") if by_delivery else deliveries.join(typed, "pat_id")


def summarize_blood_type(rows: DataFrame, cfg: Config) -> DataFrame:
    comp = F.col("component_id")
    return rows.groupBy("pat_id", "pat_enc_csn_id").agg(
        F.max(F.when(comp.isin(list(cfg.codes.abo_components)), abo_group("ord_value"))).alias("blood_type"),
        F.max(rh_factor("ord_value", comp, cfg)).alias("rh_factor"),
    )


def blood_type(src: Sources, cfg: Config) -> DataFrame:
    """ABO group and Rh factor from all of the patient's typing results at any time."""
    return summarize_blood_type(blood_type_rows(src, cfg), cfg)


def _after_delivery(src: Sources, cfg: Config, components: list[int] | None = None) -> DataFrame:
    """Results 4 to 48 hour boundaries after delivery."""
    return window_join(_deliveries(src, cfg), patient_labs(src, components), ["pat_id"], "result_time", "d_time", ">", "hour", -48, -4)


def postpartum_labs(src: Sources, cfg: Config) -> DataFrame:
    """Per cohort stay and result time 4 to 48 hour boundaries after delivery: least hemoglobin and hematocrit text."""
    value, analytes = F.col("ord_value"), cfg.codes.lab_analytes
    lowest = {f"pp_{name}": (analytes[name], value, "min", None) for name in ("hemoglobin", "hematocrit")}
    return pivot_extreme(_after_delivery(src, cfg), ["pat_id", "pat_enc_csn_id", "result_time"], "component_id", lowest)


def postpartum_lowest_labs(src: Sources, cfg: Config) -> DataFrame:
    """Lowest numeric hemoglobin and hematocrit 4 to 48 hour boundaries after delivery, per stay."""
    analytes = cfg.codes.lab_analytes["hemoglobin"], cfg.codes.lab_analytes["hematocrit"]
    rows = _after_delivery(src, cfg, [*analytes[0], *analytes[1]]).withColumn("x", to_double("ord_value"))
    rows = rows.where(F.col("x").isNotNull())
    lowest = {f"pp_{name}": (ids, F.col("x"), "min", None) for name, ids in zip(("hemoglobin", "hematocrit"), analytes, strict=True)}
    return pivot_extreme(rows, ["pat_id", "pat_enc_csn_id"], "component_id", lowest)


def latest_lab_before_delivery(src: Sources, cfg: Config) -> DataFrame:
    """As-of join: per cohort stay and component, the latest result ordered at or before delivery."""
    top = asof_latest(
        _deliveries(src, cfg),
        patient_labs(src),
        ["pat_id"],
        "order_inst",
        "d_time",
        "<=",
        ["pat_enc_csn_id", "component_id", "d_time"],
        ["result_time", "line", "ord_value"],
        ["order_inst", "result_time", "ord_value"],
    )
    return top.select(
        "pat_enc_csn_id",
        "component_id",
        "order_inst",
        "result_time",
        "ord_value",
        elapsed_unit("hour", "order_inst", "d_time").alias("age_hours"),
    )


LAB_COLUMNS = [
    "order_proc_id",
    "component_id",
    "pat_id",
    "pat_enc_csn_id",
    "proc_id",
    "order_inst",
    "order_status_c",
    "ord_value",
    "result_time",
    "line",
]


def current_versions(labs: DataFrame) -> DataFrame:
    """The current version of each (order, component): greatest line, then latest result time, then value.

    Exact repeated rows count once in ``n_versions``. The rule is a maximum, so it
    is idempotent and order-independent: merging any split of the rows gives the
    same table.
    """
    distinct = labs.select(*LAB_COLUMNS).distinct()
    payload = ["pat_id", "pat_enc_csn_id", "proc_id", "order_inst", "order_status_c"]
    key = F.struct(
        F.col("line").alias("line"),
        F.col("result_time").alias("result_time"),
        F.col("ord_value").alias("ord_value"),
        *[F.col(p).alias(p) for p in payload],
    )
    agg = distinct.groupBy("order_proc_id", "component_id").agg(
        F.max(key).alias("cur"), F.count(F.lit(1)).alias("n_versions")
    )
    return agg.select(
        "order_proc_id",
        "component_id",
        *[F.col(f"cur.{p}").alias(p) for p in payload],
        F.col("cur.ord_value").alias("ord_value"),
        F.col("cur.result_time").alias("result_time"),
        F.col("cur.line").alias("line"),
        "n_versions",
    )


def merge_lab_results(arriving: DataFrame, path: str) -> DataFrame:
    """Merge arriving results into the table stored at ``path`` and return its current results.

    The table holds every distinct version of an order component, and only versions that it lacks are added. Sending rows
    again, or merging the current results themselves, therefore changes nothing.
    """
    spark, rows = arriving.sparkSession, arriving.select(*LAB_COLUMNS)
    spark.createDataFrame([], rows.schema).write.mode("append").parquet(path)
    stored = spark.read.schema(rows.schema).parquet(path)
    rows.subtract(stored).write.mode("append").parquet(path)
    return current_versions(spark.read.schema(rows.schema).parquet(path))


def current_lab_results(src: Sources, cfg: Config, path: str | None = None) -> DataFrame:
    """Current version of every lab order component, after merging the source into the stored table (a new one by default)."""
    return merge_lab_results(src.lab_results, path or new_work_path(src.spark, "current_lab_results"))


def approx_lab_quantiles(src: Sources, cfg: Config, accuracy: int = 10000) -> DataFrame:
    """Approximate 1st, 50th and 99th percentiles of numeric results per component."""
    v = src.lab_results.select("component_id", to_double("ord_value").alias("x")).where(F.col("x").isNotNull())
    agg = v.groupBy("component_id").agg(
        F.count(F.lit(1)).alias("n_values"), F.percentile_approx("x", [0.01, 0.5, 0.99], accuracy).alias("q")
    )
    return agg.select("component_id", "n_values", *[F.col("q")[i].alias(n) for i, n in enumerate(["p01", "p50", "p99"])])
