"""What was known at each hour of labor, for risk scores that are updated before birth.

Each fact is placed at the first full hour after admission at which it counts, facts are summed up per stay and
hour, and running totals over a stay's hours give the values. The work grows with the facts plus the hours, never
with their product, and a long stay reaches the running totals as one row per hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from perinatal.config import Config
from perinatal.functions.parse import split_pair, to_double, to_int
from perinatal.functions.time import elapsed_micros, minute_boundaries, unit_number
from perinatal.operators.temporal import range_join
from perinatal.plans.cohort import anchors
from perinatal.plans.flowsheets import charted_number, stay_values
from perinatal.plans.labs import patient_labs
from perinatal.plans.medications import concentration_factor, dose_rows
from perinatal.sources.tables import Sources

_HOUR = 3_600_000_000
_ANALYTES = ("hemoglobin", "platelet")


def _hour_from(ts: Column | str) -> Column:
    """The first full hour after admission that is not before ``ts``."""
    return F.greatest(F.ceil(elapsed_micros("a_time", ts) / F.lit(_HOUR)), F.lit(0)).cast("int")


def _hour_after(ts: Column | str) -> Column:
    """The first full hour after admission that is later than ``ts``."""
    return F.greatest(F.floor(elapsed_micros("a_time", ts) / F.lit(_HOUR)) + 1, F.lit(0)).cast("int")


def _as_of(hour: Column) -> Column:
    return F.col("a_time") + F.make_dt_interval(hours=hour)


def _labors(src: Sources, cfg: Config) -> DataFrame:
    return anchors(src, cfg).select("pat_id", "pat_enc_csn_id", "a_time", "d_time").where("a_time <= d_time")


def _vital_signs(src: Sources, cfg: Config) -> DataFrame:
    """Extremes of the values entered between one full hour and the next."""
    signs, pressure = cfg.codes.vital_signs, cfg.codes.blood_pressure
    measures = [pressure, signs["pulse"], signs["temp"], signs["o2sat"]]
    rows = stay_values(src, cfg, measures).where("a_time <= d_time and entry_time <= d_time")
    number = charted_number("meas_value", cfg)

    def of(measure: str, value: Column) -> Column:
        return F.when(F.col("flo_meas_id") == measure, value)

    return rows.groupBy("pat_enc_csn_id", _hour_from("entry_time").alias("hour_no")).agg(
        F.max(of(signs["pulse"], number)).alias("max_pulse"),
        F.min(of(pressure, to_int(split_pair("meas_value")[0]))).alias("min_sbp"),
        F.max(of(signs["temp"], number)).alias("max_temp"),
        F.min(of(signs["o2sat"], number)).alias("min_o2sat"),
    )


def _labs(src: Sources, cfg: Config) -> DataFrame:
    """The latest result that became known by each full hour.

    A result counts in the calendar month of its order and in the next one. It is therefore placed once in each, and
    only hours of that month read it.
    """
    components = {name: list(cfg.codes.lab_analytes[name]) for name in _ANALYTES}
    labs = patient_labs(src, [c for ids in components.values() for c in ids]).withColumn("x", to_double("ord_value"))
    labs = labs.where("x is not null and result_time is not null")
    ordered, first, last = (unit_number("month", c) for c in ("order_inst", "a_time", "d_time"))
    rows = range_join(_labors(src, cfg), labs, ["pat_id"], ordered, first - F.lit(1), last, 2)
    month = F.explode(F.array(ordered, ordered + F.lit(1)))
    starts = F.add_months(F.lit("1970-01-01").cast("date"), F.col("month").cast("int")).cast("timestamp_ntz")
    rows = rows.withColumn("month", month).withColumn("hour_no", _hour_from(F.greatest("order_inst", "result_time", starts)))
    rows = rows.where((_as_of(F.col("hour_no")) <= F.col("d_time")) & (unit_number("month", _as_of(F.col("hour_no"))) == F.col("month")))
    latest = F.struct("result_time", "order_inst", "line", "x")
    return rows.groupBy("pat_enc_csn_id", "hour_no").agg(
        *[F.max(F.when(F.col("component_id").isin(ids), latest)).alias(name) for name, ids in components.items()]
    )


def _doses(src: Sources, cfg: Config) -> DataFrame:
    """Changes of the amounts given, as ``fixed + rate * minutes since admission``, times 60.

    An infusion runs from its row on. A later order end stops it once that has passed, and the order's next row decides
    once that has passed. Each of these is one change, so a running total of them is right at every hour.
    """
    oxytocin, magnesium = F.col("oxytocin") == 1, F.col("medication_id") == cfg.codes.magnesium_medication_id
    rows = dose_rows(src, cfg, oxytocin | magnesium).where(
        F.col("mar_action_c").isin(list(cfg.codes.dosing_actions)) & F.expr("a_time <= d_time and taken_time <= d_time")
    )
    rate = (F.col("infusion_rate") * concentration_factor(F.col("medinfo.conc_name_c"), cfg)).cast("decimal(24,6)")
    rows = rows.withColumn("rate", rate)
    start, following, end = F.col("taken_time"), F.col("next_taken_time"), F.col("order_end_time")
    rate, none = F.col("rate"), F.lit(0).cast("decimal(24,6)")

    def amount(since: Column, until: Column) -> Column:
        return (rate * minute_boundaries(since, until).cast("decimal(10,0)")).cast("decimal(38,6)")

    def change(hour: Column, slope: Column, fixed: Column) -> Column:
        return F.struct(hour.alias("hour_no"), slope.alias("slope"), fixed.cast("decimal(38,6)").alias("fixed"))

    admission, infused = F.col("a_time"), rate.isNotNull()
    ends_first = F.coalesce((end > start) & (following.isNull() | (_hour_after(end) < _hour_after(following))), F.lit(False))
    changes = F.array(
        change(_hour_from(start), F.coalesce(rate, none), F.when(infused, -amount(admission, start)).otherwise(F.col("sig") * 60)),
        F.when(infused & ends_first, change(_hour_after(end), -rate, amount(admission, end))),
        F.when(
            infused & following.isNotNull(),
            change(
                _hour_after(following),
                F.when(ends_first, none).otherwise(-rate),
                F.when(ends_first, amount(end, following)).otherwise(amount(admission, following)),
            ),
        ),
    )
    placed = rows.select("pat_enc_csn_id", oxytocin.alias("oxy"), magnesium.alias("mag"), F.explode(changes).alias("c")).where("c is not null")
    return placed.groupBy("pat_enc_csn_id", F.col("c.hour_no").alias("hour_no")).agg(
        *[F.sum(F.when(F.col(drug), F.col(f"c.{part}"))).alias(f"{drug}_{part}") for drug in ("oxy", "mag") for part in ("slope", "fixed")]
    )


def labor_hourly_features(src: Sources, cfg: Config) -> DataFrame:
    """Vital signs, labs and doses so far, per delivery stay and full hour from admission to delivery.

    Values follow the definitions of the features before delivery, with the hour in place of the delivery; lab results
    count only once they are known. Stays without an admission or delivery time, or delivered before admission, have no rows.
    """
    hours = F.sequence(F.lit(0), F.floor(elapsed_micros("a_time", "d_time") / F.lit(_HOUR)).cast("int"))
    grid = _labors(src, cfg).select("pat_enc_csn_id", "a_time", F.explode(hours).alias("hour_no"))
    key = ["pat_enc_csn_id", "hour_no"]
    for facts in (_vital_signs(src, cfg), _labs(src, cfg), _doses(src, cfg)):
        grid = grid.join(facts, key, "left")
    grid = grid.withColumn("as_of", _as_of(F.col("hour_no")))
    so_far = Window.partitionBy("pat_enc_csn_id").orderBy("hour_no").rowsBetween(Window.unboundedPreceding, 0)
    in_month = Window.partitionBy("pat_enc_csn_id", unit_number("month", "as_of")).orderBy("hour_no").rowsBetween(Window.unboundedPreceding, 0)
    minutes = minute_boundaries("a_time", "as_of").cast("decimal(10,0)")

    def total(drug: str) -> Column:
        running = F.sum(f"{drug}_slope").over(so_far).cast("decimal(24,6)") * minutes
        amount60 = F.sum(f"{drug}_fixed").over(so_far) + running.cast("decimal(38,6)")
        return F.round(amount60.cast("decimal(38,8)") / F.lit(60), 4).cast("decimal(38,4)")

    return grid.select(
        *key,
        "as_of",
        F.max("max_pulse").over(so_far).alias("max_pulse"),
        F.min("min_sbp").over(so_far).alias("min_sbp"),
        F.max("max_temp").over(so_far).alias("max_temp"),
        F.min("min_o2sat").over(so_far).alias("min_o2sat"),
        *[F.max(name).over(in_month)["x"].alias(name) for name in _ANALYTES],
        total("oxy").alias("oxytocin_total"),
        total("mag").alias("magnesium_total"),
    )
