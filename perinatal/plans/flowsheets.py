"""Flowsheet jobs: blood loss, vital signs, the hemorrhage-risk checklist, and
flowsheet data-quality reports.

Flowsheets are the largest source, and one long stay can hold a large share of
all rows. Every per-stay feature is therefore one conditional aggregate (partial
aggregation on the map side) rather than a window over the stay's rows; only the
explicit row-numbering job sequences rows, day by day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perinatal.config import Config
from perinatal.functions.codes import classify_text
from perinatal.functions.parse import convert_unit, is_decimal_text, pressure_parts, split_pair, to_double, to_int, to_number, to_whole
from perinatal.functions.text import ci_key, contains_ci, equals_ci
from perinatal.functions.time import elapsed_unit, month_boundaries
from perinatal.operators.relational import extreme_of, measure_aggs, pivot_measures, pivot_sum
from perinatal.operators.temporal import asof_latest, sequence_events
from perinatal.plans.cohort import anchors
from perinatal.sources.tables import Sources


def admission_measures(cfg: Config) -> list[str]:
    """Measures behind the admission vital signs."""
    codes = cfg.codes
    return [codes.height, codes.weight, codes.bmi, codes.blood_pressure, *codes.vital_signs.values(), *codes.last_value_measures.values()]


def checklist_items(cfg: Config) -> list[str]:
    """Items of the hemorrhage-risk checklist."""
    codes = cfg.codes
    items = {codes.checklist_history_pph, codes.checklist_prior_incision, codes.checklist_accreta, codes.checklist_previa}
    return sorted(items | set(codes.checklist_text_items.values()))


def stay_measures(cfg: Config) -> list[str]:
    """All measures that the feature table reads from the values charted on a stay."""
    return sorted({*admission_measures(cfg), *checklist_items(cfg), *cfg.codes.blood_loss_measures.values()})


def charted_on(values: DataFrame, stays: DataFrame) -> DataFrame:
    """Flowsheet values with the columns of the stay that they were charted on, and the day of entry as ``_part``.

    ``stays`` has one row per ``pat_enc_csn_id``. Its rows are repeated for the days on which the stay has values, and values
    meet them by stay and day, so a long stay is no single task. Values without an entry time count as one day.
    """
    key = ["pat_enc_csn_id", "_part"]
    dated = values.withColumn("_part", F.coalesce(F.to_date("entry_time"), F.lit("0001-01-01").cast("date")))
    days = dated.select(*key).distinct().join(stays, "pat_enc_csn_id")
    return dated.join(days, key)


def stay_values(src: Sources, cfg: Config, measures: list[str] | None) -> DataFrame:
    """Flowsheet values charted on a cohort stay, with D and A attached.

    Aggregating by stay afterwards reduces each day's rows before the rows of a stay come together.
    """
    fv = src.flowsheet_values
    if measures is not None:
        fv = fv.where(F.col("flo_meas_id").isin(measures))
    a = anchors(src, cfg).select("pat_id", "pat_enc_csn_id", "d_time", "a_time")
    return charted_on(fv.drop("pat_id"), a).drop("_part")


def _first(meas: str, order: list[Column], payload: Column) -> Column:
    fields = [c.alias(f"o{i}") for i, c in enumerate(order)] + [payload.alias("v")]
    return F.min(F.when(F.col("flo_meas_id") == meas, F.struct(*fields)))["v"]


def _last(meas: str, order: list[Column], payload: Column) -> Column:
    fields = [c.alias(f"o{i}") for i, c in enumerate(order)] + [payload.alias("v")]
    return F.max(F.when(F.col("flo_meas_id") == meas, F.struct(*fields)))["v"]


def blood_loss_totals(src: Sources, cfg: Config) -> DataFrame:
    """Six flowsheet blood-loss volume sums per cohort stay, whole numbers, no time limit."""
    rows = stay_values(src, cfg, list(cfg.codes.blood_loss_measures.values()))
    return pivot_sum(rows, ["pat_id", "pat_enc_csn_id"], "flo_meas_id", to_whole("meas_value"), cfg.codes.blood_loss_measures)


def charted_number(value: str, cfg: Config) -> Column:
    """The charted number, rounded to a whole one by the standard definition."""
    return to_number(value, scale=4) if cfg.fixes.keep_decimals else to_whole(value)


def _vitals_spec(cfg: Config) -> dict[str, tuple[str, str, Column]]:
    sbp_text, dbp_text = split_pair("meas_value")
    text = F.col("meas_value")
    number = charted_number("meas_value", cfg)
    weight = convert_unit(number, cfg.codes.ounces_to_kg).cast("decimal(26,7)")
    bp = cfg.codes.blood_pressure
    spec = {
        "first_height": (cfg.codes.height, "first", text),
        "first_weight": (cfg.codes.weight, "first", weight),
        "first_bmi": (cfg.codes.bmi, "first", text),
        "first_sbp": (bp, "first", sbp_text),
        "max_sbp": (bp, "max", to_int(sbp_text)),
        "min_sbp": (bp, "min", to_int(sbp_text)),
        "first_dbp": (bp, "first", dbp_text),
        "max_dbp": (bp, "max", to_int(dbp_text)),
        "in_dbp": (bp, "min", to_int(dbp_text)),
    }
    for name, meas in cfg.codes.vital_signs.items():
        spec[f"first_{name}"] = (meas, "first", text)
        spec[f"max_{name}"] = (meas, "max", number)
        spec[f"min_{name}"] = (meas, "min", number)
    for name, meas in cfg.codes.last_value_measures.items():
        spec[name] = (meas, "last", text)
    return spec


VITAL_ORDER = ["entry_time", "line", "meas_value"]


def admission_vitals(src: Sources, cfg: Config) -> DataFrame:
    """First, extreme and last values of sixteen vital-sign measures entered by delivery."""
    rows = stay_values(src, cfg, admission_measures(cfg)).where(F.col("entry_time") <= F.col("d_time"))
    order = [F.col(c) for c in VITAL_ORDER]
    return pivot_measures(rows, ["pat_id", "pat_enc_csn_id"], "flo_meas_id", order, _vitals_spec(cfg))


def preadmission_vitals(src: Sources, cfg: Config) -> DataFrame:
    """Latest height, weight and BMI charted for the patient before admission (any encounter)."""
    a = anchors(src, cfg).select("pat_id", "pat_enc_csn_id", "a_time")
    fv = src.flowsheet_values.where(F.col("flo_meas_id").isin([cfg.codes.height, cfg.codes.weight, cfg.codes.bmi])).drop("pat_enc_csn_id")
    rows = a.join(fv, (a["pat_id"] == fv["pat_id"]) & (fv["entry_time"] < a["a_time"]), "inner").drop(fv["pat_id"])
    order = [F.col("entry_time"), F.col("line"), F.col("meas_value")]
    recent = month_boundaries("entry_time", "a_time") <= 1
    weight = F.when(recent, convert_unit(charted_number("meas_value", cfg), cfg.codes.ounces_to_kg).cast("decimal(26,7)"))
    return rows.groupBy("pat_id", "pat_enc_csn_id").agg(
        _last(cfg.codes.height, order, F.col("meas_value")).alias("first_height"),
        _last(cfg.codes.weight, order, weight).alias("first_weight"),
        _last(cfg.codes.bmi, order, F.when(recent, F.col("meas_value"))).alias("first_bmi"),
    )


def _history_pph_ordinal(value: Column, cfg: Config) -> Column:
    return classify_text(value, [(equals_ci(value, cfg.codes.answer_one_pph), 1), (equals_ci(value, cfg.codes.answer_more_pph), 2)], 0)


def _previa_ordinal(value: Column, cfg: Config) -> Column:
    return classify_text(value, [(equals_ci(value, cfg.codes.answer_previa), 1), (equals_ci(value, cfg.codes.answer_low_lying), 2)], 0)


CHECKLIST_COLUMNS = [
    "pat_id",
    "pat_enc_csn_id",
    "family_hx_pph",
    "prior_vd",
    "prior_pph",
    "prior_cd",
    "prior_uterine_incision",
    "fibroids",
    "polyhydramnios",
    "placenta_previa",
    "active_bleeding",
    "placental_abruption",
    "placenta_accreta",
    "placenta_percreta",
    "fetal_demise",
    "chorio",
    "induction",
    "prolonged",
    "prolonged_2nd",
    "bleeding_disorder",
]


def _checklist_aggs(cfg: Config) -> dict[str, Column]:
    """Output name to aggregate expression for the checklist answers."""
    m, v = F.col("flo_meas_id"), F.col("meas_value")

    def flag(item: str, cond: Column) -> Column:
        return F.max(F.when((m == item) & cond, 1).otherwise(0))

    aggs = {
        "family_hx_pph": flag(cfg.codes.checklist_history_pph, equals_ci(v, cfg.codes.answer_family_hx_pph)),
        "prior_pph": F.max(F.when(m == cfg.codes.checklist_history_pph, _history_pph_ordinal(v, cfg))),
        "prior_cd": flag(cfg.codes.checklist_prior_incision, equals_ci(v, cfg.codes.answer_prior_cd)),
        "prior_uterine_incision": flag(cfg.codes.checklist_prior_incision, equals_ci(v, cfg.codes.answer_prior_incision)),
        "placenta_previa": F.max(F.when(m == cfg.codes.checklist_previa, _previa_ordinal(v, cfg))),
        "placenta_accreta": flag(cfg.codes.checklist_accreta, contains_ci(v, cfg.codes.answer_accreta)),
        "placenta_percreta": flag(cfg.codes.checklist_accreta, contains_ci(v, cfg.codes.answer_percreta)),
    }
    for name, item in cfg.codes.checklist_text_items.items():
        aggs[name] = extreme_of("flo_meas_id", [item], ci_key(v), "max", field="v")
    return aggs


def risk_checklist(src: Sources, cfg: Config) -> DataFrame:
    """Hemorrhage-risk checklist answers charted by delivery: flags, ordinals and greatest texts."""
    rows = stay_values(src, cfg, checklist_items(cfg)).where(F.col("entry_time") <= F.col("d_time"))
    aggs = [c.alias(n) for n, c in _checklist_aggs(cfg).items()]
    return rows.groupBy("pat_id", "pat_enc_csn_id").agg(*aggs).select(*CHECKLIST_COLUMNS)


def predelivery_flowsheet_features(src: Sources, cfg: Config) -> tuple[DataFrame, DataFrame]:
    """Admission vitals and the risk checklist from one pass over the stays' values entered by delivery.

    Both feature sets read the same rows (a stay's flowsheet values up to D), so a
    single aggregation computes them, with a presence flag for each set. The
    aggregate (one row per stay) is written once, because column pruning would
    otherwise split it back into two aggregations, one per feature set.
    """
    rows = stay_values(src, cfg, sorted({*admission_measures(cfg), *checklist_items(cfg)})).where(
        F.col("entry_time") <= F.col("d_time")
    )
    m = F.col("flo_meas_id")
    order = [F.col(c) for c in VITAL_ORDER]
    vitals_spec = _vitals_spec(cfg)
    fused = rows.groupBy("pat_id", "pat_enc_csn_id").agg(
        *measure_aggs("flo_meas_id", order, vitals_spec),
        *[c.alias(f"chk__{n}") for n, c in _checklist_aggs(cfg).items()],
        F.max(F.when(m.isin(admission_measures(cfg)), 1)).alias("_has_vitals"),
        F.max(F.when(m.isin(checklist_items(cfg)), 1)).alias("_has_checklist"),
    )
    fused = src.stages.materialize_stage(fused, "flowsheet_features", cfg)
    vitals = fused.where(F.col("_has_vitals") == 1).select("pat_id", "pat_enc_csn_id", *vitals_spec)
    checklist = fused.where(F.col("_has_checklist") == 1).select(
        "pat_id", "pat_enc_csn_id", *[F.col(f"chk__{n}").alias(n) for n in CHECKLIST_COLUMNS[2:]]
    )
    return vitals, checklist


def risk_checklist_latest(src: Sources, cfg: Config) -> DataFrame:
    """Hemorrhage-risk checklist from the latest answer per item (not the greatest)."""
    items = checklist_items(cfg)
    rows = stay_values(src, cfg, items).where(F.col("entry_time") <= F.col("d_time"))
    order = [F.col("entry_time"), F.col("line"), F.col("meas_value")]
    latest = {item: _last(item, order, F.col("meas_value")) for item in items}
    has = {item: F.max(F.when(F.col("flo_meas_id") == item, 1)) for item in items}
    wide = rows.groupBy("pat_id", "pat_enc_csn_id").agg(
        *[latest[i].alias(f"v_{i}") for i in items], *[has[i].alias(f"h_{i}") for i in items]
    )

    def val(item: str) -> Column:
        return F.col(f"v_{item}")

    def present(item: str) -> Column:
        return F.col(f"h_{item}") == 1

    def flag(cond: Column) -> Column:
        return F.when(cond, 1).otherwise(0)

    out = wide.select(
        "pat_id",
        "pat_enc_csn_id",
        flag(equals_ci(val(cfg.codes.checklist_history_pph), cfg.codes.answer_family_hx_pph)).alias("family_hx_pph"),
        F.when(present(cfg.codes.checklist_history_pph), _history_pph_ordinal(val(cfg.codes.checklist_history_pph), cfg)).alias("prior_pph"),
        flag(equals_ci(val(cfg.codes.checklist_prior_incision), cfg.codes.answer_prior_cd)).alias("prior_cd"),
        flag(equals_ci(val(cfg.codes.checklist_prior_incision), cfg.codes.answer_prior_incision)).alias("prior_uterine_incision"),
        F.when(present(cfg.codes.checklist_previa), _previa_ordinal(val(cfg.codes.checklist_previa), cfg)).alias("placenta_previa"),
        flag(contains_ci(val(cfg.codes.checklist_accreta), cfg.codes.answer_accreta)).alias("placenta_accreta"),
        flag(contains_ci(val(cfg.codes.checklist_accreta), cfg.codes.answer_percreta)).alias("placenta_percreta"),
        *[val(item).alias(name) for name, item in cfg.codes.checklist_text_items.items()],
    )
    return out.select(*CHECKLIST_COLUMNS)


def encounter_measure_summary(src: Sources, cfg: Config) -> DataFrame:
    """Per encounter and measure: rows, first and last value by entry time, numeric range."""
    fv = src.flowsheet_values.where(F.col("pat_enc_csn_id").isNotNull() & F.col("entry_time").isNotNull()).distinct()
    order = [F.col("entry_time"), F.col("line"), F.col("meas_value")]
    fields = [c.alias(f"o{i}") for i, c in enumerate(order)]
    num = to_double("meas_value")
    return fv.groupBy("pat_enc_csn_id", "flo_meas_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min(F.struct(*fields))["o2"].alias("first_value"),
        F.max(F.struct(*fields))["o2"].alias("last_value"),
        F.min(num).alias("min_number"),
        F.max(num).alias("max_number"),
    )


def measure_sequence_numbers(src: Sources, cfg: Config) -> DataFrame:
    """Number each cohort stay's flowsheet values per measure from the first and the last entry."""
    a = anchors(src, cfg).select("pat_enc_csn_id")
    fv = charted_on(src.flowsheet_values.where(F.col("entry_time").isNotNull()), a).distinct()
    seq = sequence_events(
        fv,
        ["pat_enc_csn_id", "flo_meas_id"],
        ["entry_time", "line", "meas_value", "recorded_time", "fsd_id", "pat_id"],
        bucket=F.col("_part"),
    )
    return seq.select(
        "pat_enc_csn_id", "flo_meas_id", "entry_time", "line", "meas_value", "recorded_time", "row_num", "rev_row_num"
    )


def blood_pressure_readings(src: Sources, cfg: Config) -> DataFrame:
    """Every blood-pressure value split into systolic and diastolic numbers, with a parse status."""
    fv = src.flowsheet_values.where(F.col("flo_meas_id") == cfg.codes.blood_pressure)
    systolic, diastolic, status = pressure_parts("meas_value")
    return fv.select(
        "fsd_id",
        "line",
        "pat_enc_csn_id",
        "entry_time",
        "meas_value",
        systolic.alias("systolic"),
        diastolic.alias("diastolic"),
        status.alias("status"),
    )


def flowsheet_parse_quality(src: Sources, cfg: Config) -> DataFrame:
    """Per measure: values that read as numbers, those that do not, and the most common non-number."""
    fv = src.flowsheet_values.select("flo_meas_id", "meas_value")
    numeric = is_decimal_text("meas_value")
    per_text = fv.groupBy("flo_meas_id", "meas_value").agg(F.count(F.lit(1)).alias("n"))
    kind = F.when(F.col("meas_value").isNull(), "null").when(numeric, "numeric").otherwise("other")
    per_text = per_text.withColumn("kind", kind)
    return per_text.groupBy("flo_meas_id").agg(
        F.sum("n").cast("bigint").alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col("kind") == "null", F.col("n"))), F.lit(0)).cast("bigint").alias("n_null"),
        F.coalesce(F.sum(F.when(F.col("kind") == "numeric", F.col("n"))), F.lit(0)).cast("bigint").alias("n_numeric"),
        F.coalesce(F.sum(F.when(F.col("kind") == "other", F.col("n"))), F.lit(0)).cast("bigint").alias("n_other"),
        F.min(F.when(F.col("kind") == "other", F.struct((-F.col("n")).alias("neg_n"), F.col("meas_value").alias("t"))))[
            "t"
        ].alias("top_other"),
    )


def late_charting_report(src: Sources, cfg: Config) -> DataFrame:
    """Per measure and recorded day: values filed more than six hours after the time they describe."""
    fv = src.flowsheet_values
    late = F.col("entry_time") > F.col("recorded_time") + F.expr("INTERVAL 6 HOURS")
    return fv.groupBy("flo_meas_id", F.to_date("recorded_time").alias("recorded_day")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(late, 1)).alias("n_late"),
        F.count(F.when(F.col("entry_time").isNull(), 1)).alias("n_missing_entry"),
        F.max(elapsed_unit("minute", "recorded_time", "entry_time")).alias("max_delay_minutes"),
    )


def postpartum_vitals(src: Sources, cfg: Config) -> DataFrame:
    """Within 24 hours after delivery: highest pulse, lowest systolic pressure, and their count."""
    pulse = [cfg.codes.vital_signs["pulse"], cfg.codes.vital_signs["hr"]]
    rows = stay_values(src, cfg, [*pulse, cfg.codes.blood_pressure]).where(
        (F.col("entry_time") > F.col("d_time")) & (F.col("entry_time") <= F.col("d_time") + F.expr("INTERVAL 24 HOURS"))
    )
    systolic, _, _ = pressure_parts("meas_value")
    return rows.groupBy("pat_enc_csn_id").agg(
        F.max(F.when(F.col("flo_meas_id").isin(pulse), to_double("meas_value"))).alias("max_pulse"),
        F.min(F.when(F.col("flo_meas_id") == cfg.codes.blood_pressure, systolic)).alias("min_sbp"),
        F.count(F.lit(1)).alias("n_values"),
    )


def latest_vital_before_admission(src: Sources, cfg: Config) -> DataFrame:
    """As-of join: per cohort stay and measure, the patient's latest value entered before admission."""
    top = asof_latest(
        anchors(src, cfg).select("pat_id", "pat_enc_csn_id", "a_time"),
        src.flowsheet_values.drop("pat_enc_csn_id"),
        ["pat_id"],
        "entry_time",
        "a_time",
        "<",
        ["pat_enc_csn_id", "flo_meas_id", "a_time"],
        ["recorded_time", "line", "meas_value"],
        ["entry_time", "meas_value"],
    )
    return top.select(
        "pat_enc_csn_id",
        "flo_meas_id",
        "entry_time",
        "meas_value",
        month_boundaries("entry_time", "a_time").cast("int").alias("months_before"),
    )


def approx_measure_quantiles(src: Sources, cfg: Config, accuracy: int = 10000) -> DataFrame:
    """Approximate 5th, 25th, 50th, 75th and 95th percentiles of numeric values per measure."""
    v = src.flowsheet_values.select("flo_meas_id", to_double("meas_value").alias("x")).where(F.col("x").isNotNull())
    qs = [0.05, 0.25, 0.5, 0.75, 0.95]
    agg = v.groupBy("flo_meas_id").agg(
        F.count(F.lit(1)).alias("n_values"), F.percentile_approx("x", qs, accuracy).alias("q")
    )
    names = ["p05", "p25", "p50", "p75", "p95"]
    return agg.select("flo_meas_id", "n_values", *[F.col("q")[i].alias(n) for i, n in enumerate(names)])
