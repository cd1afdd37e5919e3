"""Medication and blood-product jobs: exposure flags, integrated doses, anesthetics,
transfusions.

Dose integration: an infusion rate holds from its administration row until the
order's next row (whatever that row's action), then each dosing row's amount
is ``rate x minutes x factor / 60`` (or the single dose ``sig``). Sums are exact
decimals divided by 60 once and rounded once to 4 places.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perinatal.config import Config
from perinatal.functions.codes import exclude_status, matches
from perinatal.functions.time import elapsed_unit, minute_boundaries
from perinatal.operators.relational import count_distinct_by, value_set_join
from perinatal.operators.temporal import integrate_rate, interval_end, next_event, top_one
from perinatal.plans.cohort import anchors
from perinatal.sources.tables import Sources

FLAG_COLUMNS = [
    "insulin",
    "oxytocin",
    "magnesium",
    "terbutaline",
    "nifedipine",
    "indomethacin",
    "steroid",
    "cytotec",
    "antibiotic",
    "anticoagulant",
]


def catalog_flags(catalog: DataFrame, cfg: Config) -> DataFrame:
    """Each catalog medication with its 0/1 drug-class flags."""
    gen = F.col("simple_generic_c")

    def flag(cond: Column) -> Column:
        return F.when(cond, 1).otherwise(0)

    groups = F.col("grouper_ids")
    antibiotic = value_set_join(
        catalog, "grouper_ids", cfg.codes.antibiotic_groupers, "simple_generic_c", cfg.codes.antibiotic_excluded_generics
    )
    return catalog.select(
        "medication_id",
        "name",
        "simple_generic_c",
        "generic_name",
        flag(matches("generic_name", [f"{cfg.codes.insulin_prefix}%"])).alias("insulin"),
        flag(matches("generic_name", [f"{cfg.codes.oxytocin_prefix}%"])).alias("oxytocin"),
        flag(F.col("medication_id") == cfg.codes.magnesium_medication_id).alias("magnesium"),
        *[flag(gen.isin(list(codes))).alias(cls) for cls, codes in cfg.codes.generic_classes.items()],
        flag(F.coalesce(antibiotic, F.lit(False))).alias("antibiotic"),
        flag(F.coalesce(F.array_contains(groups, cfg.codes.anticoagulant_grouper), F.lit(False))).alias("anticoagulant"),
    )


def medication_group_members(src: Sources, cfg: Config) -> DataFrame:
    """Every catalog medication flagged with the configured drug classes."""
    return catalog_flags(src.medication_catalog, cfg).select(
        "medication_id",
        "name",
        "insulin",
        "oxytocin",
        "magnesium",
        "terbutaline",
        "nifedipine",
        "indomethacin",
        "steroid",
        "cytotec",
        "antibiotic",
        "anticoagulant",
    )


def _stay_admins(src: Sources, cfg: Config) -> DataFrame:
    a = anchors(src, cfg).select("pat_id", "pat_enc_csn_id", "d_time")
    return src.medication_admins.drop("pat_id").join(a, "pat_enc_csn_id", "inner")


def medication_flags(src: Sources, cfg: Config) -> DataFrame:
    """Ten 0/1 exposure flags for medications given by delivery in the delivery stay."""
    rows = _stay_admins(src, cfg).where(
        F.col("mar_action_c").isin(list(cfg.codes.given_actions)) & (F.col("taken_time") <= F.col("d_time"))
    )
    rows = rows.join(catalog_flags(src.medication_catalog, cfg).drop("name"), "medication_id", "inner")
    return rows.groupBy("pat_id", "pat_enc_csn_id").agg(*[F.max(c).alias(c) for c in FLAG_COLUMNS]).select(
        "pat_id",
        "pat_enc_csn_id",
        "insulin",
        "oxytocin",
        "magnesium",
        "terbutaline",
        "nifedipine",
        "indomethacin",
        "steroid",
        "antibiotic",
        "anticoagulant",
        "cytotec",
    )


def concentration_factor(conc: Column, cfg: Config) -> Column:
    """Dose factor of a concentration code; 1 for any other code."""
    expr = None
    for code, factor in cfg.codes.concentration_factors.items():
        lit = F.lit(Decimal(factor)).cast("decimal(6,2)")
        expr = F.when(conc == code, lit) if expr is None else expr.when(conc == code, lit)
    return expr.otherwise(F.lit(Decimal(1)).cast("decimal(6,2)"))


def amount_times_60(start: Column, stop: Column, cfg: Config, elapsed: bool = False) -> Column:
    """Sixty times a row's amount from ``start`` to ``stop``, exactly (single dose ``sig``, else the integrated rate)."""
    factor = concentration_factor(F.col("medinfo.conc_name_c"), cfg)
    return integrate_rate(F.col("infusion_rate"), F.col("sig"), start, stop, factor, elapsed)


def exact_total(amount60: Column) -> Column:
    """Sum of amounts: divide the exact sum of sixty-fold amounts by 60 once, round once to 4 places."""
    return F.round(F.sum(amount60).cast("decimal(38,8)") / F.lit(60), 4).cast("decimal(38,4)")


def with_next_time(admins: DataFrame) -> DataFrame:
    """Attach ``next_taken_time``: the taken time of the order's following row (by taken time, then line)."""
    return next_event(admins, ["order_med_id"], ["taken_time", "line"], ["taken_time"])


def dose_rows(src: Sources, cfg: Config, drug: Column) -> DataFrame:
    """Start-row candidates on cohort stays, each with the taken time of its order's next row.

    A start row lies on a cohort stay, has a dispensing record and is one of the
    selected drugs. Its next row is the following row among all rows of the same
    order, whatever their stay, action or drug, so the orders are sequenced whole.
    """
    cat = catalog_flags(src.medication_catalog, cfg)
    a = anchors(src, cfg).select("pat_id", "pat_enc_csn_id", "a_time", "d_time")

    def starts(rows: DataFrame) -> DataFrame:
        rows = rows.drop("pat_id").join(a, "pat_enc_csn_id", "inner").where(F.col("medinfo").isNotNull())
        return rows.join(cat.drop("name"), "medication_id", "inner").where(drug)

    admins = src.medication_admins
    if "next_taken_time" in admins.columns:
        # a catalog may carry the next-row times of whole orders already
        return starts(admins)
    orders = starts(admins).select("order_med_id").distinct()
    timeline = with_next_time(admins.join(orders, "order_med_id", "left_semi"))
    return starts(timeline)


def predelivery_doses(src: Sources, cfg: Config) -> DataFrame:
    """Oxytocin and magnesium amounts before delivery, infusions integrated up to delivery."""
    oxy = F.col("oxytocin") == 1
    mag = F.col("medication_id") == cfg.codes.magnesium_medication_id
    rows = dose_rows(src, cfg, oxy | mag).where(
        (F.col("taken_time") <= F.col("d_time")) & F.col("mar_action_c").isin(list(cfg.codes.dosing_actions))
    )
    start, nxt, end, d = F.col("taken_time"), F.col("next_taken_time"), F.col("order_end_time"), F.col("d_time")
    a60 = amount_times_60(start, interval_end(start, nxt, end, cutoff=d), cfg)
    return rows.groupBy("pat_id", "pat_enc_csn_id").agg(
        exact_total(F.when(oxy, a60)).alias("oxytocin_total"),
        exact_total(F.when(mag, a60)).alias("magnesium_total"),
    )


def postpartum_drugs(cfg: Config) -> dict[str, Column]:
    """Output column to drug test for the postpartum uterotonic totals."""
    gen = F.col("simple_generic_c")
    return {
        "oxytocin_total_postpartum": F.col("oxytocin") == 1,
        "methergine_total_postpartum": gen == cfg.codes.methergine_generic,
        "hemabate_total_postpartum": gen == cfg.codes.hemabate_generic,
        "cytotec_total_postpartum": gen == cfg.codes.cytotec_generic,
    }


def is_txa(cfg: Config) -> Column:
    return F.col("simple_generic_c").isin(list(cfg.codes.txa_generics))


def open_stop(start: Column, nxt: Column, end: Column) -> Column:
    """Stop of a segment without a cut-off: the next row, else a later order end, else its own start."""
    return interval_end(start, nxt, end)


def postpartum_medications(src: Sources, cfg: Config) -> DataFrame:
    """Uterotonic totals and a tranexamic acid flag for administrations started at or after delivery."""
    drugs, txa = postpartum_drugs(cfg), is_txa(cfg)
    any_drug = txa
    for cond in drugs.values():
        any_drug = any_drug | cond
    rows = dose_rows(src, cfg, any_drug).where(
        (F.col("taken_time") >= F.col("d_time")) & F.col("mar_action_c").isin(list(cfg.codes.dosing_actions))
    )
    start = F.col("taken_time")
    stop = open_stop(start, F.col("next_taken_time"), F.col("order_end_time"))
    a60 = amount_times_60(start, stop, cfg)
    return rows.groupBy("pat_id", "pat_enc_csn_id").agg(
        *[exact_total(F.when(cond, a60)).alias(name) for name, cond in drugs.items()],
        F.max(F.when(txa, 1).otherwise(0)).alias("txa_postpartum"),
    )


def doses_split_at_delivery(src: Sources, cfg: Config) -> DataFrame:
    """Oxytocin and magnesium split exactly at delivery: each segment's part before D and at or after D."""
    oxy = F.col("oxytocin") == 1
    mag = F.col("medication_id") == cfg.codes.magnesium_medication_id
    # a segment can only be split at a known delivery time
    rows = dose_rows(src, cfg, oxy | mag).where(
        F.col("taken_time").isNotNull() & F.col("d_time").isNotNull() & F.col("mar_action_c").isin(list(cfg.codes.dosing_actions))
    )
    start, d = F.col("taken_time"), F.col("d_time")
    stop = open_stop(start, F.col("next_taken_time"), F.col("order_end_time"))
    cut = F.least(F.greatest(d, start), stop)
    single = F.col("infusion_rate").isNull()
    sig60 = (F.col("sig") * F.lit(60)).cast("decimal(38,6)")
    pre = F.when(single, F.when(start < d, sig60)).otherwise(amount_times_60(start, cut, cfg, elapsed=True))
    post = F.when(single, F.when(start >= d, sig60)).otherwise(amount_times_60(cut, stop, cfg, elapsed=True))

    def total(cond: Column, part: Column) -> Column:
        return F.coalesce(exact_total(F.when(cond, part)), F.lit(Decimal(0)).cast("decimal(38,4)"))

    return rows.groupBy("pat_id", "pat_enc_csn_id").agg(
        total(oxy, pre).alias("oxytocin_pre"),
        total(oxy, post).alias("oxytocin_post"),
        total(mag, pre).alias("magnesium_pre"),
        total(mag, post).alias("magnesium_post"),
    )


def segments(admins: DataFrame, cfg: Config) -> DataFrame:
    """Dose segments of every order: each dosing row with its stop time, minutes and exact sixty-fold amount."""
    rows = admins.where(F.col("medinfo").isNotNull() & F.col("taken_time").isNotNull()).distinct()
    rows = with_next_time(rows).where(F.col("mar_action_c").isin(list(cfg.codes.dosing_actions)))
    start = F.col("taken_time")
    stop = open_stop(start, F.col("next_taken_time"), F.col("order_end_time"))
    rows = rows.withColumn("stop_time", stop).withColumn("minutes", minute_boundaries(start, F.col("stop_time")))
    return rows.withColumn("amount60", amount_times_60(start, F.col("stop_time"), cfg))


def infusion_segments(src: Sources, cfg: Config) -> DataFrame:
    """Every dosing row of every order as a segment with stop time, minutes and amount."""
    seg = segments(src.medication_admins, cfg)
    return seg.select(
        "order_med_id",
        "line",
        "taken_time",
        "mar_action_c",
        F.col("next_taken_time").alias("next_time"),
        "stop_time",
        F.col("minutes").cast("bigint").alias("minutes"),
        F.round(F.col("amount60").cast("decimal(38,8)") / F.lit(60), 4).cast("decimal(38,4)").alias("amount"),
    )


def encounter_dose_totals(src: Sources, cfg: Config) -> DataFrame:
    """Total amount per encounter and medication over the whole stay."""
    seg = segments(src.medication_admins, cfg)
    totals = seg.groupBy("pat_enc_csn_id", "medication_id").agg(
        F.count(F.lit(1)).alias("n_segments"), exact_total(F.col("amount60")).alias("total_amount")
    )
    names = src.medication_catalog.groupBy("medication_id").agg(F.min("generic_name").alias("generic_name"))
    return totals.join(names, "medication_id", "left").select(
        "pat_enc_csn_id", "medication_id", "generic_name", "n_segments", "total_amount"
    )


def anesthetic_rows(src: Sources, cfg: Config) -> DataFrame:
    """Administrations of the configured anesthetics on cohort stays, any time."""
    cat = src.medication_catalog.where(F.col("simple_generic_c").isin(list(cfg.codes.anesthetic_generics))).select(
        "medication_id", "name"
    )
    rows = _stay_admins(src, cfg).where(F.col("mar_action_c").isin(list(cfg.codes.given_actions)))
    return rows.join(cat, "medication_id", "inner")


def anesthesia_medications(src: Sources, cfg: Config) -> DataFrame:
    """Each administration of succinylcholine, rocuronium, sevoflurane or isoflurane in the delivery stay."""
    return anesthetic_rows(src, cfg).select("pat_id", "pat_enc_csn_id", "order_inst", "order_med_id", "name")


def stay_units(src: Sources, cfg: Config) -> DataFrame:
    a = anchors(src, cfg).select("pat_id", "pat_enc_csn_id", "d_time")
    bu = src.blood_units.drop("pat_id").where(
        exclude_status("order_status_c", cfg.codes.canceled_order_status) & F.col("future_or_stand").isNull()
    )
    return bu.join(a, "pat_enc_csn_id", "inner").where(F.col("blood_start_instant") >= F.col("d_time"))


def transfusion_counts(units: DataFrame, cfg: Config) -> DataFrame:
    """Distinct units per product and stay."""
    products = {name: F.col("proc_id") == proc for name, proc in cfg.codes.blood_products.items()}
    return count_distinct_by(units, ["pat_id", "pat_enc_csn_id"], "blood_unit_num", products)


def transfusions(src: Sources, cfg: Config) -> DataFrame:
    """Distinct blood-product units started at or after delivery in the delivery stay, by product."""
    return transfusion_counts(stay_units(src, cfg), cfg).select("pat_id", "pat_enc_csn_id", "rbc", "platelets", "ffp", "cryo")


def first_transfusion_delay(src: Sources, cfg: Config) -> DataFrame:
    """Minutes from delivery to the first blood-product unit started after delivery, with its product."""
    units = stay_units(src, cfg).where(F.col("proc_id").isin(list(cfg.codes.blood_products.values())))
    first = top_one(units, ["pat_enc_csn_id", "d_time"], ["blood_start_instant", "proc_id"], ["blood_start_instant", "proc_id"], latest=False)
    return first.select(
        "pat_enc_csn_id",
        F.col("blood_start_instant").alias("first_start"),
        elapsed_unit("minute", "d_time", "blood_start_instant").alias("minutes_after"),
        F.col("proc_id").alias("first_proc_id"),
    )
