"""Outcomes after delivery: hemorrhage and its treatment, and the review of single cases and transfusions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from perinatal.config import Config
from perinatal.functions.codes import exclude_status
from perinatal.functions.parse import to_double, to_whole
from perinatal.functions.time import elapsed_unit
from perinatal.operators.relational import code_flags
from perinatal.operators.temporal import asof_latest
from perinatal.plans import flowsheets, labs, medications, table
from perinatal.plans.cohort import anchors, delivery_cohort
from perinatal.sources.tables import Sources

HEAVY_LOSS_ML = 1000
#: A hemoglobin further away from a transfusion says little about it.
FRESH = dt.timedelta(hours=24)


def _hemoglobins(src: Sources, cfg: Config) -> DataFrame:
    """Numeric hemoglobin results: (pat_id, pat_enc_csn_id, component_id, order_inst, result_time, line, value)."""
    rows = src.lab_results.where(F.col("component_id").isin(list(cfg.codes.lab_analytes["hemoglobin"])))
    rows = rows.withColumn("value", to_double("ord_value")).where(F.col("value").isNotNull())
    return rows.select("pat_id", "pat_enc_csn_id", "component_id", "order_inst", "result_time", "line", "value")


def transfusion_hemoglobin_audit(src: Sources, cfg: Config) -> DataFrame:
    """Each red-cell unit with the patient's last hemoglobin up to its start and the first one after, at most 24 hours away."""
    key = ["pat_id", "pat_enc_csn_id", "blood_unit_num"]
    units = src.blood_units.where(
        (F.col("proc_id") == cfg.codes.blood_products["rbc"])
        & exclude_status("order_status_c", cfg.codes.canceled_order_status)
        & F.col("future_or_stand").isNull()
        & F.col("blood_start_instant").isNotNull()
    )
    units = units.groupBy(*key).agg(F.min("blood_start_instant").alias("started"))
    results = _hemoglobins(src, cfg).drop("pat_enc_csn_id")
    out = units
    for side, op in (("before", "<="), ("after", ">")):
        nearest = asof_latest(
            units, results, ["pat_id"], "result_time", "started", op, key, ["order_inst", "line", "value"], ["result_time", "value"], FRESH
        )
        out = out.join(nearest.withColumnsRenamed({"result_time": f"{side}_time", "value": f"hemoglobin_{side}"}), key, "left")
    return out.select(*key, "started", "before_time", "hemoglobin_before", "after_time", "hemoglobin_after")


def _charted_loss(src: Sources, cfg: Config) -> DataFrame:
    totals = flowsheets.blood_loss_totals(src, cfg)
    return totals.select("pat_enc_csn_id", (F.col("ebl") + F.col("tbl")).cast("decimal(38,0)").alias("charted_loss"))


def hemorrhage_outcomes(src: Sources, cfg: Config) -> DataFrame:
    """All-cause and atonic postpartum hemorrhage per cohort stay, with blood loss, hemoglobin drop and treatment.

    A hemorrhage is a loss of at least 1000 mL (the greater of the delivery record's and the charted one) or a hemorrhage
    diagnosis of the stay. Without either value nor diagnosis it is unknown.
    """
    key = "pat_enc_csn_id"
    base = delivery_cohort(src, cfg).select(key, "ob_del_blood_loss")
    diagnoses = src.diagnosis_entries.join(base, key, "left_semi").select(key, F.explode("icd10_codes").alias("code"))
    sets = {"coded": cfg.diagnosis_sets["prior_pph"], "atonic": cfg.diagnosis_sets["prior_atonic_pph"]}
    drugs = medications.postpartum_medications(src, cfg)
    rescue = [F.when(F.col(f"{drug}_total_postpartum") > 0, 1).otherwise(0) for drug in ("methergine", "hemabate", "cytotec")]
    out = (
        base.join(_charted_loss(src, cfg), key, "left")
        .join(code_flags(diagnoses, [key], "code", sets), key, "left")
        .join(labs.numeric_labs(src, cfg).select(key, "hemoglobin"), key, "left")
        .join(labs.postpartum_lowest_labs(src, cfg).select(key, "pp_hemoglobin"), key, "left")
        .join(medications.transfusions(src, cfg).select(key, "rbc"), key, "left")
        .join(drugs.select(key, (rescue[0] + rescue[1] + rescue[2] + F.col("txa_postpartum")).alias("rescue_drugs")), key, "left")
        .withColumn("blood_loss", F.greatest(F.col("ob_del_blood_loss").cast("decimal(38,0)"), "charted_loss"))
    )
    heavy = (F.col("blood_loss") >= HEAVY_LOSS_ML) | (F.col("coded") == 1)
    zero = F.lit(0)
    return out.select(
        key,
        "blood_loss",
        F.coalesce("coded", zero).alias("coded"),
        F.when(heavy, 1).when(F.col("blood_loss").isNotNull(), 0).alias("hemorrhage"),
        F.coalesce("atonic", zero).alias("atonic_hemorrhage"),
        F.round(F.col("hemoglobin") - F.col("pp_hemoglobin"), 4).alias("hemoglobin_drop"),
        F.coalesce("rbc", zero.cast("bigint")).alias("red_cells"),
        F.coalesce("rescue_drugs", zero).alias("rescue_drugs"),
    )


def hemorrhage_case_timeline(src: Sources, cfg: Config) -> DataFrame:
    """Everything measured and given from delivery on, for each stay with a loss of at least 1000 mL, with the running loss."""
    key, codes = "pat_enc_csn_id", cfg.codes
    loss = _charted_loss(src, cfg).where(F.col("charted_loss") >= HEAVY_LOSS_ML).select(key)
    recorded = delivery_cohort(src, cfg).where(F.col("ob_del_blood_loss") >= HEAVY_LOSS_ML).select(key)
    cases = anchors(src, cfg).select(key, "d_time").join(loss.union(recorded), key, "left_semi")

    def events(rows: DataFrame, kind: str, at: str, code: str, amount: Column) -> DataFrame:
        """Distinct source rows of the cases from delivery on, as events."""
        found = rows.join(cases, key).where(F.col(at) >= F.col("d_time")).distinct()
        return found.select(key, "d_time", F.col(at).alias("event_time"), F.lit(kind).alias("kind"), F.col(code).cast("string").alias("code"), amount.cast("double").alias("amount"))

    any_drug = medications.is_txa(cfg)
    for drug in medications.postpartum_drugs(cfg).values():
        any_drug = any_drug | drug
    drugs = medications.catalog_flags(src.medication_catalog, cfg).where(any_drug).select("medication_id")
    given = src.medication_admins.where(F.col("mar_action_c").isin(list(codes.dosing_actions))).join(drugs, "medication_id", "left_semi")
    units = medications.stay_units(src, cfg).where(F.col("proc_id").isin(list(codes.blood_products.values())))
    units = units.groupBy(key, "proc_id", "blood_unit_num").agg(F.min("blood_start_instant").alias("blood_start_instant"))
    values = src.flowsheet_values.where(F.col("flo_meas_id").isin(list(codes.blood_loss_measures.values())))
    hemoglobins = src.lab_results.where(F.col("component_id").isin(list(codes.lab_analytes["hemoglobin"])) & to_double("ord_value").isNotNull())
    timeline = (
        events(values, "blood_loss", "recorded_time", "flo_meas_id", to_whole("meas_value"))
        .unionByName(events(given, "medication", "taken_time", "medication_id", F.col("sig")))
        .unionByName(events(units, "transfusion", "blood_start_instant", "proc_id", F.lit(1)))
        .unionByName(events(hemoglobins, "hemoglobin", "result_time", "component_id", to_double("ord_value")))
    )
    total = F.col("code").isin([codes.blood_loss_measures[m] for m in ("ebl", "tbl")]) & (F.col("kind") == "blood_loss")
    so_far = Window.partitionBy(key).orderBy("event_time")  # rows of the same time count together
    return timeline.select(
        key,
        "event_time",
        elapsed_unit("minute", "d_time", "event_time").alias("minutes_after"),
        "kind",
        "code",
        "amount",
        F.coalesce(F.sum(F.when(total, F.col("amount"))).over(so_far), F.lit(0.0)).alias("running_loss"),
    )


OUTCOMES = ("hemorrhage", "atonic_hemorrhage")


def risk_factor_associations(src: Sources, cfg: Config) -> DataFrame:
    """How strongly each 0/1 risk factor goes with either hemorrhage outcome: odds ratios with 95 % confidence limits.

    Deliveries where the factor or the outcome is unknown are left out of that row. Where one of the four counts is 0, a half
    is added to each. There is no ratio where nobody or everybody is exposed, or nobody or everybody has the outcome.
    """
    factors = ["prior_pph", "family_hx_pph", "prior_cd", *[table.DX_RENAMED.get(c, c) for c in table.DX_OUTPUT], *medications.FLAG_COLUMNS, *table.DERIVED_FLAGS]
    features = table.corrected_feature_table(src, cfg).select("pat_enc_csn_id", *factors)
    rows = features.join(hemorrhage_outcomes(src, cfg).select("pat_enc_csn_id", *OUTCOMES), "pat_enc_csn_id")
    exposures = F.array(*[F.struct(F.lit(f).alias("factor"), (F.col(f) >= 1).alias("is_exposed")) for f in factors])
    outcomes = F.array(*[F.struct(F.lit(o).alias("outcome"), (F.col(o) == 1).alias("is_case")) for o in OUTCOMES])
    long = rows.select(F.inline(exposures), outcomes.alias("outcomes")).select("factor", "is_exposed", F.inline("outcomes"))
    counted = long.groupBy("outcome", "factor").agg(
        *[
            F.count_if(F.col("is_case").isNotNull() & exposed & cases).alias(name)
            for name, exposed, cases in (
                ("exposed", F.col("is_exposed"), F.lit(True)),
                ("exposed_cases", F.col("is_exposed"), F.col("is_case")),
                ("unexposed", ~F.col("is_exposed"), F.lit(True)),
                ("unexposed_cases", ~F.col("is_exposed"), F.col("is_case")),
            )
        ]
    )
    cells = [F.col("exposed_cases"), F.col("exposed") - F.col("exposed_cases"), F.col("unexposed_cases"), F.col("unexposed") - F.col("unexposed_cases")]
    a, b, c, d = (x + F.when(F.least(*cells) == 0, 0.5).otherwise(0.0) for x in cells)
    cases = F.col("exposed_cases") + F.col("unexposed_cases")
    comparable = (F.least("exposed", "unexposed") > 0) & (cases > 0) & (cases < F.col("exposed") + F.col("unexposed"))
    ratio = F.when(comparable, a * d / (b * c))
    spread = 1.96 * F.sqrt(1 / a + 1 / b + 1 / c + 1 / d)
    return counted.select(
        "outcome",
        "factor",
        "exposed",
        "exposed_cases",
        "unexposed",
        "unexposed_cases",
        ratio.alias("odds_ratio"),
        F.exp(F.log(ratio) - spread).alias("ci_low"),
        F.exp(F.log(ratio) + spread).alias("ci_high"),
    )
