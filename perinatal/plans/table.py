"""The delivery feature table and the checks that guard it.

``feature_table`` joins every stage onto the cohort by stay (race by patient)
and applies the fallbacks and derived flags of the standard definition,
including its known fan-out: twins whose delivery records differ and several
postpartum result times give several rows per stay. ``feature_table_one_row``
keeps one row per stay (lowest delivery record, lowest postpartum values), and
is the table that models and validation runs read.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perinatal.config import Config, Fixes
from perinatal.functions.codes import any_flag, first_available
from perinatal.functions.text import equals_ci
from perinatal.operators.relational import assemble, distinct_rows, exists_flag, shuffled
from perinatal.plans import cohort, flowsheets, history, labs, medications
from perinatal.plans.strict import before_admission_day
from perinatal.sources.sinks import write_features
from perinatal.sources.tables import Sources

DERIVED_FLAGS = [
    "prior_preterm_birth",
    "gbs",
    "del_breech",
    "prior_hosp",
    "spontaneous_labor",
    "epidural_analgesia",
    "instrumented",
    "cesarean_delivery",
    "general_anesthesia",
    "invasive_placentation",
]

DX_OUTPUT = [
    "chronic_hypertension",
    "gest_hypertension",
    "pree_nosf",
    "pree_sf",
    "eclampsia",
    "hellp",
    "chronic_dm",
    "gest_dm",
    "anemia",
    "obesity",
    "leiomyomas",
    "polyhydramnios",
    "multiple_gest",
    "placenta_previa",
    "placental_abruption",
    "placenta_accreta",
    "placenta_increta",
    "placenta_percreta",
    "antepartum_hemorrhage",
    "fetal_demise",
    "chorioamnionitis",
    "art",
    "small_for_gest_age",
    "large_for_gest_age",
    "seizure_disorder",
    "tobacco_use",
    "drug_use",
    "heart_disease",
    "thyroid_disease",
    "renal_disease",
    "asthma",
    "depression",
    "gi_disease",
    "thrombocytopenia",
    "coagulopathy",
    "breech",
    "prom",
]
# names that occur in two stages get a prefix on their second occurrence
DX_RENAMED = {"tobacco_use": "dx_tobacco_use", "drug_use": "dx_drug_use"}
CHECKLIST_OUTPUT = [
    ("prior_vd", "prior_vd"),
    ("prior_pph", "chk_prior_pph"),
    ("prior_cd", "chk_prior_cd"),
    ("fibroids", "fibroids"),
    ("polyhydramnios", "chk_polyhydramnios"),
    ("placenta_previa", "chk_placenta_previa"),
    ("placental_abruption", "chk_placental_abruption"),
]
CHECKLIST_OUTPUT_TAIL = [
    ("placenta_accreta", "chk_placenta_accreta"),
    ("placenta_percreta", "chk_placenta_percreta"),
    ("active_bleeding", "active_bleeding"),
    ("fetal_demise", "chk_fetal_demise"),
    ("chorio", "chorio"),
    ("induction", "chk_induction"),
    ("prolonged", "prolonged"),
    ("prolonged_2nd", "prolonged_2nd"),
    ("bleeding_disorder", "bleeding_disorder"),
]
LAB_OUTPUT = [
    "hemoglobin",
    "hematocrit",
    "mch",
    "mchc",
    "mcv",
    "rdwcv",
    "rdwsd",
    "wbc",
    "anc",
    "platelet",
    "na",
    "k",
    "bicarb",
    "cl",
    "bun",
    "creat",
    "ast",
    "alt",
    "ap",
    "bili",
    "ca",
]
VITAL_OUTPUT = [
    "first_sbp",
    "max_sbp",
    "min_sbp",
    "first_dbp",
    "max_dbp",
    "in_dbp",
    "first_pulse",
    "max_pulse",
    "min_pulse",
    "first_hr",
    "max_hr",
    "min_hr",
    "first_rr",
    "max_rr",
    "min_rr",
    "first_o2sat",
    "max_o2sat",
    "min_o2sat",
    "first_temp",
    "max_temp",
    "min_temp",
]


def _prefixed(df: DataFrame, prefix: str, keep: list[str], key: str = "pat_enc_csn_id") -> DataFrame:
    return df.select(F.col(key), *[F.col(c).alias(f"{prefix}{c}") for c in keep])


def _flag(*conds: Column) -> Column:
    return any_flag(*conds)


def _like(col: str, text: str) -> Column:
    # case-insensitive containment, as a case-insensitive database compares
    return F.coalesce(F.contains(F.lower(F.col(col)), F.lit(text.lower())), F.lit(False))


def cohort_extract(src: Sources, cfg: Config) -> Sources:
    """A catalog whose large fact tables hold only the rows that several of the cohort's stages read.

    Each fact table is restricted once to the cohort (flowsheet values by stay, lab results by patient, administrations
    by order) and written as Parquet, so every stage scans a small table and only its own columns. Repeated rows stay.
    Administrations keep every row of each cohort order and carry the order's next-row time, so the dose stages need not
    sequence them again.
    """
    key = "pat_enc_csn_id"
    base = cohort.keep_cohort(src, cfg)
    stays, patients = base.select(key), base.select("pat_id")
    values = flowsheets.charted_on(src.flowsheet_values.where(F.col("flo_meas_id").isin(flowsheets.stay_measures(cfg))), stays.distinct())
    orders = src.medication_admins.join(stays, key, "left_semi").select("order_med_id")
    extract = {
        "flowsheet_values": values.select(src.flowsheet_values.columns),
        "lab_results": src.lab_results.join(patients, "pat_id", "left_semi"),
        "medication_admins": medications.with_next_time(src.medication_admins.join(shuffled(orders), "order_med_id", "left_semi")),
    }
    return src.replaced({name: src.stages.materialize_stage(rows, f"cohort_{name}", cfg) for name, rows in extract.items()})


def feature_table(src: Sources, cfg: Config, one_row: bool | None = None) -> DataFrame:
    """One wide feature row per delivery stay (several for differing twins or postpartum times)."""
    one = cfg.fixes.one_row if one_row is None else one_row
    whole, src = src, cohort_extract(src, cfg)
    base = cohort.delivery_cohort(src, cfg)
    key = "pat_enc_csn_id"

    race = cohort.race_ethnicity(src, cfg)
    if cfg.fixes.history_per_delivery:
        per_stay = history.history_per_delivery(src, cfg)
        ob = _prefixed(per_stay, "ob_", ["ob_parity", "ob_premature"])
        social = _prefixed(per_stay, "sx_", ["marital_status", "education_level", "tobacco_use", "drug_use"])
    else:
        ob = _prefixed(history.obstetric_history(src, cfg), "ob_", ["ob_parity", "ob_premature"])
        social = _prefixed(history.social_history_features(src, cfg), "sx_", ["marital_status", "education_level", "tobacco_use", "drug_use"])
    vitals, checklist = flowsheets.predelivery_flowsheet_features(src, cfg)
    vit = _prefixed(shuffled(vitals), "v_", ["first_height", "first_weight", "first_bmi", "fetal_heart_rate", "dtr_rue", "dtr_lue", "dtr_rle", "respiratory_support", *VITAL_OUTPUT])
    pre = _prefixed(flowsheets.preadmission_vitals(whole, cfg), "p_", ["first_height", "first_weight", "first_bmi"])
    strictly = cfg.fixes.strictly_prior
    flags = history.strictly_prior_flags(src, cfg, list(cfg.diagnosis_sets)) if strictly else history.diagnosis_flags(src, cfg)
    dx = _prefixed(flags, "dx_", ["prior_pph", "gbs", *DX_OUTPUT])
    if cfg.fixes.prior_hosp_key:
        adm = cohort.prior_hosp_by_delivery(src, cfg).where(F.col("prior_hosp") == 1)
    else:
        # the standard definition joins prior stays on the earlier stay's id, not the delivery stay
        adm = cohort.prior_admissions(src, cfg)
    cesareans = history.prior_cesareans(src, cfg, before=before_admission_day if strictly else None)
    prior_cd = _prefixed(cesareans, "pc_", ["prior_cd_cpt"])
    preg = _prefixed(labs.pregnancy_labs(src, cfg), "pl_", ["gbs", "glucose_50g", "glucose_1h", "glucose_2h", "glucose_3h"])
    details = cohort.delivery_details(src, cfg)
    if one:
        lowest = details.groupBy(key).agg(F.min("delivery_episode_id").alias("delivery_episode_id"))
        details = details.join(lowest, [key, "delivery_episode_id"], "inner")
    det = _prefixed(
        details,
        "d_",
        ["placenta_removal", "presentation", "induction", "augmentation", "delivery_method", "ob_del_1st_stage_hr", "ob_del_1st_stage_m", "ob_del_2nd_stage_hr", "ob_del_2nd_stage_m", "anesthesia_type", "episiotomy", "lacerations"],
    )
    anes = medications.anesthetic_rows(src, cfg)
    if strictly:
        anes = anes.where(F.col("taken_time") <= F.col("d_time"))
    meds = _prefixed(medications.medication_flags(src, cfg), "m_", ["insulin", "oxytocin", "magnesium", "terbutaline", "nifedipine", "indomethacin", "steroid", "anticoagulant", "antibiotic", "cytotec"])
    chk = _prefixed(shuffled(checklist), "c_", ["family_hx_pph", *[c for c, _ in CHECKLIST_OUTPUT], *[c for c, _ in CHECKLIST_OUTPUT_TAIL]])
    lab = _prefixed(labs.numeric_labs(src, cfg) if cfg.fixes.numeric_labs else labs.predelivery_labs(src, cfg), "l_", [*LAB_OUTPUT, "max_glucose"])
    typed = labs.blood_type_rows(src, cfg, by_delivery=strictly)
    bt = _prefixed(labs.summarize_blood_type(typed, cfg), "bt_", ["blood_type", "rh_factor"])
    bl = _prefixed(flowsheets.blood_loss_totals(src, cfg), "bl_", ["iu_tamponade_output", "vthh_tbl", "bc_tbl", "ebl", "oncbcn_tp_vol_rm", "tbl"])
    pp = labs.postpartum_labs(src, cfg)
    if one:
        pp = pp.groupBy(key).agg(F.min("pp_hemoglobin").alias("pp_hemoglobin"), F.min("pp_hematocrit").alias("pp_hematocrit"))
    pp = _prefixed(pp, "pp_", ["pp_hemoglobin", "pp_hematocrit"])
    tr = _prefixed(medications.transfusions(src, cfg), "t_", ["rbc", "ffp", "cryo", "platelets"])
    before, after = medications.predelivery_doses(src, cfg), medications.postpartum_medications(src, cfg)
    if cfg.fixes.split_doses:
        before = medications.doses_split_at_delivery(src, cfg)
        after = after.drop("oxytocin_total_postpartum").join(before.select(key, F.col("oxytocin_post").alias("oxytocin_total_postpartum")), key, "full")
        before = before.withColumnsRenamed({"oxytocin_pre": "oxytocin_total", "magnesium_pre": "magnesium_total"})
    doses = _prefixed(before, "md_", ["oxytocin_total", "magnesium_total"])
    out_meds = _prefixed(
        after,
        "om_",
        ["methergine_total_postpartum", "hemabate_total_postpartum", "cytotec_total_postpartum", "oxytocin_total_postpartum", "txa_postpartum"],
    )

    stages = [ob, social, vit, pre, dx, prior_cd, preg, det, meds, chk, lab, bt, bl, pp, tr, doses, out_meds]
    t = assemble(base, [(race, "pat_id"), *[(stage, key) for stage in stages]])
    t = exists_flag(exists_flag(t, adm, key, "adm_present"), anes, key, "an_present")

    col = F.col
    zero4 = F.lit(0).cast("decimal(38,4)")
    general = equals_ci(col("d_anesthesia_type"), "General") if not cfg.fixes.anesthesia_member else F.array_contains(
        F.split(col("d_anesthesia_type"), ";"), "General"
    )
    invasive = col("c_placenta_accreta").isin(1, 2)
    if cfg.fixes.invasive_either:
        invasive = invasive | (col("c_placenta_percreta") == 1)
    select = [
        col("pat_mrn_id"),
        col(key),
        col("pat_age"),
        col("ob_delivery_date"),
        col("hosp_admsn_time"),
        col("hosp_disch_time"),
        first_available("v_first_height", "p_first_height").alias("height"),
        first_available("v_first_weight", "p_first_weight").alias("admission_weight"),
        first_available("v_first_bmi", "p_first_bmi").alias("admission_bmi"),
        col("race"),
        col("ethnicity"),
        col("gest_age_days_total").alias("gest_age"),
        col("ob_ob_parity").alias("ob_parity"),
        _flag(col("ob_ob_premature") >= 1).alias("prior_preterm_birth"),
        col("dx_prior_pph").alias("prior_pph"),
        col("c_family_hx_pph").alias("family_hx_pph"),
        col("pc_prior_cd_cpt").alias("prior_cd"),
        _flag(col("dx_gbs") == 1, col("pl_gbs") == 1).alias("gbs"),
        col("insurance"),
        col("sx_marital_status").alias("marital_status"),
        col("sx_education_level").alias("education_level"),
        col("sx_tobacco_use").alias("tobacco_use"),
        col("sx_drug_use").alias("drug_use"),
        *[col(f"dx_{c}").alias(DX_RENAMED.get(c, c)) for c in DX_OUTPUT],
        col("d_placenta_removal").alias("placenta_removal"),
        _flag(_like("d_presentation", "Breech")).alias("del_breech"),
        col("v_fetal_heart_rate").alias("fetal_heart_rate"),
        _flag(col("adm_present") == 1).alias("prior_hosp"),
        col("d_induction").alias("induction"),
        col("d_augmentation").alias("augmentation"),
        _flag(_like("d_delivery_method", "Spontaneous")).alias("spontaneous_labor"),
        col("d_ob_del_1st_stage_hr").alias("ob_del_1st_stage_hr"),
        col("d_ob_del_1st_stage_m").alias("ob_del_1st_stage_m"),
        col("d_ob_del_2nd_stage_hr").alias("ob_del_2nd_stage_hr"),
        col("d_ob_del_2nd_stage_m").alias("ob_del_2nd_stage_m"),
        _flag(_like("d_anesthesia_type", "Epidural")).alias("epidural_analgesia"),
        col("v_dtr_rue").alias("dtr_rue"),
        col("v_dtr_lue").alias("dtr_lue"),
        col("v_dtr_rle").alias("dtr_rle"),
        col("v_respiratory_support").alias("respiratory_support"),
        col("d_episiotomy").alias("episiotomy"),
        col("d_lacerations").alias("lacerations"),
        _flag(_like("d_delivery_method", "Forceps"), _like("d_delivery_method", "Vacuum")).alias("instrumented"),
        _flag(_like("d_delivery_method", "C-section")).alias("cesarean_delivery"),
        _flag(general, col("an_present") == 1).alias("general_anesthesia"),
        col("m_insulin").alias("insulin"),
        col("m_oxytocin").alias("oxytocin"),
        col("md_oxytocin_total").alias("oxytocin_total"),
        col("m_magnesium").alias("magnesium"),
        col("md_magnesium_total").alias("magnesium_total"),
        *[col(f"m_{c}").alias(c) for c in ["terbutaline", "nifedipine", "indomethacin", "steroid", "anticoagulant", "antibiotic", "cytotec"]],
        *[col(f"c_{c}").alias(o) for c, o in CHECKLIST_OUTPUT],
        _flag(invasive).alias("invasive_placentation"),
        *[col(f"c_{c}").alias(o) for c, o in CHECKLIST_OUTPUT_TAIL],
        *[col(f"l_{c}").alias(c) for c in LAB_OUTPUT],
        col("l_max_glucose").alias("max_glucose"),
        *[col(f"pl_{c}").alias(c) for c in ["glucose_50g", "glucose_1h", "glucose_2h", "glucose_3h"]],
        col("bt_blood_type").alias("blood_type"),
        col("bt_rh_factor").alias("rh_factor"),
        *[col(f"v_{c}").alias(c) for c in VITAL_OUTPUT],
        col("ob_del_blood_loss"),
        *[col(f"bl_{c}").alias(c) for c in ["iu_tamponade_output", "vthh_tbl", "bc_tbl", "ebl", "oncbcn_tp_vol_rm", "tbl"]],
        col("pp_pp_hemoglobin").alias("pp_hemoblogin"),
        col("pp_pp_hematocrit").alias("pp_hematocrit"),
        *[
            first_available(col(f"om_{c}"), zero4).alias(c)
            for c in ["methergine_total_postpartum", "hemabate_total_postpartum", "cytotec_total_postpartum", "oxytocin_total_postpartum"]
        ],
        first_available("om_txa_postpartum", default=0).alias("txa_postpartum"),
        *[col(f"t_{c}").alias(c) for c in ["rbc", "ffp", "cryo", "platelets"]],
    ]
    out = t.select(*select)
    # one row per stay holds by construction once the two fan-out stages are reduced
    return out if one else distinct_rows(out)


def feature_table_one_row(src: Sources, cfg: Config) -> DataFrame:
    """The feature table with exactly one row per delivery stay."""
    return feature_table(src, cfg, one_row=True)


def corrected_feature_table(src: Sources, cfg: Config) -> DataFrame:
    """The one-row feature table with every known defect of the standard definitions corrected."""
    return feature_table(src, replace(cfg, fixes=Fixes.all()))


def check_features(features: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Named invariants of a built one-row feature table against its cohort, with violation counts (0 passes).

    Both tables are read once: their rows are counted per stay, then over all stays.
    """
    key = "pat_enc_csn_id"
    doses = [["oxytocin_total", "magnesium_total"], [c for c in features.columns if c.endswith("_total_postpartum")]]

    def negative(columns: list[str]) -> Column:
        return F.when(F.least(*columns) < 0, 1).otherwise(0)

    rows = features.select(
        key,
        F.lit(0).alias("in_cohort"),
        F.lit(1).alias("in_table"),
        F.greatest(*[F.col(f).isNull().cast("int") for f in DERIVED_FLAGS]).alias("null_flags"),
        (negative(doses[0]) + negative(doses[1])).alias("negative_doses"),
        negative(["rbc", "platelets", "ffp", "cryo"]).alias("negative_units"),
    )
    expected = deliveries.select(key, F.lit(1).alias("in_cohort"), *[F.lit(0).alias(c) for c in rows.columns[2:]])
    per_stay = rows.unionByName(expected).groupBy(key).agg(*[F.sum(c).alias(c) for c in rows.columns[1:]])
    repeats = lambda c: F.greatest(F.col(c) - F.when(F.col(key).isNull(), 0).otherwise(1), F.lit(0))
    violations = {
        "cohort_key_unique": repeats("in_cohort"),
        "cohort_keys_kept": F.when(F.col("in_table") == 0, F.col("in_cohort")).otherwise(0),
        "one_row_per_stay": repeats("in_table"),
        "flags_not_null": F.col("null_flags"),
        "nonnegative_doses": F.col("negative_doses"),
        "transfusion_after_delivery": F.col("negative_units"),
    }
    totals = per_stay.agg(*[F.coalesce(F.sum(v), F.lit(0)).cast("bigint").alias(name) for name, v in violations.items()])
    checks = F.array(*[F.struct(F.lit(name).alias("check_name"), F.col(name).alias("violations")) for name in violations])
    return totals.select(F.inline(checks)).withColumn("passed", F.col("violations") == 0)


def feature_invariants(src: Sources, cfg: Config) -> DataFrame:
    """Named invariants of the one-row feature table with their violation counts (0 passes)."""
    features = feature_table_one_row(src, cfg)
    return check_features(features, cohort.delivery_cohort(src, cfg))


def assert_invariants(invariants: DataFrame) -> None:
    """Raise when any invariant fails, so a feature write is stopped."""
    failed = invariants.where(~F.col("passed")).select("check_name", "violations").collect()
    if failed:
        raise ValueError("feature invariants failed: " + ", ".join(f"{r.check_name}={r.violations}" for r in failed))


def write_checked_features(src: Sources, cfg: Config, path: str) -> DataFrame:
    """Build the one-row feature table, check the written copy, and publish it only when every invariant holds.

    Read the result with ``read_features``. A failed check leaves the version before it current. Stages of the build are
    deleted at the end.
    """
    with src:
        features = feature_table_one_row(src, cfg)
        deliveries = cohort.delivery_cohort(src, cfg)
        return write_features(features, path, lambda copy: assert_invariants(check_features(copy, deliveries)))


def feature_coverage(src: Sources, cfg: Config) -> DataFrame:
    """Per feature column: non-null count, count of ones for integer columns, distinct values."""
    ft = feature_table_one_row(src, cfg)
    int_cols = {f.name for f in ft.schema.fields if f.dataType.simpleString() in ("int", "bigint", "smallint", "tinyint")}
    long = ft.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(f.name).alias("column_name"),
                        F.col(f.name).cast("string").alias("v"),
                        (F.col(f.name) == 1).cast("int").alias("one") if f.name in int_cols else F.lit(None).cast("int").alias("one"),
                    )
                    for f in ft.schema.fields
                ]
            )
        ).alias("c")
    ).select("c.*")
    per_value = long.groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("n"), F.sum("one").alias("ones"))
    out = per_value.groupBy("column_name").agg(
        F.sum("n").cast("bigint").alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col("v").isNotNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("non_null"),
        F.sum("ones").cast("bigint").alias("ones"),
        F.count(F.col("v")).cast("bigint").alias("distinct_values"),
    )
    ints = F.col("column_name").isin(sorted(int_cols))
    return out.select(
        "column_name",
        "n_rows",
        "non_null",
        F.when(ints, F.coalesce(F.col("ones"), F.lit(0))).cast("bigint").alias("ones"),
        "distinct_values",
    )
