"""Delivery cohort and per-delivery jobs built directly on it.

The cohort holds one row per delivery stay in the study window; D is the
earliest birth time of the stay and A its admission time. Every other job starts
from this cohort; jobs that use it many times write it once first (``keep_cohort``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perinatal.config import Config
from perinatal.functions.codes import exclude_status, first_available, in_codes, recode
from perinatal.functions.text import contains_ci
from perinatal.functions.time import age_years, day_boundaries, elapsed_unit, hour_boundaries, weeks_and_days
from perinatal.operators.graph import connected_components
from perinatal.operators.relational import collapse, decode, join_role, link_events, list_labels, project_features, resolve_multi, shuffled, union_events
from perinatal.operators.temporal import in_window, linked_records, previous_event, study_window
from perinatal.sources.tables import Sources

COHORT_COLUMNS = [
    "pat_id",
    "pat_mrn_id",
    "pat_enc_csn_id",
    "pregnancy_episode",
    "delivery_episode_id",
    "pat_age",
    "ob_delivery_date",
    "gest_age_days_total",
    "gest_age_weeks",
    "gest_age_days",
    "ped_gest_age",
    "preterm",
    "insurance",
    "ob_del_blood_loss",
    "hosp_admsn_time",
    "hosp_disch_time",
]


def delivery_rows(src: Sources, cfg: Config, windowed: bool = True) -> DataFrame:
    """Delivery records of the delivery type joined to their stay, mother and newborn."""
    d = src.deliveries.where(F.col("ob_del_epis_type_c") == cfg.codes.delivery_episode_type)
    if windowed:
        d = study_window(d, "ob_delivery_date", cfg.study_start, cfg.study_end)
    stays = src.hospital_stays.select(
        "pat_enc_csn_id", "pat_id", "hosp_admsn_time", "hosp_disch_time", "financial_class"
    )
    mothers = src.patients.select("pat_id", "pat_mrn_id", F.col("birth_date").alias("mother_birth_date"))
    rows = link_events(d, (stays, d["delivery_date_csn"] == stays["pat_enc_csn_id"]), (shuffled(mothers), "pat_id"))
    # the newborn is the patients table in a second role
    return join_role(rows, shuffled(src.patients), "ob_delivery_baby_id", "pat_id", "baby_", ["birth_date", "ped_gest_age"])


def _collapse_deliveries(rows: DataFrame, cfg: Config) -> DataFrame:
    weeks, days = weeks_and_days("ob_hx_gest_age")
    return collapse(
        rows,
        ["pat_id", "pat_mrn_id", "pat_enc_csn_id"],
        {
            "pregnancy_episode": F.col("ob_del_preg_epi_id"),
            "delivery_episode_id": F.col("summary_block_id"),
            "pat_age": age_years("mother_birth_date", "ob_delivery_date"),
            "ob_delivery_date": first_available("baby_birth_date", "ob_del_birth_dttm"),
            "gest_age_days_total": F.col("ob_hx_gest_age"),
            "gest_age_weeks": weeks,
            "gest_age_days": days,
            "ped_gest_age": F.col("baby_ped_gest_age"),
            "preterm": F.when(F.col("ob_hx_outcome_c") == cfg.codes.preterm_outcome, 1).otherwise(0),
            "insurance": recode("financial_class", cfg.codes.insurance_groups),
            "ob_del_blood_loss": F.col("ob_del_blood_loss"),
            "hosp_admsn_time": F.col("hosp_admsn_time"),
            "hosp_disch_time": F.col("hosp_disch_time"),
        },
    ).select(*COHORT_COLUMNS)


def delivery_cohort(src: Sources, cfg: Config) -> DataFrame:
    """One row per delivery stay in the study window."""
    kept = src.stages.get("cohort", cfg)
    return _collapse_deliveries(delivery_rows(src, cfg), cfg) if kept is None else kept


def keep_cohort(src: Sources, cfg: Config) -> DataFrame:
    """Write the cohort once, for all jobs that use this catalog."""
    return src.stages.materialize_stage(delivery_cohort(src, cfg), "cohort", cfg)


COHORT_STEPS = ("all_records", "delivery_episodes", "in_study_window", "with_stay", "with_mother")


def cohort_attrition(src: Sources, cfg: Config) -> DataFrame:
    """How many delivery records and stays each rule of the cohort leaves: five steps, each on what passed the ones before."""
    stays = src.hospital_stays.select(F.col("pat_enc_csn_id").alias("delivery_date_csn"), "pat_id")
    mothers = src.patients.select("pat_id").distinct().withColumn("known", F.lit(True))
    records = src.deliveries.select("delivery_date_csn", "ob_del_epis_type_c", "ob_delivery_date").join(stays, "delivery_date_csn", "left")
    kept = [
        F.col("ob_del_epis_type_c") == cfg.codes.delivery_episode_type,
        in_window("ob_delivery_date", cfg.study_start, cfg.study_end),
        F.col("pat_id").isNotNull(),
        F.col("known").isNotNull(),
    ]
    passed = F.lit(1)  # the last step that a record passes
    for step, rule in reversed(list(enumerate(kept, 1))):
        passed = F.when(F.coalesce(rule, F.lit(False)), passed if step < len(kept) else F.lit(len(kept) + 1)).otherwise(step)
    steps = range(1, len(COHORT_STEPS) + 1)
    # counted per stay first, so that distinct stays need no second copy of the records
    per_stay = records.join(mothers, "pat_id", "left").withColumn("passed", passed).groupBy("delivery_date_csn").agg(
        *[F.count(F.when(F.col("passed") >= k, 1)).alias(f"n{k}") for k in steps]
    )
    is_stay = F.col("delivery_date_csn").isNotNull()
    totals = per_stay.agg(
        *[F.coalesce(F.sum(f"n{k}"), F.lit(0)).alias(f"records{k}") for k in steps],
        *[F.count(F.when(is_stay & (F.col(f"n{k}") > 0), 1)).alias(f"stays{k}") for k in steps],
    )
    rows = [
        F.struct(
            F.lit(k).alias("step"),
            F.lit(name).alias("step_name"),
            F.col(f"records{k}").alias("records"),
            F.col(f"stays{k}").alias("stays"),
            (F.col(f"records{max(k - 1, 1)}") - F.col(f"records{k}")).alias("removed_records"),
        )
        for k, name in enumerate(COHORT_STEPS, 1)
    ]
    return totals.select(F.inline(F.array(*rows)))


def anchors(src: Sources, cfg: Config) -> DataFrame:
    """The cohort columns other jobs need: keys, D, A, pregnancy episode, preterm."""
    return delivery_cohort(src, cfg).select(
        "pat_id",
        "pat_enc_csn_id",
        F.col("ob_delivery_date").alias("d_time"),
        F.col("hosp_admsn_time").alias("a_time"),
        "pregnancy_episode",
        "preterm",
    )


DELIVERY_LISTS = {
    "induction": ("ob_del_induction_c", "induction"),
    "augmentation": ("ob_del_augment_c", "augmentation"),
    "placenta_removal": ("del_placenta_rm_c", "placenta_removal"),
    "presentation": ("del_presentation_c", "presentation"),
    "episiotomy": ("ob_del_episio_c", "episiotomy"),
    "lacerations": ("ob_del_lacer_c", "laceration"),
    "anesthesia_type": ("del_anesth_method_c", "anesthesia_method"),
}


def delivery_details(src: Sources, cfg: Config) -> DataFrame:
    """Per delivery record (one per baby) of each cohort stay: method, stage lengths, decoded lists."""
    cohort = delivery_cohort(src, cfg).select("pat_id", "pat_enc_csn_id")
    d = src.deliveries.where(F.col("ob_del_epis_type_c") == cfg.codes.delivery_episode_type)
    recs = d.join(cohort, d["delivery_date_csn"] == cohort["pat_enc_csn_id"], "inner").drop("delivery_date_csn")
    methods = src.code_names.where(F.col("category") == "delivery_type").select(
        F.col("code").alias("ob_del_deliv_meth_c"), "name"
    )
    recs = decode(recs, methods, ["ob_del_deliv_meth_c"], "name", "delivery_method")
    lists = list_labels(recs, "summary_block_id", DELIVERY_LISTS, src.code_names)
    out = recs.join(lists, "summary_block_id", "left")
    return out.select(
        "pat_id",
        "pat_enc_csn_id",
        F.col("summary_block_id").alias("delivery_episode_id"),
        "induction",
        "augmentation",
        "delivery_method",
        "ob_del_1st_stage_hr",
        "ob_del_1st_stage_m",
        "ob_del_2nd_stage_hr",
        "ob_del_2nd_stage_m",
        "ob_del_3rd_stage_m",
        "placenta_removal",
        "presentation",
        "episiotomy",
        "lacerations",
        "anesthesia_type",
    )


def prior_admissions(src: Sources, cfg: Config) -> DataFrame:
    """Earlier inpatient or observation stays linked to the same pregnancy as each cohort delivery."""
    a = anchors(src, cfg).select("pat_id", F.col("pat_enc_csn_id").alias("delivery_csn"), "a_time", "pregnancy_episode")
    links = (
        src.hospital_stays.where(
            in_codes("adt_pat_class_c", cfg.codes.prior_stay_classes)
            & exclude_status("adt_patient_stat_c", cfg.codes.canceled_stay_status)
        )
        .select(
            "pat_enc_csn_id",
            "hosp_admsn_time",
            F.explode(F.array_distinct("episode_ids")).alias("episode_id"),
        )
    )
    earlier = linked_records(
        a, links, "pregnancy_episode", "episode_id", "delivery_csn", "pat_enc_csn_id", links["hosp_admsn_time"] < a["a_time"]
    )
    return earlier.select("pat_id", "delivery_csn", "pat_enc_csn_id", "hosp_admsn_time")


def prior_hosp_by_delivery(src: Sources, cfg: Config) -> DataFrame:
    """Prior-hospitalization flag keyed by the delivery stay, with the number of earlier stays."""
    prior = prior_admissions(src, cfg).groupBy("delivery_csn").agg(F.count_distinct("pat_enc_csn_id").alias("n"))
    cohort = delivery_cohort(src, cfg).select("pat_enc_csn_id")
    out = cohort.join(prior, cohort["pat_enc_csn_id"] == prior["delivery_csn"], "left")
    return out.select(
        "pat_enc_csn_id",
        F.when(F.col("n") > 0, 1).otherwise(0).alias("prior_hosp"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n_prior_stays"),
    )


def race_ethnicity(src: Sources, cfg: Config) -> DataFrame:
    """Per cohort patient: one race group, ``Multiple`` when mapped groups differ; ethnicity."""
    pats = delivery_cohort(src, cfg).select("pat_id").distinct()
    p = shuffled(src.patients).join(pats, "pat_id", "inner")
    races = p.select("pat_id", F.explode_outer("race_c").alias("race_code")).select(
        "pat_id", recode("race_code", cfg.codes.race_groups).alias("race")
    )
    race = resolve_multi(races, ["pat_id"], "race", "Multiple")
    eth = p.select("pat_id", recode("ethnic_group_c", cfg.codes.ethnicity_groups).alias("ethnicity"))
    return race.join(eth, "pat_id", "inner").select("pat_id", "race", "ethnicity")


def length_of_stay(src: Sources, cfg: Config) -> DataFrame:
    """Labor (A to D) and postpartum (D to discharge) lengths, elapsed and in calendar boundaries."""
    return project_features(
        delivery_cohort(src, cfg),
        {
            "pat_enc_csn_id": "pat_enc_csn_id",
            "labor_minutes": elapsed_unit("minute", "hosp_admsn_time", "ob_delivery_date"),
            "labor_hour_boundaries": hour_boundaries("hosp_admsn_time", "ob_delivery_date").cast("bigint"),
            "postpartum_minutes": elapsed_unit("minute", "ob_delivery_date", "hosp_disch_time"),
            "postpartum_day_boundaries": day_boundaries("ob_delivery_date", "hosp_disch_time").cast("int"),
        },
    )


def interdelivery_intervals(src: Sources, cfg: Config) -> DataFrame:
    """For each delivery stay with an earlier stay of the same mother, the previous stay and days since.

    Uses every delivery stay, not only the study window. Stays of one mother with the same D are one
    event and share the previous one; of several previous stays with the same D, the greatest id is named.
    """
    all_stays = (
        _collapse_deliveries(delivery_rows(src, cfg, windowed=False), cfg)
        .select("pat_id", "pat_enc_csn_id", F.col("ob_delivery_date").alias("d_time"))
        .where(F.col("d_time").isNotNull())
    )
    births = all_stays.groupBy("pat_id", "d_time").agg(
        F.collect_list("pat_enc_csn_id").alias("stays"), F.max("pat_enc_csn_id").alias("last_csn")
    )
    prev = previous_event(births, ["pat_id"], ["d_time"], ["last_csn", "d_time"], bucket=F.year("d_time"))
    return prev.where(F.col("previous_last_csn").isNotNull()).select(
        "pat_id",
        F.explode("stays").alias("pat_enc_csn_id"),
        F.col("previous_last_csn").alias("previous_csn"),
        elapsed_unit("day", "previous_d_time", "d_time").cast("int").alias("days_since"),
    )


def monthly_delivery_summary(src: Sources, cfg: Config, transfusions: DataFrame) -> DataFrame:
    """Per calendar month of D: deliveries, cesareans, multiples, heavy blood loss and red-cell transfusions."""
    cohort = delivery_cohort(src, cfg)
    details = delivery_details(src, cfg)
    per_stay = details.groupBy("pat_enc_csn_id").agg(
        F.max(F.when(contains_ci("delivery_method", "C-section"), 1).otherwise(0)).alias("cesarean"),
        F.count(F.lit(1)).alias("n_records"),
    )
    rbc = transfusions.select("pat_enc_csn_id", F.when(F.col("rbc") >= 1, 1).otherwise(0).alias("transfused"))
    rows = cohort.join(per_stay, "pat_enc_csn_id", "left").join(rbc, "pat_enc_csn_id", "left")
    agg = rows.groupBy(F.trunc(F.to_date("ob_delivery_date"), "month").alias("delivery_month")).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.sum(F.coalesce(F.col("cesarean"), F.lit(0))).cast("bigint").alias("cesareans"),
        F.sum(F.when(F.col("n_records") >= 2, 1).otherwise(0)).cast("bigint").alias("multiples"),
        F.sum(F.when(F.col("ob_del_blood_loss") >= 1000, 1).otherwise(0)).cast("bigint").alias("heavy_loss"),
        F.sum(F.coalesce(F.col("transfused"), F.lit(0))).cast("bigint").alias("transfused"),
    )
    return agg.select(
        "delivery_month",
        "deliveries",
        "cesareans",
        "multiples",
        "heavy_loss",
        "transfused",
        (F.col("cesareans") / F.col("deliveries")).alias("cesarean_share"),
        (F.col("heavy_loss") / F.col("deliveries")).alias("heavy_loss_share"),
    )



def pregnancy_stay_groups(src: Sources, cfg: Config) -> DataFrame:
    """Group stays that share any episode id, transitively; a delivery stay also carries its pregnancy episode."""
    stays = src.hospital_stays.select("pat_enc_csn_id", "episode_ids")
    linked = stays.select("pat_enc_csn_id", F.explode("episode_ids").alias("episode_id"))
    from_deliveries = (
        src.deliveries.select(F.col("delivery_date_csn").alias("pat_enc_csn_id"), F.col("ob_del_preg_epi_id").alias("episode_id"))
        .join(stays.select("pat_enc_csn_id"), "pat_enc_csn_id", "left_semi")
    )
    edges = union_events(linked, from_deliveries).where(F.col("episode_id").isNotNull())
    groups = connected_components(edges, "pat_enc_csn_id", "episode_id")
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "group_id").select("pat_enc_csn_id", "group_id", "group_size")
