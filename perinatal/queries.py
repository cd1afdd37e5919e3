"""Entry points: one function per job, each taking a session and the folder of source tables.

Every function reads ``<data_root>/<table>.parquet`` with the declared schemas,
uses the default study configuration and returns a DataFrame. Jobs that write
intermediate data or train a model run those parts when called.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from perinatal.config import DEFAULT_CONFIG
from perinatal.plans import cohort, drift, flowsheets, history, labor, labs, medications, outcomes, quality, table
from perinatal.session import new_work_path
from perinatal.sources.tables import load_sources
from perinatal.streaming import jobs as stream
from perinatal.streaming.common import read_upserts, stored_table


def delivery_cohort(spark: SparkSession, data_root: str) -> DataFrame:
    """The delivery cohort: one row per delivery stay in the study window."""
    return cohort.delivery_cohort(load_sources(spark, data_root), DEFAULT_CONFIG)


def delivery_details(spark: SparkSession, data_root: str) -> DataFrame:
    """Per-baby delivery records with decoded method and lists."""
    return cohort.delivery_details(load_sources(spark, data_root), DEFAULT_CONFIG)


def prior_admissions(spark: SparkSession, data_root: str) -> DataFrame:
    """Earlier inpatient or observation stays of the same pregnancy."""
    return cohort.prior_admissions(load_sources(spark, data_root), DEFAULT_CONFIG)


def prior_hosp_by_delivery(spark: SparkSession, data_root: str) -> DataFrame:
    """Prior-hospitalization flag keyed by the delivery stay."""
    return cohort.prior_hosp_by_delivery(load_sources(spark, data_root), DEFAULT_CONFIG)


def race_ethnicity(spark: SparkSession, data_root: str) -> DataFrame:
    """Race group and ethnicity per cohort patient."""
    return cohort.race_ethnicity(load_sources(spark, data_root), DEFAULT_CONFIG)


def length_of_stay(spark: SparkSession, data_root: str) -> DataFrame:
    """Labor and postpartum lengths per stay."""
    return cohort.length_of_stay(load_sources(spark, data_root), DEFAULT_CONFIG)


def labor_hourly_features(spark: SparkSession, data_root: str) -> DataFrame:
    """Vital signs, labs and doses so far at each hour of labor."""
    return labor.labor_hourly_features(load_sources(spark, data_root), DEFAULT_CONFIG)


def delivery_feature_drift(spark: SparkSession, data_root: str) -> DataFrame:
    """Monthly change of null shares and means per feature."""
    return drift.delivery_feature_drift(load_sources(spark, data_root), DEFAULT_CONFIG)


def interdelivery_intervals(spark: SparkSession, data_root: str) -> DataFrame:
    """Interval from each delivery to the mother's previous one."""
    return cohort.interdelivery_intervals(load_sources(spark, data_root), DEFAULT_CONFIG)


def pregnancy_stay_groups(spark: SparkSession, data_root: str) -> DataFrame:
    """Stays grouped transitively by shared episode ids."""
    return cohort.pregnancy_stay_groups(load_sources(spark, data_root), DEFAULT_CONFIG)


def blood_loss_totals(spark: SparkSession, data_root: str) -> DataFrame:
    """Six flowsheet blood-loss sums per stay."""
    return flowsheets.blood_loss_totals(load_sources(spark, data_root), DEFAULT_CONFIG)


def admission_vitals(spark: SparkSession, data_root: str) -> DataFrame:
    """Vital-sign features entered by delivery."""
    return flowsheets.admission_vitals(load_sources(spark, data_root), DEFAULT_CONFIG)


def preadmission_vitals(spark: SparkSession, data_root: str) -> DataFrame:
    """Latest height, weight and BMI before admission."""
    return flowsheets.preadmission_vitals(load_sources(spark, data_root), DEFAULT_CONFIG)


def risk_checklist(spark: SparkSession, data_root: str) -> DataFrame:
    """Hemorrhage-risk checklist answers (greatest)."""
    return flowsheets.risk_checklist(load_sources(spark, data_root), DEFAULT_CONFIG)


def risk_checklist_latest(spark: SparkSession, data_root: str) -> DataFrame:
    """Hemorrhage-risk checklist answers (latest)."""
    return flowsheets.risk_checklist_latest(load_sources(spark, data_root), DEFAULT_CONFIG)


def encounter_measure_summary(spark: SparkSession, data_root: str) -> DataFrame:
    """Per encounter and measure: count, first, last, range."""
    return flowsheets.encounter_measure_summary(load_sources(spark, data_root), DEFAULT_CONFIG)


def measure_sequence_numbers(spark: SparkSession, data_root: str) -> DataFrame:
    """Row numbers of each stay's values per measure."""
    return flowsheets.measure_sequence_numbers(load_sources(spark, data_root), DEFAULT_CONFIG)


def blood_pressure_readings(spark: SparkSession, data_root: str) -> DataFrame:
    """Blood-pressure values parsed, with a status."""
    return flowsheets.blood_pressure_readings(load_sources(spark, data_root), DEFAULT_CONFIG)


def flowsheet_parse_quality(spark: SparkSession, data_root: str) -> DataFrame:
    """Numeric and non-numeric value counts per measure."""
    return flowsheets.flowsheet_parse_quality(load_sources(spark, data_root), DEFAULT_CONFIG)


def late_charting_report(spark: SparkSession, data_root: str) -> DataFrame:
    """Values filed more than six hours late per measure and day."""
    return flowsheets.late_charting_report(load_sources(spark, data_root), DEFAULT_CONFIG)


def postpartum_vitals(spark: SparkSession, data_root: str) -> DataFrame:
    """Pulse and systolic pressure in the 24 hours after delivery."""
    return flowsheets.postpartum_vitals(load_sources(spark, data_root), DEFAULT_CONFIG)


def latest_vital_before_admission(spark: SparkSession, data_root: str) -> DataFrame:
    """As-of lookup of each measure before admission."""
    return flowsheets.latest_vital_before_admission(load_sources(spark, data_root), DEFAULT_CONFIG)


def approx_measure_quantiles(spark: SparkSession, data_root: str) -> DataFrame:
    """Approximate percentiles per flowsheet measure."""
    return flowsheets.approx_measure_quantiles(load_sources(spark, data_root), DEFAULT_CONFIG)


def pregnancy_labs(spark: SparkSession, data_root: str) -> DataFrame:
    """Group B strep status and glucose tolerance results."""
    return labs.pregnancy_labs(load_sources(spark, data_root), DEFAULT_CONFIG)


def predelivery_labs(spark: SparkSession, data_root: str) -> DataFrame:
    """Pre-delivery analytes as text."""
    return labs.predelivery_labs(load_sources(spark, data_root), DEFAULT_CONFIG)


def numeric_labs(spark: SparkSession, data_root: str) -> DataFrame:
    """Pre-delivery analytes as numbers."""
    return labs.numeric_labs(load_sources(spark, data_root), DEFAULT_CONFIG)


def blood_type(spark: SparkSession, data_root: str) -> DataFrame:
    """ABO group and Rh factor."""
    return labs.blood_type(load_sources(spark, data_root), DEFAULT_CONFIG)


def postpartum_labs(spark: SparkSession, data_root: str) -> DataFrame:
    """Lowest hemoglobin and hematocrit text per result time."""
    return labs.postpartum_labs(load_sources(spark, data_root), DEFAULT_CONFIG)


def postpartum_lowest_labs(spark: SparkSession, data_root: str) -> DataFrame:
    """Lowest numeric hemoglobin and hematocrit per stay."""
    return labs.postpartum_lowest_labs(load_sources(spark, data_root), DEFAULT_CONFIG)


def latest_lab_before_delivery(spark: SparkSession, data_root: str) -> DataFrame:
    """As-of lookup of each component at delivery."""
    return labs.latest_lab_before_delivery(load_sources(spark, data_root), DEFAULT_CONFIG)


def current_lab_results(spark: SparkSession, data_root: str) -> DataFrame:
    """Current version of each lab order component."""
    return labs.current_lab_results(load_sources(spark, data_root), DEFAULT_CONFIG)


def approx_lab_quantiles(spark: SparkSession, data_root: str) -> DataFrame:
    """Approximate percentiles per lab component."""
    return labs.approx_lab_quantiles(load_sources(spark, data_root), DEFAULT_CONFIG)


def social_history_features(spark: SparkSession, data_root: str) -> DataFrame:
    """Marital status and oldest social history per patient."""
    return history.social_history_features(load_sources(spark, data_root), DEFAULT_CONFIG)


def obstetric_history(spark: SparkSession, data_root: str) -> DataFrame:
    """Gravidity, prior parity and prior premature births per patient."""
    return history.obstetric_history(load_sources(spark, data_root), DEFAULT_CONFIG)


def history_per_delivery(spark: SparkSession, data_root: str) -> DataFrame:
    """Social and obstetric history per delivery stay."""
    return history.history_per_delivery(load_sources(spark, data_root), DEFAULT_CONFIG)


def prior_cesareans(spark: SparkSession, data_root: str) -> DataFrame:
    """Count of prior cesarean operating-room logs."""
    return history.prior_cesareans(load_sources(spark, data_root), DEFAULT_CONFIG)


def diagnosis_flags(spark: SparkSession, data_root: str) -> DataFrame:
    """Forty diagnosis flags before delivery."""
    return history.diagnosis_flags(load_sources(spark, data_root), DEFAULT_CONFIG)


def diagnosis_history(spark: SparkSession, data_root: str) -> DataFrame:
    """Each patient's distinct diagnosis codes."""
    return history.diagnosis_history(load_sources(spark, data_root), DEFAULT_CONFIG)


def code_set_matches(spark: SparkSession, data_root: str) -> DataFrame:
    """Codes each diagnosis set matches, and near misses."""
    return history.code_set_matches(load_sources(spark, data_root), DEFAULT_CONFIG)


def top_prior_diagnoses(spark: SparkSession, data_root: str) -> DataFrame:
    """The 25 codes carried by the most deliveries."""
    return history.top_prior_diagnoses(load_sources(spark, data_root), DEFAULT_CONFIG)


def approx_distinct_patients_per_code(spark: SparkSession, data_root: str) -> DataFrame:
    """Approximate distinct patients per ICD-10 category."""
    return history.approx_distinct_patients_per_code(load_sources(spark, data_root), DEFAULT_CONFIG)


def medication_group_members(spark: SparkSession, data_root: str) -> DataFrame:
    """Catalog medications flagged by drug class."""
    return medications.medication_group_members(load_sources(spark, data_root), DEFAULT_CONFIG)


def medication_flags(spark: SparkSession, data_root: str) -> DataFrame:
    """Ten drug-exposure flags by delivery."""
    return medications.medication_flags(load_sources(spark, data_root), DEFAULT_CONFIG)


def predelivery_doses(spark: SparkSession, data_root: str) -> DataFrame:
    """Oxytocin and magnesium amounts before delivery."""
    return medications.predelivery_doses(load_sources(spark, data_root), DEFAULT_CONFIG)


def postpartum_medications(spark: SparkSession, data_root: str) -> DataFrame:
    """Postpartum uterotonic totals and tranexamic acid flag."""
    return medications.postpartum_medications(load_sources(spark, data_root), DEFAULT_CONFIG)


def doses_split_at_delivery(spark: SparkSession, data_root: str) -> DataFrame:
    """Oxytocin and magnesium split exactly at delivery."""
    return medications.doses_split_at_delivery(load_sources(spark, data_root), DEFAULT_CONFIG)


def infusion_segments(spark: SparkSession, data_root: str) -> DataFrame:
    """Dose segments of every order."""
    return medications.infusion_segments(load_sources(spark, data_root), DEFAULT_CONFIG)


def encounter_dose_totals(spark: SparkSession, data_root: str) -> DataFrame:
    """Total amount per encounter and medication."""
    return medications.encounter_dose_totals(load_sources(spark, data_root), DEFAULT_CONFIG)


def anesthesia_medications(spark: SparkSession, data_root: str) -> DataFrame:
    """Administrations of general-anesthesia drugs."""
    return medications.anesthesia_medications(load_sources(spark, data_root), DEFAULT_CONFIG)


def transfusions(spark: SparkSession, data_root: str) -> DataFrame:
    """Distinct blood-product units after delivery."""
    return medications.transfusions(load_sources(spark, data_root), DEFAULT_CONFIG)


def first_transfusion_delay(spark: SparkSession, data_root: str) -> DataFrame:
    """Minutes from delivery to the first unit."""
    return medications.first_transfusion_delay(load_sources(spark, data_root), DEFAULT_CONFIG)


def feature_table(spark: SparkSession, data_root: str) -> DataFrame:
    """The wide delivery feature table, as defined (several rows for differing twins or postpartum times)."""
    return table.feature_table(load_sources(spark, data_root), DEFAULT_CONFIG)


def feature_table_one_row(spark: SparkSession, data_root: str) -> DataFrame:
    """The delivery feature table with one row per stay."""
    return table.feature_table_one_row(load_sources(spark, data_root), DEFAULT_CONFIG)


def feature_invariants(spark: SparkSession, data_root: str) -> DataFrame:
    """Invariant checks of the built features."""
    return table.feature_invariants(load_sources(spark, data_root), DEFAULT_CONFIG)


def feature_coverage(spark: SparkSession, data_root: str) -> DataFrame:
    """Coverage of each feature column."""
    return table.feature_coverage(load_sources(spark, data_root), DEFAULT_CONFIG)


def source_profile(spark: SparkSession, data_root: str) -> DataFrame:
    """Per table and column profile of the sources."""
    return quality.source_profile(load_sources(spark, data_root), DEFAULT_CONFIG)


def monthly_delivery_summary(spark: SparkSession, data_root: str) -> DataFrame:
    """Monthly cohort report: deliveries, cesareans, twins, heavy blood loss, red-cell transfusions."""
    src = load_sources(spark, data_root)
    return cohort.monthly_delivery_summary(src, DEFAULT_CONFIG, medications.transfusions(src, DEFAULT_CONFIG))


def stream_current_lab_results(spark: SparkSession, data_root: str) -> DataFrame:
    """Streams lab results into the stored current-results table and returns that table."""
    folder, glob = stored_table(spark, data_root, "lab_results")
    base = new_work_path(spark, "current_lab_results")
    q = stream.current_lab_results_stream(spark, folder, f"{base}/table", f"{base}/checkpoint", glob=glob)
    q.awaitTermination()
    return read_upserts(spark, f"{base}/table", stream.CURRENT_LAB_KEYS, stream.CURRENT_LAB_COLUMNS)


def stream_vitals_hourly(spark: SparkSession, data_root: str) -> DataFrame:
    """Streams flowsheet values into hourly per-encounter vital-sign windows and returns them."""
    folder, glob = stored_table(spark, data_root, "flowsheet_values")
    base = new_work_path(spark, "vitals_hourly")
    q = stream.vitals_hourly_stream(spark, folder, f"{base}/table", f"{base}/checkpoint", glob=glob)
    q.awaitTermination()
    return read_upserts(spark, f"{base}/table", stream.VITALS_HOURLY_KEYS, stream.VITALS_HOURLY_COLUMNS)


def stream_postpartum_transfusions(spark: SparkSession, data_root: str) -> DataFrame:
    """Streams blood-unit scans into running per-delivery unit counts and returns them."""
    folder, glob = stored_table(spark, data_root, "blood_units")
    base = new_work_path(spark, "postpartum_transfusions")
    q = stream.postpartum_transfusions_stream(
        spark, folder, f"{base}/table", f"{base}/checkpoint", data_root, DEFAULT_CONFIG, glob=glob
    )
    q.awaitTermination()
    return read_upserts(spark, f"{base}/table", stream.TRANSFUSION_KEYS, stream.TRANSFUSION_COLUMNS)


def stream_postpartum_doses(spark: SparkSession, data_root: str) -> DataFrame:
    """Streams administrations into postpartum uterotonic totals and returns them."""
    folder, glob = stored_table(spark, data_root, "medication_admins")
    base = new_work_path(spark, "postpartum_doses")
    q = stream.postpartum_doses_stream(
        spark, folder, f"{base}/table", f"{base}/checkpoint", data_root, DEFAULT_CONFIG, glob=glob
    )
    q.awaitTermination()
    return read_upserts(spark, f"{base}/table", stream.DOSE_KEYS, stream.DOSE_COLUMNS)


def cohort_attrition(spark: SparkSession, data_root: str) -> DataFrame:
    """Delivery records and stays left after each rule of the cohort."""
    return cohort.cohort_attrition(load_sources(spark, data_root), DEFAULT_CONFIG)


def site_code_coverage(spark: SparkSession, data_root: str) -> DataFrame:
    """Configured codes that never occur, and codes in the data that no list knows."""
    return quality.site_code_coverage(load_sources(spark, data_root), DEFAULT_CONFIG)


def transfusion_hemoglobin_audit(spark: SparkSession, data_root: str) -> DataFrame:
    """Red-cell units with the hemoglobins just before and after them."""
    return outcomes.transfusion_hemoglobin_audit(load_sources(spark, data_root), DEFAULT_CONFIG)


def hemorrhage_outcomes(spark: SparkSession, data_root: str) -> DataFrame:
    """All-cause and atonic hemorrhage per cohort stay, with loss, hemoglobin drop and treatment."""
    return outcomes.hemorrhage_outcomes(load_sources(spark, data_root), DEFAULT_CONFIG)


def hemorrhage_case_timeline(spark: SparkSession, data_root: str) -> DataFrame:
    """Events from delivery on of each stay with heavy blood loss."""
    return outcomes.hemorrhage_case_timeline(load_sources(spark, data_root), DEFAULT_CONFIG)


def corrected_feature_table(spark: SparkSession, data_root: str) -> DataFrame:
    """The one-row feature table with all corrections of the standard definitions."""
    return table.corrected_feature_table(load_sources(spark, data_root), DEFAULT_CONFIG)


def risk_factor_associations(spark: SparkSession, data_root: str) -> DataFrame:
    """Odds ratios of each risk factor for all-cause and atonic hemorrhage."""
    return outcomes.risk_factor_associations(load_sources(spark, data_root), DEFAULT_CONFIG)
