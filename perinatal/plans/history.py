"""History jobs: social and obstetric history, prior cesareans, diagnosis flags,
diagnosis histories and code-set audits.

Diagnosis entries are reduced to the earliest date per (patient, code) before
they meet the cohort: a code is "before delivery" exactly when its earliest entry
is, so the join sees one row per patient and code instead of every entry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from perinatal.config import Config
from perinatal.functions.codes import matches_code_set, normalize_icd10
from perinatal.functions.time import elapsed_micros
from perinatal.operators.relational import code_flags, count_or_zero, shuffled, unique_lookup
from perinatal.operators.temporal import anchor_join
from perinatal.plans.cohort import anchors
from perinatal.sources.tables import Sources


def _names(src: Sources, category: str, code_col: str, alias: str) -> DataFrame:
    lk = src.code_names.where(F.col("category") == category).select(F.col("code").alias(code_col), "name")
    return unique_lookup(lk, [code_col], "name").withColumnRenamed("name", alias)


def _decode_social(src: Sources, df: DataFrame) -> DataFrame:
    df = df.join(_names(src, "edu_level", "edu_level_c", "education_level"), "edu_level_c", "left")
    df = df.join(_names(src, "smoking_tob_use", "smoking_tob_use_c", "tobacco_use"), "smoking_tob_use_c", "left")
    # drug use is decoded with the alcohol-use names, as the standard definition does
    df = df.join(_names(src, "alcohol_use", "ill_drug_user_c", "drug_use"), "ill_drug_user_c", "left")
    return df


def _marital(src: Sources) -> DataFrame:
    p = src.patients.select("pat_id", "marital_status_c")
    return p.join(_names(src, "marital_status", "marital_status_c", "marital_status"), "marital_status_c", "left").select(
        "pat_id", "marital_status"
    )


def social_history_features(src: Sources, cfg: Config) -> DataFrame:
    """Per patient: marital status and the oldest social history on or before delivery, decoded.

    A patient with several cohort deliveries keeps one candidate: the smallest
    contact date (a delivery without history ranks first), ties by stay id, then
    the decoded values.
    """
    a = anchors(src, cfg).select("pat_id", "pat_enc_csn_id", "d_time")
    hx = src.history_contacts.select("pat_id", "contact_date", "edu_level_c", "smoking_tob_use_c", "ill_drug_user_c")
    cand = a.join(hx, (a["pat_id"] == hx["pat_id"]) & (hx["contact_date"] <= a["d_time"]), "left").drop(hx["pat_id"])
    cand = _decode_social(src, cand)
    key = F.struct(
        F.col("contact_date"),
        F.col("pat_enc_csn_id"),
        F.col("education_level"),
        F.col("tobacco_use"),
        F.col("drug_use"),
    )
    kept = cand.groupBy("pat_id").agg(F.min(key).alias("k"))
    out = kept.select("pat_id", "k.pat_enc_csn_id", "k.education_level", "k.tobacco_use", "k.drug_use")
    return out.join(shuffled(_marital(src)), "pat_id", "left").select(
        "pat_id", "pat_enc_csn_id", "marital_status", "education_level", "tobacco_use", "drug_use"
    )


def obstetric_history(src: Sources, cfg: Config) -> DataFrame:
    """Per patient: gravidity, prior parity and prior premature births from the latest linked history.

    Candidates are cohort stays left-joined to history rows linked to them; per
    patient the greatest contact date wins (no history ranks last), ties by the
    smaller stay id, then the remaining columns.
    """
    a = anchors(src, cfg).select("pat_id", "pat_enc_csn_id", "d_time", "preterm")
    hx = src.history_contacts.select(
        "pat_id", "hx_link_enc_csn_id", "contact_date", "ob_gravidity", "ob_parity", "ob_premature"
    )
    counted = (lambda c: F.col(c)) if cfg.fixes.unknown_parity else (lambda c: F.coalesce(F.col(c), F.lit(0)))
    cond = (a["pat_id"] == hx["pat_id"]) & (hx["hx_link_enc_csn_id"] == a["pat_enc_csn_id"])
    cand = a.join(hx, cond, "left").drop(hx["pat_id"])
    cand = cand.select(
        "pat_id",
        "pat_enc_csn_id",
        "d_time",
        "contact_date",
        "ob_gravidity",
        (counted("ob_parity") - 1).cast("int").alias("ob_parity"),
        (counted("ob_premature") - F.col("preterm")).cast("int").alias("ob_premature"),
    )
    # min over (no date last, latest date first, stay id, rest) picks the kept candidate
    key = F.struct(
        F.col("contact_date").isNull().alias("missing"),
        (-elapsed_micros(F.lit("1900-01-01").cast("timestamp_ntz"), F.col("contact_date"))).alias("neg_date"),
        F.col("pat_enc_csn_id"),
        F.col("ob_gravidity"),
        F.col("ob_parity"),
        F.col("ob_premature"),
        F.col("d_time"),
        F.col("contact_date"),
    )
    kept = cand.groupBy("pat_id").agg(F.min(key).alias("k"))
    return kept.select(
        "pat_id",
        "k.pat_enc_csn_id",
        F.col("k.d_time").alias("ob_delivery_date"),
        "k.contact_date",
        "k.ob_gravidity",
        "k.ob_parity",
        "k.ob_premature",
    )


def history_per_delivery(src: Sources, cfg: Config) -> DataFrame:
    """Social and obstetric history per delivery stay: the latest qualifying history row for each stay."""
    a = anchors(src, cfg).select("pat_id", "pat_enc_csn_id", "d_time", "preterm")
    hx = src.history_contacts
    soc_rows = a.join(hx, (a["pat_id"] == hx["pat_id"]) & (hx["contact_date"] <= a["d_time"]), "inner").select(
        a["pat_enc_csn_id"], hx["contact_date"], hx["hx_csn_id"], "edu_level_c", "smoking_tob_use_c", "ill_drug_user_c"
    )
    soc_key = F.struct("contact_date", "hx_csn_id", "edu_level_c", "smoking_tob_use_c", "ill_drug_user_c")
    soc = soc_rows.groupBy("pat_enc_csn_id").agg(F.max(soc_key).alias("s")).select(
        "pat_enc_csn_id", "s.edu_level_c", "s.smoking_tob_use_c", "s.ill_drug_user_c"
    )
    soc = _decode_social(src, soc)
    ob_rows = a.join(
        hx, (a["pat_id"] == hx["pat_id"]) & (hx["hx_link_enc_csn_id"] == a["pat_enc_csn_id"]), "inner"
    ).select(a["pat_enc_csn_id"], "contact_date", "hx_csn_id", "ob_gravidity", "ob_parity", "ob_premature")
    ob_key = F.struct("contact_date", "hx_csn_id", "ob_gravidity", "ob_parity", "ob_premature")
    ob = ob_rows.groupBy("pat_enc_csn_id").agg(F.max(ob_key).alias("o")).select(
        "pat_enc_csn_id", "o.ob_gravidity", "o.ob_parity", "o.ob_premature"
    )
    out = a.join(soc, "pat_enc_csn_id", "left").join(ob, "pat_enc_csn_id", "left").join(shuffled(_marital(src)), "pat_id", "left")
    return out.select(
        "pat_id",
        "pat_enc_csn_id",
        "marital_status",
        "education_level",
        "tobacco_use",
        "drug_use",
        "ob_gravidity",
        (F.col("ob_parity") - 1).cast("int").alias("ob_parity"),
        (F.col("ob_premature") - F.col("preterm")).cast("int").alias("ob_premature"),
    )


def cesarean_logs(src: Sources, cfg: Config) -> DataFrame:
    """Operating-room logs with a cesarean CPT code: (pat_id, log_id, procedure_date)."""
    sc = src.surgical_cases.where(F.rtrim("cpt_code").isin(list(cfg.codes.cesarean_cpt)))
    return sc.select("pat_id", "log_id", "procedure_date").distinct()


def prior_cesareans(src: Sources, cfg: Config, before=None) -> DataFrame:
    """Distinct cesarean operating-room logs dated on or before delivery per stay; 0 when none.

    ``before(logs, anchors)`` replaces the date limit, for stricter variants.
    """
    a = anchors(src, cfg).select("pat_id", "pat_enc_csn_id", "d_time", "a_time")
    logs = cesarean_logs(src, cfg)
    limit = (logs["procedure_date"] <= a["d_time"]) if before is None else before(logs, a)
    joined = a.join(logs, (a["pat_id"] == logs["pat_id"]) & limit, "inner").drop(logs["pat_id"])
    counts = joined.groupBy("pat_enc_csn_id").agg(F.count_distinct("log_id").alias("prior_cd_cpt"))
    return count_or_zero(a.select("pat_id", "pat_enc_csn_id"), counts, "pat_enc_csn_id", ["prior_cd_cpt"]).select(
        "pat_id", "pat_enc_csn_id", "prior_cd_cpt"
    )


def earliest_codes(src: Sources) -> DataFrame:
    """Earliest entry date per (patient, ICD-10 code as stored), over both diagnosis sources."""
    dx = src.diagnosis_entries.select("pat_id", "entry_date", F.explode("icd10_codes").alias("code"))
    return dx.where(F.col("entry_date").isNotNull()).groupBy("pat_id", "code").agg(F.min("entry_date").alias("first_date"))


def diagnosis_flags(src: Sources, cfg: Config) -> DataFrame:
    """Forty 0/1 diagnosis flags per cohort stay from diagnoses dated before delivery."""
    a = anchors(src, cfg).select("pat_id", "pat_enc_csn_id", "d_time")
    rows = anchor_join(a, earliest_codes(src), ["pat_id"], "first_date", "d_time", "<")
    known = src.diagnosis_entries.select(F.explode("icd10_codes").alias("code"))
    return code_flags(rows, ["pat_id", "pat_enc_csn_id"], "code", cfg.diagnosis_sets, known)


def diagnosis_history(src: Sources, cfg: Config) -> DataFrame:
    """Each patient's distinct codes with first and last dates, entry count and sources seen."""
    dx = src.diagnosis_entries.select(
        "pat_id", "source", "pat_enc_csn_id", "dx_id", "entry_date", F.explode(F.array_distinct("icd10_codes")).alias("icd10_code")
    )
    return dx.groupBy("pat_id", "icd10_code").agg(
        F.min("entry_date").alias("first_date"),
        F.max("entry_date").alias("last_date"),
        F.count_distinct(F.struct("source", "pat_enc_csn_id", "dx_id", "entry_date")).alias("n_entries"),
        F.sort_array(F.collect_set("source")).alias("sources"),
    )


def code_set_matches(src: Sources, cfg: Config) -> DataFrame:
    """Per diagnosis flag, each distinct code its set matches, and near misses (case, dot or spaces)."""
    codes = (
        src.diagnosis_entries.select(F.explode(F.array_distinct("icd10_codes")).alias("icd10_code"))
        .groupBy("icd10_code")
        .agg(F.count(F.lit(1)).alias("n_entries"))
    )
    norm = normalize_icd10("icd10_code")
    checks = F.array(
        *[
            F.struct(
                F.lit(flag).alias("flag"),
                F.when(matches_code_set("icd10_code", spec), "match")
                .when(matches_code_set(norm, spec), "near_miss")
                .alias("kind"),
            )
            for flag, spec in cfg.diagnosis_sets.items()
        ]
    )
    out = codes.select("icd10_code", "n_entries", F.explode(checks).alias("c")).where(F.col("c.kind").isNotNull())
    return out.select(F.col("c.flag").alias("flag"), "icd10_code", F.col("c.kind").alias("kind"), "n_entries")


def top_prior_diagnoses(src: Sources, cfg: Config, k: int = 25) -> DataFrame:
    """The ``k`` codes carried by the most cohort deliveries before delivery (ties to the smaller code)."""
    a = anchors(src, cfg).select("pat_id", "pat_enc_csn_id", "d_time")
    rows = anchor_join(a, earliest_codes(src), ["pat_id"], "first_date", "d_time", "<")
    counts = rows.groupBy(F.col("code").alias("icd10_code")).agg(F.count(F.lit(1)).alias("n_deliveries"))
    top = counts.orderBy(F.col("n_deliveries").desc(), F.col("icd10_code").asc()).limit(k)
    # the window runs over the k kept rows only
    w = Window.orderBy(F.col("n_deliveries").desc(), F.col("icd10_code").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank_no"), "icd10_code", "n_deliveries")


def approx_distinct_patients_per_code(src: Sources, cfg: Config, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct patients per ICD-10 category (first three characters, upper-cased)."""
    cats = F.array_distinct(F.transform("icd10_codes", lambda c: F.upper(F.substring(c, 1, 3))))
    dx = src.diagnosis_entries.select("pat_id", F.explode(cats).alias("category"))
    return dx.groupBy("category").agg(
        F.approx_count_distinct("pat_id", rsd).alias("n_patients"), F.count(F.lit(1)).alias("n_entries")
    )


def strictly_prior_flags(src: Sources, cfg: Config, flags: list[str]) -> DataFrame:
    """Selected diagnosis flags from entries dated before the calendar day of admission; 0 when none."""
    a = anchors(src, cfg).select("pat_id", "pat_enc_csn_id", "a_time")
    codes = earliest_codes(src)
    rows = a.join(
        codes, (a["pat_id"] == codes["pat_id"]) & (codes["first_date"] < F.to_date(a["a_time"]).cast("timestamp_ntz")), "left"
    ).drop(codes["pat_id"])
    known = src.diagnosis_entries.select(F.explode("icd10_codes").alias("code"))
    return code_flags(rows, ["pat_enc_csn_id"], "code", {f: cfg.diagnosis_sets[f] for f in flags}, known)
