"""Feature jobs on small invented tables, against values computed by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from builders import CATALOG, T, admin, one_delivery, sources
from perinatal.config import DEFAULT_CONFIG, Config
from perinatal.plans import cohort, flowsheets, history, labor, labs, medications, quality, table
from perinatal.sources import read_features


def _by_csn(df):
    return {r.pat_enc_csn_id: r for r in df.collect()}


def test_predelivery_dose_integrates_until_delivery(spark):
    t = one_delivery()
    rows = [
        admin(1, 1, "2023-09-10 08:00:00", "6", rate="100"),
        admin(1, 2, "2023-09-10 10:00:00", "9", rate="200"),
        admin(1, 3, "2023-09-10 13:00:00", "2"),
    ]
    src = sources(spark, medication_admins=rows, medication_catalog=CATALOG, **t)
    got = _by_csn(medications.predelivery_doses(src, DEFAULT_CONFIG))
    assert got[100].oxytocin_total == Decimal("36.0000")
    assert got[100].magnesium_total is None
    assert medications.postpartum_medications(src, DEFAULT_CONFIG).count() == 0


def test_non_dosing_row_stops_the_infusion(spark):
    t = one_delivery()
    rows = [
        admin(1, 1, "2023-09-10 08:00:00", "6", rate="100"),
        admin(1, 2, "2023-09-10 10:00:00", "9", rate="200"),
        admin(1, 3, "2023-09-10 11:00:00", "2"),
    ]
    src = sources(spark, medication_admins=rows, medication_catalog=CATALOG, **t)
    assert _by_csn(medications.predelivery_doses(src, DEFAULT_CONFIG))[100].oxytocin_total == Decimal("24.0000")


def test_single_dose_at_delivery_counts_on_both_sides(spark):
    t = one_delivery()
    rows = [admin(1, 1, "2023-09-10 12:00:00", "1", sig="10")]
    src = sources(spark, medication_admins=rows, medication_catalog=CATALOG, **t)
    assert _by_csn(medications.predelivery_doses(src, DEFAULT_CONFIG))[100].oxytocin_total == Decimal("10.0000")
    post = _by_csn(medications.postpartum_medications(src, DEFAULT_CONFIG))[100]
    assert post.oxytocin_total_postpartum == Decimal("10.0000")
    assert post.txa_postpartum == 0
    split = _by_csn(medications.doses_split_at_delivery(src, DEFAULT_CONFIG))[100]
    assert (split.oxytocin_pre, split.oxytocin_post) == (Decimal("0.0000"), Decimal("10.0000"))


def test_open_infusion_after_delivery_gives_zero(spark):
    t = one_delivery()
    rows = [admin(1, 1, "2023-09-10 13:00:00", "6", rate="100")]
    src = sources(spark, medication_admins=rows, medication_catalog=CATALOG, **t)
    assert _by_csn(medications.postpartum_medications(src, DEFAULT_CONFIG))[100].oxytocin_total_postpartum == Decimal("0.0000")


def test_split_at_delivery_adds_up(spark):
    t = one_delivery()
    rows = [
        admin(1, 1, "2023-09-10 08:00:00", "6", rate="100"),
        admin(1, 2, "2023-09-10 10:00:00", "9", rate="200"),
        admin(1, 3, "2023-09-10 13:00:00", "2"),
    ]
    src = sources(spark, medication_admins=rows, medication_catalog=CATALOG, **t)
    split = _by_csn(medications.doses_split_at_delivery(src, DEFAULT_CONFIG))[100]
    # 08:00-10:00 at 100 and 10:00-12:00 at 200 before D; 12:00-13:00 at 200 after; factor 0.06
    assert split.oxytocin_pre == Decimal("36.0000")
    assert split.oxytocin_post == Decimal("12.0000")


def test_postpartum_labs_count_hour_boundaries(spark):
    t = one_delivery(d="2023-09-10 10:59:00")

    def lab(comp, value, res):
        return {"order_proc_id": 5, "pat_id": "M1", "pat_enc_csn_id": 100, "proc_id": 1, "order_inst": T("2023-09-10 13:00:00"),
                "component_id": comp, "ord_value": value, "result_time": T(res), "line": 1}

    rows = [lab(93, "9.1", "2023-09-10 13:59:00"), lab(93, "9.4", "2023-09-10 14:00:00"), lab(1537734, "140", "2023-09-10 18:00:00")]
    src = sources(spark, lab_results=rows, **t)
    got = sorted((r.result_time, r.pp_hemoglobin, r.pp_hematocrit) for r in labs.postpartum_labs(src, DEFAULT_CONFIG).collect())
    assert got == [(T("2023-09-10 14:00:00"), "9.4", None), (T("2023-09-10 18:00:00"), None, None)]


def test_transfusions_count_distinct_units(spark):
    t = one_delivery()

    def unit(num, start, status=1, proc=58666):
        return {"order_proc_id": 9, "pat_id": "M1", "pat_enc_csn_id": 100, "proc_id": proc, "order_inst": T("2023-09-10 11:00:00"),
                "order_status_c": status, "future_or_stand": None, "blood_unit_num": num, "blood_start_instant": T(start)}

    rows = [unit("U1", "2023-09-10 13:00:00"), unit("U1", "2023-09-10 13:00:00"), unit("U2", "2023-09-10 14:00:00"),
            unit("U3", "2023-09-10 14:00:00", status=4), unit("U4", "2023-09-10 14:00:00", status=None),
            unit("U5", "2023-09-10 11:00:00")]
    src = sources(spark, blood_units=rows, **t)
    r = _by_csn(medications.transfusions(src, DEFAULT_CONFIG))[100]
    assert (r.rbc, r.ffp, r.platelets, r.cryo) == (2, 0, 0, 0)


def test_blood_type_text_order(spark):
    t = one_delivery()
    rows = [
        {"order_proc_id": 1, "pat_id": "M1", "pat_enc_csn_id": 100, "proc_id": 1, "order_inst": T("2023-01-01 00:00:00"),
         "component_id": 13413, "ord_value": "A POS", "line": 1},
        {"order_proc_id": 2, "pat_id": "M1", "pat_enc_csn_id": 100, "proc_id": 1, "order_inst": T("2023-01-01 00:00:00"),
         "component_id": 2512, "ord_value": "O", "line": 1},
    ]
    r = _by_csn(labs.blood_type(sources(spark, lab_results=rows, **t), DEFAULT_CONFIG))[100]
    assert (r.blood_type, r.rh_factor) == ("O", "Positive")


def test_race_groups(spark):
    t = one_delivery()
    pats = []
    stays, dels = [], []
    for i, races in enumerate([[4, 9], [1, 2], [1, 99], None]):
        tt = one_delivery(csn=100 + i, pat=f"M{i}")
        pats.append({**tt["patients"][0], "race_c": races})
        stays += tt["hospital_stays"]
        dels += tt["deliveries"]
    src = sources(spark, patients=pats, hospital_stays=stays, deliveries=dels)
    got = {r.pat_id: r.race for r in cohort.race_ethnicity(src, DEFAULT_CONFIG).collect()}
    assert got == {"M0": "Asian", "M1": "Multiple", "M2": "White", "M3": None}
    assert t


def test_age_and_twins(spark):
    t = one_delivery(d="2023-02-28 10:00:00", ob_hx_outcome_c=3)
    t["patients"][0]["birth_date"] = T("2000-02-29 00:00:00")
    twin = dict(t["deliveries"][0], summary_block_id=1001, ob_del_birth_dttm=T("2023-02-28 10:20:00"), ob_hx_outcome_c=1)
    t["deliveries"].append(twin)
    cfg = Config(study_start=dt.date(2023, 1, 1), study_end=dt.date(2024, 1, 1))
    rows = cohort.delivery_cohort(sources(spark, **t), cfg).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.pat_age, r.ob_delivery_date, r.preterm) == (23, T("2023-02-28 10:00:00"), 0)
    assert (r.gest_age_weeks, r.gest_age_days) == (39, 2)


def test_checklist_previa_and_percreta(spark):
    t = one_delivery()

    def fs(meas, value, minute):
        return {"fsd_id": "F1", "pat_id": "M1", "pat_enc_csn_id": 100, "flo_meas_id": meas, "meas_value": value,
                "recorded_time": T(f"2023-09-10 09:{minute:02d}:00"), "entry_time": T(f"2023-09-10 09:{minute:02d}:00"), "line": minute}

    rows = [fs("1020100688", "Placenta previa", 1), fs("1020100688", "Low lying placenta", 2), fs("1020100687", "Placenta percreta", 3)]
    src = sources(spark, flowsheet_values=rows, **t)
    r = _by_csn(flowsheets.risk_checklist(src, DEFAULT_CONFIG))[100]
    assert (r.placenta_previa, r.placenta_percreta, r.placenta_accreta) == (2, 1, 0)
    ft = _by_csn(table.feature_table(src, DEFAULT_CONFIG))[100]
    assert ft.invasive_placentation == 0


def test_admission_vitals_first_and_extremes(spark):
    t = one_delivery()

    def fs(meas, value, minute):
        return {"fsd_id": "F1", "pat_id": "M1", "pat_enc_csn_id": 100, "flo_meas_id": meas, "meas_value": value,
                "recorded_time": T(f"2023-09-10 09:{minute:02d}:00"), "entry_time": T(f"2023-09-10 09:{minute:02d}:00"), "line": 1}

    rows = [fs("5", "120/80", 1), fs("5", "95/60", 2), fs("6", "98.6", 1), fs("6", "99.4", 2), fs("14", "2400.4", 1)]
    r = _by_csn(flowsheets.admission_vitals(sources(spark, flowsheet_values=rows, **t), DEFAULT_CONFIG))[100]
    assert (r.first_sbp, r.min_sbp, r.in_dbp, r.first_temp) == ("120", 95, 60, "98.6")
    assert (r.min_temp, r.max_temp) == (Decimal(99), Decimal(99))
    assert r.first_weight == Decimal("68.0388000")


def test_delivery_without_features_gets_one_filled_row(spark):
    t = one_delivery()
    rows = table.feature_table(sources(spark, **t), DEFAULT_CONFIG).collect()
    assert len(rows) == 1
    r = rows[0]
    for flag in table.DERIVED_FLAGS:
        assert r[flag] == 0
    assert r.prior_cd == 0
    assert r.oxytocin_total_postpartum == Decimal(0) and r.txa_postpartum == 0
    assert r.rbc is None


def test_fixes_switch_definitions(spark):
    from perinatal.config import Fixes

    t = one_delivery(del_anesth_method_c=[1, 3])
    t["deliveries"][0]["del_presentation_c"] = []
    names = [
        {"category": "anesthesia_method", "code": 1, "name": "Epidural"},
        {"category": "anesthesia_method", "code": 3, "name": "General"},
    ]
    src = sources(spark, code_names=names, **t)
    faithful = table.feature_table(src, DEFAULT_CONFIG).collect()[0]
    assert (faithful.epidural_analgesia, faithful.general_anesthesia) == (1, 0)
    fixed_cfg = Config(fixes=Fixes(anesthesia_member=True, one_row=True, history_per_delivery=True, prior_hosp_key=True))
    fixed = table.feature_table(sources(spark, code_names=names, **t), fixed_cfg).collect()[0]
    assert fixed.general_anesthesia == 1
    assert fixed.ob_parity is None


def test_failed_invariant_stops_the_write(spark, scratch):
    import os

    import pytest

    bad = spark.createDataFrame([("one_row_per_stay", 2, False), ("cohort_key_unique", 0, True)], "check_name string, violations bigint, passed boolean")
    with pytest.raises(ValueError, match="one_row_per_stay=2"):
        table.assert_invariants(bad)
    target = os.path.join(scratch, "features")
    table.write_checked_features(sources(spark, **one_delivery()), DEFAULT_CONFIG, target)
    assert read_features(spark, target).select("pat_enc_csn_id").collect() == [(100,)]
    # a made-up negative dose stops the next version, and the one before stays
    broken = one_delivery(csn=200)
    dose = [admin(1, 1, "2023-09-10 08:00:00", "1", sig="-5", csn=200)]
    with pytest.raises(ValueError, match="nonnegative_doses=1"):
        table.write_checked_features(sources(spark, medication_admins=dose, medication_catalog=CATALOG, **broken), DEFAULT_CONFIG, target)
    assert read_features(spark, target).select("pat_enc_csn_id").collect() == [(100,)]
    assert len(os.listdir(os.path.join(target, "versions"))) == 1
    table.write_checked_features(sources(spark, **broken), DEFAULT_CONFIG, target)
    assert read_features(spark, target).select("pat_enc_csn_id").collect() == [(200,)]


def test_writing_features_leaves_no_cached_data_or_stages(spark, scratch):
    import os

    from perinatal.session import work_dir

    folders = lambda: {f for f in os.listdir(work_dir(spark).removeprefix("file:")) if f.startswith("stages-")}
    cached = lambda: spark.sparkContext._jsc.getPersistentRDDs().size()
    before = folders(), cached()
    src = sources(spark, **one_delivery())
    table.write_checked_features(src, DEFAULT_CONFIG, os.path.join(scratch, "features"))
    assert (folders(), cached()) == before and src.stages.get("cohort", DEFAULT_CONFIG) is None


def test_invariants_count_every_violation(spark):
    cohort_rows = spark.createDataFrame([(1,), (2,), (2,), (3,)], "pat_enc_csn_id long")
    flags = ", ".join(f"{c} int" for c in table.DERIVED_FLAGS)
    doses = "oxytocin_total int, magnesium_total int, oxytocin_total_postpartum int, cytotec_total_postpartum int"
    schema = f"pat_enc_csn_id long, {flags}, {doses}, rbc int, platelets int, ffp int, cryo int"
    good = [0] * 18
    rows = [(1, *good), (1, None, *good[1:]), (2, *good[:10], -1, None, 0, -1, 0, 0, -2, 0)]
    found = table.check_features(spark.createDataFrame(rows, schema), cohort_rows).collect()
    assert {r.check_name: r.violations for r in found} == {
        "cohort_key_unique": 1, "cohort_keys_kept": 1, "one_row_per_stay": 1, "flags_not_null": 1, "nonnegative_doses": 2, "transfusion_after_delivery": 1,
    }


def _diagnosis(codes, date, source="encounter"):
    return {"pat_id": "M1", "source": source, "dx_id": 1, "icd10_codes": codes, "entry_date": T(date + " 00:00:00")}


def test_diagnosis_flags_need_the_exact_code_before_delivery(spark):
    rows = [_diagnosis(["O72.1"], "2022-01-05"), _diagnosis(["I10", "o99.824"], "2023-09-01"), _diagnosis(["O14.20"], "2023-09-11")]
    r = _by_csn(history.diagnosis_flags(sources(spark, diagnosis_entries=rows, **one_delivery()), DEFAULT_CONFIG))[100]
    assert (r.prior_pph, r.prior_atonic_pph, r.chronic_hypertension) == (1, 1, 1)
    assert (r.hellp, r.gbs) == (0, 0)


def test_medication_flags_count_given_doses_up_to_delivery(spark):
    rows = [
        admin(1, 1, "2023-09-10 08:00:00", "1", sig="1"),
        admin(2, 1, "2023-09-10 08:00:00", "2", sig="1", med=126576),
        admin(3, 1, "2023-09-10 08:00:00", "1", sig="1", med=120609),
    ]
    src = sources(spark, medication_admins=rows, medication_catalog=CATALOG, **one_delivery())
    r = _by_csn(medications.medication_flags(src, DEFAULT_CONFIG))[100]
    assert (r.oxytocin, r.magnesium, r.antibiotic, r.insulin) == (1, 0, 0, 0)


def test_latest_checklist_answer_wins_over_the_greatest(spark):
    def answer(value, minute):
        at = T(f"2023-09-10 09:{minute:02d}:00")
        return {"fsd_id": "F1", "pat_id": "M1", "pat_enc_csn_id": 100, "flo_meas_id": "1020100687", "meas_value": value,
                "recorded_time": at, "entry_time": at, "line": 1}

    src = sources(spark, flowsheet_values=[answer("Placenta percreta", 1), answer("Placenta accreta", 2)], **one_delivery())
    assert _by_csn(flowsheets.risk_checklist(src, DEFAULT_CONFIG))[100].placenta_percreta == 1
    r = _by_csn(flowsheets.risk_checklist_latest(src, DEFAULT_CONFIG))[100]
    assert (r.placenta_percreta, r.placenta_accreta) == (0, 1)


def test_split_doses_count_seconds(spark):
    t = one_delivery(d="2023-09-10 12:00:30")
    rows = [admin(1, 1, "2023-09-10 12:00:00", "6", rate="100"), admin(1, 2, "2023-09-10 12:01:00", "2")]
    r = _by_csn(medications.doses_split_at_delivery(sources(spark, medication_admins=rows, medication_catalog=CATALOG, **t), DEFAULT_CONFIG))[100]
    assert r.oxytocin_pre == r.oxytocin_post == Decimal("0.0500")


def test_profile_reports_repeated_keys(spark):
    t = one_delivery()
    t["patients"] = t["patients"] * 2
    profile = quality.source_profile(sources(spark, **t), DEFAULT_CONFIG)
    row = profile.where("table_name = 'patients' and column_name = 'pat_id'").first()
    assert (row.n_rows, row.nulls, row.distinct_values, row.repeated_rows, row.first_column_repeats) == (2, 0, 1, 1, 1)
    assert [tuple(r) for r in quality.broken_key_promises(profile).collect()] == [("patients", 1)]


def test_hours_of_labor_know_only_what_came_before(spark):
    t = one_delivery(d="2023-10-01 02:10:00", a="2023-09-30 22:10:00")
    lab = {"pat_id": "M1", "pat_enc_csn_id": 7, "proc_id": 1, "line": 1, "order_status_c": 5, "component_id": 93}
    results = [
        {**lab, "order_proc_id": 1, "order_inst": T("2023-08-31 09:00:00"), "result_time": T("2023-08-31 10:00:00"), "ord_value": "11"},
        {**lab, "order_proc_id": 2, "order_inst": T("2023-09-30 22:30:00"), "result_time": T("2023-10-01 01:10:00"), "ord_value": "9.5"},
    ]
    given = [
        # ends at 23:40, but its next row at 01:30 keeps it running until then
        admin(1, 1, "2023-09-30 22:40:00", "6", rate="60", conc=1, end="2023-09-30 23:40:00"),
        admin(1, 2, "2023-10-01 01:30:00", "2"),
        admin(2, 1, "2023-10-01 00:10:00", "1", sig="4", med=126576),
    ]
    src = sources(spark, lab_results=results, medication_admins=given, medication_catalog=CATALOG, **t)
    got = {r.hour_no: r for r in labor.labor_hourly_features(src, DEFAULT_CONFIG).collect()}
    assert [got[h].as_of for h in range(5)] == [T("2023-09-30 22:10:00") + dt.timedelta(hours=h) for h in range(5)] and len(got) == 5
    # the result from August counts in September only
    assert [got[h].hemoglobin for h in range(5)] == [11, 11, None, 9.5, 9.5]
    assert [got[h].oxytocin_total for h in range(5)] == [None, 30, 60, 60, 170]
    assert [got[h].magnesium_total for h in range(5)] == [None, None, 4, 4, 4]
    assert {r.max_pulse for r in got.values()} == {None}
