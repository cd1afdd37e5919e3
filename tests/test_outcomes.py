"""Outcomes, case timelines and other sites' codes on small tables made up for the tests."""

from __future__ import annotations

from dataclasses import replace
from decimal import Decimal

from builders import CATALOG, T, admin, one_delivery, sources
from perinatal.config import DEFAULT_CONFIG, Config, SiteCodes
from perinatal.plans import flowsheets, labs, medications, outcomes, quality, table

UTEROTONIC = {"medication_id": 7, "name": "CARBOPROST", "simple_generic_c": "1185", "generic_name": "carboprost", "grouper_ids": []}


def _lab(component, value, at, order=1, line=1, csn=100):
    return {"order_proc_id": order, "pat_id": "M1", "pat_enc_csn_id": csn, "proc_id": 1, "order_inst": T(at), "order_status_c": 1,
            "component_id": component, "ord_value": value, "result_time": T(at), "line": line}


def _value(measure, value, at):
    return {"fsd_id": "F", "pat_id": "M1", "pat_enc_csn_id": 100, "flo_meas_id": measure, "meas_value": value, "recorded_time": T(at), "entry_time": T(at), "line": 1}


def _unit(number, at, proc=58666):
    return {"order_proc_id": 9, "pat_id": "M1", "pat_enc_csn_id": 100, "proc_id": proc, "order_inst": T(at), "order_status_c": 1, "blood_unit_num": number, "blood_start_instant": T(at)}


def _bleeding(spark):
    return sources(
        spark,
        **one_delivery(ob_del_blood_loss=400),
        flowsheet_values=[_value("1221", "700", "2023-09-10 12:30:00"), _value("8605", "350", "2023-09-10 13:00:00"), _value("1221", "soaked", "2023-09-10 13:00:00"), _value("1221", "50", "2023-09-10 11:00:00")],
        lab_results=[_lab(93, "12.5", "2023-09-10 07:00:00"), _lab(93, "8.1", "2023-09-10 17:00:00", order=2), _lab(93, "clotted", "2023-09-10 18:00:00", order=3)],
        blood_units=[_unit("U1", "2023-09-10 14:00:00"), _unit("U1", "2023-09-10 13:30:00"), _unit("U2", "2023-09-10 15:00:00", proc=1)],
        medication_admins=[admin(1, 1, "2023-09-10 12:40:00", "1", sig="0.25", med=7)],
        medication_catalog=[*CATALOG, UTEROTONIC],
        diagnosis_entries=[{"pat_id": "M1", "source": "encounter", "pat_enc_csn_id": 100, "dx_id": 1, "icd10_codes": ["O72.1"], "entry_date": T("2023-09-11 00:00:00")}],
    )


def test_outcomes_of_a_hemorrhage(spark):
    (row,) = outcomes.hemorrhage_outcomes(_bleeding(spark), DEFAULT_CONFIG).collect()
    assert tuple(row) == (100, Decimal(1100), 1, 1, 1, 4.4, 1, 1)
    (row,) = outcomes.hemorrhage_outcomes(sources(spark, **one_delivery()), DEFAULT_CONFIG).collect()
    assert tuple(row) == (100, None, 0, None, 0, None, 0, 0)


def test_timeline_has_every_event_from_delivery_on(spark):
    rows = outcomes.hemorrhage_case_timeline(_bleeding(spark), DEFAULT_CONFIG).collect()
    assert {(r.minutes_after, r.kind, r.code, r.amount, r.running_loss) for r in rows} == {
        (30, "blood_loss", "1221", 700, 700),
        (40, "medication", "7", 0.25, 700),
        (60, "blood_loss", "8605", 350, 1050),
        (60, "blood_loss", "1221", None, 1050),
        (90, "transfusion", "58666", 1, 1050),
        (300, "hemoglobin", "93", 8.1, 1050),
    }
    assert len(rows) == 6


def test_corrected_features_keep_decimals_split_doses_and_leave_later_facts_out(spark):
    src = sources(
        spark,
        **one_delivery(),
        flowsheet_values=[_value("6", "98.6", "2023-09-10 08:00:00"), _value("14", "2400.5", "2023-09-10 08:00:00")],
        lab_results=[_lab(93, "9.5", "2023-09-09 07:00:00"), _lab(10624, "10.5", "2023-09-10 07:00:00"), _lab(1810065, "A POS", "2023-09-12 07:00:00")],
        medication_admins=[admin(1, 1, "2023-09-10 11:00:00", "6", rate="100"), admin(1, 2, "2023-09-10 14:00:00", "2"), admin(2, 1, "2023-09-10 13:00:00", "1", sig="1", med=120803)],
        medication_catalog=CATALOG,
        diagnosis_entries=[{"pat_id": "M1", "source": "encounter", "dx_id": 1, "icd10_codes": ["O40"], "entry_date": T("2023-09-10 00:00:00")}],
    )
    standard = table.feature_table_one_row(src, DEFAULT_CONFIG).first()
    assert (standard.max_temp, standard.hemoglobin, standard.polyhydramnios, standard.blood_type, standard.general_anesthesia) == (99, "9.5", 1, "A", 1)
    assert (standard.ob_parity, standard.oxytocin_total, standard.oxytocin_total_postpartum) == (-1, Decimal("6"), 0)
    fixed = table.corrected_feature_table(src, DEFAULT_CONFIG).first()
    assert (fixed.max_temp, fixed.hemoglobin, fixed.polyhydramnios, fixed.blood_type, fixed.general_anesthesia) == (Decimal("98.6"), 10.5, 0, None, 0)
    assert (fixed.ob_parity, fixed.oxytocin_total, fixed.oxytocin_total_postpartum) == (None, Decimal("6"), Decimal("12"))
    assert standard.__fields__ == fixed.__fields__


def test_odds_ratios_follow_their_formula(spark, data_root):
    import math
    import os

    from perinatal import queries

    rows = queries.risk_factor_associations(spark, os.path.join(data_root, "sf0.01")).collect()
    assert len({(r.outcome, r.factor) for r in rows}) == len(rows) == 120
    for r in rows:
        cells = [r.exposed_cases, r.exposed - r.exposed_cases, r.unexposed_cases, r.unexposed - r.unexposed_cases]
        cases = cells[0] + cells[2]
        if not (r.exposed and r.unexposed and 0 < cases < sum(cells)):
            assert (r.odds_ratio, r.ci_low, r.ci_high) == (None, None, None)
            continue
        a, b, c, d = (x + 0.5 * (0 in cells) for x in cells)
        spread = 1.96 * math.sqrt(1 / a + 1 / b + 1 / c + 1 / d)
        assert math.isclose(r.odds_ratio, a * d / (b * c)) and math.isclose(r.ci_low, r.odds_ratio * math.exp(-spread))
        assert math.isclose(r.ci_high, r.odds_ratio * math.exp(spread))


def test_another_sites_codes_need_no_change_of_the_package(spark):
    ours = SiteCodes()
    theirs = replace(ours, blood_pressure="BP", lab_analytes={**ours.lab_analytes, "hemoglobin": (1,)}, generic_classes={**ours.generic_classes, "nifedipine": ("N",)})
    src = sources(
        spark,
        **one_delivery(),
        flowsheet_values=[_value("BP", "120/80", "2023-09-10 08:00:00"), _value("5", "99/50", "2023-09-10 08:00:00")],
        lab_results=[_lab(1, "11.0", "2023-09-10 07:00:00"), _lab(93, "9.9", "2023-09-10 08:00:00")],
        medication_admins=[admin(1, 1, "2023-09-10 08:00:00", "1", sig="1", med=7)],
        medication_catalog=[{**UTEROTONIC, "simple_generic_c": "N"}],
    )
    cfg = Config(codes=theirs)
    assert flowsheets.admission_vitals(src, cfg).first().max_sbp == 120
    assert labs.predelivery_labs(src, cfg).first().hemoglobin == "11.0"
    assert medications.medication_flags(src, cfg).first().nifedipine == 1
    found = {(r.code_list, r.code): (r.configured, r.n_rows) for r in quality.site_code_coverage(src, cfg).collect()}
    assert found["flowsheet", "BP"] == (1, 1) and found["flowsheet", "5"] == (0, 1) and found["flowsheet", "11"] == (1, 0)
    assert found["lab", "93"] == (0, 1) and found["generic", "N"] == (1, 1) and found["concentration", "83"] == (1, 1)


def test_merged_lab_results_do_not_change_when_sent_again(spark, scratch):
    rows = [_lab(93, "12.5", "2023-09-10 07:00:00"), _lab(93, "12.6", "2023-09-10 09:00:00", line=2), _lab(94, None, "2023-09-10 07:00:00")]
    table = sources(spark, lab_results=rows).lab_results
    merge = lambda df: sorted(map(tuple, labs.merge_lab_results(df, f"{scratch}/labs").collect()))
    first = merge(table.where("line = 1"))
    assert [r[-1] for r in first] == [1, 1]
    both = merge(table)
    assert [(r[1], r[7], r[-1]) for r in both] == [(93, "12.6", 2), (94, None, 1)]
    assert merge(table.union(table)) == both
    assert merge(labs.merge_lab_results(table, f"{scratch}/labs")) == both
