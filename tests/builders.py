"""Small invented source tables for hand-computed cases (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from perinatal.sources.schemas import SCHEMAS
from perinatal.sources.tables import load_sources


def T(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def table(spark, name, rows):
    schema = SCHEMAS[name]
    full = []
    for r in rows:
        unknown = set(r) - set(schema.fieldNames())
        assert not unknown, unknown
        full.append(tuple(r.get(f.name) for f in schema.fields))
    return spark.createDataFrame(full, schema)


def sources(spark, **tables):
    frames = {name: table(spark, name, tables.get(name, [])) for name in SCHEMAS}
    return load_sources(spark, None, overrides=frames)


def one_delivery(csn=100, pat="M1", d="2023-09-10 12:00:00", a="2023-09-10 06:00:00", **extra):
    """Tables for one mother with one delivery stay (a made-up patient)."""
    delivery = {
        "summary_block_id": csn * 10,
        "delivery_date_csn": csn,
        "ob_del_preg_epi_id": csn * 100,
        "ob_del_epis_type_c": 10,
        "ob_delivery_date": T(d[:10] + " 00:00:00"),
        "ob_del_birth_dttm": T(d),
        "ob_hx_gest_age": 275,
        "ob_del_induction_c": [],
        "ob_del_augment_c": [],
        "del_placenta_rm_c": [],
        "del_presentation_c": [],
        "ob_del_episio_c": [],
        "ob_del_lacer_c": [],
        "del_anesth_method_c": [],
    }
    delivery.update(extra)
    return {
        "patients": [{"pat_id": pat, "pat_mrn_id": "MRN" + pat, "birth_date": T("1990-01-01 00:00:00")}],
        "hospital_stays": [
            {"pat_enc_csn_id": csn, "pat_id": pat, "hosp_admsn_time": T(a), "hosp_disch_time": T("2023-09-13 10:00:00"),
             "adt_pat_class_c": "101", "adt_patient_stat_c": 1, "financial_class": "1", "episode_ids": [csn * 100]}
        ],
        "deliveries": [delivery],
    }


def admin(order, line, taken, action, rate=None, sig=None, conc=83, med=120101, csn=100, end=None):
    return {
        "order_med_id": order, "pat_id": "M1", "pat_enc_csn_id": csn, "medication_id": med,
        "order_inst": T("2023-09-10 00:00:00"), "order_end_time": T(end) if end else None,
        "medinfo": {"conc_name_c": conc}, "line": line, "taken_time": T(taken) if taken else None,
        "mar_action_c": action, "infusion_rate": Decimal(rate) if rate is not None else None,
        "sig": Decimal(sig) if sig is not None else None, "dose_unit_c": 1,
    }


CATALOG = [
    {"medication_id": 120101, "name": "OXYTOCIN 30 UNIT/500 ML", "simple_generic_c": "2710", "generic_name": "oxytocin in lactated ringers", "grouper_ids": []},
    {"medication_id": 126576, "name": "MAGNESIUM SULFATE 20 GRAM/500 ML", "simple_generic_c": "2701", "generic_name": "magnesium sulfate in water", "grouper_ids": []},
    {"medication_id": 120803, "name": "ROCURONIUM 10 MG/ML", "simple_generic_c": "4417", "generic_name": "rocuronium bromide", "grouper_ids": []},
    {"medication_id": 120609, "name": "PENICILLIN G BENZATHINE", "simple_generic_c": "3015", "generic_name": "penicillin G benzathine", "grouper_ids": [4080000030]},
]
