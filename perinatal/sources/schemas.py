"""Declared schemas of the twelve source tables of an obstetric extract.

Times are wall-clock timestamps without a zone (``TimestampNTZType``), so results
do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_I = T.IntegerType()
_L = T.LongType()
_TS = T.TimestampNTZType()
_DEC = T.DecimalType(18, 4)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "patients": _struct(
        ("pat_id", _S),
        ("pat_mrn_id", _S),
        ("birth_date", _TS),
        ("ped_gest_age", _S),
        ("marital_status_c", _I),
        ("ethnic_group_c", _I),
        ("race_c", T.ArrayType(_I)),
    ),
    "hospital_stays": _struct(
        ("pat_enc_csn_id", _L),
        ("pat_id", _S),
        ("hsp_account_id", _L),
        ("hosp_admsn_time", _TS),
        ("hosp_disch_time", _TS),
        ("adt_pat_class_c", _S),
        ("adt_patient_stat_c", _I),
        ("financial_class", _S),
        ("episode_ids", T.ArrayType(_L)),
    ),
    "deliveries": _struct(
        ("summary_block_id", _L),
        ("delivery_date_csn", _L),
        ("ob_del_preg_epi_id", _L),
        ("ob_delivery_baby_id", _S),
        ("ob_del_epis_type_c", _I),
        ("ob_delivery_date", _TS),
        ("ob_del_birth_dttm", _TS),
        ("ob_hx_gest_age", _I),
        ("ob_del_deliv_meth_c", _I),
        ("ob_hx_outcome_c", _I),
        ("ob_del_blood_loss", _I),
        ("ob_del_1st_stage_hr", _I),
        ("ob_del_1st_stage_m", _I),
        ("ob_del_2nd_stage_hr", _I),
        ("ob_del_2nd_stage_m", _I),
        ("ob_del_3rd_stage_m", _I),
        ("ob_del_induction_c", T.ArrayType(_I)),
        ("ob_del_augment_c", T.ArrayType(_I)),
        ("del_placenta_rm_c", T.ArrayType(_I)),
        ("del_presentation_c", T.ArrayType(_I)),
        ("ob_del_episio_c", T.ArrayType(_I)),
        ("ob_del_lacer_c", T.ArrayType(_I)),
        ("del_anesth_method_c", T.ArrayType(_I)),
    ),
    "history_contacts": _struct(
        ("hx_csn_id", _L),
        ("pat_id", _S),
        ("contact_date", _TS),
        ("edu_level_c", _I),
        ("smoking_tob_use_c", _I),
        ("ill_drug_user_c", _I),
        ("alcohol_use_c", _I),
        ("hx_link_enc_csn_id", _L),
        ("ob_gravidity", _I),
        ("ob_parity", _I),
        ("ob_premature", _I),
    ),
    "surgical_cases": _struct(
        ("log_id", _S),
        ("pat_id", _S),
        ("procedure_date", _TS),
        ("line", _I),
        ("or_proc_id", _S),
        ("cpt_code", _S),
    ),
    "diagnosis_entries": _struct(
        ("pat_id", _S),
        ("source", _S),
        ("pat_enc_csn_id", _L),
        ("dx_id", _L),
        ("icd10_codes", T.ArrayType(_S)),
        ("entry_date", _TS),
    ),
    "flowsheet_values": _struct(
        ("fsd_id", _S),
        ("pat_id", _S),
        ("pat_enc_csn_id", _L),
        ("flo_meas_id", _S),
        ("meas_value", _S),
        ("recorded_time", _TS),
        ("entry_time", _TS),
        ("line", _I),
    ),
    "lab_results": _struct(
        ("order_proc_id", _L),
        ("pat_id", _S),
        ("pat_enc_csn_id", _L),
        ("proc_id", _L),
        ("order_inst", _TS),
        ("order_status_c", _I),
        ("component_id", _L),
        ("ord_value", _S),
        ("result_time", _TS),
        ("line", _I),
    ),
    "blood_units": _struct(
        ("order_proc_id", _L),
        ("pat_id", _S),
        ("pat_enc_csn_id", _L),
        ("proc_id", _L),
        ("order_inst", _TS),
        ("order_status_c", _I),
        ("future_or_stand", _S),
        ("blood_unit_num", _S),
        ("blood_start_instant", _TS),
    ),
    "medication_admins": _struct(
        ("order_med_id", _L),
        ("pat_id", _S),
        ("pat_enc_csn_id", _L),
        ("medication_id", _L),
        ("order_inst", _TS),
        ("order_end_time", _TS),
        ("medinfo", _struct(("conc_name_c", _I))),
        ("line", _I),
        ("taken_time", _TS),
        ("mar_action_c", _S),
        ("infusion_rate", _DEC),
        ("sig", _DEC),
        ("dose_unit_c", _I),
    ),
    "medication_catalog": _struct(
        ("medication_id", _L),
        ("name", _S),
        ("simple_generic_c", _S),
        ("generic_name", _S),
        ("grouper_ids", T.ArrayType(_L)),
    ),
    "code_names": _struct(
        ("category", _S),
        ("code", _I),
        ("name", _S),
    ),
}

TABLES: tuple[str, ...] = tuple(SCHEMAS)

# Columns promised never to be null, and whether the first column is a unique key.
PROMISED_KEYS: dict[str, bool] = {
    "patients": True,
    "hospital_stays": True,
    "deliveries": True,
    "history_contacts": False,
    "surgical_cases": False,
    "diagnosis_entries": False,
    "flowsheet_values": False,
    "lab_results": False,
    "blood_units": False,
    "medication_admins": False,
    "medication_catalog": True,
    "code_names": False,
}
