"""Plan checks and invariants: no Python in the plans, no cartesian products, order- and partition-independence,
and facts after delivery leave pre-delivery features unchanged."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import os

import pytest
from pyspark.sql import functions as F

from builders import T, one_delivery, sources
from perinatal import queries
from perinatal.config import DEFAULT_CONFIG
from perinatal.plans import flowsheets, labor, labs, medications, table
from perinatal.sources.schemas import SCHEMAS
from perinatal.sources.tables import load_sources

BATCH_QUERIES = [
    "delivery_cohort", "delivery_details", "prior_admissions", "blood_loss_totals", "admission_vitals",
    "preadmission_vitals", "risk_checklist", "pregnancy_labs", "predelivery_labs", "blood_type", "postpartum_labs",
    "diagnosis_flags", "social_history_features", "obstetric_history", "prior_cesareans", "medication_flags",
    "transfusions", "encounter_measure_summary", "current_lab_results", "latest_lab_before_delivery",
    "code_set_matches", "source_profile", "feature_coverage", "labor_hourly_features",
]


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_plan_has_no_python_or_cartesian_product(spark, data_root, name):
    plan = _plan(getattr(queries, name)(spark, os.path.join(data_root, "sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_filters_and_columns_reach_the_scan(spark, data_root):
    plan = _plan(queries.admission_vitals(spark, os.path.join(data_root, "sf0.001")))
    assert "PushedFilters: [In(flo_meas_id" in plan
    assert "ReadSchema: struct<pat_enc_csn_id:bigint,flo_meas_id:string,meas_value:string,entry_time:timestamp_ntz,line:int>" in plan


def _shuffled_sources(spark, root, parts, seed):
    frames = {n: spark.read.schema(SCHEMAS[n]).parquet(os.path.join(root, f"{n}.parquet")) for n in SCHEMAS}
    frames = {n: df.repartition(parts).orderBy(F.rand(seed)) for n, df in frames.items()}
    return load_sources(spark, root, overrides=frames)


@pytest.mark.parametrize("job", [flowsheets.admission_vitals, labs.predelivery_labs, medications.predelivery_doses, labor.labor_hourly_features])
def test_results_do_not_depend_on_row_order_or_partitions(spark, data_root, job):
    root = os.path.join(data_root, "odd")
    a = job(_shuffled_sources(spark, root, 3, 1), DEFAULT_CONFIG)
    b = job(_shuffled_sources(spark, root, 11, 2), DEFAULT_CONFIG)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_facts_after_delivery_change_no_predelivery_feature(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    src = load_sources(spark, root)
    cohort_d = queries.delivery_cohort(spark, root).select("pat_id", "pat_enc_csn_id", F.col("ob_delivery_date").alias("d"))
    # made-up late rows: copies of each stay's values, charted two days after delivery with other values
    fv = src.flowsheet_values
    late_fv = (
        fv.join(cohort_d.drop("pat_id"), "pat_enc_csn_id")
        .withColumn("entry_time", F.col("d") + F.expr("INTERVAL 2 DAYS"))
        .withColumn("meas_value", F.lit("999"))
        .drop("d")
    )
    lab = src.lab_results
    late_lab = (
        lab.join(cohort_d.drop("pat_enc_csn_id"), "pat_id")
        .withColumn("order_inst", F.col("d") + F.expr("INTERVAL 2 DAYS"))
        .withColumn("ord_value", F.lit("0.1"))
        .drop("d")
    )
    more = load_sources(
        spark,
        root,
        overrides={
            "flowsheet_values": fv.unionByName(late_fv.select(*fv.columns)),
            "lab_results": lab.unionByName(late_lab.select(*lab.columns)),
        },
    )
    for job in (flowsheets.admission_vitals, flowsheets.risk_checklist, labs.predelivery_labs, labs.pregnancy_labs):
        a, b = job(load_sources(spark, root), DEFAULT_CONFIG), job(more, DEFAULT_CONFIG)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, job.__name__


@pytest.mark.parametrize(
    "name",
    ["delivery_cohort", "length_of_stay", "interdelivery_intervals", "first_transfusion_delay", "latest_lab_before_delivery",
     "obstetric_history", "late_charting_report", "postpartum_vitals"],
)
def test_results_do_not_depend_on_session_time_zone(spark, data_root, name):
    root = os.path.join(data_root, "odd")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        a = getattr(queries, name)(spark, root).collect()
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        b = getattr(queries, name)(spark, root).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert sorted(map(tuple, a), key=repr) == sorted(map(tuple, b), key=repr)


@pytest.mark.parametrize("name", ["measure_sequence_numbers", "infusion_segments", "encounter_dose_totals", "interdelivery_intervals"])
def test_sequencing_needs_no_checkpoint_sampling_or_self_join(spark, data_root, name):
    plan = _plan(getattr(queries, name)(spark, os.path.join(data_root, "sf0.001")))
    assert "checkpoint" not in plan and "rangepartitioning" not in plan and "_bucket" in plan
    # the windows' inputs come from unions, not from joins of the rows with themselves
    assert "_bucket" not in "".join(line for line in plan.splitlines() if line.startswith(("Left keys", "Right keys")))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_feature_invariants_hold(spark, data_root, scale):
    rows = queries.feature_invariants(spark, os.path.join(data_root, scale)).collect()
    assert {r.check_name for r in rows} == {
        "cohort_key_unique", "cohort_keys_kept", "one_row_per_stay", "flags_not_null", "nonnegative_doses",
        "transfusion_after_delivery",
    }
    assert all(r.passed for r in rows), [(r.check_name, r.violations) for r in rows if not r.passed]


def test_single_pass_flowsheet_features_equal_the_separate_jobs(spark, data_root):
    src = load_sources(spark, os.path.join(data_root, "odd"))
    vitals, checklist = flowsheets.predelivery_flowsheet_features(src, DEFAULT_CONFIG)
    for fused, alone in ((vitals, flowsheets.admission_vitals(src, DEFAULT_CONFIG)), (checklist, flowsheets.risk_checklist(src, DEFAULT_CONFIG))):
        assert fused.columns == alone.columns
        assert fused.exceptAll(alone).count() == 0 and alone.exceptAll(fused).count() == 0


def _long_stay(spark):
    """Made-up tables: one stay with values on 40 days, and 29 others with one value each."""
    few = [one_delivery(csn=csn, pat=f"M{csn}") for csn in range(100, 130)]
    tables = {name: [row for stay in few for row in stay[name]] for name in few[0]}
    value = {"fsd_id": "F", "pat_id": "M100", "pat_enc_csn_id": 100, "flo_meas_id": "1221", "recorded_time": T("2023-09-01 00:00:00"), "meas_value": "10"}
    start = T("2023-09-01 08:00:00")
    charted = [{**value, "line": i, "entry_time": start + dt.timedelta(days=i % 40, minutes=i)} for i in range(400)]
    charted += [{**value, "pat_enc_csn_id": csn, "pat_id": f"M{csn}", "line": 0, "entry_time": None} for csn in range(101, 130)]
    return sources(spark, **tables, flowsheet_values=charted)


@pytest.fixture()
def whole_partitions(spark):
    """Every join is a shuffle join, and no partitions are put together."""
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in conf}
    for name, setting in conf.items():
        spark.conf.set(name, setting)
    yield
    for name, setting in before.items():
        spark.conf.set(name, setting)


def test_values_of_a_long_stay_are_numbered_in_several_tasks(spark, whole_partitions):
    rows = flowsheets.measure_sequence_numbers(_long_stay(spark), DEFAULT_CONFIG).withColumn("task", F.spark_partition_id()).collect()
    assert sorted(r.row_num for r in rows) == list(range(1, 401))
    assert all(r.row_num + r.rev_row_num == 401 for r in rows)
    assert len({r.task for r in rows}) > 1


def test_stays_are_repeated_only_for_days_with_values(spark, whole_partitions):
    src = _long_stay(spark)
    totals = flowsheets.blood_loss_totals(src, DEFAULT_CONFIG)
    assert {r.pat_enc_csn_id: int(r.ebl) for r in totals.collect()} == {100: 4000} | {csn: 10 for csn in range(101, 130)}
    assert "explode" not in _plan(totals)


def test_cohort_extract_reads_a_long_stay_in_several_tasks(spark, whole_partitions, monkeypatch):
    src = _long_stay(spark)
    tasks = {}
    write = src.stages.materialize_stage

    def noted(df, name, cfg):
        if name == "cohort_flowsheet_values":
            tasks.update({r.task: r["count"] for r in df.groupBy(F.spark_partition_id().alias("task")).count().collect()})
        return write(df, name, cfg)

    monkeypatch.setattr(src.stages, "materialize_stage", noted)
    assert table.cohort_extract(src, DEFAULT_CONFIG).flowsheet_values.count() == 429
    assert max(tasks.values()) < 400


def _broadcast_columns(df) -> list[str]:
    """What each broadcast of the plan sends."""
    parts = _plan(df).split("\n\n")
    return [p.split("Input [", 1)[1].split("\n")[0] for p in parts if "BroadcastExchange" in p.split("\n")[0] and "Input [" in p]


def test_charted_features_of_all_stays_are_not_broadcast(spark, data_root):
    sent = _broadcast_columns(queries.corrected_feature_table(spark, os.path.join(data_root, "sf0.001")))
    assert sent and not any("v_first_height" in columns or "c_family_hx_pph" in columns for columns in sent)


def test_patients_are_not_broadcast(spark, data_root):
    sent = _broadcast_columns(queries.delivery_cohort(spark, os.path.join(data_root, "sf0.001")))
    assert not any("mother_birth_date" in columns and "summary_block_id" not in columns or "baby_pat_id" in columns for columns in sent)
