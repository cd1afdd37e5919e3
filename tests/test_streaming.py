"""Streaming jobs: any arrival order and batch split, plus a stop and restart, give the batch result."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from perinatal.config import DEFAULT_CONFIG
from perinatal.plans import labs, medications
from perinatal.sources.schemas import SCHEMAS
from perinatal.sources.tables import load_sources
from perinatal.streaming import jobs
from perinatal.streaming.common import read_upserts


def _land(spark, root, table, folder, parts, seed):
    """Write the table as ``parts`` shuffled files into ``folder``; return the list of file groups."""
    df = spark.read.schema(SCHEMAS[table]).parquet(os.path.join(root, f"{table}.parquet"))
    df = df.withColumn("_p", (F.rand(seed) * parts).cast("int"))
    for p in range(parts):
        df.where(F.col("_p") == p).drop("_p").coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"staging{p}"))
    return [os.path.join(folder, f"staging{p}") for p in range(parts)]


def _publish(staged, landing, names):
    os.makedirs(landing, exist_ok=True)
    for s in staged:
        for f in os.listdir(s):
            if f.endswith(".parquet"):
                os.link(os.path.join(s, f), os.path.join(landing, f"{os.path.basename(s)}-{f}"))
                names.append(f)


def _run_twice(start, staged, landing):
    names = []
    half = len(staged) // 2
    _publish(staged[:half], landing, names)
    start().awaitTermination()
    _publish(staged[half:], landing, names)
    start().awaitTermination()


def _same(a, b):
    assert a.exceptAll(b).count() == 0
    assert b.exceptAll(a).count() == 0


@pytest.mark.parametrize("seed", [1, 2])
def test_current_lab_results_stream(spark, data_root, scratch, seed):
    root = os.path.join(data_root, "odd")
    staged = _land(spark, root, "lab_results", scratch, 5, seed)
    landing, table_path, ck = (os.path.join(scratch, x) for x in ("landing", "table", "ck"))
    _run_twice(lambda: jobs.current_lab_results_stream(spark, landing, table_path, ck, glob="*.parquet"), staged, landing)
    got = read_upserts(spark, table_path, jobs.CURRENT_LAB_KEYS, jobs.CURRENT_LAB_COLUMNS)
    _same(got, labs.current_lab_results(load_sources(spark, root), DEFAULT_CONFIG))


def test_postpartum_transfusions_stream(spark, data_root, scratch):
    root = os.path.join(data_root, "odd")
    staged = _land(spark, root, "blood_units", scratch, 4, 3)
    landing, table_path, ck = (os.path.join(scratch, x) for x in ("landing", "table", "ck"))
    _run_twice(
        lambda: jobs.postpartum_transfusions_stream(spark, landing, table_path, ck, root, DEFAULT_CONFIG, glob="*.parquet"),
        staged,
        landing,
    )
    got = read_upserts(spark, table_path, jobs.TRANSFUSION_KEYS, jobs.TRANSFUSION_COLUMNS)
    _same(got, medications.transfusions(load_sources(spark, root), DEFAULT_CONFIG))


def test_postpartum_doses_stream(spark, data_root, scratch):
    root = os.path.join(data_root, "sf0.001")
    staged = _land(spark, root, "medication_admins", scratch, 4, 5)
    landing, table_path, ck = (os.path.join(scratch, x) for x in ("landing", "table", "ck"))
    _run_twice(
        lambda: jobs.postpartum_doses_stream(spark, landing, table_path, ck, root, DEFAULT_CONFIG, glob="*.parquet"),
        staged,
        landing,
    )
    got = read_upserts(spark, table_path, jobs.DOSE_KEYS, jobs.DOSE_COLUMNS)
    _same(got, medications.postpartum_medications(load_sources(spark, root), DEFAULT_CONFIG))


def test_vitals_hourly_stream_ignores_order_and_late_rows(spark, data_root, scratch):
    root = os.path.join(data_root, "odd")
    staged = _land(spark, root, "flowsheet_values", scratch, 4, 9)
    landing, table_path, ck = (os.path.join(scratch, x) for x in ("landing", "table", "ck"))
    _run_twice(lambda: jobs.vitals_hourly_stream(spark, landing, table_path, ck, glob="*.parquet"), staged, landing)
    got = read_upserts(spark, table_path, jobs.VITALS_HOURLY_KEYS, jobs.VITALS_HOURLY_COLUMNS)
    # brute force over the whole table at once
    from perinatal.functions.parse import pressure_parts, to_double

    fv = spark.read.parquet(os.path.join(root, "flowsheet_values.parquet")).distinct()
    fv = fv.where(
        F.col("entry_time").isNotNull()
        & (F.col("entry_time") <= F.col("recorded_time") + F.expr("INTERVAL 6 HOURS"))
        & F.col("pat_enc_csn_id").isNotNull()
        & F.col("flo_meas_id").isin(jobs.vital_measures(DEFAULT_CONFIG))
    )
    sys_part, _, _ = pressure_parts("meas_value")
    x = F.when(F.col("flo_meas_id") == "5", sys_part.cast("double")).otherwise(to_double("meas_value"))
    want = (
        fv.withColumn("window_start", F.date_trunc("hour", "recorded_time").cast("timestamp_ntz"))  # agrees in a UTC session
        .groupBy(*jobs.VITALS_HOURLY_KEYS)
        .agg(F.count(F.lit(1)).alias("n_values"), F.min(x).alias("min_number"), F.max(x).alias("max_number"))
    )
    _same(got, want.select(*jobs.VITALS_HOURLY_COLUMNS))


def test_stream_without_input_gives_empty_table(spark, scratch):
    landing, table_path, ck = (os.path.join(scratch, x) for x in ("landing", "table", "ck"))
    os.makedirs(landing)
    jobs.current_lab_results_stream(spark, landing, table_path, ck, glob="*.parquet").awaitTermination()
    got = read_upserts(spark, table_path, jobs.CURRENT_LAB_KEYS, jobs.CURRENT_LAB_COLUMNS)
    assert got.count() == 0
    assert got.columns == jobs.CURRENT_LAB_COLUMNS


@pytest.mark.parametrize("stored_as", ["file", "folder"])
def test_registered_streams_read_a_table_however_it_is_stored(spark, data_root, scratch, stored_as):
    from perinatal import queries

    root = os.path.join(data_root, "sf0.001")
    if stored_as == "folder":
        for table in SCHEMAS:
            spark.read.parquet(f"{root}/{table}.parquet").repartition(3).write.parquet(f"{scratch}/{table}.parquet")
        root = scratch
    _same(queries.stream_current_lab_results(spark, root), queries.current_lab_results(spark, root))
    assert queries.stream_vitals_hourly(spark, root).count() > 0


def test_watermark_closes_old_windows(spark, scratch):
    import datetime as dt

    def land(name, day):
        at = dt.datetime(2023, 9, day, 8, 10)
        row = {"fsd_id": name, "pat_id": "M1", "pat_enc_csn_id": 1, "flo_meas_id": "8", "meas_value": "80", "recorded_time": at, "entry_time": at, "line": 1}
        rows = [tuple(row[f.name] for f in SCHEMAS["flowsheet_values"])]
        spark.createDataFrame(rows, SCHEMAS["flowsheet_values"]).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        query = jobs.vitals_hourly_stream(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/state", watermark="1 day")
        query.awaitTermination()
        return query

    land("a", 1)
    land("b", 20)
    last = land("late", 1)  # its window closed long ago
    table = read_upserts(spark, f"{scratch}/out", jobs.VITALS_HOURLY_KEYS, jobs.VITALS_HOURLY_COLUMNS)
    assert sorted((r.window_start.day, r.window_start.hour, r.n_values) for r in table.collect()) == [(1, 8, 1), (20, 8, 1)]
    assert all(s["numRowsTotal"] <= 1 for s in last.lastProgress["stateOperators"])
