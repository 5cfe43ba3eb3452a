"""Jobs that store tables: replacing content and columns, gates, error logs and uploads."""

from __future__ import annotations

import datetime as dt

import pytest

from clinmart import jobs
from clinmart.operators.quality import QualityGateError
from clinmart.plans.stored import new_schema, replace_table
from clinmart.plans.validated import validated_vitals
from clinmart.session import new_work_dir

AT = dt.datetime(2024, 5, 1, 0, 30)


def test_second_write_replaces_rows_and_columns(spark):
    schema = new_schema(spark, "test_replace")
    first = spark.createDataFrame([(1, "a"), (2, "b")], "id int, name string")
    replace_table(spark, schema, "t", "silver", first, first.where("id = 1"), AT)
    second = spark.createDataFrame([(3.5,)], "size double")
    assert [tuple(r) for r in replace_table(spark, schema, "t", "silver", second, second, AT).collect()] == [(3.5,)]
    assert spark.table(f"{schema}.t").columns == ["size"]
    assert sorted((r.rows_in, r.rows_out) for r in spark.table(f"{schema}.run_log").collect()) == [(1, 1), (2, 1)]


def test_validated_vitals_ignores_the_case_of_column_names(spark):
    rows = [("1", 80.0, 120.0), ("2", float("nan"), 120.0), ("3", 29.0, 120.0), ("4", 200.0, None), (None, 80.0, 120.0)]
    bronze = spark.createDataFrame(rows, "patient_id string, Heart_Rate double, Blood_Pressure_Sys double")
    kept = validated_vitals(bronze)
    assert kept.columns == bronze.columns
    assert [r.patient_id for r in kept.collect()] == ["1"]


def test_breach_keeps_silver_and_report(spark, sf001, tmp_path):
    schema = new_schema(spark, "test_gate")
    jobs.null_rate_gate(spark, sf001, schema)
    before = spark.table(f"{schema}.silver_vitals").count()
    assert before == jobs.silver_vitals(spark, sf001).count()
    # Made up for the test: a delivery without any systolic pressure.
    vitals = spark.read.parquet(f"{sf001}/patient_vitals.parquet").limit(50)
    vitals.selectExpr("* EXCEPT (blood_pressure_sys)", "CAST(NULL AS DOUBLE) AS blood_pressure_sys").write.parquet(
        str(tmp_path / "patient_vitals.parquet")
    )
    with pytest.raises(QualityGateError):
        jobs.load_gated_vitals(spark, str(tmp_path), schema)
    assert spark.table(f"{schema}.silver_vitals").count() == before
    report = spark.table(f"{schema}.null_rate_report").first()
    assert (report.null_rate, report.breached) == (1.0, True)
    assert jobs.null_rate_gate(spark, str(tmp_path), schema).first() == report


def test_error_logs_are_one_table_per_feed(spark, sf001):
    schema = new_schema(spark, "test_errors")
    total = jobs.bronze_error_logs(spark, sf001, schema).count()
    feeds = ["hospital_info", "patient_demographics", "patient_diagnosis", "lab_results", "patient_vitals"]
    logs = [spark.table(f"{schema}.{f}_errors") for f in feeds]
    assert all(log.where(log.feed != feed).isEmpty() for feed, log in zip(feeds, logs))
    assert sum(log.count() for log in logs) == total > 0


def test_uploads_fill_four_tables(spark, sf001):
    folder = new_work_dir(spark, "test_uploads")
    jobs.land_csv(spark, sf001, folder)
    lines = spark.read.parquet(f"{sf001}/landing_csv.parquet")
    for table in ("patient_demographics", "hospital_info"):
        stored = [spark.read.parquet(f"{folder}/{name}") for name in (table, f"{table}_quarantine")]
        blank = "regexp_replace(line, '[\\r\\uFEFF]', '') = ''"
        data = lines.where(f"source_file LIKE '%/{table}/%' AND line_no > 1 AND NOT ({blank})")
        assert stored[0].count() > 0
        assert stored[0].count() + stored[1].count() == data.count()
