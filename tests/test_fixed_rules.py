"""Hand-made rows with known answers for rules that real feeds rarely exercise."""

import datetime as dt
import math

from pyspark.sql import functions as F

from clinmart.functions import to_id
from clinmart.functions.numeric import stable_mean
from clinmart.operators.relational import filter_range
from clinmart.plans.history import patient_records, patient_table_as_of
from clinmart.session import new_work_dir
from clinmart.streaming import vitals as streaming


def _time(day, hour=0):
    return dt.datetime(2024, 7, day, hour)


def test_ids_from_numbers(spark):
    row = spark.range(1).select(to_id(F.lit(12345678.9)), to_id(F.lit(float("nan"))), to_id(F.lit(12345678)), to_id(F.lit(" 12.7 ")), to_id(F.lit("1e3"))).first()
    assert tuple(row) == (12345678, None, 12345678, 12, None)


def test_means_of_extreme_values(spark):
    mean = lambda *values: spark.createDataFrame([(float(v),) for v in values], "v double").agg(stable_mean("v")).first()[0]
    assert mean("inf", 1) == math.inf
    assert mean(1e21, 3e21) == 2e21
    assert mean(9e18, 9e18, *[9e18] * 20) == 9e18
    assert math.isnan(mean("nan", 1)) and mean(1, 2) == 1.5


def test_range_filter_ignores_case(spark):
    rows = spark.createDataFrame([(50.0,), (500.0,), (float("nan"),)], "Heart_Rate double")
    assert filter_range(rows, {"heart_rate": (0, 200)}).count() == 1


def test_newest_patient_record_wins(spark):
    rows = [
        ("1", "later batch, older update", _time(1), _time(9), "dt=2024-07-09/b.csv"),
        ("1", "newest update", _time(5), _time(8), "dt=2024-07-08/a.csv"),
        ("1", "no update time", None, _time(20), "dt=2024-07-20/c.csv"),
        ("2", "tie, later landing", _time(1), _time(3), "dt=2024-07-03/b.csv"),
        ("2", "tie", _time(1), _time(2), "dt=2024-07-02/a.csv"),
    ]
    feed = spark.createDataFrame(rows, "patient_id string, patient_name string, updated_at timestamp, landed_at timestamp, source_file string")
    merged = {r.patient_id: r.patient_name for r in patient_table_as_of(patient_records(feed.union(feed))).collect()}
    assert merged == {1: "newest update", 2: "tie, later landing"}


def test_alerts_and_late_readings(spark):
    nan = float("nan")
    rows = [(1, "h", "2024-07-01", "f", _time(3, 1), 39.0, 90.0, 181.0, nan), (2, "h", "2024-07-01", "f", _time(3), None, 89.0, None, 39.5)]
    names = "patient_id long, hospital_name string, record_date string, source_file string, landed_at timestamp"
    feed = spark.createDataFrame(rows, f"{names}, heart_rate double, oxygen_level double, blood_pressure_sys double, body_temp double")
    alerts = {(r.patient_id, r.measure, r.value) for r in streaming.vital_alerts(feed).collect()}
    assert alerts == {(1, "heart_rate", 39.0), (1, "blood_pressure_sys", 181.0), (2, "oxygen_level", 89.0), (2, "body_temp", 39.5)}
    assert [(r.patient_id, r.lag_hours) for r in streaming.late_vitals(feed).collect()] == [(1, 49.0)]


def test_a_stopped_stream_goes_on_without_loss_or_repeats(spark, sf001):
    folder = new_work_dir(spark, "test_stream")
    feed = spark.read.parquet(f"{sf001}/patient_vitals.parquet")
    landed = f"{folder}/landed/patient_vitals.parquet"
    for part in (0, 1):  # the second half of the files lands after the first run has stopped
        feed.where(F.pmod(F.xxhash64("source_file"), F.lit(2)) == part).repartition(3).write.mode("append").parquet(landed)
        stream = streaming.read_stream(spark, f"{folder}/landed", "patient_vitals.parquet", max_files_per_trigger=1)
        streaming.stream_to_parquet(streaming.bronze_vitals_stream(stream), f"{folder}/out", f"{folder}/checkpoint")
    got = spark.read.parquet(f"{folder}/out").groupBy("source_file", F.col("ingestion_timestamp").alias("landed_at")).count()
    want = feed.where("patient_id IS NOT NULL").groupBy("source_file", "landed_at").count()
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
