"""Drift between months, outcomes of delivered rows, patients' versions, and streams that are restarted."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from clinmart import jobs
from clinmart.plans import checks, history
from clinmart.plans.stored import new_schema
from clinmart.session import new_work_dir


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_drift_equals_comparing_all_values(spark):
    rng = np.random.default_rng(4)
    months = {1: rng.normal(0, 1, 700), 2: rng.normal(0.5, 2, 900).round(1), 4: [7.0, float("nan")], 5: [float("nan")], 6: [7.0, 8.0], 7: [9.0]}
    data = [(f"2024-{m:02d}-15", float(v)) for m, values in months.items() for v in values]
    names = [f"c{i}" for i in range(5)]
    feed = spark.createDataFrame(data, "day string, x double").selectExpr(
        *[f"'' AS {c}" for c in names], "x AS measured", "CAST(x AS STRING) AS as_text", "'f' AS source_file", "CAST(day AS TIMESTAMP) AS landed_at"
    )

    def distance(a, b):
        a, b = np.sort(a), np.sort(b)
        at = np.concatenate([a, b])
        return np.abs(np.searchsorted(a, at, "right") / len(a) - np.searchsorted(b, at, "right") / len(b)).max()

    want = {1: (700, 0.0, None), 2: (900, 0.0, distance(months[1], months[2])), 4: (1, 0.5, None), 5: (0, 1.0, None), 6: (2, 0.0, None), 7: (1, 0.0, 1.0)}
    got = checks.feed_drift({"feed": feed}).collect()
    assert len(got) == 2 * len(months)
    for r in got:
        readings, missing, drift = want[r.month.month]
        assert (r.feed, r.readings, r.missing_rate) == ("feed", readings, missing)
        assert r.drift == (None if drift is None else pytest.approx(drift))


def test_every_delivered_row_has_one_outcome(spark, sf001):
    lay = jobs.layers(spark, sf001)
    feed = spark.createDataFrame(
        [("12", "a"), ("12.0", "a"), (" 12 ", "b"), (None, "a"), ("n/a", "a"), ("", "c")], "patient_id string, source_file string"
    ).withColumn("heart_rate", F.lit(70.0))
    silver = feed.selectExpr("CAST(12 AS LONG) AS patient_id", "source_file").where("source_file < 'c'").distinct()
    got = rows(checks.reconcile_deliveries({"patient_vitals": feed}, {"patient_vitals": silver}))
    assert got == [("patient_vitals", "a", 4, 1, 1, 1, 1), ("patient_vitals", "b", 1, 0, 0, 0, 1), ("patient_vitals", "c", 1, 0, 1, 0, 0)]
    total = jobs.reconcile_deliveries(spark, sf001).groupBy("feed").agg(F.sum("landed"), F.sum("stored"), F.min("repeated")).collect()
    assert {r[0]: r[1] for r in total} == {name: lay.feed(name).count() for name, *_ in total}
    assert {r[0]: r[2] for r in total}["patient_vitals"] == lay.silver_vitals.count()
    assert min(r[3] for r in total) == 0


def test_versions_give_back_the_table_of_any_day(spark, sf001):
    records = history.patient_records(jobs.layers(spark, sf001).feed("patient_demographics"))
    versions = jobs.patient_history(spark, sf001).cache()
    for day in ("2024-01-01", "2024-05-12", "2024-06-30", "2025-01-01"):
        valid = versions.where(f"valid_from <= '{day}' AND (valid_to > '{day}' OR valid_to IS NULL)")
        state = history.patient_table_as_of(records, day)
        assert rows(valid.select("patient_id")) == rows(state.select("patient_id"))
        ages = state.where("age BETWEEN 0 AND 89").selectExpr("patient_id", "CAST(floor(age + 0.5) AS INT) AS age")
        assert ages.join(valid, ["patient_id", "age"], "left_anti").isEmpty()


def test_versions_start_only_when_a_cleaned_value_changes(spark):
    def record(day, name, city):
        return (f"landing/dt=2024-01-{day:02d}/f.csv", name, city, dt.datetime(2024, 1, day))

    found = spark.createDataFrame(
        [record(1, "ann lee", "A"), record(2, " ANN LEE ", "A"), record(3, "ann lee", None), record(5, "ann lee", "A")],
        "source_file string, patient_name string, city string, landed_at timestamp",
    ).selectExpr("'7' AS patient_id", "*", "'F' AS gender", "30.0D AS age", "CAST(NULL AS TIMESTAMP) AS updated_at")
    got = rows(history.patient_history(history.patient_records(found)).select("valid_from", "valid_to", F.col("city").isNull()))
    days = [dt.date(2024, 1, d) for d in (1, 3, 5)]
    assert got == [(days[0], days[1], False), (days[1], days[2], True), (days[2], None, False)]


@pytest.mark.parametrize("job", ["stream_risk_escalations", "stream_daily_vitals_by_hospital", "stream_demographics_upsert"])
def test_streams_go_on_after_a_stop(spark, sf001, job):
    feeds = {name: spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("patient_vitals", "patient_demographics")}
    folder, schema = new_work_dir(spark, "test_stream"), new_schema(spark, "test_stream")
    streamed = "patient_demographics" if "demographics" in job else "patient_vitals"
    other = (feeds.keys() - {streamed}).pop()
    feeds[other].write.parquet(f"{folder}/{other}.parquet")
    for part in (1, 0):  # rows of one delivery arrive apart, and later ones first
        half = F.pmod(F.xxhash64(*feeds[streamed].columns), F.lit(2)) == part
        feeds[streamed].where(half).coalesce(1).write.mode("append").parquet(f"{folder}/{streamed}.parquet")
        got = getattr(jobs, job)(spark, folder, schema)
    again = getattr(jobs, job)(spark, folder, schema)
    want = getattr(jobs, job)(spark, sf001)
    exact = [F.round(c, 6).alias(c) if t == "double" else F.col(c) for c, t in want.dtypes]
    # As text, since NaN differs from itself.
    assert str(rows(got.select(exact))) == str(rows(want.select(exact))) == str(rows(again.select(exact)))


def test_escalations_are_rises_from_below_the_threshold(spark):
    from clinmart.streaming.vitals import risk_escalations, risk_totals

    # A patient of 70 has 25 points; a mean pressure from 140 adds 25, a mean BMI from 30 adds 20.
    readings = [(1, 1, 150.0, 20.0), (1, 2, None, 40.0), (1, 3, 100.0, 40.0), (1, 4, 170.0, None), (2, 1, 150.0, 50.0)]
    stream = spark.createDataFrame(readings, "patient_id long, day int, blood_pressure_sys double, bmi double").selectExpr(
        "patient_id", "make_timestamp(2024, 1, day, 0, 0, 0) AS landed_at", "blood_pressure_sys", "bmi", "double('NaN') AS glucose_level", "0D AS cholesterol"
    )
    dim = spark.createDataFrame([(1, 70)], "patient_id long, age int")
    got = risk_escalations(risk_totals(stream), dim).selectExpr("patient_id", "day(landed_at)", "score", "previous_score")
    assert rows(got) == [(1, 2, 70, 50), (1, 4, 70, 45)]
