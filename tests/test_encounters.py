"""Encounter totals, facility load, billing outliers and fair comparisons, on rows worked out by hand."""

from __future__ import annotations

import datetime as dt
import statistics

import numpy as np
import pytest

from clinmart import jobs
from clinmart.operators.relational import median_by_key
from clinmart.plans import encounters

D = dt.date
NAN = float("nan")


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def diagnosis(spark, data):
    columns = "patient_id long, day string, hospital_name string, diagnosis_code string, treatment_cost double, severity_score double, source_file string"
    return spark.createDataFrame(data, columns).selectExpr(
        "* EXCEPT (day)", "CAST(day AS TIMESTAMP) AS record_date", "'Dr A' AS doctor_name", "1.5D AS recovery_days", "now() AS ingestion_timestamp"
    )


def test_cube_has_all_subtotals(spark):
    found = diagnosis(
        spark,
        [
            (1, "2024-01-31", "North", "A", 10.0, 1.0, "f1"),
            (1, "2024-01-31", "North", "A", 10.0, 1.0, "f2"),  # the same encounter, delivered again
            (1, "2024-01-01", "North", "A", NAN, 3.0, "f1"),
            (2, None, "South", None, 5.0, NAN, "f1"),
        ],
    )
    people = spark.createDataFrame([(1, "Pune")], "patient_id long, city string")
    got = {r.grouped_by: [] for r in encounters.encounter_cube(found, people).collect()}
    assert len(got) == 16
    for r in encounters.encounter_cube(found, people).collect():
        got[r.grouped_by].append(tuple(r)[1:])
    assert got[""] == [(None, None, None, None, 3, 2, 15.0, 2.0)]
    assert sorted(got["month,hospital_name,diagnosis_code,city"], key=str) == [
        (None, "South", None, None, 1, 1, 5.0, None),
        (D(2024, 1, 1), "North", "A", "Pune", 2, 1, 10.0, 2.0),
    ]
    assert sorted(got["diagnosis_code"], key=str) == [(None, None, "A", None, 2, 1, 10.0, 2.0), (None, None, None, None, 1, 1, 5.0, None)]


def test_encounters_get_the_latest_report_by_then(spark):
    found = diagnosis(spark, [(i, day, name, "A", 1.0, 1.0, "f") for i, (day, name) in enumerate(
        [("2024-01-04", "North"), ("2024-01-05", "North"), ("2024-03-01", "North"), ("2024-03-01", "Elsewhere"), (None, "North")]
    )])
    hospitals = spark.createDataFrame(
        [(" h1 ", "2024-01-05", 10.0, 1.0), ("H1", "2024-01-05 10:00", 20.0, NAN), ("H1", "2024-02-01", NAN, 7.0), ("H1", "2024-03-02", 99.0, 9.0), ("H1", "n/a", 5.0, 5.0)],
        "hospital_id string, record_date string, utilization_rate double, avg_wait_time double",
    )
    ids = spark.createDataFrame([("North", "H1"), ("Elsewhere", None)], "hospital_name string, hospital_id string")
    got = encounters.fact_encounters(found, hospitals, ids).select("patient_id", "hospital_id", "report_day", "utilization_rate", "avg_wait_time")
    assert rows(got) == [
        (0, "H1", None, None, None),
        (1, "H1", D(2024, 1, 5), 15.0, 1.0),
        (2, "H1", D(2024, 2, 1), None, 7.0),
        (3, None, None, None, None),
        (4, "H1", None, None, None),
    ]


def test_median_equals_sorting_all_values(spark):
    rng = np.random.default_rng(2)
    values = {"odd": rng.normal(0, 1, 30_001), "even": rng.normal(0, 1, 30_000).round(1), "two": [1.0, 4.0], "one": [3.0], "ties": [2.0] * 50 + [9.0] * 50}
    data = [(k, float(v)) for k, own in values.items() for v in own] + [(None, 1.0), ("none", None), ("one", None)]
    got = median_by_key(spark.createDataFrame(data, "k string, v double"), "k", "v").collect()
    assert {r.k: r.median for r in got} == {k: pytest.approx(statistics.median(map(float, own)), abs=1e-15) for k, own in values.items()}


def test_review_lists_costs_over_twenty_times_the_median(spark):
    costs = [("A", 1.0), ("A", 3.0), ("A", 40.0), ("A", 61.0), ("A", NAN), ("B", 0.0), ("B", 0.0), ("B", 9.0), (None, 1.0), (None, 99.0)]
    found = diagnosis(spark, [(i, "2024-01-01", "North", code, cost, 1.0, "f") for i, (code, cost) in enumerate(costs)] + [(1, "2024-01-01", "North", "A", 3.0, 1.0, "g")])
    assert rows(encounters.billing_review(found)) == []
    got = encounters.billing_review(found, ratio=2.0).select("patient_id", "treatment_cost", "typical_cost")
    assert rows(got) == [(3, 61.0, 21.5)]


def test_readmissions_are_compared_within_age_and_gender(spark):
    found = diagnosis(
        spark,
        [(p, day, name, "A", 1.0, 1.0, "f") for p, day, name in [
            (1, "2024-01-01", "North"), (2, "2024-01-20", "South"), (2, "2024-01-20", "East"), (2, "2024-01-10", "North"),
            (3, "2024-01-31", "North"), (4, "2023-12-31", "North"), (5, "2024-02-01", "North"),
        ]],
    )
    day = D(2024, 1, 31)  # 30 days after 1 January, 31 after 31 December
    outcomes = spark.createDataFrame([(1, day, 0), (1, day, 1), (2, day, 0), (3, day, 1), (4, day, 1), (5, day, 1)], "patient_id long, discharge_date date, readmitted_30d int")
    people = spark.createDataFrame([(1, 70, "Female"), (2, 80, "Female")], "patient_id long, age int, gender string")
    got = encounters.risk_adjusted_readmissions(outcomes, found, people)
    assert rows(got) == [("East", 1, 0, 0.5, 0.0), ("North", 2, 2, 1.5, pytest.approx(4 / 3))]


def test_jobs_agree_on_the_sample(spark, sf001):
    once = encounters.delivered_once(jobs.silver_diagnosis(spark, sf001)).count()
    cube = jobs.encounter_cube(spark, sf001).groupBy("grouped_by").agg({"encounters": "sum"}).collect()
    assert [r[1] for r in cube] == [once] * 16
    assert jobs.fact_encounters(spark, sf001).count() == once
    total = jobs.risk_adjusted_readmissions(spark, sf001).selectExpr("sum(readmissions)", "sum(expected_readmissions)").first()
    assert total[0] == pytest.approx(total[1]) and total[0] > 0
    assert jobs.billing_review(spark, sf001).where("ratio > 20").count() > 0
