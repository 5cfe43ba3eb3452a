"""Episodes, discharge profiles, comorbidities and the research extract, on rows worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from clinmart.plans import care

D = dt.date
NAN = float("nan")


@pytest.fixture(scope="module")
def feeds(spark):
    diagnosis = spark.createDataFrame(
        [
            (1, "2024-01-01", "North", 100.0, 2.0, "f1"),
            (1, "2024-01-01", "North", 100.0, 2.0, "f2"),  # the same encounter, delivered again
            (1, "2024-01-31", "Unknown", NAN, 4.0, "f1"),
            (1, None, "North", 7.0, 1.0, "f1"),
            (2, "2024-03-01", "South", None, NAN, "f1"),
        ],
        "patient_id long, day string, hospital_name string, treatment_cost double, severity_score double, source_file string",
    ).selectExpr("* EXCEPT (day)", "CAST(day AS TIMESTAMP) AS record_date", "now() AS ingestion_timestamp")
    lab = spark.createDataFrame(
        [(1, "2024-03-02", "South", 5.5, "f"), (1, "2024-03-03", "South", None, "f"), (3, "n/a", "South", 5.5, "f")],
        "patient_id long, record_date string, hospital_name string, test_cost double, source_file string",
    )
    vitals = spark.createDataFrame(
        [(1, "2024-03-03", "East", 70.0, 120.0, 98.0, "f"), (1, "2024-03-03", "East", NAN, 130.0, None, "f"), (1, "2024-04-03", "East", 80.0, None, 96.0, "f")],
        "patient_id long, record_date string, hospital_name string, heart_rate double, blood_pressure_sys double, oxygen_level double, source_file string",
    )
    return diagnosis, lab, vitals


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_a_gap_of_31_days_starts_an_episode(feeds):
    # 1 January and 31 January lie 30 days apart, 31 January and 2 March 31 days, 3 March and 3 April 31 days.
    assert rows(care.care_episodes(*feeds)) == [
        (1, D(2024, 1, 1), D(2024, 1, 31), 2, 0, 0, 1, 100.0),
        (1, D(2024, 3, 2), D(2024, 3, 3), 0, 2, 2, 2, 5.5),
        (1, D(2024, 4, 3), D(2024, 4, 3), 0, 0, 1, 1, 0.0),
        (2, D(2024, 3, 1), D(2024, 3, 1), 1, 0, 0, 1, 0.0),
    ]


def test_a_profile_covers_90_days_up_to_the_discharge(spark, feeds):
    outcomes = spark.createDataFrame(
        [(1, D(2024, 3, 31), 0), (1, D(2024, 3, 31), 1), (1, D(2024, 4, 1), 0), (1, D(2024, 1, 1), 0), (9, D(2024, 1, 1), 0)],
        "patient_id long, discharge_date date, readmitted_30d int",
    )
    # 31 March is 90 days after 1 January, 1 April is 91.
    assert rows(care.discharge_profile(outcomes, feeds[0], feeds[2])) == [
        (1, D(2024, 1, 1), 0, None, 1, 0, 100.0, 2.0, None, None, None),
        (1, D(2024, 3, 31), 1, 90, 2, 2, 100.0, 3.0, 70.0, 125.0, 98.0),
        (1, D(2024, 4, 1), 0, 1, 1, 2, 0.0, 4.0, 70.0, 125.0, 98.0),
        (9, D(2024, 1, 1), 0, None, 0, 0, 0.0, None, None, None, None),
    ]


def test_joined_codes_are_split_and_pairs_appear_once(spark):
    codes = [(1, "B; A"), (1, "A"), (1, ";"), (2, "A;B;C"), (3, "C"), (4, None)]
    diagnosis = spark.createDataFrame(codes, "patient_id long, diagnosis_code string")
    assert rows(care.comorbidity_pairs(diagnosis)) == [
        ("A", "B", 2, 2, 2, 1.5),
        ("A", "C", 1, 2, 2, 0.75),
        ("B", "C", 1, 2, 2, 0.75),
    ]


def test_extract_hides_rare_groups_and_ids(spark):
    people = [(i, 70, "Female", None) for i in range(5)] + [(i, 70, "Male", "Pune") for i in range(5, 9)]
    dim = spark.createDataFrame(people, "patient_id long, age int, gender string, city string")
    fact = dim.selectExpr("patient_id", *[f"CAST(patient_id AS DOUBLE) AS {m}" for m in care.PUBLISHED_MEANS])
    fact = fact.unionByName(fact)
    first, again, other = (care.deidentified_patients(dim, fact, s).collect() for s in ("a", "a", "b"))
    assert first == again
    assert [r.pseudonym for r in first] == sorted({r.pseudonym for r in first})
    assert {(r.age_band, r.gender, r.city) for r in first} == {("65+", "Female", None)}
    assert sorted(r.heart_rate for r in first) == [0.0, 1.0, 2.0, 3.0, 4.0]
    assert not {r.pseudonym for r in first} & {r.pseudonym for r in other}
