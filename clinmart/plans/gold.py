"""Gold layer: dimensions and the patient health fact.

Every measure is aggregated to one row per patient *before* any join, so the
fact is a chain of key-to-key left joins and never multiplies vitals, lab and
diagnosis rows against each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinmart.functions import (
    RISK_SCORE_WEIGHTS,
    bmi_band,
    calendar_parts,
    mean_of_parts,
    mean_parts,
    merge_mean_parts,
    weighted_score,
)
from clinmart.operators.relational import attach_summaries, dedup_by_key, mean_by_key, require_not_null

# Per-patient means taken from each cleaned feed.
VITALS_MEASURES = (
    "heart_rate",
    "blood_pressure_sys",
    "blood_pressure_dia",
    "oxygen_level",
    "cholesterol",
    "glucose_level",
    "bmi",
)
DIAGNOSIS_MEASURES = ("severity_score", "risk_probability", "treatment_cost", "recovery_days")
LAB_MEASURES = ("sodium", "calcium", "platelets")

# Column order of the fact table.
FACT_COLUMNS = (
    "patient_id",
    "record_date",
    *VITALS_MEASURES,
    "bmi_category",
    *DIAGNOSIS_MEASURES,
    "risk_score",
    *LAB_MEASURES,
)


def dim_patient(demographics: DataFrame) -> DataFrame:
    """One row per patient: the smallest of its rows by name, gender, city, age (NULLs first)."""
    cols = ["patient_id", "patient_name", "gender", "city", "age"]
    df = require_not_null(demographics.select(*cols), "patient_id")
    return dedup_by_key(df, "patient_id", order=cols[1:])


def dim_hospital(hospital: DataFrame) -> DataFrame:
    """One row per hospital id: the smallest of its rows by the descriptive columns."""
    cols = ["hospital_id", "hospital_name", "city", "state", "bed_capacity", "icu_beds"]
    df = require_not_null(hospital.select(*cols), "hospital_id")
    return dedup_by_key(df, "hospital_id", order=cols[1:])


def dim_doctor(diagnosis: DataFrame) -> DataFrame:
    """Distinct doctor and hospital name pairs with a doctor name (``Unknown`` included)."""
    return require_not_null(diagnosis.select("doctor_name", "hospital_name"), "doctor_name").distinct()


def dim_date(demographics: DataFrame) -> DataFrame:
    """Distinct observed record timestamps with UTC calendar parts; not a continuous calendar."""
    dates = require_not_null(demographics.select("record_date"), "record_date").distinct()
    return dates.withColumns(calendar_parts("record_date"))


def fact_patient_health_metrics(
    demographics: DataFrame, vitals: DataFrame, lab: DataFrame, diagnosis: DataFrame
) -> DataFrame:
    """Each demographics row with its patient's all-time means, a risk score and a BMI band.

    Means skip NULLs (NaN propagates); patients without rows in a feed get NULL
    means. The risk score weighs cholesterol, glucose, BMI, severity and the
    row's age, counting NULL inputs as 0. It is a ranking aid, not a validated
    clinical score.
    """
    return _facts(
        demographics,
        mean_by_key(vitals, "patient_id", VITALS_MEASURES),
        mean_by_key(diagnosis, "patient_id", DIAGNOSIS_MEASURES),
        mean_by_key(lab, "patient_id", LAB_MEASURES),
    )


def _facts(demographics: DataFrame, *means: DataFrame) -> DataFrame:
    base = require_not_null(demographics.select("patient_id", "record_date", "age"), "patient_id")
    joined = attach_summaries(base, "patient_id", *means)
    scored = joined.withColumns(
        {
            "risk_score": weighted_score(RISK_SCORE_WEIGHTS),
            "bmi_category": bmi_band("bmi"),
        }
    )
    return scored.select(*FACT_COLUMNS)


def _totals(rows: DataFrame, measures: tuple[str, ...]) -> DataFrame:
    return rows.groupBy("patient_id").agg(*[mean_parts(m).alias(m) for m in measures])


def vitals_totals(vitals: DataFrame) -> DataFrame:
    """Sums and counts per patient behind the fact's vitals means."""
    return _totals(vitals, VITALS_MEASURES)


def lab_totals(lab: DataFrame) -> DataFrame:
    """Sums and counts per patient behind the fact's lab means."""
    return _totals(lab, LAB_MEASURES)


def diagnosis_totals(diagnosis: DataFrame) -> DataFrame:
    """Sums and counts per patient behind the fact's encounter means."""
    return _totals(diagnosis, DIAGNOSIS_MEASURES)


def merge_totals(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Totals of two sets of rows from the totals of each."""
    measures = [c for c in stored.columns if c != "patient_id"]
    return stored.unionByName(new).groupBy("patient_id").agg(*[merge_mean_parts(m).alias(m) for m in measures])


def fact_from_totals(demographics: DataFrame, vitals: DataFrame, lab: DataFrame, diagnosis: DataFrame) -> DataFrame:
    """:func:`fact_patient_health_metrics` from stored totals instead of all readings, tests and encounters."""
    means = [t.select("patient_id", *[mean_of_parts(m).alias(m) for m in t.columns if m != "patient_id"]) for t in (vitals, diagnosis, lab)]
    return _facts(demographics, *means)
