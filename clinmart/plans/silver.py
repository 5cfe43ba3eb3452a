"""Silver layer: typed, tidied and exactly deduplicated feeds.

Each function takes a bronze table and rewrites the named columns in place;
columns not named pass through unchanged. Whole-row deduplication counts the
lineage columns, so copies delivered in different files both stay (use
:func:`clinmart.operators.relational.dedup_exact` with ``ignore`` to merge them).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinmart.functions import (
    cap,
    decode_city,
    fix_sign,
    name_or_unknown,
    normalize_gender,
    parse_utc_timestamp,
    round_to_int,
    state_of_city,
    surrogate_key,
    tidy_code,
    tidy_text,
    to_id,
    to_measure,
    uniform_fill,
)
from clinmart.operators.relational import dedup_exact, require_not_null

# Ages above this are recorded as this value.
AGE_CAP = 90
# Facility count columns that become integers with a zero default.
HOSPITAL_COUNTS = ("bed_capacity", "icu_beds", "staff_count")
# Lab measures delivered as text.
LAB_TEXT_MEASURES = ("sodium", "calcium", "platelets")
# Feed columns that carry lineage rather than content.
LINEAGE = ("ingestion_timestamp", "source_file", "landed_at")


def clean_patient_id(df: DataFrame) -> DataFrame:
    """Type ``patient_id`` as BIGINT and drop rows where that fails."""
    return require_not_null(df.withColumn("patient_id", to_id("patient_id")), "patient_id")


def silver_demographics(bronze: DataFrame) -> DataFrame:
    """Typed ids, tidy names, capped age, normalised gender, decoded city and state, parsed dates."""
    df = clean_patient_id(bronze)
    df = df.withColumns(
        {
            "patient_name": tidy_text("patient_name"),
            "age": cap(round_to_int("age"), AGE_CAP),
            "gender": normalize_gender("gender"),
            "city": decode_city("city"),
            "record_date": parse_utc_timestamp("record_date"),
        }
    )
    df = df.withColumn("state", state_of_city("city"))
    return dedup_exact(df)


def silver_hospital(bronze: DataFrame) -> DataFrame:
    """Hashed ids, tidy names, integer counts defaulting to 0, decoded city and state."""
    content = [c for c in bronze.columns if c != "hospital_id" and c not in LINEAGE]
    df = bronze.withColumn("hospital_id", surrogate_key(*content))
    df = df.withColumns(
        {
            "hospital_name": name_or_unknown("hospital_name"),
            **{c: F.coalesce(round_to_int(c), F.lit(0)) for c in HOSPITAL_COUNTS},
            "city": decode_city("city"),
        }
    )
    df = df.withColumn("state", state_of_city("city"))
    return dedup_exact(df)


def silver_diagnosis(bronze: DataFrame) -> DataFrame:
    """Typed ids, defaulted hospital and doctor names, upper-cased codes, parsed dates."""
    df = clean_patient_id(bronze)
    df = df.withColumns(
        {
            "hospital_name": name_or_unknown("hospital_name"),
            "doctor_name": name_or_unknown("doctor_name"),
            "diagnosis_code": tidy_code("diagnosis_code"),
            "record_date": parse_utc_timestamp("record_date"),
        }
    )
    return dedup_exact(df)


def silver_vitals(bronze: DataFrame, bmi: str = "measured") -> DataFrame:
    """Typed ids, defaulted hospital names, sign-corrected heart rate and temperature.

    ``bmi="measured"`` keeps the measured BMI. ``bmi="uniform"`` replaces it after
    deduplication with a repeatable value in 18-30 derived from the row, for
    pipelines that must mask it.
    """
    if bmi not in ("measured", "uniform"):
        raise ValueError("bmi must be 'measured' or 'uniform'")
    df = clean_patient_id(bronze)
    df = df.withColumns(
        {
            "hospital_name": name_or_unknown("hospital_name"),
            "heart_rate": fix_sign("heart_rate"),
            "body_temp": fix_sign("body_temp"),
        }
    )
    df = dedup_exact(df)
    if bmi == "uniform":
        df = df.withColumn("bmi", uniform_fill([c for c in df.columns if c != "bmi"], 18.0, 30.0))
    return df


def silver_lab(bronze: DataFrame) -> DataFrame:
    """Typed ids, defaulted hospital names, tidy test and technician names, numeric measures."""
    df = clean_patient_id(bronze)
    df = df.withColumns(
        {
            "hospital_name": name_or_unknown("hospital_name"),
            "lab_test_name": tidy_text("lab_test_name"),
            "technician_name": tidy_text("technician_name"),
            **{c: to_measure(c) for c in LAB_TEXT_MEASURES},
        }
    )
    return dedup_exact(df)
