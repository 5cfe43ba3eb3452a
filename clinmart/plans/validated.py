"""Validated silver: bronze rows filtered by required checks, values never changed.

This is the stricter sibling of :mod:`clinmart.plans.silver`: instead of
repairing values (capping age, fixing signs) it drops rows that fail, and for
demographics keeps each patient's latest record. The two layers deliberately
disagree on such rows; gold reads the repaired silver layer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinmart.operators.relational import filter_if_present, filter_range, has_column, latest_by_key, require_not_null

# Plausible ages, inclusive.
AGE_RANGE = (0, 120)
# Plausible heart rates, inclusive.
HEART_RATE_RANGE = (30, 200)


def validated_hospital(bronze: DataFrame) -> DataFrame:
    """Facility reports with a hospital_id."""
    return require_not_null(bronze, "hospital_id")


def validated_diagnosis(bronze: DataFrame) -> DataFrame:
    """Encounters with a patient_id."""
    return require_not_null(bronze, "patient_id")


def validated_lab(bronze: DataFrame) -> DataFrame:
    """Lab tests with a patient_id."""
    return require_not_null(bronze, "patient_id")


def validated_vitals(bronze: DataFrame) -> DataFrame:
    """Readings with a patient_id and, where the columns exist, a heart rate of 30-200
    and a systolic pressure."""
    df = require_not_null(bronze, "patient_id")
    if has_column(df, "heart_rate"):
        df = filter_range(df, {"heart_rate": HEART_RATE_RANGE})
    return filter_if_present(df, "blood_pressure_sys", F.col("blood_pressure_sys").isNotNull())


def validated_demographics(bronze: DataFrame, order_by: str = "updated_at") -> DataFrame:
    """Records with a patient_id and an age of 0-120, then each patient's latest by ``order_by``.

    Filtering comes first, so an older valid record beats a newer invalid one.
    Without ``order_by`` the smallest record per patient is kept.
    """
    valid = filter_range(require_not_null(bronze, "patient_id"), {"age": AGE_RANGE})
    return latest_by_key(valid, "patient_id", order_by=order_by)
