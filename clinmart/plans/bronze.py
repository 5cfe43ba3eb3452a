"""Bronze layer: feeds as delivered, with lineage, minus rows failing their key rule.

Values are not trimmed, cast or re-cased here; repeated rows stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from clinmart.operators.quality import Rule, drop_failing
from clinmart.sources.feeds import with_lineage

# Required-key rule of each bronze table, named as in the quality reports.
BRONZE_RULES = {
    "hospital_info": Rule("valid_hospital_id", "hospital_id IS NOT NULL"),
    "patient_demographics": Rule("valid_patient_id", "patient_id IS NOT NULL"),
    "patient_diagnosis": Rule("valid_diagnosis_patient", "patient_id IS NOT NULL"),
    "lab_results": Rule("valid_lab_patient", "patient_id IS NOT NULL"),
    "patient_vitals": Rule("valid_vitals_patient", "patient_id IS NOT NULL"),
}

# Bronze table built from each feed.
BRONZE_TABLES = {
    "hospital_info": "bronze_hospital",
    "patient_demographics": "bronze_demographics",
    "patient_diagnosis": "bronze_diagnosis",
    "lab_results": "bronze_lab",
    "patient_vitals": "bronze_vitals",
}


def ingest(feed: DataFrame, feed_name: str, at=None) -> DataFrame:
    """Stamp lineage on a raw feed and drop rows failing its key rule."""
    return drop_failing(with_lineage(feed, at), [BRONZE_RULES[feed_name]])


def bronze_hospital(feed: DataFrame, at=None) -> DataFrame:
    """Facility reports with a hospital_id."""
    return ingest(feed, "hospital_info", at)


def bronze_demographics(feed: DataFrame, at=None) -> DataFrame:
    """Patient records with a patient_id."""
    return ingest(feed, "patient_demographics", at)


def bronze_diagnosis(feed: DataFrame, at=None) -> DataFrame:
    """Encounters with a patient_id."""
    return ingest(feed, "patient_diagnosis", at)


def bronze_lab(feed: DataFrame, at=None) -> DataFrame:
    """Lab tests with a patient_id."""
    return ingest(feed, "lab_results", at)


def bronze_vitals(feed: DataFrame, at=None) -> DataFrame:
    """Vital-sign readings with a patient_id."""
    return ingest(feed, "patient_vitals", at)
