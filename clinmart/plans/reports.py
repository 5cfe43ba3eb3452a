"""Reports over the patient health fact.

Reports that relate the fact to encounters weight by encounter counts
computed per patient, instead of joining every fact row to every encounter
of the patient; the results are the same means without the row explosion.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinmart.functions import risk_band, round_half_away, stable_mean, utc_date
from clinmart.operators.relational import join_dimension


def _rounded_mean(col: str, alias: str | None = None) -> Column:
    return round_half_away(stable_mean(col), 2).alias(alias or f"avg_{col}")


def gold_bmi_distribution(fact: DataFrame) -> DataFrame:
    """Fact rows and mean risk score per BMI band (a repeated patient counts again)."""
    return fact.groupBy("bmi_category").agg(
        F.count(F.lit(1)).alias("patient_count"),
        stable_mean("risk_score").alias("avg_risk_score"),
    )


def _weighted_by_hospital(fact: DataFrame, pairs: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Means of fact measures over (fact row, pair) combinations, grouped by hospital.

    ``pairs`` holds ``patient_id, hospital_name, weight``: how many times each of
    the patient's fact rows pairs with that hospital. Patients without pairs
    form the NULL hospital with weight 1.
    """
    per_patient = fact.groupBy("patient_id").agg(
        *[F.sum(m).alias(f"s_{m}") for m in measures],
        *[F.count(m).alias(f"c_{m}") for m in measures],
    )
    joined = per_patient.join(pairs, "patient_id", "left").withColumn(
        "weight", F.coalesce(F.col("weight"), F.lit(1))
    )
    # After the per-patient step each (patient, hospital) is one row.
    aggs = [F.count(F.lit(1)).alias("total_patients")]
    for m in measures:
        num = F.sum(F.col(f"s_{m}") * F.col("weight"))
        den = F.sum(F.col(f"c_{m}") * F.col("weight"))
        aggs.append(F.when(den > 0, num / den).alias(f"avg_{m}"))
    return joined.groupBy("hospital_name").agg(*aggs)


_PERFORMANCE_MEASURES = ("risk_score", "recovery_days", "treatment_cost")


def gold_hospital_performance(fact: DataFrame, diagnosis: DataFrame) -> DataFrame:
    """Distinct patients and encounter-weighted means per diagnosing hospital.

    Every fact row counts once per encounter of its patient at the hospital;
    patients without encounters form the NULL group, separate from ``Unknown``.
    """
    return hospital_performance(fact, hospital_visits(diagnosis))


def hospital_visits(diagnosis: DataFrame) -> DataFrame:
    """Encounters of each patient at each hospital, as ``weight``."""
    return diagnosis.groupBy("patient_id", "hospital_name").agg(F.count(F.lit(1)).alias("weight"))


def merge_visits(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Encounters counted in either of two tables of visits."""
    return stored.unionByName(new).groupBy("patient_id", "hospital_name").agg(F.sum("weight").alias("weight"))


def hospital_performance(fact: DataFrame, visits: DataFrame) -> DataFrame:
    """:func:`gold_hospital_performance` from counted encounters."""
    out = _weighted_by_hospital(fact, visits, _PERFORMANCE_MEASURES)
    return out.select(
        "hospital_name", "total_patients", "avg_risk_score", "avg_recovery_days", "avg_treatment_cost"
    )


def hospital_performance_distinct(fact: DataFrame, diagnosis: DataFrame) -> DataFrame:
    """As :func:`gold_hospital_performance`, with each patient counted once per hospital."""
    pairs = diagnosis.select("patient_id", "hospital_name").distinct().withColumn("weight", F.lit(1))
    out = _weighted_by_hospital(fact, pairs, _PERFORMANCE_MEASURES)
    return out.select(
        "hospital_name", "total_patients", "avg_risk_score", "avg_recovery_days", "avg_treatment_cost"
    )


def gold_patient_health_summary(fact: DataFrame) -> DataFrame:
    """Exactly one row: distinct patients and overall vitals and risk means."""
    return fact.agg(
        F.count_distinct("patient_id").alias("total_patients"),
        stable_mean("heart_rate").alias("avg_heart_rate"),
        stable_mean("cholesterol").alias("avg_cholesterol"),
        stable_mean("glucose_level").alias("avg_glucose"),
        stable_mean("bmi").alias("avg_bmi"),
        stable_mean("risk_score").alias("avg_risk_score"),
    )


def gold_risk_distribution(fact: DataFrame) -> DataFrame:
    """Fact rows and mean treatment cost per risk band."""
    return (
        fact.withColumn("risk_category", risk_band("risk_score"))
        .groupBy("risk_category")
        .agg(
            F.count(F.lit(1)).alias("patient_count"),
            stable_mean("treatment_cost").alias("avg_treatment_cost"),
        )
    )


def metric_health_by_city(fact: DataFrame, dim_patient: DataFrame) -> DataFrame:
    """Distinct patients and rounded means per patient city (from the patient dimension)."""
    joined = join_dimension(fact, dim_patient.select("patient_id", "city"), "patient_id")
    return joined.groupBy("city").agg(
        F.count_distinct("patient_id").alias("total_patients"),
        _rounded_mean("risk_score"),
        _rounded_mean("treatment_cost"),
        _rounded_mean("recovery_days"),
        _rounded_mean("severity_score"),
    )


def metric_bmi_profile_analysis(fact: DataFrame) -> DataFrame:
    """Distinct patients and rounded vitals and risk means per BMI band."""
    return fact.groupBy("bmi_category").agg(
        F.count_distinct("patient_id").alias("total_patients"),
        _rounded_mean("cholesterol"),
        _rounded_mean("glucose_level"),
        _rounded_mean("blood_pressure_sys", "avg_bp_sys"),
        _rounded_mean("blood_pressure_dia", "avg_bp_dia"),
        _rounded_mean("risk_score"),
        _rounded_mean("bmi"),
    )


def _daily_aggs() -> list[Column]:
    return [
        F.count("patient_id").alias("total_records"),
        F.count_distinct("patient_id").alias("unique_patients"),
        _rounded_mean("oxygen_level"),
        _rounded_mean("heart_rate"),
        _rounded_mean("severity_score"),
    ]


def metric_daily_health_trends(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Records, distinct patients and rounded means per record timestamp, in date order.

    Groups by the full timestamp as recorded; see :func:`daily_trends_by_day`
    for calendar days.
    """
    joined = join_dimension(fact, dim_date.select("record_date", "year", "month"), "record_date")
    return joined.groupBy("record_date", "year", "month").agg(*_daily_aggs()).orderBy("record_date")


def daily_trends_by_day(fact: DataFrame) -> DataFrame:
    """The daily trends report with record timestamps truncated to their UTC day."""
    days = fact.withColumn("record_date", utc_date("record_date")).filter(F.col("record_date").isNotNull())
    days = days.withColumns({"year": F.year("record_date"), "month": F.month("record_date")})
    return days.groupBy("record_date", "year", "month").agg(*_daily_aggs()).orderBy("record_date")
