"""Patients' care over time and across feeds: episodes, discharges, comorbidities and a publishable extract.

Events are first counted per patient and day. A patient who is measured around the clock then
has one row a day like everyone else, so windows over a patient's days stay small.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinmart.functions import text_day, utc_date
from clinmart.plans.analytics import age_band

# A longer gap than this between a patient's events starts a new episode.
EPISODE_GAP_DAYS = 30
# How far back from a discharge its profile looks.
PROFILE_DAYS = 90
# Patients who share age band, gender and city with fewer others than this are not published.
SMALLEST_GROUP = 5
PUBLISHED_MEANS = (
    "heart_rate",
    "blood_pressure_sys",
    "oxygen_level",
    "cholesterol",
    "glucose_level",
    "bmi",
    "severity_score",
    "treatment_cost",
)


def _events(rows: DataFrame, day: Column) -> DataFrame:
    """Cleaned rows with their ``day``; those that only differ in how they were delivered count once."""
    content = rows.drop("ingestion_timestamp", "source_file").distinct()
    return content.withColumn("day", day).where("day IS NOT NULL")


def _number(col: str) -> Column:
    """The value unless it is NaN."""
    return F.when(~F.isnan(col), F.col(col))


def care_episodes(diagnosis: DataFrame, lab: DataFrame, vitals: DataFrame, gap_days: int = EPISODE_GAP_DAYS) -> DataFrame:
    """Each patient's encounters, lab tests and readings, grouped where no two neighbouring days are over ``gap_days`` apart."""
    kinds = {
        "encounters": (_events(diagnosis, utc_date("record_date")), _number("treatment_cost")),
        "lab_tests": (_events(lab, text_day("record_date")), _number("test_cost")),
        "vitals_readings": (_events(vitals, text_day("record_date")), F.lit(None).cast("double")),
    }
    parts = [
        events.groupBy("patient_id", "day", "hospital_name").agg(
            *[(F.count("*") if k == kind else F.lit(0).cast("long")).alias(k) for k in kinds], F.sum(cost).alias("cost")
        )
        for kind, (events, cost) in kinds.items()
    ]
    by_day = Window.partitionBy("patient_id").orderBy("day")
    starts = F.coalesce(F.datediff("day", F.lag("day").over(by_day)) > gap_days, F.lit(True))
    days = reduce(DataFrame.unionByName, parts).withColumn("starts", starts.cast("int"))
    days = days.withColumn("episode", F.sum("starts").over(by_day.rangeBetween(Window.unboundedPreceding, Window.currentRow)))
    return (
        days.groupBy("patient_id", "episode")
        .agg(
            F.min("day").alias("start_day"),
            F.max("day").alias("end_day"),
            *[F.sum(k).alias(k) for k in kinds],
            F.count_distinct(F.when(F.col("hospital_name") != "Unknown", F.col("hospital_name"))).alias("hospitals"),
            F.coalesce(F.sum("cost"), F.lit(0.0)).alias("total_cost"),
        )
        .drop("episode")
    )


def discharge_profile(outcomes: DataFrame, diagnosis: DataFrame, vitals: DataFrame, days: int = PROFILE_DAYS) -> DataFrame:
    """Each discharge with the patient's care in the ``days`` days up to it, and whether a readmission followed."""
    discharges = outcomes.groupBy("patient_id", F.col("discharge_date").alias("day")).agg(F.max("readmitted_30d").alias("readmitted"))
    since = F.datediff("day", F.lag("day").over(Window.partitionBy("patient_id").orderBy("day")))
    discharges = discharges.withColumn("days_since_discharge", since)
    people = outcomes.select("patient_id").distinct()

    def daily(rows: DataFrame, day: Column, count: str, *measures: str) -> DataFrame:
        sums = [f(_number(m)).alias(f"{m}_{s}") for m in measures for f, s in ((F.sum, "sum"), (F.count, "n"))]
        return _events(rows.join(people, "patient_id", "left_semi"), day).groupBy("patient_id", "day").agg(F.count("*").alias(count), *sums)

    encounters = daily(diagnosis, utc_date("record_date"), "encounters", "treatment_cost", "severity_score")
    readings = daily(vitals, text_day("record_date"), "readings", "heart_rate", "blood_pressure_sys", "oxygen_level")
    rows = discharges.unionByName(encounters, True).unionByName(readings, True).withColumn("number", F.unix_date("day"))
    until = Window.partitionBy("patient_id").orderBy("number").rangeBetween(-days, 0)

    def total(col: str) -> Column:
        return F.sum(col).over(until)

    profiled = rows.select(
        "patient_id",
        F.col("day").alias("discharge_date"),
        "readmitted",
        "days_since_discharge",
        F.coalesce(total("encounters"), F.lit(0)).alias("encounters"),
        F.coalesce(total("readings"), F.lit(0)).alias("readings"),
        F.coalesce(total("treatment_cost_sum"), F.lit(0.0)).alias("total_treatment_cost"),
        *[
            (total(f"{m}_sum") / F.nullif(total(f"{m}_n"), F.lit(0))).alias(f"avg_{m}")
            for m in ("severity_score", "heart_rate", "blood_pressure_sys", "oxygen_level")
        ],
    )
    return profiled.where("readmitted IS NOT NULL")


def comorbidity_pairs(diagnosis: DataFrame) -> DataFrame:
    """Diagnoses that patients have together, and how much more often than if they were independent (``lift``)."""
    codes = F.transform(F.split("diagnosis_code", ";"), lambda code: F.trim(code))
    has = diagnosis.select("patient_id", F.explode(codes).alias("code")).where("code != ''").distinct()
    totals = has.groupBy("code").agg(F.count("*").alias("patients"))
    # A patient has few codes, however many encounters.
    pairs = has.withColumnRenamed("code", "code_a").join(has.withColumnRenamed("code", "code_b"), "patient_id").where("code_a < code_b")
    everyone = has.agg(F.count_distinct("patient_id").alias("everyone"))
    counted = pairs.groupBy("code_a", "code_b").agg(F.count("*").alias("patients"))
    for side in ("a", "b"):
        counted = counted.join(totals.select(F.col("code").alias(f"code_{side}"), F.col("patients").alias(f"patients_{side}")), f"code_{side}")
    lift = F.col("patients") * F.col("everyone") / (F.col("patients_a").cast("double") * F.col("patients_b"))
    return counted.join(F.broadcast(everyone)).select("code_a", "code_b", "patients", "patients_a", "patients_b", lift.alias("lift"))


def deidentified_patients(dim_patient: DataFrame, fact: DataFrame, secret: str, smallest_group: int = SMALLEST_GROUP) -> DataFrame:
    """Patients' health data without identities, for research.

    The pseudonym is a keyed hash of the id: the same for the same ``secret``, and not to be
    found from the id without it. Patients whose age band, gender and city together are rarer
    than ``smallest_group`` are left out. Rows are in the order of their pseudonyms.
    """
    inner = F.sha2(F.concat(F.lit(f"{secret}:"), F.col("patient_id").cast("string")), 256)
    people = dim_patient.select("patient_id", age_band("age").alias("age_band"), "gender", "city")
    group = ["age_band", "gender", "city"]
    # Groups are counted before they are joined, as one can hold most patients.
    large = people.groupBy(*group).count().where(F.col("count") >= smallest_group).drop("count")
    same = reduce(lambda a, b: a & b, [people[c].eqNullSafe(large[c]) for c in group])
    # A patient's means are the same on all of their fact rows.
    means = fact.select("patient_id", *PUBLISHED_MEANS).dropDuplicates(["patient_id"])
    pseudonym = F.sha2(F.concat(F.lit(f"{secret}:"), inner), 256).alias("pseudonym")
    return people.join(large, same, "left_semi").join(means, "patient_id").select(pseudonym, *group, *PUBLISHED_MEANS).orderBy("pseudonym")
