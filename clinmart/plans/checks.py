"""Data-quality jobs over the landed feeds: rule counts, quarantine, gates and scorecards."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinmart.functions import batch_day, to_id, to_measure, utc_wall_time
from clinmart.operators import quality
from clinmart.operators.quality import NullLimit, Rule
from clinmart.operators.relational import dedup_exact
from clinmart.plans.bronze import BRONZE_RULES

# Required-field rules whose failing rows are quarantined per feed.
QUARANTINE_RULES = {
    "hospital_info": Rule("hospital_id_not_null", "hospital_id IS NOT NULL"),
    "patient_demographics": Rule("patient_id_not_null", "patient_id IS NOT NULL"),
    "patient_diagnosis": Rule("diagnosis_code_not_null", "diagnosis_code IS NOT NULL"),
    "lab_results": Rule("lab_test_name_not_null", "lab_test_name IS NOT NULL"),
    "patient_vitals": Rule("heart_rate_not_null", "heart_rate IS NOT NULL"),
}

# Clinically possible ranges of vital signs, inclusive.
VITAL_BOUNDS = {
    "heart_rate": (30.0, 200.0),
    "blood_pressure_sys": (60.0, 250.0),
    "blood_pressure_dia": (30.0, 150.0),
    "oxygen_level": (50.0, 100.0),
    "body_temp": (30.0, 43.0),
}

# NULL-rate limits on the vitals feed checked before silver is written.
VITALS_NULL_LIMITS = {"blood_pressure_sys": NullLimit(0.05, critical=True)}

# Largest acceptable share of exact duplicate rows in a feed.
DUPLICATE_RATE_LIMIT = 0.05

# Lab columns delivered as text that should be numbers.
LAB_NUMERIC_TEXT = {"platelets": T.DoubleType(), "sodium": T.DoubleType(), "calcium": T.DoubleType()}


# Values of a measure are cut into about this many parts, which are added up apart.
DRIFT_PARTS = 64


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def rule_report(feeds: Mapping[str, DataFrame], rules: Mapping[str, Rule] = BRONZE_RULES) -> DataFrame:
    """Passes and failures of each feed's bronze rule, one row per table and rule."""
    return _union([quality.rule_report(df, [rules[name]], table_name=name) for name, df in feeds.items()])


def bronze_error_logs(feeds: Mapping[str, DataFrame], at: Column) -> dict[str, DataFrame]:
    """Per feed, the rows failing its required-field rule, with lineage and the row as JSON."""
    return {name: quality.error_log(df, [QUARANTINE_RULES[name]], name, at) for name, df in feeds.items()}


def null_out_of_range_vitals(vitals: DataFrame, bounds: Mapping[str, tuple] = VITAL_BOUNDS) -> DataFrame:
    """Every reading kept; impossible vital-sign values (and NaN) set to NULL."""
    return quality.null_out_of_range(vitals, bounds)


def vitals_null_rate_report(vitals: DataFrame, limits: Mapping[str, NullLimit] = VITALS_NULL_LIMITS) -> DataFrame:
    """NULL share of each limited vitals column against its limit."""
    return quality.null_rate_report(vitals, limits)


def vitals_batches(vitals: DataFrame, limit: float = VITALS_NULL_LIMITS["blood_pressure_sys"].max_rate) -> DataFrame:
    """Rows and share of missing systolic pressures per batch day, and whether the batch may be loaded."""
    rate = F.count_if(F.col("blood_pressure_sys").isNull()) / F.count("*")
    batches = vitals.groupBy(batch_day("source_file").alias("batch_day")).agg(F.count("*").alias("landed_rows"), rate.alias("null_sys_rate"))
    return batches.withColumn("admitted", F.col("null_sys_rate") <= limit)


def duplicate_rate_gate(feeds: Mapping[str, DataFrame], max_rate: float = DUPLICATE_RATE_LIMIT) -> DataFrame:
    """Exact duplicate share and repeated patient keys per feed against ``max_rate``."""
    return _union(
        [quality.duplicate_rate_report(df, "patient_id", max_rate, label=name) for name, df in feeds.items()]
    )


def batch_quality_scorecard(vitals: DataFrame, heart_rate_bounds: tuple = VITAL_BOUNDS["heart_rate"]) -> DataFrame:
    """Per delivered vitals file: rows, missing ids and pressures, bad heart rates, duplicates.

    Identical rows are first counted together (one shuffle, combined map-side),
    then the counts are rolled up per file, so duplicates cost nothing extra.
    """
    lo, hi = heart_rate_bounds
    copies = vitals.groupBy(*vitals.columns).agg(F.count(F.lit(1)).alias("_copies"))
    hr = F.col("heart_rate")
    bad_hr = hr.isNotNull() & (F.isnan(hr) | ~hr.between(F.lit(lo), F.lit(hi)))
    n = F.col("_copies")
    per_file = copies.groupBy("source_file").agg(
        F.sum(n).alias("rows"),
        F.sum(F.when(F.col("patient_id").isNull(), n).otherwise(0)).alias("null_patient_ids"),
        F.sum(F.when(F.col("blood_pressure_sys").isNull(), n).otherwise(0)).alias("null_sys"),
        F.sum(F.when(bad_hr, n).otherwise(0)).alias("bad_heart_rate"),
        F.sum(n - 1).alias("duplicate_rows"),
    )
    return per_file.select(
        "source_file",
        batch_day("source_file").alias("batch_day"),
        F.col("rows").cast("long").alias("rows"),
        F.col("null_patient_ids").cast("long").alias("null_patient_ids"),
        (F.col("null_sys") / F.col("rows")).alias("null_sys_rate"),
        F.col("bad_heart_rate").cast("long").alias("bad_heart_rate"),
        F.col("duplicate_rows").cast("long").alias("duplicate_rows"),
    )


def conform_lab(lab: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Lab rows with numbers-as-text converted to DOUBLE, and failures per column."""
    return quality.conform_schema(lab, LAB_NUMERIC_TEXT)


def dedup_ignoring_lineage(bronze_vitals: DataFrame) -> DataFrame:
    """Collapse readings equal in every feed column; keep the smallest source_file's lineage."""
    return dedup_exact(bronze_vitals, ignore=("source_file", "ingestion_timestamp"))


def feed_drift(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """How far each measure's values moved from one month to the next, and how many are missing.

    ``drift`` is the largest difference between the two months' shares of readings up to any
    value: 0 for equal distributions, 1 if they don't overlap. Readings are counted by value
    first. The running totals over the values are then taken in parts, each starting from the
    totals of the parts below it, so no task sorts a whole month.
    """
    values = _union([_measure_values(name, feed) for name, feed in feeds.items()])
    counts = values.groupBy("feed", "measure", "month", "value").agg(F.count("*").alias("n"))
    measure = ["feed", "measure"]
    # One row per measure, with the values that end its parts.
    cuts = counts.groupBy(*measure).agg(F.percentile_approx("value", [i / DRIFT_PARTS for i in range(1, DRIFT_PARTS)]).alias("cuts"))
    valid = counts.where("NOT isnan(value)").join(F.broadcast(cuts), measure)
    valid = valid.withColumn("part", F.size(F.filter("cuts", lambda c: c < F.col("value")))).drop("cuts")

    month = [*measure, "month"]
    totals = counts.groupBy(*month).agg(F.sum("n").alias("rows"), F.coalesce(F.sum(F.when(~F.isnan("value"), F.col("n"))), F.lit(0)).alias("readings"))
    # Each month's counts are compared with the month before (here) and the month after (there).
    here = valid.select(*month, "part", "value", F.col("n").alias("now"), F.lit(0).cast("long").alias("before"))
    there = valid.select(*measure, F.add_months("month", 1).alias("month"), "part", "value", F.lit(0).cast("long").alias("now"), F.col("n").alias("before"))
    both = here.unionByName(there).groupBy(*month, "part", "value").agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
    parts = both.groupBy(*month, "part").agg(F.sum("now").alias("part_now"), F.sum("before").alias("part_before"))
    below = Window.partitionBy(*month).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(*month)
    parts = parts.select(
        *month,
        "part",
        *[F.coalesce(F.sum(f"part_{c}").over(below), F.lit(0)).alias(f"below_{c}") for c in ("now", "before")],
        *[F.sum(f"part_{c}").over(everything).alias(f"all_{c}") for c in ("now", "before")],
    )
    up_to = Window.partitionBy(*month, "part").orderBy("value")
    share = {c: (F.col(f"below_{c}") + F.sum(c).over(up_to)) / F.nullif(F.col(f"all_{c}"), F.lit(0)) for c in ("now", "before")}
    gaps = both.join(parts, [*month, "part"]).withColumn("gap", F.abs(share["now"] - share["before"]))
    drift = gaps.groupBy(*month).agg(F.max("gap").alias("drift"))
    missing = (1 - F.col("readings") / F.col("rows")).alias("missing_rate")
    return totals.join(drift, month, "left").select(*month, "readings", missing, "drift")


def _measure_values(name: str, feed: DataFrame) -> DataFrame:
    """One row per delivered row and measure of a feed; a missing value is NaN."""
    measures = [c for c in feed.columns if c not in ("source_file", "landed_at", "updated_at")][5:]
    text = {c for c, t in feed.dtypes if t == "string"}
    numbers = [F.coalesce(to_measure(c) if c in text else F.col(c).cast("double"), F.lit(float("nan"))).alias(c) for c in measures]
    month = F.trunc(utc_wall_time("landed_at"), "month").alias("month")
    rows = feed.select(month, *numbers).unpivot("month", measures, "measure", "value")
    return rows.withColumn("feed", F.lit(name))


def reconcile_deliveries(feeds: Mapping[str, DataFrame], silver: Mapping[str, DataFrame]) -> DataFrame:
    """What became of each file's rows on their way to silver: every delivered row has one outcome.

    ``silver`` holds the cleaned table of each feed. ``repeated`` rows equal another row of the
    same file after cleaning.
    """
    reports = []
    for name, feed in feeds.items():
        key = "hospital_id" if name == "hospital_info" else "patient_id"
        unreadable = F.lit(False) if key == "hospital_id" else F.col(key).isNotNull() & to_id(key).isNull()
        landed = feed.groupBy("source_file").agg(
            F.count("*").alias("landed"),
            F.count_if(F.col(key).isNull()).alias("missing_key"),
            F.count_if(unreadable).alias("unreadable_key"),
        )
        kept = silver[name].groupBy("source_file").agg(F.count("*").alias("stored"))
        stored = F.coalesce("stored", F.lit(0))
        reports.append(
            landed.join(kept, "source_file", "left").select(
                F.lit(name).alias("feed"),
                "source_file",
                "landed",
                "missing_key",
                "unreadable_key",
                (F.col("landed") - F.col("missing_key") - F.col("unreadable_key") - stored).alias("repeated"),
                stored.alias("stored"),
            )
        )
    return _union(reports)
