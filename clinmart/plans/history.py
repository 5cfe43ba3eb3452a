"""Batch history of the feeds: archive, patient-table merges, as-of states and changes.

A batch is everything delivered for one batch day (the ``dt=YYYY-MM-DD``
folder of a file's path); its run time is 00:30 UTC on that day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinmart.functions import (
    batch_day,
    cap,
    decode_city,
    normalize_gender,
    round_to_int,
    tidy_text,
    to_id,
)
from clinmart.functions.temporal import utc_wall_time_to_instant
from clinmart.operators.history import audit_changes, newest_per_key
from clinmart.operators.relational import require_not_null, row_in_order
from clinmart.plans.silver import AGE_CAP

# Minutes after midnight UTC at which a batch day's run starts.
BATCH_RUN_MINUTES = 30


def batch_run_time(day: Column) -> Column:
    """Run time of a batch day: 00:30 UTC."""
    wall = F.to_timestamp_ntz(F.concat(day.cast("string"), F.lit(" 00:30:00")))
    return utc_wall_time_to_instant(wall)


def with_batch_lineage(feed: DataFrame) -> DataFrame:
    """Every row of a feed stamped with its batch's run time, id and date."""
    day = batch_day("source_file")
    body = [c for c in feed.columns if c not in ("source_file", "landed_at")]
    rows = feed.select(
        *body,
        batch_run_time(day).alias("ingestion_timestamp"),
        F.col("source_file"),
        F.date_format(day, "yyyy-MM-dd").alias("_batch_id"),
        day.alias("_ingestion_date"),
    )
    return rows


def write_archive(batches: DataFrame, path: str) -> None:
    """Append batches to an archive partitioned by ingestion date and batch id.

    Partitions are overwritten dynamically: a batch written again replaces
    exactly its own partition and leaves every other batch as it was. Rows are
    gathered by batch, and large batches are split over several tasks.
    """
    (
        batches.hint("rebalance", "_ingestion_date", "_batch_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("_ingestion_date", "_batch_id")
        .parquet(path)
    )


def read_archive(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """The archive's rows with the partition columns restored to their types."""
    df = spark.read.option("basePath", path).parquet(path)
    return df.withColumns(
        {"_batch_id": F.col("_batch_id").cast("string"), "_ingestion_date": F.col("_ingestion_date").cast("date")}
    ).select(*columns)


# Order in which delivered demographics records supersede each other: later
# source update first (none counts as oldest), then later arrival, then later batch.
PATIENT_RECORD_ORDER = (
    ("updated_at", False, True),
    ("_landed_at", False, True),
    ("_batch_day", False, True),
    ("source_file", True, True),
)


def patient_records(demographics: DataFrame) -> DataFrame:
    """Delivered demographics rows ready to merge: typed ids, batch lineage kept."""
    day = batch_day("source_file")
    rows = demographics.select(
        to_id("patient_id").alias("patient_id"),
        *[c for c in demographics.columns if c not in ("patient_id", "source_file", "landed_at")],
        batch_run_time(day).alias("ingestion_timestamp"),
        "source_file",
        day.alias("_batch_day"),
        F.col("landed_at").alias("_landed_at"),
    )
    return require_not_null(rows, "patient_id")


def patient_table_as_of(records: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """The merged patient table after every batch up to and including ``as_of``.

    Equal to upserting the batches one by one in day order, where a newer
    record replaces a patient's row and new patients are inserted, but computed
    as one aggregation over all qualifying records.
    """
    rows = records
    if as_of is not None:
        rows = rows.filter(F.col("_batch_day") <= F.lit(str(as_of)).cast("date"))
    return patient_columns(merge_patients(None, rows))


def merge_patients(stored: DataFrame | None, records: DataFrame) -> DataFrame:
    """The patient table after merging ``records``; merging them again changes nothing.

    It keeps each row's batch day and arrival, which decide about later records.
    """
    rows = records if stored is None else stored.unionByName(records)
    return newest_per_key(rows, ["patient_id"], PATIENT_RECORD_ORDER)


def patient_columns(merged: DataFrame) -> DataFrame:
    """A merged patient table without the columns that only serve later merges."""
    return merged.drop("_batch_day", "_landed_at")


def patient_history(records: DataFrame) -> DataFrame:
    """Every version of a patient's cleaned name, gender, city and age, with the batch days it was valid.

    For any batch day, the versions valid on it are the patients of :func:`patient_table_as_of`.
    ``valid_to`` is the day the next version starts, NULL for the current one.
    """
    rows = records.where("_batch_day IS NOT NULL")
    # The best record of each day first: then a patient has one row a day at most.
    daily = rows.groupBy("patient_id", F.col("_batch_day").alias("valid_from")).agg(F.min(row_in_order(rows, ["patient_id"], PATIENT_RECORD_ORDER)).alias("best"))
    days = Window.partitionBy("patient_id").orderBy("valid_from")
    states = daily.withColumn("row", F.min("best").over(days)["_row"])
    values = {
        "patient_name": tidy_text(F.col("row.patient_name")),
        "gender": normalize_gender(F.col("row.gender")),
        "city": decode_city(F.col("row.city")),
        "age": cap(round_to_int(F.col("row.age")), AGE_CAP).cast("int"),
    }
    states = states.select("patient_id", "valid_from", F.struct(*[v.alias(c) for c, v in values.items()]).alias("version"))
    starts = F.lag("valid_from").over(days).isNull() | ~F.col("version").eqNullSafe(F.lag("version").over(days))
    versions = states.withColumn("starts", starts).where("starts")
    return versions.select("patient_id", "valid_from", F.lead("valid_from").over(days).alias("valid_to"), "version.*")


def patient_changes(records: DataFrame, before: dt.date | str, after: dt.date | str) -> DataFrame:
    """Patients inserted, deleted or updated between the table's states at two batch days."""
    return audit_changes(
        patient_table_as_of(records, before),
        patient_table_as_of(records, after),
        keys=["patient_id"],
        ignore=["ingestion_timestamp"],
    )
