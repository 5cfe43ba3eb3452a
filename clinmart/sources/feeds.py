"""Reading landed feeds and stamping lineage."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The five clinical feeds as delivered, and the other tables that sit beside them.
FEEDS = ("hospital_info", "patient_demographics", "patient_diagnosis", "lab_results", "patient_vitals")
PATIENT_FEEDS = ("patient_demographics", "patient_diagnosis", "lab_results", "patient_vitals")

# Lineage columns every feed carries: the delivered file and when it arrived.
SOURCE_FILE = "source_file"
LANDED_AT = "landed_at"
INGESTION_TIMESTAMP = "ingestion_timestamp"


def table_path(root: str, name: str) -> str:
    """Location of the landed Parquet table ``name`` under ``root`` (any Hadoop URI)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a whole Parquet file or directory; filters and projections push down."""
    return spark.read.parquet(path)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the landed table ``name`` stored under ``root``."""
    return scan_parquet(spark, table_path(root, name))


def run_time(at: dt.datetime | str | Column | None) -> Column:
    """A TIMESTAMP literal for a run time; ``None`` means the current time.

    Naive datetimes and strings are read as UTC.
    """
    if at is None:
        return F.current_timestamp()
    if isinstance(at, Column):
        return at.cast("timestamp")
    if isinstance(at, dt.datetime):
        if at.tzinfo is not None:
            at = at.astimezone(dt.timezone.utc).replace(tzinfo=None)
        at = at.isoformat(sep=" ")
    return F.convert_timezone(F.lit("UTC"), F.current_timezone(), F.lit(str(at)).cast("timestamp_ntz")).cast(
        "timestamp"
    )


def with_lineage(df: DataFrame, at: dt.datetime | str | Column | None = None) -> DataFrame:
    """Drop ``landed_at`` and append ``ingestion_timestamp`` (the run time) and ``source_file``.

    ``source_file`` keeps the delivered file name when the feed carries one;
    otherwise it is taken from the scanned file's metadata.
    """
    if SOURCE_FILE in df.columns:
        source = F.col(SOURCE_FILE)
    else:
        source = F.col("_metadata.file_path")
    body = [c for c in df.columns if c not in (SOURCE_FILE, LANDED_AT)]
    return df.select(*body, run_time(at).alias(INGESTION_TIMESTAMP), source.alias(SOURCE_FILE))
