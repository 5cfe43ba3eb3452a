"""Shared fixtures: one local Spark session and DuckDB views over the landed tables."""

from __future__ import annotations

import os
import tempfile
import time

import duckdb
import pytest
from pyspark.sql import SparkSession

from clinmart.session import RECOMMENDED_CONF

# Spark hands timestamps to Python in the process time zone; keep it UTC.
os.environ["TZ"] = "UTC"
time.tzset()

LANDED_TABLES = (
    "hospital_info",
    "patient_demographics",
    "patient_diagnosis",
    "lab_results",
    "patient_vitals",
    "patient_outcomes",
    "run_log",
    "landing_csv",
)


def data_root(scale: str) -> str:
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, scale)


@pytest.fixture(scope="session")
def spark():
    builder = SparkSession.builder.master("local[*]").appName("clinmart-tests")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", "8")
    session = builder.getOrCreate()
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="clinmart-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_root("sf0.01")


@pytest.fixture(scope="session")
def duck(sf001):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in LANDED_TABLES:
        path = os.path.join(sf001, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    yield con
    con.close()
