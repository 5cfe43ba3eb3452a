"""Lazy wiring of the bronze, silver and gold layers over one folder of landed feeds.

Nothing runs until an action: each property returns a DataFrame plan built
from the layers below it, and Catalyst prunes each report's scans to the
columns it uses. A full refresh (see :mod:`clinmart.plans.refresh`) instead
writes each layer once and reads it back, so reports share stored results.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession

from clinmart.plans import bronze, gold, silver
from clinmart.sources.feeds import read_table


class Layers:
    """All pipeline tables as DataFrames, derived from feeds under ``root``.

    ``at`` is the run time stamped as ``ingestion_timestamp`` on bronze rows.
    """

    def __init__(self, spark: SparkSession, root: str, at: dt.datetime | str | Column | None = None):
        self.spark = spark
        self.root = root
        self.at = at

    def feed(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def bronze_hospital(self) -> DataFrame:
        return bronze.bronze_hospital(self.feed("hospital_info"), self.at)

    @cached_property
    def bronze_demographics(self) -> DataFrame:
        return bronze.bronze_demographics(self.feed("patient_demographics"), self.at)

    @cached_property
    def bronze_diagnosis(self) -> DataFrame:
        return bronze.bronze_diagnosis(self.feed("patient_diagnosis"), self.at)

    @cached_property
    def bronze_lab(self) -> DataFrame:
        return bronze.bronze_lab(self.feed("lab_results"), self.at)

    @cached_property
    def bronze_vitals(self) -> DataFrame:
        return bronze.bronze_vitals(self.feed("patient_vitals"), self.at)

    @cached_property
    def silver_demographics(self) -> DataFrame:
        return silver.silver_demographics(self.bronze_demographics)

    @cached_property
    def silver_hospital(self) -> DataFrame:
        return silver.silver_hospital(self.bronze_hospital)

    @cached_property
    def silver_diagnosis(self) -> DataFrame:
        return silver.silver_diagnosis(self.bronze_diagnosis)

    @cached_property
    def silver_vitals(self) -> DataFrame:
        return silver.silver_vitals(self.bronze_vitals)

    @cached_property
    def silver_lab(self) -> DataFrame:
        return silver.silver_lab(self.bronze_lab)

    @cached_property
    def dim_patient(self) -> DataFrame:
        return gold.dim_patient(self.silver_demographics)

    @cached_property
    def dim_hospital(self) -> DataFrame:
        return gold.dim_hospital(self.silver_hospital)

    @cached_property
    def dim_doctor(self) -> DataFrame:
        return gold.dim_doctor(self.silver_diagnosis)

    @cached_property
    def dim_date(self) -> DataFrame:
        return gold.dim_date(self.silver_demographics)

    @cached_property
    def fact(self) -> DataFrame:
        return gold.fact_patient_health_metrics(
            self.silver_demographics, self.silver_vitals, self.silver_lab, self.silver_diagnosis
        )
