"""A pipeline that turns raw documents into sharded training documents.

Each stage takes (spark, docs, data_dir) and returns a DataFrame. ``run`` writes every
stage's result as Parquet in the cluster's shared folder and gives it to the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinmart.llm.decontamination import find_contamination
from clinmart.llm.jobs import MIX
from clinmart.llm.mixing import mix_to_targets, text_form
from clinmart.llm.near_duplicates import near_duplicates
from clinmart.llm.quality import fit_quality, score_quality
from clinmart.llm.sharding import shard_documents
from clinmart.session import new_work_dir


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, fitted on the given labels, scores below one half."""
    model = fit_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    poor = score_quality(docs, model).where("score < 0.5").select("doc_id")
    return docs.join(poor, "doc_id", "left_anti").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    copies = near_duplicates(docs).where("NOT kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    found = find_contamination(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet")).select("doc_id")
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample documents so that sources, languages and topics have their target shares."""
    left_out = mix_to_targets(docs, text_form(), MIX).where("NOT chosen").select("doc_id")
    return docs.join(left_out, "doc_id", "left_anti").select(docs.columns)


def assign_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document's shard and its slot there."""
    return shard_documents(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_copies),
    ("source mix", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir`` and return the last one's result."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = new_work_dir(spark, "corpus_pipeline")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
