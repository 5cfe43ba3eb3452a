"""Corpus jobs: each takes (spark, data_dir), reads tables there and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinmart.llm.decontamination import find_contamination
from clinmart.llm.exact_duplicates import exact_duplicates
from clinmart.llm.language_model import score_texts
from clinmart.llm.lexical_search import search_terms
from clinmart.llm.mixing import mix_to_targets, text_form
from clinmart.llm.near_duplicates import near_duplicates
from clinmart.llm.nearest_vectors import nearest_vectors
from clinmart.llm.page_text import page_text
from clinmart.llm.quality import fit_quality, score_quality
from clinmart.llm.repeated_passages import remove_repeated_passages
from clinmart.llm.resampling import resample_to_target
from clinmart.llm.sharding import shard_documents
from clinmart.llm.training_order import write_training_order

#: Powers that flatten the present shares of sources, languages and topics: large values lose, small ones gain.
MIX = {"source": 0.8, "lang": 0.9, "topic": 0.9}


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards whose bytes are near equal."""
    shards = shard_documents(_table(spark, data_dir, "documents"), 24)
    return shards.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's chance in the mix of flattened source, language and topic shares, and whether it is drawn."""
    return mix_to_targets(_table(spark, data_dir, "documents"), text_form(), MIX)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learnt from the labels of two thirds of them."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = fit_quality(docs, labels.where(~held_out))
    return score_quality(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of two-word shingles are at least 80 % alike."""
    return near_duplicates(_table(spark, data_dir, "documents"), shingle_words=2, similarity_percent=80)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the items."""
    return find_contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is left without passages of 35 words that recur, and the digest of what is left."""
    return remove_repeated_passages(_table(spark, data_dir, "documents"), length=35).drop("kept_text")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, by inner product of components in 64ths."""
    rows = _table(spark, data_dir, "embeddings").where("NOT exists(embedding, x -> x IS NULL OR isnan(x) OR abs(x) = double('Infinity'))")
    rows = rows.select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 64)).alias("vector"))
    return nearest_vectors(rows.where("vec_id % 20 = 0"), rows, 20)


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token sequences, written in a permuted training order."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return write_training_order(_table(spark, data_dir, "documents"), ranks)


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language model's log10 probability of every document, learnt from nine tenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    scored = score_texts(_table(spark, data_dir, "documents"), ~held_out)
    return scored.select("doc_id", (~F.col("trained")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = page_text(_table(spark, data_dir, "pages"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def target_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents of 20 words or more, drawn by how much their words resemble the benchmark's."""
    return resample_to_target(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), longest_run=1)


def documents_by_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match the terms of each benchmark item best."""
    return search_terms(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), best=10)


def equal_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the one that stays of all whose texts are equal but for white space."""
    return exact_duplicates(_table(spark, data_dir, "documents"))
