"""Training corpus: from raw documents to packed sequences.

Four stages, each working on all that the stage before it kept: quality rules
drop repetitive and very short texts, lines recurring all over a source go,
one document of each near-duplicate group stays, and the rest is packed into
sequences. Every stage's result is written as Parquet and read again, so a
stage is planned from real sizes and a lost executor costs one stage at most.

Null and empty texts fail the quality rules, so later stages only meet texts
that line dedup empties; of these near-duplicate removal keeps one. Repeated
rows are judged alike, and one of them stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpulse.llm import boilerplate, queries, repetition, simhash
from gridpulse.session import cut_lineage
from gridpulse.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return repetition.judge(docs).where("kept").select(docs.columns)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    cleaned = boilerplate.drop_site_boilerplate(docs).select(docs.columns)
    return cleaned.withColumn("n_chars", F.length("text").cast("long"))


def near_duplicate_removal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return simhash.deduplicate(docs).select(docs.columns)


def sequence_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return queries.packed_sequences(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near-duplicate removal", near_duplicate_removal),
    ("best-fit packing", sequence_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir))
    return docs
