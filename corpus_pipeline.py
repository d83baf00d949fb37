"""Prepares the documents table for training: each stage takes all that the one before has kept.

Toxic documents go, then all but one of each group of near duplicates, then benchmark passages;
what is left is mixed by source and written as token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparecast.llm import jobs
from sparecast.llm.decontaminate import remove_passages
from sparecast.llm.mixing import mix_sources, repeated, word_count
from sparecast.llm.near_duplicates import without_near_duplicates
from sparecast.llm.records import read_token_records, write_token_records
from sparecast.llm.toxicity import fit_toxicity, toxicity
from sparecast.sources.storage import new_work_dir


def _with_length(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.char_length("text").cast("long"))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    model = fit_toxicity(docs, jobs.table(spark, data_dir, "labels"))
    return docs.where(toxicity(F.col("text"), model) < jobs.TOXIC_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return without_near_duplicates(docs)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return _with_length(remove_passages(docs, jobs.table(spark, data_dir, "benchmark")))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """MIX_SHARE times as many words as there are, with the sources in the proportions of their weights."""
    mixed = mix_sources(docs, word_count(F.col("text")), jobs.source_weights(docs), jobs.MIX_SHARE, jobs.MIX_REPEATS)
    return _with_length(repeated(mixed))


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    path = new_work_dir(spark, "corpus-tokens")
    write_token_records(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER), jobs.END_ID)
    return read_token_records(spark, path).withColumnRenamed("id", "doc_id")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", cut_benchmark_passages),
    ("source mix", mix),
    ("token records", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``; every result is stored before the next stage."""
    docs = jobs.table(spark, data_dir, "documents")
    folder = new_work_dir(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
