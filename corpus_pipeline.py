"""From raw documents to training sequences, one stage after the other.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame; all but the
last return the columns of documents.  `run` writes each stage's result as
Parquet below the session's checkpoint directory and reads it again, so a lost
executor costs a task, not the stages before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barwise.plans.storage import new_run_dir, sub_path
from llm.exact_copies import drop_exact_copies
from llm.language_id import fit_language_models, identify_languages
from llm.mixing import training_order
from llm.queries import sequence_index
from llm.shingle_join import one_of_each_group


def known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in one of the labelled languages; texts without letters or far from all of them go."""
    return identify_languages(docs, fit_language_models(docs), docs.columns).where("not rejected").select("row.*")


def distinct_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each text."""
    return drop_exact_copies(docs)


def distinct_contents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return one_of_each_group(spark, docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents in training order, each as often as its source's target asks for."""
    return training_order(docs)


def training_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return sequence_index(spark, docs)


STAGES = [
    ("language", known_languages),
    ("exact copies", distinct_texts),
    ("near copies", distinct_contents),
    ("mix", mixed_sources),
    ("pack", training_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs, folder = spark.read.parquet(f"{tables_dir}/documents.parquet"), new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = sub_path(folder, f"stage-{number}")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
