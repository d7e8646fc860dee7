"""A text corpus made ready for training, stage by stage.

Each stage takes ``(spark, docs, root)``, where ``docs`` is what its predecessor left
and ``root`` the folder of the source tables, and returns a DataFrame. :func:`run`
writes every stage's result as Parquet before the next one reads it. All stages but
the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm.decontamination import uncontaminated
from tally.llm.language_id import in_known_language
from tally.llm.near_dedup import near_duplicates
from tally.llm.source_mix import mixed_documents
from tally.llm.token_files import token_file_documents, write_token_files
from tally.sources.workdir import new_work_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents in which no language can be told."""
    return in_known_language(docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near-duplicates.

    Groups are linked at a similarity of 0.8. Documents without an id are kept; rows
    that share an id go together.
    """
    dropped = near_duplicates(docs, least_percent=80, bands=24, slots=5).where("NOT kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents that repeat ten words of a benchmark item, or a whole item of five to nine.

    Shorter items, such as "yes" or "42", stand in many clean documents and drop none.
    """
    return uncontaminated(docs, spark.read.parquet(f"{root}/benchmark.parquet"), least_words=5)


def mix_to_weights(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeats or shortens sources so that their words stand in the ratio of their weights."""
    return mixed_documents(docs, (3.0, 1.0, 2.0))


def write_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Writes token files; returns where each document's ids stand in them."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_file_documents(write_token_files(docs, tokenizer, end_id=1, separate_words=True)).withColumnRenamed("id", "doc_id")


STAGES = [
    ("language ID", keep_known_languages),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("source mix", mix_to_weights),
    ("token files", write_tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Applies all stages to the ``documents`` table; returns the last one's result."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for _, stage in STAGES:
        folder = new_work_dir(spark, "corpus")
        stage(spark, docs, root).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
