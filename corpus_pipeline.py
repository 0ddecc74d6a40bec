"""A training corpus from raw documents, in five stages.

Each stage takes (spark, docs, folder) and returns a DataFrame. ``run`` stores
every stage's result, and the next one reads it back, so a lost executor or a
failed stage costs no finished work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.llm.decontaminate import drop_contaminated
from tidewater.llm.mixing import mix_documents
from tidewater.llm.near_duplicates import drop_near_duplicates
from tidewater.llm.quality import keep_good
from tidewater.llm.token_files import encode_documents
from tidewater.session import read_table, run_folder, write_table


def filter_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that break no quality rule."""
    return keep_good(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without an item of the benchmark."""
    return drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sources in their target shares; a document may be taken twice."""
    return mix_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The corpus as token files; one row per document written."""
    return encode_documents(docs)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``; returns the last one's result."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, folder), run_folder(spark, f"corpus-{name}"))
    return docs
