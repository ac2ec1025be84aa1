"""Five-stage pipeline that turns raw documents into a packing plan for training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `docs` is the previous stage's output and `sf_dir` is the source table
directory. All stages but the last preserve the input schema. Null texts, missing or duplicate ids and extra columns
are handled as described in `stridelake.llm.corpus`. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stridelake.llm.corpus import read_benchmark, read_documents
from stridelake.llm.decontamination import drop_leaking_documents
from stridelake.llm.line_quality import filter_by_quality
from stridelake.llm.lsh_forest import drop_near_duplicates
from stridelake.llm.packing import pack_documents
from stridelake.llm.suffix_array import drop_repeated_text
from stridelake.llm.tokenizer_files import BYTE_BPE, TokenizerFile
from stridelake.llm.workspace import workspace
from stridelake.sources.scratch import materialize


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate lines and drop documents that are null, short, repetitive or lose too much text."""
    return filter_by_quality(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the smallest id per cluster. Texts with no words form one cluster."""
    return drop_near_duplicates(docs)


def repeated_strings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove every 100-byte substring that also starts earlier in the corpus, dropping documents left empty."""
    return drop_repeated_text(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts never match."""
    return drop_leaking_documents(docs, read_benchmark(spark, sf_dir))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into training sequences, one row per document chunk. Each document has at least an end token."""
    return pack_documents(docs, TokenizerFile.read(BYTE_BPE))


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("repeated_strings", repeated_strings),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result as Parquet for the next stage to read."""
    *filter_stages, (_, final_stage) = STAGES
    with workspace(spark) as work:
        docs = source_docs = read_documents(spark, sf_dir)
        for _, stage in filter_stages:
            previous_docs, docs = docs, work.table(stage(spark, docs, sf_dir))
            if previous_docs is not source_docs:
                work.release(previous_docs)
        return materialize(final_stage(spark, docs, sf_dir))
