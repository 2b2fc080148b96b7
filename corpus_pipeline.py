"""Corpus pipeline from raw documents to token files: filter, deduplicate, decontaminate, mix and tokenize.

Every stage takes the session, the previous stage's output and the data directory. All but the last preserve the
input columns. See each operator for how it handles nulls, duplicate rows and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyloom.llm.decontamination import decontaminate
from tallyloom.llm.documents import read_benchmark, read_documents
from tallyloom.llm.jaccard import drop_near_duplicates
from tallyloom.llm.quality import apply_quality_rules
from tallyloom.llm.queries import build_weighted_mix, write_and_read_tokens
from tallyloom.llm.staging import working_tables
from tallyloom.sinks.scratch import get_shared_folder, unique_name


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines, and drop documents that are short, repetitive or mostly boilerplate."""
    return apply_quality_rules(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that overlap the benchmark in `sf_dir`, and drop documents that are mostly contaminated."""
    return decontaminate(docs, read_benchmark(spark, sf_dir))


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to the weighted mix. Each appears zero to three times and keeps its id."""
    return build_weighted_mix(docs).documents


def token_output(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write persistent token files to a new `corpus_tokens_*` in the shared folder, and list their documents."""
    return write_and_read_tokens(
        docs, f"{get_shared_folder(spark)}/{unique_name('corpus_tokens')}"
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("source_mixing", source_mixing),
    ("token_output", token_output),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output as Parquet for the next."""
    return _run_stages(spark, sf_dir, len(STAGES))


def _run_stages(spark: SparkSession, sf_dir: str, n_stages: int) -> DataFrame:
    """Run the first `n_stages` and return the materialized output, cleaning up intermediate and working tables."""
    if n_stages == 0:
        return read_documents(spark, sf_dir)
    _, stage = STAGES[n_stages - 1]
    with working_tables(spark) as materialize:
        return materialize(
            stage(spark, _run_stages(spark, sf_dir, n_stages - 1), sf_dir)
        )
