"""Queries that run each corpus operator with production settings over the full tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.llm.decontamination import find_contamination
from tallyloom.llm.documents import read_benchmark, read_documents
from tallyloom.llm.jaccard import find_near_duplicate_groups
from tallyloom.llm.katz import score_documents, train_katz
from tallyloom.llm.line_dedup import remove_duplicate_lines
from tallyloom.llm.mixing import Mix, assign_cyclic_weights, mix_sources
from tallyloom.llm.quality import evaluate_documents
from tallyloom.llm.secret_scan import find_secrets
from tallyloom.llm.sharding import write_shards
from tallyloom.llm.staging import new_output_folder
from tallyloom.llm.token_counts import count_tokens
from tallyloom.llm.token_files import read_token_files, write_token_files
from tallyloom.llm.workers import get_tokenizer_path
from tallyloom.operators.joins import lookup

COUNTING_MODEL = "piece_bpe_32k.model"
ENCODING_TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 4096
WEIGHT_CYCLE = (5, 2, 1)
IS_HELD_OUT = "crc32(string(doc_id)) % 7 <=> 2"


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of each document's words overlap benchmark passages, and which items they match."""
    return find_contamination(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
        "longest_match",
        "bigint(size(spans)) AS n_spans",
    )


def hash_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as shards within the byte limit, then read back each document's shard assignment."""
    shards = write_shards(
        read_documents(spark, data_dir), new_output_folder(spark, "shards")
    )
    assignments = shards.documents.selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        f"{shards.documents.columns[-1]} AS shard",
    )
    return lookup(
        assignments, shards.directory.drop("slot_bits", "slot").distinct(), ["shard"]
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    counts = count_tokens(
        read_documents(spark, data_dir), get_tokenizer_path(COUNTING_MODEL)
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def fuzzy_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document with exact and near duplicates of earlier lines in the corpus removed."""
    length_sql = "bigint(coalesce(length(text), 0))"
    docs = read_documents(spark, data_dir).selectExpr(
        "doc_id", "text", f"{length_sql} AS n_chars_before"
    )
    return remove_duplicate_lines(docs).selectExpr(
        "doc_id", "n_chars_before", f"{length_sql} AS n_chars_after", "text"
    )


def packed_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, then read back each document's offset, length and checksum."""
    return write_and_read_tokens(
        read_documents(spark, data_dir), new_output_folder(spark, "tokens")
    )


def katz_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a bigram model trained on six sevenths of the corpus."""
    docs = read_documents(spark, data_dir)
    model = train_katz(
        docs.filter(f"NOT ({IS_HELD_OUT})"), new_output_folder(spark, "language_model")
    )
    return score_documents(docs, model).selectExpr(
        "doc_id",
        f"{IS_HELD_OUT} AS held_out",
        "n_tokens",
        "n_known",
        f"{model.n_tokens}L AS train_tokens",
        "unigram_score AS base_score",
        "score",
        "pow(10, -score / n_tokens) AS perplexity",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as kind:start:end, with counts and a digest of the pattern-based matches."""

    def format_spans(spans_sql: str) -> str:
        return f"array_join(transform({spans_sql}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    return find_secrets(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        *[
            f"bigint(size(filter(spans, s -> s.kind = '{kind}'))) AS n_{kind}"
            for kind in ("assign", "access", "hex")
        ],
        f"""sha2({format_spans("filter(spans, s -> s.kind != 'random')")}, 256) AS base_sha256""",
        f"{format_spans('spans')} AS spans",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's source target and the number of words it contributes to the mix."""
    return build_weighted_mix(read_documents(spark, data_dir)).draws


def shingle_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group."""
    return find_near_duplicate_groups(read_documents(spark, data_dir)).drop(
        "is_first", "text_hash"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, how much per-source boilerplate is removed, and whether it is kept."""
    evaluated = evaluate_documents(read_documents(spark, data_dir))
    with_counts = evaluated.withColumn(
        "n_removed_lines", F.size("removed_lines").cast("bigint")
    )
    return with_counts.drop("removed_lines", "host", "text_hash")


def build_weighted_mix(docs: DataFrame) -> Mix:
    """Mix the sources using `WEIGHT_CYCLE`, targeting the same total word count as the input."""
    return mix_sources(docs, assign_cyclic_weights(docs, WEIGHT_CYCLE))


def write_and_read_tokens(docs: DataFrame, output_dir: str) -> DataFrame:
    """Write token files and read back doc_id, start, n_tokens and the checksum ids_crc32."""
    write_token_files(docs, output_dir, get_tokenizer_path(ENCODING_TOKENIZER))
    stored = read_token_files(docs.sparkSession, output_dir)
    return stored.selectExpr("doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32")
