"""Helpers for reading document tables and joining per-document decisions back to their rows.

A document table has an integer `doc_id`, a `text` column and, where relevant, a `source` column. Unless an
operator states otherwise:

- Null text is treated as empty. A null id or source is treated as a regular value.
- Rows with the same id and text are duplicates of one document, and each gets that document's result.
- Extra columns may have any name. Reports omit them, and rewritten tables preserve them unchanged.
- An empty input produces an empty result with the usual schema.

Words, lines and n-grams are compared by 64-bit hash, with a collision probability of about 1e-19 per pair.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.operators.joins import lookup

DOCUMENT_KEY = ["doc_id", "text_hash"]


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the document corpus from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items (item_id, text) from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def with_document_key(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select the `DOCUMENT_KEY` columns, the text (with nulls replaced by empty strings) and any `extra_cols`."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64(text).alias("text_hash"),
        text.alias("text"),
        *extra_cols,
    )


def join_decisions(
    docs: DataFrame, decisions: DataFrame, how: str = "left", **extra_keys: Column
) -> DataFrame:
    """Join one decision per key to the documents, nesting their columns in the `row` struct to avoid name collisions.

    Decisions grow with the corpus, so they are never broadcast. Small test runs therefore use the production plan.
    """
    keyed_docs = with_document_key(
        docs,
        F.struct("*").alias("row"),
        *[key.alias(name) for name, key in extra_keys.items()],
    )
    return lookup(
        keyed_docs.drop("text"),
        decisions.hint("merge"),
        [*DOCUMENT_KEY, *extra_keys],
        how,
    )


def replace_text(df: DataFrame, condition: Column, new_text: Column) -> DataFrame:
    """Unnest the `row` struct, replacing the text where `condition` is true and updating any `n_chars` column to match."""
    types = {field.name: field.dataType for field in df.schema["row"].dataType}
    row = F.col("row").withField(
        "text", F.coalesce("new_text", F.col("row.text").cast("string"))
    )
    if "n_chars" in types and types["n_chars"].simpleString() in ("int", "bigint"):
        row = row.withField("n_chars", F.coalesce(F.length("new_text"), "row.n_chars"))
    return (
        df.select("row", F.when(condition, new_text).alias("new_text"))
        .select(row.alias("row"))
        .select("row.*")
    )


def remove_lines(df: DataFrame, indices_col: str) -> DataFrame:
    """Unnest the `row` struct, removing the lines listed in the array column `indices_col` (zero-based, ascending)."""
    retained_slices = f"""zip_with(concat(array(-1), {indices_col}), concat({indices_col}, array(size(lines))),
                             (above, below) -> slice(lines, above + 2, below - above - 1))"""
    text = F.expr(
        rf"transform(array(split(row.text, '\n')), lines -> array_join(flatten({retained_slices}), '\n'))[0]"
    )
    return replace_text(df, F.array_size(indices_col) > 0, text)
