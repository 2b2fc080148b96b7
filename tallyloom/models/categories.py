"""Predict categories for uncategorized accounts from their numbers and names."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.mapping.enrich import account_categories
from tallyloom.models.classifier import (
    classify,
    assign_split,
    collect_token_sets,
    train,
)
from tallyloom.sinks.scratch import stage

log = logging.getLogger(__name__)

# Charts of accounts assign each category a number range. Several bucket widths capture ranges of any length.
_BLOCK_WIDTHS = (125, 250, 500, 1000, 4000)


def predict_categories(
    mapping: DataFrame, ledger: DataFrame, model_path: str
) -> DataFrame:
    """Return every account in either table with known_category, split, predicted_category and confidence.

    Uncategorized accounts go in the 'suggest' split. Of the others, numbers divisible by five are held out as
    'test' and the rest form the 'train' split. The model is saved and then reloaded for scoring.
    """
    accounts = stage(
        collect_token_sets(_extract_account_tokens(mapping, ledger), ["account_number"])
        .join(account_categories(mapping), "account_number", "left")
        .withColumnRenamed("gl_category", "known_category")
        .select("*", assign_split("known_category", "account_number"))
    )
    is_trained = train(
        accounts.filter("split = 'train'").withColumnRenamed("known_category", "label"),
        model_path,
    )
    top_prediction = "array_max(arrays_zip(map_values(chances), map_keys(chances)))"
    predictions = stage(
        classify(accounts, model_path if is_trained else None)
        .withColumn(
            "best",
            F.expr(top_prediction).cast(
                "struct<confidence: double, predicted_category: string>"
            ),
        )
        .select(
            "account_number",
            "known_category",
            "split",
            "best.predicted_category",
            "best.confidence",
        )
    )
    log.info("category model: test accuracy %s", compute_category_accuracy(predictions))
    return predictions


def compute_category_accuracy(predictions: DataFrame) -> float | None:
    """Return the fraction of held-out accounts whose category was predicted correctly."""
    return (
        predictions.filter("split = 'test'")
        .selectExpr("avg(int(predicted_category = known_category))")
        .first()[0]
    )


def _extract_account_tokens(mapping: DataFrame, ledger: DataFrame) -> DataFrame:
    names = ledger.select("account_number", "account_name").union(
        mapping.select("account_no", "gl_name")
    )
    words = F.split(F.lower(F.coalesce("account_name", F.lit(""))), r"[^\p{L}\p{M}]+")
    buckets = F.array(
        *[
            F.expr(f"concat('{width}#', account_number DIV {width})")
            for width in _BLOCK_WIDTHS
        ]
    )
    distinct_names = names.filter("account_number IS NOT NULL").distinct()
    return distinct_names.select(
        "account_number", F.explode(F.concat(words, buckets)).alias("token")
    )
