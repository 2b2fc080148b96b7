"""Detect a sheet's header rows with a classifier trained on the manually maintained metadata.

Each row is classified independently, so the work stays distributed regardless of sheet length.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.models.classifier import (
    classify,
    assign_split,
    collect_token_sets,
    train,
)
from tallyloom.operators.joins import lookup
from tallyloom.session import run_concurrently
from tallyloom.sheets.melt import FIRST_VALUE_COLUMN, LAYOUT_ROWS, SHEET_KEY
from tallyloom.sinks.scratch import stage

log = logging.getLogger(__name__)

# A sheet is classified as a trial balance if its four best rows have at least this mean probability.
MIN_CONFIDENCE = 0.5

# Word shape features: '01/31/2024' becomes '9/9/9', 'MTD' becomes 'A' and 'North Mills, Inc.' becomes 'Aa+'.
_SHAPE_REPLACEMENTS = (
    (r"\p{Lu}+", "A"),
    (r"[\p{L}\p{M}&&[^A]]+", "a"),
    (r"[0-9]+", "9"),
    (r"(?<=\S) [^9]*", "+"),
)


def detect_layouts(cells: DataFrame, entries: DataFrame, model_path: str) -> DataFrame:
    """Return every sheet with its split and four predicted layout rows, all null if it is not a trial balance.

    Sheets without a valid metadata entry go in the 'suggest' split. Those whose first valid entry has an ID
    divisible by five are held out as 'test', and the rest form the 'train' split. The model is saved to `model_path`.
    """
    staged = run_concurrently(
        cells.sparkSession,
        {
            "sheets": lambda: stage(label_sheets(cells, entries)),
            "rows": lambda: stage(
                collect_token_sets(_extract_cell_tokens(cells), [*SHEET_KEY, "row_idx"])
            ),
        },
    )
    sheets = staged["sheets"]
    row_tokens = staged["rows"]
    label_cases = " ".join(f"WHEN layout.{name} THEN '{name}'" for name in LAYOUT_ROWS)
    examples = lookup(row_tokens, sheets.filter("split = 'train'"), SHEET_KEY, "inner")
    is_trained = train(
        examples.withColumn(
            "label", F.expr(f"CASE row_idx {label_cases} ELSE 'other' END")
        ),
        model_path,
    )

    predictions = stage(
        sheets.join(
            _select_layout_rows(
                classify(row_tokens, model_path if is_trained else None)
            ),
            list(SHEET_KEY),
            "left",
        )
    )
    accuracy = (
        predictions.filter("split = 'test'")
        .selectExpr("avg(int(predicted <=> layout))")
        .first()[0]
    )
    log.info("layout model: test accuracy %s", accuracy)
    return predictions.select(*SHEET_KEY, "split", "predicted.*")


def label_sheets(cells: DataFrame, entries: DataFrame) -> DataFrame:
    """Return every sheet with its split and the `layout` of its first entry whose row indices are all in bounds."""
    in_bounds = " AND ".join(f"{name} BETWEEN 1 AND last_row" for name in LAYOUT_ROWS)
    entry_struct = f"struct(entry_id, struct({', '.join(LAYOUT_ROWS)}) AS layout)"
    return (
        cells.groupBy(*SHEET_KEY)
        .agg(F.max("row_idx").alias("last_row"))
        .join(entries, list(SHEET_KEY), "left")
        .groupBy(*SHEET_KEY)
        .agg(F.expr(f"min(IF({in_bounds}, {entry_struct}, NULL)) AS chosen"))
        .select(*SHEET_KEY, assign_split("chosen", "chosen.entry_id"), "chosen.layout")
    )


def _extract_cell_tokens(cells: DataFrame) -> DataFrame:
    """Extract tokens for each cell's kind, word shape and text (single words only), prefixed by column group."""
    shape = F.col("v_str")
    for pattern, replacement in _SHAPE_REPLACEMENTS:
        shape = F.regexp_replace(shape, pattern, replacement)
    word = F.when(F.col("v_str").rlike(r"\A\p{L}+\z"), F.lower("v_str"))
    features = cells.select(
        "*", F.posexplode(F.array("kind", shape, word)).alias("sort", "trait")
    )
    token = F.expr(
        f"concat(least(col_idx, {FIRST_VALUE_COLUMN}), ' ', sort, ' ', trait)"
    )
    return features.select(*SHEET_KEY, "row_idx", token.alias("token"))


def _select_layout_rows(classified: DataFrame) -> DataFrame:
    """Select each sheet's most probable row for each role as `predicted`, breaking ties by lowest row index."""
    best_rows = [
        F.expr(f"max(struct(chances['{name}'] AS chance, -row_idx, row_idx)) AS {name}")
        for name in LAYOUT_ROWS
    ]
    confidence = "({}) / 4".format(" + ".join(f"{name}.chance" for name in LAYOUT_ROWS))
    layout = ", ".join(f"{name}.row_idx AS {name}" for name in LAYOUT_ROWS)
    return (
        classified.groupBy(*SHEET_KEY)
        .agg(*best_rows)
        .selectExpr(
            *SHEET_KEY,
            f"IF({confidence} >= {MIN_CONFIDENCE}, struct({layout}), NULL) AS predicted",
        )
    )
