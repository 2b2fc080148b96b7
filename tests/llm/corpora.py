"""Small synthetic text corpora for the tests."""

import random
import re

from pyspark.sql import DataFrame, SparkSession

from tests.builders import make_df

SCHEMA = "doc_id bigint, text string, source string"

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "text_hash",
        "node",
        "root",
        "size",
        "count",
        "rank",
        "copies",
        "kept",
        "host",
        "lines",
        "numbers",
    ),
    *(
        "spans",
        "shard",
        "hash",
        "slot",
        "new_text",
        "n_words",
        "target",
        "weight",
        "a.b",
    ),
)

_SYLLABLES = [
    "ka",
    "lo",
    "mi",
    "ne",
    "su",
    "tör",
    "ré",
    "ba",
    "xi",
    "do",
    "the",
    "an",
    "ul",
    "pe",
    "ß",
    "qua",
]


def generate_text(rng: random.Random, n_words: int) -> str:
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def make_edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Build rows covering nulls in every column, empty and very long texts, a duplicate row and an ID shared by two texts."""
    rng = random.Random(7)
    texts = [
        None,
        "",
        " \t\n\v\f\r",
        "\n",
        "one",
        "\U0001f3ed İÉ x\x00y\u0085 z",
        "x" * 30_000,
    ]
    rows = [
        (first_id + n, text, "odd")
        for n, text in enumerate([*texts, generate_text(rng, 40_000)])
    ]
    duplicate_rows = [(first_id + 20, generate_text(rng, 70), "odd")] * 2
    duplicate_id_rows = [
        (first_id + 21, generate_text(rng, 60), None) for _ in range(2)
    ]
    return [
        *rows,
        *duplicate_rows,
        *duplicate_id_rows,
        (None, generate_text(rng, 80), None),
        (None, None, None),
        (-5, generate_text(rng, 55), ""),
    ]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame of documents with all `CONFLICTING_COLUMNS` added."""
    return (
        make_df(spark, SCHEMA, rows)
        .selectExpr("*", *[f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMNS])
        .repartition(3)
    )


def check_and_drop_conflicting_columns(docs_df: DataFrame) -> list[tuple]:
    """Assert that `CONFLICTING_COLUMNS` are unchanged and return the rows without them."""
    rows = docs_df.collect()
    assert docs_df.columns == ["doc_id", "text", "source", *CONFLICTING_COLUMNS]
    assert all(row[3:] == CONFLICTING_COLUMNS for row in rows)
    return [row[:3] for row in rows]


def lowered(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def connected(nodes: list, has_edge) -> dict:
    """Map each node to its connected component by brute-force pairwise comparison."""
    components = {node: {node} for node in nodes}
    for index, left in enumerate(nodes):
        for right in nodes[:index]:
            if components[left] is not components[right] and has_edge(left, right):
                merged = components[left] | components[right]
                components |= dict.fromkeys(merged, merged)
    return components
