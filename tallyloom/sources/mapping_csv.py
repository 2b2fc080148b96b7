"""Account mapping files: CSV with the header Account_no,GL_Name,GL_Category."""

import io
import logging
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.session import run_concurrently, pickle_module_by_value
from tallyloom.sinks.catalog import overwrite
from tallyloom.sinks.scratch import short_lived_stages, stage
from tallyloom.sources.folders import Folder, TaskFileSystem
from tallyloom.sources.listing import list_files
from tallyloom.sources.tables import SCHEMAS

pickle_module_by_value(__name__)

log = logging.getLogger(__name__)

BLOCK_BYTES = 32 * 2**20
HEADER = "Account_no,GL_Name,GL_Category"

_CSV_OPTIONS = {"escape": '"', "emptyValue": "", "nullValue": ""}
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_VALID_LINE_PATTERN = (
    rf'\A(?:[0-9]{{0,18}}|"[0-9]{{0,18}}"),{_FIELD_PATTERN},{_FIELD_PATTERN}\z'
)


def read_mapping(spark: SparkSession, path: str) -> DataFrame:
    """Read a trusted mapping file as account_no, gl_name and gl_category, failing on malformed lines."""
    return spark.read.options(**_CSV_OPTIONS).csv(
        path, SCHEMAS["gl_mapping"], header=True, mode="FAILFAST"
    )


def split_mapping_files(
    spark: SparkSession, folder: str, block_bytes: int = BLOCK_BYTES
) -> tuple[DataFrame, DataFrame]:
    """Return a folder's valid rows (file_name and the three fields) and malformed lines (file_name, raw_text).

    A valid line has three fields, no stray quotes and an account that is empty or up to 18 digits.
    Spark's CSV reader tolerates stray quotes and signs, so lines are validated as raw text before parsing.
    Empty lines and repeated headers are skipped. Case and surrounding whitespace are preserved. All files
    are read regardless of name, and large files are split into blocks that are read in parallel.
    """
    blocks_df = (
        list_files(spark, folder)
        .selectExpr(
            "full_path", f"explode(sequence(0L, size_bytes, {block_bytes:d}L)) AS start"
        )
        .withColumn("end", F.col("start") + block_bytes)
    )
    lines_df = Folder(spark, folder).visit(
        blocks_df, _read_block_lines, "file_name string, raw_text string"
    )
    lines_df = stage(lines_df.filter(~F.col("raw_text").isin("", HEADER)))
    is_valid = F.col("raw_text").rlike(_VALID_LINE_PATTERN)
    fields = F.from_csv("raw_text", SCHEMAS["gl_mapping"], _CSV_OPTIONS)
    valid_df = (
        lines_df.filter(is_valid)
        .select("file_name", fields.alias("fields"))
        .select("file_name", "fields.*")
    )
    return valid_df, lines_df.filter(~is_valid)


def load_mapping_files(
    spark: SparkSession,
    folder: str,
    table: str,
    quarantine_table: str,
    block_bytes: int = BLOCK_BYTES,
) -> dict[str, int]:
    """Overwrite the mapping and quarantine tables from a folder, and return 'loaded' and 'quarantined' counts."""
    with short_lived_stages(spark):
        valid_df, invalid_df = split_mapping_files(spark, folder, block_bytes)
        counts = run_concurrently(
            spark,
            {
                "loaded": lambda: overwrite(valid_df, table),
                "quarantined": lambda: overwrite(invalid_df, quarantine_table),
            },
        )
    log.info("mapping load: %s", counts)
    return counts


def _read_block_lines(
    files: TaskFileSystem, path: str, start: int, end: int
) -> Iterator[tuple[str, str]]:
    """Yield (path, line) for lines starting in the byte range (start, end]. The header at offset 0 is skipped."""
    with io.BufferedReader(files.open(path), 2**18) as stream:
        stream.seek(start)
        offset = start + len(stream.readline())
        while offset <= end and (line := stream.readline()):
            offset += len(line)
            yield path, line.removesuffix(b"\n").removesuffix(b"\r").decode(
                errors="replace"
            )
