"""Tests for the source readers. All test files, including the corrupt ones, are synthetic."""

import io
from collections import Counter
from math import nan

import pandas as pd
import pytest

from tallyloom.sources import queries
from tallyloom.sources.frames import from_pandas
from tallyloom.sources.listing import list_files
from tallyloom.sources.mapping_csv import load_mapping_files, read_mapping
from tests.builders import make_xlsx_bytes
from tests.compare import to_multiset


@pytest.fixture
def landing(tmp_path):
    files = {
        "top.csv": b"a",
        "inbox/_f%2Fg 10:30.CSV": b"a",
        "inbox/50% + more (signed).xlsx": make_xlsx_bytes({"S": [[1.5]]}),
        "inbox/late damage.xlsx": make_xlsx_bytes(
            {"Sound": [["read before the damage"]], "Broken": "<row><c>"}
        ),
        "inbox/late damage.csv": b"sound\n" * 5000 + b"\xff",
        "inbox/empty.xlsx": b"",
        "inbox/notes.txt": b"no workbook",
    }
    (tmp_path / "landing zone" / "inbox").mkdir(parents=True)
    for name, content in files.items():
        (tmp_path / "landing zone" / name).write_bytes(content)
    return str(tmp_path / "landing zone")


def test_directory_tree_exceeding_per_task_limit_is_listed_in_multiple_passes(
    spark, tmp_path
):
    sizes_by_path = {
        f"inbox/.group {group}/{'deep/' * (n % 2)}_{n}": n
        for group in range(5)
        for n in range(4)
    }
    for path, size in sizes_by_path.items():
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_bytes(bytes(size))
    assert to_multiset(list_files(spark, str(tmp_path), entries_per_walk=2)) == Counter(
        sizes_by_path.items()
    )


def test_mapping_file_read_in_blocks_skips_only_header(spark, space, tmp_path):
    lines = [
        "1,the header,by position",
        *(f'{n}," a, b ",' for n in range(2, 500)),
        "x,bad,number",
        '7,stray",quote',
    ]
    (tmp_path / "_n.csv").write_text("\r\n".join(lines))
    counts = load_mapping_files(
        spark, str(tmp_path), space.table("good"), space.table("bad"), block_bytes=37
    )
    assert counts == {"loaded": 498, "quarantined": 2}
    assert to_multiset(space.read("good")) == Counter(
        ("_n.csv", n, " a, b ", None) for n in range(2, 500)
    )
    assert to_multiset(space.read("bad")) == Counter(
        ("_n.csv", line) for line in lines[-2:]
    )


def test_read_mapping_preserves_quoted_commas_and_surrounding_whitespace(
    spark, tmp_path
):
    (tmp_path / "m.csv").write_text(
        'Account_no,GL_Name,GL_Category\n40000,"Rent, ""east""", Premises \n40001,Fees,\n'
    )
    expected = Counter([(40000, 'Rent, "east"', " Premises "), (40001, "Fees", None)])
    assert to_multiset(read_mapping(spark, str(tmp_path / "m.csv"))) == expected


def test_from_pandas_converts_missing_values_to_null(spark):
    rows = [
        (40000.0, "Rent", "North", pd.Timestamp("2024-01-31"), "MTD", 1.5),
        ("Total", nan, None, "1/5/2024", nan, nan),
        (nan, "Fees", "South", pd.NaT, "YTD", "tbc"),
    ]
    assert to_multiset(from_pandas(spark, pd.DataFrame(rows), "by hand")) == Counter(
        [
            ("by hand", 40000, "Rent", "North", "01/31/2024", "MTD", 1.5),
            ("by hand", None, None, None, "1/5/2024", None, None),
            ("by hand", None, "Fees", "South", None, "YTD", None),
        ]
    )
