import csv
import io
import json
import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyloom import cli
from tallyloom.plans import queries, sql
from tallyloom.plans.resume import resume_ingest
from tallyloom.sinks.catalog import overwrite
from tallyloom.star.sql import LEDGER_FACT
from tests.builders import (
    make_csv_bytes,
    make_metadata_entry,
    make_df,
    make_trial_balance,
    make_xlsx_bytes,
)
from tests.compare import assert_same_rows, run_sql

GRID = make_trial_balance(
    [39999, "Below", 1],
    [40000, "Rent", 2, "tbc"],
    [100000, "Last", 3],
    [100001, "Above", 4],
)


@pytest.fixture
def inputs(space):
    return [
        space.source(name) for name in ("sheet_metadata", "sheet_cells", "gl_mapping")
    ]


@pytest.fixture
def landing(spark, space, tmp_path):
    # The two malformed files are synthetic.
    files = {
        "sound.xlsx": make_xlsx_bytes(
            {"Balances": GRID, "Blank": make_trial_balance()}
        ),
        "sound.csv": make_csv_bytes(GRID),
        "cut.xlsx": make_xlsx_bytes({"Balances": GRID})[:500],
        "utf16.csv": "a,b".encode("utf-16"),
    }
    (tmp_path / "inbox").mkdir()
    for name, content in files.items():
        (tmp_path / "inbox" / name).write_bytes(content)
    entries = [
        make_metadata_entry(1, "sound.xlsx"),
        make_metadata_entry(
            2, "sound.csv", file_path=str(tmp_path / "inbox"), sheet_name="ignored"
        ),
        make_metadata_entry(3, "sound.xlsx", sheet_name="Blank"),
        make_metadata_entry(4, "sound.xlsx", first_col_name="Account No"),
        make_metadata_entry(5, "sound.xlsx", date_row=99),
        make_metadata_entry(6, "sound.xlsx", sheet_name=None),
        make_metadata_entry(7, "cut.xlsx"),
        make_metadata_entry(8, "utf16.csv"),
        make_metadata_entry(9, "absent.xlsx"),
    ]
    overwrite(make_df(spark, "workbook_metadata", entries), space.table("metadata"))
    return str(tmp_path)


def test_resume_ingest_loads_only_remaining_rows(spark, space, inputs, awkward_dir):
    expected = run_sql(sql.INGESTED_ROWS, awkward_dir)
    [first_batch_count] = resume_ingest(
        spark, *inputs, space.table("ledger"), waves=3, stop_after=1
    )
    assert 0 < first_batch_count == space.read("ledger").count() < expected.num_rows
    assert resume_ingest(spark, *inputs, space.table("ledger")) == [
        expected.num_rows - first_batch_count
    ]
    assert resume_ingest(spark, *inputs, space.table("ledger")) == []
    assert_same_rows(space.read("ledger").drop("entry_id").toArrow(), expected)


@pytest.fixture
def run(space, capsys):
    def run_cli(job, *options):
        cli.main([job, "--database", space.database, *options])
        return json.loads(capsys.readouterr().out)

    return run_cli


def test_cli_runs_ingest_cells_close_and_profile(space, inputs, run):
    options = [
        "--metadata",
        inputs[0],
        "--cells",
        inputs[1],
        "--mapping",
        inputs[2],
        "--copies",
        space.folder("out"),
    ]
    n_rows = run("ingest-cells", *options)["appended"]
    assert run("close", *options) == {
        "control_totals": space.read("control_totals").count()
    }
    assert space.read("control_totals").agg(F.sum("n_rows")).first()[0] == 2 * n_rows
    run(
        "profile",
        "--source",
        space.source("structured_ledger"),
        "--consolidated",
        "Nobody",
    )
    assert space.read("profile").filter("item = 'warning'").count() == 1


def test_cli_ingests_files_and_builds_star_schema(
    space, landing, tmp_path_factory, run
):
    mappings_dir = tmp_path_factory.mktemp("mappings")
    (mappings_dir / "chart.csv").write_text(
        "Account_no,GL_Name,GL_Category\n40000,Rent,Premises\n"
    )
    assert run("load-mapping", "--folder", str(mappings_dir)) == {
        "loaded": 1,
        "quarantined": 0,
    }
    manual_metadata_df = space.read("metadata").withColumns(
        {"reason": F.lit("a note"), "date_row": F.expr("string(date_row)")}
    )
    overwrite(manual_metadata_df.drop("entry_id"), space.table("unnumbered"))
    args = [
        "ingest-files",
        "--metadata",
        space.table("unnumbered"),
        "--mapping",
        space.table("gl_mapping"),
    ]
    args += [
        "--folder",
        landing,
        "--copies",
        space.folder("out"),
        "--accounts",
        "1",
        "40000",
    ]
    assert [run(*args)["appended"], run(*args)["appended"]] == [4, 4]
    counts = run("star", "--source", space.table("enriched_ledger"))
    assert counts == {
        "source": 8,
        "dim_account": 2,
        "dim_company": 1,
        "dim_date": 1,
        "fact_ledger": 8,
    }
