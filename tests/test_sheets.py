import csv
from collections import Counter
from datetime import datetime

import pytest
from tallyloom.sheets.consolidating import (
    build_consolidating_cells,
    write_consolidating_sheets,
)
from tallyloom.sheets.copies import read_csv_copies, write_copies
from tallyloom.sheets.melt import melt_merged_headers, melt_sheets
from tests.builders import (
    make_cell_rows,
    make_metadata_entry,
    make_df,
    make_ledger_row,
    make_trial_balance,
)
from tests.compare import to_multiset


@pytest.fixture
def listed(spark):
    def make_sheet_inputs(grid, **overrides):
        metadata_df = make_df(
            spark, "sheet_metadata", [make_metadata_entry(1, "a.xlsx", **overrides)]
        )
        return metadata_df, make_df(
            spark, "sheet_cells", make_cell_rows("a.xlsx", "Balances", grid)
        )

    return make_sheet_inputs


def read_csv_records(path):
    with path.open(newline="", encoding="utf-8") as csv_file:
        return list(csv.reader(csv_file))


def test_melt_reads_rows_below_block_header_and_attaches_column_labels(listed):
    grid = make_trial_balance(
        [40000, "Rent", 1.5, "-2"], ["Total", None, 1.5], companies=("North", None)
    )
    grid[1][3], grid[2][3], grid[3][2] = datetime(2024, 2, 29, 18), 2024, 99.0
    assert to_multiset(melt_sheets(*listed(grid)).ledger) == Counter(
        [
            (1, "a.xlsx", 40000, "Rent", "North", "01/31/2024", "MTD", 1.5),
            (1, "a.xlsx", 40000, "Rent", None, "02/29/2024", "2024", -2.0),
            (1, "a.xlsx", None, None, "North", "01/31/2024", "MTD", 1.5),
        ]
    )


def test_columns_past_company_header_are_included_only_under_wider_title(listed):
    grid = make_trial_balance([40000, "Rent", 1, 2, 3])
    assert to_multiset(
        melt_sheets(*listed(grid)).ledger, "company_name", "cost"
    ) == Counter([("North", 1), ("South", 2)])
    inputs_with_title = listed(
        [[None] * 4 + ["Title"], *grid],
        company_names_row=2,
        date_row=3,
        metric_row=4,
        data_start_row=5,
    )
    assert to_multiset(
        melt_sheets(*inputs_with_title).ledger, "company_name", "cost"
    ) == Counter([("North", 1), ("South", 2), (None, 3)])


@pytest.mark.parametrize(
    "last_cost, reason, n_rows", [(2, "short_header", 0), ("N/A", None, 1)]
)
def test_short_date_header_fails_sheet_only_if_undated_column_has_value(
    listed, last_cost, reason, n_rows
):
    grid = [
        [None, None, "01/31/2024"],
        [],
        [None, None, "North", "South"],
        [None, None, "MTD", "MTD"],
        ["Account"],
    ]
    layout = {
        "date_row": 1,
        "company_names_row": 3,
        "metric_row": 4,
        "data_start_row": 5,
    }
    melt_result = melt_sheets(*listed([*grid, [40000, "Rent", 1, last_cost]], **layout))
    assert (melt_result.entries.first().reason, melt_result.ledger.count()) == (
        reason,
        n_rows,
    )


def test_merged_headers_are_forward_filled_until_next_populated_cell(listed):
    grid = make_trial_balance(
        [40000, "Rent", 1, 2, 3, 4, 5], companies=(None, "North", None, "N/A", None)
    )
    grid[0][1] = "Unit"
    assert to_multiset(
        melt_merged_headers(*listed(grid)), "cost", "company_name", "was_filled"
    ) == Counter(
        [
            (1, None, False),
            (2, "North", False),
            (3, "North", True),
            (4, None, False),
            (5, None, False),
        ]
    )


def test_csv_copy_is_written_to_output_path_with_configured_header(listed, tmp_path):
    grid = make_trial_balance([10000, ' Cash, "petty"\r\n', 0.1 + 0.2])
    write_copies(
        melt_sheets(*listed(grid, first_col_name="No.", second_col_name="A, B")),
        str(tmp_path),
    )
    assert read_csv_records(tmp_path / "copies" / "1.csv" / "part-00000.csv") == [
        ["No.", "A, B", "Company_name", "Date", "Metric", "Cost"],
        [
            "10000",
            ' Cash, "petty"\r\n',
            "North",
            "01/31/2024",
            "MTD",
            "0.30000000000000004",
        ],
    ]


def test_shorter_csv_copy_replaces_all_old_parts_and_preserves_other_copies(
    spark, listed, tmp_path
):
    def write_copy(n_rows, output_csv):
        grid = make_trial_balance(*[[40000 + n, "Rent", n] for n in range(n_rows)])
        return write_copies(
            melt_sheets(*listed(grid, output_csv=output_csv), staged=True),
            str(tmp_path),
            10,
        )

    assert [write_copy(30, "kept.csv"), write_copy(30, "shrunk.csv")] == [4, 4]
    write_copy(2, "shrunk.csv")
    assert to_multiset(read_csv_copies(spark, str(tmp_path)), "output_csv") == Counter(
        {("kept.csv",): 30, ("shrunk.csv",): 2}
    )


def test_csv_copy_replaces_externally_written_files_and_preserves_nested_copy(
    spark, listed, tmp_path
):
    stale_csv = "a,b,c,d,e,f\n1,Stale,North,,MTD,1\n"
    for path in (
        "_a 10:30.csv/part-00000-abc-c000.csv",
        "_a 10:30.csv/_notes",
        "_a 10:30.csv/inner/part-00000.csv",
    ):
        (tmp_path / path).parent.mkdir(exist_ok=True)
        (tmp_path / path).write_text(stale_csv)
    melt_result = melt_sheets(
        *listed(make_trial_balance([40000, "Rent", 2]), output_csv="_a 10:30.csv"),
        staged=True,
    )
    write_copies(melt_result, str(tmp_path))
    copies = to_multiset(
        read_csv_copies(spark, str(tmp_path)), "output_csv", "account_name"
    )
    assert copies == Counter(
        [("_a 10:30.csv", "Rent"), ("_a 10:30.csv/inner", "Stale")]
    )


def test_regular_file_at_output_path_is_replaced_by_single_file(
    spark, listed, tmp_path
):
    (tmp_path / "old.csv").write_text("written by another tool\n")
    grid = make_trial_balance(*[[40000 + n, "Rent", n] for n in range(30)])
    assert (
        write_copies(
            melt_sheets(*listed(grid, output_csv="old.csv"), staged=True),
            str(tmp_path),
            10,
        )
        == 1
    )
    assert [record[-1] for record in read_csv_records(tmp_path / "old.csv")] == [
        "Cost",
        *(f"{n}.0" for n in range(30)),
    ]
    assert to_multiset(read_csv_copies(spark, str(tmp_path)), "output_csv") == Counter(
        {("old.csv",): 30}
    )


@pytest.mark.parametrize("columns_per_piece", [1, 2, 100])
def test_consolidating_sheet_pivots_to_category_rows_and_company_columns(
    spark, tmp_path, columns_per_piece
):
    rows = [
        make_ledger_row(company_name="Zed, Inc.", gl_category="Sales", cost=-1.005),
        make_ledger_row(company_name="North", gl_category=None),
        make_ledger_row(company_name="North", gl_category=None),
        make_ledger_row(company_name="All Locations", cost=999.0),
    ]
    cells_df = build_consolidating_cells(make_df(spark, "posted_ledger", rows))
    write_consolidating_sheets(cells_df, str(tmp_path), columns_per_piece)
    assert read_csv_records(tmp_path / "january.xlsx.csv") == [
        ["", "North", "Zed, Inc.", "All Locations"],
        ["", "20.00", "", "20.00"],
        ["Sales", "", "-1.01", "-1.01"],
    ]
