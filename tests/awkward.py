"""Generate a small dataset rich in edge cases. All data, including the corrupt files, is synthetic."""

import random
from datetime import date, datetime, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow.parquet as pq

from tallyloom.sheets.melt import LAYOUT_ROWS
from tests.builders import (
    Grid,
    make_arrow_table,
    make_cell_rows,
    make_csv_bytes,
    make_metadata_entry,
    make_xlsx_bytes,
)

COMPANIES = ["North", "South", "All Locations"]
EDGE_CASE_COMPANIES = [
    *(
        None,
        "",
        "  ",
        "north",
        " North",
        "No\trth",
        "No  rth",
        "all locations",
        "Nrth",
        "Suoth",
        "Far away",
    ),
    *(
        "Süd",
        "Su\u0308d",
        "Ｚed",
        "\U0001f3ed Works",
        'A, "B"',
        "Two\r\nlines",
        "back\\slash",
        "#1",
    ),
]
ACCOUNTS = [40000, 50000, 100000]
EDGE_CASE_ACCOUNTS = [
    None,
    -5,
    0,
    39999,
    100001,
    45000,
    47500,
    60000,
    60001,
    75000,
    2**62,
]
CATEGORIES = ["Premises", "Sales"]
EDGE_CASE_CATEGORIES = [None, "", "premises", "Premises ", "Énergie", "Plant, tools"]
DATES = [
    f"{month:02d}/28/{year}"
    for year in (2023, 2024)
    for month in (1, 2, 3, 4, 7, 11, 12)
]
EDGE_CASE_DATES = [
    *(
        None,
        "",
        "1/5/2024",
        "02/30/2024",
        "02/29/2024",
        "02/29/2023",
        "01/28/2024 ",
        "01/28/2024\n",
        "01/28/24",
    ),
    *(
        "2024-01-28",
        " 2024-01-28 00:00:00",
        "13/01/2024",
        "00/10/2024",
        "01/01/0000",
        "10/10/1582",
        "12/31/9999",
    ),
    "０１/28/2024",
]
COSTS = [10.0, -10.0, 12.5, 11.0, 9.75, 130000.0]
EDGE_CASE_COSTS = [
    None,
    nan,
    inf,
    -inf,
    0.0,
    -0.0,
    1.005,
    -0.125,
    0.004,
    2.675,
    1e-7,
    0.1 + 0.2,
    1e17,
    -999999.995,
    10.001,
]
FILES = [f"book {number}.xlsx" for number in range(8)]
EDGE_CASE_CELLS = [
    *(
        None,
        "N/A",
        "null",
        "N/A ",
        "tbc",
        "12.50",
        "-7",
        "40000.0",
        "50000",
        "1e3",
        "5.",
        " 5",
        "٥",
        "Total",
    ),
    *(
        "(1,234.50)",
        "$1,000-",
        "-$5",
        "12,34",
        "-",
        "(-5)",
        "Totals",
        " x ",
        True,
        datetime(2024, 3, 10, 2, 30),
    ),
    *(0.0, 2024, 50000.5, 1e20, nan, 1.23456789012345e-9),
]
CURRENCIES = ["AAA", "BBB", "CCC"]
EDGE_CASE_ROW_NUMBERS = [None, 0, -1, 1, 1, 3, 6, 6, 2**31 - 1]
EDGE_CASE_PATHS = [
    None,
    "shared.csv",
    "shared.csv",
    "../up.csv",
    "/top.csv",
    "_a/.b:c %2F+[d]*.csv",
    "x=1/ü.csv.gz",
]


class _EdgeCaseRandom(random.Random):
    def mostly(
        self, common_values: list, edge_cases: list, edge_case_rate: float = 0.25
    ) -> object:
        return self.choice(
            edge_cases if self.random() < edge_case_rate else common_values
        )


def write_edge_case_tables(data_dir: Path, seed: int = 1) -> None:
    rng = _EdgeCaseRandom(seed)
    sheets = {
        (f"sheets {n // 2}.xlsx", ("Balances", "P&L ")[n % 2]): _generate_sheet(rng)
        for n in range(40)
    }
    entries = _entries(rng, list(sheets))
    tables = {
        "sheet_cells": [
            row for key, grid in sheets.items() for row in make_cell_rows(*key, grid)
        ],
        "sheet_metadata": entries,
        "workbook_files": _generate_workbooks(sheets),
        "workbook_metadata": [
            *entries,
            make_metadata_entry(901, "cut.xlsx"),
            make_metadata_entry(902, "utf16.csv"),
            make_metadata_entry(903, "empty.xlsx"),
        ],
        "structured_ledger": _generate_structured_ledger(rng),
        "posted_ledger": _generate_posted_ledger(rng),
        "gl_mapping": _generate_mapping(rng),
        "mapping_files": [
            (name, _generate_mapping_csv(rng))
            for name in ("a.csv", "_b c.csv", "d/e:%25.csv", "f.txt")
        ],
        "mapping_edits": _generate_edits(rng),
        "wide_budgets": _generate_budgets(rng),
        "company_tree": _generate_hierarchy(rng),
        "drive_files": [
            (_to_drive_path(path), *file) for path, *file in _generate_workbooks(sheets)
        ],
        "drive_metadata": [
            entry
            | {
                "file_path": _to_drive_path("inbox"),
                "file_name": entry["file_name"] and _to_drive_path(entry["file_name"]),
            }
            for entry in entries
        ],
        "company_currencies": _generate_currencies(_EdgeCaseRandom(seed)),
        "exchange_rates": _generate_exchange_rates(_EdgeCaseRandom(seed)),
    }
    for name, rows in tables.items():
        table = make_arrow_table(name, rng.sample(rows, len(rows)))
        midpoint = table.num_rows // 2
        (data_dir / f"{name}.parquet").mkdir()
        pq.write_table(table[:midpoint], data_dir / f"{name}.parquet" / "first.parquet")
        pq.write_table(
            table[midpoint:], data_dir / f"{name}.parquet" / "second.parquet"
        )


def _generate_sheet(rng: _EdgeCaseRandom) -> Grid:
    width = rng.randint(1, 5)

    def make_row(
        first_cell: object, second_cell: object, common_values: list, edge_cases: list
    ) -> list:
        return [
            first_cell,
            second_cell,
            *(
                rng.mostly(common_values, edge_cases)
                for _ in range(rng.mostly([width], [0, 2, 7], 0.1))
            ),
        ]

    labels = (
        [name for name in EDGE_CASE_COMPANIES if name != ""]
        + [None] * 8
        + EDGE_CASE_CELLS
    )
    grid = [
        make_row(None, "Unit", COMPANIES, labels),
        make_row(
            None, None, [rng.choice(["01/31/2024", datetime(2024, 1, 31)])], labels
        ),
        make_row("Total basis", None, ["MTD", "YTD"], labels),
        make_row("Account", "Name", ["Amount"], labels),
    ]
    for _ in range(rng.randint(0, 12)):
        account = rng.mostly(
            [*ACCOUNTS, "Total costs"], EDGE_CASE_CELLS + EDGE_CASE_ACCOUNTS
        )
        grid += [
            make_row(account, rng.mostly(["Rent"], labels), COSTS, EDGE_CASE_CELLS)
        ] * rng.mostly([1], [2])
    return grid


def _entries(rng: _EdgeCaseRandom, sheets: list[tuple[str, str]]) -> list[dict]:
    sheet_keys = [
        *sheets[2:],
        *sheets[5:15],
        ("absent.xlsx", "Balances"),
        (sheets[0][0], None),
        (None, None),
    ]
    entries = []
    for entry_id, (file_name, sheet_name) in enumerate(sheet_keys, start=1):
        layout_overrides = {
            name: rng.mostly([row], EDGE_CASE_ROW_NUMBERS, 0.12)
            for row, name in enumerate(LAYOUT_ROWS, start=1)
        }
        name_overrides = {
            "first_col_name": rng.mostly(
                ["Account_number"], [None, "account_number", 'No, "x"'], 0.15
            ),
            "second_col_name": rng.mostly(["Account_name"], [None, "Two\nlines"]),
            "output_csv": rng.mostly([f"copies/{entry_id}.csv"], EDGE_CASE_PATHS, 0.5),
        }
        entries.append(
            make_metadata_entry(
                entry_id,
                file_name,
                sheet_name=sheet_name,
                **layout_overrides,
                **name_overrides,
            )
        )
    return entries


def _generate_workbooks(sheets: dict[tuple[str, str], Grid]) -> list[tuple]:
    files = {
        name: make_xlsx_bytes(
            {key[1]: grid for key, grid in sheets.items() if key[0] == name}
        )
        for name, _ in sheets
    }
    files |= {
        "cut.xlsx": files["sheets 1.xlsx"][:900],
        "empty.xlsx": b"",
        "utf16.csv": "a,b".encode("utf-16"),
        "unlisted.csv": make_csv_bytes([["a", "b"]]),
        "notes.txt": b"no workbook",
    }
    return [
        (f"inbox/{name}", datetime(2024, 2, 1), content)
        for name, content in files.items()
    ]


def _to_drive_path(path: str) -> str:
    return (
        path.replace("inbox", ".Büro/y=1/_final")
        .replace("sheets", "_P%2FL 10:30 [1] #")
        .replace(".xlsx", ".XLSM")
    )


def _generate_structured_ledger(rng: _EdgeCaseRandom) -> list[tuple]:
    rows = [
        (
            rng.choice(FILES[2:]),
            rng.mostly(ACCOUNTS, EDGE_CASE_ACCOUNTS),
            rng.mostly(
                ["Rent"],
                [
                    None,
                    " RENT",
                    "Fees",
                    "Café  bar",
                    "cafe\u0301 bar",
                    "Unheard of",
                    "",
                ],
            ),
            rng.mostly(COMPANIES, EDGE_CASE_COMPANIES),
            rng.mostly(DATES, EDGE_CASE_DATES),
            rng.mostly(["MTD", "YTD"], [None, "mtd"], 0.1),
            rng.mostly(COSTS, EDGE_CASE_COSTS),
            datetime(2024, 3, 9) + timedelta(hours=rng.choice([0, 23.99, 26.5, 400])),
        )
        for _ in range(2500)
    ]
    single_row_company = [
        (
            "alone.xlsx",
            50000,
            "Rent",
            "Hermit",
            DATES[0],
            "MTD",
            1.0,
            datetime(2023, 2, 1),
        )
    ]
    out_of_range = [
        (FILES[1], 10000, "Cash", "North", DATES[0], "MTD", 1.0, datetime(2023, 2, 1))
    ]
    duplicate_file_rows = [
        (name, *row[1:])
        for row in rows
        if row[0] == FILES[2]
        for name in ("copy 1.xlsx", "copy 2.xlsx")
    ]
    return (
        rows
        + rows[:100]
        + single_row_company
        + out_of_range
        + duplicate_file_rows[:-31]
    )


def _generate_posted_ledger(rng: _EdgeCaseRandom) -> list[tuple]:
    rows = [
        (
            rng.mostly(ACCOUNTS, EDGE_CASE_ACCOUNTS[1:]),
            rng.mostly(COMPANIES, EDGE_CASE_COMPANIES),
            rng.mostly(CATEGORIES, EDGE_CASE_CATEGORIES),
            rng.mostly(COSTS, EDGE_CASE_COSTS[1:]),
            rng.mostly(DATES, EDGE_CASE_DATES),
            rng.choice([*FILES[:4], "../odd: name.xlsx"]),
        )
        for _ in range(1200)
    ]
    return rows + [row for row in rows if row[-1] == FILES[0]] * 2


def _generate_mapping(rng: _EdgeCaseRandom) -> list[tuple]:
    names = ["Rent", "Fees", "CAFÉ BAR", None]
    accounts = [
        account for account in EDGE_CASE_ACCOUNTS if account not in (45000, 75000)
    ]
    base_rows = [
        (40000, "Rent", "Sales"),
        (40000, "Hire", "Premises"),
        (50000, "Fees", "Sales"),
        (100000, None, None),
    ]
    return base_rows + [
        (rng.choice(accounts), rng.choice(names), rng.choice(EDGE_CASE_CATEGORIES))
        for _ in range(20)
    ]


def _generate_mapping_csv(rng: _EdgeCaseRandom) -> str:
    header = "Account_no,GL_Name,GL_Category"
    accounts = [
        "",
        '""',
        '"7"',
        "007",
        "-1",
        "+1",
        " 1",
        "1.0",
        "9" * 18,
        "9" * 19,
        "٥",
        "#1",
    ]
    texts = [
        "",
        '""',
        " a ",
        '"a, b"',
        '"say ""hi"""',
        '""""',
        '"""a"" b"',
        'a"b',
        '"open',
        '"a" ',
        "a\\",
        "a,b",
        " ",
    ]
    lines = [
        ",".join(
            [
                rng.mostly(["40000"], accounts),
                rng.mostly(["Rent"], texts, 0.6),
                rng.mostly(["Sales"], texts),
            ]
        )
        for _ in range(150)
    ]
    body = rng.sample([*lines, "", " ", header, "1,short"], len(lines) + 4)
    first_line = rng.choice([header, f"\ufeff{header}", "1,looks,good", ""])
    return rng.choice(["\n", "\r\n"]).join([first_line, *body])


def _generate_edits(rng: _EdgeCaseRandom) -> list[tuple]:
    accounts = ACCOUNTS + EDGE_CASE_ACCOUNTS[1:]
    dates = [
        date(2023, 1, 28),
        date(2023, 1, 29),
        date(2023, 7, 1),
        date(2024, 2, 28),
        date(2025, 1, 1),
    ]
    actions = ["set", "set", "drop", "merge", "SET"]
    edits = [
        (
            rng.choice(accounts),
            rng.choice(actions),
            rng.choice([None, *CATEGORIES]),
            rng.choice([None, 1, *accounts]),
        )
        for _ in range(70)
    ]
    chain = [(account, "merge", None, account + 1) for account in range(1, 21)]
    cycles = [
        (account, "merge", None, successor)
        for account, successor in ((30, 31), (31, 32), (32, 31), (33, 33))
    ]
    return [
        (edit_id, *edit, rng.choice(dates))
        for edit_id, edit in enumerate(edits + chain + cycles)
    ]


def _generate_budgets(rng: _EdgeCaseRandom) -> list[tuple]:
    rows = [
        (
            rng.mostly(COMPANIES, EDGE_CASE_COMPANIES),
            rng.mostly(ACCOUNTS, EDGE_CASE_ACCOUNTS),
            rng.choice(["Rent", None]),
            rng.mostly([2023, 2024], [None, 0, 999, 1000, 1900, 9999, 10000]),
            *(rng.mostly(COSTS, EDGE_CASE_COSTS, 0.5) for _ in range(12)),
        )
        for _ in range(60)
    ]
    return rows + rows[:5]


def _generate_hierarchy(rng: _EdgeCaseRandom) -> list[tuple]:
    names = [
        name
        for name in COMPANIES + EDGE_CASE_COMPANIES[:5] + EDGE_CASE_COMPANIES[11:]
        if name is not None
    ]
    random_edges = [
        (
            name,
            rng.mostly(names, [None, "Unlisted parent"]),
            rng.choice([1.0, 0.6, None]),
        )
        for name in names
    ]
    chain = [
        (f"Level {level}", f"Level {level - 1}" if level else "North", 0.9)
        for level in range(20)
    ]
    return [*random_edges, *chain, ("Self", "Self", 1.0)]


def _generate_currencies(rng: _EdgeCaseRandom) -> list[tuple]:
    edge_case_codes = [None, "aaa", "AAA ", "NEVER"]
    rows = [
        (name, *(rng.mostly(CURRENCIES, edge_case_codes) for _ in range(2)))
        for name in EDGE_CASE_COMPANIES[1:12]
    ]
    return [("North", "AAA", "BBB"), ("South", "NEVER", "NEVER"), *rows]


def _generate_exchange_rates(rng: _EdgeCaseRandom) -> list[tuple]:
    months = [
        date(2023, 2, 1),
        date(2023, 2, 15),
        date(2023, 3, 1),
        date(2023, 9, 1),
        date(2024, 4, 1),
    ]
    invalid_rates = [None, 0.0, -1.0, nan, inf]
    return [
        (
            rate_id,
            rng.choice(CURRENCIES),
            rng.choice(months),
            *(rng.mostly([rng.random()], invalid_rates) for _ in "ac"),
        )
        for rate_id in range(25)
    ]
