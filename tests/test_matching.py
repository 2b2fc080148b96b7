"""Check file similarity search and fuzzy name matching against brute-force pairwise comparison."""

import re
import unicodedata
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from tallyloom.audit.queries import near_duplicate_files
from tallyloom.audit.similar_files import find_similar_files
from tallyloom.companies.queries import company_name_matching
from tallyloom.quality.sql import FINITE_LEDGER
from tests.builders import make_df, make_ledger_row
from tests.compare import to_multiset, edit_distance, run_sql


def find_all_similar_pairs(contents):
    name_pairs = combinations(sorted(contents), 2)
    scored_pairs = [
        (a, b, len(contents[a] & contents[b]) / len(contents[a] | contents[b]))
        for a, b in name_pairs
    ]
    return Counter(pair for pair in scored_pairs if pair[2] >= 0.8)


def test_near_duplicate_files_match_brute_force(spark, data_dir):
    records_sql = f"SELECT file_name, account_number, company_name, date_text, metric, cost FROM {FINITE_LEDGER}"
    contents = defaultdict(set)
    for row in run_sql(records_sql, data_dir).to_pylist():
        contents[row.pop("file_name")].add(tuple(row.values()))
    expected = find_all_similar_pairs(contents)
    assert expected and to_multiset(near_duplicate_files(spark, data_dir)) == expected


@pytest.mark.parametrize("array_limit", [39, 1000])
def test_finds_all_exact_and_near_duplicate_file_pairs(spark, array_limit):
    contents = {f"{n} copy": set(range(40)) for n in range(12)} | {
        f"{n} edit": set(range(2, 41)) for n in range(5)
    }
    contents |= {"half": set(range(20)), "other": {100}, "other again": {100}}
    rows = [
        make_ledger_row(file_name=name, company_name=None, cost=cost)
        for name in contents
        for cost in contents[name]
    ]
    actual = find_similar_files(
        make_df(spark, "structured_ledger", rows + rows[:50]), array_limit=array_limit
    )
    assert to_multiset(actual) == find_all_similar_pairs(contents)


def test_company_name_matching_agrees_with_brute_force(spark, data_dir):
    def normalize(name):
        return re.sub(
            r"[ \t\n\v\f\r]+", " ", unicodedata.normalize("NFC", name).lower()
        ).strip(" ")

    known_names = run_sql("SELECT company_name FROM company_tree", data_dir)[
        0
    ].to_pylist()
    name_counts = Counter(
        run_sql("SELECT company_name FROM structured_ledger", data_dir)[0].to_pylist()
    )
    expected = Counter()
    for name in name_counts.keys() - {None, "All Locations", *known_names}:
        distance, match = min(
            (edit_distance(normalize(name), normalize(known)), known)
            for known in known_names
        )
        expected[
            name,
            name_counts[name],
            *((match, distance) if distance <= 2 else (None, None)),
        ] = 1
    assert to_multiset(company_name_matching(spark, data_dir)) == expected
