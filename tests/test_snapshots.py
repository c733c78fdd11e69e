"""Whole-sheet CSV exports with columns in any order, and the refresh of the stored orders from them.

All sheet rows are made up for the tests.
"""

from __future__ import annotations

import csv
import os

import pytest

from depotlens.operators.cleaning import clean_orders
from depotlens.plans.jobs import read_cleaned_orders
from depotlens.plans.snapshots import refresh_orders_from_csv
from depotlens.sources.schemas import ORDER_ENTRIES_SCHEMA, ORDER_HEADERS, ORDER_TEXT_COLUMNS
from depotlens.sources.sheets import read_orders_csv

ROWS = {
    2: {"date_of_order": "2025-01-05", "total_payment": "100", "comments": 'said "two, please"\nthen left'},
    3: {"date_of_order": "2025-01-06", "total_payment": "200", "customer_name": "  ada  "},
    4: {"date_of_order": "2025-02-01", "total_payment": "300", "order_area": "a\\"},
    5: {"date_of_order": "2025-03-01", "total_payment": "400"},
    6: {"date_of_order": "soon", "total_payment": "400"},
}


def _export(folder, rows, files=2):
    """CSV files of ``rows``, each with another column order; padded and blank headers included."""
    os.makedirs(folder)
    headers = {**ORDER_HEADERS, "sheet_row": "sheet_row"}
    for i in range(files):
        names = list(headers)[7 * i :] + list(headers)[: 7 * i]
        with open(f"{folder}/part {i} 100%.csv", "w", newline="", encoding="utf-8") as out:
            writer = csv.writer(out, lineterminator="\n")
            writer.writerow([f" {n} " for n in names] + [""])
            for number, row in rows.items():
                if number % files == i:
                    cells = {**row, "sheet_row": number}
                    writer.writerow([cells.get(headers[n], "") for n in names] + ["stray"])


@pytest.fixture
def aliases(spark):
    return spark.createDataFrame([], "spelling string, rider string")


def _expected(spark, rows, aliases):
    cells = [(n, *[r.get(c) for c in ORDER_TEXT_COLUMNS]) for n, r in rows.items()]
    return sorted(map(tuple, clean_orders(spark.createDataFrame(cells, ORDER_ENTRIES_SCHEMA), aliases).collect()))


def _files(folder):
    return {
        os.path.join(at, f): os.stat(os.path.join(at, f)).st_mtime_ns
        for at, _, names in os.walk(folder) for f in names if f.startswith("part-")
    }


def test_files_bind_by_their_own_header(spark, tmp_path):
    _export(f"{tmp_path}/export", ROWS, files=3)
    got = {r.sheet_row: r.asDict() for r in read_orders_csv(spark, f"{tmp_path}/export").collect()}
    assert got == {n: {"sheet_row": n, **{c: r.get(c) for c in ORDER_TEXT_COLUMNS}} for n, r in ROWS.items()}


def test_sheet_without_row_numbers_gets_unique_ones(spark, tmp_path):
    for name, text in {"a": "Order ID,Station\n1,X\n2,Y\n", "b": "Station,Order ID\nX,3\n", "empty": ""}.items():
        (tmp_path / f"{name}.csv").write_text(text)
    got = read_orders_csv(spark, str(tmp_path)).collect()
    assert sorted((r.order_id, r.station) for r in got) == [("1", "X"), ("2", "Y"), ("3", "X")]
    assert len({r.sheet_row for r in got}) == 3


def test_refresh_rewrites_only_months_that_changed(spark, tmp_path, aliases):
    path = f"{tmp_path}/orders"
    _export(f"{tmp_path}/first", ROWS)
    assert refresh_orders_from_csv(spark, f"{tmp_path}/first", aliases, path) == [(2025, 1), (2025, 2), (2025, 3)]
    before = _files(path)

    # Row 4 moves to January, row 5 is deleted, row 6 gets a date; January's other rows stay.
    edited = {**ROWS, 4: {**ROWS[4], "date_of_order": "2025-01-31"}, 6: {**ROWS[6], "date_of_order": "2025-04-01"}}
    del edited[5]
    edited[7] = {"date_of_order": "2024-12-31", "total_payment": "1"}
    _export(f"{tmp_path}/second", edited, files=3)
    changed = refresh_orders_from_csv(spark, f"{tmp_path}/second", aliases, path)
    assert changed == [(2024, 12), (2025, 1), (2025, 2), (2025, 3), (2025, 4)]
    assert sorted(map(tuple, read_cleaned_orders(spark, path).collect())) == _expected(spark, edited, aliases)

    # One more edit in April alone, and then the same export again.
    edited[6] = {**edited[6], "total_payment": "401"}
    _export(f"{tmp_path}/third", edited)
    before = _files(path)
    assert refresh_orders_from_csv(spark, f"{tmp_path}/third", aliases, path) == [(2025, 4)]
    after = _files(path)
    assert {f for f in before if "month=4" not in f} == {f for f in after if "month=4" not in f}
    assert all(after[f] == before[f] for f in after if "month=4" not in f)
    assert refresh_orders_from_csv(spark, f"{tmp_path}/third", aliases, path) == []
    assert _files(path) == after
    assert sorted(map(tuple, read_cleaned_orders(spark, path).collect())) == _expected(spark, edited, aliases)
