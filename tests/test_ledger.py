"""Trades and charges from tables of several shapes. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from notarium.operators import ledger

ROWS = "doc_id string, names array<string>, cells array<string>"


def test_both_extractors_rows_meet_in_one_ledger_line(spark):
    text = [("a", None, ["C", "WIN M26", "17/06/2026", "3", "1.234,50", "NORMAL", "12,00", "D"])] * 2
    text += [("a", None, ["X", "WIN", "17/06/2026", "3", "1", "N", "1", "D"]), ("a", None, ["C", "short"]), ("a", None, None)]
    layout = [
        ("a", None, [" C ", "WIN M26 ", "17062026", "3", "1234,50", "NORMAL", "12,00", "D"]),
        ("a", None, ["V", None, "31022026", "x", "", "n", "-5", "C"]),
    ]
    found = ledger.trade_ledger(spark.createDataFrame(text, ROWS), spark.createDataFrame(layout, ROWS)).collect()
    assert {tuple(row) for row in found} == {
        ("a", "C", "WIN M26", dt.date(2026, 6, 17), 3, Decimal("1234.50"), "NORMAL", Decimal("12.00"), "D", 2, 1),
        ("a", "V", None, None, None, None, None, Decimal("-5.00"), "C", 0, 1),
    }


def test_charges_of_listed_and_headed_tables(spark):
    rows = [
        ("listed", ["0", "1", "2"], ["1", " Corretagem ", "1.234,56"]),
        ("listed", ["0", "1", "2"], ["2", "Corretagem", "-0,56"]),
        ("listed", ["0", "1", "2"], ["3", "ISS", "12,5"]),
        ("listed", ["0", "1", "2"], ["4", None, "1"]),
        ("headed", ["Corretagem", "Taxa Líquida", "7", ""], ["10", "12.34", "1", "2"]),
        ("headed", ["Corretagem", "Taxa Líquida", "7", ""], [None, "3", "1", "2"]),
        ("empty", None, None),
    ]
    found = {tuple(row) for row in ledger.note_charges(spark.createDataFrame(rows, ROWS)).collect()}
    assert found == {
        ("listed", "corretagem", Decimal("1234.00")),
        ("headed", "corretagem", Decimal("10.00")),
        ("headed", "taxa_liquida", Decimal("3.00")),
    }
