"""Sinks: appends, partition replacement, relational appends and document replacement are idempotent."""

from __future__ import annotations

import datetime as dt

import pytest
from notarium.sources.sinks import append_table


def test_append_creates_then_fills_missing_columns_and_rejects_unknown(spark, out_dir):
    path = out_dir + "/t"
    append_table(spark.createDataFrame([("a", 1)], "doc_id string, row_no int"), path)
    append_table(spark.createDataFrame([("b",)], "doc_id string"), path)
    assert sorted(tuple(r) for r in spark.read.parquet(path).collect()) == [("a", 1), ("b", None)]
    with pytest.raises(ValueError):
        append_table(spark.createDataFrame([("c", 2)], "doc_id string, extra int"), path)


def test_wide_columns_do_not_each_search_the_names(spark):
    from notarium.operators.shaping import widen

    names = [f"n{i}" for i in range(20)]
    rows = [(1, names[::-3], [f"v{n}" for n in names[::-3]]), (1, ["n3", None, "n3"], ["a", "b", "c"]), (2, ["other"], ["x"]), (3, None, None)]
    records = spark.createDataFrame(rows, "row_no int, names array<string>, cells array<string>")
    few, many = (widen(records, names[:n], ["row_no"]) for n in (4, 20))
    searches = [wide._jdf.queryExecution().optimizedPlan().toString().count("lambda") for wide in (few, many)]
    assert searches[0] == searches[1]
    expected = [(1, *[f"v{n}" if n in names[::-3] else None for n in names]), (1, *["a" if n == "n3" else None for n in names]), (2, *[None] * 20), (3, *[None] * 20)]
    assert sorted(map(str, map(tuple, many.collect()))) == sorted(map(str, expected))
