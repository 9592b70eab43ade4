"""Document tables, reloads after rule changes, and deletion of loaded files from a job's own copy."""

from __future__ import annotations

import datetime as dt
from notarium.sources.sinks import save_documents


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_saved_documents_replace_only_their_own_rows(spark, out_dir):
    schema, path = "doc_id string, row_no int", f"{out_dir}/rows"
    first = [(f"d{i}", k) for i in range(200) for k in range(2)] + [(None, 0)]
    assert _rows(save_documents(spark.createDataFrame(first, schema), path)) == sorted(first, key=repr)
    reload = spark.createDataFrame([("d1", 7), (None, 1), ("new", 0)], schema)
    expected = sorted([r for r in first if r[0] not in ("d1", None)] + [("d1", 7), (None, 1), ("new", 0)], key=repr)
    for _ in range(2):
        assert _rows(save_documents(reload, path)) == expected


def test_touched_documents_without_rows_have_none_left(spark, out_dir):
    schema, path = "doc_id string, row_no int", f"{out_dir}/rows"
    none = spark.createDataFrame([], schema)
    assert save_documents(none, path).count() == 0
    save_documents(spark.createDataFrame([("a", 0), ("b", 0)], schema), path)
    touched = spark.createDataFrame([("a",), ("c",)], "doc_id string")
    assert _rows(save_documents(none, path, touched)) == [("b", 0)]
