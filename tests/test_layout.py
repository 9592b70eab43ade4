"""Layout operators on small hand-built pages, checked against direct Python computations."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from notarium.operators import layout, rules, shaping
from notarium.plans import layout_jobs

WORDS = "doc_id string, page_no int, word_no int, x0 double, y0 double, x1 double, y1 double, text string"
RULES = ("rule string, name string, region string, area_no int, table_area string, columns string, flavor string, "
         "pages string, region_flavor string, region_pages string, strip_text string, fix boolean, sanitize boolean, "
         "password string")


def word(doc, page, no, x, y, text, width=None):
    w = width if width is not None else 3.6 * len(text)
    return (doc, page, no, float(x), float(y), float(x) + w, float(y) + 6.0, text)


def frag(spark, rows):
    df = spark.createDataFrame(rows, WORDS)
    return df.selectExpr("*", "'r' as rule", "'main' as region", "0 as area_no")


def test_cluster_rows_tolerance_and_repeats(spark):
    rows = [
        word("d", 1, 0, 10, 100.0, "a"), word("d", 1, 1, 30, 98.0, "b"),   # 2.0 below: same row
        word("d", 1, 2, 10, 95.9, "c"),                                     # 2.1 below: new row
        word("d", 1, 2, 10, 95.9, "c"),                                     # exact repeat
        word("d", 1, 3, 50, 90.0, "e"),
    ]
    got = {(r.word_no, r.row_no) for r in layout.cluster_rows(frag(spark, rows)).collect()}
    assert got == {(0, 0), (1, 0), (2, 1), (3, 2)}


def test_columns_and_grid(spark):
    rows = [word("d", 1, 0, 12, 100, "x"), word("d", 1, 1, 5, 100, "lead"), word("d", 1, 2, 40, 100, "y"),
            word("d", 1, 3, 20, 100, "z")]
    df = layout.cluster_rows(frag(spark, rows)).selectExpr("*", "array(30.0D, 10.0D, 60.0D) as separators")
    cols = {r.word_no: r.col_no for r in layout.assign_columns(df).collect()}
    # centres: lead 12.2 -> 1, x 13.8 -> 1, z 21.8 -> 1, y 41.8 -> 2 (order of separators is irrelevant)
    assert cols == {0: 1, 1: 1, 2: 2, 3: 1}
    grid = layout.build_grid(layout.assign_columns(df)).collect()[0]
    assert grid.cells == ["", "lead x z", "y", ""]


def test_strip_chars_shipped_characters(spark):
    df = spark.createDataFrame([(["1.234,56", "02/05/2024", "Quantidade", ""], "./n")], "cells array<string>, strip_text string")
    assert layout.strip_chars(df).collect()[0].cells == ["1234,56", "02052024", "Quatidade", ""]


def grid_rows(spark, rows, fix=True):
    return spark.createDataFrame(
        [("d", "main", p, 0, r, cells, fix) for p, r, cells in rows],
        "doc_id string, region string, page_no int, area_no int, row_no int, cells array<string>, fix boolean",
    )


def test_promote_and_drop_leading_column(spark):
    g = grid_rows(spark, [(1, 0, ["", "A", "", "B"]), (1, 1, ["g", "1", "h", "2"]), (2, 0, ["only", "row"])])
    dropped = shaping.drop_leading_column(shaping.promote_header(g))
    got = {(r.page_no, r.row_no): (r.promoted, r.names, r.cells) for r in dropped.collect()}
    assert got == {(1, 1): (True, ["A", "B"], ["1", "2"]), (2, 0): (False, ["0", "1"], ["only", "row"])}


def test_promote_respects_flag(spark):
    g = grid_rows(spark, [(1, 0, ["a"]), (1, 1, ["b"])], fix=False)
    assert {r.row_no for r in shaping.promote_header(g).collect()} == {0, 1}


def test_union_fragments_aligns_by_name(spark):
    rows = spark.createDataFrame(
        [("d", "main", 1, 0, 1, ["A", "B"], ["1", "2"]), ("d", "main", 2, 0, 1, ["B", "C"], ["3", "4"]),
         ("d", "main", 2, 0, 2, ["B", "C"], ["3", "4"])],
        "doc_id string, region string, page_no int, area_no int, row_no int, names array<string>, cells array<string>",
    )
    got = sorted((r.page_no, r.row_no, tuple(r.names), tuple(r.cells)) for r in shaping.union_fragments(rows).collect())
    assert got == [(1, 1, ("A", "B", "C"), ("1", "2", None)), (2, 1, ("A", "B", "C"), (None, "3", "4")),
                   (2, 2, ("A", "B", "C"), (None, "3", "4"))]


def test_headers_first_and_per_page(spark):
    schema = "doc_id string, region string, page_no int, area_no int, row_no int, names array<string>, cells array<string>"
    body = spark.createDataFrame([("d", "main", 1, 0, 1, ["v"], ["1"]), ("d", "main", 2, 0, 1, ["v"], ["2"]),
                                  ("e", "main", 1, 0, 1, ["v"], ["3"])], schema)
    head = spark.createDataFrame([("d", "header", 2, 0, 1, ["n"], ["p2"]), ("d", "header", 1, 0, 1, ["n"], ["p1"])], schema)
    first = {r.doc_id: r.cells for r in shaping.first_header_row(head).collect()}
    assert first == {"d": ["p1"]}
    attached = {(r.doc_id, r.page_no): r.cells for r in shaping.attach_header(body, shaping.first_header_row(head)).collect()}
    assert attached == {("d", 1): ["1", "p1"], ("d", 2): ["2", "p1"], ("e", 1): ["3"]}
    paged = {(r.doc_id, r.page_no): r.cells for r in shaping.attach_page_header(body, head).collect()}
    assert paged == {("d", 1): ["1", "p1"], ("d", 2): ["2", "p2"], ("e", 1): ["3"]}


def test_sanitize_names_examples_and_idempotence(spark):
    df = spark.createDataFrame([("main", ["Preço / Ajuste", "C/V", "Data Pregão", "Émissão"], None)],
                               "region string, names array<string>, sanitize boolean")
    once = shaping.sanitize_names(df)
    assert once.collect()[0].names == ["preco__ajuste", "cv", "data_pregao", "emissao"]
    assert shaping.sanitize_names(once).collect()[0].names == once.collect()[0].names


def test_page_specs(spark):
    df = spark.createDataFrame(
        [(s, p) for s in ["all", "1", "1,3", "2-end", " 1 - 2 , 4"] for p in range(1, 5)], "spec string, page int"
    )
    got = {}
    for r in df.select("spec", "page", rules.page_selected(df.spec, df.page, df.page * 0 + 4).alias("sel")).collect():
        got.setdefault(r.spec, set()).update({r.page} if r.sel else set())
    assert got == {"all": {1, 2, 3, 4}, "1": {1}, "1,3": {1, 3}, "2-end": {2, 3, 4}, " 1 - 2 , 4": {1, 2, 4}}


def test_route_and_validate_rules(spark):
    table = spark.createDataFrame([
        ("a", None, "main", 0, "1,10,5,2", "1,2", "stream", "1-end", None, None, None, None, None, None),
        ("a", None, "small", 0, None, None, "stream", "1-end", None, None, None, None, None, None),
        ("b", "B", "small", 0, "10,1,5,2", "3,2", "grid", "x", None, None, None, None, None, None),
        ("c", "C", "main", 0, None, None, "stream", "all", None, " 1 - 2 , 4", None, None, None, None),
        ("c", "C", "header", 0, None, None, "lattice", "all", None, None, None, None, None, None),
    ], RULES)
    routes = {(r.rule, r.region): r.target for r in rules.route_tables(table).collect()}
    assert routes == {("a", "main"): "fatura_default_main", ("a", "small"): "fatura_default_small_small",
                      ("b", "small"): "fatura_b_small", ("c", "main"): "fatura_c"}
    checks = {r.rule: (r.ok, r.problems) for r in rules.validate_rules(table).collect()}
    assert checks == {"a": (True, []), "b": (False, ["bad_area", "bad_columns", "bad_flavor", "bad_pages", "no_main"]),
                      "c": (False, ["flavor_conflict"])}


def test_infer_separators_merges_overlaps(spark):
    rows = []
    for i, y in enumerate([100, 90, 80]):
        rows += [word("d", 1, 10 * i, 10, y, "aa"), word("d", 1, 10 * i + 1, 40, y, "bbb")]
    rows += [word("d", 1, 99, 12, 70, "overlapping-and-long")]
    clustered = layout.cluster_rows(frag(spark, rows))
    seps = layout.infer_separators(clustered).collect()[0].separators
    # typical rows have 2 words: intervals [10, 17.2] and [40, 50.8] -> one cut midway
    assert seps == [(17.2 + 40) / 2]


def test_ruled_grid_merges_split_lines(spark):
    regions = spark.createDataFrame(
        [("d", 1, "g", "main", 0, 0.0, 100.0, 100.0, 0.0, "lattice")],
        "doc_id string, page_no int, rule string, region string, area_no int, left double, top double, right double, bottom double, flavor string",
    )
    rulings = spark.createDataFrame(
        [("d", 1, x, 0.0, x, 100.0) for x in (0.0, 50.0, 100.0)]
        + [("d", 1, 50.4, 0.0, 50.4, 40.0)]  # a second piece of the middle line, 0.4 pt off
        + [("d", 1, 0.0, y, 100.0, y) for y in (100.0, 60.0, 0.0)] + [("d", 1, 0.0, 0.0, 100.0, 0.0)],
        "doc_id string, page_no int, x0 double, y0 double, x1 double, y1 double",
    )
    words = spark.createDataFrame([word("d", 1, 0, 10, 80, "tl"), word("d", 1, 1, 60, 20, "br"), word("d", 1, 2, 70, 20, "br2")], WORDS)
    cropped = layout.crop_regions(words, regions)
    grid = layout.ruled_grid(cropped, layout.ruled_boundaries(rulings, regions))
    assert sorted((r.row_no, r.cells) for r in grid.collect()) == [(0, ["tl", ""]), (1, ["", "br br2"])]


def test_layout_job_runs_on_odd_tables(spark, out_dir):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    first = layout_jobs.load_archive_layout(spark, odd, dt.date(2026, 7, 1), out_dir)
    n_first = first.count()
    targets = {r.target for r in first.select("target").distinct().collect()}
    again = layout_jobs.load_archive_layout(spark, odd, dt.date(2026, 7, 1), out_dir)
    assert again.count() == n_first > 0
    assert targets >= {"fatura_jornada", "fatura_jornada_small"}


def test_a_rule_with_several_names_takes_the_first(spark):
    rows = [("r", name, region, 0, None, None, "stream", "all", None, None, None, None, None, None)
            for name, region in ((None, "main"), ("Zeta", "header"), ("Alfa", "small"))]
    found = rules.route_tables(spark.createDataFrame(rows, RULES)).collect()
    assert {(r.region, r.target) for r in found} == {("main", "fatura_alfa"), ("small", "fatura_alfa_small")}


def test_words_are_spread_by_number_and_pages_stay_whole(spark, sf0001, monkeypatch):
    expected = layout_jobs.plan(spark, sf0001).record_rows.drop("insertion_date").collect()
    monkeypatch.setattr(layout, "WORDS_PER_TASK", 100)
    plan = layout_jobs.plan(spark, sf0001)
    spread = layout.spread_pages(plan.words).withColumn("task", F.spark_partition_id())
    assert spread.rdd.getNumPartitions() == plan.words.count() // 100 + 1
    assert spread.groupBy("doc_id", "page_no").agg(F.count_distinct("task").alias("n")).where("n > 1").isEmpty()
    assert sorted(map(repr, plan.record_rows.drop("insertion_date").collect())) == sorted(map(repr, expected))


def test_rows_find_their_header_before_they_get_a_cell_for_every_name(spark):
    rows = "doc_id string, region string, page_no int, area_no int, row_no int, name string, sanitize boolean, names array<string>, cells array<string>"
    plan = layout_jobs.LayoutPlan(*(spark.createDataFrame([], schema) for schema in (WORDS, WORDS, "doc_id string", RULES)))
    # Made-up rows: the heading of the second page is misread.
    plan.dropped = spark.createDataFrame([
        ("d", "main", 1, 0, 1, None, True, ["preco"], ["1"]), ("d", "main", 2, 0, 1, None, True, ["pneco"], ["2"]),
        ("d", "header", 1, 0, 1, None, True, ["nota"], ["7"]), ("d", "header", 2, 0, 1, None, True, ["nota"], ["8"]),
    ], rows)
    paged = plan.stacked_with(shaping.with_page_header(plan.table_rows, plan.header_rows))
    for attached, last in ((plan.attached, "7"), (paged, "8")):
        assert {r.page_no: (r.names, r.cells) for r in attached.collect()} == {
            1: (["preco", "pneco", "nota"], ["1", None, "7"]), 2: (["preco", "pneco", "nota"], [None, "2", last])
        }
        steps = attached._jdf.queryExecution().sparkPlan().toString()
        assert steps.index("array_position") < steps.index("Join")
