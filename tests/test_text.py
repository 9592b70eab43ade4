"""Text extractor: operators on hand-made pages, and whole reports against DuckDB statements."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from result_comparison import assert_same

from notarium.operators import notes, text
from notarium.plans import text_jobs

PAGE_SCHEMA = "doc_id string, page_no int, page_count int, text string, error string, decoded_at timestamp_ntz"
T0 = dt.datetime(2026, 1, 1)


def pages(spark, rows):
    return spark.createDataFrame(rows, PAGE_SCHEMA)


def test_assemble_text_orders_pages_and_takes_latest_decode(spark):
    df = pages(spark, [
        ("d", 2, 2, "cd", None, T0),
        ("d", 1, 2, "ab", None, T0),
        ("d", 1, 2, "old", None, T0 - dt.timedelta(days=1)),
        ("d", None, None, None, "broken", T0),
        ("e", 1, 1, None, None, T0),
    ])
    got = {r.doc_id: (r.n_pages, r.text) for r in text.assemble_text(df).collect()}
    assert got == {"d": (2, "abcd"), "e": (1, "")}


@pytest.mark.parametrize("body,section", [
    ("x C/V a\nb\nPosição Ajuste\nC/V z\nPosição Ajuste", "C/V a\nb"),
    ("C/V a\nPOSIÇÃO AJUSTE", None),
    ("no start\nPosição Ajuste", None),
    ("C/V\nPosição Ajuste", "C/V"),
    ("C/V a\nPosição Ajuste", None),
])
def test_extract_section(spark, body, section):
    df = spark.createDataFrame([("d", body)], "doc_id string, text string")
    assert text.extract_section(df).collect()[0].section == section


def test_tokenize_handles_nbsp_tabs_and_blank_lines(spark):
    sec = spark.createDataFrame([("d", "C/V A B\n\nC x\ty \n   \nV q\r")], "doc_id string, section string")
    lines = text.split_lines(sec)
    toks = {r.line_no: r.tokens for r in text.tokenize_lines(lines).collect()}
    assert toks == {0: ["C/V", "A", "B"], 2: ["C", "x", "y"], 3: [], 4: ["V", "q"]}


def test_text_to_table_pads_and_fails_on_width(spark):
    sec = spark.createDataFrame(
        [("ok", "C/V A B\nC x\n  \nV y z"), ("wide", "C/V A\nC x y"), ("head", "C/V A")],
        "doc_id string, section string",
    )
    tab = text.tabulate_sections(sec)
    rows = {(r.doc_id, r.row_no): r.cells for r in text.table_rows(tab).collect()}
    assert rows == {("ok", 0): ["C", "x", None], ("ok", 1): [None, None, None], ("ok", 2): ["V", "y", "z"]}
    ok = {r.doc_id: r.ok for r in tab.collect()}
    assert ok == {"ok": True, "wide": False, "head": True}


def test_text_status_marks_decoder_errors_and_width_failures(spark):
    df = pages(spark, [
        ("bad", None, None, None, "file has not been decrypted", T0),
        ("wide", 1, 1, "C/V A\nC x y\nPosição Ajuste", None, T0),
        ("none", 1, 1, "nothing here", None, T0),
    ])
    rows, status = text_jobs.extract_text_tables(df)
    got = {r.doc_id: (r.text_ok, r.n_rows) for r in status.collect()}
    assert got == {"bad": (False, 0), "wide": (False, 0), "none": (True, 0)}
    assert rows.count() == 0


def test_archive_text_rows_match_duckdb(spark, sf001):
    assert_same(text_jobs.text_rows(spark, sf001), sf001, text_jobs.ARCHIVE_TEXT_ROWS_SQL)


@pytest.mark.parametrize("name", ["trade_side_totals", "daily_security_totals", "net_position_by_security"])
def test_reports_match_duckdb(spark, sf001, name):
    sql = getattr(text_jobs, name.upper() + "_SQL")
    assert_same(getattr(text_jobs, name)(spark, sf001), sf001, sql)


def test_typed_lines_match_duckdb(spark, sf001):
    assert_same(text_jobs.typed_note_lines(spark, sf001), sf001, text_jobs.TYPED_NOTE_LINES_SQL)


def test_all_sections_first_equals_first_section(spark, sf001):
    pages = text_jobs.archive_pages(spark, sf001).where("page_no is not null").dropDuplicates(["doc_id", "page_no"])
    single = pages.groupBy("doc_id").count().where("count = 1").select("doc_id")
    first = text_jobs.extract_all_sections(spark, sf001).where("section_no = 0").drop("section_no").join(single, "doc_id", "left_semi")
    want = text_jobs.text_rows(spark, sf001).join(single, "doc_id", "left_semi")
    assert first.count() > 0
    assert first.exceptAll(want).count() == 0 and want.exceptAll(first).count() == 0


def test_all_sections_are_tabulated_page_by_page(spark, monkeypatch):
    # note texts made up for the test
    notes = {
        "a": ["C/V A\nC 1\nPosição Ajuste\nC/V B", "C 2\n \nV 3", "", "Posição Ajuste C/V late\nx"],
        "b": ["Posição Ajuste", "C/V A B\nC 1 2 3\nPosição Ajuste", "first C/V A\nPosição Ajuste\nPosição Ajuste\nC/V Z\nC 1\nPosição Ajuste"],
        None: ["C/V A\nC 9", "Posição Ajuste"],
        "open": ["C/V A\nC 1"] * 3,
    }
    rows = [(doc, no, page, None) for doc, texts in notes.items() for no, page in enumerate(texts, 1)]
    pages = spark.createDataFrame(rows, "doc_id string, page_no int, text string, decoded_at timestamp_ntz")
    keys = ("doc_id", "section_no")
    whole = text.table_rows(text.tabulate_sections(text.all_sections(text.assemble_text(pages, "\n")), keys), keys).collect()
    monkeypatch.setattr(text, "assemble_text", None)  # no note is put together
    monkeypatch.setattr(text_jobs, "archive_pages", lambda spark, data_dir: pages)
    paged = text_jobs.extract_all_sections(spark, "").collect()
    assert sorted(map(repr, paged)) == sorted(map(repr, whole))
    assert {(r.doc_id, r.section_no) for r in paged} == {("a", 0), ("a", 1), ("b", 2), (None, 0)}


@pytest.mark.parametrize("bucket", [4096, 2])
def test_page_level_equals_assembled_on_random_page_cuts(spark, monkeypatch, bucket):

    monkeypatch.setattr(text, "BUCKET", bucket)

    rng = random.Random(11)
    # a note text made up for the test
    body = ("Nota Pregão\n1 01/02/2026\nC/V A B C\nC x y z\nV p q\n  \nC r\n"
            "Posição Ajuste\nC/V A B\nC 1 2\nPosição Ajuste tail")
    variants = [body, body.replace("V p q", "V p q w"), "no section here", "C/V only start", "C/V a\nPosição"]
    rows = []
    for d, text_ in enumerate(variants * 6):
        cuts = sorted(rng.sample(range(1, len(text_)), min(len(text_) - 1, rng.randint(1, 12))))
        parts = [text_[i:j] for i, j in zip([0, *cuts], [*cuts, len(text_)])]
        for k in range(rng.randint(0, 3)):
            parts.insert(rng.randint(0, len(parts)), "")  # empty pages
        for page_no, part in enumerate(parts, start=1):
            rows.append((f"d{d}", page_no, len(parts), part, None, T0))
    df = pages(spark, rows)
    new_rows, new_status = text_jobs.extract_text_tables(df)
    old_rows, old_status = text_jobs.assembled_text_tables(df)
    assert new_rows.exceptAll(old_rows).count() == 0 and old_rows.exceptAll(new_rows).count() == 0
    assert new_status.exceptAll(old_status).count() == 0 and old_status.exceptAll(new_status).count() == 0
    lines_old = text.split_lines(text.extract_section(text.assemble_text(df)))
    lines_new = text.section_lines(df)[0]
    assert lines_old.exceptAll(lines_new).count() == 0 and lines_new.exceptAll(lines_old).count() == 0


def test_page_level_equals_assembled_on_the_archive(spark, sf001):
    pages_ = text_jobs.archive_pages(spark, sf001)
    rows, status = text_jobs.extract_text_tables(pages_)
    whole_rows, whole_status = text_jobs.assembled_text_tables(pages_)
    assert rows.exceptAll(whole_rows).count() == 0 and whole_rows.exceptAll(rows).count() == 0
    assert status.exceptAll(whole_status).count() == 0 and whole_status.exceptAll(status).count() == 0


def test_side_totals_leave_sums_without_values_null(spark):
    lines = spark.createDataFrame(
        [("C", 5, 1.5), ("C", None, 2.0), ("V", None, None), ("Nota", None, 7.0), (None, 1, 1.0)], "side string, quantity long, value double"
    )
    found = {r.side: (r.n_lines, r.quantity, None if r.value is None else float(r.value)) for r in notes.trade_side_totals(lines).collect()}
    assert found == {"C": (2, 5, 3.5), "V": (1, None, None), "Nota": (1, None, 7.0)}


def test_every_note_without_lines_has_its_first_reason(spark):
    # Note texts made up for the test, one or two per reason.
    end = "\nPosição Ajuste"
    notes_ = {
        "fine": ["C/V A\nC 1" + end], "no_start": ["Nota 1"], "end_differs 1": ["C/V A\nC 1" + end.upper()],
        "end_differs 2": ["C/V A\nC 1\nPosic\u0327a\u0303o\u00a0Ajuste"], "page_blank 1": ["C/V A\nC 1", " \t\n"], "page_blank 2": ["C/V A", None],
        "no_end 1": ["C/V A\nC 1"], "no_end 2": [end + " C/V A\nC 1"], "width": ["C/V A\nC 1 2 3" + end], "no_lines": ["C/V A" + end],
    }
    rows = [(doc, i, len(texts), text_, None, T0) for doc, texts in notes_.items() for i, text_ in enumerate(texts, start=1)]
    rows += [("unreadable", None, None, None, "broken", T0), ("pages_missing", 1, 2, "C/V A\nC 1", None, T0), *rows[:3]]
    df = pages(spark, rows)
    lines, status = text_jobs.extract_text_tables(df)
    found = {r["doc_id"]: (r["reason"], r["text_ok"]) for r in text.missing_reasons(df, lines, status).collect()}
    known = {r["doc_id"]: r["text_ok"] for r in status.collect()}
    assert found == {doc: (doc.split()[0], known[doc]) for doc in {r[0] for r in rows} if doc != "fine"}
    assert not found["unreadable"][1] and not found["width"][1] and found["no_start"][1]


def test_sections_are_found_across_any_page_cut(spark, monkeypatch):
    """Markers that overlap, repeat and cross several pages, against a plain search in the whole text."""
    monkeypatch.setattr(text, "BUCKET", 3)
    rnd, rows, full = random.Random(5), [], {}
    for d in range(300):
        rest, page = "".join(rnd.choice("ab\nc") for _ in range(rnd.randint(0, 60))), 0
        full[f"d{d}"] = rest
        while rest:
            cut = rnd.choice([0, 1, 1, 2, 3, 7, 20])
            rows.append((f"d{d}", page, rest[:cut], None))
            rest, page = rest[cut:], page + 1
    pages = spark.createDataFrame(rows, "doc_id string, page_no int, text string, decoded_at timestamp")
    for start, end in [("ab", "bc"), ("aba", "\nb"), ("b", "cab")]:
        expected = {}
        for doc_id, whole in full.items():
            s = whole.find(start)
            e = whole.find(end, s + len(start)) if s >= 0 else -1
            if e >= 0:
                expected[doc_id] = (s, e)
        spans = text.section_lines(pages, start, end)[1]
        assert {r.doc_id: (r.s, r.e) for r in spans.collect()} == expected and expected
