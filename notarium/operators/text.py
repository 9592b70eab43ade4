"""Text extractor: page text -> operations section -> token lines -> table.

Two equivalent forms. The page-level form (``page_text_tables``) is what the jobs run: it finds the
section's span from per-page offsets and a short carry of the preceding text, rebuilds lines from page
fragments grouped by (doc_id, line_no), and takes the header and widest row from partial aggregates, so
no note is ever held whole in one row or task. The assembled form joins a note's pages into one row and
works on arrays; it states the semantics directly and serves the per-document views and the checks.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from notarium.functions.strings import SPACE_CLASS, TOKEN_PATTERN, micros, regex_literal
from notarium.session import cut_lineage

SECTION_START = "C/V"
SECTION_END = "\nPosição Ajuste"


def latest_pages(pages: DataFrame) -> DataFrame:
    """One text per (doc_id, page_no): the row with the latest decoded_at, then the smallest text.

    Rows without a page number (decoder errors) are dropped; a null text counts as ''.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    # min_by over (-decoded_at, text) picks the latest decode and breaks ties by the smallest text;
    # it aggregates partially before the shuffle.
    order = F.struct(-micros(F.col("decoded_at")), text)
    return (
        pages.where(F.col("page_no").isNotNull())
        .groupBy("doc_id", "page_no")
        .agg(F.min_by(text, order).alias("text"))
    )


def assemble_text(pages: DataFrame, page_separator: str = "") -> DataFrame:
    """doc_id, n_pages, text: the distinct pages' texts in page order, joined by ``page_separator``.

    With the default separator '' a page's last line can fuse with the next page's first, as in the
    source documents' own concatenation.
    """
    return (
        latest_pages(pages)
        .groupBy("doc_id")
        .agg(F.array_sort(F.collect_list(F.struct("page_no", "text"))).alias("pages"))
        .select(
            "doc_id",
            F.size("pages").alias("n_pages"),
            F.array_join(F.col("pages.text"), page_separator).alias("text"),
        )
    )


def section_of(text: Column, start: str = SECTION_START, end: str = SECTION_END) -> Column:
    """The first section: from the first ``start`` that some later ``end`` follows, up to that ``end``.

    If the first ``start`` has no ``end`` after it, no later one has either, so two ``locate`` calls
    give the leftmost, shortest match without a regex scan.
    """
    s = F.locate(start, text, 1)
    e = F.when(s > 0, F.call_function("locate", F.lit(end), text, s + F.lit(len(start)))).otherwise(F.lit(0))
    return F.when((s > 0) & (e > 0), F.substring(text, s, e - s))


def extract_section(texts: DataFrame, start: str = SECTION_START, end: str = SECTION_END) -> DataFrame:
    """doc_id, section (null when no start is followed by an end). Case-sensitive, exact code points."""
    return texts.select("doc_id", section_of(F.col("text"), start, end).alias("section"))


def _lines(section: Column) -> Column:
    return F.split(section, "\n", -1)


def split_lines(sections: DataFrame) -> DataFrame:
    """doc_id, line_no, line: the pieces between '\\n' of every non-empty section (CR stays)."""
    return sections.where(F.col("section").isNotNull() & (F.col("section") != "")).select(
        "doc_id", F.posexplode(_lines(F.col("section"))).alias("line_no", "line")
    )


def tokenize_lines(lines: DataFrame) -> DataFrame:
    """doc_id, line_no, tokens for every non-empty line; a white-space-only line has no tokens."""
    return lines.where(F.col("line") != "").select(
        "doc_id", "line_no", F.regexp_extract_all("line", F.lit(TOKEN_PATTERN), 0).alias("tokens")
    )


def tabulate_sections(sections: DataFrame, keys: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Per section: names, data rows, the widest row and whether the table is well formed.

    Output: ``keys``, names, rows (array of token arrays), width, ok. Rows without a section have
    null names and rows and ok true.
    """
    token_lines = F.transform(
        F.filter(_lines(F.col("section")), lambda line: line != ""),
        lambda line: F.regexp_extract_all(line, F.lit(TOKEN_PATTERN), 0),
    )
    tabulated = sections.select(
        *keys,
        F.when(F.col("section").isNotNull() & (F.col("section") != ""), token_lines).alias("toks"),
    )
    rows = F.slice("toks", 2, F.greatest(F.size("toks") - 1, F.lit(0)))
    return tabulated.select(
        *keys,
        F.get("toks", 0).alias("names"),
        rows.alias("rows"),
        F.array_max(F.transform(rows, F.size)).alias("width"),
    ).withColumn(
        "ok",
        F.col("names").isNull() | (F.size("rows") == 0) | (F.col("width") == F.size("names")),
    )


def table_rows(tabulated: DataFrame, keys: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keys``, row_no, names, cells of the well-formed tables; short rows are padded with nulls."""
    return (
        tabulated.where(F.col("ok") & F.col("rows").isNotNull())
        .select(*keys, "names", F.posexplode("rows").alias("row_no", "tokens"))
        .select(
            *keys,
            "row_no",
            "names",
            F.transform("names", lambda _n, i: F.get(F.col("tokens"), i)).alias("cells"),
        )
    )


def text_status(pages: DataFrame, tabulated: DataFrame) -> DataFrame:
    """One status row per document of ``pages``: doc_id, text_ok, n_rows, error.

    Failed: only decoder-error rows, or a row wider or narrower than the names. No section: success.
    """
    per_doc = pages.groupBy("doc_id").agg(
        F.count("page_no").alias("n_page_rows"), F.min("error").alias("decode_error")
    )
    joined = per_doc.join(tabulated, "doc_id", "left")
    width_error = F.format_string(
        "ValueError: %d columns passed, passed data had %d columns", F.size("names"), F.col("width")
    )
    decoded = F.col("n_page_rows") > 0
    ok = decoded & F.coalesce(F.col("ok"), F.lit(True))
    return joined.select(
        "doc_id",
        ok.alias("text_ok"),
        F.when(ok, F.coalesce(F.size("rows"), F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("n_rows"),
        F.when(~decoded, F.coalesce(F.col("decode_error"), F.lit("no page decoded")))
        .when(~ok, width_error)
        .alias("error"),
    )


def all_sections(texts: DataFrame, start: str = SECTION_START, end: str = SECTION_END) -> DataFrame:
    """doc_id, section_no, section for every section; the search resumes after each end marker."""
    pattern = "(?s)(" + regex_literal(start) + ".*?)" + regex_literal(end)
    return texts.select(
        "doc_id", F.posexplode(F.regexp_extract_all("text", F.lit(pattern), 1)).alias("section_no", "section")
    )


# -- page-level extraction ---------------------------------------------------------------------------
# The same results as assembling each note into one row, computed without ever holding a note's whole
# text in one row or task: pages keep their own rows, and only narrow per-page metadata (length and a
# short carry of the preceding text) goes through per-document windows.


# Pages (or lines) per bucket in the two-level running sums below: a window partition never holds more
# than one bucket of one note, and the bucket-level window has one row per bucket.
BUCKET = 4096


def exclusive_prefix_sum(df: DataFrame, keys: list[str], order: str, value: str, out: str, bucket: int | None = None) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows of the same ``keys`` with a smaller ``order``.

    Two levels, so no window partition grows with the group: bucket totals are summed over a window of
    one row per bucket, and rows are summed within their bucket.
    """
    b = F.floor(F.col(order) / (bucket or BUCKET)).alias("_bucket")
    with_b = df.select("*", b)
    totals = with_b.groupBy(*keys, "_bucket").agg(F.sum(value).alias("_total"))
    by_bucket = Window.partitionBy(*keys).orderBy("_bucket")
    bucket_off = totals.select(
        *keys, "_bucket", F.coalesce(F.sum("_total").over(by_bucket.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_boff")
    )
    within = Window.partitionBy(*keys, "_bucket").orderBy(order)
    local = F.coalesce(F.sum(value).over(within.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return (
        with_b.withColumn("_loff", local)
        .join(bucket_off, [*keys, "_bucket"])
        .withColumn(out, F.col("_boff") + F.col("_loff"))
        .drop("_bucket", "_boff", "_loff")
    )


def _page_marks(texts: DataFrame, start: str, end: str) -> DataFrame:
    """Each non-empty page as one narrow row: its length, both its edges and the markers inside it.

    start_in: the first start marker; end_after: the first end marker behind it; end_late: the first end marker
    that begins behind a start marker's length (1-based, 0 when there is none). Markers that cross into the page, and
    end markers nearer to its beginning, are found from ``head`` and the preceding text's tail.
    """
    start_in = F.locate(start, F.col("text"), 1)
    return texts.select(
        "doc_id", "page_no", F.length("text").alias("n"),
        F.left("text", F.lit(len(start) + len(end))).alias("head"), F.right("text", F.lit(max(len(start), len(end)) - 1)).alias("tail"),
        start_in.alias("start_in"),
        F.when(start_in > 0, F.call_function("locate", F.lit(end), F.col("text"), start_in + F.lit(len(start)))).otherwise(0).alias("end_after"),
        F.locate(end, F.col("text"), len(start) + 1).alias("end_late"),
    )


def _with_carry(marks: DataFrame, carry_len: int) -> DataFrame:
    """``marks`` with off (characters before the page in its note) and carry (the preceding text's tail).

    Every page here has at least one character, so the tails of the previous ``carry_len`` pages, or of
    the previous ``carry_len`` buckets, always cover ``carry_len`` characters.
    """
    within = Window.partitionBy("doc_id", "_bucket").orderBy("page_no")
    placed = marks.withColumn("_bucket", F.floor(F.col("page_no") / BUCKET)).select(
        "*",
        F.coalesce(F.sum("n").over(within.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
        F.array_join(F.collect_list("tail").over(within.rowsBetween(-carry_len, -1)), "").alias("_prev"),
    )
    # one row per bucket: its length and its text's tail, from its last pages
    last = F.slice(F.reverse(F.array_sort(F.collect_list(F.struct("page_no", "tail")))), 1, carry_len)
    buckets = marks.groupBy("doc_id", F.floor(F.col("page_no") / BUCKET).alias("_bucket")).agg(
        F.sum("n").alias("_n"), F.right(F.array_join(F.reverse(last).tail, ""), F.lit(carry_len)).alias("_tail")
    )
    earlier = Window.partitionBy("doc_id").orderBy("_bucket")
    bases = buckets.select(
        "doc_id", "_bucket",
        F.coalesce(F.sum("_n").over(earlier.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_base"),
        F.array_join(F.collect_list("_tail").over(earlier.rowsBetween(-carry_len, -1)), "").alias("_carry"),
    )
    return placed.join(bases, ["doc_id", "_bucket"]).select(
        *marks.columns, (F.col("_base") + F.col("_before")).alias("off"),
        F.right(F.concat("_carry", "_prev"), F.lit(carry_len)).alias("carry"),
    )


def _section_spans(paged: DataFrame, start: str, end: str) -> DataFrame:
    """doc_id, s, e: the 0-based [s, e) span of each note's first section, from its pages' marks alone."""
    edge, edge_off = F.concat("carry", "head"), F.col("off") - F.length("carry")
    crossing = F.locate(start, edge, 1)
    first_start = F.least(F.when(crossing > 0, edge_off + crossing - 1), F.when(F.col("start_in") > 0, F.col("off") + F.col("start_in") - 1))
    starts = paged.groupBy("doc_id").agg(F.min(first_start).alias("s")).where(F.col("s").isNotNull())
    behind = F.col("s") + F.lit(len(start))  # the end marker begins here or later
    near = F.call_function("locate", F.lit(end), edge, F.greatest(behind - edge_off + 1, F.lit(1)).cast("int"))
    # A page that the first start lies in counts ends behind it; any later page counts all of its ends.
    far = F.when(F.col("s") >= F.col("off"), F.col("end_after")).otherwise(F.col("end_late"))
    first_end = F.least(F.when(near > 0, edge_off + near - 1), F.when(far > 0, F.col("off") + far - 1))
    ends = paged.join(starts, "doc_id").where(F.col("off") + F.col("n") > F.col("s")).groupBy("doc_id", "s").agg(F.min(first_end).alias("e"))
    return ends.where(F.col("e").isNotNull())


def section_lines(pages: DataFrame, start: str = SECTION_START, end: str = SECTION_END) -> tuple[DataFrame, DataFrame]:
    """(lines, spans) of each note's first section, computed page by page.

    lines: doc_id, line_no, line — the section's lines as split_lines defines them.
    spans: doc_id, s, e — the section's 0-based [s, e) character span in the note's assembled text.

    Sections are found from one narrow row per page; texts are then read only for the pages inside one.
    """
    marks = cut_lineage(_page_marks(latest_pages(pages).where(F.col("text") != ""), start, end), "page-marks")
    paged = _with_carry(marks, max(len(start), len(end)) - 1)
    spans = _section_spans(paged, start, end)

    a = F.greatest(F.col("s"), F.col("off"))
    b = F.least(F.col("e"), F.col("off") + F.col("n"))
    inside = cut_lineage(
        paged.join(spans, "doc_id").where(a < b)
        .select("doc_id", "page_no", (a - F.col("off") + 1).cast("int").alias("first"), (b - a).cast("int").alias("length")),
        "section-pages",
    )
    texts = latest_pages(pages.join(inside, ["doc_id", "page_no"], "left_semi"))
    pieces = texts.join(inside, ["doc_id", "page_no"]).select("doc_id", "page_no", F.substring("text", F.col("first"), F.col("length")).alias("piece"))
    newlines = F.length("piece") - F.length(F.replace("piece", F.lit("\n"), F.lit("")))
    counted = pieces.select("doc_id", "page_no", newlines.alias("nl"))
    based = exclusive_prefix_sum(counted, ["doc_id"], "page_no", "nl", "base").select("doc_id", "page_no", "base")
    fragments = pieces.join(based, ["doc_id", "page_no"]).select(
        "doc_id", "page_no", "base", F.posexplode(F.split("piece", "\n", -1)).alias("k", "fragment")
    )
    lines = fragments.groupBy("doc_id", (F.col("base") + F.col("k")).cast("int").alias("line_no")).agg(
        F.array_join(F.array_sort(F.collect_list(F.struct("page_no", "fragment"))).fragment, "").alias("line")
    )
    return lines, spans


def tabulate_lines(token_lines: DataFrame, keys: tuple[str, ...] = ("doc_id",)) -> tuple[DataFrame, DataFrame]:
    """(rows, the shape of each table) from the token lines of one table per ``keys``, as text_to_table defines them.

    rows: ``keys``, row_no, names, cells of the well-formed tables.
    shape: ``keys``, n_names, width, n_data, ok.
    """
    header = token_lines.groupBy(*keys).agg(
        F.min("line_no").alias("header_no"), F.min_by("tokens", "line_no").alias("names")
    )
    data = token_lines.join(header, [*keys]).where(F.col("line_no") > F.col("header_no"))
    shape = (
        data.groupBy(*keys).agg(F.max(F.size("tokens")).alias("width"), F.count(F.lit(1)).alias("n_data"))
        .join(header, [*keys], "right")
        .select(
            *keys, F.size("names").alias("n_names"), "width", F.coalesce("n_data", F.lit(0)).alias("n_data"),
            (F.col("width").isNull() | (F.col("width") == F.size("names"))).alias("ok"),
        )
    )
    ranked = exclusive_prefix_sum(
        data.select(*keys, "line_no", F.lit(1).alias("one")), [*keys], "line_no", "one", "row_no"
    ).select(*keys, "line_no", F.col("row_no").cast("int").alias("row_no"))
    rows = (
        data.join(ranked, [*keys, "line_no"])
        .join(shape.where("ok").select(*keys), [*keys], "left_semi")
        .select(
            *keys, "row_no", "names",
            F.transform("names", lambda _n, i: F.get(F.col("tokens"), i)).alias("cells"),
        )
    )
    return rows, shape


def all_section_tables(pages: DataFrame, start: str = SECTION_START, end: str = SECTION_END) -> DataFrame:
    """doc_id, section_no, row_no, names, cells of every section of every note, each tabulated alone.

    The same rows as all_sections over the pages joined by a newline, but page by page: every page begins on a
    new line, so no line crosses pages, and neither does a marker whose only line break is its first character.
    A note is a row of stretches between end markers; one with a start marker and an end marker is a section.
    """
    one_key = F.struct("doc_id").alias("doc_id")  # a struct of a missing id still equals itself in joins
    texts = latest_pages(pages).select(one_key, "page_no", F.concat(F.lit("\n"), "text").alias("text"))
    stretches = F.split("text", regex_literal(end), -1)
    counts = texts.select("doc_id", "page_no", (F.size(stretches) - 1).alias("n_ends"), (F.size(F.split("text", "\n", -1))).alias("n_lines"))
    counts = cut_lineage(counts, "page-counts")
    placed = exclusive_prefix_sum(exclusive_prefix_sum(counts, ["doc_id"], "page_no", "n_ends", "ends_before"), ["doc_id"], "page_no", "n_lines", "lines_before")
    pieces = texts.join(placed.select("doc_id", "page_no", "ends_before", "lines_before"), ["doc_id", "page_no"]).select(
        "doc_id", "page_no", "lines_before", "ends_before", F.posexplode(stretches).alias("k", "piece")
    )
    pieces = pieces.withColumn("stretch", F.col("ends_before") + F.col("k")).withColumn("at", F.locate(start, F.col("piece"), 1))
    found = pieces.where(F.col("at") > 0).groupBy("doc_id", "stretch").agg(F.min("page_no").alias("first_page"))
    ended = found.join(counts.groupBy("doc_id").agg(F.sum("n_ends").alias("n_ends")), "doc_id").where(F.col("stretch") < F.col("n_ends"))
    sections = exclusive_prefix_sum(ended.withColumn("one", F.lit(1)), ["doc_id"], "stretch", "one", "section_no")
    sections = sections.select("doc_id", "stretch", "first_page", F.col("section_no").cast("int").alias("section_no"))
    own = F.when(F.col("page_no") == F.col("first_page"), F.substring("piece", F.col("at"), F.length("piece"))).otherwise(F.col("piece"))
    lines = pieces.join(sections, ["doc_id", "stretch"]).where(F.col("page_no") >= F.col("first_page")).select(
        "doc_id", "section_no", "lines_before", "k", F.posexplode(F.split(own, "\n", -1)).alias("i", "line")
    )
    tokens = F.regexp_extract_all("line", F.lit(TOKEN_PATTERN), 0).alias("tokens")
    token_lines = lines.where(F.col("line") != "").select("doc_id", "section_no", (F.col("lines_before") + F.col("i")).alias("line_no"), tokens)
    rows, _ = tabulate_lines(cut_lineage(token_lines, "section-lines"), ("doc_id", "section_no"))
    return rows.select("doc_id.doc_id", "section_no", "row_no", "names", "cells")


def page_text_tables(pages: DataFrame, start: str = SECTION_START, end: str = SECTION_END) -> tuple[DataFrame, DataFrame]:
    """The text extractor over page rows, page by page: (pdf_text rows, one status row per document)."""
    lines, _ = section_lines(pages, start, end)
    # Materialized once: the header, widest-row and numbering branches all read the token lines.
    rows, shape = tabulate_lines(cut_lineage(tokenize_lines(lines), "token-lines"))
    per_doc = pages.groupBy("doc_id").agg(F.count("page_no").alias("n_page_rows"), F.min("error").alias("decode_error"))
    joined = per_doc.join(shape, "doc_id", "left")
    decoded = F.col("n_page_rows") > 0
    ok = decoded & F.coalesce(F.col("ok"), F.lit(True))
    width_error = F.format_string(
        "ValueError: %d columns passed, passed data had %d columns", F.col("n_names"), F.col("width")
    )
    status = joined.select(
        "doc_id",
        ok.alias("text_ok"),
        F.when(ok, F.coalesce("n_data", F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("n_rows"),
        F.when(~decoded, F.coalesce(F.col("decode_error"), F.lit("no page decoded"))).when(~ok, width_error).alias("error"),
    )
    return rows, status


def _composed(marker: str) -> str:
    """A regular expression for a lower-case marker whose accents may be characters of their own."""
    forms = [{regex_literal(c), regex_literal(unicodedata.normalize("NFD", c))} for c in unicodedata.normalize("NFC", marker.lower())]
    return "".join(f"(?:{'|'.join(sorted(found))})" for found in forms) + r"(?!\p{M})"


def missing_reasons(pages: DataFrame, rows: DataFrame, status: DataFrame, start: str = SECTION_START, end: str = SECTION_END) -> DataFrame:
    """Why documents of ``pages`` have no text rows: doc_id, reason, text_ok. The first that applies counts:

    unreadable (no page decoded), pages_missing, no_start (no start marker), end_differs (the markers are there
    if case, kinds of blanks and composed accents are ignored), page_blank (a page without text), no_end,
    width (lines do not fit the header), no_lines (nothing below the header). Only these documents' texts are
    put together.
    """
    without = pages.join(rows.select("doc_id"), "doc_id", "left_anti")
    blank = F.coalesce(F.col("text"), F.lit("")).rlike(f"(?U)^{SPACE_CLASS}*$")
    counted = without.groupBy("doc_id").agg(
        F.count_distinct("page_no").alias("n_pages"), F.max(F.when(F.col("page_no").isNotNull(), F.col("page_count"))).alias("page_count")
    )
    blanks = latest_pages(without).groupBy("doc_id").agg(F.max(blank).alias("has_blank"))
    # Lower case after the blanks: a line break stays what it is.
    loose = F.lower(F.regexp_replace("text", f"(?U)(?!\n){SPACE_CLASS}", " "))
    first = F.call_function("regexp_instr", loose, F.lit(_composed(start)))
    loose_section = (first > 0) & F.substring(loose, first + F.lit(len(start)), F.length(loose)).rlike(_composed(end))
    texts = assemble_text(without).select(
        "doc_id", F.contains("text", F.lit(start)).alias("has_start"), section_of(F.col("text"), start, end).isNotNull().alias("has_section"),
        loose_section.alias("has_loose_section"),
    )
    reason = (
        F.when(F.col("n_pages") == 0, "unreadable").when(F.col("n_pages") < F.col("page_count"), "pages_missing").when(~F.col("has_start"), "no_start")
        .when(~F.col("has_section"), F.when(F.col("has_loose_section"), "end_differs").when(F.col("has_blank"), "page_blank").otherwise("no_end"))
        .when(~F.col("text_ok"), "width").otherwise("no_lines")
    )
    joined = counted.join(texts, "doc_id", "left").join(blanks, "doc_id", "left").join(status.select("doc_id", "text_ok"), "doc_id", "left")
    return joined.withColumn("text_ok", F.coalesce("text_ok", F.lit(False))).select("doc_id", reason.alias("reason"), "text_ok")
