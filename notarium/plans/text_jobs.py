"""Text-path jobs and reports over decoded archive pages (``note_pages``).

Each public function takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that load data also
write their sink tables under ``out_dir`` (default: a fresh folder under the shared checkpoint root)
and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from notarium.operators import notes, text
from notarium.session import cut_lineage, fresh_dir
from notarium.sources.sinks import append_table
from notarium.sources.tables import read_table

PAGE_COLUMNS = ["doc_id", "page_no", "page_count", "text", "error", "decoded_at"]


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "note_pages").select(*PAGE_COLUMNS)


def extract_text_tables(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The text extractor over page rows: (pdf_text rows, one status row per document).

    Notes are extracted page by page, so no row or task ever holds a whole note.
    """
    return text.page_text_tables(pages)


def assembled_text_tables(pages: DataFrame, page_separator: str = "") -> tuple[DataFrame, DataFrame]:
    """The same extractor over each note assembled into one row (for small inputs and checks)."""
    sections = text.extract_section(text.assemble_text(pages, page_separator))
    tabulated = text.tabulate_sections(sections)
    return text.table_rows(tabulated), text.text_status(pages, tabulated)


def text_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_text_tables(archive_pages(spark, data_dir))[0]


def typed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return notes.typed_note_lines(text_rows(spark, data_dir))


# -- step views ------------------------------------------------------------------------------------


def assemble_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's pages joined in page order with no separator."""
    return text.assemble_text(archive_pages(spark, data_dir))


def extract_section(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's first operations section (null when absent)."""
    return text.extract_section(text.assemble_text(archive_pages(spark, data_dir)))


def split_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The numbered lines of every operations section."""
    return text.section_lines(archive_pages(spark, data_dir))[0]


def tokenize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The white-space tokens of every non-empty section line."""
    return text.tokenize_lines(split_lines(spark, data_dir))


def text_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tabulated rows of every well-formed operations section."""
    return text_rows(spark, data_dir)


def extract_all_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every operations section of every note, pages separated by a newline, each tabulated alone."""
    return text.all_section_tables(archive_pages(spark, data_dir))


# -- jobs ------------------------------------------------------------------------------------------


def load_archive_text(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Tabulate every archive note's operations section into pdf_text, with one status per document.

    Writes ``<out_dir>/pdf_text`` (appended) and ``<out_dir>/text_status``; returns the rows written.
    """
    out_dir = out_dir or fresh_dir(spark, "archive-text")
    rows, status = extract_text_tables(archive_pages(spark, data_dir))
    append_table(rows, f"{out_dir}/pdf_text")
    status.write.mode("overwrite").parquet(f"{out_dir}/text_status")
    return spark.read.parquet(f"{out_dir}/pdf_text")


# -- reports ---------------------------------------------------------------------------------------


def typed_note_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Note lines with typed side, security, expiry, quantity, price, value, kind and D/C."""
    return typed_lines(spark, data_dir)


def trade_side_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, quantity and value of purchases (C) and sales (V) over all archive notes."""
    return notes.trade_side_totals(typed_lines(spark, data_dir))


def daily_security_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, quantity and value per trade date, security and side."""
    return notes.daily_security_totals(typed_lines(spark, data_dir))


def net_position_by_security(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantity bought minus sold per security and expiry, with the number of notes."""
    return notes.net_position_by_security(typed_lines(spark, data_dir))


def approx_distinct_securities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: exact line count and approximate number of distinct securities."""
    return notes.approx_distinct_securities(typed_lines(spark, data_dir))


def validate_note_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Note lines failing a field check, with their problem codes; written to a quarantine table."""
    out_dir = out_dir or fresh_dir(spark, "note-line-quarantine")
    rows = text_rows(spark, data_dir)
    problems = notes.validate_note_lines(rows)
    quarantined = rows.join(problems, ["doc_id", "row_no"])
    quarantined.write.mode("overwrite").parquet(f"{out_dir}/pdf_text_quarantine")
    return spark.read.parquet(f"{out_dir}/pdf_text_quarantine").select("doc_id", "row_no", "problems")


def explain_missing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One reason for every archive note without extracted lines, and whether it counts as a success."""
    pages = archive_pages(spark, data_dir)
    rows, status = extract_text_tables(pages)
    return text.missing_reasons(pages, rows.select("doc_id").distinct(), status)


def page_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages per decoded archive document: count, max, mean and approximate median and p99."""
    return notes.page_count_quantiles(archive_pages(spark, data_dir))


# -- the same results as DuckDB statements, for checking ------------------------------------------
# Independent statements of what the text reports return, over the tables registered as views.

# White space for RE2: Unicode White_Space plus U+001C..U+001F.
_DUCK_TOKEN = r"[^\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+"

ARCHIVE_TEXT_ROWS_SQL = f"""
WITH latest AS (
  SELECT doc_id, page_no, coalesce(text, '') AS text,
         row_number() OVER (PARTITION BY doc_id, page_no ORDER BY decoded_at DESC, coalesce(text, '')) AS rn
  FROM note_pages WHERE page_no IS NOT NULL
), docs AS (
  SELECT doc_id, string_agg(text, '' ORDER BY page_no) AS text FROM latest WHERE rn = 1 GROUP BY doc_id
), located AS (
  SELECT doc_id, text, strpos(text, 'C/V') AS s,
         strpos(substring(text, strpos(text, 'C/V') + 3), chr(10) || 'Posição Ajuste') AS p
  FROM docs
), sections AS (
  SELECT doc_id, substring(text, s, p + 2) AS section FROM located WHERE s > 0 AND p > 0
), toks AS (
  SELECT doc_id,
         list_transform(list_filter(string_split(section, chr(10)), lambda l: l <> ''),
                        lambda l: regexp_extract_all(l, '{_DUCK_TOKEN}')) AS t
  FROM sections WHERE section <> ''
), good AS (
  SELECT doc_id, t[1] AS names, t[2:] AS data_rows FROM toks
  WHERE len(t) = 1 OR list_max(list_transform(t[2:], lambda r: len(r))) = len(t[1])
), numbered AS (
  SELECT doc_id, names, data_rows, unnest(generate_series(1, len(data_rows))) AS i FROM good
)
SELECT doc_id, CAST(i - 1 AS INTEGER) AS row_no, names,
       list_transform(generate_series(1, len(names)), lambda j: data_rows[i][j]) AS cells
FROM numbered
"""

_MONEY = r"-?(\d{1,3}(\.\d{3})+|\d+)(,\d+)?"

TYPED_NOTE_LINES_SQL = f"""
SELECT doc_id, row_no, cells[1] AS side, cells[2] AS security,
       CASE WHEN regexp_full_match(cells[3], '\\d{{2}}/\\d{{2}}/\\d{{4}}') THEN try_strptime(cells[3], '%d/%m/%Y')::DATE END AS expiry,
       CASE WHEN regexp_full_match(cells[4], '-?\\d+') THEN TRY_CAST(cells[4] AS BIGINT) END AS quantity,
       CASE WHEN regexp_full_match(cells[5], '{_MONEY}') THEN TRY_CAST(replace(replace(cells[5], '.', ''), ',', '.') AS DECIMAL(18,2)) END AS price,
       CASE WHEN regexp_full_match(cells[7], '{_MONEY}') THEN TRY_CAST(replace(replace(cells[7], '.', ''), ',', '.') AS DECIMAL(18,2)) END AS value,
       cells[6] AS kind, cells[8] AS dc
FROM ({ARCHIVE_TEXT_ROWS_SQL}) r
WHERE names = ['C/V', 'Mercadoria', 'Vencimento', 'Quantidade', 'Preço/Ajuste', 'Tipo', 'Valor', 'D/C']
"""

TRADE_SIDE_TOTALS_SQL = f"""
SELECT side, count(*) AS n_lines, CAST(sum(quantity) AS BIGINT) AS quantity, CAST(sum(value) AS DECIMAL(18,2)) AS value
FROM ({TYPED_NOTE_LINES_SQL}) t WHERE side IS NOT NULL GROUP BY side
"""

DAILY_SECURITY_TOTALS_SQL = f"""
SELECT trade_date, security, side, count(*) AS n_lines, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity,
       CAST(coalesce(sum(value), 0) AS DECIMAL(18,2)) AS value
FROM (SELECT *, try_strptime(regexp_extract(doc_id, '(^|/)(\\d{{4}}/\\d{{2}}/\\d{{2}})/', 2), '%Y/%m/%d')::DATE AS trade_date
      FROM ({TYPED_NOTE_LINES_SQL}) t) d
WHERE trade_date IS NOT NULL AND side IS NOT NULL AND security IS NOT NULL
GROUP BY trade_date, security, side
"""

NET_POSITION_BY_SECURITY_SQL = f"""
SELECT security, expiry,
       CAST(sum(CASE WHEN side = 'C' THEN coalesce(quantity, 0) ELSE 0 END) AS BIGINT) AS bought,
       CAST(sum(CASE WHEN side = 'V' THEN coalesce(quantity, 0) ELSE 0 END) AS BIGINT) AS sold,
       CAST(sum(CASE WHEN side = 'C' THEN coalesce(quantity, 0) ELSE 0 END)
            - sum(CASE WHEN side = 'V' THEN coalesce(quantity, 0) ELSE 0 END) AS BIGINT) AS net,
       count(DISTINCT doc_id) AS n_docs
FROM ({TYPED_NOTE_LINES_SQL}) t WHERE security IS NOT NULL GROUP BY security, expiry
"""
