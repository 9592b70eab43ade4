"""Typed note lines and the trading reports built on them.

All reports are single aggregations with map-side partial aggregation; the typed lines are a
projection of pdf_text with no shuffle of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from notarium.functions.strings import PTBR_MONEY_PATTERN, br_date, path_trade_date, ptbr_decimal, whole_number

# The column labels of a brokerage note's operations table, in order.
NOTE_LINE_NAMES = ["C/V", "Mercadoria", "Vencimento", "Quantidade", "Preço/Ajuste", "Tipo", "Valor", "D/C"]


def typed_note_lines(text_rows: DataFrame) -> DataFrame:
    """Cast pdf_text rows whose names are exactly the note-line labels to typed columns.

    A cell that does not parse gives null in its own column; the row stays.
    """
    def cell(i: int):
        return F.get(F.col("cells"), i)

    return text_rows.where(F.col("names") == F.array(*[F.lit(n) for n in NOTE_LINE_NAMES])).select(
        "doc_id",
        "row_no",
        cell(0).alias("side"),
        cell(1).alias("security"),
        br_date(cell(2)).alias("expiry"),
        whole_number(cell(3)).alias("quantity"),
        ptbr_decimal(cell(4)).alias("price"),
        ptbr_decimal(cell(6)).alias("value"),
        cell(5).alias("kind"),
        cell(7).alias("dc"),
    )


def _totals(grouped) -> DataFrame:
    return grouped.agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("quantity").cast("bigint").alias("quantity"),
        F.sum("value").cast("decimal(18,2)").alias("value"),
    )


def trade_side_totals(lines: DataFrame) -> DataFrame:
    """side, n_lines, quantity, value over all typed lines with a side; a sum without any value is null."""
    return _totals(lines.where(F.col("side").isNotNull()).groupBy("side"))


def with_trade_date(lines: DataFrame) -> DataFrame:
    """Add trade_date from the yyyy/mm/dd segments of doc_id; lines without one are dropped."""
    return lines.withColumn("trade_date", path_trade_date(F.col("doc_id"))).where(F.col("trade_date").isNotNull())


def daily_security_totals(lines: DataFrame) -> DataFrame:
    """trade_date, security, side, n_lines, quantity, value."""
    dated = with_trade_date(lines).where(F.col("side").isNotNull() & F.col("security").isNotNull())
    return _totals(dated.groupBy("trade_date", "security", "side")).fillna(0, ["quantity", "value"])


def net_position_by_security(lines: DataFrame) -> DataFrame:
    """security, expiry, bought, sold, net, n_docs; a null expiry is its own group."""
    q = F.coalesce(F.col("quantity"), F.lit(0))
    return (
        lines.where(F.col("security").isNotNull())
        .groupBy("security", "expiry")
        .agg(
            F.sum(F.when(F.col("side") == "C", q).otherwise(0)).cast("bigint").alias("bought"),
            F.sum(F.when(F.col("side") == "V", q).otherwise(0)).cast("bigint").alias("sold"),
            F.count_distinct("doc_id").alias("n_docs"),
        )
        .select("security", "expiry", "bought", "sold", (F.col("bought") - F.col("sold")).alias("net"), "n_docs")
    )


def approx_distinct_securities(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """month, n_lines (exact), n_securities (HyperLogLog++ estimate with relative error ``rsd``)."""
    return (
        with_trade_date(lines)
        .groupBy(F.date_format("trade_date", "yyyy-MM").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.approx_count_distinct("security", rsd).cast("double").alias("n_securities"),
        )
    )


def validate_note_lines(text_rows: DataFrame) -> DataFrame:
    """doc_id, row_no, problems (sorted codes) for every pdf_text row failing a field check.

    A row lacking any expected label gets only 'missing_columns'. Cells are checked untrimmed.
    """
    def cell(name: str):
        return F.get(F.col("cells"), F.array_position(F.col("names"), name) - 1)

    def check(code: str, ok):
        return F.when(~F.coalesce(ok, F.lit(False)), F.lit(code))

    missing = F.exists(F.array(*[F.lit(n) for n in NOTE_LINE_NAMES]), lambda n: ~F.array_contains("names", n))
    field_problems = F.array_compact(
        F.array(
            check("bad_side", cell("C/V").isin("C", "V")),
            check("bad_expiry", br_date(cell("Vencimento")).isNotNull()),
            check("bad_quantity", cell("Quantidade").rlike(r"^\d+$") & (F.regexp_replace(cell("Quantidade"), "^0+", "") != "")),
            check("bad_price", cell("Preço/Ajuste").rlike(PTBR_MONEY_PATTERN)),
            check("bad_value", cell("Valor").rlike(PTBR_MONEY_PATTERN)),
            check("bad_dc", cell("D/C").isin("D", "C")),
        )
    )
    problems = F.when(missing, F.array(F.lit("missing_columns"))).otherwise(F.array_sort(F.array_distinct(field_problems)))
    return text_rows.select("doc_id", "row_no", problems.alias("problems")).where(F.size("problems") > 0)


def page_count_quantiles(pages: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """n_docs, max_pages, mean_pages, p50_pages, p99_pages over documents with a decoded page."""
    per_doc = (
        pages.where(F.col("page_no").isNotNull())
        .groupBy("doc_id")
        .agg(F.count_distinct("page_no").alias("n_pages"))
    )
    return per_doc.agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.max("n_pages").cast("bigint").alias("max_pages"),
        F.avg("n_pages").alias("mean_pages"),
        F.percentile_approx("n_pages", 0.5, accuracy).cast("double").alias("p50_pages"),
        F.percentile_approx("n_pages", 0.99, accuracy).cast("double").alias("p99_pages"),
    )
