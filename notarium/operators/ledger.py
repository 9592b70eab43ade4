"""Trades and charges gathered from differently shaped tables of brokerage notes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from notarium.functions.strings import comma_decimal, sanitize_name, strip_space, whole_number

TRADE_COLUMNS = ["side", "security", "expiry", "quantity", "price", "kind", "value", "dc"]

# '1.234,56', '-1234' or '0,03': points group digits in threes, a comma comes before two decimals.
AMOUNT_PATTERN = r"^-?(\d{1,3}(\.\d{3})+|\d+)(,\d{2})?$"


def trade_lines(rows: DataFrame) -> DataFrame:
    """doc_id and the typed TRADE_COLUMNS of every row that states a trade.

    A trade has eight cells, the first of them 'C' or 'V'. The characters '.', '/' and 'n' are deleted
    from every cell, as layout rules do, so both extractors' cells compare equal. Empty cells and
    cells that do not parse are null.
    """
    def cell(i: int) -> Column:
        return F.nullif(strip_space(F.translate(F.get("cells", F.lit(i)), "./n", "")), F.lit(""))

    expiry = F.when(cell(2).rlike(r"^\d{8}$"), F.try_to_date(cell(2), "ddMMyyyy"))
    typed = [cell(0), cell(1), expiry, whole_number(cell(3)), comma_decimal(cell(4)), cell(5), comma_decimal(cell(6)), cell(7)]
    is_trade = (F.size("cells") == len(TRADE_COLUMNS)) & strip_space(F.get("cells", F.lit(0))).isin("C", "V")
    return rows.where(is_trade).select("doc_id", *[c.alias(name) for c, name in zip(typed, TRADE_COLUMNS, strict=True)])


def trade_ledger(text_rows: DataFrame, layout_rows: DataFrame) -> DataFrame:
    """Every distinct trade line of a document, with the rows of each extractor that state it.

    Columns: doc_id, TRADE_COLUMNS, n_text, n_layout. Nulls count as equal.
    """
    found = trade_lines(text_rows).withColumn("from_text", F.lit(True)).unionByName(
        trade_lines(layout_rows).withColumn("from_text", F.lit(False))
    )
    return found.groupBy("doc_id", *TRADE_COLUMNS).agg(
        F.count_if("from_text").alias("n_text"), F.count_if(~F.col("from_text")).alias("n_layout")
    )


def note_charges(summary_rows: DataFrame) -> DataFrame:
    """doc_id, item, amount: the fees and totals of each document's summary table, whatever its shape.

    A row named '0', '1', '2' states one item, its label in the second cell and its amount in the
    third. In any other row every name is a label with its amount below it. Cells that are no amount
    and labels without a letter or underscore state nothing; an item's amounts are summed.
    """
    listed = F.array(F.struct(F.get("cells", F.lit(1)).alias("label"), F.get("cells", F.lit(2)).alias("stated")))
    headed = F.transform("names", lambda name, i: F.struct(name.alias("label"), F.get("cells", i).alias("stated")))
    is_listed = F.col("names") == F.array(F.lit("0"), F.lit("1"), F.lit("2"))
    entries = summary_rows.select("doc_id", F.inline(F.when(is_listed, listed).otherwise(headed)))
    stated = strip_space(F.col("stated"))
    return (
        entries.where(stated.rlike(AMOUNT_PATTERN))
        .select("doc_id", sanitize_name(strip_space(F.col("label"))).alias("item"), comma_decimal(F.translate(stated, ".", "")).alias("amount"))
        .where(~F.col("item").rlike(r"^\d*$"))
        .groupBy("doc_id", "item")
        .agg(F.sum("amount").cast("decimal(18,2)").alias("amount"))
    )
