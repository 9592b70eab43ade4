"""Layout extractor: positioned words -> cropped fragments -> text rows -> cells -> grids.

A fragment is (doc_id, region, page_no, area_no). Words are joined to the page's region areas on
(doc_id, page_no), so a note with many pages spreads over many tasks. Every later window, aggregate and
join is keyed by the fragment (or a superset of it), so the words are shuffled once: the window that
numbers rows also drops exact repeated words, which are adjacent in its ordering and never change the
row boundaries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FRAGMENT = ["doc_id", "region", "page_no", "area_no"]
WORD_COLUMNS = ["doc_id", "page_no", "word_no", "x0", "y0", "x1", "y1", "text"]
DEFAULT_TOLERANCE = 2.0
# Absorbs binary rounding of coordinates given to a few decimals, so 2.0 pt apart stays "not more than 2".
EPSILON = 1e-9


# Words that one task sorts. They shrink so well in a shuffle that partitions sized by their bytes hold
# millions of them, which then spill to disk.
WORDS_PER_TASK = 200_000


def spread_pages(words: DataFrame) -> DataFrame:
    """``words`` shuffled by page into partitions of at most about ``WORDS_PER_TASK``; few words stay as they are."""
    n_tasks = words.count() // WORDS_PER_TASK + 1
    return words.repartition(n_tasks, "doc_id", "page_no") if n_tasks > 1 else words


def centre_x() -> Column:
    return (F.col("x0") + F.col("x1")) / 2


def centre_y() -> Column:
    return (F.col("y0") + F.col("y1")) / 2


def crop_regions(words: DataFrame, regions: DataFrame) -> DataFrame:
    """Words whose centre lies inside a region area on a selected page; whole pages for regions without one.

    ``regions`` holds one row per (doc_id, page_no, rule, region, area_no) with left/top/right/bottom
    (null for a whole page) and the region's flavor. One output row per word and containing area.
    """
    units = regions.select("doc_id", "page_no", "rule", "region", "area_no", "left", "top", "right", "bottom", "flavor")
    inside = F.col("left").isNull() | (
        centre_x().between(F.col("left"), F.col("right")) & centre_y().between(F.col("bottom"), F.col("top"))
    )
    return words.select(*WORD_COLUMNS).join(units.hint("shuffle_hash"), ["doc_id", "page_no"]).where(inside)


def cluster_rows(cropped: DataFrame, tolerance: float = DEFAULT_TOLERANCE) -> DataFrame:
    """Number each fragment's text rows, top to bottom; exact repeated words are dropped.

    Words are ordered by y0 descending, then x0, then word_no; a word opens a new row when its baseline
    is more than ``tolerance`` below the previous word's.
    """
    w = Window.partitionBy(*FRAGMENT).orderBy(
        F.col("y0").desc(), "x0", "word_no", "x1", "y1", "text"
    )
    previous = F.lag(F.struct(*WORD_COLUMNS)).over(w)
    opens = F.when(F.lag("y0").over(w) - F.col("y0") > tolerance + EPSILON, 1).otherwise(0)
    return (
        cropped.withColumn("is_repeat", F.coalesce(previous == F.struct(*WORD_COLUMNS), F.lit(False)))
        .withColumn("row_no", F.sum(opens).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("int"))
        .where(~F.col("is_repeat"))
        .drop("is_repeat")
    )


def infer_separators(rows: DataFrame) -> DataFrame:
    """Column separators for fragments without any: doc_id, region, page_no, area_no, separators.

    Take the fragment's rows with the most frequent word count (ties: the larger count), merge their
    words' [x0, x1] intervals wherever they overlap or touch, and cut midway between merged intervals.
    """
    per_row = rows.groupBy(*FRAGMENT, "row_no").agg(F.collect_list(F.struct("x0", "x1")).alias("row_spans"))
    typical = (
        per_row.groupBy(*FRAGMENT, F.size("row_spans").alias("n_words"))
        .agg(F.count(F.lit(1)).alias("freq"), F.flatten(F.collect_list("row_spans")).alias("spans"))
        .groupBy(*FRAGMENT)
        .agg(F.max_by("spans", F.struct("freq", "n_words")).alias("spans"))
    )
    spans = typical.select(*FRAGMENT, F.inline("spans"))
    by_x = Window.partitionBy(*FRAGMENT).orderBy("x0", "x1")
    reach = F.max("x1").over(by_x.rowsBetween(Window.unboundedPreceding, -1))
    islands = (
        spans.withColumn("opens", F.when(reach.isNull() | (F.col("x0") > reach + EPSILON), 1).otherwise(0))
        .withColumn("island", F.sum("opens").over(by_x.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .groupBy(*FRAGMENT, "island")
        .agg(F.min("x0").alias("lo"), F.max("x1").alias("hi"))
    )
    merged = islands.groupBy(*FRAGMENT).agg(F.array_sort(F.collect_list(F.struct("lo", "hi"))).alias("iv"))
    n = F.size("iv") - 1
    cuts = F.zip_with(F.slice("iv", 1, n), F.slice("iv", 2, n), lambda a, b: (a.hi + b.lo) / 2)
    return merged.select(*FRAGMENT, F.when(n > 0, cuts).otherwise(F.array().cast("array<double>")).alias("separators"))


def assign_columns(rows: DataFrame) -> DataFrame:
    """Add col_no: the number of separators at or left of the word's horizontal centre."""
    cx = centre_x()
    return rows.withColumn("col_no", F.size(F.filter("separators", lambda s: s <= cx)))


def build_grid(columns: DataFrame) -> DataFrame:
    """One row of N+1 cells per text row; a cell joins its words left to right with one space."""
    words = F.array_sort(F.collect_list(F.struct("col_no", "x0", "word_no", "text")))
    grouped = columns.groupBy(*FRAGMENT, "rule", "row_no").agg(
        words.alias("ws"), F.max(F.size("separators")).alias("n_sep")
    )
    cells = F.transform(
        F.sequence(F.lit(0), F.col("n_sep")),
        lambda c: F.array_join(F.transform(F.filter("ws", lambda w: w.col_no == c), lambda w: w.text), " "),
    )
    return grouped.select(*FRAGMENT, "rule", "row_no", cells.alias("cells"))


def strip_chars(grids: DataFrame) -> DataFrame:
    """Delete every character of the row's ``strip_text`` from every cell; '' stays ''."""
    return grids.withColumn("cells", F.transform("cells", lambda c: F.call_function("translate", c, F.col("strip_text"), F.lit(""))))


# -- ruled (lattice) regions ----------------------------------------------------------------------

LINE_MERGE = 1.0


def _axis_lines(segments: DataFrame, axis: str) -> DataFrame:
    """Distinct line positions per fragment and axis, positions within 1 pt merged into one line."""
    w = Window.partitionBy(*FRAGMENT).orderBy("pos")
    return (
        segments.where(F.col("axis") == axis)
        .select(*FRAGMENT, "pos")
        .distinct()
        .withColumn("opens", F.when(F.col("pos") - F.lag("pos").over(w) <= LINE_MERGE, 0).otherwise(1))
        .withColumn("line", F.sum("opens").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .groupBy(*FRAGMENT, "line")
        .agg(F.min("pos").alias("pos"))
        .groupBy(*FRAGMENT)
        .agg(F.array_sort(F.collect_list("pos")).alias(axis))
    )


def ruled_boundaries(rulings: DataFrame, regions: DataFrame) -> DataFrame:
    """Column boundaries (xs, ascending) and row boundaries (ys, descending) per lattice fragment."""
    segs = rulings.select("doc_id", "page_no", "x0", "y0", "x1", "y1").distinct()
    units = regions.where(F.col("flavor") == "lattice").select(
        "doc_id", "page_no", "rule", "region", "area_no", "left", "top", "right", "bottom"
    )
    vertical = F.abs(F.col("x0") - F.col("x1")) < EPSILON
    horizontal = F.abs(F.col("y0") - F.col("y1")) < EPSILON
    placed = segs.join(units, ["doc_id", "page_no"]).select(
        *FRAGMENT,
        "rule",
        F.when(vertical & F.col("x0").between(F.col("left"), F.col("right")), F.lit("xs"))
        .when(horizontal & F.col("y0").between(F.col("bottom"), F.col("top")), F.lit("ys"))
        .alias("axis"),
        F.when(vertical, F.col("x0")).otherwise(F.col("y0")).alias("pos"),
    ).where(F.col("axis").isNotNull())
    return line_positions(placed)


def line_positions(placed: DataFrame) -> DataFrame:
    """Line positions (xs, ascending; ys, descending) per fragment from (*fragment, rule, axis, pos).

    Fragments with fewer than two lines on an axis are left out.
    """
    rules = placed.select(*FRAGMENT, "rule").distinct()
    return (
        _axis_lines(placed, "xs")
        .join(_axis_lines(placed, "ys"), FRAGMENT)
        .join(rules, FRAGMENT)
        .withColumn("ys", F.reverse("ys"))
        .where((F.size("xs") >= 2) & (F.size("ys") >= 2))
    )


def ruled_grid(cropped: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Grid rows of lattice fragments: one per box row (0 at the top), one cell per box column.

    A word belongs to the box holding its centre; words outside every box are dropped.
    """
    cx, cy = centre_x(), centre_y()
    words = (
        cropped.join(boundaries.drop("rule"), FRAGMENT)
        .withColumn("col_no", F.size(F.filter("xs", lambda x: x <= cx)) - 1)
        .withColumn("row_no", (F.size(F.filter("ys", lambda y: y >= cy)) - 1).cast("int"))
        .where(
            (F.col("col_no") >= 0) & (F.col("col_no") < F.size("xs") - 1)
            & (F.col("row_no") >= 0) & (F.col("row_no") < F.size("ys") - 1)
        )
    )
    per_row = words.groupBy(*FRAGMENT, "row_no").agg(
        F.array_sort(F.collect_list(F.struct("col_no", "x0", "word_no", "text"))).alias("ws")
    )
    all_rows = boundaries.select(
        *FRAGMENT, "rule", F.size("xs").alias("n_x"),
        F.explode(F.sequence(F.lit(0), F.size("ys") - 2)).alias("row_no"),
    ).withColumn("row_no", F.col("row_no").cast("int"))
    cells = F.transform(
        F.sequence(F.lit(0), F.col("n_x") - 2),
        lambda c: F.array_join(
            F.transform(F.filter(F.coalesce("ws", F.array().cast(per_row.schema["ws"].dataType)), lambda w: w.col_no == c), lambda w: w.text),
            " ",
        ),
    )
    return all_rows.join(per_row, [*FRAGMENT, "row_no"], "left").select(*FRAGMENT, "rule", "row_no", cells.alias("cells"))


# -- table detection ------------------------------------------------------------------------------

def tabular_runs(rows: DataFrame, gap: float = 7.2, min_cells: int = 2, min_rows: int = 2) -> DataFrame:
    """Runs of consecutive text rows with several cells: doc_id, page_no, run, their edges and their rows.

    ``rows`` are clustered words of whole pages (cluster_rows over region 'page'). A row's cells are
    the runs of words separated by more than ``gap`` points; rows with at least ``min_cells`` cells that
    follow each other form one run, kept when it has ``min_rows`` rows.
    """
    by_x = Window.partitionBy(*FRAGMENT, "row_no").orderBy("x0", "word_no")
    cells = (
        rows.withColumn("new_cell", F.when(F.col("x0") - F.lag("x1").over(by_x) > gap + EPSILON, 1).otherwise(0))
        .groupBy(*FRAGMENT, "row_no")
        .agg(
            (F.sum("new_cell") + 1).alias("n_cells"),
            F.min("x0").alias("left"), F.max("x1").alias("right"),
            F.min("y0").alias("bottom"), F.max("y1").alias("top"),
        )
    )
    by_row = Window.partitionBy(*FRAGMENT).orderBy("row_no")
    return (
        cells.withColumn("tabular", F.col("n_cells") >= min_cells)
        .withColumn("starts", F.when(F.col("tabular") & ~F.coalesce(F.lag("tabular").over(by_row), F.lit(False)), 1).otherwise(0))
        .withColumn("run", F.sum("starts").over(by_row.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .where(F.col("tabular"))
        .groupBy("doc_id", "page_no", "run")
        .agg(
            F.count(F.lit(1)).alias("n_rows"), F.min("row_no").alias("first_row"), F.max("row_no").alias("last_row"),
            F.min("left").alias("left"), F.max("top").alias("top"),
            F.max("right").alias("right"), F.min("bottom").alias("bottom"),
        )
        .where(F.col("n_rows") >= min_rows)
    )


def detect_regions(rows: DataFrame, gap: float = 7.2, min_cells: int = 2, min_rows: int = 2) -> DataFrame:
    """Candidate table areas per page, one per run of tabular rows.

    Output: doc_id, page_no, area_no, left, top, right, bottom, n_rows.
    """
    return tabular_runs(rows, gap, min_cells, min_rows).select(
        "doc_id", "page_no", (F.col("run") - 1).cast("int").alias("area_no"), "left", "top", "right", "bottom", "n_rows"
    )
