"""Tables found without any layout rule: from ruling lines, and from gaps between words.

Ruling lines that touch form a table of their own. What the lines leave over of a page is clustered into text
rows, and runs of rows with several cells form further tables, whose columns are inferred. A page is the
largest unit that a task holds.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from notarium.operators import layout
from notarium.session import cut_lineage

TOUCH = 1.0
ROUNDING = layout.EPSILON
PAGE = ["doc_id", "page_no"]
TABLE_EDGES = ["left", "top", "right", "bottom"]


# Ship the function that runs inside tasks by value, so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def touching_groups(boxes: np.ndarray, touch: float = TOUCH) -> np.ndarray:
    """Number the groups of boxes (x0, y0, x1, y1) that lie within ``touch`` of each other, directly or over others."""
    group, rest, number = np.empty(len(boxes), int), np.arange(len(boxes)), 0
    while len(rest):
        reached, rest = [rest[:1]], rest[1:]
        group[reached[0]] = number
        while reached and len(rest):
            for i in reached.pop():
                away = np.maximum(boxes[rest, :2] - boxes[i, 2:], boxes[i, :2] - boxes[rest, 2:]).clip(0)
                near = np.hypot(*away.T) <= touch + ROUNDING
                if near.any():
                    group[rest[near]] = number
                    reached.append(rest[near])
                    rest = rest[~near]
        number += 1
    return group


def ruled_areas(rulings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The tables that ruling lines form, given as segments (doc_id, page_no, x0, y0, x1, y1).

    Returns the areas (doc_id, page_no, area_no, left, top, right, bottom), numbered from the top, then the
    left, and the positions of their lines as ``layout.ruled_grid`` takes them. Slanted segments are ignored,
    and so are groups with fewer than two lines either way. Areas and lines are materialized: every later step
    reads them several times, and a plan that repeats their steps each time outgrows the driver's memory.
    """

    def label(page: pd.DataFrame) -> pd.DataFrame:
        return page.assign(area=touching_groups(page[["left", "bottom", "right", "top"]].to_numpy()))

    vertical, horizontal = (F.abs(F.col(a) - F.col(b)) < layout.EPSILON for a, b in (("x0", "x1"), ("y0", "y1")))
    segments = rulings.where(vertical | horizontal).select(
        *PAGE, F.least("x0", "x1").alias("left"), F.greatest("y0", "y1").alias("top"), F.greatest("x0", "x1").alias("right"),
        F.least("y0", "y1").alias("bottom"), F.when(vertical, "xs").otherwise("ys").alias("axis"),
    ).distinct()
    labelled = segments.groupBy(*PAGE).applyInPandas(label, StructType([*segments.schema.fields, StructField("area", LongType())]))
    grouped = cut_lineage(labelled, "ruling-groups")
    boxes = grouped.groupBy(*PAGE, "area").agg(
        F.min("left").alias("left"), F.max("top").alias("top"), F.max("right").alias("right"), F.min("bottom").alias("bottom"),
    )
    pos = F.when(F.col("axis") == "xs", F.col("left")).otherwise(F.col("bottom"))
    lines = layout.line_positions(grouped.select(*PAGE, F.lit("ruled").alias("region"), F.col("area").alias("area_no"), F.lit(None).cast("string").alias("rule"), "axis", pos.alias("pos")))
    order = Window.partitionBy(*PAGE).orderBy(F.desc("top"), "left", F.desc("bottom"), "right", "area")
    areas = boxes.join(lines.select(*PAGE, F.col("area_no").alias("area")), [*PAGE, "area"]).withColumn("area_no", (F.row_number().over(order) - 1).cast("int"))
    numbered = lines.withColumnRenamed("area_no", "area").join(areas.select(*PAGE, "area", "area_no"), [*PAGE, "area"]).drop("area")
    return cut_lineage(areas.select(*PAGE, "area_no", *TABLE_EDGES), "ruled-areas"), cut_lineage(numbered, "ruled-lines")


def _inside() -> Column:
    return layout.centre_x().between(F.col("left"), F.col("right")) & layout.centre_y().between(F.col("bottom"), F.col("top"))


def ruled_tables(words: DataFrame, rulings: DataFrame) -> DataFrame:
    """Every ruled table: doc_id, page_no, area_no, left, top, right, bottom, row_no, cells; empty rows stay."""
    areas, lines = ruled_areas(rulings)
    return _ruled_rows(words.select(*layout.WORD_COLUMNS).distinct(), areas, lines)


def _ruled_rows(words: DataFrame, areas: DataFrame, lines: DataFrame) -> DataFrame:
    cropped = words.join(areas, PAGE).where(_inside()).withColumn("region", F.lit("ruled")).drop(*TABLE_EDGES)
    rows = layout.ruled_grid(cropped, lines)
    return rows.join(areas, [*PAGE, "area_no"]).select(*PAGE, "area_no", *TABLE_EDGES, "row_no", "cells")


def gap_tables(words: DataFrame) -> DataFrame:
    """Tables found by the gaps in runs of text rows: doc_id, page_no, left, top, right, bottom, row_no, cells.

    ``words`` are all that may belong to such a table; the columns of each are inferred from its own rows.
    """
    pages = words.select(*layout.WORD_COLUMNS, F.lit("page").alias("region"), F.lit(0).alias("area_no"))
    rows = cut_lineage(layout.cluster_rows(pages), "page-rows")  # read by each step below
    found = layout.tabular_runs(rows).select(*PAGE, F.col("run").alias("area_no"), "first_row", "last_row", *TABLE_EDGES)
    inside = F.col("row_no").between(F.col("first_row"), F.col("last_row"))
    own = rows.drop("area_no").join(found.select(*PAGE, "area_no", "first_row", "last_row"), PAGE).where(inside)
    own = own.withColumn("row_no", F.col("row_no") - F.col("first_row")).withColumn("rule", F.lit(None).cast("string"))
    cells = layout.build_grid(layout.assign_columns(own.join(layout.infer_separators(own), layout.FRAGMENT)))
    return cells.join(found, [*PAGE, "area_no"]).select(*PAGE, *TABLE_EDGES, "row_no", "cells")


def _from_corner(words: DataFrame, rulings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both with coordinates counted from the lowest and leftmost of each page, so that only distances matter."""
    corners = words.select(*PAGE, "x0", "y0").unionByName(rulings.select(*PAGE, F.least("x0", "x1").alias("x0"), F.least("y0", "y1").alias("y0")))
    corners = corners.groupBy(*PAGE).agg(F.min("x0").alias("left"), F.min("y0").alias("bottom"))

    def moved(df: DataFrame) -> DataFrame:
        start = {"x0": "left", "x1": "left", "y0": "bottom", "y1": "bottom"}
        columns = [F.round(F.col(c) - F.col(start[c]), 6).alias(c) if c in start else F.col(c) for c in df.columns]
        return df.join(corners, PAGE).select(*columns)

    return moved(words), moved(rulings)


def all_tables(words: DataFrame, rulings: DataFrame) -> DataFrame:
    """Every table of every page: doc_id, page_no, table_no, ruled, row_no, cells.

    Ruled tables come first; words outside all of them may form further ones. Tables are numbered from the
    top of the page, then from the left. Where on the page everything lies makes no difference.
    """
    words, rulings = _from_corner(words.select(*layout.WORD_COLUMNS).distinct(), rulings.select(*PAGE, "x0", "y0", "x1", "y1"))
    words = cut_lineage(words, "placed-words")
    areas, lines = ruled_areas(rulings)
    covered = words.join(areas, PAGE).where(_inside()).select(*layout.WORD_COLUMNS).distinct()
    outside = words.join(covered, layout.WORD_COLUMNS, "left_anti")
    ruled = _ruled_rows(words, areas, lines).select(*PAGE, *TABLE_EDGES, "row_no", "cells", F.lit(True).alias("ruled"))
    every = ruled.unionByName(gap_tables(outside).withColumn("ruled", F.lit(False)))
    order = Window.partitionBy(*PAGE).orderBy(F.desc("top"), "left", F.desc("bottom"), "right", "ruled")
    return every.select(*PAGE, (F.dense_rank().over(order) - 1).alias("table_no"), "ruled", "row_no", "cells")
