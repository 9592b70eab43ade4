"""Table shaping: header promotion, leading-column drop, fragment union, header attachment, dates, names.

Rows are (doc_id, region, page_no, area_no, row_no, names, cells). Fragment-level steps use windows
keyed by the fragment; document-level steps aggregate per document first (one small row each) and
join back on the key, which adaptive execution splits when one document is very large.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from notarium.functions.strings import sanitize_name

FRAGMENT = ["doc_id", "region", "page_no", "area_no"]
ROW_KEY = [*FRAGMENT, "row_no"]


def numeric_names(cells: Column) -> Column:
    return F.transform(cells, lambda _c, i: i.cast("string"))


def promote_header(grids: DataFrame) -> DataFrame:
    """Make each fragment's first row its names when ``fix`` is on and it has two or more rows.

    Input needs ``fix``; output: doc_id, region, page_no, area_no, row_no, promoted, names, cells
    (plus any other input columns).
    """
    w = Window.partitionBy(*FRAGMENT)
    first = F.min_by(F.struct("row_no", "cells"), F.col("row_no")).over(w)
    promoted = F.col("fix") & (F.count(F.lit(1)).over(w) >= 2)
    return (
        grids.withColumn("_first", first)
        .withColumn("promoted", promoted)
        .where(~F.col("promoted") | (F.col("row_no") != F.col("_first.row_no")))
        .withColumn("names", F.when(F.col("promoted"), F.col("_first.cells")).otherwise(numeric_names(F.col("cells"))))
        .drop("_first")
    )


def drop_leading_column(rows: DataFrame) -> DataFrame:
    """For promoted rows, remove every position whose name equals the first name (exact match)."""
    lead = F.get(F.col("names"), 0)
    kept = F.filter(F.arrays_zip(F.col("names").alias("n"), F.col("cells").alias("c")), lambda p: ~p.n.eqNullSafe(lead))
    return rows.withColumn("_kept", F.when(F.col("promoted"), kept)).select(
        *[c for c in rows.columns if c not in ("names", "cells")],
        F.when(F.col("promoted"), F.col("_kept.n")).otherwise(F.col("names")).alias("names"),
        F.when(F.col("promoted"), F.col("_kept.c")).otherwise(F.col("cells")).alias("cells"),
    )


def union_fragments(rows: DataFrame) -> DataFrame:
    """Align every row of a document's region to the region's names, in first-appearance order.

    The region's names are the distinct names over its fragments stacked by (page_no, area_no), rows by
    row_no; a row gets null where its fragment lacks a name, and a fragment's first occurrence of a
    repeated name counts. Equal rows are all kept.
    """
    return align_rows(rows, region_names(rows))


def region_names(rows: DataFrame) -> DataFrame:
    """doc_id, region, all_names: the distinct names of each document's region, in first-appearance order."""
    per_fragment = rows.groupBy(*FRAGMENT).agg(F.min_by("names", "row_no").alias("frag_names"))
    # One entry per distinct name list (with its first fragment), not per page: a note that repeats
    # its table on every page contributes one list however many pages it has.
    layouts = per_fragment.groupBy("doc_id", "region", "frag_names").agg(
        F.min(F.struct("page_no", "area_no")).alias("first")
    )
    return layouts.groupBy("doc_id", "region").agg(
        F.array_distinct(
            F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("first", "frag_names"))), lambda f: f.frag_names))
        ).alias("all_names")
    )


def align_rows(rows: DataFrame, names: DataFrame) -> DataFrame:
    """Give every row a cell for each of its region's ``names`` (see ``region_names``), null where it has none."""
    aligned = F.transform("all_names", lambda n: F.get(F.col("cells"), F.array_position(F.col("names"), n).cast("int") - 1))
    # Align before renaming: a later select item named "names" would shadow the row's own names.
    return (
        rows.join(names.hint("shuffle_hash"), ["doc_id", "region"])
        .withColumn("cells", aligned)
        .withColumn("names", F.col("all_names"))
        .drop("all_names")
    )


def first_header_row(header_rows: DataFrame) -> DataFrame:
    """doc_id, names, cells of each document's earliest header row by (page_no, area_no, row_no)."""
    first = F.min_by(F.struct("names", "cells"), F.struct("page_no", "area_no", "row_no"))
    return header_rows.groupBy("doc_id").agg(first.alias("h")).select("doc_id", F.col("h.names").alias("names"), F.col("h.cells").alias("cells"))


def with_header(rows: DataFrame, header: DataFrame) -> DataFrame:
    """Add ``header``, the document's first header record (names, cells), null where it has none."""
    return rows.join(header.select("doc_id", F.struct("names", "cells").alias("header")).hint("shuffle_hash"), "doc_id", "left")


def with_page_header(rows: DataFrame, header_rows: DataFrame) -> DataFrame:
    """Add ``header``, the first header record of the row's own page, else that of the document."""
    first = F.min_by(F.struct("names", "cells"), F.struct("area_no", "row_no"))
    per_page = header_rows.groupBy("doc_id", "page_no").agg(first.alias("p"))
    found = with_header(rows.join(per_page.hint("shuffle_hash"), ["doc_id", "page_no"], "left"), first_header_row(header_rows))
    return found.withColumn("header", F.coalesce("p", "header")).drop("p")


def append_header(rows: DataFrame) -> DataFrame:
    """Append the names and cells of ``header`` to the row's own; rows without one pass unchanged."""
    return rows.select(
        *[c for c in rows.columns if c not in ("names", "cells", "header")],
        *[F.when(F.col("header").isNull(), F.col(c)).otherwise(F.concat(c, f"header.{c}")).alias(c) for c in ("names", "cells")],
    )


def attach_header(rows: DataFrame, header: DataFrame) -> DataFrame:
    """Append the document's first header record to every row; rows without one pass unchanged."""
    return append_header(with_header(rows, header))


def attach_page_header(rows: DataFrame, header_rows: DataFrame) -> DataFrame:
    """Append the first header row of the row's own page, else the document's first header record."""
    return append_header(with_page_header(rows, header_rows))


def stamp_insertion_date(rows: DataFrame, run_date: dt.date | None = None) -> DataFrame:
    """Add insertion_date: the run's date at midnight, without time zone (default: today)."""
    day = F.lit(run_date) if run_date is not None else F.current_date()
    return rows.withColumn("insertion_date", day.cast("timestamp_ntz"))


def sanitize_names(rows: DataFrame) -> DataFrame:
    """Clean names of main rows always and of small rows when ``sanitize`` is on."""
    cleaned = F.transform("names", sanitize_name)
    apply = (F.col("region") == "main") | ((F.col("region") == "small") & F.coalesce(F.col("sanitize"), F.lit(True)))
    return rows.withColumn("names", F.when(apply, cleaned).otherwise(F.col("names")))


def drop_empty_tables(records: DataFrame, regions: DataFrame) -> DataFrame:
    """doc_id, region, n_rows, written for every main or small region a document's rule defines."""
    defined = regions.where(F.col("region").isin("main", "small")).select("doc_id", "region").distinct()
    counts = records.groupBy("doc_id", "region").agg(F.count(F.lit(1)).alias("n_rows"))
    return defined.join(counts, ["doc_id", "region"], "left").select(
        "doc_id", "region", F.coalesce("n_rows", F.lit(0)).alias("n_rows"), (F.coalesce("n_rows", F.lit(0)) > 0).alias("written")
    )


def counted_names() -> Column:
    """The row's names with their places: name, nth (its how-manieth occurrence in the row, from 0) and at."""
    earlier = lambda i: F.filter(F.slice("names", F.lit(1), i), lambda x: x == F.get("names", i))
    return F.transform("names", lambda name, i: F.struct(name.alias("name"), F.size(earlier(i)).alias("nth"), i.alias("at")))


def widen(records: DataFrame, names: list[str], keys: list[str]) -> DataFrame:
    """A wide table with one column per name in ``names`` (a declared or collected list).

    Empty names become ``col_<i>`` and repeated ones get a ``_<k>`` suffix; the k-th column of a name takes
    the row's k-th value under it. The columns of a row's names are looked up once per distinct list of
    names, so a row's cost is that of its columns, however many names it has.
    """
    columns, seen, labels = [], {}, {}
    for i, name in enumerate(names):
        nth = seen[name] = seen.get(name, -1) + 1
        columns.append((name, nth, i))
        base = label = name or f"col_{i}"
        suffix = 1
        while label in labels:
            suffix += 1
            label = f"{base}_{suffix}"
        labels[label] = i
    known = records.sparkSession.createDataFrame(columns, "name string, nth int, number int")
    layouts = records.select("names").distinct().select("names", F.inline(counted_names()))
    places = layouts.join(known, ["name", "nth"]).groupBy("names").agg(F.array_sort(F.collect_list(F.struct("number", "at"))).alias("places"))

    def with_gap(place: Column, i: Column) -> Column:
        """The place's cell after a null for every column since the place before it."""
        before = F.coalesce(F.get("places", i - 1).number, F.lit(-1))
        return F.concat(F.array_repeat(F.lit(None).cast("string"), place.number - before - 1), F.array(F.get("cells", place.at)))

    rows = records.select(*keys, "names", "cells").join(places, "names", "left")
    wide = rows.select(*keys, F.flatten(F.transform("places", with_gap)).alias("_values"))
    return wide.select(*keys, *[F.get("_values", F.lit(i)).alias(label) for label, i in labels.items()])
