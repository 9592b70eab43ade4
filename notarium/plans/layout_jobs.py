"""Layout-path jobs over positioned words (``note_words``), rulings, the catalog and the rules.

``LayoutPlan`` builds every stage lazily from the same inputs, so each step report is a view of the
job's own plan rather than a second implementation. Each public function takes ``(spark, data_dir)``.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from notarium.operators import layout, rules, shaping
from notarium.session import cut_lineage, fresh_dir
from notarium.sources.tables import read_table

RECORD_COLUMNS = ["doc_id", "target", "page_no", "area_no", "row_no", "names", "cells", "insertion_date"]


class LayoutPlan:
    """The layout extractor's stages over one set of inputs."""

    def __init__(self, words: DataFrame, rulings: DataFrame, catalog: DataFrame, rule_table: DataFrame,
                 run_date: dt.date | None = None, tolerance: float = layout.DEFAULT_TOLERANCE):
        self.words = words.select(*layout.WORD_COLUMNS)
        self.rulings = rulings
        self.catalog = catalog
        # Configuration: read once into a size-checked local relation shared by every stage.
        self.rule_table = rule_table.select(*rules.RULE_COLUMNS)
        self.run_date = run_date
        self.tolerance = tolerance

    @cached_property
    def attributes(self) -> DataFrame:
        return rules.parsed_rules(self.rule_table)

    @cached_property
    def doc_rules(self) -> DataFrame:
        return rules.resolve_rules(self.catalog, self.rule_table, self.words)

    @cached_property
    def regions(self) -> DataFrame:
        return rules.apply_rules(self.doc_rules, self.rule_table)

    @cached_property
    def doc_pages(self) -> DataFrame:
        return rules.document_pages(self.words)

    @cached_property
    def page_regions(self) -> DataFrame:
        return rules.page_regions(self.regions, self.doc_pages)

    @cached_property
    def cropped(self) -> DataFrame:
        return layout.crop_regions(layout.spread_pages(self.words), self.page_regions)

    @cached_property
    def stream_words(self) -> DataFrame:
        """Cropped words of stream regions, with the region's separators (null when it has none)."""
        seps = self.attributes.select("rule", "region", "area_no", "separators")
        return self.cropped.where(F.col("flavor") != "lattice").join(seps, ["rule", "region", "area_no"])

    @cached_property
    def clustered(self) -> DataFrame:
        """Text rows of every stream fragment (one window over all stream words)."""
        return layout.cluster_rows(self.stream_words, self.tolerance)

    @cached_property
    def fixed_rows(self) -> DataFrame:
        return self.clustered.where(F.col("separators").isNotNull())

    @cached_property
    def open_rows(self) -> DataFrame:
        return self.clustered.where(F.col("separators").isNull())

    @cached_property
    def inferred(self) -> DataFrame:
        return layout.infer_separators(self.open_rows)

    @cached_property
    def stream_grids(self) -> DataFrame:
        inferred = self.open_rows.drop("separators").join(self.inferred.hint("shuffle_hash"), layout.FRAGMENT)
        fixed, found = (layout.build_grid(layout.assign_columns(rows)) for rows in (self.fixed_rows, inferred))
        return fixed.unionByName(found)

    @cached_property
    def boundaries(self) -> DataFrame:
        return layout.ruled_boundaries(self.rulings, self.page_regions)

    @cached_property
    def lattice_grids(self) -> DataFrame:
        words = self.cropped.where(F.col("flavor") == "lattice").dropDuplicates([*layout.WORD_COLUMNS, "region", "area_no"])
        return layout.ruled_grid(words, self.boundaries)

    @cached_property
    def grids(self) -> DataFrame:
        """All grid rows, with their region's settings."""
        attrs = self.attributes.select("rule", "region", "area_no", "fix", "sanitize", "strip_text", "name")
        return self.stream_grids.unionByName(self.lattice_grids).join(attrs, ["rule", "region", "area_no"])

    @cached_property
    def stripped(self) -> DataFrame:
        return layout.strip_chars(self.grids)

    @cached_property
    def promoted(self) -> DataFrame:
        return shaping.promote_header(self.stripped)

    @cached_property
    def dropped(self) -> DataFrame:
        """Promoted rows without their leading column, materialized in the shared checkpoint folder.

        Everything before this point works within pages, after one shuffle of the words. The steps after it
        read these (much fewer) rows several times, so the cut keeps their plans short and a lost executor
        does not recompute the words.
        """
        return cut_lineage(shaping.drop_leading_column(self.promoted))

    @cached_property
    def table_rows(self) -> DataFrame:
        return self.dropped.where(F.col("region").isin("main", "small"))

    @cached_property
    def stacked(self) -> DataFrame:
        return shaping.union_fragments(self.table_rows)

    @cached_property
    def header_rows(self) -> DataFrame:
        return self.dropped.where(F.col("region") == "header")

    @cached_property
    def first_header(self) -> DataFrame:
        return shaping.first_header_row(self.header_rows)

    @cached_property
    def attached(self) -> DataFrame:
        return self.stacked_with(shaping.with_header(self.table_rows, self.first_header))

    def stacked_with(self, rows: DataFrame) -> DataFrame:
        """The stacked ``rows`` with their ``header`` appended.

        Rows find their header before they are aligned: a long note has ever more names, most of them misread
        headings, and aligned rows have a cell for each, so they are not shuffled any more.
        """
        return shaping.append_header(shaping.align_rows(rows, shaping.region_names(self.table_rows)))

    @cached_property
    def stamped(self) -> DataFrame:
        return shaping.stamp_insertion_date(self.attached, self.run_date)

    @cached_property
    def sanitized(self) -> DataFrame:
        return shaping.sanitize_names(self.stamped)

    @cached_property
    def record_rows(self) -> DataFrame:
        """The target records as a plan (for jobs that write them once themselves)."""
        return self.sanitized.select(
            "doc_id",
            rules.target_name(F.col("region"), F.col("name")).alias("target"),
            "page_no", "area_no", "row_no", "names", "cells", "insertion_date",
        )

    @cached_property
    def records(self) -> DataFrame:
        """The target records, materialized: the reports read them more than once."""
        return cut_lineage(self.record_rows, "layout-records")

    def status(self, records: DataFrame | None = None) -> DataFrame:
        """doc_id, table_ok, n_rows: every document with words succeeds, whatever its layout yields."""
        records = self.records if records is None else records
        counts = records.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n_rows"))
        return (
            self.words.select("doc_id").distinct()
            .join(counts, "doc_id", "left")
            .select("doc_id", F.lit(True).alias("table_ok"), F.coalesce("n_rows", F.lit(0)).alias("n_rows"))
        )


def plan(spark: SparkSession, data_dir: str, run_date: dt.date | None = None) -> LayoutPlan:
    return LayoutPlan(
        read_table(spark, data_dir, "note_words"),
        read_table(spark, data_dir, "note_rulings"),
        read_table(spark, data_dir, "note_catalog"),
        read_table(spark, data_dir, "layout_rules"),
        run_date,
    )


def write_targets(records: DataFrame, out_dir: str) -> None:
    """Write layout records to ``<out_dir>/fatura``, one folder per target.

    A rerun replaces the partitions (target, insertion_date) it writes, so the same run adds nothing.
    """
    (
        records.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("target", "insertion_date")
        .parquet(f"{out_dir}/fatura")
    )


def read_targets(spark: SparkSession, out_dir: str) -> DataFrame:
    written = spark.read.parquet(f"{out_dir}/fatura").select(*RECORD_COLUMNS)
    return written.withColumn("insertion_date", F.col("insertion_date").cast("timestamp_ntz"))


# -- step reports ----------------------------------------------------------------------------------

FRAGMENT_KEY = ["doc_id", "region", "page_no", "area_no"]


def resolve_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The layout rule of every known document (words, pages or inbox files)."""
    docs = (
        read_table(spark, data_dir, "note_words").select("doc_id")
        .unionByName(read_table(spark, data_dir, "note_pages").select("doc_id"))
        .unionByName(read_table(spark, data_dir, "note_files").select(F.col("path").alias("doc_id")))
    )
    return rules.resolve_rules(read_table(spark, data_dir, "note_catalog"), read_table(spark, data_dir, "layout_rules"), docs)


def apply_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's regions with parsed areas, separators and resolved settings."""
    return plan(spark, data_dir).regions.select(
        "doc_id", "rule", "region", "area_no", "left", "top", "right", "bottom", "separators", "flavor", "pages",
        "strip_text", "fix", "sanitize",
    )


def select_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pages each region of each document applies to."""
    p = plan(spark, data_dir)
    return rules.select_pages(p.regions, p.doc_pages)


def crop_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words inside each region area on the selected pages (exact repeats once)."""
    return (
        plan(spark, data_dir).cropped.where(F.col("left").isNotNull())
        .select("doc_id", "region", "area_no", "page_no", "word_no", "x0", "y0", "x1", "y1", "text")
        .dropDuplicates()
    )


def cluster_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text rows of every cropped fragment."""
    p = plan(spark, data_dir)
    return (
        layout.cluster_rows(p.cropped.where(F.col("left").isNotNull()), p.tolerance)
        .select(*FRAGMENT_KEY, "word_no", "x0", "x1", "y0", "text", "row_no")
    )


def assign_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column numbers of the clustered words of regions with separators."""
    p = plan(spark, data_dir)
    rows = p.fixed_rows.where(F.col("left").isNotNull())
    return layout.assign_columns(rows).select(*FRAGMENT_KEY, "row_no", "word_no", "x0", "text", "col_no")


def build_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grids of the template regions (area and separators given)."""
    p = plan(spark, data_dir)
    rows = p.fixed_rows.where(F.col("left").isNotNull())
    return layout.build_grid(layout.assign_columns(rows)).select(*FRAGMENT_KEY, "row_no", "cells")


def strip_chars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid rows with the rule's strip characters deleted from every cell."""
    return plan(spark, data_dir).stripped.select(*FRAGMENT_KEY, "row_no", "cells")


def infer_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Separators inferred for the fragments of regions without any, ruled regions included."""
    p = plan(spark, data_dir)
    given = p.attributes.where(F.col("separators").isNotNull()).select("rule", "region", "area_no")
    return layout.infer_separators(layout.cluster_rows(p.cropped.join(given, ["rule", "region", "area_no"], "left_anti"), p.tolerance))


def ruled_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grids of ruled (lattice) regions built from their ruling lines."""
    return plan(spark, data_dir).lattice_grids.select("doc_id", "page_no", "area_no", "row_no", "cells")


def detect_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate table areas on each page of documents whose main region has no area."""
    p = plan(spark, data_dir)
    open_docs = p.regions.where((F.col("region") == "main") & F.col("left").isNull()).select("doc_id").distinct()
    pages = p.words.join(open_docs, "doc_id").withColumn("region", F.lit("page")).withColumn("area_no", F.lit(0))
    return layout.detect_regions(layout.cluster_rows(pages, p.tolerance))


def promote_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid rows after header promotion."""
    return plan(spark, data_dir).promoted.select(*FRAGMENT_KEY, "row_no", "promoted", "names", "cells")


def drop_leading_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promoted rows without their leading column."""
    return plan(spark, data_dir).dropped.select(*FRAGMENT_KEY, "row_no", "promoted", "names", "cells")


def union_fragments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main and small rows aligned to their region's names."""
    return plan(spark, data_dir).stacked.select(*FRAGMENT_KEY, "row_no", "names", "cells")


def first_header_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's first header record."""
    return plan(spark, data_dir).first_header


def attach_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main and small rows with the document's first header record appended."""
    return plan(spark, data_dir).attached.select(*FRAGMENT_KEY, "row_no", "names", "cells")


def attach_page_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main and small rows with their own page's header record appended."""
    p = plan(spark, data_dir)
    return p.stacked_with(shaping.with_page_header(p.table_rows, p.header_rows)).select(*FRAGMENT_KEY, "row_no", "names", "cells")


def stamp_insertion_date(spark: SparkSession, data_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """Layout rows stamped with the run date."""
    return plan(spark, data_dir, run_date).stamped.select(*FRAGMENT_KEY, "row_no", "names", "cells", "insertion_date")


def sanitize_names(spark: SparkSession, data_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """Layout rows with cleaned column names."""
    return plan(spark, data_dir, run_date).sanitized.select(*FRAGMENT_KEY, "row_no", "names", "cells", "insertion_date")


def drop_empty_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document and main/small region: rows produced and whether anything is written."""
    p = plan(spark, data_dir)
    return shaping.drop_empty_tables(p.stacked, p.regions)


def route_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sink table of every main and small region."""
    return rules.route_tables(read_table(spark, data_dir, "layout_rules"))


def validate_rules(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rule checks; rules with problems are written to a quarantine table."""
    out_dir = out_dir or fresh_dir(spark, "rule-quarantine")
    table = read_table(spark, data_dir, "layout_rules")
    checked = rules.validate_rules(table)
    table.join(checked.where(~F.col("ok")), "rule", "left_semi").write.mode("overwrite").parquet(f"{out_dir}/quarantined_rules")
    return checked


def profile_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rule and region with an area: documents, words inside, their bounding box, empty documents."""
    p = plan(spark, data_dir)
    inside = (
        p.cropped.where(F.col("left").isNotNull())
        .select("doc_id", "rule", "region", "page_no", "word_no", "x0", "y0", "x1", "y1", "text")
        .dropDuplicates()
    )
    per_doc = inside.groupBy("rule", "region", "doc_id").agg(F.count(F.lit(1)).alias("n"))
    docs_per_rule = p.doc_rules.groupBy("rule").agg(F.count(F.lit(1)).alias("n_docs"))
    areas = p.attributes.where(F.col("left").isNotNull()).select("rule", "region").distinct()
    words = inside.groupBy("rule", "region").agg(
        F.count(F.lit(1)).alias("n_words"),
        F.min("x0").alias("min_x0"), F.min("y0").alias("min_y0"), F.max("x1").alias("max_x1"), F.max("y1").alias("max_y1"),
    )
    filled = per_doc.groupBy("rule", "region").agg(F.count(F.lit(1)).alias("n_filled"))
    return (
        areas.join(docs_per_rule, "rule", "left")
        .join(words, ["rule", "region"], "left")
        .join(filled, ["rule", "region"], "left")
        .select(
            "rule", "region",
            F.coalesce("n_docs", F.lit(0)).alias("n_docs"),
            F.coalesce("n_words", F.lit(0)).alias("n_words"),
            "min_x0", "min_y0", "max_x1", "max_y1",
            (F.coalesce("n_docs", F.lit(0)) - F.coalesce("n_filled", F.lit(0))).alias("n_empty"),
        )
    )


# -- jobs ------------------------------------------------------------------------------------------


def load_archive_layout(
    spark: SparkSession, data_dir: str, run_date: dt.date | None = None, out_dir: str | None = None
) -> DataFrame:
    """Shape every archive note's regions into the fatura targets and record one status per document."""
    out_dir = out_dir or fresh_dir(spark, "archive-layout")
    p = plan(spark, data_dir, run_date)
    write_targets(p.record_rows, out_dir)
    written = read_targets(spark, out_dir)
    p.status(written).write.mode("overwrite").parquet(f"{out_dir}/layout_status")
    return written


def widen_records(spark: SparkSession, data_dir: str, target: str = "fatura_jornada",
                  run_date: dt.date | None = None) -> DataFrame:
    """One target's records as a wide table, one column per distinct name.

    Names come from the target's distinct layouts in first-appearance order; empty names become
    ``col_<i>`` and repeated ones get a ``_<k>`` suffix.
    """
    from notarium.plans.sink_jobs import target_names

    records = plan(spark, data_dir, run_date).records.where(F.col("target") == target)
    return shaping.widen(records, target_names(records), ["doc_id", "page_no", "area_no", "row_no", "insertion_date"])


# -- the same results as DuckDB statements, for checking ------------------------------------------
# Independent statements of the rule, page and crop steps over the tables registered as views.

_TRIM = r"regexp_replace({0}, '^\s+|\s+$', '', 'g')"

_DOC_RULES = f"""
known AS (SELECT DISTINCT lower({_TRIM.format('rule')}) AS rule FROM layout_rules),
labelled AS (
  SELECT doc_id, rule FROM (
    SELECT doc_id, lower({_TRIM.format('rule')}) AS rule,
           row_number() OVER (PARTITION BY doc_id ORDER BY uploaded_at DESC, lower({_TRIM.format('rule')})) AS rn
    FROM note_catalog WHERE lower({_TRIM.format('rule')}) IN (SELECT rule FROM known)) t WHERE rn = 1)
"""

RESOLVE_RULES_SQL = f"""
WITH {_DOC_RULES},
docs AS (SELECT doc_id FROM note_words UNION SELECT doc_id FROM note_pages UNION SELECT path FROM note_files)
SELECT d.doc_id, coalesce(l.rule, 'jornada') AS rule FROM docs d LEFT JOIN labelled l USING (doc_id)
"""

_REGIONS = rf"""
{_DOC_RULES},
docs AS (SELECT DISTINCT doc_id FROM note_words),
doc_rules AS (SELECT d.doc_id, coalesce(l.rule, 'jornada') AS rule FROM docs d LEFT JOIN labelled l USING (doc_id)),
one_row AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY rule, region, area_no) AS k FROM layout_rules) t WHERE k = 1),
parsed AS (
  SELECT lower({_TRIM.format('rule')}) AS rule, region, area_no,
         list_transform(string_split(regexp_replace(table_area, '\s+', '', 'g'), ','), lambda v: TRY_CAST(v AS DOUBLE)) AS a,
         CASE WHEN columns IS NOT NULL THEN
           list_transform(string_split(regexp_replace(columns, '\s+', '', 'g'), ','), lambda v: TRY_CAST(v AS DOUBLE)) END AS separators,
         coalesce(region_flavor, flavor) AS flavor, coalesce(region_pages, pages) AS pages,
         coalesce(strip_text, '') AS strip_text, coalesce(fix, true) AS fix, coalesce(sanitize, true) AS sanitize
  FROM one_row),
regions AS (
  SELECT d.doc_id, d.rule, p.region, p.area_no,
         CASE WHEN len(p.a) = 4 AND list_bool_and(list_transform(p.a, lambda v: v IS NOT NULL)) THEN p.a[1] END AS "left",
         CASE WHEN len(p.a) = 4 AND list_bool_and(list_transform(p.a, lambda v: v IS NOT NULL)) THEN p.a[2] END AS top,
         CASE WHEN len(p.a) = 4 AND list_bool_and(list_transform(p.a, lambda v: v IS NOT NULL)) THEN p.a[3] END AS "right",
         CASE WHEN len(p.a) = 4 AND list_bool_and(list_transform(p.a, lambda v: v IS NOT NULL)) THEN p.a[4] END AS bottom,
         p.separators, p.flavor, p.pages, p.strip_text, p.fix, p.sanitize
  FROM doc_rules d JOIN parsed p USING (rule)),
word_pages AS (
  SELECT doc_id, page_no, max(page_no) OVER (PARTITION BY doc_id) AS last_page
  FROM (SELECT DISTINCT doc_id, page_no FROM note_words) t),
selected AS (
  SELECT DISTINCT r.doc_id, r.region, p.page_no
  FROM (SELECT DISTINCT doc_id, region, pages FROM regions) r JOIN word_pages p USING (doc_id)
  WHERE len(list_filter(list_transform(string_split(lower(r.pages), ','), lambda s: regexp_replace(s, '\s+', '', 'g')),
        lambda it: it = 'all'
          OR (regexp_full_match(it, '\d+') AND p.page_no = TRY_CAST(it AS INTEGER))
          OR (regexp_full_match(it, '\d+-\d+') AND p.page_no BETWEEN TRY_CAST(split_part(it, '-', 1) AS INTEGER) AND TRY_CAST(split_part(it, '-', 2) AS INTEGER))
          OR (regexp_full_match(it, '\d+-end') AND p.page_no BETWEEN TRY_CAST(split_part(it, '-', 1) AS INTEGER) AND p.last_page))) > 0)
"""

APPLY_RULES_SQL = f"""
WITH {_REGIONS}
SELECT doc_id, rule, region, area_no, "left", top, "right", bottom, separators, flavor, pages, strip_text, fix, sanitize FROM regions
"""

SELECT_PAGES_SQL = f"WITH {_REGIONS} SELECT doc_id, region, page_no FROM selected"

_CROP = f"""
{_REGIONS},
crop AS (
  SELECT DISTINCT w.doc_id, r.region, r.area_no, w.page_no, w.word_no, w.x0, w.y0, w.x1, w.y1, w.text
  FROM note_words w
  JOIN regions r ON r.doc_id = w.doc_id
  JOIN selected s ON s.doc_id = w.doc_id AND s.region = r.region AND s.page_no = w.page_no
  WHERE r."left" IS NOT NULL
    AND (w.x0 + w.x1) / 2 BETWEEN r."left" AND r."right" AND (w.y0 + w.y1) / 2 BETWEEN r.bottom AND r.top)
"""

CROP_REGIONS_SQL = f"WITH {_CROP} SELECT * FROM crop"

CLUSTER_ROWS_SQL = f"""
WITH {_CROP},
ordered AS (
  SELECT *, CASE WHEN lag(y0) OVER w - y0 > 2.0 + 1e-9 THEN 1 ELSE 0 END AS opens
  FROM crop WINDOW w AS (PARTITION BY doc_id, region, page_no, area_no ORDER BY y0 DESC, x0, word_no, x1, y1, text))
SELECT doc_id, region, page_no, area_no, word_no, x0, x1, y0, text,
       CAST(sum(opens) OVER (PARTITION BY doc_id, region, page_no, area_no ORDER BY y0 DESC, x0, word_no, x1, y1, text
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS row_no
FROM ordered
"""

ROUTE_TABLES_SQL = f"""
SELECT DISTINCT lower({_TRIM.format('rule')}) AS rule, region,
       CASE WHEN region = 'main' THEN lower('fatura_' || coalesce(rule_name, 'default_main'))
            ELSE lower('fatura_' || coalesce(rule_name, 'default_small') || '_small') END AS target
FROM (SELECT *, min(name) OVER (PARTITION BY rule) AS rule_name FROM layout_rules) t
WHERE region IN ('main', 'small')
"""

_COLUMNS = f"""
{_CROP.replace("SELECT DISTINCT w.doc_id, r.region, r.area_no,", "SELECT DISTINCT w.doc_id, r.region, r.area_no, r.separators, r.flavor,")},
ordered AS (
  SELECT *, CASE WHEN lag(y0) OVER w - y0 > 2.0 + 1e-9 THEN 1 ELSE 0 END AS opens
  FROM crop WHERE flavor <> 'lattice' AND separators IS NOT NULL
  WINDOW w AS (PARTITION BY doc_id, region, page_no, area_no ORDER BY y0 DESC, x0, word_no, x1, y1, text)),
rows_ AS (
  SELECT *, CAST(sum(opens) OVER (PARTITION BY doc_id, region, page_no, area_no
                                  ORDER BY y0 DESC, x0, word_no, x1, y1, text
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS row_no
  FROM ordered),
cols AS (
  SELECT *, CAST(len(list_filter(separators, lambda s: s <= (x0 + x1) / 2)) AS INTEGER) AS col_no FROM rows_)
"""

ASSIGN_COLUMNS_SQL = f"""
WITH {_COLUMNS}
SELECT doc_id, region, page_no, area_no, row_no, word_no, x0, text, col_no FROM cols
"""

BUILD_GRID_SQL = f"""
WITH {_COLUMNS},
grid_rows AS (SELECT DISTINCT doc_id, region, page_no, area_no, row_no, len(separators) AS n_sep FROM cols),
slots AS (SELECT g.*, unnest(generate_series(0, n_sep)) AS c FROM grid_rows g),
cells AS (
  SELECT doc_id, region, page_no, area_no, row_no, col_no AS c, string_agg(text, ' ' ORDER BY x0, word_no) AS cell
  FROM cols GROUP BY ALL)
SELECT s.doc_id, s.region, s.page_no, s.area_no, s.row_no,
       list(coalesce(cl.cell, '') ORDER BY s.c) AS cells
FROM slots s LEFT JOIN cells cl USING (doc_id, region, page_no, area_no, row_no, c)
GROUP BY s.doc_id, s.region, s.page_no, s.area_no, s.row_no
"""

PROFILE_LAYOUT_SQL = f"""
WITH {_CROP},
inside AS (
  SELECT DISTINCT c.doc_id, d.rule, c.region, c.page_no, c.word_no, c.x0, c.y0, c.x1, c.y1, c.text
  FROM crop c JOIN doc_rules d USING (doc_id)),
areas AS (
  SELECT DISTINCT rule, region FROM parsed
  WHERE len(a) = 4 AND list_bool_and(list_transform(a, lambda v: v IS NOT NULL))),
per_rule AS (SELECT rule, count(*) AS n_docs FROM doc_rules GROUP BY rule),
words AS (
  SELECT rule, region, count(*) AS n_words, min(x0) AS min_x0, min(y0) AS min_y0, max(x1) AS max_x1,
         max(y1) AS max_y1, count(DISTINCT doc_id) AS n_filled
  FROM inside GROUP BY rule, region)
SELECT a.rule, a.region, coalesce(p.n_docs, 0) AS n_docs, coalesce(w.n_words, 0) AS n_words,
       w.min_x0, w.min_y0, w.max_x1, w.max_y1, coalesce(p.n_docs, 0) - coalesce(w.n_filled, 0) AS n_empty
FROM areas a LEFT JOIN per_rule p USING (rule) LEFT JOIN words w USING (rule, region)
"""
