"""Layout rules: per-document rule resolution, parsed regions, validation, targets and page selection.

The rules table is configuration (a handful of rows per rule) and is broadcast after a size check;
everything keyed by document is joined by key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from notarium.functions.strings import micros, strip_space

DEFAULT_RULE = "jornada"
RULE_COLUMNS = [
    "rule", "name", "region", "area_no", "table_area", "columns", "flavor", "pages", "region_flavor",
    "region_pages", "strip_text", "fix", "sanitize", "password",
]


def _numbers(text: Column) -> Column:
    """The comma-separated numbers of ``text`` (spaces ignored) as array<double>; null entries when bad."""
    return F.transform(F.split(F.regexp_replace(text, r"\s+", ""), ","), lambda s: s.try_cast("double"))


def parsed_rules(rules: DataFrame) -> DataFrame:
    """One row per rule, region and area with the area bounds, separators and resolved settings."""
    area = _numbers(F.col("table_area"))
    area_ok = F.col("table_area").isNotNull() & (F.size(area) == 4) & F.forall(area, lambda v: v.isNotNull())

    def bound(i: int) -> Column:
        return F.when(area_ok, F.get(area, i))

    return (
        rules.select(*RULE_COLUMNS)
        .dropDuplicates(["rule", "region", "area_no"])
        .select(
            F.lower(strip_space(F.col("rule"))).alias("rule"),
            # The display name belongs to the rule: rows that leave it null or differ take the first one.
            F.min("name").over(Window.partitionBy("rule")).alias("name"),
            "region",
            "area_no",
            bound(0).alias("left"),
            bound(1).alias("top"),
            bound(2).alias("right"),
            bound(3).alias("bottom"),
            F.when(F.col("columns").isNotNull(), _numbers(F.col("columns"))).alias("separators"),
            F.coalesce("region_flavor", "flavor").alias("flavor"),
            F.coalesce("region_pages", "pages").alias("pages"),
            F.coalesce("strip_text", F.lit("")).alias("strip_text"),
            F.coalesce("fix", F.lit(True)).alias("fix"),
            F.coalesce("sanitize", F.lit(True)).alias("sanitize"),
            "password",
        )
    )


def resolve_rules(catalog: DataFrame, rules: DataFrame, docs: DataFrame, default: str = DEFAULT_RULE) -> DataFrame:
    """doc_id, rule for every document of ``docs``.

    A catalog value counts when, trimmed and lower-cased, it names a rule; the latest upload wins, ties
    to the alphabetically first rule. Documents without a counting value get ``default``.
    """
    known = rules.select(F.lower(strip_space(F.col("rule"))).alias("rule")).distinct()
    labelled = (
        catalog.select("doc_id", F.lower(strip_space(F.col("rule"))).alias("rule"), "uploaded_at")
        .join(known, "rule")
        .groupBy("doc_id")
        .agg(F.min_by("rule", F.struct(-micros(F.col("uploaded_at")), F.col("rule"))).alias("rule"))
    )
    return (
        docs.select("doc_id").distinct()
        .join(labelled, "doc_id", "left")
        .select("doc_id", F.coalesce("rule", F.lit(default)).alias("rule"))
    )


def changed_rules(before: DataFrame, after: DataFrame) -> DataFrame:
    """rule: the rules with a row that only one of the two rule tables has."""
    old, new = before.select(*RULE_COLUMNS), after.select(*RULE_COLUMNS)
    rows = old.exceptAll(new).unionByName(new.exceptAll(old))
    return rows.select(F.lower(strip_space(F.col("rule"))).alias("rule")).distinct()


def affected_documents(catalog: DataFrame, before: DataFrame, after: DataFrame, docs: DataFrame) -> DataFrame:
    """doc_id: the documents of ``docs`` whose layout rule, by the old or the new table, has changed."""
    resolved = resolve_rules(catalog, before, docs).unionByName(resolve_rules(catalog, after, docs))
    return resolved.join(changed_rules(before, after), "rule", "left_semi").select("doc_id").distinct()


def rule_passwords(rules: DataFrame) -> DataFrame:
    """rule, password: the first non-empty password of the rule's rows, or the rule's own name without one."""
    rule = F.lower(strip_space(F.col("rule")))
    given = F.min(F.when(F.col("password") != "", F.col("password")))
    return rules.groupBy(rule.alias("rule")).agg(given.alias("given")).select("rule", F.coalesce("given", "rule").alias("password"))


def apply_rules(doc_rules: DataFrame, rules: DataFrame) -> DataFrame:
    """doc_id plus every parsed region row of the document's rule (the rules are broadcast)."""
    return doc_rules.join(parsed_rules(rules), "rule")


def route_tables(rules: DataFrame) -> DataFrame:
    """rule, region, target for main and small regions."""
    return (
        parsed_rules(rules)
        .where(F.col("region").isin("main", "small"))
        .select("rule", "region", target_name(F.col("region"), F.col("name")).alias("target"))
        .distinct()
    )


def target_name(region: Column, name: Column) -> Column:
    """'fatura_<name>' for main, 'fatura_<name>_small' for small, lower-cased, with default names."""
    return (
        F.when(region == "main", F.lower(F.concat(F.lit("fatura_"), F.coalesce(name, F.lit("default_main")))))
        .when(region == "small", F.lower(F.concat(F.lit("fatura_"), F.coalesce(name, F.lit("default_small")), F.lit("_small"))))
    )


PAGE_ITEM = r"^(\d+)(-(\d+|end))?$"


def page_selected(spec: Column, page: Column, last_page: Column) -> Column:
    """Whether ``page`` is named by ``spec``: 'all', or a comma list of 'n', 'a-b' and 'a-end'."""
    items = F.transform(F.split(F.lower(spec), ","), lambda s: F.regexp_replace(s, r"\s+", ""))

    def named(item: Column) -> Column:
        start = F.regexp_extract(item, PAGE_ITEM, 1).try_cast("int")
        stop_text = F.regexp_extract(item, PAGE_ITEM, 3)
        stop = F.when(stop_text == "end", last_page).when(stop_text == "", start).otherwise(stop_text.try_cast("int"))
        return (item == "all") | (item.rlike(PAGE_ITEM) & (page >= start) & (page <= stop))

    return F.exists(items, named)


def document_pages(words: DataFrame) -> DataFrame:
    """doc_id, page_no, last_page for every page that has words."""
    pages = words.select("doc_id", "page_no").distinct()
    last = pages.groupBy("doc_id").agg(F.max("page_no").alias("last_page"))
    return pages.join(last, "doc_id")


def select_pages(regions: DataFrame, doc_pages: DataFrame) -> DataFrame:
    """doc_id, region, page_no for every page of a document that its region's page spec names."""
    specs = regions.select("doc_id", "region", "pages").distinct()
    return (
        specs.join(doc_pages, "doc_id")
        .where(page_selected(F.col("pages"), F.col("page_no"), F.col("last_page")))
        .select("doc_id", "region", "page_no")
        .distinct()
    )


def page_regions(regions: DataFrame, doc_pages: DataFrame) -> DataFrame:
    """Every (document, selected page, region area): the units the words are cropped against."""
    return regions.join(doc_pages, "doc_id").where(
        page_selected(F.col("pages"), F.col("page_no"), F.col("last_page"))
    ).drop("last_page")


VALID_PAGES = r"^\s*(all|\d+(\s*-\s*(\d+|end))?(\s*,\s*\d+(\s*-\s*(\d+|end))?)*)\s*$"


def validate_rules(rules: DataFrame) -> DataFrame:
    """rule, ok, problems (sorted distinct codes) for every rule."""
    area = _numbers(F.col("table_area"))
    cols = _numbers(F.col("columns"))
    bad_area = F.col("table_area").isNotNull() & ~(
        (F.size(area) == 4)
        & F.forall(area, lambda v: v.isNotNull())
        & (F.get(area, 0) < F.get(area, 2))
        & (F.get(area, 3) < F.get(area, 1))
    )
    ascending = F.forall(
        F.sequence(F.lit(1), F.greatest(F.size(cols) - 1, F.lit(1))),
        lambda i: (i >= F.size(cols)) | (F.get(cols, i - 1) < F.get(cols, i)),
    )
    bad_columns = F.col("columns").isNotNull() & ~(F.forall(cols, lambda v: v.isNotNull()) & ascending)
    flavors = F.array(F.col("flavor"), F.col("region_flavor"))
    bad_flavor = F.exists(flavors, lambda f: f.isNotNull() & ~f.isin("stream", "lattice"))
    pages = F.array(F.col("pages"), F.col("region_pages"))
    bad_pages = F.exists(pages, lambda p: p.isNotNull() & ~F.lower(p).rlike(VALID_PAGES))
    row_codes = F.array_compact(F.array(
        F.when(bad_area, F.lit("bad_area")),
        F.when(bad_columns, F.lit("bad_columns")),
        F.when(bad_flavor, F.lit("bad_flavor")),
        F.when(bad_pages, F.lit("bad_pages")),
    ))
    per_rule = rules.groupBy("rule").agg(
        F.array_distinct(F.flatten(F.collect_list(row_codes))).alias("codes"),
        (F.count_distinct("flavor") > 1).alias("flavor_conflict"),
        (F.count_distinct("pages") > 1).alias("pages_conflict"),
        F.max(F.col("region") == "main").alias("has_main"),
    )
    problems = F.array_sort(F.array_distinct(F.concat(
        "codes",
        F.array_compact(F.array(
            F.when(F.col("flavor_conflict") | F.col("pages_conflict"), F.lit("flavor_conflict")),
            F.when(~F.col("has_main"), F.lit("no_main")),
        )),
    )))
    return per_rule.select("rule", (F.size(problems) == 0).alias("ok"), problems.alias("problems"))
