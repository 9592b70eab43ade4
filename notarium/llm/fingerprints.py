"""Document fingerprints: a Merkle tree over a text's sections and paragraphs.

Blank lines end sections and line breaks end paragraphs. A paragraph's digest covers its text, a section's
the digests of its paragraphs, and the root those of the sections: texts are equal exactly if their roots
are, and where roots differ the branches that differ show the place. The leaves below the paragraphs are short
runs of words, cut after words that their own hash picks, so the same words give the same leaves wherever they
stand. They tell how alike two texts are even where every paragraph was touched.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from notarium.llm.columns import bound

LEAF_WORDS = 4  # on average


def _leaves(paragraph: Column) -> Column:
    """Hashes of runs of words: a run ends with a word that repeats the one before or whose hash picks it."""

    def runs(words: Column) -> Column:
        picked = lambda w, i: (F.pmod(F.xxhash64(w), F.lit(LEAF_WORDS)) == 0) | (i == F.size(words) - 1) | F.coalesce(w == F.get(words, i - 1), F.lit(False))
        ends = F.array_compact(F.transform(words, lambda w, i: F.when(picked(w, i), i + 1)))

        def run(found: Column) -> Column:
            start = lambda i: F.coalesce(F.get(found, i - 1), F.lit(0))
            return F.transform(found, lambda end, i: F.xxhash64(F.slice(words, start(i) + 1, end - start(i))))

        return bound(ends, run)

    return bound(F.split(paragraph, " "), runs)


def merkle_tree(text: Column) -> Column:
    """The tree of a text: (root, sections, paragraphs, leaves), a null text counting as empty.

    ``root`` is a hexadecimal SHA-256, ``sections`` and ``paragraphs`` are those of the branches in order
    and ``leaves`` holds 64-bit hashes.
    """
    digest = lambda part: F.sha2(part, 256)
    sections = F.transform(F.split(F.coalesce(text, F.lit("")), "\n\n"), lambda section: F.split(section, "\n"))

    def tree(parts: Column) -> Column:
        def joined(paragraphs: Column) -> Column:
            branches = F.transform(paragraphs, lambda section: digest(F.array_join(section, "")))
            return bound(branches, lambda found: F.struct(
                digest(F.array_join(found, "")).alias("root"), found.alias("sections"), F.flatten(paragraphs).alias("paragraphs"), leaves.alias("leaves")
            ))

        leaves = F.flatten(F.transform(F.flatten(parts), _leaves))
        return bound(F.transform(parts, lambda section: F.transform(section, digest)), joined)

    return bound(sections, tree)


def likeness(one: Column, other: Column) -> Column:
    """Share of the two trees' leaves that occur in both, from 0 to 1; equal texts have likeness 1."""
    shared = F.size(F.array_intersect(one["leaves"], other["leaves"]))
    return F.when(one["root"] == other["root"], 1.0).otherwise(
        2 * shared / (F.size(F.array_distinct(one["leaves"])) + F.size(F.array_distinct(other["leaves"])))
    )


def edited_paragraphs(old: Column, new: Column) -> Column:
    """Where ``new`` departs from ``old``: (first, last), counting new paragraphs from 1; null if equal.

    The paragraphs before ``first`` and after ``last`` are unchanged. Where text was only removed, the
    span is the paragraph after the gap.
    """
    n = F.size(new["paragraphs"])

    def unchanged(a: Column, b: Column) -> Column:
        first = F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), False)
        return F.when(first > 0, first - 1).otherwise(F.least(F.size(a), F.size(b)))

    head = unchanged(old["paragraphs"], new["paragraphs"])
    tail = unchanged(F.reverse(old["paragraphs"]), F.reverse(new["paragraphs"]))
    first = F.least(head + 1, n)
    span = F.struct(first.cast("int").alias("first"), F.greatest(first, n - tail).cast("int").alias("last"))
    return F.when(old["root"] != new["root"], span)
