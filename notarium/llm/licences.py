"""Find licences in documents by a canonical digest.

Texts that differ only in case, punctuation, line breaks, copyright lines or equivalent spellings have
the same canonical form, and so have lines that put a work under a licence in different words. Digests of
whole documents and of their single lines are hash-joined with those of known licence texts and notices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from notarium.llm.licence_texts import END_OF_TERMS, EQUIVALENT_WORDS, NAMES, NOTICES, STATEMENT, TEXTS

# A line that names a holder; lines that only begin with the word, as wrapped licence text may, stay.
COPYRIGHT_LINE = r"^\W*((copyright|copr)\W*(\(c\)|©|\d{4}|[<\[])|(\(c\)|©)\W*(copyright|\d{4}|<|\[)).*|^\W*all rights reserved\W*$"


def canonical_words(line: Column) -> Column:
    """The words of one line in lower case, spelled alike; none for a copyright line."""
    lowered = F.lower(line)
    spellings = F.create_map(*[F.lit(word) for pair in EQUIVALENT_WORDS.items() for word in pair])
    words = F.array_remove(F.split(lowered, r"[^\p{L}\p{M}\p{N}]+"), "")
    alike = F.transform(words, lambda word: F.coalesce(F.element_at(spellings, word), word))
    return F.when(~lowered.rlike(COPYRIGHT_LINE), alike).otherwise(F.array().cast("array<string>"))


def _digest(words: Column) -> Column:
    return F.when(F.size(words) > 0, F.sha2(F.array_join(words, " "), 256))


def _line_digest(words: Column) -> Column:
    return F.when(F.size(words) > 0, F.sha2(F.regexp_replace(F.array_join(words, " "), STATEMENT, "licensed under "), 256))


def digests(texts: DataFrame) -> DataFrame:
    """(doc_id, part, digest): part 0 is the whole text, the others its lines; null without words."""
    lines = F.transform(F.split(F.coalesce("text", F.lit("")), r"\r?\n"), canonical_words)
    parts = lambda found: F.concat(F.array(_digest(F.flatten(found))), F.transform(found, _line_digest))
    every = F.transform(F.array(lines), parts)[0]
    return texts.select("doc_id", F.posexplode(every).alias("part", "digest")).where("part = 0 or digest is not null")


def shipped_notices() -> dict[str, list[str]]:
    """By SPDX identifier its known notices: those written out, one for each of its names, and its SPDX line."""
    return {
        name: [f"SPDX-License-Identifier: {name}", *NOTICES.get(name, ()), *(f"Licensed under {called}" for called in NAMES.get(name, ()))]
        for name in sorted({*TEXTS, *NOTICES, *NAMES})
    }


def known_licences(spark: SparkSession, texts: dict | None = None, notices: dict | None = None) -> DataFrame:
    """(license_id, digest) of the known texts, the shipped ones unless others are given.

    ``texts`` maps identifiers to a licence, ``notices`` to several short statements. A licence is also
    known without what follows the end of its terms.
    """
    texts, notices = TEXTS if texts is None else texts, shipped_notices() if notices is None else notices
    short = [(name, text[: text.index(END_OF_TERMS) + len(END_OF_TERMS)]) for name, text in texts.items() if END_OF_TERMS in text]
    lines = [(name, " ".join(notice.split())) for name, several in notices.items() for notice in several]
    named = lambda rows: digests(spark.createDataFrame(rows, "doc_id string, text string"))
    known = named([*texts.items(), *short]).where("part = 0").unionByName(named(lines))
    return known.where("digest is not null").select(F.col("doc_id").alias("license_id"), "digest").distinct()


def find_licences(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Licences of every document: (doc_id, digest, license_id, notices).

    ``digest`` is that of the whole canonical text (null if it has no words), ``license_id`` the licence
    that the whole text is, ``notices`` the sorted licences that single lines of it state. Where several
    known licences share a digest the first by name counts. Rows that share a doc_id count as one.
    """
    first = known.groupBy("digest").agg(F.min("license_id").alias("license_id"))
    whole = F.col("part") == 0
    return digests(docs).join(first, "digest", "left").groupBy("doc_id").agg(
        F.max(F.when(whole, F.col("digest"))).alias("digest"),
        F.min(F.when(whole, F.col("license_id"))).alias("license_id"),
        F.sort_array(F.collect_set(F.when(~whole, F.col("license_id")))).alias("notices"),
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences stated by every document of the documents table."""
    return find_licences(spark.read.parquet(f"{data_dir}/documents.parquet"), known_licences(spark))
