"""The pipeline's stages on made-up documents with missing and repeated ids and clashing column names."""

from __future__ import annotations

import os
import random
import re

import corpus_pipeline

DOCS = "doc_id long, text string, source string, n_chars long, row long, rest string, score double, doc string"


def prose(rng: random.Random, n: int, letters: str = "abcdefgh") -> str:
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n))


def table(spark, rows):
    rows = [(i, text, source, len(text or ""), 7, "clash", 0.5, None) for i, text, source in rows]
    return spark.createDataFrame(rows, DOCS)


def kept(df):
    assert df.schema.simpleString() == "struct<" + DOCS.replace(" long", ":bigint").replace(" ", ":").replace(",:", ",") + ">"
    return sorted(((r["doc_id"], r["text"]) for r in df.collect()), key=str)


def test_quality_stage_judges_each_row_by_its_text(spark, tmp_path):
    rng = random.Random(2)
    good, bad = (lambda: prose(rng, 40, "abcdefgh")), (lambda: prose(rng, 40, "stuvwxyz"))
    rows = [(i, good() if i % 2 else bad(), "s") for i in range(200)]
    spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    odd = [(None, good(), "s"), (None, bad(), None), (500, bad(), "s"), (500, good(), "s")]
    docs = table(spark, rows + odd)
    expected = [(i, text) for i, text, _ in rows if i % 2] + [odd[0][:2], odd[3][:2]]
    assert kept(corpus_pipeline.keep_good_quality(spark, docs, str(tmp_path))) == sorted(expected, key=str)


def test_near_duplicate_stage_keeps_one_of_each_group(spark):
    rng = random.Random(4)
    a, b, c = (prose(rng, 60) for _ in range(3))
    docs = table(spark, [(5, a, "s"), (3, a, "s"), (None, a, "s"), (3, b, "s"), (3, b, "s"), (None, c, None), (None, c, "s"), (9, None, "s"), (8, "", "s")])
    assert kept(corpus_pipeline.drop_near_duplicates(spark, docs, "")) == sorted([(3, a), (3, b), (None, c), (8, "")], key=str)
    assert kept(corpus_pipeline.drop_near_duplicates(spark, docs.limit(0), "")) == []


def test_passage_stage_cuts_each_row_on_its_own(spark):
    rng = random.Random(6)
    shared = prose(rng, 40)
    one, two = (prose(rng, 30)[:100] + "|" for _ in range(2))
    docs = table(spark, [(1, shared, "s"), (4, one + shared, "s"), (4, two + shared, "s"), (None, shared, "s"), (6, shared, "s"), (7, None, "s"), (8, "", "s")])
    found = corpus_pipeline.remove_repeated_passages(spark, docs, "")
    assert kept(found) == sorted([(1, shared), (4, one), (4, two), (None, shared), (7, None), (8, "")], key=str)
    assert {r["n_chars"] for r in found.where("doc_id = 4").collect()} == {101}
    assert kept(corpus_pipeline.remove_repeated_passages(spark, docs.limit(0), "")) == []


def test_mix_and_tokens_of_odd_rows(spark):
    rng = random.Random(8)
    docs = table(spark, [(i % 20 if i % 7 else None, prose(rng, 30), rng.choice(["a", "b", None])) for i in range(60)] + [(1, None, "a"), (2, "", "c")])
    mixed = kept(corpus_pipeline.mix_sources(spark, docs, ""))
    assert set(mixed) <= set(kept(docs)) and 60 < len(mixed) <= 124
    if "TOKENIZER_DIR" in os.environ:
        tokens = corpus_pipeline.encode_pieces(spark, docs, "").collect()
        assert len(tokens) == 62 and all(r["verified"] and r["restored"] for r in tokens if r["tokens"])


def test_near_duplicate_stage_does_not_sort_the_texts(spark):
    docs = table(spark, [(1, "one text", "s"), (2, "another text", "s")])
    plan = corpus_pipeline.drop_near_duplicates(spark, docs, "")._jdf.queryExecution().executedPlan().toString()
    assert re.findall(r"(\w+) \[[^\]]*\], \[[^\]]*\], LeftSemi", plan) == ["ShuffledHashJoin"]


def test_passage_stage_does_not_join_the_texts_back(spark):
    docs = table(spark, [(1, "one text", "s"), (2, "another text", "s"), (None, "a third", "s")])
    plan = corpus_pipeline.remove_repeated_passages(spark, docs, "")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join ") == 2  # each block of texts with what it is told about its keys and owners
