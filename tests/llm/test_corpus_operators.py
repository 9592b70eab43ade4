"""Each corpus operator on small made-up rows, against brute force, a round trip or held-out texts."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from notarium.llm import (
    components, fingerprints, host_rules, licence_texts, licences, mixing, neighbours, piece_tokens, quality, quotes, simhash, suffix_dedup, suffixes, warc,
)

DOCS = "doc_id long, text string, source string, score string"


def prose(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdeé", k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Made-up texts: copies, near copies, shared passages, empty, null, white space and one long text."""
    rng = random.Random(5)
    plain = [prose(rng, rng.randint(1, 120)) for _ in range(40)]
    passage = prose(rng, 30)
    near = plain[3].split()
    return [*plain, plain[0], plain[0], passage + " " + plain[1], plain[2][:40] + passage, None, "", " \n\t ", "a" * 200, "a" * 150, " ".join(near[:-1]), prose(rng, 9000)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i * 3 % 101, text, ["x", None, "y"][i % 3], "clash") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def collected(df) -> dict:
    rows = df.collect()
    assert len({r[0] for r in rows}) == len(rows)
    return {r[0]: r for r in rows}


def test_suffix_array_sorts_suffixes():
    rng = np.random.default_rng(0)
    for _ in range(300):
        text = bytes(rng.integers(1, rng.integers(2, 6), rng.integers(0, 50)).tolist())
        assert suffixes.suffix_array(np.frombuffer(text, np.uint8)).tolist() == sorted(range(len(text)), key=lambda i: text[i:])


@pytest.mark.parametrize("most", [1 << 20, 300])
def test_smallest_owner_of_every_string(monkeypatch, most):
    monkeypatch.setattr(suffixes, "MAX_TEXT", most)
    rng = np.random.default_rng(1)
    parts = [bytes(rng.integers(97, 99, rng.integers(5, 20)).tolist()) for _ in range(40)]
    owners = rng.integers(0, 9, len(parts))
    first: dict[bytes, int] = {}
    strings = [(part[i : i + 5], owner) for part, owner in zip(parts, owners.tolist(), strict=True) for i in range(len(part) - 4)]
    for string, owner in strings:
        first[string] = min(owner, first.get(string, owner))
    found = suffixes.smallest_owners(np.frombuffer(b"".join(parts), np.uint8), np.array([len(p) for p in parts]), owners, 5)
    assert found.tolist() == [first[string] for string, _ in strings]


def test_each_bucket_and_few_blocks_get_a_task(spark):
    rows = spark.range(120).selectExpr("id % 40 AS bucket", "id % 30 AS block", "to_binary(CAST(id AS string), 'utf-8') AS answer")
    dealt = suffix_dedup._to_buckets(rows, 40).groupBy(F.spark_partition_id()).agg(F.count_distinct("bucket").alias("n")).collect()
    assert [row.n for row in dealt] == [1] * 40
    blocks = rows.select("block").distinct().repartition(30, "block")
    held = suffix_dedup._answered(blocks, rows, "answers", 30).groupBy(F.spark_partition_id()).count().collect()
    assert sum(row["count"] for row in held) == 30 and max(row["count"] for row in held) <= 5


@pytest.mark.parametrize("crowded", [1 << 16, 3])
def test_repeated_passages_equal_brute_force(docs, nothing, monkeypatch, crowded):
    monkeypatch.setattr(suffix_dedup, "CROWDED_KEY", crowded)
    monkeypatch.setattr(suffix_dedup, "BLOCK_BYTES", 3000)
    monkeypatch.setattr(suffix_dedup, "BUCKET_BYTES", 9000)
    monkeypatch.setattr(suffix_dedup, "SENT_BYTES", 9000)
    rows = {r.doc_id: (r.text or "").encode() for r in docs.collect()}
    first: dict[bytes, int] = {}
    for doc_id, text in rows.items():
        for i in range(len(text) - 49):
            first[text[i : i + 50]] = min(doc_id, first.get(text[i : i + 50], doc_id))
    found = collected(suffix_dedup.repeated_passages(docs, with_text=True))
    assert found.keys() == rows.keys()
    for doc_id, text in rows.items():
        gone = bytearray(len(text))
        for i in range(len(text) - 49):
            if first[text[i : i + 50]] < doc_id:
                gone[i : i + 50] = b"\1" * 50
        kept = bytes(c for c, g in zip(text, gone, strict=True) if not g)
        spans = len(re.findall(b"\1+", bytes(gone)))
        assert found[doc_id][1:5] == (len(text), sum(gone), spans, hashlib.sha256(kept).hexdigest())
        assert found[doc_id].text == kept.decode("utf-8", "ignore")
    assert sum(r.n_removed > 0 for r in found.values()) > 3
    assert suffix_dedup.repeated_passages(nothing).count() == 0


def test_a_phrase_that_all_documents_have_is_dealt_out(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "BUCKET_BYTES", 4000)
    monkeypatch.setattr(suffix_dedup, "SENT_BYTES", 4000)
    monkeypatch.setattr(suffix_dedup, "CROWDED_KEY", 100)
    rng = random.Random(8)
    # Made-up texts: the same 36 bytes amid different words.
    rows = [(i, prose(rng, 12) + " a phrase that stands in every text " + prose(rng, 12), None, None) for i in range(400)]
    block = suffix_dedup._blocks(spark.createDataFrame(rows, DOCS).coalesce(1)).first().asDict()
    whole, parted = suffix_dedup._Block(block, 50), suffix_dedup._Block(block, 50)
    counts = np.bincount(whole.key_of)
    assert counts.max() > 100
    parted.keep_shared(np.where(counts >= 100, suffix_dedup.CROWDED, 0), 50)
    assert len(parted.stretches.keys) > 100 and np.unique(parted.stretches.keys, return_counts=True)[1].max() < 10
    found = suffix_dedup.repeated_passages(spark.createDataFrame(rows, DOCS)).collect()
    assert len(found) == 400 and sum(r.n_removed > 0 for r in found) < 10


def test_other_columns_come_back_with_their_texts(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "BLOCK_BYTES", 300)
    rng = random.Random(9)
    rows = [(i % 9, prose(rng, 12), (i, None if i % 4 else "s", [float(i)])) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, other struct<i: int, s: string, `a b`: array<double>>")
    found = suffix_dedup.repeated_passages(docs, with_text=True, carried="other")
    assert found.schema["other"].dataType == docs.schema["other"].dataType
    assert sorted((r.other.i, r.doc_id, r.text, tuple(r.other)) for r in found.collect()) == [(o[0], doc_id, text, o) for doc_id, text, o in rows]


def brute_simhash(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_all_pairs(docs, nothing):
    prints = {r.doc_id: brute_simhash(r.text) for r in docs.collect()}
    group = {i: i for i in prints}
    for _ in prints:
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3) for i in prints}
    found = collected(simhash.near_duplicates(docs))
    assert {i: (r.fingerprint, r.component_id) for i, r in found.items()} == {i: (f"{prints[i]:016x}", group[i]) for i in prints}
    assert simhash.near_duplicates(nothing).count() == 0


def test_links_join_chains_of_close_fingerprints(spark):
    rng = random.Random(2)
    prints = [rng.getrandbits(64) for _ in range(30)]
    for _ in range(200):  # chains: each new fingerprint is up to three bits from an earlier one
        prints.append(prints[rng.randrange(len(prints))] ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 3))))
    distinct = sorted(set(prints))
    signed = [p - (1 << 64) if p >> 63 else p for p in distinct]
    links = simhash._linked(spark.createDataFrame([(p,) for p in signed], "fingerprint long"), 3)
    found = {r.node % (1 << 64): r.component for r in components.connected_components(links).collect()}
    group = {p: i for i, p in enumerate(distinct)}
    for _ in range(40):
        group = {p: min(group[q] for q in distinct if (p ^ q).bit_count() <= 3) for p in distinct}
    together = lambda of: {frozenset(p for p in of if of[p] == g) for g in set(of.values())}
    assert together(found) == {s for s in together(group) if len(s) > 1}


def test_mix_meets_targets_and_repeats_documents(spark, nothing):
    rng = random.Random(3)
    rows = [(i, prose(rng, rng.randint(1, 60)), [None, "a", "b", "c", "d"][i % 5], "x") for i in range(1500)]
    docs = spark.createDataFrame([*rows, (1500, None, "empty", None)], DOCS)
    sized, targets = mixing.plan_mix(docs)
    planned = {r.source: r for r in targets.collect()}
    assert [planned[s].weight for s in ("a", "b", "c", "d", "empty", None)] == [5, 2, 1, 5, 2, 1]
    total = sum(r.source_size for r in planned.values())
    assert sum(r.target for r in planned.values()) == pytest.approx(1.5 * total)
    assert all(r.target <= 2 * r.source_size for r in planned.values())
    mixed = mixing.mix(docs, targets)
    assert mixed.columns == docs.columns
    taken = {r.source: r.n for r in mixed.groupBy("source").agg(F.sum(mixing.word_count()).alias("n")).collect()}
    for source, plan in planned.items():
        assert taken.get(source, 0) == pytest.approx(plan.target, rel=0.02, abs=1)
    assert mixed.exceptAll(mixing.mix(docs, targets)).count() == 0
    assert mixing.mix(nothing, mixing.plan_mix(nothing)[1]).count() == 0


def brute_rules(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    inside = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 8)}
    failed = len(words) < 20 or 100 * len(inside) > 30 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside), failed


def test_host_rules(spark, nothing):
    rng = random.Random(4)
    line = prose(rng, 12)
    # Made-up junk: repeated lines, symbols, short and missing texts; host "bad" has almost nothing else.
    junk = ["\n".join([line] * 5), "a | b <c> #1", None, "", f"{line}\n{prose(rng, 40)}\n{line}"]
    rows = [(i, junk[i % 5], "bad", None) for i in range(60)] + [(60, prose(rng, 90), "bad", None)]
    rows += [(100 + i, prose(rng, 50) if i % 9 else junk[i % 5], [None, "good"][i % 2], None) for i in range(80)]
    rows += [(200, "one word", "small", None), (201, prose(rng, 30), "small", None), (202, prose(rng, 30), "small", None)]
    found = collected(host_rules.judge_documents(spark.createDataFrame(rows, DOCS)))
    for doc_id, text, host, _ in rows:
        measures = brute_rules(text)
        assert found[doc_id][1:7] == measures
        assert found[doc_id].kept == (not measures[-1] and host != "bad")
    assert host_rules.judge_documents(nothing).count() == 0


def test_quality_generalises_to_unseen_texts(spark, nothing):
    rng = random.Random(6)
    # Made-up junk has symbols after its words.
    text = lambda good: prose(rng, 40) if good else " ".join(w + "***" for w in prose(rng, 40).split())
    rows = [(i, text(i % 3), "s", None) for i in range(400)]
    docs = spark.createDataFrame([*rows, (900, None, None, None), (901, "", None, None)], DOCS)
    labels = spark.createDataFrame([(i, int(bool(i % 3))) for i in range(200)] + [(5, None), (7, 1)], "doc_id long, quality int")
    model = quality.fit_quality(docs, labels)
    found = collected(quality.score_quality(docs, model))
    assert np.mean([(found[i].score >= 0.5) == bool(i % 3) for i in range(200, 400)]) > 0.97
    assert found[900].score == found[901].score and 0 <= found[900].score <= 1
    untrained = quality.fit_quality(docs, labels.where("quality is null"))
    assert {r.score for r in quality.score_quality(docs, untrained).collect()} == {0.5}
    assert quality.score_quality(nothing, model).count() == 0


def test_pieces_equal_the_library_and_decode(docs, nothing, spark):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("needs a model file")
    model = piece_tokens.read_model()
    odd = ["  two  spaces ", "a\n\nb", "▁mark", "日本 😀", "\x00", "<s> x </s> <0x0A>", "tab\tend ", None]
    more = docs.select("doc_id", "text").union(spark.createDataFrame([(1000 + i, t) for i, t in enumerate(odd)], "doc_id long, text string"))
    plain = piece_tokens.SentencePieceProcessor(model_proto=model)
    encoded = piece_tokens.encode_texts(more, model)
    found, given = collected(encoded), {r.doc_id: r.text for r in more.collect()}
    assert all(found[i].tokens == plain.encode(given[i] or "") and found[i].verified for i in given)
    back = {r.doc_id: r.text for r in piece_tokens.decode_tokens(encoded, model).collect()}
    assert all(back[i] == (given[i] or "").replace("▁", " ") for i in given)
    assert all(found[i].decoded_sha256 == hashlib.sha256(back[i].encode()).hexdigest() for i in given)
    assert {i for i in given if not found[i].restored} == {i for i in given if "▁" in (given[i] or "")} != set()
    assert all(piece_tokens.Decoder(model)(pa.array([[], None], pa.list_(pa.int32())))[i] == text for i, text in enumerate(["", None]))
    assert piece_tokens.encode_texts(nothing, model).count() == 0


def test_licences_match_whatever_the_layout(spark, nothing):
    mit = licence_texts.TEXTS["MIT"]
    changed = "  " + mit.upper().replace("\n", "\n\n").replace("<YEAR> <HOLDER>", "2019 Someone").replace('"', "'").replace("LICENSE", "licence")
    rows = [(1, changed), (2, mit + " and more"), (3, "Text.\nreleased under the mit licence"), (4, None), (5, ""), (6, "(c) 2020 X\n" + licence_texts.TEXTS["ISC"])]
    docs = spark.createDataFrame([(i, text, None, None) for i, text in rows], DOCS)
    found = collected(licences.find_licences(docs, licences.known_licences(spark)))
    assert {i: r.license_id for i, r in found.items()} == {1: "MIT", 2: None, 3: None, 4: None, 5: None, 6: "ISC"}
    assert found[3].notices == ["MIT"] and found[4].digest is None and found[1].digest != found[2].digest
    assert licences.find_licences(nothing, licences.known_licences(spark)).count() == 0


def test_trees_locate_edits(spark):
    old = "Head.\n\nOne. Two.\nThree.\n\nFour."
    cases = [(old, old), (old, old.replace("Two", "2")), (old, None), (None, ""), (old, old + "\n"), ("a\n\nb", "a\nb")]
    tree = lambda column: fingerprints.merkle_tree(F.col(column))
    df = spark.createDataFrame([(i, *case) for i, case in enumerate(cases)], "i int, a string, b string").select("i", tree("a").alias("a"), tree("b").alias("b"))
    found = collected(df.select(
        "i", (F.col("a.root") == F.col("b.root")).alias("same"), fingerprints.likeness(F.col("a"), F.col("b")).alias("near"),
        fingerprints.edited_paragraphs(F.col("a"), F.col("b")).alias("edit"),
    ))
    assert [found[i].same for i in range(6)] == [True, False, False, True, False, False]
    assert found[0].near == 1 and found[1].near == 0.75 and found[2].near == 0 and found[3].near == 1
    assert found[0].edit is None and tuple(found[1].edit) == (2, 2)


def test_archive_round_trip(spark, tmp_path):
    # Made-up pages: shared long payloads, one that looks like a record, no url, no content.
    long = "<p>é</p>" * 200
    pages = {1: long, 2: long, 3: "short", 4: "short", 5: None, 6: "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n", 7: long, 8: ""}
    df = spark.createDataFrame([(i, None if i == 3 else f"http://h/{i} x\r\ny", html, 0) for i, html in pages.items()], "page_id long, url string, html string, stored_id int")
    warc.write_archive(df, path := str(tmp_path / "archive"))
    found = {int(r.record_id[10:-1]): r for r in warc.read_archive(spark, path).collect()}
    assert found.keys() == pages.keys()
    for page_id, html in pages.items():
        data, again = (html or "").encode(), page_id in (1, 2)
        row = found[page_id]
        assert (row.record_type, row.payload_bytes) == ("revisit" if again else "response", len(data))
        assert row.payload_digest == "sha1:" + hashlib.sha1(data).hexdigest()
        assert row.refers_to == ("<urn:page:7>" if again else None)
        assert bytes(row.payload) == (b"" if again else data)
    assert found[3].target_uri is None and "\n" not in found[1].target_uri
    revisits = warc.read_archive(spark, path, payload=False).where("record_type = 'revisit' and payload_bytes > 5")
    assert sorted(r.record_id for r in revisits.collect()) == ["<urn:page:1>", "<urn:page:2>"]
    assert all(r.payload is None for r in revisits.collect())
    warc.write_archive(df.limit(0), path := str(tmp_path / "none"))
    assert warc.read_archive(spark, path).count() == 0


def test_archive_keeps_pages_with_repeated_or_missing_ids(spark, tmp_path):
    # Made-up pages: an id with a shared and a payload of its own, and pages without an id.
    shared, own, other = "<p>é</p>" * 200, "<b>own</b>" * 200, "<i>other</i>" * 200
    rows = [(1, "a", shared), (1, "b", own), (2, "c", shared), (None, "d", "short"), (None, "e", shared), (None, "f", other), (None, "g", other)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc.write_archive(pages, path := str(tmp_path / "archive"))
    found = {r.target_uri: r for r in warc.read_archive(spark, path).collect()}
    assert {url: r.refers_to for url, r in found.items()} == {url: "<urn:page:2>" if url in "ae" else None for _, url, _ in rows}
    assert all(bytes(found[url].payload).decode() == ("" if url in "ae" else html) for _, url, html in rows)
    assert len({r.record_id for url, r in found.items() if url in "defg"}) == 4
    pages.write.parquet(str(tmp_path / "pages.parquet"))
    assert {(r.page_id, r.target_uri) for r in warc.archive_pages(spark, str(tmp_path)).collect()} == {row[:2] for row in rows}


def test_quotes_link_replies(spark):
    # Made-up messages: a chain of replies, one that edits its quote, one that quotes an unknown text.
    rows = [
        ("a", 1, 1, "Shall we meet?\nOn Monday."), ("b", 1, 2, "Yes.\nOn Tuesday x wrote:\n> shall we  meet?\n> On Monday."),
        ("c", 1, 3, "> > Shall we meet? On Monday.\n> Yes.\nFine, then."), ("d", 1, 4, "> cut short\n> > Yes.\nLate."),
        ("e", 2, 5, "> Yes.\nOther thread"), ("f", None, 1, None), ("f", None, 1, None), ("g", 1, 9, ">> \n> Fine, then.\nBye"),
    ]
    df = spark.createDataFrame(rows, "message_id string, thread int, position int, text string")
    found = {r.message_id: r for r in quotes.rebuild_conversations(df).collect()}
    assert {i: r.parent_id for i, r in found.items()} == {"a": None, "b": "a", "c": "b", "d": "b", "e": None, "f": None, "g": "c"}
    assert {i: (r.conversation_id, r.depth) for i, r in found.items()} == {
        "a": ("a", 0), "b": ("a", 1), "c": ("a", 2), "d": ("a", 2), "e": ("e", 0), "f": ("f", 0), "g": ("a", 3)
    }
    assert found["c"].text == "Fine, then." and found["b"].text == "Yes."
    assert quotes.rebuild_conversations(df.limit(0)).count() == 0


def test_messages_that_share_an_id_or_have_none_stay(spark):
    # Made-up messages: two that share an id, two without one, and a copy of each kind.
    rows = [("a", 1, 1, "First."), ("a", 1, 2, "Second."), ("a", 1, 2, "Second."), (None, 1, 3, "> Second.\nThird."), (None, 1, 4, "> Third.\nLast."), (None, 1, 4, "> Third.\nLast.")]
    found = quotes.rebuild_conversations(spark.createDataFrame(rows, "message_id string, thread int, position int, text string")).collect()
    assert sorted(r.text for r in found) == ["First.", "Last.", "Second.", "Third."]
    ids = {r.text: r.message_id for r in found}
    assert len(set(ids.values())) == 4 and None not in ids.values() and "a" in (ids["First."], ids["Second."])
    assert {r.text: r.parent_id for r in found} == {"First.": None, "Second.": None, "Third.": ids["Second."], "Last.": ids["Third."]}


def test_quotes_of_a_part_link_to_the_message_that_has_most_of_it(spark):
    # Made-up messages: parts of earlier ones quoted, with a greeting that all share, and one wrapped anew.
    rows = [
        ("a", 1, 1, "Hello,\nShall we meet on Monday? The room is free.\n\nThanks"), ("b", 1, 2, "Hello,\nTuesday is better.\nBring the\nplans.\n\nThanks"),
        ("c", 1, 3, "> Hello,\n> Tuesday is better.\nFine."), ("d", 1, 4, "> The room\n> is free.\nWhich one?"),
        ("e", 1, 5, "> Bring the plans.\nWill do.\n> > Shall we meet on Monday? The room is free."), ("f", 1, 6, "> Something else.\nWhat?"),
        ("g", 2, 7, "> Tuesday is better.\nOther thread."),
    ]
    found = quotes.rebuild_conversations(spark.createDataFrame(rows, "message_id string, thread int, position int, text string")).collect()
    assert {r.message_id: r.parent_id for r in found} == {"a": None, "b": None, "c": "b", "d": "a", "e": "b", "f": None, "g": None}


def test_long_licences_and_other_wordings_are_known(spark):
    names = ["Apache-2.0", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "LGPL-3.0-only", "MPL-2.0", "CC0-1.0"]
    rows = [(i, licence_texts.TEXTS[name].replace("\n", "\r\n")) for i, name in enumerate(names)]
    notices = {
        "# SPDX-License-Identifier: GPL-2.0-or-later": "GPL-2.0-or-later", "This program is distributed under the terms of the GNU GPL v3.": "GPL-3.0-only",
        "The code is available under the Mozilla Public License, v. 2.0": "MPL-2.0", "This text is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License.": "CC-BY-SA-3.0",
        "This file is made available under the terms of the MIT licence.": "MIT", "Available under request": None,
    }
    rows += [(100 + i, "Some text.\n" + notice) for i, notice in enumerate(notices)]
    rows += [(200, licence_texts.TEXTS["Apache-2.0"].split("APPENDIX:")[0])]
    docs = spark.createDataFrame([(i, text, None, None) for i, text in rows], DOCS)
    found = collected(licences.find_licences(docs, licences.known_licences(spark)))
    assert [found[i].license_id for i in range(len(names))] == names and found[200].license_id == "Apache-2.0"
    assert [found[100 + i].notices for i in range(len(notices))] == [[name] if name else [] for name in notices.values()]


def test_hosts_of_one_true_rate_are_kept_and_bad_hosts_are_not(spark):
    rng = random.Random(1)
    judged = [(f"h{host}", rng.random() < 0.3) for host in range(3000) for _ in range(3)]
    alike = host_rules.host_verdicts(spark.createDataFrame(judged, "host string, base_failed boolean"))
    assert alike.where("not host_kept").count() == 0
    mixed = [(f"h{host}", rng.random() < (0.9 if host % 10 == 0 else 0.05)) for host in range(300) for _ in range(20)]
    rejected = host_rules.host_verdicts(spark.createDataFrame(mixed, "host string, base_failed boolean")).where("not host_kept").collect()
    assert {r["host"] for r in rejected} == {f"h{host}" for host in range(0, 300, 10)}


@pytest.mark.parametrize("range_bytes", [16 << 20, 300])
def test_documents_are_followed_by_the_next_smaller_id(spark, docs, monkeypatch, range_bytes):
    monkeypatch.setattr(neighbours, "RANGE_BYTES", range_bytes)
    rows = [(r["doc_id"], r["text"] or "") for r in docs.collect()] + [(None, "no id"), (None, "nor here"), (5, "a"), (5, "b")]
    ordered = sorted(rows, key=lambda r: (r[0] is None, -(r[0] or 0), r[1]))
    expected = [(*row, ordered[(i + 1) % len(ordered)][1]) for i, row in enumerate(ordered)]
    found = neighbours.with_next(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)


def test_neighbours_of_tiny_tables(spark, nothing):
    assert neighbours.with_next(nothing).count() == 0
    for doc_id in (1, None):
        alone = spark.createDataFrame([(doc_id, "x")], "doc_id long, text string")
        assert [tuple(r) for r in neighbours.with_next(alone).collect()] == [(doc_id, "x", "x")]


def test_half_kept_texts_are_more_alike_than_others(spark):
    rng = random.Random(9)
    rows = [(" ".join(half := prose(rng, n).split()) + " " + prose(rng, n), " ".join(half) + " " + prose(rng, n), prose(rng, 2 * n)) for n in range(40, 140)]
    tree = fingerprints.merkle_tree
    found = spark.createDataFrame(rows, "a string, b string, c string").select(
        fingerprints.likeness(tree(F.col("a")), tree(F.col("b"))).alias("half"), fingerprints.likeness(tree(F.col("a")), tree(F.col("c"))).alias("other")
    ).collect()
    assert min(r["half"] for r in found) > 4 * max(r["other"] for r in found)
