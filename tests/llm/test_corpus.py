"""Corpus operators on small invented rows, against brute force or exact round trips."""

from __future__ import annotations

import hashlib
import os
import random
import re
import tracemalloc
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dockwatch.llm import (exact_dedup, fingerprints, language, licenses, mixing, near_dedup, packing,
                           sharding, suffix_dedup, warc)
from dockwatch.llm.queries import read_tokenizer
from dockwatch.llm.suffix_order import deep_shallow
from tests.builders import plan_text

DOCS = "doc_id long, text string, lang string, source string, keep_id string"
WORDS = [f"word{i}" for i in range(400)]


def prose(seed: int, n: int = 120) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def docs(spark):
    """Invented rows: copies, a near copy, a shared passage, nulls, a repeated row and a column
    whose name clashes with those of results."""
    long = prose(1, 3000)
    near = prose(2).split()
    near[50] = "changed"
    passage = prose(9, 60)
    rows = [(1, prose(1), "en", "a"), (2, prose(1).upper(), "en", "a"), (3, prose(2), "de", "b"),
            (4, " ".join(near), "de", "b"), (5, None, None, None), (6, "", "en", "a"),
            (7, prose(3) + passage, "en", "c"), (8, passage + prose(4), "en", "c"),
            (9, long, "en", "a"), (10, "one two", "en", "a"), (10, "one two", "en", "a"),
            (None, prose(5), "en", None), (11, prose(1), "en", "a"), (12, "ab " * 200, "en", "b")]
    return spark.createDataFrame([(*r, "x") for r in rows], DOCS)


def test_exact_groups_survive_weak_digests_and_salting(docs):
    def weak(text):
        return F.substring(F.sha2(text, 256), 1, 1)

    rows = {(r.doc_id, r.keep_id, r.group_size) for r in exact_dedup.decisions(docs, weak, hot_rows=0)
            .collect()}
    assert {(1, 11, 3), (2, 11, 3), (11, 11, 3), (5, 6, 2), (6, 6, 2), (10, 10, 2)} <= rows
    assert (None, None, 1) in rows
    kept = [r.doc_id for r in exact_dedup.decisions(docs).filter("kept").collect()]
    assert sorted(kept, key=str) == sorted([11, 3, 4, 6, 7, 8, 9, 10, None, 12], key=str)
    stay = exact_dedup.deduplicated(docs)
    assert stay.columns == docs.columns and stay.count() == 10


def test_near_copies_share_a_class_and_others_do_not(docs):
    found = {r.doc_id: r.class_id for r in near_dedup.classes(docs).collect()}
    assert found[4] == found[3] == 3 and found[2] == found[11] == 1 and found[5] == found[6] == 5
    assert found[7] == 7 and found[8] == 8 and found[9] == 9
    assert near_dedup.deduplicated(docs).count() == 9


def test_near_copies_meet_in_buckets_of_a_common_passage(spark):
    """Invented texts that share 77 % of their words; each has one near copy."""
    passage, rows = prose(1, 385), []
    for i in range(100):
        own = prose(1000 + i, 115).split()
        rows.append((2 * i, f"{passage} {' '.join(own)}"))
        own[::9] = prose(5000 + i, len(own[::9])).split()
        rows.append((2 * i + 1, f"{passage} {' '.join(own)}"))
    found = {r.doc_id: r.class_id for r in near_dedup.classes(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(found[2 * i] == found[2 * i + 1] for i in range(100))
    assert len(set(found.values())) == 100


def test_most_texts_with_a_tenth_of_their_words_edited_are_found(spark):
    """Invented pairs at the threshold itself; texts with more edits stay apart."""
    rows = []
    for i in range(150):
        words, rng = prose(20_000 + i, 300).split(), random.Random(i)
        edits = 30 if i < 100 else 60
        rows.append((2 * i, " ".join(words)))
        for at in rng.sample(range(300), edits):
            words[at] = f"edit{rng.random()}"
        rows.append((2 * i + 1, " ".join(words)))
    found = {r.doc_id: r.class_id for r in near_dedup.classes(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    together = [found[2 * i] == found[2 * i + 1] for i in range(150)]
    assert sum(together[:100]) >= 90 and not any(together[100:])


def test_star_links_keep_chains_together(spark):
    links = spark.createDataFrame([("a", "c"), ("b", "c"), ("b", "d")], "src string, dst string")
    stars = {(r.src, r.dst) for r in near_dedup.starred(links).collect()}
    assert stars == {("a", "c"), ("a", "b"), ("b", "d")}


def test_alignment_equals_edit_distance():
    rng = random.Random(3)

    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            new = [i]
            for j, y in enumerate(b, 1):
                new.append(min(new[-1] + 1, row[j] + 1, row[j - 1] + (x != y)))
            row = new
        return row[-1]

    for _ in range(300):
        a = [rng.randrange(5) for _ in range(rng.randrange(25))]
        b = [x for x in a if rng.random() > 0.1] + [1] * rng.randrange(3)
        near = distance(a, b) <= int((1 - near_dedup.SIMILARITY) * max(len(a), len(b)) + 1e-9)
        assert near_dedup.alike(np.array(a, "u4"), np.array(b, "u4")) == near


def test_suffixes_with_runs_of_nul_sort_like_bytes():
    """Long common prefixes and bytes of value 0, as texts with NUL characters have them."""
    rng = np.random.default_rng(6)
    for _ in range(20):
        rows = np.zeros((60, 128), np.uint8)
        rows[np.arange(60), rng.integers(60, 128, 60)] = rng.integers(0, 3, 60)
        order, _ = deep_shallow(rows)
        ranked = [rows[i].tobytes() for i in order]
        assert ranked == sorted(ranked)


def test_suffixes_sort_like_bytes():
    rng = np.random.default_rng(4)
    rows = rng.integers(0, 2, (4, 104)).astype(np.uint8)[rng.integers(0, 4, 100)]
    rows[np.arange(100), rng.integers(0, 104, 100)] ^= 1
    order, shared = deep_shallow(np.ascontiguousarray(rows))
    ranked = [rows[i].tobytes() for i in order]
    assert ranked == sorted(ranked)
    assert shared[1:].tolist() == [len(os.path.commonprefix(x)) for x in zip(ranked, ranked[1:])]


@pytest.mark.parametrize("hot", [10_000, 1])
def test_removed_bytes_equal_brute_force(docs, hot, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "HOT_ANCHORS", hot)
    unique = docs.filter("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    seen, want = set(), {}
    for r in sorted(unique.collect(), key=lambda r: r.doc_id):
        raw, gone = (r.text or "").encode(), set()
        for at in range(len(raw) - 99):
            if raw[at:at + 100] in seen:
                gone.update(range(at, at + 100))
            seen.add(raw[at:at + 100])
        left = bytes(x for i, x in enumerate(raw) if i not in gone)
        want[r.doc_id] = (len(raw), len(gone), hashlib.sha256(left).hexdigest())
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.kept_sha256)
           for r in suffix_dedup.repeated_passages(unique).collect()}
    assert got == want


def test_shards_are_even_and_a_new_shard_moves_few_slots(spark, docs):
    rows = sharding.assign(docs, 3).collect()
    assert len(rows) == docs.count()
    for shard in {r.shard for r in rows}:
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    loads = spark.range(64).select(F.col("id").cast("int").alias("virtual_slot"), F.lit(10).alias("bytes"))
    before = sharding.first_map(spark, 4, 64)
    after = sharding.rebalanced(before, loads, 5).withColumnRenamed("shard", "now")
    moves = after.join(before, "virtual_slot").filter("now != shard")
    assert moves.count() <= 16 and {r.version for r in after.collect()} == {1}


def test_few_texts_with_many_copies_fill_shards_evenly_and_the_map_is_kept(spark, tmp_path):
    rows = [(i, prose(i % 53, 100 + i % 53), "x") for i in range(5300)]
    docs, folder = spark.createDataFrame(rows, "doc_id long, text string, shard string"), str(tmp_path / "map")
    first = sharding.assign(docs, 24, map_folder=folder)
    sizes = [r.bytes for r in first.groupBy("shard").agg(F.sum("size").alias("bytes")).collect()]
    assert len(sizes) == 24 and max(sizes) < 1.05 * min(sizes)
    again = sharding.assign(docs, 24, sharding.latest_map(spark, folder), folder)
    own = first.select("doc_id", F.col("shard").alias("before"))
    assert again.join(own, "doc_id").filter("shard != before").count() < 0.05 * len(rows)
    assert {r.map_version for r in again.select("map_version").distinct().collect()} == {2}


def test_fingerprints_estimate_shared_shingles(docs):
    rows = {r.doc_id: r for r in fingerprints.compare_with_next(docs).collect()}
    assert rows[4].near_next > 0.8 and rows[9].near_next < 0.2
    assert rows[5].fingerprint == rows[6].fingerprint and rows[1].fingerprint == rows[11].fingerprint
    text, following = prose(1), docs.filter("doc_id = 10").first().text
    cut = len(text) // 3
    edited = text[:len(text) - cut] + following[:cut]
    assert rows[11].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()


def test_mix_meets_targets(spark):
    rows = [(i, prose(i, 20 + i % 30), "en", f"s{i % 4}" if i % 7 else None, "x") for i in range(800)]
    mixed = mixing.mix(spark.createDataFrame(rows, DOCS))
    for r in mixed.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target"),
                                         F.max(F.col("taken") / F.col("size")).alias("times")).collect():
        assert abs(r.taken - r.target) < 0.02 * r.target and r.times <= 3


def test_pieces_rebuild_every_document(docs):
    wording = read_tokenizer()
    tokenizer = Tokenizer.from_str(wording)
    pieces = packing.pack(docs.filter("doc_id != 10"), wording, capacity=256).collect()
    for r in docs.filter("doc_id != 10").collect():
        ids = np.array([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1], "<u4")
        at = 0
        for p in sorted((p for p in pieces if p.doc_id == r.doc_id), key=lambda p: p.start):
            assert p.start == at and p.ids_crc32 == zlib.crc32(ids[at:at + p.length].tobytes())
            at += p.length
        assert at == len(ids)
    used: dict[int, int] = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == used.get(p.sequence_id, 0)
        used[p.sequence_id] = p.offset + p.length
    assert max(used.values()) <= 256


def test_encoder_forgets_chunks_but_keeps_ids(monkeypatch):
    """Texts invented for the test: long numbers that never recur, between words and marks that do."""
    monkeypatch.setattr(packing, "CACHED_CHARS", 20_000, raising=False)
    packing.chunk_encoder.cache_clear()
    wording = read_tokenizer()
    tokenizer, encode = Tokenizer.from_str(wording), packing.chunk_encoder(wording)
    often = "The house, THE (house). don't stop!? Ünïcode, straße\n\t日本語。 x1y2; <|endoftext|> e\u0301t\u00e9 "
    encode(often)
    tracemalloc.start()
    try:
        for i in range(1000, 1500):
            text = often + str(i) * 250
            ids = encode(text)
            assert i % 50 or ids == np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        assert tracemalloc.get_traced_memory()[0] < 1_000_000
    finally:
        tracemalloc.stop()
        packing.chunk_encoder.cache_clear()


def test_archives_round_trip(spark, tmp_path):
    """Pages invented for the test: long, short, empty, equal and with record ends inside."""
    long = "é\r\n\r\nWARC/1.1\r\n" * 9000
    rows = [(1, "http://a.example/", long), (2, None, long), (3, "http://b.example/", "short"),
            (4, "http://b.example/x", "short"), (5, "http://c.example/", None)]
    path = str(tmp_path / "warc")
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    pages = {r.page_id: r for r in warc.read_pages(spark, path).collect()}
    assert pages[2].payload.decode() == long and pages[1].payload is None
    assert pages[4].payload == b"short" and pages[5].payload == b""
    report = {r.page_id: r for r in warc.page_report(warc.read_pages(spark, path)).collect()}
    assert (report[1].record_type, report[1].refers_to, report[1].payload_bytes) \
        == ("revisit", 2, len(long.encode()))
    assert report[3].record_type == report[4].record_type == "response"


def test_languages_of_unseen_texts(spark):
    """Two invented languages with letters of their own."""
    def text(seed, letters):
        r = random.Random(seed)
        return " ".join("".join(r.choices(letters, k=5)) for _ in range(30))

    rows = [(i, text(i, "abcde" if i % 2 else "vwxyz"), "aa" if i % 2 else "zz", "s", "x") for i in range(80)]
    frame = spark.createDataFrame([*rows, (99, None, None, None, None)], DOCS)
    model = language.fit(frame.filter("doc_id < 40"))
    found = {r.doc_id: r for r in language.identify(language.from_documents(frame), model).collect()}
    assert all(found[i].language == ("aa" if i % 2 else "zz") for i in range(40, 80))
    assert not found[99].accepted and language.recognised(frame, model).count() == 80
    foreign = [(i, text(i, "klmnop" if i % 2 else "абвгд"), "aa", "s", "x") for i in range(20)]
    assert language.recognised(spark.createDataFrame(foreign, DOCS), model).isEmpty()


def test_without_labelled_texts_no_language_is_judged(spark, docs):
    model = language.fit(docs.withColumn("lang", F.lit(None).cast("string")))
    rows = language.identify(language.from_documents(docs), model).collect()
    assert {(r.language, r.accepted) for r in rows} == {(None, None)} and len(rows) == docs.count()
    assert language.recognised(docs, model).count() == docs.count()


def test_license_comes_from_the_file_or_the_nearest_directory(spark):
    """An invented tree."""
    rows = [("LICENSE", "Released under the MIT License."), ("a/x.py", "code"),
            ("a/b/COPYING", "Licensed under the Apache License, Version 2.0."), ("a/b/c/y.py", "code"),
            ("a/b/z.py", "# Licensed under CC BY-NC 4.0.\ncode"), (None, None)]
    found = {r.path: (r.license, r.found_in) for r in licenses.scan(
        spark, spark.createDataFrame(rows, "path string, text string")).collect()}
    assert found["a/x.py"] == ("MIT", "") and found["a/b/c/y.py"] == ("Apache-2.0", "a/b")
    assert found["a/b/z.py"] == ("CC-BY-NC-4.0", "a/b/z.py") and found[None] == (None, None)


def test_real_license_texts_headers_and_tags_are_known(spark):
    """Wrapped and commented as files have them; the last two only mention a license."""
    mit = licenses.TEMPLATES["MIT"][-1]
    gpl = " ".join(licenses.TEMPLATES["GPL-3.0"][-1].split())
    header = "\n".join("# " + " ".join(gpl.split()[i:i + 9]) for i in range(0, len(gpl.split()), 9))
    texts = {"MIT": f"MIT License\n\nCopyright (c) 2021 A. Writer\n\n{mit}\n\nThe above notice", "GPL-3.0": f"#!/bin/sh\n#\n{header}\n#\nls",
             "Apache-2.0": "// SPDX-License-Identifier: Apache-2.0\nint x;", "GPL-2.0": "/* SPDX-License-Identifier: GPL-2.0-only */",
             "BSD-3-Clause": "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided "
                             "that the following conditions\nare met:\n\n1. Redistributions of source code",
             "none": "Your driving license expires.\nPlease renew it.", "other": "The license fee rose in spring."}
    found = {r.path: r.license for r in licenses.matched(
        spark, spark.createDataFrame(list(texts.items()), "path string, text string")).collect()}
    assert found == {k: k for k in texts if k not in ("none", "other")}


def test_words_of_a_license_text_do_not_carry_the_text(spark):
    """Each word of a long text would otherwise be written with a copy of the text."""
    text = f"Released under\nthe MIT License. {' '.join(WORDS)}"
    found = licenses.matched(spark, spark.createDataFrame([("a", text)], "path string, text string"))
    carried = re.findall(r"Arguments: explode\(filter.*\), \[(.*?)\], false, \[term", plan_text(found))
    assert carried and not any("notice#" in c for c in carried)


@pytest.mark.parametrize("apply", [
    exact_dedup.decisions, near_dedup.classes, suffix_dedup.repeated_passages, mixing.mix,
    fingerprints.compare_with_next, lambda d: sharding.assign(d, 3),
    lambda d: packing.pack(d, read_tokenizer()), exact_dedup.deduplicated, near_dedup.deduplicated,
    mixing.mixed, lambda d: language.recognised(d, language.fit(d)),
    lambda d: language.identify(language.from_documents(d), language.fit(d)),
    lambda d: licenses.scan(d.sparkSession, d.select(F.col("source").alias("path"), "text"))])
def test_an_empty_table_gives_no_rows(docs, apply):
    assert apply(docs.limit(0)).collect() == []
