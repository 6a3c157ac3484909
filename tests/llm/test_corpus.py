"""The corpus operators against brute-force versions and exact round trips, on rows built here.

All texts, including those that look like credentials or licence notices, are made up.
"""

import base64
import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lotline.llm import decontaminate, exact_dedup, language, licenses, near_dedup, packing, secret_scan, warc
from lotline.llm.graph import components

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, id bigint, digest string"
VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
WORDS = {
    "en": "the of and house river stone walks under every morning light people bring water home again with quiet steps".split(),
    "de": "der die und haus fluss stein geht unter jeden morgen licht menschen bringen wasser heim wieder mit leisen schritten".split(),
}


def prose(seed: int, words: int, lang: str = "en") -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS[lang]) + str(pick.randrange(40)) * pick.randrange(2) for _ in range(words))


@pytest.fixture(scope="module")
def texts() -> list:
    base = prose(1, 150).split()
    near = base[:70] + ["changed"] + base[71:]
    far = [w + "x" if i % 9 == 0 else w for i, w in enumerate(base)]
    odd = [None, "", "  \n ", "!!! ???", "One", "one", "x" * 300_000, "word " * 40_000, "é É ß   漢字 \x1c\x00", "a\r\n\r\nb  c\t d <|endoftext|> e"]
    return [" ".join(base), " ".join(near), " ".join(far), " ".join(base).upper(), *odd, *[prose(i, 60) for i in range(2, 40)], *[prose(i, 50, "de") for i in range(40, 70)]]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Documents with odd texts, NULL labels and columns that clash with inner names."""
    rows = [(i, t, None if i % 7 == 0 else "de" if i >= 52 else "en", f"s{i % 3}", None, i % 2, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def unclear(spark):
    """Rows without an id, rows that occur several times, and a row of NULLs only."""
    a, b, c = prose(201, 30), prose(202, 40), prose(203, 50)
    rows = [(None, a), (None, b), (5, c), (5, c), (5, c), (6, a), (7, None), (7, None), (None, None), (8, prose(204, 30))]
    return spark.createDataFrame([(i, t, "en" if i else None, None, None, None, None) for i, t in rows], SCHEMA).repartition(2)


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_exact_groups(docs, none, texts):
    rows = exact_dedup.exact_duplicates(docs, F.col("doc_id") < 20).collect()
    groups = {}
    for i, t in enumerate(texts):
        groups.setdefault(lower(t), []).append(i)
    assert len(rows) == len(texts)
    for r in rows:
        own = groups[lower(texts[r.doc_id])]
        assert (r.keep_id, r.group_size, r.kept) == (max(own), len(own), r.doc_id == max(own))
        assert r.text_sha256 == hashlib.sha256(lower(texts[r.doc_id]).encode()).hexdigest()
    assert exact_dedup.exact_duplicates(none, F.lit(True)).count() == 0


def test_perfect_hash_is_minimal_and_checks_members():
    keys = np.random.default_rng(0).integers(0, 2**63, (5000, 4)).astype(np.uint64)
    levels, order = exact_dedup.build_levels(keys)
    assert sorted(order) == list(range(5000))
    assert (order[exact_dedup.find_slots(levels, keys)] == np.arange(5000)).all()


def bags(texts: list) -> list[Counter]:
    found = []
    for t in texts:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t))
        n = max(len(words) - 4, min(len(words), 1))
        found.append(Counter(tuple(words[i : i + 5]) for i in range(n)))
    return found


def similarity(a: Counter, b: Counter) -> float:
    return 1.0 if a == b else (a & b).total() / max(1, (a | b).total())


def test_near_groups_match_all_pairs(spark, docs, none, texts):
    base = texts[0].split()
    family = [" ".join(w if (i * 7 + k) % 97 > k % 4 else f"edit{k}" for i, w in enumerate(base)) for k in range(30)]
    rows = docs.select("doc_id", "text").union(spark.createDataFrame([(1000 + k, t) for k, t in enumerate(family)], "doc_id bigint, text string"))
    whole = dict(enumerate(texts)) | {1000 + k: t for k, t in enumerate(family)}
    bag = dict(zip(whole, bags(list(whole.values())), strict=True))
    group = {i: i for i in whole}
    for a, b in combinations(whole, 2):
        if similarity(bag[a], bag[b]) >= near_dedup.THRESHOLD and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    found = {r.doc_id: r.group_id for r in near_dedup.near_duplicates(rows).collect()}
    assert found == group
    assert near_dedup.near_duplicates(none).count() == 0


def test_near_groups_of_many_variants(spark):
    """Variants of variants, of which some are close only to others far from the centre."""
    pick, rows, expected = random.Random(5), [], {}
    for start in range(0, 1200, 60):
        family = [[f"w{start}x{i}" for i in range(70)]]
        while len(family) < 60:
            changed = list(pick.choice(family))
            for _ in range(pick.randrange(1, 4)):
                changed[pick.randrange(70)] = f"e{pick.randrange(10**9)}"
            family.append(changed)
        own = bags([" ".join(words) for words in family])
        group = list(range(60))
        for a, b in combinations(range(60), 2):
            if group[a] != group[b] and similarity(own[a], own[b]) >= near_dedup.THRESHOLD:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
        rows += [(start + i, " ".join(words)) for i, words in enumerate(family)]
        expected |= {start + i: start + g for i, g in enumerate(group)}
    found = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert {r.doc_id: r.group_id for r in found.collect()} == expected


def test_signatures_estimate_weighted_similarity():
    pick = np.random.default_rng(3)
    common = pick.integers(0, 2**63, 60).astype(np.uint64)
    a = np.sort(np.repeat(common, pick.integers(1, 9, 60)))
    b = np.sort(np.repeat(common, pick.integers(1, 9, 60)))
    signatures = near_dedup.bag_signatures(np.concatenate([a, b]), np.array([0, a.size, a.size + b.size]), 4000)
    exact = similarity(Counter(a.tolist()), Counter(b.tolist()))
    assert abs((signatures[0] == signatures[1]).mean() - exact) < 0.04


def test_components(spark):
    edges = [(i, i + 1) for i in range(20)] + [(50, 40), (50, 60), (7, 7), (None, 3)]
    found = {r.node: r.component for r in components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert found == {i: 0 for i in range(21)} | {40: 40, 50: 40, 60: 40}


@pytest.mark.skipif(not os.path.exists(VOCABULARY), reason="no vocabulary file")
def test_packing_round_trip(docs, none, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(VOCABULARY)
    pieces = packing.pack_documents(docs, VOCABULARY).collect()
    for i, text in enumerate(texts):
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.ids for p in own), np.uint32).tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert [p.start for p in own] == [sum(q.length for q in own[:k]) for k in range(len(own))]
        assert {p.doc_tokens for p in own} == {len(ids)}
    sequences = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == sequences.get(p.sequence_id, 0)
        sequences[p.sequence_id] = p.offset + p.length
    assert all(n <= 2048 and n & (n - 1) == 0 for n in sequences.values())
    assert packing.pack_documents(none, VOCABULARY).count() == 0


def test_language_held_out(docs, none, texts):
    found = {r.doc_id: r for r in language.identify_languages(docs, language.fold() != 0).collect()}
    assert len(found) == len(texts)
    assert all(found[i].lang_pred == "und" and found[i].rejected for i in (4, 5, 6, 7))
    assert all(found[i].lang_pred == ("de" if i >= 52 else "en") and not found[i].rejected for i in range(14, len(texts)))
    assert language.identify_languages(none, F.lit(True)).count() == 0
    assert {r.lang_pred for r in language.identify_languages(docs, F.lit(False)).collect()} == {"und"}


def test_secrets(spark, none):
    made_up = [(i, f'some words token = "{hashlib.sha1(b"%d" % i).hexdigest()}" and more') for i in range(40)]
    plain = [(100 + i, f"call {10**15 + i * 7919} about /srv/files/report-2024-{i}/index.html now") for i in range(40)]
    rows = spark.createDataFrame([*made_up, *plain, (900, None), (901, "")], "doc_id bigint, text string")
    found = secret_scan.find_secrets(rows).collect()
    assert {r.doc_id for r in found if r.secret} == set(range(40))
    assert {r.doc_id for r in found if not r.secret} == set(range(100, 140))
    assert secret_scan.find_secrets(none).count() == 0


def test_short_and_embedded_secrets_are_candidates(spark):
    # all credentials here are made up for the test
    texts = {
        'set password = "Tr0ub4dor&3" now': {"Tr0ub4dor&3"},
        "password=hunter and more": {"hunter"},
        'db_password: "correct horse staple" end': {"correct horse staple"},
        '{"user":"me","api_key":"abcdefgh"}': {"abcdefgh"},
        "see postgres://admin:pw@db.local/x today": {"admin:pw"},
        "Note: the password is long = no value": set(),
    }
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = secret_scan.candidates(rows, "doc_id", "text").collect()
    assert {i: {r.finding for r in found if r.id == i} for i in range(len(texts))} == dict(enumerate(texts.values()))
    address = spark.createDataFrame([("see", "postgres://admin:pw@db.local/x", "admin:pw")], "before string, word string, finding string")
    assert address.select(secret_scan.format_label()).first()[0] is None


def test_archives_round_trip(spark, tmp_path):
    pages = [(1, "http://a/ b\r\nX: y", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "u", None), (4, "u", ""), (5, "u", "x\r\n\r\nWARC/1.1\r\n\r\n"), (9, "u", "<p>é</p>")]
    table = spark.createDataFrame(pages, "page_id bigint, url string, html string").withColumn("payload", F.lit("clash"))
    warc.write_archives(table, str(tmp_path / "archives"))
    rows = {int(r.record_id.removeprefix("urn:page:")): r for r in warc.read_archives(spark, str(tmp_path / "archives")).collect()}
    assert {i: r.refers_to for i, r in rows.items()} == {1: "urn:page:9", 2: "urn:page:9", 3: "urn:page:4", 4: None, 5: None, 9: None}
    assert bytes(rows[5].payload) == pages[4][2].encode() and bytes(rows[9].payload) == pages[5][2].encode()
    assert all(rows[i].payload_digest == base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode() for i, _, html in pages)
    again = [(9, "u", "p"), (9, "u", "p"), (None, "u", "p"), (None, "v", "q"), (2, "u", "p"), (9, "u", "other")]
    warc.write_archives(spark.createDataFrame(again, "page_id bigint, url string, html string"), str(tmp_path / "again"))
    found = Counter((r.record_id, r.refers_to, bytes(r.payload)) for r in warc.read_archives(spark, str(tmp_path / "again")).collect())
    assert found == {
        ("urn:page:9", None, b"p"): 2, ("urn:page:", "urn:page:9", b""): 1, ("urn:page:", None, b"q"): 1,
        ("urn:page:2", "urn:page:9", b""): 1, ("urn:page:9", None, b"other"): 1,
    }
    warc.write_archives(table.limit(0), str(tmp_path / "none"))
    assert warc.read_archives(spark, str(tmp_path / "none")).count() == 0


def test_licenses_match_phrases(spark, docs, none):
    lines = ["Licensed under the Apache License, Version 2.0.", "released under the MIT license under the mit license", "cc by nc cc-by-nc", "under the\nmit", "license apache license version 2"]
    notice = "Permission is hereby granted, free of charge, to any person obtaining one copy of this software"
    rows = docs.select("doc_id", "text").union(spark.createDataFrame([(600 + i, f"x y {t} z") for i, t in enumerate([*lines, notice])], "doc_id bigint, text string"))
    whole = {r.doc_id: r.text for r in rows.collect()}
    for r in licenses.scan_licenses(rows).collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(whole[r.doc_id]))
        places = [(i, label) for phrase, label in licenses.PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
        starts = [i for i, _ in places]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(words), len(places), min(starts, default=None), max(starts, default=None))
        assert r.base_labels == ",".join(sorted({x for _, x in places})) and {x for _, x in places} <= set(r.labels.split(","))
        assert r.doc_id != 605 or r.labels == "mit"
    assert licenses.scan_licenses(none).count() == 0


GNU = (
    "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {}General Public License "
    "as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
)


@pytest.mark.parametrize("label, notice", [
    ("gpl-2", GNU.format("", "2")),
    ("gpl-3", GNU.format("", "3")),
    ("lgpl-2.1", GNU.format("Lesser ", "2.1")),
    ("lgpl-3", GNU.format("Lesser ", "3")),
    ("agpl-3", GNU.format("Affero ", "3")),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
            "provided that the above copyright notice and this permission notice appear in all copies."),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"),
    ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed"),
    ("epl-2", "made available under the terms of the Eclipse Public License v2.0 which is available at"),
    ("cc-by", "licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("cc-by-sa", "licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License"),
    ("cc-by-nc-sa", "licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"),
    ("mit", "SPDX-License-Identifier: MIT"),
    ("apache-2", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License."),
    ("", "You can use this program under the terms of the license as published by the authors of the software, in any later version."),
])
def test_a_notice_has_only_its_own_label(label, notice):
    texts = pa.array([b"", f"some words {notice} and more".encode(), b"of the gnu"], pa.large_binary())
    _, spans = licenses.find_spans(texts, licenses.Templates())
    assert [sorted({x.label for x in found}) for found in spans] == [[], [label] if label else [], []]


def test_changed_questions_are_found(spark, docs, none):
    question = "A train leaves Dover with 12 wagons and later Dover gets 12 more wagons from every village along the old coast road"
    changed = question.replace("Dover", "Calais").replace("12", "31")
    unequal = question.replace("Dover", "Calais", 1).replace("12", "31", 1).replace("every village", "each town")
    benchmark = spark.createDataFrame([(1, question), (1, question), (2, None), (3, "too short")], "item_id bigint, text string")
    rows = [(700, f"Intro text. {question}. More."), (701, f"Intro text. {changed}."), (702, f"Intro text. {unequal[:75]}"), (703, "nothing here")]
    found = decontaminate.find_benchmark_questions(docs.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id bigint, text string")), benchmark)
    assert {(r.doc_id, r.item_id, r.changed) for r in found.collect()} == {(700, 1, False), (701, 1, True)}
    assert decontaminate.find_benchmark_questions(none, benchmark).count() == 0
    assert decontaminate.find_benchmark_questions(docs, benchmark.limit(0)).count() == 0


@pytest.mark.skipif(not os.path.exists(VOCABULARY), reason="no vocabulary file")
def test_pipeline(spark, docs, none, tmp_path):
    question = prose(99, 40)
    spark.createDataFrame([(1, question)], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    extra = spark.createDataFrame([(800, f"before it. {question} after it", "en", "s", None, 0, "x")], SCHEMA)
    kept, left = docs.union(extra), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, none, str(tmp_path)).count() == 0
        columns, kept = kept.columns, stage(spark, kept, str(tmp_path))
        assert kept.columns == columns, name
        left.append({r.doc_id for r in kept.select("doc_id").collect()})
    assert not left[0] & {4, 5, 6, 7} and {0, 3} <= left[0]
    assert 0 not in left[1] and 3 in left[1]
    assert len(left[2] & {1, 3}) == 1 and 2 in left[2]
    assert left[2] - left[3] == {800}
