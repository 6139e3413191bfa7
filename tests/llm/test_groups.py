"""Operators across documents: near-duplicates, mixing, licences, archives and conversations."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from sapor.llm import blocks, chat, embeddings, licenses, mixing, simhash, templates, warc


def smallest_reachable(linked: np.ndarray) -> list[int]:
    label = np.arange(len(linked))
    while True:
        new = np.where(linked | np.eye(len(linked), dtype=bool), label, len(linked)).min(axis=1)
        if (new == label).all():
            return label.tolist()
        label = new


def test_fingerprints_link_like_brute_force(spark, monkeypatch):
    rnd = random.Random(1)
    base = [rnd.getrandbits(64) for _ in range(40)]
    fps = base + [b ^ (1 << rnd.randrange(64)) ^ (1 << rnd.randrange(64)) ^ (1 << rnd.randrange(64)) for b in base for _ in range(4)]
    fps = np.unique(np.array(fps, np.uint64))
    distinct = spark.createDataFrame([(int(f),) for f in fps.view(np.int64)], "fp long")
    wanted = smallest_reachable(np.bitwise_count(fps[:, None] ^ fps) <= 3)
    monkeypatch.setattr(blocks.pair_blocks, "__defaults__", (3,))  # many blocks for each posting
    edges = {(r.src, r.dst) for r in simhash.link_fingerprints(distinct).collect()}
    place = {int(f): i for i, f in enumerate(fps.view(np.int64))}
    linked = np.zeros((len(fps), len(fps)), bool)
    for a, b in edges:
        linked[place[a], place[b]] = linked[place[b], place[a]] = True
    assert smallest_reachable(linked) == wanted


def test_near_duplicates_with_odd_rows(spark):
    text = " ".join(f"w{i}" for i in range(300))
    rows = [(4, text), (2, text.upper()), (9, "other words here now"), (7, None), (5, " "), (None, text), (9, "other words here now")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {(r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got == {(4, 2), (2, 2), (9, 9), (7, 5), (5, 5), (None, 2)}
    assert sorted(r.doc_id for r in simhash.keep_first_of_each(docs).collect()) == [2, 5, 9]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_ids_do_not_decide_for_other_groups(spark):
    copied, alone, other, third = (" ".join(f"{w}{i}" for i in range(300)) for w in "abcd")
    rows = [(1, copied), (None, copied), (None, alone), (None, other), (None, other), (5, third), (5, copied), (5, "few words")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [(r.doc_id, r.text) for r in simhash.keep_first_of_each(docs).collect()]
    assert len(kept) == 5 and {*kept} == {(1, copied), (None, alone), (None, other), (5, third), (5, "few words")}


def test_vectors_link_like_brute_force(spark, monkeypatch):
    random_ = np.random.default_rng(2)
    centres = random_.standard_normal((60, 16))
    vectors = [c + 0.1 * random_.standard_normal(16) for c in centres for _ in range(6)]
    vectors += [vectors[0]] * 3
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    monkeypatch.setattr(embeddings.grow, "__defaults__", (80, 8, 7))
    monkeypatch.setattr(blocks.pair_blocks, "__defaults__", (25,))
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    close = unit @ unit.T >= 0.9
    np.fill_diagonal(close, False)
    got = {r.vec_id: r for r in embeddings.near_duplicate_vectors(table).collect()}
    links = np.array([got[i].n_links for i in range(len(vectors))])
    assert (links <= close.sum(axis=1)).all() and links.sum() >= 0.95 * close.sum()
    assert all(got[i].n_links == 0 and got[i].component_id == i and got[i].kept for i in range(900, 904))
    assert embeddings.near_duplicate_vectors(table.limit(0)).count() == 0


def test_a_large_group_of_near_copies_keeps_its_links(spark):
    random_ = np.random.default_rng(3)
    vectors = random_.standard_normal(64) + 0.25 * random_.standard_normal((20_000, 64))
    table = spark.createDataFrame([(i, v) for i, v in enumerate(vectors.tolist())], "vec_id long, embedding array<double>")
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    wanted = [int((unit[at : at + 1000] @ unit.T >= 0.9).sum()) for at in range(0, len(unit), 1000)]
    got = embeddings.near_duplicate_vectors(table).agg({"n_links": "sum"}).first()[0]
    assert 0.99 * (sum(wanted) - len(unit)) <= got <= sum(wanted) - len(unit)


def test_mix_meets_targets(spark):
    rnd = random.Random(4)
    rows = [(i, rnd.choice(["a", "b", "c", None]), rnd.randrange(0, 60)) for i in range(3000)] + [(9000 + i, "tiny", 10) for i in range(20)]
    docs = spark.createDataFrame([(i, s, "w " * n) for i, s, n in rows], "doc_id long, source string, text string")
    got = mixing.mix_report(docs).collect()
    source = {i: s for i, s, _ in rows}
    for name in ("a", "b", "c", "tiny", None):
        own = [r for r in got if source[r.doc_id] == name]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 60
        assert all(r.taken in {0, r.size, 2 * r.size, 3 * r.size} for r in own)
    assert next(r.target for r in got if source[r.doc_id] == "tiny") == 600
    assert sum(r.taken for r in got) == pytest.approx(sum(r.size for r in got), rel=0.01)
    taken = {r.doc_id: r.taken // r.size for r in got if r.taken}
    mixed = [r.doc_id for r in mixing.mix(docs).collect()]
    assert {i: mixed.count(i) for i in {*mixed}} == taken
    assert mixing.mix_report(docs.limit(0)).count() == 0


def test_licences_are_inherited_from_the_nearest_folder(spark):
    rows = [
        (1, "a/LICENSE", "Released under the MIT License."), (2, "a/b/COPYING", "Licensed under the Apache License, Version 2.0."),
        (3, "a/x.txt", "plain text"), (4, "a/b/c/y.txt", None), (5, "z.txt", "nothing"), (6, "a/b/own.txt", "first\nThis work is licensed under the GNU General Public License, version 3."),
        (7, None, "a license plate"), (None, "a/n.txt", ""),
    ]
    got = {r.doc_id: (r.licence, r.origin) for r in licenses.scan_licences(spark.createDataFrame(rows, "doc_id long, path string, text string")).collect()}
    assert got == {
        1: ("MIT", "notice"), 2: ("Apache-2.0", "notice"), 3: ("MIT", "directory"), 4: ("Apache-2.0", "directory"),
        5: (None, None), 6: ("GPL-3.0", "notice"), 7: (None, None), None: ("MIT", "directory"),
    }


def test_headers_and_licence_texts_are_recognised(spark):
    """Files made up around real licence wording."""
    text = lambda name: (licenses.TEXTS / f"{name}.txt").read_text("utf-8")
    gpl = """/*
 * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version 3 of the License, or
 * (at your option) any later version.
 */
int main() {}"""
    quoted = "# Copyright 2020 A. Person\n#\n" + "\n".join(f"# {line}" for line in text("BSD-2-Clause").splitlines()[2:]) + "\nimport os\n" * 50
    files = {
        "a.c": ("// SPDX-License-Identifier: MIT\nint a;", "MIT"), "b.c": ("/* SPDX-License-Identifier: (GPL-2.0-only OR Apache-2.0) */", "(GPL-2.0-only OR Apache-2.0)"),
        "c.c": (gpl, "GPL-3.0"), "d.js": ("/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. */", "MPL-2.0"), "e.py": (quoted, "BSD-2-Clause"),
        **{f"{name}/LICENSE": (f"Copyright (c) 2021 Some Body\n\n{text(name)}", name) for name in ("MIT", "ISC", "BSD-3-Clause", "Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-3.0", "MPL-2.0")},
        "MIT/own/LICENSE": ("All rights reserved. This licence lets nobody do anything with the files.", None), "MIT/own/x.txt": ("plain", None),
        "MIT/x.txt": ("plain", "MIT"), "MIT/sub/license_check.py": ("pass", "MIT"), "MIT/sub/x.txt": ("plain", "MIT"),
    }
    table = spark.createDataFrame([(i, path, words) for i, (path, (words, _)) in enumerate(files.items())], "doc_id long, path string, text string")
    assert {r.path: r.licence for r in licenses.scan_licences(table).collect()} == {path: licence for path, (_, licence) in files.items()}


def test_archives_refer_to_the_first_of_equal_pages(spark, tmp_path):
    long = "ü" * 80
    rows = [(3, "http://a.example/ü x", long), (1, None, long), (2, "http://b.example/", "short"), (5, "", "short"), (6, None, None), (8, "x\r\ny", "a\r\n\r\nb" * 40)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r for r in warc.archive_round_trip(pages, str(tmp_path)).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in got.items() if r.refers_to is not None} == {3: ("revisit", 1)}
    for i, _, html in rows:
        payload = (html or "").encode()
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
    assert warc.archive_round_trip(pages.limit(0), str(tmp_path)).count() == 0


def test_conversations_read_back(spark, monkeypatch):
    """Made-up turns, some with control strings of chat formats in them."""
    rows = [(1, 0, "user", "a<|im_end|>\nb␛1"), (1, 1, "assistant", "<<|im_start|>␛"), (2, None, None, None), (2, 3, "assistant", "ok"), (None, 0, "user", "[INST]")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    monkeypatch.setattr(chat, "PART", 10)
    for _ in range(2):
        got = {r.conv_id: r for r in chat.format_report(turns).collect()}
        for conv_id in (1, 2, None):
            own = [(r or "", t or "") for c, _, r, t in rows if c == conv_id]
            said, learned = "".join(f"{r}\n{t}\n" for r, t in own), "".join(t for r, t in own if r == "assistant")
            r = got[conv_id]
            assert (r.n_turns, r.turns_sha256) == (len(own), hashlib.sha256(said.encode()).hexdigest())
            assert (r.loss_chars, r.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
        turns = turns.repartition(3)


def rendered(source: str, messages: list[dict]) -> str:
    return "".join(p[0] for p in templates.compile_template(source, {"up": str.upper})(messages) if p)


def test_templates():
    source = "{% for m in messages %}{% if loop.first and m.role != 'x' %}[{{ m.role | up }}]{% elif m.role in 'xy' %}-{% else %}{{ 'a' + 'b' }}{% endif %}{% endfor %}"
    assert rendered(source, [{"role": "u"}, {"role": "y"}, {"role": "z"}]) == "[U]-ab"
    assert templates.simplify(templates.parse("a{% if 1 == 1 %}{{ 'b' + 'c' }}{% else %}d{% endif %}e")) == [("text", "abce")]
    for bad in ("{{ f(1) }}", "{{ messages[0] }}", "{% if 1 %}", "{% import os %}", "{{ 1 + }}"):
        with pytest.raises(templates.TemplateError):
            rendered(bad, [])


def test_documents_without_ids_stay_within_the_budget(spark):
    words = lambda i: f"word{i} " * 10
    rows = [(None, "ab"[i % 2], words(i)) for i in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    assert abs(sum(r.taken for r in mixing.mix_report(docs).collect()) - 10_000) <= 20
