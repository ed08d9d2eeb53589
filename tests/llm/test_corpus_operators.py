"""Corpus operators against brute force, round trips and held-out texts, on small made-up rows."""

from __future__ import annotations

import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tidemart.llm import (
    decontamination, license_scan, line_templates, near_duplicates, neighbours, packing, page_text, token_scan, token_store, toxicity,
)
from tidemart.llm.tokens import Encoder, vocabulary

random = np.random.default_rng(3)
WORDS = [f"{a}{b}" for a in ("ba", "ko", "mi", "tru", "sel", "von") for b in ("da", "ren", "lo", "sti", "pum", "gar", "xi")]


def prose(n):
    return " ".join(random.choice(WORDS, n))


def documents(spark, rows):
    """Documents with columns whose names clash with the operators' own."""
    columns = "doc_id bigint, text string, score string, key string, root int, n_words int"
    return spark.createDataFrame([(*r, "x", "y", 1, 2) for r in rows], columns)


ODD = [(None, "no id at all"), (900, None), (901, ""), (902, " \t\n "), (903, "Été ~ №5 <|endoftext|> ok"), (904, "same"), (904, "same")]


@pytest.fixture(scope="module")
def encoder():
    return Encoder(vocabulary(), 4)


def test_encoder_gives_the_ids_of_whole_texts(encoder):
    texts = ["don't stop. It's 3.5%!", "a ~ b~c", "ΑΣ. İI  x", "wörter, Wörter. wörter...", "\x1c a\x1fb", "<|endoftext|>q", prose(3000)]
    for text in texts:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == encoder.full.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("bucket", [1000, 7])
def test_token_store_gives_back_every_document(spark, encoder, monkeypatch, bucket):
    monkeypatch.setattr(token_store, "BUCKET", bucket)
    rows = [*ODD, *[(i * 7, prose(i % 50)) for i in range(60)]]
    store = token_store.write_store(documents(spark, rows))
    read = store.read(store.find(store.entries.select("doc_id").distinct()), "ids_crc32 bigint", token_store.checksum)
    found = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in read.collect()}
    expected, start = {}, 0
    for doc, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = encoder.encode(text) + (2).to_bytes(4, "little")
        if doc is not None:
            expected.setdefault(doc, (start, len(ids) // 4, zlib.crc32(ids)))
        start += len(ids) // 4
    assert found == expected
    assert store.find(spark.range(10_000, 10_050).select(F.col("id").alias("doc_id"))).count() == 0


def test_perfect_hash_has_one_slot_per_key():
    keys = random.integers(-(1 << 62), 1 << 62, 5000)
    assert sorted(token_store.slots(keys, token_store.build_levels(keys))) == list(range(5000))


def test_packing_places_every_token_once(spark, encoder):
    rows = [*ODD, *[(i, prose(int(n))) for i, n in enumerate(random.integers(0, 120, 80))]]
    pieces = packing.pack(documents(spark, rows), length=64, keep_ids=True).collect()
    assert sum(p.length for p in pieces) == sum(len(encoder.encode(t)) // 4 + 1 for _, t in rows)
    assert all(len(p.ids) == 4 * p.length and zlib.crc32(p.ids) == p.ids_crc32 for p in pieces)
    sequences = defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    assert len(sequences) <= 1.05 * sum(p.length for p in pieces) / 64 + 1


def test_main_text_leaves_out_what_surrounds_the_article():
    page = (
        "<html><head><title>T</title><script>var a='</p>';</script></head><body><nav><a href='/'>Home</a></nav><div class='ad'>Buy now</div>"
        "<article><h1>A &amp; B</h1><p>First <b>bold</b>\n  text<br>goes on and on.<p>Second paragraph of it all.</p><aside>Side</aside></article>"
        "<section id=comments><p>Nice article, thank you so much for it!</p></section><footer>&copy; me</footer></body><fo"
    )
    assert page_text.main_text(page) == "A & B\nFirst bold text goes on and on.\nSecond paragraph of it all."
    assert [page_text.main_text(p) for p in (None, "", "<p", "<div></div>", "plain &lt;text")] == ["", "", "", "", "plain <text"]


def test_benchmark_hits_equal_brute_force(spark):
    items = [(1, prose(20)), (2, prose(5)), (3, ""), (4, None), (5, prose(13))]
    docs = [*ODD, (1, f"{prose(30)} {items[0][1].upper()} {prose(9)}"), (2, items[1][1]), (3, " ".join(items[0][1].split()[2:14])), (4, items[4][1].replace(" ", "; "))]
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    expected = []
    for doc, text in docs:
        words, hit, found = split(text), set(), set()
        for item, content in items:
            own = split(content)
            n = min(13, len(own))
            for i in range(len(own) - n + 1 if n else 0):
                for j in range(len(words) - n + 1):
                    if words[j : j + n] == own[i : i + n]:
                        hit.update(range(j, j + n))
                        found.add(str(item))
        expected.append((doc, len(words), len(hit), sorted(found)))
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    key = lambda r: (r[0] or -1, r[1:])
    assert sorted((tuple(r) for r in decontamination.benchmark_hits(documents(spark, docs), benchmark).collect()), key=key) == sorted(expected, key=key)
    kept = {r.doc_id for r in decontamination.drop_contaminated(documents(spark, docs), benchmark).collect()}
    assert kept == {d for d, n, h, _ in expected if not (h and 20 * h >= n)}


def test_boilerplate_goes_and_copies_stay(spark):
    notice = "Visit our shop number {} for the very best offers of the whole season today"
    hosts = [(i, f"{prose(40)}\n{notice.format(i)}\n{prose(30)}") for i in range(6)]
    copy = "\n".join(prose(12) for _ in range(5))
    rows = [*ODD, *hosts, *[(i, copy) for i in range(20, 26)]]
    docs = documents(spark, rows)
    found = line_templates.drop_boilerplate(docs)
    assert found.columns == [*docs.columns, "lines_dropped"]
    texts = sorted((r.doc_id or -1, r.text or "") for r in found.collect())
    assert texts == sorted((d or -1, "\n".join(x for x in (t or "").split("\n") if not x.startswith("Visit our"))) for d, t in rows)


def test_boilerplate_goes_from_short_texts_and_from_copies(spark):
    notice, copy = "Read about all offers of the season in our shop", "\n".join(prose(12) for _ in range(5))
    texts = {**{i: prose(30) for i in range(20)}, 30: prose(3), **{i: copy for i in range(40, 44)}}
    docs = documents(spark, [(i, f"{notice}\n{text}") for i, text in texts.items()])
    assert {r.doc_id: r.text for r in line_templates.drop_boilerplate(docs).collect()} == texts


def test_short_lines_are_boilerplate_if_very_many_documents_have_them(spark):
    often, seldom = "All rights reserved.", "Of course."
    texts = {i: f"{prose(30)}\n}}\n12" + (f"\n{seldom}" if i < 5 else "") for i in range(30)}
    docs = documents(spark, [(i, f"{text}\n{often}" if i % 2 else text) for i, text in texts.items()])
    assert {r.doc_id: r.text for r in line_templates.drop_boilerplate(docs).collect()} == texts


def test_near_duplicate_groups_equal_brute_force(spark):
    base, rows = prose(200).split(), list(ODD)
    for i in range(40):
        words = list(base)
        for at in random.choice(200, i % 9, replace=False):
            words[at] = f"edit{i}x{at}"
        rows.append((i, " ".join(words)))
    rows += [(i, prose(60)) for i in range(50, 60)]
    sets = {}
    for doc, text in rows:
        words = (text or "").encode().lower().split()
        n = min(5, len(words))
        sets[doc] = {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if n else set()
    root = {d: d for d in sets if d is not None}
    for _ in root:
        for a in root:
            for b in root:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    found = near_duplicates.near_duplicate_groups(documents(spark, rows)).collect()
    assert len(found) == len(rows)
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in found} == {(d, len(s), root.get(d), root.get(d) == d) for d, s in sets.items()}


def test_pipeline_links_documents_from_four_fifths(spark):
    words = [f"w{i}" for i in range(200)]
    edited = [f"edit{i}" if i in (20, 60, 100, 140) else w for i, w in enumerate(words)]  # similarity 176 / 216
    docs = documents(spark, [(1, " ".join(words)), (2, " ".join(edited)), (3, prose(60))])
    assert {r.doc_id for r in corpus_pipeline.remove_near_duplicates(spark, docs, "").collect()} == {1, 3}


def test_long_prefixes_find_pairs_at_four_fifths():
    own, missed = np.random.default_rng(5), 0
    for _ in range(1000):
        hashes = own.integers(0, 1 << 63, 500, np.uint64)  # 400 of 500 are shared
        a, b = near_duplicates.labels(hashes[:450])[1], near_duplicates.labels(np.concatenate((hashes[:400], hashes[450:])))[1]
        missed += not any(x == y for x, y in zip(a, b))
    assert missed <= 3


def test_licences_are_told_apart(spark):
    rows = [*ODD, (1, f"{prose(20)}\nReleased under the MIT License."), (2, "Licensed under the Apache License, Version 2.0."), (3, "She lost her driving licence in the park."), *[(i, prose(30)) for i in range(10, 40)]]
    found = {(r.doc_id, r.family, r.confirmed) for r in license_scan.find_licenses(documents(spark, rows)).collect()}
    assert found == {(1, "mit", True), (2, "apache", True)}


def test_licences_are_found_without_the_word(spark):
    stated = {1: "Distributed under GPL v3.", 2: "CC BY-SA 4.0", 3: "The software is provided as is, without warranty of any kind"}
    # Made-up licences and other uses of the words have no family.
    other = ["Licensed under the European Union Public Licence.", "Released under the Wombat Source License 1.1.", "They wait mit."]
    rows = [*stated.items(), *enumerate(other, 4), *[(i, prose(30)) for i in range(10, 40)]]
    found = {r.doc_id: r.family for r in license_scan.find_licenses(documents(spark, rows)).collect()}
    assert found == {1: "gpl", 2: "cc-by-sa", 3: "mit"}


def test_separators_are_found_across_blocks(spark, encoder):
    rows = [*ODD, *[(i, prose(i % 37)) for i in range(50)]]
    written = token_scan.write_flat(documents(spark, rows))
    counted = token_scan.count_tokens(written, block=64).join(written, ["file", "position"])
    plain = Encoder(vocabulary(), 4, plain_specials=True)
    key = lambda r: (r[0] or -1, r[1])
    assert sorted(((r.doc_id, r.n_tokens) for r in counted.collect()), key=key) == sorted(((d, len(plain.encode(t)) // 4) for d, t in rows), key=key)


def test_neighbours_reach_the_wanted_recall(spark):
    vectors = random.standard_normal((600, 16))
    vectors[100:140] = vectors[100]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(700, None), (720, [0.0] * 16), (740, [float("nan")] * 16), (760, [None] * 16), (None, [1.0] * 16)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    found = defaultdict(list)
    for r in neighbours.nearest_neighbours(table, F.col("vec_id") % 20 == 0, k=10).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    assert sorted(found) == list(range(0, 600, 20))
    hits = 0
    for query, near in found.items():
        scores = vectors @ vectors[query]
        best = [i for i in sorted(range(600), key=lambda i: (-round(scores[i], 9), i)) if i != query][:10]
        hits += len(set(best) & {i for i, _ in near})
        assert len(near) == 10 and np.allclose([s for _, s in near], scores[[i for i, _ in near]])
    assert hits >= 0.9 * 10 * len(found)


def test_toxicity_on_held_out_texts(spark):
    # Made-up labels: texts with an invented insult, or a common one, are toxic.
    rows = [(i, f"{prose(30)} {'you grumbok' if i % 6 == 0 else 'idiot' if i % 6 == 1 else 'friend'}{'' if i % 2 else 'ish'} {prose(9)}") for i in range(600)]
    labels = spark.createDataFrame([(i, int(i % 6 < 2)) for i in range(400)], "doc_id bigint, toxic int")
    model = toxicity.train(documents(spark, rows), labels)
    scores = {r.doc_id: r.score for r in model.score(documents(spark, [*rows[400:], *ODD])).collect()}
    assert all(0 <= s <= 1 for s in scores.values())
    assert sum((scores[i] >= 0.5) == (i % 6 < 2) for i in range(400, 600)) >= 190
    nothing = toxicity.train(documents(spark, rows), labels.limit(0)).score(documents(spark, ODD))
    assert {r.score for r in nothing.collect()} == {0.0}


def test_empty_tables_give_no_rows(spark):
    docs, benchmark = documents(spark, []), spark.createDataFrame([], "item_id bigint, text string")
    assert near_duplicates.near_duplicate_groups(docs).count() == 0
    assert packing.pack(docs).count() == 0
    assert decontamination.benchmark_hits(docs, benchmark).count() == 0
    assert line_templates.drop_boilerplate(docs).count() == 0
    assert license_scan.find_licenses(docs).count() == 0
    store = token_store.write_store(docs)
    assert store.read(store.find(store.entries), "ids_crc32 bigint", token_store.checksum).count() == 0
    assert token_scan.count_tokens(token_scan.write_flat(docs)).count() == 0
    assert neighbours.nearest_neighbours(spark.createDataFrame([], "vec_id bigint, embedding array<float>"), F.col("vec_id") % 20 == 0).count() == 0
    assert page_text.extract(spark.createDataFrame([], "page_id bigint, url string, html string")).count() == 0
