"""The corpus operators against brute force and round trips, on small rows made up for the tests."""

import base64
import hashlib
import io
import math
import os
import random
import re
import zlib
from array import array
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fieldcast.llm import (decontamination, language_model, licenses, line_dedup, near_duplicates, nearest, packing,
                           quality, token_store, warc)
from fieldcast.llm.words import hash_words

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
DOCS = "doc_id bigint, text string, n_hit string"  # n_hit: a column that clashes with results


def made_up(words, seed=1):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(words))


LONG = made_up(6000)
TEXTS = [None, "", "One", LONG, LONG, made_up(80, 2), made_up(80, 2) + " more words", "Ünï, he's 12.5 <|endoftext|> x", made_up(300, 3)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], DOCS)


@pytest.fixture(scope="module")
def ids():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(TOKENIZER)
    return [tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for t in TEXTS]


def test_token_store_round_trip(spark, docs, ids, tmp_path):
    token_store.write_store(docs, str(tmp_path / "s"), TOKENIZER, 1)
    rows = token_store.read_ids(token_store.read_index(spark, str(tmp_path / "s")), str(tmp_path / "s")).orderBy("doc_id").collect()
    assert [array("I", bytes(r["ids"])).tolist() for r in rows] == ids
    assert [r["start"] for r in rows] == [sum(map(len, ids[:i])) for i in range(len(ids))]


def test_packing_places_every_token_once(docs, ids):
    rows = packing.pack(docs, TOKENIZER, 512).orderBy("sequence_id", "offset").collect()
    end = {}
    for r in rows:
        own = ids[r["doc_id"]][r["start"]:r["start"] + r["length"]]
        assert r["ids_crc32"] == zlib.crc32(array("I", own).tobytes())
        assert r["offset"] == end.get(r["sequence_id"], 0)
        end[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(end.values()) <= 512 and sum(end.values()) == sum(map(len, ids))


def test_packing_comes_close_to_the_bound():
    lengths = np.clip(np.random.default_rng(3).lognormal(5, 1, 3000).astype(int), 1, 1024)
    places = packing.Places(np.bincount(lengths, minlength=1025), 1024)
    assert places.sequences <= 1.01 * lengths.sum() / 1024 + 1


@pytest.mark.parametrize("pass_bytes", [1 << 20, 60])
def test_benchmark_windows_match_brute_force(spark, docs, pass_bytes):
    items = [(1, " ".join(LONG.split()[50:70])), (2, "one"), (3, None), (4, made_up(30, 9)), (5, made_up(80, 2)), (5, made_up(80, 2))]
    found = decontamination.find_items(docs, spark.createDataFrame(items, "item_id bigint, text string"), pass_bytes=pass_bytes)
    for row in found.collect():
        words, hit, ids = re.findall("[0-9a-z\x80-\U0010ffff]+", (TEXTS[row["doc_id"]] or "").lower()), set(), set()
        for item, text in items:
            own = (text or "").split()
            n = min(10, len(own))
            for at in range(len(words) - n + 1 if n else 0):
                if any(words[at:at + n] == own[k:k + n] for k in range(len(own) - n + 1)):
                    hit.update(range(at, at + n))
                    ids.add(item)
        assert (row["n_words"], set(row["items"])) == (len(words), ids)
        assert {w for s in row["spans"] for w in range(s["first"], s["after"])} == hit


def test_near_duplicates_match_brute_force(spark):
    rng, base = random.Random(5), made_up(120, 5).split()
    texts = [None, "", "a b", "A  b", *[" ".join(base)] * 3]
    for edits in [1, 2, 3, 5, 8] * 12:
        own = list(base)
        for at in rng.sample(range(120), edits):
            own[at] = made_up(1, rng.random())
        texts.append(" ".join(own))
    sets = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if (w := (t or "").lower().split()) else set() for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for i, x in enumerate(sets):
            for j, y in enumerate(sets[:i]):
                if x and y and 100 * len(x & y) >= 75 * len(x | y):
                    group[i] = group[j] = min(group[i], group[j])
        if all(group[g] == g for g in group):
            break
    rows = near_duplicates.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == {i: (len(s), group[i]) for i, s in enumerate(sets)}


def test_repeated_passages_go_and_the_rest_stays(spark):
    passage = made_up(90, 7)
    texts = [made_up(60, 11) + " " + passage, made_up(60, 12) + " " + passage + " " + made_up(60, 13), None, "", "a\nb\nc"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], DOCS)
    out = {r["doc_id"]: r["text"] for r in line_dedup.remove_repeated_lines(docs).collect()}
    assert out[0] == texts[0] and out[2] is None and out[3] == "" and out[4] == texts[4]
    left = out[1].split()
    assert left[:60] == texts[1].split()[:60] and left[-60:] == texts[1].split()[-60:] and len(left) < 120 + 45


def test_repeated_short_lines_go(spark):
    menu = "Home\nOur team\nNews\nContact\n"
    docs = spark.createDataFrame([(1, menu + "first of all", "x"), (2, "second\n" + menu + "a text", "x")], DOCS)
    out = {r["doc_id"]: r["text"] for r in line_dedup.remove_repeated_lines(docs).collect()}
    assert out == {1: menu + "first of all", 2: "second\na text"}


def test_every_copied_passage_of_51_words_holds_a_window():
    texts = [f"{made_up(30, 10_000 * side + i)} {passage} {made_up(30, 50_000 * side + i)}".encode()
             for side in (1, 2) for i in range(1000) for passage in ["la " * 51 if i == 0 else made_up(51, -i)]]
    seen = [set() for _ in texts]
    for start, words in hash_words(pa.array(texts, pa.binary())):
        window, text, *_ = line_dedup.line_windows(words)
        for w, t in zip(window.tolist(), (start + text).tolist()):
            seen[t].add(w)
    assert all(seen[i] & seen[1000 + i] for i in range(1000))


def test_archive_round_trip_and_damage(spark, tmp_path):
    pages = [(1, "u", "same"), (5, "u", "same"), (2, None, None), (3, "x", LONG), (4, "y", "é")]
    archives = warc.write_archives(spark.createDataFrame(pages, "page_id bigint, url string, html string"), str(tmp_path / "w"))
    rows = {int(re.search(r"\d+", r["record_id"])[0]): r for r in warc.read_archives(archives).collect()}
    assert rows[1]["record_type"] == "revisit" and "5" in rows[1]["refers_to"] and rows[1]["payload_bytes"] == 4
    assert bytes(rows[3]["block"]).decode() == LONG and bytes(rows[2]["block"]) == b"" and len(rows) == 5
    with pytest.raises(ValueError):
        list(warc.read_archive(io.BytesIO(b"WARC/1.1\r\n\r\n")))
    with pytest.raises(ValueError):
        warc.parse_record(warc.record_bytes(1, "u", b"abc", None).replace(b"abc", b"abd"))


def test_license_templates():
    scan = licenses.LicenseScanner(licenses.PHRASES, licenses.TEMPLATES).scan
    assert scan(b"x\nLicensed under the Apache License, Version 2.0.")[1:] == ([4], {"apache"}, {"apache-2.0"}, 1.0)
    assert scan(b"the mit license, CC BY")[2] == {"mit", "cc-by"} and scan(b"") == (0, [], set(), set(), 0.0)
    assert scan(licenses.TEMPLATES["mit-text"][0].replace("[[", "").replace("]]", "").encode())[3] == {"mit-text"}
    with pytest.raises(ValueError):
        licenses.compile_template("[[a]] b")


GNU_NOTICE = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as
    published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."""


@pytest.mark.parametrize("label, notice", [
    ("gpl-3.0", GNU_NOTICE.format("General Public License", "3")),
    ("gpl-2.0", GNU_NOTICE.format("General Public License", "2").replace(", either", "; either")),
    ("gpl-2.0", "you can redistribute it and/or modify it under the terms of the GNU General Public License version 2 as "
                "published by the Free Software Foundation."),
    ("lgpl-3.0", GNU_NOTICE.format("Lesser General Public License", "3")),
    ("lgpl-2.1", GNU_NOTICE.format("Lesser General Public\n * License", "2.1")),
    ("lgpl-2.0", GNU_NOTICE.format("Library General Public License", "2")),
    ("agpl-3.0", GNU_NOTICE.format("Affero General Public License", "3")),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
                "was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in'),
    ("cc-by-sa-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
])
def test_published_license_notices(label, notice):
    assert licenses.LicenseScanner(licenses.PHRASES, licenses.TEMPLATES).scan(notice.encode())[3] == {label}


@pytest.mark.parametrize("label, file", [("apache-2.0", "Apache-2.0"), ("gpl-3.0", "GPL-3"), ("gpl-2.0", "GPL-2"),
                                         ("lgpl-3.0", "LGPL-3"), ("lgpl-2.1", "LGPL-2.1"), ("mpl-2.0", "MPL-2.0")])
def test_published_license_texts(label, file):
    path = f"/usr/share/common-licenses/{file}"
    if not os.path.exists(path):
        pytest.skip("the system has no copy of this license")
    with open(path, "rb") as text:
        found = licenses.LicenseScanner(licenses.PHRASES, licenses.TEMPLATES).scan(text.read())[3]
    assert f"{label}-text" in found and "agpl-3.0" not in found


def test_nearest_with_ties_and_unusable_vectors(spark):
    rng = np.random.default_rng(4)
    rows = [(i, rng.normal(size=4).tolist()) for i in range(60)] + [(60 + i, [1.0, 2.0, 3.0, 4.0]) for i in range(30)]
    odd = [(100, None), (101, [0.0] * 4), (102, [1.0, None, 1.0, 1.0]), (103, [float("nan")] * 4)]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>")
    found = nearest.nearest(table.where("vec_id % 20 = 0"), table, 20).orderBy("query_id", "rank").collect()
    vectors = {i: np.array(v, np.float32).astype(float) for i, v in rows}
    for query in (0, 20, 40, 60, 80):
        best = sorted((-(vectors[i] * vectors[query]).sum(), i) for i in vectors if i != query)[:20]
        assert [r["vec_id"] for r in found if r["query_id"] == query] == [i for _, i in best]
    assert len(found) == 100


def test_language_model_adapts_and_keeps_the_base_score(docs):
    rows = {r["doc_id"]: r for r in language_model.score_documents(docs).collect()}
    assert len(rows) == len(TEXTS) and rows[0]["n_tokens"] == rows[1]["n_tokens"] == 1
    assert all(np.isfinite(r["score"]) and r["score"] <= 0 for r in rows.values())


def test_language_model_tells_prose_from_its_words_in_random_order(spark):
    rng, sentences = random.Random(3), [made_up(12, i) for i in range(40)]
    texts = [" ".join(rng.choices(sentences, k=20)) for _ in range(300)]
    out = [i for i in range(300) if zlib.crc32(str(i).encode()) % language_model.FOLDS == 0][:2]
    words = texts[out[0]].split()
    rng.shuffle(words)
    texts[out[1]] = " ".join(words)
    rows = {r["doc_id"]: r for r in language_model.score_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()}
    prose, garbled = (rows[i] for i in out)
    assert prose["held_out"] and garbled["held_out"] and abs(prose["base_score"] - garbled["base_score"]) < 1e-6
    assert prose["score"] > 0.7 * garbled["score"]


def test_quality_model_separates_made_up_junk_and_insults(spark):
    texts = [made_up(60, i) for i in range(60)] + ["!! ".join(made_up(60, i).upper().split()) for i in range(60, 90)]
    texts += [made_up(30, i) + " idiot moron " + made_up(30, -i) for i in range(90, 120)] + [None, ""]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], DOCS)
    labels = spark.createDataFrame([(i, int(not 60 <= i < 90), int(i >= 90)) for i in range(0, 120, 2)], "doc_id bigint, quality int, toxic int")
    kept = {r["doc_id"] for r in quality.accepted(docs, labels).collect()}
    assert kept == {*range(60), 120, 121}


def test_empty_tables_give_no_rows(spark, docs):
    none = docs.where(F.lit(False))
    assert packing.pack(none, TOKENIZER).isEmpty()
    assert near_duplicates.near_duplicates(none).isEmpty()
    assert line_dedup.remove_repeated_lines(none).isEmpty()
    assert language_model.score_documents(none).isEmpty()
    assert quality.accepted(none).isEmpty()


def test_base_scores_and_known_tokens_match_plain_counts(spark, monkeypatch):
    texts = [*TEXTS, *(made_up(50, i % 7) + f" only{i}" for i in range(60)), "Only3 ONE\tnever"]
    monkeypatch.setattr(language_model, "READ_TOKENS", 500)
    out = {i: zlib.crc32(str(i).encode()) % 10 == 0 for i in range(len(texts))}
    tokens = [[*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), None] for t in texts]
    counts = Counter(t for i, own in enumerate(tokens) if not out[i] for t in own)
    total = sum(counts.values())
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {r["doc_id"]: r for r in language_model.score_documents(docs).collect()}
    for i, own in enumerate(tokens):
        row = found[i]
        assert (row["held_out"], row["n_tokens"], row["n_known"], row["train_tokens"]) == (out[i], len(own), sum(counts[t] > 0 for t in own), total)
        assert row["base_score"] == pytest.approx(sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in own))
        size = len((texts[i] or "").encode())
        assert row["bits_per_byte"] == (pytest.approx(-row["score"] * math.log2(10) / size) if size else None)


def test_archived_pages_match_their_contents(spark, tmp_path):
    pages = [(1, "u", "same"), (5, "u", "same"), (2, None, None), (7, "v", ""), (3, "x", "é" * 3000), (9, "x", "é" * 3000), (4, "y", "only")]
    spark.createDataFrame(pages, "page_id bigint, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    largest = {}
    for page, _, html in pages:
        largest[html or ""] = max(page, largest.get(html or "", 0))
    wanted = set()
    for page, _, html in pages:
        payload, first = (html or "").encode(), largest[html or ""]
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        wanted.add((page, len(payload), digest, "response" if page == first else "revisit", None if page == first else first))
    assert set(map(tuple, warc.archived_pages(spark, str(tmp_path)).collect())) == wanted


def test_license_phrases_match_brute_force(spark, tmp_path):
    rng = random.Random(8)
    parts = ["the", "MIT License", "apache", "License", "cc", "by", "CC BY", "GNU General Public License", "general", "x9", "é"]
    texts = [None, "", *(rng.choice([" ", "-", "\n"]).join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(60))]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id bigint, text string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    phrases = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
    for row in licenses.document_licenses(spark, str(tmp_path)).collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (texts[row["doc_id"]] or "").lower())
        found = [(at, label) for phrase, label in phrases.items() for at in range(len(words)) if words[at:at + len(phrase.split())] == phrase.split()]
        places = [at for at, _ in found]
        assert (row["n_words"], row["n_base"]) == (len(words), len(found))
        assert (row["first_word"], row["last_word"]) == ((min(places), max(places)) if places else (None, None))
        assert row["base_labels"] == ",".join(sorted({label for _, label in found}))
        assert {*row["base_labels"].split(",")} - {""} <= {*row["labels"].split(",")} and 0 <= row["score"] <= 1


def test_more_empty_tables_give_no_rows(spark, docs, tmp_path):
    none = docs.where(F.lit(False))
    token_store.write_store(none, str(tmp_path / "s"), TOKENIZER, 1)
    assert token_store.read_index(spark, str(tmp_path / "s")).isEmpty()
    items = spark.createDataFrame([], "item_id bigint, text string")
    assert decontamination.find_items(none, items).isEmpty()
    vectors = spark.createDataFrame([], "vec_id bigint, embedding array<float>")
    assert nearest.nearest(vectors, vectors, 20).isEmpty()
    none.select("doc_id", "text").write.parquet(str(tmp_path / "documents.parquet"))
    assert licenses.document_licenses(spark, str(tmp_path)).isEmpty()
    spark.createDataFrame([], "page_id bigint, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    assert warc.archived_pages(spark, str(tmp_path)).isEmpty()
