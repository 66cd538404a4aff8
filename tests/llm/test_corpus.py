"""Corpus operators against brute force, round trips and odd rows.  All texts are made up for the tests."""

from __future__ import annotations

import base64
import gzip
import hashlib
import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac.llm import (exact_dedup, graph, licenses, ngram_join, packing, pieces, quality, token_counts, tokens,
                        url_filters, warc)

COLUMNS = "doc_id long, text string, count int, id string, ids string"


def documents(spark, texts):
    """Documents with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, i, "x", "y") for i, t in enumerate(texts)], COLUMNS)


ODD = [None, "", " ", "a", "A a", "same text", "same text", "long word " * 3000, "été\r\n\tnaïve", "<|endoftext|> </s>",
       "x\x00y  z ", "日本語 😀"]


@pytest.mark.parametrize("digest", [exact_dedup.sha256, lambda text: F.crc32(text) % 2])
def test_exact_duplicates_compare_content(spark, digest):
    texts = ODD + ["same text", "b", "c", "d"]
    found = exact_dedup.duplicate_groups(documents(spark, texts), digest=digest).collect()
    groups = {}
    for i, text in enumerate(texts):
        groups.setdefault(text or "", []).append(i)
    expected = {i: (max(g), len(g), i == max(g)) for g in groups.values() for i in g}
    assert {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in found} == expected
    assert exact_dedup.duplicate_groups(documents(spark, [])).count() == 0


def test_rows_loaded_twice_are_kept_once(spark):
    texts = ODD + ["same text", "b"]
    docs = documents(spark, texts)
    expected = {max(i for i, t in enumerate(texts) if (t or "") == text) for text in {t or "" for t in texts}}
    for rows in (docs, docs.union(docs), docs.union(docs.where("doc_id > 3")).union(docs.where("doc_id = 13"))):
        found = exact_dedup.drop_duplicates(rows)
        assert found.columns == docs.columns
        assert sorted(r["doc_id"] for r in found.collect()) == sorted(expected)


def test_texts_under_one_key_are_judged_each(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "b"), (2, "a"), (3, "c")], "doc_id long, text string")
    assert sorted(map(tuple, exact_dedup.drop_duplicates(docs).collect())) == [(1, "b"), (2, "a"), (3, "c")]


def test_plan_is_complete_and_tight():
    random.seed(1)
    counts = {n: random.randint(0, 40) for n in range(1, 101)}
    plan = packing.plan_sequences(counts, 100)
    used = {n: sum(times * content[n] for times, content in plan) for n in counts}
    assert used == counts
    assert all(sum(n * k for n, k in content.items()) <= 100 for _, content in plan)
    room = []  # what first fit, longest first, leaves free in each sequence
    for n in sorted(itertools.chain(*([n] * k for n, k in counts.items())), reverse=True):
        at = next((i for i, free in enumerate(room) if free >= n), None)
        if at is None:
            room.append(100 - n)
        else:
            room[at] -= n
    assert sum(times for times, _ in plan) <= len(room)


def test_token_ids_are_the_library_s():
    import tokenizers
    library = tokenizers.Tokenizer.from_file(tokens.vocabulary_file())
    encode = tokens.encoder(tokens.vocabulary_file())
    for text in [t for t in ODD if t] + [" " * 1_000_000, "a <|endoftext|>b", "\n" * 9_999 + "x", "it's  3½ \u00a0\u00a0x"]:
        assert encode(text) == library.encode(text, add_special_tokens=False).ids


def test_packed_pieces_hold_every_text(spark):
    vocabulary = tokens.vocabulary_file()
    rows = packing.training_sequences(documents(spark, ODD), vocabulary, 64).collect()
    encode, places = tokens.encoder(vocabulary), {}
    for i, text in enumerate(ODD):
        own = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["piece"])
        assert b"".join(r["ids"] for r in own) == np.array([*encode(text or ""), 0], "<u4").tobytes()
        assert all(r["length"] == 64 for r in own[1:])
        for r in own:
            places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for found in places.values():
        ends = list(itertools.accumulate(length for _, length in sorted(found)))
        assert [offset for offset, _ in sorted(found)] == [0, *ends[:-1]] and ends[-1] <= 64
    assert packing.training_sequences(documents(spark, []), vocabulary).count() == 0


def test_models_that_normalise_are_refused(monkeypatch):
    class Folding:
        """A model that makes full-width letters plain."""
        def normalize(self, text):
            return "▁A▁b"
    monkeypatch.setattr(pieces, "library", lambda model: Folding())
    with pytest.raises(ValueError, match="changes texts"):
        pieces.PieceEncoder("other.model")


def test_pieces_equal_the_library(spark):
    encoder = pieces.encoder(pieces.model_file())
    random.seed(2)
    texts = ODD[1:] + ["▁", "a▁ b", "  two  spaces "] + [
        "".join(random.choice("abeinorst  \n,é") for _ in range(random.randint(0, 60))) for _ in range(500)]
    for text in texts:
        assert encoder.encode(text) == np.array(encoder.model.encode(text), "int32").tobytes(), text
    encoded = pieces.encode(documents(spark, ODD), pieces.model_file(), decoded=True)
    rows = pieces.decode(encoded.withColumnRenamed("decoded", "at_once"), pieces.model_file()).collect()
    assert len(rows) == len(ODD)
    for r in rows:
        expected = encoder.model.encode(ODD[r["doc_id"]] or "")
        assert r["ids"] == [*expected, encoder.model.eos_id()]
        assert r["decoded"] == r["at_once"] == encoder.model.decode(expected)


def test_edited_counts_equal_a_new_count(spark, monkeypatch):
    encode = tokens.encoder(tokens.vocabulary_file())
    random.seed(3)
    draw = lambda most: "".join(random.choice("ab  \n's1.,é") for _ in range(random.randint(0, most)))
    for _ in range(500):
        monkeypatch.setattr(token_counts, "LEAF_CHARS", random.choice([1, 5, 20]))
        text = draw(120)
        cut = token_counts.parts(text)
        counted = token_counts.CountedText(text, token_counts.SumTree.of([len(p) for p in cut]),
                                           token_counts.SumTree.of([len(encode(p)) for p in cut]))
        for at in sorted(random.choices(range(len(text) + 1), k=3), reverse=True):
            removed, inserted = random.randint(0, 30), draw(9)
            counted.edit(at, removed, inserted)
            text = text[:at] + inserted + text[at + removed:]
        counted.count(encode)
        assert ("".join(counted.parts), counted.tokens[1]) == (text, len(encode(text)))
    trees = token_counts.count_tokens(documents(spark, ODD), tokens.vocabulary_file())
    edits = spark.createDataFrame([(0, 5, None, "new"), (7, 50, 9, None), (99, 1, 1, "no such"), (3, None, 1, "")],
                                  "id long, position int, removed int, inserted string")
    for r in token_counts.apply_edits(trees, edits, tokens.vocabulary_file()).collect():
        assert r["tokens"][1] == len(encode(r["text"])) and r["edits"] == (r["id"] in (0, 7))


def test_components(spark):
    edges = [(5, 4), (4, 3), (9, 8), (8, 9), (7, 7), (None, 1), *((i + 1, i) for i in range(20, 60)), (3, 5)]
    found = graph.components(spark.createDataFrame(edges, "source long, target long"))
    assert {tuple(r) for r in found.collect()} == {
        (3, 3), (4, 3), (5, 3), (8, 8), (9, 8), (7, 7), *((i, 20) for i in range(20, 61))}


def test_near_duplicates_equal_brute_force(spark):
    random.seed(4)
    base = [[random.choice("abcdefghijklmnopqrstuvwxyz") + str(random.randint(0, 99)) for _ in range(60)] for _ in range(4)]
    texts = list(ODD)
    for words in base * 15:
        copy = list(words)
        for _ in range(random.randint(0, 4)):
            copy[random.randrange(60)] = "new" + str(random.randint(0, 999))
        texts.append(" ".join(copy))

    def grams(text):
        words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
        return {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()
    sets = [grams(t) for t in texts]
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    found = ngram_join.near_duplicates(documents(spark, texts)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {
        i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}
    assert ngram_join.near_duplicates(documents(spark, [])).count() == 0


def test_url_verdicts(spark):
    urls = ["http://www.EXAMPLE.com/en/1", "http://a.example.com/en/1", "http://x.net/es/", "http://x.org/", "nothing", None,
            "http://y.com", "http://z.org/?q", "http://x.net/es/"]
    link = '<LINK href="http://x.net/fr/9" rel=canonical>'
    pages = spark.createDataFrame([(i, u, link if i == 7 else None, "h") for i, u in enumerate(urls)],
                                  "page_id long, url string, html string, host string")
    redirects = spark.createDataFrame([("http://x.org/", "http://x.net/es/"), ("http://www.EXAMPLE.com/en/1", "http://x.org/")],
                                      "source string, target string")
    found = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"])
             for r in url_filters.filter_urls(pages, redirects).collect()}
    assert found == {
        0: ("www.example.com", "/en/1", "www.example.com/en/", "allow"), 1: ("a.example.com", "/en/1", "example.com/en/", "block"),
        2: ("x.net", "/es/", "net/es/", "block"), 3: ("x.org", "/", None, "block"), 4: ("", "", None, "allow"),
        5: ("", "", None, "allow"), 6: ("y.com", "", None, "allow"), 7: ("z.org", "/", None, "block"),
        8: ("x.net", "/es/", "net/es/", "block")}


def test_addresses_of_one_page_share_a_verdict(spark):
    urls = ["http://x.org/a?utm_source=z", "https://www.x.org/a#top", "http://m.x.org/a.html", "http://x.org/b", "http://y.org", "http://y.org/?q"]
    urls += [f"http://hub.org/?gclid={i}" for i in range(300)]
    urls += ["http://x.org/a?id=1", "http://x.org/view?id=1&lang=e", "http://www.x.org/view?lang=e&fbclid=3&id=1"]
    pages = spark.createDataFrame([(i, u, None) for i, u in enumerate(urls)], "page_id long, url string, html string")
    redirects = spark.createDataFrame([("http://m.x.org/a/", "http://z.net/es/"), ("https://www.hub.org", "http://z.net/fr/"),
                                       ("http://x.org/view?id=1&lang=e", "http://z.net/fr/")],
                                      "source string, target string")
    verdicts = lambda found: {r["page_id"] for r in found.where("verdict = 'block'").collect()}
    assert verdicts(url_filters.filter_urls(pages, redirects)) == {0, 1, 2, *range(6, 306), 307, 308}
    assert verdicts(url_filters.filter_urls(pages)) == set()


def test_verdicts_equal_brute_force(spark):
    draw = random.Random(8)
    urls = sorted({f"http://{draw.choice(['a', 'b'])}.{draw.choice(['com', 'net', 'org', 'example.com', 'www.example.com'])}"
                   f"/{draw.choice(['en', 'es', 'it'])}/{i}" for i in range(80)})
    links = {u: draw.choice(urls) for u in urls if draw.random() < 0.5}
    rows = [(i, u, f'<link rel="canonical" href="{links[u]}">' if u in links else "", "best") for i, u in enumerate(urls)]

    def ruling(url):
        host, path = url[7:].split("/", 1)
        return max(((len(h + p), v) for v, h, p in url_filters.RULES
                    if f".{host}".endswith(f".{h}") and f"/{path}".startswith(p)), default=(0, None))[1]
    group = {u: u for u in urls}
    for a, b in links.items():
        group = {u: group[b] if g == group[a] else g for u, g in group.items()}
    blocked = {group[u] for u in urls if ruling(u) == "block"}
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, best string")
    found = url_filters.filter_urls(pages.union(pages)).collect()
    assert sorted((r["page_id"], r["verdict"], r["best"]) for r in found) == sorted(
        (i, ruling(u) or ("block" if group[u] in blocked else "allow"), "best") for i, u in enumerate(urls) for _ in range(2))
    assert url_filters.filter_urls(pages.limit(0)).count() == 0


def test_relative_links_count_from_the_page(spark):
    page, base = "http://a.org/b/c/d?q=1#f", '<base target=x href="/z/y">'
    cases = [("/es/1", "http://a.org/es/1"), ("e", "http://a.org/b/c/e"), ("../e/./f/..?x=/../", "http://a.org/b/e/?x=/../"),
             ("../../../../e", "http://a.org/e"), ("//x.net/fr/", "http://x.net/fr/"), ("?p=2", "http://a.org/b/c/d?p=2"),
             ("#top", "http://a.org/b/c/d?q=1#top"), ("https://x.net/es/", "https://x.net/es/"), ("mailto:x", None)]
    rows = [(page, f'<link rel="canonical" href="{target}">') for target, _ in cases]
    rows += [("http://a.org", '<meta http-equiv=refresh content="0; url=e">'), (page, base + '<link rel=canonical href=e>'),
             ("no address", "<link rel=canonical href=/e>"), (None, "<link rel=canonical href=/e>"), (page, None)]
    found = url_filters.declared_links(spark.createDataFrame(rows, "url string, html string").coalesce(1)).collect()
    assert [r["target"] for r in found] == [*[t for _, t in cases if t], "http://a.org/e", "http://a.org/z/e"]
    pages = spark.createDataFrame([("http://a.net/x", "<link rel=canonical href='/es/1'>")], "url string, html string")
    assert [r["verdict"] for r in url_filters.filter_urls(pages).collect()] == ["block"]


def test_licence_notices(spark):
    filler = [" ".join(random.choice(["sun", "rain", "wind", "snow", "fog"]) for _ in range(12)) for _ in range(80)]
    docs = documents(spark, filler + ["one\nReleased under the MIT license", None, "", "a license to fish"])
    model, threshold = licenses.train(docs)
    found = licenses.find_licenses(docs, model, threshold).collect()
    assert [(r["doc_id"], r["paragraph"], r["family"]) for r in found] == [(80, 1, "MIT")]
    assert licenses.find_licenses(docs.union(docs), model, threshold).count() == 1
    assert licenses.find_licenses(docs.limit(0), model, threshold).count() == 0


def test_licence_wordings_that_are_not_listed(spark):
    random.seed(6)
    prose = lambda n: " ".join(random.choice(["sun", "rain", "the", "of", "wind", "snow", "fog", "and", "work"]) for _ in range(n))
    cases = [("SPDX-License-Identifier: LGPL-2.1-or-later", {"LGPL"}), ("This project is MIT licensed, see the file", {"MIT"}),
             ("You can share it under the terms of the GPL v3 or later", {"GPL"}), ("Code license: Apache 2.0", {"Apache"}),
             (f"{prose(300)} licensed under CC BY-SA 3.0 {prose(300)}", {"Creative Commons"}),
             (f"{prose(90)} SPDX-License-Identifier: MIT {prose(90)} the GNU GPL v2 license {prose(50)}", {"MIT", "GPL"}),
             ("Apache License, Version 2.0 or MIT license", {"Apache", "MIT"}), ("MIT and GPL-2.0", {"MIT", "GPL"}),
             ("SPDX: Apache-2.0 OR MIT", {"Apache", "MIT"}), ("License: MIT OR Apache-2.0", {"Apache", "MIT"}),
             ("Licensed under the Sunshine License", set()), ("A study of the MIT on rain", set()), (prose(500), set())]
    docs = documents(spark, [text for text, _ in cases] + [prose(random.choice([12, 200])) for _ in range(100)])
    model, threshold = licenses.train(docs)
    found = {}
    for r in licenses.find_licenses(docs, model, threshold).collect():
        found.setdefault(r["doc_id"], set()).add(r["family"])
    assert found == {i: families for i, (_, families) in enumerate(cases) if families}


def test_every_document_teaches_what_is_no_licence(spark):
    """One long document among many changes the chances."""
    notice = documents(spark, ["Released under the Apache license"])
    rivers = "\n".join(f"apache rivers {n}" for n in range(1000, 3000))
    usual, changed = (licenses.find_licenses(notice, *licenses.train(documents(spark, ["rain and wind"] * 3000 + [last]))).first()
                   for last in ("rain and wind", rivers))
    assert usual["family"] == changed["family"] == "Apache" and usual["chance"] != changed["chance"]



def test_archives_round_trip(spark, tmp_path, monkeypatch):
    pages = spark.createDataFrame([(i - 3, None if i == 2 else f"http://x/{i}\r\n", t) for i, t in enumerate(ODD + ["WARC/1.1\r\n\r\n"])],
                                  "page_id long, url string, html string")
    for large in (warc.LARGE_BYTES, 10):
        monkeypatch.setattr(warc, "LARGE_BYTES", large)
        path = str(tmp_path / f"archives-{large}")
        warc.write_archives(pages, path)
        key = warc.record_key
        records = warc.with_payloads(warc.read_archives(spark, path)).withColumn("refers_to", key(F.col("refers_to")))
        found = {r["key"]: r for r in records.withColumn("key", key(F.col("record_id"))).collect()}
        for row in pages.collect():
            payload, record = (row["html"] or "").encode(), found[row["page_id"]]
            assert bytes(record["payload"]) == payload and record["payload_bytes"] == len(payload)
            assert record["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert {i: r["refers_to"] for i, r in found.items() if r["record_type"] == "revisit"} == {-3: -2, 2: 3}
    warc.write_archives(pages.limit(0), str(tmp_path / "none"))
    assert warc.read_archives(spark, str(tmp_path / "none")).count() == 0


def test_archives_of_other_crawlers(spark, tmp_path):
    """A compressed archive with several kinds of records, made up for the test."""
    record = lambda kind, uuid, more, content: (
        f"WARC/1.0\r\nWARC-Type: {kind}\r\nwarc-record-id: <urn:uuid:{uuid}>\r\nWARC-Date: 2024-03-01T00:00:00Z\r\n{more}"
        f"Content-Length: {len(content)}\r\n\r\n{content}\r\n\r\n").encode()
    http, again = "Content-Type: application/http; msgtype=response\r\n", "WARC-Payload-Digest: sha1:ABC\r\n"
    parts = [record("warcinfo", "a-1", "", "software: x\r\n"), record("request", "a-2", http, "GET / HTTP/1.1\r\nHost: x\r\n\r\n"),
             record("response", "a-3", http + again, "HTTP/1.1 200 OK\r\nX: a\r\n b\r\n\r\nbody\r\n\r\nend"),
             record("revisit", "a-4", http + again + "WARC-Refers-To: <urn:uuid:a-3>\r\n", "HTTP/1.1 200 OK\r\n\r\n"),
             record("revisit", "a-5", "WARC-Payload-Digest: sha1:XYZ\r\n", "")]
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(map(gzip.compress, parts)))
    found = {r["record_id"][-1]: r for r in warc.with_payloads(warc.read_archives(spark, str(tmp_path))).collect()}
    assert {i: r["payload"] and bytes(r["payload"]) for i, r in found.items()} == {
        "1": b"software: x\r\n", "2": b"", "3": b"body\r\n\r\nend", "4": b"body\r\n\r\nend", "5": None}
    assert found["4"]["refers_to"] == found["3"]["record_id"]


def test_quality_on_held_out_documents(spark, sf):
    docs, labels = (spark.read.parquet(f"{sf}/{name}.parquet") for name in ("documents", "labels"))
    model = quality.train(docs, labels)
    rows = quality.score(docs, model).join(labels, "doc_id").where(quality.held_out()).select("score", "quality").collect()
    right = [(r["score"] >= quality.THRESHOLD) == (r["quality"] == 1) for r in rows]
    assert sum(right) >= 0.85 * len(right)
    scores = [r["score"] for r in quality.score(documents(spark, ODD), model).collect()]
    assert len(scores) == len(ODD) and all(0 <= s <= 1 for s in scores)
    assert quality.train(docs.limit(0), labels.limit(0)).scores([""]).tolist() == [0.5]
