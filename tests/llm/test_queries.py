"""What each corpus query returns, column by column, worked out anew in plain Python.  All rows are made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import zlib

import numpy as np
import pytest
import sentencepiece
import tokenizers

from tarmac.llm import exact_dedup, languages, ngram_join, packing, pieces, quality, tokens, top_k, url_filters, warc

LONG = "One sentence of many words, said again and again. " * 400
TEXTS = [None, "", "  ", "Same text.", "Same text.", LONG, LONG + "end", "été naïve 日本語 😀", "a\r\n\tb", "<|endoftext|> and </s>",
         "Same text. ", "same TEXT.", "x", *(f"Number {i} of some short texts with few words" for i in range(30))]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Small tables with odd rows, stored as the queries read them."""
    path = str(tmp_path_factory.mktemp("tables"))

    def save(name, rows, schema):
        spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{path}/{name}.parquet")
    save("documents", [(i, t, ("en", "fr", None)[i % 3], "web") for i, t in enumerate(TEXTS)],
         "doc_id long, text string, lang string, source string")
    save("labels", [(i, i % 2) for i in range(len(TEXTS))], "doc_id long, quality int")
    save("pages", [(i, f"http://Site{i % 5}.Net/{('es', 'it')[i % 2]}/{i}", t) for i, t in enumerate(TEXTS)] +
         [(100, None, None), (101, "no address", "x"), (102, "HTTP://www.Example.com/en/?a#b", "")],
         "page_id long, url string, html string")
    draw = np.random.default_rng(9)
    save("embeddings", [(i, None if i == 3 else [float(x) for x in draw.normal(size=4)], i % 3) for i in range(90)],
         "vec_id long, embedding array<float>, label int")
    return path


def by_id(found, key="doc_id"):
    rows = found.collect()
    assert len({r[key] for r in rows}) == len(rows)
    return {r[key]: r for r in rows}


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_packed_pieces(spark, folder):
    library = tokenizers.Tokenizer.from_file(tokens.vocabulary_file())
    rows, places = packing.packed_documents(spark, folder).collect(), {}
    for i, text in enumerate(TEXTS):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        own = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["piece"])
        assert [r["piece"] for r in own] == list(range(-(-len(ids) // 2048)))
        assert [r["start"] for r in own] == [sum(r["length"] for r in own[:n]) for n in range(len(own))]
        assert sum(r["length"] for r in own) == len(ids) and all(r["length"] == 2048 for r in own[1:])
        for r in own:
            part = np.array(ids[r["start"]:r["start"] + r["length"]], "<u4").tobytes()
            assert r["ids_crc32"] == zlib.crc32(part)
            places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for filled in places.values():
        filled.sort()
        assert [at for at, _ in filled] == [sum(n for _, n in filled[:k]) for k in range(len(filled))]
        assert sum(n for _, n in filled) <= 2048
    total = sum(n for filled in places.values() for _, n in filled)
    assert len(places) <= -(-total // 2048) + 1


def test_equal_texts(spark, folder):
    found = by_id(exact_dedup.exact_duplicates(spark, folder))
    for i, text in enumerate(TEXTS):
        same = [k for k, other in enumerate(TEXTS) if (other or "") == (text or "")]
        assert tuple(found[i])[:5] == (i, max(same), len(same), i == max(same), sha256(text or ""))


def test_piece_digests(spark, folder):
    library = sentencepiece.SentencePieceProcessor(model_file=pieces.model_file())
    found = by_id(pieces.piece_digests(spark, folder))
    for i, text in enumerate(TEXTS):
        ids = library.encode(text or "", add_eos=True)
        assert tuple(found[i])[:4] == (i, len(ids), sha256(" ".join(map(str, ids))), sha256(library.decode(ids)))


def test_near_duplicate_groups(spark, folder):
    def shingles(text):
        words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
        return {tuple(words[k:k + 4]) for k in range(max(1, len(words) - 3))} if words else set()
    sets = [shingles(t) for t in TEXTS]
    group = list(range(len(TEXTS)))
    for b in range(len(TEXTS)):
        for a in range(b):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    found = by_id(ngram_join.near_duplicate_groups(spark, folder))
    assert {i: tuple(r)[:3] for i, r in found.items()} == {i: (i, len(s), group[i]) for i, s in enumerate(sets)}


def test_page_verdicts(spark, folder):
    found = by_id(url_filters.page_verdicts(spark, folder), "page_id")
    for i in range(len(TEXTS)):
        part = ("es", "it")[i % 2]
        assert tuple(found[i])[:5] == (i, f"site{i % 5}.net", f"/{part}/{i}", *(("net/es/", "block") if part == "es" else (None, "allow")))
    assert [tuple(found[i])[1:5] for i in (100, 101, 102)] == [
        ("", "", None, "allow"), ("", "", None, "allow"), ("www.example.com", "/en/", "www.example.com/en/", "allow")]


def test_archived_pages(spark, folder):
    payloads = {**dict(enumerate(TEXTS)), 100: None, 101: "x", 102: ""}
    found = by_id(warc.archived_pages(spark, folder), "page_id")
    for i, text in payloads.items():
        data = (text or "").encode()
        first = max(k for k, other in payloads.items() if (other or "") == (text or ""))
        assert tuple(found[i])[:5] == (i, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(),
                                       *(("response", None) if i == first else ("revisit", first)))


@pytest.mark.parametrize("query, parts, left_out, verdict", [
    (quality.quality_scores, 5, 0, "predicted"), (languages.document_languages, 4, 2, "lang_pred")])
def test_scores_of_all_documents(spark, folder, query, parts, left_out, verdict):
    found = by_id(query(spark, folder))
    assert sorted(found) == list(range(len(TEXTS)))
    for i, r in found.items():
        assert r["held_out"] == (zlib.crc32(str(i).encode()) % parts == left_out) and 0 <= r["score"] <= 1
        if verdict == "predicted":
            assert r["predicted"] == int(r["score"] >= 0.3)
        else:
            assert r["lang_pred"] in (("en", "fr") if any(c.isalpha() for c in TEXTS[i] or "") else ("und",))


def test_nearest_vectors(spark, folder):
    rows = {r["vec_id"]: np.floor(64 * np.array(r["embedding"])) for r in
            spark.read.parquet(f"{folder}/embeddings.parquet").where("embedding is not null").collect()}
    expected = []
    for query in range(0, 90, 20):
        scores = sorted((-int(rows[query] @ v), k) for k, v in rows.items() if k != query)[:20]
        expected += [(query, rank, k, -score) for rank, (score, k) in enumerate(scores, 1)]
    assert sorted(tuple(r)[:4] for r in top_k.nearest_vectors(spark, folder).collect()) == expected
