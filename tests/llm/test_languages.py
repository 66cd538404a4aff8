"""Language mixtures on texts of four invented vocabularies."""

from __future__ import annotations

import random

import pytest

from tarmac.llm import languages

# Syllables of made-up languages; words are one to three of them.
SYLLABLES = {"aa": "the and ing tion er", "bb": "der ein sch ung ver", "cc": "que les eau oir tre", "dd": "ción ado los ñar ez"}


def text(language: str, words: int, seed: int) -> str:
    draw = random.Random(f"{language}{seed}")
    parts = SYLLABLES[language].split()
    return " ".join("".join(draw.choices(parts, k=draw.randint(1, 3))) for _ in range(words))


@pytest.fixture(scope="module")
def model(spark):
    rows = [(text(name, 60, i), name) for name in SYLLABLES for i in range(40)] + [(None, "aa"), ("the", None), ("", "aa")]
    return languages.train(spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id int, text string, lang string"))


def test_unseen_texts_and_their_mixtures(spark, model):
    names = sorted(SYLLABLES)
    rows = [(text(name, 50, 1000 + i), [name], 1.0) for name in names for i in range(10)]
    rows += [(f"{text(a, 90, 2000)}. {text(b, 30, 2001)}", [a, b], 0.75) for a in names for b in names if a != b]
    found = languages.identify(spark.createDataFrame(rows, "text string, expected array<string>, share double"), model)
    for row in found.collect():
        assert sorted(row["languages"]) == sorted(row["expected"])
        assert row["lang_pred"] == row["expected"][0]
        assert abs(row["languages"][row["lang_pred"]] - row["share"]) < 0.05


def test_odd_texts(spark, model):
    long = text("bb", 300_000, 1)
    rows = [(None, "x"), ("", "x"), (" 12 ,.\n", "x"), ("the", "x"), ("THE\x00ING", "x"), ("日本語", "x"), (long, "x"), (long, "x")]
    found = languages.identify(spark.createDataFrame(rows, "text string, lang_pred string"), model).collect()
    assert [r["lang_pred"] for r in found[:5]] == ["und"] * 3 + ["aa"] * 2
    assert [r["score"] for r in found[:3]] == [0.0] * 3 and found[3]["score"] < found[6]["score"] <= 1
    assert found[5]["lang_pred"] in SYLLABLES
    assert found[6]["lang_pred"] == found[7]["lang_pred"] == "bb"


def test_without_any_label(spark):
    table = spark.createDataFrame([(1, "the", None)], "doc_id int, text string, lang string")
    model = languages.train(table)
    assert model.languages == []
    assert [r["lang_pred"] for r in languages.identify(table, model).collect()] == ["und"]
    assert languages.identify(table.limit(0), model).count() == 0


def test_blocks_hold_the_whole_text(monkeypatch):
    monkeypatch.setattr(languages, "BLOCK", 10)
    for content in ("", "ab cd", "a" * 35, "one two three four five six", " " * 25):
        assert "".join(languages.blocks(content)) == content
