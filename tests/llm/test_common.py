"""What runs leave in the shared folder."""

from __future__ import annotations

import os

import pytest

from tarmac.llm import ngram_join
from tarmac.llm.common import settled, stored
from tarmac.session import work_path


def runs(spark, purpose):
    folder = work_path(spark, purpose).removeprefix("file:")
    return len(os.listdir(folder)) if os.path.isdir(folder) else 0


def test_only_the_result_is_left(spark):
    def half(rows):
        return stored(rows.where("id % 2 = 0"), "test-step")

    def quarter(rows):
        return settled("test-half", half, rows).where("id % 4 = 0")

    found = settled("test-quarter", quarter, spark.range(20))
    assert sorted(r["id"] for r in found.collect()) == [0, 4, 8, 12, 16]
    assert [runs(spark, f"test-{name}") for name in ("step", "half", "quarter")] == [0, 0, 1]


def test_an_error_leaves_nothing(spark):
    def broken():
        stored(spark.range(3), "test-broken")
        raise ValueError("made up for the test")

    with pytest.raises(ValueError, match="made up"):
        settled("test-none", broken)
    assert runs(spark, "test-broken") == runs(spark, "test-none") == 0


def test_dropping_near_copies_leaves_no_index(spark):
    docs = spark.createDataFrame([(1, "a b c d e f g"), (2, "A b c d e f g"), (3, "other words")], "doc_id long, text string")
    before = {name: runs(spark, name) for name in ("ngram-index", "ngram-lists", "ngram-links", "links")}
    assert sorted(r["doc_id"] for r in ngram_join.keep_one(docs).collect()) == [1, 3]
    assert {name: runs(spark, name) for name in before} == before
