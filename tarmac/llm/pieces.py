"""SentencePiece BPE encoding from a table of each prefix's last token.

In byte-pair encoding every prefix of a word ends with one certain token, and that
token depends only on the token before it.  An automaton finds all vocabulary
pieces that end at a position; the one that may follow the last token of what lies
before it is the right one.  Reading the table from the end gives the ids.
"""

from __future__ import annotations

import functools
import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.common import filled, table

SPACE = "▁"
# Encoded parts that a Python worker keeps, 60 MB or so; longer parts hardly occur again.
WORDS_KEPT = 500_000
KEPT_CHARS = 64
# Documents whose ids are held at a time.
ROWS = 200
NEVER = 1 << 62


def model_file() -> str:
    """The default model: ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@functools.cache
def library(model: str) -> sentencepiece.SentencePieceProcessor:
    """The sentencepiece library's own view of a model file."""
    return sentencepiece.SentencePieceProcessor(model_file=model)


class PieceEncoder(dict):
    """Token ids of texts by the pieces and scores of a SentencePiece BPE model.

    As a dictionary it maps a part of a text, with the spaces before it, to its ids as 32-bit numbers.
    """

    def __init__(self, model: str):
        import ahocorasick
        m = self.model = library(model)
        if m.normalize("Ａ  b") != "▁Ａ▁▁b":
            raise ValueError(f"{model} changes texts before it encodes them, which this encoder doesn't do")
        ids = [i for i in range(m.get_piece_size())
               if not (m.is_control(i) or m.is_unknown(i) or m.is_byte(i) or m.is_unused(i))]
        self.piece = {i: m.id_to_piece(i) for i in ids}
        self.bytes = [m.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        # Merges happen in the order of scores.  Single characters are there from the start.
        ranked = sorted((i for i in ids if len(self.piece[i]) > 1), key=lambda i: (-m.get_score(i), i))
        self.rank = {self.piece[i]: r for r, i in enumerate(ranked, 1)}
        self.characters = {p for p in self.piece.values() if len(p) == 1}
        # Letters and other characters are encoded apart, each with the spaces before them,
        # unless the model has pieces that mix the two.
        letters = re.escape("".join(sorted(filter(str.isalpha, self.characters))))
        parts = re.compile(f" *(?:[{letters}]+|[^ {letters}]+)| +")
        apart = all(parts.fullmatch(p.replace(SPACE, " ")) for p in self.piece.values())
        self.split = (parts if apart else re.compile(" +[^ ]*")).findall
        self.unknown = re.compile("([^%s]+)" % re.escape("".join(sorted(self.characters))))
        self.parts: dict[str, tuple[str, str]] = {}
        self.automaton = ahocorasick.Automaton()
        for i, piece in self.piece.items():
            if len(piece) == 1 or self.last_merge(piece):
                self.automaton.add_word(piece, (i, len(piece)))
        self.automaton.make_automaton()
        self.size = m.get_piece_size()
        # By the number left * size + right: whether one piece may follow another.
        self.follows: dict[int, bool] = {}

    def last_merge(self, piece: str) -> bool:
        """Note the two parts that a piece is merged from; False if merging never yields it."""
        parts = list(piece)
        while len(parts) > 2:
            rank, at = min((self.rank.get(a + b, NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == NEVER:
                return False
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        self.parts[piece] = (parts[0], parts[1])
        return True

    def may_follow(self, left: str, right: str) -> bool:
        """Whether merging the characters of both pieces leaves exactly these two.

        Walks back through the merges next to the border, latest first: none of the
        pairs that met there may have been due before its parts were merged further.
        """
        a, b, before = left, right, NEVER
        while True:
            if self.rank.get(a + b, NEVER) < before:
                return False
            rank_a, rank_b = self.rank.get(a, 0), self.rank.get(b, 0)
            if not rank_a and not rank_b:
                return True
            if rank_a > rank_b:  # a's last merge took place after b's
                before, a = rank_a, self.parts[a][1]
            else:  # of equal merges the left one comes first
                before, b = rank_b + 1, self.parts[b][0]

    def encode_known(self, text: str) -> list[int]:
        """Ids of a text made of the vocabulary's characters."""
        last, size, follows, piece = [-1] * len(text), self.size, self.follows, self.piece
        for end, (token, length) in self.automaton.iter(text):
            if last[end] < 0:
                if end >= length:
                    left = last[end - length]
                    pair = left * size + token
                    if pair not in follows:
                        follows[pair] = self.may_follow(piece[left], piece[token])
                    if not follows[pair]:
                        continue
                last[end] = token
        out, end = [], len(text) - 1
        while end >= 0:
            out.append(last[end])
            end -= len(piece[last[end]])
        out.reverse()
        return out

    def __missing__(self, part: str) -> bytes:
        text = part.replace(" ", SPACE)
        if self.characters.issuperset(text):
            ids = self.encode_known(text)
        else:  # characters outside the vocabulary are spelt as bytes
            ids = []
            for i, run in enumerate(self.unknown.split(text)):
                ids += [self.bytes[b] for b in run.encode()] if i % 2 else self.encode_known(run)
        found = array("i", ids).tobytes()
        if len(self.follows) > 2 * WORDS_KEPT:
            self.follows.clear()
        if len(part) <= KEPT_CHARS:
            if len(self) >= WORDS_KEPT:
                self.clear()
            self[part] = found
        return found

    def encode(self, text: str) -> bytes:
        """Ids of a whole text as 32-bit numbers, without an end id."""
        return b"".join(map(self.__getitem__, self.split(" " + text.replace(SPACE, " ")))) if text else b""


@functools.cache
def encoder(model: str) -> PieceEncoder:
    """The encoder of a model file, made once in each Python worker."""
    return PieceEncoder(model)


def encode(docs: DataFrame, model: str, key: str = "doc_id", text: str = "text", decoded: bool = False) -> DataFrame:
    """Each document's ``key`` and ``ids``, closed by the model's end id.

    Equal to the sentencepiece library's own encoding; a model that normalises texts raises an error.  Null and empty texts have
    the end id alone.  ``decoded`` adds the text that the library decodes from the ids,
    which saves sending them to Python again.
    """
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = encoder(model)
        end = array("i", [pieces.model.eos_id()]).tobytes()
        for batch in batches:
            for start in range(0, len(batch), ROWS):
                rows = batch.slice(start, ROWS)
                found = [np.frombuffer(pieces.encode(t) + end, "int32") for t in rows["content"].to_pylist()]
                ends = np.cumsum([0, *map(len, found)], dtype="int32")
                out = {"id": rows["id"], "ids": pa.ListArray.from_arrays(ends, np.concatenate(found))}
                if decoded:
                    out["decoded"] = pa.array([pieces.model.decode(ids.tolist()) for ids in found], "string")
                yield pa.RecordBatch.from_pydict(out)

    kind = docs.schema[key].dataType.simpleString()
    return (docs.select(F.col(key).alias("id"), filled(text).alias("content"))
            .mapInArrow(encoded, f"id {kind}, ids array<int>" + ", decoded string" * decoded)
            .withColumnRenamed("id", key))


def decode(encoded: DataFrame, model: str, ids: str = "ids") -> DataFrame:
    """Add ``decoded``, the text that the ids stand for."""
    @F.pandas_udf("string")
    def text(rows: pd.Series) -> pd.Series:
        decode_ids = library(model).decode
        return pd.Series([decode_ids(row.tolist()) for row in rows])

    return encoded.withColumn("decoded", text(ids))


def piece_digests(spark: SparkSession, path: str) -> DataFrame:
    """Number and digest of every document's ids, and digest of the text decoded from them."""
    return encode(table(spark, path, "documents"), model_file(), decoded=True).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
