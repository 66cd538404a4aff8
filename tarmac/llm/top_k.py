"""Exact nearest neighbours by inner product, as a join of Voronoi cells.

A few vectors serve as pivots, and queries and data alike belong to the cell of their
nearest pivot.  Summaries of the queries' cells (radius, longest query, the least score
that an answer must reach) and a data vector's distance from its own pivot bound what it can score with
a group of queries.  It is sent only to the groups where it may be an answer, and each
group is solved by itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm.common import stored, table
from tarmac.llm.vectors import AT_ONCE, BLOCK, highest, matrix, whole_numbers

K = 20
SCALE = 64
CELLS_MOST = 1_024
# Vectors that every task holds to find each query's least score: 2 MB for 64 dimensions.
SAMPLE = 4_096


@dataclass
class Cells:
    """Pivots, the query group of each pivot's cell, and which data each group needs.

    A vector of cell ``c`` can be an answer in group ``g`` only if it is at least
    ``needed[g, c]`` away from its pivot.  Group ``g`` is dealt over ``parts[g]`` parts of its queries
    and ``blocks[g]`` blocks of its data.
    """

    pivots: np.ndarray
    group: np.ndarray
    needed: np.ndarray | None = None
    parts: np.ndarray | None = None
    blocks: np.ndarray | None = None


def nearest_pivot(x: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest pivot of each vector, and its distance."""
    cell = ((pivots ** 2).sum(1) - 2 * x @ pivots.T).argmin(1)
    return cell, np.sqrt(((x - pivots[cell]) ** 2).sum(1))


def in_cells(vectors: DataFrame, pivots: np.ndarray, known: pd.DataFrame | None = None, k: int = K) -> DataFrame:
    """Add ``cell`` and ``distance``; with ``known`` vectors also ``least``, each one's k-th best score among them."""
    shipped = vectors.sparkSession.sparkContext.broadcast(
        (pivots, None if known is None else (known["id"].to_numpy(), matrix(known["vector"]))))

    def assign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pivots, known = shipped.value
        for frame in frames:
            for start in range(0, len(frame), 1_024):
                part = frame.iloc[start:start + 1_024]
                x = matrix(part["vector"])
                cell, distance = nearest_pivot(x, pivots)
                part = part.assign(cell=cell.astype("int32"), distance=distance)
                if known:
                    scores = x @ known[1].T
                    scores[part["id"].to_numpy()[:, None] == known[0]] = -np.inf
                    part["least"] = np.partition(scores, -k, axis=1)[:, -k] if scores.shape[1] >= k else -np.inf
                    part["length"] = np.sqrt((x ** 2).sum(1))
                yield part

    more = ", least double, length double" if known is not None else ""
    return vectors.mapInPandas(assign, f"id long, vector array<long>, cell int, distance double{more}")


def bounded(cells: Cells, asked: pd.DataFrame, data: pd.DataFrame, block: int) -> Cells:
    """Fill in what each group needs, from one summary row for each cell of queries and of data."""
    pivots, groups = cells.pivots, int(cells.group.max()) + 1
    own = pivots[asked["cell"]]
    # An answer x in cell c scores at most own.c + radius * |c| + length * |x - c| with any query of a cell.
    reach = own @ pivots.T + asked["radius"].to_numpy()[:, None] * np.sqrt((pivots ** 2).sum(1))
    needed = (asked["least"].to_numpy()[:, None] - reach) / np.maximum(asked["length"].to_numpy(), 1e-9)[:, None]
    needed -= 1e-6 * (1 + np.abs(np.where(np.isfinite(needed), needed, 0)))
    cells.needed = np.full((groups, len(pivots)), np.inf)
    np.minimum.at(cells.needed, cells.group[asked["cell"]], needed)
    queries = np.bincount(cells.group[asked["cell"]], asked["n"], groups)
    sent = (cells.needed[:, data["cell"]] <= data["radius"].to_numpy()) @ data["n"].to_numpy()
    cells.parts, cells.blocks = (np.maximum(1, -(-n // block)).astype(int) for n in (queries, sent))
    return cells


def visits(data: DataFrame, cells: Cells) -> DataFrame:
    """A row of (id, vector, group) for each group of queries that needs a vector of ``data``."""
    shipped = data.sparkSession.sparkContext.broadcast(cells.needed)

    def route(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for start in range(0, len(frame), 1_024):
                part = frame.iloc[start:start + 1_024]
                at, group = np.nonzero(part["distance"].to_numpy()[:, None] >= shipped.value[:, part["cell"]].T)
                yield part.iloc[at][["id", "vector"]].assign(group=group.astype("int32"))

    return data.mapInPandas(route, "id long, vector array<long>, group int")


def of_group(numbers: np.ndarray) -> Column:
    """The number that belongs to a row's ``group``."""
    return F.get(F.array(*[F.lit(int(n)) for n in numbers]), F.col("group"))


def dealt(rows: DataFrame, own: str, many: np.ndarray, other: str, copies: np.ndarray) -> DataFrame:
    """Deal a group's rows over ``many`` values of ``own``, each with a copy for every value of ``other``."""
    return (rows.withColumn(own, F.pmod(F.xxhash64("id"), of_group(many)).cast("int"))
            .withColumn(other, F.explode(F.sequence(F.lit(0), of_group(copies) - 1))))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = K, block: int = BLOCK) -> DataFrame:
    """Each query's ``k`` highest inner products: (query_id, rank, id, score).

    Both tables have ``id`` and ``vector``, whole numbers of one dimension; other
    dimensions than the first vector's raise an error.  A query is no candidate of its own; ties go
    to the smaller id.  Fewer candidates than ``k`` are all returned, and an empty table gives
    an empty result.  Rows with equal ids count as the same vector.
    """
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("id", "vector").toPandas()
    number, size = queries.count(), vectors.count()
    if sample.empty or not number:
        return queries.limit(0).select(F.col("id").alias("query_id"), F.lit(0).alias("rank"), "id",
                                       F.lit(0).cast("long").alias("score"))
    pivots = np.unique(matrix(sample["vector"])[:min(CELLS_MOST, int(np.ceil(np.sqrt(size))))], axis=0)
    pivots = np.random.default_rng(0).permutation(pivots)
    # Neighbouring cells share a group, so that a group has about as many queries as a task compares.
    cells = Cells(pivots, nearest_pivot(pivots, pivots[:-(-number // block)])[0])
    data = stored(in_cells(vectors.select("id", "vector"), pivots), "cells")
    asked = stored(in_cells(queries.select("id", "vector"), pivots, sample, k), "queries")
    radius = (F.max("distance").alias("radius"), F.count("*").alias("n"))
    cells = bounded(cells, asked.groupBy("cell").agg(*radius, F.min("least").alias("least"),
                                                     F.max("length").alias("length")).toPandas(),
                    data.groupBy("cell").agg(*radius).toPandas(), block)

    def solve(key: tuple, data: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if data.empty or asked.empty:
            return pd.DataFrame({"query_id": [], "id": [], "score": []})
        data = data.sort_values("id", ignore_index=True)
        y, ids, found = matrix(data["vector"]), data["id"].to_numpy(), []
        for start in range(0, len(asked), AT_ONCE):
            part = asked.iloc[start:start + AT_ONCE]
            scores = matrix(part["vector"]) @ y.T
            scores[part["id"].to_numpy()[:, None] == ids] = -np.inf
            query, at = np.nonzero(highest(scores, k, part["least"].to_numpy()))
            found.append(pd.DataFrame({"query_id": part["id"].to_numpy()[query], "id": ids[at],
                                       "score": scores[query, at].astype("int64")}))
        return pd.concat(found)

    groups = F.get(F.array(*[F.lit(int(g)) for g in cells.group]), F.col("cell"))
    together = ["group", "part", "block"]
    answers = (dealt(visits(data, cells), "block", cells.blocks, "part", cells.parts).groupBy(*together)
               .cogroup(dealt(asked.select("id", "vector", "least", groups.alias("group")),
                              "part", cells.parts, "block", cells.blocks).groupBy(*together))
               .applyInPandas(solve, "query_id long, id long, score long"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (answers.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))


def nearest_vectors(spark: SparkSession, path: str) -> DataFrame:
    """The 20 best matches among all vectors for every twentieth one."""
    vectors = whole_numbers(table(spark, path, "embeddings"), "vec_id", "embedding", SCALE)
    found = nearest(vectors, vectors.where("id % 20 = 0"))
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
