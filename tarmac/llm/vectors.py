"""Helpers for exact search by inner product: whole-number vectors and the best scores of a block."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Vectors of either side that one task compares at a time: 8 MB of 64 dimensions.
BLOCK = 16_384
# Queries that are scored against a block at once: a matrix of 32 MB.
AT_ONCE = 256
# The largest long, and the number that marks a pair without a score.
MOST, NO_SCORE = np.iinfo("int64").max, np.iinfo("int64").min


def whole_numbers(vectors: DataFrame, key: str, embedding: str, scale: int, *others: str) -> DataFrame:
    """(id, vector) and ``others``, with every component x as floor(scale * x).

    Null and empty vectors and those with a null or non-finite component are left out.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return (vectors.where(F.forall(embedding, finite) & (F.size(embedding) > 0))
            .select(F.col(key).alias("id"), *others,
                    F.transform(embedding, lambda x: F.floor(x.cast("double") * scale)).alias("vector")))


def matrix(vectors: pd.Series) -> np.ndarray:
    """Vectors as the rows of a matrix of doubles, which hold whole numbers exactly below 2 ** 53."""
    return np.stack(vectors.to_list()).astype("float64")


def exact_scores(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Inner products of the rows of ``x`` and ``y``, which hold longs.

    Sums beyond a long become ``MOST`` or ``-MOST``.
    """
    a, b = x.astype("float64"), y.astype("float64")
    rough = a @ b.T
    if x.shape[1] * np.abs(a).max(initial=0) * np.abs(b).max(initial=0) < 2 ** 53:
        return rough.astype("int64")
    # Whole numbers wrap around at a long, so a sum that is far from the rough one didn't fit.
    exact = x @ y.T
    return np.where(np.abs(rough - exact) < 2.0 ** 63, np.maximum(exact, -MOST), np.where(rough > 0, MOST, -MOST))


def highest(scores: np.ndarray, k: int, least: np.ndarray | float = -np.inf) -> np.ndarray:
    """Marks the ``k`` highest finite scores of each row that reach ``least``.

    Of equal scores at the last place those further left are marked.
    """
    good = np.isfinite(scores) & (scores >= np.reshape(least, (-1, 1)))
    if scores.shape[1] > k:
        last = np.partition(scores, -k, axis=1)[:, -k:-k + 1 or None]
        above, level = scores > last, scores == last
        good &= above | (level & (np.cumsum(level, axis=1) <= k - above.sum(axis=1, keepdims=True)))
    return good
