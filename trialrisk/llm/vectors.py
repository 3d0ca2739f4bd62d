"""Helpers for tables of embedding vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(rows: DataFrame) -> tuple[DataFrame, int]:
    """The rows of ``rows`` with an id and a vector to compare, and the vectors' length.

    Null ``vec_id``, null ``embedding``, null and non-finite components take no
    part, nor do vectors of another length than the longest.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(x.cast("double") - x.cast("double") == 0, F.lit(False)))
    rows = rows.where(F.col("vec_id").isNotNull() & finite)
    length = rows.agg(F.max(F.size("embedding"))).first()[0] or 0
    return rows.where((F.size("embedding") == length) & (F.size("embedding") > 0)), length


def matrix(vectors: pa.Array, length: int) -> np.ndarray:
    """A column of vectors of one length as a matrix of doubles, one row each."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, length)
