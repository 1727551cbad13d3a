"""Columns of vectors: which can be compared, and as numpy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def comparable(vectors: DataFrame) -> DataFrame:
    """Rows whose embedding has only finite components, as many as most others have."""
    vectors = vectors.where("embedding is not null and not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity'))")
    size = vectors.agg(F.mode(F.size("embedding"), True)).first()[0]
    return vectors.where(F.size("embedding") == (size or 0))


def matrix(column: pa.Array) -> np.ndarray:
    """A list column as a matrix of doubles."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(column), -1) if len(column) else values.reshape(0, 0)


def sampled(vectors: DataFrame, n: int, at_least: int) -> np.ndarray:
    """About n vectors, chosen by a hash; all if there are fewer."""
    share = min(1.0, n / max(at_least, 1))
    chosen = vectors.where((F.pmod(F.xxhash64("embedding", F.lit("sample")), F.lit(1 << 30)) / (1 << 30)) < share)
    return matrix(chosen.select("embedding").limit(2 * n).toArrow()["embedding"].combine_chunks())
