"""Vectors of whole numbers: products and sums of these are exact, and the same in
whatever order tasks add them up."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.llm.words import ranges


def usable(rows: DataFrame, vector_col: str) -> DataFrame:
    """The rows whose vector is there and has finite components only."""
    return rows.where(F.forall(F.col(vector_col).cast("array<double>"), lambda x: F.abs(x) < float("inf")))


def whole_numbers(vectors: pa.Array, scale: int, length: int, most: int) -> np.ndarray:
    """floor(scale * x) for every component x of a column of usable vectors, one row
    each.  Shorter vectors are filled up with zeros to ``length``; values beyond
    ``most`` in either direction count as ``most``."""
    sizes = pc.list_value_length(vectors).to_numpy(zero_copy_only=False).astype(np.int64)
    values = np.floor(vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False) * scale)
    out = np.zeros((len(vectors), length), np.int64)
    out[np.repeat(np.arange(len(vectors)), sizes), ranges(np.zeros_like(sizes), sizes)] = np.clip(values, -most, most)
    return out
