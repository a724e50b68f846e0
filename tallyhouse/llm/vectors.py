"""Helpers for validating embedding columns and converting them to matrices."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, exists, forall, lit

from tallyhouse.llm.arrays import from_list_array


def is_valid_vector(vector: Column | str) -> Column:
    """Check that a vector is non-null, non-zero and has only finite components."""
    is_finite = forall(vector, lambda component: F.abs(component) < math.inf)
    return coalesce(
        is_finite & exists(vector, lambda component: component != 0), lit(False)
    )


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length vectors to a float64 matrix with one row per vector."""
    return from_list_array(vectors)[0].astype(np.float64).reshape(len(vectors), -1)


def norms(matrix: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(matrix).sum(axis=1))
