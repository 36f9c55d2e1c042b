"""Validation and L2 normalization of embedding vectors."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallymap.llm.batches import to_matrix


def is_normalizable(vector: Column | str) -> Column:
    """Return false for a vector that is null, empty or all zeros, or has a null, NaN or infinite component."""
    all_finite = F.forall(vector, lambda component: F.abs(component) < math.inf)
    return F.coalesce(
        all_finite & F.exists(vector, lambda component: component != 0), F.lit(False)
    )


def normalize_vectors(vectors: pa.ListArray) -> np.ndarray:
    """L2-normalize equal-length, normalizable vectors in float64 so that dot products are cosine similarities."""
    matrix = to_matrix(vectors).astype(np.float64)
    # Scaling by a power of two is exact and prevents overflow or underflow when squaring.
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    matrix = np.ldexp(matrix, -exponents)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
