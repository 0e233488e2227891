"""Checks and packing of embedding columns."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite_vector(vector: Column) -> Column:
    """True when a vector is not NULL or empty and every component is a finite number."""
    ok = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    return F.coalesce((F.size(vector) > 0) & ok, F.lit(False))


def matrix(vectors: pd.Series) -> np.ndarray:
    """Rows of equal length as one float64 matrix."""
    return np.stack(vectors.to_numpy()).astype(np.float64)
