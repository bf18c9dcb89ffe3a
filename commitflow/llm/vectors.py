"""Vector columns: which rows take part in comparisons, and their values as matrices inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F


def finite(vector) -> F.Column:
    """True where a vector is there and holds neither nulls nor NaN nor infinities."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x.cast("double")) == float("inf")))
    return F.coalesce(F.col(vector).isNotNull() & ~odd, F.lit(False))


def matrix(column: pa.Array, width: int, kind=np.float64) -> np.ndarray:
    """A list column as rows of ``width`` numbers; components that a shorter vector lacks are zero."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    values = column.flatten().to_numpy(zero_copy_only=False)
    if (lengths == width).all():
        return values.reshape(-1, width).astype(kind)
    out = np.zeros((len(column), width), kind)
    out[np.arange(width) < lengths[:, None]] = values
    return out
