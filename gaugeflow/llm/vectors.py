"""Vectors of an array column as numpy matrices, and which of them can be compared."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def comparable(column: str) -> Column:
    """True for arrays with at least one component and only finite ones."""
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.col(column).isNotNull() & (F.size(column) > 0) & finite


def vector_rows(vectors: DataFrame, *others: str) -> DataFrame:
    """``vec_id``, ``embedding`` (as doubles) and ``others`` of the comparable rows."""
    doubles = F.col("embedding").cast("array<double>")
    return vectors.where(comparable("embedding")).select(F.col("vec_id").cast("long"), doubles.alias("embedding"), *others)


def matrices(ids: pa.Array, column: pa.Array):
    """Yield (dimension, ids, matrix) for each vector length in an Arrow batch."""
    lengths = pa.compute.list_value_length(column).to_numpy(zero_copy_only=False)
    for size in np.unique(lengths):
        chosen = pa.array(lengths == size)
        values = column.filter(chosen).flatten().to_numpy(zero_copy_only=False)
        yield int(size), ids.filter(chosen).to_numpy(zero_copy_only=False), values.reshape(-1, int(size))
