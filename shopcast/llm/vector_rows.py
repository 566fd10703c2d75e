"""Vectors of many rows at once, as numpy matrices over Arrow lists."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from shopcast.functions.shipping import ship_by_value

ship_by_value(__name__)


def usable(vector: Column) -> Column:
    """True for vectors that are not null and whose components are all finite numbers."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))
    return F.coalesce(finite, F.lit(False))


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Rows of a list array whose lists all have ``width`` numbers."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), width)


def packed(rows: np.ndarray) -> pa.Array:
    """Every row of a matrix as one binary value."""
    rows = np.ascontiguousarray(rows)
    size = rows.shape[1] * rows.itemsize
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * np.int32(size)
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(rows.tobytes())])


def unpacked(values: pa.Array, dtype) -> np.ndarray:
    """The matrix whose rows ``packed`` made; all values have one length."""
    if not len(values):
        return np.zeros((0, 0), dtype)
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int32)[values.offset:values.offset + len(values) + 1]
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]].view(dtype).reshape(len(values), -1)
