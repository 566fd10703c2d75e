"""Helpers shared by the text operators: Arrow text access and training splits."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from shopcast.functions.shipping import ship_by_value

ship_by_value(__name__)


def utf8_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string array and its ``len + 1`` offsets, without copying the text.

    A null takes no bytes.
    """
    wide = pa.types.is_large_string(texts.type)
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    if offsets is None or len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    bounds = np.frombuffer(offsets, np.int64 if wide else np.int32)
    bounds = bounds[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    if data is None:
        return np.zeros(0, np.uint8), bounds - bounds[0]
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents that no model learns labels from."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def hash_below(key: Column, fraction: float) -> Column:
    """True for about ``fraction`` of the keys, the same ones in every run."""
    return F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1_000_000)) < F.lit(int(round(min(1.0, fraction) * 1_000_000)))
