"""Sets of 64-bit hashes as bitmaps of fixed size, which every task can hold.

A value that is not in the set may share a bit with one that is, so a bitmap only tells what is worth
a closer look.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of a bitmap (16 MB).
BITS = 1 << 27


def bitmap(rows: DataFrame, column: str) -> np.ndarray:
    """BITS bits, of which those are set that the column's values end in."""
    bit = F.col(column).bitwiseAND(BITS - 1)
    parts = rows.groupBy(F.shiftright(bit, 15).alias("part")).agg(F.bitmap_construct_agg(bit.bitwiseAND((1 << 15) - 1)).alias("bits"))
    bits = np.zeros((max(1, BITS >> 15), 1 << 12), np.uint8)
    for part, some in parts.collect():
        bits[part] = np.frombuffer(some, np.uint8)
    return bits.ravel()


def set_in(bits: np.ndarray, values: np.ndarray) -> np.ndarray:
    values = values & np.uint64(BITS - 1)
    return (bits[values >> np.uint64(3)] >> (values & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def may_hold(bits: np.ndarray, values: Column) -> Column:
    """Whether the bit of each value is set; values are not null."""

    @F.arrow_udf("boolean")
    def found(values: pa.Array) -> pa.Array:
        return pa.array(set_in(bits, values.to_numpy(zero_copy_only=False).view(np.uint64)))

    return found(values)
