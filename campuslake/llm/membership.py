"""Small tests for membership in a large set of numbers, sent to every task."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits for each number of the set, and the most bits of a test whatever the size of the set.
BITS_EACH, MOST_BITS = 16, 1 << 29
_BUCKET = 1 << 15       # bits that one row of Spark's bitmap functions holds


def member_test(numbers: DataFrame) -> Callable[[np.ndarray], np.ndarray]:
    """A test that holds for every number in the one column of ``numbers`` and for few others.

    The numbers must be hashes.  Executors build the test as a bit map, of which at
    most 64 MB reach the driver; beyond some 30 million numbers it lets more others pass.
    """
    size = int(min(MOST_BITS, max(_BUCKET, 2 ** np.ceil(np.log2(BITS_EACH * numbers.count() + 1)))))
    place = F.col(numbers.columns[0]).bitwiseAND(size - 1)
    rows = numbers.select(place.alias("place")).groupBy(F.floor(F.col("place") / _BUCKET).alias("bucket"))
    bits = np.zeros((size // _BUCKET, _BUCKET // 8), dtype=np.uint8)
    for row in rows.agg(F.bitmap_construct_agg(F.col("place") % _BUCKET).alias("bits")).toLocalIterator():
        bits[row.bucket] = np.frombuffer(row.bits, np.uint8)
    bits = bits.ravel()

    def holds(values: np.ndarray) -> np.ndarray:
        at = values.astype(np.uint64) & np.uint64(size - 1)
        return (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
    return holds
