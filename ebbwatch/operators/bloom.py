"""A Bloom filter as a column expression, for pre-filtering a large table before a shuffle."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Four keys per 64-bit word gives a false positive rate of about 1 in 200. The filter is capped at
# 32 MiB, so the rate rises beyond 16 million keys, but there are never false negatives.
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 4
MAX_WORDS = 2**22


class BloomFilter:
    """A Bloom filter over one column, stored in a bounded-size bitmap that is sent to each task.

    ``key_count`` sizes the bitmap and may be an estimate; the rows are counted if it is not given.
    """

    def __init__(self, rows: DataFrame, key_col: str, key_count: int | None = None):
        key_count = rows.count() if key_count is None else key_count
        self._key_type = rows.schema[key_col].dataType
        self._word_count = min(key_count // _KEYS_PER_WORD + 1, MAX_WORDS)

        word_index, mask = self._slot(F.col(key_col))
        words = (
            rows.groupBy(word_index.alias("word"))
            .agg(F.bit_or(mask).alias("bits"))
            .toArrow()
        )
        bitmap = np.zeros(self._word_count, np.int64)
        bitmap[words["word"].to_numpy()] = words["bits"].to_numpy()
        bitmap_table = pa.table(
            {"bitmap": pa.ListArray.from_arrays([0, len(bitmap)], bitmap)}
        )
        self._bitmap = rows.sparkSession.createDataFrame(bitmap_table)

    def might_contain(self, value: Column) -> Column:
        """Test membership. False positives are possible, but false negatives are not."""
        word_index, mask = self._slot(value.try_cast(self._key_type))
        return F.get(self._bitmap.scalar(), word_index).bitwiseAND(mask) == mask

    def _slot(self, key: Column) -> tuple[Column, Column]:
        """Hash a key to its word index in the bitmap and its bitmask within that word."""
        key_hash = F.xxhash64(key)
        mask = F.lit(0).cast("long")
        for i in range(_BITS_PER_KEY):
            bit = F.shiftrightunsigned(key_hash, 6 * i).bitwiseAND(63).cast("int")
            mask = mask.bitwiseOR(
                F.call_function("shiftleft", F.lit(1).cast("long"), bit)
            )
        word_index = (
            F.shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY) % self._word_count
        )
        return word_index.cast("int"), mask
