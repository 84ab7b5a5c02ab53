"""Separate rows with unique keys from possible duplicates, so only the latter need a shuffle.

Key hashes are counted, and duplicate hashes are added to a fixed-size blocked Bloom filter. A false
positive treats a unique key as a possible duplicate, which adds work but never loses rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, pmod, shiftright

from chartloom.operators.frames import with_columns_evaluated_once
from chartloom.operators.hot_keys import is_small
from chartloom.runtime.scratch import materialize

# Maximum number of 64-bit words to broadcast, one per row.
BITMAP_WORDS = 1 << 19
# Number of bits each key sets in its word. With only one, two million duplicate keys would give
# a false positive rate of about 1/16.
_BITS_PER_KEY = 4
_BIT_POSITION_BITS = 6


def split_by_repeats(
    rows: DataFrame, key_hash: Column
) -> tuple[DataFrame | None, DataFrame]:
    """Split ``rows`` into those with a guaranteed unique ``key_hash`` and possible duplicates.

    ``rows`` should be a plain scan, as it is read three times. Returns ``(None, rows)`` if the
    table is small, or if it is not file-backed and so could change between reads.
    """
    if is_small(rows) or not rows.inputFiles():
        return None, rows

    # Hashes do not compress, so shuffle only the bits that select a key's word and bit mask.
    num_low_bits = _BITS_PER_KEY * _BIT_POSITION_BITS
    hashed = rows.withColumn("_hash", pmod(key_hash, BITMAP_WORDS << num_low_bits))
    word_index = shiftright("_hash", num_low_bits)
    bit_masks = (
        expr(f"1L << int((_hash >> {shift}) & 63)")
        for shift in range(0, num_low_bits, _BIT_POSITION_BITS)
    )
    key_mask = reduce(lambda acc, mask: acc.bitwiseOR(mask), bit_masks)

    duplicate_hashes = hashed.groupBy("_hash").count().filter(col("count") > 1)
    words = duplicate_hashes.groupBy(word_index.alias("_word")).agg(
        bit_or(key_mask).alias("_bits")
    )
    bloom_filter = broadcast(materialize(words))
    might_contain = (word_index == col("_word")) & (
        key_mask.bitwiseAND(col("_bits")) == key_mask
    )
    probe_df = with_columns_evaluated_once(hashed, "_hash")
    unique_rows, possible_duplicates = (
        probe_df.join(bloom_filter, might_contain, how)
        for how in ("left_anti", "left_semi")
    )
    return unique_rows.drop("_hash"), possible_duplicates.drop("_hash")
