"""Find IDs missing from a large table using a bitmap of its existing IDs.

IDs are dense, so the bitmap needs about one bit per ID. Rows are checked against it without a
shuffle, and Spark pushes the check below the joins that produce them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_get,
    bitmap_construct_agg,
    broadcast,
    col,
    conv,
    get,
    lit,
    octet_length,
    sequence,
    shiftright,
    substring,
    transform,
)

from chartloom.operators.hot_keys import is_small
from chartloom.operators.joins import lookup_join
from chartloom.runtime.scratch import materialize

# Approximate limit on the 4 KB blocks to broadcast. Above it, fall back to a regular anti join.
MAX_BLOCKS = 1 << 14
# Spark's bitmaps hold 2 ** 15 bits.
_BIT_POSITION_BITS = 15
_SIGNED_OFFSET = 128


def filter_new_ids(
    rows: DataFrame, existing_df: DataFrame, id_column: str
) -> DataFrame:
    """Return the ``rows`` whose integer ``id_column`` is null or absent from ``existing_df``."""
    existing_ids = existing_df.select(id_column).dropna()
    block_index = shiftright(id_column, _BIT_POSITION_BITS)
    if (
        is_small(existing_df)
        or existing_ids.agg(approx_count_distinct(block_index)).first()[0] > MAX_BLOCKS
    ):
        return lookup_join(rows, existing_ids, [id_column], "left_anti")
    bit_index = col(id_column).bitwiseAND((1 << _BIT_POSITION_BITS) - 1).cast("int")
    bitmaps = existing_ids.groupBy(block_index.alias("_block")).agg(
        bitmap_construct_agg(bit_index).alias("bits")
    )
    blocks = materialize(
        bitmaps.select("_block", _to_byte_array("bits").alias("_bytes"))
    )
    byte = get("_bytes", shiftright(bit_index, 3)).cast("int") + _SIGNED_OFFSET
    id_exists = (block_index == col("_block")) & (bit_get(byte, bit_index % 8) == 1)
    return rows.join(broadcast(blocks), id_exists, "left_anti")


def _to_byte_array(bitmap_col: str) -> Column:
    """Convert a binary bitmap to an array of bytes, offset to fit the signed range.

    Spark reads array elements in place, but copies a binary value to extract a single byte.
    """

    def get_byte(position: Column) -> Column:
        unsigned = conv(F.hex(substring(bitmap_col, position, 1)), 16, 10).cast("int")
        return (unsigned - _SIGNED_OFFSET).cast("tinyint")

    return transform(sequence(lit(1), octet_length(bitmap_col)), get_byte)
