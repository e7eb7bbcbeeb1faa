"""A blocked Bloom filter as a table: every value sets a few bits in one 64-bit block.

It has a fixed greatest size, so it can be sent to all tasks whatever it was
made from. Beyond that size it lets more rows through that a join must sort out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits that a value sets, values for each block, and the most blocks (16 bytes each when sent).
BITS = 4
VALUES_PER_BLOCK = 4
MOST_BLOCKS = 1 << 20


def block_count(values: int) -> int:
    return min(MOST_BLOCKS, max(64, -(-values // VALUES_PER_BLOCK)))


def _block(value: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(value), F.lit(blocks)).cast("int")


def _bits(value: Column) -> Column:
    """The bits of a value within its block."""
    mask = F.lit(0).cast("long")
    for i in range(BITS):
        bit = F.pmod(F.xxhash64(value, F.lit(i)), F.lit(64)).cast("int")
        mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), bit))
    return mask


def with_possible(rows: DataFrame, column: str, wanted: DataFrame) -> DataFrame:
    """``rows`` with ``possible``: false only where the value of ``column`` is not in ``wanted``, which has that column too."""
    blocks = block_count(wanted.count())
    own = wanted.select(_block(F.col(column), blocks).alias("block"), _bits(F.col(column)).alias("mask"))
    table = own.groupBy("block").agg(F.bit_or("mask").alias("bits"))
    probed = rows.withColumns({"block": _block(F.col(column), blocks), "mask": _bits(F.col(column))})
    possible = F.coalesce(F.expr("bits & mask = mask"), F.lit(False))
    return probed.join(F.broadcast(table), "block", "left").withColumn("possible", possible).drop("block", "mask", "bits")
