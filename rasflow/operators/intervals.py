"""Top-k over intervals that cover a point, without expanding the intervals.

Each row is valid over integer points ``[start, end)`` and the question is,
for every point, which k rows covering it rank first. Expanding every row to
every point it covers grows with (rows x points). Instead each interval is
cut into the O(log P) aligned power-of-two blocks that tile it exactly; a
point lies in exactly one block of each size, so the intervals covering it
are split among its O(log P) enclosing blocks without overlap. The top k of
each block is taken first (a grouped top-k that Spark limits map-side), and
each point merges the tops of its enclosing blocks. All steps are equi-joins
and grouped aggregates on bounded keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Aligned blocks tiling [s, e): at level L, the block indices still to take
# run from ceil(s / 2^L) to floor(e / 2^L); an odd index at either end is a
# block of this level, the rest pass on to the next.
_BLOCKS = """
filter(
  flatten(transform(
    sequence(0, CAST(floor(log2(GREATEST({e} - {s}, 1))) AS INT) + 1),
    L -> array(
      IF(shiftright({s} + shiftleft(1L, L) - 1, L) < shiftright({e}, L)
         AND pmod(shiftright({s} + shiftleft(1L, L) - 1, L), 2) = 1,
         named_struct('level', L, 'block', shiftright({s} + shiftleft(1L, L) - 1, L)), NULL),
      IF(shiftright({s} + shiftleft(1L, L) - 1, L) < shiftright({e}, L)
         AND pmod(shiftright({e}, L), 2) = 1,
         named_struct('level', L, 'block', shiftright({e}, L) - 1), NULL)))),
  b -> b IS NOT NULL)
"""


def aligned_blocks(start: str, end: str) -> Column:
    """The aligned blocks ``(level, block)`` that tile ``[start, end)`` exactly."""
    return F.expr(_BLOCKS.format(s=f"`{start}`", e=f"`{end}`"))


def top_k_covering(
    intervals: DataFrame,
    points: DataFrame,
    k: int,
    order: Sequence[Column],
    start: str = "start",
    end: str = "end",
    point: str = "point",
) -> DataFrame:
    """For each point, the k intervals covering it that rank first by ``order``.

    ``intervals`` has integer ``start`` (inclusive) and ``end`` (exclusive)
    columns; ``points`` has non-negative integer ``point``s. Returns the
    interval columns plus ``point`` and ``rank`` (1..k). Points covered by
    no interval give no rows.
    """
    payload = [c for c in intervals.columns if c not in (start, end)]
    blocks = intervals.select(*payload, F.explode(aligned_blocks(start, end)).alias("b")).select(
        *payload, F.col("b.level").alias("level"), F.col("b.block").alias("block")
    )
    per_block = Window.partitionBy("level", "block").orderBy(*order)
    block_tops = blocks.withColumn("r", F.row_number().over(per_block)).where(F.col("r") <= k).drop("r")

    top_level = points.select(F.ceil(F.log2(F.max(point) + 2)).cast("int")).scalar()
    ancestors = points.select(point, F.explode(F.sequence(F.lit(0), top_level)).alias("level")).withColumn(
        "block", F.expr(f"shiftright(CAST(`{point}` AS BIGINT), level)")
    )
    candidates = ancestors.join(block_tops, ["level", "block"]).drop("level", "block")
    per_point = Window.partitionBy(point).orderBy(*order)
    return candidates.withColumn("rank", F.row_number().over(per_point)).where(F.col("rank") <= k)
