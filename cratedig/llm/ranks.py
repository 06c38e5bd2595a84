"""Gapless numbers within groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCKS = 2048


def number_within(df: DataFrame, group: str, order: list[str | Column], name: str, blocks: int = BLOCKS) -> DataFrame:
    """``df`` with the long column ``name``: each row's number from 0 within its ``group``, without gaps.

    A group is dealt over ``blocks`` hash blocks of the ``order`` columns. Rows are numbered within each block, and each
    block starts where the block before it ends, so no task sorts a whole group. The order of the blocks is a hash's.
    ``df`` is read twice, so rows must come out alike both times. Its columns must not begin with ``_block``.
    """
    dealt = df.withColumn("_block", F.pmod(F.xxhash64(*order), F.lit(blocks)).cast("int"))
    before = Window.partitionBy("_block_group").orderBy("_block_of").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        dealt.groupBy(F.col(group).alias("_block_group"), F.col("_block").alias("_block_of"))
        .agg(F.count(F.lit(1)).alias("_block_rows"))
        .withColumn("_block_start", F.coalesce(F.sum("_block_rows").over(before), F.lit(0)))
        .drop("_block_rows")
    )
    within = Window.partitionBy(group, "_block").orderBy(*order)
    return (
        dealt.withColumn("_block_row", F.row_number().over(within) - 1)
        .join(starts, F.col(group).eqNullSafe(F.col("_block_group")) & (F.col("_block") == F.col("_block_of")))
        .withColumn(name, (F.col("_block_start") + F.col("_block_row")).cast("long"))
        .drop("_block", "_block_group", "_block_of", "_block_row", "_block_start")
    )
