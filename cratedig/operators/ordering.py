"""Running totals and ranks over sorted rows, without sorting any group in one task.

Rows are dealt to ranges of the sort order and stored with the number of their range. Totals run within each range. A
group that goes on from earlier ranges adds their totals; each range has at most one such group, so what is sent to the
tasks is no more than a row per range.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cratedig.session import Materializer

RANGE = "_range"
Add = Callable[[Column, Column], Column]


def plus(a: Column, b: Column) -> Column:
    return a + b


def in_ranges(df: DataFrame, order: list[str], keep: Materializer) -> DataFrame:
    """``df`` stored in ranges of ``order``, whose numbers are in the column ``_range``."""
    return keep(df.repartitionByRange(*order).withColumn(RANGE, F.spark_partition_id()))


def running(ranges: DataFrame, order: list[str], totals: dict[str, tuple[Column, Add]], group: list[str] | None = None) -> DataFrame:
    """``ranges`` with a column for each of ``totals``: its aggregate over the rows of the same ``group`` up to each row.

    ``ranges`` comes from ``in_ranges``, whose order must begin with ``group``. A total comes with the function that joins
    those of two neighbouring stretches of rows. Null counts as a group of its own. Rows that are equal in all of ``order``
    are taken in any order.
    """
    keyed = ranges.withColumn("_key", F.struct(*(F.col(c) for c in group)) if group else F.struct(F.lit(0)))
    begins = keyed.groupBy(RANGE).agg(F.min("_key").alias("_key")).select("_key").distinct()
    cut = keyed.join(F.broadcast(begins), keyed["_key"].eqNullSafe(begins["_key"]), "left_semi")
    sums = cut.groupBy("_key", RANGE).agg(*(total.alias(name) for name, (total, _) in totals.items()))
    before = Window.partitionBy("_key").orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)

    def earlier(name: str, add: Add) -> Column:
        nothing = F.lit(None).cast(sums.schema[name].dataType)
        return F.aggregate(F.collect_list(name).over(before), nothing, lambda a, b: F.when(a.isNull(), b).otherwise(add(a, b)))

    carried = sums.select(F.col("_key").alias("_from"), F.col(RANGE).alias("_at"), *(earlier(n, add).alias(f"_carried_{n}") for n, (_, add) in totals.items()))
    carried = carried.where(F.col(f"_carried_{next(iter(totals))}").isNotNull())
    within = Window.partitionBy("_key", RANGE).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    own = keyed.select("*", *(total.over(within).alias(f"_own_{n}") for n, (total, _) in totals.items()))
    joined = own.join(F.broadcast(carried), own["_key"].eqNullSafe(carried["_from"]) & (own[RANGE] == carried["_at"]), "left")
    values = []
    for name, (_, add) in totals.items():
        here, there = F.col(f"_own_{name}"), F.col(f"_carried_{name}")
        values.append(F.when(there.isNull(), here).otherwise(add(there, here)).alias(name))
    return joined.select(*(ranges[c] for c in ranges.columns), *values)


def numbered(df: DataFrame, order: list[str], name: str, keep: Materializer, group: list[str] | None = None) -> DataFrame:
    """``df`` with each row's rank from 0 in ``order``, within its ``group`` if there is one."""
    ranges = in_ranges(df, [*(group or []), *order], keep)
    ranked = running(ranges, [*(group or []), *order], {name: (F.count(F.lit(1)), plus)}, group)
    return ranked.withColumn(name, F.col(name) - 1).drop(RANGE)
