"""Consecutive positions of sorted values, computed across tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demoscope.session import checkpoint_dir

_PART_SHIFT = 33


def sorted_positions(values: DataFrame, column: str, out: str = "position") -> DataFrame:
    """Distinct values of ``column`` with their 0-based position in binary order.

    A range-partitioned sort spreads the values over many tasks; each task
    numbers its own rows, and only one count per task is combined into
    offsets.  The numbered table is checkpointed so the numbers survive a
    lost executor unchanged.
    """
    checkpoint_dir(values.sparkSession)
    ordered = (values.select(column).where(F.col(column).isNotNull()).distinct()
               .orderBy(column).withColumn("_id", F.monotonically_increasing_id())
               .checkpoint())
    part = F.shiftright(F.col("_id"), _PART_SHIFT)
    counts = ordered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0))
                            .alias("_off"))
    return (ordered.withColumn("_part", part)
            .join(F.broadcast(offsets), "_part")
            .select(column, (F.col("_off") + F.col("_id")
                             - F.shiftleft(F.col("_part"), _PART_SHIFT)).alias(out)))
