"""Running sums within groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sum_before(df: DataFrame, group: str, order: str, ties: list[Column], value: str,
               out: str) -> DataFrame:
    """Add the sum of ``value`` over the rows of the same group that come earlier.

    ``order`` names a non-negative long that is spread evenly, such as a
    hash without its sign.  Its top bits cut every group into buckets, a few
    for each shuffle partition, that are summed apart, so no task holds a
    whole group; bucket totals then shift the sums of later buckets.  ``group`` must not be null.
    """
    bits = (4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))).bit_length()
    cut = df.withColumn("_bucket", F.shiftright(F.col(order), 63 - bits))
    earlier = Window.partitionBy(group).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    shifts = (cut.groupBy(group, "_bucket").agg(F.sum(value).alias("_sum"))
              .select(group, "_bucket",
                      F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_shift")))
    inside = Window.partitionBy(group, "_bucket").orderBy(order, *ties).rowsBetween(
        Window.unboundedPreceding, -1)
    return (cut.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
            .join(shifts, [group, "_bucket"])
            .withColumn(out, F.col("_inside") + F.col("_shift"))
            .drop("_bucket", "_inside", "_shift"))
