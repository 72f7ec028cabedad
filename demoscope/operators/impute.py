"""Gap filling of panel measures.

``impute_simple`` interpolates within each area's own series, with a
continent-year mean as the last resort.  ``impute_iterative`` regresses each
measure on all others; only small moment matrices reach the driver.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demoscope.functions.values import usable
from demoscope.operators.partial_sums import array_sums
from demoscope.session import checkpoint_dir
from demoscope.sources.tables import MEASURES


def _before():
    return Window.partitionBy("country").orderBy("year").rowsBetween(
        Window.unboundedPreceding, -1)


def _after():
    return Window.partitionBy("country").orderBy("year").rowsBetween(
        1, Window.unboundedFollowing)


def impute_simple(panel: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Fill each non-finite measure by straight-line interpolation in year
    between the area's nearest finite values, by the nearest value at the
    ends, and by the continent-year mean when the area has none."""
    base = panel.select("country", "code", "continent", "year",
                        *[usable(m).alias(m) for m in measures])
    fallback = base.groupBy("continent", "year").agg(
        *[F.avg(m).alias(f"{m}__cy") for m in measures]).where(F.col("continent").isNotNull())
    parts = []
    for m in measures:
        have_year = F.when(F.col(m).isNotNull(), F.col("year"))
        prev_v = F.last(m, ignorenulls=True).over(_before())
        prev_y = F.last(have_year, ignorenulls=True).over(_before())
        next_v = F.first(m, ignorenulls=True).over(_after())
        next_y = F.first(have_year, ignorenulls=True).over(_after())
        parts += [prev_v.alias(f"{m}__pv"), prev_y.alias(f"{m}__py"),
                  next_v.alias(f"{m}__nv"), next_y.alias(f"{m}__ny")]
    # One row per continent and year, however many areas there are.
    framed = base.select("*", *parts).join(F.broadcast(fallback), ["continent", "year"], "left")
    filled, replaced = [], []
    for m in measures:
        pv, py, nv, ny = (F.col(f"{m}__{s}") for s in ("pv", "py", "nv", "ny"))
        line = pv + (nv - pv) * (F.col("year") - py) / (ny - py)
        value = (F.when(F.col(m).isNotNull(), F.col(m))
                 .when(pv.isNotNull() & nv.isNotNull(), line)
                 .otherwise(F.coalesce(pv, nv, F.col(f"{m}__cy"))))
        filled.append(value.alias(m))
        replaced.append(F.when(F.col(m).isNull() & value.isNotNull(), 1).otherwise(0))
    count = replaced[0]
    for r in replaced[1:]:
        count = count + r
    return framed.select("country", "code", "continent", "year", *filled,
                         count.cast("int").alias("imputed_count"))


def model_panel(areas: DataFrame) -> DataFrame:
    """One gap-filled row per standardised area and year of ``areas``.

    Copies and revisions of an area-year give its smallest usable values; an
    area keeps its first code in binary order.  Absent years stay absent.
    """
    rows = areas.groupBy("standard_name", "continent", "year").agg(
        *[F.min(usable(m)).alias(m) for m in MEASURES])
    codes = areas.groupBy("standard_name").agg(F.min("country_code").alias("code"))
    return impute_simple(rows.join(codes, "standard_name")
                         .withColumnRenamed("standard_name", "country"))


def _solve_ridge(gram: np.ndarray, rhs: np.ndarray, lam: float) -> np.ndarray:
    a = gram + lam * np.eye(gram.shape[0])
    return np.linalg.lstsq(a, rhs, rcond=None)[0]


# Positive measures, regressed as logarithms so that filled-in values stay positive.
POSITIVE = ("population", "net_income", "gdp_per_capita", "birth_rate", "death_rate",
            "exports_pct", "life_expectancy")


def impute_iterative(panel: DataFrame, measures: Sequence[str] = MEASURES,
                     rounds: int = 3, ridge: float = 1e-6) -> DataFrame:
    """Fill gaps by regressions of each measure on the others, in a few rounds.

    Missing cells start at their column mean.  In every round each measure
    is regressed, on standardised values, on all other measures over the
    rows where it was observed; its missing cells take the prediction.  One
    pass sums the cross-products of all regressions of a round; the table is
    checkpointed after every round to keep the plan short.
    Measures that are positive by nature are regressed as logarithms;
    observed values always stay as they are.
    """
    measures = list(measures)
    checkpoint_dir(panel.sparkSession)
    base = panel.select("country", "code", "continent", "year",
                        *[usable(m).alias(f"{m}__given") for m in measures],
                        *[(F.when(usable(m) > 0, F.log(usable(m))) if m in POSITIVE else usable(m))
                          .alias(m) for m in measures])
    flags = {m: f"{m}__obs" for m in measures}
    stats = base.agg(*[F.avg(m).alias(f"{m}__mean") for m in measures],
                     *[F.stddev_pop(m).alias(f"{m}__sd") for m in measures]).collect()[0]
    mean = {m: stats[f"{m}__mean"] if stats[f"{m}__mean"] is not None else 0.0
            for m in measures}
    sd = {m: stats[f"{m}__sd"] if stats[f"{m}__sd"] else 1.0 for m in measures}
    cur = base.select("country", "code", "continent", "year", *[f"{m}__given" for m in measures],
                      *[F.col(m).isNotNull().alias(flags[m]) for m in measures],
                      *[((F.coalesce(F.col(m), F.lit(mean[m])) - mean[m]) / sd[m]).alias(m)
                        for m in measures])

    def products(batch: pd.DataFrame) -> dict[str, np.ndarray]:
        values = np.column_stack([np.ones(len(batch)), batch[measures].to_numpy(dtype=float)])
        observed = {m: values[batch[flags[m]].to_numpy(dtype=bool)] for m in measures}
        return {m: own.T @ own for m, own in observed.items()}

    size = len(measures) + 1
    for _ in range(rounds):
        sums = {m: np.zeros(size * size) for m in measures}
        for name, position, total in array_sums(cur.select(*measures, *flags.values()), products).collect():
            sums[name][position] = total
        filled = {}
        for at, m in enumerate(measures, 1):
            gram, others = sums[m].reshape(size, size), [i for i in range(size) if i != at]
            beta = _solve_ridge(gram[np.ix_(others, others)], gram[others, at], ridge)
            columns = [F.lit(1.0), *[F.col(o) for o in measures if o != m]]
            predicted = reduce(operator.add, [F.lit(float(b)) * c for b, c in zip(beta, columns)])
            filled[m] = F.when(F.col(flags[m]), F.col(m)).otherwise(predicted)
        # All predictions of a round start from the same values.
        cur = cur.withColumns(filled).checkpoint()
    values = {m: F.col(m) * sd[m] + mean[m] for m in measures}
    restored = [F.coalesce(F.col(f"{m}__given"), F.exp(v) if m in POSITIVE else v).alias(m)
                for m, v in values.items()]
    count = sum((F.when(F.col(f"{m}__given").isNull(), 1).otherwise(0) for m in measures), F.lit(0))
    return cur.select("country", "code", "continent", "year", *restored,
                      count.cast("int").alias("imputed_count"))
