"""Data-quality reports: panel profiles, conflicting copies and export checks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demoscope.functions.values import INF, parse_number
from demoscope.operators.joins import attach_row
from demoscope.operators.reshape import year_columns
from demoscope.sources.tables import MEASURES, PANEL_RAW_MEASURES

# Plausible ranges of finite values: (lower, upper); None leaves a side open.
PLAUSIBLE = {"life_expectancy": (30.0, 85.0), "birth_rate": (5.0, 50.0),
             "death_rate": (3.0, 20.0), "population": (0.0, None)}


def _is_nan(c):
    return F.coalesce(F.isnan(F.col(c)), F.lit(False))


def _is_inf(c):
    return F.coalesce(F.abs(F.col(c)) == F.lit(INF), F.lit(False))


def _out_of_range(c: str, bounds: Mapping[str, tuple]) -> F.Column:
    if c not in bounds:
        return F.lit(False)
    lo, hi = bounds[c]
    finite = F.abs(F.col(c)) < F.lit(INF)
    out = F.lit(False)
    if lo is not None:
        out = out | (F.col(c) < lo)
    if hi is not None:
        out = out | (F.col(c) > hi)
    return F.coalesce(finite & out, F.lit(False))


def _count_if(cond: F.Column) -> F.Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")


def panel_validation(panel: DataFrame, measures: Sequence[str] = MEASURES,
                     bounds: Mapping[str, tuple] = PLAUSIBLE) -> DataFrame:
    """Per measure: rows, nulls, NaN, infinities, implausible finite values,
    and the number of repeated rows (rows minus distinct rows)."""
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for m in measures:
        aggs += [_count_if(F.col(m).isNull()).alias(f"{m}__null"),
                 _count_if(_is_nan(m)).alias(f"{m}__nan"),
                 _count_if(_is_inf(m)).alias(f"{m}__inf"),
                 _count_if(_out_of_range(m, bounds)).alias(f"{m}__range")]
    profile = panel.agg(*aggs)
    distinct_rows = panel.dropDuplicates().agg(F.count(F.lit(1)).alias("n_distinct"))
    per_column = F.explode(F.array(*[
        F.struct(F.lit(m).alias("column_name"), F.col(f"{m}__null").alias("n_null"),
                 F.col(f"{m}__nan").alias("n_nan"), F.col(f"{m}__inf").alias("n_infinite"),
                 F.col(f"{m}__range").alias("n_out_of_range")) for m in measures]))
    return (attach_row(profile, distinct_rows)
            .select("n_rows", (F.col("n_rows") - F.col("n_distinct")).alias("n_repeated_rows"),
                    per_column.alias("c"))
            .select("c.column_name", "n_rows", "c.n_null", "c.n_nan", "c.n_infinite",
                    "c.n_out_of_range", "n_repeated_rows"))


def nonfinite_rows(panel: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Rows with any null, NaN or infinite measure, for quarantine."""
    bad = F.lit(False)
    for m in measures:
        bad = bad | ~F.coalesce(F.abs(F.col(m)) < F.lit(INF), F.lit(False))
    return panel.where(bad)


def raw_panel_conflicts(raw: DataFrame, key: Sequence[str] = ("country_name", "year"),
                        compared: Sequence[str] = tuple(PANEL_RAW_MEASURES) + ("country_code",)
                        ) -> DataFrame:
    """Keys on more than one row, how many distinct rows they have and which
    columns differ.  NaN equals NaN and null equals null.

    Exact copies collapse first in a map-side aggregate, so a key repeated
    many times is reduced before the shuffle on the key.
    """
    key = list(key)
    cols = sorted(compared)
    copies = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_copies"))
    aggs = [F.sum("_copies").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct")]
    for c in cols:
        aggs += [F.min(c).alias(f"{c}__min"), F.max(c).alias(f"{c}__max"),
                 F.count(c).alias(f"{c}__n")]
    grouped = copies.groupBy(*key).agg(*aggs).where(F.col("n_rows") > 1)
    differs = []
    for c in cols:
        some_values = F.col(f"{c}__n") > 0
        some_nulls = F.col(f"{c}__n") < F.col("n_distinct")
        unequal = ~F.col(f"{c}__min").eqNullSafe(F.col(f"{c}__max"))
        differs.append(F.when(unequal | (some_values & some_nulls), F.lit(c)))
    return grouped.select(*key, "n_rows", "n_distinct",
                          (F.col("n_distinct") > 1).alias("conflicting"),
                          F.array_compact(F.array(*differs)).alias("differing_columns"))


def _cell_missing(c: str) -> F.Column:
    return F.col(c).isNull() | (F.col(c) == "..") | (F.col(c) == "")


def _cell_valid(c: str) -> F.Column:
    return parse_number(c).isNotNull()


def flag_export_rows(export: DataFrame, catalog: DataFrame) -> DataFrame:
    """The export with an array of the reasons that apply to each row.

    A cell is missing when null, '..' or empty; valid when a finite number;
    bad otherwise.
    """
    cells = year_columns(export, ["country_name", "series_name"])
    known = catalog.select(F.col("indicator").alias("series_name"),
                           F.lit(True).alias("_known")).distinct()
    keyed = export.where(F.col("country_name").isNotNull() & F.col("series_name").isNotNull())
    repeated = (keyed.groupBy("country_name", "series_name").agg(F.count(F.lit(1)).alias("_key_rows"))
                .where(F.col("_key_rows") > 1))
    null_key = F.col("country_name").isNull() | F.col("series_name").isNull()
    # Rows without a name match nothing; numbers of their own keep them from meeting in one task.
    flagged = (export.withColumn("_apart", F.when(null_key, F.monotonically_increasing_id() + 1).otherwise(0))
               .join(known, "series_name", "left")
               .join(repeated.withColumn("_apart", F.lit(0).cast("long")),
                     ["country_name", "series_name", "_apart"], "left"))
    any_bad = F.lit(False)
    all_missing = F.lit(True)
    for c in cells:
        any_bad = any_bad | (~_cell_missing(c) & ~_cell_valid(c))
        all_missing = all_missing & _cell_missing(c)
    reasons = F.array(
        F.when(null_key, F.lit("null_key")),
        F.when(F.col("series_name").isNotNull() & F.col("_known").isNull(),
               F.lit("unknown_series")),
        F.when(any_bad, F.lit("bad_value")),
        F.when(all_missing, F.lit("all_missing")),
        F.when(F.col("_key_rows").isNotNull(), F.lit("repeated_key")))
    return flagged.select(*export.columns, F.array_compact(reasons).alias("reasons"))


def export_problem_counts(flagged: DataFrame) -> DataFrame:
    """One row per (reason, country_name, series_name) with its row count."""
    return (flagged.select(F.explode("reasons").alias("reason"), "country_name", "series_name")
            .groupBy("reason", "country_name", "series_name")
            .agg(F.count(F.lit(1)).alias("n_rows")))


def series_coverage(export: DataFrame, years: Sequence[int]) -> DataFrame:
    """Per series and year: areas reporting a usable value, areas carrying the
    series and the share.  Every (series, year) pair appears."""
    keyed = export.where(F.col("country_name").isNotNull() & F.col("series_name").isNotNull())
    # One row per area with a flag per year; cells are never shuffled one by one.
    reports = keyed.groupBy("series_name", "country_name").agg(
        *[F.max(parse_number(f"yr{y}").isNotNull()).alias(f"yr{y}") for y in years])
    totals = reports.groupBy("series_name").agg(
        F.count(F.lit(1)).alias("n_carrying"), *[F.count_if(f"yr{y}").alias(f"yr{y}") for y in years])
    cells = [F.struct(F.lit(y).alias("year"), F.col(f"yr{y}").alias("n_areas")) for y in years]
    return (totals.select("series_name", "n_carrying", F.inline(F.array(*cells)))
            .select("series_name", "year", "n_areas", "n_carrying",
                    (F.col("n_areas") / F.col("n_carrying")).alias("share")))


def approx_series_reach(export: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Per series, a mergeable HLL sketch estimate of the areas with any usable value.

    The DataSketches HLL sketch keeps exact coupon lists while a set is small
    and switches to registers as it grows (relative error about 0.8 % at
    ``lg_config_k = 14``), so small and large series are both estimated well
    and per-task sketches merge without gathering the names.
    """
    cells = year_columns(export, ["country_name", "series_name"])
    keyed = export.where(F.col("country_name").isNotNull() & F.col("series_name").isNotNull())
    any_usable = F.lit(False)
    for c in cells:
        any_usable = any_usable | parse_number(c).isNotNull()
    sketches = keyed.groupBy("series_name").agg(
        F.hll_sketch_agg(F.when(any_usable, F.col("country_name")), lg_config_k).alias("s"))
    return sketches.select("series_name",
                           F.coalesce(F.hll_sketch_estimate("s"), F.lit(0)).cast("long")
                           .alias("n_areas_estimate"))
