"""Model features from an area-year panel: splits, frames, scaling, encoding, windows.

Statistics that a model learns (means, deviations, vocabularies, ranges)
come from training years only and are then applied to every year.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demoscope.functions.values import usable
from demoscope.operators.joins import attach_row
from demoscope.operators.ranking import sorted_positions
from demoscope.sources.tables import AREA_PANEL_SCHEMA

PANEL_COLUMNS = [f.name for f in AREA_PANEL_SCHEMA.fields]
INDICATORS = ["net_income", "birth_rate", "death_rate", "exports_pct", "gdp_per_capita",
              "life_expectancy", "growth_pct"]
MODEL_FEATURES = ["year"] + INDICATORS



def by_area():
    return Window.partitionBy("country")


def by_area_year():
    return Window.partitionBy("country").orderBy("year")


def temporal_split(panel: DataFrame, cutoff: int = 2016, last: int = 2023) -> DataFrame:
    y = F.col("year")
    split = (F.when(y < cutoff, "train").when(y <= last, "test").otherwise("none"))
    return panel.select("country", "year", split.alias("split"))


def min_history(panel: DataFrame, cutoff: int = 2016, k: int = 10) -> DataFrame:
    train = F.when(F.col("year") < cutoff, usable("population"))
    return (panel.groupBy("country").agg(F.count(train).alias("n_train"))
            .where(F.col("n_train") >= k))


def last_observation(panel: DataFrame, entity: str = "country",
                     time: str = "year") -> DataFrame:
    """Each entity's row with the largest time, every column as stored."""
    cols = [c for c in panel.columns]
    latest = panel.groupBy(entity).agg(F.max_by(F.struct(*cols), F.col(time)).alias("_r"))
    return latest.select("_r.*")


def future_frame_last(panel: DataFrame, end: int = 2050) -> DataFrame:
    """Each area's last row repeated for the years after it through ``end``."""
    last = last_observation(panel)
    years = F.explode(F.sequence(F.col("year") + 1, F.lit(end))).alias("year")
    others = [c for c in panel.columns if c != "year"]
    return (last.where(F.col("year") < end).select(*others, years)
            .select(*panel.columns))


def future_frame_mean(panel: DataFrame, cutoff: int = 2000, first: int = 2023,
                      last: int = 2032, features: Sequence[str] = INDICATORS) -> DataFrame:
    """One scenario row per future year, each feature at its test-period mean."""
    means = panel.where(F.col("year") >= cutoff).agg(
        *[F.avg(usable(c)).alias(c) for c in features])
    return means.select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("year"),
                        *features)


def _slot(position: str):
    """Position 0 is the dropped first level; others keep their position."""
    return F.when(F.col(position) > 0, F.col(position)).cast("int")


def one_hot_encode(panel: DataFrame, cutoff: int = 2016) -> DataFrame:
    """Dummy positions of area and continent from a training vocabulary.

    Levels are sorted in binary order and the first is dropped, so a slot is
    the 1-based position among the remaining levels.  The dropped level, an
    unseen level and a null continent get a null slot: all dummies 0.
    """
    train = panel.where(F.col("year") < cutoff)
    countries = sorted_positions(train, "country", "country_slot")
    continents = sorted_positions(train, "continent", "continent_slot")
    n_country = countries.agg(F.count(F.lit(1)).alias("n")).select(
        F.greatest(F.col("n") - 1, F.lit(0)).cast("int").alias("n_country_slots"))
    n_continent = continents.agg(F.count(F.lit(1)).alias("n")).select(
        F.greatest(F.col("n") - 1, F.lit(0)).cast("int").alias("n_continent_slots"))
    sizes = attach_row(n_country, n_continent)
    encoded = attach_row(panel.select("country", "year", "continent")
                         .join(countries, "country", "left")
                         .join(F.broadcast(continents), "continent", "left"), sizes)
    return (encoded.select("country", "year", _slot("country_slot").alias("country_slot"),
                    _slot("continent_slot").alias("continent_slot"),
                    "n_country_slots", "n_continent_slots"))


def training_moments(panel: DataFrame, features: Sequence[str], cutoff: int,
                     time: str = "year") -> DataFrame:
    """One row: mean and population deviation of each feature before ``cutoff``.

    A missing mean becomes 0 and a zero or missing deviation 1.
    """
    train = panel.where(F.col(time) < cutoff)
    aggs = []
    for c in features:
        v = usable(F.col(c).cast("double"))
        aggs.append(F.coalesce(F.avg(v), F.lit(0.0)).alias(f"{c}__mean"))
        sd = F.stddev_pop(v)
        aggs.append(F.when(sd.isNull() | (sd == 0), F.lit(1.0)).otherwise(sd)
                    .alias(f"{c}__sd"))
    return train.agg(*aggs)


def standard_scale(panel: DataFrame, cutoff: int = 2016,
                   features: Sequence[str] = MODEL_FEATURES) -> DataFrame:
    moments = training_moments(panel, features, cutoff)
    z = [((usable(F.col(c).cast("double")) - F.col(f"{c}__mean")) / F.col(f"{c}__sd"))
         .alias(f"{c}_z") for c in features]
    return attach_row(panel, moments).select("country", "year", *z)


def minmax_scale(panel: DataFrame, cutoff: int = 2015) -> DataFrame:
    """Each area's population scaled by the range of its training years."""
    p = usable("population")
    train_p = F.when(F.col("year") < cutoff, p)
    rows = panel.select("country", "year", p.alias("population"),
                        F.min(train_p).over(by_area()).alias("lo"),
                        F.max(train_p).over(by_area()).alias("hi"))
    span = F.col("hi") - F.col("lo")
    scaled = F.when(F.col("population").isNull() | F.col("lo").isNull(), F.lit(None)) \
        .when(span == 0, F.lit(0.0)).otherwise((F.col("population") - F.col("lo")) / span)
    return rows.withColumn("scaled", scaled.cast("double"))


def minmax_unscale(scaled: DataFrame, column: str = "scaled", out: str = "restored") -> DataFrame:
    """Return scaled values to original units with their lo and hi."""
    return scaled.withColumn(out, F.col("lo") + F.col(column) * (F.col("hi") - F.col("lo")))


def series_windows(panel: DataFrame, w: int = 5, cutoff: int = 2015) -> DataFrame:
    """Previous ``w`` usable populations (by position) and the next, per area."""
    rows = (panel.select("country", "year", usable("population").alias("p"))
            .where(F.col("p").isNotNull()))
    lags = [F.lag("p", i).over(by_area_year()) for i in range(w, 0, -1)]
    samples = rows.select("country", "year", "p", F.array(*lags).alias("inputs"),
                          F.row_number().over(by_area_year()).alias("pos"))
    return (samples.where(F.col("pos") > w)
            .select("country", F.col("year").alias("target_year"), "inputs",
                    F.col("p").alias("target"),
                    F.when(F.col("year") < cutoff, "train").otherwise("test").alias("split")))


def complete_rows(panel: DataFrame, features: Sequence[str] = MODEL_FEATURES,
                  target: str = "population") -> DataFrame:
    """Rows where the target and every feature are finite."""
    cond = usable(target).isNotNull()
    for c in features:
        cond = cond & usable(F.col(c).cast("double")).isNotNull()
    return panel.where(cond)


def panel_windows(panel: DataFrame, w: int = 3, cutoff: int = 2016,
                  features: Sequence[str] = MODEL_FEATURES) -> DataFrame:
    """Feature rows of ``w`` consecutive complete rows, then the next population."""
    rows = complete_rows(panel, features).select(
        "country", "year", F.col("population").alias("p"),
        F.array(*[F.col(c).cast("double") for c in features]).alias("f"))
    lags = [F.lag("f", i).over(by_area_year()) for i in range(w, 0, -1)]
    samples = rows.select("country", "year", "p", F.array(*lags).alias("inputs"),
                          F.row_number().over(by_area_year()).alias("pos"))
    return (samples.where(F.col("pos") > w)
            .select("country", F.col("year").alias("target_year"), "inputs",
                    F.col("p").alias("target"),
                    F.when(F.col("year") < cutoff, "train").otherwise("test").alias("split")))


def seed_window(panel: DataFrame, k: int = 5) -> DataFrame:
    """The last ``k`` usable populations of each area, oldest first."""
    rows = (panel.select("country", "year", usable("population").alias("p"))
            .where(F.col("p").isNotNull()))
    latest_first = Window.partitionBy("country").orderBy(F.col("year").desc())
    tail = rows.withColumn("rn", F.row_number().over(latest_first)).where(F.col("rn") <= k)
    packed = tail.groupBy("country").agg(
        F.sort_array(F.collect_list(F.struct("year", "p"))).alias("s"))
    return packed.select("country", F.col("s.year").alias("years"),
                         F.col("s.p").alias("values"))


def validation_tail(panel: DataFrame, cutoff: int = 2000, fraction: float = 0.2) -> DataFrame:
    """Each area's latest ``fraction`` of training rows is held out."""
    rows = panel.where(F.col("year") < cutoff).select("country", "year")
    n = F.count(F.lit(1)).over(by_area())
    keep = F.floor(F.lit(1.0 - fraction) * n)
    return rows.select("country", "year",
                       F.when(F.row_number().over(by_area_year()) <= keep, "fit")
                       .otherwise("validation").alias("role"))
