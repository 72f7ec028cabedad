"""Sums of arrays that each task computes over its own rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def array_sums(rows: DataFrame, of_batch: Callable[[pd.DataFrame], dict[str, np.ndarray]]) -> DataFrame:
    """Totals of the arrays that ``of_batch`` returns by name: ``name``, ``position``, ``total``.

    A task adds up its batches and hands on one array per name, so what is
    shuffled depends on the number of tasks and not on the number of rows.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for name, values in of_batch(batch).items():
                totals[name] = totals[name] + values if name in totals else values
        yield pd.DataFrame({"name": list(totals), "sums": [values.ravel().tolist() for values in totals.values()]})

    return (rows.mapInPandas(run, "name string, sums array<double>")
            .select("name", F.posexplode("sums").alias("position", "value"))
            .groupBy("name", "position").agg(F.sum("value").alias("total")))
