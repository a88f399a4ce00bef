"""Calibrate a model's predicted risks to observed rates with isotonic regression."""

from dataclasses import dataclass

import numpy as np
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, get, when

from rarecast.functions.bins import count_edges_below
from rarecast.functions.risk import RANKING_DECIMALS
from rarecast.functions.shapes import nested_literal, alias_columns
from rarecast.models.storage import Stored
from rarecast.operators.cleaning import filter_labelled
from rarecast.runtime import checkpoint


@dataclass(frozen=True)
class Calibration(Stored):
    """An increasing step function over one model's risks: step i starts at ``starts[i]`` with value ``rates[i]``."""

    model_version: int
    starts: np.ndarray
    rates: np.ndarray

    @classmethod
    def fit(cls, scored_df: DataFrame, label: str, model_version: int) -> "Calibration":
        """Fit on labelled rows with a non-null ``risk``. Spark ML pools within risk ranges, then across them."""
        grouped = filter_labelled(scored_df, label).groupBy(
            F.round("risk", RANKING_DECIMALS).alias("features")
        )
        rates_df = checkpoint(
            grouped.agg(*alias_columns(label=avg(label), n=count("*")))
        ).dropna()
        if rates_df.isEmpty():
            return cls(model_version, np.zeros(0), np.zeros(0))
        model = IsotonicRegression(weightCol="n").fit(rates_df)
        rates, first_idx = np.unique(
            np.maximum.accumulate(model.predictions.toArray()).clip(0, 1),
            return_index=True,
        )
        return cls(model_version, model.boundaries.toArray()[first_idx], rates)

    def apply(self, risk: Column) -> Column:
        """Return the calibrated rate for ``risk``, or null if the fit had no data. Risks below all steps use the first."""
        step_idx = count_edges_below(
            F.round(risk, RANKING_DECIMALS), np.nextafter(self.starts[1:], -np.inf)
        )
        return when(
            risk.isNotNull(),
            get(nested_literal(self.rates.tolist(), "array<double>"), step_idx),
        )
