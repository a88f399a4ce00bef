"""The study's feature matrix: ten features with categories encoded, min-max scaled to [0, 1] on the training data."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit

from rarecast.functions.values import category_code
from rarecast.models.storage import Stored
from rarecast.operators.cleaning import filter_in_domain
from rarecast.schema import ATTRIBUTE_FIELDS, INPUT_FIELDS, INPUTS, LABEL


def trainable(patients_df: DataFrame) -> DataFrame:
    """Filter to patients whose features and label are all within their valid domains."""
    return filter_in_domain(patients_df, ATTRIBUTE_FIELDS)


def scorable(df: DataFrame) -> DataFrame:
    """Filter to rows whose features are all within their valid domains, regardless of the label."""
    return filter_in_domain(df, INPUT_FIELDS)


def _encode_inputs() -> list[Column]:
    return [
        category_code(field) if field.is_text else col(field.name)
        for field in INPUT_FIELDS
    ]


@dataclass(frozen=True)
class MinMaxScaling(Stored):
    """The minimum and maximum of each encoded feature in the training data."""

    low: np.ndarray
    high: np.ndarray

    @classmethod
    def fit(cls, df: DataFrame) -> "MinMaxScaling":
        bounds = df.agg(
            *[array(F.min(value), F.max(value)) for value in _encode_inputs()]
        ).first()
        return cls(*np.nan_to_num(np.array(bounds, float)).T)

    def scale(self, df: DataFrame) -> DataFrame:
        """Replace the features with their scaled values. Constant features become 0, and values are not clipped."""
        return df.withColumns(dict(zip(INPUTS, self._scaled_inputs())))

    def examples(self, df: DataFrame) -> DataFrame:
        """Add the scaled ``features`` array, plus ``label`` if ``df`` has the label column."""
        label_cols = {"label": col(LABEL)} if LABEL in df.columns else {}
        return df.withColumns({"features": array(*self._scaled_inputs()), **label_cols})

    def _scaled_inputs(self) -> list[Column]:
        return [
            (value - low) / (high - low) if high > low else lit(0.0)
            for value, low, high in zip(
                _encode_inputs(), self.low.tolist(), self.high.tolist()
            )
        ]


def build_training_examples(patients_df: DataFrame) -> tuple[MinMaxScaling, DataFrame]:
    """Fit a scaler on the trainable patients and return it with their scaled examples."""
    train_df = trainable(patients_df)
    scaler = MinMaxScaling.fit(train_df)
    return scaler, scaler.examples(train_df)
