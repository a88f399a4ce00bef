"""Save and load models that consist of numeric arrays."""

from dataclasses import fields
from typing import Self

import numpy as np
from pyspark.sql import SparkSession

from rarecast.runtime import create_small_dataframe
from rarecast.sources.sinks import read_output, write_table

_SCHEMA = (
    "model string, name string, dtype string, shape array<int>, values array<double>"
)


class Stored:
    """Mixin that persists a dataclass of numeric scalars and arrays as a Parquet table with one row per field."""

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to ``path``, overwriting any existing model."""
        arrays = {
            field.name: np.asarray(getattr(self, field.name)) for field in fields(self)
        }
        rows = [
            (
                type(self).__name__,
                name,
                array.dtype.name,
                array.shape,
                array.ravel().astype(float),
            )
            for name, array in arrays.items()
        ]
        write_table(create_small_dataframe(spark, rows, _SCHEMA), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        rows = read_output(spark, path, _SCHEMA).collect()
        if {row.model for row in rows} != {cls.__name__}:
            raise ValueError(f"{path} does not hold a {cls.__name__}.")
        return cls(
            **{
                row.name: np.array(row.values).astype(row.dtype).reshape(row.shape)[()]
                for row in rows
            }
        )
