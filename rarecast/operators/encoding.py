"""Fitted feature encoding: frequency-ordered string indexing, one-hot encoding and standard deviation scaling.

Free text can have as many distinct values as rows, so the vocabulary is a DataFrame rather than a Python object.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, desc, lit, sqrt, struct

from rarecast.functions.shapes import explode_records, alias_columns
from rarecast.functions.values import (
    finite_or_null,
    ratio_or_zero,
    sum_squared_deviations,
)
from rarecast.operators.cleaning import nullify_non_finite
from rarecast.operators.lookup import join_lookup, estimate_row_bytes
from rarecast.operators.ordering import add_row_positions
from rarecast.operators.profiling import value_counts
from rarecast.runtime import checkpoint, run_concurrently, create_small_dataframe
from rarecast.sources.sinks import read_output, write_table


class TextBlock(NamedTuple):
    """The size of one text column's vocabulary."""

    feature: str
    n_values: int
    n_bytes: int


class NumericSlot(NamedTuple):
    """The mean used to impute a numeric column, and the column's standard deviation after imputation."""

    feature: str
    mean: float | None
    std: float


_LAYOUT_SCHEMA = """
    blocks array<struct<feature string, n_values bigint, n_bytes bigint>>,
    numbers array<struct<feature string, mean double, std double>>"""


@dataclass(frozen=True)
class FeatureEncoder:
    """A fitted encoder that maps rows to the slots of a feature vector.

    Each text column has one indicator slot per value seen in training, ordered by descending count and then by code
    point. The numeric columns follow. ``vocabulary`` has ``feature``, ``category``, ``index`` and ``std`` columns.
    """

    vocabulary: DataFrame
    blocks: tuple[TextBlock, ...]
    numbers: tuple[NumericSlot, ...]

    @classmethod
    def fit(
        cls, df: DataFrame, text: Sequence[str], numeric: Sequence[str] = ()
    ) -> "FeatureEncoder":
        """Fit the vocabulary, means and sample standard deviations on ``df``."""
        frequency_order = [desc("n_rows"), "category"]
        ranked_df, (n_rows, numeric_slots) = run_concurrently(
            df.sparkSession,
            lambda: add_row_positions(
                value_counts(df, text), ["column_name"], frequency_order
            ),
            lambda: _fit_numeric_slots(df, numeric),
        )
        category_count = col("n_rows").cast("double")
        variance = ratio_or_zero(
            category_count * (n_rows - category_count), lit(n_rows * (n_rows - 1.0))
        )
        entry_cols = alias_columns(
            index=col("position").cast("int"), std=sqrt(variance)
        )
        vocabulary_df = checkpoint(
            ranked_df.select(
                col("column_name").alias("feature"), "category", *entry_cols
            )
        )
        vocabulary_sizes = (
            vocabulary_df.groupBy("feature")
            .agg(count("*"), F.sum(estimate_row_bytes(vocabulary_df)))
            .collect()
        )
        blocks = {row.feature: TextBlock(*row) for row in vocabulary_sizes}
        return cls(
            vocabulary_df,
            tuple(blocks.get(name, TextBlock(name, 0, 0)) for name in text),
            numeric_slots,
        )

    @property
    def width(self) -> int:
        """The number of slots in the feature vector."""
        return sum(block.n_values for block in self.blocks) + len(self.numbers)

    def index(self, df: DataFrame) -> DataFrame:
        """Add ``<column>_idx`` for each text column. Nulls and unseen categories get the first unused index."""
        index_cols = [
            coalesce(f"_index_{block.feature}", lit(block.n_values)).alias(
                f"{block.feature}_idx"
            )
            for block in self.blocks
        ]
        return self._with_entries(df).select(*df.columns, *index_cols)

    def encode(self, df: DataFrame, key_col: str, scaled: bool = True) -> DataFrame:
        """Return one row (``key_col``, ``slot``, ``feature``, ``category``, ``slot_value``) per non-zero slot.

        Nulls and unseen categories set no slot, and missing numeric values are imputed with the training mean.
        If ``scaled``, values are divided by the slot's standard deviation, without centring; zero-variance slots are 0.
        """

        def build_slot(
            slot_index: Column | int,
            feature: str,
            category: Column | None,
            value: Column,
            std: Column,
        ) -> dict:
            value = ratio_or_zero(value, std) if scaled else value
            return {
                "slot": slot_index,
                "feature": feature,
                "category": category,
                "slot_value": value,
            }

        slots, offset = [], 0
        for name, n_values, _ in self.blocks:
            slots.append(
                build_slot(
                    col(f"_index_{name}") + offset,
                    name,
                    col(name),
                    lit(1.0),
                    col(f"_std_{name}"),
                )
            )
            offset += n_values
        for slot_index, (name, mean, std) in enumerate(self.numbers, offset):
            imputed = coalesce(finite_or_null(col(name).cast("double")), lit(mean))
            slots.append(build_slot(slot_index, name, None, imputed, lit(std)))
        encoded_df = self._with_entries(df).select(key_col, explode_records(slots))
        return encoded_df.filter(col("slot").isNotNull() & (col("slot_value") != 0))

    def save(self, path: str) -> None:
        layout_df = create_small_dataframe(
            self.vocabulary.sparkSession, [(self.blocks, self.numbers)], _LAYOUT_SCHEMA
        )
        write_table(self.vocabulary, f"{path}/vocabulary")
        write_table(layout_df, f"{path}/layout")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FeatureEncoder":
        layout = read_output(spark, f"{path}/layout").first()
        return cls(
            read_output(spark, f"{path}/vocabulary"),
            tuple(TextBlock(*block) for block in layout.blocks),
            tuple(NumericSlot(*slot) for slot in layout.numbers),
        )

    def _with_entries(self, df: DataFrame) -> DataFrame:
        for name, _, n_bytes in self.blocks:
            entries_df = self.vocabulary.filter(col("feature") == name).drop("feature")
            df = join_lookup(
                df,
                entries_df.toDF(name, f"_index_{name}", f"_std_{name}"),
                [name],
                n_bytes,
            )
        return df


def _fit_numeric_slots(
    df: DataFrame, columns: Sequence[str]
) -> tuple[int, tuple[NumericSlot, ...]]:
    """Return the row count and fitted numeric slots. Mean-imputed values add nothing to the squared deviations."""
    moments = [struct(avg(name), sum_squared_deviations(col(name))) for name in columns]
    n_rows, *stats = nullify_non_finite(df).agg(count("*"), *moments).first()
    return n_rows, tuple(
        NumericSlot(name, mean, math.sqrt(sum_sq / (n_rows - 1)) if sum_sq else 0.0)
        for name, (mean, sum_sq) in zip(columns, stats)
    )
