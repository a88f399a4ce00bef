"""Export predictions and feature importances as CSV files for analysts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rarecast.models import importance
from rarecast.operators.cleaning import nullify_non_finite
from rarecast.runtime import run_concurrently
from rarecast.schema import LABEL, NUMERIC_INPUTS
from rarecast.sources.sinks import resolve_current_version, write_csv


def export_predictions(
    scored_df: DataFrame, output: str, leading_cols: Sequence[str] = ()
) -> DataFrame:
    """Write ``predictions`` (with numeric features) and ``outcomes`` (without), and return ``predictions`` as read back.

    ``scored_df`` must have a ``risk`` column, exported as ``probability``. ``leading_cols`` come first in ``predictions``.
    """
    export_df = nullify_non_finite(
        scored_df.withColumn("probability", scored_df["risk"])
    )
    predictions_df = export_df.select(
        *leading_cols, *NUMERIC_INPUTS, "prediction", "probability", LABEL
    )
    written_df, _ = run_concurrently(
        scored_df.sparkSession,
        lambda: write_csv(predictions_df, f"{output}/predictions"),
        lambda: write_csv(
            export_df.select(LABEL, "prediction", "probability"), f"{output}/outcomes"
        ),
    )
    return written_df


def export_importances(model_df: DataFrame, output: str) -> None:
    """Write ``importances`` (Feature, Importance) for a single-row model table, in descending order."""
    ranked_df = importance.ranked(importance.input_importances(model_df))
    write_csv(
        ranked_df.select("feature", "importance").toDF("Feature", "Importance"),
        f"{output}/importances",
    )


def rank_importances(spark: SparkSession, output: str) -> DataFrame:
    """Read ``importances`` from ``output``, write ``importance_ranking`` to the same directory and return it."""
    path = resolve_current_version(spark, f"{output}/importances")
    importances_df = spark.read.csv(
        path, "feature string, importance double", header=True, mode="FAILFAST"
    )
    return write_csv(importance.ranked(importances_df), f"{output}/importance_ranking")
