"""Queries that explain the current model and its scores."""

from pyspark.sql import DataFrame, SparkSession

from rarecast.jobs import exports
from rarecast.models import shapley, surrogate
from rarecast.models.boosted import get_latest_models
from rarecast.operators.cleaning import filter_in_domain
from rarecast.plans import inputs
from rarecast.runtime import resolve_output_dir, repartition_if_small
from rarecast.schema import GENDER, KEY
from rarecast.sources.tables import read_table


def importance_report_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the current model's feature importances, then read them back and rank them."""
    output = resolve_output_dir(spark, output, "importance")
    exports.export_importances(
        get_latest_models(read_table(spark, data_dir, "saved_models")), output
    )
    return exports.rank_importances(spark, output)


def shapley_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's Shapley contribution to each screening's margin."""
    contributions = shapley.compute_contributions(
        inputs.load_current_model(spark, data_dir),
        repartition_if_small(inputs.read_screenings(spark, data_dir)),
    )
    return contributions.select(KEY, "feature", "contribution", "base_margin")


def shapley_summary_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each feature's Shapley contributions by gender."""
    screenings = repartition_if_small(
        filter_in_domain(inputs.read_screenings(spark, data_dir), [GENDER])
    )
    return shapley.summarize_contributions(
        shapley.compute_contributions(
            inputs.load_current_model(spark, data_dir), screenings
        ),
        GENDER.name,
    )


def local_surrogate_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain each screening's risk with a local linear surrogate model, using the patients as background data."""
    screenings = repartition_if_small(inputs.read_screenings(spark, data_dir))
    background_df = inputs.read_patients(spark, data_dir)
    return surrogate.explain_predictions(
        inputs.load_current_model(spark, data_dir), screenings, background_df
    )
