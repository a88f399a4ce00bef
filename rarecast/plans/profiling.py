"""Column-level profiling queries for the patient data."""

from pyspark.sql import DataFrame, SparkSession

from rarecast.jobs.ingest import AS_DELIVERIES
from rarecast.jobs.profiling import profile_study
from rarecast.operators import distributions, profiling
from rarecast.operators.cleaning import filter_labelled
from rarecast.plans import inputs
from rarecast.runtime import resolve_output_dir
from rarecast.schema import (
    ATTRIBUTES,
    DISCRETE_ATTRIBUTES,
    KEY,
    LABEL,
    CONTINUOUS_INPUTS,
    NUMERIC_ATTRIBUTES,
    TEXT_INPUTS,
)


def study_profile_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Profile the delivered records before and after dropping incomplete ones, and write the chart tables."""
    source = inputs.restore_delivery_files(spark, data_dir)
    return profile_study(
        spark, source, resolve_output_dir(spark, output, "profile"), AS_DELIVERIES
    )


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data type and missing value count of each attribute."""
    return profiling.profile_missing_values(
        inputs.read_patients(spark, data_dir), ATTRIBUTES
    )


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics of the numeric attributes."""
    return profiling.describe_numeric(
        inputs.read_patients(spark, data_dir), NUMERIC_ATTRIBUTES
    )


def describe_numeric_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles and distinct counts of the continuous features per class, using single-pass sketches."""
    return profiling.sketch_numeric(
        inputs.read_labelled_patients(spark, data_dir), CONTINUOUS_INPUTS, [LABEL]
    )


def describe_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, distinct count and mode of each categorical feature."""
    return profiling.describe_categorical(
        inputs.read_patients(spark, data_dir), TEXT_INPUTS
    )


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute value frequencies of the categorical, binary and label columns over complete patient records."""
    return profiling.value_proportions(
        inputs.read_complete_patients(spark, data_dir), DISCRETE_ATTRIBUTES
    )


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class counts, class percentages and the imbalance ratio."""
    return profiling.class_balance(inputs.read_patients(spark, data_dir), LABEL)


def distinct_values_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a draft codebook that indexes the categories in complete patient records by first appearance."""
    return profiling.first_seen_values(
        inputs.read_complete_patients(spark, data_dir), TEXT_INPUTS, KEY
    )


def density_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute stacked density curves of each continuous feature for the two classes."""
    labelled = filter_labelled(inputs.read_complete_patients(spark, data_dir), LABEL)
    return distributions.density_by_class(labelled, CONTINUOUS_INPUTS, LABEL)


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts of each continuous feature over complete patient records."""
    return distributions.box_stats(
        inputs.read_complete_patients(spark, data_dir), CONTINUOUS_INPUTS
    )


def feature_bins_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class histograms of each continuous feature, with ten equal-width bins."""
    labelled = filter_labelled(inputs.read_complete_patients(spark, data_dir), LABEL)
    return distributions.histogram_by_class(labelled, CONTINUOUS_INPUTS, LABEL)
