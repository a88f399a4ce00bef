"""Data cleaning and feature engineering queries for patient records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from rarecast.functions.values import finite_or_null
from rarecast.jobs import features
from rarecast.models import matrix
from rarecast.operators import cleaning
from rarecast.operators.encoding import FeatureEncoder
from rarecast.operators.profiling import describe_numeric
from rarecast.operators.stacking import union_with_source
from rarecast.plans import inputs
from rarecast.runtime import resolve_output_dir
from rarecast.schema import IMPUTED_INPUT, INPUT_FIELDS, INPUTS, KEY, TEXT_INPUTS


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the patients with no missing attributes."""
    return inputs.read_complete_patients(spark, data_dir)


def impute_bmi_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing BMI values in patients and screenings with the mean patient BMI."""
    patients = inputs.read_patients(spark, data_dir)
    screenings = inputs.read_screenings(spark, data_dir)
    mean = cleaning.column_mean(patients, IMPUTED_INPUT)
    combined = union_with_source(
        "source", {"patients": patients, "screenings": screenings}
    )
    flagged = combined.withColumn(
        "was_filled",
        finite_or_null(col(IMPUTED_INPUT)).isNull() & lit(mean is not None),
    )
    return cleaning.fill_missing(flagged, IMPUTED_INPUT, mean).select(
        "source", KEY, IMPUTED_INPUT, "was_filled"
    )


def recode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each patient's categorical features as fixed integer codes."""
    return cleaning.encode_categories(
        inputs.read_patients(spark, data_dir), INPUT_FIELDS
    ).select(KEY, *TEXT_INPUTS)


def minmax_study_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the study's feature matrix from in-domain patients, with all ten features encoded and scaled to [0, 1]."""
    trainable_patients = matrix.trainable(inputs.read_patients(spark, data_dir))
    return matrix.MinMaxScaling.fit(trainable_patients).scale(trainable_patients)


def describe_study_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics of the scaled features to show where outliers compress a feature's useful range."""
    return describe_numeric(minmax_study_matrix(spark, data_dir), INPUTS)


def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index each screening's categorical features by category frequency among the patients."""
    encoder = FeatureEncoder.fit(inputs.read_patients(spark, data_dir), TEXT_INPUTS)
    return encoder.index(
        inputs.read_screenings(spark, data_dir).select(KEY, *TEXT_INPUTS)
    ).drop(*TEXT_INPUTS)


def one_hot_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build each screening's sparse feature vector: one-hot encoded categories, then unscaled numeric features."""
    patients = inputs.read_patients(spark, data_dir)
    screenings = inputs.read_screenings(spark, data_dir)
    return features.assemble_features(
        patients, screenings, resolve_output_dir(spark, output, "features")
    )


def standard_scaled_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build each screening's sparse feature vector with the full boosted-tree preprocessing pipeline."""
    patients = inputs.read_patients(spark, data_dir)
    screenings = inputs.read_screenings(spark, data_dir)
    scaled_features = features.standardise_features(
        patients, screenings, resolve_output_dir(spark, output, "features")
    )
    return scaled_features.select(KEY, "slot", "slot_value")
