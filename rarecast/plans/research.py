"""Queries that measure associations between the features and the outcome."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col

from rarecast.models import logistic, matrix
from rarecast.operators import association
from rarecast.operators.cleaning import nullify_out_of_domain, encode_categories
from rarecast.operators.curves import roc_auc
from rarecast.operators.profiling import unpivot_numeric
from rarecast.operators.stacking import add_missing_keys
from rarecast.plans import inputs
from rarecast.schema import (
    ATTRIBUTES,
    GROUPING_FIELDS,
    INPUT_FIELDS,
    LABEL,
    CONTINUOUS_INPUTS,
    NUMERIC_INPUTS,
)

# The risk factors under study. "never smoked" is the reference category for smoking status.
NUMERIC_FACTORS = ("age", "hypertension", "avg_glucose_level", "bmi")
SMOKING_FACTORS = ("formerly smoked", "smokes", "Unknown")


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the encoded features and the label over in-domain patients."""
    encoded = encode_categories(
        matrix.trainable(inputs.read_patients(spark, data_dir)), INPUT_FIELDS
    )
    return association.correlation_matrix(encoded, ATTRIBUTES)


def outcome_by_subgroup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the outcome rate and relative risk for each value of the categorical and binary features."""
    return association.outcome_by_subgroup(
        inputs.read_labelled_patients(spark, data_dir), GROUPING_FIELDS, LABEL
    )


def association_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a chi-square test of each categorical and binary feature against the outcome."""
    return association.chi_square_tests(
        inputs.read_labelled_patients(spark, data_dir), GROUPING_FIELDS, LABEL
    )


def mean_difference_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the class means of each continuous feature with Welch's t-test."""
    return association.welch_tests(
        _read_cleaned_patients(spark, data_dir), CONTINUOUS_INPUTS, LABEL
    )


def single_feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the univariate ROC AUC of each numeric feature."""
    unpivoted = unpivot_numeric(
        _read_cleaned_patients(spark, data_dir), NUMERIC_INPUTS, [LABEL]
    )
    auc_by_feature = roc_auc(unpivoted, LABEL, "value", ["column_name"])
    return add_missing_keys(auc_by_feature, "column_name", NUMERIC_INPUTS).fillna(
        0, ["n_positive", "n_negative"]
    )


def adjusted_odds_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate odds ratios for hypertension, glucose, BMI and smoking, adjusted for each other and for age."""
    smoking_indicators = [
        (col("smoking_status") == status).cast("double") for status in SMOKING_FACTORS
    ]
    patients = matrix.trainable(inputs.read_patients(spark, data_dir))
    examples = patients.select(
        array(*NUMERIC_FACTORS, *smoking_indicators).alias("features"),
        col(LABEL).alias("label"),
    )
    return logistic.odds_ratios(examples, [*NUMERIC_FACTORS, *SMOKING_FACTORS])


def _read_cleaned_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    return nullify_out_of_domain(
        inputs.read_labelled_patients(spark, data_dir), INPUT_FIELDS
    )
