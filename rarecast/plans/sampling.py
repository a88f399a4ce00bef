"""Queries that split, resample and rebalance the patient data. All are deterministic."""

from pyspark.sql import DataFrame, SparkSession

from rarecast.models import matrix
from rarecast.operators import rebalancing, splitting
from rarecast.operators.cleaning import nullify_non_finite
from rarecast.plans import inputs
from rarecast.schema import ATTRIBUTES, KEY, LABEL, CONTINUOUS_INPUTS
from rarecast.sources import deliveries


def sample_with_replacement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample the patients with replacement, using a sampling fraction of 2."""
    sampled = rebalancing.sample_with_replacement(
        inputs.read_patients(spark, data_dir), KEY, fraction=2
    )
    return sampled.select(KEY, "copy_no", LABEL)


def oversample_minority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled patients with the minority class oversampled to roughly the majority class size."""
    labelled = nullify_non_finite(inputs.read_labelled_patients(spark, data_dir))
    return rebalancing.oversample_minority(labelled, KEY, LABEL).select(
        KEY, "copy_no", *ATTRIBUTES
    )


def synthetic_minority_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate synthetic minority-class samples by interpolating between neighbouring patients (SMOTE)."""
    _, examples = matrix.build_training_examples(inputs.read_patients(spark, data_dir))
    return rebalancing.generate_smote_samples(examples, CONTINUOUS_INPUTS).drop("label")


def balanced_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each labelled patient a sample weight so that both classes have the same total weight."""
    return rebalancing.balanced_weights(
        inputs.read_labelled_patients(spark, data_dir).select(KEY, LABEL), LABEL
    )


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the delivered records roughly 80/20, with no patient in both subsets."""
    records = deliveries.select_records(
        deliveries.parse_lines(inputs.read_delivery_lines(spark, data_dir))
    )
    return splitting.random_split(records.select(KEY, LABEL), KEY)


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the complete patient records, holding out exactly a quarter."""
    return splitting.holdout_split(
        inputs.read_complete_patients(spark, data_dir).select(KEY, LABEL), KEY
    )


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the labelled patients to ten folds, stratified by class."""
    return splitting.stratified_folds(
        inputs.read_labelled_patients(spark, data_dir).select(KEY, LABEL), KEY, LABEL
    )
