"""Input readers shared across queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rarecast.functions.risk import positive_score
from rarecast.models import matrix
from rarecast.models.boosted import BoostedModel
from rarecast.operators.cleaning import drop_missing, filter_labelled
from rarecast.runtime import new_scratch_dir, repartition_if_small
from rarecast.schema import ATTRIBUTES, LABEL
from rarecast.sources import deliveries
from rarecast.sources.tables import read_table, table_path


def read_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "patients")


def read_labelled_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_labelled(read_patients(spark, data_dir), LABEL)


def read_complete_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_missing(read_patients(spark, data_dir), ATTRIBUTES)


def read_screenings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "screenings")


def load_scaled_examples(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return training (patient) and scoring (screening) examples, with min-max scaling fitted on the training set."""
    scaler, training_df = matrix.build_training_examples(read_patients(spark, data_dir))
    return training_df, scaler.examples(
        matrix.scorable(read_screenings(spark, data_dir))
    )


def read_delivery_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_table(spark, data_dir, "patient_csv"))


def restore_delivery_files(
    spark: SparkSession, data_dir: str, named: bool = False
) -> str:
    """Write the archived deliveries as CSV files to a new scratch directory and return its path."""
    archive = read_table(spark, data_dir, "patient_csv")
    return deliveries.restore_files(
        archive, new_scratch_dir(spark, "deliveries"), named
    )


def read_request_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_table(spark, data_dir, "score_requests"))


def scored_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived test set predictions, adding the positive class probability as ``risk``."""
    return read_table(spark, data_dir, "scored_cases").withColumn(
        "risk", positive_score(col("probability"))
    )


def load_current_model(spark: SparkSession, data_dir: str) -> BoostedModel:
    return BoostedModel.load(spark, table_path(data_dir, "saved_models"))
