"""Queries that monitor, calibrate and retrain the served model."""

from pyspark.sql import DataFrame, SparkSession

from rarecast.jobs import ingest, upkeep
from rarecast.plans import inputs
from rarecast.runtime import resolve_output_dir, repartition_if_small
from rarecast.sources import deliveries
from rarecast.sources.tables import read_table


def input_drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the daily drift of each feature in the scoring requests relative to the study population."""
    return upkeep.compute_input_drift(
        inputs.read_request_log(spark, data_dir), inputs.read_patients(spark, data_dir)
    )


def calibrate_risk_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each screening's raw risk score and its risk calibrated to the patients' observed outcome rates."""
    patients = repartition_if_small(inputs.read_patients(spark, data_dir))
    screenings = inputs.read_screenings(spark, data_dir)
    model = inputs.load_current_model(spark, data_dir)
    return upkeep.calibrate(
        model, patients, screenings, resolve_output_dir(spark, output, "calibration")
    )


def retrain_and_promote_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the delivered records into the patient data, retrain, and promote the new model only if it is better."""
    records = deliveries.select_records(
        deliveries.parse_lines(inputs.read_delivery_lines(spark, data_dir))
    )
    patients = ingest.upsert_patients(
        inputs.read_patients(spark, data_dir), records
    ).drop("merge_action")
    screenings = inputs.read_screenings(spark, data_dir)
    models = read_table(spark, data_dir, "saved_models")
    return upkeep.retrain_and_promote(
        patients, screenings, models, resolve_output_dir(spark, output, "retraining")
    )
