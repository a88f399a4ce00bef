"""Queries that apply the saved model to screenings and to logged requests."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rarecast.jobs import ingest, scoring, service
from rarecast.models.boosted import BoostedModel
from rarecast.plans import inputs
from rarecast.runtime import resolve_output_dir
from rarecast.sources.tables import read_people, table_path


def batch_score_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score every screening with the current model and return the rows written to the scored table."""
    model = inputs.load_current_model(spark, data_dir)
    screenings = inputs.read_screenings(spark, data_dir)
    scored = scoring.score_table(
        model, screenings, resolve_output_dir(spark, output, "scoring")
    )
    return scored.select("id", "bmi", "margin", "risk", "prediction", "risk_level")


def risk_dashboard_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """The 30 screenings at highest risk. Without the Parquet table, ``screenings.csv`` is read."""
    output = resolve_output_dir(spark, output, "dashboard")
    load_from_csv = partial(
        ingest.load_files, spark, f"{data_dir}/screenings.csv", output
    )
    screenings = read_people(spark, table_path(data_dir, "screenings"), load_from_csv)
    return scoring.refresh_dashboard(
        inputs.load_current_model(spark, data_dir), screenings, output
    )


def screening_risk_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of screening risk scores, with ten equal-width bins."""
    return scoring.risk_histogram(
        inputs.load_current_model(spark, data_dir),
        inputs.read_screenings(spark, data_dir),
    )


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 500 screenings by id."""
    return scoring.preview(inputs.read_screenings(spark, data_dir))


def validate_screenings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply the service's defaults to each screening and list the inputs that fail its validation rules."""
    return scoring.separate_rejects(
        inputs.read_screenings(spark, data_dir),
        resolve_output_dir(spark, output, "validation"),
    )


def rescore_after_model_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count screenings by risk level transition from the previous model to the current one."""
    models = BoostedModel.load_newest(spark, table_path(data_dir, "saved_models"), 2)
    return scoring.count_risk_level_transitions(
        models[-1], models[0], inputs.read_screenings(spark, data_dir)
    )


def score_requests_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score or reject every logged request, echoing the inputs of those that are scored."""
    model = inputs.load_current_model(spark, data_dir)
    request_log = inputs.read_request_log(spark, data_dir)
    return service.answer_requests(
        model, request_log, resolve_output_dir(spark, output, "service")
    )


def request_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all rejection reasons by request and field."""
    return service.reject_reasons(inputs.read_request_log(spark, data_dir))


def request_default_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each caller's requests are scored with defaults instead of supplied values."""
    return service.default_usage(inputs.read_request_log(spark, data_dir))


def caller_reject_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each caller's valid requests, malformed requests and requests with invalid inputs."""
    return service.reject_rates(inputs.read_request_log(spark, data_dir))


def served_risk_vs_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the predictions served to each caller against the known screening outcomes."""
    model = inputs.load_current_model(spark, data_dir)
    request_log = inputs.read_request_log(spark, data_dir)
    return service.evaluate_served_predictions(
        model, request_log, inputs.read_screenings(spark, data_dir)
    )
