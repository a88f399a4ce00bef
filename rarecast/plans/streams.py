"""Queries that run a streaming job over all available data and return its final table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rarecast.plans.inputs import load_current_model
from rarecast.runtime import resolve_output_dir
from rarecast.sources.tables import table_path
from rarecast.streaming import ingest, service
from rarecast.streaming.batches import read_stream


def stream_ingest_deliveries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the deliveries and return the load report for each file."""
    lines = read_stream(spark, table_path(data_dir, "patient_csv"), "patient_csv")
    return ingest.ingest_deliveries(
        lines, resolve_output_dir(spark, output, "ingest_deliveries")
    )


def stream_score_requests_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score the request stream and return one response per valid request."""
    return _run_streaming_job(service.answer_requests, spark, data_dir, output)


def stream_daily_risk_bands(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate scored requests by caller, day and risk level."""
    return _run_streaming_job(service.daily_risk_bands, spark, data_dir, output)


def stream_top_risk_per_caller(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the 30 highest-risk requests for each caller."""
    return _run_streaming_job(service.top_risks_per_caller, spark, data_dir, output)


def stream_latest_risk_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert and return the latest risk score for each patient."""
    return _run_streaming_job(service.latest_risks, spark, data_dir, output).drop(
        "requested_at"
    )


def _run_streaming_job(
    job: Callable[..., DataFrame],
    spark: SparkSession,
    data_dir: str,
    output: str | None,
) -> DataFrame:
    request_stream = read_stream(
        spark, table_path(data_dir, "score_requests"), "score_requests"
    )
    return job(
        load_current_model(spark, data_dir),
        request_stream,
        resolve_output_dir(spark, output, job.__name__),
    )
