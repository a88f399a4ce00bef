"""Streaming jobs that score logged requests and maintain the live dashboard tables.

Each job processes the available data and returns its output table. Rerunning with the same ``output`` resumes
from the checkpoint. Pass a trigger interval as ``every`` to keep the job running.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from rarecast.functions.risk import risk_desc_order
from rarecast.functions.shapes import alias_columns
from rarecast.functions.values import utc_day
from rarecast.jobs.scoring import TOP_RISKS
from rarecast.jobs.service import validate_and_score_requests, score_valid_requests
from rarecast.models.boosted import BoostedModel
from rarecast.operators.ordering import top_n_per_group
from rarecast.runtime import run_concurrently
from rarecast.schema import CONTINUOUS_INPUTS
from rarecast.sources.versioned import SteppedTable, UpsertTable
from rarecast.streaming.batches import run_foreach_batch
from rarecast.streaming.ledger import SeenRequestStore


def answer_requests(
    model: BoostedModel, log: DataFrame, output: str, every: str | None = None
) -> DataFrame:
    """Append each request once to ``responses``, or to ``rejects`` with its validation errors. Return the responses."""
    spark = log.sparkSession
    id_cols = ("caller_id", "patient_id")
    seen_requests = SeenRequestStore(f"{output}/ledger")
    responses = SteppedTable(spark, f"{output}/responses")
    rejects = SteppedTable(spark, f"{output}/rejects")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with seen_requests.first_arrivals(
            validate_and_score_requests(model, batch_df, *id_cols, "logged_at"),
            batch_id,
        ) as new_df:
            valid_df = new_df.filter(col("is_valid")).select(
                "request_id", *id_cols, "prediction", "risk"
            )
            invalid_df = new_df.filter(~col("is_valid")).select(
                "request_id", *id_cols, "body", "faults"
            )
            run_concurrently(
                spark,
                lambda: responses.write(batch_id, valid_df),
                lambda: rejects.write(batch_id, invalid_df),
            )

    run_foreach_batch(log, output, process_batch, every)
    return responses.read()


def daily_risk_bands(
    model: BoostedModel, log: DataFrame, output: str, every: str | None = None
) -> DataFrame:
    """Maintain request count and mean risk per caller, UTC day and risk band. Late rows update their event date."""
    seen_requests = SeenRequestStore(f"{output}/ledger")
    summary_table = UpsertTable(
        log.sparkSession, f"{output}/daily_risk_bands", _merge_daily_risk_means
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        summary_cols = alias_columns(
            request_day=utc_day("requested_at"), n_requests=1, mean_risk=col("risk")
        )
        scored_df = score_valid_requests(model, batch_df).select(
            "request_id", "logged_at", "caller_id", "risk_level", *summary_cols
        )
        with seen_requests.first_arrivals(scored_df.distinct(), batch_id) as new_df:
            summary_table.upsert(batch_id, new_df.drop("request_id", "logged_at"))

    run_foreach_batch(log, output, process_batch, every)
    return summary_table.read()


def top_risks_per_caller(
    model: BoostedModel, log: DataFrame, output: str, every: str | None = None
) -> DataFrame:
    """Maintain the top N requests by risk for each caller.

    No ``SeenRequestStore`` is needed: a duplicate is either already in the top N or falls below the cutoff again.
    """
    top_risks_table = UpsertTable(
        log.sparkSession, f"{output}/top_risks", _get_top_risks_per_caller
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        unranked_df = score_valid_requests(model, batch_df).withColumn(
            "risk_rank", lit(None).cast("int")
        )
        top_risks_table.upsert(
            batch_id,
            unranked_df.select(
                "caller_id",
                "risk_rank",
                "request_id",
                *CONTINUOUS_INPUTS,
                "risk",
                "risk_level",
            ),
        )

    run_foreach_batch(log, output, process_batch, every)
    return top_risks_table.read()


def latest_risks(
    model: BoostedModel, log: DataFrame, output: str, every: str | None = None
) -> DataFrame:
    """Maintain each patient's risk from their latest valid request, by event time rather than arrival time."""
    latest_risks_table = UpsertTable(
        log.sparkSession, f"{output}/latest_risks", _get_latest_per_patient
    )
    output_cols = (
        "patient_id",
        "request_id",
        "caller_id",
        "risk",
        "prediction",
        "risk_level",
        "requested_at",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        latest_risks_table.upsert(
            batch_id,
            score_valid_requests(model, batch_df.dropna(subset="patient_id")).select(
                *output_cols
            ),
        )

    run_foreach_batch(log, output, process_batch, every)
    return latest_risks_table.read()


def _merge_daily_risk_means(entries: DataFrame) -> DataFrame:
    total_requests = F.sum("n_requests")
    weighted_mean = F.sum(col("mean_risk") * col("n_requests")) / total_requests
    return entries.groupBy("caller_id", "request_day", "risk_level").agg(
        *alias_columns(n_requests=total_requests, mean_risk=weighted_mean)
    )


def _get_top_risks_per_caller(entries: DataFrame) -> DataFrame:
    deduplicated_df = entries.drop("risk_rank").distinct()
    ranked_df = top_n_per_group(
        deduplicated_df,
        ["caller_id"],
        risk_desc_order("request_id"),
        TOP_RISKS,
        "risk_rank",
    )
    return ranked_df.select(*entries.columns)


def _get_latest_per_patient(entries: DataFrame) -> DataFrame:
    return top_n_per_group(
        entries, ["patient_id"], [desc("requested_at"), desc("request_id")], 1
    )
