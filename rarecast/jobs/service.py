"""Batch scoring and reporting over the scoring service's request log.

Log rows with the same ``request_id`` are duplicates. They are removed with ``distinct`` after the bodies are
decoded, so duplicates are dropped map-side and only a few typed columns are shuffled.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, inline, when

from rarecast.functions.risk import risk_level
from rarecast.functions.shapes import explode_records
from rarecast.models.boosted import BoostedModel
from rarecast.operators import metrics
from rarecast.operators.cleaning import filter_labelled
from rarecast.runtime import checkpoint, run_concurrently
from rarecast.schema import INPUTS, KEY, LABEL
from rarecast.sources import requests
from rarecast.sources.sinks import write_json, write_table


def score_valid_requests(model: BoostedModel, request_log: DataFrame) -> DataFrame:
    """Return valid requests with their inputs (defaults applied), scores and ``risk_level``. Duplicates are kept."""
    valid_df = (
        requests.decode(request_log)
        .filter("is_valid")
        .select(*request_log.columns, *INPUTS)
    )
    return model.score(valid_df).withColumn("risk_level", risk_level(col("risk")))


def validate_and_score_requests(
    model: BoostedModel, request_log: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return deduplicated requests with ``extra_cols``, plus scores if valid or ``body`` and ``faults`` if invalid."""
    decoded_df = requests.decode(request_log).withColumn(
        "body", when(~col("is_valid"), col("body"))
    )
    result_cols = ("is_valid", "prediction", "risk", "body", "faults")
    return (
        model.score(decoded_df)
        .select("request_id", *extra_cols, *result_cols)
        .distinct()
    )


def answer_requests(
    model: BoostedModel, request_log: DataFrame, output: str
) -> DataFrame:
    """Write JSON ``responses`` and a ``rejects`` table, and return every request with its status."""
    results_df = checkpoint(validate_and_score_requests(model, request_log, *INPUTS))
    is_valid = col("is_valid")
    responses_df = results_df.filter(is_valid).select(
        "request_id", *requests.response_columns()
    )
    rejects_df = results_df.filter(~is_valid).select("request_id", "body", "faults")
    run_concurrently(
        request_log.sparkSession,
        lambda: write_json(responses_df, f"{output}/responses"),
        lambda: write_table(rejects_df, f"{output}/rejects"),
    )
    status = when(is_valid, "scored").otherwise("rejected").alias("status")
    return results_df.select("request_id", status, "prediction", "risk", *INPUTS)


def reject_reasons(request_log: DataFrame) -> DataFrame:
    """Return one row per rejected request and invalid field, with the first validation rule that the field fails."""
    return (
        requests.decode(request_log)
        .filter(~col("is_valid"))
        .select("request_id", inline("faults"))
        .distinct()
    )


def reject_rates(request_log: DataFrame) -> DataFrame:
    """Return each caller's reject rate, log row count and request counts (total, valid, malformed, invalid inputs)."""
    is_valid = col("is_valid")
    is_malformed = col("is_malformed")
    request_counts_df = (
        requests.decode(request_log)
        .groupBy("request_id", "caller_id", is_valid, is_malformed)
        .count()
    )
    return request_counts_df.groupBy("caller_id").agg(
        F.sum("count").alias("n_rows"),
        count("*").alias("n_requests"),
        count_if(is_valid).alias("n_valid"),
        count_if(is_malformed).alias("n_malformed"),
        count_if(~is_valid & ~is_malformed).alias("n_bad_inputs"),
        (count_if(~is_valid) / count("*")).alias("reject_rate"),
    )


def default_usage(request_log: DataFrame) -> DataFrame:
    """Count the valid requests that fell back to the default value, per caller and optional input."""
    valid_df = (
        requests.decode(request_log)
        .filter("is_valid")
        .select("request_id", "caller_id", "defaulted.*")
        .distinct()
    )
    optional_cols = valid_df.columns[2:]
    n_defaulted = [count_if(name).alias(name) for name in optional_cols]
    counts_df = valid_df.groupBy("caller_id").agg(
        count("*").alias("n_valid"), *n_defaulted
    )
    unpivot_expr = explode_records(
        {"field": name, "n_valid": col("n_valid"), "n_defaulted": col(name)}
        for name in optional_cols
    )
    return counts_df.select("caller_id", unpivot_expr).withColumn(
        "defaulted_share", col("n_defaulted") / col("n_valid")
    )


def evaluate_served_predictions(
    model: BoostedModel, request_log: DataFrame, people: DataFrame
) -> DataFrame:
    """Evaluate the service's predictions against the ground-truth labels in ``people``, per caller."""
    scored_df = (
        score_valid_requests(model, request_log)
        .select("request_id", "caller_id", "patient_id", "prediction")
        .distinct()
    )
    # Pre-aggregate to limit join skew: a hot or null patient_id contributes at most two rows per caller.
    # Adaptive query execution splits any partitions that are still skewed.
    prediction_counts_df = scored_df.groupBy(
        "caller_id", "patient_id", "prediction"
    ).count()
    labels_df = filter_labelled(people, LABEL).select(
        col(KEY).alias("patient_id"), LABEL
    )
    n_unknown = F.sum(when(col(LABEL).isNull(), col("count")).otherwise(0)).alias(
        "n_unknown"
    )
    joined_df = prediction_counts_df.join(labels_df, "patient_id", "left")
    counts_df = joined_df.groupBy("caller_id").agg(
        n_unknown, *metrics.cell_counts(LABEL, col("count"))
    )
    return counts_df.withColumns(metrics.class_measures()).drop("f1")
