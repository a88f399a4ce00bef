"""Validate and score tables of people with a saved model."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count

from rarecast.functions.risk import risk_desc_order, risk_level
from rarecast.functions.shapes import alias_columns
from rarecast.models.boosted import BoostedModel, score_with_models
from rarecast.operators.cleaning import column_mean, fill_missing, nullify_non_finite
from rarecast.operators.distributions import histogram
from rarecast.operators.ordering import top_n_rows
from rarecast.operators.stacking import union_all
from rarecast.operators.validation import validate
from rarecast.runtime import checkpoint
from rarecast.schema import (
    IMPUTED_INPUT,
    INPUT_FIELDS,
    INPUTS,
    KEY,
    LABEL,
    CONTINUOUS_INPUTS,
)
from rarecast.sources.sinks import write_table, write_tables

# Size of the dashboard's top-risk list, and the allowed row counts for its preview.
TOP_RISKS = 30
PREVIEW_ROWS = range(50, 5001)


def score_table(model: BoostedModel, people: DataFrame, output: str) -> DataFrame:
    """Write and return the ``scored`` table, adding a margin, risk, prediction and risk level to every row."""
    return write_table(
        model.predict(people).withColumn("risk_level", risk_level(col("risk"))),
        f"{output}/scored",
    )


def score_with_mean_imputation(model: BoostedModel, people: DataFrame) -> DataFrame:
    """Score ``people``, imputing missing BMI with that table's mean. The BMI used for scoring is added as ``scored_bmi``."""
    cleaned_df = nullify_non_finite(people).withColumn("stored_bmi", col(IMPUTED_INPUT))
    scored_df = model.score(
        fill_missing(cleaned_df, IMPUTED_INPUT, column_mean(people, IMPUTED_INPUT))
    )
    return scored_df.withColumns(
        {"scored_bmi": col(IMPUTED_INPUT), IMPUTED_INPUT: col("stored_bmi")}
    ).drop("stored_bmi")


def risk_histogram(model: BoostedModel, people: DataFrame) -> DataFrame:
    """Compute the dashboard's risk histogram with ten equal-width bins."""
    return histogram(
        checkpoint(score_with_mean_imputation(model, people).select("risk")), "risk"
    )


def refresh_dashboard(model: BoostedModel, people: DataFrame, output: str) -> DataFrame:
    """Score ``people`` once, write ``top_risks`` and ``risk_histogram``, and return ``top_risks``."""
    display_cols = {
        IMPUTED_INPUT: col("scored_bmi"),
        "risk_level": risk_level(col("risk")),
    }
    display_df = score_with_mean_imputation(model, people).withColumns(display_cols)
    scored_df = checkpoint(
        display_df.select(
            KEY, *CONTINUOUS_INPUTS, "risk", "risk_level", "prediction", LABEL
        )
    )
    top_risks_df = top_n_rows(scored_df, risk_desc_order(KEY), TOP_RISKS, "risk_rank")
    return write_tables(
        output, top_risks=top_risks_df, risk_histogram=histogram(scored_df, "risk")
    )["top_risks"]


def preview(people: DataFrame, n_rows: int = 500) -> DataFrame:
    """Return the dashboard columns for the first ``n_rows`` rows ordered by id."""
    if n_rows not in PREVIEW_ROWS:
        raise ValueError(
            f"A preview shows {PREVIEW_ROWS[0]} to {PREVIEW_ROWS[-1]} rows, not {n_rows}."
        )
    return nullify_non_finite(
        top_n_rows(
            people.select(KEY, *CONTINUOUS_INPUTS, LABEL), [KEY], n_rows, "row_no"
        )
    )


def separate_rejects(people: DataFrame, output: str) -> DataFrame:
    """Apply the service's defaults and validation rules, write ``valid`` and ``rejects``, and return their union."""
    validated_df = validate(people.select(KEY, *INPUTS), INPUT_FIELDS)
    output_tables = write_tables(
        output,
        valid=validated_df.filter("is_valid"),
        rejects=validated_df.filter("NOT is_valid"),
    )
    return union_all(output_tables.values())


def count_risk_level_transitions(
    old_model: BoostedModel, new_model: BoostedModel, people: DataFrame
) -> DataFrame:
    """Count rows per (old, new) risk level pair, scoring with both models in a single scan."""
    scored_df = score_with_models(people, old_risk=old_model, new_risk=new_model)
    level_cols = alias_columns(
        old_level=risk_level(col("old_risk")), new_level=risk_level(col("new_risk"))
    )
    return scored_df.groupBy(*level_cols).agg(
        *alias_columns(
            n_rows=count("*"),
            mean_old_risk=avg("old_risk"),
            mean_new_risk=avg("new_risk"),
        )
    )
