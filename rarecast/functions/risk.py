"""Column expressions that convert classifier output to risk scores, predicted labels and risk levels."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, get, isnan, when

from rarecast.functions.values import finite_or_null

DECISION_THRESHOLD = 0.5

# Exclusive lower bounds of the risk levels.
HIGH_RISK = 0.8
MEDIUM_RISK = 0.5

RANKING_DECIMALS = 9


def positive_score(probability: Column) -> Column:
    """Return the class 1 probability from a probability array, or null if it is missing or non-finite.

    Pass a Spark ML probability vector through ``vector_to_array`` first.
    """
    return finite_or_null(get(probability, 1))


def sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def predict_label(risk: Column) -> Column:
    """Return 1 if ``risk`` is strictly above the decision threshold, otherwise 0. Nulls propagate."""
    return (risk > DECISION_THRESHOLD).cast("int")


def risk_level(risk: Column) -> Column:
    """Classify ``risk`` as High, Medium or Low. Null and NaN map to Unknown."""
    return (
        when(risk.isNull() | isnan(risk), "Unknown")
        .when(risk > HIGH_RISK, "High")
        .when(risk > MEDIUM_RISK, "Medium")
        .otherwise("Low")
    )


def risk_desc_order(tie_breaker: str) -> list[Column]:
    """Return sort keys for descending risk. Rounding prevents floating-point noise from breaking ties."""
    return [F.round("risk", RANKING_DECIMALS).desc_nulls_last(), col(tie_breaker).asc()]
