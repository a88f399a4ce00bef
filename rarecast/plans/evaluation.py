"""Queries that evaluate the archived test set predictions of several classifiers."""

from pyspark.sql import DataFrame, SparkSession

from rarecast.jobs import exports
from rarecast.operators import curves, distributions, ensembles, metrics
from rarecast.operators.cleaning import filter_in_domain
from rarecast.plans.inputs import scored_cases
from rarecast.runtime import resolve_output_dir
from rarecast.schema import GENDER, LABEL

BY_MODEL = ["algorithm"]


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each classifier's rows by true and predicted class."""
    counts = metrics.confusion_counts(scored_cases(spark, data_dir), LABEL, BY_MODEL)
    return metrics.confusion_matrix(counts, LABEL, BY_MODEL)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each classifier's per-class precision, recall and F1, with accuracy and macro and weighted averages."""
    counts = metrics.confusion_counts(scored_cases(spark, data_dir), LABEL, BY_MODEL)
    return metrics.classification_report(counts, BY_MODEL)


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the classifiers by accuracy and by recall, using only cases scored by all of them."""
    return metrics.leaderboard(
        scored_cases(spark, data_dir), LABEL, "algorithm", "case_id"
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each classifier's exact area under the ROC curve."""
    return curves.roc_auc(scored_cases(spark, data_dir), LABEL, "risk", BY_MODEL)


def roc_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each classifier's area under the ROC curve to within 0.002, using single-pass sketches."""
    return curves.sketched_roc_auc(
        scored_cases(spark, data_dir), LABEL, "risk", BY_MODEL
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every point on each classifier's ROC and precision-recall curves."""
    return curves.roc_curve(scored_cases(spark, data_dir), LABEL, "risk", BY_MODEL)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each classifier's confusion counts at thresholds in 1% steps, and flag the best F1."""
    return curves.threshold_sweep(
        scored_cases(spark, data_dir), LABEL, "risk", BY_MODEL
    )


def gender_fairness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each classifier's recall and false positive rate by gender, after deduplicating cases."""
    cases = filter_in_domain(scored_cases(spark, data_dir), [GENDER])
    distinct_cases = cases.select(
        "case_id", *BY_MODEL, GENDER.name, LABEL, "prediction"
    ).distinct()
    return metrics.fairness_gaps(distinct_cases, LABEL, BY_MODEL, GENDER.name)


def risk_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each classifier's scores in ten equal-width bins."""
    return distributions.histogram(scored_cases(spark, data_dir), "risk", BY_MODEL)


def risk_band_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each classifier's predicted and observed risk per risk band."""
    return metrics.band_outcomes(scored_cases(spark, data_dir), LABEL, "risk", BY_MODEL)


def soft_vote_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the classifiers' scores into one risk score per case."""
    return ensembles.soft_vote(
        scored_cases(spark, data_dir), "case_id", "algorithm", "risk"
    )


def export_predictions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the scored rows to CSV for analysts and read them back."""
    return exports.export_predictions(
        scored_cases(spark, data_dir),
        resolve_output_dir(spark, output, "export"),
        BY_MODEL,
    )
