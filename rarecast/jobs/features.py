"""Fit a feature encoder on the patient table and apply it to the people table."""

import logging

from pyspark.sql import DataFrame

from rarecast.operators.cleaning import drop_missing, is_complete
from rarecast.operators.encoding import FeatureEncoder
from rarecast.runtime import run_concurrently
from rarecast.schema import KEY, REQUIRED_NUMERIC_INPUTS, NUMERIC_INPUTS, TEXT_INPUTS
from rarecast.sources.sinks import write_table

logger = logging.getLogger(__name__)


def assemble_features(patients: DataFrame, people: DataFrame, output: str) -> DataFrame:
    """Encode ``people`` without scaling. Write rows missing a numeric input to ``set_aside`` and log their count."""
    has_numeric_inputs = is_complete(people, NUMERIC_INPUTS)
    encoder, n_incomplete = run_concurrently(
        people.sparkSession,
        lambda: FeatureEncoder.fit(patients, TEXT_INPUTS, NUMERIC_INPUTS),
        lambda: write_table(
            people.filter(~has_numeric_inputs.eqNullSafe(True)), f"{output}/set_aside"
        ).count(),
    )
    level = logging.WARNING if n_incomplete else logging.INFO
    logger.log(
        level,
        "%d rows lack a numeric input and were set aside in %s/set_aside",
        n_incomplete,
        output,
    )
    return encoder.encode(people.filter(has_numeric_inputs), KEY, scaled=False)


def standardise_features(
    patients: DataFrame, people: DataFrame, output: str
) -> DataFrame:
    """Impute and scale ``people``, dropping rows missing a numeric input other than BMI. Saves the fitted ``encoder``."""
    encoder = FeatureEncoder.fit(
        drop_missing(patients, REQUIRED_NUMERIC_INPUTS), TEXT_INPUTS, NUMERIC_INPUTS
    )
    encoder.save(f"{output}/encoder")
    return encoder.encode(drop_missing(people, REQUIRED_NUMERIC_INPUTS), KEY)
