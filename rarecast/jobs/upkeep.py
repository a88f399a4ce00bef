"""Maintenance jobs for a served model: input drift monitoring, risk calibration, retraining and promotion."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from rarecast.functions.shapes import explode_records, alias_columns
from rarecast.functions.values import utc_day
from rarecast.models import boosting, matrix
from rarecast.models.boosted import BoostedModel, score_with_models
from rarecast.models.calibration import Calibration
from rarecast.operators.curves import roc_auc
from rarecast.operators.drift import compute_psi
from rarecast.runtime import checkpoint
from rarecast.schema import INPUT_FIELDS, INPUTS, KEY, LABEL
from rarecast.sources import requests
from rarecast.sources.sinks import resolve_current_version, read_output, write_table


def compute_input_drift(request_log_df: DataFrame, patients_df: DataFrame) -> DataFrame:
    """Compute the PSI of valid, deduplicated requests against the patient baseline, per UTC request day and input."""
    valid_df = requests.decode(request_log_df).filter("is_valid")
    deduplicated_df = valid_df.select(
        "request_id", utc_day("requested_at").alias("request_day"), *INPUTS
    ).distinct()
    drift_df = compute_psi(
        deduplicated_df, matrix.scorable(patients_df), INPUT_FIELDS, ["request_day"]
    )
    return drift_df.withColumnRenamed("n_rows", "n_requests")


def calibrate(
    model: BoostedModel, patients_df: DataFrame, scoring_df: DataFrame, output: str
) -> DataFrame:
    """Fit a risk calibration on ``patients_df``, save it as ``calibration``, and apply it to ``scoring_df``.

    Resampling the minority class in training inflates risks. ``calibrated_risk`` is the observed outcome rate.
    """
    calibration = Calibration.fit(model.predict(patients_df), LABEL, model.version)
    calibration.save(scoring_df.sparkSession, f"{output}/calibration")
    return model.predict(scoring_df).select(
        KEY, "risk", calibration.apply(col("risk")).alias("calibrated_risk")
    )


def retrain_and_promote(
    patients_df: DataFrame,
    eval_df: DataFrame,
    saved_models_df: DataFrame,
    output: str,
    **hyperparams: int,
) -> DataFrame:
    """Train on ``patients_df`` and promote the new model if its ROC AUC on ``eval_df`` exceeds the current model's.

    The ``models`` table is initialised from ``saved_models_df``. A promoted model is added atomically in the last
    step, so a rejected model or an interrupted run changes no stored version. Returns both models' risks for the
    scorable rows of ``eval_df``.
    """
    spark = patients_df.sparkSession
    models_path = f"{output}/models"
    if resolve_current_version(spark, models_path) == models_path:
        write_table(saved_models_df, models_path)
    old_model = BoostedModel.load(spark, models_path)
    train_df = checkpoint(boosting.trainable(patients_df))
    new_model = boosting.fit(train_df, version=old_model.version + 1, **hyperparams)
    predictions_df = score_with_models(
        boosting.scorable(eval_df), old_risk=old_model, new_risk=new_model
    )
    scored_df = checkpoint(predictions_df.select(KEY, LABEL, "old_risk", "new_risk"))
    unpivoted_df = scored_df.select(
        LABEL,
        explode_records(
            {"model": name, "risk": col(f"{name}_risk")} for name in ("old", "new")
        ),
    )
    auc_by_model = {
        row.model: row.auc
        for row in roc_auc(unpivoted_df, LABEL, "risk", ["model"]).collect()
    }
    n_train = train_df.count()
    should_promote = (
        auc_by_model.get("new") is not None
        and auc_by_model["new"] > auc_by_model["old"]
    )
    if should_promote:
        write_table(
            read_output(spark, models_path).unionByName(
                new_model.to_table(spark), allowMissingColumns=True
            ),
            models_path,
        )
    auc_cols = {
        f"{name}_auc": lit(auc_by_model.get(name)).cast("double")
        for name in ("old", "new")
    }
    run_metadata = {
        "n_train": n_train,
        "serving_version": (new_model if should_promote else old_model).version,
    }
    return scored_df.select(
        "*",
        *alias_columns(
            **auc_cols,
            **{name: lit(n).cast("bigint") for name, n in run_metadata.items()},
        ),
    )
