"""Train, save, evaluate and explain a boosted-tree model from patient records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, xxhash64

from rarecast.functions.shapes import alias_columns
from rarecast.jobs import exports
from rarecast.jobs.ingest import BY_HEADER, Parser, load_files
from rarecast.jobs.profiling import profile_attributes
from rarecast.models import boosting
from rarecast.operators import metrics
from rarecast.operators.curves import roc_auc
from rarecast.operators.splitting import (
    TEST,
    TRAIN,
    random_split,
    stratified_folds,
    subset,
)
from rarecast.runtime import checkpoint, run_concurrently, create_small_dataframe
from rarecast.schema import ATTRIBUTES, INPUTS, KEY, LABEL
from rarecast.sources.sinks import write_table


def compute_evaluation_metrics(scored_df: DataFrame, group_col: str) -> DataFrame:
    """Compute ROC AUC, positive-class precision, recall and F1, and weighted F1 for each group."""
    class_metrics_df = metrics.confusion_counts(scored_df, LABEL, [group_col]).select(
        group_col,
        *alias_columns(
            **metrics.class_measures(),
            weighted_f1=metrics.mean_measures(weighted=True)["f1"],
        ),
    )
    return roc_auc(scored_df, LABEL, "risk", [group_col]).join(
        class_metrics_df, group_col
    )


def train(records_df: DataFrame, output: str, **hyperparams: int) -> DataFrame:
    """Train on about 80% of the ids, test on the rest, and return the records used with their subset and scores.

    The data is split first to prevent test rows from leaking into training through preprocessing or resampling.
    Records without an id are treated as the same patient if their inputs are equal.

    Writes ``model``, ``metrics``, ``importances``, ``predictions`` and ``outcomes``. ``hyperparams`` overrides the
    defaults of ``boosting.fit``. ``records_df`` is read several times, so it should be materialised or cached.
    """
    spark = records_df.sparkSession
    patient_key = coalesce(KEY, xxhash64(*INPUTS)).alias("patient")
    split_df = random_split(
        boosting.trainable(records_df.select(KEY, *ATTRIBUTES, patient_key)), "patient"
    ).drop("patient")
    model = boosting.fit(subset(split_df, TRAIN), key=None, **hyperparams)
    scored_df = checkpoint(model.predict(split_df))
    test_df = scored_df.filter(col("subset") == TEST)
    run_concurrently(
        spark,
        lambda: model.save(spark, f"{output}/model"),
        lambda: write_table(
            compute_evaluation_metrics(test_df, "subset"), f"{output}/metrics"
        ),
        lambda: exports.export_importances(model.to_table(spark), output),
        lambda: exports.export_predictions(test_df, output),
    )
    return scored_df


def train_from_files(
    spark: SparkSession,
    source: str,
    output: str,
    parser: Parser = BY_HEADER,
    **hyperparams: int,
) -> DataFrame:
    """Ingest the CSV files in ``source`` once into ``records`` and ``quarantine``, then ``train`` on the records."""
    return train(load_files(spark, source, output, parser), output, **hyperparams)


def run_all(
    spark: SparkSession,
    source: str,
    output: str,
    parser: Parser = BY_HEADER,
    **hyperparams: int,
) -> DataFrame:
    """Profile the CSV files in ``source``, train a model and return the feature importance ranking.

    Any stage failure fails the run. The ``status`` table is set to ``complete`` only after this run has written
    every output, and a rerun overwrites all of them.
    """

    def write_status(status: str) -> None:
        write_table(
            create_small_dataframe(
                spark, [(status, source)], "status string, source string"
            ),
            f"{output}/status",
        )

    write_status("incomplete")
    records_df = load_files(spark, source, output, parser)
    write_table(profile_attributes(records_df), f"{output}/profile")
    scored_df = train(records_df, output, **hyperparams)
    ranking_df = exports.rank_importances(spark, output)
    row_counts = {"n_records": records_df.count(), "n_used": scored_df.count()}
    write_status("complete")
    return ranking_df.withColumns(
        {name: lit(count).cast("bigint") for name, count in row_counts.items()}
    )


def cross_validate(
    patients_df: DataFrame, output: str, without: Sequence[str] = (), **hyperparams: int
) -> DataFrame:
    """Return out-of-fold predictions for each trainable patient, and write ``folds`` and ``fold_metrics``.

    ``without`` lists columns to drop because neither the caller nor the metrics need them, such as the inputs.
    """
    folds_df = write_table(
        stratified_folds(boosting.trainable(patients_df), KEY, LABEL), f"{output}/folds"
    )
    scored_df = boosting.cross_predict(folds_df, without, **hyperparams)
    write_table(compute_evaluation_metrics(scored_df, "fold"), f"{output}/fold_metrics")
    return scored_df
