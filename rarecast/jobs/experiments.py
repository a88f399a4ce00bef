"""Training experiments on class imbalance and per-segment models."""

from contextlib import suppress

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from rarecast.errors import NoTrainingRowsError
from rarecast.functions.risk import predict_label
from rarecast.functions.shapes import explode_records, alias_columns
from rarecast.functions.values import category_code
from rarecast.jobs.training import compute_evaluation_metrics
from rarecast.models import boosting, logistic, matrix
from rarecast.models.newton import training_set
from rarecast.operators import metrics, rebalancing
from rarecast.operators.splitting import TEST, TRAIN, random_split, subset
from rarecast.operators.stacking import union_with_source, union_all, add_missing_keys
from rarecast.runtime import checkpoint, run_concurrently
from rarecast.schema import ATTRIBUTES, KEY, LABEL, CONTINUOUS_INPUTS, Field
from rarecast.sources.sinks import write_table

# Row source ids in the combined training set shared by all rebalancing strategies.
_REAL, _RESAMPLED, _SYNTHETIC = range(3)


def compare_rebalancing(patients: DataFrame, people: DataFrame) -> DataFrame:
    """Fit logistic models with four class rebalancing strategies and return confusion counts on labelled ``people``."""
    scaler, examples_df = matrix.build_training_examples(patients)
    class_sizes = rebalancing.ClassSizes.of(examples_df, "label")
    minority_df = rebalancing.filter_by_class(
        examples_df, "label", class_sizes.minority
    )
    sources = {
        _REAL: examples_df,
        _RESAMPLED: rebalancing.sample_with_replacement(
            minority_df, KEY, class_sizes.ratio
        ),
        _SYNTHETIC: scaler.examples(
            rebalancing.generate_smote_samples(examples_df, CONTINUOUS_INPUTS).select(
                *ATTRIBUTES
            )
        ),
    }
    combined_df = union_with_source(
        "part",
        {source: df.select("features", "label") for source, df in sources.items()},
    )
    strategies = _strategy_weights(class_sizes)
    with training_set(checkpoint(combined_df), col("part"), len(sources)) as train_data:
        models = logistic.fit_weighted(train_data, np.stack(list(strategies.values())))

    risks = {name: model.risk() for name, model in zip(strategies, models)}
    predictions_df = scaler.examples(matrix.trainable(people)).select(
        LABEL, _explode_predictions("strategy", risks)
    )
    counts_df = add_missing_keys(
        metrics.confusion_counts(predictions_df, LABEL, ["strategy"]),
        "strategy",
        strategies,
    ).fillna(0)
    return counts_df.select(
        "strategy", metrics.n_judged().alias("n_test"), *metrics.CELLS
    )


def score_stratified_models(
    patients: DataFrame, people: DataFrame, segment: Field, output: str
) -> DataFrame:
    """Score ``people`` with both a pooled and a per-segment class-balanced logistic model.

    A segment whose training data lacks a class has no model and gets a null risk. Writes ``segment_metrics``
    with the per-segment precision and recall of both models.
    """
    scaler, examples_df = matrix.build_training_examples(patients)
    pooled_risk, *segment_risks = (
        model.risk() if model else lit(None).cast("double")
        for model in _fit_segments(examples_df, segment)
    )
    stratified_risk = coalesce(
        *[
            when(col(segment.name) == name, risk)
            for name, risk in zip(segment.categories, segment_risks)
        ]
    )
    risks = {"pooled_risk": pooled_risk, f"{segment.name}_risk": stratified_risk}
    features_df = scaler.examples(matrix.scorable(people))

    predictions_df = features_df.select(
        segment.name, LABEL, _explode_predictions("model", risks)
    )
    counts_df = metrics.confusion_counts(predictions_df, LABEL, [segment.name, "model"])
    write_table(
        counts_df.withColumns(metrics.class_measures()), f"{output}/segment_metrics"
    )
    return features_df.select(KEY, segment.name, *alias_columns(**risks))


def compare_split_order(patients: DataFrame, **hyperparams: int) -> DataFrame:
    """Compare boosted tree test metrics when the train/test split happens before versus after oversampling.

    Oversampling first leaks duplicates of training patients into the test set (``n_leaked``) and balances its
    classes. Both effects inflate the metrics, especially precision.
    """
    trainable_df = boosting.trainable(patients)
    resampled_df = rebalancing.oversample_minority(trainable_df, KEY, LABEL).withColumn(
        "draw", struct(KEY, "copy_no")
    )

    def fit_and_evaluate(
        step_order: str, split_df: DataFrame, rebalance: bool
    ) -> DataFrame:
        train_df = subset(split_df, TRAIN)
        test_df = subset(split_df, TEST)
        model = boosting.fit(train_df, rebalance=rebalance, **hyperparams)
        scored_df = checkpoint(
            model.predict(test_df).select(
                KEY, LABEL, "risk", "prediction", *alias_columns(step_order=step_order)
            )
        )
        n_leaked = scored_df.join(
            train_df.select(KEY).distinct(), KEY, "left_semi"
        ).count()
        return compute_evaluation_metrics(scored_df, "step_order").withColumn(
            "n_leaked", lit(n_leaked).cast("bigint")
        )

    results = run_concurrently(
        patients.sparkSession,
        lambda: fit_and_evaluate(
            "split_first", random_split(trainable_df, KEY), rebalance=True
        ),
        lambda: fit_and_evaluate(
            "resample_first", random_split(resampled_df, "draw"), rebalance=False
        ),
    )
    return union_all(results)


def _strategy_weights(class_sizes: rebalancing.ClassSizes) -> dict[str, np.ndarray]:
    """Return each strategy's sample weights by row source and class. Resampled and synthetic rows are minority-only."""
    weights = {
        name: np.zeros((3, 2))
        for name in ("none", "weights", "oversample", "synthetic")
    }
    weights["none"][_REAL] = 1
    weights["weights"][_REAL] = sum(class_sizes) / (2 * np.array(class_sizes))
    weights["oversample"][_REAL, 1 - class_sizes.minority] = 1
    weights["oversample"][_RESAMPLED] = 1
    weights["synthetic"][[_REAL, _SYNTHETIC]] = 1
    return weights


def _fit_segments(
    examples_df: DataFrame, segment: Field
) -> list[logistic.LogisticModel | None]:
    """Fit and return the pooled model, followed by one model per category of ``segment``."""
    n_segments = len(segment.categories)
    segment_masks = np.vstack([np.ones(n_segments), np.eye(n_segments)])[
        ..., None
    ] * np.ones(2)
    with suppress(NoTrainingRowsError), training_set(
        examples_df, category_code(segment), n_segments
    ) as train_data:
        return logistic.fit_weighted(
            train_data, logistic.balanced(segment_masks, train_data.sizes)
        )
    return [None] * len(segment_masks)


def _explode_predictions(name_col: str, risks: dict[str, Column]) -> Column:
    """Explode ``risks`` into one row per entry, with its name in ``name_col`` and its label in ``prediction``."""
    return explode_records(
        {name_col: name, "prediction": predict_label(risk)}
        for name, risk in risks.items()
    )
