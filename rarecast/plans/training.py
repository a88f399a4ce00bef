"""Queries that each train and apply one type of classifier."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    lit,
    posexplode,
    size,
    sort_array,
    try_element_at,
)

from rarecast.functions.risk import positive_score
from rarecast.functions.shapes import alias_columns
from rarecast.jobs import experiments, study, training
from rarecast.jobs.ingest import AS_DELIVERIES
from rarecast.models import boosting, forest, knn, logistic, matrix, spark_ml, svm, tree
from rarecast.models.boosted import BoostedModel, score_with_models
from rarecast.operators.cleaning import nullify_non_finite, encode_categories
from rarecast.operators.neighbours import nearest_neighbours
from rarecast.plans import inputs
from rarecast.runtime import resolve_output_dir, repartition_if_small
from rarecast.schema import GENDER, INPUTS, INPUT_FIELDS, KEY, LABEL
from rarecast.sources.sinks import write_table

# The approximate search prunes regions farther away than this fraction of the neighbour distance found so far.
APPROXIMATE_REACH = 0.5


def train_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train, test, save and export the boosted trees from CSV deliveries. Return one scored row per record used."""
    source = inputs.restore_delivery_files(spark, data_dir)
    scored = training.train_from_files(
        spark, source, resolve_output_dir(spark, output, "training"), AS_DELIVERIES
    )
    return scored.select(KEY, "age", LABEL, "subset", "risk", "prediction")


def full_run_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Profile the deliveries, train and save the model, and rank its features."""
    source = inputs.restore_delivery_files(spark, data_dir)
    return training.run_all(
        spark, source, resolve_output_dir(spark, output, "run"), AS_DELIVERIES
    )


def train_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit boosted trees on the rebalanced patients and score the screenings."""
    model = boosting.fit(boosting.trainable(inputs.read_patients(spark, data_dir)))
    return model.predict(
        boosting.scorable(inputs.read_screenings(spark, data_dir))
    ).select(KEY, LABEL, "risk", "prediction")


def model_save_and_reload(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score the screenings with a fitted model before and after a save/load round trip."""
    model = boosting.fit(
        boosting.trainable(inputs.read_patients(spark, data_dir)), rebalance=False
    )
    path = resolve_output_dir(spark, output, "training") + "/model"
    model.save(spark, path)
    screenings = boosting.scorable(inputs.read_screenings(spark, data_dir))
    scored = score_with_models(
        screenings, risk_before=model, risk_after=BoostedModel.load(spark, path)
    )
    return scored.select(KEY, "risk_before", "risk_after")


def cross_validate_boosted_trees(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cross-validate the boosted trees and return each patient's out-of-fold risk score."""
    output_dir = resolve_output_dir(spark, output, "cross-validation")
    scored = training.cross_validate(
        inputs.read_patients(spark, data_dir), output_dir, without=(*INPUTS, "margin")
    )
    return scored.select(KEY, LABEL, "fold", "risk", "prediction")


def compare_split_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much oversampling before the train/test split, rather than after, inflates boosted-tree metrics."""
    return experiments.compare_split_order(inputs.read_patients(spark, data_dir))


def import_spark_ml_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score the screenings with fitted Spark ML stages and with the model imported from the saved stages."""
    fitted_stages = spark_ml.fit(
        repartition_if_small(boosting.trainable(inputs.read_patients(spark, data_dir)))
    )
    path = resolve_output_dir(spark, output, "import") + "/stages"
    fitted_stages.save(path)
    screenings = nullify_non_finite(
        boosting.scorable(inputs.read_screenings(spark, data_dir))
    )
    scored = fitted_stages.transform(
        score_with_models(screenings, imported_risk=spark_ml.import_model(spark, path))
    )
    return scored.select(
        KEY,
        positive_score(vector_to_array(col("probability"))).alias("stages_risk"),
        "imported_risk",
    )


def train_random_forest(
    spark: SparkSession, data_dir: str, depth: int | None = forest.DEPTH
) -> DataFrame:
    """Fit a random forest of 100 trees and score the screenings."""
    patients, screenings = inputs.load_scaled_examples(spark, data_dir)
    return (
        forest.fit(patients, depth=depth)
        .predict(screenings)
        .select(KEY, LABEL, "risk", "prediction")
    )


def full_depth_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's out-of-bag and in-bag risk scores from a random forest with no depth limit."""
    return forest.out_of_bag(_unscaled_examples(spark, data_dir)).withColumnRenamed(
        "label", LABEL
    )


def train_logistic(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit a class-balanced logistic regression, write its coefficients and score the screenings."""
    patients, screenings = inputs.load_scaled_examples(spark, data_dir)
    model = logistic.fit(patients)
    write_table(
        model.terms(spark, INPUTS),
        resolve_output_dir(spark, output, "logistic") + "/coefficients",
    )
    return model.predict(screenings).select(KEY, LABEL, "risk", "prediction")


def train_kernel_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an SVM with a Gaussian (RBF) kernel and return its decision values for the screenings."""
    patients, screenings = inputs.load_scaled_examples(spark, data_dir)
    return (
        svm.fit(patients).predict(screenings).select(KEY, LABEL, "margin", "prediction")
    )


def train_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a decision tree of depth 4 and return its rules in unscaled feature units, with patient counts per node."""
    return tree.fit(_unscaled_examples(spark, data_dir)).rules(INPUTS)


def knn_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each screening by majority vote of its five nearest patients."""
    patients, screenings = inputs.load_scaled_examples(spark, data_dir)
    predictions = (
        knn.fit(patients)
        .predict(screenings.select(KEY, "features"))
        .filter(size("neighbours") > 0)
    )
    nearest, farthest = (try_element_at("neighbours", lit(index)) for index in (1, -1))
    neighbour_columns = alias_columns(
        nearest_id=nearest["id"], last_distance=farthest["distance"]
    )
    return predictions.select(KEY, *neighbour_columns, "positive_votes", "prediction")


def nearest_patients_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five similar patients per screening with an approximate search that may miss some nearest neighbours."""
    patients, screenings = inputs.load_scaled_examples(spark, data_dir)
    query_points = screenings.select(KEY, "features")
    matches = nearest_neighbours(
        query_points, patients, 5, carry=["label"], reach=APPROXIMATE_REACH
    )
    sorted_neighbours = sort_array(
        arrays_zip("neighbours.distance", "neighbours.id", "neighbours.label")
    )
    patient = col("patient")
    return matches.select(
        KEY, posexplode(sorted_neighbours).alias("place", "patient")
    ).select(
        KEY,
        (col("place") + 1).alias("neighbour_no"),
        *alias_columns(
            patient_id=patient["id"],
            distance=patient["distance"],
            neighbour_stroke=patient["label"],
        ),
    )


def final_knn_job(
    spark: SparkSession, data_dir: str, k: int = 5, p: int = 2
) -> DataFrame:
    """Fit the study's selected k-NN classifier on all patients and return its in-sample predictions."""
    return study.fit_final_knn(inputs.read_patients(spark, data_dir), k, p)


def gender_stratified_models(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score each screening with the pooled logistic model and with the matching gender-specific model."""
    patients = inputs.read_patients(spark, data_dir)
    screenings = inputs.read_screenings(spark, data_dir)
    return experiments.score_stratified_models(
        patients, screenings, GENDER, resolve_output_dir(spark, output, "gender-models")
    )


def _unscaled_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    encoded = encode_categories(
        matrix.trainable(inputs.read_patients(spark, data_dir)), INPUT_FIELDS
    )
    return encoded.select(
        KEY, *alias_columns(features=array(*INPUTS), label=col(LABEL))
    )
