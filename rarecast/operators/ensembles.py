"""Combine the scores of several classifiers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count

from rarecast.functions.risk import RANKING_DECIMALS, predict_label


def soft_vote(df: DataFrame, key_col: str, model_col: str, score_col: str) -> DataFrame:
    """Return the mean, min and max model score and the predicted label per key. Duplicate votes count once."""
    votes_df = df.select(key_col, model_col, score_col).distinct()
    ensemble_df = votes_df.groupBy(key_col).agg(
        count(score_col).cast("int").alias("n_models"),
        avg(score_col).alias("risk"),
        F.min(score_col).alias("min_score"),
        F.max(score_col).alias("max_score"),
    )
    return ensemble_df.withColumn(
        "prediction", predict_label(F.round("risk", RANKING_DECIMALS))
    )
