"""Union DataFrames and add missing keys to small reports."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit

from rarecast.runtime import create_small_dataframe


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def union_with_source(
    source_column: str, dfs_by_source: Mapping[str | int, DataFrame]
) -> DataFrame:
    """Union DataFrames by column name, prepending a ``source_column`` that identifies each row's source."""
    return union_all(
        df.select(lit(source).alias(source_column), "*")
        for source, df in dfs_by_source.items()
    )


def add_missing_keys(
    report: DataFrame, key: str, expected_keys: Iterable[str]
) -> DataFrame:
    """Add a row of nulls for each expected key missing from ``report``, which must have at most one row per key."""
    keys_df = create_small_dataframe(
        report.sparkSession, [(value,) for value in expected_keys], f"{key} string"
    )
    return keys_df.join(broadcast(report), key, "left")
